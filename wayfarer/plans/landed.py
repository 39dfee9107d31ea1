"""A full warehouse refresh that starts from files landed before."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer import specs
from wayfarer.operators import staging
from wayfarer.plans import loads
from wayfarer.plans.places import PLACES_CTES
from wayfarer.plans.streams import STREAM_ARRIVALS_FACT_SQL, STREAM_VISA_DETAILS_SQL
from wayfarer.warehouse import Warehouse

STAR_TABLES = (specs.IMMIGRATION, specs.VISA_DETAILS, specs.TEMPERATURE, specs.DEMOGRAPHICS)

_COUNTS = """SELECT '{table}' AS table_name, count(*) AS rows, count(DISTINCT {key}) AS distinct_keys,
count(*) - count({key}) AS null_keys, count(*) = count({key}) AS passed FROM {table}"""

# DuckDB query stating the expected report over the landed lines and the raw extracts.
REFRESH_FROM_LANDING_SQL = (
    f"WITH {PLACES_CTES}, immigration AS ({STREAM_ARRIVALS_FACT_SQL}), visa_details AS ({STREAM_VISA_DETAILS_SQL}) "
    + " UNION ALL ".join(_COUNTS.format(table=spec.name, key=spec.key) for spec in STAR_TABLES)
)


def refresh_from_landed(
    spark: SparkSession, wh: Warehouse, lines: DataFrame, temperature: DataFrame, demographics: DataFrame
) -> DataFrame:
    """Stage landed rows, rebuild the four star tables in `wh` and publish all or none.

    `lines` are landed JSON lines (object_key, line_no, body, landed_at), the others
    landed extracts.  Lines that cannot be staged go to `quarantine` with reason and
    text, and don't stop the refresh.  Returns each published table's rows,
    distinct keys and null keys.
    """
    staged = staging.stage_json_lines(lines, keep_body=True)
    # Written once and read by both uses; only a bad line's text is needed again.
    body = F.when(F.col("reason").isNotNull(), F.col("body"))
    staged = wh.publish("staged_lines", staged.withColumn("body", body))
    bad = staged.where(F.col("reason").isNotNull())
    wh.publish("quarantine", bad.select("object_key", "line_no", "landed_at", "body", "reason"))
    loads.publish_star(
        spark,
        wh,
        {
            "staging_immigration": staging.good_lines(staged),
            "staging_temperature": staging.stage_temperatures(temperature),
            "staging_demographics": staging.stage_demographics(demographics),
        },
    )
    reports = (
        wh.table(spec.name).agg(
            F.lit(spec.name).alias("table_name"),
            F.count("*").alias("rows"),
            F.count_distinct(spec.key).alias("distinct_keys"),
            F.count_if(F.col(spec.key).isNull()).alias("null_keys"),
            (F.count_if(F.col(spec.key).isNull()) == 0).alias("passed"),
        )
        for spec in STAR_TABLES
    )
    return reduce(DataFrame.unionByName, reports)


def refresh_from_landing(spark: SparkSession, root: str) -> DataFrame:
    """Refresh a warehouse from the landed arrival lines and the landed extracts of `root`.

    An extract that was never landed is landed first.
    """
    area = loads.landing(spark, root)
    for name, land in (("temperature", loads.land_temperatures), ("demographics", loads.land_demographics)):
        if not area.exists(name):
            land(spark, root, area)
    wh = Warehouse.for_input(spark, root, "landed")
    lines = loads.feed_lines(spark, root)
    return refresh_from_landed(spark, wh, lines, area.table("temperature"), area.table("demographics"))
