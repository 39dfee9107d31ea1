"""All reports of the warehouse, built from the published star tables in one run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer import specs
from wayfarer.operators import dictionary as d
from wayfarer.operators import places as pl
from wayfarer.operators import reports
from wayfarer.plans import arrivals, codes, places, visas
from wayfarer.plans.loads import STAR_TABLES, published_star
from wayfarer.session import bounded_broadcast, run_together
from wayfarer.warehouse import Warehouse

# DuckDB query stating the expected summary: each report's own query, counted.
_EXPECTED = {
    "top_cities": codes.TOP_CITIES_SQL,
    "top_states": codes.TOP_STATES_SQL,
    "travel_mode_mix": codes.TRAVEL_MODE_MIX_SQL,
    "age_gender_profile": arrivals.AGE_GENDER_PROFILE_SQL,
    "temperature_correlation": places.TEMPERATURE_CORRELATION_SQL,
    "demographic_correlation": places.DEMOGRAPHIC_CORRELATION_SQL,
    "visa_mix": visas.VISA_MIX_SQL,
    "visa_expiry_profile": visas.VISA_EXPIRY_PROFILE_SQL,
}
USE_CASE_REPORTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS rows, "
    + ("CAST(NULL AS BIGINT)" if name.endswith("correlation") else "CAST(coalesce(sum(arrivals), 0) AS BIGINT)")
    + f" AS arrivals FROM ({sql})"
    for name, sql in _EXPECTED.items()
)


def report_frames(wh: Warehouse, labels: DataFrame, hint: d.Hint) -> dict[str, DataFrame]:
    """Every report by name, over the star tables of `wh` and the code dictionary."""
    fact, visa, temperature, demographics = wh.tables(STAR_TABLES)
    ports = hint(d.resolve_ports(labels, hint))
    normals = pl.climate_normals(temperature.where(F.col("country") == specs.US_COUNTRY)).select(
        F.col("city").alias("_city"), F.col("month").alias("_month"), "mean_temp"
    )
    profiles = pl.city_profiles(demographics).withColumnsRenamed({"city": "_city", "state_code": "_state"})
    normals, profiles = (
        bounded_broadcast(lookup, places.MAX_BROADCAST_CITIES, source.count())
        for lookup, source in ((normals, temperature), (profiles, demographics))
    )
    return {
        "top_cities": reports.top_cities(fact, ports),
        "top_states": reports.top_states(fact, labels, hint),
        "travel_mode_mix": reports.travel_mode_mix(fact, ports),
        "age_gender_profile": reports.age_gender_profile(fact),
        "temperature_correlation": reports.temperature_correlation(fact, ports, normals),
        "demographic_correlation": reports.demographic_correlation(fact, ports, profiles),
        "visa_mix": reports.visa_mix(fact, visa),
        "visa_expiry_profile": reports.visa_expiry_profile(fact, visa),
    }


def use_case_reports(spark: SparkSession, root: str) -> DataFrame:
    """Store every report as a table beside the star tables; returns their sizes.

    The reports are written side by side and shown to readers together.
    """
    wh = published_star(spark, root)
    frames = report_frames(wh, *codes.code_book(spark, root))
    written = run_together(
        {name: (lambda name=name, df=df: wh.write_version(f"report_{name}", df)) for name, df in frames.items()}
    )
    wh.publish_versions([handle for _, handle in written.values()])
    sizes = (
        rows.agg(
            F.lit(name).alias("report"),
            F.count("*").alias("rows"),
            (F.coalesce(F.sum("arrivals"), F.lit(0)) if "arrivals" in rows.columns else F.lit(None).cast("long")).alias("arrivals"),
        )
        for name, (rows, _) in written.items()
    )
    return reduce(DataFrame.unionByName, sizes)
