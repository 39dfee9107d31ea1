"""Visitors staying in each state, from their arrivals and departures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.functions.dates import sas_date
from wayfarer.operators import dictionary as d
from wayfarer.plans.codes import FACT_PORTS_CTES, code_book
from wayfarer.sources import tables

# DuckDB query stating the expected result by listing every day of every stay.
VISITORS_PRESENT_DAILY_SQL = f"""{FACT_PORTS_CTES},
stays AS (
  SELECT DISTINCT cicid, CAST(arrdate AS INTEGER) AS first, CAST(depdate AS INTEGER) AS last,
         CASE WHEN i94addr IS NULL THEN NULL
              WHEN i94addr IN (SELECT code FROM code_labels WHERE format = 'i94addrl') THEN i94addr
              ELSE '99' END AS state
  FROM arrival_records WHERE cicid IS NOT NULL AND depdate >= arrdate),
days AS (SELECT *, unnest(range(first, last + 1)) AS n FROM stays)
SELECT state, CAST(DATE '1960-01-01' + CAST(n AS INTEGER) AS DATE) AS day, count(*) AS visitors,
       count(*) FILTER (WHERE n = first) AS arriving, count(*) FILTER (WHERE n = last) AS leaving
FROM days GROUP BY ALL
"""


def present_daily(stays: DataFrame) -> DataFrame:
    """Visitors present per state and day from stays (state, first, last: day numbers).

    Stays are never spread over their days.  Each counts on its first and on its last
    day; the visitors of a day are those who have come so far less those who left
    before, and days without a change repeat the number of the day before.  The
    running sums see one row per state and day with a change, however many stay.
    """
    ends = F.explode(
        F.array(
            F.struct(F.col("first").alias("n"), F.lit(1).alias("came"), F.lit(0).alias("left")),
            F.struct(F.col("last").alias("n"), F.lit(0).alias("came"), F.lit(1).alias("left")),
        )
    )
    changes = stays.select("state", ends.alias("e")).groupBy("state", "e.n").agg(
        F.sum("e.came").alias("arriving"), F.sum("e.left").alias("leaving")
    )
    in_order = Window.partitionBy("state").orderBy("n")
    so_far = changes.select(
        "state",
        "n",
        "arriving",
        "leaving",
        F.sum(F.col("arriving") - F.col("leaving")).over(in_order).alias("staying"),
        F.lead("n").over(in_order).alias("next"),
    )
    # The day of the change, then the days until the next one, if anyone stays.
    quiet = F.when((F.col("staying") > 0) & (F.col("next") > F.col("n") + 1), F.sequence(F.col("n") + 1, F.col("next") - 1))
    days = so_far.select(
        "*", F.explode(F.concat(F.array("n"), F.coalesce(quiet, F.array().cast("array<int>")))).alias("day")
    )
    changed = F.col("day") == F.col("n")
    return days.select(
        "state",
        sas_date("day").alias("day"),
        (F.col("staying") + F.when(changed, F.col("leaving")).otherwise(0)).alias("visitors"),
        F.when(changed, F.col("arriving")).otherwise(0).alias("arriving"),
        F.when(changed, F.col("leaving")).otherwise(0).alias("leaving"),
    )


def visitors_present_daily(spark: SparkSession, root: str) -> DataFrame:
    """How many visitors are staying in each destination state on every day."""
    labels, hint = code_book(spark, root)
    records = tables.read_arrival_records(spark, root, ["cicid", "arrdate", "depdate", "i94addr"])
    known = records.where(F.col("cicid").isNotNull() & (F.col("depdate") >= F.col("arrdate")))
    stays = d.normalize_state(known, labels, "i94addr", "state", hint).select(
        "cicid", "state", F.col("arrdate").cast("int").alias("first"), F.col("depdate").cast("int").alias("last")
    )
    return present_daily(stays.distinct())
