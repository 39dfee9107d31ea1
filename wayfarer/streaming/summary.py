"""A monthly summary of arrivals, kept up to date from the landing stream.

Fact rows are stored by batch.  After a run only the months with new batches are counted
again, and their rows are stored under the number of the last batch; the newest stored
count of a month holds.  Rows of other months are neither read nor written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer import specs
from wayfarer.operators import staging, star
from wayfarer.streaming.arrivals import line_stream
from wayfarer.warehouse import Warehouse

FACTS, SUMMARY = "summary_facts", "arrival_summary"
# The batch number of the arrivals known before the stream began.
BEFORE = -1

BREAKDOWNS = {"destination": ["city_code", "travel_mode"], "address": ["state"], "traveller": ["age_band", "gender"]}
_MONTH = ["year", "month"]
_PARTS = [name for names in BREAKDOWNS.values() for name in names]
COLUMNS = [*_MONTH, "breakdown", *_PARTS, "arrivals"]


def summarise(fact: DataFrame) -> DataFrame:
    """Arrivals per month for every breakdown; equal fact rows count once, a null is a value."""
    rows = fact.select(*specs.IMMIGRATION.output_names).distinct()
    rows = rows.withColumn("age_band", (F.floor(F.col("age") / 10) * 10).cast("int"))
    # All breakdowns are counted in one pass; map-side sums keep a busy city small.
    sets = [[F.col(name) for name in [*_MONTH, *names]] for names in BREAKDOWNS.values()]
    kinds = [F.when(F.grouping(names[0]) == 0, F.lit(kind)) for kind, names in BREAKDOWNS.items()]
    counts = rows.groupingSets(sets, *_MONTH, *_PARTS).agg(
        F.coalesce(*kinds).alias("breakdown"), F.count("*").alias("arrivals")
    )
    return counts.select(*COLUMNS)


def store_facts(area: Warehouse, fact: DataFrame, batch: int) -> None:
    """Store a batch's fact rows; a replayed batch replaces what it stored before."""
    area.replace_partition(FACTS, fact.distinct().withColumn("batch", F.lit(batch).cast("long")), {"batch": batch})


def store_lines(area: Warehouse, lines: DataFrame, batch: int) -> None:
    store_facts(area, star.build_immigration(staging.good_lines(staging.stage_json_lines(lines))), batch)


def update_summary(area: Warehouse) -> None:
    """Count the months anew that have rows in batches later than the last count."""
    counted = area.table(SUMMARY).agg(F.max("batch")).first()[0] if area.exists(SUMMARY) else None
    facts = area.table(FACTS)
    new = facts if counted is None else facts.where(F.col("batch") > counted)
    last = new.agg(F.max("batch")).first()[0]
    if last is None and area.exists(SUMMARY):
        return
    changed = new.select(*(F.col(name).alias(f"new_{name}") for name in _MONTH)).distinct()
    same = [F.col(name).eqNullSafe(F.col(f"new_{name}")) for name in _MONTH]
    batch = BEFORE if last is None else last
    rows = summarise(facts.join(changed, same, "left_semi")).withColumn("batch", F.lit(batch).cast("long"))
    area.replace_partition(SUMMARY, rows, {"batch": batch})


def current_summary(area: Warehouse) -> DataFrame:
    """The newest count of every month."""
    stored = area.table(SUMMARY)
    newest = stored.groupBy(*(F.col(name).alias(f"new_{name}") for name in _MONTH)).agg(F.max("batch").alias("newest"))
    same = [F.col(name).eqNullSafe(F.col(f"new_{name}")) for name in _MONTH]
    return stored.join(newest, [*same, F.col("batch") == F.col("newest")], "left_semi").select(*COLUMNS)


def run_summary(
    spark: SparkSession,
    before: DataFrame,
    source: str,
    area: Warehouse,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process landed files not yet processed, then bring the summary up to date.

    `before` holds the fact rows known before the stream; it is read by the first run
    only.  A run that stopped resumes from its checkpoint, and what it had stored but
    not counted is counted now.
    """
    if not area.exists(FACTS):
        store_facts(area, before, BEFORE)
    query = (
        line_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(lambda lines, batch: store_lines(area, lines, batch))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    update_summary(area)
