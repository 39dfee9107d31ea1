"""The current row of every arrival id, kept up to date from the landing stream.

A batch stores the latest row of each id it holds, as one partition under its batch
number; a replayed batch replaces that partition.  It reads nothing stored before, so
batches cost the same however long the history is.  At the end of a run the new
partitions are merged into the current table once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer import specs
from wayfarer.operators import staging
from wayfarer.operators.relational import require_not_null
from wayfarer.streaming.arrivals import line_stream
from wayfarer.warehouse import Warehouse

CURRENT, PARTS, BAD_PARTS, MERGED = "current_arrivals", "arrival_parts", "bad_line_parts", "merged_batches"

_KEY = specs.IMMIGRATION.key
# Lines are ordered by landing time, then file in code-point order, then line number.
_ORDER = ("last_landed_at", "object_key", "line_no")
_FIELDS = [name for name in specs.IMMIGRATION.output_names if name != _KEY]
COLUMNS = [*specs.IMMIGRATION.output_names, "first_landed_at", "last_landed_at"]


def latest_rows(rows: DataFrame) -> DataFrame:
    """One row per id: its latest fields, all from one line, and its first and last landing."""
    newest = F.max(F.struct(*_ORDER, *_FIELDS)).alias("newest")
    found = rows.groupBy(_KEY).agg(newest, F.min("first_landed_at").alias("first_landed_at"))
    return found.select(_KEY, *[f"newest.{name}" for name in _FIELDS], "first_landed_at", *[f"newest.{name}" for name in _ORDER])


def _with_batch(rows: DataFrame, batch: int) -> DataFrame:
    return rows.withColumn("batch", F.lit(batch).cast("long"))


def store_batch(area: Warehouse, lines: DataFrame, batch: int) -> None:
    """Store the latest row of each id of a batch, and its bad lines with their reasons."""
    staged = staging.stage_json_lines(lines, keep_body=True).persist()
    try:
        bad = staged.where(F.col("reason").isNotNull()).select(*staging.LINE_META, "body", "reason")
        area.replace_partition(BAD_PARTS, _with_batch(bad, batch), {"batch": batch})
        complete = require_not_null(staging.good_lines(staged), specs.IMMIGRATION.required)
        fields: list[Column] = [F.col(source).alias(name) for name, source in specs.IMMIGRATION.columns]
        landed = [F.col("landed_at").alias("first_landed_at"), F.col("landed_at").alias("last_landed_at")]
        rows = latest_rows(complete.select(*fields, *landed, "object_key", "line_no"))
        area.replace_partition(PARTS, _with_batch(rows, batch), {"batch": batch})
    finally:
        staged.unpersist()


def merge_batches(area: Warehouse) -> None:
    """Merge stored batches that the current table lacks; both change for readers at once."""
    merged = area.table(MERGED).first()["batch"] if area.exists(MERGED) else -1
    if not area.exists(PARTS):
        return
    new = area.table(PARTS).where(F.col("batch") > merged)
    last = new.agg(F.max("batch")).first()[0]
    if last is None and area.exists(CURRENT):
        return
    rows = new.drop("batch")
    if area.exists(CURRENT):
        rows = area.table(CURRENT).unionByName(rows)
    done = area.spark.createDataFrame([(merged if last is None else last,)], "batch long")
    area.publish_versions([area.write_version(CURRENT, latest_rows(rows))[1], area.write_version(MERGED, done)[1]])


def run_current_arrivals(
    spark: SparkSession, source: str, area: Warehouse, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Process every landed file not yet processed, then bring the current table up to date.

    A run that stopped resumes from its checkpoint; what it had stored but not merged
    is merged now.
    """
    query = (
        line_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(lambda lines, batch: store_batch(area, lines, batch))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    merge_batches(area)
