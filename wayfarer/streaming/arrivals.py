"""Incremental loading of landed arrival lines into the fact and visa tables.

Each micro-batch is staged line by line; bad lines go to a quarantine table and
never load.  New fact and visa rows are appended only when no equal row (all
columns, NULLs equal) is already stored, so repeated lines, re-delivered files
and a batch replayed after a failure add nothing twice, and the tables after the
stream equal the batch result for any split of the input.  The stream's
checkpoint records which files were processed, so a restart resumes where it
stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer import specs
from wayfarer.operators import staging, star
from wayfarer.operators.joins import null_safe_anti_join
from wayfarer.warehouse import Warehouse

FACT_TABLE = "immigration"
VISA_TABLE = "visa_details"
QUARANTINE_TABLE = "quarantine"
QUARANTINE_SCHEMA = "object_key string, line_no bigint, landed_at timestamp, body string, reason string"


def single_file_glob(path: str) -> str:
    """A glob matching exactly `path`, for stream sources that need a pattern."""
    return f"{path[:-1]}[{path[-1]}]"


def line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed lines (object_key, line_no, body, landed_at) as a stream of Parquet files.

    Files are found at any depth under `path`, as a landing area nests them by
    month.
    """
    reader = spark.readStream.schema(staging.LINE_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def landed_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed JSON-lines files under `path` as a stream of (object_key, line_no, body,
    landed_at) rows: each new file is read whole by one task and split into
    numbered lines; landed_at is the file's modification time."""
    reader = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(path).select(
        F.col("_metadata.file_path").alias("object_key"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.regexp_replace("value", r"\r?\n$", "").alias("text"),
    )
    lines = files.select(
        "object_key", "landed_at", F.posexplode(F.split("text", r"\r?\n")).alias("pos", "body")
    )
    return lines.select("object_key", (F.col("pos") + 1).cast("bigint").alias("line_no"), "body", "landed_at")


def _ensure(area: Warehouse, table: str, schema: str, partition_by=()) -> None:
    if not area.exists(table):
        empty = area.spark.createDataFrame([], schema)
        area.publish(table, empty, partition_by=partition_by)


def ensure_tables(area: Warehouse) -> None:
    """Create the empty target tables on the first run."""
    _ensure(area, FACT_TABLE, specs.STAR_SCHEMAS["immigration"], ("year", "month"))
    _ensure(area, VISA_TABLE, specs.STAR_SCHEMAS["visa_details"])
    _ensure(area, QUARANTINE_TABLE, QUARANTINE_SCHEMA)


def _stored_months(stored: DataFrame, months: list) -> DataFrame:
    """Stored fact rows of the given (year, month) values, NULLs included; the
    filter is on the partition columns, so only those partitions are read."""
    cond = F.lit(False)
    for r in months:
        y = F.col("year").isNull() if r["year"] is None else F.col("year") == r["year"]
        m = F.col("month").isNull() if r["month"] is None else F.col("month") == r["month"]
        cond = cond | (y & m)
    return stored.where(cond)


def load_batch(area: Warehouse, lines: DataFrame) -> None:
    """Stage one batch of lines and append what is new to fact, visa and quarantine."""
    staged = staging.stage_json_lines(lines, keep_body=True).persist()
    try:
        good = staging.good_lines(staged.drop("body"))
        fact_rows = star.build_immigration(good)
        # Months present in the batch: at most one row per calendar month.  This query scans
        # the batch once and so fills the cache; the joins below scan it on both sides, and as
        # the first to run they would parse every line once for each side.
        months = fact_rows.select("year", "month").distinct().collect()

        bad = staged.where(F.col("reason").isNotNull()).select(
            "object_key", "line_no", "landed_at", "body", "reason"
        )
        # Compare with stored lines of the batch's files only, not all history.
        stored_bad = area.table(QUARANTINE_TABLE).join(
            bad.select("object_key").distinct(), "object_key", "left_semi"
        )
        area.append(QUARANTINE_TABLE, null_safe_anti_join(bad, stored_bad))

        if months:
            stored = _stored_months(area.table(FACT_TABLE), months).select(*fact_rows.columns)
            area.append(FACT_TABLE, null_safe_anti_join(fact_rows, stored))

        visa_rows = star.build_visa_details(good)
        stored_visa = area.table(VISA_TABLE).join(
            visa_rows.select("visa_id").distinct(), "visa_id", "left_semi"
        )
        area.append(VISA_TABLE, null_safe_anti_join(visa_rows, stored_visa))
    finally:
        staged.unpersist()


def rows_read(query) -> int:
    """Source rows of a finished query's micro-batches (from its recent progress)."""
    return sum(int(p["numInputRows"]) for p in query.recentProgress)


def run_arrivals_stream(
    spark: SparkSession,
    source: str,
    area: Warehouse,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    files: bool = False,
) -> int:
    """Process every landed file not yet processed, then stop (availableNow).

    `source` holds Parquet files of landed lines, or with `files` the landed
    JSON-lines files themselves.  Returns the number of source rows read by this
    run (landed lines, or whole files for the file source); a run after a
    restart reads only files the checkpoint has not seen.
    """
    ensure_tables(area)
    stream = (landed_file_stream if files else line_stream)(spark, source, max_files_per_trigger)
    query = (
        stream
        .writeStream.foreachBatch(lambda df, _batch_id: load_batch(area, df))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return rows_read(query)


def fact_table(area: Warehouse) -> DataFrame:
    return area.table(FACT_TABLE).select(*specs.IMMIGRATION.output_names)


def visa_table(area: Warehouse) -> DataFrame:
    return area.table(VISA_TABLE)
