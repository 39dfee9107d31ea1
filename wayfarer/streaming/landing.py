"""Landing-area monitoring streams: hourly volume per slice and late deliveries.

Both keep exact running aggregates in Spark's checkpointed state store (no
watermark, so late files are still counted) and publish the complete result as
a new table version after every micro-batch; a replayed batch publishes the
same content again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.operators import staging
from wayfarer.streaming.arrivals import line_stream, rows_read
from wayfarer.warehouse import Warehouse

SLICE = r"landing/immigration/([0-9]{4}/[0-9]{2})/"


def hour_start(ts: str) -> Column:
    """Start of the hourly tumbling window holding `ts` (epoch-aligned, so UTC hours)."""
    return F.window(ts, "1 hour").start


def slice_of(key: str = "object_key") -> Column:
    """The 'YYYY/MM' segment of a landed object key."""
    return F.nullif(F.regexp_extract(F.col(key), SLICE, 1), F.lit(""))


def _run_complete(agg: DataFrame, area: Warehouse, table: str, checkpoint: str) -> int:
    query = (
        agg.writeStream.outputMode("complete")
        .foreachBatch(lambda df, _batch_id: area.publish(table, df))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return rows_read(query)


def run_landing_volume(spark: SparkSession, source: str, area: Warehouse, checkpoint: str) -> int:
    """Running lines and bad lines per (hour, slice, file) from the landing stream;
    returns the lines read by this run."""
    lines = line_stream(spark, source)
    staged = staging.stage_json_lines(lines)
    agg = staged.groupBy(
        hour_start("landed_at").alias("window_start"),
        slice_of().alias("slice"),
        "object_key",
    ).agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("reason").isNotNull()).alias("bad_lines"),
    )
    return _run_complete(agg, area, "landing_volume_by_file", checkpoint)


def landing_volume(area: Warehouse) -> DataFrame:
    """Lines, bad lines and files per hour and monthly slice."""
    per_file = area.table("landing_volume_by_file")
    return per_file.groupBy("window_start", "slice").agg(
        F.sum("lines").alias("lines"),
        F.sum("bad_lines").alias("bad_lines"),
        F.count("*").alias("files"),
    )


def run_deliveries(spark: SparkSession, source: str, area: Warehouse, checkpoint: str) -> int:
    """Running line counts per delivery (object_key, landed_at) from the landing
    stream; returns the lines read by this run."""
    agg = line_stream(spark, source).groupBy("object_key", "landed_at").agg(F.count("*").alias("lines"))
    return _run_complete(agg, area, "deliveries", checkpoint)


def late_files(area: Warehouse, days: int = 7) -> DataFrame:
    """Deliveries that landed more than `days` days after their month ended."""
    d = area.table("deliveries")
    ym = slice_of()
    year = F.split(ym, "/")[0].cast("int")
    month = F.split(ym, "/")[1].cast("int")
    slice_month = F.make_date(year, month, F.lit(1))
    due = F.add_months(slice_month, 1)
    # Whole days from midnight UTC of the due date, rounded down.
    days_late = F.floor((F.unix_seconds(F.col("landed_at")) - F.unix_date(due) * 86400) / 86400).cast("int")
    out = d.select(
        "object_key",
        "landed_at",
        slice_month.alias("slice_month"),
        days_late.alias("days_late"),
        "lines",
    )
    return out.where(F.col("days_late") > days)
