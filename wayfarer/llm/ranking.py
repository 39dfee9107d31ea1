"""Exact ranks within groups of any size, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows that one window of a ranking sorts, on average.
ROWS_PER_BUCKET = 20_000


def bucket_count(rows: int) -> int:
    return max(1, -(-rows // ROWS_PER_BUCKET))


def hash_bucket(key: Column, buckets: int) -> Column:
    """Bucket of a 64-bit hash, such that buckets follow the order of the hash."""
    unit = F.shiftrightunsigned(key, 11) * F.lit(2.0**-53)
    above = F.when(key < 0, unit - 0.5).otherwise(unit + 0.5)
    return F.least(F.floor(above * buckets), F.lit(buckets - 1)).cast("int")


def with_rank(rows: DataFrame, groups: list[str], bucket: Column, order: list[str], name: str) -> DataFrame:
    """Add `name`, each row's rank from 0 within its group in the order given.

    `bucket` must rise with `order`.  Rows are sorted within one bucket of one
    group only; the rows of earlier buckets are counted, so that a group holding
    a third of all rows spreads over as many tasks as it has buckets.  `rows` is
    read twice and should be cheap to read.
    """
    keyed = rows.withColumn("_bucket", bucket)
    counts = keyed.groupBy(*groups, "_bucket").agg(F.count("*").alias("_rows"))
    earlier = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        *groups, "_bucket", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start")
    )
    inside = Window.partitionBy(*groups, "_bucket").orderBy(*order)
    return (
        keyed.withColumn("_inside", F.row_number().over(inside))
        .join(starts, [*groups, "_bucket"])
        .withColumn(name, F.col("_start") + F.col("_inside") - 1)
        .drop("_bucket", "_inside", "_start")
    )
