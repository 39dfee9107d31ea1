"""Running state over ordered rows, computed in parallel.

A window ordered over a whole table runs in one task.  These helpers split the
order into fixed chunks instead: a window inside each chunk runs in parallel, and
a small table of per-chunk results (one row per chunk) carries state across chunk
boundaries, joined back on the chunk number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK = 8192


def _chunked(df: DataFrame, order: str, chunk: int) -> DataFrame:
    return df.withColumn("_chunk", F.floor(F.col(order) / F.lit(chunk)).cast("long"))


def prefix_sum(
    df: DataFrame, order: str, value: str, out: str, chunk: int = DEFAULT_CHUNK
) -> DataFrame:
    """Add `out` = sum of `value` over all rows strictly before each row by `order`."""
    d = _chunked(df, order, chunk)
    before = Window.partitionBy("_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_within", F.coalesce(F.sum(value).over(before), F.lit(0)))
    totals = d.groupBy("_chunk").agg(F.sum(value).alias("_total"))
    earlier = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_chunk", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset")
    )
    return (
        d.join(offsets, "_chunk", "left")
        .withColumn(out, F.col("_within") + F.coalesce(F.col("_offset"), F.lit(0)))
        .drop("_chunk", "_within", "_offset")
    )


def prefix_last(
    df: DataFrame, order: str, value: str, out: str, chunk: int = DEFAULT_CHUNK
) -> DataFrame:
    """Add `out` = the last non-NULL `value` strictly before each row by `order`."""
    d = _chunked(df, order, chunk)
    before = Window.partitionBy("_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_within", F.last(value, ignorenulls=True).over(before))
    ends = d.groupBy("_chunk").agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.col(order))).alias("_end"))
    earlier = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = ends.select("_chunk", F.last("_end", ignorenulls=True).over(earlier).alias("_carry"))
    return (
        d.join(carry, "_chunk", "left")
        .withColumn(out, F.coalesce(F.col("_within"), F.col("_carry")))
        .drop("_chunk", "_within", "_carry")
    )


def strip_all(text: Column) -> Column:
    """Remove leading and trailing white space (blanks and tabs), not only spaces."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")
