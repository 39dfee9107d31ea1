"""Projection, typing, required columns and de-duplication."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, renames: Iterable[tuple[str, str]]) -> DataFrame:
    """Keep and rename columns: `renames` holds (source, target) pairs, in order."""
    return df.select(*[F.col(f"`{src}`").alias(dst) for src, dst in renames])


def conform(df: DataFrame, types: Iterable[tuple[str, str]]) -> DataFrame:
    """Cast and order columns to fit a target schema, matching by name."""
    return df.select(*[F.col(name).cast(kind).alias(name) for name, kind in types])


def conform_to(df: DataFrame, schema) -> DataFrame:
    """Cast and order columns to fit a StructType (or a table's schema), by name."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def require_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where every listed column is not NULL (NaN counts as a value)."""
    if not columns:
        return df
    cond = F.col(columns[0]).isNotNull()
    for c in columns[1:]:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Remove exact duplicate rows; NULLs compare equal."""
    return df.dropDuplicates()


def distinct_rows_of(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """`columns` of every row of `df` that is left when exact duplicate rows are removed.

    Rows are compared on all their fields, NULLs equal, by a 128-bit hash of them, so
    that neither the memory nor the shuffle of the comparison grows with fields that
    nobody reads afterwards.
    """
    # The flags keep apart rows that have the same values in different fields.
    fields = [part for c in df.columns for part in (F.col(f"`{c}`"), F.col(f"`{c}`").isNull())]
    halves = [F.xxhash64(F.lit(half), *fields).alias(f"_row_{half}") for half in (0, 1)]
    return df.select(*halves, *columns).distinct().select(*columns)


def select_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct rows over `columns`; this is not one row per key."""
    return df.select(*columns).distinct()


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first `n` rows: any `n` rows, or the first by `order_by` (a total order
    makes the preview repeatable)."""
    return df.orderBy(*order_by).limit(n) if order_by else df.limit(n)
