"""Data-quality checks: NULL keys, duplicate keys and unmatched links."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class LoadRejected(ValueError):
    """A load failed a check; the target table was left as it was."""


def count_nulls(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """One row with the NULL count of every listed column, in a single scan."""
    cols = list(columns)
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])


def null_key_report(
    spark: SparkSession, targets: Iterable[tuple[str, DataFrame, str]], expected: int = 0
) -> DataFrame:
    """(table_name, column_name, actual, expected, passed) for each (name, df, key).

    `actual` is the number of rows whose key column is NULL.  An empty table
    passes.
    """
    parts = []
    for name, df, key in targets:
        parts.append(
            df.agg(F.count_if(F.col(key).isNull()).alias("actual")).select(
                F.lit(name).alias("table_name"),
                F.lit(key).alias("column_name"),
                F.col("actual"),
                F.lit(expected).cast("bigint").alias("expected"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("actual") == F.col("expected"))


def enforce_not_null(df: DataFrame, columns: Iterable[str], what: str = "load") -> None:
    """Raise LoadRejected when any listed column holds a NULL."""
    cols = list(columns)
    if not cols:
        return
    counts = count_nulls(df, cols).first().asDict()
    bad = {c: n for c, n in counts.items() if n}
    if bad:
        raise LoadRejected(f"{what}: NULL values in required columns {bad}")


def audit_primary_key(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values held by two or more rows, as text, with their row counts."""
    counts = df.groupBy(key).agg(F.count("*").alias("row_count")).where(F.col("row_count") > 1)
    return counts.select(
        F.lit(table_name).alias("table_name"),
        F.col(key).cast("string").alias("key_value"),
        "row_count",
    )


def audit_links(child: DataFrame, parent: DataFrame, on) -> DataFrame:
    """Rows of `child` with no matching row in `parent`."""
    return child.join(parent, on, "left_anti")


def check_scalar(
    spark: SparkSession,
    template: str,
    targets: Iterable[tuple[str, str]],
    expected,
) -> DataFrame:
    """Run a one-value SQL check per (table, column) target and compare it.

    `template` names the target with parameter markers, for example
    'SELECT count(*) FROM IDENTIFIER(:table) WHERE IDENTIFIER(:column) IS NULL',
    so names are bound, never pasted into the SQL text.  Returns
    (table_name, column_name, actual, expected, passed); `gate` raises on a
    failure.
    """
    parts = []
    for table, column in targets:
        result = spark.sql(template, args={"table": table, "column": column})
        parts.append(
            result.select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.col(result.columns[0]).cast("bigint").alias("actual"),
                F.lit(expected).cast("bigint").alias("expected"),
            ).limit(1)
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("actual") == F.col("expected"))


def gate(report: DataFrame) -> None:
    """Raise LoadRejected at the first failed check of a report."""
    failed = report.where(~F.col("passed")).limit(1).collect()
    if failed:
        raise LoadRejected(f"check failed: {failed[0].asDict()}")
