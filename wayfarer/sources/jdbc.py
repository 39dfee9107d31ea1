"""Delivery of the star tables to an external SQL database, and read-back for checks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def publish_jdbc(
    tables: Mapping[str, DataFrame],
    url: str,
    properties: Mapping[str, str],
    mode: str = "overwrite",
    num_partitions: int | None = None,
) -> None:
    """Write each DataFrame to the database table of its name.

    With mode 'overwrite' the target is truncated, keeping its DDL and grants.
    Each task writes its own partition over its own connection; `num_partitions`
    caps the concurrent connections.
    """
    for name, df in tables.items():
        out = df.coalesce(num_partitions) if num_partitions else df
        props = dict(properties)
        if mode == "overwrite":
            props.setdefault("truncate", "true")
        out.write.jdbc(url, name, mode=mode, properties=props)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str],
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a table back, split into ranges of a numeric column when one is given."""
    if partition_column:
        return spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower,
            upperBound=upper,
            numPartitions=num_partitions,
            properties=dict(properties),
        )
    return spark.read.jdbc(url, table, properties=dict(properties))
