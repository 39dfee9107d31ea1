"""Parquet tables of a data folder, read with only the columns a job needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns=None) -> DataFrame:
    """Read table `name` under `root`; project `columns` at the scan when given."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def read_arrival_records(spark: SparkSession, root: str, columns=None) -> DataFrame:
    return read_table(spark, root, "arrival_records", columns)


def read_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_lines", ["object_key", "line_no", "body", "landed_at"])


def read_city_temperatures(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "city_temperatures")


def read_city_demographics(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "city_demographics")


def read_label_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "label_lines", ["line_no", "line"])
