"""Shared inputs of the jobs: staged arrivals and the star tables, built from raw tables.

Each helper reads only the columns it needs, so Parquet scans are pruned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfarer import specs
from wayfarer.operators import staging, star
from wayfarer.sources import tables

ARRIVAL_SOURCE_FIELDS = [src for src, _ in specs.ARRIVAL_RENAMES]


def staged_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Typed staging arrivals from the decoded arrival records."""
    records = tables.read_arrival_records(spark, root, ARRIVAL_SOURCE_FIELDS)
    return staging.stage_arrival_records(records)


def fact(spark: SparkSession, root: str) -> DataFrame:
    """The arrivals fact table."""
    return star.build_immigration(staged_arrivals(spark, root))


def visa(spark: SparkSession, root: str) -> DataFrame:
    """The visa details dimension."""
    return star.build_visa_details(staged_arrivals(spark, root))


def fact_and_visa(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Fact and visa tables built from the same staged arrivals."""
    return star.fact_and_visa(staged_arrivals(spark, root))


def temperature(spark: SparkSession, root: str) -> DataFrame:
    """The temperature dimension."""
    raw = tables.read_city_temperatures(spark, root)
    return star.build_temperature(staging.stage_temperatures(staging.project_temperatures(raw)))


def demographics(spark: SparkSession, root: str) -> DataFrame:
    """The demographics dimension."""
    raw = tables.read_city_demographics(spark, root)
    return star.build_demographics(staging.stage_demographics(staging.project_demographics(raw)))
