"""CSV extracts, JSON-lines folders and SAS-free file helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def string_schema(names) -> StructType:
    return StructType([StructField(n, StringType(), True) for n in names])


def read_csv(spark: SparkSession, path: str, columns, sep: str = ",") -> DataFrame:
    """Read a CSV extract with a header; every listed column is text (no inference).

    `columns` names the header fields, spaces and hyphens included, in file order.
    """
    return (
        spark.read.schema(string_schema(columns))
        .option("header", "true")
        .option("sep", sep)
        .option("enforceSchema", "false")
        .csv(path)
    )


def read_json_lines(spark: SparkSession, path: str, schema, strict: bool = True) -> DataFrame:
    """Read a JSON-lines folder with an explicit schema; malformed lines fail the read."""
    reader = spark.read.schema(schema)
    if strict:
        reader = reader.option("mode", "FAILFAST")
    return reader.json(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write a new JSON-lines folder; NULL fields are left out of each line."""
    df.write.mode("errorifexists").json(path)


def read_landed_lines(spark: SparkSession, path: str) -> DataFrame:
    """JSON-lines files under `path` as (object_key, line_no, body, landed_at) rows.

    Each file is read whole by one task and split into numbered lines; the object
    key is the file's path and landed_at its modification time.  An empty last
    line after the final newline is not a line.
    """
    files = (
        spark.read.option("recursiveFileLookup", "true")
        .text(path, wholetext=True)
        .select(
            F.col("_metadata.file_path").alias("object_key"),
            F.col("_metadata.file_modification_time").alias("landed_at"),
            F.regexp_replace("value", r"\r?\n$", "").alias("text"),
        )
    )
    lines = files.select(
        "object_key", "landed_at", F.posexplode(F.split("text", r"\r?\n")).alias("pos", "body")
    )
    return lines.select(
        "object_key", (F.col("pos") + 1).cast("bigint").alias("line_no"), "body", "landed_at"
    )


def render_prefix(template: str, **context) -> str:
    """A dated folder from a template such as 'landing/immigration/{year}/{month:02}/'."""
    return template.format(**context)
