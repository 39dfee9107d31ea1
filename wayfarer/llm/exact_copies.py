"""Exact de-duplication of documents by content hash, with byte comparison."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.text import ascii_lower
from wayfarer.session import ensure_checkpoint_dir
from wayfarer.sources.tables import read_table


def leading_128_bits(sha256_hex: Column) -> Column:
    return F.unhex(F.substring(sha256_hex, 1, 32))


def find_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "smallest",
    normalise: Callable[[Column], Column] = ascii_lower,
    content_hash: Callable[[Column], Column] = leading_128_bits,
) -> DataFrame:
    """Say of every document which of its equals stays.

    Texts are equal when their normalised bytes are; a null text counts as
    empty.  Rows are grouped by a 128-bit hash of the text, and the texts inside
    a group are compared byte by byte, so two texts that share a hash stay apart.
    `keep` names the id that stays: "smallest" or "largest" (null only where a
    group has no other id).  A row repeated with the same id counts in the size
    of its group and is kept like the row it repeats.

    Returns one row per input row: id, keep_id, group_size, kept, text_sha256.
    Other columns of `docs` are not read.

    Copies combine before the shuffle, so a group holding a third of all rows
    costs one text per task.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = docs.select(
        F.col(id_col).alias("id"), normalise(F.coalesce(F.col(text_col), F.lit(""))).alias("body")
    ).withColumn("sha", F.sha2("body", 256))
    rows = texts.withColumn("hash", content_hash(F.col("sha")))
    variants = rows.groupBy("hash", "body").agg(best("id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = (
        variants.groupBy("hash")
        .agg(
            F.count("*").alias("texts"),
            F.first("keep_id").alias("keep_id"),
            F.first("group_size").alias("group_size"),
        )
        .checkpoint()
    )
    clear = groups.filter("texts = 1").drop("texts")
    found = rows.select("id", "sha", "hash").join(clear, "hash")
    clashing = groups.filter("texts > 1").select("hash")
    if not clashing.isEmpty():
        apart = rows.join(clashing, "hash", "left_semi")
        by_text = apart.groupBy("hash", "body").agg(
            best("id").alias("keep_id"), F.count("*").alias("group_size")
        )
        found = found.unionByName(
            apart.join(by_text, ["hash", "body"]).select("id", "sha", "hash", "keep_id", "group_size")
        )
    return found.select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """The documents without their exact copies, all columns kept.

    Of rows that repeat an id and its text, one stays.
    """
    rows = docs.select(
        F.struct("*").alias("doc"),
        F.xxhash64(F.col(id_col)).alias("id"),
        F.sha2(ascii_lower(F.coalesce(F.col(text_col), F.lit(""))), 256).alias("sha"),
    )
    stay = find_copies(docs, id_col, text_col, keep).filter("kept")
    stay = stay.select(F.xxhash64(F.col(id_col)).alias("id"), F.col("text_sha256").alias("sha"))
    return rows.join(stay, ["id", "sha"], "left_semi").dropDuplicates(["id", "sha"]).select("doc.*")


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one of its equal texts that stays, the largest id."""
    return find_copies(read_table(spark, root, "documents", ["doc_id", "text"]), keep="largest")
