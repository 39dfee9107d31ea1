"""Shards that each hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.ranking import bucket_count, hash_bucket, with_rank
from wayfarer.session import ensure_checkpoint_dir
from wayfarer.sources.tables import read_table


def interleave(
    docs: DataFrame,
    shards: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    stratum_col: str = "source",
    seed: int = 7,
) -> DataFrame:
    """Deal documents to shards so that every shard matches the whole mixture.

    Each source's rows are shuffled by a seeded hash of their id and ranked; a
    row's rank divided by its source's rows is its place between 0 and 1.  Sorted
    by that place, any stretch of rows holds every source in proportion, so the
    order is cut into `shards` stretches whose row counts differ by one at most.

    Rows without a source form a source of their own; a null text has size 16 and
    the checksum of no bytes; repeated rows each get their own slot.  With fewer
    rows than shards some shards stay empty.

    Returns id, size (bytes of text plus 16), text_crc32, law ("rows"), shard,
    slot (from 0 without gaps within the shard), grown_shard (null: another
    number of shards deals all rows anew).
    """
    ensure_checkpoint_dir(docs.sparkSession)
    body = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.concat(F.lit("="), F.col(stratum_col).cast("string")), F.lit("")).alias("stratum"),
        (F.octet_length(body) + 16).cast("long").alias("size"),
        F.crc32(F.encode(body, "UTF-8")).alias("text_crc32"),
        F.xxhash64(F.lit(seed), F.col(id_col)).alias("draw"),
    ).checkpoint()
    total = rows.count()
    buckets = bucket_count(total)
    strata = rows.groupBy("stratum").agg(F.count("*").alias("stratum_rows"))
    tie = ["draw", "id", "text_crc32"]
    ranked = with_rank(rows, ["stratum"], hash_bucket(F.col("draw"), buckets), tie, "rank")
    placed = ranked.join(strata, "stratum").withColumn("place", (F.col("rank") + 0.5) / F.col("stratum_rows"))
    placed = placed.drop("stratum_rows").checkpoint()
    bucket = F.least(F.floor(F.col("place") * buckets), F.lit(buckets - 1)).cast("int")
    ordered = with_rank(placed, [], bucket, ["place", "stratum", *tie], "position")
    # The first position of shard s is the smallest p with p * shards >= s * total.
    first = F.expr(f"(shard * {total}L + {shards - 1}L) div {shards}L")
    return ordered.withColumn("shard", F.expr(f"(position * {shards}L) div {max(total, 1)}L")).select(
        F.col("id").alias(id_col),
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        (F.col("position") - first).cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents dealt to 40 shards, each with the whole mixture of sources."""
    return interleave(read_table(spark, root, "documents", ["doc_id", "text", "source"]), 40)
