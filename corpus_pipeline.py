"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of (spark, docs, sf_dir) over all documents that the one
before it kept.  `run` writes every stage's result as Parquet and reads it again,
so a stage that fails can start from the result before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.encoding import tokenizer_file
from wayfarer.llm.exact_copies import drop_copies
from wayfarer.llm.line_quality import clean_documents
from wayfarer.llm.mixing import balanced
from wayfarer.llm.near_copies import MAX_BROADCAST_IDS, near_copies
from wayfarer.llm.packing import pack
from wayfarer.session import bounded_broadcast, run_folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are not prose, and the failing lines of the others."""
    return clean_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text, the one with the smallest id."""
    return drop_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id."""
    later = near_copies(docs).filter("component_id < doc_id").select("doc_id")
    # The texts stay where they are as long as the ids of all copies can be sent to them.
    later = bounded_broadcast(later, MAX_BROADCAST_IDS, docs.count())
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that sources, languages and forms of text are balanced."""
    left_out = balanced(docs).filter("NOT kept").select("doc_id")
    return docs.join(left_out, "doc_id", "left_anti").select(*docs.columns)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 1024."""
    return pack(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near-copy join", near_dedup),
    ("mixture", mixture),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
