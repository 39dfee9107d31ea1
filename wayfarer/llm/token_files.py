"""Token ids of documents in compressed files with quick access to single documents.

A folder in this format holds two Parquet tables, so any store that Spark writes
to can hold it and a lost executor's output is never half visible:

* `dictionary`: one row with the shared Zstandard dictionary, its hash, and the
  bytes that one id takes.
* `blocks`: documents in ascending order of id, some megabytes a row.  `frames`
  holds the documents' ids, each document compressed for itself with the
  dictionary; `doc_ids`, `frame_ends` and `token_counts` are the offset index,
  which can be read without the frames.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.llm.encoding import encoder, tokenizer_file
from wayfarer.session import run_folder
from wayfarer.sources.tables import read_table

BLOCK_BYTES = 4_000_000

_BLOCK_SCHEMA = (
    "part int, first_token long, dictionary_hash string, frames binary, "
    "doc_ids array<long>, frame_ends array<long>, token_counts array<long>"
)


def id_type(path: str, end_id: int) -> str:
    """The smallest little-endian type that holds every id of a tokenizer."""
    most = max(encoder(path).tokenizer.get_vocab_size(with_added_tokens=True), end_id + 1)
    return "<u2" if most <= 1 << 16 else "<u4"


def train_dictionary(
    docs: DataFrame, tokenizer: str, end_id: int, samples: int = 1000, sample_ids: int = 2048, size: int = 1 << 16
) -> bytes:
    """A Zstandard dictionary for serialised ids, fitted on a bounded sample.

    The sample is the `samples` documents whose hashed ids are smallest, at most
    `sample_ids` ids of each.  Too few or too short documents give an empty
    dictionary, with which frames compress as they would without one.
    """
    chosen = [row.id for row in docs.select("id").orderBy(F.xxhash64("id"), "id").limit(samples).collect()]
    kind = id_type(tokenizer, end_id)

    def serialised(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [found[:sample_ids].astype(kind).tobytes() for found in encoder(tokenizer).encode(batch["text"])]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary())], ["ids"])

    picked = docs.filter(F.col("id").isin(chosen)).limit(samples).select("text")
    rows = [bytes(row.ids) for row in picked.mapInArrow(serialised, "ids binary").collect()]
    try:
        return zstandard.train_dictionary(size, rows, k=512, d=8).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_tokens(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode whole texts, add `end_id` to each, and write them in ascending order of id.

    A null text has the end id alone.  Rows that repeat an id are all written, in
    the order of their texts' hashes; null ids come first.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    content = train_dictionary(rows, tokenizer, end_id)
    digest, kind = hashlib.sha256(content).hexdigest(), id_type(tokenizer, end_id)
    spark.createDataFrame(
        [(digest, bytearray(content), int(kind[-1]))], "dictionary_hash string, content binary, id_bytes int"
    ).coalesce(1).write.parquet(f"{path}/dictionary")

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(content))
        part, first = TaskContext.get().partitionId(), 0
        frames, ids, ends, counts, size = [], [], [], [], 0

        def block() -> pa.RecordBatch:
            columns = [[part], [first], [digest], [b"".join(frames)], [ids], [ends], [counts]]
            many = pa.list_(pa.int64())
            types = [pa.int32(), pa.int64(), pa.string(), pa.binary(), many, many, many]
            names = [field.split()[0] for field in _BLOCK_SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        for batch in batches:
            for doc_id, found in zip(batch["id"].to_pylist(), encoder(tokenizer).encode(batch["text"])):
                frames.append(press.compress(np.append(found, end_id).astype(kind).tobytes()))
                size += len(frames[-1])
                ids.append(doc_id)
                ends.append(size)
                counts.append(len(found) + 1)
                if size >= BLOCK_BYTES:
                    yield block()
                    first += sum(counts)
                    frames, ids, ends, counts, size = [], [], [], [], 0
        if ids:
            yield block()

    tie = F.xxhash64("text")
    ordered = rows.repartitionByRange("id", tie).sortWithinPartitions("id", tie)
    ordered.mapInArrow(blocks, _BLOCK_SCHEMA).write.parquet(f"{path}/blocks")


def read_tokens(spark: SparkSession, path: str, only: list[int] | None = None) -> DataFrame:
    """Read documents back: doc_id, start, n_tokens and ids.

    `start` counts the ids of all documents before it; `ids` holds the ids as
    little-endian unsigned 32-bit integers.  `only` names documents to read: the
    index finds their blocks, and no other document is decompressed.
    """
    dictionary = spark.read.parquet(f"{path}/dictionary").first()
    content, kind = bytes(dictionary.content), f"<u{dictionary.id_bytes}"
    wanted = None if only is None else set(only)
    blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(f"{path}/blocks")
    sizes = blocks.groupBy("part").agg(F.sum(F.expr("aggregate(token_counts, 0L, (a, b) -> a + b)")).alias("tokens"))
    # One row per written partition: a short list, whatever the number of documents.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("part_start"))
    if wanted is not None:
        blocks = blocks.filter(F.arrays_overlap("doc_ids", F.array(*map(F.lit, only)).cast("array<long>")))

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_frame = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content)).decompress
        for batch in batches:
            for row in range(batch.num_rows):
                frames, ids, ends, counts = (
                    batch[name][row].as_py() for name in ("frames", "doc_ids", "frame_ends", "token_counts")
                )
                at = np.cumsum([batch["part_start"][row].as_py() + batch["first_token"][row].as_py(), *counts])
                picked = [i for i, doc_id in enumerate(ids) if wanted is None or doc_id in wanted]
                found = [
                    np.frombuffer(open_frame(frames[ends[i - 1] if i else 0 : ends[i]]), kind).astype("<u4").tobytes()
                    for i in picked
                ]
                columns = [[ids[i] for i in picked], at[picked], [len(x) // 4 for x in found], found]
                types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "start", "n_tokens", "ids"]
                )

    placed = blocks.join(starts, "part").drop("part", "dictionary_hash")
    return placed.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and list what the files hold."""
    docs, path = read_table(spark, root, "documents", ["doc_id", "text"]), run_folder(spark, "tokens")
    write_tokens(docs, path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
