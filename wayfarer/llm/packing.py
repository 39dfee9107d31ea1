"""Packing of documents into token sequences of one length."""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.encoding import encoder, tokenizer_file
from wayfarer.llm.ranking import bucket_count, hash_bucket, with_rank
from wayfarer.session import ensure_checkpoint_dir
from wayfarer.sources.tables import read_table

_PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def pack_lengths(histogram: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Pack lengths by shortest-pack-first over their histogram.

    Lengths are placed longest first, each onto the packs that are shortest so
    far, or onto new packs where it fits none.  Packs that hold the same lengths
    are one pattern with a count, so the work grows with the number of lengths,
    not of documents.  Returns each pattern's count and lengths.
    """
    packs: list[tuple[int, int, int, tuple]] = []  # tokens, order made, count, lengths as nested pairs
    made = 0
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if packs and packs[0][0] + length <= capacity:
                tokens, _, count, lengths = heapq.heappop(packs)
            else:
                tokens, count, lengths = 0, left, ()
            used = min(count, left)
            for number, size, held in ((used, tokens + length, (length, lengths)), (count - used, tokens, lengths)):
                if number:
                    made += 1
                    heapq.heappush(packs, (size, made, number, held))
            left -= used
    patterns = []
    for _, _, count, held in sorted(packs, key=lambda pack: pack[1]):
        lengths = []
        while held:
            lengths.append(held[0])
            held = held[1]
        patterns.append((count, lengths[::-1]))
    return patterns


def pattern_slots(patterns: list[tuple[int, list[int]]]) -> dict[int, np.ndarray]:
    """For each length, the first rank, first sequence and offset of its slots, by rank."""
    slots: dict[int, list[tuple[int, int, int]]] = {}
    taken: dict[int, int] = {}
    sequence = 0
    for count, lengths in patterns:
        offset = 0
        for length in lengths:
            slots.setdefault(length, []).append((taken.get(length, 0), sequence, offset))
            taken[length] = taken.get(length, 0) + count
            offset += length
        sequence += count
    return {length: np.array(rows, dtype=np.int64) for length, rows in slots.items()}


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, id_col: str, text_col: str) -> DataFrame:
    """Encode texts, add `end_id`, and cut them into pieces of `capacity` ids and a rest."""

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, found in zip(batch["id"].to_pylist(), encoder(tokenizer).encode(batch["text"])):
                ids = np.append(found, end_id).astype("<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start : start + capacity]
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece), len(ids)))
            columns = zip(*rows) if rows else [[]] * 5
            names = [field.split()[0] for field in _PIECE_SCHEMA.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(pieces, _PIECE_SCHEMA)


def pack(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pack whole documents into sequences of at most `capacity` tokens.

    Each document's ids end with `end_id`; a null text has that id alone.
    Documents longer than a sequence are cut into full sequences and a rest; the
    rests and short documents are packed by their lengths.  Pieces of one length
    are ranked by a hash and take the slots of that length in turn, so only the
    histogram, at most `capacity` numbers, reaches the driver.

    Returns one row per piece: doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset.  Repeated rows are packed each for itself.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    pieces = cut_documents(docs, tokenizer, end_id, capacity, id_col, text_col).checkpoint()
    counts = {row.length: row["count"] for row in pieces.groupBy("length").count().collect()}
    slots = pattern_slots(pack_lengths(counts, capacity))
    rows = pieces.withColumn("draw", F.xxhash64("doc_id", "start", "ids_crc32"))
    bucket = hash_bucket(F.col("draw"), bucket_count(sum(counts.values())))
    ranked = with_rank(rows, ["length"], bucket, ["draw", "doc_id", "start"], "rank").drop("draw")

    def places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = batch["length"].to_numpy(), batch["rank"].to_numpy()
            sequence, offset = np.zeros(len(ranks), np.int64), np.zeros(len(ranks), np.int64)
            for length in np.unique(lengths):
                here, table = np.flatnonzero(lengths == length), slots[int(length)]
                slot = np.searchsorted(table[:, 0], ranks[here], side="right") - 1
                sequence[here] = table[slot, 1] + ranks[here] - table[slot, 0]
                offset[here] = table[slot, 2]
            kept = [field.split()[0] for field in _PIECE_SCHEMA.split(", ")]
            yield pa.RecordBatch.from_arrays(
                [*(batch[name] for name in kept), pa.array(sequence), pa.array(offset)],
                [*kept, "sequence_id", "offset"],
            )

    return ranked.mapInArrow(places, f"{_PIECE_SCHEMA}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    return pack(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0)
