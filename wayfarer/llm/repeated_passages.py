"""Removal of long passages that an earlier document already has.

A passage repeats where a window of words occurs again.  Every window contains a
whole block of half its size that starts at a multiple of that size, so:

1. The blocks at fixed places of all documents are the index.  Every rolling
   window of a block's size probes it; both meet in a slice of the hash space.
2. A hit is extended to all full windows around it, and their 128-bit hashes compared: the
   smallest document that has a window keeps it, and later ones lose its words.
   Windows in a row give the maximal repeats.

Hashes and places travel packed in arrays, one row for many words.  What a slice finds
goes to groups of documents, not to each document, so the rows that slices send do not
multiply with their number.  What a batch of documents can settle by itself, such as a
passage that most of them quote, is not gathered with the rest, so no slice grows with
the copies of a passage.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.shingles import text_slices, window_hashes, window_hashes_at, word_hashes
from wayfarer.sources.tables import read_table

# Bytes of text whose words meet in one slice of the hash space, about.
SLICE_BYTES = 16_000_000
# Bytes of text whose words a task holds at once, about.
TEXT_AT_ONCE = 6_000_000
# Occurrences in a batch from which a probe is settled there.
OFTEN = 8
# Groups of documents that found places are sent to.
DOCUMENT_GROUPS = 256
# Found places that a task holds before it sends them.
PLACES_AT_ONCE = 4_000_000

_PACKED = "slice int, settled boolean, ids binary, counts binary, hashes binary, places binary"
_PLACES = "id long, places binary"


def _pack(slices: int, settled: bool, hashes: np.ndarray, ids: np.ndarray, places: np.ndarray, kind: str | None) -> pa.RecordBatch:
    """Deal entries, in order of document and place, to slices of the hash space.

    Hashes have 64 bits, or 128 in two columns; without a kind they are left out.
    """
    first = hashes if hashes.ndim == 1 else hashes[:, 0]
    which = ((first >> np.uint64(32)) % np.uint64(slices)).astype(np.int64)
    order = np.argsort(which, kind="stable")
    bounds = np.searchsorted(which[order], np.arange(slices + 1))
    press = zstandard.ZstdCompressor(level=1).compress
    rows = []
    for number in np.flatnonzero(np.diff(bounds)):
        part = order[bounds[number] : bounds[number + 1]]
        new = np.flatnonzero(np.diff(ids[part], prepend=ids[part[0]] - 1))
        steps = np.diff(places[part].astype(np.uint32), prepend=np.uint32(0))
        counts = np.diff(np.append(new, len(part))).astype(np.uint32)
        held = hashes[part].astype(kind).tobytes() if kind else b""
        rows.append((number, settled, ids[part][new].tobytes(), counts.tobytes(), held, press(steps)))
    columns = [*zip(*rows)] if rows else [[]] * 6
    types = [pa.int32(), pa.bool_(), pa.binary(), pa.binary(), pa.binary(), pa.binary()]
    names = [field.split()[0] for field in _PACKED.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def _unpack(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """Document ids and places of a packed row."""
    ids = np.repeat(np.frombuffer(row["ids"], np.int64), np.frombuffer(row["counts"], np.uint32))
    steps = np.frombuffer(zstandard.decompress(row["places"]), np.uint32)
    return ids, np.cumsum(steps, dtype=np.uint32)


def _unpack_hashes(row: dict, kind: str, count: int) -> np.ndarray:
    hashes = np.frombuffer(row["hashes"], kind)
    return hashes if len(hashes) == count else hashes.reshape(count, 2)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for number in range(batch.num_rows):
            yield {name: batch[name][number].as_py() for name in batch.schema.names}


def _runs(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order that sorts hashes, where each run of equals starts, and the runs' lengths."""
    if hashes.ndim == 1:
        order = np.argsort(hashes, kind="stable")
        changes = np.diff(hashes[order]) != 0
    else:
        order = np.argsort(hashes[:, 0], kind="stable")
        first, second = (np.diff(column[order]) != 0 for column in hashes.T)
        if (second & ~first).any():  # half of a hash met by chance
            order = np.lexsort((hashes[:, 1], hashes[:, 0]))
            first, second = (np.diff(column[order]) != 0 for column in hashes.T)
        changes = first | second
    starts = np.flatnonzero(np.concatenate([[True], changes])) if len(order) else np.zeros(0, int)
    return order, starts, np.diff(np.append(starts, len(order)))


def _anchored(hashes: np.ndarray, places: np.ndarray, block: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Which entries occur `least` times with one at a block's place; one such entry of each."""
    order, starts, lengths = _runs(hashes)
    if not len(order):
        return np.zeros(0, bool), np.zeros(0, int)
    fixed = places[order] % block == 0
    first = np.minimum.reduceat(np.where(fixed, np.arange(len(order)), len(order)), starts)
    found = (lengths >= least) & (first < len(order))
    hit = np.zeros(len(order), bool)
    hit[order] = np.repeat(found, lengths)
    return hit, order[first[found]]


def _later(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which entries have an equal in a document with a smaller id."""
    order, starts, lengths = _runs(hashes)
    later = np.zeros(len(order), bool)
    if len(order):
        later[order] = ids[order] > np.repeat(np.minimum.reduceat(ids[order], starts), lengths)
    return later


def _to_groups(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """Deal found places to groups of documents."""
    ids, places = (np.concatenate(column) for column in zip(*found))
    order = np.lexsort((places, ids))
    ids, places = ids[order], places[order]
    spread = ids.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return _pack(DOCUMENT_GROUPS, True, spread, ids, places, None)


def _by_document(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each document of the groups, with all its places."""
    for _, rows in groupby(_rows(batches), key=lambda row: row["slice"]):
        ids, places = (np.concatenate(column) for column in zip(*map(_unpack, rows)))
        order = np.argsort(ids, kind="stable")
        ids, places = ids[order], places[order]
        starts = np.flatnonzero(np.diff(ids, prepend=ids[0] - 1))
        for at in range(0, len(starts), 50_000):
            part = starts[at : at + 50_000]
            end = starts[at + 50_000] if at + 50_000 < len(starts) else len(ids)
            offsets = np.append(part - part[0], end - part[0]).astype(np.int32) * 4
            data = pa.py_buffer(places[part[0] : end].tobytes())
            packed = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(offsets), data])
            yield pa.RecordBatch.from_arrays([pa.array(ids[part]), packed], ["id", "places"])


def _gather(packed: DataFrame, kind: str, choose) -> DataFrame:
    """Bring each slice together and list the places that `choose` finds, by document."""

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, found, waiting = None, [], [], 0

        def settle() -> tuple[np.ndarray, np.ndarray]:
            hashes, ids, places = (np.concatenate(column) for column in zip(*held))
            chosen = choose(hashes, ids, places)
            return ids[chosen], places[chosen]

        for row in _rows(batches):
            ids, places = _unpack(row)
            more = []
            if row["settled"]:
                more = [(ids, places)]
            else:
                if row["slice"] != current and held:
                    more, held = [settle()], []
                current = row["slice"]
                held.append((_unpack_hashes(row, kind, len(ids)), ids, places))
            found += more
            waiting += sum(len(ids) for ids, _ in more)
            if waiting > PLACES_AT_ONCE:
                yield _to_groups(found)
                found, waiting = [], 0
        if held:
            found.append(settle())
        if found:
            yield _to_groups(found)

    def together(rows: DataFrame) -> DataFrame:
        return rows.repartition("slice").sortWithinPartitions("slice")

    return together(together(packed).mapInArrow(gather, _PACKED)).mapInArrow(_by_document, _PLACES)


def _joined(places: bytes | None) -> np.ndarray:
    return np.frombuffer(places or b"", np.uint32).astype(np.int64)


def _around(places: np.ndarray, before: int, after: int, length: int) -> np.ndarray:
    """Mark what lies from `before` in front of a place to `after` behind it."""
    edges = np.zeros(length + 1, np.int64)
    np.add.at(edges, np.clip(places - before, 0, length), 1)
    np.add.at(edges, np.clip(places + after, 0, length), -1)
    return np.cumsum(edges[:-1]) > 0


def drop_repeats(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove the words of every window that also starts in a document with a smaller id.

    Words are runs without white space, compared unchanged.  Windows are judged on
    the input, not on what is left of it, and repeats within one document stay.

    Returns id, n_words, n_removed and kept_text, the words left with one space
    between them.  A null text has no words.  Ids are whole numbers; rows with the
    same id count as one document for the comparison, and rows without one keep
    all their words.
    """
    block = (window + 1) // 2
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = max(1, round(total / SLICE_BYTES))

    def probe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", TEXT_AT_ONCE):
                words, bounds = word_hashes(part["text"], lower=False)
                counts = np.diff(bounds)
                hashes = window_hashes(words, block)
                ids = np.repeat(part["id"].to_numpy(), counts)[: len(hashes)]
                places = (np.arange(len(words)) - np.repeat(bounds[:-1], counts))[: len(hashes)]
                lengths = np.repeat(counts, counts)[: len(hashes)]
                whole = (places + block <= lengths) & (lengths >= window)
                hashes, ids, places = hashes[whole], ids[whole], places[whole]
                often, one = _anchored(hashes, places, block, OFTEN)
                yield _pack(slices, True, hashes[often], ids[often], places[often], "<u4")
                often[one] = False  # one of each also meets those of other batches
                yield _pack(slices, False, hashes[~often], ids[~often], places[~often], "<u4")

    def extend(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.filter(batch["places"].is_valid()), "text", TEXT_AT_ONCE):
                words, bounds = word_hashes(part["text"], lower=False)
                windows = window_hashes(words, window)
                found = [(np.zeros((0, 2), np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
                columns = zip(part["id"].to_pylist(), part["places"].to_pylist(), bounds, bounds[1:])
                for doc_id, places, start, end in columns:
                    count = end - start - window + 1
                    if count > 0:
                        near = np.flatnonzero(_around(_joined(places), window - block, 1, count))
                        other = window_hashes_at(words, start + near, window)
                        hashes = np.column_stack([windows[start + near], other])
                        found.append((hashes, np.full(len(near), doc_id), near))
                hashes, ids, places = (np.concatenate(column) for column in zip(*found))
                later = _later(hashes, ids)
                yield _pack(slices, True, hashes[later], ids[later], places[later], "<u8")
                yield _pack(slices, False, hashes[~later], ids[~later], places[~later], "<u8")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", TEXT_AT_ONCE):
                totals, removed, kept = [], [], []
                for text, places in zip(part["text"].to_pylist(), part["places"].to_pylist()):
                    words = (text or "").encode().split()
                    totals.append(len(words))
                    if places:
                        stays = ~_around(_joined(places), 0, window, len(words))
                        words = [word for word, stay in zip(words, stays.tolist()) if stay]
                    removed.append(totals[-1] - len(words))
                    kept.append(b" ".join(words).decode())
                columns = [part["id"], pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "n_removed", "kept_text"])

    known = rows.filter("id IS NOT NULL")
    hits = _gather(known.mapInArrow(probe, _PACKED), "<u4", lambda h, i, p: _anchored(h, p, block, 2)[0])
    # Both joins below are left joins of the same rows, so that their texts are shuffled once.
    windows = rows.join(hits, "id", "left").mapInArrow(extend, _PACKED)
    repeats = _gather(windows, "<u8", lambda h, i, p: _later(h, i))
    result = rows.join(repeats, "id", "left").mapInArrow(cut, "id long, n_words long, n_removed long, kept_text string")
    return result.withColumnRenamed("id", id_col)


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document's words, how many an earlier document has, and a hash of the rest."""
    found = drop_repeats(read_table(spark, root, "documents", ["doc_id", "text"]))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
