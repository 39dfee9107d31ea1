"""The documents that match a text best, found without scoring them all.

Documents are scored as BM25 does, in whole numbers: rare terms weigh more, repeats of
a term count less and less, and long documents need more of them.

1. Blocks of documents become posting lists: for each term of the queries, the documents
   that hold it and what it adds to their scores.
2. Each list has a sparse table, which gives the largest entry of any stretch of
   documents in two look-ups.  The sum of these over a query's terms is a bound that no
   document of the stretch exceeds.
3. A query starts with the whole block as one interval.  The intervals with the highest
   bounds are split first, at the document where the largest entry lies, which is then
   scored.  What is bounded below the worst of the best documents so far is left.

A task carries its best documents from block to block, so later blocks are cut early.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.llm.shingles import numbered_words, text_slices
from wayfarer.session import run_folder
from wayfarer.sources.tables import read_table

# Different terms of the queries that are searched for at once, about.
TERMS_AT_ONCE = 100_000
# Postings that one block of documents holds, about.
POSTINGS_AT_ONCE = 1_000_000

# Terms are runs of digits, letters and all characters beyond ASCII; A to Z are lowered.
_TERM_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
_INDEX = "ids binary, lengths binary, counts binary, docs binary, times binary, n_docs long, n_terms long"


def terms_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The terms of texts, as `numbered_words` gives words."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    plain = (texts.buffers()[2] or pa.py_buffer(b"")).to_pybytes()[offsets[0] : offsets[-1]].translate(_TERM_BYTES)
    moved = pa.py_buffer((offsets - offsets[0]).tobytes())
    return numbered_words(pa.Array.from_buffers(pa.large_string(), len(texts), [None, moved, pa.py_buffer(plain)]))


class Queries(NamedTuple):
    """Some queries: their ids, all their different terms, and each query's terms with
    the number of times it has them."""

    ids: list
    terms: list[str]
    query: np.ndarray
    term: np.ndarray
    times: np.ndarray


def _query_block(ids: list, texts: list[str]) -> Queries:
    places, bounds, terms = terms_of(pa.array(texts, pa.string()))
    owner = np.repeat(np.arange(len(ids)), np.diff(bounds))
    pairs, times = np.unique(owner * max(1, len(terms)) + places, return_counts=True)
    return Queries(ids, terms.to_pylist(), *np.divmod(pairs, max(1, len(terms))), times)


def query_blocks(queries: DataFrame, id_col: str, text_col: str) -> Iterator[Queries]:
    """Deal queries into blocks of bounded size."""
    ids, texts, size = [], [], 0
    for row in queries.select(id_col, text_col).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1] or "")
        size += len(texts[-1]) // 4 + 1
        if size >= TERMS_AT_ONCE:
            yield _query_block(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield _query_block(ids, texts)


def build_index(docs: DataFrame, terms: list[str], folder: str) -> DataFrame:
    """Write the posting lists of `terms` in documents (id, text), some megabytes of text a row."""

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = pa.array(terms, pa.large_string())
        for batch in batches:
            for part in text_slices(batch, "text"):
                places, bounds, found = terms_of(part["text"])
                lengths = np.diff(bounds)
                number = pc.fill_null(pc.index_in(found, wanted), -1).to_numpy().astype(np.int64)[places]
                owner = np.repeat(np.arange(len(lengths)), lengths)[number >= 0]
                pairs, times = np.unique(number[number >= 0] * len(lengths) + owner, return_counts=True)
                term, doc = np.divmod(pairs, len(lengths))
                columns = [
                    part["id"].to_numpy(),
                    lengths.astype(np.int32),
                    np.bincount(term, minlength=len(terms)).astype(np.int32),
                    doc.astype(np.int32),
                    times.astype(np.int32),
                ]
                packed = [pa.array([column.tobytes()], pa.binary()) for column in columns]
                totals = [pa.array([int((lengths > 0).sum())]), pa.array([int(lengths.sum())])]
                yield pa.RecordBatch.from_arrays(packed + totals, [f.split()[0] for f in _INDEX.split(", ")])

    docs.mapInArrow(index, _INDEX).write.parquet(folder)
    return docs.sparkSession.read.schema(_INDEX).parquet(folder)


def _holders(index: DataFrame, terms: int) -> np.ndarray:
    """How many documents hold each term."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            for counts in batch["counts"].to_pylist():
                total += np.frombuffer(counts, np.int32)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "docs"])

    sums = index.select("counts").mapInArrow(add, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs"))
    holders = np.zeros(terms, np.int64)
    for row in sums.collect():  # one row a term of the queries, whose number is bounded
        holders[row.term] = row.docs
    return holders


class Block:
    """Posting lists of some documents with a sparse table for the largest entry of any stretch."""

    def __init__(self, rows: list[dict], weights: np.ndarray, n_docs: int, n_terms: int):
        lengths = np.concatenate([np.frombuffer(row["lengths"], np.int32) for row in rows]).astype(np.int64)
        self.ids = np.concatenate([np.frombuffer(row["ids"], np.int64) for row in rows])
        self.size = len(self.ids)
        shifts = np.cumsum([0] + [len(row["lengths"]) // 4 for row in rows])
        keys, times = [], []
        for row, shift in zip(rows, shifts):
            term = np.repeat(np.arange(len(weights)), np.frombuffer(row["counts"], np.int32))
            keys.append(term * self.size + np.frombuffer(row["docs"], np.int32) + shift)
            times.append(np.frombuffer(row["times"], np.int32))
        keys, times = np.concatenate(keys), np.concatenate(times).astype(np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, times = keys[order], times[order]
        term, doc = np.divmod(self.keys, self.size)
        long = 75 + 25 * lengths * n_docs // max(1, n_terms)  # of 100, an average document's length
        self.entry = weights[term] * (1_000_000_000 * times // (1000 * times + 12 * long[doc]))
        self.starts = np.searchsorted(term, np.arange(len(weights) + 1))
        self.table = [np.arange(len(self.keys))]
        while 2 << len(self.table) - 1 <= np.diff(self.starts).max(initial=0):
            below, half = self.table[-1], 1 << len(self.table) - 1
            left, right = below[:-half], below[half:]
            self.table.append(np.where(self.entry[left] >= self.entry[right], left, right))
        self.widths = np.cumsum([0] + [len(level) for level in self.table])
        self.table = np.concatenate(self.table).astype(np.int32)

    def largest(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Where the largest entry of each stretch of postings lies; none may be empty."""
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        left = self.table[self.widths[level] + low]
        right = self.table[self.widths[level] + high - (1 << level)]
        return np.where(self.entry[left] >= self.entry[right], left, right)


class Best:
    """The best documents of each query so far."""

    def __init__(self, queries: int, k: int):
        self.k, self.floor = k, np.ones(queries, np.int64)
        self.query, self.ids, self.score = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, query: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        """Take in scored documents; equal scores rank by id.  `floor` is what a document
        needs to matter."""
        good = score >= self.floor[query]
        query = np.concatenate([self.query, query[good]])
        ids, score = np.concatenate([self.ids, ids[good]]), np.concatenate([self.score, score[good]])
        order = np.lexsort((ids, -score, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        self.query, self.ids, self.score = query[rank < self.k], ids[order][rank < self.k], score[order][rank < self.k]
        last = order[rank == self.k - 1]
        self.floor[query[rank == self.k - 1]] = score[last]


def search_block(block: Block, queries: Queries, best: Best) -> int:
    """Improve `best` by the documents of a block; returns how many were scored."""
    low, high = block.starts[queries.term], block.starts[queries.term + 1]
    some = high > low
    low, high, times, term = low[some], high[some], queries.times[some], queries.term[some]
    # An interval is a query with the stretches of its terms' postings, side by side.
    query, first = np.unique(queries.query[some], return_index=True)
    scored = 0
    while len(query):
        sizes = np.diff(np.append(first, len(low)))
        top = block.largest(low, high)
        value = block.entry[top] * times
        bound = np.add.reduceat(value, first)
        live = bound >= best.floor[query]
        # Split the better half of each query's intervals now; the others wait.
        order = np.lexsort((-bound, query))
        rank = np.empty(len(query), np.int64)
        begin = np.searchsorted(query[order], query[order])
        rank[order] = np.arange(len(query)) - begin
        count = np.bincount(query, live)
        now = live & (rank <= count[query] // 2)
        wait = live & ~now
        rows_now, rows_wait = np.repeat(now, sizes), np.repeat(wait, sizes)
        size_now = sizes[now]
        if not now.any():
            return scored
        start_now = np.cumsum(size_now) - size_now
        interval = np.repeat(np.arange(len(size_now)), size_now)
        lo, hi, t, n, v, at = (column[rows_now] for column in (low, high, term, times, value, top))
        # The document with the largest entry of the interval.
        most = np.maximum.reduceat(v, start_now)
        row = np.flatnonzero(v == most[interval])
        row = row[np.unique(interval[row], return_index=True)[1]]
        doc = block.keys[at[row]] % block.size
        key = t * block.size + doc[interval]
        middle = np.searchsorted(block.keys, key)
        hit = (middle < hi) & (block.keys[np.minimum(middle, len(block.keys) - 1)] == key)
        score = np.add.reduceat(np.where(hit, block.entry[np.minimum(middle, len(block.keys) - 1)] * n, 0), start_now)
        best.add(query[now], block.ids[doc], score)
        scored += len(doc)
        parts = [
            (query[wait], sizes[wait], low[rows_wait], high[rows_wait], term[rows_wait], times[rows_wait]),
            _kept(query[now], interval, lo, middle, t, n),
            _kept(query[now], interval, middle + hit, hi, t, n),
        ]
        query, sizes, low, high, term, times = (np.concatenate(column) for column in zip(*parts))
        first = np.cumsum(sizes) - sizes
    return scored


def _kept(query, interval, low, high, term, times) -> tuple:
    """Intervals with the stretches that still hold postings, without empty intervals."""
    some = high > low
    sizes = np.bincount(interval[some], minlength=len(query))
    return query[sizes > 0], sizes[sizes > 0], low[some], high[some], term[some], times[some]


def search(
    docs: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "doc_id", query_col: str = "item_id", text_col: str = "text"
) -> DataFrame:
    """The `k` documents that match each query best.

    Returns the query's id, rank from 1, the document's id (a whole number) and score.
    Documents that share no term with a query are left out, so a query without text has
    no rows; equal scores rank by ascending id.  A repeated row counts as a document of
    its own, and a document without an id is left out.  Null texts have no terms.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).filter("id IS NOT NULL")
    kind = queries.schema[query_col].dataType.simpleString()
    found = [_search_at_once(rows, block, kind, k) for block in query_blocks(queries, query_col, text_col)]
    result = spark.createDataFrame([], f"query {kind}, rank int, id long, score long")
    for part in found:
        result = result.unionByName(part)
    return result.select(F.col("query").alias(query_col), "rank", F.col("id").alias(id_col), "score")


def _search_at_once(rows: DataFrame, queries: Queries, kind: str, k: int) -> DataFrame:
    spark = rows.sparkSession
    index = build_index(rows, queries.terms, run_folder(spark, "search"))
    n_docs, n_terms = index.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holders = _holders(index, len(queries.terms))
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holders + 1))).astype(np.int64)

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, held, postings = Best(len(queries.ids), k), [], 0
        for batch in batches:
            for number in range(batch.num_rows):
                held.append({name: batch[name][number].as_py() for name in batch.schema.names})
                postings += len(held[-1]["docs"]) // 4
                if postings >= POSTINGS_AT_ONCE:
                    search_block(Block(held, weights, n_docs, n_terms), queries, best)
                    held, postings = [], 0
        if held:
            search_block(Block(held, weights, n_docs, n_terms), queries, best)
        columns = [pa.array(best.query), pa.array(best.ids), pa.array(best.score)]
        yield pa.RecordBatch.from_arrays(columns, ["number", "id", "score"])

    found = index.drop("n_docs", "n_terms").mapInArrow(find, "number long, id long, score long")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("number").orderBy(F.desc("score"), "id")))
    ids = spark.createDataFrame(list(enumerate(queries.ids)), f"number long, query {kind}")
    return ranked.filter(F.col("rank") <= k).join(F.broadcast(ids), "number").select("query", "rank", "id", "score")


def matching_documents(spark: SparkSession, root: str) -> DataFrame:
    """For each benchmark item, the 20 documents most like it."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    return search(docs, read_table(spark, root, "benchmark", ["item_id", "text"]))
