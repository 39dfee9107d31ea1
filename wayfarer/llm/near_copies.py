"""Near copies of documents: an exact Jaccard join on word shingles.

Two documents are linked when their shingle sets overlap enough.  The join finds
every link between different texts without comparing all pairs:

1. Sets that overlap much also share pairs of shingles that follow each other in the
   order of their hashes, and one of them is among the first few of each set (its
   prefix).  A turn of phrase that many documents have gives them a shingle in
   common but hardly ever a pair, so the number of documents brought together for
   nothing does not grow with the square of the table.  Pairs of shingles that very
   many documents hold come last, so a passage that many pages quote brings few of
   them together.  Below PAIRED_PERCENT single shingles take the place of pairs.
2. Documents that share a prefix entry gather around the smallest id among them,
   their leader.  Copies share most of their leaders, so a document joins few groups.
3. Within a group, signature trees find which documents may be linked.  A node
   holds the combined token bitmap and the range of set sizes of its documents;
   two trees are walked together, and a pair of nodes is left as soon as the
   largest possible overlap is too small, or all their documents are connected
   already.  Only bitmaps of a few bits a shingle travel for this.
4. Documents that may be linked gather again, now with their texts, and the same
   walk compares their sets.
5. Groups above a fixed size are worked in blocks, each with the leader.  Documents
   that do not connect to the leader there are compared with all other blocks.

Only links that connect something new are written, one per document and group at
most.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.components import connected
from wayfarer.llm.shingles import shingle_sets, text_slices, window_hashes, word_hashes
from wayfarer.session import bounded_broadcast, ensure_checkpoint_dir
from wayfarer.sources.tables import read_table

# A shingle is common when more than one in COMMON_SHARE documents hold it.
COMMON_SHARE = 1000
# Sets with this similarity or more share a pair of neighbouring shingles.
PAIRED_PERCENT = 75
BLOCK_DOCS = 4000
MAX_BROADCAST_IDS = 4_000_000
LEAF_DOCS = 16
# Prefix entries travel in this many parts, each packed, instead of as a row for each entry.
ENTRY_PARTS = 4096
_ODD = np.uint64(0x9E3779B97F4A7C15)


class SignatureTree:
    """A binary tree over documents whose nodes bound what their sets can share."""

    def __init__(self, sizes: np.ndarray, bitmaps: np.ndarray, roots: np.ndarray):
        self.start, self.end = 0, len(sizes)
        self.low, self.high = int(sizes.min()), int(sizes.max())
        self.bits = np.bitwise_or.reduce(bitmaps, axis=0)
        # Tokens of a set beyond its set bits, as several may share a bit.
        self.surplus = int((sizes - np.bitwise_count(bitmaps).sum(axis=1)).max())
        self.root = int(roots[0]) if (roots == roots[0]).all() else -1
        self.children: list[SignatureTree] = []
        if len(sizes) > LEAF_DOCS:
            half = len(sizes) // 2
            for part in (slice(None, half), slice(half, None)):
                self.children.append(SignatureTree(sizes[part], bitmaps[part], roots[part]))
            self.children[1].shift(half)

    def shift(self, by: int) -> None:
        self.start += by
        self.end += by
        for child in self.children:
            child.shift(by)

    def may_link(self, other: SignatureTree, percent: int) -> bool:
        if self.root >= 0 and self.root == other.root:
            return False
        if 100 * self.high < percent * other.low or 100 * other.high < percent * self.low:
            return False
        shared = int(np.bitwise_count(self.bits & other.bits).sum()) + min(self.surplus, other.surplus)
        shared = min(shared, self.high, other.high)
        return (100 + percent) * shared >= percent * (self.low + other.low)


def _bitmap(tokens: np.ndarray, words: int) -> np.ndarray:
    """The tokens' bits among `words` 64-bit words, a power of two; its halves combined are that of half the words."""
    held = np.zeros(64 * words, bool)
    held[(tokens % np.uint64(64 * words)).astype(np.int64)] = True
    return np.packbits(held).view(np.uint64)


def _bitmap_words(n: int) -> int:
    """64-bit words for a set of n tokens: two to four bits for each."""
    return 1 << (max(0, n - 1) // 32).bit_length()


class _Group:
    """The documents of one group and which of them are connected so far.

    Without sets, documents are connected where their bitmaps allow a link.
    """

    def __init__(
        self,
        ids: np.ndarray,
        sizes: np.ndarray,
        least: np.ndarray,
        bits: np.ndarray,
        percent: int,
        sets: list[np.ndarray] | None = None,
    ):
        self.ids, self.sizes, self.least, self.bits = ids, sizes, least, bits
        self.percent, self.sets = percent, sets
        self.roots = np.arange(len(ids))
        self.surplus = self.sizes - np.bitwise_count(self.bits).sum(axis=1, dtype=np.int64)

    @classmethod
    def of_sets(cls, ids: np.ndarray, sets: list[np.ndarray], joined: np.ndarray, percent: int) -> _Group:
        sizes = np.array([len(tokens) for tokens in sets], np.int64)
        # Eight bits for each token of a large set, so that few tokens share one.
        words = 1 << max(2, int(np.quantile(sizes, 0.9)) // 8).bit_length()
        bits = np.stack([_bitmap(tokens, words) for tokens in sets])
        group = cls(ids, sizes, np.array([tokens[0] for tokens in sets]), bits, percent, sets)
        group.roots[joined] = np.flatnonzero(joined)[0] if joined.any() else 0
        return group

    def connect(self, one: int, start: int, end: int) -> None:
        """Connect a document with the linked among those from `start` to `end`.

        Only sets whose bitmaps allow a link are compared.
        """
        shared = np.bitwise_count(self.bits[start:end] & self.bits[one]).sum(axis=1, dtype=np.int64)
        shared += np.minimum(self.surplus[start:end], self.surplus[one])
        both = self.percent * (self.sizes[start:end] + self.sizes[one])
        may = ((100 + self.percent) * shared >= both) & (self.roots[start:end] != self.roots[one])
        if self.sets is None:
            smaller, larger = np.minimum(self.sizes[start:end], self.sizes[one]), np.maximum(self.sizes[start:end], self.sizes[one])
            may &= 100 * smaller >= self.percent * larger
            self.roots[np.isin(self.roots, self.roots[start:end][may])] = self.roots[one]
            return
        for other in np.flatnonzero(may) + start:
            if self.roots[other] == self.roots[one]:
                continue
            common = len(np.intersect1d(self.sets[one], self.sets[other], assume_unique=True))
            if (100 + self.percent) * common >= both[other - start]:
                self.roots[self.roots == self.roots[other]] = self.roots[one]

    def order(self, places: np.ndarray) -> None:
        inverse = np.empty(len(places), np.int64)
        inverse[places] = np.arange(len(places))
        self.roots = inverse[self.roots[places]]
        self.ids, self.sizes, self.surplus = self.ids[places], self.sizes[places], self.surplus[places]
        self.least, self.bits = self.least[places], self.bits[places]
        self.sets = self.sets and [self.sets[i] for i in places]

    def link_all(self) -> None:
        # A few documents compared with all connect most of a group of copies.
        for one in range(min(4, len(self.ids))):
            self.connect(one, 0, len(self.ids))
        if (self.roots == self.roots[0]).all():
            return
        self.order(np.lexsort((self.least, self.sizes, self.roots)))
        tree = SignatureTree(self.sizes, self.bits, self.roots)
        pairs = [(tree, tree)]
        while pairs:
            left, right = pairs.pop()
            if not left.may_link(right, self.percent):
                continue
            if left is right and left.children:
                a, b = left.children
                pairs += [(a, a), (b, b), (a, b)]
            elif left.children and (not right.children or left.end - left.start >= right.end - right.start):
                pairs += [(child, right) for child in left.children]
            elif right.children:
                pairs += [(left, child) for child in right.children]
            else:
                for one in range(left.start, left.end):
                    self.connect(one, right.start, right.end)

    def smallest(self) -> np.ndarray:
        """For each document the smallest id it is connected with."""
        least = np.full(len(self.ids), np.iinfo(np.int64).max)
        np.minimum.at(least, self.roots, self.ids)
        return least[self.roots]


def _common_shingles(docs: DataFrame, size: int, least: int) -> np.ndarray:
    """Shingles that occur at least `least` times in all documents.

    Shingles seen once or twice among thousands of documents are not counted on,
    and word windows that reach into the next text are, so the counts are not exact;
    they only settle an order.  As each occurs once in COMMON_SHARE documents, their
    number does not grow with the table.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                found, times = np.unique(window_hashes(word_hashes(part["text"], lower=True)[0], size), return_counts=True)
                often = times > 2
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[often].view(np.int64)), pa.array(times[often])], ["shingle", "n"]
                )

    counts = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    rows = counts.filter(F.col("n") >= least).select("shingle").toArrow()
    return np.sort(rows["shingle"].to_numpy().view(np.uint64))


def _is_in(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values are among `ordered`, a sorted array."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _prefix_length(n: int, percent: int) -> int:
    """How many of its first entries a set of n shingles needs to meet every linked set.

    Two sets with t shingles in all, c of them common, have t - 2c that only one
    holds.  Each of these parts at most one of the c - 1 pairs that common shingles
    form, so 3c - t - 1 pairs are common too; c is at least percent / (100 + percent)
    of t.
    """
    least = -(-percent * n // 100)
    if percent < PAIRED_PERCENT:
        return n - least + 1 if n else 0
    return n - max(1, -(-(2 * percent - 100) * (n + least) // (100 + percent)) - 1) if n else 0


def _prefixes(docs: DataFrame, size: int, percent: int, common: np.ndarray) -> DataFrame:
    """Each document's set size, a hash of its set, its prefix, least shingle and bitmap."""

    def prefixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                keys, rare_parts, common_parts, counts, least, bits = [], [], [], [], [], []
                sets = shingle_sets(part["text"], size)
                flat, start = np.concatenate(sets), 0
                held, entries = _is_in(flat, common), flat
                if paired := percent >= PAIRED_PERCENT:
                    held, entries = held[:-1] & held[1:], flat[:-1] * _ODD + flat[1:]
                for found in sets:
                    n = len(found)
                    take = _prefix_length(n, percent)
                    own = slice(start, start + max(0, n - paired))
                    often, entry, start = held[own], entries[own], start + n
                    rare = entry[~often][:take]
                    counts.append(n)
                    keys.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if n else None)
                    rare_parts.append(rare.tobytes())
                    common_parts.append(entry[often][: take - len(rare)].view(np.int64))
                    least.append(found[0].view(np.int64) if n else None)
                    bits.append(_bitmap(found, _bitmap_words(n)).tobytes())
                many = pa.list_(pa.int64())
                columns = [part["id"], pa.array(counts, pa.int64()), pa.array(keys, pa.binary())]
                columns += [pa.array(rare_parts, pa.binary()), pa.array(common_parts, many)]
                columns += [pa.array(least, pa.int64()), pa.array(bits, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n", "set_key", "rare", "common", "least", "bits"])

    schema = "id long, n long, set_key binary, rare binary, common array<long>, least long, bits binary"
    return docs.mapInArrow(prefixes, schema)


def _unpacked(column: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit numbers packed in a column's values, one after another, and how many each value has."""
    counts = pc.binary_length(column).to_numpy(zero_copy_only=False).astype(np.int64) // 8
    return np.frombuffer(b"".join(column.to_pylist()), np.int64), counts


def _meeting(entries: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Documents that have an entry in common with others: their ids, and the smallest id with that entry."""
    order = np.argsort(entries)
    entries, ids = entries[order], ids[order]
    same = entries[1:] == entries[:-1]
    held = np.append(same, False) | np.append(False, same)
    entries, ids = entries[held], ids[held]
    if not len(ids):
        return ids, ids
    starts = np.flatnonzero(np.append(True, entries[1:] != entries[:-1]))
    sizes = np.diff(np.append(starts, len(ids)))
    least, last = np.minimum.reduceat(ids, starts), np.maximum.reduceat(ids, starts)
    several = np.repeat(least < last, sizes)
    return ids[several], np.repeat(least, sizes)[several]


def _groups(sets: DataFrame) -> DataFrame:
    """Which leaders' groups each document belongs to: id, leader; groups of one are left out."""

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries, counts = _unpacked(batch["rare"])
            ids = np.repeat(batch["id"].to_numpy(), counts)
            parts = (entries.view(np.uint64) % np.uint64(ENTRY_PARTS)).astype(np.uint16)
            order = np.argsort(parts, kind="stable")
            found, starts = np.unique(parts[order], return_index=True)
            cuts = list(zip(starts, np.append(starts[1:], len(order))))
            columns = [pa.array(found.astype(np.int32))]
            for numbers in (entries[order], ids[order]):
                columns.append(pa.array([numbers[start:end].tobytes() for start, end in cuts], pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, ["part", "entries", "ids"])

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
            entries, ids = (np.concatenate([_unpacked(row[name])[0] for row in rows]) for name in ("entries", "ids"))
            return pa.RecordBatch.from_arrays([pa.array(c) for c in _meeting(entries, ids)], ["id", "leader"])

        part, rows = None, []
        for batch in batches:
            parts = batch["part"].to_numpy()
            starts = np.flatnonzero(np.append(True, parts[1:] != parts[:-1]))
            for start, end in zip(starts, np.append(starts[1:], len(parts))):
                if parts[start] != part and rows:
                    yield result(rows)
                    rows = []
                part = parts[start]
                rows.append(batch.slice(start, end - start))
        if rows:
            yield result(rows)

    dealt = sets.select("id", "rare").mapInArrow(deal, "part int, entries binary, ids binary")
    placed = dealt.repartition("part").sortWithinPartitions("part")
    gathered = placed.mapInArrow(gather, "id long, leader long")
    common = sets.select("id", F.explode("common").alias("entry"))
    leaders = common.groupBy("entry").agg(F.min("id").alias("leader"))
    quoted = common.join(leaders, "entry").select("id", "leader")
    return gathered.union(quoted).distinct()


def _by_width(sizes: np.ndarray, bitmaps: list[bytes], percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Documents whose bitmaps can be compared at one width: their places, and the bitmaps.

    Linked sets have bitmaps of one width or of two next to each other; the wider is
    then folded.
    """
    widths = np.array([len(bits) // 8 for bits in bitmaps])
    for width in np.unique(widths):
        largest = sizes[widths == width].max()
        places = np.flatnonzero((widths == width) | ((widths == 2 * width) & (percent * sizes <= 100 * largest)))
        if len(places) > 1:
            rows = (np.frombuffer(bitmaps[place], np.uint64).reshape(-1, width) for place in places)
            yield places, np.stack([np.bitwise_or.reduce(row, axis=0) for row in rows])


def _may_link(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Split groups into the documents that bitmaps allow to be connected: id, leader."""

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def settle(rows: list[tuple]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            ids, sizes, least = (np.array(column, np.int64) for column in list(zip(*rows))[:3])
            for places, bits in _by_width(sizes, [row[3] for row in rows], percent):
                group = _Group(ids[places], sizes[places], least[places], bits, percent)
                group.link_all()
                _, which, counts = np.unique(group.roots, return_inverse=True, return_counts=True)
                several = counts[which] > 1
                yield group.ids[several], group.smallest()[several]

        def batch_of(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["id", "leader"])

        leader, rows, found = None, [], []
        for batch in batches:
            for row in zip(*(batch[name].to_pylist() for name in ("leader", "id", "n", "least", "bits"))):
                if row[0] != leader:
                    if len(rows) > 1:
                        found += settle(rows)
                    leader, rows = row[0], []
                    if len(found) > 1000:
                        yield batch_of(found)
                        found = []
                rows.append(row[1:])
        if len(rows) > 1:
            found += settle(rows)
        if found:
            yield batch_of(found)

    rows = groups.join(sets.select("id", "n", "least", "bits"), "id")
    placed = rows.repartition("leader").sortWithinPartitions("leader", "id")
    return placed.mapInArrow(split, "id long, leader long").distinct()


def _link_groups(docs: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """Connect the documents of each group's blocks: leader, block, id, root.

    `members` has id, leader, block and joined (connected with the leader already).
    """

    def shrink(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Compressed texts travel, not their sets, which are several times larger.
        press = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            packed = pa.array([press((text or "").encode()) for text in batch["text"].to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["id"], packed], ["id", "packed"])

    def unpacked(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
        for part in (part for batch in batches for part in text_slices(batch, "packed")):
            texts = [zstandard.decompress(packed).decode() for packed in part["packed"].to_pylist()]
            yield part, shingle_sets(pa.array(texts, pa.large_string()), size)

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(key: tuple, rows: list[tuple]) -> pa.RecordBatch:
            ids = np.array([row[0] for row in rows], np.int64)
            group = _Group.of_sets(ids, [row[2] for row in rows], np.array([row[1] for row in rows]), percent)
            group.link_all()
            columns = [np.full(len(rows), key[0]), np.full(len(rows), key[1]), group.ids, group.smallest()]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["leader", "block", "id", "root"])

        key, rows, done, waiting = None, [], [], 0
        for batch, sets in unpacked(batches):
            columns = (batch[name].to_pylist() for name in ("leader", "block", "id", "joined"))
            for leader, block, doc_id, joined, shingles in zip(*columns, sets):
                if (leader, block) != key:
                    if len(rows) > 1:
                        done.append(result(key, rows))
                        waiting += len(rows)
                    key, rows = (leader, block), []
                    if waiting > 5000:
                        yield from pa.Table.from_batches(done).combine_chunks().to_batches()
                        done, waiting = [], 0
                rows.append((doc_id, joined, shingles))
        if len(rows) > 1:
            done.append(result(key, rows))
        if done:
            yield from pa.Table.from_batches(done).combine_chunks().to_batches()

    places = members.groupBy("id").agg(F.collect_set(F.struct("leader", "block", "joined")).alias("places"))
    wanted = bounded_broadcast(places.select("id"), MAX_BROADCAST_IDS)
    packed = docs.join(wanted, "id", "left_semi").mapInArrow(shrink, "id long, packed binary")
    rows = packed.join(places, "id").select("id", "packed", F.inline("places"))
    placed = rows.repartition("leader", "block").sortWithinPartitions("leader", "block", "id")
    return placed.mapInArrow(link, "leader long, block long, id long, root long")


def near_copies(
    docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of `percent` or more.

    Returns id, n_shingles and component_id: the smallest id that a document
    reaches over links, itself included.  Ids are whole numbers and must not
    repeat; a row without an id is left out.  Null texts and texts without words
    link with nothing.  Documents with equal sets are one class from the start.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).filter("id IS NOT NULL")
    rows = texts.count()
    common = _common_shingles(texts, size, max(100, rows // COMMON_SHARE))
    sets = _prefixes(texts, size, percent, common).checkpoint()
    classes = sets.filter("n > 0").groupBy("set_key").agg(F.min("id").alias("id"))
    # The long prefixes stay where they are as long as the ids of all classes can be sent to them.
    firsts = bounded_broadcast(classes.select("id"), MAX_BROADCAST_IDS, rows)
    gathered = _groups(sets.join(firsts, "id", "left_semi")).checkpoint()
    sizes = gathered.groupBy("leader").agg(F.count("*").alias("docs"))
    small, whole = (sizes.filter(F.col("docs") <= BLOCK_DOCS), sizes.filter(F.col("docs") > BLOCK_DOCS))
    groups = (
        _may_link(gathered.join(small, "leader", "left_semi").select("id", "leader"), sets, percent)
        .union(gathered.join(whole, "leader", "left_semi").select("id", "leader"))
        .distinct()
        .checkpoint()
    )
    sizes = groups.groupBy("leader").agg(F.count("*").alias("docs")).filter(F.col("docs") > BLOCK_DOCS)
    large = sizes.select("leader", F.ceil(F.col("docs") / BLOCK_DOCS).alias("blocks")).checkpoint()
    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block")
    blocks = F.coalesce("blocks", F.lit(1))
    own_block = F.pmod(F.xxhash64("id"), blocks).cast("long").alias("block")
    placed = groups.join(large, "leader", "left")
    fresh = F.lit(False).alias("joined")
    members = placed.filter(F.col("id") != F.col("leader")).select("id", "leader", own_block, fresh).union(
        placed.withColumn("blocks", blocks).filter("id = leader").select("id", "leader", every_block, fresh)
    )
    found = _link_groups(texts, members, size, percent).checkpoint()
    links = found.select(F.col("id").alias("a"), F.col("root").alias("b"))
    apart = found.join(large, "leader").filter("root != leader")
    if not apart.isEmpty():
        joined = (F.col("root") == F.col("leader")).alias("joined")
        left_over = apart.select("leader").distinct()
        again = (
            found.filter("root = leader")
            .join(left_over, "leader", "left_semi")
            .select("id", "leader", "block", joined)
            .union(apart.select("id", "leader", every_block, fresh))
        )
        more = _link_groups(texts, again, size, percent)
        links = links.union(more.select(F.col("id").alias("a"), F.col("root").alias("b")))
    reached = connected(links).checkpoint()
    named = classes.select("set_key", "id").join(reached, F.col("id") == F.col("node"), "left")
    named = named.select("set_key", F.coalesce("component", "id").alias("component"))
    return sets.select("id", "n", "set_key").join(named, "set_key", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of near copies: four-word shingles, 85 of 100 shared."""
    return near_copies(read_table(spark, root, "documents", ["doc_id", "text"]), size=4, percent=85)
