"""Runs of words that repeat with a fixed period, found in a grammar of the texts.

A text such as "buy now buy now buy now buy now" has a run of period 2.  To find all
runs of the texts of a batch:

1. Re-Pair turns their words into a grammar: neighbouring symbols that often stand
   together become one new symbol, round by round, until each text is one symbol.
   Texts share symbols, so a passage that many of them quote is one symbol.
2. A run lies whole in the smallest symbol that holds it and crosses the border
   between that symbol's two halves.  Each symbol is searched for such runs once.
3. What a symbol holds is carried to every place where the symbol stands, and
   intervals that lie within a longer one of the same period are merged into it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.shingles import numbered_words, text_slices

# Characters of text whose words share one grammar, about; a longer text has its own.
TEXT_AT_ONCE = 3_000_000
# Rounds of pairing by frequency end when one replaces less than this part of the symbols.
LEAST_GAIN = 0.02
_RUNS = "array<struct<start:long,length:long,period:long>>"


class Symbols(NamedTuple):
    """New symbols of one round: where each first stands, its left half's and its whole
    length in words; and every place where one of them stands, with its number."""

    start: np.ndarray
    left: np.ndarray
    length: np.ndarray
    places: np.ndarray
    which: np.ndarray


def _frequent(codes: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """Where to replace: pairs found twice or more that are more frequent than the pairs
    they overlap.  A pair that overlaps itself is taken from the left."""
    _, number, counts = np.unique(codes, return_inverse=True, return_counts=True)
    weight = np.where(inside, counts[number], 0)
    # Pairs of equal frequency are ranked by a scrambled number, so that few block each other.
    scrambled = (number * 0x9E3779B1) & 0x7FFFFFFF
    rank = np.where(weight > 1, (weight.astype(np.int64) << 31) | scrambled, 0)
    first = np.flatnonzero(np.diff(rank, prepend=-1))
    streak = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(rank))))
    value = np.concatenate([[0], rank[first], [0]])
    highest = (value[1:-1] > value[:-2]) & (value[1:-1] > value[2:])
    return np.flatnonzero(highest[streak] & ((np.arange(len(rank)) - first[streak]) % 2 == 0))


def _grammar(words: np.ndarray, bounds: np.ndarray) -> Iterator[Symbols]:
    """Pair symbols until every text is one, yielding each round's new symbols."""
    counts = np.diff(bounds)
    symbols, places = words, np.arange(len(words))
    texts = np.repeat(np.arange(len(counts)), counts)
    lengths = np.ones(len(words), np.int64)
    named, by_frequency = int(words.max(initial=0)) + 1, True
    while True:
        inside = texts[1:] == texts[:-1]
        if not inside.any():
            return
        codes = symbols[:-1] * named + symbols[1:]
        if by_frequency:
            chosen = _frequent(codes, inside)
            by_frequency = len(chosen) > LEAST_GAIN * len(symbols)
        if not by_frequency:
            # What is left has few repeats: pair neighbours within each text.
            first = np.flatnonzero(np.diff(texts, prepend=-1))
            order = np.arange(len(texts)) - np.repeat(first, np.diff(np.append(first, len(texts))))
            chosen = np.flatnonzero(inside & (order[:-1] % 2 == 0))
        _, one, which = np.unique(codes[chosen], return_index=True, return_inverse=True)
        left, whole = lengths[chosen], lengths[chosen] + lengths[chosen + 1]
        yield Symbols(places[chosen][one], left[one], whole[one], places[chosen], which)
        stays = np.ones(len(symbols), bool)
        stays[chosen + 1] = False
        symbols, lengths = symbols.copy(), lengths.copy()
        symbols[chosen], lengths[chosen] = named + which, whole
        symbols, lengths, places, texts = symbols[stays], lengths[stays], places[stays], texts[stays]
        named += len(one)


def _same_for(words: np.ndarray, at: int, period: int, end: int, step: int) -> int:
    """How many words from `at` on, forwards or backwards, equal those a period later."""
    done, size = 0, 64
    while True:
        size = min(size, end - at if step > 0 else at - end + 1)
        if size <= done:
            return done
        part = slice(at + done, at + size) if step > 0 else slice(at - size + 1, at - done + 1)
        differ = words[part] != words[part.start + period : part.stop + period]
        if differ.any():
            return done + int(np.argmax(differ if step > 0 else differ[::-1]))
        done, size = size, size * 4


class _Borders:
    """Searches symbols for the runs that cross the border between their halves."""

    def __init__(self, words: np.ndarray, repeats: int, least: int):
        self.words, self.repeats, self.least = words, repeats, least
        pairs = words[:-1] * (int(words.max(initial=0)) + 1) + words[1:]
        number = np.unique(pairs, return_inverse=True)[1]
        self.key = number * len(words) + np.arange(len(pairs))
        self.pairs, self.ordered = number, np.sort(self.key)

    def _again(self, border: np.ndarray, reach: np.ndarray, back: bool) -> tuple[np.ndarray, np.ndarray]:
        """Every distance up to `reach` at which the two words around a border stand again."""
        if back:
            low = np.searchsorted(self.ordered, np.maximum(self.key[border] - reach, self.pairs[border] * len(self.words)))
            high = np.searchsorted(self.ordered, self.key[border])
        else:
            low = np.searchsorted(self.ordered, self.key[border], "right")
            top = np.minimum(self.key[border] + reach, (self.pairs[border] + 1) * len(self.words) - 1)
            high = np.searchsorted(self.ordered, top, "right")
        found = high - low
        which = np.repeat(np.arange(len(border)), found)
        entry = np.arange(found.sum()) - np.repeat(np.cumsum(found) - found, found) + np.repeat(low, found)
        return which, np.abs(self.ordered[entry] - self.key[border][which])

    def search(self, new: Symbols) -> tuple[np.ndarray, np.ndarray]:
        """The runs of new symbols: the symbol's number, and start, length and period in it.

        A run holds at least four periods, so two lie whole on one side of the border.
        There the two words around the border stand again one period further.
        """
        large = np.flatnonzero(new.length >= self.least)
        start, end = new.start[large], new.start[large] + new.length[large]
        border = start + new.left[large] - 1  # the last word of the left half
        candidates = []
        for back in (False, True):
            room = (border + 1 - start) if back else (end - border - 1)
            which, period = self._again(border, np.minimum(room // 2, new.length[large] // self.repeats), back)
            at = border[which] - 2 * period + 1 if back else border[which]
            # Compare a few words of the period before all of it.
            for share in (1, 2, 3):
                probe = at + (period - 1) // share
                same = self.words[probe] == self.words[probe + period]
                which, period, at = which[same], period[same], at[same]
            candidates.append((which, period, at))
        which, period, at = (np.concatenate(column) for column in zip(*candidates))
        symbols, runs, last, known = [], [], -1, []
        for k in np.lexsort((period, which)).tolist():
            one, q, first = int(which[k]), int(period[k]), int(at[k])
            if one != last:
                last, known = one, []
            # Two periods within a run already found: the run has the smaller period.
            if any(a <= first and first + 2 * q <= b for a, b in known):
                continue
            low, high = int(start[one]), int(end[one])
            after = _same_for(self.words, first, q, high - q, 1)
            if after < q:
                continue
            begin = first - _same_for(self.words, first - 1, q, low, -1)
            stop = first + after + q
            if stop - begin >= max(self.least, self.repeats * q):
                known.append((begin, stop))
                symbols.append(large[one])
                runs.append((begin - low, stop - begin, q))
        return np.array(symbols, np.int64), np.array(runs, np.int64).reshape(-1, 3)


def runs_of(words: np.ndarray, bounds: np.ndarray, repeats: int = 4, least: int = 6) -> tuple[np.ndarray, np.ndarray]:
    """All runs of numbered words: the text of each, and its start, length and period.

    They are ordered by text, start and period.
    """
    borders = _Borders(words, repeats, least) if len(words) > 1 else None
    found = [np.zeros((0, 3), np.int64)]
    for new in _grammar(words, bounds):
        owner, runs = borders.search(new)
        if len(owner):
            # Carry the runs of each symbol to all places where it stands.
            order = np.argsort(owner, kind="stable")
            owner, runs = owner[order], runs[order]
            low, high = np.searchsorted(owner, new.which), np.searchsorted(owner, new.which, "right")
            each = np.repeat(np.arange(len(low)), high - low)
            entry = np.arange(len(each)) - np.repeat(np.cumsum(high - low) - high + low, high - low) + low[each]
            found.append(runs[entry] + new.places[each][:, None] * [1, 0, 0])
    runs = np.concatenate(found)
    texts = np.searchsorted(bounds, runs[:, 0], "right") - 1
    # Keep intervals that no other of the same text and period contains.
    order = np.lexsort((-runs[:, 1], runs[:, 0], runs[:, 2], texts))
    runs, texts = runs[order], texts[order]
    group = np.cumsum(np.diff(texts, prepend=-1).astype(bool) | np.diff(runs[:, 2], prepend=-1).astype(bool))
    ends = runs[:, 0] + runs[:, 1] + group * (len(words) + 1)
    longest = np.maximum.accumulate(np.concatenate([[0], ends]))[:-1]
    runs, texts = runs[ends > longest], texts[ends > longest]
    order = np.lexsort((runs[:, 2], runs[:, 0], texts))
    runs, texts = runs[order], texts[order]
    return texts, runs - bounds[texts][:, None] * [1, 0, 0]


def _without_repeats(text: str, runs: np.ndarray) -> str:
    """The words of a text that no run repeats, with one space between them."""
    words = text.encode().split()
    if len(runs):
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
        words = [word for word, inside in zip(words, np.cumsum(edges[:-1]).tolist()) if not inside]
    return b" ".join(words).decode()


def find_runs(
    docs: DataFrame, repeats: int = 4, least_words: int = 6, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The runs of repeated words in every text, and the text with each said once.

    Words are runs without white space, compared unchanged.  A run is a stretch of words
    with smallest period p (words p apart are equal) that holds at least `repeats`
    periods (four or more) and `least_words` words, and that no neighbouring word extends.

    Returns id, n_words, `runs` (start, length and period in words, by start and period)
    and collapsed_text, which keeps the first period of every run; its words have one
    space between them.  There is one row per input row, also for repeated rows and null
    ids; a null or empty text has no words and no runs.  Other columns are not read.
    """
    if repeats < 4:
        raise ValueError("a run needs at least four periods")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", TEXT_AT_ONCE):
                words, bounds, _ = numbered_words(part["text"])
                texts, runs = runs_of(words, bounds, repeats, least_words)
                ends = np.searchsorted(texts, np.arange(part.num_rows + 1))
                collapsed = [
                    _without_repeats(text or "", runs[a:b]) for text, a, b in zip(part["text"].to_pylist(), ends, ends[1:])
                ]
                structs = pa.StructArray.from_arrays([pa.array(column) for column in runs.T.copy()], fields=list(run_type.value_type))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), structs)
                columns = [part["id"], pa.array(np.diff(bounds)), lists, pa.array(collapsed, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "runs", "collapsed_text"])

    found = rows.mapInArrow(search, f"id {kind}, n_words long, runs {_RUNS}, collapsed_text string")
    return found.withColumnRenamed("id", id_col)


def run_digests(found: DataFrame) -> DataFrame:
    """Each document's number of runs, its most repeated run, and hashes of all its runs
    and of its collapsed text."""
    higher = lambda best, run: run["length"] * best["period"] > best["length"] * run["period"]
    best = F.reduce(
        F.slice("runs", 2, F.greatest(F.size("runs"), F.lit(1))),
        F.get("runs", F.lit(0)),
        lambda best, run: F.when(higher(best, run), run).otherwise(best),
    )
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )
