"""Exact copies, near copies and repeated passages against brute force."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.samples import DOC_SCHEMA, documents, frame
from wayfarer.llm import near_copies as near
from wayfarer.llm import repeated_passages as passages
from wayfarer.llm.components import connected
from wayfarer.llm.exact_copies import drop_copies, find_copies
from wayfarer.llm.repeated_passages import drop_repeats
from wayfarer.llm.shingles import word_hashes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {i: i + 32 for i in range(65, 91)}


@pytest.mark.parametrize("weak", [False, True])
@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_copies_match_brute_force_even_when_hashes_collide(spark, keep, weak):
    rows = documents()
    hashed = {"content_hash": lambda sha: F.unhex(F.substring(sha, 1, 2))} if weak else {}
    found = find_copies(frame(spark, rows), keep=keep, **hashed).collect()
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault((text or "").translate(LOWER), []).append(doc_id)
    best = min if keep == "smallest" else max
    expected = {
        doc_id: (best(ids), len(ids), doc_id == best(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for doc_id in ids
    }
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found} == expected
    assert len(found) == len(rows)


def test_dropping_copies_keeps_columns_and_one_of_repeated_rows(spark):
    rows = [(1, "a", "en", "s", 1), (1, "a", "en", "s", 1), (2, "A", "en", "s", 1), (None, "b", None, None, None)]
    docs = frame(spark, rows)
    left = drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in left.collect()) == [(0, "b"), (1, "a")]


def near_groups(rows, size, percent):
    sets = {}
    for doc_id, text, *_ in rows:
        words = WORD.findall((text or "").translate(LOWER))
        grams = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}
        sets[doc_id] = grams or ({tuple(words)} if words else set())
    root = {doc_id: doc_id for doc_id in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((root[a], root[b]))
                root = {doc_id: low if r == high else r for doc_id, r in root.items()}
    return {doc_id: (len(sets[doc_id]), root[doc_id]) for doc_id in sets}


@pytest.mark.parametrize("block", [4000, 3])
def test_near_copies_match_brute_force_in_whole_and_split_groups(spark, monkeypatch, block):
    monkeypatch.setattr(near, "BLOCK_DOCS", block)
    rows = documents(seed=5, count=90)
    found = near.near_copies(frame(spark, rows), size=4, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == near_groups(rows, 4, 85)


def test_documents_that_share_only_turns_of_phrase_are_not_brought_together(spark):
    rng = random.Random(3)
    phrases = [" ".join(f"p{k}x{i}" for i in range(4)) for k in range(20)]
    rows = []
    for doc_id in range(80):
        own = [" ".join(f"d{doc_id}x{rng.randrange(999)}" for _ in range(30)) for _ in range(3)]
        one, two = rng.sample(phrases, 2)
        rows.append((doc_id, " ".join([own[0], one, own[1], two, own[2]])))
    texts = spark.createDataFrame(rows, "id long, text string")
    sets = near._prefixes(texts, 4, 85, np.zeros(0, np.uint64))
    assert near._groups(sets).count() < 5


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_grouping_sends_packed_entries_and_not_a_row_for_each(spark):
    texts = spark.createDataFrame([(1, "a b c d e f"), (2, "a b c d e f g"), (3, None)], "id long, text string")
    groups = near._groups(near._prefixes(texts, 2, 80, np.zeros(0, np.uint64)))
    assert "explode(rare" not in plan_of(groups)
    assert sorted(map(tuple, groups.collect())) == [(1, 1), (2, 1)]


def test_dropping_near_copies_leaves_texts_where_they_are(spark):
    docs = frame(spark, documents(seed=4, count=40)).filter("doc_id IS NOT NULL")
    left = corpus_pipeline.near_dedup(spark, docs, "")
    assert "BroadcastHashJoin" in plan_of(left) and "SortMergeJoin [doc_id" not in plan_of(left)
    first = {r.doc_id for r in near.near_copies(docs).collect() if r.component_id == r.doc_id}
    assert {r.doc_id for r in left.collect()} == first


def test_word_hashes_tell_all_words_apart_and_depend_on_nothing_else():
    words = ["a", "b", "ab", "ba", "é", "a\0", "x" * 8, "x" * 9, "x" * 16, "x" * 64, "x" * 65, "x" * 64 + "y", "x" * 900]
    hashes, bounds = word_hashes(pa.array([" ".join(words), None, " ".join(reversed(words)).upper()]), lower=True)
    assert list(bounds) == [0, 13, 13, 26]
    assert len(set(hashes[:13])) == 13
    one_by_one = [word_hashes(pa.array([word]), lower=True)[0][0] for word in words]
    assert list(hashes[:13]) == one_by_one


@pytest.mark.parametrize("percent", [60, 75, 95])
def test_near_copies_match_brute_force_at_other_similarities(spark, percent):
    rows = documents(seed=percent, count=70)
    found = near.near_copies(frame(spark, rows), size=2, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == near_groups(rows, 2, percent)


def test_components_reach_along_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 101)], "a long, b long")
    found = {r.node: r.component for r in connected(links).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


@pytest.mark.parametrize("window", [50, 7])
def test_repeats_match_brute_force(spark, window):
    rows = documents(seed=9, count=80)
    owner, expected = {}, {}
    for doc_id, text, *_ in sorted(rows, key=lambda row: row[0]):
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - window + 1):
            if owner.setdefault(tuple(words[i : i + window]), doc_id) < doc_id:
                gone.update(range(i, i + window))
        expected[doc_id] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    found = drop_repeats(frame(spark, rows), window).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == expected


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], DOC_SCHEMA)
    for job in (find_copies, drop_copies, near.near_copies, drop_repeats):
        assert job(none).count() == 0


def test_a_shared_passage_shorter_than_a_window_stays(spark):
    # Both texts share a whole block of words, but no window of 50.
    rng = random.Random(11)
    own = [" ".join(f"{side}{rng.randrange(999)}" for _ in range(60)) for side in "ab"]
    shared = " ".join(f"s{k}" for k in range(40))
    rows = [(1, f"{shared} {own[0]}", None, None, 0), (2, f"{shared} {own[1]}", None, None, 0)]
    assert {(r.doc_id, r.n_removed) for r in drop_repeats(frame(spark, rows)).collect()} == {(1, 0), (2, 0)}


def test_slices_send_places_to_groups_of_documents(spark, monkeypatch):
    monkeypatch.setattr(passages, "SLICE_BYTES", 2_000)
    passage = " ".join(f"s{k}" for k in range(60))
    rows = [(i, f"a{i} {passage} b{i}", None, None, 0) for i in range(3000)]
    assert {(r.doc_id > 0, r.n_removed) for r in drop_repeats(frame(spark, rows)).collect()} == {(False, 0), (True, 60)}

    ids = np.tile(np.arange(3000), 4)
    sent = passages._to_groups([(ids, np.arange(12000, dtype=np.uint32))])
    assert sent.num_rows <= passages.DOCUMENT_GROUPS
    places = {}
    for batch in passages._by_document([sent.sort_by("slice")]):
        places |= {r["id"]: passages._joined(r["places"]).tolist() for r in batch.to_pylist()}
    assert places == {i: [i, i + 3000, i + 6000, i + 9000] for i in range(3000)}
