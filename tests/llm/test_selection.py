"""Quality rules, sharding, mixing, and the chain of all stages."""

import random
import re
import time
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.samples import DOC_SCHEMA, documents, frame, sentence
from wayfarer.llm.line_quality import clean_documents, score_lines
from wayfarer.llm.mixing import mix
from wayfarer.llm.sharding import interleave

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_measures_match_brute_force(spark):
    rows = documents(count=40) + [(900, "a b c a b c\n\na b c\x0ba  | # b", "en", "a", 0), (901, "x " * 60, "en", "a", 0)]
    found = {r.doc_id: r for r in score_lines(frame(spark, rows)).drop("doc").collect()}
    for doc_id, text, *_ in rows:
        words = WORD.findall(text or "")
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        grams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        counts = Counter(grams)
        repeated = {i + k for i, gram in enumerate(grams) if counts[gram] > 1 for k in range(3)}
        r = found[doc_id]
        assert (r.n_words, r.word_chars, r.n_dup_lines) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)))
        assert r.n_repeat_words == len(repeated)
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))


def test_cleaning_drops_failing_lines_and_leaves_clean_texts_alone(spark):
    # Made-up prose, a menu line, and a page of menus.
    rng = random.Random(2)
    prose = "\n\n".join(sentence(rng) for _ in range(12))
    menu = "Home | News | Sports | Weather | Contact"
    menus = "\n".join(f"{i} {menu}" for i in range(20))
    rows = [(i, text, None, None, 0) for i, text in enumerate([prose, f"{menu}\n{prose}", menus], 1)]
    docs = frame(spark, rows)
    left = clean_documents(docs)
    assert left.columns == docs.columns
    texts = {r.doc_id: r.text for r in left.collect()}
    assert texts == {1: prose, 2: prose.replace("\n\n", "\n")}


def test_prose_may_mention_boilerplate_phrases(spark):
    # Made-up prose on one line, and a licence line.
    rng = random.Random(3)
    prose = " ".join(sentence(rng) for _ in range(12))
    article = f"{prose} The court held that copyright had ended. {prose[::-1]}."
    notice = "Copyright 2020 Example. All rights reserved."
    rows = [(1, article, None, None, 0), (2, f"{article}\n{notice}", None, None, 0)]
    assert {r.doc_id: r.text for r in clean_documents(frame(spark, rows)).collect()} == {1: article, 2: article}


def test_very_long_runs_of_marks_take_time_in_proportion(spark):
    # Made-up lines without an end: marks, symbols, spaces and bars.
    size = 1_000_000
    lines = ["!" * size, "#" * size, "a | " + " " * size + "b", "a!! " * (size // 4), "a## " * (size // 4), "| " * (size // 2)]
    rows = [(i, line, None, None, 0) for i, line in enumerate(lines)]
    began = time.monotonic()
    found = {r.doc_id: r.lost for r in score_lines(frame(spark, rows)).select("doc_id", "lost").collect()}
    assert time.monotonic() - began < 60
    assert found == {0: 0, 1: 0, 2: 0, 3: 1, 4: 1, 5: 1}


def test_prose_of_other_scripts_stays(spark):
    # Made-up words with the sentence marks of Hindi, Urdu, Amharic, Burmese, Armenian and Thai.
    rng = random.Random(5)
    rows = []
    for i, (letters, mark) in enumerate([("कखगघ", "।"), ("ابپت", "۔"), ("ሀለሐመ", "።"), ("ကခဂဃ", "။"), ("աբգդ", "։"), ("กขคง", "")]):
        words = ["".join(rng.choices(letters, k=9)) for _ in range(140)]
        rows.append((i, "\n".join(" ".join(words[k : k + 14]) + mark for k in range(0, 140, 14)), None, None, 0))
    assert {r.doc_id: r.text for r in clean_documents(frame(spark, rows)).collect()} == {row[0]: row[1] for row in rows}


def test_shards_are_even_and_hold_the_mixture(spark):
    rows = [(i, f"text {i}", None, "hot" if i % 3 else f"s{i % 2}", 0) for i in range(600)] + [(600, None, None, None, 0)]
    found = interleave(frame(spark, rows), 7).collect()
    sizes = Counter(r.shard for r in found)
    assert set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert sorted((r.shard, r.slot) for r in found) == [(s, i) for s in range(7) for i in range(sizes[s])]
    source = {row[0]: row[3] for row in rows}
    hot = Counter(r.shard for r in found if source[r.doc_id] == "hot")
    assert max(hot.values()) - min(hot.values()) <= 2
    assert interleave(spark.createDataFrame([], DOC_SCHEMA), 3).count() == 0


def test_mixture_meets_given_targets(spark):
    rows = [(i, "t" * 40, "en" if i % 4 else "de", "a" if i % 5 else "b", 0) for i in range(4000)]
    goals = {"source": {"a": 0.5, "b": 0.5}, "lang": {"en": 0.6, "de": 0.4}}
    found = mix(frame(spark, rows), {"source": F.col("source"), "lang": F.col("lang")}, goals).collect()
    total = sum(r.tokens * r.probability for r in found)
    for name, shares in goals.items():
        for value, share in shares.items():
            held = sum(r.tokens * r.probability for r in found if r[name] == value) / total
            drawn = sum(r.kept for r in found if r[name] == value) / sum(r.kept for r in found)
            assert abs(held - share) < 1e-3 and abs(drawn - share) < 0.05


def test_a_rare_value_stays_whole_and_takes_nothing_from_the_others(spark):
    rows = [(i, "t" * 400, "en" if i % 4 else "de", "a" if i % 5 else "b", 0) for i in range(4000)]
    rare = [(4000, "t" * 40, None, None, 0), (4001, "t" * 400, "en", "new", 0)]
    properties = {"source": F.col("source"), "lang": F.col("lang")}
    plain = mix(frame(spark, rows), properties).collect()
    found = mix(frame(spark, rows + rare), properties).collect()
    for drawn in (plain, found):
        total = sum(r.tokens for r in drawn)
        assert abs(sum(r.tokens * r.probability for r in drawn) / total - 0.8) < 1e-6
        assert all(0.7 < r.probability <= 1 for r in drawn)
    before = {r.doc_id: r.probability for r in plain}
    assert all(abs(r.probability - before[r.doc_id]) < 0.01 for r in found if r.doc_id < 4000)
    assert all(r.probability > 0.99 for r in found if r.doc_id >= 4000)


def test_all_stages_run_in_order(spark, small_root):
    docs = spark.read.parquet(f"{small_root}/documents.parquet")
    columns, left = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, small_root).checkpoint()
        assert docs.columns == columns and 0 < docs.count() <= left
        left = docs.count()
    packed = corpus_pipeline.STAGES[4][1](spark, docs, small_root)
    assert packed.select("doc_id").distinct().count() == left
