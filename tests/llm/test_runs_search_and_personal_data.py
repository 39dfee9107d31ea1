"""Runs of repeated words, ranked search and personal data, against brute force."""

import hashlib
import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.samples import documents, frame
from wayfarer.llm.periodic_runs import find_runs, run_digests, runs_of
from wayfarer.llm.personal_data import RULES, find_personal_data, personal_data_digests, spans_of
from wayfarer.llm.ranked_search import search
from wayfarer.llm.shingles import numbered_words

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


# ------------------------------------------------------------------- runs


def runs_by_hand(words):
    """Every run of at least four periods and six words, by trying all periods."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            stretch = words[at : end + period]
            smallest = all(stretch[p:] != stretch[:-p] for p in range(1, period))
            if len(stretch) >= max(6, 4 * period) and smallest:
                found.append((at, len(stretch), period))
            at = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def repeating_words(rng):
    letters = rng.choice(["a", "ab", "abc", "abcdefgh"])
    unit = [rng.choice(letters) for _ in range(rng.randrange(1, 9))]
    around = [rng.choice(letters) for _ in range(rng.randrange(0, 12))]
    return around + unit * rng.randrange(0, 9) + unit[: rng.randrange(len(unit) + 1)] + around


def test_runs_equal_brute_force():
    rng = random.Random(7)
    for _ in range(150):
        texts = [repeating_words(rng) for _ in range(rng.randrange(1, 10))]
        words, bounds, _ = numbered_words(pa.array([" ".join(words) for words in texts]))
        owners, runs = runs_of(words, bounds)
        found = [[] for _ in texts]
        for owner, run in zip(owners.tolist(), runs.tolist()):
            found[owner].append(tuple(run))
        assert found == [runs_by_hand(words) for words in texts]


def test_runs_of_odd_and_long_texts(spark):
    # Made-up rows: no text, blanks, a repeated row, one word many times, and extra columns.
    rows = [(1, None), (2, " \n"), (3, "a b " * 5), (3, "a b " * 5), (None, "x y z"), (4, "! " * 200_000)]
    docs = frame(spark, [(i, text, None, None, 0) for i, text in rows])
    found = sorted(find_runs(docs).collect(), key=lambda r: (r.doc_id or 0, r.n_words))
    assert [(r.doc_id, r.n_words, [tuple(run) for run in r.runs], r.collapsed_text) for r in found] == [
        (None, 3, [], "x y z"),
        (1, 0, [], ""),
        (2, 0, [], ""),
        (3, 10, [(0, 10, 2)], "a b"),
        (3, 10, [(0, 10, 2)], "a b"),
        (4, 200_000, [(0, 200_000, 1)], "!"),
    ]
    assert find_runs(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        find_runs(docs, repeats=2)


def test_the_most_repeated_run_is_told_apart(spark):
    # Two runs of five periods, then one of four and a half: the first of the equals wins.
    text = "a b a b a b a b a b | c d c d c d c d c d | e f e f e f e f e"
    row = run_digests(find_runs(frame(spark, [(1, text, None, None, 0), (2, "one", None, None, 0)]))).orderBy("doc_id").collect()
    assert tuple(row[0])[1:6] == (3, 0, 10, 2, 5000)
    assert tuple(row[1])[1:6] == (0, None, None, None, None)


# ----------------------------------------------------------------- search


def terms_by_hand(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def best_by_hand(docs, query, k):
    held = [(i, Counter(terms_by_hand(text))) for i, text in docs if i is not None]
    n_docs, n_terms = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    holders = Counter(term for _, c in held for term in c)
    scored = []
    for doc_id, counts in held:
        score = 0
        for term in terms_by_hand(query):
            if counts[term]:
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[term] + 1)))
                long = 75 + 25 * sum(counts.values()) * n_docs // n_terms
                score += weight * (1_000_000_000 * counts[term] // (1000 * counts[term] + 12 * long))
        if score:
            scored.append((-score, doc_id))
    return [(rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)]


def test_search_equals_scoring_every_document(spark):
    rows = [*documents(seed=3, count=300), (None, "w1 w2", None, None, 0), (5000, "É-b? w7", None, None, 0)]
    rng = random.Random(4)
    queries = [(i, " ".join(f"W{rng.randrange(400)}" for _ in range(rng.randrange(1, 30)))) for i in range(25)]
    queries += [(100, None), (101, "nowhere?"), (102, "É é B"), (None, "w3 w3 w4")]
    items = spark.createDataFrame(queries, "item_id long, text string")
    for k in (1, 20):
        found = {}
        for r in search(frame(spark, rows), items, k).orderBy("rank").collect():
            found.setdefault(r.item_id, []).append((r.rank, r.doc_id, r.score))
        docs = [row[:2] for row in rows]
        assert found == {i: best for i, text in queries if (best := best_by_hand(docs, text, k))}


def test_search_of_empty_tables(spark):
    docs = frame(spark, documents(count=10))
    items = spark.createDataFrame([(1, "w1")], "item_id long, text string")
    assert search(docs.limit(0), items).count() == 0
    assert search(docs, items.limit(0)).count() == 0


# ---------------------------------------------------------- personal data

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


@pytest.mark.parametrize("rule,pattern", list(zip(RULES, (EMAIL, IP, CARD, PHONE))), ids=lambda x: getattr(x, "kind", ""))
def test_proposed_spans_are_the_leftmost_matches(rule, pattern):
    rng = random.Random(6)
    for _ in range(4000):
        text = "".join(rng.choice("a1234.@%-+ ()é") for _ in range(rng.randrange(30)))
        assert list(rule.propose(text)) == [m.span() for m in re.finditer(pattern, text)], text


def kinds(text):
    return [(kind, text[start:end]) for kind, start, end, *_ in spans_of(text)]


def test_checksums_and_nearby_words_decide():
    # All addresses, numbers and secrets here are made up.
    assert kinds("é ann@mail.example.com, 10.0.0.255 or 10.0.0.256") == [("email", "ann@mail.example.com"), ("ip", "10.0.0.255")]
    assert kinds("4111 1111 1111 1111 and 4111 1111 1111 1112") == [("card", "4111 1111 1111 1111")]
    assert kinds("version 1.2.3.4") == [("ip", "1.2.3.4")]
    assert kinds("call 555-010-4477 now") == [("phone", "555-010-4477")]
    assert kinds("part 555-010-4477 fits") == []
    assert kinds("+1 (555) 010-4477") == [("phone", "+1 (555) 010-4477")]
    assert kinds("IBAN DE89 3704 0044 0532 0130 00") == [("iban", "DE89 3704 0044 0532 0130 00")]
    assert kinds("IBAN DE88 3704 0044 0532 0130 00") == []
    assert kinds('token = "0a1b2c3d4e5f60718293a4b5"') == [("secret", "0a1b2c3d4e5f60718293a4b5")]
    assert kinds("commit 0a1b2c3d4e5f60718293a4b5") == []


def test_personal_data_of_odd_and_long_texts(spark):
    # Made-up rows: no text, a repeated row, no id, and very long runs of one kind of character.
    long = ["1" * 300_000, "a" * 300_000, "1." * 150_000, "+1" * 150_000, "a@" * 150_000, "1 " * 150_000]
    rows = [(1, None), (2, ""), (3, "a@b.c"), (3, "a@b.c"), (None, "a@b.c"), *enumerate(long, 10)]
    docs = frame(spark, [(i, text, None, None, 0) for i, text in rows])
    found = [(r.doc_id, [(s.kind, s.start, s.end) for s in r.spans]) for r in find_personal_data(docs).collect()]
    assert len(found) == len(rows)
    assert sorted((i or 0, spans) for i, spans in found if (i or 0) < 10) == [
        (0, [("email", 0, 5)]),
        (1, []),
        (2, []),
        (3, [("email", 0, 5)]),
        (3, [("email", 0, 5)]),
    ]
    assert find_personal_data(docs.limit(0)).count() == 0


def test_digests_count_the_sure_spans_and_list_all(spark):
    # Made-up addresses and numbers.
    text = "call 555-010-4477 or mail é@x a.b@c.de, 10.0.0.1, +1 (555) 010-4477"
    row = personal_data_digests(find_personal_data(frame(spark, [(1, text, None, None, 0)]))).first()
    sure = "email:30:38,ip:40:48,phone:50:67"
    assert tuple(row) == (1, 1, 1, 0, 1, hashlib.sha256(sure.encode()).hexdigest(), "email:30:38,ip:40:48,phone:5:17,phone:50:67")
