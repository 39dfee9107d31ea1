"""Made-up documents for the tests: random words, copies, and odd rows."""

import random

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng, words=12, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words)) + "."


def documents(seed=1, count=60):
    """Documents with exact copies, near copies, shared passages, nulls and one very long text."""
    rng = random.Random(seed)
    passage = " ".join(sentence(rng) for _ in range(6))
    texts = [None, "", " \n\t ", "one two", "One TWO", "Éa b É", "éa b é", sentence(rng, 30_000, 20_000)]
    while len(texts) < count:
        kind, text = rng.randrange(4), "\n".join(sentence(rng) for _ in range(rng.randrange(5, 15)))
        old = rng.choice(texts[8:]) if len(texts) > 8 else text
        if kind == 0:
            text = old
        elif kind == 1:
            words = old.split(" ")
            words[rng.randrange(len(words))] = "changed"
            text = " ".join(words)
        elif kind == 2:
            text = f"{text} {passage} {sentence(rng)}"
        texts.append(text)
    rng.shuffle(texts)
    return [(i * 3 + 1, t, rng.choice(["en", "de", None]), rng.choice(["a", "a", "b", None]), 0) for i, t in enumerate(texts)]


def frame(spark, rows):
    """The documents with extra columns named like the operators' own."""
    from pyspark.sql import functions as F

    extra = ["id", "body", "hash", "kept", "words", "places", "rank", "shard", "part", "tokens"]
    return spark.createDataFrame(rows, DOC_SCHEMA).repartition(3).withColumns({name: F.lit("x") for name in extra})
