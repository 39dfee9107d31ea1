"""Cleaning of documents line by line, and rejection of those that lose too much."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.text import words_of
from wayfarer.sources.tables import read_table

# What makes a line fail, each a pattern over the whole line.  A match starts where a word
# ends and never gives back what it took, so the time grows with the length of the line.
LINE_FAULTS = {
    # Four or more items set apart by bars, angles or bullets: a menu or a table row.
    "navigation": r"^(?:[^|>»•·]*\S\s*+[|>»•·]\s++){3}",
    # Doubled marks after one word after another, or runs of symbols glued to words.
    "marks": (
        r"[!?]{2}(?:\s++\S++(?<=\S[!?]{2})){2}\s++\S"
        r"|[#*$%&]{2}(?:(?:\s++[^\s#*$%&]++){1,3}[#*$%&]{2,}+){2}\s++[^\s#*$%&]"
    ),
}
# Licence, consent and call-to-action phrases that sites repeat.
BOILERPLATE = (
    r"(?i)\b(?:all rights reserved|copyright|(?:licensed|released) under|terms of (?:use|service)"
    r"|privacy policy|accept (?:all )?cookies|uses cookies|subscribe to our|click here|sign up for"
    r"|alle rechte vorbehalten|datenschutz|tous droits réservés|todos los derechos reservados)\b"
)
# A line fails when such phrases make up at least this share of its words; prose may mention them.
BOILERPLATE_SHARE = 0.15
# A line of at least this many words needs a sentence mark somewhere.
LONG_LINE_WORDS = 12
# Marks of the Latin, Greek, Chinese, Japanese, Indic, Arabic, Armenian, Hebrew, Syriac, Ethiopic,
# Burmese, Khmer, Tibetan and Mongolian scripts.  Thai and Lao end sentences with a space alone.
SENTENCE_MARK = r"[.!?:;…。！？．｡।॥۔؟؛։՞՜׃܀።፧၊။។៕།᠃᠉\p{IsThai}\p{IsLao}]"
# Share of a document's characters that its failing lines may hold.
MAX_LOST = 0.5


def is_boilerplate(line: Column) -> Column:
    """Whether phrases that sites repeat make up much of the line."""
    word = F.lit(r"\S+")
    phrases = F.array_join(F.regexp_extract_all(line, F.lit(BOILERPLATE), F.lit(0)), " ")
    much = F.regexp_count(phrases, word) >= BOILERPLATE_SHARE * F.regexp_count(line, word)
    # Most lines hold no such phrase, and their words are not counted.
    return line.rlike(BOILERPLATE) & much


def line_passes(line: Column) -> Column:
    """Whether a line is prose by its punctuation and holds no fault."""
    no_fault = ~is_boilerplate(line)
    for pattern in LINE_FAULTS.values():
        no_fault = no_fault & ~line.rlike(pattern)
    long_line = line.rlike(r"^\s*(?:\S+\s+){%d}\S" % (LONG_LINE_WORDS - 1))
    return no_fault & (line.rlike(SENTENCE_MARK) | ~long_line)


def repeated_window_words(words: str, size: int = 3) -> list[tuple[str, Column]]:
    """Steps that count the words lying in a window of `size` words found twice.

    Windows are compared by a 64-bit hash.  Sorted with their places, equal
    windows are neighbours; the places found are sorted again, and each adds the
    words up to the next place, `size` at most.  Each step is a column of its
    own, as a column used inside a function over array items must not be
    computed anew for every item.
    """
    window = ", ".join(f"{words}[i + {k}]" for k in range(size))
    count = f"size({words}) - {size - 1}"
    return [
        ("_hashes", F.expr(f"IF({count} > 1, transform(sequence(0, {count} - 1), i -> xxhash64({window})), array())")),
        (
            "_placed",
            F.expr(
                "IF(size(array_distinct(_hashes)) < size(_hashes), "
                "sort_array(transform(_hashes, (h, i) -> struct(h AS h, i AS i))), array())"
            ),
        ),
        (
            "_places",
            F.expr(
                "sort_array(filter(transform(_placed, (p, k) -> IF("
                "p.h <=> get(_placed, k - 1).h OR p.h <=> get(_placed, k + 1).h, p.i, NULL)), i -> i IS NOT NULL))"
            ),
        ),
        (
            "n_repeat_words",
            F.expr(
                f"IF(size(_places) = 0, 0L, {size}L + aggregate(transform(_places, (p, k) -> "
                f"IF(k = 0, 0, least({size}, p - _places[k - 1]))), 0L, (total, gap) -> total + gap))"
            ),
        ),
    ]


def score_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_lost: float = MAX_LOST
) -> DataFrame:
    """Measure documents and clean them line by line.

    Returns per row: id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed (under 50 words, or over half of them in repeated
    three-word windows), lost (share of characters in failing lines),
    clean_text (the lines that pass), doc (the row's own columns) and kept: false
    for a document that fails the base rules or loses more than `max_lost` of its
    characters.

    A null text counts as empty; an empty text has no words and fails.  Very long
    lines take time in proportion to their length.  Repeated rows are judged one by one.  Every row is judged alone, so nothing shuffles.
    """
    body = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"), body.alias("body"))
    rows = rows.select("doc", "id", "body", words_of(F.col("body")).alias("words"), F.split("body", "\n").alias("lines"))
    rows = rows.withColumn("full_lines", F.filter("lines", lambda line: line.rlike(r"[^ \t-\r]")))
    for name, step in repeated_window_words("words"):
        rows = rows.withColumn(name, step)
    rows = rows.withColumn("good_lines", F.filter("full_lines", line_passes))
    chars = F.length(F.array_join("full_lines", ""))
    measured = rows.select(
        "doc",
        "id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("body", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("full_lines") - F.size(F.array_distinct("full_lines"))).cast("long").alias("n_dup_lines"),
        F.col("n_repeat_words").cast("long"),
        F.when(chars > 0, 1 - F.length(F.array_join("good_lines", "")) / chars).otherwise(0.0).alias("lost"),
        F.array_join("good_lines", "\n").alias("clean_text"),
    )
    # Always true.  A filter on the result must not move below this step, where it
    # would compute the arrays above anew for each of their items.
    here = F.monotonically_increasing_id() >= 0
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.select(
        F.col("id").alias(id_col),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (F.col("lost") <= max_lost) & here).alias("kept"),
        "lost",
        "clean_text",
        "doc",
    )


def clean_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, without their failing lines; all columns kept.

    A document without a failing line keeps its text to the letter.
    """
    stay = score_lines(docs, id_col, text_col).filter("kept").select("doc", "lost", "clean_text")
    cleaned = F.when(F.col("lost") > 0, F.col("clean_text")).otherwise(F.col("doc")[text_col]).alias(text_col)
    return stay.select(*(cleaned if name == text_col else F.col("doc")[name].alias(name) for name in docs.columns))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's measures and whether it stays; the cleaned text is left out."""
    return score_lines(read_table(spark, root, "documents", ["doc_id", "text"])).drop("clean_text", "doc")
