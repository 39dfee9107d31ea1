"""Text expressions that the operators of this package share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white space that separates words: the space and the characters 0x09 to 0x0D.
SPACE_CHARS = " \t\n\x0b\x0c\r"
WORD_BREAK = r"[ \t-\r]+"


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only; other letters stay as they are.

    A text of ASCII characters alone takes the much faster `lower`, which then
    does the same.
    """
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))


def words_of(text: Column) -> Column:
    """The words of a text: its longest runs without white space; none for null."""
    trimmed = F.btrim(text, F.lit(SPACE_CHARS))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, WORD_BREAK)).otherwise(
        F.array().cast("array<string>")
    )
