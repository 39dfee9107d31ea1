"""Whole numbers read from text, as JSON numbers and numeric strings arrive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER = r"^\s*[+-]?(\d*)\.?(\d*)(?:[eE]([+-]?\d+))?\s*$"


def _is_whole(text: Column) -> Column:
    """Whether number text has no digits but zeros after its decimal point.

    Settled on the digits and the exponent, as a decimal type would round long
    fractions away.
    """
    before_point = F.regexp_extract(text, _NUMBER, 1)
    used = F.rtrim(F.concat(before_point, F.regexp_extract(text, _NUMBER, 2)), F.lit("0"))
    # Casting an empty text would raise and catch an error for every plain number.
    exponent = F.nullif(F.regexp_extract(text, _NUMBER, 3), F.lit(""))
    power = F.coalesce(exponent.try_cast("int"), F.lit(0))
    return (used == "") | (F.length(used) - F.length(before_point) <= power)


def whole_number(text: Column, kind: str) -> Column:
    """`text` as `kind` ('int' or 'bigint') when it holds a whole number in range.

    Accepts JSON number text and numeric strings ('7', '7.0', '5.5555555555E10');
    gives NULL for fractions however small, words and out-of-range values.
    Parsing goes through a wide decimal, so no value passes through a lossy double.
    """
    return F.when(_is_whole(text), text.try_cast("decimal(38,10)").try_cast(kind))
