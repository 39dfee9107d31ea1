"""The four star tables, built from typed staging rows by their specs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer import specs
from wayfarer.functions.keys import surrogate_key
from wayfarer.operators.relational import require_not_null


def build_star(
    staged: DataFrame, spec: specs.StarSpec, also: Sequence[str] = (), only: Sequence[str] = ()
) -> DataFrame:
    """Distinct rows of a star table: required columns non-NULL, renamed, keyed.

    `also` names staged columns kept beside those of the table; `only` limits a table without a
    hashed key to some of its own.  A hashed key is computed after de-duplication, as it depends only on the row.
    """
    kept = require_not_null(staged, spec.required)
    plain = [(out, src) for out, src in spec.columns if src is not None and (not only or out in only)]
    rows = kept.select(*[F.col(src).alias(out) for out, src in plain], *also).distinct()
    if not spec.hash_parts:
        return rows
    key = surrogate_key(*spec.hash_parts).alias(spec.key)
    return rows.select(*[key if src is None else F.col(out) for out, src in spec.columns], *also)


def build_immigration(staged: DataFrame) -> DataFrame:
    """Arrivals fact: one row per distinct combination of the 11 fact fields."""
    return build_star(staged, specs.IMMIGRATION)


def build_visa_details(staged: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Visa dimension: distinct five-field visa rows of arrivals with full visa data.

    With `columns`, only the distinct values of these are built.
    """
    return build_star(staged, specs.VISA_DETAILS, only=columns)


def build_visa_months(staged: DataFrame) -> DataFrame:
    """Visa rows with year and month: once for each file month whose records hold them."""
    return build_star(staged, specs.VISA_DETAILS, also=("year", "month"))


def build_temperature(staged: DataFrame) -> DataFrame:
    """Temperature dimension keyed by MD5 of date, city and country."""
    return build_star(staged, specs.TEMPERATURE)


def build_demographics(staged: DataFrame) -> DataFrame:
    """Demographics dimension, one row per city and race, keyed by MD5 of the city."""
    return build_star(staged, specs.DEMOGRAPHICS)


def fact_and_visa(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fact and visa tables from one staging frame.

    Each de-duplicates with partial aggregation before its shuffle, so exact
    copies of a record collapse map-side however many there are, and the shuffle
    is spread over every column rather than the id.  A later join of the two on
    the id shuffles de-duplicated rows only; adaptive execution splits a skewed id
    there.  (Hash-partitioning the staged rows by id first would save those join
    shuffles, but would send every copy of a heavily repeated record to one task.)
    """
    return build_immigration(staged), build_visa_details(staged)
