"""Climate normals and city profiles, reduced to city grain before any join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer import specs


def city_name(col: str = "city") -> Column:
    """City name for matching: upper-cased, surrounding blanks removed."""
    return F.upper(F.trim(F.col(col)))


def climate_normals(temperature: DataFrame) -> DataFrame:
    """Mean temperature per (city, country, calendar month) over all years.

    Readings of one city name at several sites merge; n_sites counts the sites.
    """
    readings = temperature.where(F.col("ave_temp").isNotNull())
    return readings.groupBy(
        city_name().alias("city"), "country", F.month("date").alias("month")
    ).agg(
        F.avg(F.col("ave_temp").cast("double")).alias("mean_temp"),
        F.count("*").alias("readings"),
        F.count_distinct("latitude", "longitude").alias("n_sites"),
    )


def city_profiles(demographics: DataFrame) -> DataFrame:
    """One demographic profile per (city, state_code) from the per-race rows.

    City-wide values repeat on every race row, so each is a maximum, never a sum.
    Race counts become columns by conditional aggregation in the same pass.
    """
    race_cols = [
        F.max(F.when(F.col("race") == race, F.col("count"))).alias(name)
        for race, name in specs.RACE_COLUMNS
    ]
    prof = demographics.groupBy(city_name().alias("city"), "state_code").agg(
        F.max("total_population").alias("total_population"),
        F.max("median_age").cast("double").alias("median_age"),
        F.max("ave_household_size").cast("double").alias("ave_household_size"),
        F.max("foreign_born").alias("foreign_born"),
        *race_cols,
    )
    share = F.col("foreign_born").cast("double") / F.col("total_population").cast("double")
    names = [n for _, n in specs.RACE_COLUMNS]
    return prof.select(
        "city",
        "state_code",
        "total_population",
        "median_age",
        "ave_household_size",
        "foreign_born",
        share.alias("foreign_born_share"),
        *names,
    )


def pearson(y: str, x: str) -> Column:
    """Pearson correlation that is NULL for fewer than two pairs or zero variance."""
    return F.try_divide(
        F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))
    )
