"""The warehouse's main reports as functions of its tables.

Each takes DataFrames, so it runs alike over tables built on the fly and over the
published star tables, where fact and visa rows join without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.functions.dates import expiry_date, sas_date
from wayfarer.operators import dictionary as d
from wayfarer.operators import joins
from wayfarer.operators import places as pl

DEMOGRAPHIC_MEASURES = ("total_population", "median_age", "ave_household_size", "foreign_born_share")


def _ranked(df: DataFrame, k: int, *order) -> DataFrame:
    """First k rows by `order` with their position; top-k is taken before numbering."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def arrivals_per_city(fact: DataFrame, ports: DataFrame) -> DataFrame:
    """Arrivals per destination (city, state_code); codes naming one place count together."""
    per_code = fact.groupBy("city_code").agg(F.count("*").alias("n"))
    located = joins.with_port_city(per_code, ports).where(F.col("port_city").isNotNull())
    return located.groupBy(F.col("port_city").alias("city"), F.col("port_state_code").alias("state_code")).agg(
        F.sum("n").alias("arrivals")
    )


def top_cities(fact: DataFrame, ports: DataFrame, k: int = 10) -> DataFrame:
    """The k most visited port cities."""
    top = _ranked(arrivals_per_city(fact, ports), k, F.desc("arrivals"), F.asc("city"), F.asc("state_code"))
    return top.select("rank", "city", "state_code", "arrivals")


def top_states(fact: DataFrame, labels: DataFrame, hint: d.Hint, k: int = 10) -> DataFrame:
    """The k most visited normalised address states, with their labels."""
    counts = fact.groupBy("state").agg(F.count("*").alias("n"))
    normed = d.normalize_state(counts, labels, hint=hint).where(F.col("state_norm").isNotNull())
    per_state = normed.groupBy(F.col("state_norm").alias("state")).agg(F.sum("n").alias("arrivals"))
    top = _ranked(per_state, k, F.desc("arrivals"), F.asc("state"))
    names = d.code_list(labels, d.FORMAT_STATE, hint).select(
        F.col("code").alias("_code"), F.col("label").alias("state_label")
    )
    out = top.join(names, top["state"] == names["_code"], "left")
    return out.select("rank", "state", "state_label", "arrivals")


def travel_mode_mix(fact: DataFrame, ports: DataFrame) -> DataFrame:
    """Arrivals and share per travel mode within each port state."""
    per_code = fact.groupBy("city_code", "travel_mode").agg(F.count("*").alias("n"))
    located = joins.with_port_city(per_code, ports)
    counts = located.groupBy(F.col("port_state_code").alias("state_code"), "travel_mode").agg(
        F.sum("n").alias("arrivals")
    )
    share = F.col("arrivals") / F.sum("arrivals").over(Window.partitionBy("state_code"))
    return counts.withColumn("share", share)


def age_gender_profile(fact: DataFrame, width: int = 10) -> DataFrame:
    """Arrivals per age band (floor(age / width) * width) and gender; NULLs group."""
    band = (F.floor(F.col("age") / F.lit(width)) * F.lit(width)).cast("int")
    return fact.groupBy(band.alias("age_band"), "gender").agg(F.count("*").alias("arrivals"))


def temperature_correlation(fact: DataFrame, ports: DataFrame, normals: DataFrame) -> DataFrame:
    """Pearson correlation of arrivals with mean temperature over (port city, month).

    `normals` holds one country's climate, keyed (_city, _month).
    """
    per_code = fact.groupBy("city_code", "month").agg(F.count("*").alias("n"))
    located = joins.with_port_city(per_code, ports).where(F.col("port_city").isNotNull())
    pairs = located.groupBy("port_city", "month").agg(F.sum("n").alias("arrivals"))
    joined = pairs.join(
        normals, (pairs["port_city"] == normals["_city"]) & (pairs["month"] == normals["_month"]), "inner"
    )
    return joined.select(F.col("arrivals").cast("double").alias("y"), "mean_temp").agg(
        F.count("*").alias("pairs"), pl.pearson("y", "mean_temp").alias("correlation")
    )


def demographic_correlation(fact: DataFrame, ports: DataFrame, profiles: DataFrame) -> DataFrame:
    """Correlation over destination cities of arrivals with four city measures.

    `profiles` holds one row per (_city, _state).
    """
    per_city = arrivals_per_city(fact, ports)
    cities = per_city.join(
        profiles, (per_city["city"] == profiles["_city"]) & (per_city["state_code"] == profiles["_state"]), "inner"
    )
    pairs = F.array(
        *[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v")) for m in DEMOGRAPHIC_MEASURES]
    )
    long = (
        cities.select(F.col("arrivals").cast("double").alias("y"), F.explode(pairs).alias("m"))
        .select("y", "m.measure", "m.v")
        .where(F.col("v").isNotNull())
    )
    stats = long.groupBy("measure").agg(F.count("*").alias("cities"), pl.pearson("y", "v").alias("correlation"))
    names = fact.sparkSession.createDataFrame([(m,) for m in DEMOGRAPHIC_MEASURES], "measure string")
    out = names.join(F.broadcast(stats), "measure", "left")
    return out.select("measure", F.coalesce("cities", F.lit(0)).alias("cities"), "correlation")


def visa_mix(fact: DataFrame, visa: DataFrame) -> DataFrame:
    """Arrivals per visa type and travel purpose.

    A fact row matching two visa rows counts twice; arrivals without a visa row
    are left out.
    """
    joined = joins.join_visa(fact.select("immigration_id"), visa, "inner")
    return joined.groupBy("visa_type", "travel_purpose").agg(F.count("*").alias("arrivals"))


def visa_expiry_profile(fact: DataFrame, visa: DataFrame) -> DataFrame:
    """Per visa type and expiry month: arrivals and permitted stay in days.

    Unparsed admitted-until text ('D/S' and the like) forms a NULL month.
    """
    joined = joins.join_visa(
        fact.select("immigration_id", "arrival_date"),
        visa.select("visa_id", "visa_type", "visa_expiration"),
        "inner",
    )
    expiry = expiry_date("visa_expiration")
    permitted = F.datediff(expiry, sas_date("arrival_date"))
    return (
        joined.select("visa_type", F.trunc(expiry, "month").alias("expiry_month"), permitted.alias("permitted"))
        .groupBy("visa_type", "expiry_month")
        .agg(
            F.count("*").alias("arrivals"),
            F.min("permitted").alias("min_days"),
            F.avg("permitted").alias("avg_days"),
            F.max("permitted").alias("max_days"),
        )
    )
