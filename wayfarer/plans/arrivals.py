"""Reports over the arrivals fact: when, where from, by what mode, who."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.functions.dates import sas_date
from wayfarer.operators import reports
from wayfarer.plans import inputs
from wayfarer.plans.sql_pieces import FACT_CTES, sas_day

# DuckDB queries stating the expected result of each job, over the raw tables.
AGE_GENDER_PROFILE_SQL = f"""{FACT_CTES}
SELECT CAST(floor(age / 10) * 10 AS INTEGER) AS age_band, gender, count(*) AS arrivals
FROM fact GROUP BY ALL
"""

ARRIVALS_ROLLUP_SQL = f"""{FACT_CTES}
SELECT 'year_month_mode' AS level, year, month, travel_mode, count(*) AS arrivals FROM fact GROUP BY ALL
UNION ALL SELECT 'year_month', year, month, NULL, count(*) FROM fact GROUP BY year, month
UNION ALL SELECT 'year', year, NULL, NULL, count(*) FROM fact GROUP BY year
UNION ALL SELECT 'all', NULL, NULL, NULL, count(*) FROM fact
"""

DAILY_PORT_ARRIVALS_SQL = f"""{FACT_CTES}
SELECT city_code, {sas_day("arrival_date")} AS arrival_day, count(*) AS arrivals
FROM fact GROUP BY ALL
"""

GENDER_MIX_BY_COUNTRY_SQL = f"""{FACT_CTES}
SELECT country_code, count(*) AS arrivals,
       count(*) FILTER (WHERE gender = 'F') AS female,
       count(*) FILTER (WHERE gender = 'M') AS male,
       count(*) FILTER (WHERE gender NOT IN ('F', 'M')) AS other,
       count(*) FILTER (WHERE gender IS NULL) AS unknown
FROM fact GROUP BY ALL
"""

COUNTRY_YOY_GROWTH_SQL = f"""{FACT_CTES},
c AS (
  SELECT country_code, month,
         count(*) FILTER (WHERE year = 2016) AS arrivals_2016,
         count(*) FILTER (WHERE year = 2017) AS arrivals_2017
  FROM fact WHERE year IN (2016, 2017) GROUP BY ALL)
SELECT *, CASE WHEN arrivals_2016 <> 0
               THEN (arrivals_2017 - arrivals_2016) * 100.0 / arrivals_2016 END AS growth_pct
FROM c
"""

PORT_MONTH_TREND_SQL = f"""{FACT_CTES},
c AS (SELECT city_code, year, month, count(*) AS arrivals FROM fact GROUP BY ALL)
SELECT c.*, p.arrivals AS prev_arrivals,
       (c.arrivals - p.arrivals) * 100.0 / p.arrivals AS change_pct
FROM c LEFT JOIN c AS p
  ON p.city_code = c.city_code AND p.year * 12 + p.month = c.year * 12 + c.month - 1
"""

TOP_COUNTRIES_PER_PORT_SQL = f"""{FACT_CTES},
c AS (SELECT city_code, country_code, count(*) AS arrivals FROM fact GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY city_code
                                        ORDER BY arrivals DESC, country_code) AS INTEGER) AS rank FROM c)
SELECT city_code, rank, country_code, arrivals FROM r WHERE rank <= 3
"""


def age_gender_profile(spark: SparkSession, root: str, width: int = 10) -> DataFrame:
    """Arrivals per age band and gender."""
    return reports.age_gender_profile(inputs.fact(spark, root), width)


def arrivals_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals at four levels: year-month-mode, year-month, year and overall.

    A `level` column tells a rolled-up NULL from a stored NULL travel mode.
    """
    fact = inputs.fact(spark, root)
    rolled = fact.rollup("year", "month", "travel_mode").agg(
        F.count("*").alias("arrivals"),
        F.grouping_id().alias("gid"),
    )
    level = (
        F.when(F.col("gid") == 0, "year_month_mode")
        .when(F.col("gid") == 1, "year_month")
        .when(F.col("gid") == 3, "year")
        .otherwise("all")
    )
    return rolled.select(level.alias("level"), "year", "month", "travel_mode", "arrivals")


def daily_port_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per port code and arrival day."""
    fact = inputs.fact(spark, root)
    return (
        fact.groupBy("city_code", sas_date("arrival_date").alias("arrival_day"))
        .agg(F.count("*").alias("arrivals"))
    )


def gender_mix_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals by gender per country of residence."""
    fact = inputs.fact(spark, root)
    g = F.col("gender")
    return fact.groupBy("country_code").agg(
        F.count("*").alias("arrivals"),
        F.count_if(g == "F").alias("female"),
        F.count_if(g == "M").alias("male"),
        F.count_if(~g.isin("F", "M")).alias("other"),
        F.count_if(g.isNull()).alias("unknown"),
    )


def monthly_counts(fact: DataFrame, *keys) -> DataFrame:
    return fact.groupBy(*keys).agg(F.count("*").alias("arrivals"))


def country_yoy_growth(
    spark: SparkSession, root: str, base_year: int = 2016, year: int = 2017
) -> DataFrame:
    """Arrivals per country and calendar month in two years, with the growth in percent."""
    fact = inputs.fact(spark, root).where(F.col("year").isin(base_year, year))
    counts = fact.groupBy("country_code", "month").agg(
        F.count_if(F.col("year") == base_year).alias(f"arrivals_{base_year}"),
        F.count_if(F.col("year") == year).alias(f"arrivals_{year}"),
    )
    before, after = F.col(f"arrivals_{base_year}"), F.col(f"arrivals_{year}")
    growth = F.when(before != 0, (after - before) * 100.0 / before)
    return counts.withColumn("growth_pct", growth.cast("double"))


def port_month_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly arrivals per port with the change from the previous calendar month."""
    fact = inputs.fact(spark, root)
    counts = fact.groupBy("city_code", "year", "month").agg(F.count("*").alias("arrivals"))
    month_no = F.col("year") * 12 + F.col("month") - 1
    w = Window.partitionBy("city_code").orderBy("month_no")
    prev = F.lag("arrivals").over(w)
    prev_no = F.lag("month_no").over(w)
    with_prev = counts.withColumn("month_no", month_no).select(
        "city_code",
        "year",
        "month",
        "arrivals",
        F.when(prev_no == F.col("month_no") - 1, prev).alias("prev_arrivals"),
    )
    change = (F.col("arrivals") - F.col("prev_arrivals")) * 100.0 / F.col("prev_arrivals")
    return with_prev.withColumn("change_pct", change.cast("double"))


def top_countries_per_port(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The k leading countries of residence of each port (ties by country code)."""
    fact = inputs.fact(spark, root)
    counts = fact.groupBy("city_code", "country_code").agg(F.count("*").alias("arrivals"))
    w = Window.partitionBy("city_code").orderBy(F.desc("arrivals"), F.asc("country_code"))
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("city_code", "rank", "country_code", "arrivals")


ROLLING_PORT_ARRIVALS_SQL = f"""{FACT_CTES},
d AS (SELECT city_code, arrival_date, count(*) AS arrivals FROM fact GROUP BY ALL)
SELECT city_code, {sas_day("arrival_date")} AS arrival_day, arrivals,
       CAST(sum(arrivals) OVER (PARTITION BY city_code ORDER BY arrival_date
                                RANGE BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS arrivals_7d
FROM d
"""


def rolling_port_arrivals(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Arrivals per port and day with the trailing `days`-day total (that day included).

    The window runs over days already counted per port, so a port's partition
    holds at most one row per calendar day, however busy the port.
    """
    daily = inputs.fact(spark, root).groupBy("city_code", "arrival_date").agg(F.count("*").alias("arrivals"))
    w = Window.partitionBy("city_code").orderBy("arrival_date").rangeBetween(-(days - 1), 0)
    return daily.select(
        "city_code",
        sas_date("arrival_date").alias("arrival_day"),
        "arrivals",
        F.sum("arrivals").over(w).alias(f"arrivals_{days}d"),
    )
