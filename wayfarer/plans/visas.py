"""Visa questions: who arrived on which visa, for what purpose and for how long."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from wayfarer.operators import joins, reports, star
from wayfarer.plans import inputs
from wayfarer.plans.sql_pieces import FACT_CTES, expiry_day, sas_day

# DuckDB queries stating the expected result of each job, over the raw tables.
VISA_MIX_SQL = f"""{FACT_CTES}
SELECT visa_type, travel_purpose, count(*) AS arrivals
FROM fact JOIN visa ON immigration_id = visa_id
GROUP BY ALL
"""

ARRIVALS_WITH_VISA_SQL = f"""{FACT_CTES}
SELECT * FROM fact LEFT JOIN visa ON immigration_id = visa_id
"""

FACT_WITHOUT_VISA_SQL = f"""{FACT_CTES}
SELECT * FROM fact WHERE immigration_id NOT IN (SELECT visa_id FROM visa)
"""

VISA_WITHOUT_FACT_SQL = f"""{FACT_CTES}
SELECT * FROM visa WHERE visa_id NOT IN (SELECT immigration_id FROM fact)
"""

VISA_MIX_BY_COUNTRY_SQL = f"""{FACT_CTES}
SELECT country_code, visa_type, count(*) AS arrivals,
       count(*) / sum(count(*)) OVER (PARTITION BY country_code) AS share
FROM fact JOIN visa ON immigration_id = visa_id
GROUP BY country_code, visa_type
"""

VISA_EXPIRY_PROFILE_SQL = f"""{FACT_CTES},
j AS (
  SELECT visa_type, {expiry_day("visa_expiration")} AS e, {sas_day("arrival_date")} AS a
  FROM fact JOIN visa ON immigration_id = visa_id)
SELECT visa_type, CAST(date_trunc('month', e) AS DATE) AS expiry_month,
       count(*) AS arrivals, CAST(min(e - a) AS INTEGER) AS min_days, avg(e - a) AS avg_days,
       CAST(max(e - a) AS INTEGER) AS max_days
FROM j GROUP BY ALL
"""


def visa_mix(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per visa type and travel purpose (fact rows joined to visa rows)."""
    return reports.visa_mix(*inputs.fact_and_visa(spark, root))


def arrivals_with_visa(spark: SparkSession, root: str) -> DataFrame:
    """Each fact row with its visa details (left join; one row per matching visa row)."""
    fact, visa = inputs.fact_and_visa(spark, root)
    return joins.join_visa(fact, visa, "left")


def fact_without_visa(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows whose arrival id has no visa row."""
    staged = inputs.staged_arrivals(spark, root)
    visa_ids = star.build_visa_details(staged, ["visa_id"])
    # Copies of a row share its id, so only rows without a visa need to be de-duplicated.
    return star.build_immigration(joins.fact_without_visa(staged, visa_ids, key="id"))


def visa_without_fact(spark: SparkSession, root: str) -> DataFrame:
    """Visa rows whose id has no arrival in the fact table."""
    fact, visa = inputs.fact_and_visa(spark, root)
    return joins.visa_without_fact(fact.select("immigration_id"), visa)


def visa_mix_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Visa types per country of residence, with each type's share of the country."""
    fact, visa = inputs.fact_and_visa(spark, root)
    joined = joins.join_visa(fact.select("immigration_id", "country_code"), visa, "inner")
    counts = joined.groupBy("country_code", "visa_type").agg(F.count("*").alias("arrivals"))
    per_country = Window.partitionBy("country_code")
    return counts.withColumn(
        "share", F.col("arrivals") / F.sum("arrivals").over(per_country)
    )


def visa_expiry_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per visa type and expiry month: arrivals and permitted stay in days."""
    return reports.visa_expiry_profile(*inputs.fact_and_visa(spark, root))