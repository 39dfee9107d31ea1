"""Tables for analysts, built from the published star tables and stored beside them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer import specs
from wayfarer.operators import places as pl
from wayfarer.operators.joins import with_port_city
from wayfarer.plans.codes import port_cities
from wayfarer.plans.loads import STAR_TABLES, published_star
from wayfarer.plans.places import ALL_CTES

MODES = {"by_air": 1, "by_sea": 2, "by_land": 3}
GENDERS = {"male": "M", "female": "F"}
PURPOSES = {"business": 1, "pleasure": 2, "student": 3}

# DuckDB query stating the expected result over the raw tables.
DESTINATION_MONTH_MART_SQL = f"""{ALL_CTES},
purposes AS (
  SELECT visa_id, bool_or(travel_purpose = 1) AS business, bool_or(travel_purpose = 2) AS pleasure,
         bool_or(travel_purpose = 3) AS student
  FROM visa GROUP BY visa_id)
SELECT l.port_city AS city, l.port_state_code AS state_code, l.year, l.month, count(*) AS arrivals,
       count(*) FILTER (WHERE travel_mode = 1) AS by_air,
       count(*) FILTER (WHERE travel_mode = 2) AS by_sea,
       count(*) FILTER (WHERE travel_mode = 3) AS by_land,
       count(*) FILTER (WHERE gender = 'M') AS male,
       count(*) FILTER (WHERE gender = 'F') AS female,
       avg(age) AS avg_age,
       count(*) FILTER (WHERE business) AS business,
       count(*) FILTER (WHERE pleasure) AS pleasure,
       count(*) FILTER (WHERE student) AS student,
       any_value(n.mean_temp) AS mean_temp,
       CAST(any_value(pr.total_population) AS BIGINT) AS total_population,
       any_value(pr.median_age) AS median_age,
       any_value(pr.foreign_born_share) AS foreign_born_share
FROM located l
LEFT JOIN purposes p ON p.visa_id = l.immigration_id
LEFT JOIN normals n ON n.country = 'United States' AND n.city = l.port_city AND n.month = l.month
LEFT JOIN profiles pr ON pr.city = l.port_city AND pr.state_code = l.port_state_code
WHERE l.port_city IS NOT NULL
GROUP BY ALL
"""


def destination_months(
    fact: DataFrame, visa: DataFrame, temperature: DataFrame, demographics: DataFrame, ports: DataFrame
) -> DataFrame:
    """Arrivals per destination city and month, with the city's climate and population.

    An arrival counts once for a purpose however many visa rows name it.  The visa
    rows are grouped and joined on the id that both tables are bucketed on, and the
    arrivals are counted per port code before any lookup.
    """
    purposes = visa.groupBy("visa_id").agg(
        *(F.max(F.when(F.col("travel_purpose") == code, 1).otherwise(0)).alias(name) for name, code in PURPOSES.items())
    )
    counts = {name: F.count_if(F.col("travel_mode") == code) for name, code in MODES.items()}
    counts |= {name: F.count_if(F.col("gender") == code) for name, code in GENDERS.items()}
    counts |= {name: F.coalesce(F.sum(name), F.lit(0)) for name in PURPOSES}
    counts |= {"arrivals": F.count("*"), "ages": F.count("age"), "years": F.coalesce(F.sum("age"), F.lit(0))}
    per_code = (
        fact.join(purposes, fact["immigration_id"] == purposes["visa_id"], "left")
        .groupBy("city_code", "year", "month")
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    months = (
        with_port_city(per_code, ports)
        .where(F.col("port_city").isNotNull())
        .groupBy(F.col("port_city").alias("city"), F.col("port_state_code").alias("state_code"), "year", "month")
        .agg(*(F.sum(name).alias(name) for name in counts))
    )
    normals = pl.climate_normals(temperature.where(F.col("country") == specs.US_COUNTRY))
    profiles = pl.city_profiles(demographics)
    return (
        months.join(normals.select("city", "month", "mean_temp"), ["city", "month"], "left")
        .join(
            profiles.select("city", "state_code", "total_population", "median_age", "foreign_born_share"),
            ["city", "state_code"],
            "left",
        )
        .select(
            "city",
            "state_code",
            "year",
            "month",
            "arrivals",
            *MODES,
            *GENDERS,
            F.try_divide(F.col("years"), F.col("ages")).alias("avg_age"),
            *PURPOSES,
            "mean_temp",
            F.col("total_population").cast("bigint").alias("total_population"),
            "median_age",
            "foreign_born_share",
        )
    )


def destination_month_mart(spark: SparkSession, root: str) -> DataFrame:
    """Build the destination months from the published star tables and publish them as a table."""
    wh = published_star(spark, root)
    return wh.publish("destination_months", destination_months(*wh.tables(STAR_TABLES), port_cities(spark, root)))
