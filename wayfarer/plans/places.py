"""Jobs linking arrivals to the climate and population of their destination."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer import specs
from wayfarer.operators import joins, reports
from wayfarer.operators import places as pl
from wayfarer.operators.regression import standardised_fit
from wayfarer.plans import inputs
from wayfarer.operators.joins import with_port_city
from wayfarer.plans.codes import FACT_PORTS_CTES, port_cities
from wayfarer.session import bounded_broadcast
from wayfarer.sources import tables

# Largest city-grain lookup broadcast to every task; beyond it joins shuffle.
MAX_BROADCAST_CITIES = 2_000_000

# DuckDB pieces of the expected-result queries: the two dimensions, normals and profiles.
PLACES_CTES = r"""
temperature AS (
  SELECT DISTINCT md5(strftime(date, '%Y-%m-%d') || city || country) AS temp_id, *
  FROM (SELECT CAST(try_strptime(dt, '%Y-%m-%d') AS DATE) AS date,
               TRY_CAST(AverageTemperature AS DECIMAL(18,6)) AS ave_temp,
               City AS city, Country AS country, Latitude AS latitude, Longitude AS longitude
        FROM city_temperatures)
  WHERE date IS NOT NULL AND city IS NOT NULL AND country IS NOT NULL),
demographics AS (
  SELECT DISTINCT md5(city || state || state_code) AS demo_id, *
  FROM (SELECT city_name AS city, state,
               TRY_CAST(median_age AS DECIMAL(18,6)) AS median_age,
               CAST(TRY_CAST(male_population AS DECIMAL(38,6)) AS BIGINT) AS male_population,
               CAST(TRY_CAST(female_population AS DECIMAL(38,6)) AS BIGINT) AS female_population,
               CAST(TRY_CAST(total_population AS DECIMAL(38,6)) AS BIGINT) AS total_population,
               CAST(TRY_CAST(foreign_born AS DECIMAL(38,6)) AS BIGINT) AS foreign_born,
               TRY_CAST(average_household_size AS DECIMAL(18,6)) AS ave_household_size,
               state_code, race,
               CAST(TRY_CAST(count AS DECIMAL(38,6)) AS BIGINT) AS count
        FROM city_demographics)
  WHERE city IS NOT NULL AND state IS NOT NULL AND state_code IS NOT NULL
    AND male_population IS NOT NULL AND female_population IS NOT NULL
    AND total_population IS NOT NULL),
normals AS (
  SELECT upper(trim(city)) AS city, country, CAST(month(date) AS INTEGER) AS month,
         avg(CAST(ave_temp AS DOUBLE)) AS mean_temp, count(*) AS readings,
         count(DISTINCT (latitude, longitude)) AS n_sites
  FROM temperature WHERE ave_temp IS NOT NULL GROUP BY ALL),
profiles AS (
  SELECT upper(trim(city)) AS city, state_code,
         max(total_population) AS total_population,
         CAST(max(median_age) AS DOUBLE) AS median_age,
         CAST(max(ave_household_size) AS DOUBLE) AS ave_household_size,
         max(foreign_born) AS foreign_born,
         CAST(max(foreign_born) AS DOUBLE) / CAST(max(total_population) AS DOUBLE) AS foreign_born_share,
         max(count) FILTER (WHERE race = 'White') AS white,
         max(count) FILTER (WHERE race = 'Hispanic or Latino') AS hispanic_or_latino,
         max(count) FILTER (WHERE race = 'Black or African-American') AS black_or_african_american,
         max(count) FILTER (WHERE race = 'Asian') AS asian,
         max(count) FILTER (WHERE race = 'American Indian and Alaska Native')
           AS american_indian_and_alaska_native
  FROM demographics GROUP BY ALL)
"""

ALL_CTES = FACT_PORTS_CTES + ", " + PLACES_CTES + r""",
located AS (
  SELECT f.*, p.city AS port_city, p.state_code AS port_state_code
  FROM fact f LEFT JOIN port_cities p ON p.city_code = f.city_code),
with_climate AS (
  SELECT l.*, n.mean_temp, n.n_sites
  FROM located l LEFT JOIN normals n
    ON n.country = 'United States' AND n.city = l.port_city AND n.month = l.month),
with_profile AS (
  SELECT l.*, pr.total_population, pr.median_age, pr.ave_household_size, pr.foreign_born,
         pr.foreign_born_share, pr.white, pr.hispanic_or_latino, pr.black_or_african_american,
         pr.asian, pr.american_indian_and_alaska_native
  FROM located l LEFT JOIN profiles pr
    ON pr.city = l.port_city AND pr.state_code = l.port_state_code)
"""

CITY_CLIMATE_NORMALS_SQL = f"WITH {PLACES_CTES} SELECT * FROM normals"
CITY_DEMOGRAPHIC_PROFILE_SQL = f"WITH {PLACES_CTES} SELECT * FROM profiles"
ARRIVALS_WITH_CLIMATE_SQL = f"{ALL_CTES} SELECT * FROM with_climate"
ARRIVALS_WITH_DEMOGRAPHICS_SQL = f"{ALL_CTES} SELECT * FROM with_profile"

_PEARSON = "CASE WHEN regr_sxx({y}, {x}) * regr_syy({y}, {x}) > 0 THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END"

TEMPERATURE_CORRELATION_SQL = f"""{ALL_CTES},
pairs AS (
  SELECT l.port_city, l.month, count(*) AS arrivals, any_value(n.mean_temp) AS mean_temp
  FROM located l JOIN normals n
    ON n.country = 'United States' AND n.city = l.port_city AND n.month = l.month
  WHERE l.port_city IS NOT NULL GROUP BY l.port_city, l.month)
SELECT count(*) AS pairs,
       {_PEARSON.format(y="CAST(arrivals AS DOUBLE)", x="mean_temp")} AS correlation
FROM pairs
"""

DEMOGRAPHIC_CORRELATION_SQL = f"""{ALL_CTES},
cities AS (
  SELECT pr.*, (SELECT count(*) FROM located l
                WHERE l.port_city = pr.city AND l.port_state_code = pr.state_code) AS arrivals
  FROM profiles pr
  WHERE EXISTS (SELECT 1 FROM located l WHERE l.port_city = pr.city AND l.port_state_code = pr.state_code)),
m AS (
  SELECT 'total_population' AS measure, CAST(total_population AS DOUBLE) AS v, arrivals FROM cities
  UNION ALL SELECT 'median_age', median_age, arrivals FROM cities
  UNION ALL SELECT 'ave_household_size', ave_household_size, arrivals FROM cities
  UNION ALL SELECT 'foreign_born_share', foreign_born_share, arrivals FROM cities),
names AS (SELECT * FROM (VALUES ('total_population'), ('median_age'), ('ave_household_size'),
                                ('foreign_born_share')) AS t(measure))
SELECT names.measure, count(m.v) AS cities,
       {_PEARSON.format(y="CAST(m.arrivals AS DOUBLE)", x="m.v")} AS correlation
FROM names LEFT JOIN m ON m.measure = names.measure AND m.v IS NOT NULL
GROUP BY names.measure
"""

ARRIVALS_BY_TEMPERATURE_BAND_SQL = f"""{ALL_CTES}
SELECT CAST(floor(mean_temp / 5) * 5 AS INTEGER) AS band, count(*) AS arrivals,
       count(DISTINCT port_city) AS cities
FROM with_climate WHERE mean_temp IS NOT NULL GROUP BY ALL
"""

ARRIVALS_BY_POPULATION_BAND_SQL = f"""{ALL_CTES}
SELECT CASE WHEN total_population < 100000 THEN '<100k'
            WHEN total_population < 250000 THEN '100k-250k'
            WHEN total_population < 500000 THEN '250k-500k'
            WHEN total_population < 1000000 THEN '500k-1M'
            ELSE '>=1M' END AS band,
       count(*) AS arrivals, count(DISTINCT (port_city, port_state_code)) AS cities
FROM with_profile WHERE total_population IS NOT NULL GROUP BY ALL
"""

ARRIVALS_PER_CAPITA_SQL = f"""{ALL_CTES}
SELECT port_city AS city, port_state_code AS state_code, count(*) AS arrivals,
       any_value(total_population) AS total_population,
       count(*) * 1000.0 / any_value(total_population) AS per_1000
FROM with_profile WHERE total_population > 0 GROUP BY port_city, port_state_code
"""

FOREIGN_BORN_SHARE_RANK_SQL = f"""WITH {PLACES_CTES}
SELECT state_code, city, foreign_born_share,
       CAST(row_number() OVER (PARTITION BY state_code ORDER BY foreign_born_share DESC, city) AS INTEGER) AS rank
FROM profiles WHERE foreign_born_share IS NOT NULL
"""

TEMPERATURE_ANOMALY_SQL = f"""WITH {PLACES_CTES},
r AS (SELECT upper(trim(city)) AS city, country, CAST(year(date) AS INTEGER) AS year,
             CAST(month(date) AS INTEGER) AS month, CAST(ave_temp AS DOUBLE) AS t
      FROM temperature WHERE ave_temp IS NOT NULL)
SELECT r.city, r.country, r.year, count(*) AS readings, avg(r.t - n.mean_temp) AS mean_anomaly
FROM r JOIN normals n ON n.city = r.city AND n.country = r.country AND n.month = r.month
GROUP BY ALL
"""

DECADE_WARMING_TREND_SQL = f"""WITH {PLACES_CTES},
d AS (SELECT upper(trim(city)) AS city, country, CAST(floor(year(date) / 10) * 10 AS INTEGER) AS decade,
             count(*) AS readings, avg(CAST(ave_temp AS DOUBLE)) AS mean_temp
      FROM temperature WHERE ave_temp IS NOT NULL GROUP BY ALL)
SELECT d.*, d.mean_temp - p.mean_temp AS change
FROM d LEFT JOIN d AS p ON p.city = d.city AND p.country = d.country AND p.decade = d.decade - 10
"""

UNMATCHED_PORT_CITIES_SQL = f"""{ALL_CTES},
codes AS (SELECT city_code, count(*) AS arrivals FROM fact GROUP BY city_code),
t AS (SELECT DISTINCT upper(trim(city)) AS city FROM temperature WHERE country = 'United States'),
dm AS (SELECT DISTINCT upper(trim(city)) AS city, state_code FROM demographics),
x AS (
  SELECT c.city_code, p.canonical_code, p.city, p.state_code,
         coalesce(p.city IN (SELECT city FROM t), false) AS has_temperature,
         coalesce(EXISTS (SELECT 1 FROM dm WHERE dm.city = p.city AND dm.state_code = p.state_code), false)
           AS has_demographics,
         c.arrivals
  FROM codes c LEFT JOIN port_cities p ON p.city_code = c.city_code)
SELECT * FROM x WHERE NOT has_temperature OR NOT has_demographics
"""


def normals(spark: SparkSession, root: str) -> DataFrame:
    """Climate normals from the temperature dimension."""
    return pl.climate_normals(inputs.temperature(spark, root))


def profiles(spark: SparkSession, root: str) -> DataFrame:
    """City profiles from the demographics dimension."""
    return pl.city_profiles(inputs.demographics(spark, root))


def temperature_rows(spark: SparkSession, root: str) -> int:
    """Rows of the temperature extract (from file metadata); bounds any grouping of it."""
    return tables.read_city_temperatures(spark, root).count()


def demographics_rows(spark: SparkSession, root: str) -> int:
    """Rows of the demographics extract (from file metadata); bounds any grouping of it."""
    return tables.read_city_demographics(spark, root).count()


def us_normals(spark: SparkSession, root: str, country: str = specs.US_COUNTRY) -> DataFrame:
    """Normals of one country keyed (_city, _month) for joining, broadcast under a bound."""
    n = normals(spark, root).where(F.col("country") == country)
    return bounded_broadcast(
        n.select(F.col("city").alias("_city"), F.col("month").alias("_month"), "mean_temp", "n_sites"),
        MAX_BROADCAST_CITIES,
        temperature_rows(spark, root),
    )


def city_climate_normals(spark: SparkSession, root: str) -> DataFrame:
    """Mean temperature per city, country and calendar month, with sites and readings."""
    return normals(spark, root)


def city_demographic_profile(spark: SparkSession, root: str) -> DataFrame:
    """One demographic profile per city and state."""
    return profiles(spark, root)


def _with_climate(spark: SparkSession, root: str, fact: DataFrame) -> DataFrame:
    located = with_port_city(fact, port_cities(spark, root))
    return joins.join_temperature(located, us_normals(spark, root))


def arrivals_with_climate(spark: SparkSession, root: str) -> DataFrame:
    """Each arrival with its port city's US mean temperature for the fact month."""
    return _with_climate(spark, root, inputs.fact(spark, root))


def _profile_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Profiles keyed (_city, _state) for joining, broadcast under a bound."""
    p = profiles(spark, root)
    return bounded_broadcast(
        p.withColumnRenamed("city", "_city").withColumnRenamed("state_code", "_state"),
        MAX_BROADCAST_CITIES,
        demographics_rows(spark, root),
    )


def _with_profile(spark: SparkSession, root: str, fact: DataFrame) -> DataFrame:
    located = with_port_city(fact, port_cities(spark, root))
    return joins.join_demographics(located, _profile_lookup(spark, root))


def arrivals_with_demographics(spark: SparkSession, root: str) -> DataFrame:
    """Each arrival with its port city's demographic profile; rows are not multiplied."""
    return _with_profile(spark, root, inputs.fact(spark, root))


def temperature_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of arrivals with mean temperature over (port city, month)."""
    return reports.temperature_correlation(
        inputs.fact(spark, root), port_cities(spark, root), us_normals(spark, root)
    )


def demographic_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation over destination cities of arrivals with four city measures."""
    return reports.demographic_correlation(
        inputs.fact(spark, root), port_cities(spark, root), _profile_lookup(spark, root)
    )


def arrivals_by_temperature_band(spark: SparkSession, root: str, width: int = 5) -> DataFrame:
    """Arrivals by the destination's usual temperature in the arrival month, in bands."""
    fact = inputs.fact(spark, root).select("city_code", "month")
    joined = _with_climate(spark, root, fact).where(F.col("mean_temp").isNotNull())
    band = (F.floor(F.col("mean_temp") / width) * width).cast("int")
    return joined.groupBy(band.alias("band")).agg(
        F.count("*").alias("arrivals"), F.count_distinct("port_city").alias("cities")
    )


def population_band(total: str = "total_population"):
    t = F.col(total)
    return (
        F.when(t < 100_000, "<100k")
        .when(t < 250_000, "100k-250k")
        .when(t < 500_000, "250k-500k")
        .when(t < 1_000_000, "500k-1M")
        .otherwise(">=1M")
    )


def arrivals_by_population_band(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals grouped by the population size of the destination city."""
    fact = inputs.fact(spark, root).select("city_code")
    joined = _with_profile(spark, root, fact).where(F.col("total_population").isNotNull())
    return joined.groupBy(population_band().alias("band")).agg(
        F.count("*").alias("arrivals"),
        F.count_distinct("port_city", "port_state_code").alias("cities"),
    )


def arrivals_per_capita(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per thousand residents for each destination city with demographics."""
    per_code = inputs.fact(spark, root).groupBy("city_code").agg(F.count("*").alias("n"))
    joined = _with_profile(spark, root, per_code).where(F.col("total_population") > 0)
    per_city = joined.groupBy(
        F.col("port_city").alias("city"), F.col("port_state_code").alias("state_code")
    ).agg(F.sum("n").alias("arrivals"), F.max("total_population").alias("total_population"))
    return per_city.withColumn(
        "per_1000", F.col("arrivals") * 1000.0 / F.col("total_population")
    )


def foreign_born_share_rank(spark: SparkSession, root: str) -> DataFrame:
    """Cities of each state ranked by their share of foreign-born residents."""
    p = profiles(spark, root).where(F.col("foreign_born_share").isNotNull())
    w = Window.partitionBy("state_code").orderBy(F.desc("foreign_born_share"), F.asc("city"))
    return p.select("state_code", "city", "foreign_born_share", F.row_number().over(w).alias("rank"))


def temperature_anomaly(spark: SparkSession, root: str) -> DataFrame:
    """Yearly mean anomaly per city against the city's long-run monthly normals.

    Normals come from a grouped aggregation (combined map-side) joined back to the
    readings, so a city holding a large share of the readings never has to sit in
    one task, as it would in a window over the city.
    """
    t = inputs.temperature(spark, root).where(F.col("ave_temp").isNotNull()).select(
        pl.city_name().alias("city"),
        "country",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.col("ave_temp").cast("double").alias("t"),
    )
    n = bounded_broadcast(
        normals(spark, root).select(
            F.col("city").alias("_city"),
            F.col("country").alias("_country"),
            F.col("month").alias("_month"),
            "mean_temp",
        ),
        MAX_BROADCAST_CITIES,
        temperature_rows(spark, root),
    )
    cond = (t["city"] == n["_city"]) & (t["country"] == n["_country"]) & (t["month"] == n["_month"])
    anomalies = t.join(n, cond, "inner").withColumn("anomaly", F.col("t") - F.col("mean_temp"))
    return anomalies.groupBy("city", "country", "year").agg(
        F.count("*").alias("readings"), F.avg("anomaly").alias("mean_anomaly")
    )


def decade_warming_trend(spark: SparkSession, root: str) -> DataFrame:
    """Mean temperature per city and decade, with the change from the decade before."""
    t = inputs.temperature(spark, root).where(F.col("ave_temp").isNotNull())
    decade = (F.floor(F.year("date") / 10) * 10).cast("int")
    per = t.groupBy(pl.city_name().alias("city"), "country", decade.alias("decade")).agg(
        F.count("*").alias("readings"), F.avg(F.col("ave_temp").cast("double")).alias("mean_temp")
    )
    w = Window.partitionBy("city", "country").orderBy("decade")
    prev_ok = F.lag("decade").over(w) == F.col("decade") - 10
    return per.withColumn(
        "change", F.when(prev_ok, F.col("mean_temp") - F.lag("mean_temp").over(w))
    )


def unmatched_port_cities(spark: SparkSession, root: str) -> DataFrame:
    """Fact port codes whose city reaches no temperature or no demographics city."""
    codes = inputs.fact(spark, root).groupBy("city_code").agg(F.count("*").alias("arrivals"))
    ports = port_cities(spark, root).select(
        F.col("city_code").alias("_pc"), "canonical_code", "city", "state_code"
    )
    t_cities = (
        inputs.temperature(spark, root)
        .where(F.col("country") == specs.US_COUNTRY)
        .select(pl.city_name().alias("_tcity"))
        .distinct()
        .withColumn("_t", F.lit(True))
    )
    d_cities = (
        inputs.demographics(spark, root)
        .select(pl.city_name().alias("_dcity"), F.col("state_code").alias("_dstate"))
        .distinct()
        .withColumn("_d", F.lit(True))
    )
    x = codes.join(ports, codes["city_code"] == ports["_pc"], "left")
    x = x.join(
        bounded_broadcast(t_cities, MAX_BROADCAST_CITIES, temperature_rows(spark, root)),
        x["city"] == t_cities["_tcity"],
        "left",
    )
    x = x.join(
        bounded_broadcast(d_cities, MAX_BROADCAST_CITIES, demographics_rows(spark, root)),
        (x["city"] == d_cities["_dcity"]) & (x["state_code"] == d_cities["_dstate"]),
        "left",
    )
    out = x.select(
        "city_code",
        "canonical_code",
        "city",
        "state_code",
        F.coalesce("_t", F.lit(False)).alias("has_temperature"),
        F.coalesce("_d", F.lit(False)).alias("has_demographics"),
        "arrivals",
    )
    return out.where(~F.col("has_temperature") | ~F.col("has_demographics"))


PORT_CITY_DIMENSION_SQL = f"""{ALL_CTES},
sites AS (SELECT upper(trim(city)) AS city, count(DISTINCT (latitude, longitude)) AS n_sites
          FROM temperature WHERE country = 'United States' GROUP BY 1)
SELECT p.city, p.state_code, list_sort(list(p.city_code)) AS port_codes,
       coalesce(any_value(s.n_sites), 0) AS n_sites, any_value(pr.total_population) AS total_population
FROM port_cities p
LEFT JOIN sites s ON s.city = p.city
LEFT JOIN profiles pr ON pr.city = p.city AND pr.state_code = p.state_code
WHERE p.city IS NOT NULL
GROUP BY p.city, p.state_code
"""

PORT_CITY_SEASONALITY_SQL = f"""{ALL_CTES}
SELECT port_city AS city, port_state_code AS state_code, month, count(*) AS arrivals,
       count(*) / sum(count(*)) OVER (PARTITION BY port_city, port_state_code) AS share
FROM located WHERE port_city IS NOT NULL
GROUP BY port_city, port_state_code, month
"""


def port_city_dimension(spark: SparkSession, root: str) -> DataFrame:
    """One row per destination city (city, state): its port codes, the US temperature
    sites of its name and its population, so reports share one city identity."""
    ports = port_cities(spark, root).where(F.col("city").isNotNull())
    cities = ports.groupBy("city", "state_code").agg(F.array_sort(F.collect_list("city_code")).alias("port_codes"))
    sites = (
        inputs.temperature(spark, root)
        .where(F.col("country") == specs.US_COUNTRY)
        .groupBy(pl.city_name().alias("_scity"))
        .agg(F.count_distinct("latitude", "longitude").alias("n_sites"))
    )
    with_sites = cities.join(
        bounded_broadcast(sites, MAX_BROADCAST_CITIES, temperature_rows(spark, root)),
        cities["city"] == sites["_scity"],
        "left",
    )
    p = _profile_lookup(spark, root).select("_city", "_state", "total_population")
    out = with_sites.join(p, (with_sites["city"] == p["_city"]) & (with_sites["state_code"] == p["_state"]), "left")
    return out.select(
        "city", "state_code", "port_codes", F.coalesce("n_sites", F.lit(0)).alias("n_sites"), "total_population"
    )


def port_city_seasonality(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per destination city and calendar month, with the month's share of
    the city's arrivals: the seasonal profile that climate questions start from."""
    per_code = inputs.fact(spark, root).groupBy("city_code", "month").agg(F.count("*").alias("n"))
    located = with_port_city(per_code, port_cities(spark, root)).where(F.col("port_city").isNotNull())
    counts = located.groupBy(
        F.col("port_city").alias("city"), F.col("port_state_code").alias("state_code"), "month"
    ).agg(F.sum("n").alias("arrivals"))
    share = F.col("arrivals") / F.sum("arrivals").over(Window.partitionBy("city", "state_code"))
    return counts.withColumn("share", share)


FACTORS = ("mean_temp", *reports.DEMOGRAPHIC_MEASURES)


def destination_popularity_factors(spark: SparkSession, root: str) -> DataFrame:
    """How arrivals go with a city's climate and population, all measures weighed together.

    Cities lacking one of the measures are left out.  `weight` is in standard
    deviations of arrivals for one of the measure.
    """
    cities = reports.arrivals_per_city(inputs.fact(spark, root), port_cities(spark, root))
    climate = us_normals(spark, root).groupBy("_city").agg(F.avg("mean_temp").alias("mean_temp"))
    p = _profile_lookup(spark, root)
    measured = (
        cities.join(climate, cities["city"] == climate["_city"])
        .drop("_city")
        .join(p, (cities["city"] == p["_city"]) & (cities["state_code"] == p["_state"]))
        .select("arrivals", *FACTORS)
        .dropna()
    )
    count, weights, explained = standardised_fit(measured, "arrivals", FACTORS)
    rows = [(name, weight, count, explained) for name, weight in zip(FACTORS, weights or [None] * len(FACTORS))]
    return spark.createDataFrame(rows, "measure string, weight double, cities bigint, r_squared double")


SUGGEST_CITY_MATCHES_SQL = f"""{ALL_CTES},
cities AS (SELECT upper(trim(port_city)) AS city, port_state_code AS state_code, count(*) AS arrivals
           FROM located WHERE port_city IS NOT NULL GROUP BY ALL),
names AS (SELECT DISTINCT 'temperature' AS target, upper(trim(city)) AS name, NULL AS state
          FROM temperature WHERE country = 'United States'
          UNION ALL SELECT DISTINCT 'demographics', upper(trim(city)), state_code FROM demographics),
wanted AS (SELECT t.target, c.* FROM cities c, (VALUES ('temperature'), ('demographics')) AS t(target)
           WHERE NOT EXISTS (SELECT 1 FROM names n WHERE n.target = t.target AND n.name = c.city
                             AND (n.state IS NULL OR n.state = c.state_code))),
near AS (SELECT w.*, n.name AS candidate, CAST(levenshtein(w.city, n.name) AS INTEGER) AS distance
         FROM wanted w LEFT JOIN names n ON n.target = w.target AND (n.state IS NULL OR n.state = w.state_code)),
r AS (SELECT *, row_number() OVER (PARTITION BY target, city, state_code ORDER BY distance, candidate) AS k FROM near)
SELECT target, city, state_code, arrivals, candidate, distance FROM r WHERE k = 1
"""


def closest_names(wanted: DataFrame, names: DataFrame) -> DataFrame:
    """For each wanted `city` of an `area`, the `name` of that area needing the fewest edits.

    Returns area, city, candidate and distance; equal distances go to the first name.
    The wanted cities of an area travel to its names as one small list (a code
    dictionary bounds them), and only the best name of each leaves a task.
    """
    lists = wanted.groupBy("area").agg(F.collect_set("city").alias("cities"))
    pairs = names.join(bounded_broadcast(lists, MAX_BROADCAST_CITIES), "area").select("area", "name", F.explode("cities").alias("city"))
    nearest = F.min(F.struct(F.levenshtein("city", "name").alias("distance"), "name")).alias("nearest")
    return pairs.groupBy("area", "city").agg(nearest).select(
        "area", "city", F.col("nearest.name").alias("candidate"), "nearest.distance"
    )


def suggest_city_matches(spark: SparkSession, root: str) -> DataFrame:
    """For port cities whose name finds no climate or no population, the closest name that does.

    Climate is looked up among all US sites, population among the cities of the state.
    """
    cities = reports.arrivals_per_city(inputs.fact(spark, root), port_cities(spark, root))
    cities = cities.groupBy(pl.city_name().alias("city"), "state_code").agg(F.sum("arrivals").alias("arrivals"))
    sites = inputs.temperature(spark, root).where(F.col("country") == specs.US_COUNTRY)
    known = {
        "temperature": (F.lit("US"), sites.select(F.lit("US").alias("area"), pl.city_name().alias("name"))),
        "demographics": (
            F.col("state_code"),
            inputs.demographics(spark, root).select(F.col("state_code").alias("area"), pl.city_name().alias("name")),
        ),
    }
    found = []
    for target, (area, names) in known.items():
        names = names.distinct()
        asked = cities.withColumn("area", area)
        missing = asked.join(names, (asked["area"] == names["area"]) & (asked["city"] == names["name"]), "left_anti")
        best = missing.join(closest_names(missing, names), ["area", "city"], "left")
        found.append(best.select(F.lit(target).alias("target"), "city", "state_code", "arrivals", "candidate", "distance"))
    return found[0].unionByName(found[1])
