"""Jobs over the raw arrival records: flights, stays, repeat and late records, data quality.

Several jobs first remove exact duplicate records (all fields, NULLs equal), as
the source files repeat some rows verbatim.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer import specs
from wayfarer.functions.dates import expiry_date, sas_date
from wayfarer.operators import staging
from wayfarer.operators.relational import distinct_rows_of
from wayfarer.plans.sql_pieces import expiry_day, sas_day
from wayfarer.sources import tables

# DuckDB queries stating the expected result of each job.
RECORDS = "WITH records AS (SELECT DISTINCT * FROM arrival_records)"

AIRLINE_PORT_MIX_SQL = f"""{RECORDS}
SELECT airline, i94port AS port, count(*) AS arrivals,
       count(*) / sum(count(*)) OVER (PARTITION BY airline) AS share
FROM records WHERE airline IS NOT NULL AND i94port IS NOT NULL
GROUP BY airline, i94port
"""

BUSIEST_FLIGHTS_SQL = f"""{RECORDS},
c AS (SELECT airline, fltno AS flight_no, {sas_day("arrdate")} AS arrival_day, count(*) AS arrivals
      FROM records WHERE airline IS NOT NULL AND fltno IS NOT NULL AND fltno <> 'LAND'
      GROUP BY ALL),
r AS (SELECT CAST(row_number() OVER (ORDER BY arrivals DESC, airline, flight_no, arrival_day) AS INTEGER)
             AS rank, * FROM c)
SELECT * FROM r WHERE rank <= 20
"""

ARRIVAL_DATES_DECODED_SQL = f"""
WITH d AS (SELECT DISTINCT CAST(cicid AS BIGINT) AS id, CAST(arrdate AS INTEGER) AS arrival_date,
                  dtaddto AS visa_expiration
           FROM arrival_records WHERE cicid IS NOT NULL)
SELECT *, {sas_day("arrival_date")} AS arrival_day, {expiry_day("visa_expiration")} AS expiry_day,
       CAST({expiry_day("visa_expiration")} - {sas_day("arrival_date")} AS INTEGER) AS permitted_days
FROM d
"""

_FIELDS = ", ".join(
    f"{src} AS {dst}" for src, dst in specs.ARRIVAL_RENAMES
)

_DIFF = ",\n".join(
    f"CASE WHEN count(DISTINCT {n}) > 1 OR (count(DISTINCT {n}) >= 1 AND bool_or({n} IS NULL)) "
    f"THEN '{n}' END"
    for n in specs.STAGING_FIELDS
)

CONFLICTING_ARRIVAL_VERSIONS_SQL = f"""
WITH v AS (SELECT DISTINCT {_FIELDS} FROM arrival_records WHERE cicid IS NOT NULL)
SELECT CAST(id AS BIGINT) AS id, count(*) AS versions,
       list_sort(list_filter([{_DIFF}], lambda x: x IS NOT NULL)) AS differing_fields
FROM v GROUP BY id HAVING count(*) >= 2
"""

DUPLICATE_RAW_ROWS_SQL = """
SELECT 'arrivals' AS dataset, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT cicid, i94yr, i94mon, i94res, i94port, arrdate, i94mode,
               i94addr, i94bir, i94visa, gender, fltno, admnum, visatype, dtaddto FROM arrival_records)) AS distinct_rows
FROM arrival_records
UNION ALL
SELECT 'temperatures', count(*),
       (SELECT count(*) FROM (SELECT DISTINCT dt, AverageTemperature, City, Country, Latitude, Longitude
                              FROM city_temperatures))
FROM city_temperatures
UNION ALL
SELECT 'demographics', count(*),
       (SELECT count(*) FROM (SELECT DISTINCT city_name, state, median_age, male_population,
               female_population, total_population, foreign_born, average_household_size, state_code,
               race, count FROM city_demographics))
FROM city_demographics
"""

DUPLICATE_RAW_ROWS_SQL = f"""
WITH c AS ({DUPLICATE_RAW_ROWS_SQL})
SELECT dataset, row_count, distinct_rows, row_count - distinct_rows AS duplicate_rows FROM c
"""

LATE_ARRIVAL_REPORTS_SQL = f"""
WITH d AS (SELECT DISTINCT {_FIELDS} FROM arrival_records),
t AS (SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
             {sas_day("arrival_date")} < make_date(CAST(year AS INTEGER), CAST(month AS INTEGER), 1) AS late
      FROM d WHERE year IS NOT NULL AND month IS NOT NULL AND arrival_date IS NOT NULL)
SELECT year, month, count(*) AS rows, count(*) FILTER (WHERE late) AS late_rows,
       count(*) FILTER (WHERE late) / count(*) AS late_share
FROM t GROUP BY ALL
"""

NULL_PROFILE_ARRIVALS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{dst}' AS column_name, count(*) FILTER (WHERE {src} IS NULL) AS null_count, "
    f"count(*) AS row_count FROM arrival_records"
    for src, dst in specs.ARRIVAL_RENAMES
)

OVERSTAY_CANDIDATES_SQL = f"""{RECORDS},
t AS (SELECT CAST(cicid AS BIGINT) AS cicid, CAST(admnum AS BIGINT) AS admnum, visatype,
             {sas_day("arrdate")} AS arrival_day, {expiry_day("dtaddto")} AS expiry_day,
             {sas_day("depdate")} AS departure_day
      FROM records WHERE cicid IS NOT NULL)
SELECT DISTINCT *, CAST(coalesce(departure_day, DATE '2018-06-30') - expiry_day AS INTEGER) AS days_over
FROM t
WHERE expiry_day IS NOT NULL
  AND (departure_day > expiry_day OR (departure_day IS NULL AND expiry_day < DATE '2018-06-30'))
"""

REPEAT_TRAVELLERS_SQL = f"""{RECORDS}
SELECT CAST(admnum AS BIGINT) AS admission_number, count(DISTINCT cicid) AS arrivals,
       {sas_day("min(arrdate)")} AS first_arrival, {sas_day("max(arrdate)")} AS last_arrival
FROM records WHERE cicid IS NOT NULL AND admnum IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT cicid) >= 2
"""

STAY_LENGTH_PROFILE_SQL = f"""{RECORDS},
s AS (SELECT visatype, CASE WHEN depdate >= arrdate THEN CAST(depdate - arrdate AS INTEGER) END AS stay,
             depdate < arrdate AS negative
      FROM records WHERE visatype IS NOT NULL)
SELECT visatype AS visa_type, count(stay) AS stays, min(stay) AS min_days,
       percentile_disc(0.5) WITHIN GROUP (ORDER BY stay) AS median_days,
       avg(stay) AS avg_days, max(stay) AS max_days,
       count(*) FILTER (WHERE negative) AS negative_stays
FROM s GROUP BY 1
"""


def records(spark: SparkSession, root: str, columns=None) -> DataFrame:
    return tables.read_arrival_records(spark, root, columns)


def distinct_records(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Columns of the arrival records without exact duplicate rows (all fields, NULLs equal)."""
    return distinct_rows_of(records(spark, root), columns)


def airline_port_mix(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per airline and port, with each port's share of the airline."""
    r = distinct_records(spark, root, "airline", "i94port").where(F.col("airline").isNotNull() & F.col("i94port").isNotNull())
    counts = r.groupBy("airline", F.col("i94port").alias("port")).agg(F.count("*").alias("arrivals"))
    return counts.withColumn(
        "share", F.col("arrivals") / F.sum("arrivals").over(Window.partitionBy("airline"))
    )


def busiest_flights(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k busiest flights (airline, flight number, day) by recorded arrivals."""
    r = distinct_records(spark, root, "airline", "fltno", "arrdate").where(
        F.col("airline").isNotNull() & F.col("fltno").isNotNull() & (F.col("fltno") != "LAND")
    )
    counts = r.groupBy(
        "airline", F.col("fltno").alias("flight_no"), sas_date("arrdate").alias("arrival_day")
    ).agg(F.count("*").alias("arrivals"))
    order = [F.desc("arrivals"), F.asc("airline"), F.asc("flight_no"), F.asc("arrival_day")]
    top = counts.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", "airline", "flight_no", "arrival_day", "arrivals")


def approx_age_quantiles_by_visa(
    spark: SparkSession, root: str, accuracy: int = 10_000
) -> DataFrame:
    """Approximate age quartiles and 90th percentile per visa type.

    Each figure is an age present in the group, within rank error 1/accuracy.
    """
    r = distinct_records(spark, root, "visatype", "i94bir").where(F.col("visatype").isNotNull() & F.col("i94bir").isNotNull())
    q = F.percentile_approx("i94bir", [0.25, 0.5, 0.75, 0.9], accuracy)
    agg = r.groupBy(F.col("visatype").alias("visa_type")).agg(F.count("*").alias("rows"), q.alias("q"))
    return agg.select(
        "visa_type",
        "rows",
        *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(["q25", "q50", "q75", "q90"])],
    )


def approx_travellers_by_port(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Rows and an estimate of distinct admission numbers per port (HyperLogLog++)."""
    r = records(spark, root, ["i94port", "admnum"]).where(F.col("i94port").isNotNull())
    return r.groupBy(F.col("i94port").alias("port")).agg(
        F.count("*").alias("rows"),
        F.approx_count_distinct("admnum", rsd).cast("double").alias("distinct_travellers"),
    )


def arrival_dates_decoded(spark: SparkSession, root: str) -> DataFrame:
    """Arrival day numbers and admitted-until text turned into dates and stay lengths."""
    r = records(spark, root, ["cicid", "arrdate", "dtaddto"]).where(F.col("cicid").isNotNull())
    d = r.select(
        F.col("cicid").cast("bigint").alias("id"),
        F.col("arrdate").cast("int").alias("arrival_date"),
        F.col("dtaddto").alias("visa_expiration"),
    ).distinct()
    arrival, expiry = sas_date("arrival_date"), expiry_date("visa_expiration")
    return d.select(
        "*",
        arrival.alias("arrival_day"),
        expiry.alias("expiry_day"),
        F.datediff(expiry, arrival).alias("permitted_days"),
    )


def conflicting_arrival_versions(spark: SparkSession, root: str) -> DataFrame:
    """Arrival ids recorded with differing field values, and which fields differ."""
    landed = staging.project_arrivals(records(spark, root, [s for s, _ in specs.ARRIVAL_RENAMES]))
    versions = landed.where(F.col("id").isNotNull()).distinct()
    # A field differs when two non-NULL values differ (min <> max) or when a NULL
    # meets a value.  Plain min/max aggregates combine map-side; distinct counts
    # would expand every row once per field.
    aggs = [F.count("*").alias("versions")]
    for f in specs.STAGING_FIELDS:
        c = F.col(f)
        aggs += [
            F.min(c).alias(f"_{f}_lo"),
            F.max(c).alias(f"_{f}_hi"),
            F.max(c.isNull()).alias(f"_{f}_null"),
        ]
    per_id = versions.groupBy("id").agg(*aggs).where(F.col("versions") >= 2)
    differs = [
        F.when(
            (F.col(f"_{f}_lo") != F.col(f"_{f}_hi"))
            | (F.col(f"_{f}_null") & F.col(f"_{f}_lo").isNotNull()),
            F.lit(f),
        )
        for f in specs.STAGING_FIELDS
    ]
    fields = F.array_sort(F.filter(F.array(*differs), lambda x: x.isNotNull()))
    return per_id.select(F.col("id").cast("bigint").alias("id"), "versions", fields.alias("differing_fields"))


def duplicate_raw_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows read, distinct rows and duplicates of each landed source projection."""
    sources = [
        ("arrivals", records(spark, root, [s for s, _ in specs.ARRIVAL_RENAMES])),
        ("temperatures", tables.read_city_temperatures(spark, root).select(*[s for s, _ in specs.TEMPERATURE_RENAMES])),
        ("demographics", tables.read_city_demographics(spark, root).select(*[s for s, _ in specs.DEMOGRAPHICS_RENAMES])),
    ]
    parts = []
    for name, df in sources:
        # Count copies per distinct row: one shuffle gives both totals.
        per_row = df.groupBy(*df.columns).agg(F.count("*").alias("_n"))
        parts.append(
            per_row.agg(
                F.lit(name).alias("dataset"),
                F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
                F.count("*").alias("distinct_rows"),
            )
        )
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.withColumn("duplicate_rows", F.col("row_count") - F.col("distinct_rows"))


def late_arrival_reports(spark: SparkSession, root: str) -> DataFrame:
    """Per file month: distinct records, those describing arrivals before the month, share."""
    landed = staging.project_arrivals(records(spark, root, [s for s, _ in specs.ARRIVAL_RENAMES])).distinct()
    t = landed.where(
        F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("arrival_date").isNotNull()
    ).select(
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        F.col("arrival_date"),
    )
    month_start = F.make_date("year", "month", F.lit(1))
    late = sas_date("arrival_date") < month_start
    return t.groupBy("year", "month").agg(
        F.count("*").alias("rows"), F.count_if(late).alias("late_rows")
    ).withColumn("late_share", F.col("late_rows") / F.col("rows"))


def null_profile_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """NULL count of each landed arrival field, all in one pass over the records."""
    r = records(spark, root, [s for s, _ in specs.ARRIVAL_RENAMES])
    counts = r.agg(
        F.count("*").alias("_rows"),
        *[F.count_if(F.col(src).isNull()).alias(dst) for src, dst in specs.ARRIVAL_RENAMES],
    )
    entries = F.array(
        *[F.struct(F.lit(dst).alias("column_name"), F.col(dst).alias("null_count")) for _, dst in specs.ARRIVAL_RENAMES]
    )
    return counts.select(F.explode(entries).alias("e"), "_rows").select(
        "e.column_name", "e.null_count", F.col("_rows").alias("row_count")
    )


def overstay_candidates(
    spark: SparkSession, root: str, as_of: dt.date = dt.date(2018, 6, 30)
) -> DataFrame:
    """Travellers who left after their admitted-until date, or had not left by `as_of`."""
    columns = ["cicid", "admnum", "visatype", "arrdate", "dtaddto", "depdate"]
    r = distinct_records(spark, root, *columns).where(F.col("cicid").isNotNull())
    t = r.select(
        F.col("cicid").cast("bigint").alias("cicid"),
        F.col("admnum").cast("bigint").alias("admnum"),
        "visatype",
        sas_date("arrdate").alias("arrival_day"),
        expiry_date("dtaddto").alias("expiry_day"),
        sas_date("depdate").alias("departure_day"),
    ).where(F.col("expiry_day").isNotNull())
    cut = F.lit(as_of)
    over = (F.col("departure_day") > F.col("expiry_day")) | (
        F.col("departure_day").isNull() & (F.col("expiry_day") < cut)
    )
    days = F.datediff(F.coalesce(F.col("departure_day"), cut), F.col("expiry_day"))
    return t.where(over).withColumn("days_over", days).distinct()


def repeat_travellers(spark: SparkSession, root: str) -> DataFrame:
    """Admission numbers seen on two or more arrival records, with first and last arrival."""
    r = distinct_records(spark, root, "cicid", "admnum", "arrdate").where(
        F.col("cicid").isNotNull() & F.col("admnum").isNotNull()
    )
    # Reduce to one row per (admission number, record id) before counting ids.
    per_id = r.groupBy(F.col("admnum").cast("bigint").alias("admission_number"), "cicid").agg(
        F.min("arrdate").alias("lo"), F.max("arrdate").alias("hi")
    )
    per_traveller = per_id.groupBy("admission_number").agg(
        F.count("*").alias("arrivals"), F.min("lo").alias("lo"), F.max("hi").alias("hi")
    )
    return per_traveller.where(F.col("arrivals") >= 2).select(
        "admission_number",
        "arrivals",
        sas_date("lo").alias("first_arrival"),
        sas_date("hi").alias("last_arrival"),
    )


def stay_length_profile(spark: SparkSession, root: str) -> DataFrame:
    """Stay lengths (departure minus arrival, in days) per visa type.

    The median is the lower median, computed exactly from value counts, so its
    memory grows with the number of distinct stay lengths, not with rows.
    """
    r = distinct_records(spark, root, "visatype", "arrdate", "depdate").where(F.col("visatype").isNotNull())
    stay = F.when(F.col("depdate") >= F.col("arrdate"), (F.col("depdate") - F.col("arrdate")).cast("int"))
    s = r.select(
        F.col("visatype").alias("visa_type"),
        stay.alias("stay"),
        (F.col("depdate") < F.col("arrdate")).alias("negative"),
    )
    return s.groupBy("visa_type").agg(
        F.count("stay").alias("stays"),
        F.min("stay").alias("min_days"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY stay)").cast("int").alias("median_days"),
        F.avg("stay").alias("avg_days"),
        F.max("stay").alias("max_days"),
        F.count_if(F.col("negative")).alias("negative_stays"),
    )


OVERSTAY_RATE_BY_VISA_SQL = f"""{RECORDS},
t AS (SELECT visatype, {expiry_day("dtaddto")} AS expiry_day, {sas_day("depdate")} AS departure_day
      FROM records WHERE cicid IS NOT NULL AND visatype IS NOT NULL),
d AS (SELECT visatype,
             departure_day > expiry_day
               OR (departure_day IS NULL AND expiry_day < DATE '2018-06-30') AS over
      FROM t WHERE expiry_day IS NOT NULL)
SELECT visatype AS visa_type, count(*) AS with_expiry, count(*) FILTER (WHERE over) AS overstays,
       count(*) FILTER (WHERE over) / count(*) AS overstay_rate
FROM d GROUP BY 1
"""


def overstay_rate_by_visa(
    spark: SparkSession, root: str, as_of: dt.date = dt.date(2018, 6, 30)
) -> DataFrame:
    """Per visa type: records with a readable admitted-until date, how many of them
    overstayed (left after it, or had not left by `as_of`), and the rate."""
    r = distinct_records(spark, root, "cicid", "visatype", "dtaddto", "depdate").where(
        F.col("cicid").isNotNull() & F.col("visatype").isNotNull()
    )
    expiry, departure = expiry_date("dtaddto"), sas_date("depdate")
    over = (departure > expiry) | (departure.isNull() & (expiry < F.lit(as_of)))
    t = r.select(F.col("visatype").alias("visa_type"), over.alias("over"), expiry.alias("expiry"))
    counts = t.where(F.col("expiry").isNotNull()).groupBy("visa_type").agg(
        F.count("*").alias("with_expiry"), F.count_if("over").alias("overstays")
    )
    return counts.withColumn("overstay_rate", F.col("overstays") / F.col("with_expiry"))
