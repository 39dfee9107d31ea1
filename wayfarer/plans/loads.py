"""Loading jobs: land raw sources, stage them, build and publish the star schema.

Writes go to versioned tables in the shared folder (see `wayfarer.warehouse`):
a load is written, checked and only then published, so a failed load leaves
the previous tables intact and a re-run replaces rather than doubles them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wayfarer import specs
from wayfarer.functions.numbers import whole_number
from wayfarer.operators import quality, staging, star
from wayfarer.operators.quality import LoadRejected
from wayfarer.plans import inputs
from wayfarer.plans.places import PLACES_CTES as _PLACES_CTES
from wayfarer.plans.sql_pieces import FACT_CTES as _FACT_CTES
from wayfarer.sources import files, tables
from wayfarer.session import run_together
from wayfarer.warehouse import Warehouse

STAR_TABLES = ("immigration", "visa_details", "temperature", "demographics")

# Fact and visa tables are stored by file month, so a month can be rebuilt in place
# and month filters prune files.  Both are bucketed alike on the arrival id, so
# joins of the published tables on it read matching buckets without a shuffle.
STAR_BUCKET_COLUMNS = {"immigration": "immigration_id", "visa_details": "visa_id"}

# Arrival records per bucket.  A task that joins or groups the published tables by id has
# one bucket of all months, so all records count, not those of one month.
ROWS_PER_BUCKET = 1_000_000


def star_layout(table: str, records: int = 0) -> dict:
    """How a star table is stored, when it is built from so many arrival records.

    Visa rows are kept for each month that has them; readers see each row once.
    """
    column = STAR_BUCKET_COLUMNS.get(table)
    if not column:
        return {}
    layout = {
        "partition_by": ("year", "month"),
        "bucket_by": (max(1, -(-records // ROWS_PER_BUCKET)), column),
    }
    return layout | ({"distinct_view": specs.VISA_DETAILS.output_names} if table == "visa_details" else {})


def landing(spark: SparkSession, root: str) -> Warehouse:
    """The landing area fed from `root`."""
    return Warehouse.for_input(spark, root, "landing")


def warehouse(spark: SparkSession, root: str) -> Warehouse:
    """The star-schema warehouse fed from `root`."""
    return Warehouse.for_input(spark, root, "warehouse")


# ------------------------------------------------------------------ landing


def landed_arrivals(records: DataFrame) -> DataFrame:
    """The 15 landed fields, de-duplicated, values untouched (numbers stay doubles)."""
    return staging.project_arrivals(records).dropDuplicates()


def landed_temperatures(raw: DataFrame) -> DataFrame:
    return staging.project_temperatures(raw).dropDuplicates()


def landed_demographics(raw: DataFrame, renames=specs.DEMOGRAPHICS_RENAMES) -> DataFrame:
    return staging.project_demographics(raw, renames).dropDuplicates()


def land_arrivals(spark: SparkSession, root: str, area: Warehouse | None = None) -> DataFrame:
    """Land the arrival records as de-duplicated JSON lines under staging names."""
    records = spark.read.schema(specs.ARRIVAL_RECORD_SCHEMA).parquet(
        tables.table_path(root, "arrival_records")
    )
    return (area or landing(spark, root)).publish("immigration", landed_arrivals(records), fmt="json")


def land_temperatures(spark: SparkSession, root: str, area: Warehouse | None = None) -> DataFrame:
    """Land the temperature extract as de-duplicated JSON lines under staging names."""
    raw = tables.read_city_temperatures(spark, root)
    return (area or landing(spark, root)).publish("temperature", landed_temperatures(raw), fmt="json")


def land_demographics(spark: SparkSession, root: str, area: Warehouse | None = None) -> DataFrame:
    """Land the demographics extract as de-duplicated JSON lines under staging names."""
    raw = tables.read_city_demographics(spark, root)
    return (area or landing(spark, root)).publish("demographics", landed_demographics(raw), fmt="json")


def land_temperatures_csv(spark: SparkSession, csv_path: str, area: Warehouse) -> DataFrame:
    """Land a temperature CSV extract (header; all fields text) into `area`."""
    header = ["dt", "AverageTemperature", "AverageTemperatureUncertainty", "City", "Country", "Latitude", "Longitude"]
    raw = files.read_csv(spark, csv_path, header)
    return area.publish("temperature", landed_temperatures(raw), fmt="json")


def land_demographics_csv(spark: SparkSession, csv_path: str, area: Warehouse, sep: str = ",") -> DataFrame:
    """Land a demographics CSV extract whose headers hold spaces and a hyphen."""
    header = [h for h, _ in specs.CSV_DEMOGRAPHICS_HEADERS]
    header.insert(6, "Number of Veterans")
    raw = files.read_csv(spark, csv_path, header, sep)
    landed = landed_demographics(raw, specs.CSV_DEMOGRAPHICS_HEADERS)
    return area.publish("demographics", landed, fmt="json")


def land_all(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Land all three sources; returns each landed table read back."""
    area = landing(spark, root)
    with area.recording():
        return run_together(
            {
                "immigration": lambda: land_arrivals(spark, root, area),
                "temperature": lambda: land_temperatures(spark, root, area),
                "demographics": lambda: land_demographics(spark, root, area),
            }
        )


# ------------------------------------------------------------------ staging


def type_landed_arrivals(landed: DataFrame) -> DataFrame:
    """Typed staging arrivals from landed text.

    A value that is not a whole number in range fails the job that writes the
    staging table (the unpublished version is then never used), so validation
    costs no separate pass over the data.
    """
    numbers = [(name, kind) for name, kind in specs.ARRIVAL_STAGING_TYPES if kind != "string"]
    texts = landed.select(*(F.col(name).cast("string").alias(name) for name in specs.STAGING_FIELDS))
    read = texts.select("*", *(whole_number(F.col(name), kind).alias(f"_{name}") for name, kind in numbers))
    # The check below uses each value twice, and must not convert it again.
    read = staging.once(read, "_numbers", F.struct(*(F.col(f"_{name}").alias(name) for name, _ in numbers)))
    checked = {}
    for name, kind in numbers:
        message = F.concat(F.lit(f"landed {name} is not a whole {kind}: "), F.col(name))
        bad = F.when(F.col(name).isNotNull(), F.raise_error(message))
        checked[name] = F.coalesce(F.col("_numbers").getField(name), bad).cast(kind)
    return read.select(*(checked.get(name, F.col(name)).alias(name) for name in specs.STAGING_FIELDS))


def stage_landed(spark: SparkSession, area: Warehouse, landed_versions: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Typed staging tables from the landed JSON folders, published in `area`.

    The three tables are written side by side and switched to only when all
    three writes succeeded; LoadRejected, with nothing new published, when landed
    arrivals hold a value their field cannot take.
    """
    typed = {
        "staging_immigration": type_landed_arrivals(landed_versions["immigration"]),
        "staging_temperature": staging.stage_temperatures(landed_versions["temperature"]),
        "staging_demographics": staging.stage_demographics(landed_versions["demographics"]),
    }
    try:
        versions = run_together(
            {name: (lambda name=name, df=df: area.write_version(name, df)) for name, df in typed.items()}
        )
    except Exception as err:  # the arrivals write failed on a bad value
        if "is not a whole" in str(err):
            raise LoadRejected(str(err).splitlines()[0]) from err
        raise
    area.publish_versions([handle for _, handle in versions.values()])
    return {name: written for name, (written, _) in versions.items()}


# ------------------------------------------------------------- star tables


def build_immigration_fact(spark: SparkSession, root: str) -> DataFrame:
    """Build and publish the arrivals fact from the raw records; NULL ids reject it."""
    staged = inputs.staged_arrivals(spark, root)
    layout = star_layout("immigration", staged.count())
    fact = star.build_immigration(staged)
    return warehouse(spark, root).publish("immigration", fact, [specs.IMMIGRATION.key], **layout)


def build_visa_details(spark: SparkSession, root: str) -> DataFrame:
    """Build and publish the visa dimension from the raw records."""
    staged = inputs.staged_arrivals(spark, root)
    layout = star_layout("visa_details", staged.count())
    wh = warehouse(spark, root)
    wh.publish("visa_details", star.build_visa_months(staged), [specs.VISA_DETAILS.key], **layout)
    return wh.table("visa_details")


def build_temperature_dim(spark: SparkSession, root: str) -> DataFrame:
    """Build and publish the temperature dimension keyed by MD5 of date, city, country."""
    return warehouse(spark, root).publish("temperature", inputs.temperature(spark, root), [specs.TEMPERATURE.key])


def build_demographics_dim(spark: SparkSession, root: str) -> DataFrame:
    """Build and publish the demographics dimension keyed by MD5 of the city."""
    return warehouse(spark, root).publish("demographics", inputs.demographics(spark, root), [specs.DEMOGRAPHICS.key])


def primary_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Declared primary-key values held by two or more rows, per star table."""
    fact, visa = inputs.fact_and_visa(spark, root)
    parts = [
        quality.audit_primary_key(fact, "immigration_id", "immigration"),
        quality.audit_primary_key(visa, "visa_id", "visa_details"),
        quality.audit_primary_key(inputs.temperature(spark, root), "temp_id", "temperature"),
        quality.audit_primary_key(inputs.demographics(spark, root), "demo_id", "demographics"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refresh_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """One full refresh: land, stage, build the four star tables, check, publish.

    All four tables are written and checked before any is published; when a check
    fails nothing is published and LoadRejected is raised with the report.
    Returns the null-key report.
    """
    wh = warehouse(spark, root)
    with wh.recording():
        return _refresh(spark, root, wh)


def _refresh(spark: SparkSession, root: str, wh: Warehouse) -> DataFrame:
    landed = land_all(spark, root)
    # Counted while they are staged, which saves a scan of the staging table.
    seen = Observation()
    landed["immigration"] = landed["immigration"].observe(seen, F.count(F.lit(1)).alias("records"))
    staged = stage_landed(spark, wh, landed)
    return publish_star(spark, wh, staged, seen.get["records"])


def publish_star(
    spark: SparkSession, wh: Warehouse, staged: dict[str, DataFrame], records: int | None = None
) -> DataFrame:
    """Build the four star tables from staging tables, check their keys, publish all or none.

    `records` is the number of staged arrivals, which are counted if it is not given.
    Returns the null-key report; raises LoadRejected with it when a key is NULL.
    """
    arrivals = staged["staging_immigration"]
    built = {
        "immigration": (star.build_immigration(arrivals), specs.IMMIGRATION.key),
        "visa_details": (star.build_visa_months(arrivals), specs.VISA_DETAILS.key),
        "temperature": (star.build_temperature(staged["staging_temperature"]), specs.TEMPERATURE.key),
        "demographics": (star.build_demographics(staged["staging_demographics"]), specs.DEMOGRAPHICS.key),
    }
    records = arrivals.count() if records is None else records
    versions = run_together(
        {
            name: (lambda name=name, df=df: wh.write_version(name, df, **star_layout(name, records)))
            for name, (df, _) in built.items()
        }
    )
    targets = [(name, versions[name][0], key) for name, (_, key) in built.items()]
    # The report is four rows; it decides whether to publish.
    report_rows = quality.null_key_report(spark, targets).collect()
    if not all(r["passed"] for r in report_rows):
        raise LoadRejected(f"null-key check failed: {[r.asDict() for r in report_rows]}")
    wh.publish_versions([versions[name][1] for name in built])
    return spark.createDataFrame(
        report_rows, "table_name string, column_name string, actual bigint, expected bigint, passed boolean"
    )


def published_star(spark: SparkSession, root: str, names: Iterable[str] = STAR_TABLES) -> Warehouse:
    """The warehouse fed from `root`; those of the named star tables it lacks are built first."""
    wh = warehouse(spark, root)
    builders = {
        "immigration": build_immigration_fact,
        "visa_details": build_visa_details,
        "temperature": build_temperature_dim,
        "demographics": build_demographics_dim,
    }
    for name in names:
        if not wh.exists(name):
            builders[name](spark, root)
    return wh


def refresh_month_partition(spark: SparkSession, root: str, year: int = 2016, month: int = 4) -> DataFrame:
    """Rebuild one file month of the fact and visa tables, leaving other months untouched.

    Only that month's records are read (the filter reaches the Parquet scan), and
    both tables' partitions are swapped once both are written.  A visa row belongs
    to every month whose records hold it, so it stays visible while another month
    has it.  A warehouse without these tables gets all months first.
    """
    wh = published_star(spark, root, STAR_BUCKET_COLUMNS)
    records = tables.read_arrival_records(spark, root, [s for s, _ in specs.ARRIVAL_RENAMES]).where(
        (F.col("i94yr") == year) & (F.col("i94mon") == month)
    )
    staged = staging.stage_arrival_records(records)
    part = {"year": year, "month": month}
    fact, fact_part = wh.write_partition("immigration", star.build_immigration(staged), part, [specs.IMMIGRATION.key])
    _, visa_part = wh.write_partition("visa_details", star.build_visa_months(staged), part, [specs.VISA_DETAILS.key])
    wh.replace_partitions([fact_part, visa_part])
    return fact.select(*specs.IMMIGRATION.output_names)


# --------------------------------------------------------------- JSON lines


def feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Landed arrival lines, read with an explicit schema."""
    return spark.read.schema(staging.LINE_SCHEMA).parquet(tables.table_path(root, "feed_lines"))


def stage_lines_into(area: Warehouse, table: str, staged: DataFrame) -> bool:
    """Append the good lines to staging table `table` only when no line is bad.

    Returns True when appended; otherwise the table is left unchanged and the bad
    lines are written to `<table>_quarantine`.
    """
    bad = staged.where(F.col("reason").isNotNull())
    if bad.limit(1).count():
        area.publish(f"{table}_quarantine", bad)
        return False
    good = staging.good_lines(staged).drop("body")
    if area.exists(table):
        area.append(table, good)
    else:
        area.publish(table, good)
    return True


def staged_once(area: Warehouse, staged: DataFrame) -> DataFrame:
    """Staged lines written to `area` and read back, as several steps use them.

    Only a bad line's text is needed again.
    """
    body = F.when(F.col("reason").isNotNull(), F.col("body"))
    return area.write_version("read_lines", staged.withColumn("body", body))[0]


def stage_arrivals_json(spark: SparkSession, root: str) -> DataFrame:
    """Landed JSON lines staged into typed rows by exact key names (good lines only).

    The lines are also offered to the staging table, which takes them only when no
    line is bad; otherwise the bad lines go to quarantine.
    """
    area = landing(spark, root)
    staged = staged_once(area, staging.stage_json_lines(feed_lines(spark, root), keep_body=True))
    stage_lines_into(area, "staging_lines", staged)
    return staging.good_lines(staged).drop("body")


def stage_arrivals_json_ignore_case(spark: SparkSession, root: str) -> DataFrame:
    """Landed JSON lines staged with key names matched ignoring case (good lines only)."""
    area = landing(spark, root)
    staged = staged_once(area, staging.stage_json_lines(feed_lines(spark, root), ignore_case=True, keep_body=True))
    stage_lines_into(area, "staging_lines_any_case", staged)
    return staging.good_lines(staged).drop("body")


def stage_monthly_slice(
    spark: SparkSession,
    root: str,
    year: int = 2016,
    month: int = 4,
    template: str = "landing/immigration/{year}/{month:02}/",
) -> DataFrame:
    """Stage only the landed files of one run month, chosen by a dated prefix template."""
    prefix = files.render_prefix(template, year=year, month=month)
    lines = feed_lines(spark, root).where(F.col("object_key").startswith(prefix))
    return staging.good_lines(staging.stage_json_lines(lines))


def stage_landed_slice(
    spark: SparkSession,
    landing_root: str,
    template: str,
    area: Warehouse,
    table: str,
    **context,
) -> bool:
    """Stage the landed JSON-lines files of one dated slice into staging `table`.

    The template, filled from `context` (for example year and month), names the
    slice's folder under `landing_root`, so only that folder is read.  The lines
    are appended only when none is bad; otherwise they go to quarantine and the
    table is left unchanged.  Returns whether the slice was appended.
    """
    path = f"{landing_root.rstrip('/')}/{files.render_prefix(template, **context)}"
    staged = staging.stage_json_lines(files.read_landed_lines(spark, path), keep_body=True)
    return stage_lines_into(area, table, staged)


def quarantine_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every landed line that cannot be staged, with the reason, written for inspection."""
    bad = staging.bad_lines(feed_lines(spark, root))
    return landing(spark, root).publish("quarantine", bad)


def append_visa_batch(spark: SparkSession, root: str) -> DataFrame:
    """Append the visa rows of the landed lines to the visa dimension (no merge)."""
    wh = Warehouse.for_input(spark, root, "visa_append")
    existing = star.build_visa_details(inputs.staged_arrivals(spark, root))
    wh.publish("visa_details", existing, [specs.VISA_DETAILS.key])
    good = staging.good_lines(staging.stage_json_lines(feed_lines(spark, root)))
    batch = star.build_visa_details(good)
    return wh.append("visa_details", batch)


# ------------------------------------------------------------ expected-result SQL
# DuckDB queries stating the expected result of each job, over the raw tables.

_LANDED_FIELDS = ", ".join(f"{src} AS {dst}" for src, dst in specs.ARRIVAL_RENAMES)

LAND_ARRIVALS_SQL = f"SELECT DISTINCT {_LANDED_FIELDS} FROM arrival_records"

LAND_TEMPERATURES_SQL = (
    "SELECT DISTINCT dt AS date, AverageTemperature AS ave_temp, City AS city, Country AS country, "
    "Latitude AS latitude, Longitude AS longitude FROM city_temperatures"
)

LAND_DEMOGRAPHICS_SQL = (
    "SELECT DISTINCT city_name AS city, state, median_age, male_population, female_population, "
    "total_population, foreign_born, average_household_size AS ave_household_size, state_code, "
    "race, count FROM city_demographics"
)

BUILD_IMMIGRATION_FACT_SQL = f"{_FACT_CTES} SELECT * FROM fact"
BUILD_VISA_DETAILS_SQL = f"{_FACT_CTES} SELECT * FROM visa"
BUILD_TEMPERATURE_DIM_SQL = f"WITH {_PLACES_CTES} SELECT * FROM temperature"
BUILD_DEMOGRAPHICS_DIM_SQL = f"WITH {_PLACES_CTES} SELECT * FROM demographics"

PRIMARY_KEY_AUDIT_SQL = f"""{_FACT_CTES}, {_PLACES_CTES}
SELECT 'immigration' AS table_name, CAST(immigration_id AS VARCHAR) AS key_value, count(*) AS row_count
FROM fact GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'visa_details', CAST(visa_id AS VARCHAR), count(*) FROM visa GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'temperature', temp_id, count(*) FROM temperature GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'demographics', demo_id, count(*) FROM demographics GROUP BY 2 HAVING count(*) > 1
"""

REFRESH_WAREHOUSE_SQL = f"""{_FACT_CTES}, {_PLACES_CTES}
SELECT 'immigration' AS table_name, 'immigration_id' AS column_name,
       count(*) FILTER (WHERE immigration_id IS NULL) AS actual, CAST(0 AS BIGINT) AS expected,
       count(*) FILTER (WHERE immigration_id IS NULL) = 0 AS passed FROM fact
UNION ALL SELECT 'visa_details', 'visa_id', count(*) FILTER (WHERE visa_id IS NULL), 0,
       count(*) FILTER (WHERE visa_id IS NULL) = 0 FROM visa
UNION ALL SELECT 'temperature', 'temp_id', count(*) FILTER (WHERE temp_id IS NULL), 0,
       count(*) FILTER (WHERE temp_id IS NULL) = 0 FROM temperature
UNION ALL SELECT 'demographics', 'demo_id', count(*) FILTER (WHERE demo_id IS NULL), 0,
       count(*) FILTER (WHERE demo_id IS NULL) = 0 FROM demographics
"""

REFRESH_MONTH_PARTITION_SQL = f"{_FACT_CTES} SELECT * FROM fact WHERE year = 2016 AND month = 4"

_NUMERIC = {n: k for n, k in specs.ARRIVAL_STAGING_TYPES if k != "string"}
_BOUNDS = {"int": (-(2**31), 2**31 - 1), "bigint": (-(2**63), 2**63 - 1)}


def _whole_sql(text: str, kind: str) -> str:
    lo, hi = _BOUNDS[kind]
    d = f"TRY_CAST({text} AS DECIMAL(38,10))"
    return f"CASE WHEN {d} = floor({d}) AND {d} BETWEEN {lo} AND {hi} THEN CAST({d} AS {kind.upper()}) END"


_TYPED = ",\n".join(
    (_whole_sql(f"t_{f}", _NUMERIC[f]) if f in _NUMERIC else f"t_{f}") + f" AS {f}"
    for f in specs.STAGING_FIELDS
)
_BAD = " OR ".join(f"(t_{f} IS NOT NULL AND ({_whole_sql(f't_{f}', k)}) IS NULL)" for f, k in _NUMERIC.items())


def _staged_lines_ctes(ignore_case: bool) -> str:
    """DuckDB CTEs `l` (lines with empty/malformed reasons) and `s` (staged lines)."""
    if ignore_case:
        keys = ",\n".join(
            f"list_filter(json_keys(body), lambda k: lower(k) = '{f}') AS k_{f}" for f in specs.STAGING_FIELDS
        )
        texts = ",\n".join(
            f"CASE WHEN len(k_{f}) = 1 THEN json_extract_string(body, '$.\"' || k_{f}[1] || '\"') END AS t_{f}"
            for f in specs.STAGING_FIELDS
        )
        doubled = " OR ".join(f"len(k_{f}) > 1" for f in specs.STAGING_FIELDS)
        pick = f"k AS (SELECT *, {keys} FROM l WHERE r0 IS NULL), t AS (SELECT *, {texts}, ({doubled}) AS dup FROM k)"
    else:
        texts = ",\n".join(f"json_extract_string(body, '$.\"{f}\"') AS t_{f}" for f in specs.STAGING_FIELDS)
        pick = f"t AS (SELECT *, {texts}, false AS dup FROM l WHERE r0 IS NULL)"
    return f"""
WITH l AS (
  SELECT object_key, line_no, landed_at, body,
         CASE WHEN body IS NULL OR regexp_full_match(body, '\\s*') THEN 'empty'
              WHEN NOT coalesce(json_valid(body), false) OR json_type(body) <> 'OBJECT'
              THEN 'malformed' END AS r0
  FROM feed_lines),
{pick},
s AS (
  SELECT object_key, line_no, landed_at, body, {_TYPED},
         CASE WHEN dup OR {_BAD} THEN 'bad_value' END AS reason
  FROM t)
"""


STAGED_LINES_CTES = _staged_lines_ctes(False)

_LINE_COLS = "object_key, line_no, landed_at, " + ", ".join(specs.STAGING_FIELDS)

STAGE_ARRIVALS_JSON_SQL = f"{STAGED_LINES_CTES} SELECT {_LINE_COLS} FROM s WHERE reason IS NULL"

STAGE_ARRIVALS_JSON_IGNORE_CASE_SQL = (
    f"{_staged_lines_ctes(True)} SELECT {_LINE_COLS} FROM s WHERE reason IS NULL"
)

STAGE_MONTHLY_SLICE_SQL = (
    f"{STAGED_LINES_CTES} SELECT {_LINE_COLS} FROM s "
    "WHERE reason IS NULL AND starts_with(object_key, 'landing/immigration/2016/04/')"
)

QUARANTINE_BAD_LINES_SQL = f"""{STAGED_LINES_CTES}
SELECT object_key, line_no, landed_at, body, r0 AS reason FROM l WHERE r0 IS NOT NULL
UNION ALL
SELECT object_key, line_no, landed_at, body, reason FROM s WHERE reason IS NOT NULL
"""

APPEND_VISA_BATCH_SQL = f"""{_FACT_CTES.replace("WITH ", "WITH ", 1)}
SELECT * FROM visa
UNION ALL
SELECT * FROM (
  {STAGED_LINES_CTES}
  SELECT DISTINCT id AS visa_id, travel_purpose, admission_number, visa_type, visa_expiration
  FROM s WHERE reason IS NULL AND id IS NOT NULL AND visa_type IS NOT NULL
    AND admission_number IS NOT NULL)
"""
