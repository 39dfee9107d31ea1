"""Streaming jobs over the landed arrival lines of an input folder.

Each stream keeps its checkpoint and its tables together in one folder of the
shared area, fixed per input folder and stream.  A run first registers any
tables its catalog lacks from the folder's manifest (a new application starts
with an empty session catalog), then resumes from the checkpoint and processes
only files it has not seen.
"""

from __future__ import annotations

import hashlib
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.functions.dates import sas_date
from wayfarer.plans import inputs
from wayfarer.plans.loads import BUILD_IMMIGRATION_FACT_SQL, STAGED_LINES_CTES
from wayfarer.session import shared_root
from wayfarer.sources import tables
from wayfarer.streaming import arrivals as arrival_stream
from wayfarer.streaming import current, summary
from wayfarer.streaming import landing as landing_stream
from wayfarer.warehouse import Warehouse


def stream_area(spark: SparkSession, root: str, name: str) -> Warehouse:
    """The folder and catalog database of stream `name` fed from `root`."""
    tag = hashlib.sha1(f"{root.rstrip('/')}|{name}".encode()).hexdigest()[:10]
    area = Warehouse(spark, f"{shared_root(spark)}/wayfarer/streams/{name}/{tag}", f"wayfarer_{name}_{tag}")
    area.recover()
    return area


# One run at a time per stream folder: two queries may not share a checkpoint.
_RUN_LOCKS: dict[str, threading.Lock] = {}
_LOCKS_GUARD = threading.Lock()


def _lock(key: str) -> threading.Lock:
    with _LOCKS_GUARD:
        return _RUN_LOCKS.setdefault(key, threading.Lock())


def source_of(root: str) -> str:
    return arrival_stream.single_file_glob(tables.table_path(root, "feed_lines"))


def _arrivals(spark: SparkSession, root: str) -> Warehouse:
    with _lock(f"arrivals|{root}"):
        area = stream_area(spark, root, "arrivals")
        arrival_stream.run_arrivals_stream(spark, source_of(root), area, f"{area.root}/_checkpoint")
    return area


def stream_arrivals_fact(spark: SparkSession, root: str) -> DataFrame:
    """The fact table after loading every landed line incrementally."""
    return arrival_stream.fact_table(_arrivals(spark, root))


def stream_visa_details(spark: SparkSession, root: str) -> DataFrame:
    """The visa table maintained from the same stream batches."""
    return arrival_stream.visa_table(_arrivals(spark, root))


def stream_daily_port_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct fact arrivals per port and arrival day, over the stream-maintained fact."""
    fact = arrival_stream.fact_table(_arrivals(spark, root))
    return fact.groupBy("city_code", sas_date("arrival_date").alias("arrival_day")).agg(
        F.count("*").alias("arrivals")
    )


def stream_landing_volume(spark: SparkSession, root: str) -> DataFrame:
    """Lines, bad lines and files per landing hour and monthly slice."""
    with _lock(f"landing_volume|{root}"):
        area = stream_area(spark, root, "landing_volume")
        landing_stream.run_landing_volume(spark, source_of(root), area, f"{area.root}/_checkpoint")
    return landing_stream.landing_volume(area)


def stream_late_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed files that arrived more than a week after their month ended."""
    with _lock(f"deliveries|{root}"):
        area = stream_area(spark, root, "deliveries")
        landing_stream.run_deliveries(spark, source_of(root), area, f"{area.root}/_checkpoint")
    return landing_stream.late_files(area)


def upsert_landed_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """One current row per arrival id from the landing stream, the latest delivery winning."""
    with _lock(f"current|{root}"):
        area = stream_area(spark, root, "current")
        current.run_current_arrivals(spark, source_of(root), area, f"{area.root}/_checkpoint")
    return area.table(current.CURRENT).select(*current.COLUMNS)


def maintain_arrival_summary(spark: SparkSession, root: str) -> DataFrame:
    """Monthly arrivals by destination, address and traveller, over the records and the landing stream."""
    with _lock(f"summary|{root}"):
        area = stream_area(spark, root, "summary")
        summary.run_summary(spark, inputs.fact(spark, root), source_of(root), area, f"{area.root}/_checkpoint")
    return summary.current_summary(area)


# DuckDB queries stating the final tables, over all landed lines.
_GOOD = f"{STAGED_LINES_CTES}, g AS (SELECT * FROM s WHERE reason IS NULL)"

STREAM_ARRIVALS_FACT_SQL = f"""{_GOOD}
SELECT DISTINCT id AS immigration_id, year, month, country_code, city_code, arrival_date,
       travel_mode, state, age, gender, flight_no
FROM g WHERE id IS NOT NULL AND city_code IS NOT NULL AND country_code IS NOT NULL
"""

STREAM_VISA_DETAILS_SQL = f"""{_GOOD}
SELECT DISTINCT id AS visa_id, travel_purpose, admission_number, visa_type, visa_expiration
FROM g WHERE id IS NOT NULL AND visa_type IS NOT NULL AND admission_number IS NOT NULL
"""

STREAM_DAILY_PORT_COUNTS_SQL = f"""{_GOOD},
f AS (SELECT DISTINCT id, year, month, country_code, city_code, arrival_date, travel_mode, state,
             age, gender, flight_no
      FROM g WHERE id IS NOT NULL AND city_code IS NOT NULL AND country_code IS NOT NULL)
SELECT city_code, DATE '1960-01-01' + arrival_date AS arrival_day, count(*) AS arrivals
FROM f GROUP BY ALL
"""

STREAM_LANDING_VOLUME_SQL = f"""{STAGED_LINES_CTES},
a AS (SELECT object_key, landed_at, r0 IS NOT NULL AS bad FROM l WHERE r0 IS NOT NULL
      UNION ALL SELECT object_key, landed_at, reason IS NOT NULL FROM s)
SELECT to_timestamp(floor(epoch(landed_at) / 3600) * 3600) AS window_start,
       nullif(regexp_extract(object_key, 'landing/immigration/([0-9]{{4}}/[0-9]{{2}})/', 1), '') AS slice,
       count(*) AS lines, count(*) FILTER (WHERE bad) AS bad_lines,
       count(DISTINCT object_key) AS files
FROM a GROUP BY ALL
"""

STREAM_LATE_FILES_SQL = r"""
WITH d AS (SELECT object_key, landed_at, count(*) AS lines FROM feed_lines GROUP BY ALL),
m AS (SELECT *, make_date(CAST(regexp_extract(object_key, 'landing/immigration/([0-9]{4})/([0-9]{2})/', 1) AS INTEGER),
                          CAST(regexp_extract(object_key, 'landing/immigration/([0-9]{4})/([0-9]{2})/', 2) AS INTEGER), 1)
             AS slice_month FROM d),
x AS (SELECT object_key, landed_at, slice_month,
             CAST(floor((epoch(landed_at) - epoch(CAST(slice_month + INTERVAL 1 MONTH AS TIMESTAMP))) / 86400) AS INTEGER)
               AS days_late, lines FROM m)
SELECT * FROM x WHERE days_late > 7
"""

UPSERT_LANDED_ARRIVALS_SQL = f"""{_GOOD},
o AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, object_key DESC, line_no DESC) AS newest,
             min(landed_at) OVER (PARTITION BY id) AS first_landed_at,
             max(landed_at) OVER (PARTITION BY id) AS last_landed_at
      FROM g WHERE id IS NOT NULL AND city_code IS NOT NULL AND country_code IS NOT NULL)
SELECT id AS immigration_id, year, month, country_code, city_code, arrival_date, travel_mode, state, age,
       gender, flight_no, first_landed_at, last_landed_at
FROM o WHERE newest = 1
"""

MAINTAIN_ARRIVAL_SUMMARY_SQL = f"""
WITH known AS ({BUILD_IMMIGRATION_FACT_SQL}), landed AS ({STREAM_ARRIVALS_FACT_SQL}),
f AS (SELECT * FROM known UNION SELECT * FROM landed),
b AS (SELECT year, month, 'destination' AS breakdown, city_code, travel_mode, NULL AS state, NULL AS age_band, NULL AS gender
      FROM f
      UNION ALL SELECT year, month, 'address', NULL, NULL, state, NULL, NULL FROM f
      UNION ALL SELECT year, month, 'traveller', NULL, NULL, NULL, CAST(floor(age / 10) * 10 AS INTEGER), gender FROM f)
SELECT *, count(*) AS arrivals FROM b GROUP BY ALL
"""
