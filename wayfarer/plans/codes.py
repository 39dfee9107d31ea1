"""Jobs over the code dictionary: parsing, port resolution, decoding and states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.operators import dictionary as d
from wayfarer.operators import reports
from wayfarer.operators.joins import with_port_city
from wayfarer.plans import inputs
from wayfarer.plans.sql_pieces import FACT_CTES
from wayfarer.session import ensure_checkpoint_dir
from wayfarer.sources import tables

# DuckDB queries stating the expected results.  The dictionary text is joined in line order, its
# comments removed, then split into blocks and entries.
CODE_LABELS_CTES = r"""
txt AS (SELECT string_agg(line, chr(10) ORDER BY line_no) AS t FROM label_lines),
clean AS (SELECT regexp_replace(t, '(?s)/\*.*?\*/', ' ', 'g') AS t FROM txt),
blocks AS (SELECT unnest(regexp_extract_all(t, '\bvalue\s+\$?\w+[^;]*;')) AS b FROM clean),
bodies AS (
  SELECT regexp_extract(b, 'value\s+(\$?\w+)', 1) AS format,
         regexp_extract(b, '(?s)value\s+\$?\w+(.*);', 1) AS body FROM blocks),
entries AS (
  SELECT format, unnest(regexp_extract_all(body,
    '(?:''[^'']*''|[^\s='';]+)[ \t]*=[ \t]*''(?:[^'']|'''')*''')) AS e FROM bodies),
code_labels AS (
  SELECT format,
         trim(coalesce(nullif(regexp_extract(e, '^([^\s='';]+)', 1), ''),
                       regexp_extract(e, '^''([^'']*)''', 1)), ' ' || chr(9)) AS code,
         trim(replace(regexp_extract(e, '=[ \t]*''((?:[^'']|'''')*)''$', 1), '''''', ''''),
              ' ' || chr(9)) AS label
  FROM entries
  UNION ALL SELECT * FROM (VALUES ('i94visa', '1', 'Business'), ('i94visa', '2', 'Pleasure'),
                                  ('i94visa', '3', 'Student')) AS p(format, code, label))
"""

PARSE_CODE_LABELS_SQL = f"WITH {CODE_LABELS_CTES} SELECT * FROM code_labels"

PORTS_CTES = CODE_LABELS_CTES + r""",
ports AS (SELECT code AS city_code, label FROM code_labels WHERE format = '$i94prtl'),
state_list AS (SELECT code FROM code_labels WHERE format = 'i94addrl' AND code <> '99'),
step AS (
  SELECT city_code, label,
         coalesce(nullif(regexp_extract(label, '^Collapsed\s*\(\s*([A-Za-z0-9.]+)\s*\)', 1), ''),
                  nullif(regexp_extract(label, '^Collapsed\s*into\s+([A-Za-z0-9.]+)', 1), '')) AS target
  FROM ports),
canon AS (
  SELECT s.city_code,
         CASE WHEN s.label LIKE 'Collapsed%' AND s.target IS NOT NULL THEN s.target
              ELSE s.city_code END AS canonical_code,
         (s.label LIKE 'Collapsed%' AND s.target IS NULL) AS dead_end
  FROM step s),
split AS (
  SELECT c.city_code, c.canonical_code,
         CASE WHEN NOT c.dead_end AND regexp_matches(p.label, '^(.*?)[,\s]+([A-Z]{2})(?:\s*[(#].*)?$')
              THEN trim(regexp_extract(p.label, '^(.*?)[,\s]+([A-Z]{2})(?:\s*[(#].*)?$', 1), ' ' || chr(9)) END AS city,
         CASE WHEN NOT c.dead_end AND regexp_matches(p.label, '^(.*?)[,\s]+([A-Z]{2})(?:\s*[(#].*)?$')
              THEN regexp_extract(p.label, '^(.*?)[,\s]+([A-Z]{2})(?:\s*[(#].*)?$', 2) END AS st
  FROM canon c LEFT JOIN ports p ON p.city_code = c.canonical_code),
port_cities AS (
  SELECT city_code, canonical_code,
         CASE WHEN st IN (SELECT code FROM state_list) AND city <> '' THEN city END AS city,
         CASE WHEN st IN (SELECT code FROM state_list) AND city <> '' THEN st END AS state_code
  FROM split)
"""

RESOLVE_PORTS_SQL = f"WITH {PORTS_CTES} SELECT * FROM port_cities"

FACT_PORTS_CTES = FACT_CTES + ", " + PORTS_CTES

DECODE_ARRIVALS_SQL = f"""{FACT_PORTS_CTES}
SELECT f.*, c.label AS country_label, p.label AS port_label, m.label AS mode_label,
       s.label AS state_label
FROM fact f
LEFT JOIN code_labels c ON c.format = 'i94cntyl' AND c.code = CAST(f.country_code AS VARCHAR)
LEFT JOIN code_labels p ON p.format = '$i94prtl' AND p.code = f.city_code
LEFT JOIN code_labels m ON m.format = 'i94model' AND m.code = CAST(f.travel_mode AS VARCHAR)
LEFT JOIN code_labels s ON s.format = 'i94addrl' AND s.code = f.state
"""

_STATUS = """CASE WHEN {code} IS NULL THEN 'missing'
     WHEN {label} IS NULL THEN 'unlisted'
     WHEN upper({label}) LIKE 'INVALID%' THEN 'invalid'
     WHEN upper({label}) LIKE 'COLLAPSED%' THEN 'collapsed'
     WHEN upper({label}) LIKE 'NO %' AND upper({label}) LIKE '%CODE%' THEN 'unassigned'
     WHEN upper({label}) LIKE '%UNKNOWN%' THEN 'unknown'
     ELSE 'valid' END"""

CODE_STATUS_SUMMARY_SQL = f"""{FACT_PORTS_CTES},
s AS (
  SELECT {_STATUS.format(code="f.country_code", label="c.label")} AS country_status,
         {_STATUS.format(code="f.city_code", label="p.label")} AS port_status
  FROM fact f
  LEFT JOIN code_labels c ON c.format = 'i94cntyl' AND c.code = CAST(f.country_code AS VARCHAR)
  LEFT JOIN code_labels p ON p.format = '$i94prtl' AND p.code = f.city_code)
SELECT 'country_code' AS field, country_status AS status, count(*) AS arrivals FROM s GROUP BY 1, 2
UNION ALL
SELECT 'city_code', port_status, count(*) FROM s GROUP BY 1, 2
"""

_NORM = """CASE WHEN f.state IS NULL THEN NULL
     WHEN f.state IN (SELECT code FROM code_labels WHERE format = 'i94addrl') THEN f.state
     ELSE '99' END"""

NORMALIZE_STATES_SQL = f"""{FACT_PORTS_CTES}
SELECT f.state, {_NORM} AS state_norm, count(*) AS arrivals FROM fact f GROUP BY ALL
"""

TOP_STATES_SQL = f"""{FACT_PORTS_CTES},
n AS (SELECT {_NORM} AS state FROM fact f),
c AS (SELECT state, count(*) AS arrivals FROM n WHERE state IS NOT NULL GROUP BY state),
r AS (SELECT CAST(row_number() OVER (ORDER BY arrivals DESC, state) AS INTEGER) AS rank, c.state,
             l.label AS state_label, arrivals
      FROM c LEFT JOIN code_labels l ON l.format = 'i94addrl' AND l.code = c.state)
SELECT * FROM r WHERE rank <= 10
"""

TOP_CITIES_SQL = f"""{FACT_PORTS_CTES},
c AS (SELECT p.city, p.state_code, count(*) AS arrivals
      FROM fact f JOIN port_cities p ON p.city_code = f.city_code
      WHERE p.city IS NOT NULL GROUP BY ALL),
r AS (SELECT CAST(row_number() OVER (ORDER BY arrivals DESC, city, state_code) AS INTEGER) AS rank, * FROM c)
SELECT rank, city, state_code, arrivals FROM r WHERE rank <= 10
"""

TRAVEL_MODE_MIX_SQL = f"""{FACT_PORTS_CTES}
SELECT p.state_code, f.travel_mode, count(*) AS arrivals,
       count(*) / sum(count(*)) OVER (PARTITION BY p.state_code) AS share
FROM fact f LEFT JOIN port_cities p ON p.city_code = f.city_code
GROUP BY p.state_code, f.travel_mode
"""

MONTHLY_ARRIVALS_BY_COUNTRY_SQL = f"""{FACT_PORTS_CTES}
SELECT f.year, f.month, f.country_code, c.label AS country_label, count(*) AS arrivals
FROM fact f
LEFT JOIN code_labels c ON c.format = 'i94cntyl' AND c.code = CAST(f.country_code AS VARCHAR)
GROUP BY ALL
"""


def code_labels(spark: SparkSession, root: str) -> DataFrame:
    return d.parse_code_labels(tables.read_label_lines(spark, root))


def code_book(spark: SparkSession, root: str) -> tuple[DataFrame, d.Hint]:
    """The parsed dictionary, materialised once, and the broadcast hint its size allows.

    A job uses the dictionary several times (ports, canonical labels, state list,
    code lists); a reliable checkpoint in the shared checkpoint folder parses it
    once and cuts the lineage, so every later use and the size check read a few
    small files.
    """
    ensure_checkpoint_dir(spark)
    labels = code_labels(spark, root).checkpoint(eager=True)
    return labels, d.checked_hint(labels)


def port_cities(spark: SparkSession, root: str, book=None) -> DataFrame:
    """Port code -> canonical code, city and state, broadcast when provably small."""
    labels, hint = book if book is not None else code_book(spark, root)
    return hint(d.resolve_ports(labels, hint))


def parse_code_labels(spark: SparkSession, root: str) -> DataFrame:
    """The code dictionary text as (format, code, label) rows."""
    return code_labels(spark, root)


def resolve_ports(spark: SparkSession, root: str) -> DataFrame:
    """Every port code with its canonical code, city and state (one redirect hop)."""
    labels, hint = code_book(spark, root)
    return d.resolve_ports(labels, hint)


def decode_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows with the dictionary labels of country, port, travel mode and state."""
    labels, hint = code_book(spark, root)
    return d.decode(
        inputs.fact(spark, root),
        labels,
        [
            ("country_code", d.FORMAT_COUNTRY, "country_label"),
            ("city_code", d.FORMAT_PORT, "port_label"),
            ("travel_mode", d.FORMAT_MODE, "mode_label"),
            ("state", d.FORMAT_STATE, "state_label"),
        ],
        hint,
    )


def code_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals by dictionary status (valid, invalid, collapsed, ...) of country and port.

    The fact is first reduced to counts per (country, port) pair, so the lookups
    and the status logic run once per pair rather than once per arrival.
    """
    labels, hint = code_book(spark, root)
    pairs_n = inputs.fact(spark, root).groupBy("country_code", "city_code").agg(F.count("*").alias("n"))
    decoded = d.decode(
        pairs_n,
        labels,
        [("country_code", d.FORMAT_COUNTRY, "c_label"), ("city_code", d.FORMAT_PORT, "p_label")],
        hint,
    )
    # A listed code always has a non-NULL label (labels are never NULL).
    country = d.code_status(F.col("country_code"), F.col("c_label"), F.col("c_label").isNotNull())
    port = d.code_status(F.col("city_code"), F.col("p_label"), F.col("p_label").isNotNull())
    pairs = F.array(
        F.struct(F.lit("country_code").alias("field"), country.alias("status")),
        F.struct(F.lit("city_code").alias("field"), port.alias("status")),
    )
    return (
        decoded.select(F.explode(pairs).alias("p"), "n")
        .groupBy("p.field", "p.status")
        .agg(F.sum("n").alias("arrivals"))
    )


def normalize_states(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per raw address state, with unlisted codes sent to the catch-all code."""
    labels, hint = code_book(spark, root)
    counts = inputs.fact(spark, root).groupBy("state").agg(F.count("*").alias("arrivals"))
    normed = d.normalize_state(counts, labels, hint=hint)
    return normed.select("state", "state_norm", "arrivals")


def top_states(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k most visited normalised address states, with their labels."""
    return reports.top_states(inputs.fact(spark, root), *code_book(spark, root), k)


def top_cities(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k most visited port cities; codes naming one place count together."""
    return reports.top_cities(inputs.fact(spark, root), port_cities(spark, root), k)


def travel_mode_mix(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals and share per travel mode within each port state."""
    return reports.travel_mode_mix(inputs.fact(spark, root), port_cities(spark, root))


def monthly_arrivals_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per file month and country of residence, with the country's label."""
    labels, hint = code_book(spark, root)
    counts = inputs.fact(spark, root).groupBy("year", "month", "country_code").agg(
        F.count("*").alias("arrivals")
    )
    out = d.decode(counts, labels, [("country_code", d.FORMAT_COUNTRY, "country_label")], hint)
    return out.select("year", "month", "country_code", "country_label", "arrivals")


TOP_CITIES_PER_COUNTRY_SQL = f"""{FACT_PORTS_CTES},
c AS (SELECT f.country_code, p.city, p.state_code, count(*) AS arrivals
      FROM fact f JOIN port_cities p ON p.city_code = f.city_code
      WHERE p.city IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY country_code
                                        ORDER BY arrivals DESC, city, state_code) AS INTEGER) AS rank
      FROM c)
SELECT country_code, rank, city, state_code, arrivals FROM r WHERE rank <= 3
"""


def top_cities_per_country(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The k leading destination cities of travellers from each country of residence.

    Arrivals are counted per (country, port code) first, so the port lookup and
    the ranking run over counts; the window holds at most one row per city for
    each country.
    """
    per_code = inputs.fact(spark, root).groupBy("country_code", "city_code").agg(F.count("*").alias("n"))
    located = with_port_city(per_code, port_cities(spark, root)).where(F.col("port_city").isNotNull())
    counts = located.groupBy(
        "country_code", F.col("port_city").alias("city"), F.col("port_state_code").alias("state_code")
    ).agg(F.sum("n").alias("arrivals"))
    w = Window.partitionBy("country_code").orderBy(F.desc("arrivals"), F.asc("city"), F.asc("state_code"))
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("country_code", "rank", "city", "state_code", "arrivals")
