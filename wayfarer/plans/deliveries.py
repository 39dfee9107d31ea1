"""Accounts of the landing area: what became of every landed line, which keys arrive,
and how complete each month was as files kept landing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer import specs
from wayfarer.functions.dates import sas_date
from wayfarer.operators import staging
from wayfarer.plans.loads import STAGED_LINES_CTES, feed_lines
from wayfarer.session import ensure_checkpoint_dir
from wayfarer.streaming.landing import SLICE, slice_of

DELIVERY = ("object_key", "landed_at")

_INCOMPLETE = " OR ".join(f"{name} IS NULL" for name in specs.IMMIGRATION.required)
_FACT_FIELDS = ", ".join(source for _, source in specs.IMMIGRATION.columns)

# DuckDB queries stating the expected results over all landed lines.
LANDING_RECONCILIATION_SQL = f"""{STAGED_LINES_CTES},
all_lines AS (
  SELECT object_key, landed_at, line_no, 'bad' AS outcome FROM l WHERE r0 IS NOT NULL
  UNION ALL
  SELECT object_key, landed_at, line_no,
         CASE WHEN reason IS NOT NULL THEN 'bad' WHEN {_INCOMPLETE} THEN 'incomplete'
              WHEN row_number() OVER (PARTITION BY reason IS NULL, {_FACT_FIELDS}
                                      ORDER BY landed_at, object_key, line_no) > 1 THEN 'repeated'
              ELSE 'loaded' END
  FROM s)
SELECT object_key, landed_at, count(*) AS lines, count(*) FILTER (WHERE outcome = 'bad') AS bad_lines,
       count(*) FILTER (WHERE outcome = 'incomplete') AS incomplete,
       count(*) FILTER (WHERE outcome = 'repeated') AS repeated,
       count(*) FILTER (WHERE outcome = 'loaded') AS loaded
FROM all_lines GROUP BY ALL
"""

_NAMES = ", ".join(f"('{name}')" for name in specs.STAGING_FIELDS)

LANDING_KEY_DRIFT_SQL = f"""{STAGED_LINES_CTES},
u AS (SELECT nullif(regexp_extract(object_key, '{SLICE}', 1), '') AS slice, body FROM l WHERE r0 IS NULL),
n AS (SELECT slice, count(*) AS slice_lines FROM u GROUP BY slice),
keys AS (SELECT slice, body, unnest(list_distinct(json_keys(body))) AS key FROM u),
kinds AS (SELECT slice, key, json_type(body, '$."' || key || '"') AS kind FROM keys),
c AS (
  SELECT slice, key, count(*) AS lines,
         count(*) FILTER (WHERE kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS numbers,
         count(*) FILTER (WHERE kind = 'VARCHAR') AS strings, count(*) FILTER (WHERE kind = 'NULL') AS nulls,
         count(*) FILTER (WHERE kind IN ('BOOLEAN', 'ARRAY', 'OBJECT')) AS others
  FROM kinds GROUP BY slice, key),
names AS (SELECT * FROM (VALUES {_NAMES}) AS v(key)),
wanted AS (SELECT slice, key FROM n, names UNION SELECT slice, key FROM c)
SELECT w.slice, w.key, w.key IN (SELECT key FROM names) AS expected, n.slice_lines,
       coalesce(lines, 0) AS lines, coalesce(numbers, 0) AS numbers, coalesce(strings, 0) AS strings,
       coalesce(nulls, 0) AS nulls, coalesce(others, 0) AS others
FROM wanted w JOIN n ON n.slice IS NOT DISTINCT FROM w.slice
LEFT JOIN c ON c.slice IS NOT DISTINCT FROM w.slice AND c.key = w.key
"""

MONTH_COMPLETENESS_SQL = f"""{STAGED_LINES_CTES},
f AS (SELECT {_FACT_FIELDS}, min(landed_at) AS known FROM s
      WHERE reason IS NULL AND NOT ({_INCOMPLETE}) AND arrival_date IS NOT NULL GROUP BY ALL),
m AS (SELECT CAST(date_trunc('month', DATE '1960-01-01' + arrival_date) AS DATE) AS arrival_month,
             CAST(date_trunc('month', known) AS DATE) AS known_month, count(*) AS n FROM f GROUP BY ALL),
latest AS (SELECT CAST(date_trunc('month', max(landed_at)) AS DATE) AS month FROM feed_lines),
grid AS (SELECT arrival_month, CAST(unnest(generate_series(min(known_month), (SELECT month FROM latest), INTERVAL 1 MONTH)) AS DATE)
                AS known_month FROM m GROUP BY arrival_month),
c AS (SELECT g.*, (SELECT CAST(sum(n) AS BIGINT) FROM m WHERE m.arrival_month = g.arrival_month
                   AND m.known_month <= g.known_month) AS arrivals FROM grid g)
SELECT *, arrivals / max(arrivals) OVER (PARTITION BY arrival_month) AS share FROM c
"""


def _fact_columns() -> list[Column]:
    return [F.col(source).alias(name) for name, source in specs.IMMIGRATION.columns]


def reconcile_lines(lines: DataFrame) -> DataFrame:
    """Per delivery, how many lines were bad, incomplete, repeated or loaded.

    A fact row is loaded by its first line, by time of landing, file and line number;
    its other lines are repeated.  Equal lines of a delivery are counted together
    first, and the first line is a plain minimum, so a row that is repeated a million
    times never gathers in one task.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    staged = staging.stage_json_lines(lines)
    complete = F.lit(True)
    for name in specs.IMMIGRATION.required:
        complete = complete & F.col(name).isNotNull()
    outcome = F.when(F.col("reason").isNotNull(), "bad_lines").when(~complete, "incomplete").otherwise("fact")
    # Only fact rows are told apart by their fields.
    fields = [F.when(F.col("outcome") == "fact", F.col(source)).alias(name) for name, source in specs.IMMIGRATION.columns]
    rows = (
        staged.withColumn("outcome", outcome)
        .select(*DELIVERY, "line_no", "outcome", *fields)
        .groupBy(*DELIVERY, "outcome", *specs.IMMIGRATION.output_names)
        .agg(F.count("*").alias("lines"), F.min("line_no").alias("line_no"))
        .checkpoint()  # read twice below, without reading the lines twice
    )
    first = (
        rows.where(F.col("outcome") == "fact")
        .groupBy(*specs.IMMIGRATION.output_names)
        .agg(F.min(F.struct("landed_at", "object_key", "line_no")).alias("first"))
        .select("first.object_key", "first.landed_at", F.lit("loaded").alias("outcome"), F.lit(1).cast("long").alias("lines"))
    )
    counts = rows.select(*DELIVERY, "outcome", "lines").unionByName(first)
    of = {name: F.coalesce(F.sum(F.when(F.col("outcome") == name, F.col("lines"))), F.lit(0)) for name in ("bad_lines", "incomplete", "fact", "loaded")}
    return counts.groupBy(*DELIVERY).agg(
        (of["bad_lines"] + of["incomplete"] + of["fact"]).alias("lines"),
        of["bad_lines"].alias("bad_lines"),
        of["incomplete"].alias("incomplete"),
        (of["fact"] - of["loaded"]).alias("repeated"),
        of["loaded"].alias("loaded"),
    )


def landing_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Every landed arrival line accounted for, per delivered file."""
    return reconcile_lines(feed_lines(spark, root))


# A JSON string's inside; a key with the string that is its value, if it has one; or
# any other string.  Strings are met in order, so none is taken for another's end.
_INSIDE = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_STRINGS = rf'("{_INSIDE}"\s*:\s*)(?:("){_INSIDE}")?|("{_INSIDE}")'


def keys_and_kinds(body: Column) -> Column:
    """The top-level keys of a JSON object, as written, each with the kind of its value:
    'number', 'string', 'null' or 'other'.  Of a repeated key the last value counts.

    Strings that are values are emptied before the object is read as a map of texts,
    so that "37" and 37 stay apart.
    """
    entries = F.map_entries(F.from_json(F.regexp_replace(body, _STRINGS, "$1$2$2$3"), "map<string,string>"))

    def last_of_each(found: Column) -> Column:
        keys = F.transform(found, lambda e: e["key"])
        last = F.filter(found, lambda e, i: ~F.array_contains(F.slice(keys, i + 2, F.size(found)), e["key"]))
        return F.when(F.size(F.array_distinct(keys)) == F.size(keys), found).otherwise(last)

    def kind(text: Column) -> Column:
        return (
            F.when(text.isNull(), "null")
            .when(text == "", "string")
            .when(text.rlike(r"^[\[{tf]"), "other")
            .otherwise("number")
        )

    # An array of one binds the entries, so that a line is parsed once.
    chosen = F.transform(F.array(entries), last_of_each)[0]
    return F.transform(chosen, lambda e: F.struct(e["key"].alias("key"), kind(e["value"]).alias("kind")))


def key_drift(lines: DataFrame) -> DataFrame:
    """Per landed month and JSON key, the lines that have it, by kind of value.

    Every staging name is listed for every month, also where no line has it.
    """
    usable = lines.where(F.coalesce(staging.one_object(F.col("body")), F.lit(False)))
    per_slice = usable.groupBy(slice_of().alias("slice")).agg(F.count("*").alias("slice_lines"))
    kinds = ("number", "string", "null", "other")
    found = (
        usable.select(slice_of().alias("slice"), F.explode(keys_and_kinds(F.col("body"))).alias("e"))
        .groupBy("slice", "e.key")
        .agg(*[F.count_if(F.col("e.kind") == kind).alias(f"{kind}s") for kind in kinds])
    )
    counts = [f"{kind}s" for kind in kinds]
    names = F.explode(F.array(*map(F.lit, specs.STAGING_FIELDS)))
    listed = per_slice.select("slice", names.alias("key"), *[F.lit(0).cast("long").alias(name) for name in counts])
    totals = found.unionByName(listed).groupBy("slice", "key").agg(*[F.sum(name).alias(name) for name in counts])
    sizes = per_slice.withColumnRenamed("slice", "_slice")
    return totals.join(sizes, F.col("slice").eqNullSafe(F.col("_slice"))).select(
        "slice",
        "key",
        F.col("key").isin(*specs.STAGING_FIELDS).alias("expected"),
        "slice_lines",
        sum((F.col(name) for name in counts[1:]), F.col(counts[0])).alias("lines"),
        *counts,
    )


def landing_key_drift(spark: SparkSession, root: str) -> DataFrame:
    """Which JSON keys arrive in each landed month, and with what kind of value."""
    return key_drift(feed_lines(spark, root))


def utc_month(moment: str | Column) -> Column:
    """First day of the month of a timestamp in UTC, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86400).cast("int")), "month")


def completeness(lines: DataFrame) -> DataFrame:
    """How many of an arrival month's fact rows were known by the end of each month.

    A fact row is known from its first landing on.  Only counts per pair of months
    reach the windows.
    """
    good = staging.good_lines(staging.stage_json_lines(lines)).dropna(subset=[*specs.IMMIGRATION.required, "arrival_date"])
    known = good.groupBy(*_fact_columns()).agg(F.min("landed_at").alias("known_at"))
    counts = known.groupBy(
        F.trunc(sas_date("arrival_date"), "month").alias("arrival_month"), utc_month(F.col("known_at")).alias("since")
    ).agg(F.count("*").alias("n"))
    latest = lines.agg(utc_month(F.max("landed_at"))).first()[0]
    in_order = Window.partitionBy("arrival_month").orderBy("since")
    steps = counts.select(
        "arrival_month",
        "since",
        F.coalesce(F.add_months(F.lead("since").over(in_order), -1), F.lit(latest).cast("date")).alias("until"),
        F.sum("n").over(in_order).alias("arrivals"),
        F.sum("n").over(Window.partitionBy("arrival_month")).alias("total"),
    )
    return steps.select(
        "arrival_month",
        F.explode(F.sequence("since", "until", F.expr("interval 1 month"))).alias("known_month"),
        "arrivals",
        (F.col("arrivals") / F.col("total")).alias("share"),
    )


def month_completeness(spark: SparkSession, root: str) -> DataFrame:
    """How complete each month's arrivals were as files kept landing."""
    return completeness(feed_lines(spark, root))
