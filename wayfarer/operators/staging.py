"""Typed staging rows: from decoded arrival records, CSV extracts and JSON lines."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer import specs
from wayfarer.functions.numbers import whole_number
from wayfarer.operators.relational import conform, project

# Columns carried through from a landed line to its staged row.
LINE_META = ("object_key", "line_no", "landed_at")
LINE_SCHEMA = "object_key string, line_no bigint, body string, landed_at timestamp"


def project_arrivals(records: DataFrame) -> DataFrame:
    """The 15 landed arrival fields under their staging names, values untouched."""
    return project(records, specs.ARRIVAL_RENAMES)


def stage_arrival_records(records: DataFrame) -> DataFrame:
    """Typed staging arrivals from decoded records (all values whole numbers)."""
    return conform(project_arrivals(records), specs.ARRIVAL_STAGING_TYPES)


def project_temperatures(raw: DataFrame) -> DataFrame:
    return project(raw, specs.TEMPERATURE_RENAMES)


def stage_temperatures(landed: DataFrame) -> DataFrame:
    """Typed temperature rows; text that is not a date or a number becomes NULL."""
    return landed.select(
        F.try_to_date(F.col("date"), "yyyy-MM-dd").alias("date"),
        F.col("ave_temp").try_cast("decimal(18,6)").alias("ave_temp"),
        "city",
        "country",
        "latitude",
        "longitude",
    )


def project_demographics(raw: DataFrame, renames=specs.DEMOGRAPHICS_RENAMES) -> DataFrame:
    return project(raw, renames)


def stage_demographics(landed: DataFrame) -> DataFrame:
    """Typed demographics rows; counts go through a decimal so '123456.0' reads."""
    out = []
    for name, kind in specs.DEMOGRAPHICS_STAGING_TYPES:
        c = F.col(name)
        if kind == "bigint":
            c = c.try_cast("decimal(38,6)").cast("bigint")
        elif kind != "string":
            c = c.try_cast(kind)
        out.append(c.alias(name))
    return landed.select(*out)


# ---------------------------------------------------------------- JSON lines

_KINDS = dict(specs.ARRIVAL_STAGING_TYPES)


def once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once a row, however often later steps use it.

    Spark copies a plain column's expression into every filter and field above it;
    the result of a generator is not copied.
    """
    return rows.select("*", F.explode(F.array(value)).alias(name))


def _field_texts_exact(read: DataFrame, keys: Mapping[str, str]) -> tuple[DataFrame, dict[str, Column]]:
    """Raw text of each field's key, matched exactly (JSON null and absent -> NULL).

    A key starting with '$' is a JSON path into nested objects ('$.trip.port').
    """
    names = [k for k in dict.fromkeys(keys.values()) if not k.startswith("$")]
    if names:
        read = once(read, "_parsed", F.from_json("body", ", ".join(f"`{k}` string" for k in names)))
    return read, {
        field: F.get_json_object("body", key) if key.startswith("$") else F.col("_parsed").getField(key)
        for field, key in keys.items()
    }


def _field_texts_any_case(read: DataFrame, keys: Mapping[str, str]) -> tuple[DataFrame, dict[str, Column], Column]:
    """Raw text of each field's key ignoring case, and a flag for doubled keys.

    Two keys that differ only in case would make a map of lower-cased keys fail the whole
    job, where they should only mark their own line bad, so repeated keys are left out first.
    """
    read = once(read, "_parsed", F.from_json("body", "map<string,string>"))
    read = once(read, "_keys", F.transform(F.map_keys("_parsed"), F.lower))
    wanted = {field: key.lower() for field, key in keys.items()}
    repeats = F.filter("_keys", lambda key, i: key.isin(*wanted.values()) & (F.array_position("_keys", key) <= i))
    read = once(read, "_repeated", repeats)
    single = F.map_filter(
        "_parsed", lambda key, _: F.lower(key).isin(*wanted.values()) & ~F.array_contains("_repeated", F.lower(key))
    )
    read = once(read, "_by_key", F.transform_keys(single, lambda key, _: F.lower(key)))
    return read, {field: F.col("_by_key")[key] for field, key in wanted.items()}, F.size("_repeated") > 0


_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",  # NaN and Infinity are not JSON
    "columnNameOfCorruptRecord": "_corrupt",
}


def one_object(body: Column) -> Column:
    """Whether `body` is exactly one well-formed JSON object.

    It must parse both as the value of a key and as the only item of an array, so
    text that closes a bracket early and opens another fits at most one of them.
    """
    value = F.from_json(F.concat(F.lit('{"r":'), body, F.lit("}")), "r string, _corrupt string", _STRICT_JSON)
    item = F.from_json(F.concat(F.lit('{"r":['), body, F.lit("]}")), "r array<string>, _corrupt string", _STRICT_JSON)
    clean = value["_corrupt"].isNull() & item["_corrupt"].isNull() & (F.size(item["r"]) == 1)
    return body.rlike(r"^\s*\{") & clean


def stage_json_lines(
    lines: DataFrame,
    field_keys: Mapping[str, str] | None = None,
    ignore_case: bool = False,
    keep_body: bool = False,
) -> DataFrame:
    """Stage landed JSON lines into typed arrival rows, marking bad lines.

    `lines` holds object_key, line_no, body and landed_at.  Each staging field is
    read from the key `field_keys[field]` (its own name by default), exactly or
    ignoring case.  Missing keys and JSON null give NULL; other keys are ignored.
    Numeric fields accept whole numbers written as JSON numbers or strings.

    A key starting with '$' is a JSON path ('$.trip.port'), matched exactly.

    Returns the metadata, the 15 typed fields and `reason`: NULL for a good line,
    else 'empty', 'malformed' (not exactly one well-formed JSON object) or
    'bad_value' (a value its field cannot take, or a field given twice).
    With `keep_body` the raw body is kept too, for quarantine.
    """
    keys = {f: (field_keys or {}).get(f, f) for f in specs.STAGING_FIELDS}
    body = F.col("body")
    empty = body.isNull() | body.rlike(r"^\s*$")
    read = lines.select(*LINE_META, "body")
    if ignore_case:
        if any(k.startswith("$") for k in keys.values()):
            raise ValueError("JSON paths are matched exactly; use top-level keys with ignore_case")
        read, texts, doubled = _field_texts_any_case(read, keys)
    else:
        (read, texts), doubled = _field_texts_exact(read, keys), F.lit(False)
    read = once(read, "_texts", F.struct(*(text.alias(field) for field, text in texts.items()), doubled.alias("_doubled")))
    read = once(read, "_whole", one_object(body))

    typed, bad_value = {}, F.col("_typed._doubled")
    for field in specs.STAGING_FIELDS:
        kind = _KINDS[field]
        text = F.col("_texts").getField(field)
        if kind == "string":
            typed[field] = text
        else:
            typed[field] = whole_number(text, kind)
            bad_value = bad_value | (text.isNotNull() & F.col("_typed").getField(field).isNull())
    typed["_doubled"] = F.col("_texts._doubled")
    # A plain projection evaluates what a value uses several times only once; a generator does not.
    read = read.select("*", *(value.alias(field) for field, value in typed.items()))
    read = once(read, "_typed", F.struct(*typed))

    reason = (
        F.when(empty, F.lit("empty"))
        .when(~F.coalesce("_whole", F.lit(False)), F.lit("malformed"))
        .when(bad_value, F.lit("bad_value"))
    )
    return once(read, "reason", reason).select(
        *LINE_META,
        *(["body"] if keep_body else []),
        *[F.col("_typed").getField(f).alias(f) for f in specs.STAGING_FIELDS],
        "reason",
    )


def good_lines(staged: DataFrame) -> DataFrame:
    """Staged rows of good lines, without the reason column."""
    return staged.where(F.col("reason").isNull()).drop("reason")


def bad_lines(lines: DataFrame, **kwargs) -> DataFrame:
    """Every bad line with its metadata, its body unchanged and the reason."""
    staged = stage_json_lines(lines, keep_body=True, **kwargs)
    return staged.where(F.col("reason").isNotNull()).select(*LINE_META, "body", "reason")
