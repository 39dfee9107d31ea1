"""The arrival code dictionary: parsing, decoding, code status and port resolution.

The dictionary is a text file of `value NAME` blocks, each a list of
`code = 'label'` entries ending at ';', with `/* ... */` comments that may span
lines.  Parsing runs line by line in parallel; the only state carried between
lines (inside a comment or not, and the current block) comes from the chunked
running scans of `operators.sequence`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer import specs
from wayfarer.operators.sequence import DEFAULT_CHUNK, prefix_last, strip_all
from wayfarer.session import bounded_broadcast

# Largest code list that is broadcast to every task; beyond it lookups shuffle.
MAX_BROADCAST_CODES = 200_000

# One entry: a quoted or bare code, '=' with optional blanks or tabs, a quoted
# label in which '' stands for a quote.
_ENTRY = r"""(?:'([^']*)'|([^\s=';]+))[ \t]*=[ \t]*'((?:[^']|'')*)'"""
# What stands before a declaration, the name it declares, and what follows; the
# word 'value' inside a quoted label declares nothing.
_DECL = r"^((?:[^']*'[^']*')*?[^']*?)\bvalue\s+(\$?\w+)([^;]*)"

FORMAT_COUNTRY = "i94cntyl"
FORMAT_PORT = "$i94prtl"
FORMAT_MODE = "i94model"
FORMAT_STATE = "i94addrl"
FORMAT_PURPOSE = "i94visa"


def _opens_comment(text: Column) -> Column:
    """Whether `text`, read from outside a comment, ends inside one.

    Comments do not nest: the first '*/' after a '/*' closes it.
    """
    return F.regexp_replace(text, r"/\*.*?\*/", " ").contains("/*")


def _visible_text(lines: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Each line with its comments removed, given whether it starts inside one.

    A line maps "inside a comment at its start" to "inside at its end".  The map
    is either the identity (the line opens and closes nothing across its ends)
    or a constant (the line decides the state at its end), so the state at a
    line's start is the constant of the last deciding line before it: a running
    "last value" scan.
    """
    line = F.col("line")
    close_at = F.instr(line, "*/")
    after_close = F.expr("substr(line, instr(line, '*/') + 2)")
    from_outside = _opens_comment(line)
    from_inside = F.when(close_at == 0, F.lit(True)).otherwise(_opens_comment(after_close))
    decides = F.when(from_outside == from_inside, from_outside)
    d = lines.withColumn("_decides", decides)
    d = prefix_last(d, "line_no", "_decides", "_inside", chunk)
    inside = F.coalesce(F.col("_inside"), F.lit(False))
    # A line that starts inside a comment loses everything up to the first '*/'.
    text = F.when(inside, F.when(close_at > 0, after_close).otherwise(F.lit(""))).otherwise(line)
    text = F.regexp_replace(text, r"/\*.*?\*/", " ")
    text = F.regexp_replace(text, r"/\*.*$", " ")
    return d.select("line_no", text.alias("text"))


def parse_code_labels(lines: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """(format, code, label) rows from dictionary lines (line_no, line).

    `chunk` is the number of line numbers per running-scan chunk.

    Codes lose their quotes and surrounding blanks and stay text; labels lose
    their outer quotes and surrounding blanks, with '' turned into '.  The travel
    purposes, which the dictionary lists only inside a comment, are added.
    """
    vis = _visible_text(lines, chunk)
    # Each ';' closes a block, so a line may hold the ends and starts of several.
    parts = F.split("text", ";")
    last_name = F.regexp_extract(F.element_at(parts, -1), _DECL, 2)
    # State after each line: the block its last part declares, '' when a ';' closes
    # a block, or NULL when the line changes nothing.
    after = F.when(last_name != "", last_name).when(F.size(parts) > 1, F.lit(""))
    d = vis.withColumn("_after", after)
    d = prefix_last(d, "line_no", "_after", "_before", chunk)
    d = d.select("_before", F.posexplode(parts).alias("_place", "_part"))
    start_block = F.when((F.col("_place") == 0) & (F.col("_before") != ""), F.col("_before"))

    # Text of the part that belongs to the block open at its start (up to a
    # declaration) and to a block it declares (after the declaration).
    name = F.regexp_extract("_part", _DECL, 2)
    head = F.when(name != "", F.regexp_extract("_part", _DECL, 1)).otherwise(F.col("_part"))
    pieces = F.array(
        F.struct(start_block.alias("format"), head.alias("body")),
        F.struct(F.when(name != "", name).alias("format"), F.regexp_extract("_part", _DECL, 3).alias("body")),
    )
    segs = d.select(F.explode(pieces).alias("s")).select("s.format", "s.body").where(
        F.col("format").isNotNull()
    )
    entries = segs.select(
        "format",
        F.explode(
            F.arrays_zip(
                F.regexp_extract_all("body", F.lit(_ENTRY), 1).alias("q"),
                F.regexp_extract_all("body", F.lit(_ENTRY), 2).alias("b"),
                F.regexp_extract_all("body", F.lit(_ENTRY), 3).alias("l"),
            )
        ).alias("e"),
    )
    code = strip_all(F.when(F.col("e.b") != "", F.col("e.b")).otherwise(F.col("e.q")))
    label = strip_all(F.replace(F.col("e.l"), F.lit("''"), F.lit("'")))
    parsed = entries.select("format", code.alias("code"), label.alias("label"))
    spark = lines.sparkSession
    purposes = spark.createDataFrame(
        [(FORMAT_PURPOSE, code, label) for code, label in specs.VISA_PURPOSES],
        "format string, code string, label string",
    )
    return parsed.unionByName(purposes)


Hint = Callable[[DataFrame], DataFrame]


def checked_hint(code_labels: DataFrame, max_rows: int = MAX_BROADCAST_CODES) -> Hint:
    """Broadcast hint for lookups derived from `code_labels`, decided by one check.

    Every code list, port table or state list derived from the dictionary has at
    most as many rows as the dictionary, so one bounded count of the parsed
    dictionary (reading at most `max_rows + 1` rows) decides for all of them.
    Beyond `max_rows` the joins shuffle.
    """
    small = code_labels.limit(max_rows + 1).count() <= max_rows
    return F.broadcast if small else (lambda df: df)


def _hint(hint: Hint | None) -> Hint:
    return hint if hint is not None else (lambda df: bounded_broadcast(df, MAX_BROADCAST_CODES))


def code_list(code_labels: DataFrame, fmt: str, hint: Hint | None = None) -> DataFrame:
    """(code, label) of one format, broadcast when provably small."""
    one = code_labels.where(F.col("format") == fmt).select("code", "label")
    return _hint(hint)(one)


def decode(df: DataFrame, code_labels: DataFrame, mapping, hint: Hint | None = None) -> DataFrame:
    """Add a label column per (code column, format, label column) of `mapping`.

    Numeric codes are matched by their decimal digits; unmatched and NULL codes
    keep their row and get a NULL label.  Lookups are broadcast hash joins, so the
    decoded table is never shuffled.
    """
    out = df
    for i, (col, fmt, label_col) in enumerate(mapping):
        lookup = code_list(code_labels, fmt, hint).select(
            F.col("code").alias(f"_c{i}"), F.col("label").alias(label_col)
        )
        out = out.join(lookup, out[col].cast("string") == lookup[f"_c{i}"], "left").drop(f"_c{i}")
    return out


def code_status(code: Column, label: Column, listed: Column) -> Column:
    """Dictionary status of a code, given its label and whether it is listed."""
    up = F.upper(label)
    return (
        F.when(code.isNull(), "missing")
        .when(~listed, "unlisted")
        .when(up.startswith("INVALID"), "invalid")
        .when(up.startswith("COLLAPSED"), "collapsed")
        .when(up.startswith("NO ") & up.contains("CODE"), "unassigned")
        .when(up.contains("UNKNOWN"), "unknown")
        .otherwise("valid")
    )


# A port label: CITY, a separator of commas and/or blanks, a two-letter state,
# and optionally blanks and a suffix starting with '(' or '#'.
PORT_LABEL = r"^(.*?)[,\s]+([A-Z]{2})(?:\s*[(#].*)?$"
REDIRECT = r"^Collapsed\b.*?(?:\(\s*([A-Za-z0-9.]+)\s*\)|\binto\s+([A-Za-z0-9.]+))"


def resolve_ports(code_labels: DataFrame, hint: Hint | None = None) -> DataFrame:
    """(city_code, canonical_code, city, state_code) for every port code.

    'Collapsed' labels redirect one hop to the code they name; a redirect with no
    target keeps its own code and gets no city.  The canonical label is split into
    city and state; other shapes, unlisted targets and states outside the state
    list give NULL city and state.
    """
    ports = code_labels.where(F.col("format") == FORMAT_PORT).select(
        F.col("code").alias("city_code"), F.col("label")
    )
    states = code_labels.where(
        (F.col("format") == FORMAT_STATE) & (F.col("code") != specs.OTHER_STATE)
    ).select(F.col("code").alias("_state"))
    redirect = F.col("label").startswith("Collapsed")
    target = F.coalesce(
        F.nullif(F.regexp_extract("label", REDIRECT, 1), F.lit("")),
        F.nullif(F.regexp_extract("label", REDIRECT, 2), F.lit("")),
    )
    step = ports.select(
        "city_code",
        F.when(redirect & target.isNotNull(), target).otherwise(F.col("city_code")).alias("canonical_code"),
        (redirect & target.isNull()).alias("_dead_end"),
    )
    canon = ports.select(F.col("city_code").alias("_canon"), F.col("label").alias("_label"))
    hint = _hint(hint)
    joined = step.join(hint(canon), step["canonical_code"] == canon["_canon"], "left")
    city = strip_all(F.regexp_extract("_label", PORT_LABEL, 1))
    state = F.regexp_extract("_label", PORT_LABEL, 2)
    split = joined.select(
        "city_code",
        "canonical_code",
        F.when(~F.col("_dead_end") & F.col("_label").rlike(PORT_LABEL), city).alias("_city"),
        F.when(~F.col("_dead_end") & F.col("_label").rlike(PORT_LABEL), state).alias("_st"),
    )
    checked = split.join(hint(states), split["_st"] == states["_state"], "left")
    ok = F.col("_state").isNotNull() & (F.col("_city") != "")
    return checked.select(
        "city_code",
        "canonical_code",
        F.when(ok, F.col("_city")).alias("city"),
        F.when(ok, F.col("_st")).alias("state_code"),
    )


def normalize_state(
    df: DataFrame,
    code_labels: DataFrame,
    col: str = "state",
    out: str = "state_norm",
    hint: Hint | None = None,
) -> DataFrame:
    """Add `out`: `col` when it is a listed state code (exactly), else the catch-all
    code; NULL stays NULL."""
    listed = code_list(code_labels, FORMAT_STATE, hint).select(F.col("code").alias("_listed"))
    j = df.join(listed, df[col] == listed["_listed"], "left")
    norm = F.when(F.col(col).isNull(), F.lit(None)).when(
        F.col("_listed").isNotNull(), F.col(col)
    ).otherwise(F.lit(specs.OTHER_STATE))
    return j.withColumn(out, norm.cast("string")).drop("_listed")

