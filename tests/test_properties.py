"""Properties checked on generated inputs against brute-force Python versions."""

import datetime as dt
import json
import re
from decimal import Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wayfarer import specs
from wayfarer.functions import surrogate_key
from wayfarer.operators import staging
from wayfarer.operators.dictionary import parse_code_labels
from wayfarer.operators.sequence import prefix_last, prefix_sum

SETTINGS = settings(
    max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture]
)


@SETTINGS
@given(
    values=st.lists(st.one_of(st.none(), st.integers(-5, 5)), min_size=1, max_size=40),
    start=st.integers(0, 30),
    chunk=st.integers(1, 7),
)
def test_prefix_scans_match_a_loop(spark, values, start, chunk):
    rows = [(start + 2 * i, v) for i, v in enumerate(values)]  # gaps between order values
    df = spark.createDataFrame(rows, "pos bigint, v int")
    summed = prefix_sum(df.withColumn("n", F.coalesce("v", F.lit(0))), "pos", "n", "s", chunk)
    lasts = prefix_last(df, "pos", "v", "l", chunk)
    got_sum = {r.pos: r.s for r in summed.collect()}
    got_last = {r.pos: r.l for r in lasts.collect()}
    total, last = 0, None
    for pos, v in rows:
        assert got_sum[pos] == total
        assert got_last[pos] == last
        total += v or 0
        last = v if v is not None else last


def _brute_force_parse(lines):
    """Brute force: join the text, drop comments, split blocks, read entries."""
    text = "\n".join(lines)
    text = re.sub(r"/\*.*?\*/", " ", text, flags=re.S)
    text = re.sub(r"/\*.*", " ", text, flags=re.S)
    out = set()
    for name, body in re.findall(r"\bvalue\s+(\$?\w+)([^;]*);", text):
        for q, b, label in re.findall(r"(?:'([^']*)'|([^\s=';]+))[ \t]*=[ \t]*'((?:[^']|'')*)'", body):
            code = (b or q).strip()
            out.add((name, code, label.replace("''", "'").strip()))
    return out | {("i94visa", "1", "Business"), ("i94visa", "2", "Pleasure"), ("i94visa", "3", "Student")}


codes = st.from_regex(r"[A-Z0-9]{1,3}", fullmatch=True)
labels = st.from_regex(r"[A-Z][A-Z ,()]{0,12}", fullmatch=True)


@st.composite
def dictionaries(draw):
    """Made-up dictionary texts for this test."""
    lines = []
    for b in range(draw(st.integers(1, 3))):
        if draw(st.booleans()):
            # A comment spanning lines, holding text that looks like entries.
            lines += ["/* notes", f"   1 = 'HIDDEN {b}'", "*/"]
        if draw(st.booleans()):
            # Comments do not nest: the inner '/*' is text, the first '*/' closes.
            lines += ["/* outer /* inner */", f"value early{b}", "\t9 = 'SEEN' ;"]
        lines.append(f"value fmt{b}")
        seen = set()
        for _ in range(draw(st.integers(0, 5))):
            code, label = draw(codes), draw(labels)
            if code in seen:
                continue
            seen.add(code)
            quoted = draw(st.booleans())
            c = f"'{code}'" if quoted else code
            sep = draw(st.sampled_from([" = ", "=", "\t=\t"]))
            label = label.replace("O", "O''") if draw(st.booleans()) else label
            lines.append(f"\t{c}{sep}'{label}'")
        if draw(st.booleans()) and len(lines) > 1 and not lines[-1].startswith("value"):
            lines[-1] += " ;"
        else:
            lines.append(";")
    return lines


@SETTINGS
@given(lines=dictionaries(), chunk=st.integers(1, 5))
def test_dictionary_parse_matches_brute_force(spark, lines, chunk):
    df = spark.createDataFrame(list(enumerate(lines, start=1)), "line_no bigint, line string")
    got = {(r.format, r.code, r.label) for r in parse_code_labels(df, chunk).collect()}
    assert got == _brute_force_parse(lines)


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 3)), max_size=20),
       parts=st.integers(1, 5))
def test_dedupe_is_idempotent_and_keys_ignore_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "x string, n int")
    once = df.dropDuplicates()
    assert sorted(once.dropDuplicates().collect(), key=str) == sorted(once.collect(), key=str)
    keyed = df.select(surrogate_key("x", F.col("n")).alias("k"))
    spread = df.repartition(parts).select(surrogate_key("x", F.col("n")).alias("k"))
    assert sorted(keyed.collect(), key=str) == sorted(spread.collect(), key=str)


# ------------------------------------------------------------ JSON line staging


_KINDS = dict(specs.ARRIVAL_STAGING_TYPES)
_LIMITS = {"int": 2**31 - 1, "bigint": 2**63 - 1}


def _brute_force_reason(body):
    """Brute force with Python's json module: the reason a line is bad, or None."""
    if body is None or body.strip() == "":
        return "empty"
    try:
        obj = json.loads(body)
    except ValueError:
        return "malformed"
    if not isinstance(obj, dict):
        return "malformed"
    for field, kind in _KINDS.items():
        if kind == "string" or obj.get(field) is None:
            continue
        v = obj[field]
        if isinstance(v, bool) or isinstance(v, (dict, list)):
            return "bad_value"
        try:
            d = Decimal(str(v)) if not isinstance(v, str) else Decimal(v.strip())
        except InvalidOperation:
            return "bad_value"
        if not d.is_finite() or d != d.to_integral_value() or abs(d) > _LIMITS[kind]:
            return "bad_value"
    return None


values = st.one_of(
    st.none(),
    st.integers(-(2**40), 2**40),
    st.floats(-1e12, 1e12, allow_nan=False).map(lambda f: round(f, 1)),
    st.sampled_from(["7", "7.0", " 12 ", "x", "", "unknown", "2.5", "1e3"]),
    st.booleans(),
    st.just({"a": 1}),
)
objects = st.dictionaries(st.sampled_from(list(_KINDS) + ["extra", "ID"]), values, max_size=6)


@st.composite
def bodies(draw):
    """Made-up landed lines for this test, some deliberately broken."""
    text = json.dumps(draw(objects))
    how = draw(st.sampled_from(["keep", "keep", "truncate", "trail", "blank", "array", "twice"]))
    if how == "truncate":
        return text[: draw(st.integers(0, max(0, len(text) - 1)))]
    if how == "trail":
        return text + draw(st.sampled_from([" x", "}", ",", " {}"]))
    if how == "blank":
        return draw(st.sampled_from(["", "  ", "\t"]))
    if how == "array":
        return "[" + text + "]"
    if how == "twice":
        return text + text
    return text


@SETTINGS
@given(lines=st.lists(bodies(), min_size=1, max_size=15))
def test_line_reasons_match_python_json(spark, lines):
    t = dt.datetime(2016, 5, 1, tzinfo=dt.timezone.utc)
    rows = [("k", i, b, t) for i, b in enumerate(lines)]
    got = staging.stage_json_lines(spark.createDataFrame(rows, staging.LINE_SCHEMA)).collect()
    reasons = {r.line_no: r.reason for r in got}
    for i, body in enumerate(lines):
        assert reasons[i] == _brute_force_reason(body), body
