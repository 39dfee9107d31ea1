"""Edge cases of the building blocks, on small rows built here."""

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from wayfarer import specs
from wayfarer.functions import expiry_date, sas_date, surrogate_key, whole_number
from wayfarer.operators import places, quality, relational, staging, star
from wayfarer.operators.dictionary import normalize_state, parse_code_labels, resolve_ports
from wayfarer.operators.quality import LoadRejected
from wayfarer.plans import visas
from wayfarer.warehouse import Warehouse


def test_surrogate_key(spark):
    df = spark.createDataFrame([("ab", "c"), ("a", "bc")], "x string, y string")
    plain = [r.k for r in df.select(surrogate_key("x", "y").alias("k")).collect()]
    apart = [r.k for r in df.select(surrogate_key("x", "y", sep="|").alias("k")).collect()]
    assert plain[0] == plain[1] and apart[0] != apart[1]
    one = spark.createDataFrame([(dt.date(2016, 4, 1), "a", "b")], "d date, c string, n string")
    assert one.select(surrogate_key("d", "c", "n")).first()[0] == "05cd75bb7fa7362d33623bd37b7e74a3"
    with_null = spark.createDataFrame([("a", None)], "x string, y string")
    assert with_null.select(surrogate_key("x", "y")).first()[0] is None


def test_dates(spark):
    df = spark.createDataFrame(
        [(0, "10292016"), (20545, "D/S"), (None, "02302016"), (1, "99999999"), (2, None)],
        "d int, t string",
    )
    got = df.select(sas_date("d"), expiry_date("t")).collect()
    assert [r[0] for r in got] == [
        dt.date(1960, 1, 1), dt.date(2016, 4, 1), None, dt.date(1960, 1, 2), dt.date(1960, 1, 3)
    ]
    assert [r[1] for r in got] == [dt.date(2016, 10, 29), None, None, None, None]


def test_whole_numbers(spark):
    df = spark.createDataFrame([("7.0",), ("7",), ("5.5555555555E10",), ("7.5",), ("x",), ("3000000000",)], "t string")
    got = df.select(whole_number(F.col("t"), "bigint"), whole_number(F.col("t"), "int")).collect()
    assert [r[0] for r in got] == [7, 7, 55555555555, None, None, 3000000000]
    assert [r[1] for r in got] == [7, 7, None, None, None, None]
    odd = ["700E-2", "701E-2", "0E-5", "7.00000000000000000000000001", "-2147483648", "-2147483649", "", None]
    got = spark.createDataFrame([(t,) for t in odd], "t string").select(whole_number(F.col("t"), "int")).collect()
    assert [r[0] for r in got] == [7, None, 0, None, -(2**31), None, None, None]


def _lines(spark, bodies):
    t = dt.datetime(2016, 5, 1, tzinfo=dt.timezone.utc)
    rows = [("landing/immigration/2016/04/p.json", i + 1, b, t) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, staging.LINE_SCHEMA)


def test_json_line_staging_rules(spark):
    # Made-up landed lines for this test, some deliberately broken.
    bodies = [
        '{"id": 7.0, "city_code": "NYC", "extra": 1}',  # extra key ignored
        '{"id": "7", "age": 5.5555555555E10}',  # age out of int range
        '{"ID": 8, "CITY_CODE": "LA"}',  # upper-case keys are other keys
        '{"id": 9',  # truncated
        '{"id": 9} trailing',  # trailing text
        "   ",  # blank
        '{"id": "x"}',  # word in a numeric field
        '{"admission_number": 5.5555555555E10, "state": "ny"}',
        '[{"id": 1}]',  # not an object
    ]
    got = staging.stage_json_lines(_lines(spark, bodies)).orderBy("line_no").collect()
    assert [r.reason for r in got] == [
        None, "bad_value", None, "malformed", "malformed", "empty", "bad_value", None, "malformed"
    ]
    assert got[0].id == 7 and got[0].city_code == "NYC" and got[0].year is None
    assert got[2].id is None and got[2].city_code is None
    assert got[7].admission_number == 55555555555 and got[7].state == "ny"


def test_ignore_case_staging_and_its_law(spark):
    # Made-up landed lines for this test.
    bodies = [
        '{"ID": 8, "City_Code": "LA", "visa_type": "B2"}',
        '{"id": 1, "ID": 2}',  # two keys for one field
        '{"note": 1, "NOTE": 2, "id": 5}',  # repeated, but no field's key
        '{"ID": null, "id": 6, "AGE": 3}',
    ]
    got = staging.stage_json_lines(_lines(spark, bodies), ignore_case=True).orderBy("line_no").collect()
    assert (got[2].id, got[2].reason) == (5, None)
    assert (got[3].id, got[3].age, got[3].reason) == (None, 3, "bad_value")
    assert got[0].id == 8 and got[0].city_code == "LA" and got[0].reason is None
    assert got[1].reason == "bad_value"
    # Upper-casing every key changes no staged row.
    plain = ['{"id": 3, "city_code": "NYC", "age": "41", "gender": "F"}', '{"id": 4.0}']
    upper = [json.dumps({k.upper(): v for k, v in json.loads(b).items()}) for b in plain]
    a = staging.stage_json_lines(_lines(spark, plain), ignore_case=True).drop("object_key").collect()
    b = staging.stage_json_lines(_lines(spark, upper), ignore_case=True).drop("object_key").collect()
    assert sorted(a) == sorted(b)


def test_required_columns_and_dedupe(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("", "x"), (None, "y")], "p string, q string")
    assert relational.dedupe_rows(df).count() == 3
    kept = relational.require_not_null(df, ["p"]).collect()
    assert sorted(r.p for r in kept) == ["", "a", "a"]


def _staged(spark, rows):
    schema = ", ".join(f"{n} {k}" for n, k in specs.ARRIVAL_STAGING_TYPES)
    return spark.createDataFrame(rows, schema)


def _arrival(id_, visa_type="B2", city="NYC", country=101):
    """A made-up staged arrival for these tests."""
    return (id_, 2016, 4, country, city, 20545, 1, "NY", 30, 2, "F", "12", 55, visa_type, "D/S")


def test_fact_and_visa_from_the_same_records(spark):
    staged = _staged(spark, [_arrival(1, "B2"), _arrival(1, "B1"), _arrival(2, city=None)])
    fact, visa = star.fact_and_visa(staged)
    assert fact.count() == 1
    assert visa.count() == 3
    dup = quality.audit_primary_key(visa, "visa_id", "visa_details").collect()
    assert [(r.key_value, r.row_count) for r in dup] == [("1", 2)]
    lonely = visa.join(fact, visa.visa_id == fact.immigration_id, "left_anti")
    assert [r.visa_id for r in lonely.collect()] == [2]


def test_temperature_keeps_null_readings(spark):
    # Made-up landed readings for this test.
    landed = spark.createDataFrame(
        [("2016-04-01", None, "a", "b", "1N", "2W"), ("2016-04-01", "1.5", None, "b", "1N", "2W")],
        "date string, ave_temp string, city string, country string, latitude string, longitude string",
    )
    built = star.build_temperature(staging.stage_temperatures(landed)).collect()
    assert len(built) == 1 and built[0].ave_temp is None
    assert built[0].temp_id == "05cd75bb7fa7362d33623bd37b7e74a3"


def test_city_profile_counts_population_once(spark):
    # A made-up city with five race rows for this test.
    races = [r for r, _ in specs.RACE_COLUMNS]
    rows = [("Town ", "Texas", "30.5", "490", "510", "1000", "200", "2.5", "TX", race, str(100 + i))
            for i, race in enumerate(races)]
    landed = spark.createDataFrame(rows, ", ".join(f"{n} string" for n, _ in specs.DEMOGRAPHICS_STAGING_TYPES))
    dim = star.build_demographics(staging.stage_demographics(landed))
    assert dim.select("demo_id").distinct().count() == 1 and dim.count() == 5
    prof = places.city_profiles(dim).collect()
    assert len(prof) == 1
    p = prof[0]
    assert (p.city, p.total_population, p.foreign_born_share, p.white, p.asian) == ("TOWN", 1000, 0.2, 100, 103)


def test_correlation_is_null_without_variance(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0)], "y double, x double")
    assert df.agg(places.pearson("y", "x")).first()[0] is None
    assert df.limit(1).agg(places.pearson("y", "x")).first()[0] is None
    df2 = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 3.5)], "y double, x double")
    assert df2.agg(places.pearson("y", "x")).first()[0] == pytest.approx(0.9933992677987828)


# A made-up dictionary covering the text shapes the parser must handle.
DICTIONARY = [
    "/* value notes; not a block",
    "   1 = 'not an entry' */",
    "value i94cntyl",
    " 101 =  'ALPHA, REPUBLIC OF (INCL. ISLES)'",
    " 102 =  'INVALID: BETA'",
    " 103 =  'Collapsed (101)' ;",
    "",
    "value $i94prtl",
    "\t'NYC'\t=\t'NEW YORK, NY          '",
    "\t'ABC '\t=\t'SOMEWHERE,TX'",
    "\t'STO'\t=\t'STOCKTON, CA (BPS)'",
    "\t'INT'\t=\t'HARBOR, WA #INTL'",
    "\t'NOC'\t=\t'NOCOMMA TX'",
    "\t'TWO'\t=\t'CITY, COUNTY CNTY, NY'",
    "\t'SPL'\t=\t'SPELLED, FLORIDA'",
    "\t'MEX'\t=\t'TIJUANA, MX'",
    "\t'OLD'\t=\t'Collapsed (NYC) 06/15'",
    "\t'OL2'\t=\t'Collapsed into STO'",
    "\t'DED'\t=\t'Collapsed'",
    "\t'GON'\t=\t'Collapsed (ZZZ) 01/10'",
    "\t'0RB'\t=\t'O''BRIEN HARBOR, ME'",
    "\t'.GA'\t=\t'UNKNOWN - NOT REPORTED'",
    ";",
    "value i94model",
    "\t1 = 'Air'",
    "\t9 = 'Not reported' ;",
    "value i94addrl",
    "\t'NY'='NEW YORK'",
    "\t'TX'='TEXAS'",
    "\t'CA'='CALIFORNIA'",
    "\t'WA'='WASHINGTON'",
    "\t'ME'='MAINE'",
    "\t'99'='ALL OTHER'",
    "\t;",
    "/* I94VISA:",
    "   1 = Business",
    "*/",
]


def _dictionary(spark):
    return spark.createDataFrame(list(enumerate(DICTIONARY, start=1)), "line_no bigint, line string")


def test_parse_code_labels(spark):
    got = {(r.format, r.code): r.label for r in parse_code_labels(_dictionary(spark)).collect()}
    assert got[("i94cntyl", "101")] == "ALPHA, REPUBLIC OF (INCL. ISLES)"
    assert got[("i94cntyl", "103")] == "Collapsed (101)"
    assert got[("$i94prtl", "NYC")] == "NEW YORK, NY"
    assert got[("$i94prtl", "ABC")] == "SOMEWHERE,TX"
    assert got[("$i94prtl", "0RB")] == "O'BRIEN HARBOR, ME"
    assert got[("$i94prtl", ".GA")] == "UNKNOWN - NOT REPORTED"
    assert got[("i94model", "9")] == "Not reported"
    assert got[("i94addrl", "99")] == "ALL OTHER"
    assert got[("i94visa", "2")] == "Pleasure"
    assert len(got) == 3 + 14 + 2 + 6 + 3


def test_resolve_ports(spark):
    labels = parse_code_labels(_dictionary(spark))
    got = {r.city_code: (r.canonical_code, r.city, r.state_code) for r in resolve_ports(labels).collect()}
    assert got["NYC"] == ("NYC", "NEW YORK", "NY")
    assert got["ABC"] == ("ABC", "SOMEWHERE", "TX")
    assert got["STO"] == ("STO", "STOCKTON", "CA")
    assert got["INT"] == ("INT", "HARBOR", "WA")
    assert got["NOC"] == ("NOC", "NOCOMMA", "TX")
    assert got["TWO"] == ("TWO", "CITY, COUNTY CNTY", "NY")
    assert got["SPL"] == ("SPL", None, None)
    assert got["MEX"] == ("MEX", None, None)
    assert got["OLD"] == ("NYC", "NEW YORK", "NY")
    assert got["OL2"] == ("STO", "STOCKTON", "CA")
    assert got["DED"] == ("DED", None, None)
    assert got["GON"] == ("ZZZ", None, None)
    assert got["0RB"] == ("0RB", "O'BRIEN HARBOR", "ME")


def test_normalize_state(spark):
    labels = parse_code_labels(_dictionary(spark))
    df = spark.createDataFrame([("NY",), ("ZZ",), ("ny",), (None,), ("99",)], "state string")
    got = [(r.state, r.state_norm) for r in normalize_state(df, labels).collect()]
    assert sorted(got, key=str) == sorted(
        [("NY", "NY"), ("ZZ", "99"), ("ny", "99"), (None, None), ("99", "99")], key=str
    )


def test_warehouse_replace_append_and_failed_load(spark, scratch):
    wh = Warehouse(spark, scratch, "wayfarer_ops_test")
    batch = spark.createDataFrame([(1, "a"), (2, "b")], "visa_id bigint, v string")
    wh.publish("t", batch, ["visa_id"])
    wh.publish("t", batch, ["visa_id"])
    assert wh.table("t").count() == 2  # replace does not double
    wh.append("t", batch.select("v", "visa_id"))  # matched by name
    assert wh.table("t").count() == 4  # append does
    with pytest.raises(LoadRejected):
        wh.publish("t", spark.createDataFrame([(None, "c")], "visa_id bigint, v string"), ["visa_id"])
    assert wh.table("t").count() == 4  # the failed load left the table intact


def test_partition_refresh_leaves_other_months(spark, scratch):
    wh = Warehouse(spark, scratch, "wayfarer_part_test")
    rows = spark.createDataFrame([(1, 2016, 3), (2, 2016, 4)], "id bigint, year int, month int")
    wh.replace_partition("f", rows.where("month = 3"), {"year": 2016, "month": 3})
    wh.replace_partition("f", rows.where("month = 4"), {"year": 2016, "month": 4})
    again = spark.createDataFrame([(5, 2016, 4), (6, 2016, 4)], "id bigint, year int, month int")
    wh.replace_partition("f", again, {"year": 2016, "month": 4})
    wh.replace_partition("f", again, {"year": 2016, "month": 4})
    assert sorted((r.id, r.month) for r in wh.table("f").collect()) == [(1, 3), (5, 4), (6, 4)]
    with pytest.raises(LoadRejected):
        wh.replace_partition("f", rows, {"year": 2016, "month": 4})


def test_json_paths_and_landed_folders(spark, scratch):
    # Made-up landed files: a nested key read through a JSON path, and a folder
    # of JSON lines read back with file paths and line numbers.
    import os

    folder = scratch.replace("file:", "")
    os.makedirs(f"{folder}/landing/2016/04", exist_ok=True)
    with open(f"{folder}/landing/2016/04/part-1.json", "w") as fh:
        fh.write('{"id": 1, "trip": {"port": "NYC"}}\n{"id": "2"}\n\n{bad\n')
    from wayfarer.sources.files import read_landed_lines, render_prefix

    path = f"{folder}/" + render_prefix("landing/{year}/{month:02}/", year=2016, month=4)
    lines = read_landed_lines(spark, path)
    got = lines.orderBy("line_no").collect()
    assert [r.line_no for r in got] == [1, 2, 3, 4]
    assert got[0].object_key.endswith("part-1.json") and got[0].landed_at is not None
    staged = staging.stage_json_lines(lines, {"city_code": "$.trip.port"}).orderBy("line_no").collect()
    assert [r.reason for r in staged] == [None, None, "empty", "malformed"]
    assert (staged[0].id, staged[0].city_code, staged[1].id) == (1, "NYC", 2)


def test_scalar_checks_and_reset(spark, scratch):
    from wayfarer.operators.quality import check_scalar, gate
    from wayfarer.warehouse import reset_tables

    wh = Warehouse(spark, scratch, "wayfarer_check_test")
    reset_tables(wh, {"a": "k bigint", "b": "k bigint"})
    assert wh.table("a").count() == 0
    template = "SELECT count(*) FROM IDENTIFIER(:table) WHERE IDENTIFIER(:column) IS NULL"
    targets = [(f"{wh.database}.a", "k"), (f"{wh.database}.b", "k")]
    report = check_scalar(spark, template, targets, 0)
    assert [r.passed for r in report.collect()] == [True, True]  # empty tables pass
    gate(report)
    wh.append("b", spark.createDataFrame([(None,)], "k bigint"))
    with pytest.raises(LoadRejected):
        gate(check_scalar(spark, template, targets, 0))


def test_csv_extracts_land_with_their_headers(spark, scratch):
    # A made-up demographics extract whose header holds spaces and a hyphen.
    import os

    from wayfarer.plans.loads import land_demographics_csv

    folder = scratch.replace("file:", "")
    os.makedirs(folder, exist_ok=True)
    header = "City;State;Median Age;Male Population;Female Population;Total Population;Number of Veterans;Foreign-born;Average Household Size;State Code;Race;Count"
    row = "Town;Texas;30.5;490;510;1000;7;200;2.5;TX;Asian;100"
    with open(f"{folder}/demo.csv", "w") as fh:
        fh.write("\n".join([header, row, row, row.replace("Asian", "White")]) + "\n")
    area = Warehouse(spark, f"{scratch}/area", "wayfarer_csv_test")
    landed = land_demographics_csv(spark, f"{folder}/demo.csv", area, sep=";")
    assert landed.columns == [n for n, _ in specs.DEMOGRAPHICS_STAGING_TYPES]
    assert landed.count() == 2
    assert landed.where("race = 'Asian'").first().foreign_born == "200"


def test_landed_arrivals_with_a_bad_value_are_rejected(spark, scratch):
    from wayfarer.plans.loads import stage_landed

    # Made-up landed arrivals for this test; the second holds a fraction.
    area = Warehouse(spark, scratch, "wayfarer_stage_test")
    schema = ", ".join(f"{n} string" for n in specs.STAGING_FIELDS)
    good = spark.createDataFrame([tuple(["7.0"] * 4 + ["NYC"] + ["1"] * 10)], schema)
    bad = spark.createDataFrame([tuple(["7.5"] * 4 + ["NYC"] + ["1"] * 10)], schema)
    temps = spark.createDataFrame([], ", ".join(f"{n} string" for n, _ in specs.TEMPERATURE_STAGING_TYPES))
    demo = spark.createDataFrame([], ", ".join(f"{n} string" for n, _ in specs.DEMOGRAPHICS_STAGING_TYPES))
    out = stage_landed(spark, area, {"immigration": good, "temperature": temps, "demographics": demo})
    assert out["staging_immigration"].first().id == 7
    before = area.version_table("staging_temperature")
    with pytest.raises(LoadRejected):
        stage_landed(spark, area, {"immigration": bad, "temperature": temps, "demographics": demo})
    assert area.table("staging_immigration").first().id == 7  # previous version kept
    assert area.version_table("staging_temperature") == before  # nothing else switched


def test_block_closed_and_opened_on_one_line(spark):
    # A made-up dictionary for this test.
    text = ["value a", "\t1 = 'ONE' ; value b", "\t2 = 'TWO'", ";", "value c 3 = 'THREE';", "\t4 = 'OUT'"]
    df = spark.createDataFrame(list(enumerate(text, start=1)), "line_no bigint, line string")
    got = {(r.format, r.code, r.label) for r in parse_code_labels(df, chunk=2).collect()}
    assert {("a", "1", "ONE"), ("b", "2", "TWO"), ("c", "3", "THREE")} <= got
    assert not any(code == "4" for _, code, _ in got)


def test_recover_registers_versions_and_partition_swaps(spark, scratch):
    database = "wayfarer_recover_test"
    wh = Warehouse(spark, scratch, database)
    rows = spark.createDataFrame([(1, 2016, 3), (2, 2016, 4)], "id bigint, year int, month int")
    wh.publish("f", rows, partition_by=("year", "month"), bucket_by=(2, "id"))
    wh.replace_partition("f", spark.createDataFrame([(7, 2016, 4)], "id bigint, year int, month int"),
                         {"year": 2016, "month": 4})
    wh.publish("g", spark.createDataFrame([("a",)], "v string"))
    before = sorted(wh.table("f").collect()), sorted(wh.table("g").collect())
    spark.sql(f"DROP DATABASE `{database}` CASCADE")  # as a new application's empty catalog
    again = Warehouse(spark, scratch, database)
    assert sorted(again.recover()) == ["f", "g"]
    assert (sorted(again.table("f").collect()), sorted(again.table("g").collect())) == before
    assert again.bucketing("f") == (2, "id")
    assert again.recover() == []  # nothing left to register


def test_json_lines_round_trip_and_strict_read(spark, scratch):
    import os

    from wayfarer.sources.files import read_json_lines, write_json_lines

    df = spark.createDataFrame([(1, None, "a"), (2, 2.5, None)], "id bigint, v double, s string")
    write_json_lines(df, f"{scratch}/out")
    folder = f"{scratch}/out".replace("file:", "")
    text = "".join(open(os.path.join(folder, f)).read() for f in sorted(os.listdir(folder)) if f.endswith(".json"))
    keys = {json.loads(line)["id"]: set(json.loads(line)) for line in text.splitlines()}
    assert keys == {1: {"id", "s"}, 2: {"id", "v"}}  # NULL fields are left out
    back = read_json_lines(spark, f"{scratch}/out", "id bigint, v double, s string")
    assert sorted(back.collect()) == sorted(df.collect())
    # A made-up broken line makes the strict read fail rather than yield NULLs.
    bad = f"{folder}/bad"
    os.makedirs(bad)
    with open(f"{bad}/part.json", "w") as fh:
        fh.write('{"id": 1}\n{"id": \n')
    with pytest.raises(Exception):
        read_json_lines(spark, bad, "id bigint").collect()


def test_preview_distinct_and_links(spark):
    df = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b"), (1, "a")], "k int, v string")
    assert [r.k for r in relational.preview(df, 2, ["k", "v"]).collect()] == [1, 1]
    assert relational.preview(df, 3).count() == 3
    assert sorted(r.k for r in relational.select_distinct(df, ["k"]).collect()) == [1, 2, 3]
    parent = spark.createDataFrame([(1,), (2,)], "k int")
    assert [r.k for r in quality.audit_links(df, parent, "k").collect()] == [3]


def test_temperature_csv_lands_as_text(spark, scratch):
    # A made-up temperature extract for this test, with a repeated row.
    import os

    from wayfarer.plans.loads import land_temperatures_csv

    folder = scratch.replace("file:", "")
    os.makedirs(folder, exist_ok=True)
    rows = [
        "dt,AverageTemperature,AverageTemperatureUncertainty,City,Country,Latitude,Longitude",
        "2016-04-01,12.5,0.3,Town ,United States,40.1N,73.5W",
        "2016-04-01,12.5,0.3,Town ,United States,40.1N,73.5W",
        "2016-05-01,,0.4,Town ,United States,40.1N,73.5W",
    ]
    with open(f"{folder}/temps.csv", "w") as fh:
        fh.write("\n".join(rows) + "\n")
    area = Warehouse(spark, f"{scratch}/area", "wayfarer_temp_csv_test")
    landed = land_temperatures_csv(spark, f"{folder}/temps.csv", area)
    assert landed.columns == [n for n, _ in specs.TEMPERATURE_STAGING_TYPES]
    got = sorted(landed.collect(), key=str)
    assert len(got) == 2 and got[0].city == "Town " and got[1].ave_temp is None


def test_stage_one_dated_slice_of_a_landing_folder(spark, scratch):
    import os

    from wayfarer.plans.loads import stage_landed_slice

    # Made-up landed files for this test: April is clean, May holds a broken line.
    folder = scratch.replace("file:", "")
    for month, lines in [("04", ['{"id": 1, "city_code": "NYC"}', '{"id": 2}']), ("05", ['{"id": 3}', '{"id": '])]:
        os.makedirs(f"{folder}/landing/immigration/2016/{month}")
        with open(f"{folder}/landing/immigration/2016/{month}/part-1.json", "w") as fh:
            fh.write("\n".join(lines) + "\n")
    area = Warehouse(spark, f"{scratch}/area", "wayfarer_slice_test")
    template = "landing/immigration/{year}/{month:02}/"
    assert stage_landed_slice(spark, scratch, template, area, "lines", year=2016, month=4)
    assert sorted(r.id for r in area.table("lines").collect()) == [1, 2]
    assert not stage_landed_slice(spark, scratch, template, area, "lines", year=2016, month=5)
    assert area.table("lines").count() == 2  # unchanged
    assert area.table("lines_quarantine").first().reason == "malformed"


def test_labels_with_the_word_value_and_blocks_on_one_line(spark):
    # Dictionary lines made up for this test.
    text = ["value a 1='x'; value b 2='y';", "value c", " 3='Fair value market'", " 4='z'", ";", " 5='outside'"]
    lines = spark.createDataFrame(list(enumerate(text, 1)), "line_no long, line string")
    found = parse_code_labels(lines).filter("format IN ('a', 'b', 'c', 'market')")
    assert sorted(map(tuple, found.collect())) == [
        ("a", "1", "x"), ("b", "2", "y"), ("c", "3", "Fair value market"), ("c", "4", "z"),
    ]


def test_staging_parses_a_line_once_however_many_fields_are_used(spark):
    lines = spark.createDataFrame([("k", 1, '{"ID": 7, "Year": 2016}', None)], staging.LINE_SCHEMA)
    for ignore_case in (False, True):
        good = staging.good_lines(staging.stage_json_lines(lines, ignore_case=ignore_case))
        assert [(r.id, r.year) for r in good.collect()] == [(7, 2016) if ignore_case else (None, None)]
        plan = good._jdf.queryExecution().optimizedPlan().toString()
        # Once for the fields and three times to see that the line is one object.
        assert plan.count("from_json(") <= 4


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_distinct_rows_are_told_apart_by_fields_that_are_not_kept(spark):
    nan = float("nan")
    rows = [(1, 0.0, "x", None), (1, -0.0, "x", None), (1, 0.0, None, "x"), (1, nan, "x", "y"), (1, nan, "x", "y")]
    rows += [(None, None, None, None)] * 2
    df = spark.createDataFrame(rows, "a int, b double, c string, d string")
    kept = relational.distinct_rows_of(df, ["a"])
    assert sorted((r.a or 0) for r in kept.collect()) == [0, 1, 1, 1]
    assert len(relational.distinct_rows_of(df, df.columns).collect()) == df.dropDuplicates().count()
    # What is compared is a row's hash and the kept field, not every field.
    assert _plan(kept).split("Aggregate [")[1].split("]")[0].count(",") == 2


def test_facts_without_a_visa_are_found_by_id_alone(spark, small_root):
    found = visas.fact_without_visa(spark, small_root)
    assert found.columns == specs.IMMIGRATION.output_names
    assert re.search(r"Aggregate \[visa_id#\w+\], ", _plan(found))


def test_landed_json_is_compressed(spark, scratch):
    wh = Warehouse(spark, scratch, "compressed_landing")
    rows = spark.range(1000).selectExpr("id", "'abc' AS city")
    assert sorted(wh.publish("lines", rows, fmt="json").collect()) == sorted(rows.collect())
    files = spark.read.format("binaryFile").load(wh.location("lines")).select("path", "length").collect()
    assert all(f.path.endswith(".json.gz") for f in files) and sum(f.length for f in files) < 10_000
