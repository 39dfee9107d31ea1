"""Warehouse jobs: repeatable refreshes and in-place month rebuilds."""

from pyspark.sql import functions as F

from wayfarer import specs
from wayfarer.operators import staging, star
from wayfarer.plans import inputs, landed, loads
from wayfarer.warehouse import Warehouse, reset_tables


def _rows(df):
    return sorted(df.collect(), key=str)


def test_month_refresh_keeps_other_months(spark, small_root):
    full = loads.build_immigration_fact(spark, small_root)
    before = _rows(full)
    wh = loads.warehouse(spark, small_root)
    assert wh.partition_columns("immigration") == ["year", "month"]
    month = loads.refresh_month_partition(spark, small_root)
    again = loads.refresh_month_partition(spark, small_root)
    expected_month = [r for r in before if (r.year, r.month) == (2016, 4)]
    assert _rows(month) == _rows(again) == sorted(expected_month, key=str)
    table = wh.table("immigration").select(*full.columns)
    assert _rows(table) == before  # every month as it was, the rebuilt one equal


def test_refresh_is_repeatable(spark, small_root):
    first = _rows(loads.refresh_warehouse(spark, small_root))
    wh = loads.warehouse(spark, small_root)
    counts = {t: wh.table(t).count() for t in ("immigration", "visa_details", "temperature", "demographics")}
    second = _rows(loads.refresh_warehouse(spark, small_root))
    assert first == second and all(r.passed for r in first)
    assert counts == {t: wh.table(t).count() for t in counts}
    assert counts["immigration"] == inputs.fact(spark, small_root).count()
    assert counts["visa_details"] == inputs.visa(spark, small_root).count()
    null_ids = wh.table("immigration").where(F.col("immigration_id").isNull()).count()
    assert null_ids == 0


def test_refresh_counts_arrivals_while_staging_them(spark, small_root, monkeypatch):
    counted, given, publish_star = [], [], loads.publish_star
    monkeypatch.setattr(type(spark.range(1)), "count", lambda df: counted.append(df.columns))

    def noting_publish(spark, wh, staged, *records):
        given.append((staged["staging_immigration"], *records))
        return publish_star(spark, wh, staged, *records)

    monkeypatch.setattr(loads, "publish_star", noting_publish)
    loads.refresh_warehouse(spark, small_root)
    monkeypatch.undo()
    staged, records = given[0]
    assert counted == [] and records == staged.count() > 0


def test_published_fact_and_visa_join_without_a_shuffle(spark, small_root, monkeypatch):
    monkeypatch.setattr(loads, "ROWS_PER_BUCKET", 40)
    loads.refresh_warehouse(spark, small_root)
    wh = loads.warehouse(spark, small_root)
    assert wh.bucketing("immigration")[1] == "immigration_id"
    assert wh.bucketing("immigration")[0] == wh.bucketing("visa_details")[0] > 1
    fact, visa = wh.table("immigration"), wh.table("visa_details")
    joined = fact.join(visa, fact["immigration_id"] == visa["visa_id"])
    # Both sides are fact-sized at scale: plan the join without broadcasting.
    saved = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", saved)
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    expected = inputs.fact(spark, small_root).join(
        inputs.visa(spark, small_root), F.col("immigration_id") == F.col("visa_id")
    )
    assert joined.count() == expected.count()


def test_a_bucket_of_all_months_stays_small(spark, small_root, monkeypatch):
    monkeypatch.setattr(loads, "ROWS_PER_BUCKET", 500)
    loads.build_visa_details(spark, small_root)
    records = inputs.staged_arrivals(spark, small_root).count()
    assert loads.warehouse(spark, small_root).bucketing("visa_details")[0] == -(-records // 500) > 1


def _forget(spark, warehouse):
    """Drop the catalog's entries but no file, as a new application starts."""
    for table in spark.catalog.listTables(warehouse.database):
        kind = "VIEW" if table.tableType == "VIEW" else "TABLE"
        spark.sql(f"DROP {kind} {warehouse.name(table.name)}")


def test_month_refresh_in_a_new_application_keeps_other_months(spark, small_root):
    before = _rows(loads.build_immigration_fact(spark, small_root))
    _forget(spark, loads.warehouse(spark, small_root))
    loads.refresh_month_partition(spark, small_root)
    table = loads.warehouse(spark, small_root).table("immigration")
    assert _rows(table.select(*specs.IMMIGRATION.output_names)) == before


def test_staging_appends_in_a_new_application(spark, scratch):
    body = '{"id": 7, "year": 2016}'
    lines = spark.createDataFrame([("f", 1, body, None)], staging.LINE_SCHEMA)
    for runs in (1, 2):
        area = loads.landing(spark, scratch)
        assert loads.stage_lines_into(area, "lines", staging.stage_json_lines(lines, keep_body=True))
        assert area.table("lines").count() == runs
        _forget(spark, area)


def test_bad_lines_are_told_apart(spark):
    # Made-up lines: single quotes, a raw tab in a string, two objects, a tiny fraction.
    malformed = ["{'id': 7}", '{"state": "a\tb"}', '{"id": 7}] [{"id": 8}', '{"id": 7} {"id": 8}', "[7]", '{"id": 7']
    bad = ['{"id": 7.00000000004}', '{"id": 75e-1}', '{"id": "x"}']
    good = ['{"id": 7}', ' {"id": 70e-1, "state": "it\'s"} ', '{"id": 5.0100000233E10}', '{"id": 7.0, "more": {"a": [1]}}']
    rows = [("f", i, body, None) for i, body in enumerate([*malformed, *bad, *good])]
    lines = spark.createDataFrame(rows, staging.LINE_SCHEMA)
    for ignore_case in (False, True):
        reasons = [r.reason for r in staging.stage_json_lines(lines, ignore_case=ignore_case).orderBy("line_no").collect()]
        assert reasons == ["malformed"] * len(malformed) + ["bad_value"] * len(bad) + [None] * len(good)


def test_month_refresh_replaces_the_months_visa_rows_only(spark, small_root):
    visa = _rows(loads.build_visa_details(spark, small_root))
    assert visa == _rows(inputs.visa(spark, small_root))
    wh = loads.warehouse(spark, small_root)
    # A made-up stale row in the month and one in another month.
    stale = [(1, 1, 1, "X1", "D/S", 2016, 4), (2, 1, 1, "X2", "D/S", 2016, 5)]
    stored = spark.table(wh.name(wh.version_table("visa_details")))
    wh.append("visa_details", spark.createDataFrame(stale, stored.schema))
    loads.refresh_month_partition(spark, small_root)
    after = wh.table("visa_details")
    assert [r.visa_type for r in after.where("visa_type IN ('X1', 'X2')").collect()] == ["X2"]
    assert _rows(after.where("visa_type != 'X2'")) == visa
    loads.build_visa_details(spark, small_root)


class StopsAfter:
    """A session that fails after some SQL statements."""

    def __init__(self, spark, statements):
        self.spark, self.left = spark, statements

    def sql(self, statement):
        if self.left == 0:
            raise RuntimeError("stopped")
        self.left -= 1
        return self.spark.sql(statement)

    def __getattr__(self, name):
        return getattr(self.spark, name)


def test_readers_see_one_complete_set_wherever_a_switch_stops(spark, scratch):
    wh = Warehouse(spark, scratch, "wayfarer_cut_short_test")
    tables = ("a", "b", "c")

    def written(value):
        return [wh.write_version(name, spark.range(value, value + 1))[1] for name in tables]

    def seen():
        return [df.first().id for df in Warehouse(spark, scratch, wh.database).tables(tables)]

    wh.publish_versions(written(0))
    outcomes, value = [], 0
    while "whole" not in outcomes:
        value += 1
        handles = written(value)
        wh.spark = StopsAfter(spark, value - 1)
        try:
            wh.publish_versions(handles)
            outcomes.append("whole")
        except RuntimeError:
            outcomes.append("new" if seen()[0] == value else "old")
        wh.spark = spark
        assert len(set(seen())) == 1
        wh.recover()  # completes what was cut short
        assert seen() == [value] * 3
        assert [spark.table(wh.name(name)).first().id for name in tables if outcomes[-1] == "whole"] in ([], [value] * 3)
    assert {"old", "new"} <= set(outcomes)


def test_a_reset_keeps_the_layout(spark, scratch):
    wh = Warehouse(spark, scratch, "wayfarer_reset_layout_test")
    staged = spark.createDataFrame([], ", ".join(f"{n} {k}" for n, k in specs.ARRIVAL_STAGING_TYPES))
    ddl = {"visa_details": ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in star.build_visa_months(staged).schema)}
    reset_tables(wh, ddl, {"visa_details": loads.star_layout("visa_details")})
    assert wh.partition_columns("visa_details") == ["year", "month"]
    assert wh.table("visa_details").columns == specs.VISA_DETAILS.output_names


def test_refresh_from_landed_sets_bad_lines_aside(spark, scratch):
    wh = Warehouse(spark, scratch, "wayfarer_landed_test")
    good = '{"id": 7, "year": 2016, "month": 4, "city_code": "NYC", "country_code": 1}'
    rows = [("f", 1, good, None), ("f", 2, good, None), ("g", 1, good, None), ("g", 2, '{"id": ', None)]
    lines = spark.createDataFrame(rows, staging.LINE_SCHEMA)
    temperature = spark.createDataFrame([], "date string, ave_temp string, city string, country string, latitude string, longitude string")
    fields = "city state median_age male_population female_population total_population foreign_born ave_household_size state_code race count"
    demographics = spark.createDataFrame([], ", ".join(f"{name} string" for name in fields.split()))
    for _ in (1, 2):
        report = {r.table_name: r for r in landed.refresh_from_landed(spark, wh, lines, temperature, demographics).collect()}
        assert {name: r.rows for name, r in report.items()} == {
            "immigration": 1, "visa_details": 0, "temperature": 0, "demographics": 0
        }
        assert all(r.passed for r in report.values())
        assert [(r.reason, r.body) for r in wh.table("quarantine").collect()] == [("malformed", '{"id": ')]
