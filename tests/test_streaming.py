"""The arrivals stream equals the batch result for any split, restart or replay."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wayfarer.operators import staging, star
from wayfarer.session import run_folder
from wayfarer.streaming import arrivals as stream
from wayfarer.warehouse import Warehouse

T0 = dt.datetime(2016, 5, 2, 6, 0, tzinfo=dt.timezone.utc)


def _line(i, **over):
    rec = {
        "id": 100.0 + i, "year": 2016.0, "month": 4.0, "country_code": 101.0,
        "city_code": "AAA", "arrival_date": 20545.0, "travel_mode": 1.0, "state": "NY",
        "age": 30.0, "travel_purpose": 2.0, "gender": "F", "flight_no": "00012",
        "admission_number": 5.5e10 + i, "visa_type": "B2", "visa_expiration": "04302016",
    }
    rec.update(over)
    return json.dumps({k: v for k, v in rec.items() if v is not None})


def _write(spark, folder, name, rows):
    df = spark.createDataFrame(rows, staging.LINE_SCHEMA)
    df.coalesce(1).write.parquet(f"{folder}/{name}")


def _batch_fact(spark, rows):
    good = staging.good_lines(staging.stage_json_lines(spark.createDataFrame(rows, staging.LINE_SCHEMA)))
    return sorted(star.build_immigration(good).collect())


def test_restart_and_redelivery_add_nothing_twice(spark, scratch):
    # Made-up landed lines: a repeated line, a bad line, a NULL field, then a
    # re-delivery of the first file with one new line.
    key1 = "landing/immigration/2016/04/part-1.json"
    first = [
        (key1, 1, _line(1), T0),
        (key1, 2, _line(1), T0),
        (key1, 3, '{"id": 7', T0),
        (key1, 4, _line(2, gender=None), T0),
    ]
    second = [(key1, n, body, T0 + dt.timedelta(days=40)) for _, n, body, _ in first] + [
        (key1, 5, _line(3, month=5.0), T0 + dt.timedelta(days=40))
    ]
    src = f"{scratch}/landing"
    area = Warehouse(spark, f"{scratch}/tables", "wayfarer_stream_test")
    _write(spark, src, "a", first)
    stream.run_arrivals_stream(spark, src, area, f"{scratch}/cp")
    assert sorted(stream.fact_table(area).collect()) == _batch_fact(spark, first)

    _write(spark, src, "b", second)
    stream.run_arrivals_stream(spark, src, area, f"{scratch}/cp")
    everything = first + second
    assert sorted(stream.fact_table(area).collect()) == _batch_fact(spark, everything)
    assert stream.visa_table(area).count() == 3
    assert area.table(stream.QUARANTINE_TABLE).count() == 2

    # A batch replayed after a failure changes nothing.
    stream.load_batch(area, spark.createDataFrame(second, staging.LINE_SCHEMA))
    assert sorted(stream.fact_table(area).collect()) == _batch_fact(spark, everything)
    assert stream.visa_table(area).count() == 3
    assert area.table(stream.QUARANTINE_TABLE).count() == 2


def test_a_batch_is_cached_before_joins_scan_it(spark, scratch, monkeypatch):
    # Made-up landed lines for this test, one of them broken.
    key = "landing/immigration/2016/04/part-3.json"
    rows = [(key, 1, _line(1), T0), (key, 2, '{"id": 7', T0), (key, 3, _line(2), T0)]
    area = Warehouse(spark, f"{scratch}/tables", "wayfarer_stream_cache_test")
    stream.ensure_tables(area)
    append, cached = area.append, []

    def noting_append(table, df):
        stored = spark.sparkContext._jsc.sc().getRDDStorageInfo()
        cached.append(any(rdd.numCachedPartitions() == rdd.numPartitions() for rdd in stored))
        return append(table, df)

    monkeypatch.setattr(area, "append", noting_append)
    stream.load_batch(area, spark.createDataFrame(rows, staging.LINE_SCHEMA))
    assert cached == [True, True, True]
    assert sorted(stream.fact_table(area).collect()) == _batch_fact(spark, rows)


def test_split_into_one_file_per_line_gives_the_same_table(spark, scratch):
    key = "landing/immigration/2016/04/part-2.json"
    rows = [(key, i, _line(i % 3, age=float(i % 2)), T0) for i in range(1, 7)]
    src = f"{scratch}/landing"
    for i, r in enumerate(rows):
        _write(spark, src, f"f{i}", [r])
    area = Warehouse(spark, f"{scratch}/tables", "wayfarer_stream_split_test")
    stream.run_arrivals_stream(spark, src, area, f"{scratch}/cp", max_files_per_trigger=1)
    assert sorted(stream.fact_table(area).collect()) == _batch_fact(spark, rows)
    assert stream.fact_table(area).where(F.col("immigration_id").isNull()).count() == 0


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    picks=st.lists(st.integers(0, 5), min_size=1, max_size=12),
    cuts=st.lists(st.integers(1, 11), max_size=4),
)
def test_any_split_of_the_stream_gives_the_batch_table(spark, picks, cuts):
    # Made-up landed lines for this test: repeats, a broken line and late re-deliveries.
    pool = [_line(1), _line(2, gender=None), _line(1, state="ny"), '{"id": 3', _line(4, month=5.0), "  "]
    rows = [
        (f"landing/immigration/2016/04/part-{i % 3}.json", i, pool[p], T0 + dt.timedelta(hours=i))
        for i, p in enumerate(picks)
    ]
    bounds = sorted({c for c in cuts if c < len(rows)})
    pieces = [rows[a:b] for a, b in zip([0] + bounds, bounds + [len(rows)])]
    scratch = run_folder(spark, "tests")
    for n, piece in enumerate(pieces):
        _write(spark, f"{scratch}/landing", f"f{n:02d}", piece)
    area = Warehouse(spark, f"{scratch}/tables", f"wayfarer_split_{abs(hash(scratch)) % 10**8}")
    stream.run_arrivals_stream(spark, f"{scratch}/landing", area, f"{scratch}/cp", max_files_per_trigger=1)
    assert sorted(stream.fact_table(area).collect()) == _batch_fact(spark, rows)
    good = staging.good_lines(staging.stage_json_lines(spark.createDataFrame(rows, staging.LINE_SCHEMA)))
    assert sorted(stream.visa_table(area).collect()) == sorted(star.build_visa_details(good).collect())


def test_a_new_application_resumes_from_storage(spark, scratch):
    # Made-up landed lines for this test.
    key = "landing/immigration/2016/04/part-9.json"
    first = [(key, i, _line(i), T0) for i in range(1, 4)]
    later = [(key, 9, _line(9), T0 + dt.timedelta(days=1))]
    src, folder, cp = f"{scratch}/landing", f"{scratch}/tables", f"{scratch}/cp"
    database = "wayfarer_stream_restart_test"
    _write(spark, src, "a", first)
    assert stream.run_arrivals_stream(spark, src, Warehouse(spark, folder, database), cp) == 3
    # A new application: its catalog knows none of the tables.
    spark.sql(f"DROP DATABASE `{database}` CASCADE")
    area = Warehouse(spark, folder, database)
    assert sorted(area.recover()) == ["immigration", "quarantine", "visa_details"]
    assert stream.run_arrivals_stream(spark, src, area, cp) == 0  # nothing reprocessed
    _write(spark, src, "b", later)
    assert stream.run_arrivals_stream(spark, src, area, cp) == 1
    assert sorted(stream.fact_table(area).collect()) == _batch_fact(spark, first + later)


def test_stream_over_landed_json_files(spark, scratch):
    import os

    from wayfarer.sources.files import read_landed_lines

    # Made-up landed JSON-lines files for this test, one line broken.
    folder = scratch.replace("file:", "")
    os.makedirs(f"{folder}/landing/2016/04")
    with open(f"{folder}/landing/2016/04/part-1.json", "w") as fh:
        fh.write("\n".join([_line(1), _line(1), '{"id": 5', _line(2, state=None)]) + "\n")
    area = Warehouse(spark, f"{scratch}/tables", "wayfarer_file_stream_test")
    src, cp = f"{scratch}/landing", f"{scratch}/cp"
    assert stream.run_arrivals_stream(spark, src, area, cp, files=True) == 1  # one file
    os.makedirs(f"{folder}/landing/2016/05")
    with open(f"{folder}/landing/2016/05/part-1.json", "w") as fh:
        fh.write(_line(3, month=5.0) + "\n")
    assert stream.run_arrivals_stream(spark, src, area, cp, files=True) == 1
    batch = staging.good_lines(staging.stage_json_lines(read_landed_lines(spark, src)))
    assert sorted(stream.fact_table(area).collect()) == sorted(star.build_immigration(batch).collect())
    assert area.table(stream.QUARANTINE_TABLE).count() == 1
    assert area.table(stream.QUARANTINE_TABLE).first().line_no == 3
