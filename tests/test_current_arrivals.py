"""The current arrival rows do not depend on batches, restarts or replays."""

import datetime as dt
import json
import random

import pytest

from wayfarer.operators import staging
from wayfarer.plans.places import closest_names
from wayfarer.streaming import current
from wayfarer.warehouse import Warehouse


def made_up_lines(rng, count):
    """Lines of a few ids with changing fields, some bad, some without a required field."""
    start = dt.datetime(2016, 5, 1, tzinfo=dt.timezone.utc)
    rows = []
    for line_no in range(count):
        fields = {"id": rng.randrange(12), "country_code": 5, "state": rng.choice(["NY", "TX", None]), "age": rng.randrange(90)}
        if rng.random() < 0.9:
            fields["city_code"] = rng.choice(["NYC", "LOS"])
        body = rng.choice(["", "{"]) if rng.random() < 0.1 else json.dumps(fields)
        rows.append((f"file-{rng.randrange(3)}", line_no, body, start + dt.timedelta(hours=rng.randrange(4))))
    return rows


def latest_by_hand(rows):
    found = {}
    for key, line_no, body, landed_at in sorted(rows, key=lambda r: (r[3], r[0], r[1])):
        fields = json.loads(body) if len(body) > 1 else {}
        if fields.get("city_code"):
            first = found[fields["id"]][-2] if fields["id"] in found else landed_at
            found[fields["id"]] = (fields["city_code"], fields["state"], fields["age"], first, landed_at)
    return found


def test_runs_replays_and_stops_leave_the_latest_rows(spark, scratch):
    rng = random.Random(3)
    rows = made_up_lines(rng, 240)
    area = Warehouse(spark, f"{scratch}/area", "wayfarer_current_test")

    def land(part):
        spark.createDataFrame(part, staging.LINE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")

    def run():
        current.run_current_arrivals(spark, f"{scratch}/landing", area, f"{scratch}/checkpoint", 1)

    def seen():
        found = area.table(current.CURRENT).collect()
        utc = lambda moment: moment.astimezone(dt.timezone.utc)
        return {
            r.immigration_id: (r.city_code, r.state, r.age, utc(r.first_landed_at), utc(r.last_landed_at)) for r in found
        }

    land(rows[:80])
    land(rows[80:120])
    run()
    assert seen() == latest_by_hand(rows[:120])
    # The last batch is replayed after a stop, and a run finds nothing new.
    current.store_batch(area, spark.createDataFrame(rows[80:120], staging.LINE_SCHEMA), 1)
    run()
    assert seen() == latest_by_hand(rows[:120])
    # A run stops before it merges; the next one goes on from there.
    land(rows[120:])
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(current, "merge_batches", lambda area: None)
        run()
    assert seen() == latest_by_hand(rows[:120])
    run()
    assert seen() == latest_by_hand(rows)
    bad = area.table(current.BAD_PARTS)
    assert bad.where("reason IS NULL").count() == 0
    assert bad.select("object_key", "line_no").distinct().count() == sum(len(body) < 2 for _, _, body, _ in rows)


def test_the_closest_name_wins_and_ties_go_by_order(spark):
    wanted = spark.createDataFrame([("NY", "SARATOGA"), ("NY", "X"), ("TX", "AUSTN"), ("ZZ", "NOWHERE")], "area string, city string")
    names = spark.createDataFrame(
        [("NY", "SARATOGA SPRINGS"), ("NY", "TARATOGA"), ("NY", "B"), ("NY", "A"), ("TX", "AUSTIN"), ("CA", "AUSTN")],
        "area string, name string",
    )
    assert {tuple(r) for r in closest_names(wanted, names).collect()} == {
        ("NY", "SARATOGA", "TARATOGA", 1), ("NY", "X", "A", 1), ("TX", "AUSTN", "AUSTIN", 1)
    }
