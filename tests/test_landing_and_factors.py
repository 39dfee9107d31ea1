"""Landing accounts, daily visitors and joint factors on small made-up rows."""

import datetime as dt
import json
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.duckdb_check import duck
from wayfarer import specs
from wayfarer.operators import staging
from wayfarer.operators.regression import standardised_fit
from wayfarer.plans import deliveries, places, streams, visitors

NOON = dt.datetime(2016, 5, 1, 12, tzinfo=dt.timezone.utc)


def landed(spark, bodies, key="landing/immigration/2016/04/part-0.json"):
    rows = [(key, n, body, NOON) for n, body in enumerate(bodies, 1)]
    return spark.createDataFrame(rows, staging.LINE_SCHEMA)


def test_numbers_that_json_lacks_are_malformed(spark):
    bodies = ['{"id": 1, "extra": NaN}', '{"id": 1, "extra": Infinity}', '{"id": 1, "extra": -INF}', '{"id": 1, "extra": 5}']
    for ignore_case in (False, True):
        staged = staging.stage_json_lines(landed(spark, bodies), ignore_case=ignore_case).orderBy("line_no")
        assert [r.reason for r in staged.collect()] == ["malformed"] * 3 + [None]


def test_loaded_lines_are_the_rows_of_the_streamed_fact(spark, odd_root):
    found = deliveries.landing_reconciliation(spark, odd_root)
    law = F.col("lines") == F.col("bad_lines") + F.col("incomplete") + F.col("repeated") + F.col("loaded")
    assert found.where(~law).count() == 0
    assert found.agg(F.sum("loaded")).first()[0] == streams.stream_arrivals_fact(spark, odd_root).count()


def test_a_line_landed_many_times_is_counted_before_it_is_shuffled(spark):
    body = json.dumps({"id": 1, "city_code": "NYC", "country_code": 5})
    lines = landed(spark, [body]).crossJoin(spark.range(50_000)).select(
        "object_key", F.col("id").alias("line_no"), "body", "landed_at"
    )
    row = deliveries.reconcile_lines(lines).first()
    assert (row.lines, row.bad_lines, row.incomplete, row.repeated, row.loaded) == (50_000, 0, 0, 49_999, 1)


KINDS = {bool: "other", int: "number", float: "number", str: "string", type(None): "null", list: "other", dict: "other"}


def test_keys_and_kinds_follow_the_json_text(spark):
    rng = random.Random(8)
    texts = ["", "37", "null", 'say "id": 5, ok', "a\\", "[1]", "é\n", ": ", '","', "true"]

    def value(depth=0):
        pick = rng.randrange(8 if depth < 2 else 6)
        if pick == 6:
            return [value(depth + 1) for _ in range(rng.randrange(3))]
        if pick == 7:
            return {rng.choice(texts): value(depth + 1) for _ in range(rng.randrange(3))}
        return [rng.choice(texts), 5, -2016.0, None, True, 5.01e300][pick]

    # Pairs are written one by one, so that keys repeat, also inside nested objects.
    objects = [[(rng.choice(texts + ["id", "ID", " id"]), value()) for _ in range(rng.randrange(7))] for _ in range(300)]
    bodies = ["{" + ", ".join(f"{json.dumps(k)} :{json.dumps(v)}" for k, v in pairs) + "}" for pairs in objects]
    objects.append([("a", {"b": 2})])
    bodies.append('{"a": {"b": 1, "b": 2}}')
    found = spark.createDataFrame([*enumerate(bodies)], "n long, body string").select(
        "n", deliveries.keys_and_kinds(F.col("body")).alias("e")
    )
    for row in found.collect():
        expected = {k: KINDS[type(v)] for k, v in objects[row.n]}
        assert Counter((e.key, e.kind) for e in row.e) == Counter(expected.items()), bodies[row.n]


def test_renamed_keys_show_up(spark):
    good, renamed = {"id": 1, "state": "NY"}, {"ID": "1", "state ": None, "new": True}
    rows = {r.key: r for r in deliveries.key_drift(landed(spark, [json.dumps(good), json.dumps(renamed), "{", ""])).collect()}
    assert set(rows) == {*specs.STAGING_FIELDS, "ID", "state ", "new"}
    assert tuple(rows["ID"]) == ("2016/04", "ID", False, 2, 1, 0, 1, 0, 0)
    assert tuple(rows["id"])[2:] == (True, 2, 1, 1, 0, 0, 0)
    assert tuple(rows["month"])[2:] == (True, 2, 0, 0, 0, 0, 0)


def test_visitors_equal_listing_every_day(spark):
    rng = random.Random(9)
    stays = [(rng.choice(["NY", "99", None]), first := rng.randrange(200), first + rng.randrange(30)) for _ in range(60)]
    stays.append(("TX", 3_000, 3_000))
    expected = Counter((state, day) for state, first, last in stays for day in range(first, last + 1))
    found = visitors.present_daily(spark.createDataFrame(stays, "state string, first int, last int")).collect()
    epoch = dt.date(1960, 1, 1)
    assert {(r.state, (r.day - epoch).days): r.visitors for r in found} == expected
    assert len(found) == len(expected)
    assert sum(r.arriving for r in found) == sum(r.leaving for r in found) == len(stays)


def direct_fit(y, x):
    scaled = (x - x.mean(0)) / x.std(0)
    target = (y - y.mean()) / y.std()
    weights = np.linalg.lstsq(scaled, target, rcond=None)[0]
    return weights, 1 - ((target - scaled @ weights) ** 2).mean()


def test_joint_fit_equals_a_direct_solution(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(40, 3)) * [1, 1e6, 1e-3] + [5, 1e7, 0]
    y = x @ [2, 1e-6, 300] + rng.normal(size=40)
    rows = spark.createDataFrame(np.column_stack([x, y]).tolist(), "a double, b double, c double, y double")
    count, weights, explained = standardised_fit(rows, "y", ["a", "b", "c"])
    direct, share = direct_fit(y, x)
    assert count == 40 and np.allclose(weights, direct) and np.isclose(explained, share)
    sum_of_two = rows.withColumn("c", F.col("a") * 3 - F.col("b") / 7)
    assert standardised_fit(sum_of_two, "y", ["a", "b", "c"]) == (40, None, None)
    assert standardised_fit(rows.withColumn("c", F.lit(0.1)), "y", ["a", "b", "c"]) == (40, None, None)
    assert standardised_fit(rows.withColumn("y", F.lit(3)), "y", ["a", "b", "c"]) == (40, None, None)
    assert standardised_fit(rows.limit(4), "y", ["a", "b", "c"]) == (4, None, None)
    assert standardised_fit(rows.limit(0), "y", ["a", "b", "c"]) == (0, None, None)


MEASURED_CITIES = f"""{places.ALL_CTES},
climate AS (SELECT city, avg(mean_temp) AS mean_temp FROM normals WHERE country = 'United States' GROUP BY city)
SELECT count(*), any_value(c.mean_temp), any_value(p.total_population), any_value(p.median_age),
       any_value(p.ave_household_size), any_value(p.foreign_born_share)
FROM located l JOIN climate c ON c.city = l.port_city
JOIN profiles p ON p.city = l.port_city AND p.state_code = l.port_state_code
WHERE p.median_age IS NOT NULL AND p.ave_household_size IS NOT NULL AND p.foreign_born_share IS NOT NULL
GROUP BY l.port_city, l.port_state_code
"""


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_popularity_factors_equal_a_direct_solution(spark, root, folder):
    folder = root.replace("sf0.01", folder)
    table = np.array(duck(folder).execute(MEASURED_CITIES).fetchall(), float).reshape(-1, 6)
    found = places.destination_popularity_factors(spark, folder).collect()
    assert [r.measure for r in found] == list(places.FACTORS)
    assert {r.cities for r in found} == {len(table)}
    if len(table) < 7:
        assert {(r.weight, r.r_squared) for r in found} == {(None, None)}
    else:
        weights, explained = direct_fit(table[:, 0], table[:, 1:])
        assert np.allclose([r.weight for r in found], weights)
        assert np.allclose([r.r_squared for r in found], explained)
