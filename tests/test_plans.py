"""Physical plans: filters reach the scan, lookups broadcast, no Python per row."""

import pytest

from wayfarer.operators import staging
from wayfarer.plans import arrivals, codes, loads, places, records, visas


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, root):
    plan = _plan(visas.visa_mix(spark, root))
    assert "PushedFilters: [IsNotNull(cicid)" in plan
    # The fact branch reads 11 of the 28 fields; the visa branch five.
    assert "ReadSchema: struct<cicid:double,i94yr:double,i94mon:double,i94res:double,i94port:string" in plan
    assert "depdate" not in plan and "visapost" not in plan


@pytest.mark.parametrize(
    "job",
    [codes.decode_arrivals, codes.top_cities, places.arrivals_with_climate, places.arrivals_with_demographics],
    ids=lambda j: j.__name__,
)
def test_port_lookups_are_broadcast(spark, root, job):
    plan = _plan(job(spark, root))
    assert "BroadcastHashJoin" in plan
    # No shuffle join keyed by the port code, whose hottest value may hold a
    # third of all arrivals.
    for line in plan.splitlines():
        if "SortMergeJoin" in line:
            assert "city_code" not in line


@pytest.mark.parametrize(
    "job",
    [
        visas.visa_mix,
        arrivals.port_month_trend,
        codes.code_status_summary,
        places.temperature_anomaly,
        records.stay_length_profile,
        records.conflicting_arrival_versions,
    ],
    ids=lambda j: j.__name__,
)
def test_no_python_runs_per_row(spark, root, job):
    plan = _plan(job(spark, root))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_hot_keys_are_combined_before_the_shuffle(spark, root):
    plan = _plan(arrivals.daily_port_arrivals(spark, root))
    # Partial aggregation by port and day happens before the exchange.
    assert "partial_count" in plan


@pytest.mark.parametrize("ignore_case", [False, True])
def test_staging_of_json_lines_compiles_to_small_methods(spark, root, ignore_case):
    staged = staging.stage_json_lines(loads.feed_lines(spark, root), ignore_case=ignore_case, keep_body=True)
    debug = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
    stages = debug.codegenStringSeq(staged._jdf.queryExecution().executedPlan())
    sizes = [stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())]
    # The JVM never compiles a longer method but interprets it for every line.
    assert sizes and max(sizes) < 8000
