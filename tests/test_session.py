"""Session helpers: bounded broadcasts and the shared work folder."""

from wayfarer.session import bounded_broadcast, run_folder, shared_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_broadcast_only_within_the_bound(spark):
    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(10).withColumnRenamed("id", "k")
    saved = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        hinted = big.join(bounded_broadcast(small, 10), "k")
        unhinted = big.join(bounded_broadcast(small, 9), "k")
        assert "BroadcastHashJoin" in _plan(hinted)
        assert "BroadcastHashJoin" not in _plan(unhinted)
        # A known upper bound within the limit decides without counting.
        assert "BroadcastHashJoin" in _plan(big.join(bounded_broadcast(small, 10, upper_bound=10), "k"))
        assert hinted.count() == 10 and unhinted.count() == 10
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", saved)


def test_run_folders_are_new_and_under_the_shared_root(spark):
    a, b = run_folder(spark, "x"), run_folder(spark, "x")
    assert a != b
    assert a.startswith(shared_root(spark)) and b.startswith(shared_root(spark))
