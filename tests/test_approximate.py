"""Approximate jobs stay within their stated error of exact answers."""

import pandas as pd

from tests.duckdb_check import duck
from wayfarer.plans import records


def test_distinct_travellers_within_five_percent(spark, root):
    got = records.approx_travellers_by_port(spark, root).toPandas().set_index("port")
    exact = duck(root).execute(
        "SELECT i94port AS port, count(*) AS exact_rows, count(DISTINCT admnum) AS d "
        "FROM arrival_records WHERE i94port IS NOT NULL GROUP BY 1"
    ).df().set_index("port")
    assert sorted(got.index) == sorted(exact.index)
    joined = got.join(exact)
    assert (joined["rows"] == joined["exact_rows"]).all()
    assert (joined["distinct_travellers"] - joined["d"]).abs().le(0.05 * joined["d"]).all()
    assert (joined.loc[joined["d"] == 0, "distinct_travellers"] == 0).all()


def test_age_quantiles_within_rank_error(spark, odd_root):
    got = records.approx_age_quantiles_by_visa(spark, odd_root).toPandas()
    ages = duck(odd_root).execute(
        "SELECT visatype, i94bir FROM (SELECT DISTINCT * FROM arrival_records) "
        "WHERE visatype IS NOT NULL AND i94bir IS NOT NULL"
    ).df()
    groups = dict(tuple(ages.groupby("visatype")["i94bir"]))
    assert sorted(got["visa_type"]) == sorted(groups)
    for row in got.itertuples():
        values = groups[row.visa_type]
        assert row.rows == len(values)
        for p, v in [(0.25, row.q25), (0.5, row.q50), (0.75, row.q75), (0.9, row.q90)]:
            assert v in set(values)
            assert (values < v).mean() <= p + 0.01
            assert (values <= v).mean() >= p - 0.01
    assert isinstance(got, pd.DataFrame)
