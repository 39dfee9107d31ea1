"""The stored monthly summary equals one made afresh, for any batches, stops and replays."""

import random

from pyspark.sql import functions as F

from tests.test_current_arrivals import made_up_lines
from wayfarer.operators import staging, star
from wayfarer.streaming import summary
from wayfarer.warehouse import Warehouse


def months(lines, shift):
    """Made-up lines with a month each, two of them at a time."""
    rng = random.Random(shift)
    return [(k, n, b.replace('"id"', f'"year": 2016, "month": {shift + rng.randrange(2)}, "id"'), t) for k, n, b, t in lines]


def test_only_changed_months_are_counted_again(spark, scratch):
    rng = random.Random(4)
    first, second = months(made_up_lines(rng, 150), 1), months(made_up_lines(rng, 90), 2)
    area = Warehouse(spark, f"{scratch}/area", "wayfarer_summary_test")
    lines = lambda rows: spark.createDataFrame(rows, staging.LINE_SCHEMA)
    facts = lambda rows: star.build_immigration(staging.good_lines(staging.stage_json_lines(lines(rows))))
    counted = lambda df: sorted(df.select(*summary.COLUMNS).collect(), key=str)

    def run(rows):
        lines(rows).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        summary.run_summary(spark, facts(first[:50]), f"{scratch}/landing", area, f"{scratch}/checkpoint", 1)
        return counted(summary.current_summary(area))

    assert run(first[30:]) == counted(summary.summarise(facts(first)))
    before = area.table(summary.SUMMARY).agg(F.max("batch")).first()[0]
    # The second delivery repeats earlier lines of month 2 and adds month 3; month 1 stays as stored.
    assert run(second + [row for row in first if '"month": 2' in row[2]]) == counted(summary.summarise(facts(first + second)))
    again = area.table(summary.SUMMARY).where(F.col("batch") > before).select("month").distinct().collect()
    assert sorted(r.month for r in again) == [2, 3]
    # A batch replayed after a stop changes nothing.
    last = area.table(summary.FACTS).agg(F.max("batch")).first()[0]
    seen = counted(summary.current_summary(area))
    summary.store_facts(area, area.table(summary.FACTS).where(F.col("batch") == last).drop("batch"), last)
    summary.update_summary(area)
    assert counted(summary.current_summary(area)) == seen
