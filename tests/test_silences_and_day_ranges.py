"""Silence alerts across restarts and late lines, and customers per range of days."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import assert_same_rows
from tillgrid.plans import feed_sql, history_jobs
from tillgrid.sources.lines import parse_purchase_lines
from tillgrid.sources.tables import read_purchase_lines
from tillgrid.streaming import silences
from tillgrid.streaming.sinks import read_batches


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_silences_match_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(silences.stream_silent_customers(spark, data_dir), feed_sql.SILENCES_OVER_A_WEEK, data_dir)


def test_each_silence_is_raised_once(spark, scratch):
    march = lambda day: dt.datetime(2026, 3, day, tzinfo=dt.timezone.utc)
    feed, out = f"{scratch}/feed", f"{scratch}/out"
    # made-up lines: (day, line), one file per step
    steps = [
        [(1, "1,7,250,1,a"), (1, "2,8,250,1,a"), (3, "3,7,100,1,too cheap")],
        [(10, "header")],                                # both silent for nine days
        [(12, "4,7,300,1,a"), (5, "5,8,300,1,late")],    # one is back, the other's silence is disproved
        [(13, "6,9,300,1,a")],                           # and silent since the 5th instead
    ]
    expected = [set(), {(7, 1, None), (8, 1, None)}, {(7, 1, 12)}, {(7, 1, 12), (8, 5, None)}]
    for number, (step, holds) in enumerate(zip(steps, expected, strict=True)):
        rows = [(number * 10 + i, f"f{number}", march(day), line) for i, (day, line) in enumerate(step)]
        spark.createDataFrame(rows, "line_id bigint, source_file string, received_at timestamp, line string").coalesce(1).write.mode("append").parquet(feed)
        for _ in range(2):  # a run without new lines changes nothing
            found = silences.silent_customers_stream(spark, feed, out)
            found = {tuple(r) for r in found.selectExpr("cust_id", "day(silent_since)", "day(ended_at)").collect()}
            assert found == holds
    schema = spark.createDataFrame([], silences.ALERTS).schema
    written = read_batches(spark, f"{out}/alerts", schema).selectExpr("batch_id", "cust_id", "day(silent_since)", "day(ended_at)", "withdrawn")
    assert {tuple(r) for r in written.collect()} == {
        (1, 7, 1, None, False), (1, 8, 1, None, False), (2, 7, 1, 12, False), (2, 8, 1, None, True), (3, 8, 5, None, False)
    }


def test_customers_of_day_ranges(spark, sf0001, scratch):
    lines = read_purchase_lines(spark, sf0001)
    table = f"{scratch}/days"
    for rest in (0, 1):  # the second half only adds to the summaries of its own days
        summaries = history_jobs.add_to_daily_summaries(lines.where(f"line_id % 2 = {rest}"), table)
    active = {}
    for cust_id, received_at in parse_purchase_lines(lines).where("is_valid").selectExpr("cust_id", "date(received_at)").distinct().collect():
        active.setdefault(received_at, set()).add(cust_id)
    days = sorted(active)
    got = {(r.from_day, r.to_day): r.customers for r in history_jobs.estimates.distinct_by_day_range(summaries).collect()}
    assert got.keys() == {(a, b) for a in days for b in days if a <= b}
    for (a, b), customers in got.items():
        exact = len(set().union(*(active[day] for day in days if a <= day <= b)))
        assert abs(customers - exact) <= 0.05 * exact
    assert history_jobs.estimates.distinct_by_day_range(summaries.where("day < '1999-01-01'")).count() == 0
