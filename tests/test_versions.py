"""Tables that keep earlier states: merges by file, snapshots of stream results, purchase history."""

from __future__ import annotations

import datetime as dt
import os
from urllib.parse import urlparse

import pytest

from tests.compare import assert_same_rows
from tillgrid.operators import purchases as ops
from tillgrid.plans import feed_jobs, feed_sql, history_jobs
from tillgrid.sources import file_table
from tillgrid.sources.lines import parse_purchase_lines
from tillgrid.sources.tables import PURCHASES_SCHEMA, read_purchase_lines, read_purchases
from tillgrid.streaming import sinks


def stamps(files):
    """Size and time of change of local files."""
    found = [os.stat(urlparse(file).path) for file in files]
    return [(stat.st_size, stat.st_mtime_ns) for stat in found]


def rows(df):
    return sorted(map(str, df.collect()))


def test_merge_rewrites_only_files_with_replaced_purchases(spark, sf0001, scratch):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # keeps a small table in several files
    try:
        table, purchases = f"{scratch}/a table", read_purchases(spark, sf0001)
        file_table.create(purchases, table, "trans_id")
        before = file_table.files_of(spark, table)
        assert len(before) == 8
        old_stamps = stamps(before)
        some = purchases.where("total > 0 and cust_id is not null and num_items is not null").orderBy("trans_id").limit(20)
        # made-up lines: the first purchases again with another total, a new one twice, and no purchase at all
        again = some.selectExpr("trans_id AS line_id", "'f' AS source_file", "timestamp'2026-03-02' AS received_at",
                                "concat_ws(',', trans_id, cust_id, '77.5', num_items, 'again') AS line")
        new = spark.sql("""SELECT id AS line_id, 'f' AS source_file, timestamp'2026-03-02' AS received_at,
                           concat('99000000000,5,', id, ',1,new') AS line FROM range(2) UNION ALL
                           SELECT 9, 'f', timestamp'2026-03-02', 'no purchase'""")
        lines = again.unionByName(new)
        expected = rows(feed_jobs.merge_purchases(purchases, parse_purchase_lines(lines)))
        merged = feed_jobs.merge_feed(spark, table, lines, f"{scratch}/first")
        assert rows(merged) == expected
        after = file_table.files_of(spark, table)
        assert len(set(before) & set(after)) == 7 and stamps(before) == old_stamps
        assert rows(feed_jobs.merge_feed(spark, table, lines, f"{scratch}/second")) == expected
        assert rows(file_table.read_table(spark, table, PURCHASES_SCHEMA, 0)) == rows(purchases)
        no_lines = lines.where("line_id < 0")
        assert rows(feed_jobs.merge_feed(spark, table, no_lines, f"{scratch}/third")) == expected
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_snapshots_replace_old_batches(spark, scratch):
    table, write = f"{scratch}/totals", sinks.batch_attempt_writer(f"{scratch}/totals")
    frame = lambda values: spark.createDataFrame(values, "k bigint, v bigint")
    schema, current = frame([(0, 0)]).schema, {}

    def batch(number):
        values = {number % 5: number, 7: -number}
        current.update(values)
        write(frame(list(values.items())), number)

    def seen():
        return dict(sinks.latest_per_key(spark, table, schema, ["k"]).collect())

    sinks.take_snapshot(spark, table, schema, ["k"])
    assert sinks.latest_snapshot(spark, table) is None
    for number in range(12):
        batch(number)
        if number in (3, 10):
            assert seen() == current
            sinks.take_snapshot(spark, table, schema, ["k"], min_batches=4)
            assert sinks.latest_snapshot(spark, table)[0] == number
        assert seen() == current
    assert len(sinks.finished_attempts(spark, table, 10)) == 1
    sinks.take_snapshot(spark, table, schema, ["k"], min_batches=4)
    assert sinks.latest_snapshot(spark, table)[0] == 10
    # what a snapshot covers isn't read again: a later change of an old batch has no effect
    write(frame([(7, 999)]), 2)
    assert seen() == current


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_purchase_history_matches_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(history_jobs.purchase_history(spark, data_dir), feed_sql.PURCHASE_VERSIONS, data_dir)


def test_past_selection_equals_a_run_on_the_lines_known_then(spark, sf0001):
    versions, lines = history_jobs.purchase_history(spark, sf0001), read_purchase_lines(spark, sf0001)
    for day in (3, 12, 29):
        moment = dt.datetime(2026, 3, day, 12, tzinfo=dt.timezone.utc)
        known = feed_jobs.latest_purchases(parse_purchase_lines(lines.where(lines.received_at <= moment)))
        assert rows(history_jobs.customers_selected_as_of(versions, moment)) == rows(ops.transaction_report(known).selected_customers)


def test_versions_of_one_purchase(spark):
    # made-up lines: a repeat, a change and its return, two changes at the same time, one line of another purchase
    sent = [(1, 1, "a"), (2, 2, "a"), (3, 3, "b"), (4, 4, "a"), (6, 4, "d"), (5, 4, "c"), (7, 2, None)]
    lines = spark.createDataFrame(
        [(i, "f", dt.datetime(2026, 3, day, tzinfo=dt.timezone.utc), f"{5 if text else 6},1,2.5,3,{text}") for i, day, text in sent],
        "line_id bigint, source_file string, received_at timestamp, line string")
    found = history_jobs.history.purchase_versions(parse_purchase_lines(lines)).where("trans_id = 5")
    days = found.selectExpr("line_id", "day(valid_from)", "day(valid_to)")
    assert sorted(map(tuple, days.collect())) == [(1, 1, 3), (3, 3, 4), (4, 4, 4), (5, 4, 4), (6, 4, None)]


def test_ids_with_many_and_few_lines_get_the_same_versions(spark, monkeypatch):
    # made-up lines: ids 0 to 8 with 1 to 60 lines each, some without time of arrival, all sent twice, and lines without a purchase
    sent = [(id_, n, None if n == 7 else dt.datetime(2026, 3, 1 + n % 20, n % 24, tzinfo=dt.timezone.utc)) for id_ in range(9) for n in range(1 + id_ * id_ * 59 // 64)]
    lines = [(i, "f", at, f"{id_},1,{n % 3},3,text") for i, (id_, n, at) in enumerate(sent + sent)] + [(-1, "f", None, ",1,2,3,text"), (-2, "f", None, "")]
    parsed = parse_purchase_lines(spark.createDataFrame(lines, "line_id bigint, source_file string, received_at timestamp, line string"))
    versions = history_jobs.history.purchase_versions(parsed)
    plan = versions._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan  # lines are brought together once
    expected = rows(versions)
    for most in (30, 0):
        monkeypatch.setattr(history_jobs.history, "MANY_LINES", most)
        assert rows(history_jobs.history.purchase_versions(parsed)) == expected
