"""Streaming jobs: final results equal the batch reference SQL, and restarts neither lose nor repeat lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, assert_same_rows, duckdb_rows, spark_rows
from tillgrid.plans import feed_sql as sql
from tillgrid.streaming import jobs

CASES = [
    (jobs.load_transactions_table, sql.LANDED_PURCHASE_LINES, False),
    (jobs.load_points_table, sql.LANDED_POINT_LINES, False),
    (jobs.stream_transaction_report, sql.CUSTOMERS_SELECTED_FROM_PURCHASE_LINES, False),
    (jobs.stream_items_per_customer, sql.ITEMS_PER_CUSTOMER_FROM_PURCHASE_LINES, False),
    (jobs.stream_basket_stats, sql.SPEND_STATS_PER_BASKET_SIZE_FROM_PURCHASE_LINES, False),
    (jobs.stream_high_value_purchases, sql.PURCHASE_LINES_AT_600, False),
    (jobs.stream_distinct_purchase_lines, sql.FIRST_LINE_OF_EACH_TEXT, False),
    (jobs.stream_hourly_thresholds, sql.HOURLY_PURCHASE_THRESHOLDS, False),
    (jobs.stream_hourly_malformed, sql.HOURLY_MALFORMED_LINES, False),
    (jobs.stream_cell_populations, sql.POPULATION_PER_CELL_FROM_POINT_LINES, False),
    (jobs.stream_top_dense_cells, sql.TOP_50_DENSE_CELLS_FROM_POINT_LINES, True),
    (jobs.stream_hourly_cell_counts, sql.HOURLY_CELL_COUNTS_FROM_POINT_LINES, False),
]


@pytest.mark.parametrize("job,reference,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_final_result_matches_reference_sql(spark, sf0001, job, reference, ordered):
    assert_same_rows(job(spark, sf0001), reference, sf0001, ordered=ordered, rel=1e-9)


def _split_feed(spark, data_dir, name, folder, parts):
    """Writes a feed as ``parts`` files in line_id order; returns the file folders in order."""
    lines = spark.read.parquet(f"{data_dir}/{name}.parquet")
    bounds = lines.selectExpr(f"percentile_approx(line_id, array({', '.join(str(i / parts) for i in range(1, parts))}))").first()[0]
    edges = [None, *bounds, None]
    paths = []
    for i in range(parts):
        part = lines
        if edges[i] is not None:
            part = part.where(F.col("line_id") > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("line_id") <= edges[i + 1])
        path = f"{folder}/part-{i:02d}"
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_restart_neither_loses_nor_repeats(spark, sf0001, scratch):
    """Land the feed in two runs as its files arrive, then rerun: every line exactly once."""
    staged = _split_feed(spark, sf0001, "purchase_lines", f"{scratch}/staged", 4)
    feed = f"{scratch}/feed"
    out = f"{scratch}/out"
    # the feed folder first holds two of the four files
    for path in staged[:2]:
        spark.read.parquet(path).write.mode("append").parquet(feed)
    first = jobs.land_purchase_lines(spark, feed, out, max_files_per_trigger=1).count()
    for path in staged[2:]:
        spark.read.parquet(path).write.mode("append").parquet(feed)
    landed = jobs.land_purchase_lines(spark, feed, out, max_files_per_trigger=1)
    again = jobs.land_purchase_lines(spark, feed, out, max_files_per_trigger=1)
    expected = duckdb_rows(sql.LANDED_PURCHASE_LINES, sf0001)
    assert 0 < first < len(expected[1])
    assert_same(spark_rows(landed), expected)
    assert_same(spark_rows(again), expected)
    assert landed.select("line_id").distinct().count() == landed.count()


def test_running_totals_continue_after_restart(spark, sf0001, scratch):
    staged = _split_feed(spark, sf0001, "purchase_lines", f"{scratch}/staged", 3)
    feed = f"{scratch}/feed"
    out = f"{scratch}/out"
    spark.read.parquet(staged[0]).write.parquet(feed)
    jobs.customer_ratio_stream(spark, feed, out).count()
    for path in staged[1:]:
        spark.read.parquet(path).write.mode("append").parquet(feed)
    result = jobs.customer_ratio_stream(spark, feed, out, max_files_per_trigger=1)
    assert_same_rows(result, sql.CUSTOMERS_SELECTED_FROM_PURCHASE_LINES, sf0001)
    rerun = jobs.customer_ratio_stream(spark, feed, out)
    assert_same_rows(rerun, sql.CUSTOMERS_SELECTED_FROM_PURCHASE_LINES, sf0001)
    distinct = jobs.distinct_lines_stream(spark, feed, f"{scratch}/distinct", max_files_per_trigger=1)
    assert_same_rows(distinct, sql.FIRST_LINE_OF_EACH_TEXT, sf0001)


def test_replayed_batch_is_written_once(spark, scratch):
    from tillgrid.streaming.sinks import batch_attempt_writer, latest_per_key

    table = f"{scratch}/changes"
    write = batch_attempt_writer(table)
    first = spark.createDataFrame([(1, 10), (2, 20)], "k bigint, v bigint")
    write(first, 0)
    write(first, 0)
    write(spark.createDataFrame([(1, 11)], "k bigint, v bigint"), 1)
    current = sorted(tuple(r) for r in latest_per_key(spark, table, first.schema, ["k"]).collect())
    assert current == [(1, 11), (2, 20)]


ODD_CASES = [
    (jobs.stream_transaction_report, sql.CUSTOMERS_SELECTED_FROM_PURCHASE_LINES, False),
    (jobs.stream_distinct_purchase_lines, sql.FIRST_LINE_OF_EACH_TEXT, False),
    (jobs.stream_hourly_malformed, sql.HOURLY_MALFORMED_LINES, False),
    (jobs.stream_top_dense_cells, sql.TOP_50_DENSE_CELLS_FROM_POINT_LINES, True),
]


@pytest.mark.parametrize("job,reference,ordered", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_odd_rows(spark, odd, job, reference, ordered):
    assert_same_rows(job(spark, odd), reference, odd, ordered=ordered, rel=1e-9)


def test_stream_paths_match_exactly_themselves():
    from tillgrid.streaming.feeds import stream_path

    assert stream_path("/data/purchase_lines.parquet") == "/data/purchase_lines.parque[t]"
    assert stream_path("/data/feed/") == "/data/fee[d]"
    assert stream_path("/data/feed/*.parquet") == "/data/feed/*.parquet"


LINES = "line_id bigint, source_file string, received_at timestamp, line string"


def _land(spark, folder, line_ids_and_texts, name):
    """One file with made-up lines."""
    from datetime import datetime

    rows = [(i, name, datetime(2026, 3, 1, 12), text) for i, text in line_ids_and_texts]
    spark.createDataFrame(rows, LINES).coalesce(1).write.mode("append").parquet(folder)


def test_files_with_old_times_are_read(spark, scratch):
    import os
    import time
    from pathlib import Path

    feed = f"{scratch}/feed"
    _land(spark, feed, [(1, "1,7,300,4,a")], "f1")
    assert jobs.land_purchase_lines(spark, feed, f"{scratch}/landed").count() == 1
    assert [r.item_count for r in jobs.items_per_customer_stream(spark, feed, f"{scratch}/items").collect()] == [4]
    known = set(Path(feed).iterdir())
    _land(spark, feed, [(2, "2,7,400,5,b")], "f2")
    old = time.time() - 10 * 86400
    for path in set(Path(feed).iterdir()) - known:
        os.utime(path, (old, old))
    assert jobs.land_purchase_lines(spark, feed, f"{scratch}/landed").count() == 2
    assert [r.item_count for r in jobs.items_per_customer_stream(spark, feed, f"{scratch}/items").collect()] == [9]


def test_repeated_text_keeps_its_smallest_line_in_any_file_order(spark, scratch):
    feed, out = f"{scratch}/feed", f"{scratch}/out"
    _land(spark, feed, [(10, "1,7,300,4,a")], "f1")
    jobs.distinct_lines_stream(spark, feed, out)
    _land(spark, feed, [(3, "1,7,300,4,a"), (4, "broken")], "f2")
    got = jobs.distinct_lines_stream(spark, feed, out).collect()
    assert [(r.line_id, r.trans_id, r.description) for r in got] == [(3, 1, "a")]
    assert [r.line_id for r in spark.read.parquet(f"{out}/malformed").collect()] == [4]


def test_points_set_aside(spark, scratch):
    feed, out = f"{scratch}/feed", f"{scratch}/out"
    _land(spark, feed, [(1, "5,5"), (2, "0,5"), (3, "x"), (4, "5,1000")], "f1")
    assert [r.population for r in jobs.cell_populations_stream(spark, feed, out).collect()] == [1]
    assert [r.line_id for r in spark.read.parquet(f"{out}/malformed").collect()] == [3]
    assert sorted(r.line_id for r in spark.read.parquet(f"{out}/outside").collect()) == [2, 4]
