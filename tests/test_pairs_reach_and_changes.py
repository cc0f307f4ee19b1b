"""Descriptions bought together, points near a position, and selection changes by a feed."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tillgrid.operators.baskets import bought_together
from tillgrid.operators.proximity import near_point_counts
from tillgrid.operators.purchases import selection_changes
from tillgrid.plans import feed_jobs, feed_sql, grid_jobs, grid_sql, purchase_jobs, purchase_sql

CASES = [
    (purchase_jobs.descriptions_bought_together, purchase_sql.DESCRIPTIONS_BOUGHT_TOGETHER),
    (grid_jobs.near_point_counts, grid_sql.POINTS_WITHIN_20_UNITS),
    (feed_jobs.selection_changes_after_feed, feed_sql.SELECTION_CHANGES_AFTER_MERGE),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0001", "odd", "sf001"])
def test_matches_reference_sql(spark, request, folder, job, reference):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), reference, data_dir, rel=1e-12)


def test_each_customer_counts_once_per_pair(spark):
    rows = [(1, " Red  cup"), (1, "red cup"), (1, "Tea"), (2, "red\tcup"), (2, "tea"), (3, "tea"), (4, "  "), (None, "tea")]
    tx = spark.createDataFrame(rows, "cust_id long, description string")
    assert [tuple(r) for r in bought_together(tx, 50).collect()] == [("red cup", "tea", 2, 2, 3, 1.0)]
    assert bought_together(tx, 70).isEmpty()
    assert bought_together(tx.limit(0)).isEmpty()


@pytest.mark.parametrize("strip", [3, 7, 4096])
def test_reach_is_a_disc_across_strips_and_extremes(spark, strip):
    top = 2**31 - 1
    places = [(0, 0), (0, 0), (3, 4), (4, 4), (-5, 0), (6, 0), (top, -top - 1), (top - 5, -top - 1), (None, 1)]
    points = spark.createDataFrame(places, "x int, y int")
    got = {(r.x, r.y): (r.population, r.near_points) for r in near_point_counts(points, 5, strip).collect()}
    known = [p for p in places if p[0] is not None]
    near = lambda p: sum((p[0] - q[0]) ** 2 + (p[1] - q[1]) ** 2 <= 25 for q in known)
    assert got == {p: (known.count(p), near(p)) for p in known}


def test_counting_shuffles_positions_not_every_run_of_their_discs(spark):
    # made-up points: every third place of a square
    points = spark.createDataFrame([(x, y) for x in range(0, 300, 3) for y in range(0, 300, 3)], "x int, y int")
    counted = near_point_counts(points)
    assert len(counted.collect()) == 10_000
    waiting, shuffled = [counted._jdf.queryExecution().executedPlan().executedPlan()], []
    while waiting:
        node = waiting.pop()
        if node.nodeName().endswith("QueryStage"):
            node = node.plan()
        if node.nodeName() == "Exchange":
            shuffled.append(node.metrics().apply("shuffleRecordsWritten").value())
        waiting += [node.children().apply(i) for i in range(node.children().size())]
    # a disc of radius 20 has 41 runs
    assert len(shuffled) == 2 and max(shuffled) < 4 * 10_000


def test_a_feed_moves_customers_in_and_out(spark):
    fields = "trans_id long, cust_id long, total double, num_items long"
    tx = spark.createDataFrame([(1, 7, 700.0, 9), (2, 8, 700.0, 3), (3, 9, 700.0, 9), (4, None, 900.0, 9)], fields)
    feed = spark.createDataFrame([(1, 7, 100.0, 9), (5, 8, 250.0, 4), (6, 9, 250.0, None)], fields)
    got = sorted(tuple(r) for r in selection_changes(tx, feed).collect())
    assert got == [(7, False, 1, 9, 0, 0), (8, True, 1, 3, 1, 7)]
    merged = tx.where("trans_id != 1").unionByName(feed)
    assert selection_changes(merged, feed).isEmpty()
