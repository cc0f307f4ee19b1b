"""Jobs over the raw line feeds, against DuckDB reference SQL, and the merge's idempotence."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tillgrid.plans import feed_jobs as jobs
from tillgrid.plans import feed_sql as sql
from tillgrid.sources.lines import parse_purchase_lines
from tillgrid.sources.tables import read_purchase_lines, read_purchases

CASES = [
    (jobs.read_transactions, sql.TYPED_PURCHASE_LINES, False),
    (jobs.malformed_transaction_lines, sql.MALFORMED_PURCHASE_LINES, False),
    (jobs.read_points, sql.TYPED_POINT_LINES, False),
    (jobs.malformed_point_lines, sql.MALFORMED_POINT_LINES, False),
    (jobs.transaction_report, sql.CUSTOMERS_SELECTED_FROM_PURCHASE_LINES, False),
    (jobs.density_report, sql.TOP_50_DENSE_CELLS_FROM_POINT_LINES, True),
    (jobs.transaction_file_audit, sql.PURCHASE_FILE_AUDIT, False),
    (jobs.point_file_audit, sql.POINT_FILE_AUDIT, False),
    (jobs.merge_feed_into_purchases, sql.PURCHASES_MERGED_WITH_LATEST_LINES, False),
]


@pytest.mark.parametrize("job,reference,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, reference, ordered):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), reference, data_dir, ordered=ordered, rel=1e-12)


def test_merge_twice_changes_nothing(spark, sf0001):
    lines = read_purchase_lines(spark, sf0001)
    once = jobs.merge_purchases(read_purchases(spark, sf0001), parse_purchase_lines(lines))
    twice = jobs.merge_purchases(once, parse_purchase_lines(lines))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_latest_line_wins(spark):
    # made-up table row and feed lines for one id: the latest arrival wins, then the larger line_id
    table = spark.createDataFrame([(5, 1, 10.0, 1, "old"), (6, 1, 20.0, 2, "kept")],
                                  "trans_id bigint, cust_id bigint, total double, num_items bigint, description string")
    lines = spark.createDataFrame(
        [(1, "f", "2026-03-02 00:00:00", "5,2,30.0,3,late stamp"),
         (2, "f", "2026-03-03 00:00:00", "5,2,40.0,4,newest"),
         (3, "f", "2026-03-03 00:00:00", "5,2,50.0,5,same time larger id"),
         (4, "f", "2026-03-04 00:00:00", "5,x,60.0,6,malformed")],
        "line_id bigint, source_file string, received_at string, line string",
    ).selectExpr("line_id", "source_file", "CAST(received_at AS timestamp) AS received_at", "line")
    merged = sorted(tuple(r) for r in jobs.merge_purchases(table, parse_purchase_lines(lines)).collect())
    assert merged == [(5, 2, 50.0, 5, "same time larger id"), (6, 1, 20.0, 2, "kept")]
