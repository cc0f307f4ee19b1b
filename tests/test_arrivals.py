"""Arrival-time jobs: reference SQL on the test tables, the report on the last day, gap edges."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tillgrid.plans import arrival_jobs as jobs
from tillgrid.plans import feed_jobs
from tillgrid.plans import feed_sql as sql

CASES = [
    (jobs.cell_density_by_day, sql.DAILY_CELL_DENSITY_FROM_POINT_LINES),
    (jobs.cell_density_change, sql.DAILY_CELL_DENSITY_CHANGE_FROM_POINT_LINES),
    (jobs.customer_ratio_by_day, sql.DAILY_CUSTOMER_RATIO_FROM_PURCHASE_LINES),
    (jobs.customer_first_selection_day, sql.FIRST_DAY_EACH_CUSTOMER_MET_THE_RULE),
    (jobs.feed_stall_report, sql.ARRIVAL_GAPS_OVER_AN_HOUR),
    (jobs.late_feed_lines, sql.LINES_MORE_THAN_AN_HOUR_LATE),
    (jobs.customer_churn_days, sql.DAYS_BETWEEN_PURCHASES_OF_EACH_CUSTOMER),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, reference):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), reference, data_dir, rel=1e-12)


def test_last_day_agrees_with_the_report(spark, sf0001):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    daily = jobs.customer_ratio_by_day(spark, sf0001)
    last = Window.partitionBy("cust_id").orderBy(F.desc("day_start"))
    final = daily.withColumn("_n", F.row_number().over(last)).where("_n = 1 AND selected_to_date")
    expected = {r.cust_id for r in feed_jobs.transaction_report(spark, sf0001).collect()}
    assert {r.cust_id for r in final.collect()} == expected


def test_gaps_at_bucket_edges(spark):
    # made-up arrivals: gaps just over and just under an hour, across and within hour boundaries
    times = ["2026-03-01 10:05:00", "2026-03-01 11:50:00", "2026-03-01 12:49:59",
             "2026-03-01 13:50:00", "2026-03-01 14:10:00", "2026-03-01 15:10:00.000001"]
    lines = spark.createDataFrame([(i, "f", t, "x") for i, t in enumerate(times)],
                                  "line_id bigint, source_file string, received_at string, line string")
    lines = lines.selectExpr("line_id", "source_file", "CAST(received_at AS timestamp) AS received_at", "line")
    got = [(str(r.gap_start), str(r.gap_end)) for r in jobs.arrival_gaps(lines).orderBy("gap_start").collect()]
    assert got == [("2026-03-01 10:05:00", "2026-03-01 11:50:00"),
                   ("2026-03-01 12:49:59", "2026-03-01 13:50:00"),
                   ("2026-03-01 14:10:00", "2026-03-01 15:10:00.000001")]
