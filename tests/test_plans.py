"""Physical plans: scans are pruned and filtered, no Python runs per row, no Cartesian products."""

from __future__ import annotations

import pytest

from tillgrid.__main__ import job_catalog
from tillgrid.operators import cells
from tillgrid.operators import purchases as ops
from tillgrid.plans import feed_jobs, grid_jobs, purchase_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


BATCH_JOBS = sorted(
    (name, fn) for name, fn in job_catalog().items() if not fn.__module__.startswith("tillgrid.streaming")
)


@pytest.mark.parametrize("name,job", BATCH_JOBS, ids=[n for n, _ in BATCH_JOBS])
def test_no_python_or_cartesian_products(spark, sf0001, name, job):
    text = _formatted(job(spark, sf0001))
    for word in FORBIDDEN:
        assert word not in text, (name, word)


def test_filter_and_columns_reach_the_scan(spark, sf0001):
    text = _formatted(purchase_jobs.items_per_customer(spark, sf0001))
    assert "PushedFilters: [IsNotNull(total), GreaterThanOrEqual(total,200.0)]" in text
    assert "ReadSchema: struct<cust_id:bigint,total:double,num_items:bigint>" in text


def test_one_scan_and_one_shuffle_for_the_selection(spark, sf0001):
    plan = _plan(ops.select_customers(spark.read.parquet(f"{sf0001}/purchases.parquet")))
    assert plan.count("FileScan parquet") == 1
    assert plan.count("Exchange hashpartitioning") == 1
    assert "PartialAggregate" in plan or plan.count("HashAggregate") >= 2


def test_top_k_is_not_a_full_sort(spark, sf0001):
    assert "TakeOrderedAndProject" in _plan(grid_jobs.top_dense_cells(spark, sf0001))
    assert "TakeOrderedAndProject" in _plan(feed_jobs.density_report(spark, sf0001))


def test_neighbour_statistics_need_no_join(spark, sf0001):
    pops = cells.cell_populations(spark.read.parquet(f"{sf0001}/points.parquet"))
    plan = _plan(cells.relative_density(pops))
    assert "Join" not in plan
    assert plan.count("FileScan parquet") == 1
