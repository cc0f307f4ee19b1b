"""Purchase operators: a hand-built table with known answers, and DuckDB reference SQL on the test tables."""

from __future__ import annotations

import math

import pytest

from tests.compare import assert_same_rows
from tillgrid.operators import purchases as ops
from tillgrid.operators import quality
from tillgrid.plans import purchase_jobs as jobs
from tillgrid.plans import purchase_sql as sql

SCHEMA = "trans_id bigint, cust_id bigint, total double, num_items bigint, description string"

# Made-up purchases: thresholds are inclusive, the ratio comparison strict,
# the join inner, items are summed; plus NULLs, a NaN total and a repeated row.
HAND = [
    (1, 1, 199.99, 9, "a"),
    (2, 1, 200.00, 4, "b"),
    (3, 1, 600.00, 2, "c"),
    (4, 2, 600.00, 5, "d"),
    (5, 3, 599.99, 9, "e"),
    (6, 4, 50.00, 1, "f"),
    (7, 5, 700.00, 2, "g"),
    (8, 5, 800.00, 4, "h"),
    (9, 6, 1000.00, 9, "i"),
    (10, 2, 100.00, 7, "j"),
    (11, None, 900.0, 3, "no customer"),
    (12, 7, float("nan"), 50, "nan total"),
    (13, 8, None, 50, "null total"),
    (14, 9, 650.0, None, "null items"),
    (9, 6, 1000.00, 9, "i"),
]


@pytest.fixture()
def hand(spark):
    return spark.createDataFrame(HAND, SCHEMA)


def test_thresholds_are_inclusive_and_skip_nan(hand):
    ids = sorted(r.trans_id for r in ops.filter_min_total(hand, 200).collect())
    assert ids == [2, 3, 4, 5, 7, 8, 9, 9, 11, 14]
    assert sorted(r.trans_id for r in ops.filter_min_total(hand, 600).collect()) == [3, 4, 7, 8, 9, 9, 11, 14]


def test_selected_customers(hand):
    assert sorted(r.cust_id for r in ops.select_customers(hand).collect()) == [1, 6]
    counts = ops.transactions_per_customer(ops.filter_min_total(hand, 600))
    items = ops.items_per_customer(ops.filter_min_total(hand, 200))
    assert sorted(r.cust_id for r in ops.customers_below_ratio(counts, items).collect()) == [1, 6]


def test_statistics_per_basket_size(hand):
    rows = {r.num_items: r for r in ops.total_stats_by_item_count(ops.filter_min_total(hand, 200)).collect()}
    assert rows[2].sum_total == pytest.approx(1300.0) and rows[2].avg_total == pytest.approx(650.0)
    assert rows[4].min_total == 200.0 and rows[4].max_total == 800.0
    assert rows[9].sum_total == pytest.approx(2599.99) and rows[9].avg_total == pytest.approx(2599.99 / 3)
    assert rows[None].sum_total == 650.0
    ordered = [r.num_items for r in ops.total_stats_by_item_count(ops.filter_min_total(hand, 200)).collect()]
    assert ordered == [None, 2, 3, 4, 5, 9]


def test_profile_agrees_with_rule_for_other_thresholds(hand):
    for low, high, factor in [(200, 600, 5), (100, 400, 3), (300, 800, 8), (650, 200, 1)]:
        rule = {r.cust_id for r in ops.select_customers(hand, low, high, factor).collect()}
        profile = {r.cust_id for r in ops.customer_spend_profile(hand, low, high, factor).collect() if r.selected}
        joined = {
            r.cust_id
            for r in ops.customers_below_ratio(
                ops.transactions_per_customer(ops.filter_min_total(hand, high)),
                ops.items_per_customer(ops.filter_min_total(hand, low)),
                factor,
            ).collect()
        }
        assert rule == profile == joined, (low, high, factor)


def test_outer_rule_includes_customers_without_high(hand):
    rows = {r.cust_id: (r.trans_count, r.item_count) for r in ops.customers_below_ratio_outer(hand).collect()}
    assert rows == {1: (1, 6), 3: (0, 9), 6: (2, 18)}


def test_duplicates_and_distinct(hand):
    dups = {r.trans_id: (r.rows, r.versions, r.customers) for r in quality.duplicate_transactions(hand).collect()}
    assert dups == {9: (2, 1, 1)}
    assert quality.distinct_transactions(hand).count() == len(HAND) - 1


def test_nan_rows_compare_equal_in_distinct(spark):
    rows = [(1, 1, float("nan"), 1, "x"), (1, 1, float("nan"), 1, "x"), (1, 1, None, 1, "x"), (1, 1, None, 1, "x")]
    df = spark.createDataFrame(rows, SCHEMA)
    assert quality.distinct_transactions(df).count() == 2
    assert [tuple(r)[1:] for r in quality.duplicate_transactions(df).collect()] == [(4, 2, 1)]


def test_decimal_sums_do_not_depend_on_partitioning(spark, sf001):
    tx = spark.read.parquet(f"{sf001}/purchases.parquet")
    a = ops.total_stats_by_item_count(ops.filter_min_total(tx, 200), decimal_scale=2).collect()
    b = ops.total_stats_by_item_count(ops.filter_min_total(tx.repartition(13, "trans_id"), 200), decimal_scale=2)
    assert a == b.collect()


def test_decimal_sums_refuse_totals_they_cannot_hold(spark):
    df = spark.createDataFrame([(1, 1, 1e20, 1, "x"), (2, 1, 300.0, 1, "y")], SCHEMA)
    with pytest.raises(Exception, match="out of decimal range"):
        ops.total_stats_by_item_count(df, decimal_scale=2).collect()


CASES = [
    (jobs.filter_min_total, sql.PURCHASES_AT_LEAST_200, False),
    (jobs.filter_min_total_600, sql.PURCHASES_AT_LEAST_600, False),
    (jobs.total_stats_by_item_count, sql.SPEND_STATS_PER_BASKET_SIZE, True),
    (jobs.total_stats_by_item_count_decimal, sql.CENT_EXACT_SPEND_STATS_PER_BASKET_SIZE, True),
    (jobs.items_per_customer, sql.ITEMS_PER_CUSTOMER_AT_200, True),
    (jobs.transactions_per_customer, sql.PURCHASES_PER_CUSTOMER_AT_600, True),
    (jobs.customers_below_ratio, sql.CUSTOMERS_SELECTED_BY_RATIO, False),
    (jobs.customers_below_ratio_outer, sql.CUSTOMERS_SELECTED_BY_RATIO_WITH_ZERO_HIGH, False),
    (jobs.customer_spend_profile, sql.CUSTOMER_SPEND_PROFILES, False),
    (jobs.customers_without_high_purchases, sql.CUSTOMERS_WITHOUT_PURCHASES_AT_600, False),
    (jobs.selection_threshold_sweep, sql.SELECTED_CUSTOMERS_PER_THRESHOLDS, False),
    (jobs.basket_stats_selected_customers, sql.SPEND_STATS_OF_SELECTED_CUSTOMERS, False),
    (jobs.high_spend_per_customer, sql.HIGH_SPEND_PER_CUSTOMER, False),
    (jobs.preview_high_value_purchases, sql.FIRST_20_PURCHASES_AT_200, True),
    (jobs.duplicate_transactions, sql.REPEATED_TRANSACTION_IDS, False),
    (jobs.distinct_transactions, sql.DISTINCT_PURCHASE_ROWS, False),
    (jobs.top_customers_by_rows, sql.TEN_CUSTOMERS_WITH_MOST_ROWS, True),
    (jobs.spend_by_basket_regression, sql.TOTAL_OVER_BASKET_SIZE_LINE, False),
    (jobs.sql_over_views, sql.CUSTOMERS_SELECTED_BY_RATIO, False),
]


@pytest.mark.parametrize("job,reference,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, reference, ordered):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), reference, data_dir, ordered=ordered, rel=1e-9)
