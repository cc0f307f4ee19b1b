"""Jobs over the typed purchase table ``<data_dir>/purchases.parquet``.

Each function reads the table and returns a lazy DataFrame; the thresholds are
the report's: 200 (low), 600 (high) and the factor 5.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgrid.operators import baskets, estimates, models, quality
from tillgrid.operators import purchases as ops
from tillgrid.sources.tables import read_purchases
from tillgrid.sources.views import sql_over_views as _sql_over_views


def filter_min_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases with total >= 200, all columns, repeats kept."""
    return ops.filter_min_total(read_purchases(spark, data_dir), ops.LOW)


def filter_min_total_600(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases with total >= 600, all columns, repeats kept."""
    return ops.filter_min_total(read_purchases(spark, data_dir), ops.HIGH)


def total_stats_by_item_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, mean, min and max of total per basket size over purchases of 200 or more."""
    tx = read_purchases(spark, data_dir)
    return ops.total_stats_by_item_count(ops.filter_min_total(tx, ops.LOW))


def total_stats_by_item_count_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """As total_stats_by_item_count, with cent-exact decimal sums independent of partitioning."""
    tx = read_purchases(spark, data_dir)
    return ops.total_stats_by_item_count(ops.filter_min_total(tx, ops.LOW), decimal_scale=2)


def items_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, the sum of basket sizes over purchases of 200 or more."""
    tx = read_purchases(spark, data_dir)
    return ops.items_per_customer(ops.filter_min_total(tx, ops.LOW))


def transactions_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, the number of purchases of 600 or more."""
    tx = read_purchases(spark, data_dir)
    return ops.transactions_per_customer(ops.filter_min_total(tx, ops.HIGH))


def customers_below_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with a purchase of 600 or more whose such purchases times 5 are fewer than
    the items they bought in purchases of 200 or more."""
    return ops.select_customers(read_purchases(spark, data_dir))


def customers_below_ratio_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ratio rule where customers without a purchase of 600 or more count zero of them."""
    return ops.customers_below_ratio_outer(read_purchases(spark, data_dir))


def customer_spend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer with both threshold aggregates and the selection flag."""
    return ops.customer_spend_profile(read_purchases(spark, data_dir))


def customers_without_high_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers buying at 200 or more but never at 600 or more."""
    return ops.customers_without_high_purchases(read_purchases(spark, data_dir))


def selection_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected-customer counts for low in 100..400, high in 400..800 and factors 3, 5, 8."""
    return ops.selection_threshold_sweep(read_purchases(spark, data_dir))


def basket_stats_selected_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend statistics per basket size over the selected customers' purchases of 200 or more."""
    return ops.basket_stats_selected_customers(read_purchases(spark, data_dir))


def high_spend_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, the number and summed amount of purchases of 600 or more."""
    return ops.high_spend_per_customer(read_purchases(spark, data_dir))


def preview_high_value_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 purchases of 200 or more in the total order of all five columns."""
    return ops.preview(ops.filter_min_total(read_purchases(spark, data_dir), ops.LOW), 20)


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids on more than one row, with row, version and customer counts."""
    return quality.duplicate_transactions(read_purchases(spark, data_dir))


def distinct_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases with exact repeated rows removed."""
    return quality.distinct_transactions(read_purchases(spark, data_dir))


def top_customers_by_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten customers with the most rows and their share of all rows."""
    return quality.top_customers_by_rows(read_purchases(spark, data_dir), 10)


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers, overall and among purchases of 200 or more."""
    return estimates.approx_distinct_customers(read_purchases(spark, data_dir))


def approx_total_quantiles_by_item_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of total per basket size."""
    return estimates.approx_total_quantiles(read_purchases(spark, data_dir))


def sample_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible one-percent Bernoulli sample of purchase rows."""
    return estimates.sample_rows(read_purchases(spark, data_dir), 0.01, seed=17)


def spend_by_basket_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of total over basket size, purchases of 200 or more."""
    tx = ops.filter_min_total(read_purchases(spark, data_dir), ops.LOW)
    return models.linear_fit(tx, "num_items", "total")


# The ratio rule in one aggregate over the purchases of 200 or more.
SELECTION_OVER_VIEWS = """
SELECT cust_id
FROM purchases_200
WHERE cust_id IS NOT NULL
GROUP BY cust_id
HAVING count_if(total >= 600) > 0
   AND sum(num_items) > 5 * count_if(total >= 600)
"""


def sql_over_views(spark: SparkSession, data_dir: str, sql: str = SELECTION_OVER_VIEWS) -> DataFrame:
    """Names purchases and the report's intermediate results, then answers ``sql`` over them.

    Views: purchases, purchases_200, purchases_600, items_per_customer,
    transactions_per_customer. The default statement selects the customers of
    the ratio rule.
    """
    tx = read_purchases(spark, data_dir)
    at_low = ops.filter_min_total(tx, ops.LOW)
    at_high = ops.filter_min_total(tx, ops.HIGH)
    return _sql_over_views(
        spark,
        sql,
        purchases=tx,
        purchases_200=at_low,
        purchases_600=at_high,
        items_per_customer=ops.items_per_customer(at_low),
        transactions_per_customer=ops.transactions_per_customer(at_high).where(F.col("cust_id").isNotNull()),
    )


def descriptions_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of descriptions that at least 1% of the customers bought both of, with their lift over chance."""
    return baskets.bought_together(read_purchases(spark, data_dir))
