"""Purchase analytics: threshold filters, spend statistics and per-customer rules.

A row *passes* a threshold ``t`` when ``total >= t``. NULL and NaN totals never
pass (Spark orders NaN above every number, so the NaN test is explicit).
Repeated rows all count.

The customer rule compares two per-customer aggregates: ``item_count``, the sum
of basket sizes over rows passing ``low`` (200), and ``trans_count``, the number
of rows passing ``high`` (600). A customer is selected when it has a row passing
``high`` and ``trans_count * factor < item_count`` (factor 5, strict).

Every per-customer result is one ``groupBy(cust_id)`` with conditional
aggregates over rows passing ``min(low, high)``: one scan and one shuffle, with
partial aggregation before the shuffle so a customer holding a large share of
the rows costs no more than any other.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillgrid.operators.reports import first_rows, sort_report
from tillgrid.sources.tables import PURCHASE_FIELDS

LOW = 200
HIGH = 600
FACTOR = 5


def passes(t: float, total: str | Column = "total") -> Column:
    """True when the total is at least ``t``; false for NaN and NULL (unknown) for NULL totals.

    Filters and conditional aggregates treat NULL as not passing. The plain
    comparison is kept outermost so Parquet scans can use it to skip row groups.
    """
    total = F.col(total) if isinstance(total, str) else total
    return (total >= F.lit(t)) & ~F.isnan(total)


def filter_min_total(tx: DataFrame, min_total: float = LOW) -> DataFrame:
    """Whole rows whose total is at least ``min_total``, repeats kept."""
    return tx.where(passes(min_total))


def total_stats_by_item_count(tx: DataFrame, decimal_scale: int | None = None) -> DataFrame:
    """Per num_items: sum_total, avg_total, min_total, max_total, ordered by num_items (NULL first).

    Feed it the rows of interest (the purchase report uses rows passing 200).
    Sums of doubles depend on the order rows are added in. With ``decimal_scale``
    each total is rounded half away from zero to that many places and summed as
    an exact ``decimal(18, scale)``, so the sum is the same under any
    partitioning; the mean is that sum in its smallest units over the row count
    in as many, so that it is rounded only once. A total the decimal
    cannot hold (or an infinite one) fails the job.
    """
    total = F.col("total")
    if decimal_scale is None:
        sum_total = F.sum(total)
        avg_total = F.avg(total)
    else:
        cents = F.round(total, decimal_scale).try_cast(f"decimal(18,{decimal_scale})")
        # a total the decimal cannot hold fails the job instead of silently leaving the sum
        too_big = F.raise_error(F.concat(F.lit("total out of decimal range: "), total.cast("string")))
        exact = F.when(cents.isNull() & total.isNotNull(), too_big).otherwise(cents)
        sum_total = F.sum(exact).cast(f"decimal(18,{decimal_scale})")
        units = 10**decimal_scale
        avg_total = (F.sum(exact) * units).cast("double") / (units * F.count(F.lit(1)))
    stats = tx.groupBy("num_items").agg(
        sum_total.alias("sum_total"),
        avg_total.alias("avg_total"),
        F.min(total).alias("min_total"),
        F.max(total).alias("max_total"),
    )
    return sort_report(stats, ["num_items"])


def items_per_customer(tx: DataFrame) -> DataFrame:
    """Per cust_id (NULL is a group): item_count, the sum of num_items, ordered by cust_id."""
    return sort_report(tx.groupBy("cust_id").agg(F.sum("num_items").alias("item_count")), ["cust_id"])


def transactions_per_customer(tx: DataFrame) -> DataFrame:
    """Per cust_id (NULL is a group): trans_count, the number of rows, ordered by cust_id."""
    return sort_report(tx.groupBy("cust_id").agg(F.count(F.lit(1)).alias("trans_count")), ["cust_id"])


def high_spend_per_customer(tx: DataFrame, high: float = HIGH) -> DataFrame:
    """Per cust_id over rows passing ``high``: trans_count and spend_600 (sum of total)."""
    return (
        filter_min_total(tx, high)
        .groupBy("cust_id")
        .agg(F.count(F.lit(1)).alias("trans_count"), F.sum("total").alias("spend_600"))
    )


def customers_below_ratio(counts: DataFrame, items: DataFrame, factor: int = FACTOR) -> DataFrame:
    """Join form of the rule, for callers already holding both aggregates.

    ``counts`` has (cust_id, trans_count) and ``items`` has (cust_id, item_count).
    The join is inner, so customers missing from ``counts`` are never returned.
    """
    return (
        counts.where(F.col("cust_id").isNotNull())
        .join(items, "cust_id", "inner")
        .where(F.col("trans_count") * factor < F.col("item_count"))
        .select("cust_id")
    )


def customer_totals(tx: DataFrame, low: float = LOW, high: float = HIGH) -> DataFrame:
    """Per non-NULL cust_id with a row passing ``min(low, high)``: rows_low, item_count, trans_count.

    item_count sums the non-NULL num_items of rows passing ``low`` (NULL when
    there are none); trans_count counts rows passing ``high``.
    """
    at_low = passes(low)
    at_high = passes(high)
    return (
        tx.where(F.col("cust_id").isNotNull() & passes(min(low, high)))
        .groupBy("cust_id")
        .agg(
            F.count_if(at_low).alias("rows_low"),
            F.sum(F.when(at_low, F.col("num_items"))).alias("item_count"),
            F.count_if(at_high).alias("trans_count"),
        )
    )


def selected(trans_count: Column, item_count: Column, factor: int = FACTOR) -> Column:
    """The ratio rule on aggregate columns: a row passing high and trans_count*factor < item_count."""
    rule = (trans_count > 0) & (trans_count * F.lit(factor) < item_count)
    return F.coalesce(rule, F.lit(False))


def select_customers(tx: DataFrame, low: float = LOW, high: float = HIGH, factor: int = FACTOR) -> DataFrame:
    """cust_id of every customer the ratio rule selects, in one scan and one shuffle."""
    totals = customer_totals(tx, low, high)
    return totals.where(selected(F.col("trans_count"), F.col("item_count"), factor)).select("cust_id")


def selection_changes(tx: DataFrame, feed: DataFrame, low: float = LOW, high: float = HIGH, factor: int = FACTOR) -> DataFrame:
    """Customers selected only before or only after ``feed`` replaces the rows of ``tx`` with the same trans_id.

    ``feed`` holds one row per trans_id. Columns: cust_id, selected_after, and
    trans_count and item_count (0 if none) before and after. Every row is marked
    with the states it belongs to, so one aggregate gives both.
    """
    fields = ["cust_id", "total", "num_items"]
    counted = F.col("cust_id").isNotNull() & passes(min(low, high))
    replaced = feed.select("trans_id", F.lit(True).alias("replaced"))
    old = tx.where(counted).join(replaced, "trans_id", "left")
    old = old.select(*fields, F.lit(True).alias("before"), F.col("replaced").isNull().alias("after"))
    new = feed.where(counted).select(*fields, F.lit(False).alias("before"), F.lit(True).alias("after"))
    figures = []
    for state in ("before", "after"):
        items = F.sum(F.when(F.col(state) & passes(low), F.col("num_items")))
        figures += [
            F.count_if(F.col(state) & passes(high)).alias(f"trans_count_{state}"),
            F.coalesce(items, F.lit(0).cast("long")).alias(f"item_count_{state}"),
        ]
    totals = old.unionByName(new).groupBy("cust_id").agg(*figures)
    chosen = {s: selected(F.col(f"trans_count_{s}"), F.col(f"item_count_{s}"), factor) for s in ("before", "after")}
    return totals.where(chosen["before"] != chosen["after"]).select(
        "cust_id", chosen["after"].alias("selected_after"),
        "trans_count_before", "item_count_before", "trans_count_after", "item_count_after",
    )


def customers_below_ratio_outer(
    tx: DataFrame, low: float = LOW, high: float = HIGH, factor: int = FACTOR
) -> DataFrame:
    """Like the rule, but customers without a row passing high count zero such rows.

    Per non-NULL cust_id with a row passing ``low``: cust_id, trans_count,
    item_count (0 when all num_items are NULL); returned when
    ``trans_count * factor < item_count``.
    """
    totals = customer_totals(tx, low, high).where(F.col("rows_low") > 0)
    item_count = F.coalesce(F.col("item_count"), F.lit(0).cast("long"))
    return totals.select(
        "cust_id", "trans_count", item_count.alias("item_count")
    ).where(F.col("trans_count") * factor < F.col("item_count"))


def customer_spend_profile(
    tx: DataFrame, low: float = LOW, high: float = HIGH, factor: int = FACTOR
) -> DataFrame:
    """One row per non-NULL cust_id: rows, rows_200, item_count, trans_count, selected.

    rows counts all the customer's rows; item_count is 0 when no row passes low.
    """
    at_low = passes(low)
    item_count = F.coalesce(F.sum(F.when(at_low, F.col("num_items"))), F.lit(0).cast("long"))
    trans_count = F.count_if(passes(high))
    profile = (
        tx.where(F.col("cust_id").isNotNull())
        .groupBy("cust_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(at_low).alias("rows_200"),
            item_count.alias("item_count"),
            trans_count.alias("trans_count"),
        )
    )
    return profile.withColumn("selected", selected(F.col("trans_count"), F.col("item_count"), factor))


def customers_without_high_purchases(tx: DataFrame, low: float = LOW, high: float = HIGH) -> DataFrame:
    """Per non-NULL cust_id with a row passing low and none passing high: cust_id, item_count."""
    totals = customer_totals(tx, low, high)
    return totals.where((F.col("rows_low") > 0) & (F.col("trans_count") == 0)).select("cust_id", "item_count")


def selection_threshold_sweep(
    tx: DataFrame,
    lows: tuple[int, ...] = (100, 200, 300, 400),
    highs: tuple[int, ...] = (400, 600, 800),
    factors: tuple[int, ...] = (3, 5, 8),
) -> DataFrame:
    """Number of customers the rule selects for every (low, high, factor): one row each.

    One pass groups by customer and computes the item sums for every low and the
    row counts for every high at once; a second, global aggregate over the
    per-customer rows counts selections for all combinations, and ``stack``
    turns that one row into one row per combination.
    """
    floor = min(min(lows), min(highs))
    per_customer = (
        tx.where(F.col("cust_id").isNotNull() & passes(floor))
        .groupBy("cust_id")
        .agg(
            *[F.sum(F.when(passes(lo), F.col("num_items"))).alias(f"items_{lo}") for lo in lows],
            *[F.count_if(passes(hi)).alias(f"rows_{hi}") for hi in highs],
        )
    )
    combos = [(lo, hi, fa) for lo in lows for hi in highs for fa in factors]
    counts = per_customer.agg(
        *[
            F.count_if(selected(F.col(f"rows_{hi}"), F.col(f"items_{lo}"), fa)).alias(f"n_{lo}_{hi}_{fa}")
            for lo, hi, fa in combos
        ]
    )
    stack_args = ", ".join(f"{lo}, {hi}, {fa}, n_{lo}_{hi}_{fa}" for lo, hi, fa in combos)
    return counts.selectExpr(
        f"stack({len(combos)}, {stack_args}) AS (low, high, factor, selected_customers)"
    ).select(
        F.col("low").cast("int"),
        F.col("high").cast("int"),
        F.col("factor").cast("int"),
        F.col("selected_customers").cast("long"),
    )


def basket_stats_selected_customers(
    tx: DataFrame, low: float = LOW, high: float = HIGH, factor: int = FACTOR
) -> DataFrame:
    """Spend statistics per num_items over rows passing low of the customers the rule selects.

    Rows are first reduced to one partial row per (customer, basket size),
    aggregated partially before the shuffle. The rule's per-customer totals are
    window sums over those partial rows (a customer's window holds one row per
    basket size it bought, however many purchases it made), and the final
    statistics roll the kept partial rows up by basket size: one scan, and only
    pre-aggregated rows are shuffled.
    """
    partial = (
        tx.where(F.col("cust_id").isNotNull() & passes(min(low, high)))
        .groupBy("cust_id", "num_items")
        .agg(
            F.count_if(passes(low)).alias("rows"),
            F.sum(F.when(passes(low), F.col("total"))).alias("sum_total"),
            F.min(F.when(passes(low), F.col("total"))).alias("min_total"),
            F.max(F.when(passes(low), F.col("total"))).alias("max_total"),
            F.count_if(passes(high)).alias("rows_high"),
        )
    )
    customer = Window.partitionBy("cust_id")
    item_count = F.sum(F.when(F.col("rows") > 0, F.col("num_items") * F.col("rows"))).over(customer)
    trans_count = F.sum("rows_high").over(customer)
    kept = (
        partial.withColumn("_selected", selected(trans_count, item_count, factor))
        .where(F.col("_selected") & (F.col("rows") > 0))
    )
    return kept.groupBy("num_items").agg(
        F.sum("rows").alias("rows"),
        F.sum("sum_total").alias("sum_total"),
        (F.sum("sum_total") / F.sum("rows")).alias("avg_total"),
        F.min("min_total").alias("min_total"),
        F.max("max_total").alias("max_total"),
    )


def preview(tx: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows in the total order of all five columns, ascending, NULL first."""
    return first_rows(tx.select(*PURCHASE_FIELDS), n, by=PURCHASE_FIELDS)


class TransactionReport(NamedTuple):
    """The six results of the purchase report, as lazy DataFrames."""

    at_least_low: DataFrame
    stats_by_item_count: DataFrame
    items_per_customer: DataFrame
    at_least_high: DataFrame
    transactions_per_customer: DataFrame
    selected_customers: DataFrame


def transaction_report(
    tx: DataFrame, low: float = LOW, high: float = HIGH, factor: int = FACTOR
) -> TransactionReport:
    """All results of the purchase report.

    The selected customers are computed in one pass (see ``select_customers``)
    rather than by joining the two per-customer aggregates, which would scan and
    shuffle the rows twice.
    """
    at_low = filter_min_total(tx, low)
    at_high = filter_min_total(tx, high)
    return TransactionReport(
        at_least_low=at_low,
        stats_by_item_count=total_stats_by_item_count(at_low),
        items_per_customer=items_per_customer(at_low),
        at_least_high=at_high,
        transactions_per_customer=transactions_per_customer(at_high),
        selected_customers=select_customers(tx, low, high, factor),
    )
