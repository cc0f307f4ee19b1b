"""Data-quality views of the purchase table: repeated rows, reused ids and skew.

Row equality is Spark's grouping equality: NULL equals NULL, NaN equals NaN and
strings compare byte for byte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgrid.sources.tables import PURCHASE_FIELDS


def distinct_transactions(tx: DataFrame) -> DataFrame:
    """One row per distinct row over all five columns (hash aggregate, partial before the shuffle)."""
    return tx.select(*PURCHASE_FIELDS).distinct()


def duplicate_transactions(tx: DataFrame) -> DataFrame:
    """Per trans_id on two or more rows: rows, versions (distinct rows) and customers.

    Three steps keep wide rows out of most of the work. The ids occurring more
    than once come from an aggregate over trans_id alone (eight bytes per row
    reach the shuffle). Only rows with such an id are kept, by a left semi join
    that adaptive execution broadcasts when the measured id set is small and
    runs as a shuffle join otherwise. Those rows are grouped by all five
    columns, which collapses exact repeats before the shuffle, and the per-id
    totals come from that much smaller table.
    """
    repeated = (
        tx.groupBy("trans_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= 2)
        .select("trans_id")
    )
    candidates = tx.select(*PURCHASE_FIELDS).join(repeated, "trans_id", "left_semi")
    versions = candidates.groupBy(*PURCHASE_FIELDS).agg(F.count(F.lit(1)).alias("_rows"))
    return versions.groupBy("trans_id").agg(
        F.sum("_rows").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("cust_id").alias("customers"),
    )


def top_customers_by_rows(tx: DataFrame, n: int = 10) -> DataFrame:
    """The n non-NULL customers with the most rows: cust_id, rows, share of all rows.

    The divisor counts every row, NULL customers included; it is a scalar
    subquery over the same scan.
    """
    all_rows = tx.agg(F.count(F.lit(1))).scalar()
    per_customer = (
        tx.where(F.col("cust_id").isNotNull())
        .groupBy("cust_id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    top = per_customer.orderBy(F.desc("rows"), F.asc("cust_id")).limit(n)
    return top.select("cust_id", "rows", (F.col("rows") / all_rows).alias("share"))
