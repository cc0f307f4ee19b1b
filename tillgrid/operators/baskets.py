"""Which descriptions the same customers buy, compared with what chance would give.

A pair can only be common if both its descriptions are. Rare descriptions leave
first, so a customer's list holds common ones only, each once. Their number is
bounded by the share asked for, not by how many rows the customer has: with a
share of 1% and ten different descriptions per customer there are at most 1,000.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def plain_description(description: Column) -> Column:
    """Lower case, without outer white space, each inner run of it one space."""
    return F.trim(F.regexp_replace(F.lower(description), r"[ \t\r\n]+", " "))


def bought_together(tx: DataFrame, min_percent: int = 1) -> DataFrame:
    """Pairs of descriptions that at least ``min_percent`` percent of the customers bought both of.

    Columns: description_a, description_b (in code point order), customers,
    customers_a, customers_b and lift, the number of common customers over the
    number expected if the two were bought independently. Each customer counts
    once. Rows without a customer or a description are left out.
    """
    bought = (
        tx.select("cust_id", plain_description(F.col("description")).alias("description"))
        .where(F.col("cust_id").isNotNull() & (F.col("description") != ""))
        .distinct()
    )
    everyone = bought.agg(F.count_distinct("cust_id")).scalar()
    enough = lambda customers: customers * 100 >= everyone * min_percent
    common = bought.groupBy("description").agg(F.count(F.lit(1)).alias("customers")).where(enough(F.col("customers")))

    lists = (
        bought.join(common.select("description"), "description", "left_semi")
        .groupBy("cust_id")
        .agg(F.array_sort(F.collect_list("description")).alias("items"))
    )
    firsts = lists.select("items", F.posexplode("items").alias("place", "description_a"))
    rest = F.slice("items", F.col("place") + 2, F.size("items"))
    pairs = firsts.select("description_a", F.explode(rest).alias("description_b"))
    pairs = pairs.groupBy("description_a", "description_b").agg(F.count(F.lit(1)).alias("customers"))

    side = lambda s: common.select(F.col("description").alias(f"description_{s}"), F.col("customers").alias(f"customers_{s}"))
    counted = pairs.where(enough(F.col("customers"))).join(side("a"), "description_a").join(side("b"), "description_b")
    lift = (F.col("customers") * everyone).cast("double") / (F.col("customers_a") * F.col("customers_b"))
    return counted.select("description_a", "description_b", "customers", "customers_a", "customers_b", lift.alias("lift"))
