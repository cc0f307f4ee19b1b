"""Approximate answers and samples for quick exploration of large tables.

Distinct counts use the Apache DataSketches HLL sketch (``hll_sketch_agg``,
about 0.8% standard error at ``lg_k=14``) and quantiles the Greenwald-Khanna
sketch behind ``percentile_approx``. Both are mergeable partial aggregates with
a small fixed-size buffer, so they cost one scan and a tiny shuffle whatever the
skew; HLL sketches can also be stored per period and merged later with
``hll_union_agg``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillgrid.functions.grid import DEFAULT_GRID, Grid
from tillgrid.operators.cells import cell_populations
from tillgrid.operators.purchases import LOW, passes


def distinct_estimate(values: Column, lg_k: int = 14) -> Column:
    """Estimated number of distinct non-NULL values, as a double."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(values, lg_k)).cast("double")


def approx_distinct_customers(tx: DataFrame, low: float = LOW, lg_k: int = 14) -> DataFrame:
    """One row: estimated distinct non-NULL customers overall (all_customers) and among rows passing low."""
    return tx.agg(
        distinct_estimate(F.col("cust_id"), lg_k).alias("all_customers"),
        distinct_estimate(F.when(passes(low), F.col("cust_id")), lg_k).alias("customers_200"),
    )


def approx_distinct_points(points: DataFrame, grid: Grid = DEFAULT_GRID, lg_k: int = 14) -> DataFrame:
    """One row: estimated number of distinct in-grid (x, y) positions.

    A position is sketched as the 64-bit value x * 2^32 + (y as unsigned 32 bits), one-to-one for int pairs.
    """
    inside = points.where(grid.inside(F.col("x"), F.col("y")))
    position = F.shiftleft(F.col("x").cast("long"), 32).bitwiseOR(F.col("y").cast("long").bitwiseAND(0xFFFFFFFF))
    return inside.agg(distinct_estimate(position, lg_k).alias("distinct_points"))


def approx_total_quantiles(
    tx: DataFrame,
    quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
    names: tuple[str, ...] = ("p50", "p90", "p99"),
    accuracy: int = 100_000,
) -> DataFrame:
    """Per num_items: approximate quantiles of total over rows with non-NULL num_items and a real total.

    ``accuracy`` bounds the rank error to 1/accuracy of each group's size.
    """
    rows = tx.where(F.col("num_items").isNotNull() & F.col("total").isNotNull() & ~F.isnan("total"))
    q = F.percentile_approx("total", list(quantiles), accuracy)
    return rows.groupBy("num_items").agg(q.alias("_q")).select(
        "num_items", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)]
    )


def heavy_cells(points: DataFrame, grid: Grid = DEFAULT_GRID, fraction: float = 0.01) -> DataFrame:
    """cell_id, population_estimate of every cell holding at least ``fraction`` of the in-grid points.

    The cell key space is bounded by the grid, so exact per-cell counts (partial
    aggregation before a shuffle of at most one row per cell and task) cost no
    more than a sketch would; the reported estimates are therefore exact.
    """
    pops = cell_populations(points, grid)
    n = pops.agg(F.sum("population")).scalar()
    return pops.where(F.col("population") >= F.lit(fraction) * n).select(
        "cell_id", F.col("population").cast("double").alias("population_estimate")
    )


def sample_rows(df: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Each row kept independently with probability ``fraction`` (Bernoulli sampling per partition).

    The seed makes reruns over the same input and partitioning return the same rows.
    """
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def daily_customer_sketches(parsed_lines: DataFrame, lg_k: int = 14) -> DataFrame:
    """(day, sketch) of every UTC day with valid purchase lines; a sketch stands for the different customers of its day.

    Sketches of the same day from different lines add up, so new lines only add rows for their own days.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86_400).cast("int")).alias("day")
    return parsed_lines.where("is_valid").groupBy(day).agg(F.hll_sketch_agg("cust_id", lg_k).alias("sketch"))


def distinct_by_day_range(sketches: DataFrame) -> DataFrame:
    """from_day, to_day and the estimated number of different ``customers``, for every two days of ``sketches`` in order.

    Sketches are united over 1, 2, 4, ... days with lines in a row. Any range is two of these that may overlap, as
    a customer counts once however many of the united sketches have them; so no range is added up day by day.
    """
    days = sketches.groupBy("day").agg(F.hll_union_agg("sketch").alias("sketch"))
    number = F.row_number().over(Window.orderBy("day")) - 1  # one row per day
    spans = days.select("day", number.alias("start"), F.lit(0).alias("level"), "sketch").checkpoint()
    numbered, count, level, every = spans.select("day", "start"), spans.count(), 0, spans.drop("day")
    while 2 ** (level + 1) <= count:
        last = every.where(F.col("level") == level)
        later = last.select((F.col("start") - 2**level).alias("start"), F.col("sketch").alias("later"))
        wider = last.join(later, "start").select("start", F.lit(level + 1).alias("level"), F.hll_union("sketch", "later").alias("sketch"))
        every, level = every.unionByName(wider).checkpoint(), level + 1
    ranges = numbered.select(F.col("day").alias("from_day"), "start", F.explode(F.sequence("start", F.lit(max(count - 1, 0)))).alias("end"))
    ranges = ranges.withColumn("level", F.floor(F.log2(F.col("end") - F.col("start") + 1)).cast("int"))
    second = every.select(F.col("start").alias("second"), "level", F.col("sketch").alias("other"))
    joined = ranges.withColumn("second", F.col("end") + 1 - F.pow(F.lit(2), F.col("level")).cast("int"))
    joined = joined.join(every, ["start", "level"]).join(second, ["second", "level"])
    last_day = numbered.select(F.col("day").alias("to_day"), F.col("start").alias("end"))
    return joined.join(last_day, "end").select("from_day", "to_day", F.hll_sketch_estimate(F.hll_union("sketch", "other")).cast("double").alias("customers"))
