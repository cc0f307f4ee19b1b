"""Jobs over arrival times of the raw line feeds: daily views, delivery gaps and late lines.

Each looks at when lines arrived (received_at, in UTC) rather than only at
what they contain: how the ratio rule and the density of cells evolve day by
day, where a landed file stalled, and which lines came in late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillgrid.functions.grid import DEFAULT_GRID, Grid
from tillgrid.operators import cells
from tillgrid.operators import purchases as ops
from tillgrid.operators.sequences import max_before
from tillgrid.sources.lines import parse_point_lines, parse_purchase_lines, valid_points, valid_purchases
from tillgrid.sources.tables import read_point_lines, read_purchase_lines


def daily_cell_density(lines: DataFrame, grid: Grid = DEFAULT_GRID, neighbors: str = "occupied") -> DataFrame:
    """Per UTC day of arrival and occupied cell: day_start, cell_id, population, density.

    Points are counted per (day, cell) with partial aggregation, and each day's
    cells are compared only with that day's neighbours. Every step after the
    first aggregate holds at most one row per day and grid cell.
    """
    pts = valid_points(parse_point_lines(lines), keep=("line_id", "received_at"))
    day = F.window("received_at", "1 day").start.alias("day_start")
    pops = (
        pts.where(grid.inside(F.col("x"), F.col("y")))
        .groupBy(day, grid.cell_id(grid.col_of(F.col("x")), grid.row_of(F.col("y"))).alias("cell_id"))
        .agg(F.count(F.lit(1)).alias("population"))
    )
    return cells.relative_density(pops, grid, neighbors, by=["day_start"])


def cell_density_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative density of each occupied cell within each day of arrival of the point feed,
    to watch clusters form and move."""
    return daily_cell_density(read_point_lines(spark, data_dir))


def cell_density_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per occupied cell and day of arrival: density, the density on the cell's previous day
    with points, and the change, to flag cells whose clustering moves fast.

    The lag runs over each cell's days, so a window holds one row per day the
    cell received points.
    """
    daily = daily_cell_density(read_point_lines(spark, data_dir))
    by_day = Window.partitionBy("cell_id").orderBy("day_start")
    previous = F.lag("density").over(by_day)
    return daily.select(
        "day_start",
        "cell_id",
        "density",
        previous.alias("previous_density"),
        (F.col("density") - previous).alias("density_change"),
    )


def daily_customer_ratio(lines: DataFrame, low: float = ops.LOW, high: float = ops.HIGH,
                         factor: int = ops.FACTOR) -> DataFrame:
    """Per customer and UTC day of arrival with a valid line passing low: the day's item_count
    and trans_count, the running items_to_date and trans_to_date, and selected_to_date (the
    ratio rule on the running totals).

    Lines are first reduced to one row per (customer, day) with partial
    aggregation; the running totals are a window over those rows, so a
    customer's window holds one row per day it bought, however many lines.
    On each customer's last day, selected_to_date agrees with the transaction report.
    """
    tx = valid_purchases(parse_purchase_lines(lines), keep=("line_id", "received_at"))
    daily = (
        tx.where(ops.passes(min(low, high)))
        .groupBy("cust_id", F.window("received_at", "1 day").start.alias("day_start"))
        .agg(
            F.sum(F.when(ops.passes(low), F.col("num_items"))).alias("item_count"),
            F.count_if(ops.passes(high)).alias("trans_count"),
        )
    )
    to_date = Window.partitionBy("cust_id").orderBy("day_start").rowsBetween(Window.unboundedPreceding, 0)
    items = F.sum("item_count").over(to_date)
    trans = F.sum("trans_count").over(to_date)
    return daily.select(
        "cust_id",
        "day_start",
        "item_count",
        "trans_count",
        items.alias("items_to_date"),
        trans.alias("trans_to_date"),
        ops.selected(trans, items, factor).alias("selected_to_date"),
    )


def customer_ratio_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and day of arrival of the purchase feed: the day's and the running totals of
    the ratio rule, and whether the customer is selected to date."""
    return daily_customer_ratio(read_purchase_lines(spark, data_dir))


def customer_first_selection_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each customer the ratio rule selects on some day's running totals of the purchase feed:
    cust_id and first_selected_day, the first UTC day on which the rule held."""
    daily = daily_customer_ratio(read_purchase_lines(spark, data_dir))
    return daily.where(F.col("selected_to_date")).groupBy("cust_id").agg(
        F.min("day_start").alias("first_selected_day")
    )


def arrival_gaps(lines: DataFrame, gap_hours: int = 1) -> DataFrame:
    """Per landed file, every gap of more than ``gap_hours`` between consecutive arrivals.

    Columns: source_file, gap_start (last arrival before the gap), gap_end (first
    arrival after it), gap_seconds. Arrivals within one bucket of ``gap_hours``
    are less than ``gap_hours`` apart, so every longer gap lies between two
    consecutive non-empty buckets of a file. Lines are therefore reduced to the
    first and last arrival per (file, bucket), with partial aggregation, and the
    window that pairs consecutive buckets holds one row per bucket in which the
    file received lines, however many lines a file has.
    """
    width = f"{gap_hours} hours"
    buckets = lines.groupBy("source_file", F.window("received_at", width).start.alias("_bucket")).agg(
        F.min("received_at").alias("_first"), F.max("received_at").alias("_last")
    )
    in_file = Window.partitionBy("source_file").orderBy("_bucket")
    paired = buckets.select(
        "source_file",
        F.lag("_last").over(in_file).alias("gap_start"),
        F.col("_first").alias("gap_end"),
    )
    micros = F.unix_micros(F.col("gap_end")) - F.unix_micros(F.col("gap_start"))
    return paired.where(micros > gap_hours * 3_600_000_000).select(
        "source_file", "gap_start", "gap_end", (micros / 1_000_000).alias("gap_seconds")
    )


def feed_stall_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps of more than an hour between arrivals within each landed file of both feeds, to spot
    stalled or interrupted deliveries (feed is 'purchases' or 'points')."""
    purchases = arrival_gaps(read_purchase_lines(spark, data_dir)).select(F.lit("purchases").alias("feed"), "*")
    points = arrival_gaps(read_point_lines(spark, data_dir)).select(F.lit("points").alias("feed"), "*")
    return purchases.unionByName(points)


def late_lines(lines: DataFrame, late_hours: int = 1) -> DataFrame:
    """Lines stamped more than ``late_hours`` before the latest arrival among earlier line_ids
    of the same file: line_id, source_file, received_at, latest_before, late_seconds."""
    stamped = max_before(
        lines.select("line_id", "source_file", "received_at"), "source_file", "line_id", "received_at",
        "latest_before",
    )
    micros = F.unix_micros(F.col("latest_before")) - F.unix_micros(F.col("received_at"))
    return stamped.where(micros > late_hours * 3_600_000_000).select(
        "line_id", "source_file", "received_at", "latest_before", (micros / 1_000_000).alias("late_seconds")
    )


def late_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of both feeds that arrived more than an hour late relative to earlier lines of
    their file, to measure delayed delivery (feed is 'purchases' or 'points')."""
    purchases = late_lines(read_purchase_lines(spark, data_dir)).select(F.lit("purchases").alias("feed"), "*")
    points = late_lines(read_point_lines(spark, data_dir)).select(F.lit("points").alias("feed"), "*")
    return purchases.unionByName(points)


def customer_churn_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and UTC day with valid lines of 200 or more: the next such day and the days until then.

    A customer's last day has neither, so it shows when the customer was last seen.
    Lines are reduced to one row per customer and day before the days are put in order.
    """
    lines = valid_purchases(parse_purchase_lines(read_purchase_lines(spark, data_dir)), keep=("received_at",))
    day = F.window("received_at", "1 day").start
    days = lines.where(ops.passes(ops.LOW)).groupBy("cust_id", day.alias("start")).agg(F.count(F.lit(1)).alias("lines"))
    day = (F.unix_seconds("start") / 86400).cast("int")
    days = days.select("cust_id", F.date_from_unix_date(day).alias("day"))
    next_day = F.lead("day").over(Window.partitionBy("cust_id").orderBy("day"))
    return days.select("cust_id", "day", next_day.alias("next_day"), F.date_diff(next_day, "day").alias("gap_days"))
