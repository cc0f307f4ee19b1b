"""Jobs over the raw line feeds ``purchase_lines`` and ``point_lines``.

A feed row is one text line as it landed: line_id, source_file, received_at and
line. Lines are parsed with the strict rules of :mod:`tillgrid.sources.lines`;
malformed ones are kept aside with their line_id instead of failing the job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgrid.functions.grid import DEFAULT_GRID, Grid
from tillgrid.operators import cells
from tillgrid.operators import purchases as ops
from tillgrid.plans.workspace import new_run_dir
from tillgrid.sources import file_table
from tillgrid.sources.lines import (
    PURCHASE_FIELDS,
    malformed_lines,
    parse_point_lines,
    parse_purchase_lines,
    valid_points,
    valid_purchases,
)
from tillgrid.sources.tables import PURCHASES_SCHEMA, read_point_lines, read_purchase_lines, read_purchases, table_path


def written(frame: DataFrame, path: str) -> DataFrame:
    """``frame`` written to a new folder and read back."""
    frame.write.mode("errorifexists").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def run_purchase_report(lines: DataFrame, out_dir: str, low: float = ops.LOW, high: float = ops.HIGH,
                        factor: int = ops.FACTOR) -> ops.TransactionReport:
    """The whole purchase report from raw lines (a column ``line`` and any others).

    Lines are parsed once. ``out_dir`` receives the parsed lines, the malformed ones
    with all their columns, and the six results; they are returned as read back.
    """
    parsed = written(parse_purchase_lines(lines), f"{out_dir}/parsed")
    written(parsed.where(~F.col("is_valid")).select(*lines.columns), f"{out_dir}/malformed")
    report = ops.transaction_report(parsed.where("is_valid").select(*PURCHASE_FIELDS), low, high, factor)
    results = {name: written(frame, f"{out_dir}/{name}") for name, frame in report._asdict().items()}
    return ops.TransactionReport(**results)


def point_densities(lines: DataFrame, out_dir: str, grid: Grid = DEFAULT_GRID, neighbors: str = "occupied") -> DataFrame:
    """Density and neighbour figures of every occupied cell, from raw lines (a column ``line`` and any others).

    Lines are parsed once. ``out_dir`` receives the parsed lines, the malformed ones,
    the points outside the grid and the densities, which are returned as read back.
    """
    parsed = written(parse_point_lines(lines), f"{out_dir}/parsed")
    written(parsed.where(~F.col("is_valid")).select(*lines.columns), f"{out_dir}/malformed")
    pts = parsed.where("is_valid")
    outside = pts.where(~grid.contains(F.col("x"), F.col("y"))).drop("is_valid")
    written(outside, f"{out_dir}/outside")
    populations = cells.cell_populations(pts.select("x", "y"), grid)
    return written(cells.relative_density(populations, grid, neighbors, keep_stats=True), f"{out_dir}/densities")


def run_point_report(lines: DataFrame, out_dir: str, grid: Grid = DEFAULT_GRID, k: int = 50,
                     neighbors: str = "occupied") -> DataFrame:
    """The ``k`` densest cells in rank order, from raw lines; ``out_dir`` as for ``point_densities``."""
    densities = point_densities(lines, out_dir, grid, neighbors)
    return cells.top_dense_cells(densities.select("cell_id", "population", "density"), k)


def combined_results(report: ops.TransactionReport) -> DataFrame:
    """The six results in one table: column ``result`` names each, columns it lacks are NULL."""
    named = {
        "rows_200": report.at_least_low, "rows_600": report.at_least_high, "basket_stats": report.stats_by_item_count,
        "items_per_customer": report.items_per_customer, "rows_per_customer": report.transactions_per_customer,
        "selected": report.selected_customers,
    }
    frames = [frame.select(F.lit(name).alias("result"), "*") for name, frame in named.items()]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return together.select("result", *PURCHASE_FIELDS, "sum_total", "avg_total", "min_total", "max_total", "item_count", "trans_count")


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of all text files under ``path``, with the file each is from."""
    files = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path)
    return files.select(F.col("_metadata.file_path").alias("source_file"), F.col("value").alias("line"))


def purchase_report_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All results of the purchase report from a folder of text files, in one table."""
    return combined_results(run_purchase_report(text_lines(spark, data_dir), new_run_dir(spark, "purchase_report")))


def density_report_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 densest cells from a folder of text files of points."""
    return run_point_report(text_lines(spark, data_dir), new_run_dir(spark, "density_report"))


def ranked_densities_from_files(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Every occupied cell with its neighbour figures, density and rank, from a folder of text files of points.

    The run's folder also receives the ``k`` densest cells in rank order, as ``densest``.
    """
    out_dir = new_run_dir(spark, "density_report")
    densities = point_densities(text_lines(spark, data_dir), out_dir)
    ranked = written(cells.density_ranks(densities), f"{out_dir}/ranked")
    written(ranked.where(F.col("rank") <= k).coalesce(1).sortWithinPartitions("rank"), f"{out_dir}/densest")
    return ranked.select("cell_id", "population", "neighbor_count", "neighbor_sum", "density", "rank")


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed purchase rows of the valid purchase lines, with their line_id."""
    return valid_purchases(parse_purchase_lines(read_purchase_lines(spark, data_dir)))


def malformed_transaction_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchase lines that cannot be parsed: line_id, source_file, line."""
    return malformed_lines(parse_purchase_lines(read_purchase_lines(spark, data_dir)))


def read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer x, y of the valid point lines, with their line_id."""
    return valid_points(parse_point_lines(read_point_lines(spark, data_dir)))


def malformed_point_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The point lines that cannot be parsed: line_id, source_file, line."""
    return malformed_lines(parse_point_lines(read_point_lines(spark, data_dir)))


def transaction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw purchase lines to the customers selected by the ratio rule (cust_id)."""
    out_dir = new_run_dir(spark, "transaction_report")
    return run_purchase_report(read_purchase_lines(spark, data_dir), out_dir).selected_customers


def density_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw point lines to the 50 cells of highest relative density, in rank order."""
    return run_point_report(read_point_lines(spark, data_dir), new_run_dir(spark, "density_report"))


def file_audit(parsed: DataFrame, grid: Grid | None = None) -> DataFrame:
    """Per source_file: lines, valid_lines, malformed_lines, [out_of_grid_lines,]
    first_received_at, last_received_at. One aggregate over the parsed lines."""
    valid = F.col("is_valid")
    counts = [
        F.count(F.lit(1)).alias("lines"),
        F.count_if(valid).alias("valid_lines"),
        F.count_if(~valid).alias("malformed_lines"),
    ]
    if grid is not None:
        counts.append(F.count_if(valid & ~grid.contains(F.col("x"), F.col("y"))).alias("out_of_grid_lines"))
    return parsed.groupBy("source_file").agg(
        *counts,
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )


def transaction_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed purchase file: lines arrived, parsed and failed, first and last arrival."""
    return file_audit(parse_purchase_lines(read_purchase_lines(spark, data_dir)))


def point_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed point file: lines arrived, parsed, failed and outside the grid, first and last arrival."""
    return file_audit(parse_point_lines(read_point_lines(spark, data_dir)), DEFAULT_GRID)


def latest_purchases(parsed_lines: DataFrame) -> DataFrame:
    """One purchase per trans_id among the valid lines: that of the latest received_at,
    then the largest line_id (``max_by``, aggregated partially before the shuffle)."""
    latest = F.max_by(F.struct(*PURCHASE_FIELDS), F.struct("received_at", "line_id")).alias("_w")
    winners = parsed_lines.where(F.col("is_valid")).groupBy("trans_id").agg(latest)
    return winners.select(*[F.col(f"_w.{c}").alias(c) for c in PURCHASE_FIELDS])


def merge_purchases(purchases: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    """Upserts parsed purchase lines into a purchase table by trans_id.

    The latest valid line of a trans_id wins. Table rows whose trans_id has no valid line are kept
    unchanged, repeats included; every other id gets its winner's values.
    Merging the result again with the same lines gives the same table.
    """
    winners = latest_purchases(parsed_lines)
    kept = purchases.select(*PURCHASE_FIELDS).join(winners.select("trans_id"), "trans_id", "left_anti")
    return kept.unionByName(winners)


def merge_feed(spark: SparkSession, table: str, lines: DataFrame, out_dir: str) -> DataFrame:
    """Merges purchase lines into the purchase table at ``table`` (see :mod:`tillgrid.sources.file_table`).

    Only files with a purchase that the lines replace are written anew. ``out_dir`` receives the winning
    purchases and the malformed lines. Returns the merged table.
    """
    parsed = parse_purchase_lines(lines)
    written(malformed_lines(parsed), f"{out_dir}/malformed")
    file_table.merge(spark, table, written(latest_purchases(parsed), f"{out_dir}/latest"), "trans_id")
    return file_table.read_table(spark, table, PURCHASES_SCHEMA)


def merge_feed_into_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upserts the purchase feed into the purchase table; returns the merged table, of which the stored
    purchases' files remain a part where they are unchanged."""
    out_dir = new_run_dir(spark, "merge_feed_into_purchases")
    file_table.adopt(spark, table_path(data_dir, "purchases"), f"{out_dir}/purchases")
    return merge_feed(spark, f"{out_dir}/purchases", read_purchase_lines(spark, data_dir), out_dir)


def selection_changes_after_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who join or leave the ratio rule's selection once the feed is merged, with both figures
    before and after. Nothing is written and the purchases are read once."""
    feed = latest_purchases(parse_purchase_lines(read_purchase_lines(spark, data_dir)))
    return ops.selection_changes(read_purchases(spark, data_dir), feed)
