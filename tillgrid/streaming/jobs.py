"""Streaming jobs over the line feeds, and durable landing of the feeds as typed tables.

Every job reads its feed as a file stream, keeps its running state in Spark's
state store under a checkpoint, and sets malformed lines aside in a quarantine
table. A job's folder holds its output tables and its checkpoints; running the
job again over the same folder continues from the checkpoints, so lines that
were already counted are not counted again and none is lost after a stop.

The ``(spark, data_dir)`` functions run a job over a folder's feed tables in a
fresh folder under the session's shared checkpoint folder and return its final
result as a batch DataFrame read back from the written output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillgrid.functions.grid import DEFAULT_GRID, Grid
from tillgrid.operators import cells
from tillgrid.operators import purchases as ops
from tillgrid.plans.workspace import new_run_dir
from tillgrid.sources.lines import PURCHASE_FIELDS, malformed_lines, parse_purchase_lines, valid_purchases
from tillgrid.sources.tables import table_path
from tillgrid.streaming.feeds import FILES_PER_BATCH, point_line_stream, purchase_line_stream
from tillgrid.streaming.sinks import (
    append_to_files,
    batch_attempt_writer,
    finish,
    latest_batch,
    latest_per_key,
    read_batches,
    run_available,
    start_available,
    take_snapshot,
    update_changes,
)

HOUR = "1 hour"
SNAPSHOT_BATCHES = 50


def _checkpoint(out_dir: str, name: str) -> str:
    return f"{out_dir}/_checkpoints/{name}"


def _quarantine(parsed: DataFrame, out_dir: str) -> StreamingQuery:
    """Starts streaming malformed lines (line_id, source_file, line) to ``out_dir/malformed``."""
    return append_to_files(malformed_lines(parsed), f"{out_dir}/malformed", _checkpoint(out_dir, "malformed"))


def _valid(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("is_valid"))


def _running(spark: SparkSession, aggregate: DataFrame, out_dir: str, name: str, keys: list[str],
             *alongside: StreamingQuery) -> DataFrame:
    """Runs a running aggregate (with the queries started ``alongside`` it) and returns its current values.

    Once SNAPSHOT_BATCHES batches of changes have come since the last snapshot, a new one is taken.
    """
    table = f"{out_dir}/{name}"
    finish(update_changes(aggregate, table, _checkpoint(out_dir, name)), *alongside)
    take_snapshot(spark, table, aggregate.schema, keys, SNAPSHOT_BATCHES)
    return latest_per_key(spark, table, aggregate.schema, keys)


# ---------------------------------------------------------------- landing


def _land(spark: SparkSession, parsed: DataFrame, typed: Callable[[DataFrame], DataFrame], out_dir: str,
          name: str) -> DataFrame:
    """Streams the typed rows of the valid lines to ``out_dir/<name>`` and malformed lines to
    ``out_dir/malformed``, one ``batch_id=N`` folder per micro-batch; returns the typed table."""
    table, quarantine = f"{out_dir}/{name}", f"{out_dir}/malformed"
    write_typed, write_malformed = batch_attempt_writer(table), batch_attempt_writer(quarantine)

    def write(batch: DataFrame, batch_id: int) -> None:
        # each attempt writes new folders; readers take one finished attempt per batch
        batch.persist()
        try:
            write_typed(typed(batch), batch_id)
            write_malformed(malformed_lines(batch), batch_id)
        finally:
            batch.unpersist()

    run_available(parsed.writeStream.foreachBatch(write), _checkpoint(out_dir, "landing"))
    schema = typed(parsed).schema
    return read_batches(spark, table, schema).select(*schema.names)


def land_purchase_lines(spark: SparkSession, lines_path: str, out_dir: str,
                        max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """Lands a purchase feed as a typed table ``out_dir/purchases`` with a quarantine ``out_dir/malformed``.

    Each micro-batch writes its valid rows and its malformed lines to its own
    ``batch_id=N`` folders, replacing a failed earlier attempt, and the
    checkpoint records which files were taken; so every line_id lands exactly
    once however often the job is stopped, restarted or rerun over the same
    folder. Returns the typed table as read back.
    """

    def typed(parsed: DataFrame) -> DataFrame:
        return _valid(parsed).select("line_id", "source_file", "received_at", *PURCHASE_FIELDS)

    return _land(spark, purchase_line_stream(spark, lines_path, max_files_per_trigger), typed, out_dir, "purchases")


def land_point_lines(spark: SparkSession, lines_path: str, out_dir: str, grid: Grid = DEFAULT_GRID,
                     max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """Lands a point feed as ``out_dir/points`` (with cell_id, NULL outside the grid) and
    ``out_dir/malformed``; same exactly-once guarantees as :func:`land_purchase_lines`."""

    def typed(parsed: DataFrame) -> DataFrame:
        cell_id = grid.cell_of(F.col("x"), F.col("y")).alias("cell_id")
        return _valid(parsed).select("line_id", "source_file", "received_at", "x", "y", cell_id)

    return _land(spark, point_line_stream(spark, lines_path, max_files_per_trigger), typed, out_dir, "points")


def load_transactions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lands ``purchase_lines`` as a typed table and returns it as read back."""
    out_dir = new_run_dir(spark, "load_transactions_table")
    return land_purchase_lines(spark, table_path(data_dir, "purchase_lines"), out_dir)


def load_points_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lands ``point_lines`` as a typed table with cell ids and returns it as read back."""
    out_dir = new_run_dir(spark, "load_points_table")
    return land_point_lines(spark, table_path(data_dir, "point_lines"), out_dir)


# ---------------------------------------------------------------- purchase streams


def customer_ratio_stream(spark: SparkSession, lines_path: str, out_dir: str, low: float = ops.LOW,
                          high: float = ops.HIGH, factor: int = ops.FACTOR,
                          max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """Keeps item_count (>= low) and trans_count (>= high) per customer; returns the selected cust_id."""
    parsed = purchase_line_stream(spark, lines_path, max_files_per_trigger)
    quarantine = _quarantine(parsed, out_dir)
    totals = (
        _valid(parsed)
        .where(ops.passes(min(low, high)))
        .groupBy("cust_id")
        .agg(
            F.sum(F.when(ops.passes(low), F.col("num_items"))).alias("item_count"),
            F.count_if(ops.passes(high)).alias("trans_count"),
        )
    )
    current = _running(spark, totals, out_dir, "customer_totals", ["cust_id"], quarantine)
    return current.where(ops.selected(F.col("trans_count"), F.col("item_count"), factor)).select("cust_id")


def items_per_customer_stream(spark: SparkSession, lines_path: str, out_dir: str, low: float = ops.LOW,
                              max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """Running sum of num_items per customer over valid lines with total >= low."""
    parsed = purchase_line_stream(spark, lines_path, max_files_per_trigger)
    quarantine = _quarantine(parsed, out_dir)
    totals = _valid(parsed).where(ops.passes(low)).groupBy("cust_id").agg(F.sum("num_items").alias("item_count"))
    return _running(spark, totals, out_dir, "items_per_customer", ["cust_id"], quarantine)


def basket_stats_stream(spark: SparkSession, lines_path: str, out_dir: str, low: float = ops.LOW,
                        max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """Running sum, mean, min and max of total per num_items over valid lines with total >= low."""
    parsed = purchase_line_stream(spark, lines_path, max_files_per_trigger)
    quarantine = _quarantine(parsed, out_dir)
    stats = (
        _valid(parsed)
        .where(ops.passes(low))
        .groupBy("num_items")
        .agg(
            F.sum("total").alias("sum_total"),
            F.count(F.lit(1)).alias("rows"),
            F.min("total").alias("min_total"),
            F.max("total").alias("max_total"),
        )
    )
    current = _running(spark, stats, out_dir, "basket_stats", ["num_items"], quarantine)
    return current.select(
        "num_items", "sum_total", (F.col("sum_total") / F.col("rows")).alias("avg_total"), "min_total", "max_total"
    )


def high_value_stream(spark: SparkSession, lines_path: str, out_dir: str, high: float = ops.HIGH,
                      max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """Emits each valid line with total >= high once, as a typed row with its line_id."""
    parsed = purchase_line_stream(spark, lines_path, max_files_per_trigger)
    quarantine = _quarantine(parsed, out_dir)
    rows = _valid(parsed).where(ops.passes(high)).select("line_id", *PURCHASE_FIELDS)
    table = f"{out_dir}/high_value"
    finish(append_to_files(rows, table, _checkpoint(out_dir, "high_value")), quarantine)
    return spark.read.schema(rows.schema).parquet(table)


def distinct_lines_stream(spark: SparkSession, lines_path: str, out_dir: str,
                          max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """Each distinct valid line text once, with its smallest line_id and its typed fields.

    The state store keeps only the smallest line_id per text, so files may arrive in
    any order. Every other field follows from the text, which is parsed when the
    current values are read back.
    """
    parsed = purchase_line_stream(spark, lines_path, max_files_per_trigger)
    quarantine = _quarantine(parsed, out_dir)
    firsts = _valid(parsed).groupBy("line").agg(F.min("line_id").alias("line_id"))
    texts = _running(spark, firsts, out_dir, "distinct_lines", ["line"], quarantine)
    return valid_purchases(parse_purchase_lines(texts))


def hourly_thresholds_stream(spark: SparkSession, lines_path: str, out_dir: str, low: float = ops.LOW,
                             high: float = ops.HIGH, max_files_per_trigger: int | None = FILES_PER_BATCH,
                             watermark: str | None = None) -> DataFrame:
    """Per hour of received_at: valid_lines, lines_200, lines_600, items_200.

    Without ``watermark`` no line is ever too late: an hour's state stays open
    for good. A watermark delay (for example ``"4 days"``) lets the state store
    drop hours older than that, and drops lines arriving later still.
    """
    parsed = purchase_line_stream(spark, lines_path, max_files_per_trigger)
    quarantine = _quarantine(parsed, out_dir)
    valid = _valid(parsed)
    if watermark:
        valid = valid.withWatermark("received_at", watermark)
    hourly = valid.groupBy(F.window("received_at", HOUR).start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("valid_lines"),
        F.count_if(ops.passes(low)).alias("lines_200"),
        F.count_if(ops.passes(high)).alias("lines_600"),
        F.coalesce(F.sum(F.when(ops.passes(low), F.col("num_items"))), F.lit(0).cast("long")).alias("items_200"),
    )
    return _running(spark, hourly, out_dir, "hourly_thresholds", ["window_start"], quarantine)


def hourly_malformed_stream(spark: SparkSession, purchase_lines_path: str, point_lines_path: str, out_dir: str,
                            max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """Per feed ('purchases' or 'points') and hour of received_at: lines and malformed_lines."""
    purchases = purchase_line_stream(spark, purchase_lines_path, max_files_per_trigger).select(
        F.lit("purchases").alias("feed"), "received_at", "is_valid"
    )
    points = point_line_stream(spark, point_lines_path, max_files_per_trigger).select(
        F.lit("points").alias("feed"), "received_at", "is_valid"
    )
    hourly = (
        purchases.unionByName(points)
        .groupBy("feed", F.window("received_at", HOUR).start.alias("window_start"))
        .agg(F.count(F.lit(1)).alias("lines"), F.count_if(~F.col("is_valid")).alias("malformed_lines"))
    )
    return _running(spark, hourly, out_dir, "hourly_malformed", ["feed", "window_start"])


# ---------------------------------------------------------------- point streams


def _in_grid_points(spark: SparkSession, lines_path: str, out_dir: str, grid: Grid,
                    max_files_per_trigger: int | None = FILES_PER_BATCH) -> tuple[DataFrame, list[StreamingQuery]]:
    """Valid in-grid points with cell_id, and the started queries setting aside
    malformed lines and valid points outside the grid."""
    parsed = point_line_stream(spark, lines_path, max_files_per_trigger)
    quarantine = _quarantine(parsed, out_dir)
    valid = _valid(parsed)
    inside = grid.contains(F.col("x"), F.col("y"))
    outside = valid.where(~inside).select("line_id", "source_file", "x", "y")
    aside = append_to_files(outside, f"{out_dir}/outside", _checkpoint(out_dir, "outside"))
    return valid.where(inside).withColumn("cell_id", grid.cell_of(F.col("x"), F.col("y"))), [quarantine, aside]


def cell_populations_stream(spark: SparkSession, lines_path: str, out_dir: str, grid: Grid = DEFAULT_GRID,
                            max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """Running population per occupied cell."""
    pts, aside = _in_grid_points(spark, lines_path, out_dir, grid, max_files_per_trigger)
    pops = pts.groupBy("cell_id").agg(F.count(F.lit(1)).alias("population"))
    return _running(spark, pops, out_dir, "cell_populations", ["cell_id"], *aside)


def top_dense_cells_stream(spark: SparkSession, lines_path: str, out_dir: str, grid: Grid = DEFAULT_GRID,
                           k: int = 50, max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """The k densest cells, recomputed after every micro-batch from the running populations.

    Populations are kept in complete mode: the full table has at most one row
    per grid cell, so each batch re-ranks all cells with the batch density
    operators and writes the top k as that batch's snapshot.
    """
    pts, aside = _in_grid_points(spark, lines_path, out_dir, grid, max_files_per_trigger)
    pops = pts.groupBy("cell_id").agg(F.count(F.lit(1)).alias("population"))
    table = f"{out_dir}/top_cells"
    write_snapshot = batch_attempt_writer(table)

    def rank(batch: DataFrame, batch_id: int) -> None:
        write_snapshot(cells.top_dense_cells(cells.relative_density(batch, grid), k), batch_id)

    writer = pops.writeStream.outputMode("complete").foreachBatch(rank)
    ranking = start_available(writer, _checkpoint(out_dir, "top_cells"))
    finish(ranking, *aside)
    schema = StructType.fromDDL("cell_id bigint, population bigint, density double")
    return cells.top_dense_cells(latest_batch(spark, table, schema), k)


def hourly_cell_counts_stream(spark: SparkSession, lines_path: str, out_dir: str, grid: Grid = DEFAULT_GRID,
                              max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """Per hour of received_at and cell: the number of valid in-grid points."""
    pts, aside = _in_grid_points(spark, lines_path, out_dir, grid, max_files_per_trigger)
    hourly = pts.groupBy(F.window("received_at", HOUR).start.alias("window_start"), "cell_id").agg(
        F.count(F.lit(1)).alias("points")
    )
    return _running(spark, hourly, out_dir, "hourly_cell_counts", ["window_start", "cell_id"], *aside)


# ---------------------------------------------------------------- jobs over a folder


def _purchase_lines(data_dir: str) -> str:
    return table_path(data_dir, "purchase_lines")


def _point_lines(data_dir: str) -> str:
    return table_path(data_dir, "point_lines")


def stream_transaction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers selected by the ratio rule, kept current as purchase lines arrive."""
    out = new_run_dir(spark, "stream_transaction_report")
    return customer_ratio_stream(spark, _purchase_lines(data_dir), out)


def stream_items_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running sum of basket sizes per customer over purchase lines of 200 or more."""
    out = new_run_dir(spark, "stream_items_per_customer")
    return items_per_customer_stream(spark, _purchase_lines(data_dir), out)


def stream_basket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running spend statistics per basket size over purchase lines of 200 or more."""
    out = new_run_dir(spark, "stream_basket_stats")
    return basket_stats_stream(spark, _purchase_lines(data_dir), out)


def stream_high_value_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase line of 600 or more, emitted once."""
    out = new_run_dir(spark, "stream_high_value_purchases")
    return high_value_stream(spark, _purchase_lines(data_dir), out)


def stream_distinct_purchase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct valid purchase line text once, from its first line_id."""
    out = new_run_dir(spark, "stream_distinct_purchase_lines")
    return distinct_lines_stream(spark, _purchase_lines(data_dir), out)


def stream_hourly_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour of arrival: valid purchase lines and those passing 200 and 600."""
    out = new_run_dir(spark, "stream_hourly_thresholds")
    return hourly_thresholds_stream(spark, _purchase_lines(data_dir), out)


def stream_hourly_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and hour of arrival: lines and malformed lines."""
    out = new_run_dir(spark, "stream_hourly_malformed")
    return hourly_malformed_stream(spark, _purchase_lines(data_dir), _point_lines(data_dir), out)


def stream_cell_populations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running point count per grid cell."""
    out = new_run_dir(spark, "stream_cell_populations")
    return cell_populations_stream(spark, _point_lines(data_dir), out)


def stream_top_dense_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 densest grid cells, kept current as point lines arrive."""
    out = new_run_dir(spark, "stream_top_dense_cells")
    return top_dense_cells_stream(spark, _point_lines(data_dir), out)


def stream_hourly_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour of arrival and grid cell: points received."""
    out = new_run_dir(spark, "stream_hourly_cell_counts")
    return hourly_cell_counts_stream(spark, _point_lines(data_dir), out)
