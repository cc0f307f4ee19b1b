"""Grid density: bin points into cells and compare each cell with its neighbours.

Points are binned with :class:`tillgrid.functions.grid.Grid`. A cell's
*population* counts its in-grid points, repeats included; a cell is *occupied*
when its population is positive. Only occupied cells are scored.

Neighbour mode ``"occupied"`` (the default) averages over occupied neighbours
only; ``"all"`` counts every in-grid neighbour, empty ones as 0. The relative
density of a cell is ``population * neighbor_count / neighbor_sum``, computed as
one floating-point division, and NULL when ``neighbor_sum`` is 0.

Plan shape: points are reduced to one row per occupied cell first (partial and
final hash aggregation, so a hot cell costs nothing extra). Every later step
works on that table, which is bounded by the number of grid cells rather than by
the number of points. Neighbour statistics need no join: each cell sends its
population to the nine cells of its 3x3 block and one ``groupBy`` on the target
cell adds them up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillgrid.functions.grid import (
    BLOCK_OFFSETS,
    DEFAULT_GRID,
    NEIGHBOR_OFFSETS,
    Grid,
    offsets_column,
)

NEIGHBOR_MODES = ("occupied", "all")


def _check_mode(neighbors: str) -> None:
    if neighbors not in NEIGHBOR_MODES:
        raise ValueError(f"neighbors must be one of {NEIGHBOR_MODES}, not {neighbors!r}")


def assign_cells(points: DataFrame, grid: Grid = DEFAULT_GRID, on_error: str = "fail") -> DataFrame:
    """Adds cell_id to every in-grid point; rows outside the grid or with a NULL coordinate
    are dropped (``on_error="drop"``) or fail the job (``on_error="fail"``)."""
    x, y = F.col("x"), F.col("y")
    inside = grid.contains(x, y)
    if on_error == "drop":
        kept = points.where(grid.inside(x, y))
    elif on_error == "fail":
        failure = F.raise_error(
            F.concat(F.lit("point outside the grid: "), F.coalesce(x.cast("string"), F.lit("NULL")),
                     F.lit(","), F.coalesce(y.cast("string"), F.lit("NULL")))
        )
        kept = points.where(F.when(inside, F.lit(True)).otherwise(failure))
    else:
        raise ValueError(f"on_error must be 'fail' or 'drop', not {on_error!r}")
    return kept.withColumn("cell_id", grid.cell_id(grid.col_of(x), grid.row_of(y)))


def out_of_grid_points(points: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Rows set aside by ``assign_cells``: x, y and reason ('null' or 'outside')."""
    x, y = F.col("x"), F.col("y")
    reason = F.when(x.isNull() | y.isNull(), F.lit("null")).otherwise(F.lit("outside"))
    return points.where(~grid.contains(x, y)).select("x", "y", reason.alias("reason"))


def cell_populations(points: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """cell_id, population for every occupied cell."""
    return (
        assign_cells(points, grid, on_error="drop")
        .groupBy("cell_id")
        .agg(F.count(F.lit(1)).alias("population"))
    )


def _with_position(cells: DataFrame, grid: Grid) -> DataFrame:
    """Adds the column and row of each cell; a NULL cell id is placed two cells off the grid,
    so no neighbour offset reaches the grid from it."""
    return cells.withColumn("_col", F.coalesce(grid.col_of_cell(F.col("cell_id")), F.lit(-2))).withColumn(
        "_row", F.coalesce(grid.row_of_cell(F.col("cell_id")), F.lit(-2))
    )


def shift_cells(cells: DataFrame, grid: Grid, offsets: list[tuple[int, int]]) -> DataFrame:
    """Each cell repeated once per offset, with the in-grid target cell of that offset as target_id."""
    expanded = _with_position(cells, grid).select("*", F.inline(offsets_column(offsets)))
    t_col = F.col("_col") + F.col("d_col")
    t_row = F.col("_row") + F.col("d_row")
    return expanded.where(grid.valid_position(t_col, t_row)).withColumn(
        "target_id", grid.cell_id(t_col, t_row)
    )


def cell_neighbors(cells: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """(cell_id, neighbor_id) for each cell of ``cells`` and each of its in-grid neighbours."""
    return shift_cells(cells.select("cell_id"), grid, NEIGHBOR_OFFSETS).select(
        "cell_id", F.col("target_id").alias("neighbor_id")
    )


def neighbor_stats(
    pops: DataFrame, grid: Grid = DEFAULT_GRID, neighbors: str = "occupied", by: Sequence[str] = ()
) -> DataFrame:
    """Per occupied cell: population, neighbor_count, neighbor_sum, neighbor_mean.

    ``pops`` is (cell_id, population), plus the ``by`` columns when cells are
    compared within groups (for example per day): neighbours then only count
    within the same group. In ``"occupied"`` mode neighbor_count is the number
    of occupied neighbours and neighbor_mean is NULL when there are none; in
    ``"all"`` mode it is the number of in-grid neighbours (3, 5 or 8).
    """
    _check_mode(neighbors)
    keys = list(by)
    spread = shift_cells(pops.select(*keys, "cell_id", "population"), grid, BLOCK_OFFSETS)
    is_self = (F.col("d_col") == 0) & (F.col("d_row") == 0)
    stats = (
        spread.groupBy(*keys, F.col("target_id").alias("cell_id"))
        .agg(
            F.sum(F.when(is_self, F.col("population"))).alias("population"),
            F.count_if(~is_self).alias("neighbor_count"),
            F.coalesce(F.sum(F.when(~is_self, F.col("population"))), F.lit(0).cast("long")).alias(
                "neighbor_sum"
            ),
        )
        .where(F.col("population") > 0)
    )
    if neighbors == "all":
        stats = _with_position(stats, grid).withColumn(
            "neighbor_count", grid.neighbor_slots(F.col("_col"), F.col("_row"))
        )
    mean = F.when(F.col("neighbor_count") > 0, F.col("neighbor_sum").cast("double") / F.col("neighbor_count"))
    return stats.select(
        *keys, "cell_id", "population", "neighbor_count", "neighbor_sum", mean.alias("neighbor_mean")
    )


def density_expr(population: Column, neighbor_count: Column, neighbor_sum: Column) -> Column:
    """population * neighbor_count / neighbor_sum as one division; NULL when the sum is 0."""
    return F.when(neighbor_sum > 0, (population * neighbor_count).cast("double") / neighbor_sum)


def relative_density(
    pops: DataFrame,
    grid: Grid = DEFAULT_GRID,
    neighbors: str = "occupied",
    keep_stats: bool = False,
    by: Sequence[str] = (),
) -> DataFrame:
    """Per occupied cell (and ``by`` group): cell_id, population, density
    (plus the neighbour columns with ``keep_stats``)."""
    stats = neighbor_stats(pops, grid, neighbors, by)
    density = density_expr(F.col("population"), F.col("neighbor_count"), F.col("neighbor_sum"))
    extra = ["neighbor_count", "neighbor_sum"] if keep_stats else []
    return stats.select(*by, "cell_id", "population", density.alias("density"), *extra)


def neighbor_populations(
    pops: DataFrame, grid: Grid = DEFAULT_GRID, neighbors: str = "occupied"
) -> DataFrame:
    """(cell_id, population, neighbor_id, neighbor_population) per occupied cell and neighbour.

    ``"occupied"`` keeps occupied neighbours only (an inner join); ``"all"``
    keeps every in-grid neighbour with 0 for empty ones (a left join). Both
    sides are bounded by the number of grid cells.
    """
    _check_mode(neighbors)
    # the join would filter one side only; filtered alike, both sides share one aggregate of the points
    pops = pops.where(F.col("cell_id").isNotNull())
    pairs = shift_cells(pops.select("cell_id", "population"), grid, NEIGHBOR_OFFSETS).select(
        "cell_id", "population", F.col("target_id").alias("neighbor_id")
    )
    other = pops.select(F.col("cell_id").alias("neighbor_id"), F.col("population").alias("neighbor_population"))
    how = "inner" if neighbors == "occupied" else "left"
    joined = pairs.join(other, "neighbor_id", how)
    return joined.select(
        "cell_id",
        "population",
        "neighbor_id",
        F.coalesce(F.col("neighbor_population"), F.lit(0).cast("long")).alias("neighbor_population"),
    )


def lookup_cells(pops: DataFrame, cell_ids: list[int] | DataFrame) -> DataFrame:
    """Populations of the listed cells; listed cells without points give no row.

    A Python list becomes an ``isin`` filter; a DataFrame of ``cell_id`` a left semi join.
    """
    if isinstance(cell_ids, DataFrame):
        return pops.join(cell_ids.select("cell_id"), "cell_id", "left_semi")
    return pops.where(F.col("cell_id").isin([int(c) for c in cell_ids]))


def top_dense_cells(densities: DataFrame, k: int = 50) -> DataFrame:
    """The k cells of highest density: density descending with NULL last, then cell_id ascending.

    Planned as a distributed top-k (``TakeOrderedAndProject``), never a full sort.
    """
    return densities.orderBy(F.desc_nulls_last("density"), F.asc("cell_id")).limit(k)


def density_ranks(densities: DataFrame) -> DataFrame:
    """``densities`` with column ``rank``: 1, 2, 3 and so on in the order of ``top_dense_cells``.

    One task orders all cells; there are at most as many as the grid has.
    """
    order = Window.orderBy(F.desc_nulls_last("density"), F.asc("cell_id"))
    return densities.withColumn("rank", F.row_number().over(order).cast("long"))


def empty_cells(pops: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """cell_id, col, row of every grid cell with no point.

    All cell ids are generated with ``spark.range`` (bounded by the grid size)
    and the occupied ones removed with an anti join.
    """
    spark = pops.sparkSession
    all_cells = spark.range(1, grid.n_cells + 1).select(F.col("id").alias("cell_id"))
    empty = all_cells.join(pops.select("cell_id"), "cell_id", "left_anti")
    return empty.select(
        "cell_id",
        grid.col_of_cell(F.col("cell_id")).alias("col"),
        grid.row_of_cell(F.col("cell_id")).alias("row"),
    )


def isolated_cells(pops: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """cell_id, population of occupied cells none of whose neighbours is occupied."""
    return neighbor_stats(pops, grid).where(F.col("neighbor_count") == 0).select("cell_id", "population")


def density_outlier_cells(pops: DataFrame, grid: Grid = DEFAULT_GRID, min_density: float = 3.0) -> DataFrame:
    """Occupied cells with density >= ``min_density`` over occupied neighbours, with their stats."""
    scored = relative_density(pops, grid, "occupied", keep_stats=True)
    return scored.where(F.col("density") >= min_density).select(
        "cell_id", "population", "density", "neighbor_count", "neighbor_sum"
    )


def population_ranks(pops: DataFrame, in_grid_points: Column | None = None) -> DataFrame:
    """cell_id, population, pop_rank (1 + cells with a larger population), share of in-grid points.

    The rank is computed from a histogram of population values: the number of
    distinct populations is at most about sqrt(2 * points), far below the number
    of cells, so the one ordered window runs over the histogram and the result
    is joined back to the cells. ``in_grid_points`` is a scalar column with the
    number of in-grid points; by default it is the sum of the populations.
    """
    hist = pops.groupBy("population").agg(F.count(F.lit(1)).alias("_cells"))
    above = Window.orderBy(F.desc("population")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(
        "population",
        (F.coalesce(F.sum("_cells").over(above), F.lit(0)) + 1).cast("int").alias("pop_rank"),
    )
    if in_grid_points is None:
        in_grid_points = pops.agg(F.sum("population")).scalar()
    return pops.join(ranks, "population").select(
        "cell_id", "population", "pop_rank", (F.col("population") / in_grid_points).alias("share")
    )


def grid_summary(points: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """One row: points, in_grid_points, excluded_points, occupied_cells, empty_cells,
    neighbor_pairs, occupied_pairs, isolated_cells, max_population.

    The points are scanned once: they are grouped by cell with out-of-grid rows
    in a NULL group. Point totals come from that table and cell statistics from
    the neighbour statistics of its in-grid part; both kinds of rows are put in
    one table and summed by a single global aggregate, so no join or subquery
    is needed.
    """
    binned = points.groupBy(grid.cell_of(F.col("x"), F.col("y")).alias("cell_id")).agg(
        F.count(F.lit(1)).alias("population")
    )
    # the NULL (out-of-grid) group has no grid position, so the 3x3 spread drops it
    # without a filter that would make this branch differ from the point totals
    stats = _with_position(neighbor_stats(binned, grid), grid)
    zero = F.lit(0).cast("long")
    point_rows = binned.select(
        F.col("population").alias("points"),
        F.when(F.col("cell_id").isNotNull(), F.col("population")).otherwise(zero).alias("in_grid_points"),
        zero.alias("occupied_cells"),
        zero.alias("neighbor_pairs"),
        zero.alias("occupied_pairs"),
        zero.alias("isolated_cells"),
        F.lit(None).cast("long").alias("max_population"),
    )
    cell_rows = stats.select(
        zero.alias("points"),
        zero.alias("in_grid_points"),
        F.lit(1).cast("long").alias("occupied_cells"),
        grid.neighbor_slots(F.col("_col"), F.col("_row")).alias("neighbor_pairs"),
        F.col("neighbor_count").cast("long").alias("occupied_pairs"),
        F.when(F.col("neighbor_count") == 0, 1).otherwise(0).cast("long").alias("isolated_cells"),
        F.col("population").alias("max_population"),
    )
    summed = ["points", "in_grid_points", "occupied_cells", "neighbor_pairs", "occupied_pairs", "isolated_cells"]
    totals = point_rows.unionByName(cell_rows).agg(
        *[F.coalesce(F.sum(c), zero).alias(c) for c in summed], F.max("max_population").alias("max_population")
    )
    return totals.select(
        "points",
        "in_grid_points",
        (F.col("points") - F.col("in_grid_points")).alias("excluded_points"),
        "occupied_cells",
        (F.lit(grid.n_cells).cast("long") - F.col("occupied_cells")).alias("empty_cells"),
        "neighbor_pairs",
        "occupied_pairs",
        "isolated_cells",
        "max_population",
    )


def density_report(points: DataFrame, grid: Grid = DEFAULT_GRID, k: int = 50, neighbors: str = "occupied") -> DataFrame:
    """From points to the top-k (cell_id, population, density) in rank order, in one plan."""
    return top_dense_cells(relative_density(cell_populations(points, grid), grid, neighbors), k)
