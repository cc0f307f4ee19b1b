"""Jobs over the typed point table ``<data_dir>/points.parquet``.

All use the default 500 x 50 grid of 20-unit cells unless named otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillgrid.functions.grid import DEFAULT_GRID, Grid
from tillgrid.operators import cells, clusters, estimates, hotspots, models, neighbors, proximity, regions
from tillgrid.plans.workspace import new_run_dir, shared_root
from tillgrid.sources import point_store
from tillgrid.sources.tables import read_points

# A square grid of 500 x 500 cells of 20 units: x 1..10000, y 0..9999.
SQUARE_GRID = Grid(cell_size=20, n_cols=500, n_rows=500)
# Cells of 40 units over the default area: 250 x 25 cells.
COARSE_GRID = Grid(cell_size=40, n_cols=250, n_rows=25)

# Cells whose populations lookup_cells reports: the four corners, both sides of
# the left edge, an interior cell and a cell in the middle of the grid.
LOOKUP_CELL_IDS = [1, 2, 500, 501, 1002, 15801, 24501, 25000]


def _pops(spark: SparkSession, data_dir: str, grid: Grid = DEFAULT_GRID) -> DataFrame:
    return cells.cell_populations(read_points(spark, data_dir), grid)


def assign_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every in-grid point with its cell id."""
    return cells.assign_cells(read_points(spark, data_dir), DEFAULT_GRID, on_error="drop").select("x", "y", "cell_id")


def out_of_grid_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point rows outside the grid or with a NULL coordinate, with the reason."""
    return cells.out_of_grid_points(read_points(spark, data_dir), DEFAULT_GRID)


def cell_populations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of points in each occupied cell."""
    return _pops(spark, data_dir)


def cell_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every grid neighbour of every occupied cell."""
    return cells.cell_neighbors(_pops(spark, data_dir), DEFAULT_GRID)


def neighbor_populations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each occupied cell paired with each occupied neighbour and both populations."""
    return cells.neighbor_populations(_pops(spark, data_dir), DEFAULT_GRID, "occupied")


def neighbor_populations_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each occupied cell paired with every grid neighbour, empty ones counting 0."""
    return cells.neighbor_populations(_pops(spark, data_dir), DEFAULT_GRID, "all")


def neighbor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per occupied cell: number, total and mean population of its occupied neighbours."""
    return cells.neighbor_stats(_pops(spark, data_dir), DEFAULT_GRID, "occupied")


def neighbor_stats_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per occupied cell: number, total and mean population of all its grid neighbours."""
    return cells.neighbor_stats(_pops(spark, data_dir), DEFAULT_GRID, "all")


def relative_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative density of every occupied cell over its occupied neighbours."""
    return cells.relative_density(_pops(spark, data_dir), DEFAULT_GRID, "occupied")


def relative_density_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative density of every occupied cell, empty neighbours counting 0."""
    return cells.relative_density(_pops(spark, data_dir), DEFAULT_GRID, "all")


def top_dense_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 occupied cells of highest relative density."""
    return cells.top_dense_cells(cells.relative_density(_pops(spark, data_dir), DEFAULT_GRID, "occupied"), 50)


def top_dense_cells_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 occupied cells of highest relative density, empty neighbours counting 0."""
    return cells.top_dense_cells(cells.relative_density(_pops(spark, data_dir), DEFAULT_GRID, "all"), 50)


def lookup_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populations of the cells in LOOKUP_CELL_IDS; empty ones give no row."""
    return cells.lookup_cells(_pops(spark, data_dir), LOOKUP_CELL_IDS)


def lookup_cells_in_stored_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores all points by area, then counts those of the cells in LOOKUP_CELL_IDS from the files that can hold them."""
    folder = new_run_dir(spark, "points-by-area")
    point_store.write_points(read_points(spark, data_dir), folder)
    found = point_store.points_in(spark, folder, [DEFAULT_GRID.area_of_cell(cell) for cell in LOOKUP_CELL_IDS])
    return cells.cell_populations(found, DEFAULT_GRID)


def empty_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid cells without any point."""
    return cells.empty_cells(_pops(spark, data_dir), DEFAULT_GRID)


def isolated_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupied cells without an occupied neighbour."""
    return cells.isolated_cells(_pops(spark, data_dir), DEFAULT_GRID)


def density_outlier_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupied cells at least three times as populous as their occupied neighbours' mean."""
    return cells.density_outlier_cells(_pops(spark, data_dir), DEFAULT_GRID, 3.0)


def cell_population_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupied cells ranked by population, with their share of in-grid points."""
    return cells.population_ranks(_pops(spark, data_dir))


def grid_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of points, cells, neighbour pairs and isolated cells."""
    return cells.grid_summary(read_points(spark, data_dir), DEFAULT_GRID)


def relative_density_square_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative density on the square 500 x 500 grid."""
    return cells.relative_density(_pops(spark, data_dir, SQUARE_GRID), SQUARE_GRID, "occupied")


def relative_density_coarse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative density on the grid of 40-unit cells."""
    return cells.relative_density(_pops(spark, data_dir, COARSE_GRID), COARSE_GRID, "occupied")


def dense_cell_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected regions of cells with density of at least 1.5."""
    shared_root(spark)  # the rounds are checkpointed
    return regions.dense_cell_regions(_pops(spark, data_dir), DEFAULT_GRID, 1.5)


def approx_distinct_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct in-grid positions."""
    return estimates.approx_distinct_points(read_points(spark, data_dir), DEFAULT_GRID)


def approx_heavy_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells holding at least one percent of the in-grid points."""
    return estimates.heavy_cells(read_points(spark, data_dir), DEFAULT_GRID, 0.01)


def kmeans_point_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """40 k-means centres of the in-grid points; each occupied cell with its nearest centre."""
    return models.kmeans_cells(read_points(spark, data_dir), DEFAULT_GRID, k=40)


def near_point_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per position, how many points lie within one cell's side (20 units) of it, wherever cell borders fall."""
    return proximity.near_point_counts(read_points(spark, data_dir), DEFAULT_GRID.cell_size)


def adaptive_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grid's points in squares that get smaller where points crowd, of up to 1,000 points each."""
    return hotspots.adaptive_cells(read_points(spark, data_dir), DEFAULT_GRID)


def hot_spot_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell's Getis-Ord score, and whether it lies in a crowd too large to be chance."""
    return hotspots.hot_spots(read_points(spark, data_dir), DEFAULT_GRID)


def nearest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight nearest other positions of every position."""
    shared_root(spark)  # the rounds are checkpointed
    return neighbors.nearest_positions(read_points(spark, data_dir))


def point_clusters_by_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every position with its cluster of any shape, if it is in one."""
    shared_root(spark)  # intermediate results are checkpointed
    return clusters.density_clusters(read_points(spark, data_dir))
