"""Grid operators: a hand-built set of points with known answers, and DuckDB reference SQL."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tillgrid.functions.grid import DEFAULT_GRID, Grid
from tillgrid.operators import cells
from tillgrid.plans import grid_jobs as jobs
from tillgrid.plans import grid_sql as sql

# Made-up points: corners, edges, cell borders, repeats and points outside the grid.
HAND = [
    (1, 10), (20, 19), (20, 19), (1, 0), (21, 0), (1, 20), (20, 39), (30, 50), (30, 50), (40, 59),
    (10000, 0), (10000, 20), (9981, 39), (1, 999), (10000, 999),
    (0, 0), (10001, 0), (1, -1), (1, 1000), (None, 5), (5, None),
]


@pytest.fixture()
def hand(spark):
    return spark.createDataFrame(HAND, "x int, y int")


def test_cell_ids(spark):
    df = spark.createDataFrame([(1, 10), (30, 50), (20, 19), (21, 0), (10000, 999)], "x int, y int")
    assert [r.cell_id for r in cells.assign_cells(df).collect()] == [1, 1002, 1, 2, 25000]


def test_out_of_grid_rows(hand):
    reasons = sorted((r.x, r.y, r.reason) for r in cells.out_of_grid_points(hand).collect() if r.x is not None and r.y is not None)
    assert reasons == [(0, 0, "outside"), (1, -1, "outside"), (1, 1000, "outside"), (10001, 0, "outside")]
    assert cells.out_of_grid_points(hand).count() + cells.assign_cells(hand, on_error="drop").count() == len(HAND)


def test_assign_cells_can_fail(hand):
    with pytest.raises(Exception, match="outside the grid"):
        cells.assign_cells(hand, on_error="fail").count()


def test_corner_neighbours(spark):
    ids = spark.createDataFrame([(1,), (500,), (24501,), (25000,), (501,)], "cell_id bigint")
    got = {}
    for r in cells.cell_neighbors(ids).collect():
        got.setdefault(r.cell_id, set()).add(r.neighbor_id)
    assert got[1] == {2, 501, 502}
    assert got[500] == {499, 999, 1000}
    assert got[24501] == {24001, 24002, 24502}
    assert got[25000] == {24499, 24500, 24999}
    assert got[501] == {1, 2, 502, 1001, 1002}


def test_hand_densities(hand):
    pops = cells.cell_populations(hand)
    occupied = {r.cell_id: r.density for r in cells.relative_density(pops).collect()}
    expected = {1: 8 / 3, 1000: 2.0, 1002: 1.5, 501: 0.75, 500: 0.5, 2: 1 / 3, 24501: None, 25000: None}
    assert occupied.keys() == expected.keys()
    for cell, value in expected.items():
        assert occupied[cell] == (None if value is None else pytest.approx(value)), cell
    everything = {r.cell_id: r.density for r in cells.relative_density(pops, neighbors="all").collect()}
    assert everything[1] == pytest.approx(4.0) and everything[1000] == pytest.approx(10.0)
    assert everything[1002] == pytest.approx(12.0) and everything[2] == pytest.approx(5 / 6)
    assert everything[501] == pytest.approx(5 / 4) and everything[500] == pytest.approx(3 / 2)
    assert everything[24501] is None and everything[25000] is None
    top = [r.cell_id for r in cells.top_dense_cells(cells.relative_density(pops), 50).collect()]
    assert top == [1, 1000, 1002, 501, 500, 2, 24501, 25000]


def test_neighbour_statistics_equal_aggregated_pairs(hand):
    pops = cells.cell_populations(hand)
    for mode in ("occupied", "all"):
        stats = {r.cell_id: (r.neighbor_count, r.neighbor_sum) for r in cells.neighbor_stats(pops, neighbors=mode).collect()}
        pairs = {}
        for r in cells.neighbor_populations(pops, neighbors=mode).collect():
            n, s = pairs.get(r.cell_id, (0, 0))
            pairs[r.cell_id] = (n + 1, s + r.neighbor_population)
        for cell, value in stats.items():
            assert pairs.get(cell, (0, 0)) == value, (mode, cell)


def test_degenerate_grids(spark):
    df = spark.createDataFrame([(1, 0), (2, 0), (3, 0), (3, 0)], "x int, y int")
    line = Grid(cell_size=1, n_cols=3, n_rows=1)
    got = {r.cell_id: (r.neighbor_count, r.neighbor_sum) for r in cells.neighbor_stats(cells.cell_populations(df, line), line, "all").collect()}
    assert got == {1: (1, 1), 2: (2, 3), 3: (1, 1)}
    single = Grid(cell_size=10, n_cols=1, n_rows=1)
    assert [tuple(r) for r in cells.relative_density(cells.cell_populations(df, single), single).collect()] == [(1, 4, None)]


def test_empty_input(spark):
    empty = spark.createDataFrame([], "x int, y int")
    assert cells.density_report(empty).count() == 0
    assert cells.grid_summary(empty).collect()[0].occupied_cells == 0


def test_populations_do_not_depend_on_partitioning(spark, sf001):
    pts = spark.read.parquet(f"{sf001}/points.parquet")
    a = sorted(cells.relative_density(cells.cell_populations(pts)).collect())
    b = sorted(cells.relative_density(cells.cell_populations(pts.repartition(17))).collect())
    assert a == b


CASES = [
    (jobs.assign_cells, sql.IN_GRID_POINTS_WITH_CELL, False),
    (jobs.out_of_grid_points, sql.POINTS_OUTSIDE_GRID, False),
    (jobs.cell_populations, sql.POPULATION_PER_CELL, False),
    (jobs.cell_neighbors, sql.NEIGHBORS_OF_OCCUPIED_CELLS, False),
    (jobs.neighbor_populations, sql.OCCUPIED_NEIGHBOR_PAIRS, False),
    (jobs.neighbor_populations_all, sql.ALL_NEIGHBOR_PAIRS, False),
    (jobs.neighbor_stats, sql.OCCUPIED_NEIGHBOR_STATS, False),
    (jobs.neighbor_stats_all, sql.ALL_NEIGHBOR_STATS, False),
    (jobs.relative_density, sql.DENSITY_OVER_OCCUPIED_NEIGHBORS, False),
    (jobs.relative_density_all, sql.DENSITY_OVER_ALL_NEIGHBORS, False),
    (jobs.top_dense_cells, sql.TOP_50_DENSE_CELLS, True),
    (jobs.top_dense_cells_all, sql.TOP_50_DENSE_CELLS_ALL_NEIGHBORS, True),
    (jobs.lookup_cells, sql.LISTED_CELL_POPULATIONS, False),
    (jobs.lookup_cells_in_stored_points, sql.LISTED_CELL_POPULATIONS, False),
    (jobs.empty_cells, sql.CELLS_WITHOUT_POINTS, False),
    (jobs.isolated_cells, sql.CELLS_WITHOUT_OCCUPIED_NEIGHBORS, False),
    (jobs.density_outlier_cells, sql.CELLS_AT_LEAST_THREE_TIMES_NEIGHBOR_MEAN, False),
    (jobs.cell_population_ranks, sql.CELLS_RANKED_BY_POPULATION, False),
    (jobs.grid_summary, sql.GRID_SUMMARY, False),
    (jobs.relative_density_square_grid, sql.DENSITY_ON_SQUARE_GRID, False),
    (jobs.relative_density_coarse, sql.DENSITY_ON_COARSE_GRID, False),
]


@pytest.mark.parametrize("job,reference,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, reference, ordered):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), reference, data_dir, ordered=ordered, rel=1e-12)


def test_default_grid_bounds():
    assert (DEFAULT_GRID.x_max, DEFAULT_GRID.y_max, DEFAULT_GRID.n_cells) == (10000, 999, 25000)
