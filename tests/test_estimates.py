"""Estimates, samples and models, checked against exact brute-force answers."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import duckdb_rows
from tillgrid.functions.grid import DEFAULT_GRID
from tillgrid.operators import cells, regions
from tillgrid.plans import grid_jobs, purchase_jobs


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_distinct_customer_estimates(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = purchase_jobs.approx_distinct_customers(spark, data_dir).first()
    _, rows = duckdb_rows(
        "SELECT count(DISTINCT cust_id), count(DISTINCT cust_id) FILTER (WHERE total >= 200 AND NOT isnan(total))"
        " FROM purchases",
        data_dir,
    )
    exact_all, exact_200 = rows[0]
    assert abs(got.all_customers - exact_all) <= 0.05 * exact_all
    assert abs(got.customers_200 - exact_200) <= 0.05 * exact_200


def test_distinct_point_estimate(spark, odd):
    got = grid_jobs.approx_distinct_points(spark, odd).first().distinct_points
    _, rows = duckdb_rows(
        "SELECT count(*) FROM (SELECT DISTINCT x, y FROM points WHERE x BETWEEN 1 AND 10000 AND y BETWEEN 0 AND 999)",
        odd,
    )
    assert abs(got - rows[0][0]) <= 0.05 * rows[0][0]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_quantiles_within_two_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {r.num_items: r for r in purchase_jobs.approx_total_quantiles_by_item_count(spark, data_dir).collect()}
    groups = {}
    for n, t in spark.read.parquet(f"{data_dir}/purchases.parquet").select("num_items", "total").collect():
        if n is not None and t is not None and not math.isnan(t):
            groups.setdefault(n, []).append(t)
    assert set(got) == set(groups)
    for n, values in groups.items():
        values.sort()
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            exact = values[max(math.ceil(q * len(values)), 1) - 1]
            assert abs(getattr(got[n], name) - exact) <= max(0.02 * abs(exact), 0.01), (n, name)


def test_heavy_cells(spark, sf001):
    got = {r.cell_id: r.population_estimate for r in grid_jobs.approx_heavy_cells(spark, sf001).collect()}
    pops = {r.cell_id: r.population for r in grid_jobs.cell_populations(spark, sf001).collect()}
    n = sum(pops.values())
    assert {c for c, p in pops.items() if p >= 0.01 * n} <= set(got)
    assert all(pops[c] >= 0.009 * n and abs(v - pops[c]) <= 0.01 * pops[c] for c, v in got.items())


def test_sample_is_a_repeatable_subset(spark, sf001):
    a = purchase_jobs.sample_purchases(spark, sf001)
    rows = a.collect()
    n = spark.read.parquet(f"{sf001}/purchases.parquet").count()
    assert abs(len(rows) - 0.01 * n) <= 5 * math.sqrt(0.0099 * n) + 1
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, purchase_jobs.sample_purchases(spark, sf001).collect()), key=str)
    tx = spark.read.parquet(f"{sf001}/purchases.parquet")
    assert a.exceptAll(tx).count() == 0


def test_kmeans_assigns_each_cell_to_its_nearest_centre(spark, sf001):
    got = grid_jobs.kmeans_point_clusters(spark, sf001).collect()
    occupied = grid_jobs.cell_populations(spark, sf001).count()
    assert len(got) == occupied
    centres = {r.cluster: (r.center_x, r.center_y) for r in got}
    assert len(centres) <= 40
    ids = sorted(centres)
    matrix = np.array([centres[i] for i in ids])
    for r in got:
        col, row = (r.cell_id - 1) % 500, (r.cell_id - 1) // 500
        point = np.array([1 + col * 20 + 9.5, row * 20 + 9.5])
        d = ((matrix - point) ** 2).sum(axis=1)
        assert d[ids.index(r.cluster)] <= d.min() + 1e-6


def _components(cell_ids, n_cols=500, n_rows=50):
    """Brute-force union-find over neighbouring cells."""
    parent = {c: c for c in cell_ids}

    def find(c):
        while parent[c] != c:
            parent[c] = parent[parent[c]]
            c = parent[c]
        return c

    for c in cell_ids:
        col, row = (c - 1) % n_cols, (c - 1) // n_cols
        for dc in (-1, 0, 1):
            for dr in (-1, 0, 1):
                nc, nr = col + dc, row + dr
                if (dc or dr) and 0 <= nc < n_cols and 0 <= nr < n_rows:
                    other = nr * n_cols + nc + 1
                    if other in parent:
                        a, b = find(c), find(other)
                        if a != b:
                            parent[max(a, b)] = min(a, b)
    groups = {}
    for c in cell_ids:
        groups.setdefault(find(c), []).append(c)
    return {c: (min(g), len(g)) for g in groups.values() for c in g}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_dense_regions_match_union_find(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {r.cell_id: (r.region_id, r.region_cells) for r in grid_jobs.dense_cell_regions(spark, data_dir).collect()}
    dense = [
        r.cell_id
        for r in grid_jobs.relative_density(spark, data_dir).where(F.col("density") >= 1.5).collect()
    ]
    assert got == _components(dense)


def test_regions_on_a_long_snake(spark):
    # a made-up path of 300 cells winding over three grid rows: many rounds of propagation
    ids = [c for c in range(1, 301)] + [c for c in range(1001, 1301)] + [301 + 500 * 0 + 200, 801]
    df = spark.createDataFrame([(c,) for c in ids], "cell_id bigint")
    got = {r.cell_id: (r.region_id, r.region_cells) for r in regions.connected_regions(df, DEFAULT_GRID).collect()}
    assert got == _components(ids)


def test_population_ranks_share_ties(spark):
    pops = spark.createDataFrame([(1, 5), (2, 5), (3, 7), (4, 1)], "cell_id bigint, population bigint")
    got = {r.cell_id: (r.pop_rank, r.share) for r in cells.population_ranks(pops).collect()}
    assert got == {3: (1, 7 / 18), 1: (2, 5 / 18), 2: (2, 5 / 18), 4: (4, 1 / 18)}


def test_kmeans_centres_are_the_means_of_their_points(spark, sf0001):
    got = grid_jobs.kmeans_point_clusters(spark, sf0001)
    centres = np.array(sorted({(r.center_x, r.center_y) for r in got.collect()}))
    points = spark.read.parquet(f"{sf0001}/points.parquet").where("x BETWEEN 1 AND 10000 AND y BETWEEN 0 AND 999")
    points = points.toPandas()[["x", "y"]].to_numpy(float)
    nearest = ((points[:, None, :] - centres[None]) ** 2).sum(axis=2).argmin(axis=1)
    for i, centre in enumerate(centres):
        assert np.allclose(points[nearest == i].mean(axis=0), centre, atol=0.01)
