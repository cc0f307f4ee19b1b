"""Clusters, nearest positions, adaptive squares and hot spots against brute force."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillgrid.functions.grid import DEFAULT_GRID, Grid
from tillgrid.functions.normal import upper_tail
from tillgrid.operators import clusters, hotspots, neighbors


def crowds(seed: int, spread: int = 90) -> list[tuple[int | None, int | None]]:
    """Made-up points: two crowds, a line between them, scattered and repeated points, and missing coordinates."""
    draw = random.Random(seed)
    points = [(int(draw.gauss(cx, 9)), int(draw.gauss(cy, 9))) for cx, cy in ((-20, 10), (60, 40)) for _ in range(120)]
    points += [(x, 25) for x in range(-10, 30, 3)] + [(draw.randint(-spread, spread), draw.randint(-spread, spread)) for _ in range(60)]
    return points + points[:40] + [(None, 3), (4, None), (4000, 4000)]


def frame(spark, points):
    return spark.createDataFrame(points, "x int, y int").repartition(5)


@pytest.mark.parametrize("seed,share,strip", [(1, 20, 4096), (2, 12, 50), (3, 60, 64)])
def test_clusters_match_brute_force(spark, seed, share, strip):
    points = crowds(seed)
    population = Counter(p for p in points if None not in p)
    near = {p: [q for q in population if (p[0] - q[0]) ** 2 + (p[1] - q[1]) ** 2 <= 400] for p in population}
    cores = {p for p in population if sum(population[q] for q in near[p]) * share >= population.total()}
    cluster = {}
    for core in sorted(cores):  # so the first core met is the cluster's smallest
        waiting = [core] if core not in cluster else []
        while waiting:
            p = waiting.pop()
            if p not in cluster:
                cluster[p] = core
                waiting += [q for q in near[p] if q in cores]
    for p in set(population) - cores:
        reached = [q for q in near[p] if q in cores]
        cluster[p] = cluster[min(reached, key=lambda q: ((p[0] - q[0]) ** 2 + (p[1] - q[1]) ** 2, q))] if reached else (None, None)
    expected = {(*p, n, p in cores, *cluster[p]) for p, n in population.items()}
    assert len({c for c in cluster.values() if c[0] is not None}) > 1
    assert {tuple(r) for r in clusters.density_clusters(frame(spark, points), 20, share, strip).collect()} == expected


@pytest.mark.parametrize("points", [crowds(4), crowds(5, 2000), [(i, 0) for i in range(5)], [(1, 1), (1, 1)], []], ids=["near", "far", "few", "one", "none"])
def test_nearest_positions_match_brute_force(spark, points):
    positions = {p for p in points if None not in p}
    expected = set()
    for x, y in positions:
        others = sorted(((x - a) ** 2 + (y - b) ** 2, a, b) for a, b in positions if (a, b) != (x, y))
        expected |= {(x, y, rank, a, b, math.sqrt(square)) for rank, (square, a, b) in enumerate(others[:8], 1)}
    got = neighbors.nearest_positions(frame(spark, points), first_side=4).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_crowded_positions_pick_their_nearest_from_lists(spark):
    # a made-up crowd: every position of a square is taken
    crowd = frame(spark, [(x, y) for x in range(20) for y in range(20)])
    cell = [F.floor(F.col(name) / 3).alias(to) for name, to in (("x", "col"), ("y", "row"))]
    ready, others = crowd.select("x", "y", *cell), crowd.select(F.col("x").alias("near_x"), F.col("y").alias("near_y"), *cell)
    around = F.array(*(F.struct(F.lit(i).alias("dx"), F.lit(j).alias("dy")) for i in (-1, 0, 1) for j in (-1, 0, 1)))
    listed, paired = (find(ready, others, around, 8, 3) for find in (neighbors._nearest_in_lists, neighbors._nearest_in_pairs))
    order = ["x", "y", "rank", "near_x", "near_y", "square"]
    got = sorted(map(tuple, listed.select(order).collect()))
    assert len(got) == 400 * 8 and got == sorted(map(tuple, paired.select(order).collect()))
    # pairs would have to be shuffled and sorted for a window
    assert "Window" not in listed._jdf.queryExecution().executedPlan().toString()
    # each position travels once to its tile and the tiles it borders on, not to every block around it
    assert listed._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("few", [0, 50, 10_000])
def test_many_and_few_searching_positions_find_the_same(spark, monkeypatch, few):
    points = crowds(7, 2000)  # with repeated points and missing coordinates
    monkeypatch.setattr(neighbors, "FEW", few)
    positions = {p for p in points if None not in p}
    expected = set()
    for x, y in positions:
        others = sorted(((x - a) ** 2 + (y - b) ** 2, a, b) for a, b in positions if (a, b) != (x, y))
        expected |= {(x, y, rank, a, b, math.sqrt(square)) for rank, (square, a, b) in enumerate(others[:8], 1)}
    got = neighbors.nearest_positions(frame(spark, points)).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


@pytest.mark.parametrize("grid,limit", [(Grid(10, 9, 5, 1, 0), 10), (Grid(10, 9, 5, 1, 0), 3), (DEFAULT_GRID, 100)])
def test_squares_are_split_until_they_hold_few_points(spark, grid, limit):
    points = crowds(6)
    inside = [p for p in points if None not in p and grid.x_min <= p[0] <= grid.x_max and grid.y_min <= p[1] <= grid.y_max]
    expected = set()

    def split(a, b, side):
        held = sum(a <= x < a + side and b <= y < b + side for x, y in inside)
        if held > limit and side > 1:
            half = side // 2
            for dx, dy in ((0, 0), (half, 0), (0, half), (half, half)):
                split(a + dx, b + dy, half)
        elif held:
            expected.add((a, b, side, held))

    split(grid.x_min, grid.y_min, 128 if grid is not DEFAULT_GRID else 16384)
    assert {tuple(r) for r in hotspots.adaptive_cells(frame(spark, points), grid, limit).collect()} == expected


def plain_hot_spots(points, grid):
    held = Counter(((x - grid.x_min) // grid.cell_size, (y - grid.y_min) // grid.cell_size) for x, y in points)
    cells = [(c, r) for r in range(grid.n_rows) for c in range(grid.n_cols)]
    n, mean = len(cells), sum(held[c] for c in cells) / len(cells)
    deviation = math.sqrt(sum((held[c] - mean) ** 2 for c in cells) / n)
    scores = {}
    for c, r in cells:
        block = [(c + i, r + j) for i in (-1, 0, 1) for j in (-1, 0, 1) if 0 <= c + i < grid.n_cols and 0 <= r + j < grid.n_rows]
        w = len(block)
        scores[c, r] = (sum(held[b] for b in block) - mean * w) / (deviation * math.sqrt((n * w - w * w) / (n - 1)))
    chance = {c: math.erfc(z / math.sqrt(2)) / 2 for c, z in scores.items()}
    order = sorted(chance.values())
    bound = max((p for i, p in enumerate(order, 1) if p <= 0.05 * i / n), default=-1)
    return {r * grid.n_cols + c + 1: (held[c, r], scores[c, r], chance[c, r] <= bound) for c, r in cells}


def test_hot_spots_match_plain_scores(spark):
    grid = Grid(10, 40, 30, 1, 0)
    draw = random.Random(7)
    spread = [(draw.randint(1, grid.x_max), draw.randint(0, grid.y_max)) for _ in range(6000)]
    crowd = [(int(draw.gauss(200, 12)), int(draw.gauss(100, 12))) for _ in range(300)]
    for points, hot in ((spread + crowd, True), (spread, False)):
        got = {r.cell_id: r for r in hotspots.hot_spots(frame(spark, points + [(None, 1), (0, 0)]), grid).collect()}
        expected = plain_hot_spots(points, grid)
        assert got.keys() == expected.keys()
        assert all((got[c].population, got[c].hot) == (n, h) and math.isclose(got[c].z, z, rel_tol=1e-9, abs_tol=1e-9) for c, (n, z, h) in expected.items())
        assert sum(r.hot for r in got.values()) > 5 if hot else sum(r.hot for r in got.values()) < 5
    for even in ([], [(x, y) for x in range(5, 400, 10) for y in range(5, 300, 10)]):
        assert hotspots.hot_spots(frame(spark, even), grid).where("hot or z is not null").count() == 0


def test_upper_tail(spark):
    values = [i / 7 for i in range(-60, 100)]
    for z, p in spark.createDataFrame([(v,) for v in values], "z double").select("z", upper_tail(F.col("z"))).collect():
        assert math.isclose(p, math.erfc(z / math.sqrt(2)) / 2, rel_tol=1e-11)
