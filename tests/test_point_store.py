"""Points stored by area: complete, and read from few files."""

from __future__ import annotations

import random

import pytest

from tillgrid.sources import point_store


def interleaved(x: int, y: int) -> int:
    """The bits of y and x in turn, from the highest, as a signed number."""
    pairs = zip(f"{y + 2**31:032b}", f"{x + 2**31:032b}", strict=True)
    return int("".join(a + b for a, b in pairs), 2) - 2**63


def test_codes_interleave_bits(spark):
    values = [0, 1, -1, 5, 9999, -(2**31), 2**31 - 1]
    rows = spark.createDataFrame([(x, y) for x in values for y in values], "x int, y int")
    for x, y, code in rows.select("x", "y", point_store.morton_code(rows.x, rows.y)).collect():
        assert code == interleaved(x, y)


@pytest.fixture(scope="module")
def points():
    rng = random.Random(4)
    spread = [(rng.randrange(-500, 10_000), rng.randrange(1000)) for _ in range(4000)]
    return spread + [(777, 77)] * 2000 + [(None, 5), (5, None), (None, None)]


def test_small_areas_open_few_files(spark, scratch, points):
    folder = f"{scratch}/points"
    point_store.write_points(spark.createDataFrame(points, "x int, y int"), folder, files=32)
    assert spark.read.parquet(f"{folder}/points").count() == len(points)
    for areas, most in [([(4000, 4050, 300, 350)], 4), ([(770, 780, 70, 80), (0, 20, 0, 20), (775, 790, 60, 90)], 16), ([(20_000, 20_010, 0, 9)], 0), ([], 0)]:
        found = point_store.points_in(spark, folder, areas)
        inside = lambda x, y: x is not None and y is not None and any(a <= x <= b and c <= y <= d for a, b, c, d in areas)
        assert sorted(tuple(r) for r in found.collect()) == sorted(p for p in points if inside(*p))
        assert len(found.inputFiles()) <= most
