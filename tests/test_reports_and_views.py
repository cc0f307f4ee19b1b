"""Previews, sorted reports, SQL over named results, and grid geometry on random points."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from tillgrid.functions.grid import Grid
from tillgrid.operators import cells
from tillgrid.operators.reports import first_rows, sort_report
from tillgrid.sources import text
from tillgrid.sources.views import sql_over_views

SCHEMA = "trans_id bigint, cust_id bigint, total double, num_items bigint, description string"


def test_first_rows_is_a_total_order(spark):
    # made-up rows with ties on the ordering column and a NULL
    rows = [(3, 1, 10.0, 1, "b"), (3, 1, 10.0, 1, "a"), (None, 2, 5.0, 1, "z"), (1, 9, 1.0, 2, "q")]
    df = spark.createDataFrame(rows, SCHEMA)
    got = [tuple(r) for r in first_rows(df.repartition(3), 3, by=["trans_id"]).collect()]
    assert got == [(None, 2, 5.0, 1, "z"), (1, 9, 1.0, 2, "q"), (3, 1, 10.0, 1, "a")]
    assert [r.trans_id for r in sort_report(df, ["trans_id"]).collect()][:2] == [None, 1]


def test_sql_over_named_results(spark):
    df = spark.createDataFrame([(1, 7, 300.0, 2, "a"), (2, 7, 700.0, 1, "b"), (3, 8, 100.0, 1, "c")], SCHEMA)
    out = sql_over_views(
        spark,
        "SELECT cust_id, count(*) AS n FROM big WHERE total >= 200 GROUP BY cust_id ORDER BY cust_id",
        big=df,
    )
    assert [tuple(r) for r in out.collect()] == [(7, 2)]


def test_point_text_files(spark, scratch):
    path = f"{scratch}/points"
    # made-up point lines: valid, extra field, padded, and a header
    spark.createDataFrame([("1,2",), ("3,4,5",), (" 6 ,7",), ("x,y",)], "value string").coalesce(1).write.text(path)
    assert sorted(tuple(r) for r in text.read_points(spark, path, on_error="drop").collect()) == [(1, 2), (3, 4), (6, 7)]


def _cell(grid: Grid, x: int, y: int):
    col, row = (x - grid.x_min) // grid.cell_size, (y - grid.y_min) // grid.cell_size
    if 0 <= col < grid.n_cols and 0 <= row < grid.n_rows:
        return row * grid.n_cols + col + 1
    return None


GRIDS = st.builds(
    Grid,
    cell_size=st.integers(1, 30),
    n_cols=st.integers(1, 12),
    n_rows=st.integers(1, 12),
    x_min=st.integers(-50, 50),
    y_min=st.integers(-50, 50),
)
POINTS = st.lists(st.tuples(st.integers(-400, 400), st.integers(-400, 400)), min_size=1, max_size=60)


@settings(max_examples=15, deadline=None)
@given(grid=GRIDS, points=POINTS)
def test_cells_and_neighbours_on_random_grids(spark, grid, points):
    df = spark.createDataFrame(points, "x int, y int")
    got = sorted((r.x, r.y, r.cell_id) for r in cells.assign_cells(df, grid, on_error="drop").collect())
    expected = sorted((x, y, _cell(grid, x, y)) for x, y in points if _cell(grid, x, y) is not None)
    assert got == expected
    pops = cells.cell_populations(df, grid)
    pairs = {(r.cell_id, r.neighbor_id) for r in cells.neighbor_populations(pops, grid).collect()}
    assert all((b, a) in pairs for a, b in pairs)
    total = sum(r.population for r in pops.collect())
    assert total == len(expected)


def test_existing_views_are_left_alone(spark):
    import pytest

    mine = spark.createDataFrame([(1,)], "a int")
    mine.createOrReplaceTempView("own_rows")
    with pytest.raises(ValueError, match="own_rows"):
        sql_over_views(spark, "SELECT * FROM own_rows", own_rows=spark.range(5))
    assert [r.a for r in spark.table("own_rows").collect()] == [1]
    assert sql_over_views(spark, "SELECT * FROM some_rows", some_rows=spark.range(5)).count() == 5
    assert not spark.catalog.tableExists("some_rows")
    spark.catalog.dropTempView("own_rows")


def test_decimal_means_are_the_nearest_doubles(spark, sf001):
    from collections import defaultdict
    from fractions import Fraction

    from tillgrid.plans import purchase_jobs

    cents = defaultdict(list)
    for r in spark.read.parquet(f"{sf001}/purchases.parquet").where("total >= 200 AND NOT isnan(total)").collect():
        cents[r.num_items].append(round(r.total * 100))
    for r in purchase_jobs.total_stats_by_item_count_decimal(spark, sf001).collect():
        own = cents[r.num_items]
        assert r.avg_total == float(Fraction(sum(own), 100 * len(own)))


def test_report_from_text_files_delivers_every_step(spark, scratch):
    from tillgrid.plans import feed_jobs

    # made-up purchases of two customers, and a header
    for name, rows in {"a": ["trans_id,cust_id", "1,7,700,9,x"], "b": ["2,7,250,1,y", "3,8,100,2,z"]}.items():
        spark.createDataFrame([(r,) for r in rows], "value string").coalesce(1).write.text(f"{scratch}/files/{name}")
    lines = feed_jobs.text_lines(spark, f"{scratch}/files")
    report = feed_jobs.run_purchase_report(lines, f"{scratch}/out")
    aside = spark.read.parquet(f"{scratch}/out/malformed").collect()
    assert [r.line for r in aside] == ["trans_id,cust_id"] and "/files/a/" in aside[0].source_file
    assert sorted(r.trans_id for r in spark.read.parquet(f"{scratch}/out/at_least_low").collect()) == [1, 2]
    results = feed_jobs.combined_results(report).groupBy("result").count()
    assert {r.result: r["count"] for r in results.collect()} == {
        "rows_200": 2, "rows_600": 1, "basket_stats": 2, "items_per_customer": 1, "rows_per_customer": 1, "selected": 1}
