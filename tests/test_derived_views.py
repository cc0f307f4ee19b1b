"""Published figures for purchases and points derived from the orders and lineitem tables.

Totals are scaled from order prices and points from line-item prices and keys,
which gives a second, differently shaped input for the purchase rule and the
density ranking; the figures below were computed independently for these views.
"""

from __future__ import annotations

import pytest

from tillgrid.functions.grid import DEFAULT_GRID
from tillgrid.operators import cells
from tillgrid.operators import purchases as ops

TRANSACTIONS_VIEW = """
SELECT o_orderkey AS trans_id,
       o_custkey AS cust_id,
       CAST(FLOOR(o_totalprice / 5) AS DOUBLE) / 100 AS total,
       o_orderkey % 10 + 1 AS num_items,
       o_orderpriority AS description
FROM orders
"""

POINTS_VIEW = """
SELECT CAST(CAST(ROUND(l_extendedprice * 100) AS BIGINT) % 10000 + 1 AS INT) AS x,
       CAST((l_orderkey * 7 + l_partkey * 13) % 1000 AS INT) AS y
FROM lineitem
"""

FIGURES = {
    "sf0.001": dict(rows=1500, rows_200=1190, rows_600=601, sizes=10, customers_200=150, customers_600=147,
                    selected=143, points=6000, occupied=5309, pairs=41771, occupied_pairs=8974, isolated=817,
                    densest=19067, density=4.0, rank_50=1450),
    "sf0.01": dict(rows=15000, rows_200=12043, rows_600=6033, sizes=10, customers_200=1499, customers_600=1470,
                   selected=1429, points=60000, occupied=22782, pairs=179242, occupied_pairs=163328, isolated=0,
                   densest=6227, density=7.7778, rank_50=12282),
}


@pytest.mark.parametrize("scale", sorted(FIGURES))
def test_figures(spark, data_root, scale):
    want = FIGURES[scale]
    folder = f"{data_root}/{scale}"
    orders = spark.read.parquet(f"{folder}/orders.parquet")
    lineitem = spark.read.parquet(f"{folder}/lineitem.parquet")
    tx = spark.sql(TRANSACTIONS_VIEW.replace("FROM orders", "FROM {orders}"), orders=orders)
    pts = spark.sql(POINTS_VIEW.replace("FROM lineitem", "FROM {lineitem}"), lineitem=lineitem)

    report = ops.transaction_report(tx)
    assert tx.count() == want["rows"]
    assert report.at_least_low.count() == want["rows_200"]
    assert report.at_least_high.count() == want["rows_600"]
    assert report.stats_by_item_count.count() == want["sizes"]
    assert report.items_per_customer.count() == want["customers_200"]
    assert report.transactions_per_customer.count() == want["customers_600"]
    assert report.selected_customers.count() == want["selected"]
    joined = ops.customers_below_ratio(report.transactions_per_customer, report.items_per_customer)
    assert joined.count() == want["selected"]

    summary = cells.grid_summary(pts, DEFAULT_GRID).first()
    assert summary.points == want["points"]
    assert summary.occupied_cells == want["occupied"]
    assert summary.neighbor_pairs == want["pairs"]
    assert summary.occupied_pairs == want["occupied_pairs"]
    assert summary.isolated_cells == want["isolated"]
    ranked = cells.top_dense_cells(cells.relative_density(cells.cell_populations(pts)), 50).collect()
    assert ranked[0].cell_id == want["densest"]
    assert round(ranked[0].density, 4) == pytest.approx(want["density"])
    assert ranked[49].cell_id == want["rank_50"]
