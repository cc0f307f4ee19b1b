"""Connected regions of cells: cells linked when they are grid neighbours.

Labels are found by iterated minimum-label propagation with pointer jumping:
each round every cell takes the smallest label among itself and its linked
cells, then the label of its label. The number of rounds grows with the
logarithm of a region's extent rather than with its size. Each round is a
handful of joins and aggregates on a table bounded by the grid, and its result
is checkpointed to the session's checkpoint folder so lineage stays short and a
lost executor only repeats the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgrid.functions.grid import DEFAULT_GRID, NEIGHBOR_OFFSETS, Grid
from tillgrid.operators.cells import shift_cells, relative_density


def linked_pairs(cells: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """(cell_id, other_id) for every ordered pair of neighbouring cells of ``cells``."""
    ids = cells.select("cell_id")
    shifted = shift_cells(ids, grid, NEIGHBOR_OFFSETS).select("cell_id", F.col("target_id").alias("other_id"))
    return shifted.join(ids.select(F.col("cell_id").alias("other_id")), "other_id", "left_semi")


def smallest_linked(links: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """(node, label) of every node of ``links(a, b)``; label is the smallest node that it is linked with, over any number of links."""
    both = links.select("a", "b").union(links.select("b", "a")).checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select("node", F.least("node", "near").alias("label")).checkpoint()
    for _ in range(max_rounds):
        seen = labels.select(F.col("node").alias("b"), F.col("label").alias("seen"))
        offered = both.join(seen, "b").groupBy(F.col("a").alias("node")).agg(F.min("seen").alias("offer"))
        step = labels.join(offered, "node").select("node", F.col("label").alias("old"), F.least("label", "offer").alias("label"))
        via = labels.select(F.col("node").alias("label"), F.col("label").alias("via"))
        jumped = step.join(via, "label").select("node", "old", F.least("label", "via").alias("label")).checkpoint()
        labels = jumped.select("node", "label")
        if jumped.where("label != old").isEmpty():
            return labels
    raise RuntimeError(f"no end of links after {max_rounds} rounds")


def connected_regions(cells: DataFrame, grid: Grid = DEFAULT_GRID, max_rounds: int = 1000) -> DataFrame:
    """cell_id, region_id (smallest cell_id of its region), region_cells for each cell of ``cells``."""
    # the input is computed once
    ids = cells.select("cell_id").distinct().checkpoint()
    labels = smallest_linked(linked_pairs(ids, grid).toDF("a", "b"), max_rounds)
    # a cell without neighbours is a region of its own
    labels = ids.join(labels, ids.cell_id == labels.node, "left").select("cell_id", F.coalesce("label", "cell_id").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("region_cells"))
    return labels.join(sizes, "label").select("cell_id", F.col("label").alias("region_id"), "region_cells")


def dense_cell_regions(pops: DataFrame, grid: Grid = DEFAULT_GRID, min_density: float = 1.5) -> DataFrame:
    """Connected regions of dense cells (density over occupied neighbours >= ``min_density``)."""
    dense = relative_density(pops, grid).where(F.col("density") >= min_density).select("cell_id")
    return connected_regions(dense, grid)
