"""The nearest other positions of every position, however far away they are.

Positions look for neighbours in their own cell of a square grid and the eight around
it. Those whose k-th neighbour is nearer than the block's edge are done; the others look
again with cells twice as wide. So crowded positions meet few others, and only lone ones,
of which a cell holds few, search wide.

While cells are small, several of them make a tile. A tile's positions and those up to a
cell around it are brought together once, and each position picks its nearest from the
list of its block. Pairs of positions are made only for wide cells or few positions, and
only of those near enough to be sure of.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FIRST_SIDE = 3
#: The side of tiles. Cells up to this wide are searched in lists, of at most (3 * 24) ** 2 positions.
LIST_SIDE = 24
#: So many positions at most are sent to every executor to meet the others there.
FEW = 10_000


def distinct_positions(points: DataFrame) -> DataFrame:
    """The different (x, y) of points with both coordinates."""
    return points.where("x is not null and y is not null").select("x", "y").distinct()


def _square(near_x: Column, near_y: Column) -> Column:
    """The squared distance from (x, y); doubles hold it exactly up to distances of 60 million, and none is too large for them."""
    return F.pow(near_x.cast("double") - F.col("x"), F.lit(2)) + F.pow(near_y.cast("double") - F.col("y"), F.lit(2))


def _by_cells(tiles: DataFrame, axis: str, tile: str, side: int) -> DataFrame:
    """Splits tiles along an axis: for each of their cells, what they hold up to a cell away and what they ask in the cell itself."""
    width = LIST_SIDE // side * side
    edges = F.transform(
        F.sequence(F.col(tile) * width, F.col(tile) * width + width - side, F.lit(side).cast("long")),
        lambda low: F.struct((low - side).alias("before"), low.alias("low"), (low + side).alias("high"), (low + 2 * side).alias("after")),
    )
    return tiles.select("*", F.inline(edges)).select(
        *(name for name in tiles.columns if name not in ("held", "asking", tile)),
        F.filter("held", lambda p: (p[axis] >= F.col("before")) & (p[axis] < F.col("after"))).alias("held"),
        F.filter("asking", lambda p: (p[axis] >= F.col("low")) & (p[axis] < F.col("high"))).alias("asking"),
    )


def _nearest_in_lists(ready: DataFrame, others: DataFrame, around: Column, k: int, side: int) -> DataFrame:
    """The ``k`` nearest of those positions of ``ready`` that have as many nearer than their block's edge; the rest of ``ready`` without rank.

    ``others`` has the positions of ``ready``, too, and each once.
    """
    tile = lambda cell: F.floor(cell / (LIST_SIDE // side))
    place = lambda col, row: (tile(col).alias("tile_x"), tile(row).alias("tile_y"))
    # a tile gets each position of its own cells and of the cells around it once
    new = lambda cell, step: (step == -1) | (tile(cell + step) != tile(cell + step - 1))
    col, row, dx, dy = map(F.col, ("col", "row", "dx", "dy"))
    held = others.select("near_x", "near_y", "col", "row", F.inline(around)).where(new(col, dx) & new(row, dy))
    held = held.select(*place(col + dx, row + dy), F.col("near_x").alias("x"), F.col("near_y").alias("y"), F.lit(False).alias("asks"))
    members = held.unionByName(ready.select(*place(col, row), "x", "y", F.lit(True).alias("asks")))
    tiles = members.groupBy("tile_x", "tile_y").agg(F.collect_list(F.struct("x", "y", "asks")).alias("members"))
    tiles = tiles.select("tile_x", "tile_y", F.filter("members", lambda p: ~p.asks).alias("held"), F.filter("members", lambda p: p.asks).alias("asking"))

    blocks = _by_cells(_by_cells(tiles, "y", "tile_y", side), "x", "tile_x", side)
    searched = blocks.select("held", F.inline_outer("asking")).where("asks")
    sure = searched.select("x", "y", F.filter("held", lambda p: _square(p.x, p.y) < (side + 1) ** 2).alias("sure"))
    apart = F.transform("sure", lambda p: F.struct(_square(p.x, p.y).alias("square"), p.x.alias("near_x"), p.y.alias("near_y")))
    # the nearest of all is the position itself
    nearest = sure.select("x", "y", F.when(F.size("sure") > k, F.slice(F.sort_array(apart), 2, k)).alias("nearest"))
    ranked = nearest.select("x", "y", F.posexplode_outer("nearest").alias("before", "near"))
    return ranked.select("x", "y", "near.near_x", "near.near_y", "near.square", (F.col("before") + 1).alias("rank"))


def _nearest_in_pairs(ready: DataFrame, others: DataFrame, around: Column, k: int, side: int | None, few: bool = False) -> DataFrame:
    """As ``_nearest_in_lists``, by pairs of positions; without ``side``, blocks hold everything and all of ``ready`` are answered.

    If ``ready`` is ``few``, they go to the others, which then stay where they are.
    """
    searched = ready.select("x", "y", "col", "row", F.inline(around))
    searched = searched.select("x", "y", (F.col("col") + F.col("dx")).alias("col"), (F.col("row") + F.col("dy")).alias("row"))
    searched = F.broadcast(searched) if few else searched
    met = searched.join(others, ["col", "row"]).where("x != near_x or y != near_y")
    met = met.select("x", "y", "near_x", "near_y", _square(F.col("near_x"), F.col("near_y")).alias("square"))
    nearest = Window.partitionBy("x", "y").orderBy("square", "near_x", "near_y")
    if side is None:
        return met.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
    ranked = met.where(F.col("square") < (side + 1) ** 2).withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
    ranked = ranked.withColumn("found", F.count(F.lit(1)).over(Window.partitionBy("x", "y"))).where(F.col("found") == k).drop("found")
    return ready.select("x", "y").join(ranked, ["x", "y"], "left")


def nearest_positions(points: DataFrame, k: int = 8, first_side: int = FIRST_SIDE) -> DataFrame:
    """x, y, rank, near_x, near_y and distance of the ``k`` nearest other positions of every position.

    Equally distant positions are ranked by x and then y. With ``k`` positions or fewer, each has all the others.
    The rounds are checkpointed.
    """
    positions = distinct_positions(points).checkpoint()
    bounds = positions.agg(F.min("x").alias("left"), F.max("x").alias("right"), F.min("y").alias("low"), F.max("y").alias("high")).first()
    extent = 0 if bounds.left is None else max(bounds.right - bounds.left, bounds.high - bounds.low)
    around = F.array(*(F.struct(F.lit(i).alias("dx"), F.lit(j).alias("dy")) for i in (-1, 0, 1) for j in (-1, 0, 1)))
    pending, side, found, few = positions, first_side, [], False
    while True:
        cell = lambda name: F.floor(F.col(name).cast("long") / side)
        others = positions.select(F.col("x").alias("near_x"), F.col("y").alias("near_y"), cell("x").alias("col"), cell("y").alias("row"))
        ready = pending.select("x", "y", cell("x").alias("col"), cell("y").alias("row"))
        if side > extent:  # every block holds all positions
            found.append(_nearest_in_pairs(ready, others, around, k, None, few).checkpoint())
            break
        if few or side > LIST_SIDE:
            found.append(_nearest_in_pairs(ready, others, around, k, side, few).checkpoint())
        else:
            found.append(_nearest_in_lists(ready, others, around, k, side).checkpoint())
        pending = found[-1].where("rank is null").select("x", "y").checkpoint()
        left = pending.count()
        if left == 0:
            break
        few = left <= FEW
        side *= 2
    return reduce(DataFrame.unionByName, found).where("rank is not null").select("x", "y", "rank", "near_x", "near_y", F.sqrt("square").alias("distance"))
