"""Clusters of points of any shape (DBSCAN), independent of cell borders.

A position is a *core* if enough points lie within ``radius`` of it. Cores within
``radius`` of each other are linked, and linked cores are one cluster. Positions near a
core belong to the nearest one's cluster; the rest is noise.

Cores are linked by cells so small that all cores of one are near each other. Of two
cells side by side, only the outermost core of each row (or column) can decide whether
any pair is near, so two cells compare at most 15 x 15 pairs for a radius of 20, however
crowded they are. The nearest core of another position is looked for along the rows
within reach, where a running value gives the next core on either side. As a core needs
a fixed share of all points, the area of the cores doesn't grow with the data.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillgrid.operators.proximity import near_point_counts
from tillgrid.operators.regions import smallest_linked

RADIUS = 20
#: A core needs one in so many of all points within the radius.
CORE_SHARE = 1000
#: How far along a row the nearest core is looked for at once.
STRIP = 4096


def _linked_cells(cores: DataFrame, radius: int, side: int) -> DataFrame:
    """(a, b) of every two cells of ``cores(x, y, col, row, cell)`` with a pair of cores within ``radius``."""
    edge = lambda pick, along, by, name: cores.groupBy("col", "row", "cell", F.col(by).alias("at")).agg(pick(along).alias(name))
    gap = lambda cells: max((cells - 1) * side + 1, 0) if cells else 0
    reach = radius // side + 1
    near = lambda dc, dr: gap(abs(dc)) ** 2 + gap(abs(dr)) ** 2 <= radius * radius
    beside = [(dc, dr) for dc in range(1, reach + 1) for dr in range(-reach, reach + 1) if near(dc, dr)]
    above = [(0, dr) for dr in range(1, reach + 1) if near(0, dr)]
    found = None
    # to cells further right by rows, to those straight above by columns
    for offsets, along, by in ((beside, "x", "y"), (above, "y", "x")):
        moves = F.array(*(F.struct(F.lit(dc).alias("dc"), F.lit(dr).alias("dr")) for dc, dr in offsets))
        last = edge(F.max, along, by, "last").select(F.col("cell").alias("a"), "last", F.col("at").alias("at_a"), "col", "row", F.inline(moves))
        last = last.select("a", "last", "at_a", (F.col("col") + F.col("dc")).alias("col"), (F.col("row") + F.col("dr")).alias("row"))
        first = edge(F.min, along, by, "first").select(F.col("cell").alias("b"), "first", F.col("at").alias("at_b"), "col", "row")
        apart = F.pow(F.col("first") - F.col("last"), F.lit(2)) + F.pow(F.col("at_a") - F.col("at_b"), F.lit(2))
        links = last.join(first, ["col", "row"]).where(apart <= radius * radius).select("a", "b")
        found = links if found is None else found.union(links)
    return found.distinct()


def _nearest_cores(others: DataFrame, cores: DataFrame, radius: int, strip: int) -> DataFrame:
    """(x, y, core_x, core_y) of every position of ``others`` with a core within ``radius``: the nearest, then the smallest."""
    reach = [(dy, isqrt(radius * radius - dy * dy)) for dy in range(-radius, radius + 1)]
    strip_of = lambda x: F.floor(x / strip)
    nothing = F.lit(None).cast("long")
    # cores also stand in the strips that reach up to them
    strips = F.sequence(strip_of(F.col("x") - radius), strip_of(F.col("x") + radius))
    standing = cores.select(F.col("y").alias("line"), F.explode(strips).alias("strip"), F.col("x").alias("at"), F.col("x").alias("core"),
                            nothing.alias("x"), nothing.alias("y"), nothing.alias("dx"))
    asking = others.select("x", "y", F.inline(F.array(*(F.struct(F.lit(dy).alias("dy"), F.lit(dx).cast("long").alias("dx")) for dy, dx in reach))))
    asking = asking.select((F.col("y") + F.col("dy")).alias("line"), strip_of(F.col("x")).alias("strip"), F.col("x").alias("at"), nothing.alias("core"), "x", "y", "dx")
    # the frames end with all rows at the same place, so cores right above and below count on either side
    line = Window.partitionBy("line", "strip")
    left, right = F.max("core").over(line.orderBy("at")), F.min("core").over(line.orderBy(F.desc("at")))
    seen = standing.unionByName(asking).select("line", "x", "y", "dx", left.alias("left"), right.alias("right"))
    seen = seen.where("x is not null").select("line", "x", "y", "dx", F.explode(F.array("left", "right")).alias("core"))
    apart = F.abs(F.col("core") - F.col("x"))
    square = apart * apart + (F.col("line") - F.col("y")) * (F.col("line") - F.col("y"))
    nearest = F.min(F.struct(square.alias("square"), F.col("core").alias("core_x"), F.col("line").alias("core_y"))).alias("nearest")
    return seen.where(apart <= F.col("dx")).groupBy("x", "y").agg(nearest).select("x", "y", "nearest.core_x", "nearest.core_y")


def density_clusters(points: DataFrame, radius: int = RADIUS, core_share: int = CORE_SHARE, strip: int = STRIP) -> DataFrame:
    """x, y, population, is_core, cluster_x and cluster_y of every position.

    A cluster is named by its core with the smallest x and then y; both are NULL for noise. Rows without x or y
    are left out. Intermediate results are checkpointed.
    """
    counted = near_point_counts(points, radius).select(F.col("x").cast("long").alias("x"), F.col("y").cast("long").alias("y"), "population", "near_points")
    counted = counted.checkpoint()
    total = counted.agg(F.sum("population").alias("n")).first().n or 0
    counted = counted.select("x", "y", "population", (F.col("near_points") * core_share >= total).alias("is_core"))
    side = isqrt(radius * radius // 2) + 1  # the widest cell whose positions are all near each other
    col, row = F.floor(F.col("x") / side), F.floor(F.col("y") / side)
    cores = counted.where("is_core").select("x", "y", col.alias("col"), row.alias("row"), (col * 2**32 + row).alias("cell"))
    labels = smallest_linked(_linked_cells(cores, radius, side))
    cores = cores.join(labels, cores.cell == labels.node, "left").select("x", "y", F.coalesce("label", "cell").alias("label"))
    names = cores.groupBy("label").agg(F.min(F.struct("x", "y")).alias("name"))
    named = cores.join(names, "label").select("x", "y", F.col("name.x").alias("cluster_x"), F.col("name.y").alias("cluster_y")).checkpoint()
    # only positions in or beside a wider cell with a core can be near one
    wide = lambda name: F.floor(F.col(name) / radius).alias(f"wide_{name}")
    beside = F.sequence(F.lit(-1), F.lit(1))
    around = named.select(wide("x"), wide("y")).distinct().select("wide_y", F.explode(F.transform(beside, lambda d: F.col("wide_x") + d)).alias("wide_x"))
    around = around.select("wide_x", F.explode(F.transform(beside, lambda d: F.col("wide_y") + d)).alias("wide_y")).distinct()
    others = counted.where("not is_core").select("x", "y", wide("x"), wide("y")).join(around, ["wide_x", "wide_y"], "left_semi")
    border = _nearest_cores(others.select("x", "y"), named.select("x", "y"), radius, strip)
    by_core = named.select(F.col("x").alias("core_x"), F.col("y").alias("core_y"), "cluster_x", "cluster_y")
    joined = border.join(by_core, ["core_x", "core_y"]).select("x", "y", "cluster_x", "cluster_y")
    return counted.join(named.unionByName(joined), ["x", "y"], "left").select(
        F.col("x").cast("int").alias("x"), F.col("y").cast("int").alias("y"), "population", "is_core",
        F.col("cluster_x").cast("int").alias("cluster_x"), F.col("cluster_y").cast("int").alias("cluster_y"),
    )
