"""Counts of points within a radius of every position, free of any grid border.

A disc of radius r around a point is a stack of horizontal runs, one per whole
distance in y. Positions are dealt out to small blocks, each with a border as wide as
the radius. A block's places are numbered line by line and keep the running total of
the points up to them, so the points on a run are the difference of two totals. The
work per position grows with the radius, not with the number of points nearby, so a
dense spot costs no more than any other.

Only positions are shuffled, and those near an edge go to every block whose border they
are in. No block holds more positions than it has places.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The width of a block, and how many places it has without its border.
STRIP = 64
PLACES = 4096


def near_point_counts(points: DataFrame, radius: int = 20, strip: int = STRIP) -> DataFrame:
    """Per distinct position (x, y): population, and near_points at a distance of ``radius`` or less.

    Points at the position itself count as near; rows without x or y are left out.
    """
    positions = (
        points.where(F.col("x").isNotNull() & F.col("y").isNotNull())
        .groupBy(F.col("x").cast("long").alias("x"), F.col("y").cast("long").alias("y"))
        .agg(F.count(F.lit(1)).alias("population"))
    )
    lines = max(PLACES // strip, 1)
    width, height = strip + 2 * radius, lines + 2 * radius
    x, y, col, row = (F.col(name) for name in ("x", "y", "col", "row"))
    reached = lambda at, side: F.explode(F.sequence(F.floor((at - radius) / side), F.floor((at + radius) / side)))
    dealt = positions.select("*", reached(x, strip).alias("col")).select("*", reached(y, lines).alias("row"))
    place = (y - row * lines + radius) * width + x - col * strip + radius
    dealt = dealt.withColumn("place", place.cast("int"))
    along = Window.partitionBy("col", "row").orderBy("place")
    total = F.sum("population").over(along.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    summed = dealt.select("*", total.alias("total"), F.lead("place", 1, width * height).over(along).alias("next"))
    inside = (F.floor(x / strip) == col) & (F.floor(y / lines) == row)
    blocks = summed.groupBy("col", "row").agg(
        F.sort_array(F.collect_list(F.struct("place", "next", "total"))).alias("held"),
        F.collect_list(F.when(inside, F.struct("x", "y", "population", "place"))).alias("own"),
    )
    # totals[i] is the number of points before place i
    before = F.array_repeat(F.lit(0).cast("long"), F.col("held")[0]["place"] + 1)
    totals = F.concat(before, F.flatten(F.transform("held", lambda p: F.array_repeat(p.total, p.next - p.place))))
    reach = [(dy * width, isqrt(radius * radius - dy * dy)) for dy in range(-radius, radius + 1)]
    runs = F.array(*(F.struct(F.lit(line - dx).alias("first"), F.lit(line + dx + 1).alias("end")) for line, dx in reach))

    def counted(totals: Column) -> Column:
        near = lambda p: F.aggregate(runs, F.lit(0).cast("long"), lambda n, run: n + F.get(totals, p.place + run.end) - F.get(totals, p.place + run.first))
        return F.transform("own", lambda p: F.struct(p.x.cast("int").alias("x"), p.y.cast("int").alias("y"), p.population.alias("population"), near(p).alias("near_points")))

    # as the variable of a function, the totals are made once a block, not once a position
    return blocks.where(F.size("own") > 0).select(F.inline(F.transform(F.array(totals), counted)[0]))
