"""Where points crowd: squares that shrink with the crowd, and cells too crowded to be chance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillgrid.functions.grid import BLOCK_OFFSETS, DEFAULT_GRID, Grid
from tillgrid.functions.normal import upper_tail
from tillgrid.operators.cells import cell_populations, shift_cells

MAX_POPULATION = 1000


def adaptive_cells(points: DataFrame, grid: Grid = DEFAULT_GRID, max_population: int = MAX_POPULATION) -> DataFrame:
    """x_min, y_min, side and population of the squares that divide the grid's points.

    The smallest square of a power of two that covers the grid is split into quarters, and so is every square
    of more than ``max_population`` points and a side above 1. Squares without points are left out.

    All levels are counted at once: positions are counted first, so what follows is bounded by the grid's area,
    and a square belongs to the result if it is small enough and the one around it isn't.
    """
    top = (max(grid.x_max - grid.x_min, grid.y_max - grid.y_min)).bit_length()
    positions = points.where(grid.inside(F.col("x"), F.col("y"))).groupBy("x", "y").agg(F.count(F.lit(1)).alias("population"))
    levels = positions.select("x", "y", "population", F.explode(F.sequence(F.lit(0), F.lit(top))).alias("level"))
    scale = F.expr("shiftleft(1, level)")
    part = lambda name, least: F.floor((F.col(name) - least) / scale).alias(name)
    squares = levels.groupBy("level", part("x", grid.x_min), part("y", grid.y_min)).agg(F.sum("population").alias("population"))
    around = Window.partitionBy("level", F.floor(F.col("x") / 2), F.floor(F.col("y") / 2))
    squares = squares.withColumn("around", F.sum("population").over(around))
    small = (F.col("population") <= max_population) | (F.col("level") == 0)
    return squares.where(small & ((F.col("level") == top) | (F.col("around") > max_population))).select(
        (F.col("x") * scale + grid.x_min).cast("int").alias("x_min"), (F.col("y") * scale + grid.y_min).cast("int").alias("y_min"),
        scale.alias("side"), "population",
    )


def hot_spots(points: DataFrame, grid: Grid = DEFAULT_GRID, false_share: float = 0.05) -> DataFrame:
    """cell_id, population, z and hot of every cell of the grid, empty ones included.

    ``z`` is the Getis-Ord score of the cell's block (itself and the cells that touch it): by how many standard
    deviations its points exceed what randomly dealt populations would give. A cell is ``hot`` by the procedure
    of Benjamini and Hochberg, which keeps false alarms to ``false_share`` of the hot cells. If all cells are
    equally populous, z is NULL and none is hot. Only sums and one bound pass through the driver.
    """
    n = grid.n_cells
    occupied = cell_populations(points, grid)
    sums = occupied.agg(F.sum("population").alias("one"), F.sum(F.col("population").cast("double") ** 2).alias("two")).first()
    mean = (sums.one or 0) / n
    deviation = max((sums.two or 0) / n - mean * mean, 0) ** 0.5
    blocks = shift_cells(occupied, grid, BLOCK_OFFSETS).groupBy(F.col("target_id").alias("cell_id")).agg(
        F.sum("population").alias("total"), F.sum(F.when(F.col("target_id") == F.col("cell_id"), F.col("population"))).alias("population")
    )
    cells = points.sparkSession.range(1, n + 1).select(F.col("id").alias("cell_id")).join(blocks, "cell_id", "left")
    width = grid.neighbor_slots(grid.col_of_cell(F.col("cell_id")), grid.row_of_cell(F.col("cell_id"))) + 1
    spread = deviation * F.sqrt((n * width - width * width) / F.lit(max(n - 1, 1)))
    z = F.try_divide(F.coalesce("total", F.lit(0)) - mean * width, spread)
    scored = cells.select("cell_id", F.coalesce("population", F.lit(0)).alias("population"), z.alias("z"))
    # cells that share a score share the largest rank; there are no more scores than cells
    ranked = scored.where("z is not null").groupBy("z").agg(F.count(F.lit(1)).alias("cells"))
    ranked = ranked.withColumn("rank", F.sum("cells").over(Window.orderBy(F.desc("z"))))
    bound = ranked.where(upper_tail(F.col("z")) <= false_share * F.col("rank") / n).agg(F.min("z").alias("z")).first().z
    hot = F.lit(False) if bound is None else F.coalesce(F.col("z") >= bound, F.lit(False))
    return scored.withColumn("hot", hot)
