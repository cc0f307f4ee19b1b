"""Points stored so that a search of a small area reads only the files near it.

Rows are laid out along a Z-shaped curve (Morton order): the bits of x and y take turns
in one number, so points with neighbouring numbers are mostly neighbours on the plane,
and a file of consecutive numbers covers a compact area. The bounds of every file are
stored beside the points; a search compares them with the wanted areas and opens no other file.

Points without a coordinate are stored too; no area holds them.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

POINTS_SCHEMA = "x int, y int"
#: (first x, last x, first y, last y), all inclusive.
Area = tuple[int, int, int, int]

# After each step, groups of bits of half the size stand apart by their own size.
_STEPS = ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555))


def morton_code(x: Column, y: Column) -> Column:
    """The place of a position on the curve, as a long; NULL if a coordinate is."""

    def apart(value: Column) -> Column:
        bits = value.cast("long") + 2**31  # 0 or more, in the order of the values
        for shift, mask in _STEPS:
            bits = bits.bitwiseOR(F.shiftleft(bits, shift)).bitwiseAND(F.lit(mask))
        return bits

    # the highest bit is the sign of a long, so it is turned round
    return F.shiftleft(apart(y), 1).bitwiseOR(apart(x)).bitwiseXOR(F.lit(-(2**63)))


def write_points(points: DataFrame, folder: str, files: int | None = None) -> None:
    """Stores ``points`` (x, y) in a new ``folder``, in so many files or as many as their size asks for."""
    spark = points.sparkSession
    # the row number lets a position with very many points fill several files
    coded = points.select("x", "y", morton_code(F.col("x"), F.col("y")).alias("code"), F.monotonically_increasing_id().alias("row"))
    ranges = coded.repartitionByRange(*([files] if files else []), "code", "row").sortWithinPartitions("code")
    ranges.select("x", "y").write.mode("errorifexists").parquet(f"{folder}/points")
    stored = spark.read.schema(POINTS_SCHEMA).parquet(f"{folder}/points")
    bounds = stored.groupBy(F.col("_metadata.file_name").alias("file")).agg(
        F.min("x").alias("x_min"), F.max("x").alias("x_max"), F.min("y").alias("y_min"), F.max("y").alias("y_max"),
    )
    bounds.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/bounds")


def _any(conditions: list[Column]) -> Column:
    return functools.reduce(operator.or_, conditions, F.lit(False))


def points_in(spark: SparkSession, folder: str, areas: list[Area]) -> DataFrame:
    """The stored points that lie in any of ``areas``, each once."""
    bounds = spark.read.parquet(f"{folder}/bounds")
    meets = [(F.col("x_max") >= x0) & (F.col("x_min") <= x1) & (F.col("y_max") >= y0) & (F.col("y_min") <= y1) for x0, x1, y0, y1 in areas]
    files = [f"{folder}/points/{row.file}" for row in bounds.where(_any(meets)).select("file").collect()]  # names of the files to open
    if not files:
        return spark.createDataFrame([], POINTS_SCHEMA)
    within = [F.col("x").between(x0, x1) & F.col("y").between(y0, y1) for x0, x1, y0, y1 in areas]
    return spark.read.schema(POINTS_SCHEMA).parquet(*files).where(_any(within))
