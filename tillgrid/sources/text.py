"""Headerless comma-separated text files, the form the feeds land in.

``spark.read.csv`` is not used on purpose: it rejects extra fields and padded
numbers, turns empty numbers into NULL and skips blank lines, while these files
need the strict line rules of :mod:`tillgrid.sources.lines`. Lines are read as
text and parsed with built-in expressions instead.

``on_error="fail"`` raises on the first malformed line when the data is read;
``on_error="drop"`` skips malformed lines. The check is a filter, so it survives
column pruning and later filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgrid.sources.lines import PURCHASE_FIELDS, parse_point_lines, parse_purchase_lines


def _check(parsed: DataFrame, on_error: str) -> DataFrame:
    if on_error == "drop":
        return parsed.where(F.col("is_valid"))
    if on_error == "fail":
        failure = F.raise_error(F.concat(F.lit("malformed line: "), F.col("value")))
        return parsed.where(F.when(F.col("is_valid"), F.lit(True)).otherwise(failure))
    raise ValueError(f"on_error must be 'fail' or 'drop', not {on_error!r}")


def read_transactions(spark: SparkSession, path: str, on_error: str = "fail") -> DataFrame:
    """Typed purchases (trans_id, cust_id, total, num_items, description) from text files."""
    parsed = parse_purchase_lines(spark.read.text(path), line_col="value")
    return _check(parsed, on_error).select(*PURCHASE_FIELDS)


def read_points(spark: SparkSession, path: str, on_error: str = "fail") -> DataFrame:
    """Integer points (x, y) from text files."""
    parsed = parse_point_lines(spark.read.text(path), line_col="value")
    return _check(parsed, on_error).select("x", "y")


def write_lines(df: DataFrame, path: str, columns: list[str]) -> None:
    """Writes rows as headerless comma-separated text, one line per row.

    Doubles are written with their shortest exact representation, so reading the
    files back gives the same values. Values must not contain commas except in
    the last column.
    """
    text = F.concat_ws(",", *[F.col(c).cast("string") for c in columns])
    df.select(text.alias("value")).write.mode("errorifexists").text(path)
