"""Typed readers for the four tables the jobs work on.

Each table is stored as Parquet under ``<data_dir>/<name>.parquet`` (a file or a
folder of files). The readers project exactly the columns the jobs use with
their documented types, so Parquet column pruning and filter pushdown apply and
a stray extra column in the files never leaks into results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PURCHASE_COLUMNS = [
    ("trans_id", "bigint"),
    ("cust_id", "bigint"),
    ("total", "double"),
    ("num_items", "bigint"),
    ("description", "string"),
]
PURCHASE_FIELDS = [name for name, _ in PURCHASE_COLUMNS]
POINT_COLUMNS = [("x", "int"), ("y", "int")]
LINE_COLUMNS = [
    ("line_id", "bigint"),
    ("source_file", "string"),
    ("received_at", "timestamp"),
    ("line", "string"),
]

PURCHASES_SCHEMA = ", ".join(f"{name} {type_}" for name, type_ in PURCHASE_COLUMNS)
LINES_SCHEMA = ", ".join(f"{name} {type_}" for name, type_ in LINE_COLUMNS)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _typed(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    return df.select(*[F.col(name).cast(type_).alias(name) for name, type_ in columns])


def read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """purchases: trans_id, cust_id, total, num_items, description."""
    return _typed(spark.read.parquet(table_path(data_dir, "purchases")), PURCHASE_COLUMNS)


def read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """points: x, y."""
    return _typed(spark.read.parquet(table_path(data_dir, "points")), POINT_COLUMNS)


def read_purchase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """purchase_lines: line_id, source_file, received_at, line."""
    return _typed(spark.read.parquet(table_path(data_dir, "purchase_lines")), LINE_COLUMNS)


def read_point_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """point_lines: line_id, source_file, received_at, line."""
    return _typed(spark.read.parquet(table_path(data_dir, "point_lines")), LINE_COLUMNS)
