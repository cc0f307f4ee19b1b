"""SQL over named DataFrames.

Analysts often name an input and its intermediate results and then query them
with SQL text. ``sql_over_views`` registers each DataFrame as a temporary view
under its keyword name and runs the statement; Catalyst inlines the views, so
the statement is planned as one query over the underlying scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_over_views(spark: SparkSession, sql: str, **frames: DataFrame) -> DataFrame:
    """Runs ``sql`` with ``frames`` as views named by their keywords.

    The views exist only while the statement is analysed. A name that the session
    already uses for a view or table is refused rather than replaced.
    """
    made = []
    try:
        for name, frame in frames.items():
            if spark.catalog.tableExists(name):
                raise ValueError(f"the session already has a view or table named {name}")
            frame.createTempView(name)
            made.append(name)
        return spark.sql(sql)
    finally:
        for name in made:
            spark.catalog.dropTempView(name)
