"""Helpers shared by the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgrid.plans.workspace import shared_root


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def whole_text(column: str = "text") -> Column:
    """The complete text, a null one as the empty string."""
    return F.coalesce(F.col(column), F.lit(""))


def fresh_names(df: DataFrame, *names: str) -> list[str]:
    """``names`` with a suffix that none of the columns of ``df`` has, for working columns."""
    taken = {c.lower() for c in df.columns}
    suffix = ""
    while any(f"_{n}{suffix}".lower() in taken for n in names):
        suffix += "_"
    return [f"_{n}{suffix}" for n in names]


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, so that no later stage computes it again."""
    spark = df.sparkSession
    path = f"{shared_root(spark)}/tillgrid/{job}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder given as a path or URI, and the path within it."""
    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)


def text_slices(batches: Iterable[pa.RecordBatch], column: int, chars: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cuts record batches between rows so that a slice holds about ``chars`` bytes of text, or one longer text."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        start = filled = 0
        for row, size in enumerate(sizes):
            if filled and filled + size > chars:
                yield batch.slice(start, row - start)
                start, filled = row, 0
            filled += int(size)
        if start < len(sizes):
            yield batch.slice(start)
