"""A Parquet table kept as a list of files, so that a merge rewrites only the files that it changes.

A table is a folder with ``data`` (the files that merges wrote) and ``versions``. Each
version lists the files that make up the table from then on, wherever they are. Files
are never changed or deleted: a merge writes new ones, and the next version lists them
in place of those they replace, so earlier versions stay readable. To free space,
delete files that no version in use lists. One writer at a time may add versions.

Merges are cheap where a file holds a narrow range of keys, as most files then hold
none of the changed ones and Parquet's statistics rule them out unread. ``write_ranges``
lays rows out that way, and a merge does so with what it rewrites.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_FILE = "_metadata.file_path"


def _path(uri: str) -> str:
    """A file's address as Spark reports it, in the one form that can be compared and read again."""
    parts = urlsplit(uri)
    return f"{parts.scheme}://{parts.netloc}{unquote(parts.path)}"


def _files(rows: DataFrame) -> list[str]:
    """The files that ``rows`` are read from."""
    return [_path(uri) for uri in rows.inputFiles()]


def _folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders below which Spark finished writing, in order of name; ``pattern`` is a glob."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    return sorted(status.getPath().getParent().toString() for status in found)


def _add_version(spark: SparkSession, table: str, files: list[str]) -> None:
    # one row per file; names sort in the order of the versions
    number = len(_folders(spark, f"{table}/versions/*"))
    listed = spark.createDataFrame([(file,) for file in sorted(files)], "file string")
    listed.coalesce(1).write.mode("errorifexists").parquet(f"{table}/versions/{number:09d}-{uuid.uuid4().hex}")


def files_of(spark: SparkSession, table: str, version: int = -1) -> list[str]:
    """The files of a version of ``table``: the latest one, or that of a number counted from 0."""
    versions = _folders(spark, f"{table}/versions/*")
    return sorted(row.file for row in spark.read.schema("file string").parquet(versions[version]).collect())


def read_table(spark: SparkSession, table: str, schema: str, version: int = -1) -> DataFrame:
    """The rows of a version of ``table``."""
    files = files_of(spark, table, version)
    return spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)


def write_ranges(rows: DataFrame, folder: str, key: str) -> list[str]:
    """Writes ``rows`` to a new folder, each file a range of ``key``; returns the files."""
    path = f"{folder}/{uuid.uuid4().hex}"
    # the other columns split a key that has very many rows
    others = [c for c in rows.columns if c != key]
    rows.repartitionByRange(key, *others).sortWithinPartitions(key).write.mode("errorifexists").parquet(path)
    return _files(rows.sparkSession.read.schema(rows.schema).parquet(path))


def create(rows: DataFrame, table: str, key: str) -> None:
    """Starts ``table`` with ``rows``, laid out in ranges of ``key``."""
    _add_version(rows.sparkSession, table, write_ranges(rows, f"{table}/data", key))


def adopt(spark: SparkSession, path: str, table: str) -> None:
    """Starts ``table`` with the Parquet files at ``path``, which stay where they are and must not change."""
    _add_version(spark, table, _files(spark.read.parquet(path)))


def merge(spark: SparkSession, table: str, changes: DataFrame, key: str) -> None:
    """Adds a version of ``table`` in which ``changes`` replace all rows with one of their keys.

    Only files that hold such a key are read in full and written anew. ``changes`` has the table's columns.
    Rows without a key are kept.
    """
    bounds = changes.agg(F.min(key).alias("low"), F.max(key).alias("high")).first()
    if bounds.low is None:
        return
    schema, keys = changes.schema, changes.select(key).distinct()
    old = files_of(spark, table)
    read = lambda files: spark.read.schema(schema).parquet(*files)
    # the range is pushed down to the scan, so files of other keys are ruled out by their statistics
    held = read(old).where(F.col(key).between(bounds.low, bounds.high)).select(key, F.col(_FILE).alias("file"))
    touched = {_path(row.file) for row in held.join(keys, key, "left_semi").select("file").distinct().collect()}
    new = changes
    if touched:
        new = read(sorted(touched)).join(keys, key, "left_anti").select(*changes.columns).unionByName(changes)
    _add_version(spark, table, [file for file in old if file not in touched] + write_ranges(new, f"{table}/data", key))
