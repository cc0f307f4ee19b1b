"""The line feeds as streaming DataFrames.

A feed is a Parquet table of lines (line_id, source_file, received_at, line),
stored as one file or a folder of files that grows as files land. The file
stream source picks up files in the order they appear and remembers which it
has read in the query's checkpoint, so a restarted query continues where it
stopped. ``max_files_per_trigger`` bounds how much one micro-batch takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillgrid.sources.lines import parse_point_lines, parse_purchase_lines
from tillgrid.sources.tables import LINES_SCHEMA

_GLOB_CHARS = set("*?[]{}")

# Files taken per micro-batch unless a job says otherwise: a large backlog is
# processed as a series of bounded batches, so a failed batch repeats little
# work and each state-store commit stays small.
FILES_PER_BATCH = 1000

# Files count by whether they were read, never by their age: copies keep old
# modification times. The checkpoint therefore remembers every path it has read,
# so feeds should arrive in few large files.
MAX_FILE_AGE = "36500d"


def stream_path(path: str) -> str:
    """A path the file stream source accepts for both a single file and a folder.

    The source insists on a folder unless the path is a glob pattern, so a plain
    path is turned into a pattern matching exactly itself.
    """
    path = path.rstrip("/")
    if any(c in _GLOB_CHARS for c in path):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def line_stream(
    spark: SparkSession, lines_path: str, max_files_per_trigger: int | None = FILES_PER_BATCH
) -> DataFrame:
    """The raw lines of a feed as a streaming DataFrame."""
    reader = spark.readStream.schema(LINES_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(lines_path))


def purchase_line_stream(
    spark: SparkSession, lines_path: str, max_files_per_trigger: int | None = FILES_PER_BATCH
) -> DataFrame:
    """Purchase lines, parsed (see :func:`tillgrid.sources.lines.parse_purchase_lines`)."""
    return parse_purchase_lines(line_stream(spark, lines_path, max_files_per_trigger))


def point_line_stream(
    spark: SparkSession, lines_path: str, max_files_per_trigger: int | None = FILES_PER_BATCH
) -> DataFrame:
    """Point lines, parsed (see :func:`tillgrid.sources.lines.parse_point_lines`)."""
    return parse_point_lines(line_stream(spark, lines_path, max_files_per_trigger))
