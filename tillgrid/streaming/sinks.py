"""Exactly-once outputs for streaming queries.

Two kinds of output are used:

* Append-only rows go to the Parquet file sink. Its commit log lists the files
  of every finished batch, so readers never see a partial batch and a replayed
  batch is not written twice.
* Running aggregates are emitted in update mode: each micro-batch yields only
  the keys it changed, with their new totals. ``foreachBatch`` writes every
  attempt of a batch to a new folder ``batch_id=N/attempt=<id>``; nothing is
  ever deleted. Spark marks a finished write with ``_SUCCESS``, and readers take
  one finished attempt per batch (the smallest id). A batch replayed after a
  crash produces the same rows as the attempt it repeats, so whichever is read,
  each change counts once. The current value of a key is its row of the
  highest batch id. A snapshot holds the current values up to some batch, so
  that readers start from it and never look at the batches before again.

Queries run with ``availableNow``: they process everything that has landed, in
as many micro-batches as the source limits allow, and then stop. Run again with
the same checkpoint, they take only what landed since.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType


def start_available(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Starts a streaming query that processes all available input and then stops."""
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def finish(*queries: StreamingQuery) -> None:
    """Waits until every query has stopped; on a failure stops the others and raises it."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            if query.isActive:
                query.stop()


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Runs a streaming query over all available input, then returns; raises if it failed."""
    finish(start_available(writer, checkpoint))


def append_to_files(rows: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Starts appending the rows of a streaming DataFrame to a Parquet table through the file sink."""
    return start_available(rows.writeStream.format("parquet").option("path", table).outputMode("append"), checkpoint)


def batch_attempt_writer(table: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each attempt of a micro-batch to a new
    ``table/batch_id=<id>/attempt=<random id>`` folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(f"{table}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")

    return write


def with_batch_id(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [StructField("batch_id", LongType(), True)])


def _finished(spark: SparkSession, pattern: str) -> list[tuple[str, str, str]]:
    """(parent's name, name, path) of every folder matching the glob ``pattern`` that Spark finished writing, in order."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders = [status.getPath().getParent() for status in fs.globStatus(marker) or []]
    return sorted((folder.getParent().getName(), folder.getName(), folder.toString()) for folder in folders)


def finished_attempts(spark: SparkSession, table: str, after: int | None = None) -> list[str]:
    """One finished attempt folder per batch of ``table``: the smallest attempt id with ``_SUCCESS``.

    Only file names are listed (one marker per attempt), on the driver. With ``after``, the batches behind
    that one are looked up by their numbers, which have no gaps, and no other folder is listed.
    """
    if after is None:
        chosen = {}
        for batch, _, path in _finished(spark, f"{table}/batch_id=*/attempt=*"):
            chosen.setdefault(batch, path)
        return sorted(chosen.values())
    paths = []
    while attempts := _finished(spark, f"{table}/batch_id={after + 1}/attempt=*"):
        paths.append(attempts[0][2])
        after += 1
    return paths


def latest_snapshot(spark: SparkSession, table: str) -> tuple[int, str] | None:
    """The last batch that the latest snapshot of ``table`` covers, and its folder; None without a snapshot."""
    snapshots = [(int(name.split("-")[0]), path) for _, name, path in _finished(spark, f"{table}/_snapshots/*")]
    return max(snapshots, default=None)


def read_batches(spark: SparkSession, table: str, schema: StructType, after: int | None = None) -> DataFrame:
    """The rows of every batch of ``table`` (one finished attempt each), or of those ``after`` one, with their batch_id."""
    paths = finished_attempts(spark, table, after)
    full = StructType(list(with_batch_id(schema).fields) + [StructField("attempt", StringType(), True)])
    if not paths:
        return spark.createDataFrame([], with_batch_id(schema))
    rows = spark.read.schema(full).option("basePath", table).parquet(*paths)
    return rows.select(*schema.names, "batch_id")


def update_changes(aggregate: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Starts a streaming aggregate in update mode that writes the changed keys of each batch."""
    writer = aggregate.writeStream.outputMode("update").foreachBatch(batch_attempt_writer(table))
    return start_available(writer, checkpoint)


def latest_per_key(spark: SparkSession, table: str, schema: StructType, keys: list[str], before: int | None = None) -> DataFrame:
    """The current value of every key of a change table, or its value ``before`` a batch: the row of the highest batch id.

    ``max_by`` aggregates partially before the shuffle, so this is one pass
    over the changes.
    """
    changes = _changes(spark, table, schema)
    if before is not None:
        changes = changes.where(F.col("batch_id") < before)
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def _changes(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The latest snapshot of a change table and the batches behind it, or all batches without a snapshot."""
    snapshot = latest_snapshot(spark, table)
    if snapshot is None:
        return read_batches(spark, table, schema)
    upto, path = snapshot
    held = spark.read.schema(schema).parquet(path).withColumn("batch_id", F.lit(upto).cast("long"))
    return held.unionByName(read_batches(spark, table, schema, upto))


def take_snapshot(spark: SparkSession, table: str, schema: StructType, keys: list[str], min_batches: int = 1) -> None:
    """Writes the current value of every key of a change table as a snapshot, if ``min_batches`` came since the last one.

    Call it while no stream writes to the table. Batches that a snapshot covers are not read again and may be deleted.
    """
    snapshot = latest_snapshot(spark, table)
    if snapshot is None:
        ids = [int(batch.split("=")[1]) for batch, _, _ in _finished(spark, f"{table}/batch_id=*/attempt=*")]
        upto, since = max(ids, default=-1), len(set(ids))
    else:
        since = len(finished_attempts(spark, table, snapshot[0]))
        upto = snapshot[0] + since
    if since >= max(min_batches, 1):
        latest_per_key(spark, table, schema, keys).write.mode("errorifexists").parquet(f"{table}/_snapshots/{upto}-{uuid.uuid4().hex}")


def latest_batch(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The rows of the highest batch id of a table of per-batch snapshots."""
    snapshots = read_batches(spark, table, schema)
    last = snapshots.agg(F.max("batch_id")).scalar()
    return snapshots.where(F.col("batch_id") == last).select(*schema.names)
