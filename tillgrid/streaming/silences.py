"""Alerts for customers who stop buying, raised as purchase lines arrive.

A customer is silent from a purchase on if the next one, or the latest arrival of any
line if there is none, is more than a week later. The stream's state is the first and
last purchase of each customer and day, so a silence lies between two such rows, and a
line that comes late finds its own day.

After every micro-batch the silences are compared with the alerts recorded by earlier
ones. What is new, has ended or was disproved by a late line is written as that batch's
changes. A batch that runs again after a stop compares with the same earlier alerts
and writes the same changes, of which readers take one copy: no alert is lost or repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillgrid.operators import purchases as ops
from tillgrid.plans.workspace import new_run_dir
from tillgrid.sources.tables import table_path
from tillgrid.streaming.feeds import FILES_PER_BATCH, purchase_line_stream
from tillgrid.streaming.sinks import batch_attempt_writer, latest_per_key, run_available

SILENCE = dt.timedelta(days=7)
ALERTS = "cust_id bigint, silent_since timestamp, ended_at timestamp, withdrawn boolean"
ALERT_KEYS = ["cust_id", "silent_since"]


def silences(purchase_days: DataFrame, silence: dt.timedelta = SILENCE) -> DataFrame:
    """cust_id, silent_since and ended_at (NULL while it lasts) of every silence.

    ``purchase_days`` has the first and last purchase per cust_id and day; rows without a cust_id stand for other
    lines and only tell how late it is. A window holds one row per day on which a customer bought.
    """
    now = purchase_days.agg(F.max("last").alias("now")).first().now
    following = F.lead("first").over(Window.partitionBy("cust_id").orderBy("day"))
    days = purchase_days.where("cust_id is not null").select("cust_id", F.col("last").alias("silent_since"), following.alias("ended_at"))
    return days.where(F.coalesce("ended_at", F.lit(now).cast("timestamp")) - F.col("silent_since") > F.lit(silence))


def alert_changes(found: DataFrame, recorded: DataFrame) -> DataFrame:
    """The alerts that turn the ``recorded`` ones into the silences ``found``."""
    old = recorded.where("not withdrawn").select(*ALERT_KEYS, F.col("ended_at").alias("old_end"), F.lit(True).alias("known"))
    both = found.withColumn("holds", F.lit(True)).join(old, ALERT_KEYS, "full")
    changed = F.col("known").isNull() | F.col("holds").isNull() | ~F.col("ended_at").eqNullSafe(F.col("old_end"))
    return both.where(changed).select(*ALERT_KEYS, "ended_at", F.col("holds").isNull().alias("withdrawn"))


def silent_customers_stream(spark: SparkSession, lines_path: str, out_dir: str, low: float = ops.LOW, silence: dt.timedelta = SILENCE,
                            max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """Keeps ``out_dir/alerts`` current with all that has landed; returns cust_id, silent_since and ended_at of the alerts that hold."""
    parsed = purchase_line_stream(spark, lines_path, max_files_per_trigger)
    buyer = F.when(F.col("is_valid") & ops.passes(low), F.col("cust_id"))
    days = parsed.groupBy(buyer.alias("cust_id"), F.floor(F.unix_seconds("received_at") / 86_400).alias("day")).agg(
        F.min("received_at").alias("first"), F.max("received_at").alias("last")
    )
    state, alerts, schema = f"{out_dir}/purchase_days", f"{out_dir}/alerts", spark.createDataFrame([], ALERTS).schema
    write_state, write_alerts = batch_attempt_writer(state), batch_attempt_writer(alerts)

    def raise_alerts(batch: DataFrame, batch_id: int) -> None:
        write_state(batch, batch_id)
        found = silences(latest_per_key(spark, state, days.schema, ["cust_id", "day"]), silence)
        write_alerts(alert_changes(found, latest_per_key(spark, alerts, schema, ALERT_KEYS, before=batch_id)), batch_id)

    run_available(days.writeStream.outputMode("update").foreachBatch(raise_alerts), f"{out_dir}/_checkpoints/silences")
    return latest_per_key(spark, alerts, schema, ALERT_KEYS).where("not withdrawn").select(*ALERT_KEYS, "ended_at")


def stream_silent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every time that a customer who bought at 200 or more bought nothing such for over seven days."""
    return silent_customers_stream(spark, table_path(data_dir, "purchase_lines"), new_run_dir(spark, "stream_silent_customers"))
