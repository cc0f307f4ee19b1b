"""Jobs over the purchase feed as it was known at different times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillgrid.operators import estimates, history
from tillgrid.operators import purchases as ops
from tillgrid.plans.feed_jobs import written
from tillgrid.plans.workspace import new_run_dir
from tillgrid.sources.lines import parse_purchase_lines
from tillgrid.sources.tables import read_purchase_lines


def purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each purchase in the feed with the time it held, written as a table."""
    versions = history.purchase_versions(parse_purchase_lines(read_purchase_lines(spark, data_dir)))
    return written(versions, f"{new_run_dir(spark, 'purchase_history')}/versions")


def customers_selected_as_of(versions: DataFrame, moment: dt.datetime) -> DataFrame:
    """The customers that the ratio rule selected on the purchases as they stood at ``moment``."""
    return ops.transaction_report(history.purchases_as_of(versions, moment)).selected_customers


def add_to_daily_summaries(lines: DataFrame, table: str) -> DataFrame:
    """Adds purchase lines to the summaries of their own days in ``table``; returns all summaries."""
    estimates.daily_customer_sketches(parse_purchase_lines(lines)).write.mode("append").parquet(table)
    return lines.sparkSession.read.schema("day date, sketch binary").parquet(table)


def active_customers_by_day_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """The estimated number of different customers in every range of days, from one small summary per day."""
    table = f"{new_run_dir(spark, 'active_customers')}/days"
    return estimates.distinct_by_day_range(add_to_daily_summaries(read_purchase_lines(spark, data_dir), table))
