"""Every version of a purchase with the time it held, and the purchases as they stood at a past moment.

A feed may send a purchase again with other values. Its valid lines, in order of
arrival, then form versions: a line opens one if it is the first or differs from the
line before it, and the next version ends it. Lines are brought together by id once, and
each id is put in order as a whole. Only for ids with very many lines, the previous line
and the next version are found with running maxima over blocks of arrival seconds (see
:mod:`tillgrid.operators.sequences`), so that no such id is a single task's work.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgrid.operators.sequences import max_before
from tillgrid.sources.tables import PURCHASE_FIELDS

VALUES = [name for name in PURCHASE_FIELDS if name != "trans_id"]
#: An id with more lines is put in order by many tasks.
MANY_LINES = 100_000
#: So many ids at most are treated so, the largest; any other has less than a thousandth of all lines.
CROWDED_IDS = 1_000


def _versions(lines: DataFrame, whole: bool) -> DataFrame:
    """The versions among valid lines; ``whole`` if each id has few enough lines for one task."""
    lines = lines.select("*", F.unix_seconds("received_at").alias("second"), F.struct("received_at", "line_id", *VALUES).alias("state"))
    # the largest earlier state is that of the line before
    lines = max_before(lines, "trans_id", "second", "state", "before", then=("received_at", "line_id"), whole=whole)
    changed = F.struct(*(F.col(f"before.{name}") for name in VALUES)) != F.struct(*VALUES)
    versions = lines.where(F.col("before").isNull() | changed).select("line_id", *PURCHASE_FIELDS, F.col("received_at").alias("valid_from"))
    # in reverse order, the version before is the next one
    back = versions.select(
        "*", (-F.unix_micros("valid_from")).alias("back"), (-F.unix_seconds("valid_from")).alias("back_second"), (-F.col("line_id")).alias("back_line")
    )
    ended = max_before(back, "trans_id", "back_second", "back", "end", then=("back", "back_line"), whole=whole)
    return ended.select("line_id", *PURCHASE_FIELDS, "valid_from", F.timestamp_micros(-F.col("end")).alias("valid_to"))


def purchase_versions(parsed_lines: DataFrame) -> DataFrame:
    """line_id, the purchase fields, valid_from and valid_to of every version among parsed purchase lines.

    valid_to is NULL for the latest version. Lines that arrived together follow each other by line_id.
    """
    lines = parsed_lines.where("is_valid").select("line_id", *PURCHASE_FIELDS, "received_at")
    sizes = lines.groupBy("trans_id").count().where(F.col("count") > MANY_LINES)
    crowded = [row.trans_id for row in sizes.orderBy(F.desc("count")).limit(CROWDED_IDS).collect()]
    if not crowded:
        return _versions(lines.repartition("trans_id"), whole=True)
    in_crowd = F.col("trans_id").isin(crowded)
    return _versions(lines.where(~in_crowd).repartition("trans_id"), whole=True).unionByName(_versions(lines.where(in_crowd), whole=False))


def purchases_as_of(versions: DataFrame, moment: dt.datetime) -> DataFrame:
    """The purchases as their latest lines received by ``moment`` (with a time zone) showed them."""
    at = F.lit(moment)
    return versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(*PURCHASE_FIELDS)
