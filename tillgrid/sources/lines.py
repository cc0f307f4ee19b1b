"""Parsing of raw comma-separated lines into typed rows.

A purchase line is ``trans_id,cust_id,total,num_items,description``. It is valid
when it has at least five comma-separated fields, fields 1, 2 and 4 are whole
numbers within 64 bits and field 3 is a finite decimal number (exponent form
allowed); white space around numeric fields is ignored. Field 5 is kept exactly
as it arrived and any later fields are ignored, so a description is cut at its
first comma. Headers, blank lines, ``NaN``, ``inf``, fractional or empty numbers
make a line malformed.

A point line is ``x,y``: valid when fields 1 and 2 are whole numbers within 32
bits (white space around them ignored); later fields are ignored.

Parsing is a projection of built-in expressions, so it runs inside whole-stage
code generation, needs no shuffle and works the same on batch and streaming
DataFrames. Each parser adds the parsed columns and a non-NULL ``is_valid``
flag; ``valid_*`` and ``malformed_lines`` split on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgrid.functions.parsing import finite_decimal, whole_number
from tillgrid.sources.tables import PURCHASE_FIELDS

_FIELDS = "_fields"


def _parsed_once(lines: DataFrame, line_col: str, parsed: list[Column]) -> DataFrame:
    """Adds the ``parsed`` columns, computed from the split fields exactly once per line.

    The line is split in a projection and the fields are parsed inside a
    one-row ``inline`` generator. Catalyst does not push filters on generated
    columns below a generator, so later filters (validity, grid bounds) test
    the parsed values instead of re-running the split and the regular
    expressions once per reference.
    """
    split = lines.select("*", F.split(F.col(line_col), ",", -1).alias(_FIELDS))
    return split.select(*lines.columns, F.inline(F.array(F.struct(*parsed))))


def _field(i: int) -> Column:
    return F.get(F.col(_FIELDS), i)


def parse_purchase_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds trans_id, cust_id, total, num_items, description and is_valid to each line.

    The parsed columns are NULL on malformed lines.
    """
    parsed = _parsed_once(
        lines,
        line_col,
        [
            F.size(F.col(_FIELDS)).alias("_n"),
            whole_number(_field(0)).alias("_trans_id"),
            whole_number(_field(1)).alias("_cust_id"),
            finite_decimal(_field(2)).alias("_total"),
            whole_number(_field(3)).alias("_num_items"),
            _field(4).alias("_description"),
        ],
    )
    valid = F.coalesce(
        (F.col("_n") >= 5)
        & F.col("_trans_id").isNotNull()
        & F.col("_cust_id").isNotNull()
        & F.col("_total").isNotNull()
        & F.col("_num_items").isNotNull(),
        F.lit(False),
    )
    return parsed.select(
        *lines.columns,
        F.when(valid, F.col("_trans_id")).alias("trans_id"),
        F.when(valid, F.col("_cust_id")).alias("cust_id"),
        F.when(valid, F.col("_total")).alias("total"),
        F.when(valid, F.col("_num_items")).alias("num_items"),
        F.when(valid, F.col("_description")).alias("description"),
        valid.alias("is_valid"),
    )


def parse_point_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds integer x, y and is_valid to each line; x and y are NULL on malformed lines."""
    parsed = _parsed_once(
        lines,
        line_col,
        [
            F.size(F.col(_FIELDS)).alias("_n"),
            whole_number(_field(0), "int").alias("_x"),
            whole_number(_field(1), "int").alias("_y"),
        ],
    )
    valid = F.coalesce((F.col("_n") >= 2) & F.col("_x").isNotNull() & F.col("_y").isNotNull(), F.lit(False))
    return parsed.select(
        *lines.columns,
        F.when(valid, F.col("_x")).alias("x"),
        F.when(valid, F.col("_y")).alias("y"),
        valid.alias("is_valid"),
    )


def valid_purchases(parsed: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Typed purchase rows of the valid parsed lines, with the ``keep`` columns first."""
    return parsed.where(F.col("is_valid")).select(*keep, *PURCHASE_FIELDS)


def valid_points(parsed: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Typed (x, y) rows of the valid parsed point lines, with the ``keep`` columns first."""
    return parsed.where(F.col("is_valid")).select(*keep, "x", "y")


def malformed_lines(parsed: DataFrame) -> DataFrame:
    """The quarantine: line_id, source_file and line of every malformed line, unchanged."""
    return parsed.where(~F.col("is_valid")).select("line_id", "source_file", "line")
