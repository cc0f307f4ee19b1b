"""Strict parsing of purchase and point lines, and the text-file round trip."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from tillgrid.sources import text
from tillgrid.sources.lines import malformed_lines, parse_point_lines, parse_purchase_lines, valid_purchases

# Made-up feed lines covering the regular and irregular shapes the parser must handle.
PURCHASE_CASES = [
    ("1,2,3.5,4,a", (1, 2, 3.5, 4, "a")),
    ("1,2,3.5,4,a,b", (1, 2, 3.5, 4, "a")),
    ("1,2,3.5,4,", (1, 2, 3.5, 4, "")),
    ('1,2,3.5,4,"q"', (1, 2, 3.5, 4, '"q"')),
    ("1, 2,3.5,4,a", (1, 2, 3.5, 4, "a")),
    (" 7 ,\t8, 6.4e+01 ,+3,  spaced  ", (7, 8, 64.0, 3, "  spaced  ")),
    ("9223372036854775807,1,.5,0,x", (9223372036854775807, 1, 0.5, 0, "x")),
    ("1,2,-12.,4,refund", (1, 2, -12.0, 4, "refund")),
    ("1,2,3.5,4", None),
    ("x,2,3.5,4,a", None),
    ("1,2,,4,a", None),
    ("1,2,3.5,4.5,a", None),
    ("1,2,NaN,4,a", None),
    ("1,2,inf,4,a", None),
    ("1,2,1e400,4,a", None),
    ("9223372036854775808,1,1,1,a", None),
    ("1;2;3.5;4;a", None),
    ("1,,3.5,4,a", None),
    ("trans_id,cust_id,total,num_items,description", None),
    ("", None),
    ("   ", None),
]

POINT_CASES = [
    ("1,2", (1, 2)),
    ("1,2,3", (1, 2)),
    ("1,2,z", (1, 2)),
    ("1, 2", (1, 2)),
    (" 5\t,6\t", (5, 6)),
    ("1,2,99999999999", (1, 2)),
    ("-4,0", (-4, 0)),
    ("1", None),
    ("1.5,2", None),
    ("1 2", None),
    ("x,y", None),
    ("", None),
    (",", None),
    ("2147483648,1", None),
]


def _lines(spark, cases):
    rows = [Row(line_id=i, source_file="f", received_at=None, line=line) for i, (line, _) in enumerate(cases)]
    return spark.createDataFrame(rows, "line_id bigint, source_file string, received_at timestamp, line string")


def test_purchase_lines(spark):
    parsed = parse_purchase_lines(_lines(spark, PURCHASE_CASES))
    got = {r.line_id: tuple(r)[1:] for r in valid_purchases(parsed).collect()}
    for i, (_, expected) in enumerate(PURCHASE_CASES):
        assert got.get(i) == expected, (i, PURCHASE_CASES[i][0], got.get(i))
    bad = {r.line_id for r in malformed_lines(parsed).collect()}
    assert bad == {i for i, (_, e) in enumerate(PURCHASE_CASES) if e is None}


def test_point_lines(spark):
    parsed = parse_point_lines(_lines(spark, POINT_CASES))
    got = {r.line_id: (r.x, r.y) for r in parsed.where("is_valid").collect()}
    for i, (_, expected) in enumerate(POINT_CASES):
        assert got.get(i) == expected, (i, POINT_CASES[i][0], got.get(i))


def test_text_round_trip_is_exact(spark, sf001, scratch):
    purchases = spark.read.parquet(f"{sf001}/purchases.parquet")
    clean = purchases.where(
        "trans_id IS NOT NULL AND cust_id IS NOT NULL AND total IS NOT NULL AND NOT isnan(total)"
        " AND num_items IS NOT NULL AND description IS NOT NULL"
    )
    path = f"{scratch}/purchases"
    text.write_lines(clean, path, ["trans_id", "cust_id", "total", "num_items", "description"])
    back = text.read_transactions(spark, path, on_error="fail")
    # descriptions are cut at their first comma, as the line format requires
    expected = clean.selectExpr(
        "trans_id", "cust_id", "total", "num_items", "split(description, ',', -1)[0] AS description"
    )
    assert back.exceptAll(expected).count() == 0
    assert expected.exceptAll(back).count() == 0


def test_text_reader_fails_or_drops(spark, scratch):
    path = f"{scratch}/lines"
    # made-up lines: one valid, one header
    spark.createDataFrame([("1,2,3.5,4,a",), ("trans_id,cust_id,total,num_items,description",)], "value string") \
        .coalesce(1).write.text(path)
    assert text.read_transactions(spark, path, on_error="drop").count() == 1
    with pytest.raises(Exception, match="malformed line"):
        text.read_transactions(spark, path, on_error="fail").count()
