"""The line parsers agree with a plain-Python statement of the line rules on random lines."""

from __future__ import annotations

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tillgrid.sources.lines import parse_point_lines, parse_purchase_lines

_WS = " \t\n\x0b\x0c\r"
_INT = re.compile(r"[+-]?[0-9]+")
_DEC = re.compile(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")


def _whole(field: str, bits: int):
    text = field.strip(_WS)
    if not _INT.fullmatch(text):
        return None
    value = int(text)
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


def _decimal(field: str):
    text = field.strip(_WS)
    if not _DEC.fullmatch(text):
        return None
    value = float(text)
    return value if math.isfinite(value) else None


def expected_purchase(line: str):
    f = line.split(",")
    if len(f) < 5:
        return None
    parsed = (_whole(f[0], 64), _whole(f[1], 64), _decimal(f[2]), _whole(f[3], 64))
    return None if None in parsed else (*parsed, f[4])


def expected_point(line: str):
    f = line.split(",")
    if len(f) < 2:
        return None
    parsed = (_whole(f[0], 32), _whole(f[1], 32))
    return None if None in parsed else parsed


NUMBERISH = st.text(alphabet="0123456789+-.eE ,\tx;", max_size=30)
BIG = st.integers(-(2**65), 2**65).map(str)
FIELD = st.one_of(NUMBERISH, BIG, st.floats(allow_nan=True, allow_infinity=True).map(repr), st.just(""))
LINES = st.lists(FIELD, min_size=0, max_size=7).map(",".join)


def _frame(spark, lines):
    rows = [(i, "f", None, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, source_file string, received_at timestamp, line string")


@settings(max_examples=10, deadline=None)
@given(lines=st.lists(st.one_of(LINES, NUMBERISH), min_size=1, max_size=80))
def test_purchase_parser_matches_rules(spark, lines):
    got = {
        r.line_id: (r.trans_id, r.cust_id, r.total, r.num_items, r.description) if r.is_valid else None
        for r in parse_purchase_lines(_frame(spark, lines)).collect()
    }
    for i, line in enumerate(lines):
        assert got[i] == expected_purchase(line), repr(line)


@settings(max_examples=10, deadline=None)
@given(lines=st.lists(st.one_of(LINES, NUMBERISH), min_size=1, max_size=80))
def test_point_parser_matches_rules(spark, lines):
    got = {r.line_id: (r.x, r.y) if r.is_valid else None for r in parse_point_lines(_frame(spark, lines)).collect()}
    for i, line in enumerate(lines):
        assert got[i] == expected_point(line), repr(line)
