"""Strict text-to-number parsing as Spark column expressions.

The raw feeds carry numbers as text. A field is accepted only when the whole
field (white space around it aside) is a number of the expected form, so that
``"1.5"`` is not silently truncated to ``1`` and ``"NaN"`` or ``"inf"`` never
become amounts. Everything here is a built-in expression, so parsing stays in
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space allowed around a numeric field: space, tab, line feed, vertical
# tab, form feed, carriage return.
_WS = r"[ \t\n\x0B\f\r]*"

# An optional sign followed by ASCII digits.
WHOLE_NUMBER_PATTERN = rf"^{_WS}([+-]?[0-9]+){_WS}\z"

# A decimal number with an optional fraction and exponent: 12, 12.5, .5, 12., 6.4e+01.
DECIMAL_PATTERN = rf"^{_WS}([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?){_WS}\z"

_INF = float("inf")


def whole_number(field: Column, type_name: str = "bigint") -> Column:
    """The field as an integer of ``type_name``; NULL unless it is a whole number that fits."""
    return F.regexp_extract(field, WHOLE_NUMBER_PATTERN, 1).try_cast(type_name)


def finite_decimal(field: Column) -> Column:
    """The field as a double; NULL unless it is a decimal number with a finite value."""
    value = F.regexp_extract(field, DECIMAL_PATTERN, 1).try_cast("double")
    return F.when(F.abs(value) < F.lit(_INF), value)
