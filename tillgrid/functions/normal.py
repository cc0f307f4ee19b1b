"""The standard normal distribution as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def upper_tail(z: Column) -> Column:
    """The chance that a standard normal value reaches ``z``."""
    size = F.abs(z)
    density = F.exp(-size * size / 2) / math.sqrt(2 * math.pi)
    # near 0 a power series for the part between 0 and z, further out a continued fraction for the tail
    term = lambda state, i: F.struct((state.term * size * size / (2 * i + 1)).alias("term"), (state.sum + state.term).alias("sum"))
    series = F.aggregate(F.sequence(F.lit(1), F.lit(60)), F.struct(size.alias("term"), F.lit(0.0).alias("sum")), term, lambda state: state.sum)
    fraction = F.aggregate(F.sequence(F.lit(80), F.lit(1)), size, lambda rest, i: size + i / rest)
    tail = F.when(size < 3, 0.5 - density * series).otherwise(density / fraction)
    return F.when(z < 0, 1 - tail).otherwise(tail)
