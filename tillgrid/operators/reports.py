"""Ordering and bounded previews of results.

A preview is repeatable only when its ordering is a total order, so
``first_rows`` orders by the given columns and then by every remaining column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_report(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """The rows ordered by ``by`` ascending, NULL first."""
    return df.orderBy(*[F.asc_nulls_first(c) for c in by])


def first_rows(df: DataFrame, n: int = 20, by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows ordered by ``by`` and then all other columns (a distributed top-n)."""
    by = list(by or [])
    order = by + [c for c in df.columns if c not in by]
    return df.orderBy(*[F.asc_nulls_first(c) for c in order]).limit(n)
