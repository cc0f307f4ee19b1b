"""Running values over rows ordered within groups, without unbounded windows.

A running maximum over "all earlier rows of the group" is a window with an
unbounded frame: written directly, every row of a group goes to one task, and
one group may hold a large share of the data. ``max_before`` computes the same
value exactly with windows that never hold more than ``2**bits`` rows.

Rows are placed in blocks of ``2**bits`` consecutive order values, blocks in
blocks of blocks, and so on. The earlier rows of a row are its earlier rows in
its own block, plus the earlier sibling blocks at every level above it. Each of
those pieces is a window over one block's children, and the levels are combined
top-down on the per-block tables, which are ``2**bits`` times smaller at each
level. The row table itself is windowed once and joined once, both on the same
partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def max_before(df: DataFrame, group: str, order: str, value: str, out: str, bits: int = 10,
               then: tuple[str, ...] = (), whole: bool = False) -> DataFrame:
    """Adds ``out``: the largest ``value`` among rows of the same ``group`` with a smaller ``order``
    (NULL for a group's first row). ``order`` is an integer column; rows of a group that share it are
    ordered by the columns ``then``, which leave no ties. With ``whole``, no group is too large for one task,
    and each is one window."""
    earlier = Window.unboundedPreceding, -1
    bounds = None if whole else df.agg(F.min(order).alias("lo"), F.max(order).alias("hi")).first()
    if bounds is None or bounds.lo is None:
        return df.withColumn(out, F.max(value).over(Window.partitionBy(group).orderBy(order, *then).rowsBetween(*earlier)))
    span = int(bounds.hi) - int(bounds.lo) + 1
    levels = max(1, -(-span.bit_length() // bits))

    rows = df.withColumn("_g1", F.shiftright(F.col(order), bits))
    in_block = Window.partitionBy(group, "_g1").orderBy(order, *then).rowsBetween(*earlier)
    rows = rows.withColumn("_e0", F.max(value).over(in_block))

    # per level k (1..levels): one row per block g_k with its maximum and the maximum of its earlier siblings
    level = rows.groupBy(group, F.col("_g1").alias("_g")).agg(F.max(value).alias("_m"))
    tables = []
    for k in range(1, levels + 1):
        level = level.withColumn("_p", F.shiftright(F.col("_g"), bits))
        siblings = [group] if k == levels else [group, "_p"]
        before = Window.partitionBy(*siblings).orderBy("_g").rowsBetween(*earlier)
        tables.append(level.withColumn("_e", F.max("_m").over(before)))
        level = level.groupBy(group, F.col("_p").alias("_g")).agg(F.max("_m").alias("_m"))

    # top-down: everything before block g_k = earlier siblings, or everything before its parent
    combined = tables[-1].select(group, "_g", F.col("_e").alias("_f"))
    for table in reversed(tables[:-1]):
        parent = combined.select(group, F.col("_g").alias("_p"), F.col("_f").alias("_pf"))
        combined = table.join(parent, [group, "_p"], "left").select(
            group, "_g", F.greatest("_e", "_pf").alias("_f")
        )
    before_block = combined.select(group, F.col("_g").alias("_g1"), F.col("_f").alias("_f1"))
    return (
        rows.join(before_block, [group, "_g1"], "left")
        .withColumn(out, F.greatest("_e0", "_f1"))
        .drop("_g1", "_e0", "_f1")
    )
