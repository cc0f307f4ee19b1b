"""The bounded running maximum agrees with brute force on random groups, including several levels."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from tillgrid.operators.sequences import max_before

ROWS = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(-300, 300), st.one_of(st.none(), st.integers(0, 50))),
    max_size=80,
    unique_by=lambda r: (r[0], r[1]),
)


def brute_force(rows):
    out = {}
    for group, order, _ in rows:
        earlier = [v for g, o, v in rows if g == group and o < order and v is not None]
        out[(group, order)] = max(earlier) if earlier else None
    return out


@settings(max_examples=12, deadline=None)
@given(rows=ROWS, bits=st.sampled_from([1, 2, 10]))
def test_matches_brute_force(spark, rows, bits):
    df = spark.createDataFrame(rows, "g string, o bigint, v bigint")
    got = {(r.g, r.o): r.best for r in max_before(df, "g", "o", "v", "best", bits=bits).collect()}
    assert got == brute_force(rows)
