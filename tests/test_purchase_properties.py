"""The customer rule and profiles agree with a brute-force Python version on random tables."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from tillgrid.operators import purchases as ops

SCHEMA = "trans_id bigint, cust_id bigint, total double, num_items bigint, description string"

TOTALS = st.one_of(
    st.none(),
    st.just(float("nan")),
    st.sampled_from([199.99, 200.0, 599.99, 600.0, -50.0]),
    st.floats(min_value=-100, max_value=1500, allow_nan=False),
)
ROWS = st.lists(
    st.tuples(
        st.integers(1, 5),
        st.one_of(st.none(), st.integers(1, 6)),
        TOTALS,
        st.one_of(st.none(), st.integers(0, 12)),
        st.sampled_from(["a", "", "b b"]),
    ),
    max_size=60,
)


def _passes(total, t):
    return total is not None and not math.isnan(total) and total >= t


def brute_force(rows, low=200, high=600, factor=5):
    per = {}
    for _, cust, total, items, _ in rows:
        if cust is None:
            continue
        p = per.setdefault(cust, {"rows": 0, "rows_low": 0, "items": None, "trans": 0})
        p["rows"] += 1
        if _passes(total, low):
            p["rows_low"] += 1
            if items is not None:
                p["items"] = (p["items"] or 0) + items
        if _passes(total, high):
            p["trans"] += 1
    selected = {c for c, p in per.items() if p["trans"] > 0 and p["items"] is not None and p["trans"] * factor < p["items"]}
    outer = {
        c: (p["trans"], p["items"] or 0)
        for c, p in per.items()
        if p["rows_low"] > 0 and p["trans"] * factor < (p["items"] or 0)
    }
    return per, selected, outer


@settings(max_examples=12, deadline=None)
@given(rows=ROWS)
def test_rule_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    per, selected, outer = brute_force(rows)
    assert {r.cust_id for r in ops.select_customers(df).collect()} == selected
    assert {r.cust_id: (r.trans_count, r.item_count) for r in ops.customers_below_ratio_outer(df).collect()} == outer
    profile = {r.cust_id: r for r in ops.customer_spend_profile(df).collect()}
    assert set(profile) == set(per)
    for cust, p in per.items():
        r = profile[cust]
        assert (r.rows, r.rows_200, r.item_count, r.trans_count) == (p["rows"], p["rows_low"], p["items"] or 0, p["trans"])
        assert r.selected == (cust in selected)
