"""Approximate quantiles fall within the promised rank window of the exact sorted values."""

import math

from pyspark.sql import functions as F

from bookdiff.operators import changes, lifecycle, metrics
from bookdiff.sources.tables import read_table


def _within(values, q, got):
    """``got`` is one of the values, at a rank within ceil(q*n) +/- max(1, 0.01*n)."""
    n = len(values)
    target = math.ceil(q * n)
    slack = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and any(abs(r - target) <= slack for r in ranks)


def test_change_value_quantiles_rank_window(spark, data_dir):
    raw = read_table(spark, f"{data_dir}/sf0.01", "order_snapshot")
    hist = changes.delta_history(raw)
    exact = {}
    for r in hist.groupBy("notes").agg(F.sort_array(F.collect_list("delta_ext_price")).alias("v")).collect():
        exact[r.notes] = r.v
    out = metrics.change_value_quantiles(hist).collect()
    assert {r.notes for r in out} == set(exact)
    for r in out:
        values = exact[r.notes]
        assert r.row_count == len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _within(values, q, got), (r.notes, q, got)


def test_time_to_ship_percentiles_rank_window(spark, data_dir):
    raw = read_table(spark, f"{data_dir}/sf0.01", "order_snapshot")
    lines = lifecycle.shipped_lines(raw)
    exact = {
        r.customer_id: r.v
        for r in lines.groupBy("customer_id").agg(F.sort_array(F.collect_list("days")).alias("v")).collect()
    }
    out = lifecycle.time_to_ship_percentiles(raw).collect()
    assert {r.customer_id for r in out} == set(exact)
    for r in out:
        values = exact[r.customer_id]
        assert r.lines == len(values)
        assert _within(values, 0.5, r.p50_days) and _within(values, 0.9, r.p90_days), r.customer_id
