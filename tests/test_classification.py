"""Golden scenarios and edge cases of the delta classification and labels."""

import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bookdiff import schemas as S
from bookdiff.functions.expressions import percent_change
from bookdiff.operators import changes, metrics
from bookdiff.operators import snapshots as snap
from tests import fixtures as fx


def _delta_map(df):
    out = {}
    for r in df.collect():
        pct = None if r.delta_pct is None else str(r.delta_pct)
        out[(r.order_nbr, r.line_nbr)] = (
            r.notes,
            r.delta_open_qty,
            r.delta_unit_price,
            r.delta_ext_price,
            pct,
            r.delta_status_change,
            r.is_significant,
        )
    return out


def _expected(t):
    notes, q, p, e, pct, sc, sig = t
    return (notes, Decimal(q), Decimal(p), Decimal(e), pct, sc, sig)


def test_golden_scenarios(spark):
    raw = fx.frame(spark, fx.golden_rows())
    got = _delta_map(changes.line_deltas(raw, fx.CUR, fx.PREV))
    want = {k: _expected(v) for k, v in fx.GOLDEN_EXPECTED.items()}
    assert got == want


def test_golden_metrics_and_zero_residual(spark):
    raw = fx.frame(spark, fx.golden_rows())
    m = {r.snapshot_date: r for r in metrics.daily_metrics(raw).collect()}
    first, last = m[fx.PREV], m[fx.CUR]
    assert first.yesterday_open_order_total is None and first.deleted_count == 0
    assert last.today_open_order_total == Decimal("2472.70")
    assert last.yesterday_open_order_total == Decimal("3320.14")
    assert last.diff_from_yesterday == Decimal("-847.44")
    assert (last.deleted_total, last.deleted_count) == (Decimal("-239.34"), 1)
    assert (last.modified_total, last.modified_count) == (Decimal("-323.00"), 3)
    assert (last.new_order_total, last.new_order_count) == (Decimal("200.00"), 2)
    rec = {r.snapshot_date: r for r in metrics.reconcile_net_delta(raw).collect()}
    assert rec[fx.CUR].residual == 0
    assert rec[fx.PREV].residual is None


def test_golden_class_summary(spark):
    raw = fx.frame(spark, fx.golden_rows())
    got = {r.notes: (r.row_count, r.total_delta) for r in metrics.class_summary(changes.line_deltas(raw)).collect()}
    assert got == {
        "NewLine": (2, Decimal("200")),
        "DeletedLine": (1, Decimal("-239.34")),
        "FulfilledPartial": (1, Decimal("-223.62")),
        "FulfilledComplete": (1, Decimal("-261.48")),
        "Modified": (3, Decimal("-323")),
    }


def test_edge_cases(spark):
    raw = fx.frame(spark, fx.edge_rows())
    got = {k[0]: v for k, v in _delta_map(changes.line_deltas(raw, fx.CUR, fx.PREV)).items()}
    for name, (_, _, want, _) in fx.EDGE.items():
        order = fx.edge_order(name)
        if want is None:
            assert order not in got, name
        else:
            assert got[order] == _expected(want), name


def test_edge_labels(spark):
    raw = fx.frame(spark, fx.edge_rows())
    got = {r.order_nbr: r.notes for r in changes.annotate_snapshot(raw, fx.CUR, fx.PREV).collect()}
    for name, (_, _, _, label) in fx.EDGE.items():
        assert got[fx.edge_order(name)] == label, name


def test_without_repeat_cancellations_drops_only_those_rows(spark):
    raw = fx.frame(spark, fx.edge_rows())
    full = _delta_map(changes.line_deltas(raw, fx.CUR, fx.PREV))
    fewer = _delta_map(changes.line_deltas(raw, fx.CUR, fx.PREV, repeat_cancellations=False))
    dropped = set(full) - set(fewer)
    assert {k[0] for k in dropped} == {fx.edge_order("E3"), fx.edge_order("E5")}
    assert all(full[k] == fewer[k] for k in fewer)


def test_late_loads_and_status_spelling_are_resolved(spark):
    rows = [
        fx.row(fx.PREV, "SO1", 1, 2, 10, load_id=1),
        # A later load restates the line; an exact repeat of the first load.
        fx.row(fx.PREV, "SO1", 1, 3, 10, load_id=2, loaded_at=fx.row(fx.CUR, "x", 1, 1, 1)[-1]),
        fx.row(fx.PREV, "SO1", 1, 2, 10, load_id=1),
        fx.row(fx.CUR, "SO1", 1, 3, 10, status="  canceled "),
    ]
    raw = fx.frame(spark, rows)
    res = snap.resolved_snapshot(raw).orderBy("snapshot_date").collect()
    assert [r.open_qty for r in res] == [Decimal("3.0000"), Decimal("3.0000")]
    assert res[1].order_status == "Canceled"
    d = changes.line_deltas(raw, fx.CUR, fx.PREV).collect()
    assert [(r.notes, r.delta_open_qty) for r in d] == [("DeletedLine", Decimal("-3"))]


@pytest.mark.parametrize("empty", ["prev", "cur"])
def test_empty_side(spark, empty):
    rows = [r for r in fx.golden_rows() if r[0] != (fx.PREV if empty == "prev" else fx.CUR)]
    raw = fx.frame(spark, rows)
    d = changes.line_deltas(raw, fx.CUR, fx.PREV)
    notes = {r.notes for r in d.collect()}
    assert notes == ({"NewLine"} if empty == "prev" else {"DeletedLine"})


def test_history_equals_pairwise_deltas(spark, data_dir):
    from bookdiff.sources.tables import read_table

    raw = read_table(spark, f"{data_dir}/sf0.001", "order_snapshot")
    hist = changes.delta_history(raw)
    dates = sorted(r[0] for r in raw.select("snapshot_date").distinct().collect())
    for p, d in [(dates[0], dates[1]), (dates[10], dates[11]), (dates[-2], dates[-1])]:
        one = changes.line_deltas(raw, d, p)
        part = hist.where(F.col("snapshot_date") == F.lit(d))
        assert one.exceptAll(part).count() == 0 and part.exceptAll(one).count() == 0
    assert hist.where(F.col("snapshot_date") == F.lit(dates[0])).count() == 0
    assert hist.groupBy(*S.SNAPSHOT_KEY).count().where("count > 1").count() == 0


def test_percent_change_is_exact(spark):
    cases = [
        ("99.9999", "1.0000", "9999.99"), ("99.99995", "1", None), ("-0.0005", "10", "-0.01"), ("0.0004", "10", "0.00"),
        ("1", "3", "33.33"), ("-2", "3", "-66.67"), ("0.0001", "-0.0002", "-50.00"), ("0.125", "1000", "0.01"),
        ("99999999999999.9999", "99999999999999.9998", "100.00"), ("99999999999999.9999", "0.0001", None),
        ("1", "0", None), ("0", "0", None), (None, "1", None), ("1", None, None),
    ]
    df = spark.createDataFrame(cases, "change string, base string, expected string")
    change, base = F.col("change").cast("decimal(19,4)"), F.col("base").cast("decimal(18,4)")
    for r in df.select("*", percent_change(change, base).cast("string").alias("got")).collect():
        assert r.got == r.expected, r


def test_the_classification_is_short_enough_for_the_jvm_to_compile(spark, capsys):
    # HotSpot only interprets methods of more than 8000 bytes.
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # adaptive plans show no code before they run
    try:
        changes.delta_history(fx.frame(spark, fx.golden_rows())).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
