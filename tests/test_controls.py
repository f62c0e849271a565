"""Causes of differences between reported and computed totals."""

import datetime as dt
from decimal import Decimal

from bookdiff import schemas as S
from bookdiff.operators import controls
from tests import fixtures as fx


def reports(spark, totals):
    """One report per (customer, total), each a minute after the one before."""
    at = dt.datetime.combine(fx.CUR, dt.time(21, 0))
    rows = [
        (i, fx.CUR, "BU1", customer, None if total is None else Decimal(total), at + dt.timedelta(minutes=i), "made up")
        for i, (customer, total) in enumerate(totals)
    ]
    return spark.createDataFrame(rows, S.TABLES["control_totals"])


def test_causes_with_repeated_and_missing_values(spark):
    def line(order, number, qty, customer, **kw):
        return fx.row(fx.CUR, order, number, qty, 10, customer_id=customer, **kw)

    late = dt.datetime.combine(fx.CUR, dt.time(20, 0))
    raw = fx.frame(spark, [
        line("A", 1, 9, "LEFT OUT"), line("A", 1, 5, "LEFT OUT", load_id=2, loaded_at=late),
        line("A", 10, 2, "LEFT OUT"), line("A", 2, 2, "LEFT OUT"), line("A", 2, 2, "LEFT OUT"),
        line("B", 1, 3, "OTHER RULE", status="Canceled"), line("B", 2, 2, "OTHER RULE"),
        line("C", 1, 4, "UNKNOWN"), line("D", 1, 4, "RIGHT"), line("E", 1, 4, None), line("F", 1, 4, "NO TOTAL"), line("G", 1, 4, "NO REPORT"),
    ])
    control = reports(spark, [
        ("LEFT OUT", 1), ("LEFT OUT", 70), ("OTHER RULE", 20), ("UNKNOWN", 33), ("RIGHT", 40), (None, 1), ("NO TOTAL", None), ("NO LINES", 5),
    ])
    found = controls.control_total_causes(raw, control).orderBy("customer_id").collect()
    assert [tuple(r)[2:] for r in found] == [
        ("LEFT OUT", "as_computed", 20, False, ["A/10", "A/2"]),
        ("OTHER RULE", "without_canceled", 0, True, []),
        ("UNKNOWN", "as_computed", 7, False, []),
    ]
    assert controls.control_total_causes(raw.limit(0), control).count() == 0


def test_a_reports_lines_are_moved_once(spark):
    causes = controls.control_total_causes(fx.frame(spark, fx.golden_rows()), reports(spark, [("CUST-1", 1)]))
    plan = causes._jdf.queryExecution().executedPlan().toString()
    # The latest loads are found once, and lines and reports meet without being dealt out again.
    assert plan.count("hashpartitioning(order_nbr") == 1 and plan.count("hashpartitioning(report_date") == 2
