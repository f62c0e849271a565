"""Random snapshots: the Spark classification equals a plain-Python reading of the rules."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from bookdiff.operators import changes
from tests import fixtures as fx

STATUS_TEXT = ["Open", "Canceled", "Shipped", " open ", "CANCELED", "Credit Hold", "credit hold "]
CANON = {"open": "Open", "canceled": "Canceled", "shipped": "Shipped", "credit hold": "Credit Hold"}
QTY = [Decimal(x) for x in ("-1", "0", "1", "2", "5", "2.5")]
PRICE = [Decimal(x) for x in ("0", "0.01", "1", "10", "10.5", "1000")]

side = st.one_of(
    st.none(),
    st.tuples(st.sampled_from(QTY), st.sampled_from(PRICE), st.sampled_from(STATUS_TEXT), st.booleans()),
)
line = st.tuples(side, side, st.booleans())
book = st.dictionaries(st.tuples(st.sampled_from(["A1", "B2", "C3"]), st.integers(1, 3)), line, max_size=9)


def _rows(data):
    rows = []
    for (order, ln), (prev, cur, restated) in data.items():
        for d, s in ((fx.PREV, prev), (fx.CUR, cur)):
            if s is None:
                continue
            qty, price, status, drift = s
            ext = (qty * price + (Decimal(1) if drift else 0)).quantize(Decimal("0.0001"))
            late = dt.datetime.combine(d, dt.time(20, 0))
            rows.append(fx.row(d, order, ln, qty, price, status=status, ext=ext, load_id=2, loaded_at=late))
            if restated:
                # An earlier load of the same line with other values; the later load wins.
                rows.append(fx.row(d, order, ln, qty + 7, price, status="Open", load_id=1))
    return rows


def _expected(data):
    out = {}
    for key, (prev, cur, _) in data.items():
        def val(s):
            if s is None:
                return None
            qty, price, status, drift = s
            ext = (qty * price + (Decimal(1) if drift else 0)).quantize(Decimal("0.0001"))
            st_ = status.strip()
            return qty, price, ext, CANON.get(st_.lower(), st_)

        p, c = val(prev), val(cur)
        if c is None and p is None:
            continue
        if p is None:
            out[key] = ("NewLine", c[0], c[1], c[2], None, False, True)
            continue
        if c is None or c[3] == "Canceled":
            out[key] = ("DeletedLine", -p[0], -p[1], -p[2], None, c is not None, True)
            continue
        steady = c[1] == p[1] and c[3] == p[3]
        if steady and p[0] > 0 and c[0] == 0:
            out[key] = ("FulfilledComplete", c[0] - p[0], Decimal(0), ((c[0] - p[0]) * p[1]).quantize(Decimal("0.0001"), ROUND_HALF_UP), None, False, False)
            continue
        if steady and 0 < c[0] < p[0]:
            out[key] = ("FulfilledPartial", c[0] - p[0], Decimal(0), ((c[0] - p[0]) * p[1]).quantize(Decimal("0.0001"), ROUND_HALF_UP), None, False, False)
            continue
        moved = c[3] != p[3]
        if c[0] != p[0] or c[1] != p[1] or c[2] != p[2] or moved:
            dext = c[2] - p[2]
            pct = None
            if p[2] != 0:
                pct = (dext * 100 / p[2]).quantize(Decimal("0.01"), ROUND_HALF_UP)
                if abs(pct) > Decimal("9999.99"):
                    pct = None
            out[key] = ("Modified", c[0] - p[0], c[1] - p[1], dext, pct, moved, abs(dext) > 1000 or moved)
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(book)
def test_line_deltas_match_the_rules(spark, data):
    rows = _rows(data)
    if not rows:
        return
    got = {
        (r.order_nbr, r.line_nbr): (
            r.notes, r.delta_open_qty, r.delta_unit_price, r.delta_ext_price, r.delta_pct,
            r.delta_status_change, r.is_significant,
        )
        for r in changes.line_deltas(fx.frame(spark, rows), fx.CUR, fx.PREV).collect()
    }
    assert got == _expected(data)
