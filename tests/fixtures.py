"""Small hand-built snapshot rows for golden and edge-case tests.

The golden cases keep the order numbers, quantities and prices of the documented
scenarios.  All other order numbers, items and customers are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from bookdiff import schemas as S

PREV = dt.date(2024, 10, 10)
CUR = dt.date(2024, 10, 11)


def row(d, order, line, qty, price, status="Open", ext=None, warehouse="WH1", load_id=1, loaded_at=None, **kw):
    qty, price = Decimal(str(qty)), Decimal(str(price))
    ext = (qty * price).quantize(Decimal("0.0001")) if ext is None else Decimal(str(ext))
    base = dict(
        snapshot_date=d,
        order_nbr=order,
        line_nbr=line,
        inventory_id=kw.get("inventory_id", "ITEM-1"),
        order_qty=Decimal("10"),
        open_qty=qty,
        unit_price=price,
        ext_price=ext,
        customer_id=kw.get("customer_id", "CUST-1"),
        order_date=dt.date(2024, 10, 1),
        requested_ship_date=None,
        warehouse_id=warehouse,
        salesperson_id="SP1",
        order_status=status,
        business_unit="BU1",
        load_id=load_id,
        loaded_at=loaded_at or dt.datetime.combine(d, dt.time(18, 0)),
    )
    return tuple(base[f.name] for f in S.ORDER_SNAPSHOT.fields)


def frame(spark, rows):
    return spark.createDataFrame(rows, S.ORDER_SNAPSHOT)


# The eight documented scenarios: (prev, cur) as (qty, price[, status]) or None.
GOLDEN = {
    ("ED103104", 1): (None, (2, 50)),
    ("ED103105", 1): ((2, "119.67"), None),
    ("ED103106", 1): ((8, "74.54"), (5, "74.54")),
    ("ED103106", 3): ((3, "87.16"), (0, "87.16")),
    ("ED103107", 1): ((1, 579), (1, 600)),
    ("ED103109", 1): ((1, 100, "Credit Hold"), (1, 100)),
    ("ED103112", 7): ((8, 193), (6, 200)),
    ("SO113700", 1): (None, (4, 25)),
}

# Expected: notes, dqty, dprice, dext, pct, status_change, significant.
GOLDEN_EXPECTED = {
    ("ED103104", 1): ("NewLine", "2", "50", "100", None, False, True),
    ("ED103105", 1): ("DeletedLine", "-2", "-119.67", "-239.34", None, False, True),
    ("ED103106", 1): ("FulfilledPartial", "-3", "0", "-223.62", None, False, False),
    ("ED103106", 3): ("FulfilledComplete", "-3", "0", "-261.48", None, False, False),
    ("ED103107", 1): ("Modified", "0", "21", "21", "3.63", False, False),
    ("ED103109", 1): ("Modified", "0", "0", "0", "0.00", True, True),
    ("ED103112", 7): ("Modified", "-2", "7", "-344", "-22.28", False, False),
    ("SO113700", 1): ("NewLine", "4", "25", "100", None, False, True),
}


def golden_rows():
    rows = []
    for (order, line), (prev, cur) in GOLDEN.items():
        for d, side in ((PREV, prev), (CUR, cur)):
            if side is not None:
                qty, price, *status = side
                rows.append(row(d, order, line, qty, price, *(status or ["Open"])))
    return rows


# Edge cases: key -> (prev row kwargs, cur row kwargs, expected delta, expected label).
EDGE = {
    "E1": (dict(qty=2, price=10), dict(qty=2, price=10, status="Canceled"),
           ("DeletedLine", "-2", "-10", "-20", None, True, True), "DeletedLine"),
    "E2": (dict(qty=2, price=10), dict(qty=2, price=10, status="Back Order"),
           ("Modified", "0", "0", "0", "0.00", True, True), None),
    "E3": (dict(qty=2, price=10, status="Canceled"), dict(qty=2, price=10, status="Canceled"),
           ("DeletedLine", "-2", "-10", "-20", None, True, True), "DeletedLine"),
    "E4": (None, dict(qty=2, price=10, status="Canceled"),
           ("NewLine", "2", "10", "20", None, False, True), "NewLine"),
    "E5": (dict(qty=2, price=10, status="Canceled"), dict(qty=1, price=10, status="Canceled"),
           ("DeletedLine", "-2", "-10", "-20", None, True, True), "FulfilledPartial"),
    "E6": (dict(qty=2, price=10), dict(qty=0, price=10, status="Shipped"),
           ("Modified", "-2", "0", "-20", "-100.00", True, True), None),
    "E7": (dict(qty=1, price=100), dict(qty=1, price=1100),
           ("Modified", "0", "1000", "1000", "1000.00", False, False), None),
    "E8": (dict(qty=1, price=100), dict(qty=1, price="1100.0001"),
           ("Modified", "0", "1000.0001", "1000.0001", "1000.00", False, True), None),
    "E9": (dict(qty=0, price=10), dict(qty=2, price=10),
           ("Modified", "2", "0", "20", None, False, False), None),
    "E10": (dict(qty=1, price=1), dict(qty=1, price=101),
            ("Modified", "0", "100", "100", None, False, False), None),
    "E11": (dict(qty=2, price=10), dict(qty=2, price=10, ext=18),
            ("Modified", "0", "0", "-2", "-10.00", False, False), None),
    "E12": (dict(qty=1, price=1000), dict(qty=1, price="989.95"),
            ("Modified", "0", "-10.05", "-10.05", "-1.01", False, False), None),
    "E13": (dict(qty=2, price=10), dict(qty=-1, price=10),
            ("Modified", "-3", "0", "-30", "-150.00", False, False), None),
    "E14": (dict(qty=500, price=10), dict(qty=0, price=10),
            ("FulfilledComplete", "-500", "0", "-5000", None, False, False), "FulfilledComplete"),
    "E15": (dict(qty=2, price=10, status="Canceled"), dict(qty=2, price=10),
            ("Modified", "0", "0", "0", "0.00", True, True), None),
    "E16": (dict(qty=2, price=10), dict(qty=2, price=10, warehouse="WH9"), None, None),
}


def edge_rows():
    rows = []
    for i, (name, (prev, cur, _, _)) in enumerate(EDGE.items(), start=1):
        order = f"EDGE{i:04d}"
        if prev is not None:
            rows.append(row(PREV, order, 1, **prev))
        rows.append(row(CUR, order, 1, **cur))
    return rows


def edge_order(name: str) -> str:
    return f"EDGE{list(EDGE).index(name) + 1:04d}"
