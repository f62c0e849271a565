"""Reports on delivered files, and on-time shipping, with hand-worked results."""

import datetime as dt
from decimal import Decimal

from bookdiff import schemas as S
from bookdiff.operators import extract, lifecycle
from bookdiff.plans import book
from tests.fixtures import frame, row


def test_reconciliation_lists_lines_that_differ_or_are_missing(spark):
    d = dt.date(2024, 10, 10)
    live = frame(spark, [row(d, "SAME", 1, 1, 2, "Open"), row(d, "DIFF", 1, 1, 2), row(d, "LIVE", 1, 3, 2)])
    files = frame(spark, [
        row(d, "SAME", 1, 1, 2, "Shipped"), row(d, "DIFF", 1, 1, 3, warehouse=None), row(d, "FILE", 1, 4, 2),
    ])
    found = extract.extract_reconciliation(live.select(*S.SNAPSHOT_COLUMNS), files.select(*S.SNAPSHOT_COLUMNS))
    assert {r.order_nbr: tuple(r)[2:] for r in found.collect()} == {
        "DIFF": ("different", ["ext_price", "unit_price", "warehouse_id"], Decimal(2), Decimal(3)),
        "LIVE": ("missing_in_files", [], Decimal(6), None),
        "FILE": ("missing_in_live", [], None, Decimal(8)),
    }


def test_on_time_shipping_counts_lines_by_their_requested_date(spark):
    d1, d2 = dt.date(2024, 10, 30), dt.date(2024, 11, 4)
    requested = {"EARLY": d2, "LATE": dt.date(2024, 11, 1), "UNDATED": None, "OPEN": d1}
    rows = []
    for order, wanted in requested.items():
        for d, status in ((d1, "Open"), (d2, "Open" if order == "OPEN" else "Shipped")):
            cells = list(row(d, order, 1, 1, 1, status))
            cells[S.ORDER_SNAPSHOT.fieldNames().index("requested_ship_date")] = wanted
            rows.append(tuple(cells))
    found = lifecycle.on_time_shipping(frame(spark, rows)).collect()
    assert [tuple(r) for r in found] == [(dt.date(2024, 11, 1), "CUST-1", 3, 1, 1, 50.0, 3.0)]


def test_shipped_lines_agree_with_time_to_ship(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    shipped = sum(r.shipped_lines for r in book.on_time_shipping(spark, tables).collect())
    assert shipped == sum(r.lines for r in book.time_to_ship(spark, tables).where("dimension = 'customer'").collect())
