"""Schema conformance, appends, CSV export files, the 24-column extract and metric helpers."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bookdiff import schemas as S
from bookdiff.operators import changes, extract, metrics, quality
from bookdiff.plans import book, jobs
from bookdiff.sources.lake import Lake
from bookdiff.sources.tables import read_table
from tests import fixtures as fx


def test_conform_schema_reports_type_null_and_length(spark):
    # Made-up raw values, each breaking one rule.
    df = spark.createDataFrame(
        [("SO1", "5", "Open"), ("SO2", "abc", "Open"), (None, "1", None), ("S" * 21, "1e30", "Open")],
        "order_nbr string, open_qty string, order_status string",
    )
    schema = S.ORDER_SNAPSHOT
    out = quality.conform_schema(df, schema, ["order_nbr", "open_qty", "order_status"], S.LENGTH_LIMITS)
    got = {r.order_nbr: sorted(r.reasons) for r in out.collect()}
    assert got["SO1"] == []
    assert got["SO2"] == ["null:open_qty", "type:open_qty"]
    assert got[None] == ["null:order_nbr", "null:order_status"]
    assert got["S" * 21] == ["length:order_nbr", "null:open_qty", "type:open_qty"]
    assert out.schema["open_qty"].dataType == S.MONEY and len(out.columns) == len(schema.fields) + 1


def test_delta_append_refuses_stored_keys(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    raw = fx.frame(spark, fx.golden_rows())
    deltas = changes.line_deltas(raw, fx.CUR, fx.PREV)
    assert jobs.delta_append(lake, deltas, fx.CUR).count() == 8
    with pytest.raises(jobs.KeyAlreadyStored):
        jobs.delta_append(lake, deltas, fx.CUR)
    assert jobs.delta_scan(lake, fx.CUR).count() == 8
    assert jobs.delta_scan(lake).count() == 8


def test_csv_export_files_are_ingested(spark, tmp_path):
    # Made-up export file content.
    lines = [
        ",".join(S.FEED_TEXT_COLUMNS),
        "03/31/2026,so7,1,I1,\"1,000.50\",2,3.5,7,C1,2026-03-01,,WH1,,  shipped ",
        "2026-03-31,SO7,2,I1,abc,2,3.5,7,C1,2026-03-01,,WH1,,Open",
    ]
    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "orders_U9_20260331.csv").write_text("\n".join(lines) + "\n")
    rows = jobs.snapshot_csv_ingest(spark, str(folder)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.order_nbr, r.line_nbr, r.order_qty, r.order_status, r.business_unit) == (
        "SO7", 1, Decimal("1000.5"), "Shipped", "U9"
    )
    assert r.snapshot_date == dt.date(2026, 3, 31) and r.file_name == "orders_U9_20260331.csv"


def test_order_extract_has_24_columns_and_one_row_per_joined_line(spark, data_dir):
    t = f"{data_dir}/sf0.001"
    out = extract.order_extract(
        read_table(spark, t, "so_header"),
        read_table(spark, t, "so_line"),
        read_table(spark, t, "customer_master"),
        read_table(spark, t, "item_master"),
        as_of=dt.datetime(2026, 4, 2, 6, 0),
    )
    assert len(out.columns) == 24 and out.columns[0] == "snapshot_date"
    assert out.count() == book.header_line_join(spark, t).count()
    headers = [read_table(spark, t, name) for name in ("so_header", "so_line", "customer_master", "item_master")]
    day = headers[0].agg(F.max("order_date")).first()[0]
    today = extract.order_extract(*headers, as_of=dt.datetime.combine(day, dt.time(6)), today_only=True, business_unit="X")
    assert 0 < today.count() < out.count()
    assert today.count() == out.where(F.col("order_date") == F.lit(day)).count()
    assert {tuple(r) for r in today.select("order_date", "business_unit").distinct().collect()} == {(day, "X")}
    assert out.where(~F.col("line_ship_date").eqNullSafe(F.col("ship_date"))).count() == 0


def test_order_extract_without_a_time_is_stamped_by_the_clock(spark, data_dir):
    tables = [read_table(spark, f"{data_dir}/sf0.001", name) for name in ("so_header", "so_line", "customer_master", "item_master")]
    before = spark.range(1).select(F.localtimestamp()).first()[0]
    stamps = [r[0] for r in extract.order_extract(*tables).select("snapshot_date").distinct().collect()]
    assert len(stamps) == 1 and before <= stamps[0] <= before + dt.timedelta(minutes=10)


def test_export_columns_are_found_by_heading_and_the_last_row_of_a_key_wins(spark, tmp_path):
    # Made-up export file with renamed headings in another order, and one key twice.
    columns = list(reversed(S.FEED_TEXT_COLUMNS))
    values = dict(
        snapshot_date="2026-03-31", order_nbr="SO7", line_nbr="1", inventory_id="I1", order_qty="5", unit_price="2",
        ext_price="10", customer_id="C1", order_date="2026-03-01", order_status="Open",
    )
    lines = [",".join("Qty Open" if c == "open_qty" else c for c in columns)]
    lines += [",".join((values | {"open_qty": str(qty)}).get(c, "") for c in columns) for qty in (4, 9, 3)]
    (tmp_path / "orders_U9_20260331.csv").write_text("\n".join(lines) + "\n")
    (row,) = jobs.snapshot_csv_ingest(spark, str(tmp_path), {"Qty Open": "open_qty"}).collect()
    assert (row.order_nbr, row.open_qty, row.order_date) == ("SO7", Decimal(3), dt.date(2026, 3, 1))


DAYS = [dt.date(2024, 10, d) for d in (8, 9, 10, 11)]


def _line(day, order, qty, price=10, status="Open", **other):
    row = dict(zip([f.name for f in S.ORDER_SNAPSHOT.fields], fx.row(day, order, 1, qty, price, status)))
    return tuple((row | other)[f.name] for f in S.ORDER_SNAPSHOT.fields)


def test_item_demand_by_class(spark):
    # A is canceled and stays so, B is delivered in part, C moves to another item, D is new, E leaves.
    rows = [
        _line(DAYS[0], "A", 5, inventory_id="X"), _line(DAYS[1], "A", 5, status="Canceled", inventory_id="X"),
        _line(DAYS[2], "A", 5, status="Canceled", inventory_id="X"),
        _line(DAYS[0], "B", 8, inventory_id="X"), _line(DAYS[1], "B", 6, inventory_id="X"), _line(DAYS[2], "B", 6, inventory_id="X"),
        _line(DAYS[0], "C", 3, inventory_id="X"), _line(DAYS[1], "C", 3, inventory_id="Y"), _line(DAYS[2], "C", 3, inventory_id="Y"),
        _line(DAYS[1], "D", 4, inventory_id="Y"), _line(DAYS[2], "D", 4, inventory_id="Y"),
        _line(DAYS[1], "E", 7, inventory_id="Z"),
    ]
    found = {tuple(r)[:2]: tuple(map(int, r[2:])) for r in metrics.item_demand_changes(fx.frame(spark, rows)).collect()}
    assert found == {
        (DAYS[1], "X"): (0, -5, -3, -2, -10),
        (DAYS[1], "Y"): (4, 0, 3, 0, 7),
        (DAYS[1], "Z"): (7, 0, 0, 0, 7),
        (DAYS[2], "Z"): (0, -7, 0, 0, -7),
    }


def test_salesperson_movement_follows_the_row_of_the_date(spark):
    rows = [
        _line(DAYS[0], "A", 5, salesperson_id="P"), _line(DAYS[1], "A", 6, salesperson_id=None),
        _line(DAYS[0], "B", 2, salesperson_id="P"), _line(DAYS[0], "C", 1, salesperson_id="Q"), _line(DAYS[1], "C", 1, salesperson_id="Q"),
    ]
    found = metrics.salesperson_daily_movement(fx.frame(spark, rows)).where(F.col("snapshot_date") == F.lit(DAYS[1])).collect()
    assert {r[1]: tuple(map(int, r[2:])) for r in found} == {
        None: (60, 0, 0, 10, 0, 1),
        "P": (0, 0, -20, 0, 0, 1),
        "Q": (10, 0, 0, 0, 0, 0),
    }


def test_streaks_end_where_a_date_is_within_tolerance_or_missing(spark):
    # One customer is out on days 1, 2 and 4; the other on day 3 only has no report on day 4.
    rows = [
        (DAYS[0], "U", "A", Decimal(5), True), (DAYS[1], "U", "A", None, True), (DAYS[2], "U", "A", Decimal(0), False),
        (DAYS[3], "U", "A", Decimal(-7), True), (DAYS[2], "U", "B", Decimal(1), True),
    ]
    columns = "report_date date, business_unit string, customer_id string, difference decimal(38,8), out_of_tolerance boolean"
    found = metrics.control_total_streaks(spark.createDataFrame(rows, columns)).orderBy("customer_id", "first_date").collect()
    assert [tuple(r)[1:] for r in found] == [
        ("A", DAYS[0], DAYS[1], 2, 1, Decimal(5), False),
        ("A", DAYS[3], DAYS[3], 1, 0, Decimal(7), True),
        ("B", DAYS[2], DAYS[2], 1, 0, Decimal(1), False),
    ]


def test_attach_class_totals_matches_daily_metrics(spark, data_dir):
    raw = read_table(spark, f"{data_dir}/sf0.001", "order_snapshot")
    hist = changes.delta_history(raw)
    totals = metrics.daily_open_totals(raw)
    attached = metrics.attach_class_totals(
        totals,
        {"deleted": metrics.daily_deleted(hist), "modified": metrics.daily_modified(hist), "new_order": metrics.daily_new(hist)},
    )
    cols = ["snapshot_date", "deleted_total", "deleted_count", "modified_total", "modified_count", "new_order_total", "new_order_count"]
    want = metrics.daily_metrics(raw).select(*cols)
    assert attached.select(*cols).exceptAll(want).count() == 0
    prev = metrics.previous_total(totals).orderBy("snapshot_date").collect()
    assert prev[0].previous_open_order_total is None and prev[1].previous_open_order_total == prev[0].open_order_total


def test_metrics_view_answers_sql(spark):
    raw = fx.frame(spark, fx.golden_rows())
    metrics.metrics_view(metrics.metrics_report(metrics.daily_metrics(raw)), "golden_metrics")
    row = spark.sql("SELECT deleted_total FROM golden_metrics ORDER BY snapshot_date DESC LIMIT 1").first()
    assert row.deleted_total == Decimal("-239.34")


def test_dashboard_levels_are_made_without_copying_every_line(spark):
    items = spark.createDataFrame([], S.TABLES["item_master"])
    cube = metrics.dashboard_cube(fx.frame(spark, fx.golden_rows()), items)
    assert "Expand" not in cube._jdf.queryExecution().executedPlan().toString()
    lines = {r.level: r.lines for r in cube.where(F.col("snapshot_date") == F.lit(fx.CUR)).groupBy("level").agg(F.sum("lines").alias("lines")).collect()}
    assert len(lines) == 8 and len(set(lines.values())) == 1


def test_dashboard_counts_lines_of_missing_and_repeated_items(spark):
    def item(name, item_class):
        return tuple({"inventory_id": name, "item_class": item_class}.get(f.name) for f in S.TABLES["item_master"].fields)

    items = spark.createDataFrame([item("TWICE", "X"), item("TWICE", None), item("GONE", "Z"), item(None, "N")], S.TABLES["item_master"])
    raw = fx.frame(spark, [
        fx.row(fx.CUR, "A", 1, 1, 10, inventory_id="TWICE"), fx.row(fx.CUR, "A", 2, 2, 10, inventory_id="UNKNOWN"),
        fx.row(fx.CUR, "B", 1, 4, 10, inventory_id=None), fx.row(fx.PREV, "C", 1, 8, 10, inventory_id="GONE"),
    ])
    cube = metrics.dashboard_cube(raw, items)
    day = cube.where((F.col("snapshot_date") == F.lit(fx.CUR)) & F.col("level").isin("total", "item_class"))
    found = {(r.level, r.item_class): (r.orders, r.lines, r.open_total, r.new_total, r.deleted_total) for r in day.collect()}
    assert found == {
        ("item_class", "X"): (1, 1, 10, 10, 0), ("item_class", None): (2, 3, 70, 70, 0), ("item_class", "Z"): (0, 0, 0, 0, -80),
        ("total", None): (2, 4, 80, 80, -80),
    }
    # The rows are dealt out once, and not again to list their dates.
    assert cube._jdf.queryExecution().executedPlan().toString().count("hashpartitioning(order_nbr") == 1
