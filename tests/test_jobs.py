"""Delta runs, rebuilds, archive, exports, extract and file ingest against a temporary lake."""

import datetime as dt
import json
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from bookdiff import schemas as S
from bookdiff.functions.expressions import canonical_status
from bookdiff.operators import changes, extract, metrics
from bookdiff.plans import jobs
from bookdiff.sources.lake import Lake
from tests import fixtures as fx


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


def _rows(df):
    return sorted(tuple(r) for r in df.select(*S.DELTA_COLUMNS).collect())


def test_delta_run_stores_deltas_labels_and_log(spark, lake):
    raw = fx.frame(spark, fx.golden_rows())
    stored = jobs.run_delta_job(lake, fx.CUR, fx.PREV, run_id="run-1", snapshots=raw)
    assert _rows(stored) == _rows(changes.line_deltas(raw, fx.CUR, fx.PREV))
    log = jobs.run_log(lake).collect()
    assert len(log) == 1
    r = log[0]
    assert (r.run_id, r.run_status, r.rows_inserted, r.prev_snapshot_date) == ("run-1", "Success", 8, fx.PREV)
    assert r.run_end_time >= r.run_start_time
    labels = lake.read_dates("labels", [fx.CUR]).count()
    assert labels == raw.where(F.col("snapshot_date") == F.lit(fx.CUR)).count()


def test_rebuild_twice_is_the_same_and_keeps_one_record(spark, lake):
    raw = fx.frame(spark, fx.golden_rows())
    jobs.rebuild_delta(lake, fx.CUR, fx.PREV, snapshots=raw)
    first = _rows(lake.read("deltas"))
    jobs.rebuild_delta(lake, fx.CUR, fx.PREV, snapshots=raw)
    assert _rows(lake.read("deltas")) == first
    assert jobs.run_log(lake).where(F.col("snapshot_date") == F.lit(fx.CUR)).count() == 1


def test_the_log_keeps_a_failed_run_beside_its_retry_until_a_rebuild(spark, lake):
    raw = fx.frame(spark, fx.golden_rows())
    broken = raw.withColumn("open_qty", F.raise_error("broken load").cast(S.MONEY))
    with pytest.raises(Exception):
        jobs.run_delta_job(lake, fx.CUR, fx.PREV, run_id="a", snapshots=broken)
    jobs.run_delta_job(lake, fx.CUR, fx.PREV, run_id="b", snapshots=raw)
    assert {r.run_id: r.run_status for r in jobs.run_log(lake).collect()} == {"a": "Failed", "b": "Success"}
    jobs.rebuild_delta(lake, fx.CUR, fx.PREV, snapshots=raw)
    assert jobs.run_log(lake).count() == 1


def test_empty_rebuild_clears_old_rows_and_leaves_other_dates(spark, lake):
    raw = fx.frame(spark, fx.golden_rows())
    other = dt.date(2024, 10, 9)
    jobs.run_delta_job(lake, fx.CUR, fx.PREV, snapshots=raw)
    jobs.run_delta_job(lake, fx.PREV, other, snapshots=raw)
    before_other = _rows(lake.read_dates("deltas", [fx.PREV]))
    # Comparing the current date with itself finds no change at all.
    unchanged = raw.where(F.col("snapshot_date") == F.lit(fx.CUR))
    same = unchanged.unionByName(unchanged.withColumn("snapshot_date", F.lit(fx.PREV)))
    assert jobs.rebuild_delta(lake, fx.CUR, fx.PREV, snapshots=same).count() == 0
    assert _rows(lake.read_dates("deltas", [fx.PREV])) == before_other
    assert jobs.run_log(lake).count() == 2


def test_failed_run_is_logged_and_raised(spark, lake):
    raw = fx.frame(spark, fx.golden_rows()).withColumn(
        "open_qty", F.when(F.col("order_nbr") == "ED103107", F.raise_error("broken load")).otherwise(F.col("open_qty"))
    )
    with pytest.raises(Exception):
        jobs.run_delta_job(lake, fx.CUR, fx.PREV, run_id="bad", snapshots=raw)
    r = jobs.failed_runs(lake).collect()[0]
    assert (r.run_id, r.rows_inserted) == ("bad", 0)
    assert "broken load" in r.error_message and len(r.error_message) <= 4000


def test_backfill_matches_history_and_resumes(spark, lake, data_dir):
    from bookdiff.sources.tables import read_table

    raw = read_table(spark, f"{data_dir}/sf0.001", "order_snapshot")
    jobs.store_snapshots(lake, raw.where(F.col("snapshot_date") <= F.lit(dt.date(2026, 1, 9))))
    out = jobs.backfill_deltas(lake)
    want = changes.delta_history(lake.read("snapshots"))
    assert _rows(out) == _rows(want)
    log = jobs.run_log(lake).collect()
    assert len(log) == 4 and {r.run_status for r in log} == {"Success"}
    jobs.backfill_deltas(lake)
    assert jobs.run_log(lake).count() == 4


def test_archive_keeps_last_earlier_date_live(spark, lake):
    raw = fx.frame(spark, fx.golden_rows() + [fx.row(dt.date(2024, 10, 9), "SO9", 1, 1, 1)])
    jobs.store_snapshots(lake, raw)
    archived = jobs.archive_snapshots(lake, fx.CUR)
    assert sorted(r[0] for r in archived.select("snapshot_date").distinct().collect()) == [
        dt.date(2024, 10, 9),
        fx.PREV,
    ]
    assert lake.dates_with_rows("snapshots") == [fx.PREV, fx.CUR]
    live = jobs.snapshot_scan(lake).count()
    assert jobs.snapshot_scan(lake, fx.PREV).count() + jobs.snapshot_scan(lake, fx.CUR).count() == live
    assert {r.snapshot_date for r in jobs.snapshot_scan(lake, "2024-10-09").collect()} == set()
    assert live + archived.count() - archived.where(F.col("snapshot_date") == F.lit(fx.PREV)).count() == raw.count()
    rows = archived.count()
    assert jobs.archive_snapshots(lake, fx.CUR).count() == rows
    assert jobs.archive_snapshots(lake, dt.date(2000, 1, 1)).count() == 0


def test_metrics_json_newest_first_with_same_values(spark, tmp_path):
    raw = fx.frame(spark, fx.golden_rows())
    report = metrics.metrics_report(metrics.daily_metrics(raw))
    path = tmp_path / "json"
    jobs.export_metrics_json(report, str(path))
    lines = [json.loads(x) for f in sorted(Path(path).glob("part-*.json")) for x in f.read_text().splitlines()]
    assert [x["snapshotDate"] for x in lines] == [fx.CUR.isoformat(), fx.PREV.isoformat()]
    assert Decimal(str(lines[0]["diffFromYesterday"])) == Decimal("-847.44")
    assert Decimal(str(lines[1]["yesterdayOpenOrderTotal"])) == 0
    assert set(lines[0]) == {
        "snapshotDate", "todayOpenOrderTotal", "yesterdayOpenOrderTotal", "diffFromYesterday", "deletedTotal",
        "deletedCount", "modifiedTotal", "modifiedCount", "newOrderTotal", "newOrderCount",
    }


def test_csv_round_trip(spark, tmp_path):
    raw = fx.frame(spark, fx.golden_rows() + fx.edge_rows())
    deltas = changes.line_deltas(raw, fx.CUR, fx.PREV)
    jobs.export_csv(deltas, str(tmp_path / "csv"))
    back = jobs.read_exported_csv(spark, str(tmp_path / "csv"), S.DELTA)
    assert _rows(back) == _rows(deltas)
    padded = deltas.limit(1).withColumn("order_nbr", F.lit(" SO1 "))
    jobs.export_csv(padded, str(tmp_path / "padded"))
    assert jobs.read_exported_csv(spark, str(tmp_path / "padded"), S.DELTA).first()["order_nbr"] == " SO1 "


def export(day, orders, landed, unit="U1", **values):
    """Made-up export rows of one file: an open quantity by order number."""
    name = f"orders_{unit}_{day:%Y%m%d}.csv"
    date = values.get("snapshot_date", day.isoformat())
    return [
        (name, i, date, order, "1", "ITEM-1", "10", str(qty), "10", "10", "CUST-1", "2024-10-01", "", "WH1", "SP1",
         "Open", dt.datetime(2024, 10, 20, landed))
        for i, (order, qty) in enumerate(orders.items(), 1)
    ]


def check_against_history(lake):
    """Stored deltas and metrics are those of the stored snapshots."""
    snapshots = lake.read("snapshots")
    assert _rows(lake.read("deltas")) == _rows(changes.delta_history(snapshots))
    columns = metrics.DAILY_METRICS_COLUMNS
    stored, wanted = (sorted(map(tuple, m.select(*columns).collect())) for m in (lake.read("metrics"), metrics.daily_metrics(snapshots)))
    assert stored == wanted


def test_reloading_a_middle_date_rebuilds_the_next_and_quarantines_unreadable_dates(spark, lake):
    days = [dt.date(2024, 10, d) for d in (8, 9, 10)]
    jobs.store_snapshots(lake, fx.frame(spark, [fx.row(d, o, 1, 5, 10) for d in days for o in ("A", "B")]))
    jobs.rebuild_dates(lake, days)
    feed = export(days[1], {"A": 1}, 6) + export(days[1], {"B": 1}, 6, unit="U2", snapshot_date="someday")
    jobs.daily_cycle(lake, spark.createDataFrame(feed, S.SNAPSHOT_FEED), days[1])
    check_against_history(lake)
    assert lake.read_dates("deltas", [days[2]]).count() == 1
    rejected = spark.read.parquet(f"{lake.path('quarantine')}/cycle")
    assert [r.reasons for r in rejected.collect()] == [["parse:snapshot_date"]]


def test_history_is_stored_in_few_files_per_date(spark, lake):
    rows = [fx.row(dt.date(2024, 10, 1) + dt.timedelta(d), f"SO{i}", 1, 5, 10) for d in range(20) for i in range(40)]
    jobs.store_snapshots(lake, fx.frame(spark, rows).repartition(8))
    for folder in Path(lake.path("snapshots")).glob("snapshot_date=*"):
        assert len(list(folder.glob("part-*"))) == 1


def test_extract_rejects_with_reasons(spark):
    # Made-up live order rows for the test.
    headers = spark.createDataFrame(
        [
            ("SO", "A1", "C1", "Open", dt.date(2026, 4, 2), None, None, "BU", None, dt.datetime(2026, 4, 2), dt.datetime(2026, 4, 2)),
            ("RC", "A1", "C1", "Open", dt.date(2026, 4, 2), None, None, "BU", None, dt.datetime(2026, 4, 2), dt.datetime(2026, 4, 2)),
            ("SO", "B2", "C2", None, dt.date(2026, 4, 1), None, None, "BU", None, dt.datetime(2026, 4, 2), dt.datetime(2026, 4, 2)),
            ("SO", "X" * 21, "C3", " Open ", dt.date(2026, 4, 1), None, None, "BU", None, dt.datetime(2026, 4, 2), dt.datetime(2026, 4, 2)),
        ],
        S.SO_HEADER,
    )
    one = Decimal("1")

    def line(t, o):
        return (t, o, 1, "I1", one, one, one, one, one, dt.date(2026, 4, 9), None, None, None, dt.date(2026, 4, 1), None, dt.datetime(2026, 4, 2))

    lines = spark.createDataFrame([line("SO", "A1"), line("RC", "A1"), line("SO", "B2"), line("SO", "X" * 21), line("QT", "Z9")], S.SO_LINE)
    c = extract.extract_candidates(headers, lines, "2026-04-02")
    reasons = {(r.order_type, r.order_nbr): sorted(r.reasons) for r in c.collect()}
    assert reasons[("SO", "A1")] == ["key:order_type_collision"]
    assert reasons[("RC", "A1")] == ["key:order_type_collision"]
    assert reasons[("SO", "B2")] == ["null:order_status"]
    assert reasons[("SO", "X" * 21)] == ["length:order_nbr"]
    assert ("QT", "Z9") not in reasons
    assert extract.snapshot_extract(headers, lines, "2026-04-02").count() == 0
    assert extract.snapshot_extract(headers, lines, "2026-04-02", today_only=True).count() == 0


def test_statuses_take_their_canonical_form(spark):
    statuses = {"Open": "Open", " open\t": "Open", "CREDIT hold": "Credit Hold", " On Loan ": "On Loan", "": "", None: None}
    rows = spark.createDataFrame([(s,) for s in statuses], "status string").select("status", canonical_status("status"))
    assert dict(map(tuple, rows.collect())) == statuses


def test_daily_cycle_rerun_is_stable(spark, lake):
    raw = fx.frame(spark, fx.golden_rows())
    jobs.store_snapshots(lake, raw)
    day = dt.date(2024, 10, 14)
    # Made-up export rows for the test.
    feed = spark.createDataFrame(
        [("orders_BU1_20241014.csv", 1, "2024-10-14", "ED103107", "1", "ITEM-1", "10", "1", "600", "600", "CUST-1",
          "2024-10-01", "", "WH1", "SP1", "Open", dt.datetime(2024, 10, 15, 6))],
        S.SNAPSHOT_FEED,
    )
    first = _rows(jobs.daily_cycle(lake, feed, day))
    again = _rows(jobs.daily_cycle(lake, feed, day))
    assert first == again
    notes = sorted(r[-1] for r in first)
    assert notes.count("DeletedLine") == 6 and notes.count("Modified") == 0
    m = {r.snapshot_date: r for r in lake.read("metrics").collect()}
    assert m[day].yesterday_open_order_total == Decimal("2472.70")
    assert jobs.run_log(lake).where(F.col("snapshot_date") == F.lit(day)).count() == 1


def test_replaced_dates_without_new_rows_become_empty(spark, lake):
    first, second = dt.date(2026, 1, 5), dt.date(2026, 1, 6)
    rows = jobs.stored_snapshot_rows(fx.frame(spark, [fx.row(d, "A", 1, 5, 10) for d in (first, second)]))
    jobs._replace(lake, "snapshots", rows, [first, second])
    jobs._replace(lake, "snapshots", rows.where(F.col("snapshot_date") == F.lit(first)), [first, second])
    assert lake.dates_with_rows("snapshots") == [first]
    jobs._replace(lake, "snapshots", rows.where("false"), [first])
    assert lake.dates_with_rows("snapshots") == []
