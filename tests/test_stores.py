"""Stores of the snapshot history: for lookups, by line, and as versions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bookdiff.operators import changes
from bookdiff.operators import snapshots as snap
from bookdiff.plans import book
from bookdiff.sources import line_store, lookup_store
from bookdiff.sources.tables import read_table
from tests import fixtures as fx
from tests.compare import rows_of


def rows_read(df):
    """Rows that the scan of a plan took out of the files."""
    plan = df._jdf.queryExecution().executedPlan()
    plan.executeCollect()
    return plan.collectLeaves().head().metrics().apply("numOutputRows").value()


def test_lookups_from_the_store_read_little_and_find_all(spark, data_dir, tmp_path):
    tables, path = f"{data_dir}/sf0.1", str(tmp_path)
    raw = read_table(spark, tables, "order_snapshot")
    lookup_store.store_for_lookup(raw, path, row_group_bytes=1 << 18)
    values = lookup_store.directory(spark, path)
    total = values.where("lookup_column = 'customer_id'").agg(F.sum("snapshot_rows")).first()[0]
    for column in ("customer_id", "inventory_id"):
        value, held = values.where(F.col("lookup_column") == column).orderBy("snapshot_rows", "value").select("value", "snapshot_rows").first()
        found = lookup_store.look_up(spark, path, **{column: value})
        assert found.count() == held and rows_read(found) < total / 10


@pytest.mark.parametrize("asked", [{"status": " credit HOLD "}, {"status": "nowhere"}, {"customer_id": None, "status": "Open"}])
def test_lookups_from_the_store_equal_filtered_history(spark, data_dir, tmp_path, asked):
    tables, path = f"{data_dir}/odd", str(tmp_path)
    lookup_store.store_for_lookup(read_table(spark, tables, "order_snapshot"), path)
    item = lookup_store.directory(spark, path).where("lookup_column = 'inventory_id'").orderBy(F.desc("snapshot_rows"), "value").first().value
    for filters in (asked, asked | {"inventory_id": item}):
        assert rows_of(lookup_store.look_up(spark, path, **filters).collect()) == rows_of(book.snapshot_lookup(spark, tables, **filters).collect())


def test_history_stored_by_line_is_compared_without_moving_lines(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    line_store.store_by_line(read_table(spark, tables, "order_snapshot"), "lines_in_buckets", 4)
    try:
        compared = changes.delta_history(line_store.read_by_line(spark, "lines_in_buckets"))
        plan = compared._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning(order_nbr" not in plan
        assert rows_of(compared.collect()) == rows_of(book.delta_history(spark, tables).collect())
    finally:
        spark.sql("DROP TABLE lines_in_buckets")


def test_buckets_grow_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(line_store, "ROWS_PER_BUCKET", 2)
    raw = fx.frame(spark, [fx.row(fx.CUR, f"SO{i}", 1, 5, 10) for i in range(40)])
    line_store.store_by_line(raw, "grown_buckets")
    stored = {r.col_name: r.data_type for r in spark.sql("describe extended grown_buckets").collect()}
    assert stored["Num Buckets"] == "20" and line_store.read_by_line(spark, "grown_buckets").count() == 40


def test_the_latest_loads_are_found_in_one_pass_over_the_sorted_rows(spark, capsys):
    day = dt.date(2026, 1, 5)
    loads = [fx.row(day, "A", 1, q, 10, load_id=q, loaded_at=dt.datetime(2026, 1, 5, q)) for q in (1, 3, 2)]
    rows = snap.resolved_by_date(fx.frame(spark, [*loads, fx.row(day, "B", 1, 5, 10)]))
    assert {(r.order_nbr, int(r.open_qty)) for r in rows.collect()} == {("A", 3), ("B", 5)}
    capsys.readouterr()
    rows.explain()
    assert "WindowGroupLimit" not in capsys.readouterr().out


def test_the_latest_loads_are_found_once_before_they_are_sorted(spark, tmp_path, monkeypatch):
    late = dt.datetime.combine(fx.CUR, dt.time(20))
    rows = [fx.row(fx.CUR, "A", 1, 5, 10), fx.row(fx.CUR, "A", 1, 3, 10, load_id=2, loaded_at=late, customer_id="CUST-2")]
    raw = fx.frame(spark, [*rows, *[fx.row(fx.CUR, "B", 1, 4, 10, customer_id=None, inventory_id=None)] * 2])
    sorted_plans, deal = [], type(raw).repartitionByRange

    def seen(self, *columns):
        sorted_plans.append(self._jdf.queryExecution().optimizedPlan().toString())
        return deal(self, *columns)

    monkeypatch.setattr(type(raw), "repartitionByRange", seen)
    lookup_store.store_for_lookup(raw, str(tmp_path))
    assert len(sorted_plans) == 2 and not any("Window" in plan for plan in sorted_plans)
    for column in lookup_store.SORTED_BY:
        stored = spark.read.parquet(f"{tmp_path}/by_{column}").collect()
        assert rows_of(stored) == rows_of(snap.resolved_snapshot(raw).collect()) and len(stored) == 2
