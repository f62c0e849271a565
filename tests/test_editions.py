"""Late loads: what was published first, what changed later, and the log of the runs."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from bookdiff.operators import changes, editions, metrics
from bookdiff.plans import jobs, runs
from tests import fixtures as fx
from tests.compare import rows_of
from tests.fixtures import frame, row

D1, D2, D3 = dt.date(2024, 10, 10), dt.date(2024, 10, 11), dt.date(2024, 10, 14)


def late(d, hour=9):
    return dt.datetime.combine(d, dt.time(hour))


def loads(spark):
    return frame(spark, [
        row(D1, "A", 1, 5, 10),
        row(D2, "A", 1, 4, 10),
        # Comes a load day late, and is then new on its date.
        row(D2, "B", 1, 1, 7, load_id=2, loaded_at=late(D3)),
        row(D3, "A", 1, 4, 10),
        row(D3, "B", 1, 1, 7),
        # Restates a line whose change is already published.
        row(D3, "B", 1, 2, 7, load_id=3, loaded_at=late(dt.date(2024, 10, 15))),
        row(D2, "A", 1, 3, 10, load_id=3, loaded_at=late(dt.date(2024, 10, 15))),
    ])


def test_first_published_deltas_stay_and_every_run_is_logged(spark, tmp_path):
    lake = runs.new_lake(spark, str(tmp_path))
    jobs.publish_deltas(lake, loads(spark))
    stored = {(r.snapshot_date, r.order_nbr): (r.notes, r.delta_open_qty) for r in jobs.delta_scan(lake).collect()}
    # D2's later runs would restate A, whose change is stored, so B's arrival is never published.
    # D3 had no change on its first load day; a day later both its lines differ from D2's.
    assert stored == {
        (D2, "A"): ("FulfilledPartial", Decimal("-1")),
        (D3, "A"): ("Modified", Decimal("1")),
        (D3, "B"): ("Modified", Decimal("1")),
    }
    log = jobs.publication_log(lake).orderBy("run_id").collect()
    assert [(r.run_id, r.load_date.day, r.snapshot_date.day, r.rows_inserted, r.run_status) for r in log] == [
        (1, 11, 11, 1, "Success"),
        (2, 14, 11, 0, "Failed"),
        (3, 14, 14, 0, "Success"),
        (4, 15, 11, 0, "Failed"),
        (5, 15, 14, 2, "Success"),
    ]
    assert all((r.error_message is None) == (r.run_status == "Success") for r in log)
    assert all(r.run_end_time >= r.run_start_time for r in log)


def test_publishing_writes_no_second_copy_of_the_deltas(spark, tmp_path, monkeypatch):
    raw, written = loads(spark), []
    checkpoint = type(raw).checkpoint
    monkeypatch.setattr(type(raw), "checkpoint", lambda rows, *args: written.append(rows) or checkpoint(rows, *args))
    lake = runs.new_lake(spark, str(tmp_path))
    jobs.publish_deltas(lake, raw)
    assert jobs.delta_scan(lake).count() == 3 and not written


def test_an_edition_is_what_the_rows_loaded_by_then_give(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/order_snapshot.parquet")
    every = editions.editions(raw)
    repeated = [e for e in every if e not in editions.first_editions(every)]
    for edition in (repeated[0], repeated[-1]):
        known = raw.where(F.to_date("loaded_at") <= F.lit(edition.load_date))
        expected = changes.line_deltas(known, edition.snapshot_date)
        assert rows_of(editions.edition_deltas(raw, [edition]).collect()) == rows_of(expected.collect())


def test_restatement_compares_the_metrics_of_the_first_load_day_with_the_final_ones(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/order_snapshot.parquet")
    found = {r.snapshot_date: r for r in editions.metrics_restatement(raw).collect()}
    final = {r.snapshot_date: r for r in metrics.daily_metrics(raw).collect()}
    assert found.keys() == final.keys()
    assert {r.restated for r in found.values()} == {True, False}
    for d in (sorted(found)[0], next(d for d in sorted(found) if found[d].restated)):
        known = raw.where(F.to_date("loaded_at") <= F.lit(found[d].published_on))
        then = metrics.daily_metrics(known).where(F.col("snapshot_date") == F.lit(d)).first()
        for name, short in editions.RESTATED.items():
            assert found[d][f"published_{short}"] == then[name]
            assert found[d][f"final_{short}"] == final[d][name]


def test_tasks_grow_with_the_rows_and_rows_are_shuffled_once(spark, monkeypatch):
    monkeypatch.setattr(editions, "ROWS_PER_TASK", 1)
    raw = fx.frame(spark, [fx.row(d, f"SO{i}", 1, 5, 10) for d in (fx.PREV, fx.CUR) for i in range(20)])
    pairs = editions.edition_pairs(raw, [editions.Edition(fx.CUR, fx.CUR, fx.PREV)])
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and ", 40)" in plan


def test_a_task_compares_few_enough_rows_to_sort_them_in_memory(spark):
    line = fx.frame(spark, [fx.row(fx.CUR, "SO1", 1, 5, 10)])
    raw = spark.range(4_000_000).crossJoin(line)
    pairs = editions.edition_pairs(raw, [editions.Edition(fx.CUR, fx.CUR, fx.PREV)])
    assert ", 20)" in pairs._jdf.queryExecution().executedPlan().toString()
