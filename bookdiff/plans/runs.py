"""Job entry points over a folder of input tables, each writing a fresh lake.

Each function runs one job of :mod:`bookdiff.plans.jobs` against the
tables in ``tables`` and returns what the job stored, read back from the
lake.  The lake lives under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``) in a new sub-folder per call, unless a
``lake_root`` is given.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookdiff import schemas as S
from bookdiff.operators import changes, extract, metrics, summaries, versions
from bookdiff.operators import snapshots as snap
from bookdiff.plans import jobs
from bookdiff.session import checkpoint_root
from bookdiff.sources import line_store, lookup_store
from bookdiff.sources.lake import Lake
from bookdiff.sources.tables import read_table

METRICS_VIEW = "order_metrics"
LIVE_EXTRACT_DATE = "2026-04-02"


def new_lake(spark: SparkSession, lake_root: str | None = None) -> Lake:
    root = lake_root or f"{checkpoint_root(spark)}/bookdiff-lake-{uuid.uuid4().hex}"
    return Lake(spark, root)


def _raw(spark, tables):
    return read_table(spark, tables, "order_snapshot")


def seeded_lake(spark, tables, lake_root=None, with_history: bool = False) -> Lake:
    """A new lake holding the resolved snapshot history of the tables.

    ``with_history`` also stores the delta history, computed in one plan, and the
    daily metrics, added up from what is stored.
    """
    lake = new_lake(spark, lake_root)
    raw = _raw(spark, tables)
    jobs.store_snapshots(lake, raw)
    if with_history:
        lake.replace_dates("deltas", changes.delta_history(lake.read("snapshots")))
        jobs.update_metrics(lake, lake.dates_with_rows("snapshots"))
    return lake


def delta_run(spark, tables, d=None, p=None, run_id=None, lake_root=None) -> DataFrame:
    raw = _raw(spark, tables)
    d, p = snap.resolve_dates(raw, d, p)
    lake = new_lake(spark, lake_root)
    return jobs.run_delta_job(lake, d, p, run_id, snapshots=raw)


def delta_rebuild(spark, tables, d=None, p=None, lake_root=None) -> DataFrame:
    raw = _raw(spark, tables)
    d, p = snap.resolve_dates(raw, d, p)
    lake = new_lake(spark, lake_root)
    return jobs.rebuild_delta(lake, d, p, snapshots=raw)


def delta_backfill(spark, tables, lake_root=None) -> DataFrame:
    lake = seeded_lake(spark, tables, lake_root)
    return jobs.backfill_deltas(lake).select(*S.DELTA_COLUMNS)


def delta_append(spark, tables, lake_root=None) -> DataFrame:
    """The deltas first published for every date, before late loads restated them."""
    lake = new_lake(spark, lake_root)
    jobs.publish_deltas(lake, _raw(spark, tables))
    return jobs.delta_scan(lake)


def delta_run_history(spark, tables, lake_root=None) -> DataFrame:
    """Every run of :func:`delta_append`, with its outcome."""
    lake = new_lake(spark, lake_root)
    jobs.publish_deltas(lake, _raw(spark, tables))
    return jobs.publication_log(lake)


def run_log_report(spark, tables, lake_root=None) -> DataFrame:
    """Latest state of every run of a full backfill, flagging failed runs."""
    lake = seeded_lake(spark, tables, lake_root)
    jobs.backfill_deltas(lake)
    return jobs.run_log(lake).withColumn("failed", F.col("run_status") == "Failed")


def snapshot_extract_load(spark, tables, as_of=LIVE_EXTRACT_DATE, today_only=False, lake_root=None) -> DataFrame:
    lake = new_lake(spark, lake_root)
    return jobs.snapshot_extract_load(
        lake, read_table(spark, tables, "so_header"), read_table(spark, tables, "so_line"), as_of, today_only
    )


def order_extract(spark, tables, as_of=LIVE_EXTRACT_DATE, business_unit=None, today_only=False, lake_root=None) -> DataFrame:
    """Export the 24-column extract of all live order lines as CSV, and return it."""
    names = ("so_header", "so_line", "customer_master", "item_master")
    rows = extract.order_extract(
        *[read_table(spark, tables, name) for name in names], as_of, today_only=today_only, business_unit=business_unit
    )
    path = f"{new_lake(spark, lake_root).root}/exports/order_extract_csv"
    jobs.export_csv(rows, path)
    return rows


def snapshot_file_ingest(spark, tables, lake_root=None) -> DataFrame:
    lake = new_lake(spark, lake_root)
    accepted = jobs.snapshot_file_ingest(lake, read_table(spark, tables, "snapshot_feed"))
    return accepted


def snapshot_archive(spark, tables, cutoff=None, lake_root=None) -> DataFrame:
    """Archive every date before the cutoff (default: the first of the latest month)."""
    raw = _raw(spark, tables)
    if cutoff is None:
        cutoff = snap.latest_date(raw).replace(day=1)
    lake = seeded_lake(spark, tables, lake_root)
    archived = jobs.archive_snapshots(lake, cutoff)
    return archived.select(*S.SNAPSHOT_COLUMNS, "load_id", "loaded_at")


def delta_csv_export(spark, tables, from_date=None, to_date=None, lake_root=None) -> DataFrame:
    lake = new_lake(spark, lake_root)
    keep = None
    if from_date is not None or to_date is not None:
        first, last = str(from_date or dt.date.min), str(to_date or dt.date.max)
        keep = F.col("snapshot_date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))
    deltas = changes.delta_history(_raw(spark, tables), keep=keep)
    path = f"{lake.root}/exports/deltas_csv"
    jobs.export_csv(deltas, path)
    return jobs.read_exported_csv(spark, path, S.DELTA)


METRICS_JSON_SCHEMA = (
    "snapshotDate date, todayOpenOrderTotal decimal(38,8), yesterdayOpenOrderTotal decimal(38,8), "
    "diffFromYesterday decimal(38,8), deletedTotal decimal(28,4), deletedCount int, "
    "modifiedTotal decimal(28,4), modifiedCount int, newOrderTotal decimal(28,4), newOrderCount int"
)


def metrics_export(spark, tables, lake_root=None) -> DataFrame:
    """Write the metrics report as JSON newest first and expose it as a view."""
    lake = new_lake(spark, lake_root)
    report = metrics.metrics_report(metrics.daily_metrics(_raw(spark, tables)))
    report.createOrReplaceTempView(METRICS_VIEW)
    path = f"{lake.root}/exports/metrics_json"
    jobs.export_metrics_json(report, path)
    return spark.read.schema(METRICS_JSON_SCHEMA).json(path)


def daily_order_cycle(spark, tables, d=None, lake_root=None) -> DataFrame:
    """Load one date's export files, store its snapshot, deltas and labels, refresh metrics.

    ``d`` defaults to the first delivered date after the stored history.
    """
    after = None if d is not None else snap.latest_date(_raw(spark, tables))
    lake = seeded_lake(spark, tables, lake_root, with_history=True)
    return jobs.daily_cycle(lake, read_table(spark, tables, "snapshot_feed"), d, after)


def snapshot_lookup_store(spark, tables, lake_root=None) -> DataFrame:
    """Store the history for lookups; returns the directory of values that can be looked up."""
    path = new_lake(spark, lake_root).path("lookup")
    lookup_store.store_for_lookup(_raw(spark, tables), path)
    return lookup_store.directory(spark, path)


def snapshot_version_archive(spark, tables, lake_root=None) -> DataFrame:
    """Archive the history as line versions and check that every date can be rebuilt.

    Raises ValueError, naming dates, if one can't; the versions stay for inspection.
    """
    raw, path = _raw(spark, tables), new_lake(spark, lake_root).path("versions")
    versions.line_versions(raw).write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    wrong = versions.differing_dates(stored, raw).orderBy("snapshot_date").collect()  # one row per date at most
    if wrong:
        raise ValueError(f"versions under {path} differ from the history on {', '.join(str(r.snapshot_date) for r in wrong)}")
    return stored


def period_change_profile(spark, tables, lake_root=None) -> DataFrame:
    """Store a summary of every date's changes, and answer all periods from the summaries."""
    path = new_lake(spark, lake_root).path("change_summaries")
    summaries.daily_change_summaries(changes.delta_history(_raw(spark, tables))).write.mode("overwrite").parquet(path)
    return summaries.period_change_profile(spark.read.parquet(path))


def stored_line_deltas(spark, tables, buckets=None) -> DataFrame:
    """The delta history, compared from a table stored by line: no line is shuffled after it is stored."""
    table = f"snapshots_by_line_{uuid.uuid4().hex}"
    line_store.store_by_line(_raw(spark, tables), table, buckets)
    return changes.delta_history(line_store.read_by_line(spark, table))
