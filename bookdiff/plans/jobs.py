"""Batch jobs that write the lake: snapshot loads, delta runs, rebuilds and exports.

Every job is idempotent at the granularity of a snapshot date: it replaces
whole date partitions, so rerunning it after a failure, a lost executor or a
stop yields the same tables.  The run log keeps every run: ``Running``
before any write, then ``Success`` (or ``Failed`` with the error) once the
date's deltas and labels are stored.  Only a rebuild replaces the records of
its date.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookdiff import schemas as S
from bookdiff.operators import changes, editions, extract, ingest, metrics
from bookdiff.operators import snapshots as snap
from bookdiff.sources.exports import read_export_csv
from bookdiff.sources.lake import STORED_SNAPSHOT, Lake

MAX_ERROR_LENGTH = 4000
# Snapshot rows that a backfill compares at once.
ROWS_AT_ONCE = 20_000_000


def _date(d):
    if d is None or isinstance(d, dt.date):
        return d
    return dt.date.fromisoformat(str(d))


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


# --- run log ----------------------------------------------------------------


def _log_events(lake: Lake, events: list[tuple], replace: bool = False) -> None:
    """Store run events (the columns of ``schemas.RUN_LOG``), one per date."""
    df = lake.spark.createDataFrame(events, S.RUN_LOG).coalesce(1)
    if replace:
        lake.replace_dates("run_log", df, dealt=True)
    else:
        lake.append_dates("run_log", df, dealt=True)


def run_log(lake: Lake) -> DataFrame:
    """One row per run: its latest event (Running, Success or Failed)."""
    events = lake.read("run_log")
    latest = events.groupBy("run_id").agg(F.max_by(F.struct(*S.RUN_LOG.fieldNames()), "event_seq").alias("_e"))
    return latest.select(*[F.col(f"_e.{c}").alias(c) for c in S.RUN_LOG.fieldNames() if c != "event_seq"])


def failed_runs(lake: Lake) -> DataFrame:
    return run_log(lake).where(F.col("run_status") == "Failed")


# --- snapshot storage -------------------------------------------------------


def stored_snapshot_rows(rows: DataFrame) -> DataFrame:
    """Shape snapshot rows (any subset of the stored columns) as stored rows."""
    have = set(rows.columns)
    return rows.select(
        *[
            (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in STORED_SNAPSHOT.fields
        ]
    )


def store_snapshots(lake: Lake, raw: DataFrame) -> None:
    """Resolve raw loads and store them, replacing each date present.

    Rows of export files that landed for those dates stay on top of them.
    """
    rows = stored_snapshot_rows(snap.resolved_by_date(raw))
    restated = lake.dates_with_rows("file_rows")
    if not restated:
        lake.replace_dates("snapshots", rows, dealt=True)
        return
    own = F.col("snapshot_date").isin(*[F.lit(d) for d in restated])
    lake.replace_dates("snapshots", rows.where(~own), dealt=True)
    lake.replace_dates("loaded", rows.where(own), dealt=True)
    combine_dates(lake, restated)


def snapshot_extract_load(lake: Lake, headers: DataFrame, lines: DataFrame, as_of, today_only=False) -> DataFrame:
    """Build one dated snapshot from the live tables, store it and quarantine rejects.

    Returns the accepted rows as stored in the ``as_of`` partition.
    """
    as_of = _date(as_of)
    candidates = extract.extract_candidates(headers, lines, as_of, today_only).checkpoint()
    rejected = candidates.where(F.size("reasons") > 0)
    rejected.write.mode("overwrite").parquet(f"{lake.path('quarantine')}/extract/snapshot_date={as_of.isoformat()}")
    accepted = candidates.where(F.size("reasons") == 0).withColumn(
        "loaded_at", F.lit(dt.datetime.combine(as_of, dt.time())).cast("timestamp_ntz")
    )
    lake.replace_date("snapshots", stored_snapshot_rows(accepted), as_of)
    return snapshot_scan(lake, as_of).select(*S.SNAPSHOT_COLUMNS)


def snapshot_file_ingest(lake: Lake, feed: DataFrame, batch: str = "files") -> DataFrame:
    """Parse landed export rows, quarantine rejects and store accepted rows by date.

    The accepted rows are laid over the stored snapshots (see
    :func:`apply_landings`).  Returns them, one per snapshot key.
    """
    parsed = ingest.parse_landings(feed).checkpoint()
    ingest.rejected_rows(parsed).write.mode("overwrite").parquet(f"{lake.path('quarantine')}/feed/{batch}")
    apply_landings(lake, parsed)
    return ingest.accepted_rows(parsed).select(*S.SNAPSHOT_COLUMNS, "file_name", "landed_at")


def apply_landings(lake: Lake, parsed: DataFrame, only=None) -> list[dt.date]:
    """Lay landed files over the stored snapshots; returns the dates that changed.

    A file counts only in its latest landing, also when an earlier one arrives
    later or was applied before.  Per key, file rows beat loaded rows, and among
    them the latest landing, then the greatest row number wins.  Loaded rows and
    file rows are kept apart, so a key that a new landing drops falls back to the
    row below it.  Files applied in any order, or twice, give the same tables.
    ``only`` limits the change to one date.
    """
    known = lake.read("landings").groupBy("file_name").agg(F.max("landed_at").alias("known"))
    current = (
        parsed.join(known, "file_name", "left")
        .where(F.col("known").isNull() | (F.col("landed_at") >= F.col("known")))
        .drop("known")
    )
    accepted = F.when(F.size("reasons") == 0, F.col("snapshot_date"))
    landings = current.groupBy("file_name", "landed_at").agg(F.array_sort(F.collect_set(accepted)).alias("dates")).checkpoint()
    incoming = stored_snapshot_rows(
        current.where(F.size("reasons") == 0).withColumn("loaded_at", F.col("landed_at"))
    )
    # Dates of the new rows, and of the earlier landings that they supersede.
    before = lake.read("landings").join(landings.select("file_name"), "file_name", "left_semi")
    touched = landings.select(F.explode("dates").alias("d")).union(before.select(F.explode("dates"))).distinct()
    dates = sorted(r[0] for r in touched.collect() if only is None or r[0] == only)
    if dates:
        _keep_loaded_rows(lake, dates)
        others = lake.read_dates("file_rows", dates).join(landings.select("file_name"), "file_name", "left_anti")
        changed = F.col("snapshot_date").isin(*[F.lit(d) for d in dates])
        # The rows are read from the partitions they replace, so their lineage is cut first.
        rows = others.unionByName(incoming.where(changed)).checkpoint()
        _replace(lake, "file_rows", rows, dates)
        combine_dates(lake, dates)
    if only is None:
        landings.write.mode("append").parquet(lake.path("landings"))
    return dates


def _keep_loaded_rows(lake: Lake, dates: list[dt.date]) -> None:
    """Set the loaded rows of dates aside before files first restate them."""
    new = [d for d in dates if d not in set(lake.dates_with_rows("loaded"))]
    if new:
        lake.replace_dates("loaded", lake.read_dates("snapshots", new).where("file_name is null"))


def combine_dates(lake: Lake, dates: list[dt.date]) -> None:
    """Build the snapshots of dates from their loaded rows and file rows."""
    both = lake.read_dates("loaded", dates).unionByName(lake.read_dates("file_rows", dates))
    order = [F.col(c).desc_nulls_last() for c in ("landed_at", "row_num", "loaded_at", "load_id")]
    w = Window.partitionBy(*S.SNAPSHOT_KEY).orderBy(*order)
    rows = both.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
    _replace(lake, "snapshots", rows, dates)


def _replace(lake: Lake, table: str, rows: DataFrame, dates) -> None:
    """Replace all of ``dates``; those without rows become empty.

    A date whose old files are still there got no rows.  So ``rows`` are computed
    only once, and the old rows stay until the new ones are stored.
    """
    before = lake.files(table, dates)
    lake.replace_dates(table, rows)
    for d in {d for d, _ in before & lake.files(table, dates)} if before else ():
        lake.clear_date(table, d)


# --- delta runs -------------------------------------------------------------


def run_delta_job(
    lake: Lake, d, p=None, run_id: str | None = None, snapshots: DataFrame | None = None, replace_log: bool = False
) -> DataFrame:
    """Classify d against p, store deltas and labels for d, and log the run.

    ``snapshots`` defaults to the lake's stored snapshots.  The date's earlier
    deltas and labels are replaced.  Its earlier run records stay, unless
    ``replace_log`` is set.  Returns the stored delta rows of d.
    """
    rows = snapshots if snapshots is not None else lake.read("snapshots")
    d = _date(d)
    p = _date(p) if p is not None else snap.previous_date(rows, d)
    run_delta_jobs(lake, {d: p}, rows, [run_id or str(uuid.uuid4())], replace_log)
    return lake.read_dates("deltas", [d])


def run_delta_jobs(
    lake: Lake, compared: dict, snapshots: DataFrame, run_ids: list[str] | None = None, replace_log: bool = False
) -> None:
    """The delta job for several dates, each with its previous date; every date has a run of its own.

    The dates are compared in one pass, so the number of Spark jobs doesn't grow with
    them.  If it fails, all these runs have failed.
    """
    start = _now()
    runs = [(run_ids[i] if run_ids else str(uuid.uuid4()), d, p) for i, (d, p) in enumerate(compared.items())]
    _log_events(lake, [(i, start, None, d, p, 0, "Running", None, 0) for i, d, p in runs], replace_log)
    # The deltas and the labels are both written from one comparison of the dates.
    pairs = snap.pair_dates(snapshots, list(compared.items()), changes.LABELLED_COLUMNS)
    unused = [f"prev_{c}" for c in changes.LABELLED_COLUMNS if c not in changes.PAIR_COLUMNS]
    pairs = pairs.drop(*unused).persist()
    try:
        labels, deltas = changes.label_rows(pairs), changes.classify(pairs)
        _replace(lake, "labels", labels, compared)
        _replace(lake, "deltas", deltas, compared)
        # Counted from the stored files, without classifying the lines again.
        inserted = dict(lake.read_dates("deltas", compared).groupBy("snapshot_date").count().collect())
    except Exception as e:
        error = str(e)[:MAX_ERROR_LENGTH]
        _log_events(lake, [(i, start, _now(), d, p, 0, "Failed", error, 1) for i, d, p in runs])
        raise
    finally:
        pairs.unpersist()
    _log_events(lake, [(i, start, _now(), d, p, inserted.get(d, 0), "Success", None, 1) for i, d, p in runs])


def rebuild_delta(lake: Lake, d, p=None, snapshots: DataFrame | None = None) -> DataFrame:
    """Replace one date's deltas, labels and run record; other dates stay as they are."""
    return run_delta_job(lake, d, p, snapshots=snapshots, replace_log=True)


def rebuild_dates(lake: Lake, changed: list[dt.date]) -> list[dt.date]:
    """Rebuild deltas, labels and metrics after ``changed`` snapshot dates; returns the dates rebuilt.

    Those are the changed dates and, for each, the next stored date, which is
    compared with it.  The first date of the history has nothing to be compared
    with, so it has no deltas; neither has a date without rows.
    """
    stored = lake.dates_with_rows("snapshots")
    later = {min((s for s in stored if s > d), default=None) for d in changed} - {None}
    rebuilt = sorted(later | set(changed))
    before = dict(zip(stored[1:], stored))
    compared = {d: before[d] for d in rebuilt if d in before}
    if compared:
        run_delta_jobs(lake, compared, lake.read("snapshots"), replace_log=True)
    for d in rebuilt:
        if d not in compared:
            lake.clear_date("deltas", d)
            lake.clear_date("labels", d)
    update_metrics(lake, rebuilt)
    publish_metrics(lake)
    return rebuilt


def backfill_deltas(lake: Lake, snapshots: DataFrame | None = None) -> DataFrame:
    """Run the delta job for every stored date after the first, oldest first.

    Consecutive dates are done together as far as they have ``ROWS_AT_ONCE`` rows, so
    short histories take few Spark jobs and long ones little memory.  A restart skips the dates whose latest run succeeded against the same
    previous date, so it continues after the last successful date.
    """
    rows = snapshots if snapshots is not None else lake.read("snapshots")
    sizes = {r[0]: r[1] for r in rows.groupBy("snapshot_date").count().collect()}
    dates = sorted(sizes)
    done = set()
    if lake.exists("run_log"):
        done = {
            (r["snapshot_date"], r["prev_snapshot_date"])
            for r in run_log(lake).where(F.col("run_status") == "Success").select(
                "snapshot_date", "prev_snapshot_date"
            ).collect()
        }
    groups: list[dict] = []
    room = 0
    for p, d in zip(dates, dates[1:]):
        if (d, p) not in done:
            if not groups or sizes[d] > room:
                groups.append({})
                room = ROWS_AT_ONCE
            groups[-1][d] = p
            room -= sizes[d]
    for compared in groups:
        run_delta_jobs(lake, compared, rows)
    return lake.read("deltas")


# --- exports and archive ----------------------------------------------------


def export_metrics_json(report: DataFrame, path: str) -> None:
    """Write the report as JSON records with camel-case keys, newest date first.

    The series has one row per date, so it is written as one ordered file.
    """
    out = metrics.metrics_camel_case(metrics.metrics_newest_first(report))
    out.coalesce(1).write.mode("overwrite").json(path)


def export_csv(df: DataFrame, path: str) -> None:
    """Write rows as CSV with a header row; nulls are empty fields."""
    kept = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    df.write.mode("overwrite").options(header=True, nullValue="", **kept).csv(path)


def read_exported_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).option("header", True).csv(path)


def archive_snapshots(lake: Lake, cutoff) -> DataFrame:
    """Move dates before the cutoff to the archive, keeping the last of them live.

    Returns everything that the archive holds before the cutoff, earlier calls
    included.  The latest date before the cutoff stays in
    both tables so that the first live date's deltas can still be rebuilt.
    """
    cutoff = _date(cutoff)
    dates = lake.dates_with_rows("snapshots")
    old = [d for d in dates if d < cutoff]
    for d in old:
        lake.copy_date("snapshots", "archive", d)
    for d in old[:-1]:
        lake.clear_date("snapshots", d)
    return lake.read("archive").where(F.col("snapshot_date") < F.lit(cutoff))


# --- metrics table and the daily cycle --------------------------------------


def update_metrics(lake: Lake, dates) -> DataFrame:
    """Recompute the stored metrics rows of the given dates only.

    Each row needs its date's and the previous date's snapshot partitions
    and its date's delta partition, so the reads are pruned to those dates
    whatever the length of the history.
    """
    spark = lake.spark
    stored = lake.dates_with_rows("snapshots")
    targets = sorted({_date(x) for x in dates})
    pairs = []
    for x in targets:
        if x in stored:
            earlier = [s for s in stored if s < x]
            pairs.append((x, earlier[-1] if earlier else None))
        else:
            lake.clear_date("metrics", x)
    if not pairs:
        return lake.read("metrics")
    need = sorted({x for x, _ in pairs} | {p for _, p in pairs if p is not None})
    totals = (
        lake.read_dates("snapshots", need)
        .groupBy("snapshot_date")
        .agg(F.sum(F.col("open_qty") * F.col("unit_price")).cast(S.TOTAL).alias("total"))
    )
    wanted = spark.createDataFrame(pairs, "snapshot_date date, prev_date date")
    deltas = lake.read_dates("deltas", [x for x, _ in pairs])
    per_class = metrics.daily_class_totals(deltas)
    t_cur = totals.select("snapshot_date", F.col("total").alias("today_open_order_total"))
    t_prev = totals.select(F.col("snapshot_date").alias("prev_date"), F.col("total").alias("yesterday_open_order_total"))
    zero = F.lit(0)
    rows = (
        wanted.join(t_cur, "snapshot_date", "left")
        .join(t_prev, "prev_date", "left")
        .join(per_class, "snapshot_date", "left")
        .select(
            "snapshot_date",
            "today_open_order_total",
            "yesterday_open_order_total",
            metrics.total_difference(F.col("today_open_order_total"), F.col("yesterday_open_order_total")).alias(
                "diff_from_yesterday"
            ),
            F.coalesce("deleted_total", zero).cast(S.CLASS_TOTAL).alias("deleted_total"),
            F.coalesce("deleted_count", zero).cast("bigint").alias("deleted_count"),
            F.coalesce("modified_total", zero).cast(S.CLASS_TOTAL).alias("modified_total"),
            F.coalesce("modified_count", zero).cast("bigint").alias("modified_count"),
            F.coalesce("new_order_total", zero).cast(S.CLASS_TOTAL).alias("new_order_total"),
            F.coalesce("new_order_count", zero).cast("bigint").alias("new_order_count"),
        )
    )
    lake.replace_dates("metrics", rows)
    return lake.read("metrics")


def publish_metrics(lake: Lake) -> DataFrame:
    """Rewrite the metrics JSON (newest first) from the stored metrics table."""
    report = metrics.metrics_report(lake.read("metrics").select(*metrics.DAILY_METRICS_COLUMNS))
    export_metrics_json(report, f"{lake.root}/exports/metrics_json")
    return report


def daily_cycle(lake: Lake, feed: DataFrame, d=None, after=None) -> DataFrame:
    """Load date d's export rows, store the snapshot, run its deltas, refresh metrics.

    Without ``d`` it is the first delivered date later than ``after``, or else ``after``.
    Rejected rows are quarantined whatever their date, since it may be what
    cannot be read.  Without accepted rows the date keeps its stored rows.
    Rerunning the same date repeats every step on whole partitions and gives
    the same tables.  Returns the stored delta rows of d.
    """
    parsed = ingest.parse_landings(feed).checkpoint()
    if d is None:
        later = parsed.where((F.size("reasons") == 0) & (F.col("snapshot_date") > F.lit(after)))
        d = later.agg(F.min("snapshot_date")).first()[0] or after
    d = _date(d)
    ingest.rejected_rows(parsed).write.mode("overwrite").parquet(
        f"{lake.path('quarantine')}/cycle/snapshot_date={d.isoformat()}"
    )
    apply_landings(lake, parsed, only=d)
    rebuild_dates(lake, [d])
    if d not in lake.dates_with_rows("snapshots"):
        # Every line of the date before is gone.
        rebuild_delta(lake, d)
    return lake.read_dates("deltas", [d])


# --- stored-table scans and appends -----------------------------------------


def snapshot_scan(lake: Lake, d=None) -> DataFrame:
    """Stored snapshot rows, all dates or one (partition-pruned)."""
    return lake.read("snapshots") if d is None else lake.read_dates("snapshots", [_date(d)])


def delta_scan(lake: Lake, d=None) -> DataFrame:
    """Stored delta rows, all dates or one (partition-pruned)."""
    return lake.read("deltas") if d is None else lake.read_dates("deltas", [_date(d)])


class KeyAlreadyStored(ValueError):
    """Raised when an append would store a delta key a second time."""


def delta_append(lake: Lake, delta: DataFrame, d) -> DataFrame:
    """Append one date's delta rows, refusing keys already stored for that date.

    The check is a semi join against the date's partition only.  Use
    :func:`rebuild_delta` to replace a date instead.
    """
    d = _date(d)
    rows = delta.where(F.col("snapshot_date") == F.lit(d))
    stored = lake.read_dates("deltas", [d]).select(*S.SNAPSHOT_KEY)
    if not rows.join(stored, S.SNAPSHOT_KEY, "left_semi").isEmpty():
        raise KeyAlreadyStored(f"delta keys of {d.isoformat()} are already stored")
    lake.append_date("deltas", rows, d)
    return lake.read_dates("deltas", [d])


def publish_deltas(lake: Lake, raw: DataFrame) -> None:
    """Append the deltas of every edition of the history to an empty delta table.

    Each snapshot date has a run on each of its load days, numbered in the order of
    loading, that sees the rows loaded by then.  A run with a key that is already stored
    fails as a whole, so the deltas first published stay.  Runs of different dates never
    share a key, so the first runs of all dates are done together, then their second
    ones, and so on: the number of jobs depends on how often a date is loaded, not on
    the number of dates.
    """
    rounds: list[dict[int, editions.Edition]] = []
    earlier: dict[dt.date, int] = {}
    for number, run in enumerate((e for e in editions.editions(raw) if e.prev_date), start=1):
        turn = earlier[run.snapshot_date] = earlier.get(run.snapshot_date, -1) + 1
        if turn == len(rounds):
            rounds.append({})
        rounds[turn][number] = run
    for runs in rounds:
        start = _now()
        _log_publication(lake, [(n, *run, start, None, 0, "Running", None, 0) for n, run in runs.items()])
        try:
            outcome = _append_editions(lake, raw, list(runs.values()))
        except Exception as e:
            error = str(e)[:MAX_ERROR_LENGTH] or type(e).__name__
            _log_publication(lake, [(n, *run, start, _now(), 0, "Failed", error, 1) for n, run in runs.items()])
            raise
        end = _now()
        ended = []
        for number, run in runs.items():
            rows, stored = outcome.get(run.snapshot_date, (0, 0))
            result = (0, "Failed", f"{stored} delta keys are already stored") if stored else (rows, "Success", None)
            ended.append((number, *run, start, end, *result, 1))
        _log_publication(lake, ended)


def _append_editions(lake: Lake, raw: DataFrame, wanted: list[editions.Edition]) -> dict[dt.date, tuple[int, int]]:
    """Append the editions without a stored key; returns each date's rows and stored keys."""
    # Kept in compact columns; a checkpoint would write every row out in full.
    deltas = editions.edition_deltas(raw, wanted).persist()
    try:
        stored = lake.read_dates("deltas", [e.snapshot_date for e in wanted]).select(*S.SNAPSHOT_KEY, F.lit(1).alias("stored"))
        counts = deltas.join(stored, S.SNAPSHOT_KEY, "left").groupBy("snapshot_date").agg(F.count(F.lit(1)), F.count("stored"))
        outcome = {d: (rows, taken) for d, rows, taken in counts.collect()}
        new = [F.lit(d) for d, (_, taken) in outcome.items() if not taken]
        if new:
            lake.append_dates("deltas", deltas.where(F.col("snapshot_date").isin(*new)))
    finally:
        deltas.unpersist()
    return outcome


def _log_publication(lake: Lake, events: list[tuple]) -> None:
    schema = lake.SCHEMAS["publications"]
    lake.spark.createDataFrame(events, schema).coalesce(1).write.mode("append").parquet(lake.path("publications"))


def publication_log(lake: Lake) -> DataFrame:
    """One row per run of :func:`publish_deltas`, failed ones included."""
    names = [c for c in lake.SCHEMAS["publications"].fieldNames() if c != "event_seq"]
    latest = lake.read("publications").groupBy("run_id").agg(F.max_by(F.struct(*names), "event_seq").alias("_e"))
    return latest.select("_e.*")


def snapshot_csv_ingest(spark: SparkSession, path: str, mapping: dict[str, str] | None = None) -> DataFrame:
    """Accepted snapshot rows of delivered CSV export files (parsed, validated, de-duplicated)."""
    return ingest.snapshot_file_ingest(read_export_csv(spark, path, mapping))
