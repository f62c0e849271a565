"""Resolve raw snapshot loads and pair each line with its previous snapshot date.

``order_snapshot`` holds several loads per date: exact repeats and late
batches that restate or add lines.  The resolved snapshot keeps, per
``(snapshot_date, order_nbr, line_nbr)``, the row of the latest load.

Everything that compares dates is built on :func:`pair_lines`.  It shuffles
the rows once, hash-partitioned by the line key ``(order_nbr, line_nbr)``,
sorts each line's rows by date, and in that single pass both drops the
superseded loads and looks back (``lag``) and forward (``lead``) along the
line's history.  A line's history is one row per snapshot date, so no task
ever holds more than a few hundred rows of one key, and no self-join or
second shuffle is needed to align two dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookdiff import schemas as S
from bookdiff.functions.expressions import canonical_status

# Values compared by the delta classification.
TRACKED = ["open_qty", "unit_price", "ext_price", "order_status"]


def _as_date(d) -> Column:
    if isinstance(d, Column):
        return d
    if isinstance(d, str):
        d = dt.date.fromisoformat(d)
    return F.lit(d)


def with_canonical_status(raw: DataFrame) -> DataFrame:
    return raw.withColumn("order_status", canonical_status("order_status"))


def _latest_load_window() -> Window:
    return Window.partitionBy(*S.LINE_KEY).orderBy(
        F.col("snapshot_date"), F.col("loaded_at").desc(), F.col("load_id").desc()
    )


def keep_latest_load(raw: DataFrame) -> DataFrame:
    """Keep, per snapshot key, the row with the latest loaded_at, then load_id.

    The window is partitioned by the line key only, so the same exchange and
    sort serve the date-over-date window of :func:`pair_lines` downstream.
    """
    w = _latest_load_window()
    first = F.lag("snapshot_date").over(w)
    # Callers select their own columns next, which drops the flag.
    return raw.select("*", (first.isNull() | (first != F.col("snapshot_date"))).alias("_first_of_date")).where(
        "_first_of_date"
    )


def resolved_snapshot(raw: DataFrame, d=None) -> DataFrame:
    """One row per snapshot key after late loads and repeats; status made canonical."""
    if d is not None:
        raw = raw.where(F.col("snapshot_date") == _as_date(d))
    cols = S.SNAPSHOT_COLUMNS + ["load_id", "loaded_at"]
    rows = raw.select(*[canonical_status(c).alias(c) if c == "order_status" else F.col(c) for c in cols])
    return keep_latest_load(rows).select(*cols)


# Rows of one date that a task sorts and stores.
ROWS_PER_SHARE = 500_000


def resolved_by_date(raw: DataFrame, rows_per_share: int = ROWS_PER_SHARE) -> DataFrame:
    """The rows of :func:`resolved_snapshot`, dealt so that they can be stored by date as they are.

    A date's rows lie in one task, or in a few equal shares if there are many, so
    storing them needs no shuffle besides the one that finds the latest loads.
    """
    largest = raw.groupBy("snapshot_date").count().agg(F.max("count")).first()[0] or 0
    share = F.pmod(F.hash(*S.LINE_KEY), F.lit(1 + largest // rows_per_share))
    cols = S.SNAPSHOT_COLUMNS + ["load_id", "loaded_at"]
    rows = raw.select(*[canonical_status(c).alias(c) if c == "order_status" else F.col(c) for c in cols], share.alias("_share"))
    w = Window.partitionBy("snapshot_date", "_share", *S.LINE_KEY).orderBy(F.col("loaded_at").desc(), F.col("load_id").desc())
    # The latest load is the row without one before it; looking back takes one pass over the sorted rows.
    superseded = F.lag("_share").over(w).isNotNull()
    latest = rows.repartition("snapshot_date", "_share").withColumn("_superseded", superseded).where("NOT _superseded")
    return latest.select(*cols)


def snapshot_dates(raw: DataFrame) -> DataFrame:
    """Distinct snapshot dates with the previous and next date that has rows.

    One row per calendar date with data, so the result is bounded by the
    length of the history (a few hundred rows per year) and is safe to
    broadcast to every task.
    """
    dates = raw.select("snapshot_date").distinct()
    w = Window.orderBy("snapshot_date")
    return dates.select(
        "snapshot_date",
        F.lag("snapshot_date").over(w).alias("prev_date"),
        F.lead("snapshot_date").over(w).alias("next_date"),
    )


def dates_in_scope(raw: DataFrame, keep) -> tuple[DataFrame, list]:
    """The date table and the dates to read for comparing the dates that ``keep`` selects.

    ``keep`` is a predicate on ``snapshot_date``.  Both hold the kept dates and each
    one's previous date, so a caller filters its result by ``keep``.  There is one
    entry per date, so collecting them is bounded by the length of the history;
    filtering the scan by them prunes every other date before any row is read.
    """
    dates = snapshot_dates(raw).select("*", F.coalesce(keep, F.lit(False)).alias("kept")).collect()
    needed = {r["snapshot_date"] for r in dates if r["kept"]} | {r["prev_date"] for r in dates if r["kept"]}
    rows = [tuple(r)[:3] for r in dates if r["snapshot_date"] in needed]
    table = raw.sparkSession.createDataFrame(rows, "snapshot_date date, prev_date date, next_date date")
    return table, [r[0] for r in rows]


def date_table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """A date table (snapshot_date, prev_date, next_date) from a few literal rows.

    Built from literals, so it is planned inside the JVM without shipping
    Python objects.
    """
    structs = [
        F.struct(
            F.lit(r[0]).cast("date").alias("snapshot_date"),
            F.lit(r[1]).cast("date").alias("prev_date"),
            F.lit(r[2]).cast("date").alias("next_date"),
        )
        for r in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs)))


def date_pair(spark: SparkSession, d, p) -> DataFrame:
    """The date table for comparing exactly two dates: p then d."""
    d = dt.date.fromisoformat(d) if isinstance(d, str) else d
    p = dt.date.fromisoformat(p) if isinstance(p, str) else p
    return date_table(spark, [(p, None, d), (d, p, None)])


def pair_lines(raw: DataFrame, dates: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Align every line on every date in ``dates`` with its state on the previous date.

    ``raw`` is unresolved ``order_snapshot`` rows; ``dates`` has
    ``snapshot_date, prev_date, next_date`` (see :func:`snapshot_dates`).
    Output has one row per (date, line) where the line is present on the date
    or was present on the date's predecessor:

    ``order_nbr, line_nbr, snapshot_date, prev_date, cur_present,
    prev_present`` and ``cur_<c>`` / ``prev_<c>`` for each carried column.

    A date without a predecessor (the first one) only has rows for present
    lines, with ``prev_present`` false and ``prev_date`` null.
    """
    columns = list(columns or TRACKED)
    needed = list(dict.fromkeys(S.LINE_KEY + ["snapshot_date", "loaded_at", "load_id"] + columns))
    rows = raw.select(*[canonical_status(c).alias(c) if c == "order_status" else F.col(c) for c in needed])
    # Restrict to the dates being compared and attach their neighbours; the
    # date table is tiny, so this is a broadcast join with no shuffle.
    rows = rows.join(F.broadcast(dates), "snapshot_date", "inner")
    rows = keep_latest_load(rows)

    w = Window.partitionBy(*S.LINE_KEY).orderBy("snapshot_date")
    last_date = F.lag("snapshot_date").over(w)
    following = F.lead("snapshot_date").over(w)
    rows = rows.select(
        *S.LINE_KEY,
        "snapshot_date",
        "prev_date",
        "next_date",
        (last_date.isNotNull() & (last_date == F.col("prev_date"))).alias("_has_prev"),
        (F.col("next_date").isNotNull() & (following.isNull() | (following != F.col("next_date")))).alias(
            "_gone_next"
        ),
        *[F.col(c).alias(f"_v_{c}") for c in columns],
        *[F.lag(c).over(w).alias(f"_p_{c}") for c in columns],
    )

    present = F.struct(
        F.col("snapshot_date").alias("snapshot_date"),
        F.col("prev_date").alias("prev_date"),
        F.lit(True).alias("cur_present"),
        F.col("_has_prev").alias("prev_present"),
        *[F.col(f"_v_{c}").alias(f"cur_{c}") for c in columns],
        *[F.when(F.col("_has_prev"), F.col(f"_p_{c}")).alias(f"prev_{c}") for c in columns],
    )
    # The line has no row on the next date: it appears there as gone.
    gone = F.when(
        F.col("_gone_next"),
        F.struct(
            F.col("next_date").alias("snapshot_date"),
            F.col("snapshot_date").alias("prev_date"),
            F.lit(False).alias("cur_present"),
            F.lit(True).alias("prev_present"),
            *[F.lit(None).cast(rows.schema[f"_v_{c}"].dataType).alias(f"cur_{c}") for c in columns],
            *[F.col(f"_v_{c}").alias(f"prev_{c}") for c in columns],
        ),
    )
    both = F.when(F.col("_gone_next"), F.array(present, gone)).otherwise(F.array(present))
    return rows.select(*S.LINE_KEY, F.inline(both))


def latest_date(raw: DataFrame):
    """Latest snapshot date present (a single scalar read back to Spark's driver)."""
    return raw.agg(F.max("snapshot_date")).first()[0]


def previous_date(raw: DataFrame, d):
    """Latest snapshot date before d, or None when d is the first."""
    return raw.where(F.col("snapshot_date") < _as_date(d)).agg(F.max("snapshot_date")).first()[0]


def resolve_dates(raw: DataFrame, d=None, p=None):
    """Default d to the latest snapshot date and p to the latest date before d."""
    if d is None:
        d = latest_date(raw)
    elif isinstance(d, str):
        d = dt.date.fromisoformat(d)
    if p is None:
        p = previous_date(raw, d)
    elif isinstance(p, str):
        p = dt.date.fromisoformat(p)
    return d, p


def pair_dates(raw: DataFrame, compared: list[tuple], columns: list[str] | None = None) -> DataFrame:
    """Pairs of lines for several (date, previous date), rows dated by the former.

    No two dates may have the same previous date.  Each row is read once, though it is
    compared with the date before and the date after.  A date whose previous date is
    None has only unmatched lines.
    """
    prev = dict(compared)
    following = {p: d for d, p in compared if p is not None}
    needed = sorted(prev.keys() | following.keys())
    dates = date_table(raw.sparkSession, [(d, prev.get(d), following.get(d)) for d in needed])
    # Literal filters reach the Parquet scan (and prune date partitions).
    pairs = pair_lines(raw.where(F.col("snapshot_date").isin(*map(F.lit, needed))), dates, columns)
    return pairs.where(F.col("snapshot_date").isin(*map(F.lit, sorted(prev))))


def pair_two_dates(raw: DataFrame, d, p, columns: list[str] | None = None) -> DataFrame:
    """Pairs of lines between date p (previous) and d (current), rows dated d only.

    When p is None (d is the first date) every line of d is unmatched.
    """
    spark = raw.sparkSession
    if p is None:
        dates = date_table(spark, [(d, None, None)])
        raw = raw.where(F.col("snapshot_date") == F.lit(d))
    else:
        dates = date_pair(spark, d, p)
        # A literal filter reaches the Parquet scan (and prunes date partitions).
        raw = raw.where(F.col("snapshot_date").isin(F.lit(p), F.lit(d)))
    pairs = pair_lines(raw, dates, columns)
    return pairs.where(F.col("snapshot_date") == F.lit(d))
