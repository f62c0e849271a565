"""Classify line changes between snapshot dates.

The classes are exclusive and decided by the first matching rule:

1. ``NewLine``: no previous row.
2. ``DeletedLine``: no current row, or the current status is ``Canceled``.
3. ``FulfilledComplete``: price and status held, open quantity fell from
   above zero to zero.
4. ``FulfilledPartial``: price and status held, open quantity fell but
   stays above zero.
5. ``Modified``: open quantity, unit price, extended price or status
   differs.

Lines matching no rule get no row.  All rules are a single ``CASE`` over the
aligned pairs of :func:`bookdiff.operators.snapshots.pair_lines`, so a date
pair costs one shuffle whatever the number of classes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookdiff import schemas as S
from bookdiff.functions.expressions import (
    differs,
    fulfilled_value,
    measure_difference,
    money,
    percent_change,
    percent_change_double,
    significance_flag,
    status_changed,
)
from bookdiff.operators import snapshots as snap

PAIR_COLUMNS = ["open_qty", "unit_price", "ext_price", "order_status"]


def _c(name: str) -> Column:
    return F.col(name)


def delta_values(threshold=S.SIGNIFICANT_VALUE, repeat_cancellations: bool = True) -> list[Column]:
    """The delta columns as expressions over a pair frame (cur_*, prev_*)."""
    cur_open, prev_open = _c("cur_open_qty"), _c("prev_open_qty")
    cur_unit, prev_unit = _c("cur_unit_price"), _c("prev_unit_price")
    cur_ext, prev_ext = _c("cur_ext_price"), _c("prev_ext_price")
    cur_status, prev_status = _c("cur_order_status"), _c("prev_order_status")
    cur_present, prev_present = _c("cur_present"), _c("prev_present")

    status_moved = status_changed(cur_status, prev_status)
    steady = cur_unit.eqNullSafe(prev_unit) & cur_status.eqNullSafe(prev_status)
    is_new = ~prev_present
    is_deleted = ~cur_present | (cur_status == F.lit(S.CANCELED))
    is_complete = steady & (prev_open > 0) & (cur_open == 0)
    is_partial = steady & (cur_open > 0) & (cur_open < prev_open)
    is_modified = (
        differs(cur_open, prev_open) | differs(cur_unit, prev_unit) | differs(cur_ext, prev_ext) | status_moved
    )

    notes = (
        F.when(is_new, F.lit(S.NEW_LINE))
        .when(is_deleted, F.lit(S.DELETED_LINE))
        .when(is_complete, F.lit(S.FULFILLED_COMPLETE))
        .when(is_partial, F.lit(S.FULFILLED_PARTIAL))
        .when(is_modified, F.lit(S.MODIFIED))
    )
    if not repeat_cancellations:
        already_canceled = prev_present & (prev_status == F.lit(S.CANCELED))
        notes = F.when(~is_new & is_deleted & already_canceled, F.lit(None).cast("string")).otherwise(notes)

    d_open = measure_difference(cur_open, prev_open)
    d_unit = measure_difference(cur_unit, prev_unit)
    d_ext = measure_difference(cur_ext, prev_ext)
    fulfilled = fulfilled_value(cur_open, prev_open, prev_unit)
    n = F.col("notes")
    zero = F.lit(0).cast(S.MONEY)

    def by_class(new, deleted, fulfilled, modified):
        return (
            F.when(n == S.NEW_LINE, new)
            .when(n == S.DELETED_LINE, deleted)
            .when(n.isin(S.FULFILLED_COMPLETE, S.FULFILLED_PARTIAL), fulfilled)
            .otherwise(modified)
        )

    return [
        notes.alias("notes"),
        by_class(cur_open, -prev_open, d_open, d_open).cast(S.MONEY).alias("delta_open_qty"),
        by_class(cur_unit, -prev_unit, zero, d_unit).cast(S.MONEY).alias("delta_unit_price"),
        by_class(cur_ext, -prev_ext, fulfilled, d_ext).cast(S.MONEY).alias("delta_ext_price"),
        F.when(n == S.MODIFIED, percent_change(cur_ext - prev_ext, prev_ext)).alias("delta_pct"),
        by_class(F.lit(False), cur_present, F.lit(False), status_moved).alias("delta_status_change"),
        by_class(
            F.lit(True), F.lit(True), F.lit(False), significance_flag(cur_ext - prev_ext, status_moved, threshold)
        ).alias("is_significant"),
    ]


def classify(pairs: DataFrame, threshold=S.SIGNIFICANT_VALUE, repeat_cancellations: bool = True) -> DataFrame:
    """Delta rows (``schemas.DELTA``) from a pair frame; unchanged lines drop out."""
    exprs = delta_values(threshold, repeat_cancellations)
    notes, rest = exprs[0], exprs[1:]
    # rest holds the value columns in table order, so notes goes last.
    return pairs.select("*", notes).where(F.col("notes").isNotNull()).select("snapshot_date", *S.LINE_KEY, *rest, "notes")


def line_deltas(raw: DataFrame, d=None, p=None, threshold=S.SIGNIFICANT_VALUE, repeat_cancellations=True):
    """Classified changes of every line between dates p and d (see module doc)."""
    d, p = snap.resolve_dates(raw, d, p)
    pairs = snap.pair_two_dates(raw, d, p, PAIR_COLUMNS)
    return classify(pairs, threshold, repeat_cancellations)


def delta_history(raw: DataFrame, threshold=S.SIGNIFICANT_VALUE, repeat_cancellations=True, keep=None) -> DataFrame:
    """line_deltas for every consecutive pair of snapshot dates, in one plan.

    Each date is compared with the latest earlier date that has rows; the
    first date yields nothing.  ``keep`` (a predicate on ``snapshot_date``) limits
    the result to those dates and the scan to them and their previous dates.
    """
    pairs = history_pairs(raw, PAIR_COLUMNS, keep)
    return classify(pairs.where(F.col("prev_date").isNotNull()), threshold, repeat_cancellations)


def history_pairs(raw: DataFrame, columns: list[str], keep=None, dates: DataFrame | None = None) -> DataFrame:
    """The aligned pairs of every date, or of the dates that ``keep`` selects.

    ``dates`` is the date table of ``raw``, if there is a cheaper way to it than reading ``raw`` once more.
    """
    if keep is None:
        return snap.pair_lines(raw, snap.snapshot_dates(raw) if dates is None else dates, columns)
    table, needed = snap.dates_in_scope(raw, keep)
    scoped = raw.where(F.col("snapshot_date").isin(*[F.lit(d) for d in needed]))
    return snap.pair_lines(scoped, table, columns).where(keep)


def history_pairs_with_deltas(
    raw: DataFrame, columns: list[str] | None = None, keep=None, dates: DataFrame | None = None
) -> DataFrame:
    """All aligned pairs of the history plus their delta columns (notes null if unchanged).

    Used by reports that need both the line values and the classification,
    such as the daily metrics and drill-through, without a second pass.
    ``keep`` (a predicate on ``snapshot_date``) limits the result to those
    dates and the scan to them and their previous dates.  ``dates`` is as in :func:`history_pairs`.
    """
    columns = list(dict.fromkeys(PAIR_COLUMNS + list(columns or [])))
    return with_deltas(history_pairs(raw, columns, keep, dates))


def with_deltas(pairs: DataFrame) -> DataFrame:
    """Aligned pairs plus their delta columns; notes is null for an unchanged line or a first date."""
    exprs = delta_values()
    notes, rest = exprs[0], exprs[1:]
    classified = F.when(F.col("prev_date").isNotNull(), notes)
    return pairs.select("*", classified.alias("notes")).select("*", *[e for e in rest])


def of_class(delta: DataFrame, classes: list[str] | str) -> DataFrame:
    """Delta rows whose notes is one of ``classes`` (exact, case-sensitive)."""
    classes = [classes] if isinstance(classes, str) else list(classes)
    return delta.where(F.col("notes").isin(*classes))


def flagged(delta: DataFrame) -> DataFrame:
    """Delta rows that are significant or carry a status change."""
    return delta.where(F.col("is_significant") | F.col("delta_status_change"))


# ---------------------------------------------------------------------------
# Views of two aligned dates


def _pair_value_columns() -> list[Column]:
    cols = []
    for side in ("prev", "cur"):
        cols += [
            F.col(f"{side}_open_qty"),
            F.col(f"{side}_unit_price"),
            F.col(f"{side}_ext_price"),
            F.col(f"{side}_order_status").alias(f"{side}_status"),
        ]
    return cols


def align_snapshots(raw: DataFrame, d=None, p=None) -> DataFrame:
    """Every key on d or p with presence flags and both sides' values."""
    d, p = snap.resolve_dates(raw, d, p)
    pairs = snap.pair_two_dates(raw, d, p, PAIR_COLUMNS)
    return pairs.select("prev_present", "cur_present", *S.LINE_KEY, *_pair_value_columns())


def matched_lines(raw: DataFrame, d=None, p=None) -> DataFrame:
    """Keys present on both dates, changed or not."""
    d, p = snap.resolve_dates(raw, d, p)
    pairs = snap.pair_two_dates(raw, d, p, PAIR_COLUMNS)
    return pairs.where("prev_present AND cur_present").select(*S.LINE_KEY, *_pair_value_columns())


def previous_with_current(raw: DataFrame, d=None, p=None) -> DataFrame:
    """Every key of p with its row on d, if any."""
    d, p = snap.resolve_dates(raw, d, p)
    pairs = snap.pair_two_dates(raw, d, p, PAIR_COLUMNS)
    return pairs.where("prev_present").select(*S.LINE_KEY, *_pair_value_columns())


def unseen_lines(raw: DataFrame, d=None, p=None) -> DataFrame:
    """Rows of d whose key has no row on p, with all snapshot columns."""
    d, p = snap.resolve_dates(raw, d, p)
    cols = [c for c in S.SNAPSHOT_COLUMNS if c not in S.SNAPSHOT_KEY]
    pairs = snap.pair_two_dates(raw, d, p, cols)
    return pairs.where("cur_present AND NOT prev_present").select(
        "snapshot_date", *S.LINE_KEY, *[F.col(f"cur_{c}").alias(c) for c in cols]
    ).select(*S.SNAPSHOT_COLUMNS)


def drawn_down_lines(raw: DataFrame, d=None, p=None) -> DataFrame:
    """Keys on both dates whose open quantity fell while price and status held."""
    d, p = snap.resolve_dates(raw, d, p)
    pairs = snap.pair_two_dates(raw, d, p, PAIR_COLUMNS)
    return pairs.where(
        F.col("prev_present")
        & F.col("cur_present")
        & (F.col("cur_open_qty") < F.col("prev_open_qty"))
        & (F.col("cur_unit_price") == F.col("prev_unit_price"))
        & (F.col("cur_order_status") == F.col("prev_order_status"))
    ).select(*S.LINE_KEY, *_pair_value_columns())


def changed_lines(raw: DataFrame, d=None, p=None) -> DataFrame:
    """Keys on both dates, not Canceled on d, where a tracked value changed."""
    d, p = snap.resolve_dates(raw, d, p)
    pairs = snap.pair_two_dates(raw, d, p, PAIR_COLUMNS)
    moved = (
        differs(F.col("cur_open_qty"), F.col("prev_open_qty"))
        | differs(F.col("cur_unit_price"), F.col("prev_unit_price"))
        | differs(F.col("cur_ext_price"), F.col("prev_ext_price"))
        | differs(F.col("cur_order_status"), F.col("prev_order_status"))
    )
    return pairs.where(
        F.col("prev_present") & F.col("cur_present") & (F.col("cur_order_status") != S.CANCELED) & moved
    ).select(*S.LINE_KEY, *_pair_value_columns())


# ---------------------------------------------------------------------------
# Inspection diffs and labels


def _diagnostic(pairs: DataFrame, threshold, full: bool) -> DataFrame:
    zero = F.lit(0).cast(S.MONEY)
    if full:
        vals = {}
        for side in ("cur", "prev"):
            for c in ("open_qty", "unit_price", "ext_price"):
                vals[f"{side}_{c}"] = F.coalesce(F.col(f"{side}_{c}"), zero)
            vals[f"{side}_order_status"] = F.coalesce(F.col(f"{side}_order_status"), F.lit(""))
    else:
        pairs = pairs.where("prev_present AND cur_present")
        vals = {f"{s}_{c}": F.col(f"{s}_{c}") for s in ("cur", "prev") for c in PAIR_COLUMNS}
    d_open = vals["cur_open_qty"] - vals["prev_open_qty"]
    d_ext = vals["cur_ext_price"] - vals["prev_ext_price"]
    status_moved = vals["cur_order_status"] != vals["prev_order_status"]
    notes = F.when(status_moved, F.lit(S.STATUS_CHANGE)).otherwise(F.lit(S.MODIFIED))
    if full:
        notes = (
            F.when(~F.col("prev_present"), F.lit(S.NEW_LINE))
            .when(~F.col("cur_present"), F.lit(S.DELETED_LINE))
            .otherwise(notes)
        )
    return pairs.select(
        "snapshot_date",
        *S.LINE_KEY,
        money(d_open).alias("delta_open_qty"),
        money(vals["cur_unit_price"] - vals["prev_unit_price"]).alias("delta_unit_price"),
        money(d_ext).alias("delta_ext_price"),
        percent_change_double(d_ext, vals["prev_ext_price"]).alias("delta_pct"),
        status_moved.alias("delta_status_change"),
        ((F.abs(d_ext) > F.lit(threshold)) | status_moved | (d_open != 0)).alias("is_significant"),
        notes.alias("notes"),
    )


def diagnostic_diff(raw: DataFrame, d=None, p=None, threshold=S.SIGNIFICANT_VALUE) -> DataFrame:
    """Every key on both dates, changed or not, as StatusChange or Modified."""
    d, p = snap.resolve_dates(raw, d, p)
    return _diagnostic(snap.pair_two_dates(raw, d, p, PAIR_COLUMNS), threshold, full=False)


def diagnostic_diff_full(raw: DataFrame, d=None, p=None, threshold=S.SIGNIFICANT_VALUE) -> DataFrame:
    """Every key on either date; a missing side counts as zero and empty status."""
    d, p = snap.resolve_dates(raw, d, p)
    return _diagnostic(snap.pair_two_dates(raw, d, p, PAIR_COLUMNS), threshold, full=True)


def baseline_rows(raw: DataFrame, d=None) -> DataFrame:
    """One date's resolved rows shaped as Initial records of the diff layout."""
    if d is None:
        d = snap.latest_date(raw)
    rows = snap.resolved_snapshot(raw, d)
    return rows.select(
        F.lit("Initial").alias("record_type"),
        "snapshot_date",
        *S.LINE_KEY,
        F.col("open_qty").alias("delta_open_qty"),
        F.col("unit_price").alias("delta_unit_price"),
        F.col("ext_price").alias("delta_ext_price"),
        F.lit(None).cast("double").alias("delta_pct"),
        F.lit(False).alias("delta_status_change"),
        F.lit(False).alias("is_significant"),
        F.lit("Baseline snapshot").alias("notes"),
    )


def baseline_and_diff(raw: DataFrame, d=None, p=None) -> DataFrame:
    """Baseline records of d stacked on the inspection diff of d against p."""
    d, p = snap.resolve_dates(raw, d, p)
    diff = diagnostic_diff(raw, d, p).select(F.lit("Delta").alias("record_type"), "*")
    return baseline_rows(raw, d).unionByName(diff)


def annotate_snapshot(raw: DataFrame, d=None, p=None) -> DataFrame:
    """Label each row of d with the change class the stored-snapshot labelling gives it.

    The priority differs from :func:`line_deltas` on purpose: fulfilment
    first, then new, then canceled; ``Modified`` is never a label.
    """
    d, p = snap.resolve_dates(raw, d, p)
    return label_rows(snap.pair_two_dates(raw, d, p, LABELLED_COLUMNS))


LABELLED_COLUMNS = [c for c in S.SNAPSHOT_COLUMNS if c not in S.SNAPSHOT_KEY]


def label_rows(pairs: DataFrame) -> DataFrame:
    """The labelled rows of :func:`annotate_snapshot` from pairs with ``LABELLED_COLUMNS``."""
    steady = (
        F.col("prev_present")
        & (F.col("cur_unit_price") == F.col("prev_unit_price"))
        & (F.col("cur_order_status") == F.col("prev_order_status"))
    )
    cur_open, prev_open = F.col("cur_open_qty"), F.col("prev_open_qty")
    label = (
        F.when(steady & (cur_open > 0) & (cur_open < prev_open), F.lit(S.FULFILLED_PARTIAL))
        .when(steady & (prev_open > 0) & (cur_open == 0), F.lit(S.FULFILLED_COMPLETE))
        .when(~F.col("prev_present"), F.lit(S.NEW_LINE))
        .when(F.col("cur_order_status") == S.CANCELED, F.lit(S.DELETED_LINE))
    )
    return pairs.where("cur_present").select(
        "snapshot_date", *S.LINE_KEY, *[F.col(f"cur_{c}").alias(c) for c in LABELLED_COLUMNS], label.alias("notes")
    ).select(*S.SNAPSHOT_COLUMNS, "notes")


def ship_date_slippage(raw: DataFrame) -> DataFrame:
    """Per date, lines present on both compared dates whose requested ship date moved.

    ``pushed_out`` counts moves to a later date, ``pulled_in`` moves earlier,
    ``cleared`` and ``set`` a date removed or newly given; ``days_pushed`` is
    the total number of days of the later moves.
    """
    pairs = snap.pair_lines(raw, snap.snapshot_dates(raw), ["requested_ship_date"]).where(
        F.col("prev_date").isNotNull() & F.col("cur_present") & F.col("prev_present")
    )
    cur, prev = F.col("cur_requested_ship_date"), F.col("prev_requested_ship_date")
    moved = pairs.where(differs(cur, prev))
    return moved.groupBy("snapshot_date").agg(
        F.count_if(cur > prev).cast("bigint").alias("pushed_out"),
        F.count_if(cur < prev).cast("bigint").alias("pulled_in"),
        F.count_if(cur.isNull()).cast("bigint").alias("cleared"),
        F.count_if(prev.isNull()).cast("bigint").alias("set"),
        F.coalesce(F.sum(F.when(cur > prev, F.datediff(cur, prev))), F.lit(0)).cast("bigint").alias("days_pushed"),
    )
