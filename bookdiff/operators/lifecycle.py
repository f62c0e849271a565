"""Line lifecycle reports: states, outcomes, shipping times, holds and versions.

All of them walk each line's history in date order.  The history is
hash-partitioned by the line key once, and every follow-up aggregation keyed
by the line (or a finer key) reuses that partitioning without another
shuffle.  Coarser roll-ups (per order, customer or date) aggregate
map-side first, so a customer holding a large share of the rows costs one
partial row per task, not a hot task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookdiff import schemas as S
from bookdiff.functions.expressions import canonical_status, differs, month_start, open_value
from bookdiff.operators import snapshots as snap

TERMINAL = [S.SHIPPED, S.CANCELED, "Deleted"]


def _line_window() -> Window:
    return Window.partitionBy(*S.LINE_KEY).orderBy("snapshot_date")


def line_history(raw: DataFrame, columns: list[str]) -> DataFrame:
    """Resolved rows of each line with the global neighbouring dates attached.

    Adds ``prev_date`` / ``next_date`` (the snapshot dates before and after,
    whatever the line did) so gaps in a line's history can be detected.
    """
    needed = list(dict.fromkeys(S.LINE_KEY + ["snapshot_date", "loaded_at", "load_id"] + columns))
    rows = raw.select(*needed)
    if "order_status" in columns:
        rows = snap.with_canonical_status(rows)
    rows = rows.join(F.broadcast(snap.snapshot_dates(raw)), "snapshot_date", "inner")
    return snap.keep_latest_load(rows).select(*S.LINE_KEY, "snapshot_date", "prev_date", "next_date", *columns)


def lifecycle_states(raw: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """State and terminal flag of each line on each date, plus a Deleted row on disappearance."""
    extra = list(extra or [])
    cols = list(dict.fromkeys(["open_qty", "order_status"] + extra))
    h = line_history(raw, cols)
    w = _line_window()
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    status = F.col("order_status")
    had_open = F.max(F.col("open_qty") > 0).over(earlier)
    prev_status = F.lag("order_status").over(w)
    state = (
        F.when(status == S.CANCELED, F.lit(S.CANCELED))
        .when((status == S.SHIPPED) | ((F.col("open_qty") == 0) & F.coalesce(had_open, F.lit(False))), F.lit(S.SHIPPED))
        .when(status == S.CREDIT_HOLD, F.lit(S.CREDIT_HOLD))
        .when(prev_status == S.CREDIT_HOLD, F.lit("Released from Hold"))
        .otherwise(F.lit("Open"))
    )
    following = F.lead("snapshot_date").over(w)
    gone = F.col("next_date").isNotNull() & (following.isNull() | (following != F.col("next_date")))
    h = h.select(*S.LINE_KEY, "snapshot_date", "next_date", state.alias("_state"), gone.alias("_gone"), *extra)
    here = F.struct(
        F.col("snapshot_date").alias("snapshot_date"),
        F.col("_state").alias("state"),
        *[F.col(c).alias(c) for c in extra],
    )
    deleted = F.when(
        F.col("_gone"),
        F.struct(
            F.col("next_date").alias("snapshot_date"),
            F.lit("Deleted").alias("state"),
            *[F.lit(None).cast(h.schema[c].dataType).alias(c) for c in extra],
        ),
    )
    out = h.select(*S.LINE_KEY, F.explode(F.array_compact(F.array(here, deleted))).alias("_s"))
    return out.select(
        F.col("_s.snapshot_date").alias("snapshot_date"),
        *S.LINE_KEY,
        F.col("_s.state").alias("state"),
        F.col("_s.state").isin(*TERMINAL).alias("is_terminal"),
        *[F.col(f"_s.{c}").alias(c) for c in extra],
    )


def order_outcomes(raw: DataFrame) -> DataFrame:
    """Latest outcome of each order: open, shipped, canceled or deleted."""
    states = lifecycle_states(raw)
    latest = states.groupBy(*S.LINE_KEY).agg(
        F.max_by("state", "snapshot_date").alias("state"), F.max("snapshot_date").alias("as_of")
    )
    per_order = latest.groupBy("order_nbr").agg(
        F.bool_or(~F.col("state").isin(*TERMINAL)).alias("_open"),
        F.bool_or(F.col("state") == S.SHIPPED).alias("_shipped"),
        F.bool_or(F.col("state") == S.CANCELED).alias("_canceled"),
        F.max("as_of").alias("as_of"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
    )
    outcome = (
        F.when(F.col("_open"), F.lit("open"))
        .when(F.col("_shipped"), F.lit("shipped"))
        .when(F.col("_canceled"), F.lit("canceled"))
        .otherwise(F.lit("deleted"))
    )
    return per_order.select("order_nbr", outcome.alias("outcome"), "as_of", "lines")


def outcome_rates(outcomes: DataFrame) -> DataFrame:
    """Share of orders by outcome."""
    counts = outcomes.groupBy("outcome").agg(F.count(F.lit(1)).cast("bigint").alias("orders"))
    # At most four rows: a global window is a single tiny partition.
    total = F.sum("orders").over(Window.partitionBy())
    return counts.select("outcome", "orders", (F.col("orders") / total).cast("double").alias("share"))


def shipped_lines(raw: DataFrame, columns=("customer_id", "inventory_id", "warehouse_id")) -> DataFrame:
    """Lines that became Shipped after a non-Shipped row, with their ship date and days.

    ``columns`` are taken from the line's row on its ship date.
    """
    states = lifecycle_states(raw, ["order_date", *columns])
    w = _line_window()
    first_state = F.first("state").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    s = states.withColumn("_first_state", first_state).where(
        (F.col("_first_state") != S.SHIPPED) & (F.col("state") == S.SHIPPED)
    )
    first = s.groupBy(*S.LINE_KEY).agg(
        F.min_by(F.struct("snapshot_date", "order_date", *columns), "snapshot_date").alias("_r")
    )
    return first.select(
        *S.LINE_KEY,
        F.col("_r.snapshot_date").alias("ship_date"),
        *[F.col(f"_r.{c}").alias(c) for c in columns],
        F.datediff("_r.snapshot_date", "_r.order_date").alias("days"),
    )


def on_time_shipping(raw: DataFrame) -> DataFrame:
    """Per ship month and customer: lines shipped, and how many by their requested date.

    Lines without a requested date count as shipped but not in the percentage.
    """
    lines = shipped_lines(raw, ["customer_id", "requested_ship_date"])
    late = F.datediff("ship_date", "requested_ship_date")
    dated = F.count("requested_ship_date")
    return lines.groupBy(month_start("ship_date").alias("ship_month"), "customer_id").agg(
        F.count(F.lit(1)).alias("shipped_lines"),
        F.count_if(F.col("requested_ship_date").isNull()).alias("undated_lines"),
        F.count_if(late <= 0).alias("on_time_lines"),
        (F.try_divide(F.count_if(late <= 0), dated) * 100).alias("on_time_pct"),
        F.avg(F.when(late > 0, late)).alias("mean_days_late"),
    )


def time_to_ship(raw: DataFrame) -> DataFrame:
    """Count, mean and maximum days to ship by customer, item and warehouse."""
    lines = shipped_lines(raw)
    dims = F.array(
        F.struct(F.lit("customer").alias("dimension"), F.col("customer_id").alias("group_value")),
        F.struct(F.lit("item").alias("dimension"), F.col("inventory_id").alias("group_value")),
        F.struct(F.lit("warehouse").alias("dimension"), F.col("warehouse_id").alias("group_value")),
    )
    exploded = lines.select("days", F.inline(dims))
    return exploded.groupBy("dimension", "group_value").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.avg("days").cast("double").alias("mean_days"),
        F.max("days").cast("int").alias("max_days"),
    )


def time_to_ship_percentiles(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of days to ship per customer."""
    lines = shipped_lines(raw)
    q = F.percentile_approx("days", [0.5, 0.9], accuracy)
    return lines.groupBy("customer_id").agg(F.count(F.lit(1)).cast("bigint").alias("lines"), q.alias("_q")).select(
        "customer_id", "lines", F.col("_q")[0].cast("int").alias("p50_days"), F.col("_q")[1].cast("int").alias("p90_days")
    )


def credit_hold_episodes(raw: DataFrame) -> DataFrame:
    """Runs of consecutive Credit Hold rows per line, with when each was resolved."""
    h = line_history(raw, ["order_status", "customer_id"])
    w = _line_window()
    hold = F.col("order_status") == S.CREDIT_HOLD
    starts = hold & F.coalesce(F.lag("order_status").over(w) != S.CREDIT_HOLD, F.lit(True))
    h = h.select(
        *S.LINE_KEY,
        "snapshot_date",
        "customer_id",
        hold.alias("_hold"),
        F.sum(starts.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_episode"),
        F.lead("snapshot_date").over(w).alias("_next_row_date"),
    ).where("_hold")
    ep = h.groupBy(*S.LINE_KEY, "_episode").agg(
        F.min("snapshot_date").alias("hold_start"),
        F.max("snapshot_date").alias("hold_end"),
        F.max_by("_next_row_date", "snapshot_date").alias("resolved_on"),
        F.min_by("customer_id", "snapshot_date").alias("customer_id"),
    )
    return ep.select(
        *S.LINE_KEY,
        "hold_start",
        "hold_end",
        "resolved_on",
        F.datediff("resolved_on", "hold_start").cast("int").alias("days_to_resolve"),
        "customer_id",
    )


def hold_alerts(raw: DataFrame, days: int = 5) -> DataFrame:
    """Credit-hold episodes that lasted over ``days`` calendar days, each with the first date on which it had.

    ``customer_id`` and ``held_value`` are those of the line on that date.
    """
    # Few lines were on hold on dates that far apart; only their history is sorted.
    first_held, last_held = F.min("snapshot_date"), F.max("snapshot_date")
    on_hold = raw.where(canonical_status("order_status") == S.CREDIT_HOLD).groupBy(*S.LINE_KEY)
    long_held = on_hold.agg(F.datediff(last_held, first_held).alias("apart")).where(F.col("apart") > days)
    needed = [*S.LINE_KEY, "snapshot_date", "loaded_at", "load_id", "order_status", "customer_id", "open_qty", "unit_price"]
    h = snap.keep_latest_load(snap.with_canonical_status(raw.select(*needed).join(long_held, S.LINE_KEY, "left_semi")))
    w = _line_window()
    starts = differs(F.lag("order_status").over(w), F.lit(S.CREDIT_HOLD))
    hold_start = F.last(F.when(starts, F.col("snapshot_date")), ignorenulls=True).over(w)
    held = F.col("order_status") == S.CREDIT_HOLD
    late = h.withColumn("hold_start", hold_start).where(held & (F.datediff("snapshot_date", "hold_start") > days))
    first = F.struct("snapshot_date", "customer_id", open_value().cast(S.TOTAL).alias("held_value"))
    alerts = late.groupBy(*S.LINE_KEY, "hold_start").agg(F.min_by(first, "snapshot_date").alias("first"))
    return alerts.select(
        *S.LINE_KEY, "hold_start", F.col("first.snapshot_date").alias("alert_date"), "first.customer_id", "first.held_value"
    )


def credit_hold_by_customer(episodes: DataFrame) -> DataFrame:
    """Hold frequency and resolution time per customer."""
    per_line = episodes.groupBy("customer_id", *S.LINE_KEY).agg(
        F.count(F.lit(1)).alias("episodes"),
        F.count_if(F.col("resolved_on").isNull()).alias("unresolved"),
        F.sum("days_to_resolve").alias("days_sum"),
        F.count("days_to_resolve").alias("resolved"),
        F.max("days_to_resolve").alias("days_max"),
    )
    per_customer = per_line.groupBy("customer_id").agg(
        F.sum("episodes").cast("bigint").alias("episodes"),
        F.sum("unresolved").cast("bigint").alias("unresolved"),
        F.count(F.lit(1)).cast("bigint").alias("lines_held"),
        F.sum("days_sum").alias("_days_sum"),
        F.sum("resolved").alias("_resolved"),
        F.max("days_max").cast("int").alias("max_days_to_resolve"),
    )
    return per_customer.select(
        "customer_id",
        "episodes",
        "unresolved",
        "lines_held",
        F.try_divide(F.col("_days_sum").cast("double"), F.col("_resolved").cast("double")).alias(
            "mean_days_to_resolve"
        ),
        "max_days_to_resolve",
    )


def line_audit_trail(raw: DataFrame) -> DataFrame:
    """Versions of each line: runs of equal tracked values on consecutive dates."""
    vals = ["open_qty", "unit_price", "ext_price", "order_status"]
    h = line_history(raw, vals)
    w = _line_window()
    last_date = F.lag("snapshot_date").over(w)
    changed = F.lit(False)
    for c in vals:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    starts = last_date.isNull() | ~last_date.eqNullSafe(F.col("prev_date")) | changed
    h = h.select(
        *S.LINE_KEY,
        "snapshot_date",
        "next_date",
        *vals,
        F.sum(starts.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("version"),
    )
    v = h.groupBy(*S.LINE_KEY, "version").agg(
        F.min("snapshot_date").alias("valid_from"),
        F.max_by("next_date", "snapshot_date").alias("valid_to"),
        F.min_by(F.struct(*vals), "snapshot_date").alias("_v"),
    )
    return v.select(
        *S.LINE_KEY,
        F.col("version").cast("int").alias("version"),
        "valid_from",
        "valid_to",
        *[F.col(f"_v.{c}").alias(c) for c in vals],
    )


def status_transition_matrix(pairs: DataFrame) -> DataFrame:
    """Lines moving between statuses per date, from history pairs."""
    moved = pairs.where(
        F.col("prev_date").isNotNull()
        & F.col("cur_present")
        & F.col("prev_present")
        & (F.col("cur_order_status") != F.col("prev_order_status"))
    )
    return moved.groupBy(
        "snapshot_date",
        F.col("prev_order_status").alias("from_status"),
        F.col("cur_order_status").alias("to_status"),
    ).agg(F.count(F.lit(1)).cast("bigint").alias("lines"))


def line_first_last_seen(raw: DataFrame) -> DataFrame:
    """First and last date, presence count and first and last status of each line."""
    rows = snap.resolved_snapshot(raw)
    return rows.groupBy(*S.LINE_KEY).agg(
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
        F.count(F.lit(1)).cast("bigint").alias("dates_present"),
        F.min_by("order_status", "snapshot_date").alias("first_status"),
        F.max_by("order_status", "snapshot_date").alias("last_status"),
    )


def most_changed_lines(delta: DataFrame, k: int = 100) -> DataFrame:
    """The k lines with the most delta rows (ties by order_nbr, line_nbr)."""
    per_line = delta.groupBy(*S.LINE_KEY).agg(
        F.count(F.lit(1)).cast("bigint").alias("changes"),
        F.sum("delta_ext_price").cast(S.WIDE_TOTAL).alias("total_delta"),
    )
    order = [F.col("changes").desc(), F.col("order_nbr").asc(), F.col("line_nbr").asc()]
    # orderBy + limit plans as a per-task top-k followed by one merge of k rows.
    top = per_line.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        *S.LINE_KEY,
        "changes",
        "total_delta",
    )


def top_deleted_customers(deleted_with_customer: DataFrame, k: int = 10) -> DataFrame:
    """Per month, the k customers losing the most value to deleted lines."""
    per = deleted_with_customer.groupBy(
        F.trunc("snapshot_date", "month").alias("month"), "customer_id"
    ).agg(
        F.sum("delta_ext_price").cast(S.WIDE_TOTAL).alias("deleted_total"),
        F.count(F.lit(1)).cast("bigint").alias("deleted_lines"),
    )
    w = Window.partitionBy("month").orderBy(F.col("deleted_total").asc(), F.col("customer_id").asc())
    return (
        per.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("month", "rank", "customer_id", "deleted_total", "deleted_lines")
    )


def new_orders_daily(pairs_with_deltas: DataFrame) -> DataFrame:
    """Orders with rows on a date and none on the previous date, per date."""
    p = pairs_with_deltas.where(F.col("prev_date").isNotNull())
    per_order = p.groupBy("snapshot_date", "order_nbr").agg(
        (F.bool_or("cur_present") & ~F.bool_or("prev_present")).alias("_new"),
        F.count_if(F.col("notes") == S.NEW_LINE).alias("_lines"),
        F.sum(F.when(F.col("notes") == S.NEW_LINE, F.col("delta_ext_price"))).alias("_value"),
    )
    return per_order.groupBy("snapshot_date").agg(
        F.count_if("_new").cast("bigint").alias("new_orders"),
        F.coalesce(F.sum(F.when(F.col("_new"), F.col("_lines"))), F.lit(0)).cast("bigint").alias("new_order_lines"),
        F.coalesce(F.sum(F.when(F.col("_new"), F.col("_value"))), F.lit(0)).cast(S.WIDE_TOTAL).alias(
            "new_order_value"
        ),
    )
