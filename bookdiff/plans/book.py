"""Read-only queries over a folder of order-book tables.

Each function takes a ``SparkSession`` and the folder holding the input
tables (``order_snapshot.parquet`` and friends) and returns a lazy
DataFrame; optional keyword arguments carry the query's parameters.
Defaults: ``d`` is the latest snapshot date and ``p`` the latest snapshot
date before ``d``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookdiff import schemas as S
from bookdiff.operators import (
    changes,
    controls,
    editions,
    estimates,
    extract,
    ingest,
    lifecycle,
    losses,
    metrics,
    quality,
    seasonal,
)
from bookdiff.operators import snapshots as snap
from bookdiff.sources.tables import read_table

LIVE_EXTRACT_DATE = "2026-04-02"


def _snap(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "order_snapshot")


# --- resolved snapshot and two-date views ---------------------------------


def resolved_snapshot(spark, tables, d=None):
    return snap.resolved_snapshot(_snap(spark, tables), d)


def line_deltas(spark, tables, d=None, p=None, threshold=S.SIGNIFICANT_VALUE):
    return changes.line_deltas(_snap(spark, tables), d, p, threshold)


def line_deltas_without_repeat_cancellations(spark, tables, d=None, p=None):
    return changes.line_deltas(_snap(spark, tables), d, p, repeat_cancellations=False)


def delta_modified(spark, tables, d=None, p=None):
    return changes.of_class(line_deltas(spark, tables, d, p), [S.MODIFIED])


def delta_deleted(spark, tables, d=None, p=None):
    return changes.of_class(line_deltas(spark, tables, d, p), [S.DELETED_LINE])


def delta_new(spark, tables, d=None, p=None):
    return changes.of_class(line_deltas(spark, tables, d, p), [S.NEW_LINE])


def delta_fulfilled_complete(spark, tables, d=None, p=None):
    return changes.of_class(line_deltas(spark, tables, d, p), [S.FULFILLED_COMPLETE])


def delta_fulfilled_partial(spark, tables, d=None, p=None):
    return changes.of_class(line_deltas(spark, tables, d, p), [S.FULFILLED_PARTIAL])


def delta_history(spark, tables):
    return changes.delta_history(_snap(spark, tables))


def align_snapshots(spark, tables, d=None, p=None):
    return changes.align_snapshots(_snap(spark, tables), d, p)


def matched_lines(spark, tables, d=None, p=None):
    return changes.matched_lines(_snap(spark, tables), d, p)


def previous_with_current(spark, tables, d=None, p=None):
    return changes.previous_with_current(_snap(spark, tables), d, p)


def unseen_lines(spark, tables, d=None, p=None):
    return changes.unseen_lines(_snap(spark, tables), d, p)


def drawn_down_lines(spark, tables, d=None, p=None):
    return changes.drawn_down_lines(_snap(spark, tables), d, p)


def changed_lines(spark, tables, d=None, p=None):
    return changes.changed_lines(_snap(spark, tables), d, p)


def diagnostic_diff(spark, tables, d=None, p=None):
    return changes.diagnostic_diff(_snap(spark, tables), d, p)


def diagnostic_diff_full(spark, tables, d=None, p=None):
    return changes.diagnostic_diff_full(_snap(spark, tables), d, p)


def baseline_rows(spark, tables, d=None):
    return changes.baseline_rows(_snap(spark, tables), d)


def baseline_and_diff(spark, tables, d=None, p=None):
    return changes.baseline_and_diff(_snap(spark, tables), d, p)


def annotate_snapshot(spark, tables, d=None, p=None):
    return changes.annotate_snapshot(_snap(spark, tables), d, p)


def class_summary(spark, tables, d=None, p=None):
    return metrics.class_summary(line_deltas(spark, tables, d, p))


# --- stored-delta filters -------------------------------------------------


def deltas_of_class(spark, tables, classes=(S.DELETED_LINE,)):
    return changes.of_class(delta_history(spark, tables), list(classes))


def flagged_deltas(spark, tables):
    return changes.flagged(delta_history(spark, tables))


# --- metrics --------------------------------------------------------------


def daily_open_totals(spark, tables):
    return metrics.daily_open_totals(_snap(spark, tables))


def daily_deleted(spark, tables):
    return metrics.daily_deleted(delta_history(spark, tables))


def daily_modified(spark, tables):
    return metrics.daily_modified(delta_history(spark, tables))


def daily_new(spark, tables):
    return metrics.daily_new(delta_history(spark, tables))


def daily_metrics(spark, tables):
    return metrics.daily_metrics(_snap(spark, tables))


def metrics_report(spark, tables):
    return metrics.metrics_report(daily_metrics(spark, tables))


def day_over_day_totals(spark, tables):
    return metrics.day_over_day_totals(_snap(spark, tables))


def deleted_in_month(spark, tables, as_of=None):
    return metrics.deleted_in_month(_snap(spark, tables), as_of)


def reconcile_net_delta(spark, tables):
    return metrics.reconcile_net_delta(_snap(spark, tables))


def residual_attribution(spark, tables):
    return metrics.residual_attribution(_snap(spark, tables))


def weekly_metrics(spark, tables):
    return metrics.weekly_metrics(daily_metrics(spark, tables))


def monthly_class_totals(spark, tables):
    return metrics.monthly_class_totals(delta_history(spark, tables))


def warehouse_open_book(spark, tables):
    return metrics.warehouse_open_book(_snap(spark, tables))


def snapshot_anomalies(spark, tables, max_pct=20.0):
    return metrics.snapshot_anomalies(_snap(spark, tables), max_pct)


def customer_daily_movement(spark, tables):
    return metrics.customer_daily_movement(_snap(spark, tables))


def reconcile_control_totals(spark, tables, tolerance=0.01):
    return metrics.reconcile_control_totals(
        _snap(spark, tables), read_table(spark, tables, "control_totals"), tolerance
    )


def change_value_quantiles(spark, tables):
    return metrics.change_value_quantiles(delta_history(spark, tables))


def drill_through(spark, tables):
    """Each historical delta with both sides' values, ids and master names."""
    raw = _snap(spark, tables)
    pairs = changes.history_pairs_with_deltas(raw, ["customer_id", "inventory_id", "warehouse_id"])
    d = pairs.where(F.col("notes").isNotNull()).select(
        *S.DELTA_COLUMNS,
        *[
            F.when(F.col("cur_present"), F.col(f"cur_{c}")).otherwise(F.col(f"prev_{c}")).alias(c)
            for c in ("customer_id", "inventory_id", "warehouse_id")
        ],
        *[F.col(f"{s}_{c}") for s in ("prev", "cur") for c in ("open_qty", "unit_price", "ext_price")],
        F.col("prev_order_status").alias("prev_status"),
        F.col("cur_order_status").alias("cur_status"),
    )
    customers = read_table(spark, tables, "customer_master").select("customer_id", "customer_name")
    items = read_table(spark, tables, "item_master").select(
        "inventory_id", F.col("description").alias("item_description")
    )
    out = d.join(customers, "customer_id", "left").join(items, "inventory_id", "left")
    return out.select(
        *S.DELTA_COLUMNS,
        "customer_id",
        "customer_name",
        "inventory_id",
        "item_description",
        "warehouse_id",
        "prev_open_qty",
        "prev_unit_price",
        "prev_ext_price",
        "prev_status",
        "cur_open_qty",
        "cur_unit_price",
        "cur_ext_price",
        "cur_status",
    )


# --- lifecycle ------------------------------------------------------------


def lifecycle_states(spark, tables):
    return lifecycle.lifecycle_states(_snap(spark, tables))


def order_outcomes(spark, tables):
    return lifecycle.order_outcomes(_snap(spark, tables))


def outcome_rates(spark, tables):
    return lifecycle.outcome_rates(order_outcomes(spark, tables))


def time_to_ship(spark, tables):
    return lifecycle.time_to_ship(_snap(spark, tables))


def time_to_ship_percentiles(spark, tables):
    return lifecycle.time_to_ship_percentiles(_snap(spark, tables))


def credit_hold_episodes(spark, tables):
    return lifecycle.credit_hold_episodes(_snap(spark, tables))


def credit_hold_by_customer(spark, tables):
    return lifecycle.credit_hold_by_customer(credit_hold_episodes(spark, tables))


def line_audit_trail(spark, tables):
    return lifecycle.line_audit_trail(_snap(spark, tables))


def status_transition_matrix(spark, tables):
    raw = _snap(spark, tables)
    return lifecycle.status_transition_matrix(snap.pair_lines(raw, snap.snapshot_dates(raw), ["order_status"]))


def line_first_last_seen(spark, tables):
    return lifecycle.line_first_last_seen(_snap(spark, tables))


def most_changed_lines(spark, tables, k=100):
    return lifecycle.most_changed_lines(delta_history(spark, tables), k)


def top_deleted_customers(spark, tables, k=10):
    raw = _snap(spark, tables)
    pairs = changes.history_pairs_with_deltas(raw, ["customer_id"])
    deleted = pairs.where(F.col("notes") == S.DELETED_LINE).select(
        "snapshot_date", F.col("prev_customer_id").alias("customer_id"), "delta_ext_price"
    )
    return lifecycle.top_deleted_customers(deleted, k)


def new_orders_daily(spark, tables):
    raw = _snap(spark, tables)
    return lifecycle.new_orders_daily(changes.history_pairs_with_deltas(raw))


# --- data quality ---------------------------------------------------------


def snapshot_validation(spark, tables):
    return quality.snapshot_validation(_snap(spark, tables))


def duplicate_keys(spark, tables):
    return quality.duplicate_keys(_snap(spark, tables))


def late_load_summary(spark, tables):
    return quality.late_load_summary(_snap(spark, tables))


def ext_price_mismatches(spark, tables):
    return quality.ext_price_mismatches(_snap(spark, tables))


def snapshot_lookup(spark, tables, customer_id=None, status=None, inventory_id=None):
    return quality.snapshot_lookup(_snap(spark, tables), customer_id, status, inventory_id)


def unmatched_references(spark, tables):
    return quality.unmatched_references(
        _snap(spark, tables),
        read_table(spark, tables, "so_header"),
        read_table(spark, tables, "so_line"),
        read_table(spark, tables, "customer_master"),
        read_table(spark, tables, "item_master"),
    )


# --- live order tables ----------------------------------------------------


def header_line_join(spark, tables):
    return extract.header_line_join(read_table(spark, tables, "so_header"), read_table(spark, tables, "so_line"))


def describe_ids(spark, tables):
    return extract.describe_ids(
        header_line_join(spark, tables),
        read_table(spark, tables, "customer_master"),
        read_table(spark, tables, "item_master"),
    )


def orders_dated(spark, tables, as_of=LIVE_EXTRACT_DATE):
    return extract.orders_dated(read_table(spark, tables, "so_header"), as_of)


def extract_key_collisions(spark, tables):
    return extract.extract_key_collisions(header_line_join(spark, tables))


def orphan_lines(spark, tables):
    return extract.orphan_lines(read_table(spark, tables, "so_header"), read_table(spark, tables, "so_line"))


def open_book_aging(spark, tables):
    return metrics.open_book_aging(_snap(spark, tables))


def ship_date_slippage(spark, tables):
    return changes.ship_date_slippage(_snap(spark, tables))


def salesperson_daily_movement(spark, tables):
    return metrics.salesperson_daily_movement(_snap(spark, tables))


def item_demand_changes(spark, tables):
    return metrics.item_demand_changes(_snap(spark, tables))


def control_total_streaks(spark, tables, tolerance=0.01):
    control = read_table(spark, tables, "control_totals")
    return metrics.control_total_streaks(metrics.reconcile_control_totals(_snap(spark, tables), control, tolerance))


def dashboard_cube(spark, tables):
    return metrics.dashboard_cube(_snap(spark, tables), read_table(spark, tables, "item_master"))


def open_value_bridge(spark, tables):
    return metrics.open_value_bridge(_snap(spark, tables))


def metrics_restatement(spark, tables):
    return editions.metrics_restatement(_snap(spark, tables))


def on_time_shipping(spark, tables):
    return lifecycle.on_time_shipping(_snap(spark, tables))


def feed_load_report(spark, tables):
    return ingest.feed_load_report(read_table(spark, tables, "snapshot_feed"))


def extract_reconciliation(spark, tables, as_of=LIVE_EXTRACT_DATE):
    """The live order tables' snapshot of a date against the delivered export files'."""
    live = extract.snapshot_extract(read_table(spark, tables, "so_header"), read_table(spark, tables, "so_line"), as_of)
    files = ingest.snapshot_file_ingest(read_table(spark, tables, "snapshot_feed"))
    return extract.extract_reconciliation(live, files.where(F.col("snapshot_date") == F.lit(as_of).cast("date")))


def deletion_reasons(spark, tables):
    return losses.deletion_reasons(_snap(spark, tables))


def replaced_lines(spark, tables):
    return losses.replaced_lines(_snap(spark, tables))


def time_to_ship_estimate(spark, tables):
    return estimates.time_to_ship_estimate(_snap(spark, tables))


def order_book_forecast(spark, tables):
    return estimates.order_book_forecast(_snap(spark, tables))


def control_total_causes(spark, tables, tolerance=0.01):
    return controls.control_total_causes(_snap(spark, tables), read_table(spark, tables, "control_totals"), tolerance)


def credit_limit_check(spark, tables):
    return controls.credit_limit_check(_snap(spark, tables), read_table(spark, tables, "customer_master"))


def weekday_anomalies(spark, tables):
    return seasonal.weekday_anomalies(_snap(spark, tables))
