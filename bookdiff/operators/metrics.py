"""Daily metrics, reconciliations and roll-ups of the order book.

The daily series is one row per snapshot date.  Aggregations run with
partial (map-side) aggregation, so the shuffle after them carries one row
per date and task; only the tiny per-date result goes through the global
``lag`` window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookdiff import schemas as S
from bookdiff.functions.expressions import month_start, open_value, same_month, total_difference, week_start
from bookdiff.operators import changes
from bookdiff.operators import snapshots as snap

MODIFIED_CLASSES = [S.MODIFIED, S.STATUS_CHANGE]


def _class_sum(classes: list[str], col: str = "delta_ext_price") -> Column:
    return F.coalesce(F.sum(F.when(F.col("notes").isin(*classes), F.col(col))), F.lit(0)).cast(S.CLASS_TOTAL)


def _class_count(classes: list[str]) -> Column:
    return F.count_if(F.col("notes").isin(*classes)).cast("bigint")


def daily_open_totals(raw: DataFrame) -> DataFrame:
    """Open value per date: sum of open_qty * unit_price, every status."""
    rows = snap.resolved_snapshot(raw)
    return rows.groupBy("snapshot_date").agg(F.sum(open_value()).cast(S.TOTAL).alias("open_order_total"))


def day_over_day_totals(raw: DataFrame) -> DataFrame:
    """Each date's open value beside the previous date's value and the difference."""
    w = Window.orderBy("snapshot_date")
    t = daily_open_totals(raw)
    return t.select(
        "snapshot_date",
        "open_order_total",
        F.lag("snapshot_date").over(w).alias("previous_date"),
        F.lag("open_order_total").over(w).cast(S.TOTAL).alias("previous_total"),
    ).withColumn("difference", total_difference(F.col("open_order_total"), F.col("previous_total")))


def _daily_class_totals(delta: DataFrame, classes: list[str]) -> DataFrame:
    return (
        delta.where(F.col("notes").isin(*classes))
        .groupBy("snapshot_date")
        .agg(
            F.sum("delta_ext_price").cast(S.CLASS_TOTAL).alias("total"),
            F.count(F.lit(1)).cast("bigint").alias("line_count"),
        )
    )


def daily_deleted(delta: DataFrame) -> DataFrame:
    return _daily_class_totals(delta, [S.DELETED_LINE])


def daily_modified(delta: DataFrame) -> DataFrame:
    return _daily_class_totals(delta, MODIFIED_CLASSES)


def daily_new(delta: DataFrame) -> DataFrame:
    return _daily_class_totals(delta, [S.NEW_LINE])


def _daily_classes() -> list[Column]:
    """Value and count of the deleted, modified and new lines of a group."""
    classes = {"deleted": [S.DELETED_LINE], "modified": MODIFIED_CLASSES, "new_order": [S.NEW_LINE]}
    return [
        part.alias(f"{name}_{figure}")
        for name, notes in classes.items()
        for figure, part in (("total", _class_sum(notes)), ("count", _class_count(notes)))
    ]


def daily_class_totals(delta: DataFrame) -> DataFrame:
    """Per date: value and count of its deleted, modified and new lines, in one pass."""
    return delta.groupBy("snapshot_date").agg(*_daily_classes())


def daily_book(raw: DataFrame, keep=None) -> DataFrame:
    """Per date: open value, previous value, and every class's value and count.

    One pass over the aligned history pairs feeds both the open value (the
    present rows) and the class figures (the classified rows).  ``keep``, a
    predicate on ``snapshot_date``, limits the series (and the scan) to those
    dates; their class figures are still relative to the previous date.
    """
    return daily_from_pairs(changes.history_pairs_with_deltas(raw, keep=keep))


def daily_from_pairs(pairs: DataFrame) -> DataFrame:
    """The daily series of aligned pairs that carry their delta columns."""
    per_date = pairs.groupBy("snapshot_date").agg(
        F.sum(F.when(F.col("cur_present"), open_value("cur_open_qty", "cur_unit_price")))
        .cast(S.TOTAL)
        .alias("today_open_order_total"),
        # Every line of the date before has a pair, so these are all its rows.
        F.sum(F.when(F.col("prev_present"), open_value("prev_open_qty", "prev_unit_price")))
        .cast(S.TOTAL)
        .alias("yesterday_open_order_total"),
        *_daily_classes(),
        _class_sum([S.FULFILLED_COMPLETE, S.FULFILLED_PARTIAL]).alias("fulfilled_total"),
        F.coalesce(F.sum("delta_ext_price"), F.lit(0)).cast(S.WIDE_TOTAL).alias("reconstructed_delta"),
        F.coalesce(
            F.sum(
                F.when(
                    F.col("cur_present") & F.col("prev_present") & (F.col("cur_order_status") == S.CANCELED),
                    open_value("cur_open_qty", "cur_unit_price"),
                )
            ),
            F.lit(0),
        )
        .cast(S.TOTAL)
        .alias("canceled_part"),
        F.max(F.col("prev_date").isNull()).alias("is_first"),
    )
    return per_date.withColumn(
        "diff_from_yesterday", total_difference(F.col("today_open_order_total"), F.col("yesterday_open_order_total"))
    )


DAILY_METRICS_COLUMNS = [
    "snapshot_date",
    "today_open_order_total",
    "yesterday_open_order_total",
    "diff_from_yesterday",
    "deleted_total",
    "deleted_count",
    "modified_total",
    "modified_count",
    "new_order_total",
    "new_order_count",
]


def daily_metrics(raw: DataFrame) -> DataFrame:
    """The daily metrics series: open value, its change, and class totals and counts."""
    return daily_book(raw).select(*DAILY_METRICS_COLUMNS)


def metrics_report(metrics: DataFrame) -> DataFrame:
    """Daily metrics with nulls replaced by zero and counts as int."""
    zero = F.lit(0).cast(S.TOTAL)
    return metrics.select(
        "snapshot_date",
        "today_open_order_total",
        F.coalesce("yesterday_open_order_total", zero).alias("yesterday_open_order_total"),
        F.coalesce("diff_from_yesterday", zero).alias("diff_from_yesterday"),
        "deleted_total",
        F.col("deleted_count").cast("int").alias("deleted_count"),
        "modified_total",
        F.col("modified_count").cast("int").alias("modified_count"),
        "new_order_total",
        F.col("new_order_count").cast("int").alias("new_order_count"),
    )


def metrics_newest_first(metrics: DataFrame) -> DataFrame:
    return metrics.orderBy(F.col("snapshot_date").desc())


def camel_case(name: str) -> str:
    head, *rest = name.split("_")
    return head + "".join(w[:1].upper() + w[1:] for w in rest)


def metrics_camel_case(report: DataFrame) -> DataFrame:
    return report.select(*[F.col(c).alias(camel_case(c)) for c in report.columns])


def deleted_in_month(raw: DataFrame, as_of=None) -> DataFrame:
    """Deleted value over the snapshot dates in as_of's month; null if none."""
    if as_of is None:
        as_of = snap.latest_date(raw)
    elif isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    m = daily_book(raw, keep=same_month("snapshot_date", as_of))
    return m.agg(F.sum("deleted_total").cast(S.WIDE_TOTAL).alias("deleted_this_month"))


def class_summary(delta: DataFrame) -> DataFrame:
    """Count and total change per class."""
    return delta.groupBy("notes").agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.sum("delta_ext_price").cast(S.WIDE_TOTAL).alias("total_delta"),
    )


def reconcile_net_delta(raw: DataFrame) -> DataFrame:
    """Day-over-day change against the sum of all five classes, with the residual."""
    b = daily_book(raw)
    return b.select(
        "snapshot_date",
        "diff_from_yesterday",
        "reconstructed_delta",
        total_difference(F.col("diff_from_yesterday"), F.col("reconstructed_delta")).alias("residual"),
    )


def residual_attribution(raw: DataFrame) -> DataFrame:
    """Split the residual into still-counted canceled lines and extended-price drift."""
    b = daily_book(raw).where(~F.col("is_first"))
    residual = total_difference(F.col("diff_from_yesterday"), F.col("reconstructed_delta"))
    return b.select("snapshot_date", residual.alias("residual"), "canceled_part").withColumn(
        "drift_part", total_difference(F.col("residual"), F.col("canceled_part"))
    )


def weekly_metrics(metrics: DataFrame) -> DataFrame:
    """Daily metrics rolled up to Monday-to-Sunday weeks."""
    return (
        metrics.groupBy(week_start("snapshot_date").alias("week_start"))
        .agg(
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
            F.max_by("today_open_order_total", "snapshot_date").alias("closing_open_total"),
            F.sum("deleted_total").cast(S.WIDE_TOTAL).alias("deleted_total"),
            F.sum("deleted_count").cast("bigint").alias("deleted_count"),
            F.sum("modified_total").cast(S.WIDE_TOTAL).alias("modified_total"),
            F.sum("modified_count").cast("bigint").alias("modified_count"),
            F.sum("new_order_total").cast(S.WIDE_TOTAL).alias("new_order_total"),
            F.sum("new_order_count").cast("bigint").alias("new_order_count"),
        )
    )


def monthly_class_totals(delta: DataFrame) -> DataFrame:
    """Rows, value change and significant rows per calendar month and class."""
    return delta.groupBy(month_start("snapshot_date").alias("month"), "notes").agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.sum("delta_ext_price").cast(S.WIDE_TOTAL).alias("total_delta"),
        F.count_if("is_significant").cast("bigint").alias("significant_count"),
    )


def warehouse_open_book(raw: DataFrame) -> DataFrame:
    """Open value and line count per date and warehouse (null warehouse is a group)."""
    rows = snap.resolved_snapshot(raw)
    return rows.groupBy("snapshot_date", "warehouse_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.sum(open_value()).cast(S.TOTAL).alias("open_total"),
    )


def snapshot_anomalies(raw: DataFrame, max_pct: float = 20.0) -> DataFrame:
    """Dates whose line count or open value moved more than max_pct from the previous date."""
    rows = snap.resolved_snapshot(raw)
    per_date = rows.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("line_count"),
        F.sum(open_value()).cast(S.TOTAL).alias("open_total"),
    )
    w = Window.orderBy("snapshot_date")

    def pct(c: str) -> Column:
        prev = F.lag(c).over(w)
        return F.try_divide((F.col(c) - prev).cast("double") * F.lit(100.0), prev.cast("double"))

    out = per_date.select(
        "snapshot_date",
        "line_count",
        "open_total",
        pct("line_count").alias("line_count_change_pct"),
        pct("open_total").alias("open_total_change_pct"),
    )
    limit = F.lit(float(max_pct))
    flag = F.coalesce(F.abs("line_count_change_pct") > limit, F.lit(False)) | F.coalesce(
        F.abs("open_total_change_pct") > limit, F.lit(False)
    )
    return out.withColumn("flagged", flag)


def customer_daily_movement(raw: DataFrame) -> DataFrame:
    """Per date and customer: open value and value added, deleted, modified, fulfilled."""
    return _daily_movement(raw, "customer_id")


def salesperson_daily_movement(raw: DataFrame) -> DataFrame:
    """The same per date and salesperson; lines without one are a group of their own."""
    return _daily_movement(raw, "salesperson_id")


def _daily_movement(raw: DataFrame, column: str) -> DataFrame:
    """A line belongs to the value on the date itself, or the one before if it has no row on it."""
    return _owned_lines(raw, [column]).groupBy("snapshot_date", column).agg(
        *_movement_totals(), F.count_if(F.col("notes").isNotNull()).cast("bigint").alias("changed_lines")
    )


def _owned_lines(raw: DataFrame, columns: list[str], dates: DataFrame | None = None) -> DataFrame:
    """Lines present or changed on each date, with ``columns`` from the date itself or the one before."""
    pairs = changes.history_pairs_with_deltas(raw, columns, dates=dates)
    # A line already gone has a pair too, but only its deletion counts.
    counted = pairs.where(F.col("cur_present") | F.col("notes").isNotNull())
    return counted.select(
        "*",
        *[F.when(F.col("cur_present"), F.col(f"cur_{c}")).otherwise(F.col(f"prev_{c}")).alias(c) for c in columns],
    )


def _movement_totals() -> list[Column]:
    """Open value, and the value added, deleted, modified and fulfilled; 0 without rows."""

    def wide_sum(classes):
        return F.coalesce(F.sum(F.when(F.col("notes").isin(*classes), F.col("delta_ext_price"))), F.lit(0)).cast(
            S.WIDE_TOTAL
        )

    present = F.when(F.col("cur_present"), open_value("cur_open_qty", "cur_unit_price"))
    return [
        F.coalesce(F.sum(present), F.lit(0)).cast(S.TOTAL).alias("open_total"),
        wide_sum([S.NEW_LINE]).alias("new_total"),
        wide_sum([S.DELETED_LINE]).alias("deleted_total"),
        wide_sum([S.MODIFIED]).alias("modified_total"),
        wide_sum([S.FULFILLED_COMPLETE, S.FULFILLED_PARTIAL]).alias("fulfilled_total"),
    ]


DASHBOARD_DIMENSIONS = ["business_unit", "warehouse_id", "item_class"]


def dashboard_cube(raw: DataFrame, items: DataFrame) -> DataFrame:
    """Open book and movement per date for every combination of unit, warehouse and item class.

    ``level`` names the dimensions that a row is split by; the others are null.  A null
    value is a group of its own.
    """
    columns = ["business_unit", "warehouse_id", "inventory_id"]
    needed = ["snapshot_date", *S.LINE_KEY, "loaded_at", "load_id", *changes.PAIR_COLUMNS, *columns]
    # An order's lines stay together from here on, so its part of each level is found without another shuffle.
    # The dates come from the table itself, so that they don't take a shuffle of every row.
    lines = _owned_lines(raw.select(*needed).repartition("order_nbr"), columns, snap.snapshot_dates(raw))
    lines = lines.join(items.select("inventory_id", "item_class"), "inventory_id", "left")
    figures = {"lines": "bigint", "open_total": S.TOTAL}
    figures |= {f"{name}_total": S.WIDE_TOTAL for name in ("new", "deleted", "modified", "fulfilled")}
    # One row per order and combination of values that its lines have.
    parts = lines.groupBy("snapshot_date", "order_nbr", *DASHBOARD_DIMENSIONS).agg(
        F.count_if("cur_present").alias("lines"), *_movement_totals()
    )
    subsets = [[]]
    for name in DASHBOARD_DIMENSIONS:
        subsets += [s + [name] for s in subsets]

    def row(subset: list[str], source, orders: Column, with_figures: bool) -> Column:
        """A row of the level ``subset``; dimensions outside it are null."""
        return F.struct(
            F.lit(",".join(subset) or "total").alias("level"),
            *[(source[c] if c in subset else F.lit(None).cast("string")).alias(c) for c in DASHBOARD_DIMENSIONS],
            orders.cast("int").cast("bigint").alias("orders"),
            *[(source[c] if with_figures else F.lit(None)).cast(kind).alias(c) for c, kind in figures.items()],
        )

    def total(rows: DataFrame) -> DataFrame:
        sums = [F.sum(c).cast(kind).alias(c) for c, kind in {"orders": "bigint", **figures}.items()]
        return rows.groupBy("snapshot_date", "level", *DASHBOARD_DIMENSIONS).agg(*sums)

    def counted_once(subset: list[str]) -> Column:
        """The order once for each combination of the level's values that a present line has."""
        return F.array_distinct(F.transform(F.filter("parts", lambda x: x["lines"] > 0), lambda x: row(subset, x, F.lit(1), False)))

    per_order = parts.groupBy("snapshot_date", "order_nbr").agg(
        F.collect_list(F.struct(*DASHBOARD_DIMENSIONS, *figures)).alias("parts")
    )
    own = F.transform("parts", lambda x: row(DASHBOARD_DIMENSIONS, x, x["lines"] > 0, True))
    coarser = [s for s in subsets if s != DASHBOARD_DIMENSIONS]
    finest = total(per_order.select("snapshot_date", F.inline(F.concat(own, *[counted_once(s) for s in coarser]))))
    # The figures of the other levels are sums of the finest one's; orders are already counted on every level.
    here = {c: F.col(c) for c in [*DASHBOARD_DIMENSIONS, *figures]}
    same = F.struct("level", *DASHBOARD_DIMENSIONS, "orders", *figures)
    above = F.array(same, *[row(s, here, F.lit(0), True) for s in coarser])
    levels = F.when(F.col("level") == ",".join(DASHBOARD_DIMENSIONS), above).otherwise(F.array(same))
    return total(finest.select("snapshot_date", F.inline(levels))).select(
        "snapshot_date", "level", *DASHBOARD_DIMENSIONS, "orders", *figures
    )


def open_value_bridge(raw: DataFrame) -> DataFrame:
    """From each date's previous open value per business unit to its own, without a residual.

    Lines entered or left the unit, or changed in quantity (at the previous price) or in
    price (at the new quantity).  A line that moves to another unit leaves one and
    enters the other.
    """
    pairs = snap.pair_lines(raw, snap.snapshot_dates(raw), ["open_qty", "unit_price", "business_unit"])
    pairs = pairs.where(F.col("prev_date").isNotNull())
    zero = F.lit(0).cast(S.TOTAL)
    before, after = open_value("prev_open_qty", "prev_unit_price"), open_value("cur_open_qty", "cur_unit_price")
    stays = F.col("cur_present") & F.col("prev_present") & F.col("cur_business_unit").eqNullSafe(F.col("prev_business_unit"))
    quantity = (F.col("cur_open_qty") - F.col("prev_open_qty")) * F.col("prev_unit_price")
    price = (F.col("cur_unit_price") - F.col("prev_unit_price")) * F.col("cur_open_qty")

    def side(name: str, **parts: Column) -> Column:
        """One date's part of a line, for the unit it belonged to on that date."""
        return F.struct(
            F.col(f"{name}_present").alias("present"),
            F.col(f"{name}_business_unit").alias("business_unit"),
            *[parts.get(c, zero).cast(S.TOTAL).alias(c) for c in BRIDGE],
        )

    sides = F.array(
        side("prev", opening_total=before, left_total=F.when(stays, zero).otherwise(-before)),
        side(
            "cur", closing_total=after, entered_total=F.when(stays, zero).otherwise(after),
            quantity_effect=F.when(stays, quantity).otherwise(zero), price_effect=F.when(stays, price).otherwise(zero),
        ),
    )
    return (
        pairs.select("snapshot_date", F.inline(sides))
        .where("present")
        .groupBy("snapshot_date", "business_unit")
        .agg(*[F.sum(c).cast(S.TOTAL).alias(c) for c in BRIDGE])
    )


BRIDGE = ["opening_total", "entered_total", "left_total", "quantity_effect", "price_effect", "closing_total"]


def item_demand_changes(raw: DataFrame) -> DataFrame:
    """Per date and item: the change in open quantity since the date before, by class of change.

    Canceled lines have no demand, so a cancellation counts once.  A line that moves
    to another item takes its demand from one to the other, as a modification.
    """
    pairs = changes.history_pairs_with_deltas(raw, ["inventory_id"]).where(F.col("prev_date").isNotNull())

    def demand(side: str, sign: int) -> Column:
        wanted = F.col(f"{side}_present") & (F.col(f"{side}_order_status") != S.CANCELED)
        qty = F.when(wanted, F.col(f"{side}_open_qty")).otherwise(F.lit(0)).cast(S.WIDE_TOTAL)
        return F.struct(F.col(f"{side}_inventory_id").alias("inventory_id"), (qty * sign).cast(S.WIDE_TOTAL).alias("qty"))

    moved = pairs.select("snapshot_date", *S.LINE_KEY, "notes", F.inline(F.array(demand("cur", 1), demand("prev", -1))))
    # What one line adds to one item; both sides lie beside each other, so this needs no second shuffle by line.
    own = (
        moved.where("inventory_id is not null")
        .groupBy(*S.LINE_KEY, "snapshot_date", "inventory_id", "notes")
        .agg(F.sum("qty").alias("qty"))
        .where("qty != 0")
    )
    fulfilled = F.col("notes").isin(S.FULFILLED_COMPLETE, S.FULFILLED_PARTIAL)
    column = (
        F.when(F.col("notes") == S.NEW_LINE, "new").when(F.col("notes") == S.DELETED_LINE, "deleted")
        .when(fulfilled, "fulfilled").otherwise("modified")
    )

    def total(name: str) -> Column:
        part = F.when(column == name, F.col("qty")) if name != "net" else F.col("qty")
        return F.coalesce(F.sum(part), F.lit(0)).cast(S.WIDE_TOTAL).alias(f"{name}_qty")

    return own.groupBy("snapshot_date", "inventory_id").agg(*map(total, ("new", "deleted", "modified", "fulfilled", "net")))


def control_total_streaks(reconciled: DataFrame) -> DataFrame:
    """Runs of consecutive report dates out of tolerance, per business unit and customer.

    ``reconciled`` is the result of :func:`reconcile_control_totals`.  Dates without any
    report, such as weekends, do not end a run.
    """
    key = ["business_unit", "customer_id"]
    # One row per date of the history.
    dates = reconciled.select("report_date").distinct()
    every = Window.orderBy("report_date")
    numbered = dates.select(
        "report_date",
        F.row_number().over(every).alias("number"),
        (F.max("report_date").over(Window.partitionBy()) == F.col("report_date")).alias("latest"),
    )
    out = reconciled.where("out_of_tolerance").join(F.broadcast(numbered), "report_date")
    run = F.col("number") - F.row_number().over(Window.partitionBy(*key).orderBy("report_date"))
    return (
        out.withColumn("run", run)
        .groupBy(*key, "run")
        .agg(
            F.min("report_date").alias("first_date"),
            F.max("report_date").alias("last_date"),
            F.count(F.lit(1)).alias("dates"),
            F.count_if(F.col("difference").isNull()).alias("missing_dates"),
            F.max(F.abs("difference")).cast(S.TOTAL).alias("largest_difference"),
            F.bool_or("latest").alias("ongoing"),
        )
        .drop("run")
    )


def latest_reports(control: DataFrame) -> DataFrame:
    """The reported total per date, unit and customer; a later report corrects an earlier one."""
    key = ["report_date", "business_unit", "customer_id"]
    w = Window.partitionBy(*key).orderBy(F.col("reported_at").desc(), F.col("report_id").desc())
    latest = control.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    return latest.select(*key, F.col("reported_open_total").alias("reported_total"))


def reconcile_control_totals(raw: DataFrame, control: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Computed open totals per date, unit and customer against reported totals."""
    key = ["business_unit", "customer_id"]
    reported = latest_reports(control)
    computed = (
        snap.resolved_snapshot(raw)
        .groupBy(F.col("snapshot_date").alias("report_date"), *key)
        .agg(F.sum(open_value()).cast(S.TOTAL).alias("computed_total"))
    )
    joined = computed.join(reported, ["report_date", *key], "full")
    diff = total_difference(F.col("computed_total"), F.col("reported_total").cast(S.TOTAL))
    return joined.select(
        "report_date",
        *key,
        "computed_total",
        F.col("reported_total").cast(S.MONEY).alias("reported_total"),
        diff.alias("difference"),
    ).withColumn(
        "out_of_tolerance",
        F.col("difference").isNull() | (F.abs("difference") > F.lit(tolerance).cast("decimal(38,8)")),
    )


def change_value_quantiles(delta: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of delta_ext_price per class."""
    q = F.percentile_approx("delta_ext_price", [0.5, 0.9, 0.99], accuracy)
    return (
        delta.groupBy("notes")
        .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"), q.alias("_q"))
        .select(
            "notes",
            "row_count",
            F.col("_q")[0].cast(S.MONEY).alias("p50"),
            F.col("_q")[1].cast(S.MONEY).alias("p90"),
            F.col("_q")[2].cast(S.MONEY).alias("p99"),
        )
    )


# Age buckets of an open line, in days since its order date: (label, lowest day).
AGE_BUCKETS = [("0-30", 0), ("31-60", 31), ("61-90", 61), ("over 90", 91)]


def open_book_aging(raw: DataFrame) -> DataFrame:
    """Open value and lines per date by order age, over lines not Shipped or Canceled.

    Age is days from the order date to the snapshot date; a line dated after
    its snapshot falls in the first bucket.
    """
    rows = snap.resolved_snapshot(raw).where(~F.col("order_status").isin(S.SHIPPED, S.CANCELED))
    age = F.datediff("snapshot_date", "order_date")
    bucket = None
    for label, low in reversed(AGE_BUCKETS):
        cond = age >= F.lit(low) if low > 0 else F.lit(True)
        bucket = F.when(cond, F.lit(label)) if bucket is None else bucket.when(cond, F.lit(label))
    # Buckets are tested from the oldest down, so the first match is the right one.
    return rows.groupBy("snapshot_date", bucket.alias("age_bucket")).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.sum(open_value()).cast(S.TOTAL).alias("open_total"),
    )


def previous_total(totals: DataFrame, value: str = "open_order_total") -> DataFrame:
    """Adds the preceding date's value (null on the first date)."""
    w = Window.orderBy("snapshot_date")
    return totals.withColumn(f"previous_{value}", F.lag(value).over(w))


def attach_class_totals(totals: DataFrame, rollups: dict[str, DataFrame]) -> DataFrame:
    """Left-join per-date class roll-ups onto the daily totals, zero-filled.

    ``rollups`` maps a prefix (such as ``deleted``) to a frame with
    ``snapshot_date, total, line_count`` (see :func:`daily_deleted`); the
    result gains ``<prefix>_total`` and ``<prefix>_count``.  Each side has
    one row per date, so the joins are over the short date series.
    """
    out = totals
    for prefix, r in rollups.items():
        out = out.join(
            r.select("snapshot_date", F.col("total").alias(f"_{prefix}_t"), F.col("line_count").alias(f"_{prefix}_n")),
            "snapshot_date",
            "left",
        )
        out = out.withColumn(f"{prefix}_total", F.coalesce(f"_{prefix}_t", F.lit(0)).cast(S.CLASS_TOTAL)).withColumn(
            f"{prefix}_count", F.coalesce(f"_{prefix}_n", F.lit(0)).cast("bigint")
        ).drop(f"_{prefix}_t", f"_{prefix}_n")
    return out


def metrics_view(metrics: DataFrame, name: str = "order_metrics") -> DataFrame:
    """Expose the metrics under a view name so SQL users can query them."""
    metrics.createOrReplaceTempView(name)
    return metrics.sparkSession.table(name)
