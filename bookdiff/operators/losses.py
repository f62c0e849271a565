"""What became of deleted lines: real losses, lines cleared away, and lines entered anew under another number."""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections import defaultdict

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookdiff import schemas as S
from bookdiff.functions.expressions import differs, measure_difference, open_value
from bookdiff.operators.lifecycle import line_history

# A deleted line and a new one can be the same business only if these agree.
SAME_BUSINESS = ["snapshot_date", "customer_id", "inventory_id"]
MATCHED = "snapshot_date date, old_order_nbr string, old_line_nbr int, new_order_nbr string, new_line_nbr int, customer_id string, inventory_id string"


def _line_events(raw: DataFrame) -> DataFrame:
    """Deleted lines with their reason, and lines that appear for the first time, from one pass over each line.

    Both have the line's values: a deleted line those of the date before, a new one those of its first date.
    """
    values = ["customer_id", "inventory_id", "business_unit", "open_qty", "unit_price", "ext_price"]
    history = line_history(raw, ["order_status", *values])
    line = Window.partitionBy(*S.LINE_KEY).orderBy("snapshot_date")
    before = F.lag(F.struct("snapshot_date", "order_status", *values)).over(line).alias("before")
    had_open = F.max(F.col("open_qty") > 0).over(line.rowsBetween(Window.unboundedPreceding, -1)).alias("had_open")
    rows = history.select("*", before, had_open, F.lead("snapshot_date").over(line).alias("following"))

    def event(date: str, reason, returned_on, source: str) -> Column:
        return F.struct(
            F.col(date).alias("snapshot_date"),
            reason.alias("reason"),
            returned_on.cast("date").alias("returned_on"),
            *[F.col(f"{source}{c}").alias(c) for c in values],
        )

    canceled = F.col("order_status") == S.CANCELED
    had_row = F.coalesce(F.col("before.snapshot_date") == F.col("prev_date"), F.lit(False))
    again = F.when(F.col("before.order_status") == S.CANCELED, "canceled_again").otherwise("canceled")
    # The line has no row on the next snapshot date.
    gone = F.col("next_date").isNotNull() & differs(F.col("following"), F.col("next_date"))
    shipped = (F.col("order_status") == S.SHIPPED) | ((F.col("open_qty") == 0) & F.coalesce("had_open", F.lit(False)))
    why = F.when(F.col("following").isNotNull(), "returned").when(canceled | shipped, "closed").otherwise("removed")
    first = F.col("before").isNull() & F.col("prev_date").isNotNull() & ~canceled
    events = F.array(
        F.when(canceled & had_row, event("snapshot_date", again, F.lit(None), "before.")),
        F.when(gone, event("next_date", why, F.col("following"), "")),
        F.when(first, event("snapshot_date", F.lit("new"), F.lit(None), "")),
    )
    return rows.select(*S.LINE_KEY, F.explode(F.filter(events, lambda e: e.isNotNull())).alias("event")).select(
        "event.snapshot_date", *S.LINE_KEY, *[f"event.{c}" for c in ("reason", "returned_on", *values)]
    )


def deletion_reasons(raw: DataFrame) -> DataFrame:
    """Every deleted line of every date, with the reason why it counts as deleted.

    ``canceled`` and ``removed`` lines are lost business. ``canceled_again`` lines were
    canceled before, ``closed`` ones cleared away after shipping or canceling, and
    ``returned`` ones only missing until ``returned_on``.
    """
    return _line_events(raw).where("reason != 'new'").select(
        *S.SNAPSHOT_KEY,
        "reason",
        "returned_on",
        "customer_id",
        "business_unit",
        (-F.col("ext_price")).cast(S.MONEY).alias("delta_ext_price"),
    )


def replaced_lines(raw: DataFrame) -> DataFrame:
    """Lost lines matched one to one with first-seen lines of the same date, customer and item.

    Pairs of the same order go first, then those closest in open quantity, then in
    unit price, then by line keys. Dates, customers and items on which nothing was
    both lost and entered never leave Spark's own operators.
    """
    events = _line_events(raw).where("reason in ('canceled', 'removed', 'new')")
    sides = events.groupBy(*SAME_BUSINESS).agg(F.bool_or(F.col("reason") == "new").alias("new"), F.bool_or(F.col("reason") != "new").alias("old"))
    both = events.join(sides.where("new and old").select(*SAME_BUSINESS), SAME_BUSINESS).checkpoint()
    lines = both.select(*SAME_BUSINESS, *S.LINE_KEY, (F.col("reason") == "new").alias("is_new"), "open_qty", "unit_price")
    matches = lines.groupBy(*SAME_BUSINESS).applyInPandas(_match_group, MATCHED)

    def side(name: str, reason: str) -> DataFrame:
        columns = [F.col(c).alias(f"{name}_{c}") for c in (*S.LINE_KEY, "open_qty", "unit_price")]
        return both.where(reason).select("snapshot_date", *columns)

    found = matches.join(side("old", "reason != 'new'"), ["snapshot_date", "old_order_nbr", "old_line_nbr"]).join(
        side("new", "reason = 'new'"), ["snapshot_date", "new_order_nbr", "new_line_nbr"]
    )
    value = open_value("new_open_qty", "new_unit_price") - open_value("old_open_qty", "old_unit_price")
    return found.select(
        *[F.col(c) for c in ("snapshot_date", "old_order_nbr", "old_line_nbr", "new_order_nbr", "new_line_nbr", "customer_id", "inventory_id")],
        measure_difference(F.col("new_open_qty"), F.col("old_open_qty")).alias("qty_change"),
        measure_difference(F.col("new_unit_price"), F.col("old_unit_price")).alias("price_change"),
        value.cast(S.TOTAL).alias("value_change"),
    )


def _match_group(lines: pd.DataFrame) -> pd.DataFrame:
    """The matches within one date, customer and item: first inside each order, then across orders."""
    old, new = [], []
    for row in lines.itertuples(index=False):
        (new if row.is_new else old).append((row.open_qty, row.unit_price, row.order_nbr, row.line_nbr))
    by_order = defaultdict(lambda: ([], []))
    for side, rows in enumerate((old, new)):
        for row in rows:
            by_order[row[2]][side].append(row)
    matches = [pair for pair_of_sides in by_order.values() for pair in match_closest(*pair_of_sides)]
    taken = {row for pair in matches for row in pair}
    matches += match_closest([r for r in old if r not in taken], [r for r in new if r not in taken])
    first = lines.iloc[0]
    return pd.DataFrame(
        [(first.snapshot_date, o[2], o[3], n[2], n[3], first.customer_id, first.inventory_id) for o, n in matches],
        columns=[field.split()[0] for field in MATCHED.split(", ")],
    )


def match_closest(old: list[tuple], new: list[tuple]) -> list[tuple[tuple, tuple]]:
    """Pairs of ``(quantity, price, order, line)``, the closest first, each line at most once.

    A queue holds every old line's closest free partner; when that is taken meanwhile,
    the next closest is looked up. So memory grows with the lines, not with their pairs.
    """
    free = sorted(new)

    def closest(row: tuple) -> tuple | None:
        quantity, price = row[:2]
        at = bisect_left(free, (quantity,))
        # The nearest quantity at or above, and below.
        levels = {free[i][0] for i in (at - 1, at) if 0 <= i < len(free)}
        found = []
        for level in levels:
            i = bisect_left(free, (level, price))
            if i < len(free) and free[i][0] == level:
                found.append(free[i])
            if i and free[i - 1][0] == level:  # the first line of the next lower price
                found.append(free[bisect_left(free, free[i - 1][:2])])
        ranked = [(abs(n[0] - quantity), abs(n[1] - price), row[2], row[3], n[2], n[3], row, n) for n in found]
        return min(ranked, default=None)

    queue = [found for row in old if (found := closest(row))]
    heapq.heapify(queue)
    pairs, taken = [], set()
    while queue:
        *_, row, partner = heapq.heappop(queue)
        if partner not in taken:
            taken.add(partner)
            del free[bisect_left(free, partner)]
            pairs.append((row, partner))
        elif found := closest(row):
            heapq.heappush(queue, found)
    return pairs
