"""Live order tables: header/line joins, master lookups and the snapshot extract.

Headers, lines and masters all grow with the business, so no side is
broadcast by hint.  The optimizer broadcasts a side only when its measured
size is under ``spark.sql.autoBroadcastJoinThreshold`` (adaptive execution
re-checks this at run time), otherwise it sort-merge joins; adaptive skew
handling splits a hot key (a customer holding a large share of lines) on
the line side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookdiff import schemas as S
from bookdiff.functions.expressions import differs, open_value, strip_text
from bookdiff.operators.quality import rule_violations

ORDER_KEY = ["order_type", "order_nbr"]


def _date(d):
    return dt.date.fromisoformat(d) if isinstance(d, str) else d


def header_line_join(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Each live line with its header, matched exactly on order type and number."""
    h = headers.select(
        *ORDER_KEY,
        "customer_id",
        F.col("status").alias("order_status"),
        "order_date",
        "request_date",
        "business_unit",
    )
    l = lines.select(
        *ORDER_KEY,
        "line_nbr",
        "inventory_id",
        "order_qty",
        "open_qty",
        "shipped_qty",
        "unit_price",
        "ext_price",
        "sched_ship_date",
        "ship_date",
        "salesperson_id",
        "warehouse_id",
        "created_at",
    )
    j = l.join(h, ORDER_KEY, "inner")
    return j.select(
        *ORDER_KEY,
        "line_nbr",
        "customer_id",
        "order_status",
        "order_date",
        "request_date",
        "business_unit",
        "inventory_id",
        "order_qty",
        "open_qty",
        "shipped_qty",
        "unit_price",
        "ext_price",
        "sched_ship_date",
        "ship_date",
        "salesperson_id",
        "warehouse_id",
        "created_at",
    )


def describe_ids(joined: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Joined lines with customer name and item description; a missing master gives null.

    The master ids are unique, so the left joins never multiply lines.
    """
    c = customers.select("customer_id", "customer_name")
    i = items.select("inventory_id", F.col("description").alias("item_description"))
    return joined.join(c, "customer_id", "left").join(i, "inventory_id", "left").select(
        *joined.columns, "customer_name", "item_description"
    )


def orders_dated(headers: DataFrame, as_of) -> DataFrame:
    """Headers whose order date is the run date."""
    return headers.where(F.col("order_date") == F.lit(_date(as_of)))


def extract_key_collisions(joined: DataFrame) -> DataFrame:
    """(order_nbr, line_nbr) seen under two or more order types."""
    g = joined.groupBy("order_nbr", "line_nbr").agg(
        F.array_sort(F.collect_set("order_type")).alias("order_types"),
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
    )
    return g.where(F.size("order_types") >= 2)


def orphan_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Live lines with no header of the same order type and number."""
    return lines.join(headers.select(*ORDER_KEY), ORDER_KEY, "left_anti").select(
        *ORDER_KEY, "line_nbr", "inventory_id", "open_qty", "ext_price", "created_at"
    )


def run_time(as_of=None) -> Column:
    """The given time, or else the clock's, which is the same for all rows of a query."""
    return F.lit(as_of).cast("timestamp_ntz") if as_of is not None else F.localtimestamp()


def extract_candidates(headers: DataFrame, lines: DataFrame, as_of, today_only: bool = False) -> DataFrame:
    """Snapshot-shaped rows of every live line joined to its header, with rejection reasons.

    Adds ``order_type`` and ``reasons`` (an array, empty when the row is
    accepted).  A row is rejected for a null required value, an over-long
    text, or a line key shared by several order types.
    """
    as_of = _date(as_of)
    h = headers
    if today_only:
        h = h.where(F.col("order_date") == F.lit(as_of))
    h = h.select(
        *ORDER_KEY,
        F.col("customer_id").alias("h_customer_id"),
        F.col("status").alias("h_status"),
        F.col("order_date").alias("h_order_date"),
        F.col("request_date").alias("h_request_date"),
        F.col("business_unit").alias("h_business_unit"),
    )
    j = lines.join(h, ORDER_KEY, "inner")

    def txt(c: str) -> Column:
        return strip_text(F.col(c))

    rows = j.select(
        F.lit(as_of).alias("snapshot_date"),
        txt("order_type").alias("order_type"),
        txt("order_nbr").alias("order_nbr"),
        F.col("line_nbr"),
        txt("inventory_id").alias("inventory_id"),
        F.col("order_qty").cast(S.MONEY).alias("order_qty"),
        F.col("open_qty").cast(S.MONEY).alias("open_qty"),
        F.col("unit_price").cast(S.MONEY).alias("unit_price"),
        F.col("ext_price").cast(S.MONEY).alias("ext_price"),
        txt("h_customer_id").alias("customer_id"),
        F.col("h_order_date").alias("order_date"),
        F.col("h_request_date").alias("requested_ship_date"),
        txt("warehouse_id").alias("warehouse_id"),
        txt("salesperson_id").alias("salesperson_id"),
        txt("h_status").alias("order_status"),
        txt("h_business_unit").alias("business_unit"),
    )
    required = [c for c in S.SNAPSHOT_COLUMNS if c not in S.NULLABLE_SNAPSHOT_COLUMNS]
    types = F.collect_set("order_type").over(Window.partitionBy("order_nbr", "line_nbr"))
    collision = F.when(F.size(types) > 1, F.lit("key:order_type_collision"))
    reasons = F.array_compact(F.concat(rule_violations(required, S.LENGTH_LIMITS), F.array(collision)))
    return rows.withColumn("reasons", reasons)


def snapshot_extract(headers: DataFrame, lines: DataFrame, as_of, today_only: bool = False) -> DataFrame:
    """Accepted snapshot rows of the extract (see :func:`extract_candidates`)."""
    c = extract_candidates(headers, lines, as_of, today_only)
    return c.where(F.size("reasons") == 0).select(*S.SNAPSHOT_COLUMNS)


def order_extract(
    headers: DataFrame, lines: DataFrame, customers: DataFrame, items: DataFrame, as_of=None, today_only=False,
    business_unit: str | None = None,
) -> DataFrame:
    """The order system's daily extract: every live line with its header, in 24 columns.

    ``as_of`` is the time of the extract (now, if not given), ``today_only`` keeps the orders dated on
    its day, and ``business_unit`` is one text for all rows.  Values are as stored; a
    customer or item without a master row has a null name.
    """
    stamp = run_time(as_of)
    h = headers.where(F.col("order_date") == stamp.cast("date")) if today_only else headers
    h = h.select(
        *ORDER_KEY, "customer_id", "order_date", F.col("request_date").alias("order_request_date"),
        F.col("ship_date").alias("order_ship_date"),
    )
    own = lines.drop("warehouse_id").withColumnRenamed("salesperson_id", "sales_rep")
    described = describe_ids(own.join(h, ORDER_KEY), customers, items)
    return described.select(
        stamp.alias("snapshot_date"), *ORDER_KEY, "customer_id", "customer_name", "line_nbr", "inventory_id",
        "item_description", "order_qty", "open_qty", "unit_price", "ext_price", "sched_ship_date", "ship_date",
        "shipped_qty", "sales_rep", F.lit(business_unit).cast("string").alias("business_unit"), "order_date",
        "order_request_date", "order_ship_date", "line_order_date", "line_request_date",
        F.col("ship_date").alias("line_ship_date"), F.col("created_at").alias("line_created"),
    )


RECONCILED = [
    "business_unit", "customer_id", "ext_price", "inventory_id", "open_qty", "order_date", "order_qty",
    "requested_ship_date", "salesperson_id", "unit_price", "warehouse_id",
]


def extract_reconciliation(live: DataFrame, delivered: DataFrame) -> DataFrame:
    """Lines that one date's live and delivered snapshot rows do not agree on.

    A line is missing on one side, or differs in the listed columns; a status is not
    compared, since the sources use different words.  Lines that agree are left out.
    """

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*S.LINE_KEY, F.struct(*RECONCILED).alias(name))

    both = side(live, "live").join(side(delivered, "file"), S.LINE_KEY, "full")
    missing = F.col("live").isNull() | F.col("file").isNull()
    columns = [F.when(differs(F.col(f"live.{c}"), F.col(f"file.{c}")), F.lit(c)) for c in RECONCILED]
    rows = both.select(
        *S.LINE_KEY,
        F.when(F.col("file").isNull(), F.lit("missing_in_files"))
        .when(F.col("live").isNull(), F.lit("missing_in_live"))
        .otherwise(F.lit("different"))
        .alias("finding"),
        F.when(missing, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*columns))).alias("differing_columns"),
        *[open_value(f"{s}.open_qty", f"{s}.unit_price").cast(S.TOTAL).alias(f"{s}_open_value") for s in ("live", "file")],
    )
    return rows.where((F.col("finding") != "different") | (F.size("differing_columns") > 0))
