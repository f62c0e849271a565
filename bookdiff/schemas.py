"""Table schemas and the fixed vocabulary of the order book.

Every table is read with an explicit schema so that a change in a source
file surfaces as a read error rather than as silently inferred types.
Money and quantities are ``decimal(18,4)`` throughout; no column is ever
carried as a double.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)
PCT = T.DecimalType(6, 2)
# Sum of open_qty * unit_price: decimal(18,4) * decimal(18,4) is decimal(37,8)
# and a sum widens it to the maximum precision.
TOTAL = T.DecimalType(38, 8)
# Sum of delta_ext_price values as the daily metrics report it.
CLASS_TOTAL = T.DecimalType(28, 4)
WIDE_TOTAL = T.DecimalType(38, 4)

# Key of one order line across snapshot dates.
LINE_KEY = ["order_nbr", "line_nbr"]
# Key of one resolved snapshot row.
SNAPSHOT_KEY = ["snapshot_date", "order_nbr", "line_nbr"]

# Change classes written by the delta classification, in rule order.
NEW_LINE = "NewLine"
DELETED_LINE = "DeletedLine"
FULFILLED_COMPLETE = "FulfilledComplete"
FULFILLED_PARTIAL = "FulfilledPartial"
MODIFIED = "Modified"
# Written only by the inspection diff; the metrics count it with Modified.
STATUS_CHANGE = "StatusChange"

# Canonical spellings of the order statuses; stored text that equals one of
# these ignoring case and surrounding white space is rewritten to it.
STATUSES = ["Open", "Credit Hold", "Back Order", "Shipped", "Canceled"]
CANCELED = "Canceled"
SHIPPED = "Shipped"
CREDIT_HOLD = "Credit Hold"

# Significance threshold on the absolute extended-price change (strict >).
SIGNIFICANT_VALUE = 1000

# Column length limits of the snapshot table.
LENGTH_LIMITS = {
    "order_nbr": 20,
    "warehouse_id": 20,
    "salesperson_id": 20,
    "order_status": 20,
    "inventory_id": 30,
    "customer_id": 30,
}
# Snapshot columns that may hold null.
NULLABLE_SNAPSHOT_COLUMNS = {"requested_ship_date", "warehouse_id", "salesperson_id"}


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SNAPSHOT_FIELDS = [
    ("snapshot_date", T.DateType()),
    ("order_nbr", T.StringType()),
    ("line_nbr", T.IntegerType()),
    ("inventory_id", T.StringType()),
    ("order_qty", MONEY),
    ("open_qty", MONEY),
    ("unit_price", MONEY),
    ("ext_price", MONEY),
    ("customer_id", T.StringType()),
    ("order_date", T.DateType()),
    ("requested_ship_date", T.DateType()),
    ("warehouse_id", T.StringType()),
    ("salesperson_id", T.StringType()),
    ("order_status", T.StringType()),
    ("business_unit", T.StringType()),
]
SNAPSHOT_COLUMNS = [n for n, _ in SNAPSHOT_FIELDS]

ORDER_SNAPSHOT = _struct(
    *SNAPSHOT_FIELDS,
    ("load_id", T.LongType()),
    ("loaded_at", T.TimestampNTZType()),
)

FEED_TEXT_COLUMNS = [
    "snapshot_date", "order_nbr", "line_nbr", "inventory_id", "order_qty", "open_qty",
    "unit_price", "ext_price", "customer_id", "order_date", "requested_ship_date",
    "warehouse_id", "salesperson_id", "order_status",
]
SNAPSHOT_FEED = _struct(
    ("file_name", T.StringType()),
    ("row_num", T.IntegerType()),
    *[(c, T.StringType()) for c in FEED_TEXT_COLUMNS],
    ("landed_at", T.TimestampNTZType()),
)
# A landed snapshot row: the snapshot columns plus where it came from.
LANDED_SNAPSHOT = _struct(
    *SNAPSHOT_FIELDS,
    ("file_name", T.StringType()),
    ("landed_at", T.TimestampNTZType()),
)

SO_HEADER = _struct(
    ("order_type", T.StringType()),
    ("order_nbr", T.StringType()),
    ("customer_id", T.StringType()),
    ("status", T.StringType()),
    ("order_date", T.DateType()),
    ("request_date", T.DateType()),
    ("ship_date", T.DateType()),
    ("business_unit", T.StringType()),
    ("description", T.StringType()),
    ("created_at", T.TimestampNTZType()),
    ("last_modified_at", T.TimestampNTZType()),
)

SO_LINE = _struct(
    ("order_type", T.StringType()),
    ("order_nbr", T.StringType()),
    ("line_nbr", T.IntegerType()),
    ("inventory_id", T.StringType()),
    ("order_qty", MONEY),
    ("open_qty", MONEY),
    ("shipped_qty", MONEY),
    ("unit_price", MONEY),
    ("ext_price", MONEY),
    ("sched_ship_date", T.DateType()),
    ("ship_date", T.DateType()),
    ("salesperson_id", T.StringType()),
    ("warehouse_id", T.StringType()),
    ("line_order_date", T.DateType()),
    ("line_request_date", T.DateType()),
    ("created_at", T.TimestampNTZType()),
)

CUSTOMER_MASTER = _struct(
    ("customer_id", T.StringType()),
    ("customer_name", T.StringType()),
    ("customer_class", T.StringType()),
    ("credit_limit", MONEY),
    ("status", T.StringType()),
    ("created_at", T.TimestampNTZType()),
)

ITEM_MASTER = _struct(
    ("inventory_id", T.StringType()),
    ("description", T.StringType()),
    ("item_class", T.StringType()),
    ("uom", T.StringType()),
    ("list_price", MONEY),
    ("active", T.BooleanType()),
)

CONTROL_TOTALS = _struct(
    ("report_id", T.LongType()),
    ("report_date", T.DateType()),
    ("business_unit", T.StringType()),
    ("customer_id", T.StringType()),
    ("reported_open_total", MONEY),
    ("reported_at", T.TimestampNTZType()),
    ("source", T.StringType()),
)

TABLES = {
    "order_snapshot": ORDER_SNAPSHOT,
    "snapshot_feed": SNAPSHOT_FEED,
    "so_header": SO_HEADER,
    "so_line": SO_LINE,
    "customer_master": CUSTOMER_MASTER,
    "item_master": ITEM_MASTER,
    "control_totals": CONTROL_TOTALS,
}

DELTA = _struct(
    ("snapshot_date", T.DateType()),
    ("order_nbr", T.StringType()),
    ("line_nbr", T.IntegerType()),
    ("delta_open_qty", MONEY),
    ("delta_unit_price", MONEY),
    ("delta_ext_price", MONEY),
    ("delta_pct", PCT),
    ("delta_status_change", T.BooleanType()),
    ("is_significant", T.BooleanType()),
    ("notes", T.StringType()),
)
DELTA_COLUMNS = DELTA.fieldNames()

RUN_LOG = _struct(
    ("run_id", T.StringType()),
    ("run_start_time", T.TimestampNTZType()),
    ("run_end_time", T.TimestampNTZType()),
    ("snapshot_date", T.DateType()),
    ("prev_snapshot_date", T.DateType()),
    ("rows_inserted", T.LongType()),
    ("run_status", T.StringType()),
    ("error_message", T.StringType()),
    ("event_seq", T.IntegerType()),
)
