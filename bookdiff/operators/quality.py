"""Data-quality checks on stored snapshot rows.

Parquet enforces no keys, NOT NULL or length limits, so the snapshot
table's constraints become reports: rows that break a rule, keys stored more
than once, loads that arrived late, and extended prices that disagree with
quantity times price.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookdiff import schemas as S
from bookdiff.functions.expressions import canonical_status, open_value, strip_text
from bookdiff.operators import snapshots as snap

REQUIRED_SNAPSHOT_COLUMNS = [
    "snapshot_date", "order_nbr", "line_nbr", "inventory_id", "order_qty", "open_qty", "unit_price",
    "ext_price", "customer_id", "order_date", "order_status",
]


def rule_violations(columns_required: list[str], limits: dict[str, int]):
    """Array expression of the broken rules of a row: ``null:<col>``, ``length:<col>``."""
    checks = [F.when(F.col(c).isNull(), F.lit(f"null:{c}")) for c in columns_required]
    checks += [F.when(F.length(F.col(c)) > n, F.lit(f"length:{c}")) for c, n in limits.items()]
    return F.array_compact(F.array(*checks))


def snapshot_validation(raw: DataFrame) -> DataFrame:
    """Every (stored row, broken rule) with its key and load, counting identical rows."""
    broken = raw.select(
        *S.SNAPSHOT_KEY,
        "load_id",
        F.explode(rule_violations(REQUIRED_SNAPSHOT_COLUMNS, S.LENGTH_LIMITS)).alias("rule"),
    )
    return broken.groupBy(*S.SNAPSHOT_KEY, "load_id", "rule").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))


def duplicate_keys(raw: DataFrame) -> DataFrame:
    """Snapshot keys stored more than once, and whether their copies disagree.

    The copies disagree exactly when the smallest and largest row (as a struct of all
    compared columns) differ, so one aggregation by key is enough.
    """
    row = F.struct(*[c for c in S.SNAPSHOT_COLUMNS if c not in S.SNAPSHOT_KEY])
    per_key = raw.groupBy(*S.SNAPSHOT_KEY).agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.size(F.collect_set("load_id")).cast("bigint").alias("load_count"),
        (~F.min(row).eqNullSafe(F.max(row))).alias("conflicting"),
    )
    return per_key.where(F.col("row_count") > 1)


def late_load_summary(raw: DataFrame) -> DataFrame:
    """Per date: keys on time, keys added only by late loads, and keys restated late."""
    compared = [c for c in S.SNAPSHOT_COLUMNS if c not in S.SNAPSHOT_KEY]
    rows = raw.withColumn("order_status", canonical_status("order_status"))
    load_day = F.to_date("loaded_at")
    on_time = load_day == F.col("snapshot_date")
    late = load_day > F.col("snapshot_date")
    values = F.struct(*compared)
    order = F.struct("loaded_at", "load_id")
    per_key = rows.groupBy(*S.SNAPSHOT_KEY).agg(
        F.bool_or(on_time).alias("_on_time"),
        F.bool_and(late).alias("_all_late"),
        F.max_by(values, order).alias("_resolved"),
        F.max_by(F.to_date("loaded_at"), order).alias("_resolved_day"),
        F.max_by(F.when(on_time, values), F.when(on_time, order)).alias("_last_on_time"),
    )
    restated = (
        F.col("_on_time")
        & (F.col("_resolved_day") > F.col("snapshot_date"))
        & ~F.col("_resolved").eqNullSafe(F.col("_last_on_time"))
    )
    keys = per_key.groupBy("snapshot_date").agg(
        F.count_if("_on_time").cast("bigint").alias("on_time_keys"),
        F.count_if(~F.col("_on_time") & F.col("_all_late")).cast("bigint").alias("added_later"),
        F.count_if(restated).cast("bigint").alias("restated"),
    )
    loads = raw.groupBy("snapshot_date").agg(
        F.count_distinct("load_id").cast("bigint").alias("loads"), F.max("loaded_at").alias("last_loaded_at")
    )
    return keys.join(loads, "snapshot_date", "inner").select(
        "snapshot_date", "on_time_keys", "added_later", "restated", "loads", "last_loaded_at"
    )


def ext_price_mismatches(raw: DataFrame) -> DataFrame:
    """Resolved rows whose ext_price differs from open_qty * unit_price at 4 places."""
    rows = snap.resolved_snapshot(raw)
    expected = open_value().try_cast(S.MONEY)
    return (
        rows.select(*S.SNAPSHOT_KEY, "ext_price", expected.alias("expected_ext"))
        .where(F.col("ext_price") != F.col("expected_ext"))
        .withColumn("difference", (F.col("ext_price") - F.col("expected_ext")).cast(S.MONEY))
    )


def snapshot_lookup(raw: DataFrame, customer_id=None, status=None, inventory_id=None) -> DataFrame:
    """Resolved history filtered by customer, status (ignoring case and spaces) or item.

    A later load can restate a row out of the filter, so all loads of every key with a
    matching row are resolved, and no others.
    """
    wanted = F.lit(True)
    if customer_id is not None:
        wanted &= F.col("customer_id") == F.lit(customer_id)
    if inventory_id is not None:
        wanted &= F.col("inventory_id") == F.lit(inventory_id)
    if status is not None:
        wanted &= F.lower(canonical_status("order_status")) == F.lower(strip_text(F.lit(status)))
    if (customer_id, status, inventory_id) != (None, None, None):
        raw = raw.join(raw.where(wanted).select(*S.SNAPSHOT_KEY), S.SNAPSHOT_KEY, "left_semi")
    return snap.resolved_snapshot(raw).where(wanted)


def unmatched_references(
    raw: DataFrame, headers: DataFrame, lines: DataFrame, customers: DataFrame, items: DataFrame
) -> DataFrame:
    """Customer and item ids used by snapshots or live orders but missing from the masters.

    The resolved snapshot is computed once and yields both its customer and
    its item id per row; every source is reduced to one row per
    (kind, id, source) by partial aggregation before a single anti join
    against both masters.
    """
    resolved = snap.resolved_snapshot(raw)

    def ref(kind, col):
        return F.struct(F.lit(kind).alias("kind"), F.col(col).alias("ref_id"))

    used = (
        resolved.select(F.inline(F.array(ref("customer", "customer_id"), ref("item", "inventory_id"))), F.lit("order_snapshot").alias("source"))
        .unionByName(headers.select(F.inline(F.array(ref("customer", "customer_id"))), F.lit("so_header").alias("source")))
        .unionByName(lines.select(F.inline(F.array(ref("item", "inventory_id"))), F.lit("so_line").alias("source")))
        .groupBy("kind", "ref_id", "source")
        .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
    )
    known = customers.select(F.lit("customer").alias("kind"), F.col("customer_id").alias("ref_id")).unionByName(
        items.select(F.lit("item").alias("kind"), F.col("inventory_id").alias("ref_id"))
    )
    return (
        used.join(known, ["kind", "ref_id"], "left_anti")
        .where(F.col("ref_id").isNotNull())
        .select("kind", "ref_id", "source", "row_count")
    )


def conform_schema(df: DataFrame, schema, required: list[str], limits: dict[str, int] | None = None) -> DataFrame:
    """Cast columns to ``schema`` and list, per row, the rules the values break.

    Each column is cast with ``try_cast``: a value that does not fit its type
    (text that is no number, a decimal beyond its precision) becomes null
    with reason ``type:<column>``; a column missing from ``df`` is null.
    ``required`` columns that end up null add ``null:<column>``; ``limits``
    add ``length:<column>``.  Output: the schema's columns plus ``reasons``.
    """
    limits = dict(limits or {})
    have = set(df.columns)
    source = df.select(*[F.col(f.name) if f.name in have else F.lit(None).alias(f.name) for f in schema.fields])
    checks = []
    for f in schema.fields:
        src = F.col(f.name)
        cast = src.try_cast(f.dataType)
        if f.name in have:
            checks.append(F.when(src.isNotNull() & cast.isNull(), F.lit(f"type:{f.name}")))
        if f.name in required:
            checks.append(F.when(cast.isNull(), F.lit(f"null:{f.name}")))
        if f.name in limits:
            checks.append(F.when(F.length(cast.cast("string")) > limits[f.name], F.lit(f"length:{f.name}")))
    return source.select(
        *[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields],
        F.array_compact(F.array(*checks)).alias("reasons"),
    )
