"""Checks of the open book against outside figures: reported totals and credit limits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookdiff import schemas as S
from bookdiff.functions.expressions import open_value, total_difference
from bookdiff.operators import snapshots as snap
from bookdiff.operators.metrics import latest_reports

REPORT = ["report_date", "business_unit", "customer_id"]
# Ways in which the reporting side may count: name, value of a line, and whether canceled lines count.
RULES = [
    ("as_computed", "computed", True),
    ("without_canceled", "computed", False),
    ("stored_values", "stored", True),
    ("stored_without_canceled", "stored", False),
]


def control_total_causes(raw: DataFrame, control: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Why reported open totals differ from the computed ones.

    For each difference beyond the tolerance: the counting rule that comes nearest to
    the reported total, what remains under it and, if that is beyond the tolerance,
    the single lines that would account for it, left out or counted twice.
    """
    limit = F.lit(tolerance).cast("decimal(38,8)")
    counts = {name: F.lit(True) if canceled else F.col("order_status") != S.CANCELED for name, _, canceled in RULES}
    values = {"computed": open_value(), "stored": F.col("ext_price")}
    resolved = snap.resolved_snapshot(raw).withColumnRenamed("snapshot_date", "report_date")
    # A report's lines are brought together once, both to add them up and to search them.
    lines = resolved.select(*REPORT, *S.LINE_KEY, "order_status", "open_qty", "unit_price", "ext_price").repartition(*REPORT)
    of_report = Window.partitionBy(*REPORT)
    totals = [
        F.coalesce(F.sum(F.when(counts[name], values[value])).over(of_report), F.lit(0)).cast(S.TOTAL).alias(name)
        for name, value, _ in RULES
    ]
    reported = latest_reports(control).withColumn("reported_total", F.col("reported_total").cast(S.TOTAL))
    off = (
        lines.select("*", *totals)
        .join(reported, REPORT)
        .where(F.abs(total_difference(F.col("as_computed"), F.col("reported_total"))) > limit)
    )
    # Structs compare by distance first, then by the rules' order.
    remaining = [total_difference(F.col(name), F.col("reported_total")) for name, _, _ in RULES]
    nearest = F.least(
        *[F.struct(F.abs(r).alias("distance"), F.lit(i).alias("at"), F.lit(name).alias("rule"), r.alias("remaining"))
          for i, (r, (name, _, _)) in enumerate(zip(remaining, RULES))]
    )
    causes = off.select("*", nearest.alias("nearest")).select(
        *lines.columns, "nearest.rule", "nearest.remaining", (F.col("nearest.distance") <= limit).alias("explained")
    )

    value, counted = F.lit(None), F.lit(None)
    for name, column, _ in RULES:
        value = F.when(F.col("rule") == name, values[column].cast(S.TOTAL)).otherwise(value)
        counted = F.when(F.col("rule") == name, counts[name]).otherwise(counted)
    accounts = F.abs(total_difference(F.abs(value), F.abs("remaining"))) <= limit
    # Lines that are no suspects give null, which the list leaves out.
    suspect = F.when(~F.col("explained") & counted & accounts, F.concat_ws("/", *S.LINE_KEY))
    return causes.groupBy(*REPORT, "rule", "remaining", "explained").agg(
        F.array_sort(F.collect_list(suspect)).alias("suspect_lines")
    )


def credit_limit_check(raw: DataFrame, customers: DataFrame) -> DataFrame:
    """Each customer's open orders per date beside the credit limit.

    ``finding`` is ``not_held`` if they exceed the limit and no line is on hold,
    ``held_within_limit`` if lines are on hold although they don't, else null.
    """
    rows = snap.resolved_snapshot(raw).where(~F.col("order_status").isin(S.SHIPPED, S.CANCELED))
    held = F.col("order_status") == S.CREDIT_HOLD
    totals = rows.groupBy("snapshot_date", "customer_id").agg(
        F.sum(open_value()).cast(S.TOTAL).alias("open_value"),
        F.coalesce(F.sum(F.when(held, open_value())), F.lit(0)).cast(S.TOTAL).alias("held_value"),
        F.bool_or(held).alias("held"),
    )
    over = F.col("open_value") > F.col("credit_limit")
    finding = F.when(over & ~F.col("held"), "not_held").when(~over & F.col("held"), "held_within_limit")
    return totals.join(customers.select("customer_id", "credit_limit"), "customer_id", "left").select(
        "snapshot_date", "customer_id", "open_value", "held_value", "credit_limit", finding.alias("finding")
    )
