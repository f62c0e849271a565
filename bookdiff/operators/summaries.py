"""Small daily summaries of line changes that answer any range of dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookdiff import schemas as S
from bookdiff.functions.expressions import month_start, week_start

# Sketch sizes: errors of about 0.8 percent for distinct orders and 0.5 percent for ranks.
ORDER_BITS = 14
VALUE_SIZE = 800
# Money has four decimal places; sketches hold whole numbers.
UNITS = 10_000


def daily_change_summaries(delta: DataFrame) -> DataFrame:
    """Per date and change class: the number of changed lines, and sketches of their orders and value changes."""
    size = F.abs(F.col("delta_ext_price") * UNITS).cast("bigint")
    return delta.groupBy("snapshot_date", "notes").agg(
        F.count("*").alias("changed_lines"),
        F.hll_sketch_agg("order_nbr", ORDER_BITS).alias("orders"),
        F.kll_sketch_agg_bigint(size, VALUE_SIZE).alias("changes"),
    )


def period_change_profile(summaries: DataFrame) -> DataFrame:
    """Changed lines and orders, and the typical size of a change, per week, month and overall.

    Works on the summaries alone. An order that changed on several dates of a period
    counts once. The number of orders and the quantiles are approximate.
    """
    periods = F.array(
        F.struct(F.lit("week").alias("period"), week_start("snapshot_date").alias("start")),
        F.struct(F.lit("month").alias("period"), month_start("snapshot_date").alias("start")),
        F.struct(F.lit("all").alias("period"), F.lit(None).cast("date").alias("start")),
    )
    merged = (
        summaries.select("*", F.inline(periods))
        .groupBy("period", "start", "notes")
        .agg(
            F.sum("changed_lines").alias("changed_lines"),
            F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("changed_orders"),
            F.kll_merge_agg_bigint("changes", VALUE_SIZE).alias("changes"),
        )
    )
    # The whole history starts on its first date, whichever class changed on it.
    first = summaries.agg(F.min("snapshot_date")).first()[0]

    def quantile(share: float) -> Column:
        return (F.kll_sketch_get_quantile_bigint("changes", F.lit(share)) / F.lit(UNITS).cast("decimal(5,0)")).cast(S.MONEY)

    return merged.select(
        "period",
        F.coalesce("start", F.lit(first).cast("date")).alias("start"),
        "notes",
        "changed_lines",
        "changed_orders",
        quantile(0.5).alias("p50_change"),
        quantile(0.9).alias("p90_change"),
    )
