"""Unusual dates, judged against the same weekday of the weeks before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookdiff import schemas as S
from bookdiff.functions.expressions import open_value
from bookdiff.operators.changes import history_pairs_with_deltas

# Makes the median absolute deviation comparable with a standard deviation.
TO_DEVIATION = 1.4826


def weekday_anomalies(raw: DataFrame, days: int = 56, least_values: int = 4, spreads: float = 3.5) -> DataFrame:
    """The order book and movement of each business unit per date, against earlier dates of that weekday.

    ``expected`` is their median and ``spread`` their scaled median deviation, which a few
    odd dates don't move. Values further than ``spreads`` of it are flagged.
    """
    pairs = history_pairs_with_deltas(raw, ["business_unit"])
    unit = F.coalesce("cur_business_unit", "prev_business_unit").alias("business_unit")
    here = F.col("cur_present")
    daily = pairs.groupBy("snapshot_date", unit).agg(
        F.count_if(here).cast("double").alias("line_count"),
        F.coalesce(F.sum(F.when(here, open_value("cur_open_qty", "cur_unit_price"))), F.lit(0)).cast("double").alias("open_total"),
        F.count_if(F.col("notes") == S.NEW_LINE).cast("double").alias("new_lines"),
        F.count_if(F.col("notes") == S.DELETED_LINE).cast("double").alias("deleted_lines"),
    )
    # One row per business day and unit; a unit without lines on a date counts as zero.
    dates = sorted(r[0] for r in raw.select("snapshot_date").distinct().collect())
    every_date = F.explode(F.array(*[F.lit(d) for d in dates]).cast("array<date>")).alias("snapshot_date")
    grid = raw.select("business_unit").distinct().select("business_unit", every_date)
    measures = ["line_count", "open_total", "new_lines", "deleted_lines"]
    values = F.array(*[F.struct(F.lit(m).alias("measure"), F.coalesce(m, F.lit(0.0)).alias("value")) for m in measures])
    rows = grid.join(daily, ["snapshot_date", "business_unit"], "left").select("snapshot_date", "business_unit", F.inline(values))
    # Nothing can be new or deleted on the first date.
    first = F.lit(dates[0] if dates else None).cast("date")
    rows = rows.where((F.col("snapshot_date") != first) | F.col("measure").isin("line_count", "open_total"))

    day = F.datediff("snapshot_date", F.lit("1970-01-01").cast("date"))
    earlier = Window.partitionBy("business_unit", "measure", F.dayofweek("snapshot_date")).orderBy(day).rangeBetween(-days, -1)
    rows = rows.withColumn("baseline", F.collect_list("value").over(earlier))
    rows = rows.withColumn("expected", F.when(F.size("baseline") >= least_values, _median(F.col("baseline"))))
    deviations = F.transform("baseline", lambda v: F.abs(v - F.col("expected")))
    rows = rows.withColumn("spread", F.when(F.col("expected").isNotNull(), TO_DEVIATION * _median(deviations)))
    flagged = F.abs(F.col("value") - F.col("expected")) > spreads * F.col("spread")
    return rows.select(
        "snapshot_date", "business_unit", "measure", "value", "expected", "spread", F.coalesce(flagged, F.lit(False)).alias("flagged")
    )


def _median(values: Column) -> Column:
    ordered, size = F.array_sort(values), F.size(values)
    low, high = F.floor((size - 1) / 2).cast("int"), F.floor(size / 2).cast("int")
    return (F.get(ordered, low) + F.get(ordered, high)) / 2
