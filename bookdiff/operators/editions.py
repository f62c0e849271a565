"""What was known of a snapshot date by the end of a load day.

A date's rows arrive on its first load day, and late batches restate them on
later ones.  An edition is a snapshot date as it stood at the end of one of its
load days, compared with the latest earlier date that had rows by then.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookdiff import schemas as S
from bookdiff.operators import changes, metrics
from bookdiff.operators import snapshots as snap


# Snapshot rows that a task compares; it sorts each of them twice, in memory.
ROWS_PER_TASK = 200_000


class Edition(NamedTuple):
    load_date: dt.date
    snapshot_date: dt.date
    prev_date: dt.date | None


def editions(raw: DataFrame) -> list[Edition]:
    """Every date on each of its load days, in the order in which they were loaded.

    Read back to Spark's driver: one entry per date and load day, so it is bounded
    by the length of the history.
    """
    days = raw.select(F.to_date("loaded_at"), "snapshot_date").distinct().collect()
    first: dict[dt.date, dt.date] = {}
    for loaded, d in sorted(tuple(r) for r in days):
        first.setdefault(d, loaded)
    return [
        Edition(loaded, d, max((p for p in first if p < d and first[p] <= loaded), default=None))
        for loaded, d in sorted(tuple(r) for r in days)
    ]


def first_editions(every: list[Edition]) -> list[Edition]:
    """Each date on its first load day."""
    first: dict[dt.date, Edition] = {}
    for edition in every:
        first.setdefault(edition.snapshot_date, edition)
    return list(first.values())


def edition_pairs(raw: DataFrame, wanted: list[Edition]) -> DataFrame:
    """Each line of every edition beside its state on the previous date, as known then.

    ``wanted`` holds one edition per snapshot date.  The columns are those of
    :func:`bookdiff.operators.snapshots.pair_lines`.  A row is read for its own date
    and for the next one, whatever the number of editions.
    """
    columns = changes.PAIR_COLUMNS
    table = _edition_table(raw.sparkSession, wanted)
    sides = table.select(
        F.col("snapshot_date").alias("edition"), "prev_date", "load_date",
        F.inline(F.array(
            F.struct(F.col("snapshot_date").alias("snapshot_date"), F.lit(True).alias("own")),
            F.struct(F.col("prev_date").alias("snapshot_date"), F.lit(False).alias("own")),
        )),
    )
    dates = [F.lit(d) for d in {e.snapshot_date for e in wanted} | {e.prev_date for e in wanted if e.prev_date}]
    raw = raw.where(F.col("snapshot_date").isin(*dates)).select("snapshot_date", *S.LINE_KEY, "loaded_at", "load_id", *columns)
    # Rows are shuffled before they are doubled, over as many tasks as keep each one small.
    tasks = max(raw.sparkSession.sparkContext.defaultParallelism, -(-raw.count() // ROWS_PER_TASK))
    rows = (
        snap.with_canonical_status(raw.repartition(tasks, *S.LINE_KEY))
        # Two rows per edition.
        .join(F.broadcast(sides), "snapshot_date")
        .where(F.to_date("loaded_at") <= F.col("load_date"))
    )
    values, load = F.struct(*columns), F.struct("loaded_at", "load_id")
    lines = rows.groupBy("edition", "prev_date", *S.LINE_KEY).agg(
        F.max_by(values, F.when(F.col("own"), load)).alias("cur"),
        F.max_by(values, F.when(~F.col("own"), load)).alias("prev"),
    )
    return lines.select(
        *S.LINE_KEY, F.col("edition").alias("snapshot_date"), "prev_date",
        *[F.col(side).isNotNull().alias(f"{side}_present") for side in ("cur", "prev")],
        *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in ("cur", "prev") for c in columns],
    )


def _edition_table(spark: SparkSession, wanted: list[Edition]) -> DataFrame:
    return spark.createDataFrame(wanted, "load_date date, snapshot_date date, prev_date date")


def edition_deltas(raw: DataFrame, wanted: list[Edition]) -> DataFrame:
    """The classified changes of every edition that has a previous date."""
    return changes.classify(edition_pairs(raw, [e for e in wanted if e.prev_date]))


# Figures of the daily metrics, and their names in the comparison.
RESTATED = {
    "today_open_order_total": "open_total",
    "deleted_total": "deleted_total",
    "modified_total": "modified_total",
    "new_order_total": "new_total",
}


def metrics_restatement(raw: DataFrame) -> DataFrame:
    """The daily metrics as first published beside the final ones, with a flag where they differ.

    A date is published at the end of its first load day, so rows that came later,
    of the date or of the one before it, only count in the final figures.
    """
    wanted = first_editions(editions(raw))
    published = metrics.daily_from_pairs(changes.with_deltas(edition_pairs(raw, wanted)))
    published = published.select("snapshot_date", *[F.col(c).alias(f"published_{n}") for c, n in RESTATED.items()])
    final = metrics.daily_metrics(raw)
    final = final.select("snapshot_date", *[F.col(c).alias(f"final_{n}") for c, n in RESTATED.items()])
    days = _edition_table(raw.sparkSession, wanted).select("snapshot_date", F.col("load_date").alias("published_on"))
    differs = [~F.col(f"published_{n}").eqNullSafe(F.col(f"final_{n}")) for n in RESTATED.values()]
    return days.join(published, "snapshot_date").join(final, "snapshot_date").select(
        "snapshot_date", "published_on",
        *[f"{when}_{n}" for n in RESTATED.values() for when in ("published", "final")],
        (differs[0] | differs[1] | differs[2] | differs[3]).alias("restated"),
    )
