"""The snapshot history stored in buckets of lines, so that dates are compared without a shuffle.

All rows of a line are in one bucket. Comparing dates needs each line's rows
together and nothing else, so Spark reads each bucket as one task's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bookdiff import schemas as S
from bookdiff.operators import snapshots as snap


ROWS_PER_BUCKET = 1_000_000
FEWEST_BUCKETS = 8


def store_by_line(raw: DataFrame, table: str, buckets: int | None = None) -> None:
    """Store the resolved history as the catalog table ``table``, replacing it.

    A bucket is read by one task, so by default their number grows with the rows.
    """
    buckets = buckets or max(FEWEST_BUCKETS, -(-raw.count() // ROWS_PER_BUCKET))
    rows = snap.resolved_snapshot(raw).repartition(buckets, *S.LINE_KEY)
    rows.write.mode("overwrite").bucketBy(buckets, *S.LINE_KEY).sortBy(*S.LINE_KEY, "snapshot_date").saveAsTable(table)


def read_by_line(spark: SparkSession, table: str) -> DataFrame:
    """The stored rows; every operator on snapshot rows takes them."""
    return spark.table(table)
