"""The snapshot history stored for fast lookups by customer, item or status.

The rows are stored twice, as an index would be: sorted by customer and sorted by item,
in small row groups. Parquet keeps the smallest and largest value of every row group and
page, so a lookup skips all others. A directory lists the values that can be looked up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookdiff import schemas as S
from bookdiff.functions.expressions import canonical_status, strip_text
from bookdiff.operators import snapshots as snap

LOOKUP_COLUMNS = ["customer_id", "inventory_id", "order_status"]
SORTED_BY = ["customer_id", "inventory_id"]
ROW_GROUP_BYTES = 16 << 20


def store_for_lookup(raw: DataFrame, path: str, row_group_bytes: int = ROW_GROUP_BYTES) -> None:
    """Store the resolved history and its directory under ``path``, replacing an earlier store."""
    history = snap.resolved_snapshot(raw)
    # Sorting reads its input twice, first for the distribution of the values.  So the latest loads are found
    # and stored once, unsorted, where the last sorted copy goes in the end.
    path_of = {column: f"{path}/by_{column}" for column in SORTED_BY}
    unsorted = path_of[SORTED_BY[-1]]
    history.write.mode("overwrite").parquet(unsorted)
    rows = raw.sparkSession.read.schema(history.schema).parquet(unsorted)
    for column in SORTED_BY:
        # The line key splits a value with very many rows over several files.
        order = [column, "order_nbr", "line_nbr", "snapshot_date"]
        (
            rows.repartitionByRange(*order)
            .sortWithinPartitions(*order)
            .write.mode("overwrite")
            .option("parquet.block.size", row_group_bytes)
            .parquet(path_of[column])
        )
        # Each copy is made from the one before.
        rows = raw.sparkSession.read.schema(history.schema).parquet(path_of[column])
    value_directory(rows).write.mode("overwrite").parquet(f"{path}/directory")


def value_directory(rows: DataFrame) -> DataFrame:
    """Every value of the lookup columns with its rows, lines and dates."""
    dates = [F.count("*").alias("n"), F.min("snapshot_date").alias("a"), F.max("snapshot_date").alias("b")]
    per_line = rows.groupBy(*S.LINE_KEY, *LOOKUP_COLUMNS).agg(*dates)
    values = F.array(*[F.struct(F.lit(c).alias("lookup_column"), F.col(c).alias("value")) for c in LOOKUP_COLUMNS])
    keyed = per_line.select(*S.LINE_KEY, "n", "a", "b", F.inline(values))
    per_value = keyed.groupBy(*S.LINE_KEY, "lookup_column", "value").agg(F.sum("n").alias("n"), F.min("a").alias("a"), F.max("b").alias("b"))
    return per_value.groupBy("lookup_column", "value").agg(
        F.sum("n").alias("snapshot_rows"), F.count("*").alias("lines"), F.min("a").alias("first_date"), F.max("b").alias("last_date")
    )


def directory(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/directory")


def look_up(spark: SparkSession, path: str, customer_id=None, status=None, inventory_id=None) -> DataFrame:
    """Stored rows of a customer, item and status (this one ignoring case and spaces), in the snapshot's columns."""
    by = "inventory_id" if inventory_id is not None and customer_id is None else "customer_id"
    rows = spark.read.parquet(f"{path}/by_{by}")
    for column, value in (("customer_id", customer_id), ("inventory_id", inventory_id)):
        if value is not None:
            rows = rows.where(F.col(column) == F.lit(value))
    if status is not None:
        # Stored statuses are canonical, so a known one is compared as it is, which the files can be searched by.
        wanted = spark.range(1).select(canonical_status(F.lit(status))).first()[0]
        rows = rows.where(F.col("order_status") == wanted if wanted in S.STATUSES else F.lower("order_status") == F.lower(strip_text(F.lit(status))))
    return rows
