"""The order-book lake: date-partitioned Parquet tables under one root folder.

Layout under ``root``::

    snapshots/snapshot_date=YYYY-MM-DD/   resolved snapshot rows (one per key)
    deltas/snapshot_date=.../             classified line changes
    labels/snapshot_date=.../             snapshot rows of a date with their label
    run_log/snapshot_date=.../            run events (Running, Success, Failed)
    metrics/snapshot_date=.../            daily metrics rows
    quarantine/...                        rejected input rows with reasons
    archive/snapshot_date=.../            archived snapshot dates
    loaded/snapshot_date=.../             the order system's own rows of dates that export files restate
    file_rows/snapshot_date=.../          accepted rows of every export file's latest landing
    publications/                         run events of the append of every load day's deltas
    landings/                             every landing of an export file, with its dates

A date is replaced by writing its partition folder in ``overwrite`` mode.
That is a static overwrite: an empty result leaves the date empty rather
than keeping stale rows, and other dates are never touched.  Writes are
Spark jobs under its commit protocol, so a lost executor only retries its
tasks, and replacing a date again gives the same table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bookdiff import schemas as S

# Stored snapshot rows: snapshot columns, the load they came from and, for
# rows taken from delivered export files, the file, its landing time and row.
STORED_SNAPSHOT = T.StructType(
    S.ORDER_SNAPSHOT.fields
    + [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("landed_at", T.TimestampNTZType(), True),
        T.StructField("row_num", T.IntegerType(), True),
    ]
)
LANDINGS = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("landed_at", T.TimestampNTZType(), True),
        T.StructField("dates", T.ArrayType(T.DateType()), True),
    ]
)
PUBLICATIONS = T.StructType(
    [
        T.StructField("run_id", T.LongType(), True),
        T.StructField("load_date", T.DateType(), True),
        T.StructField("snapshot_date", T.DateType(), True),
        T.StructField("prev_snapshot_date", T.DateType(), True),
        T.StructField("run_start_time", T.TimestampNTZType(), True),
        T.StructField("run_end_time", T.TimestampNTZType(), True),
        T.StructField("rows_inserted", T.LongType(), True),
        T.StructField("run_status", T.StringType(), True),
        T.StructField("error_message", T.StringType(), True),
        T.StructField("event_seq", T.IntegerType(), True),
    ]
)
LABELLED_SNAPSHOT = T.StructType(
    [T.StructField(n, t, True) for n, t in S.SNAPSHOT_FIELDS] + [T.StructField("notes", T.StringType(), True)]
)
METRICS = T.StructType(
    [
        T.StructField("snapshot_date", T.DateType(), True),
        T.StructField("today_open_order_total", S.TOTAL, True),
        T.StructField("yesterday_open_order_total", S.TOTAL, True),
        T.StructField("diff_from_yesterday", S.TOTAL, True),
        T.StructField("deleted_total", S.CLASS_TOTAL, True),
        T.StructField("deleted_count", T.LongType(), True),
        T.StructField("modified_total", S.CLASS_TOTAL, True),
        T.StructField("modified_count", T.LongType(), True),
        T.StructField("new_order_total", S.CLASS_TOTAL, True),
        T.StructField("new_order_count", T.LongType(), True),
    ]
)


def _iso(d) -> str:
    return d.isoformat() if isinstance(d, dt.date) else str(d)


class Lake:
    """Paths and partition-level reads and writes of the lake tables."""

    SCHEMAS = {
        "snapshots": STORED_SNAPSHOT,
        "deltas": S.DELTA,
        "labels": LABELLED_SNAPSHOT,
        "run_log": S.RUN_LOG,
        "metrics": METRICS,
        "archive": STORED_SNAPSHOT,
        "loaded": STORED_SNAPSHOT,
        "file_rows": STORED_SNAPSHOT,
        "landings": LANDINGS,
        "publications": PUBLICATIONS,
    }

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def partition_path(self, table: str, d) -> str:
        return f"{self.path(table)}/snapshot_date={_iso(d)}"

    def exists(self, table: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path(table))
        return p.getFileSystem(conf).exists(p)

    def read(self, table: str) -> DataFrame:
        """Whole table (partition column included); empty when nothing was written yet."""
        schema = self.SCHEMAS[table]
        if not self.exists(table):
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(schema).option("basePath", self.path(table)).parquet(self.path(table))
        # A partitioned read puts the partition column last; keep the table's order.
        return df.select(*schema.fieldNames())

    def read_dates(self, table: str, dates) -> DataFrame:
        """Rows of the given dates; the filter prunes partitions before any file is opened."""
        dates = [d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)) for d in dates]
        return self.read(table).where(F.col("snapshot_date").isin(*[F.lit(d) for d in dates]))

    def replace_date(self, table: str, df: DataFrame, d) -> None:
        """Replace one date's partition with ``df`` (rows of that date only)."""
        cols = [f.name for f in self.SCHEMAS[table].fields if f.name != "snapshot_date"]
        df.select(*cols).write.mode("overwrite").parquet(self.partition_path(table, d))

    def append_date(self, table: str, df: DataFrame, d) -> None:
        cols = [f.name for f in self.SCHEMAS[table].fields if f.name != "snapshot_date"]
        df.select(*cols).write.mode("append").parquet(self.partition_path(table, d))

    def replace_dates(self, table: str, df: DataFrame, dealt: bool = False) -> None:
        """Replace every date present in ``df`` in one job (dynamic partition overwrite)."""
        self._write_dates(table, df, "overwrite", dealt)

    def append_dates(self, table: str, df: DataFrame, dealt: bool = False) -> None:
        """Append rows of any dates in one job."""
        self._write_dates(table, df, "append", dealt)

    def _write_dates(self, table: str, df: DataFrame, mode: str, dealt: bool) -> None:
        """Rows are rebalanced by date first: small dates get one file, large ones
        are split over tasks by their size.  ``dealt`` rows already lie that way.
        """
        rows = df.select(*[f.name for f in self.SCHEMAS[table].fields])
        (
            (rows if dealt else rows.hint("rebalance", "snapshot_date"))
            .write.mode(mode)
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("snapshot_date")
            .parquet(self.path(table))
        )

    def copy_date(self, source: str, target: str, d) -> None:
        """Replace one date of ``target`` by that of ``source``, file by file, without a shuffle."""
        columns = T.StructType([f for f in self.SCHEMAS[source].fields if f.name != "snapshot_date"])
        self.replace_date(target, self.spark.read.schema(columns).parquet(self.partition_path(source, d)), d)

    def clear_date(self, table: str, d) -> None:
        """Empty one date's partition (an overwrite with no rows)."""
        self.replace_date(table, self.spark.createDataFrame([], self.SCHEMAS[table]), d)

    def dates_with_rows(self, table: str) -> list[dt.date]:
        """Dates holding at least one row.

        Only the partition values are read (no data pages), and the result
        has one entry per date, so collecting it is bounded by the history.
        """
        rows = self.read(table).select("snapshot_date").distinct().collect()
        return sorted(r[0] for r in rows)

    def files(self, table: str, dates) -> set[tuple[dt.date, str]]:
        """The files that hold the rows of ``dates``, each with its date; no data pages are read."""
        rows = self.read_dates(table, dates).select("snapshot_date", F.input_file_name())
        return {tuple(r) for r in rows.distinct().collect()}
