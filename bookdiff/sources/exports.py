"""Read delivered snapshot export files (CSV) into the feed shape.

Every column is read as text with an explicit schema; nothing is inferred.
The file's name and modification time come from the file source's
``_metadata`` column, standing for the file name and landing time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bookdiff import schemas as S


def read_export_csv(spark: SparkSession, path: str, mapping: dict[str, str] | None = None) -> DataFrame:
    """Read export CSV files with a header row into ``schemas.SNAPSHOT_FEED`` columns.

    ``mapping`` renames the files' headings to snapshot column names (for exports
    that use other ones).  Columns are found by their heading, in any order; other
    columns are ignored and missing ones null.  All files of one call must have the
    same headings in the same order, else reading them fails.  ``row_num`` counts a
    file's rows from the top.
    """
    mapping = mapping or {}
    headings = spark.read.option("header", True).csv(path).columns
    schema = T.StructType([T.StructField(h, T.StringType(), True) for h in headings])
    df = spark.read.schema(schema).options(header=True, enforceSchema=False).csv(path)
    columns = {mapping.get(h.strip(), h.strip()): F.col(f"`{h}`") for h in headings}
    placed = df.select(
        *[columns.get(c, F.lit(None).cast("string")).alias(c) for c in S.FEED_TEXT_COLUMNS],
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
    )
    top_down = Window.partitionBy("_path").orderBy("_block", "_id")
    return placed.select(
        "file_name", F.row_number().over(top_down).alias("row_num"), *S.FEED_TEXT_COLUMNS, "landed_at"
    )
