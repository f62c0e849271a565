"""Small helpers shared by the training-data operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookdiff.session import checkpoint_root


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def cut(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the cluster's shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def held_out(id_column: str) -> Column:
    """True for the fifth of all ids that no model may learn from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 5 == 0, F.lit(False))


def bounded_fraction(rows: int, bound: int) -> float:
    """The share of ``rows`` to sample so that about ``bound`` of them are left."""
    return min(1.0, bound / rows) if rows else 1.0


def sampled(id_column: str, fraction: float) -> Column:
    """A repeatable sample: the same ids at any partitioning."""
    return F.pmod(F.xxhash64(F.col(id_column), F.lit("sample")), F.lit(1_000_000)) < int(fraction * 1_000_000)


def stored(df: DataFrame) -> DataFrame:
    """The same rows, written to the shared checkpoint folder.

    Unlike after ``cut``, Spark knows the table's size, so joins broadcast it if it is small enough.
    """
    path = f"{checkpoint_root(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
