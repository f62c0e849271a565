"""Read the input tables of the order book with their explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bookdiff import schemas as S


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table; the schema is fixed, never inferred."""
    return spark.read.schema(S.TABLES[name]).parquet(table_path(tables_dir, name))
