"""Filtered reads give the same rows as filtering the whole result."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bookdiff.plans import book, runs
from tests.compare import rows_of


@pytest.mark.parametrize("name", ["customer_id", "inventory_id", "status"])
def test_lookup_by_each_filter(spark, data_dir, name):
    tables = f"{data_dir}/odd"
    column = "order_status" if name == "status" else name
    whole = book.resolved_snapshot(spark, tables)
    value = whole.groupBy(column).count().orderBy(F.desc("count"), column).first()[0]
    asked = f" {value.upper()} " if name == "status" else value
    found = rows_of(book.snapshot_lookup(spark, tables, **{name: asked}).collect())
    assert found and found == rows_of(whole.where(F.col(column) == value).collect())


def test_export_of_a_range_of_dates(spark, data_dir, tmp_path):
    tables = f"{data_dir}/sf0.001"
    first, last = dt.date(2026, 2, 2), dt.date(2026, 2, 4)
    found = rows_of(runs.delta_csv_export(spark, tables, first, last, str(tmp_path)).collect())
    whole = book.delta_history(spark, tables).where(F.col("snapshot_date").between(F.lit(first), F.lit(last)))
    assert found and found == rows_of(whole.collect())
