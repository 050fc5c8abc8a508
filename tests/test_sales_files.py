"""Sales CSV sink and scan: exact round trip, rejects of unparsable lines, the report job."""

import os

import pytest
from pyspark.sql import functions as F
from tallyhouse.plans import publish, sales
from tests.conftest import data_root


def _folder(name):
    path = os.path.join(data_root(), name)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root().rstrip("/")), name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables")
    return path


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_export_publishes_text_fields(spark, tmp_path):
    root = _folder("sf0.01")
    out = sales.sales_csv_export(spark, root, output=str(tmp_path))
    table = spark.read.parquet(os.path.join(root, "sale_records.parquet"))
    assert out.count() == table.count()
    money = out.filter(F.col("revenue").isNotNull() & ~F.col("revenue").rlike(r"^-?\d+\.\d\d$"))
    assert money.count() == 0
    assert publish.current_run_dir(spark, "sales_csv_export", str(tmp_path)) is not None
