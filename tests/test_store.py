"""Stored tables: several independent tables written side by side."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wardline.sources import store


def test_store_tables_writes_each_table_as_a_new_version(spark, warehouse):
    frames = {f"t{i}": spark.range(0, 100 * (i + 1)).withColumnRenamed("id", "patient_id")
              for i in range(6)}
    first = store.store_tables(frames, f"{warehouse}/staging", parallel=3)
    assert set(first) == set(frames)
    for name, path in first.items():
        assert path == store.version_path(f"{warehouse}/staging/{name}", 1)
        assert spark.read.parquet(path).count() == frames[name].count()
    again = store.store_tables(frames, f"{warehouse}/staging", parallel=3)
    assert all(path.endswith(store.version_path("", 2)) for path in again.values())


def test_store_tables_passes_a_failed_table_on_to_the_caller(spark, warehouse):
    good = spark.range(0, 10).withColumnRenamed("id", "patient_id")
    bad = spark.range(0, 10).select(F.assert_true(F.col("id") < 5).alias("patient_id"))
    with pytest.raises(Exception):
        store.store_tables({"good": good, "bad": bad}, f"{warehouse}/staging")
    assert not store.is_committed(spark, f"{warehouse}/staging/bad", 1)
