"""Repeated keys: how many rows and versions they have, and what finding them costs."""

from __future__ import annotations

from pyspark.sql import functions as F

from wardline.operators.quality import duplicate_keys
from wardline.plans import checks


def test_versions_of_repeated_keys_differ_in_any_column(spark):
    # Rows made up for the test: copies, a NULL beside an empty text, swapped values and keys that are NULL.
    rows = spark.createDataFrame([
        (1, "a", None, 0.0), (1, "a", None, -0.0), (2, None, "", 1.0), (2, "", None, 1.0), (2, None, None, 1.0),
        (3, "a", "b", None), (3, "b", "a", None), (3, "b", "a", None), (4, "a", "b", 1.0),
        (None, "a", "a", 1.0), (None, "a", "a", 1.0),
    ], "k long, a string, b string, x double")
    found = duplicate_keys(rows, ["k"], {"with_b": F.col("b").isNotNull()})
    assert found.columns == ["k", "rows", "distinct_versions", "with_b"]
    assert {tuple(r) for r in found.collect()} == {(1, 2, 1, 0), (2, 3, 3, 1), (3, 3, 2, 3)}


def test_repeated_keys_are_found_in_one_scan_without_shuffling_whole_rows(spark, small_root):
    plan = checks.duplicate_followup_encounters(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Join" not in plan
    assert not [line for line in plan.splitlines() if "Exchange" in line and "clinical_notes" in line]
