"""Session helpers: the shared checkpoint folder and cutting a plan's lineage."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from wardline.session import checkpoint_dir, cut_lineage


def test_cut_lineage_keeps_the_rows_and_stores_them_in_the_checkpoint_folder(spark):
    folder = checkpoint_dir(spark)
    rows = spark.range(0, 1000).select((F.col("id") % 7).alias("k"), F.col("id"))
    before = sorted(tuple(r) for r in rows.collect())
    cut = cut_lineage(rows.filter(F.col("k") != 3))
    assert sorted(tuple(r) for r in cut.collect()) == [r for r in before if r[0] != 3]
    plan = cut._jdf.queryExecution().executedPlan().toString()
    assert "Range" not in plan and "Filter" not in plan
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    stored = [f for _, _, files in os.walk(local) for f in files if f.startswith("part-")]
    assert stored


def test_checkpoint_folder_is_read_from_the_session(spark):
    assert checkpoint_dir(spark) == spark.conf.get("spark.checkpoint.dir")
