"""The staging cycle: one stored layer that is loaded, refreshed and read by marts and exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from wardline.plans import cycle
from wardline.sources import store


def _report(spark, root, warehouse, **options):
    rows = cycle.staging_to_marts_cycle(spark, root, warehouse=warehouse, **options).collect()
    return {r["table_name"]: r.asDict() for r in rows}


def test_any_cut_off_and_any_rerun_give_the_same_tables(spark, small_root, tmp_path):
    first = _report(spark, small_root, str(tmp_path / "a"))
    assert set(first) == {*cycle.VERSIONED, *cycle.DERIVED}
    assert _report(spark, small_root, str(tmp_path / "a")) == first
    assert _report(spark, small_root, str(tmp_path / "b"), since=dt.datetime(2023, 1, 1)) == first


def test_a_changed_source_reaches_staging_marts_and_exports(spark, small_root, tmp_path):
    tables = {source for source, _ in cycle.VERSIONED.values()} | {"encounter_obs"}
    changed = tmp_path / "changed"
    labs = spark.read.parquet(f"{small_root}/lab_result.parquet")
    uuid = labs.agg(F.min("uuid")).first()[0]
    now = dt.datetime(2030, 1, 1)
    for name in tables:
        rows = spark.read.parquet(f"{small_root}/{name}.parquet")
        if name == "lab_result":  # one result is made up and voided here, as after a correction
            edit = F.col("uuid") == uuid
            rows = rows.withColumns({
                "test_result": F.when(edit, "corrected").otherwise(F.col("test_result")),
                "voided": F.when(edit, 1).otherwise(F.col("voided")),
                "date_last_modified": F.when(edit, F.lit(str(now)).cast("timestamp_ntz"))
                .otherwise(F.col("date_last_modified"))})
        rows.write.parquet(str(changed / f"{name}.parquet"))
    warehouse = str(tmp_path / "warehouse")
    before = _report(spark, small_root, warehouse)
    after = _report(spark, str(changed), warehouse, since=dt.datetime(2029, 1, 1))
    assert after["laboratory_extract"]["newest_change"] == now
    assert after["laboratory_extract"]["staging_rows"] == before["laboratory_extract"]["staging_rows"]
    assert all(after[name] == before[name] for name in cycle.DERIVED)  # nothing was entered since
    for layer in ("staging", "marts", "export"):
        stored = store.read_current(spark, f"{warehouse}/cycle/{layer}/laboratory_extract")
        assert [r["test_result"] for r in stored.where(F.col("uuid") == uuid).collect()] == ["corrected"]
    assert stored.where(F.col("uuid") == uuid).first()["voided"] == 1
