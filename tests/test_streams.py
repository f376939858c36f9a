"""Streams and cut-offs: a table may be one file or a folder of part files, clocks may differ."""

from __future__ import annotations

import datetime as dt
import time

import pytest

from oracle import diff, rows_of_spark
from wardline.plans import refresh, staging, streams


@pytest.mark.parametrize("parts", [1, 4])
def test_streams_read_folders_of_part_files(spark, small_root, tmp_path, parts):
    for table in ("followup_visit", "encounter_obs"):
        spark.read.parquet(f"{small_root}/{table}.parquet").repartition(parts).write.parquet(
            str(tmp_path / f"{table}.parquet"))
    root, warehouse = str(tmp_path), str(tmp_path / "warehouse")
    streamed = streams.stream_triage_flatten(spark, root, warehouse)
    assert not diff(rows_of_spark(streamed), rows_of_spark(staging.flatten_triage_obs(spark, small_root)))
    streamed = streams.staging_stream_refresh(spark, root, warehouse)
    batch = refresh.staging_scheduled_refresh(spark, small_root, warehouse=str(tmp_path / "batch"))
    assert not diff(rows_of_spark(streamed), rows_of_spark(batch.select(*streamed.columns)))


def test_cut_off_does_not_depend_on_the_zone_of_the_process(spark, monkeypatch):
    changes = spark.sql("SELECT timestamp_ntz'2024-07-01 01:00:00' AS at")
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        assert changes.where(changes["at"] >= refresh.cut_off(dt.datetime(2024, 7, 1))).count() == 1
        assert changes.where(changes["at"] < refresh.cut_off(dt.datetime(2024, 7, 1, 1))).count() == 0
    finally:
        monkeypatch.undo()
        time.tzset()
