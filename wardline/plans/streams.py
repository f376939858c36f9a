"""Streaming refresh jobs over a folder where the host's tables land."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wardline.plans.clinical import ALERT_DAY, VISIT_COLUMNS
from wardline.session import warehouse_dir
from wardline.sources.store import is_folder
from wardline.sources.tables import table_path
from wardline.specs import forms
from wardline.streaming import refresh as S
from wardline.streaming.alerts import stream_missed_alerts


def _stream_of(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The files of a table: those in its folder, or the one file that it is."""
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    if is_folder(spark, path):
        return S.file_stream(spark, path, schema)
    return S.file_stream(spark, root, schema, pattern=f"{name}.parquet")


def staging_stream_refresh(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Keep the follow-up staging table current from its change feed read as a stream.

    Each micro-batch upserts by encounter, the newest change stamp winning;
    voided versions stay as tombstones. Restartable from the checkpoint; runs
    until all available data is processed, then stops.
    """
    warehouse = warehouse or warehouse_dir(spark, root)
    changes = _stream_of(spark, root, "followup_visit")
    return S.stream_newest_versions(changes, f"{warehouse}/streams/followup_visit",
                                    ["encounter_id"],
                                    f"{warehouse}/_checkpoints/staging_stream_refresh")


def stream_triage_flatten(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Keep the wide triage table current from the observation stream; late answers update it."""
    warehouse = warehouse or warehouse_dir(spark, root)
    obs = _stream_of(spark, root, "encounter_obs")
    return S.stream_flatten_form(obs, forms.TRIAGE, f"{warehouse}/streams/patient_triage",
                                 f"{warehouse}/_checkpoints/stream_triage_flatten")


def missed_appointment_alerts(spark: SparkSession, root: str, as_of: dt.date = ALERT_DAY,
                              warehouse: str | None = None) -> DataFrame:
    """Every appointment missed before ``as_of``, with the day the patient came back, from the visit stream."""
    warehouse = warehouse or warehouse_dir(spark, root)
    changes = _stream_of(spark, root, "followup_visit").select(*VISIT_COLUMNS)
    return stream_missed_alerts(changes, f"{warehouse}/streams/alert_visits", f"{warehouse}/streams/missed_alerts",
                                f"{warehouse}/_checkpoints/missed_appointment_alerts", as_of)
