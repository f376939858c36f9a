"""Scheduled refreshes of stored staging tables.

Each refresh applies changes to the stored table, writing only the parts they
touch, and appends a run-log row; a rerun gives the same table. Two jobs take the
rows stamped at or after ``since`` as the changes. On a first run there is no
stored table yet: it is built from the rows before ``since`` (the first load)
and then refreshed. The refresh of the whole layer finds changes by itself.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators import observations as O
from wardline.operators import refresh as R
from wardline.operators.visits import change_stamp
from wardline.plans.layer import refresh_layer
from wardline.session import cut_lineage, warehouse_dir
from wardline.sources import divided, store
from wardline.sources.runlog import logged_run
from wardline.sources.schema import as_published
from wardline.sources.tables import scan_table
from wardline.specs import forms

# Cut-off of the scheduled refresh: rows created or changed from then on are new.
REFRESH_SINCE = dt.datetime(2024, 7, 1)


def cut_off(since: dt.datetime) -> Column:
    """``since`` as a timestamp without a zone, as the source tables keep theirs.

    A plain literal would be read in the zone of the process and compared in
    that of the session, and changes between the two would be lost.
    """
    return F.lit(since.isoformat(sep=" ")).cast("timestamp_ntz")


def before(stamp: Column, cut: Column) -> Column:
    """Whether a row belongs to the first load; one without a stamp does."""
    return stamp.isNull() | (stamp < cut)


def refresh_versions(spark: SparkSession, source: DataFrame, table: str, key: list[str],
                     since: dt.datetime, stamp: Column | None = None) -> DataFrame:
    """Upsert rows stamped at or after ``since`` into a stored table of newest versions."""
    stamp = change_stamp() if stamp is None else stamp
    cut = cut_off(since)
    if not store.has_table(spark, table):
        divided.divide(R.newest_versions(source.filter(before(stamp, cut)), key, stamp), table, key)
    divided.upsert_newest(spark, table, source.filter(stamp >= cut), key, stamp)
    return store.read_current(spark, table)


def staging_scheduled_refresh(spark: SparkSession, root: str, since: dt.datetime = REFRESH_SINCE,
                              warehouse: str | None = None) -> DataFrame:
    """Bring the follow-up staging table up to date from rows changed since ``since``.

    Upserts by encounter, newest change stamp winning; voided versions stay as
    tombstones. Logs the run.
    """
    warehouse = warehouse or warehouse_dir(spark, root)
    table = f"{warehouse}/staging/followup_visit"
    with logged_run(spark, warehouse, "staging_scheduled_refresh"):
        out = refresh_versions(spark, scan_table(spark, root, "followup_visit"), table,
                               ["encounter_id"], since)
    return out


def entered_keys(spark: SparkSession, source: DataFrame, table: str, key: list[str], since: dt.datetime) -> DataFrame:
    """Keys of ``source`` with a row entered since ``since``, and the ``newest`` entry of each.

    Before the first load of ``table``, every key is listed, and ``loaded`` tells
    which ones have a row for it. The keys are stored: one narrow pass over the
    source serves all that a refresh asks about them.
    """
    cut, entered = cut_off(since), F.col("date_created")
    rows = source.filter(entered >= cut) if store.has_table(spark, table) else source
    return cut_lineage(rows.groupBy(*key).agg(F.max(entered).alias("newest"),
                                              F.bool_or(before(entered, cut)).alias("loaded")))


def refresh_rows(spark: SparkSession, source: DataFrame, table: str, key: list[str],
                 derive: Callable[[DataFrame], DataFrame], since: dt.datetime,
                 keys: DataFrame | None = None) -> DataFrame:
    """Refresh a table derived from ``source``: recompute every key with a row entered since ``since``.

    ``derive`` makes one row per key. ``keys`` are the :func:`entered_keys`, for callers that need them too.
    """
    cut, entered = cut_off(since), F.col("date_created")
    keys = entered_keys(spark, source, table, key, since) if keys is None else keys
    if not store.has_table(spark, table):
        parts = divided.parts_for(keys.where("loaded").count())
        divided.divide(derive(source.filter(before(entered, cut))), table, key, parts)
    touched = keys.where(F.col("newest") >= cut).select(*key)
    divided.swap_keys(spark, table, derive(R.rows_of_keys(source, touched, key)), touched, key)
    return store.read_current(spark, table)


def refresh_form(spark: SparkSession, obs: DataFrame, spec: forms.FormSpec, table: str,
                 since: dt.datetime) -> DataFrame:
    """Refresh a flattened form: recompute every key with an observation entered since ``since``."""
    return refresh_rows(spark, O.form_rows(obs, spec), table, O.group_keys(spec),
                        lambda rows: O.flatten_form(rows, spec), since)


def incremental_triage_refresh(spark: SparkSession, root: str, since: dt.datetime = REFRESH_SINCE,
                               warehouse: str | None = None) -> DataFrame:
    """Refresh the triage staging table from observations entered since ``since``, and log the run."""
    warehouse = warehouse or warehouse_dir(spark, root)
    table = f"{warehouse}/staging/patient_triage"
    with logged_run(spark, warehouse, "incremental_triage_refresh"):
        # The same table and layout that the whole layer's refresh keeps.
        spec = forms.staged(forms.TRIAGE)
        out = refresh_rows(spark, O.form_rows(scan_table(spark, root, "encounter_obs"), spec), table,
                           O.group_keys(spec),
                           lambda rows: as_published(O.flatten_form(rows, spec), "patient_triage"), since)
    return out.select("encounter_id", *forms.TRIAGE.header, *[a.column for a in forms.TRIAGE.answers])


def staging_refresh_all(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Renew every staging table that :func:`~wardline.plans.staging.staging_first_load` stores.

    What changed is found by comparing the source with digests of the rows read
    last, not by change stamps; tables not stored yet are loaded in full. Logs
    the run and returns each table with its number of rows.
    """
    warehouse = warehouse or warehouse_dir(spark, root)
    with logged_run(spark, warehouse, "staging_refresh_all"):
        tables = refresh_layer(spark, root, f"{warehouse}/staging")
    return store.count_each(tables, "table")


# ---------------------------------------------------------------- the same jobs in SQL

_FEED_COLUMNS = ["uuid", "patient_id", "location_id", "visit_date", "visit_id", "date_created",
                 "date_last_modified", "visit_scheduled", "weight", "height", "who_stage",
                 "nutritional_status", "arv_adherence", "on_ipt", "cough", "prophylaxis_given",
                 "pregnancy_status", "clinical_notes", "next_appointment_date",
                 "next_appointment_reason", "differentiated_care", "voided"]

STAGING_SCHEDULED_REFRESH_SQL = f"""
SELECT encounter_id, {', '.join(_FEED_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY encounter_id ORDER BY
    coalesce(date_last_modified, date_created) DESC NULLS LAST,
    {', '.join(f'{c} DESC NULLS LAST' for c in _FEED_COLUMNS)}) AS rn
  FROM followup_visit) x
WHERE rn = 1
"""
