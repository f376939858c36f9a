"""Refreshes: any split of the changes gives the rebuild, and streams survive restarts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

import oracle
from wardline.operators import observations as O
from wardline.operators import refresh as R
from wardline.plans import refresh as P
from wardline.plans import staging as ST
from wardline.sources import store
from wardline.sources.schema import as_published, conform_schema
from wardline.specs import forms
from wardline.specs.tables import IMMUNIZATION_STAGING
from wardline.streaming import refresh as S
from wardline.streaming.alerts import stream_missed_alerts


def _split_into_files(df, folder: str, parts: int, order: str) -> None:
    """Write ``df`` as ``parts`` files, ordered by ``order`` so later files hold later rows."""
    df.repartitionByRange(parts, order).write.mode("overwrite").parquet(folder)


def test_upserting_changes_in_any_split_equals_newest_versions(spark, root):
    visits = spark.read.parquet(f"{root}/followup_visit.parquet")
    want = oracle.rows_of_spark(R.newest_versions(visits, ["encounter_id"]))
    # Apply the feed in three arbitrary slices, newest rows first.
    slices = [visits.filter(F.col("visit_id") % 3 == i) for i in (2, 0, 1)]
    table = slices[0].limit(0)
    for piece in slices:
        table = R.upsert_newest(table, piece, ["encounter_id"])
    assert not oracle.diff(oracle.rows_of_spark(table), want)


def test_tombstones_are_kept(spark, root):
    visits = spark.read.parquet(f"{root}/followup_visit.parquet")
    newest = R.newest_versions(visits, ["encounter_id"])
    assert newest.filter(F.col("voided") == 1).count() > 0
    assert newest.count() == visits.select("encounter_id").distinct().count()


def test_incremental_form_refresh_equals_full_flatten(spark, root, warehouse):
    obs = spark.read.parquet(f"{root}/encounter_obs.parquet")
    table = f"{warehouse}/triage"
    since = dt.datetime(2024, 3, 1)
    out = P.refresh_form(spark, obs, forms.TRIAGE, table, since)
    want = oracle.rows_of_spark(O.flatten_form(obs, forms.TRIAGE))
    assert not oracle.diff(oracle.rows_of_spark(out), want)
    assert store.list_versions(spark, table) == [1, 2]
    # The version read by the refresh is left as it was.
    first = spark.read.parquet(store.version_path(table, 1))
    assert first.count() <= out.count()


def test_derived_refresh_reads_its_source_once_for_the_keys(spark, warehouse):
    old, new = dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1)
    # Entries made up for the test: among them a key of both times, one without a time and one that is NULL.
    entries = [(1, old, 1), (2, old, 2), (2, new, 3), (3, None, 4), (4, new, 5), (None, old, 6), (None, new, 7)]
    read = spark.sparkContext.accumulator(0)

    def seen(_):
        read.add(1)
        return True

    source = (spark.createDataFrame(entries, "k long, date_created timestamp_ntz, v long")
              .where(F.udf(seen, "boolean").asNondeterministic()("v")))

    def refreshed(since: dt.datetime) -> set[tuple]:
        read.value = 0
        out = P.refresh_rows(spark, source, f"{warehouse}/sums", ["k"], lambda rows: rows.groupBy("k").agg(F.sum("v")),
                             since)
        return {tuple(r) for r in out.collect()}

    want = {(1, 1), (2, 5), (3, 4), (4, 5), (None, 13)}
    assert refreshed(dt.datetime(2024, 7, 1)) == want
    assert read.value == 3 * len(entries)  # the keys, the first load and the keys that changed since
    assert refreshed(dt.datetime(2024, 7, 1)) == want
    assert read.value == 2 * len(entries)
    assert refreshed(dt.datetime(2026, 1, 1)) == want


def test_run_log_records_refreshes(spark, root, warehouse):
    P.staging_scheduled_refresh(spark, root, warehouse=warehouse)
    log = spark.read.parquet(f"{warehouse}/script_status").collect()
    assert [r["script_name"] for r in log] == ["staging_scheduled_refresh"]
    assert log[0]["error"] is None and log[0]["stop_time"] >= log[0]["start_time"]


def test_stream_refresh_survives_stop_and_restart(spark, root, tmp_path):
    visits = spark.read.parquet(f"{root}/followup_visit.parquet")
    feed = str(tmp_path / "feed")
    cut = dt.datetime(2023, 1, 1)
    early = visits.filter(F.col("date_created") < cut)
    late = visits.filter(F.col("date_created") >= cut)
    table, checkpoint = str(tmp_path / "target"), str(tmp_path / "ckpt")

    def run(max_files: int):
        stream = S.file_stream(spark, feed, visits.schema, max_files_per_trigger=max_files)
        return S.stream_newest_versions(stream, table, ["encounter_id"], checkpoint)

    # The first run reads what has landed, two files per batch and stops; more
    # files land, and a restarted query picks up from its checkpoint.
    _split_into_files(early, feed, 4, "date_created")
    run(2)
    late.repartition(3).write.mode("append").parquet(feed)
    out = run(1)
    want = oracle.rows_of_spark(R.newest_versions(visits, ["encounter_id"]))
    assert not oracle.diff(oracle.rows_of_spark(out), want)
    assert len(store.list_versions(spark, table)) >= 4
    # A rerun with nothing new leaves the table as it is.
    again = run(1)
    assert not oracle.diff(oracle.rows_of_spark(again), want)


def test_stream_flatten_takes_late_answers(spark, root, tmp_path):
    obs = spark.read.parquet(f"{root}/encounter_obs.parquet")
    feed = str(tmp_path / "obs")
    # Late back-entered answers arrive in the last files.
    _split_into_files(obs, feed, 5, "date_created")
    stream = S.file_stream(spark, feed, obs.schema, max_files_per_trigger=1)
    out = S.stream_flatten_form(stream, forms.TRIAGE, str(tmp_path / "t"), str(tmp_path / "c"))
    want = oracle.rows_of_spark(O.flatten_form(obs, forms.TRIAGE))
    assert not oracle.diff(oracle.rows_of_spark(out), want)


def test_one_pass_flatten_equals_each_form_alone(spark, root):
    obs = spark.read.parquet(f"{root}/encounter_obs.parquet")
    specs = [forms.TRIAGE, forms.HIV_FOLLOWUP, forms.ADVERSE_EVENTS, forms.IMMUNIZATION]
    flat = O.flatten_forms(obs, specs).cache()
    for spec in specs:
        got = O.split_form(flat, specs, spec)
        want = O.flatten_form(obs, spec)
        assert got.columns == want.columns
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    flat.unpersist()


def _same_rows(a, b) -> bool:
    return a.columns == b.columns and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_first_load_splits_the_one_pass_flatten(spark, root, warehouse):
    obs = spark.read.parquet(f"{root}/encounter_obs.parquet")
    ST.staging_first_load(spark, root, warehouse=warehouse)
    triage = store.read_current(spark, f"{warehouse}/staging/patient_triage")
    assert _same_rows(triage, as_published(O.flatten_form(obs, forms.staged(forms.TRIAGE)), "patient_triage"))
    followup = store.read_current(spark, f"{warehouse}/staging/patient_hiv_followup")
    assert followup.where("voided is null or date_created is null or visit_id is null").isEmpty()
    doses = store.read_current(spark, f"{warehouse}/staging/immunization")
    alone = O.dose_dates_per_encounter(O.flatten_form(obs, forms.IMMUNIZATION_VISITS),
                                       forms.STAGING_VACCINE_SLOTS)
    assert _same_rows(doses, conform_schema(alone, IMMUNIZATION_STAGING))
    encounters = (obs.filter((F.col("form") == "immunization") & F.col("encounter_id").isNotNull())
                  .select("encounter_id").distinct().count())
    assert doses.count() == encounters


def test_dose_dates_per_encounter_keep_the_earliest_complete_dose(spark):
    # made-up immunization groups: two encounters, a repeated dose, an incomplete
    # group, an unlisted vaccine and a group of an unknown dose
    d = dt.date
    ts = dt.datetime(2024, 1, 1)
    groups = spark.createDataFrame([
        (1, 10, 7, d(2024, 1, 1), ts, 886, 0, d(2023, 12, 30)),
        (1, 11, 7, d(2024, 1, 1), ts, 783, 1, d(2024, 1, 1)),
        (1, 12, 7, d(2024, 1, 1), ts, 783, 1, d(2023, 12, 31)),
        (1, 13, 7, d(2024, 1, 1), ts, 783, 2, None),
        (1, 14, 7, d(2024, 1, 1), ts, 99999, 1, d(2024, 1, 1)),
        (2, 20, 8, d(2024, 2, 1), ts, 783, 9, d(2024, 2, 1)),
        (2, 21, 8, d(2024, 2, 1), ts, None, 1, d(2024, 2, 1)),
    ], "encounter_id bigint, obs_group_id bigint, patient_id bigint, visit_date date, "
       "date_created timestamp_ntz, vaccine int, dose_number int, date_given date")
    rows = {r["encounter_id"]: r.asDict() for r in
            O.dose_dates_per_encounter(groups, forms.STAGING_VACCINE_SLOTS).collect()}
    assert set(rows) == {1, 2}
    assert rows[1]["patient_id"] == 7 and rows[1]["visit_date"] == d(2024, 1, 1)
    assert rows[1]["BCG"] == d(2023, 12, 30)
    assert rows[1]["OPV_1"] == d(2023, 12, 31)
    assert rows[1]["OPV_2"] is None
    assert all(v is None for k, v in rows[2].items()
               if k not in ("encounter_id", "patient_id", "visit_date", "date_created"))


def test_missed_appointment_alerts_follow_late_edited_and_moved_visits(spark, tmp_path):
    d, made = dt.date, dt.datetime(2024, 1, 1)
    schema = ("encounter_id long, date_created timestamp_ntz, date_last_modified timestamp_ntz, voided int, "
              "next_appointment_date date, patient_id long, location_id long, visit_date date")

    def visit(encounter, patient, day, booked, edit=None, voided=0):
        return encounter, made, edit, voided, booked, patient, 1, day

    # Visits made up for the test, one batch after another.
    batches = [
        [visit(1, 7, d(2024, 1, 1), d(2024, 2, 1)), visit(2, 8, d(2024, 1, 5), d(2024, 2, 5))],
        [visit(3, 7, d(2024, 3, 1), None)],                                  # came back late
        [visit(4, 7, d(2024, 1, 20), d(2024, 2, 20))],                       # entered late: kept the first booking
        [visit(2, 9, d(2024, 1, 5), d(2024, 2, 5), dt.datetime(2024, 5, 1))],  # belongs to another patient
        [visit(3, 7, d(2024, 3, 1), None, dt.datetime(2024, 5, 1), voided=1)],
    ]
    want = [{(1, 7, None), (2, 8, None)}, {(1, 7, 29), (2, 8, None)}, {(4, 7, 10), (2, 8, None)},
            {(4, 7, 10), (2, 9, None)}, {(4, 7, None), (2, 9, None)}]
    feed = str(tmp_path / "feed")
    for rows, expected in zip(batches, want):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(feed)
        alerts = stream_missed_alerts(S.file_stream(spark, feed, spark.read.parquet(feed).schema),
                                      str(tmp_path / "visits"), str(tmp_path / "alerts"), str(tmp_path / "c"),
                                      d(2025, 1, 1))
        assert {(r.encounter_id, r.patient_id, r.days_away) for r in alerts.collect()} == expected
