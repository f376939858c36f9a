"""Exports, key checks and reference checks over a folder of staging tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from wardline.operators.exports import export_extract
from wardline.plans import staging as P
from wardline.sources import store
from wardline.specs import staging_tables as ST

T0 = dt.datetime(2024, 1, 1)


def test_every_staging_table_is_declared_once():
    assert len(ST.STAGING_KEYS) == 99
    assert len(ST.exported_tables()) == 92
    assert set(ST.EXPORT_CHANGES) <= set(ST.STAGING_KEYS)
    assert ST.NOT_EXPORTED <= set(ST.STAGING_KEYS)


def test_export_applies_added_dropped_and_retyped_columns(spark):
    # made-up discharge rows: one notification number is not a whole number
    rows = spark.createDataFrame([(1, "123", 0), (2, "12a", 1)],
                                 "encounter_id bigint, birth_notification_number string, "
                                 "voided int")
    out = export_extract(rows, ST.EXPORT_CHANGES["mchs_discharge"])
    assert out.columns == ["encounter_id", "birth_notification_number", "voided"]
    assert dict(out.dtypes)["birth_notification_number"] == "int"
    assert sorted(tuple(r) for r in out.collect()) == [(1, 123, 0), (2, None, 1)]
    ncd = spark.createDataFrame([(1, dt.date(2024, 1, 1), "x")],
                                "encounter_id bigint, diabetes_diagnosis_date date, notes string")
    assert export_extract(ncd, ST.EXPORT_CHANGES["ncd_enrollment"]).columns == \
        ["encounter_id", "notes"]


def _write(spark, root, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(str(root / f"{name}.parquet"))


def test_staging_folder_exports_and_checks(spark, tmp_path):
    root = tmp_path / "staging"
    # made-up staging rows: patient 9 does not exist, lab uuid u1 is repeated
    _write(spark, root, "patient_demographics", [(1, 0), (2, 1)], "patient_id bigint, voided int")
    _write(spark, root, "laboratory_extract",
           [("u1", 1, T0), ("u1", 1, T0), ("u2", 9, T0)],
           "uuid string, patient_id bigint, date_created timestamp")
    _write(spark, root, "immunization", [(10, 1, T0)],
           "encounter_id bigint, patient_id bigint, date_created timestamp")
    _write(spark, root, "contact", [(20, 9), (21, None)], "encounter_id bigint, client_id bigint")
    _write(spark, root, "patient_contact", [(1, 7), (2, 1)],
           "patient_id bigint, patient_related_to bigint")
    _write(spark, root, "script_status", [(1, "x")], "id bigint, script_name string")
    warehouse = str(tmp_path / "warehouse")

    counts = {r["table"]: r["rows"] for r in
              P.export_from_staging(spark, str(root), warehouse).collect()}
    assert counts == {"patient_demographics": 2, "laboratory_extract": 3, "hei_immunization": 1,
                      "contact": 2, "patient_contact": 2}
    imm = spark.read.parquet(f"{warehouse}/export/hei_immunization/v000001")
    assert imm.columns == ["encounter_id", "patient_id", "date_created", "uuid", "voided"]
    lab = spark.read.parquet(f"{warehouse}/export/laboratory_extract/v000001")
    assert lab.columns[-1] == "voided"

    dups = [tuple(r) for r in P.staging_key_checks(spark, str(root)).collect()]
    assert dups == [("laboratory_extract", '{"uuid":"u1"}', 2, 1)]

    orphans = sorted(tuple(r) for r in P.staging_orphan_checks(spark, str(root)).collect())
    assert orphans == [("contact", "client_id", 1), ("laboratory_extract", "patient_id", 1),
                       ("patient_contact", "patient_related_to", 1)]


def test_retype_losses_count_values_the_export_cannot_hold(spark, tmp_path):
    root = tmp_path / "staging"
    # made-up discharge rows: '12a' and 'x' do not hold whole numbers
    _write(spark, root, "mchs_discharge", [(1, "123"), (2, "12a"), (3, None), (4, "x")],
           "encounter_id bigint, birth_notification_number string")
    got = [tuple(r) for r in P.export_retype_losses(spark, str(root)).collect()]
    assert got == [("mchs_discharge", "birth_notification_number", 2)]


def test_integrity_report_matches_counting_the_stored_tables(spark, small_root, warehouse):
    from collections import Counter
    report = {r["table"]: r.asDict() for r in
              P.staging_integrity_report(spark, small_root, warehouse=warehouse).collect()}
    tables = {name: df for name, df in P.stored_staging(spark, warehouse).items() if name in P.CHECKED}
    assert set(report) == set(tables) == set(P.CHECKED)
    patients = {r[0] for r in tables["patient_demographics"].select("patient_id").collect()}
    for name, df in tables.items():
        rows = [r.asDict() for r in df.collect()]
        assert report[name]["rows"] == len(rows)
        key = ST.STAGING_KEYS[name]
        if key and all(k in df.columns for k in key):
            counts = Counter(tuple(r[k] for k in key) for r in rows
                             if all(r[k] is not None for k in key))
            repeated = {k: n for k, n in counts.items() if n > 1}
            assert report[name]["repeated_keys"] == len(repeated)
            assert report[name]["rows_on_repeated_keys"] == sum(repeated.values())
        if name != "patient_demographics" and "patient_id" in df.columns:
            orphans = sum(1 for r in rows
                          if r["patient_id"] is not None and r["patient_id"] not in patients)
            assert report[name]["orphan_rows"] == orphans


def test_export_rebuild_keeps_voided_and_repeated_rows(spark, small_root, warehouse):
    report = {r["export_table"]: r for r in
              P.warehouse_export_rebuild(spark, small_root, warehouse=warehouse).collect()}
    assert set(report) == {P.STAGED_AS.get(s, s) for s in P.EXPORT_SOURCES}
    for source in P.EXPORT_SOURCES:
        name = P.STAGED_AS.get(source, source)
        rows = spark.read.parquet(f"{small_root}/{source}.parquet")
        stored = store.read_current(spark, f"{warehouse}/export/{name}")
        named = {c.lower() for c in stored.columns}
        assert {c.lower() for c in rows.columns} <= named, name
        kept = rows.select([F.col(c).cast(stored.select(c).schema[0].dataType) for c in rows.columns])
        assert kept.exceptAll(stored.select(rows.columns)).isEmpty()
        assert report[name]["rows"] == rows.count() == stored.count()
        assert report[name]["voided_rows"] == rows.where("voided = 1").count()
    empty = store.read_current(spark, f"{warehouse}/export/tb_enrollment")
    assert empty.isEmpty() and {"encounter_id", "patient_id", "voided"} <= set(empty.columns)
    for name in ST.exported_tables():
        assert store.has_table(spark, f"{warehouse}/export/{ST.export_name(name)}"), name
