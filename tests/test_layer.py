"""The staging layer: loaded once, then renewed from whatever changed, however it is stamped."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wardline.operators import observations as O
from wardline.operators.digests import differing_ranges, range_digests
from wardline.plans import layer, refresh, staging
from wardline.sources import divided, store
from wardline.sources.schema import as_published
from wardline.specs import forms

SOURCES = ("encounter_obs", "patient_demographics", "patient_identifier", "patient_program", "drug_event",
           "lab_result")


def same_rows(a, b) -> bool:
    return a.columns == b.columns and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture()
def small_parts(monkeypatch):
    """Parts so small that the test tables have several."""
    monkeypatch.setattr(divided, "PART_ROWS", 300)


def test_digests_see_values_change_places_and_repeats(spark):
    rows = spark.createDataFrame([(1, None, 5), (1, None, 5), (2, 3, 4)], "k int, a int, b int")
    same = rows.orderBy(F.desc("k")).repartition(3)
    moved = spark.createDataFrame([(1, 5, None), (1, None, 5), (2, 3, 4)], "k int, a int, b int")
    digests = range_digests(rows, ["k"], 8)
    assert differing_ranges(digests, range_digests(same, ["k"], 8)).count() == 0
    assert differing_ranges(digests, range_digests(moved, ["k"], 8)).count() == 1
    assert differing_ranges(digests, range_digests(rows.distinct(), ["k"], 8)).count() == 1
    assert differing_ranges(digests, range_digests(rows.where("k = 1"), ["k"], 8)).count() == 1


def test_a_refresh_renews_every_loaded_table(spark, small_root, tmp_path, small_parts):
    before, warehouse = str(tmp_path / "source"), str(tmp_path / "warehouse")
    tables = {name: spark.read.parquet(f"{small_root}/{name}.parquet") for name in SOURCES}
    for name, rows in tables.items():
        rows.write.parquet(f"{before}/{name}.parquet")
    staging.staging_first_load(spark, before, warehouse)
    versions = {name: store.current_version(spark, f"{warehouse}/staging/{name}") for name in layer.FED_TABLES}
    refresh.staging_refresh_all(spark, before, warehouse)  # nothing changed, so nothing is written
    assert versions == {name: store.current_version(spark, f"{warehouse}/staging/{name}") for name in versions}

    # Made up here: one row of each source edited under its old stamps, one added late with an old stamp, one gone.
    after = str(tmp_path / "edited")
    keys = {"encounter_obs": "obs_id", "patient_demographics": "patient_id",
            "patient_identifier": "patient_identifier_id"}
    for name, rows in tables.items():
        key = keys.get(name, "uuid")
        live = rows.where("voided = 0") if name != "encounter_obs" else rows.where("form = 'triage' and voided = 0")
        first, second = [r[0] for r in live.select(key).distinct().orderBy(key).limit(2).collect()]
        late = rows.where(F.col(key) == first).limit(1).withColumn(
            key, F.lit("late" if key == "uuid" else 10**12).cast(rows.schema[key].dataType))
        if name == "encounter_obs":
            late = late.withColumn("encounter_id", F.lit(10**12))
        (rows.where(F.col(key) != second)
         .withColumn("voided", F.when(F.col(key) == first, 1).otherwise(F.col("voided")).cast(rows.schema["voided"].dataType))
         .unionByName(late).write.parquet(f"{after}/{name}.parquet"))
    counts = {r["table"]: r["rows"] for r in refresh.staging_refresh_all(spark, after, warehouse).collect()}
    fresh = str(tmp_path / "fresh")
    assert counts == {r["staging_table"]: r["rows"]
                      for r in staging.staging_first_load(spark, after, fresh).collect()}
    for name in layer.FED_TABLES:
        renewed = store.read_current(spark, f"{warehouse}/staging/{name}")
        assert same_rows(renewed, store.read_current(spark, f"{fresh}/staging/{name}")), name
        if name != "viral_load":
            assert store.current_version(spark, f"{warehouse}/staging/{name}") > versions[name], name


def test_the_layer_holds_each_flattened_form(spark, root, warehouse):
    obs = spark.read.parquet(f"{root}/encounter_obs.parquet")
    staging.staging_first_load(spark, root, warehouse)
    for name, spec in (("patient_triage", forms.TRIAGE), ("adverse_events", forms.ADVERSE_EVENTS)):
        assert same_rows(store.read_current(spark, f"{warehouse}/staging/{name}"),
                         as_published(O.flatten_form(obs, forms.staged(spec)), name))


def test_a_change_writes_only_the_parts_it_touches(spark, tmp_path):
    table = str(tmp_path / "table")
    stamp = dt.datetime(2024, 1, 1)
    schema = "k long, v string, date_created timestamp_ntz, date_last_modified timestamp_ntz"
    rows = spark.createDataFrame([(k, "old", stamp, None) for k in [*range(200), None]], schema)
    divided.divide(rows, table, ["k"], parts=16)
    edit = spark.createDataFrame([(7, "new", stamp, stamp + dt.timedelta(days=1))], schema)
    divided.upsert_newest(spark, table, edit, ["k"])
    written = [p.name for p in (tmp_path / "table" / "v000002").iterdir() if p.name.startswith(store.PART)]
    assert len(written) == 1
    want = {(k, "new" if k == 7 else "old") for k in [*range(200), None]}
    assert {(r.k, r.v) for r in store.read_current(spark, table).collect()} == want
    assert [r.k for r in divided.changed_keys(spark, table, 1).collect()] == [7]

    # A write that dies before Spark commits it leaves the old rows readable, and the next one takes its place.
    (tmp_path / "table" / "v000002" / "_SUCCESS").rename(tmp_path / "table" / "v000002" / "_started")
    assert {r.v for r in store.read_current(spark, table).collect()} == {"old"}
    divided.upsert_newest(spark, table, edit, ["k"])
    assert {(r.k, r.v) for r in store.read_current(spark, table).collect()} == want

    # Parts can become empty, and a table without rows keeps its columns.
    divided.swap_keys(spark, table, edit.limit(0), rows.select("k"), ["k"])
    assert store.read_current(spark, table).columns == rows.columns and store.read_current(spark, table).isEmpty()


def test_changes_are_passed_on_by_key(spark, tmp_path):
    table, derived = str(tmp_path / "table"), str(tmp_path / "derived")
    divided.divide(spark.range(100).selectExpr("id as k", "id * 2 as v"), table, ["k"], parts=8)
    built = []

    def build(rows):
        built.append(rows.count())
        return rows.selectExpr("k", "v + 1 as w")

    divided.pass_on(spark, table, derived, build)
    divided.pass_on(spark, table, derived, build)
    keys = spark.createDataFrame([(3,), (4,), (500,)], "k long")
    divided.swap_keys(spark, table, keys.where("k <> 4").selectExpr("k", "0L as v"), keys, ["k"])
    divided.pass_on(spark, table, derived, build)
    assert built == [100, 2]
    assert same_rows(store.read_current(spark, derived), build(store.read_current(spark, table)))


# Columns that readers of these tables rely on, in their published order, written out by hand.
STORED_COLUMNS = {
    "staging/drug_event": "uuid patient_id date_started visit_date provider encounter_id program regimen regimen_name "
                          "regimen_line discontinued regimen_discontinued regimen_stopped date_discontinued "
                          "reason_discontinued reason_discontinued_other date_created date_last_modified voided",
    "staging/viral_load": "uuid encounter_id patient_id location_id visit_date order_date date_of_result order_reason "
                          "previous_vl_result current_vl_result previous_vl_date previous_vl_reason "
                          "vl_months_since_hiv_enrollment vl_months_since_otz_enrollment eligibility date_created "
                          "date_last_modified voided",
    "marts/laboratory_extract": "uuid encounter_id patient_id location_id visit_date visit_id order_id lab_test urgency "
                                "order_reason order_test_name obs_id result_test_name result_name set_member_conceptId "
                                "test_result date_test_requested date_test_result_received test_requested_by "
                                "date_created date_last_modified created_by",
    "marts/drug_event": "uuid patient_id date_started visit_date provider encounter_id program regimen regimen_name "
                        "regimen_line discontinued regimen_stopped regimen_discontinued date_discontinued "
                        "reason_discontinued reason_discontinued_other",
}


def test_stored_tables_have_their_published_columns(spark, small_root, warehouse):
    staging.staging_first_load(spark, small_root, warehouse)
    staging.reporting_mart_rebuild(spark, small_root, warehouse)
    staging.warehouse_export_rebuild(spark, small_root, warehouse)
    stored = {name: store.read_current(spark, f"{warehouse}/{name}")
              for name in (*STORED_COLUMNS, "staging/patient_hiv_followup", "staging/patient_demographics",
                           "marts/hiv_followup", "marts/patient_demographics", "marts/triage", "marts/adverse_events",
                           "export/patient_hiv_followup")}
    assert {name: stored[name].columns for name in STORED_COLUMNS} == {
        name: columns.split() for name, columns in STORED_COLUMNS.items()}
    assert {name: len(df.columns) for name, df in stored.items() if name not in STORED_COLUMNS} == {
        "staging/patient_hiv_followup": 121, "staging/patient_demographics": 48, "marts/hiv_followup": 111,
        "marts/patient_demographics": 36, "marts/triage": 27, "marts/adverse_events": 16,
        "export/patient_hiv_followup": 121}
    # A column that the source lacks has its published default.
    assert stored["staging/patient_hiv_followup"].where("fever <> -1 or lethargy is null").isEmpty()
    assert not stored["staging/patient_demographics"].where("unique_patient_no is not null").isEmpty()


def test_the_triage_refresh_shares_its_table_with_the_layer(spark, small_root, warehouse):
    staging.staging_first_load(spark, small_root, warehouse)
    loaded = store.read_current(spark, f"{warehouse}/staging/patient_triage")
    refresh.incremental_triage_refresh(spark, small_root, warehouse=warehouse)
    assert same_rows(loaded, store.read_current(spark, f"{warehouse}/staging/patient_triage"))
