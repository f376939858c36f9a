"""Mart layouts and rebuilding marts from a folder of staging tables."""

from __future__ import annotations

import datetime as dt

from wardline.operators.marts import build_mart, build_marts, keep_active_patients, project_columns
from wardline.plans import staging as P
from wardline.sources import store
from wardline.specs import marts as MS

# Output columns of each declared mart that lists its columns.
EXPECTED_WIDTHS = {
    "art_preparation": 20, "enhanced_adherence": 49, "client_trace": 13,
    "prep_monthly_refill": 30, "cervical_cancer_screening": 90, "kp_contact": 32,
    "kp_client_enrollment": 31, "kp_peer_calendar": 32, "kp_sti_treatment": 28,
    "kp_peer_tracking": 22, "kp_treatment_verification": 34, "preventive_services": 30,
    "pharmacy_extract": 18, "patient_program_discontinuation": 15, "mch_discharge": 17,
    "tb_follow_up_visit": 25, "generalized_anxiety_disorder": 17,
    "alcohol_drug_abuse_screening": 13, "gbv_screening": 15, "gbv_screening_action": 15,
    "vmmc_enrolment": 15, "vmmc_client_followup": 21, "vmmc_post_operation_assessment": 22,
    "clinical_encounter": 28, "high_iit_intervention": 21, "immunization": 34,
    "patient_contact": 21, "prep_enrolment": 30, "hts_test": 51, "overdose_reporting": 27,
    "ccc_defaulter_tracing": 21, "tb_enrollment": 30, "tb_screening": 28,
    "depression_screening": 25, "ipt_screening": 21, "kvp_clinical_enrollment": 32,
    "home_visit_checklist": 29, "ncd_followup": 31, "hiv_enrollment": 34,
    "allergy_chronic_illness": 18, "pre_hiv_enrollment_art": 19, "covid_19_assessment": 33,
    "vmmc_circumcision_procedure": 32, "art_fast_track": 27, "mch_enrollment": 41,
    "hei_enrollment": 46, "violence_reporting": 44, "vmmc_medical_history": 48,
    "ncd_enrollment": 57, "link_facility_tracking": 41, "hei_follow_up_visit": 55,
    "hts_eligibility_screening": 70, "kp_clinical_visit": 140, "mch_delivery": 67,
    "mch_postnatal_visit": 75, "mch_antenatal_visit": 101,
}

# Decoded columns (coded or text-coded) of some marts.
EXPECTED_DECODES = {
    "patient_program_discontinuation": 3, "mch_discharge": 5, "tb_follow_up_visit": 12,
    "generalized_anxiety_disorder": 8, "alcohol_drug_abuse_screening": 3, "gbv_screening": 5,
    "gbv_screening_action": 3, "vmmc_enrolment": 2, "vmmc_client_followup": 3,
    "vmmc_post_operation_assessment": 4, "clinical_encounter": 1, "high_iit_intervention": 5,
    "immunization": 1, "patient_contact": 4, "prep_enrolment": 3, "hts_test": 3,
    "overdose_reporting": 4, "ccc_defaulter_tracing": 7, "tb_enrollment": 11,
    "tb_screening": 18, "depression_screening": 13, "ipt_screening": 10,
    "kvp_clinical_enrollment": 11, "home_visit_checklist": 8, "ncd_followup": 13,
    "hiv_enrollment": 11, "allergy_chronic_illness": 5, "pre_hiv_enrollment_art": 8,
    "covid_19_assessment": 14, "vmmc_circumcision_procedure": 8, "art_fast_track": 15,
    "mch_enrollment": 19, "hei_enrollment": 17, "violence_reporting": 14,
    "vmmc_medical_history": 15, "ncd_enrollment": 22, "link_facility_tracking": 14,
    "hei_follow_up_visit": 36, "hts_eligibility_screening": 26, "kp_clinical_visit": 2,
    "mch_delivery": 41, "mch_postnatal_visit": 42, "mch_antenatal_visit": 61,
}


def test_declared_widths_and_unique_names():
    by_name = {m.name: m for m in MS.ALL_MARTS}
    assert len(by_name) == len(MS.ALL_MARTS) == 69
    for name, width in EXPECTED_WIDTHS.items():
        cols = [c.name for c in by_name[name].columns]
        assert len(cols) == width, name
        assert len(set(cols)) == width, name
    for m in MS.ALL_MARTS:
        assert m.copy_all == (len(m.columns) == 0), m.name
    for name, n in EXPECTED_DECODES.items():
        decodes = [c for c in by_name[name].columns if isinstance(c, (MS.Decode, MS.TextDecode))]
        assert len(decodes) == n, name


def test_text_codes_decode_by_their_leading_number(spark):
    # made-up screening rows: padded, listed, unknown, blank and missing codes
    rows = spark.createDataFrame(
        [(1, " 1090", "1092,1093"), (2, "1094", "x"), (3, None, ""), (4, "9999", "1091")],
        "patient_id bigint, alcohol_drinking_frequency string, drugs_use_frequency string")
    spec = MS.MartSpec("t", "t", (MS.Copy("patient_id"),
                                  *[c for c in MS.ALCOHOL_DRUG_ABUSE_SCREENING.columns
                                    if c.name in ("alcohol_drinking_frequency",
                                                  "drugs_use_frequency")]))
    got = {r[0]: tuple(r[1:]) for r in build_mart(rows, spec).collect()}
    assert got == {1: ("Never", "2 to 4 times a month"), 2: ("4 or More Times a Week", None),
                   3: (None, None), 4: (None, "Monthly or less")}


def test_full_staging_layouts_replace_the_narrow_marts():
    full = {m.name: m for m in MS.STAGING_MARTS}
    assert len(full) == 69
    assert [len(full[n].columns) for n in ("hiv_followup", "triage", "adverse_events")] == \
        [111, 27, 16]
    assert {m.name for m in MS.STAGING_MARTS} == {m.name for m in MS.ALL_MARTS}


def test_marts_of_absent_tables_are_skipped(spark):
    patients = spark.createDataFrame([(1, 0), (2, 1)], "patient_id bigint, voided int")
    built = build_marts({"patient_demographics": patients}, [MS.HTS_REFERRAL, MS.CLIENT_TRACE])
    assert built == {}


def test_rebuild_from_a_staging_folder(spark, tmp_path):
    root = tmp_path / "staging"
    # made-up staging rows for the test: patient 2 is voided, patient 9 does not exist
    spark.createDataFrame(
        [(1, "u1", "Ann", None, "Otieno", "F", dt.date(1990, 1, 1), None, None, None, None, 5, 1,
          None, 0, dt.datetime(2024, 1, 1), None),
         (2, "u2", "Bob", None, "Kamau", "M", None, None, None, None, None, 5, None, None, 1,
          dt.datetime(2024, 1, 1), None)],
        "patient_id bigint, uuid string, given_name string, middle_name string, family_name string, "
        "gender string, dob date, national_id_no string, phone_number string, marital_status string, "
        "occupation string, location_id bigint, dead int, death_date date, voided int, "
        "date_created timestamp, date_last_modified timestamp",
    ).write.parquet(str(root / "patient_demographics.parquet"))
    spark.createDataFrame([(10, 1, "a"), (11, 2, "b"), (12, 9, "c"), (13, 1, None)],
                          "encounter_id bigint, patient_id bigint, note string") \
        .write.parquet(str(root / "hts_referral.parquet"))
    out = P.marts_from_staging(spark, str(root), str(tmp_path / "warehouse"))
    counts = {r["mart"]: r["rows"] for r in out.collect()}
    assert counts == {"patient_demographics": 2, "hts_referral": 2}
    referral = spark.read.parquet(str(tmp_path / "warehouse/marts/hts_referral/v000001"))
    assert sorted(r["encounter_id"] for r in referral.collect()) == [10, 13]
    assert referral.columns == ["encounter_id", "patient_id", "note"]
    demo = spark.read.parquet(str(tmp_path / "warehouse/marts/patient_demographics/v000001"))
    assert {r["patient_id"]: r["dead"] for r in demo.collect()} == {1: "Yes", 2: "NO"}


def test_a_decode_may_read_another_column(spark):
    # made-up procedure rows: the type column is decoded from the anaesthetic used
    rows = spark.createDataFrame([(1, 161914), (2, 78849), (3, None)],
                                 "patient_id bigint, anaesthesia_used int")
    spec = MS.MartSpec("t", "t", (MS.Copy("patient_id"),
                                  *[c for c in MS.VMMC_CIRCUMCISION_PROCEDURE.columns
                                    if c.name.startswith("anaesthesia_")
                                    and isinstance(c, MS.Decode)]))
    got = {r[0]: tuple(r[1:]) for r in build_mart(rows, spec).collect()}
    assert got == {1: ("Local Anaesthesia", None), 2: (None, "Lignocaine"), 3: (None, None)}


def test_project_columns_keeps_orders_and_renames(spark):
    rows = spark.createDataFrame([(1, "a", 2.0)], "x bigint, y string, z double")
    assert project_columns(rows, ["z", ("x", "id")]).columns == ["z", "id"]
    assert project_columns(rows).columns == ["x", "y", "z"]


def test_rebuild_stores_the_same_marts_as_the_single_jobs(spark, root, warehouse):
    counts = {r["mart"]: r["rows"] for r in
              P.reporting_mart_rebuild(spark, root, warehouse=warehouse).collect()}
    assert set(counts) == {m.name for m in MS.MARTS} | set(P.GIVEN_STAGING)
    assert store.read_current(spark, f"{warehouse}/marts/tb_screening").isEmpty()
    for name, direct in (("triage", P.triage_mart(spark, root)),
                         ("adverse_events", P.mart_adverse_events(spark, root)),
                         ("hiv_followup", P.hiv_followup_mart(spark, root))):
        stored = store.read_current(spark, f"{warehouse}/marts/{name}")
        # The stored mart has every published column; the single job those that its source fills.
        shared = [c for c in direct.columns if c in stored.columns]
        assert len(shared) >= len(direct.columns) - 1
        stored, same = stored.select(shared), direct.select(shared)
        assert stored.exceptAll(same).count() == 0 and same.exceptAll(stored).count() == 0
        assert counts[name] == direct.count()


def test_only_rows_of_live_patients_survive_the_testing_marts(spark):
    # made-up patients (voided 0, 1 and NULL) and test rows, one of them voided itself
    patients = spark.createDataFrame([(1, 0), (2, 1), (3, None)], "patient_id bigint, voided int")
    tests = spark.createDataFrame([(10, 1, 0), (11, 1, 1), (12, 2, 0), (13, 3, 0), (14, 9, 0)],
                                  "encounter_id bigint, patient_id bigint, voided int")
    kept = keep_active_patients(tests, patients)
    assert kept.columns == tests.columns
    assert sorted(r["encounter_id"] for r in kept.collect()) == [10, 11]
