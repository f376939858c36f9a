"""Every job that can be stated in SQL gives the same rows as that SQL run by DuckDB.

Runs over the sf0.01 tables, which carry the data's dirty cases: odd
statuses, NULL keys and flags, repeated rows, unknown codes and services.
"""

from __future__ import annotations

import pytest

import oracle
from wardline.plans import billing, cascades, checks, clinical, cycle, outreach, refresh, staging, streams

# (job, the same job in SQL, job stores a table)
CASES = {
    "revenue_restatements": (billing.revenue_restatements, billing.REVENUE_RESTATEMENTS_SQL, True),
    "appointment_calendar": (clinical.appointment_calendar, clinical.APPOINTMENT_CALENDAR_SQL, False),
    "missed_appointment_alerts": (streams.missed_appointment_alerts, clinical.MISSED_APPOINTMENT_ALERTS_SQL, True),
    "crosstab_distinct_patients": (clinical.crosstab_distinct_patients,
                                   clinical.CROSSTAB_DISTINCT_PATIENTS_SQL, False),
    "staging_to_marts_cycle": (cycle.staging_to_marts_cycle, cycle.STAGING_TO_MARTS_CYCLE_SQL, True),
    "missed_visit_tracing_list": (outreach.missed_visit_tracing_list,
                                  outreach.MISSED_VISIT_TRACING_LIST_SQL, False),
    "untested_contact_worklist": (outreach.untested_contact_worklist,
                                  outreach.UNTESTED_CONTACT_WORKLIST_SQL, False),
    "tb_case_finding": (cascades.tb_case_finding, cascades.TB_CASE_FINDING_SQL, False),
    "viral_suppression": (cascades.viral_suppression, cascades.VIRAL_SUPPRESSION_SQL, False),
    "index_contact_cascade": (cascades.index_contact_cascade, cascades.INDEX_CONTACT_CASCADE_SQL, False),
    "test_to_treatment": (cascades.test_to_treatment, cascades.TEST_TO_TREATMENT_SQL, False),
    "repeated_staging_keys": (checks.repeated_staging_keys, checks.REPEATED_STAGING_KEYS_SQL, False),
    "mart_hts_test": (staging.mart_hts_test, staging.MART_HTS_TEST_SQL, True),
    "mart_hiv_enrollment": (staging.mart_hiv_enrollment, staging.MART_HIV_ENROLLMENT_SQL, True),
    "billable_lines": (billing.billable_lines, billing.BILLABLE_LINES_SQL, False),
    "attach_service_type": (billing.attach_service_type, billing.ATTACH_SERVICE_TYPE_SQL, False),
    "daily_sales": (billing.daily_sales, billing.DAILY_SALES_SQL, False),
    "daily_sales_by_department": (billing.daily_sales_by_department,
                                  billing.DAILY_SALES_BY_DEPARTMENT_SQL, False),
    "exclude_voided_payments": (billing.exclude_voided_payments,
                                billing.EXCLUDE_VOIDED_PAYMENTS_SQL, False),
    "daily_receipts_by_mode": (billing.daily_receipts_by_mode, billing.DAILY_RECEIPTS_BY_MODE_SQL,
                               False),
    "bill_totals": (billing.bill_totals, billing.BILL_TOTALS_SQL, False),
    "payments_per_bill": (billing.payments_per_bill, billing.PAYMENTS_PER_BILL_SQL, False),
    "pending_bills": (billing.pending_bills, billing.PENDING_BILLS_SQL, False),
    "bill_balances": (billing.bill_balances, billing.BILL_BALANCES_SQL, False),
    "daily_outstanding": (billing.daily_outstanding, billing.DAILY_OUTSTANDING_SQL, False),
    "align_payment_days": (billing.align_payment_days, billing.ALIGN_PAYMENT_DAYS_SQL, False),
    "daily_revenue_summary": (billing.daily_revenue_summary, billing.DAILY_REVENUE_SUMMARY_SQL,
                              False),
    "facility_daily_revenue": (billing.facility_daily_revenue, billing.FACILITY_DAILY_REVENUE_SQL,
                               False),
    "sales_days_without_payment": (billing.sales_days_without_payment,
                                   billing.SALES_DAYS_WITHOUT_PAYMENT_SQL, False),
    "facility_revenue_rebuild": (billing.facility_revenue_rebuild,
                                 billing.FACILITY_REVENUE_REBUILD_SQL, True),
    "duplicate_obs_ids": (checks.duplicate_obs_ids, checks.DUPLICATE_OBS_IDS_SQL, False),
    "duplicate_followup_encounters": (checks.duplicate_followup_encounters,
                                      checks.DUPLICATE_FOLLOWUP_ENCOUNTERS_SQL, False),
    "shared_identifier_values": (checks.shared_identifier_values,
                                 checks.SHARED_IDENTIFIER_VALUES_SQL, False),
    "orphan_obs_patients": (checks.orphan_obs_patients, checks.ORPHAN_OBS_PATIENTS_SQL, False),
    "orphan_program_patients": (checks.orphan_program_patients,
                                checks.ORPHAN_PROGRAM_PATIENTS_SQL, False),
    "orphan_followup_patients": (checks.orphan_followup_patients,
                                 checks.ORPHAN_FOLLOWUP_PATIENTS_SQL, False),
    "orphan_payment_bills": (checks.orphan_payment_bills, checks.ORPHAN_PAYMENT_BILLS_SQL, False),
    "orphan_line_services": (checks.orphan_line_services, checks.ORPHAN_LINE_SERVICES_SQL, False),
    "unknown_payment_modes": (checks.unknown_payment_modes, checks.UNKNOWN_PAYMENT_MODES_SQL,
                              False),
    "followup_column_violations": (checks.followup_column_violations,
                                   checks.FOLLOWUP_COLUMN_VIOLATIONS_SQL, False),
    "lab_column_violations": (checks.lab_column_violations, checks.LAB_COLUMN_VIOLATIONS_SQL,
                              False),
    "patient_column_violations": (checks.patient_column_violations,
                                  checks.PATIENT_COLUMN_VIOLATIONS_SQL, False),
    "booked_on": (clinical.booked_on, clinical.BOOKED_ON_SQL, False),
    "missed_appointments": (clinical.missed_appointments, clinical.MISSED_APPOINTMENTS_SQL, False),
    "facility_appointment_summary": (clinical.facility_appointment_summary,
                                     clinical.FACILITY_APPOINTMENT_SUMMARY_SQL, False),
    "crosstab_visit_years": (clinical.crosstab_visit_years, clinical.CROSSTAB_VISIT_YEARS_SQL,
                             False),
    "regimen_episodes": (clinical.regimen_episodes, clinical.REGIMEN_EPISODES_SQL, False),
    "current_regimen": (clinical.current_regimen, clinical.CURRENT_REGIMEN_SQL, False),
    "previous_and_current_viral_load": (clinical.previous_and_current_viral_load,
                                        clinical.PREVIOUS_AND_CURRENT_VIRAL_LOAD_SQL, False),
    "crosstab_patient_counts": (clinical.crosstab_patient_counts,
                                clinical.CROSSTAB_PATIENT_COUNTS_SQL, False),
    "crosstab_totals": (clinical.crosstab_totals, clinical.CROSSTAB_TOTALS_SQL, False),
    "rank_crosstab_axes": (clinical.rank_crosstab_axes, clinical.RANK_CROSSTAB_AXES_SQL, False),
    "etl_run_history": (clinical.etl_run_history, clinical.ETL_RUN_HISTORY_SQL, False),
    "flatten_triage_obs": (staging.flatten_triage_obs, staging.FLATTEN_TRIAGE_OBS_SQL, False),
    "flatten_followup_obs": (staging.flatten_followup_obs, staging.FLATTEN_FOLLOWUP_OBS_SQL,
                             False),
    "flatten_adverse_event_groups": (staging.flatten_adverse_event_groups,
                                     staging.FLATTEN_ADVERSE_EVENT_GROUPS_SQL, False),
    "flatten_immunization_groups": (staging.flatten_immunization_groups,
                                    staging.FLATTEN_IMMUNIZATION_GROUPS_SQL, False),
    "pivot_vaccine_doses": (staging.pivot_vaccine_doses, staging.PIVOT_VACCINE_DOSES_SQL, False),
    "live_distinct_obs": (staging.live_distinct_obs, staging.LIVE_DISTINCT_OBS_SQL, False),
    "mart_patient_demographics": (staging.mart_patient_demographics,
                                  staging.MART_PATIENT_DEMOGRAPHICS_SQL, False),
    "mart_laboratory_extract": (staging.mart_laboratory_extract,
                                staging.MART_LABORATORY_EXTRACT_SQL, False),
    "mart_drug_event": (staging.mart_drug_event, staging.MART_DRUG_EVENT_SQL, False),
    "mart_adverse_events": (staging.mart_adverse_events, staging.MART_ADVERSE_EVENTS_SQL, False),
    "keep_active_patient_rows": (staging.keep_active_patient_rows,
                                 staging.KEEP_ACTIVE_PATIENT_ROWS_SQL, False),
    "conform_followup_schema": (staging.conform_followup_schema,
                                staging.CONFORM_FOLLOWUP_SCHEMA_SQL, False),
    "mart_hiv_followup": (staging.mart_hiv_followup, staging.MART_HIV_FOLLOWUP_SQL, True),
    "mart_triage": (staging.mart_triage, staging.MART_TRIAGE_SQL, True),
    "patient_master_rebuild": (staging.patient_master_rebuild, staging.PATIENT_MASTER_REBUILD_SQL,
                               True),
    "lab_export_extract": (staging.lab_export_extract, staging.LAB_EXPORT_EXTRACT_SQL, True),
    "staging_scheduled_refresh": (refresh.staging_scheduled_refresh,
                                  refresh.STAGING_SCHEDULED_REFRESH_SQL, True),
    "incremental_triage_refresh": (refresh.incremental_triage_refresh,
                                   staging.FLATTEN_TRIAGE_OBS_SQL, True),
    "staging_stream_refresh": (streams.staging_stream_refresh,
                               refresh.STAGING_SCHEDULED_REFRESH_SQL, True),
    "stream_triage_flatten": (streams.stream_triage_flatten, staging.FLATTEN_TRIAGE_OBS_SQL, True),
}


@pytest.fixture(scope="module")
def duck(root):
    return oracle.duck(root)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, root, duck, warehouse, name):
    job, sql, stores = CASES[name]
    df = job(spark, root, warehouse=warehouse) if stores else job(spark, root)
    problem = oracle.diff(oracle.rows_of_spark(df), oracle.rows_of_sql(duck, sql))
    assert not problem, problem


@pytest.mark.parametrize("name", ["facility_revenue_rebuild", "staging_scheduled_refresh",
                                  "incremental_triage_refresh", "staging_stream_refresh"])
def test_rerun_changes_nothing(spark, root, warehouse, name):
    job, _, _ = CASES[name]
    first = oracle.rows_of_spark(job(spark, root, warehouse=warehouse))
    second = oracle.rows_of_spark(job(spark, root, warehouse=warehouse))
    assert not oracle.diff(first, second)
