"""Published layouts of the staging tables that have a source: every column, in table order, with its type.

Readers find these tables by column name, so a column that no source fills is there
and NULL, or has its declared default (after ``=``). A layout ends with the columns
that the source has and the published table lacks.
"""

from __future__ import annotations

from wardline.specs.tables import ColumnSpec, TableSpec

PATIENT_DEMOGRAPHICS = """
patient_id bigint, uuid string, given_name string, middle_name string, family_name string, Gender string, DOB date,
national_id_no string, huduma_no string, passport_no string, birth_certificate_no string, unique_patient_no string,
alien_no string, driving_license_no string, national_unique_patient_identifier string, hts_recency_id string,
nhif_number string, patient_clinic_number string, Tb_no string, CPIMS_unique_identifier string, openmrs_id string,
unique_prep_number string, district_reg_no string, hei_no string, cwc_number string, sha_number string,
shif_number string, phone_number string, birth_place string, citizenship string, email_address string,
occupation string, next_of_kin string, next_of_kin_phone string, next_of_kin_relationship string,
marital_status string, education_level string, kdod_service_number string, cadre string, kdod_rank string,
unit string, dead int, cause_of_death int, death_date date, voided int, date_created timestamp_ntz,
date_last_modified timestamp_ntz, location_id bigint
"""

HIV_FOLLOWUP = """
uuid string, encounter_id bigint, patient_id bigint, location_id bigint, visit_date date, visit_id bigint,
encounter_provider bigint, date_created timestamp_ntz, date_last_modified timestamp_ntz, visit_scheduled int,
person_present int, weight double, systolic_pressure double, diastolic_pressure double, height double,
temperature double, pulse_rate double, respiratory_rate double, oxygen_saturation double, muac double,
z_score_absolute double, z_score int, nutritional_status int, population_type int, key_population_type int,
who_stage int, who_stage_associated_oi string, presenting_complaints int, clinical_notes string,
on_anti_tb_drugs int, on_ipt int, ever_on_ipt int, cough int = -1, fever int = -1, weight_loss_poor_gain int = -1,
night_sweats int = -1, tb_case_contact int = -1, lethargy int = -1, screened_for_tb string,
spatum_smear_ordered int, chest_xray_ordered int, genexpert_ordered int, spatum_smear_result int,
chest_xray_result int, genexpert_result int, referral int, clinical_tb_diagnosis int, contact_invitation int,
evaluated_for_ipt int, has_known_allergies int, has_chronic_illnesses_cormobidities int,
has_adverse_drug_reaction int, substitution_first_line_regimen_date date,
substitution_first_line_regimen_reason int, substitution_second_line_regimen_date date,
substitution_second_line_regimen_reason int, second_line_regimen_change_date date,
second_line_regimen_change_reason int, pregnancy_status int, breastfeeding int, wants_pregnancy int,
pregnancy_outcome int, anc_number string, expected_delivery_date date, ever_had_menses int,
last_menstrual_period date, menopausal int, gravida int, parity int, full_term_pregnancies int,
abortion_miscarriages int, family_planning_status int, family_planning_method int,
reason_not_using_family_planning int, tb_status int, started_anti_TB int, tb_rx_date date, tb_treatment_no string,
general_examination string, system_examination int, skin_findings int, eyes_findings int, ent_findings int,
chest_findings int, cvs_findings int, abdomen_findings int, cns_findings int, genitourinary_findings int,
prophylaxis_given string, ctx_adherence int, ctx_dispensed int, dapsone_adherence int, dapsone_dispensed int,
inh_dispensed int, arv_adherence int, poor_arv_adherence_reason int, poor_arv_adherence_reason_other string,
pwp_disclosure int, pwp_pead_disclosure int, pwp_partner_tested int, condom_provided int,
substance_abuse_screening int, screened_for_sti int, cacx_screening int, sti_partner_notification int,
experienced_gbv int, depression_screening int, at_risk_population int, system_review_finding int,
next_appointment_date date, refill_date date, appointment_consent int, next_appointment_reason int, stability int,
differentiated_care_group int, differentiated_care int, established_differentiated_care int, insurance_type int,
other_insurance_specify string, insurance_status int, voided int
"""

LABORATORY_EXTRACT = """
uuid string, encounter_id bigint, patient_id bigint, location_id bigint, visit_date date, visit_id bigint,
order_id string, lab_test string, urgency string, order_reason string, order_test_name string, obs_id bigint,
result_test_name string, result_name string, set_member_conceptId string, test_result string,
date_test_requested date, date_test_result_received date, test_requested_by bigint, date_created timestamp_ntz,
date_last_modified timestamp_ntz, created_by bigint, voided int
"""

DRUG_EVENT = """
uuid string, patient_id bigint, date_started date, visit_date date, provider bigint, encounter_id bigint,
program string, regimen string, regimen_name string, regimen_line string, discontinued int,
regimen_discontinued string, regimen_stopped int, date_discontinued date, reason_discontinued int,
reason_discontinued_other string, date_created timestamp_ntz, date_last_modified timestamp_ntz, voided int
"""

PATIENT_TRIAGE = """
uuid string, encounter_id bigint, patient_id bigint, location_id bigint, visit_date date, visit_id bigint,
encounter_provider bigint, date_created timestamp_ntz, date_last_modified timestamp_ntz, visit_reason string,
complaint_today string, complaint_duration double, weight double, height double, systolic_pressure double,
diastolic_pressure double, temperature double, temperature_collection_mode int, pulse_rate double,
respiratory_rate double, oxygen_saturation double, oxygen_saturation_collection_mode int, muac double,
z_score_absolute double, z_score int, nutritional_status int, nutritional_intervention int,
last_menstrual_period date, hpv_vaccinated int, voided int
"""

ADVERSE_EVENTS = """
uuid string, form string, provider bigint, patient_id bigint, visit_id bigint, visit_date date, location_id bigint,
encounter_id bigint, obs_id bigint, cause int, adverse_event int, severity int, start_date date, action_taken int,
voided int, date_created timestamp_ntz, date_last_modified timestamp_ntz
"""

VIRAL_LOAD = """
uuid string, encounter_id bigint, patient_id bigint, location_id bigint, visit_date date, order_date date,
date_of_result date, order_reason string, previous_vl_result string, current_vl_result string,
previous_vl_date date, previous_vl_reason string, vl_months_since_hiv_enrollment int,
vl_months_since_otz_enrollment int, eligibility string, date_created timestamp_ntz,
date_last_modified timestamp_ntz, voided int
"""

PATIENT_PROGRAM = """
uuid string, patient_id bigint, location_id bigint, program string, date_enrolled date, date_completed date,
outcome int, date_created timestamp_ntz, date_last_modified timestamp_ntz, voided int
"""

# What the jobs here call a column, and its published name.
PUBLISHED_NAMES: dict[str, dict[str, str]] = {
    "patient_demographics": {
        "passport_number": "passport_no", "birth_certificate": "birth_certificate_no",
        "unique_patient_number": "unique_patient_no", "clinic_number": "patient_clinic_number",
        "tb_number": "Tb_no", "medical_record_number": "openmrs_id", "hei_number": "hei_no"},
    "adverse_events": {"obs_group_id": "obs_id"},
    "viral_load": {
        "previous_result": "previous_vl_result", "current_result": "current_vl_result",
        "previous_date": "previous_vl_date", "previous_reason": "previous_vl_reason",
        "months_since_hiv_enrollment": "vl_months_since_hiv_enrollment"},
}


def _spec(name: str, layout: str) -> TableSpec:
    columns = []
    for column in layout.split(","):
        described, _, default = column.partition("=")
        label, kind = described.split()
        columns.append(ColumnSpec(label, kind, int(default) if default else None))
    return TableSpec(name, tuple(columns))


PUBLISHED: dict[str, TableSpec] = {name: _spec(name, layout) for name, layout in (
    ("patient_demographics", PATIENT_DEMOGRAPHICS), ("patient_hiv_followup", HIV_FOLLOWUP),
    ("laboratory_extract", LABORATORY_EXTRACT), ("drug_event", DRUG_EVENT), ("patient_triage", PATIENT_TRIAGE),
    ("adverse_events", ADVERSE_EVENTS), ("viral_load", VIRAL_LOAD), ("patient_program", PATIENT_PROGRAM))}
