"""The staging tables, their keys and how each one's warehouse export differs.

Names omit the ``etl_`` prefix. Most export tables carry their staging
table's columns unchanged; the few differences are listed here as data, so
that any staging table can be exported by rule without restating its columns.
"""

from __future__ import annotations

from dataclasses import dataclass

# Every staging table with its primary key; an empty key means none is declared.
STAGING_KEYS: dict[str, tuple[str, ...]] = {
    "script_status": ("id",),
    "patient_demographics": ("patient_id",),
    "hiv_enrollment": ("encounter_id",),
    "patient_hiv_followup": ("encounter_id",),
    "laboratory_extract": ("uuid",),
    "pharmacy_extract": ("obs_group_id",),
    "patient_program_discontinuation": ("encounter_id",),
    "mch_enrollment": ("encounter_id",),
    "mch_antenatal_visit": ("encounter_id",),
    "mchs_delivery": ("encounter_id",),
    "mchs_discharge": ("encounter_id",),
    "mch_postnatal_visit": ("encounter_id",),
    "hei_enrollment": ("encounter_id",),
    "hei_follow_up_visit": ("encounter_id",),
    "immunization": ("encounter_id",),
    "tb_enrollment": ("encounter_id",),
    "tb_follow_up_visit": ("encounter_id",),
    "tb_screening": ("encounter_id",),
    "patients_booked_today": ("id",),
    "missed_appointments": ("id",),
    "drug_event": ("uuid",),
    "hts_test": ("encounter_id",),
    "hts_referral_and_linkage": ("encounter_id",),
    "hts_referral": ("encounter_id",),
    "ipt_screening": ("obs_id",),
    "ipt_follow_up": ("encounter_id",),
    "ccc_defaulter_tracing": ("encounter_id",),
    "ART_preparation": ("encounter_id",),
    "enhanced_adherence": ("encounter_id",),
    "patient_triage": ("encounter_id",),
    "generalized_anxiety_disorder": ("encounter_id",),
    "prep_behaviour_risk_assessment": ("encounter_id",),
    "prep_monthly_refill": ("encounter_id",),
    "prep_discontinuation": ("encounter_id",),
    "prep_enrolment": ("encounter_id",),
    "prep_followup": ("encounter_id",),
    "progress_note": ("encounter_id",),
    "ipt_initiation": ("encounter_id",),
    "ipt_outcome": ("encounter_id",),
    "hts_linkage_tracing": ("encounter_id",),
    "patient_program": ("uuid",),
    "person_address": ("uuid",),
    "otz_activity": ("encounter_id",),
    "otz_enrollment": ("encounter_id",),
    "ovc_enrolment": ("encounter_id",),
    "cervical_cancer_screening": ("encounter_id",),
    "patient_contact": (),
    "client_trace": (),
    "viral_load": ("encounter_id",),
    "contact": ("encounter_id",),
    "client_enrollment": ("encounter_id",),
    "clinical_visit": ("encounter_id",),
    "peer_calendar": ("encounter_id",),
    "sti_treatment": ("encounter_id",),
    "peer_tracking": ("encounter_id",),
    "treatment_verification": ("encounter_id",),
    "PrEP_verification": ("encounter_id",),
    "alcohol_drug_abuse_screening": ("encounter_id",),
    "gbv_screening": ("encounter_id",),
    "gbv_screening_action": ("obs_id",),
    "violence_reporting": ("encounter_id",),
    "link_facility_tracking": ("encounter_id",),
    "depression_screening": ("encounter_id",),
    "adverse_events": ("obs_id",),
    "allergy_chronic_illness": ("obs_id",),
    "pre_hiv_enrollment_art": ("obs_id",),
    "covid19_assessment": (),
    "vmmc_enrolment": (),
    "vmmc_circumcision_procedure": (),
    "vmmc_medical_history": (),
    "vmmc_client_followup": (),
    "vmmc_post_operation_assessment": (),
    "hts_eligibility_screening": ("encounter_id",),
    "patient_appointment": ("patient_appointment_id",),
    "drug_order": ("encounter_id",),
    "preventive_services": ("patient_id", "encounter_id", "obs_group_id"),
    "overdose_reporting": ("encounter_id",),
    "art_fast_track": (),
    "clinical_encounter": ("encounter_id",),
    "pep_management_survivor": ("encounter_id",),
    "sgbv_pep_followup": ("encounter_id",),
    "sgbv_post_rape_care": ("encounter_id",),
    "gbv_physical_emotional_abuse": ("encounter_id",),
    "family_planning": ("encounter_id",),
    "physiotherapy": ("encounter_id",),
    "psychiatry": ("encounter_id",),
    "kvp_clinical_enrollment": ("encounter_id",),
    "special_clinics": ("encounter_id",),
    "high_iit_intervention": ("encounter_id",),
    "home_visit_checklist": ("encounter_id",),
    "ncd_enrollment": ("encounter_id",),
    "adr_assessment_tool": ("encounter_id",),
    "atp_disclosure_readiness_assessment": ("encounter_id",),
    "atp_taking_charge_tracking": ("encounter_id",),
    "atp_transition_readiness_assessment": ("encounter_id",),
    "ncd_followup": ("encounter_id",),
    "inpatient_admission": ("encounter_id",),
    "inpatient_discharge": ("encounter_id",),
    "doctor_progress_note": ("encounter_id",),
}

# Staging tables with no warehouse export.
NOT_EXPORTED = frozenset({
    "script_status", "patients_booked_today", "missed_appointments", "adr_assessment_tool",
    "atp_disclosure_readiness_assessment", "atp_taking_charge_tracking",
    "atp_transition_readiness_assessment"})

# Export tables named differently from their staging table.
EXPORT_NAMES = {"immunization": "hei_immunization"}


@dataclass(frozen=True)
class ExportChange:
    """How an export table differs from its staging table.

    ``added`` columns (name, Spark type) are appended, NULL unless the rows
    already carry them; ``dropped`` columns are left out; ``retyped``
    columns (name, Spark type) are cast, values that do not fit becoming NULL.
    """
    added: tuple[tuple[str, str], ...] = ()
    dropped: tuple[str, ...] = ()
    retyped: tuple[tuple[str, str], ...] = ()


_VOIDED = ("voided", "int")
_UUID = ("uuid", "string")
_STAMPS = (("date_created", "timestamp_ntz"), ("date_last_modified", "timestamp_ntz"))

EXPORT_CHANGES: dict[str, ExportChange] = {
    "laboratory_extract": ExportChange(added=(_VOIDED,)),
    "patient_program_discontinuation": ExportChange(added=(_VOIDED,)),
    "mch_enrollment": ExportChange(added=(_VOIDED,)),
    "mch_antenatal_visit": ExportChange(added=(_VOIDED,)),
    "mchs_delivery": ExportChange(added=(_VOIDED,)),
    "mchs_discharge": ExportChange(added=(_VOIDED,),
                                   retyped=(("birth_notification_number", "int"),)),
    "mch_postnatal_visit": ExportChange(added=(_VOIDED,),
                                        retyped=(("family_planning_method", "int"),)),
    "hei_enrollment": ExportChange(added=(_VOIDED,)),
    "hei_follow_up_visit": ExportChange(added=(_VOIDED,)),
    "immunization": ExportChange(added=(_UUID, _VOIDED)),
    "tb_enrollment": ExportChange(added=(_VOIDED,)),
    "tb_follow_up_visit": ExportChange(added=(_VOIDED,)),
    "tb_screening": ExportChange(added=(_VOIDED,)),
    "hts_test": ExportChange(added=(_UUID,)),
    "hts_referral_and_linkage": ExportChange(added=(_UUID,)),
    "hts_referral": ExportChange(added=(_UUID,)),
    "ccc_defaulter_tracing": ExportChange(added=(_VOIDED,)),
    "ART_preparation": ExportChange(added=(_VOIDED,)),
    "enhanced_adherence": ExportChange(added=(_VOIDED,)),
    "vmmc_medical_history": ExportChange(added=(("other_services_referral", "string"),)),
    "preventive_services": ExportChange(added=(_UUID,)),
    "clinical_encounter": ExportChange(added=_STAMPS),
    "pep_management_survivor": ExportChange(added=_STAMPS),
    "sgbv_pep_followup": ExportChange(added=_STAMPS),
    "sgbv_post_rape_care": ExportChange(added=_STAMPS),
    "gbv_physical_emotional_abuse": ExportChange(added=_STAMPS),
    "family_planning": ExportChange(added=_STAMPS),
    "physiotherapy": ExportChange(added=_STAMPS),
    "psychiatry": ExportChange(added=_STAMPS),
    "kvp_clinical_enrollment": ExportChange(retyped=(("consent_followup", "int"),)),
    "special_clinics": ExportChange(added=(_VOIDED,),
                                    retyped=(("date_created", "date"),
                                             ("date_last_modified", "date"))),
    "high_iit_intervention": ExportChange(added=(_VOIDED,)),
    "home_visit_checklist": ExportChange(added=(_VOIDED,)),
    "ncd_enrollment": ExportChange(dropped=("diabetes_diagnosis_date",)),
}

# Columns that point at the patient table, tried in this order; the contact
# table also points at the index patient through ``patient_related_to``.
PATIENT_REFERENCES = ("patient_id", "client_id")
EXTRA_PATIENT_REFERENCES = {"patient_contact": ("patient_related_to",)}


def exported_tables() -> list[str]:
    """Staging tables that have a warehouse export, in declared order."""
    return [t for t in STAGING_KEYS if t not in NOT_EXPORTED]


def export_name(table: str) -> str:
    return EXPORT_NAMES.get(table, table)
