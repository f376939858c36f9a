"""Reporting mart layouts: each output column and how it is made from staging.

A mart is one ``select`` over a staging table. Each column is one of

* ``Copy(name)`` -- copied as stored;
* ``Decode(name, pairs, default)`` -- a coded column turned into its label;
* ``TextDecode(name, pairs, default)`` -- the same for codes stored as text;
* ``Groups(name, groups, default)`` -- sets of codes mapped to one label;
* ``Flag(name, value, yes, no)`` -- a 0/1 flag turned into words.

Labels belong to the column: the same code reads differently in different
columns, so every decode carries its own list. Where a list repeats a code,
the first label wins.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Union


@dataclass(frozen=True)
class Copy:
    name: str


@dataclass(frozen=True)
class Decode:
    name: str
    pairs: tuple[tuple[int, str], ...]
    default: str | None = ""
    source: str | None = None      # staging column read, when it differs from ``name``

    @property
    def column(self) -> str:
        return self.source or self.name


@dataclass(frozen=True)
class TextDecode:
    name: str
    pairs: tuple[tuple[int, str], ...]
    default: str | None = ""
    source: str | None = None

    @property
    def column(self) -> str:
        return self.source or self.name


@dataclass(frozen=True)
class Groups:
    name: str
    groups: tuple[tuple[tuple[int, ...], str], ...]
    default: str | None = ""


@dataclass(frozen=True)
class Flag:
    name: str
    value: int = 1
    yes: str = "Yes"
    no: str = "NO"


MartColumn = Union[Copy, Decode, TextDecode, Groups, Flag]


@dataclass(frozen=True)
class MartSpec:
    """A mart: its name, its staging table and its columns.

    ``copy_all`` copies every staging column as it is (``columns`` is then
    empty); ``live_patients_only`` keeps rows whose patient is live.
    """
    name: str
    source: str
    columns: tuple[MartColumn, ...]
    live_patients_only: bool = False
    copy_all: bool = False


def _copies(*names: str) -> tuple[Copy, ...]:
    return tuple(Copy(n) for n in names)


YES_NO = ((1065, "Yes"), (1066, "No"))

# WHO clinical stage: adult and paediatric codes of each stage.
WHO_STAGES = (((1204, 1220), "WHO Stage1"), ((1205, 1221), "WHO Stage2"),
              ((1206, 1222), "WHO Stage3"), ((1207, 1223), "WHO Stage4"))

# Nutritional status labels of the follow-up form.
FOLLOWUP_NUTRITION = ((1115, "Normal"), (163302, "Severe acute malnutrition"),
                      (163303, "Moderate acute malnutrition"), (114413, "Overweight/Obese"))

# Nutritional status labels of the triage form; 114413 is listed twice and its
# first label wins. The unclosed parenthesis is part of the stored label.
TRIAGE_NUTRITION = ((1115, "Normal"), (163302, "Severe acute malnutrition"),
                    (163303, "Moderate acute malnutrition"), (114413, "Overweight/Obese"),
                    (114413, "Overweight"), (164125, "Nutritional wasting"),
                    (164131, "Severe (-3 SD and -4 SD"), (123815, "Moderate (-2 SD)"),
                    (123814, "Mild (-1 SD)"))

# Reasons a regimen was stopped.
DISCONTINUATION_REASONS = (
    (102, "Drug toxicity"), (160567, "New diagnosis of Tuberculosis"),
    (160569, "Virologic failure"), (159598, "Non-compliance with treatment or therapy"),
    (1754, "Medications unavailable"), (1434, "Currently pregnant"),
    (1253, "Completed PMTCT"), (843, "Regimen failure"), (5622, "Other"),
    (160559, "Risk of pregnancy"), (160561, "New drug available"))

# Drugs named as the cause of an adverse event.
ADVERSE_EVENT_CAUSES = (
    (70056, "Abicavir"), (162298, "ACE inhibitors"), (70878, "Allopurinol"),
    (155060, "Aminoglycosides"), (162299, "ARBs (angiotensin II receptor blockers)"),
    (103727, "Aspirin"), (71647, "Atazanavir"), (72822, "Carbamazepine"),
    (162301, "Cephalosporins"), (73300, "Chloroquine"), (73667, "Codeine"),
    (74807, "Didanosine"), (75523, "Efavirenz"), (162302, "Erythromycins"),
    (75948, "Ethambutol"), (77164, "Griseofulvin"), (162305, "Heparins"),
    (77675, "Hydralazine"), (78280, "Isoniazid"), (794, "Lopinavir/ritonavir"),
    (80106, "Morphine"), (80586, "Nevirapine"), (80696, "Nitrofurans"),
    (162306, "Non-steroidal anti-inflammatory drugs"), (81723, "Penicillamine"),
    (81724, "Penicillin"), (81959, "Phenolphthaleins"), (82023, "Phenytoin"),
    (82559, "Procainamide"), (82900, "Pyrazinamide"), (83018, "Quinidine"),
    (767, "Rifampin"), (162307, "Statins"), (84309, "Stavudine"),
    (162170, "Sulfonamides"), (84795, "Tenofovir"), (84893, "Tetracycline"),
    (86663, "Zidovudine"), (5622, "Other"))

# Adverse events themselves.
ADVERSE_EVENTS = (
    (1067, "Unknown"), (121629, "Anaemia"), (148888, "Anaphylaxis"), (148787, "Angioedema"),
    (120148, "Arrhythmia"), (108, "Bronchospasm"), (143264, "Cough"), (142412, "Diarrhea"),
    (118773, "Dystonia"), (140238, "Fever"), (140039, "Flushing"), (139581, "GI upset"),
    (139084, "Headache"), (159098, "Hepatotoxicity"), (111061, "Hives"),
    (117399, "Hypertension"), (879, "Itching"), (121677, "Mental status change"),
    (159347, "Musculoskeletal pain"), (121, "Myalgia"), (512, "Rash"), (114403, "Pain"),
    (147241, "Bleeding"), (135693, "Anaesthetic Reaction"), (167126, "Excessive skin removed"),
    (156911, "Damage to the penis"), (152045, "Problems with appearance"),
    (156567, "Hematoma/Swelling"), (139510, "Infection/Swelling"),
    (118771, "Difficulty or pain when urinating"),
    (163799, "Wound disruption (without signs of hematoma or infection)"), (5622, "Other"))

# Severity of an adverse event.
ADVERSE_EVENT_SEVERITY = ((1498, "Mild"), (1499, "Moderate"), (1500, "Severe"),
                          (162819, "Fatal"), (1067, "Unknown"))

# Action taken after an adverse event.
ADVERSE_EVENT_ACTIONS = ((1257, "CONTINUE REGIMEN"), (1259, "SWITCHED REGIMEN"),
                         (981, "CHANGED DOSE"), (1258, "SUBSTITUTED DRUG"), (1107, "NONE"),
                         (1260, "STOP"), (5622, "Other"))


PATIENT_DEMOGRAPHICS = MartSpec("patient_demographics", "patient_demographics", (
    *_copies("patient_id", "uuid", "given_name", "middle_name", "family_name", "gender", "dob",
             "national_id_no", "phone_number", "marital_status", "occupation", "location_id"),
    Flag("dead"),
    *_copies("death_date", "voided", "date_created", "date_last_modified"),
))

HIV_FOLLOWUP = MartSpec("hiv_followup", "patient_hiv_followup", (
    *_copies("encounter_id", "uuid", "patient_id", "location_id", "visit_date", "visit_id",
             "date_created", "date_last_modified"),
    Decode("visit_scheduled", ((1, "scheduled"), (2, "unscheduled"))),
    *_copies("weight", "height"),
    Groups("who_stage", WHO_STAGES),
    Decode("nutritional_status", FOLLOWUP_NUTRITION),
    Decode("arv_adherence", ((159405, "Good"), (163794, "Inadequate"), (159407, "Poor"))),
    Decode("on_ipt", YES_NO),
    Decode("cough", ((159799, "Yes"),)),
    TextDecode("prophylaxis_given", ((105281, "Cotrimoxazole"), (74250, "Dapsone"),
                                     (1107, "None")), default=None),
    Decode("pregnancy_status", YES_NO),
    Copy("clinical_notes"),
    Copy("next_appointment_date"),
    Decode("next_appointment_reason", ((160523, "Follow up"), (1283, "Lab tests"),
                                       (159382, "Counseling"), (160521, "Pharmacy Refill"),
                                       (5622, "Other"))),
    Decode("differentiated_care", ((164942, "Standard Care"), (164943, "Fast Track"),
                                   (164944, "Community ART Distribution Points(CAPD)"),
                                   (164945, "Peer Led Community ART Group(PCAG)")),
           default=None),
))

LABORATORY_EXTRACT = MartSpec("laboratory_extract", "laboratory_extract", _copies(
    "uuid", "encounter_id", "patient_id", "location_id", "visit_date", "order_id", "lab_test",
    "order_reason", "test_result", "date_test_requested", "date_test_result_received",
    "date_created", "date_last_modified"))

DRUG_EVENT = MartSpec("drug_event", "drug_event", (
    *_copies("uuid", "patient_id", "date_started", "visit_date", "encounter_id", "program",
             "regimen", "regimen_name", "regimen_line", "discontinued", "date_discontinued"),
    Decode("reason_discontinued", DISCONTINUATION_REASONS),
    Copy("reason_discontinued_other"),
))

TRIAGE = MartSpec("triage", "patient_triage", (
    *_copies("encounter_id", "patient_id", "location_id", "visit_date", "weight", "height",
             "systolic_pressure", "diastolic_pressure", "temperature", "pulse_rate",
             "respiratory_rate", "oxygen_saturation", "muac"),
    Decode("nutritional_status", TRIAGE_NUTRITION, default=None),
))

ADVERSE_EVENTS_MART = MartSpec("adverse_events", "adverse_events", (
    *_copies("encounter_id", "obs_group_id", "patient_id", "visit_date"),
    Decode("cause", ADVERSE_EVENT_CAUSES, default=None),
    Decode("adverse_event", ADVERSE_EVENTS, default=None),
    Decode("severity", ADVERSE_EVENT_SEVERITY, default=None),
    Copy("start_date"),
    Decode("action_taken", ADVERSE_EVENT_ACTIONS, default=None),
))

# Laboratory rows of live patients only, as the testing marts keep them.
ACTIVE_PATIENT_LABS = MartSpec("active_patient_laboratory", "laboratory_extract", _copies(
    "uuid", "patient_id", "lab_test", "test_result", "visit_date", "voided"),
    live_patients_only=True)

# Marts that copy their staging columns unchanged, in the listed order.
ART_PREPARATION = MartSpec("art_preparation", "ART_preparation", _copies(
    "uuid", "patient_id", "visit_id", "visit_date", "location_id", "encounter_id", "provider",
    "understands_hiv_art_benefits", "screened_negative_substance_abuse",
    "screened_negative_psychiatric_illness", "HIV_status_disclosure", "trained_drug_admin",
    "caregiver_committed", "adherance_barriers_identified", "caregiver_location_contacts_known",
    "ready_to_start_art", "identified_drug_time", "treatment_supporter_engaged",
    "support_grp_meeting_awareness", "enrolled_in_reminder_system"))

ENHANCED_ADHERENCE = MartSpec("enhanced_adherence", "enhanced_adherence", _copies(
    "uuid", "patient_id", "visit_id", "visit_date", "location_id", "encounter_id", "provider",
    "session_number", "first_session_date", "pill_count", "MMAS4_1_forgets_to_take_meds",
    "MMAS4_2_careless_taking_meds", "MMAS4_3_stops_on_reactive_meds",
    "MMAS4_4_stops_meds_on_feeling_good", "MMSA8_1_took_meds_yesterday",
    "MMSA8_2_stops_meds_on_controlled_symptoms", "MMSA8_3_struggles_to_comply_tx_plan",
    "MMSA8_4_struggles_remembering_taking_meds", "arv_adherence", "has_vl_results",
    "vl_results_suppressed", "vl_results_feeling", "cause_of_high_vl", "way_forward",
    "patient_hiv_knowledge", "patient_drugs_uptake", "patient_drugs_reminder_tools",
    "patient_drugs_uptake_during_travels", "patient_drugs_side_effects_response",
    "patient_drugs_uptake_most_difficult_times", "patient_drugs_daily_uptake_feeling",
    "patient_ambitions", "patient_has_people_to_talk", "patient_enlisting_social_support",
    "patient_income_sources", "patient_challenges_reaching_clinic",
    "patient_worried_of_accidental_disclosure", "patient_treated_differently",
    "stigma_hinders_adherence", "patient_tried_faith_healing", "patient_adherence_improved",
    "patient_doses_missed", "review_and_barriers_to_adherence", "other_referrals",
    "appointments_honoured", "referral_experience", "home_visit_benefit", "adherence_plan",
    "next_appointment_date"))

CLIENT_TRACE = MartSpec("client_trace", "client_trace", _copies(
    "id", "uuid", "date_created", "encounter_date", "client_id", "contact_type", "status",
    "unique_patient_no", "facility_linked_to", "health_worker_handed_to", "remarks",
    "appointment_date", "voided"))

PREP_MONTHLY_REFILL = MartSpec("prep_monthly_refill", "prep_monthly_refill", _copies(
    "uuid", "provider", "patient_id", "visit_id", "visit_date", "location_id", "encounter_id",
    "date_created", "date_last_modified", "assessed_for_behavior_risk",
    "risk_for_hiv_positive_partner", "client_assessment", "adherence_assessment",
    "poor_adherence_reasons", "other_poor_adherence_reasons", "adherence_counselling_done",
    "prep_status", "switching_option", "switching_date", "prep_type", "prescribed_prep_today",
    "prescribed_regimen", "prescribed_regimen_months", "number_of_condoms_issued",
    "prep_discontinue_reasons", "prep_discontinue_other_reasons", "appointment_given",
    "next_appointment", "remarks", "voided"))

CERVICAL_CANCER_SCREENING = MartSpec(
    "cervical_cancer_screening", "cervical_cancer_screening", _copies(
    "uuid", "encounter_id", "encounter_provider", "patient_id", "visit_id", "visit_date",
    "location_id", "date_created", "date_last_modified", "visit_type", "screening_type",
    "post_treatment_complication_cause", "post_treatment_complication_other", "cervical_cancer",
    "colposcopy_screening_method", "hpv_screening_method", "pap_smear_screening_method",
    "via_vili_screening_method", "colposcopy_screening_result", "hpv_screening_result",
    "pap_smear_screening_result", "via_vili_screening_result", "colposcopy_treatment_method",
    "hpv_treatment_method", "pap_smear_treatment_method", "via_vili_treatment_method",
    "colorectal_cancer", "fecal_occult_screening_method", "colonoscopy_method",
    "fecal_occult_screening_results", "colonoscopy_method_results",
    "fecal_occult_screening_treatment", "colonoscopy_method_treatment", "retinoblastoma_cancer",
    "retinoblastoma_eua_screening_method", "retinoblastoma_gene_method",
    "retinoblastoma_eua_screening_results", "retinoblastoma_gene_method_results",
    "retinoblastoma_eua_treatment", "retinoblastoma_gene_treatment", "prostate_cancer",
    "digital_rectal_prostate_examination", "digital_rectal_prostate_results",
    "digital_rectal_prostate_treatment", "prostatic_specific_antigen_test",
    "prostatic_specific_antigen_results", "prostatic_specific_antigen_treatment", "oral_cancer",
    "oral_cancer_visual_exam_method", "oral_cancer_cytology_method",
    "oral_cancer_imaging_method", "oral_cancer_biopsy_method", "oral_cancer_visual_exam_results",
    "oral_cancer_cytology_results", "oral_cancer_imaging_results", "oral_cancer_biopsy_results",
    "oral_cancer_visual_exam_treatment", "oral_cancer_cytology_treatment",
    "oral_cancer_imaging_treatment", "oral_cancer_biopsy_treatment", "breast_cancer",
    "clinical_breast_examination_screening_method", "ultrasound_screening_method",
    "mammography_smear_screening_method", "clinical_breast_examination_screening_result",
    "ultrasound_screening_result", "mammography_screening_result",
    "clinical_breast_examination_treatment_method", "ultrasound_treatment_method",
    "breast_tissue_diagnosis", "breast_tissue_diagnosis_date", "reason_tissue_diagnosis_not_done",
    "mammography_treatment_method", "referred_out", "referral_facility", "referral_reason",
    "followup_date", "hiv_status", "smoke_cigarattes", "other_forms_tobacco", "take_alcohol",
    "previous_treatment", "previous_treatment_specify", "signs_symptoms",
    "signs_symptoms_specify", "family_history", "number_of_years_smoked",
    "number_of_cigarette_per_day", "clinical_notes", "voided"))

KP_CONTACT = MartSpec("kp_contact", "contact", _copies(
    "uuid", "client_id", "visit_id", "visit_date", "location_id", "encounter_id",
    "encounter_provider", "date_created", "date_last_modified", "patient_type",
    "transfer_in_date", "date_first_enrolled_in_kp", "facility_transferred_from",
    "key_population_type", "priority_population_type", "implementation_county",
    "implementation_subcounty", "implementation_ward", "contacted_by_peducator", "program_name",
    "frequent_hotspot_name", "frequent_hotspot_type", "year_started_sex_work",
    "year_started_sex_with_men", "year_started_drugs", "avg_weekly_sex_acts",
    "avg_weekly_anal_sex_acts", "avg_daily_drug_injections", "contact_person_name",
    "contact_person_alias", "contact_person_phone", "voided"))

KP_CLIENT_ENROLLMENT = MartSpec("kp_client_enrollment", "client_enrollment", _copies(
    "uuid", "client_id", "visit_id", "visit_date", "location_id", "encounter_id",
    "encounter_provider", "date_created", "date_last_modified", "contacted_for_prevention",
    "has_regular_free_sex_partner", "year_started_sex_work", "year_started_sex_with_men",
    "year_started_drugs", "has_expereienced_sexual_violence",
    "has_expereienced_physical_violence", "ever_tested_for_hiv", "test_type",
    "share_test_results", "willing_to_test", "test_decline_reason", "receiving_hiv_care",
    "care_facility_name", "ccc_number", "vl_test_done", "vl_results_date",
    "contact_for_appointment", "contact_method", "buddy_name", "buddy_phone_number", "voided"))

KP_PEER_CALENDAR = MartSpec("kp_peer_calendar", "peer_calendar", _copies(
    "uuid", "client_id", "visit_id", "visit_date", "location_id", "encounter_id",
    "encounter_provider", "date_created", "date_last_modified", "hotspot_name", "typology",
    "other_hotspots", "weekly_sex_acts", "monthly_condoms_required", "weekly_anal_sex_acts",
    "monthly_lubes_required", "daily_injections", "monthly_syringes_required",
    "years_in_sexwork_drugs", "experienced_violence", "service_provided_within_last_month",
    "monthly_n_and_s_distributed", "monthly_male_condoms_distributed",
    "monthly_lubes_distributed", "monthly_female_condoms_distributed",
    "monthly_self_test_kits_distributed", "received_clinical_service", "violence_reported",
    "referred", "health_edu", "remarks", "voided"))

KP_STI_TREATMENT = MartSpec("kp_sti_treatment", "sti_treatment", _copies(
    "uuid", "client_id", "visit_id", "visit_date", "location_id", "encounter_id",
    "encounter_provider", "date_created", "date_last_modified", "visit_reason", "syndrome",
    "other_syndrome", "drug_prescription", "other_drug_prescription", "genital_exam_done",
    "lab_referral", "lab_form_number", "referred_to_facility", "facility_name",
    "partner_referral_done", "given_lubes", "no_of_lubes", "given_condoms", "no_of_condoms",
    "provider_comments", "provider_name", "appointment_date", "voided"))

KP_PEER_TRACKING = MartSpec("kp_peer_tracking", "peer_tracking", _copies(
    "uuid", "provider", "client_id", "visit_id", "visit_date", "location_id", "encounter_id",
    "tracing_attempted", "tracing_not_attempted_reason", "attempt_number", "tracing_date",
    "tracing_type", "tracing_outcome", "is_final_trace", "tracing_outcome_status",
    "voluntary_exit_comment", "status_in_program", "source_of_information", "other_informant",
    "date_created", "date_last_modified", "voided"))

KP_TREATMENT_VERIFICATION = MartSpec("kp_treatment_verification", "treatment_verification", _copies(
    "uuid", "provider", "client_id", "visit_id", "visit_date", "location_id", "encounter_id",
    "date_diagnosed_with_hiv", "art_health_facility", "ccc_number", "is_pepfar_site",
    "date_initiated_art", "current_regimen", "information_source", "cd4_test_date", "cd4",
    "vl_test_date", "viral_load", "disclosed_status", "person_disclosed_to",
    "other_person_disclosed_to", "IPT_start_date", "IPT_completion_date", "on_diff_care",
    "in_support_group", "support_group_name", "opportunistic_infection", "oi_diagnosis_date",
    "oi_treatment_start_date", "oi_treatment_end_date", "comment", "date_created",
    "date_last_modified", "voided"))

PREVENTIVE_SERVICES = MartSpec("preventive_services", "preventive_services", _copies(
    "patient_id", "visit_date", "provider", "location_id", "encounter_id",
    "malaria_prophylaxis_1", "malaria_prophylaxis_2", "malaria_prophylaxis_3",
    "tetanus_taxoid_1", "tetanus_taxoid_2", "tetanus_taxoid_3", "tetanus_taxoid_4",
    "folate_iron_1", "folate_iron_2", "folate_iron_3", "folate_iron_4", "folate_1", "folate_2",
    "folate_3", "folate_4", "iron_1", "iron_2", "iron_3", "iron_4", "mebendazole",
    "long_lasting_insecticidal_net", "comment", "date_last_modified", "date_created", "voided"))

# Drugs dispensed, with the ARV and prophylaxis flags as words.
PHARMACY_EXTRACT = MartSpec("pharmacy_extract", "pharmacy_extract", (
    *_copies("patient_id", "uuid", "visit_date", "visit_id", "encounter_id", "date_created",
             "encounter_name", "drug", "drug_name"),
    Flag("is_arv", 1, "Yes", "No"),
    Decode("is_ctx", ((105281, "SULFAMETHOXAZOLE / TRIMETHOPRIM (CTX)"),)),
    Decode("is_dapsone", ((74250, "DAPSONE"),)),
    *_copies("frequency", "duration", "duration_units", "voided", "date_voided",
             "dispensing_provider"),
))

# Reasons a patient left a programme.
DISCONTINUATION_CAUSES = (
    (159492, "Transferred Out"), (160034, "Died"), (160432, "Died"), (5240, "Lost to Follow"),
    (819, "Cannot afford Treatment"), (5622, "Other"), (1067, "Unknown"),
    (164349, "Stopped Treatment"))

# Broad causes of death.
DEATH_REASONS = (
    (163324, "HIV disease resulting in TB"),
    (116030, "HIV disease resulting in cancer"),
    (160159, "HIV disease resulting in other infectious and parasitic diseases"),
    (160158, "Other HIV disease resulting in other diseases or conditions leading to death"),
    (145439, "Other HIV disease resulting in other diseases or conditions leading to death"),
    (133478, "Other natural causes not directly related to HIV"),
    (123812, "Non-natural causes"),
    (42917, "Unknown cause"))

# Specific causes of death.
SPECIFIC_DEATH_CAUSES = (
    (165609, "COVID-19 Complications"),
    (145439, "Non-communicable diseases such as Diabetes and hypertension"),
    (156673, "HIV disease resulting in mycobacterial infection"),
    (155010, "HIV disease resulting in Kaposis sarcoma"),
    (156667, "HIV disease resulting in Burkitts lymphoma"),
    (115195, "HIV disease resulting in other types of non-Hodgkin lymphoma"),
    (157593, "HIV disease resulting in other malignant neoplasms of lymphoid and haematopoietic "
             "and related tissue"),
    (156672, "HIV disease resulting in multiple malignant neoplasms"),
    (159988, "HIV disease resulting in other malignant neoplasms"),
    (5333, "HIV disease resulting in other bacterial infections"),
    (116031, "HIV disease resulting in unspecified malignant neoplasms"),
    (123122, "HIV disease resulting in other viral infections"),
    (156669, "HIV disease resulting in cytomegaloviral disease"),
    (156668, "HIV disease resulting in candidiasis"),
    (5350, "HIV disease resulting in other mycoses"),
    (882, "HIV disease resulting in Pneumocystis jirovecii pneumonia - HIV disease resulting in "
          "Pneumocystis carinii pneumonia"),
    (156671, "HIV disease resulting in multiple infections"),
    (160159, "HIV disease resulting in other infectious and parasitic diseases"),
    (171, "HIV disease resulting in unspecified infectious or parasitic disease - HIV disease "
          "resulting in infection NOS"),
    (156670, "HIV disease resulting in other specified diseases including encephalopathy or "
             "lymphoid interstitial pneumonitis or wasting syndrome and others"),
    (160160, "HIV disease resulting in other conditions including acute HIV infection syndrome or "
             "persistent generalized lymphadenopathy or hematological and immunological "
             "abnormalities and others"),
    (161548, "HIV disease resulting in Unspecified HIV disease"))

PATIENT_PROGRAM_DISCONTINUATION = MartSpec(
    "patient_program_discontinuation", "patient_program_discontinuation", (
        *_copies("patient_id", "uuid", "visit_id", "visit_date", "program_uuid", "program_name",
                 "encounter_id"),
        Decode("discontinuation_reason", DISCONTINUATION_CAUSES),
        *_copies("date_died", "transfer_facility", "transfer_date"),
        Decode("death_reason", DEATH_REASONS),
        Decode("specific_death_cause", SPECIFIC_DEATH_CAUSES),
        *_copies("natural_causes", "non_natural_cause"),
    ))

# Where a mother or baby was referred from or to.
REFERRED_FROM = ((1537, "Another Health Facility"), (163488, "Community Unit"), (1175, "N/A"))
REFERRED_TO = ((1537, "Another Health Facility"), (163488, "Community Unit"),
               (165093, "HIV Preventive services"), (1175, "N/A"))

MCH_DISCHARGE = MartSpec("mch_discharge", "mchs_discharge", (
    *_copies("patient_id", "uuid", "provider", "visit_id", "visit_date", "location_id",
             "encounter_id", "date_created"),
    Decode("counselled_on_feeding", YES_NO),
    Decode("baby_status", ((163016, "Alive"), (160432, "Dead"))),
    Decode("vitamin_A_dispensed", (*YES_NO, (1067, "Unknown"))),
    *_copies("birth_notification_number", "condition_of_mother", "discharge_date"),
    Decode("referred_from", REFERRED_FROM),
    Decode("referred_to", REFERRED_TO),
    Copy("clinical_notes"),
))

TB_FOLLOW_UP_VISIT = MartSpec("tb_follow_up_visit", "tb_follow_up_visit", (
    *_copies("patient_id", "uuid", "provider", "visit_id", "visit_date", "location_id",
             "encounter_id"),
    Decode("spatum_test", ((160022, "ZN Smear Microscopy"), (161880, "Fluorescence Microscopy"))),
    Decode("spatum_result", ((159985, "Scanty"), (1362, "+"), (1363, "++"), (1364, "+++"),
                             (664, "Negative"))),
    *_copies("result_serial_number", "quantity", "date_test_done"),
    Decode("bacterial_colonie_growth", ((703, "Growth"), (664, "No growth"))),
    Copy("number_of_colonies"),
    Decode("resistant_s", ((84360, "S"),)),
    Decode("resistant_r", ((767, "R"),)),
    Decode("resistant_inh", ((78280, "INH"),)),
    Decode("resistant_e", ((75948, "E"),)),
    Decode("sensitive_s", ((84360, "S"),)),
    Decode("sensitive_r", ((767, "R"),)),
    Decode("sensitive_inh", ((78280, "INH"),)),
    Decode("sensitive_e", ((75948, "E"),)),
    Copy("test_date"),
    Decode("hiv_status", ((664, "Negative"), (703, "Positive"), (1067, "Unknown"))),
    Copy("next_appointment_date"),
))

# Answers of the anxiety questionnaire. 167001 carries a malnutrition label in
# the published marts; it is kept so that outputs agree.
ANXIETY_FREQUENCY = ((160215, "Not at all"), (167000, "More than half the days"),
                     (167001, "Moderate acute malnutrition"), (167002, "Nearly every day"))
# The questionnaire has four grades; the one that the list above lacks belongs to 167001.
CORRECTED_ANXIETY_FREQUENCY = ((160215, "Not at all"), (167000, "More than half the days"),
                               (167001, "Several days"), (167002, "Nearly every day"))
ANXIETY_QUESTIONS = ("feeling_nervous_anxious", "control_worrying", "worrying_much",
                     "trouble_relaxing", "being_restless", "feeling_bad", "feeling_afraid")

GENERALIZED_ANXIETY_DISORDER = MartSpec("generalized_anxiety_disorder",
                                        "generalized_anxiety_disorder", (
    *_copies("uuid", "patient_id", "visit_id", "visit_date", "location_id", "encounter_id",
             "encounter_provider", "date_created"),
    *[Decode(c, ANXIETY_FREQUENCY) for c in ANXIETY_QUESTIONS],
    Decode("assessment_outcome", ((159410, "Minimal Anxiety"), (1498, "Mild Anxiety"),
                                  (1499, "Moderate Anxiety"), (1500, "Severe Anxiety"))),
    Copy("voided"),
))

# How often a client drinks or uses drugs, and smoking history.
USE_FREQUENCY = ((1090, "Never"), (1091, "Monthly or less"), (1092, "2 to 4 times a month"),
                 (1093, "2 to 3 times a week"), (1094, "4 or More Times a Week"))
SMOKING = ((1090, "Never smoked"), (156358, "Former cigarette smoker"),
           (163197, "Current some day smoker"), (163196, "Current light tobacco smoker"),
           (163195, "Current heavy tobacco smoker"), (163200, "Unknown if ever smoked"))

ALCOHOL_DRUG_ABUSE_SCREENING = MartSpec("alcohol_drug_abuse_screening",
                                        "alcohol_drug_abuse_screening", (
    *_copies("patient_id", "uuid", "provider", "visit_id", "visit_date", "encounter_id",
             "location_id"),
    TextDecode("alcohol_drinking_frequency", USE_FREQUENCY, default=None),
    TextDecode("smoking_frequency", SMOKING, default=None),
    TextDecode("drugs_use_frequency", USE_FREQUENCY, default=None),
    *_copies("date_created", "date_last_modified", "voided"),
))

GBV_SCREENING = MartSpec("gbv_screening", "gbv_screening", (
    *_copies("patient_id", "uuid", "provider", "visit_id", "visit_date", "encounter_id",
             "location_id"),
    TextDecode("ipv", YES_NO, default=None),
    TextDecode("physical_ipv", ((158358, "Yes"), (1066, "No")), default=None),
    TextDecode("emotional_ipv", ((118688, "Yes"), (1066, "No")), default=None),
    TextDecode("sexual_ipv", ((152370, "Yes"), (1066, "No")), default=None),
    TextDecode("ipv_relationship", ((1582, "Yes"), (1066, "No")), default=None),
    *_copies("date_created", "date_last_modified", "voided"),
))

# Who a survivor of violence went to, what was done, and why it was not reported.
HELP_PROVIDERS = ((1589, "Hospital"), (165284, "Police"), (165037, "Peer Educator"),
                  (1560, "Family"), (165294, "Peers"), (5618, "Friends"),
                  (165290, "Religious Leader"), (165350, "Dice"), (162690, "Chief"),
                  (5622, "Other"))
VIOLENCE_ACTIONS = (
    (1066, "No action taken"), (165070, "Counselling"), (160570, "Emergency pills"),
    (1356, "Hiv testing"), (130719, "Investigation done"), (135914, "Matter presented to court"),
    (165228, "P3 form issued"), (165171, "PEP given"), (165192, "Perpetrator arrested"),
    (127910, "Post rape care"), (165203, "PrEP given"), (5618, "Reconciliation"),
    (165093, "Referred back to the family"), (165274, "Referred to hospital"),
    (165180, "Statement taken"), (165200, "STI Prophylaxis"),
    (165184, "Trauma counselling done"), (1185, "Treatment"), (5622, "Other"))
NOT_REPORTED_REASONS = (
    (1067, "Did not know where to report"), (1811, "Distance"),
    (140923, "Exhaustion/Lack of energy"), (163473, "Fear shame"),
    (159418, "Lack of faith in system"), (162951, "Lack of knowledge"),
    (664, "Negative attitude of the person reported to"), (143100, "Not allowed culturally"),
    (165161, "Perpetrator above the law"), (163475, "Self blame"))

GBV_SCREENING_ACTION = MartSpec("gbv_screening_action", "gbv_screening_action", (
    *_copies("patient_id", "uuid", "encounter_id", "provider", "visit_id", "visit_date",
             "obs_id", "location_id"),
    TextDecode("help_provider", HELP_PROVIDERS),
    TextDecode("action_taken", VIOLENCE_ACTIONS),
    Copy("action_date"),
    TextDecode("reason_for_not_reporting", NOT_REPORTED_REASONS),
    *_copies("date_created", "date_last_modified", "voided"),
))

VMMC_ENROLMENT = MartSpec("vmmc_enrolment", "vmmc_enrolment", (
    *_copies("uuid", "provider", "patient_id", "visit_id", "visit_date", "location_id",
             "encounter_id"),
    Decode("referee", ((165650, "Self referral"), (5619, "Health Care Worker"),
                       (1555, "Community Health Worker"), (163488, "Community Health Volunteer"),
                       (1370, "HTS Counsellors"), (5622, "Other")), default=None),
    Copy("other_referee"),
    Decode("source_of_vmmc_info", ((167095, "Radio/Tv"), (167096, "Print Media"),
                                   (167098, "Road Show"), (1555, "Mobilizer CHW"),
                                   (160542, "OPD/MCH/HT"), (167097, "Social Media"),
                                   (5622, "Other")), default=None),
    *_copies("other_source_of_vmmc_info", "county_of_origin", "date_created",
             "date_last_modified", "voided"),
))

# Cadre of the clinician who saw a circumcision client.
CADRES = ((162591, "MO"), (162592, "CO"), (1577, "Nurse"))

VMMC_CLIENT_FOLLOWUP = MartSpec("vmmc_client_followup", "vmmc_client_followup", (
    *_copies("uuid", "provider", "patient_id", "visit_id", "visit_date", "location_id",
             "encounter_id"),
    Decode("visit_type", ((1246, "Scheduled"), (160101, "Unscheduled")), default=None),
    Copy("days_since_circumcision"),
    Decode("has_adverse_event", YES_NO, default=None),
    *_copies("adverse_event", "severity", "adverse_event_management", "medications_given",
             "other_medications_given", "clinician_name"),
    Decode("clinician_cadre", CADRES, default=None),
    *_copies("clinician_notes", "date_created", "date_last_modified", "voided"),
))

VMMC_POST_OPERATION_ASSESSMENT = MartSpec("vmmc_post_operation_assessment",
                                          "vmmc_post_operation_assessment", (
    *_copies("provider", "patient_id", "visit_id", "visit_date", "location_id", "encounter_id",
             "blood_pressure", "pulse_rate", "temperature"),
    Decode("penis_elevated", YES_NO, default=None),
    Decode("given_post_procedure_instruction", YES_NO, default=None),
    Copy("post_procedure_instructions"),
    Decode("given_post_operation_medication", ((1107, "Yes"),), default=None),
    *_copies("medication_given", "other_medication_given", "removal_date",
             "next_appointment_date", "discharged_by"),
    Decode("cadre", CADRES, default=None),
    *_copies("date_created", "date_last_modified", "voided"),
))

CLINICAL_ENCOUNTER = MartSpec("clinical_encounter", "clinical_encounter", (
    *_copies("patient_id", "visit_id", "encounter_id", "location_id", "provider", "visit_date",
             "visit_type", "therapy_ordered", "other_therapy_ordered", "counselling_ordered",
             "other_counselling_ordered", "procedures_prescribed", "procedures_ordered"),
    Decode("patient_outcome", ((160429, "Released Home"), (1654, "Admit"), (1693, "Referral"),
                               (159, "Deceased")), default=None),
    *_copies("general_examination", "admission_needed", "date_of_patient_admission",
             "admission_reason", "admission_type", "priority_of_admission", "admission_ward",
             "hospital_stay", "referral_needed", "refferal_ordered", "referral_to",
             "other_facility", "this_facility", "voided"),
))

HIGH_IIT_INTERVENTION = MartSpec("high_iit_intervention", "high_iit_intervention", (
    *_copies("uuid", "provider", "patient_id", "visit_id", "visit_date", "location_id",
             "encounter_id", "interventions_offered", "appointment_mgt_interventions",
             "reminder_methods"),
    Decode("enrolled_in_ushauri", YES_NO, default=None),
    *_copies("appointment_mngt_intervention_date", "date_assigned_case_manager"),
    Decode("eacs_recommended", YES_NO, default=None),
    Decode("enrolled_in_psychosocial_support_group", YES_NO, default=None),
    Copy("robust_literacy_interventions_date"),
    Decode("expanding_differentiated_service_delivery_interventions",
           ((166443, "Offer options for community delivery of drugs including courier if "
                     "eligible for MMD"),), default=None),
    Decode("enrolled_in_nishauri", YES_NO, default=None),
    *_copies("expanded_differentiated_service_delivery_interventions_date", "date_created",
             "date_last_modified"),
))

IMMUNIZATION_MART = MartSpec("immunization", "immunization", (
    *_copies("patient_id", "visit_date", "created_by", "date_created", "encounter_id", "BCG",
             "OPV_birth", "OPV_1", "OPV_2", "OPV_3", "IPV", "DPT_Hep_B_Hib_1", "DPT_Hep_B_Hib_2",
             "DPT_Hep_B_Hib_3", "PCV_10_1", "PCV_10_2", "PCV_10_3", "ROTA_1", "ROTA_2", "ROTA_3",
             "Measles_rubella_1", "Measles_rubella_2", "Yellow_fever", "Measles_6_months",
             "VitaminA_6_months", "VitaminA_1_yr", "VitaminA_1_and_half_yr", "VitaminA_2_yr",
             "VitaminA_2_to_5_yr", "HPV_1", "HPV_2", "influenza", "sequence"),
    Decode("fully_immunized", YES_NO, default=None),
))

# How a contact is related to the index patient.
CONTACT_RELATIONSHIPS = (
    (970, "Mother"), (971, "Father"), (1528, "Child"), (973, "Grandparent"), (972, "Sibling"),
    (160639, "Guardian"), (1527, "Parent"), (5617, "Spouse"), (162221, "Co-wife"),
    (163565, "Sexual partner"), (157351, "Injectable drug user"), (166606, "SNS"),
    (5622, "Other"))

PATIENT_CONTACT = MartSpec("patient_contact", "patient_contact", (
    *_copies("encounter_id", "patient_id", "patient_related_to"),
    Decode("relationship_type", CONTACT_RELATIONSHIPS),
    *_copies("date_created", "start_date", "end_date", "physical_address",
             "baseline_hiv_status", "reported_test_date"),
    TextDecode("living_with_patient", (*YES_NO, (162570, "Declined to Answer"))),
    TextDecode("pns_approach", ((162284, "Dual referral"), (160551, "Passive referral"),
                                (161642, "Contract referral"), (163096, "Provider referral"))),
    *_copies("appointment_date", "ipv_outcome", "contact_listing_decline_reason"),
    TextDecode("consented_contact_listing", (*YES_NO, (1067, "Unknown"))),
    *_copies("encounter_provider", "date_last_modified", "location_id", "uuid", "voided"),
))

PREP_ENROLMENT = MartSpec("prep_enrolment", "prep_enrolment", (
    *_copies("uuid", "provider", "patient_id", "visit_id", "visit_date", "location_id",
             "encounter_id", "date_created", "date_last_modified", "patient_type"),
    TextDecode("population_type", ((164928, "General Population"), (6096, "Discordant Couple"),
                                   (164929, "Key Population")), default=None),
    TextDecode("kp_type", ((162277, "People in prison and other closed settings"), (105, "PWID"),
                           (160578, "MSM"), (165084, "MSW"), (160579, "FSW")), default=None),
    *_copies("transfer_in_entry_point", "referred_from", "transit_from", "transfer_in_date",
             "transfer_from", "initial_enrolment_date", "date_started_prep_trf_facility",
             "previously_on_prep", "prep_type", "regimen", "prep_last_date"),
    TextDecode("in_school", ((1, "Yes"), (2, "No")), default=None),
    *_copies("buddy_name", "buddy_alias", "buddy_relationship", "buddy_phone", "buddy_alt_phone",
             "voided"),
))

# Where and how an HIV test was offered.
TEST_STRATEGIES = (
    (164163, "HP: Hospital Patient Testing"), (164953, "NP: HTS for non-patients"),
    (164954, "VI:Integrated VCT Center"), (164955, "VS:Stand Alone VCT Center"),
    (159938, "HB:Home Based Testing"), (159939, "MO: Mobile Outreach HTS"),
    (161557, "Index testing"), (166606, "SNS - Social Networks"), (5622, "O:Other"))
TEST_ENTRY_POINTS = (
    (5485, "In Patient Department(IPD)"), (160542, "Out Patient Department(OPD)"),
    (162181, "Peadiatric Clinic"), (160552, "Nutrition Clinic"), (160538, "PMTCT ANC"),
    (160456, "PMTCT MAT"), (1623, "PMTCT PNC"), (160541, "TB"), (162050, "CCC"), (159940, "VCT"),
    (159938, "Home Based Testing"), (159939, "Mobile Outreach"), (162223, "VMMC"),
    (160546, "STI Clinic"), (160522, "Emergency"), (163096, "Community Testing"),
    (5622, "Other"))

# HIV tests of live patients only.
HTS_TEST = MartSpec("hts_test", "hts_test", (
    *_copies("patient_id", "visit_id", "encounter_id", "encounter_uuid", "encounter_location",
             "creator", "date_created", "date_last_modified", "visit_date", "test_type",
             "population_type", "key_population_type", "priority_population_type",
             "ever_tested_for_hiv", "months_since_last_test", "patient_disabled",
             "disability_type", "patient_consented", "client_tested_as", "setting", "approach"),
    TextDecode("test_strategy", TEST_STRATEGIES),
    TextDecode("hts_entry_point", TEST_ENTRY_POINTS),
    *_copies("hts_risk_category", "hts_risk_score", "test_1_kit_name", "test_1_kit_lot_no",
             "test_1_kit_expiry", "test_1_result", "test_2_kit_name", "test_2_kit_lot_no",
             "test_2_kit_expiry", "test_2_result", "test_3_kit_name", "test_3_kit_lot_no",
             "test_3_kit_expiry", "test_3_result", "final_test_result", "syphillis_test_result",
             "patient_given_result", "couple_discordant"),
    Decode("referred", YES_NO, default=None),
    *_copies("referral_for", "referral_facility", "other_referral_facility", "neg_referral_for",
             "neg_referral_specify", "tb_screening", "patient_had_hiv_self_test", "remarks",
             "voided"),
), live_patients_only=True)

# Where an overdose happened.
OVERDOSE_SITES = (
    (165011, "Street"), (165012, "Injecting den"), (165013, "Uninhabitable building"),
    (165014, "Public Park"), (165015, "Beach"), (165016, "Casino"), (165017, "Bar with lodging"),
    (165018, "Bar without lodging"), (165019, "Sex den"), (165020, "Strip club"),
    (165021, "Highway"), (165022, "Brothel"), (165023, "Guest house/hotel"),
    (165025, "illicit brew den"), (165026, "Barber shop/salon"))

OVERDOSE_REPORTING = MartSpec("overdose_reporting", "overdose_reporting", (
    *_copies("client_id", "visit_id", "encounter_id", "uuid", "provider", "location_id",
             "visit_date", "overdose_location", "overdose_date"),
    Decode("incident_type", ((165134, "New"), (165135, "Recurrent")), default=None),
    Copy("incident_site_name"),
    Decode("incident_site_type", OVERDOSE_SITES, default=None),
    Decode("naloxone_provided", YES_NO, default=None),
    *_copies("risk_factors", "other_risk_factors", "drug", "other_drug"),
    Decode("outcome", ((1898, "Recovered"), (160034, "Died"), (1272, "Referred")), default=None),
    *_copies("remarks", "reported_by", "date_reported", "witness", "date_witnessed", "encounter",
             "date_created", "date_last_modified", "voided"),
))

# Tracing of patients who missed an appointment.
MISSED_APPOINTMENT_REASONS = (
    (165609, "Client has covid-19 infection"), (165610, "COVID-19 restrictions"),
    (164407, "Client refilled drugs from another facility"), (159367, "Client has enough drugs"),
    (162619, "Client travelled"), (126240, "Client could not get an off from work/school"),
    (160583, "Client is sharing drugs with partner"), (162192, "Client forgot clinic dates"),
    (164349, "Client stopped medications"), (1654, "Client sick at home/admitted"),
    (5622, "Other"))
NOT_CONTACTED_REASONS = (
    (166538, "No locator information"), (165075, "Inaccurate locator information"),
    (160034, "Died"), (1302, "Calls not going through"), (1567, "Not picking calls"),
    (160415, "Migrated from reported location"), (1706, "Not found at home"), (5622, "Other"))
TRACED_STATUS = (
    (160432, "Dead"), (1693, "Receiving ART from another clinic/Transferred"),
    (160037, "Still in care at CCC"), (5240, "Lost to follow up"), (164435, "Stopped treatment"),
    (142917, "Other"))
TRACED_DEATH_CAUSES = (
    (165609, "Infection due to COVID-19"), (162574, "Death related to HIV infection"),
    (116030, "Cancer"), (164500, "TB"), (151522, "Other infectious and parasitic diseases"),
    (133481, "Natural cause"), (1603, "Unnatural Cause"), (5622, "Unknown cause"))

CCC_DEFAULTER_TRACING = MartSpec("ccc_defaulter_tracing", "ccc_defaulter_tracing", (
    *_copies("uuid", "provider", "patient_id", "visit_id", "visit_date", "location_id",
             "encounter_id"),
    Decode("tracing_type", ((1650, "Client Called"), (164965, "Physical Tracing"),
                            (161642, "Treatment supporter")), default=None),
    Decode("tracing_outcome", ((1267, "Contact"), (1118, "No Contact")), default=None),
    Copy("missed_appointment_date"),
    Decode("reason_for_missed_appointment", MISSED_APPOINTMENT_REASONS, default=None),
    Copy("non_coded_missed_appointment_reason"),
    Decode("reason_not_contacted", NOT_CONTACTED_REASONS, default=None),
    Copy("attempt_number"),
    Decode("is_final_trace", ((1267, "Yes"), (163339, "No")), default=None),
    Decode("true_status", TRACED_STATUS, default=None),
    Decode("cause_of_death", TRACED_DEATH_CAUSES, default=None),
    *_copies("comments", "booking_date", "date_created", "date_last_modified"),
))

# Who referred a patient to TB care.
TB_REFERRERS = (
    (160539, "VCT center"), (160631, "HIV care clinic"), (160546, "STI Clinic"),
    (161359, "Home Based Care"), (160538, "Antenatal/PMTCT Clinic"), (1725, "Private Sector"),
    (1744, "Chemist/pharmacist"), (160551, "Self referral"),
    (1555, "Community Health worker(CHW)"), (162050, "CCC"), (164103, "Diabetes Clinic"))
TB_SUPPORTER_RELATIONS = ((973, "Grandparent"), (972, "Sibling"), (160639, "Guardian"),
                          (1527, "Parent"), (5617, "PARTNER OR SPOUSE"), (5622, "Other"))
TB_PATIENT_CLASSES = (
    (159878, "New"), (159877, "Smear positive Relapse"), (159876, "Smear negative Relapse"),
    (159874, "Treatment after Failure"), (159873, "Treatment resumed after defaulting"),
    (159872, "Transfer in"), (163609, "Previous treatment history unknown"))

TB_ENROLLMENT = MartSpec("tb_enrollment", "tb_enrollment", (
    *_copies("patient_id", "uuid", "provider", "visit_id", "visit_date", "location_id",
             "encounter_id", "date_treatment_started", "district"),
    Decode("referred_by", TB_REFERRERS),
    *_copies("referral_date", "date_transferred_in", "facility_transferred_from",
             "district_transferred_from", "date_first_enrolled_in_tb_care", "weight", "height",
             "treatment_supporter"),
    Decode("relation_to_patient", TB_SUPPORTER_RELATIONS),
    *_copies("treatment_supporter_address", "treatment_supporter_phone_contact"),
    Decode("disease_classification", ((42, "Pulmonary TB"), (5042, "Extra-Pulmonary TB"))),
    Decode("patient_classification", TB_PATIENT_CLASSES),
    Decode("pulmonary_smear_result", ((703, "Smear Positive"), (664, "Smear Negative"),
                                      (1118, "Smear not done"))),
    Decode("has_extra_pulmonary_pleurial_effusion", ((130059, "Pleural effusion"),)),
    Decode("has_extra_pulmonary_milliary", ((115753, "Milliary"),)),
    Decode("has_extra_pulmonary_lymph_node", ((111953, "Lymph nodes"),)),
    Decode("has_extra_pulmonary_menengitis", ((111967, "Meningitis"),)),
    Decode("has_extra_pulmonary_skeleton", ((112116, "Skeleton"),)),
    Decode("has_extra_pulmonary_abdominal", ((1350, "Abdominal"),)),
))

GENEXPERT_RESULTS = (
    (664, "NEGATIVE"),
    (162203, "Mycobacterium tuberculosis detected with rifampin resistance"),
    (162204, "Mycobacterium tuberculosis detected without rifampin resistance"),
    (164104, "Mycobacterium tuberculosis detected with indeterminate rifampin resistance"),
    (163611, "Invalid"), (1138, "INDETERMINATE"))
POSITIVE_NEGATIVE = ((703, "POSITIVE"), (664, "NEGATIVE"))

TB_SCREENING = MartSpec("tb_screening", "tb_screening", (
    *_copies("patient_id", "uuid", "provider", "visit_id", "visit_date", "encounter_id",
             "location_id"),
    Decode("cough_for_2wks_or_more", ((159799, "Yes"), (1066, "No"))),
    Decode("confirmed_tb_contact", ((124068, "Yes"), (1066, "No"))),
    Decode("fever_for_2wks_or_more", ((1494, "Yes"), (1066, "No"))),
    Decode("noticeable_weight_loss", ((832, "Yes"), (1066, "No"))),
    Decode("night_sweat_for_2wks_or_more", ((133027, "Yes"), (1066, "No"))),
    Decode("lethargy", ((116334, "Yes"),)),
    Decode("spatum_smear_ordered", ((307, "Yes"), (1066, "No"))),
    Decode("chest_xray_ordered", ((12, "Yes"), (1066, "No"))),
    Decode("genexpert_ordered", ((162202, "Yes"), (1066, "No"))),
    Decode("spatum_smear_result", POSITIVE_NEGATIVE),
    Decode("chest_xray_result", ((1115, "NORMAL"), (152526, "ABNORMAL"))),
    Decode("genexpert_result", GENEXPERT_RESULTS),
    Decode("referral", YES_NO),
    Decode("clinical_tb_diagnosis", POSITIVE_NEGATIVE),
    Decode("contact_invitation", YES_NO),
    Decode("evaluated_for_ipt", YES_NO),
    Decode("resulting_tb_status", ((1660, "No TB Signs"), (142177, "Presumed TB"),
                                   (1662, "TB Confirmed"), (160737, "TB Screening Not Done"))),
    Copy("tb_treatment_start_date"),
    TextDecode("tb_prophylaxis", ((105281, "Cotrimoxazole"), (74250, "Dapsone"), (1107, "None")),
               default=None),
    Copy("notes"),
    Flag("person_present", 978, "Yes", "No"),
))

# Answers of the depression questionnaire and its rating.
DEPRESSION_FREQUENCY = ((163733, "Not at all"), (163734, "Several days"),
                        (163735, "More than half the days"), (163736, "Nearly every day"))
DEPRESSION_RATINGS = ((1115, "Depression unlikely"), (157790, "Mild depression"),
                      (134011, "Moderate depression"), (134017, "Moderate severe depression"),
                      (126627, "Severe depression"))

DEPRESSION_SCREENING = MartSpec("depression_screening", "depression_screening", (
    *_copies("patient_id", "uuid", "provider", "visit_id", "visit_date", "encounter_id",
             "location_id"),
    *[Decode(c, DEPRESSION_FREQUENCY, default=None) for c in (
        "little_interest", "feeling_down", "trouble_sleeping", "feeling_tired", "poor_appetite",
        "feeling_bad", "trouble_concentrating", "moving_or_speaking_slowly",
        "self_hurtful_thoughts")],
    TextDecode("PHQ_9_rating", DEPRESSION_RATINGS, default=None),
    Decode("pfa_offered", YES_NO, default=None),
    Decode("client_referred", YES_NO, default=None),
    Decode("facility_referred", ((163266, "This Facility"), (164407, "Other health facility")),
           default=None),
    *_copies("facility_name", "services_referred_for", "date_created", "date_last_modified",
             "voided"),
))

IPT_SCREENING = MartSpec("ipt_screening", "ipt_screening", (
    *_copies("uuid", "provider", "patient_id", "visit_id", "visit_date", "location_id",
             "encounter_id", "obs_id"),
    *[Decode(c, ((code, "Yes"), (1066, "No")), default=None) for c, code in (
        ("cough", 159799), ("fever", 1494), ("weight_loss_poor_gain", 832),
        ("night_sweats", 133027), ("contact_with_tb_case", 124068), ("lethargy", 116334),
        ("yellow_urine", 162311), ("numbness_bs_hands_feet", 132652),
        ("eyes_yellowness", 5192), ("upper_rightQ_abdomen_tenderness", 124994))],
    *_copies("date_created", "date_last_modified", "voided"),
))

KVP_CLINICAL_ENROLLMENT = MartSpec("kvp_clinical_enrollment", "kvp_clinical_enrollment", (
    *_copies("patient_id", "visit_id", "encounter_id", "uuid", "location_id", "provider",
             "visit_date"),
    Decode("contacted_by_pe_for_health_services", YES_NO, default=None),
    Decode("has_regular_non_paying_sexual_partner", YES_NO, default=None),
    *_copies("number_of_sexual_partners", "year_started_fsw", "year_started_msm",
             "year_started_using_drugs", "trucker_duration_on_transit",
             "duration_working_as_trucker", "duration_working_as_fisherfolk",
             "year_tested_discordant_couple"),
    Decode("ever_experienced_violence", YES_NO, default=None),
    Decode("type_of_violence_experienced", ((158358, "Physical"), (123160, "Sexual"),
                                            (117510, "Emotional")), default=None),
    Decode("ever_tested_for_hiv", YES_NO, default=None),
    Decode("latest_hiv_test_method", ((164952, "HIV Self Test"), (163722, "Rapid HIV Testing")),
           default=None),
    Decode("latest_hiv_test_results", ((703, "Yes I tested positive"),
                                       (664, "Yes I tested negative"),
                                       (1066, "No I do not want to share")), default=None),
    Decode("willing_to_test_for_hiv", YES_NO, default=None),
    Copy("reason_not_willing_to_test_for_hiv"),
    Decode("receiving_hiv_care", YES_NO, default=None),
    Decode("hiv_care_facility", ((162723, "Elsewhere"), (163266, "Here")), default=None),
    *_copies("other_hiv_care_facility", "ccc_number"),
    TextDecode("consent_followup", YES_NO, default=None),
    *_copies("date_created", "date_last_modified", "voided"),
))

HOME_VISIT_CHECKLIST = MartSpec("home_visit_checklist", "home_visit_checklist", (
    *_copies("uuid", "provider", "patient_id", "visit_id", "visit_date", "location_id",
             "encounter_id", "independence_in_daily_activities", "other_independence_activities",
             "meeting_basic_needs", "other_basic_needs"),
    Decode("disclosure_to_sexual_partner", YES_NO, default=None),
    Decode("disclosure_to_household_members", YES_NO, default=None),
    *_copies("disclosure_to", "mode_of_storing_arv_drugs", "arv_drugs_taking_regime"),
    Decode("receives_household_social_support", YES_NO, default=None),
    Copy("household_social_support_given"),
    Decode("receives_community_social_support", YES_NO, default=None),
    *_copies("community_social_support_given", "linked_to_other_services"),
    Decode("has_mental_health_issues", YES_NO, default=None),
    Decode("suffering_stressful_situation", YES_NO, default=None),
    Decode("uses_drugs_alcohol", YES_NO, default=None),
    Decode("has_side_medications_effects", YES_NO, default=None),
    *_copies("medication_side_effects", "assessment_notes", "date_created",
             "date_last_modified"),
))

# Answers of the diabetes and hypertension follow-up form.
USE_HISTORY = ((159450, "Yes"), (159452, "Stopped"), (1090, "No"))
NORMAL_ABNORMAL = ((1115, "Normal"), (1116, "Abnormal"))
NCD_REFERRAL_REASONS = (
    (159405, "Further management of HTN"), (159407, "Nutrition"), (1175, "Physiotherapy"),
    (1666, "Surgical review"), (1112, "CVD review"), (222, "Renal review"),
    (6621, "Further management of DM"))

NCD_FOLLOWUP = MartSpec("ncd_followup", "ncd_followup", (
    *_copies("patient_id", "uuid", "provider", "visit_id", "visit_date", "encounter_id",
             "location_id", "visit_type"),
    Decode("tobacco_use", USE_HISTORY, default=None),
    Decode("drink_alcohol", USE_HISTORY, default=None),
    Decode("physical_activity", YES_NO, default=None),
    Decode("healthy_diet", YES_NO, default=None),
    Decode("patient_complaint", YES_NO, default=None),
    *_copies("specific_complaint", "other_specific_complaint", "examination_findings"),
    *[Decode(c, NORMAL_ABNORMAL, default=None)
      for c in ("cardiovascular", "abdominal_pelvic", "neurological", "oral_exam")],
    Copy("foot_exam"),
    Decode("diabetic_foot", YES_NO, default=None),
    Copy("foot_risk_assessment"),
    Decode("diabetic_foot_risk", ((166675, "Low Risk"), (166674, "High Risk")), default=None),
    Decode("adhering_medication", ((159405, "Yes"), (159407, "No"), (1175, "N/A")),
           default=None),
    Copy("referred_to"),
    TextDecode("reasons_for_referral", NCD_REFERRAL_REASONS, default=None),
    *_copies("clinical_notes", "date_created", "date_last_modified", "voided"),
))

# Where a patient entered HIV care. Two labels carry a stray trailing comma
# in the published marts; they are kept so that outputs agree.
ENTRY_POINTS = (
    (159938, "HBTC"), (160539, "VCT Site"), (159937, "MCH"), (160536, "IPD-Adult"),
    (160537, "IPD-Child,"), (160541, "TB Clinic"), (160542, "OPD"), (162050, "CCC"),
    (160551, "Self Test,"), (5622, "Other(eg STI)"))

# Regimens a patient was on before enrolling, stored as text codes. 1652 is
# listed twice with the same label.
PREVIOUS_REGIMENS = (
    (164968, "AZT/3TC/DTG"), (164969, "TDF/3TC/DTG"), (164970, "ABC/3TC/DTG"),
    (164505, "TDF-3TC-EFV"), (792, "D4T/3TC/NVP"), (160124, "AZT/3TC/EFV"),
    (160104, "D4T/3TC/EFV"), (1652, "3TC/NVP/AZT"), (161361, "EDF/3TC/EFV"),
    (104565, "EFV/FTC/TDF"), (162201, "3TC/LPV/TDF/r"), (817, "ABC/3TC/AZT"),
    (162199, "ABC/NVP/3TC"), (162200, "3TC/ABC/LPV/r"), (162565, "3TC/NVP/TDF"),
    (1652, "3TC/NVP/AZT"), (162561, "3TC/AZT/LPV/r"), (164511, "AZT-3TC-ATV/r"),
    (164512, "TDF-3TC-ATV/r"), (162560, "3TC/D4T/LPV/r"), (162563, "3TC/ABC/EFV"),
    (162562, "ABC/LPV/R/TDF"), (162559, "ABC/DDI/LPV/r"))

SUPPORTER_RELATIONS = ((973, "Grandparent"), (972, "Sibling"), (160639, "Guardian"),
                       (1527, "Parent"), (5617, "Spouse"), (163565, "Partner"), (5622, "Other"))

HIV_ENROLLMENT = MartSpec("hiv_enrollment", "hiv_enrollment", (
    *_copies("patient_id", "uuid", "visit_id", "visit_date", "location_id", "encounter_id",
             "encounter_provider", "date_created", "date_last_modified", "patient_type",
             "date_first_enrolled_in_care"),
    Decode("entry_point", ENTRY_POINTS),
    *_copies("transfer_in_date", "facility_transferred_from", "district_transferred_from"),
    TextDecode("previous_regimen", PREVIOUS_REGIMENS, default=None),
    *_copies("date_started_art_at_transferring_facility", "date_confirmed_hiv_positive",
             "facility_confirmed_hiv_positive"),
    Decode("arv_status", ((1, "Yes"), (0, "No"))),
    Decode("ever_on_pmtct", ((1065, "Yes"),)),
    Decode("ever_on_pep", ((1, "Yes"),)),
    Decode("ever_on_prep", ((1065, "Yes"),)),
    Decode("ever_on_haart", ((1185, "Yes"),)),
    Groups("who_stage", WHO_STAGES),
    Copy("name_of_treatment_supporter"),
    Decode("relationship_of_treatment_supporter", SUPPORTER_RELATIONS),
    *_copies("treatment_supporter_telephone", "treatment_supporter_address"),
    Decode("in_school", ((1, "Yes"), (2, "No")), default=None),
    Decode("orphan", ((1, "Yes"), (2, "No")), default=None),
    Copy("date_of_discontinuation"),
    Decode("discontinuation_reason", ((159492, "Transferred Out"), (160034, "Died"),
                                      (5240, "Lost to Follow"), (819, "Cannot afford Treatment"),
                                      (5622, "Other"), (1067, "Unknown"))),
    Copy("voided"),
))

# Chronic illnesses, allergens, reactions and severities. The reaction labels
# sit one place off the adverse-event list in the published marts (121629 is
# Anaphylaxis here, Anaemia there); they are kept so that outputs agree.
CHRONIC_ILLNESSES = (
    (149019, "Alzheimers Disease and other Dementias"), (148432, "Arthritis"),
    (153754, "Asthma"), (159351, "Cancer"), (119270, "Cardiovascular diseases"),
    (120637, "Chronic Hepatitis"), (145438, "Chronic Kidney Disease"),
    (1295, "Chronic Obstructive Pulmonary Disease(COPD)"), (120576, "Chronic Renal Failure"),
    (119692, "Cystic Fibrosis"), (120291, "Deafness and Hearing impairment"),
    (119481, "Diabetes"), (118631, "Endometriosis"), (117855, "Epilepsy"), (117789, "Glaucoma"),
    (139071, "Heart Disease"), (115728, "Hyperlipidaemia"), (117399, "Hypertension"),
    (117321, "Hypothyroidism"), (151342, "Mental illness"), (133687, "Multiple Sclerosis"),
    (115115, "Obesity"), (114662, "Osteoporosis"), (117703, "Sickle Cell Anaemia"),
    (118976, "Thyroid disease"))
ALLERGENS = (
    (162543, "Beef"), (72609, "Caffeine"), (162544, "Chocolate"), (162545, "Dairy Food"),
    (162171, "Eggs"), (162546, "Fish"), (162547, "Milk Protein"), (162172, "Peanuts"),
    (162175, "Shellfish"), (162176, "Soy"), (162548, "Strawberries"), (162177, "Wheat"),
    (162542, "Adhesive Tape"), (162536, "Bee Stings"), (162537, "Dust"), (162538, "Latex"),
    (162539, "Mold"), (162540, "Pollen"), (162541, "Ragweed"), (5622, "Other"))
ALLERGY_REACTIONS = (
    (1067, "Anaemia"), (121629, "Anaphylaxis"), (148888, "Angioedema"),
    (148787, "Arrhythmia"), (120148, "Bronchospasm"), (108, "Cough"), (143264, "Diarrhea"),
    (142412, "Dystonia"), (118773, "Fever"), (140238, "Flushing"), (140039, "GI upset"),
    (139581, "Headache"), (139084, "Hepatotoxicity"), (159098, "Hives"),
    (111061, "Hypertension"), (117399, "Itching"), (879, "Mental status change"),
    (121677, "Musculoskeletal pain"), (159347, "Myalgia"), (121, "Rash"), (512, "Other"))
# The same codes under their own labels; the published list above is one place off.
CORRECTED_ALLERGY_REACTIONS = (
    (1067, "Unknown"), (121629, "Anaemia"), (148888, "Anaphylaxis"), (148787, "Angioedema"),
    (120148, "Arrhythmia"), (108, "Bronchospasm"), (143264, "Cough"), (142412, "Diarrhea"),
    (118773, "Dystonia"), (140238, "Fever"), (140039, "Flushing"), (139581, "GI upset"),
    (139084, "Headache"), (159098, "Hepatotoxicity"), (111061, "Hives"), (117399, "Hypertension"),
    (879, "Itching"), (121677, "Mental status change"), (159347, "Musculoskeletal pain"),
    (121, "Myalgia"), (512, "Rash"), (5622, "Other"))
ALLERGY_SEVERITY = ((160754, "Mild"), (160755, "Moderate"), (160756, "Severe"),
                    (160758, "Fatal"), (1067, "Unknown"))

ALLERGY_CHRONIC_ILLNESS = MartSpec("allergy_chronic_illness", "allergy_chronic_illness", (
    *_copies("uuid", "provider", "patient_id", "visit_id", "visit_date", "location_id",
             "encounter_id", "obs_id"),
    Decode("chronic_illness", CHRONIC_ILLNESSES, default=None),
    Copy("chronic_illness_onset_date"),
    Decode("is_chronic_illness_controlled", YES_NO, default=None),
    Decode("allergy_causative_agent", ALLERGENS, default=None),
    Decode("allergy_reaction", ALLERGY_REACTIONS, default=None),
    Decode("allergy_severity", ALLERGY_SEVERITY, default=None),
    *_copies("allergy_onset_date", "voided", "date_created", "date_last_modified"),
))

PRE_HIV_ENROLLMENT_ART = MartSpec("pre_hiv_enrollment_art", "pre_hiv_enrollment_art", (
    *_copies("uuid", "provider", "patient_id", "visit_id", "visit_date", "location_id",
             "encounter_id", "obs_id"),
    Decode("PMTCT", ((1065, "Yes"),)),
    Decode("PMTCT_regimen", PREVIOUS_REGIMENS, default=None),
    Decode("PEP", ((1065, "Yes"),)),
    Decode("PEP_regimen", PREVIOUS_REGIMENS, default=None),
    Decode("PrEP", ((1065, "Yes"),)),
    Decode("PrEP_regimen", PREVIOUS_REGIMENS, default=None),
    Decode("HAART", ((1185, "Yes"),)),
    Decode("HAART_regimen", PREVIOUS_REGIMENS, default=None),
    *_copies("date_created", "date_last_modified", "voided"),
))

# COVID-19 vaccines; the booster and second-dose lists name "Other" differently.
COVID_VACCINES = ((166156, "Astrazeneca"), (166355, "Johnson and Johnson"), (166154, "Moderna"),
                  (166155, "Pfizer"), (166157, "Sputnik"), (166379, "Sinopharm"),
                  (1067, "Unknown"), (5622, "Other"))
COVID_VACCINES_SPECIFY = (*COVID_VACCINES[:-1], (5622, "Other(Specify)"))

COVID_19_ASSESSMENT = MartSpec("covid_19_assessment", "covid19_assessment", (
    *_copies("uuid", "provider", "patient_id", "visit_id", "visit_date", "location_id",
             "encounter_id", "obs_id"),
    TextDecode("ever_vaccinated", YES_NO, default=None),
    TextDecode("first_vaccine_type", COVID_VACCINES, default=None),
    TextDecode("second_vaccine_type", COVID_VACCINES_SPECIFY, default=None),
    *_copies("first_dose", "second_dose", "first_dose_date", "second_dose_date"),
    TextDecode("first_vaccination_verified", ((164134, "Yes"),), default=None),
    TextDecode("second_vaccination_verified", ((164134, "Yes"),), default=None),
    TextDecode("final_vaccination_status", ((166192, "Partially Vaccinated"),
                                            (5585, "Fully Vaccinated")), default=None),
    TextDecode("ever_received_booster", YES_NO, default=None),
    TextDecode("booster_vaccine_taken", COVID_VACCINES_SPECIFY, default=None),
    *_copies("date_taken_booster_vaccine", "booster_sequence"),
    TextDecode("booster_dose_verified", ((164134, "Yes"),), default=None),
    TextDecode("ever_tested_covid_19_positive", ((703, "Yes"), (664, "No"), (1067, "Unknown")),
               default=None),
    TextDecode("symptomatic", ((1068, "Yes"), (165912, "No")), default=None),
    Copy("date_tested_positive"),
    TextDecode("hospital_admission", YES_NO, default=None),
    Copy("admission_unit"),
    TextDecode("on_ventillator", YES_NO, default=None),
    TextDecode("on_oxygen_supplement", YES_NO, default=None),
    *_copies("date_created", "date_last_modified", "voided"),
))

# Circumcision procedures. ``anaesthesia_type`` is decoded from
# ``anaesthesia_used`` in the published marts, so it is always empty unless
# the two code lists meet; it is kept so that outputs agree.
VMMC_CIRCUMCISION_PROCEDURE = MartSpec("vmmc_circumcision_procedure",
                                       "vmmc_circumcision_procedure", (
    *_copies("uuid", "provider", "patient_id", "visit_id", "visit_date", "location_id",
             "encounter_id"),
    Decode("circumcision_method", ((167119, "Conventional Surgical"),
                                   (167120, "Device Circumcision")), default=None),
    Decode("surgical_circumcision_method", ((167121, "Sleeve resection"), (167122, "Dorsal Slit"),
                                            (167123, "Forceps Guide"), (5622, "Other")),
           default=None),
    Copy("reason_circumcision_ineligible"),
    Decode("circumcision_device", ((167124, "Shangring"), (5622, "Other")), default=None),
    *_copies("specific_other_device", "device_size", "lot_number"),
    Decode("anaesthesia_type", ((161914, "Local Anaesthesia"), (162797, "Topical Anaesthesia")),
           default=None, source="anaesthesia_used"),
    Decode("anaesthesia_used", ((103960, "Lignocaine + Bupivacaine"), (72505, "Bupivacaine"),
                                (104983, "Lignocaine + Prilocaine"), (82514, "Prilocaine"),
                                (78849, "Lignocaine")), default=None),
    *_copies("anaesthesia_concentration", "anaesthesia_volume", "time_of_first_placement_cut",
             "time_of_last_device_closure"),
    Decode("has_adverse_event", YES_NO, default=None),
    *_copies("adverse_event", "severity", "adverse_event_management", "clinician_name"),
    Decode("clinician_cadre", CADRES, default=None),
    Copy("assist_clinician_name"),
    Decode("assist_clinician_cadre", CADRES, default=None),
    *_copies("theatre_number", "date_created", "date_last_modified", "voided"),
))

# Fast-track refill visits.
REFILL_MODELS = ((1744, "Fast Track"), (1555, "Community ART Distribution - HCW Led"),
                 (5618, "Community ART Distribution - Peer Led"),
                 (1537, "Facility ART Distribution Group"))

ART_FAST_TRACK = MartSpec("art_fast_track", "art_fast_track", (
    *_copies("patient_id", "visit_date", "provider", "location_id", "encounter_id"),
    Decode("art_refill_model", REFILL_MODELS, default=None),
    Decode("ctx_dispensed", ((162229, "Yes"),), default=None),
    Decode("dapsone_dispensed", ((74250, "Yes"),), default=None),
    Decode("oral_contraceptives_dispensed", ((780, "Yes"),), default=None),
    Decode("condoms_distributed", YES_NO, default=None),
    Copy("doses_missed"),
    *[Decode(c, ((code, "Yes"), (1066, "No")), default=None) for c, code in (
        ("fatigue", 162626), ("cough", 143264), ("fever", 140238), ("rash", 512),
        ("nausea_vomiting", 5978), ("genital_sore_discharge", 135462), ("diarrhea", 142412))],
    Decode("other_symptoms", ((5622, "Yes"),), default=None),
    Copy("other_specific_symptoms"),
    Decode("pregnant", (*YES_NO, (1067, "Not sure")), default=None),
    Decode("family_planning_status", ((965, "On Family Planning"),
                                      (160652, "Not using Family Planning"),
                                      (1360, "Wants Family Planning")), default=None),
    *_copies("family_planning_method", "reason_not_on_family_planning", "date_created",
             "date_last_modified", "voided"),
))

# Urinalysis readings shared by the maternal enrolment and antenatal marts.
URINARY_ALBUMIN = ((664, "Negative"), (1874, "Trace - 15"), (1362, "One Plus(+) - 30"),
                   (1363, "Two Plus(++) - 100"), (1364, "Three Plus(+++) - 300"),
                   (1365, "Four Plus(++++) - 1000"))
URINE_GLUCOSE = ((1115, "Normal"), (1874, "Trace"), (1362, "One Plus(+)"), (1363, "Two Plus(++)"),
                 (1364, "Three Plus(+++)"), (1365, "Four Plus(++++)"))
URINE_NITRITE = ((664, "NEGATIVE"), (703, "POSITIVE"), (1362, "One Plus(+)"),
                 (1363, "Two Plus(++)"))
URINE_LEUKOCYTES = ((664, "NEGATIVE"), (1874, "Trace"), (1362, "One Plus(+)"),
                    (1363, "Two Plus(++)"), (1364, "Three Plus(+++)"))
URINE_KETONE = ((664, "NEGATIVE"), (1874, "Trace - 5"), (1362, "One Plus(+) - 15"),
                (1363, "Two Plus(++) - 50"), (1364, "Three Plus(+++) - 150"))
URINE_BILE_SALT = ((1115, "Normal"), (1874, "Trace - 1"), (1362, "One Plus(+) - 4"),
                   (1363, "Two Plus(++) - 8"), (1364, "Three Plus(+++) - 12"))
URINE_BILE_PIGMENT = ((664, "NEGATIVE"), (1362, "One Plus(+)"), (1363, "Two Plus(++)"),
                      (1364, "Three Plus(+++)"))
URINE_COLOUR = ((162099, "Colourless"), (127778, "Red color"), (162097, "Light yellow colour"),
                (162105, "Yellow-green colour"), (162098, "Dark yellow colour"),
                (162100, "Brown color"))
URINE_TURBIDITY = ((162102, "Urine appears clear"), (162103, "Cloudy urine"),
                   (162104, "Urine appears turbid"))
URINE_BLOOD = ((664, "NEGATIVE"), (1874, "Trace"), (1362, "One Plus(+)"), (1363, "Two Plus(++)"),
               (1364, "Three Plus(+++)"))


def _urinalysis() -> tuple[Decode, ...]:
    """The urinalysis decodes in their published order, around pH and gravity."""
    return (Decode("urinary_albumin", URINARY_ALBUMIN),
            Decode("glucose_measurement", URINE_GLUCOSE))


def _urine_tests() -> tuple[Decode, ...]:
    return (Decode("urine_nitrite_test", URINE_NITRITE),
            Decode("urine_leukocyte_esterace_test", URINE_LEUKOCYTES),
            Decode("urinary_ketone", URINE_KETONE),
            Decode("urine_bile_salt_test", URINE_BILE_SALT),
            Decode("urine_bile_pigment_test", URINE_BILE_PIGMENT),
            Decode("urine_colour", URINE_COLOUR),
            Decode("urine_turbidity", URINE_TURBIDITY),
            Decode("urine_dipstick_for_blood", URINE_BLOOD))


# Maternal enrolment: blood group, serology and urinalysis readings.
BLOOD_GROUPS = ((690, "A POSITIVE"), (692, "A NEGATIVE"), (694, "B POSITIVE"),
                (696, "B NEGATIVE"), (699, "O POSITIVE"), (701, "O NEGATIVE"),
                (1230, "AB POSITIVE"), (1231, "AB NEGATIVE"))
NEGATIVE_POSITIVE = ((664, "NEGATIVE"), (703, "POSITIVE"))

MCH_ENROLLMENT = MartSpec("mch_enrollment", "mch_enrollment", (
    *_copies("patient_id", "uuid", "visit_id", "visit_date", "location_id", "encounter_id"),
    Decode("service_type", ((1622, "ANC"), (164835, "Delivery"), (1623, "PNC"))),
    *_copies("anc_number", "first_anc_visit_date", "gravida", "parity", "parity_abortion",
             "age_at_menarche", "lmp", "lmp_estimated", "edd_ultrasound"),
    Decode("blood_group", BLOOD_GROUPS),
    Decode("serology", ((1228, "REACTIVE"), (1229, "NON-REACTIVE"),
                        (1304, "POOR SAMPLE QUALITY"))),
    Decode("tb_screening", NEGATIVE_POSITIVE),
    Decode("bs_for_mps", (*NEGATIVE_POSITIVE, (1138, "INDETERMINATE"))),
    Decode("hiv_status", ((164142, "Revisit"), (703, "Known Positive"), (1067, "Unknown")),
           default=None),
    Copy("hiv_test_date"),
    Decode("partner_hiv_status", ((664, "HIV Negative"), (703, "HIV Positive"),
                                  (1067, "Unknown"))),
    *_copies("partner_hiv_test_date", "ti_date_started_art"),
    Decode("ti_curent_regimen", PREVIOUS_REGIMENS, default=None),
    *_copies("ti_care_facility", "urine_microscopy"),
    *_urinalysis(),
    *_copies("urine_ph", "urine_gravity"),
    *_urine_tests(),
    # 819 is labelled with its own code in the published marts.
    Decode("discontinuation_reason", ((159492, "Transferred out"), (1067, "Unknown"),
                                      (160034, "Died"), (5622, "Other"), (819, "819"))),
))

# Enrolment of HIV-exposed infants.
SPECIAL_CARE_REASONS = (
    (116222, "Birth weight less than 2.5 kg"), (162071, "Birth less than 2 years after last birth"),
    (162072, "Fifth or more child"), (162073, "Teenage mother"),
    (162074, "Brother or sisters undernourished"), (162075, "Multiple births(Twins,triplets)"),
    (162076, "Child in family dead"), (1174, "Orphan"), (161599, "Child has disability"),
    (1859, "Parent HIV positive"), (123174, "History/signs of child abuse/neglect"))
INFANT_PROPHYLAXIS = (
    (80586, "Sd NVP Only"), (1652, "AZT/NVP"), (162326, "NVP for 6 weeks(Mother on HAART)"),
    (160123, "AZT Liquid BD for 6 weeks"), (78643, "3TC Liquid BD"), (1149, "none"),
    (1107, "Other"))
DELIVERY_MODES = ((1170, "SVD"), (1171, "C-Section"), (1172, "Breech delivery"),
                  (118159, "Assisted vaginal delivery"))
HEI_EXIT_REASONS = ((1403, "HIV Neg age greater 18 months"), (138571, "Confirmed HIV Positive"),
                    (5240, "Lost"), (160432, "Dead"), (159492, "Transfer Out"))

HEI_ENROLLMENT = MartSpec("hei_enrollment", "hei_enrollment", (
    *_copies("serial_no", "patient_id", "uuid", "provider", "visit_id", "visit_date",
             "location_id", "encounter_id"),
    Decode("child_exposed", ((822, "Yes"), (1066, "No"), (1067, "Unknown"))),
    *_copies("spd_number", "birth_weight", "gestation_at_birth"),
    TextDecode("birth_type", ((159913, "Single"), (159914, "Twins"), (159915, "Triplets"),
                              (113450, "Quadruplets"), (113440, "Quintuplets")), default=None),
    *_copies("date_first_seen", "birth_notification_number", "birth_certificate_number"),
    Decode("need_for_special_care", ((161628, "Yes"), (1066, "No"))),
    Decode("reason_for_special_care", SPECIAL_CARE_REASONS),
    Decode("referral_source", ((160537, "Paediatric"), (160542, "OPD"), (160456, "Maternity"),
                               (162050, "CCC"), (160538, "MCH/PMTCT"), (5622, "Other"))),
    Decode("transfer_in", YES_NO),
    *_copies("transfer_in_date", "facility_transferred_from", "district_transferred_from",
             "date_first_enrolled_in_hei_care"),
    Decode("mother_breastfeeding", (*YES_NO, (1067, "Unknown"))),
    Decode("TB_contact_history_in_household", YES_NO),
    Decode("mother_alive", ((1, "Yes"), (0, "No"))),
    Decode("mother_on_pmtct_drugs", YES_NO),
    Decode("mother_on_drug", ((80586, "Sd NVP Only"), (1652, "AZT+NVP+3TC"), (1149, "HAART"),
                              (1107, "None"))),
    Decode("mother_on_art_at_infant_enrollment", YES_NO),
    Decode("mother_drug_regimen", PREVIOUS_REGIMENS),
    Decode("infant_prophylaxis", INFANT_PROPHYLAXIS),
    Copy("parent_ccc_number"),
    Decode("mode_of_delivery", DELIVERY_MODES),
    Decode("place_of_delivery", ((1589, "Facility"), (1536, "Home"), (5622, "Other"))),
    *_copies("birth_length", "birth_order", "health_facility_name", "date_of_birth_notification",
             "date_of_birth_registration", "birth_registration_place",
             "permanent_registration_serial", "mother_facility_registered", "exit_date"),
    Decode("exit_reason", HEI_EXIT_REASONS),
    Copy("hiv_status_at_exit"),
))

# Violence incidents and the services given within five days. The output
# ``psychosocial_trauma_counselling_provided_within_5_daysA`` repeats the
# decode of ``psychosocial_trauma_counselling_provided_within_5_days`` under a
# misspelt name in the published marts; it is kept so that outputs agree.
VIOLENCE_REPORTING = MartSpec("violence_reporting", "violence_reporting", (
    *_copies("uuid", "provider", "patient_id", "visit_id", "visit_date", "location_id",
             "encounter_id", "place_of_incident", "date_of_incident"),
    Decode("time_of_incident", ((165194, "AM"), (165195, "PM"))),
    Decode("abuse_against", ((165163, "Group"), (165162, "Individual"))),
    *_copies("form_of_incident", "perpetrator", "date_of_crisis_response", "support_service",
             "hiv_testing_duration"),
    Decode("hiv_testing_provided_within_5_days", YES_NO),
    Copy("duration_on_emergency_contraception"),
    Decode("emergency_contraception_provided_within_5_days", YES_NO),
    Copy("psychosocial_trauma_counselling_duration"),
    Decode("psychosocial_trauma_counselling_provided_within_5_days", YES_NO),
    Copy("pep_provided_duration"),
    Decode("pep_provided_within_5_days", YES_NO),
    Copy("sti_screening_and_treatment_duration"),
    Decode("sti_screening_and_treatment_provided_within_5_days", YES_NO),
    Copy("legal_support_duration"),
    Decode("legal_support_provided_within_5_days", YES_NO),
    Copy("medical_examination_duration"),
    Decode("medical_examination_provided_within_5_days", YES_NO),
    Copy("prc_form_file_duration"),
    Decode("prc_form_file_provided_within_5_days", YES_NO),
    *_copies("other_services_provided", "medical_services_and_care_duration"),
    Decode("medical_services_and_care_provided_within_5_days", YES_NO),
    Copy("psychosocial_trauma_counselling_durationA"),
    Decode("psychosocial_trauma_counselling_provided_within_5_daysA", YES_NO,
           source="psychosocial_trauma_counselling_provided_within_5_days"),
    Copy("duration_of_none_sexual_legal_support"),
    Decode("duration_of_none_sexual_legal_support_within_5_days", YES_NO),
    Decode("current_Location_of_person", ((1536, "Home"), (160432, "Dead"),
                                          (162277, "Imprisoned"), (1896, "Hospitalized"),
                                          (165227, "Safe place"))),
    *_copies("follow_up_plan", "resolution_date", "date_created", "date_last_modified",
             "voided"),
))

# History taken before a circumcision. The regimen is published under the
# misspelt name ``bcurrent_regimen``; it is kept so that outputs agree.
VMMC_MEDICAL_HISTORY = MartSpec("vmmc_medical_history", "vmmc_medical_history", (
    *_copies("uuid", "provider", "patient_id", "visit_id", "visit_date", "location_id",
             "encounter_id"),
    Decode("assent_given", YES_NO, default=None),
    Decode("consent_given", ((1, "Yes"), (0, "No")), default=None),
    Decode("hiv_status", ((703, "Positive"), (664, "Negative"), (1067, "Unknown")), default=None),
    *_copies("hiv_test_date", "art_start_date"),
    TextDecode("bcurrent_regimen", PREVIOUS_REGIMENS, default=None, source="current_regimen"),
    *_copies("ccc_number", "next_appointment_date"),
    Decode("hiv_care_facility", ((163266, "This health facility"),
                                 (164407, "Other health facility")), default=None),
    *_copies("hiv_care_facility_name", "vl", "cd4_count"),
    TextDecode("bleeding_disorder", ((147241, "Yes"),), default=None),
    TextDecode("diabetes", ((119481, "Yes"),), default=None),
    *_copies("client_presenting_complaints", "other_complaints", "ongoing_treatment",
             "other_ongoing_treatment", "hb_level", "sugar_level"),
    Decode("has_known_allergies", ((1, "Yes"), (0, "No")), default=None),
    Decode("ever_had_surgical_operation", YES_NO, default=None),
    Copy("specific_surgical_operation"),
    Decode("proven_tetanus_booster", YES_NO, default=None),
    Decode("ever_received_tetanus_booster", YES_NO, default=None),
    *_copies("date_received_tetanus_booster", "blood_pressure", "pulse_rate", "temperature"),
    Decode("in_good_health", ((1, "Yes"), (0, "No")), default=None),
    Decode("counselled", YES_NO, default=None),
    Copy("reason_ineligible"),
    TextDecode("circumcision_method_chosen", ((167119, "Conventional Surgical"),
                                              (167120, "Device Circumcision")), default=None),
    Decode("conventional_method_chosen", ((167121, "Sleeve resection"), (167122, "Dorsal Slit"),
                                          (167123, "Forceps Guide"), (5622, "Other")),
           default=None),
    *_copies("device_name", "device_size", "other_conventional_method_device_chosen",
             "services_referral", "date_created", "date_last_modified", "voided"),
))

# Enrolment into diabetes and hypertension care.
NCD_ENROLLMENT = MartSpec("ncd_enrollment", "ncd_enrollment", (
    *_copies("patient_id", "uuid", "provider", "visit_id", "visit_date", "encounter_id",
             "location_id", "visit_type", "referred_from", "referred_from_department",
             "referred_from_department_other"),
    Decode("patient_complaint", YES_NO, default=None),
    Copy("specific_complaint"),
    Decode("disease_type", ((142486, "Diabetes"), (117399, "Hypertension"),
                            (166020, "Co-morbid")), default=None),
    Decode("diabetes_condition", ((1000488, "New DM patient"), (1000489, "Known DM patient")),
           default=None),
    Decode("diabetes_type", ((142474, "Type 1 Diabetes Mellitus"),
                             (2004524, "Type 2 Diabetes Mellitus"),
                             (117807, "Gestational Diabetes Mellitus"),
                             (126985, "Diabetes secondary to other causes")), default=None),
    Decode("hypertension_condition", ((1000490, "New HTN patient"),
                                      (1000491, "Known HTN patient")), default=None),
    *_copies("hypertension_stage", "hypertension_type"),
    Decode("comorbid_condition", ((1000492, "New co-morbid patient"),
                                  (1000493, "Known Co-morbid patient")), default=None),
    Copy("diagnosis_date"),
    Decode("hiv_status", ((664, "HIV Negative"), (703, "HIV Positive"), (1067, "Unknown")),
           default=None),
    Decode("hiv_positive_on_art", YES_NO, default=None),
    Decode("tb_screening", ((1660, "No TB Signs"), (142177, "Presumed TB"), (1662, "TB Confirmed"),
                            (160737, "TB Screening Not Done")), default=None),
    Decode("smoke_check", (*YES_NO, (158939, "Stopped")), default=None),
    Copy("date_stopped_smoke"),
    Decode("drink_alcohol", (*YES_NO, (159452, "Stopped")), default=None),
    Copy("date_stopped_alcohol"),
    Decode("cessation_counseling", YES_NO, default=None),
    Decode("physical_activity", YES_NO, default=None),
    Decode("diet_routine", YES_NO, default=None),
    *_copies("existing_complications", "other_existing_complications", "new_complications",
             "other_new_complications", "examination_findings"),
    *[Decode(c, NORMAL_ABNORMAL, default=None)
      for c in ("cardiovascular", "respiratory", "abdominal_pelvic", "neurological", "oral_exam")],
    Decode("foot_risk", ((166674, "High Risk"), (166675, "Low Risk")), default=None),
    *_copies("foot_low_risk", "foot_high_risk"),
    Decode("diabetic_foot", YES_NO, default=None),
    *_copies("describe_diabetic_foot_type", "treatment_given", "other_treatment_given",
             "lifestyle_advice", "nutrition_assessment"),
    Decode("footcare_outcome", ((162130, "Ulcer healed"), (2001766, "Surgical debridement"),
                                (164009, "Amputation"), (5240, "Loss to follow up"),
                                (1654, "Admitted"), (1648, "Referred")), default=None),
    *_copies("referred_to", "reasons_for_referral", "clinical_notes", "date_created",
             "date_last_modified", "voided"),
))

# Care at a linked facility. The original-regimen list is published in its
# own order and without TDF/3TC/DTG; the TPT list repeats 1267.
ORIGINAL_REGIMENS = (
    (162559, "ABC/DDI/LPV/r"), (162562, "ABC/LPV/R/TDF"), (161361, "EDF/3TC/EFV"),
    (792, "D4T/3TC/NVP"), (162200, "3TC/ABC/LPV/r"), (164970, "ABC/3TC/DTG"),
    (164511, "AZT-3TC-ATV/r"), (162563, "3TC/ABC/EFV"), (164968, "AZT/3TC/DTG"),
    (164505, "TDF-3TC-EFV"), (817, "ABC/3TC/AZT"), (1652, "3TC/NVP/AZT"),
    (162560, "3TC/D4T/LPV/r"), (162199, "ABC/NVP/3TC"), (164512, "TDF-3TC-ATV/r"),
    (104565, "EFV/FTC/TDF"), (162201, "3TC/LPV/TDF/r"), (162565, "3TC/NVP/TDF"),
    (162561, "3TC/AZT/LPV/r"), (160124, "AZT/3TC/EFV"), (160104, "D4T/3TC/EFV"))
YES_NO_NA = (*YES_NO, (1175, "NA"))

LINK_FACILITY_TRACKING = MartSpec("link_facility_tracking", "link_facility_tracking", (
    *_copies("uuid", "provider", "patient_id", "visit_id", "visit_date", "location_id",
             "encounter_id", "county", "sub_county", "ward", "facility_name", "ccc_number",
             "date_diagnosed", "date_initiated_art"),
    TextDecode("original_regimen", ORIGINAL_REGIMENS),
    TextDecode("current_regimen", PREVIOUS_REGIMENS),
    *_copies("date_switched", "reason_for_switch", "date_of_last_visit",
             "date_viral_load_sample_collected", "date_viral_load_results_received"),
    TextDecode("viral_load_results", ((167484, "LDL"), (167485, "Copies"), (1107, "None"))),
    *_copies("viral_load_results_copies", "date_of_next_visit"),
    TextDecode("enrolled_in_pssg", YES_NO),
    TextDecode("attended_pssg", YES_NO),
    TextDecode("on_pmtct", YES_NO),
    Copy("date_of_delivery"),
    TextDecode("tb_screening", YES_NO),
    TextDecode("sti_treatment", YES_NO),
    TextDecode("trauma_counselling", YES_NO_NA),
    TextDecode("cervical_cancer_screening", YES_NO_NA),
    TextDecode("family_planning", YES_NO_NA),
    TextDecode("currently_on_tb_treatment", YES_NO),
    Copy("date_initiated_tb_treatment"),
    TextDecode("tpt_status", ((1264, "On TPT"), (1267, "Completed"), (1267, "Completed"),
                              (167156, "Declined"), (1090, "Never Initiated"))),
    Copy("date_initiated_tpt"),
    TextDecode("data_collected_through", ((1502, "Visiting Facility"),
                                          (162189, "Calling Facility"), (978, "Self-reported"))),
    *_copies("date_created", "date_last_modified", "voided"),
))

# Infant growth, milestones and test visits. Labels are kept as published,
# misspellings included.
MILESTONES = (("social_smile_milestone", 162056, "Social Smile"),
              ("head_control_milestone", 162057, "Head Holding/Control"),
              ("response_to_sound_milestone", 162058, "Turns towards the origin of sound"),
              ("hand_extension_milestone", 162059, "Extends hand to grasp a toy"),
              ("sitting_milestone", 162061, "Sitting"),
              ("walking_milestone", 162063, "Walking"),
              ("standing_milestone", 162062, "Standing"),
              ("talking_milestone", 162060, "Talking"))
ANTIBODY_RESULTS = (*NEGATIVE_POSITIVE, (1304, "POOR SAMPLE QUALITY"))

HEI_FOLLOW_UP_VISIT = MartSpec("hei_follow_up_visit", "hei_follow_up_visit", (
    *_copies("patient_id", "uuid", "provider", "visit_id", "visit_date", "location_id",
             "encounter_id", "weight", "height"),
    Decode("muac", ((160909, "Green"), (160910, "Yellow"), (127778, "Red"))),
    Decode("primary_caregiver", ((970, "Mother"), (973, "Guardian"), (972, "Guardian"),
                                 (160639, "Guardian"), (5622, "Guardian"))),
    Decode("revisit_this_year", YES_NO, default=None),
    Decode("height_length", ((1115, "Normal"), (164085, "Stunted"), (164086, "Severe Stunded")),
           default=None),
    Decode("referred", YES_NO, default=None),
    Copy("referral_reason"),
    Decode("danger_signs", ((159861, "Unable to breastfeed"), (1983, "Unable to drink"),
                            (164482, "Vomits everything"), (138868, "Bloody Diarrhea"),
                            (460, "Has Oedema"), (164483, "Has convulsions")), default=None),
    Decode("infant_feeding", ((5526, "Exclusive Breastfeeding(EBF)"),
                              (1595, "Exclusive Replacement(ERF)"), (6046, "Mixed Feeding(MF)"))),
    Decode("stunted", ((164085, "Yes"), (1115, "No"))),
    Decode("tb_assessment_outcome", ((1660, "No TB Signs"), (142177, "Presumed TB"),
                                     (1661, "TB Confirmed"), (1662, "TB Rx"), (1679, "INH"),
                                     (160737, "TB Screening Not Done"))),
    *[Decode(c, ((code, label),)) for c, code, label in MILESTONES],
    Decode("review_of_systems_developmental", ((1115, "Normal(N)"), (6022, "Delayed(D)"),
                                               (6025, "Regressed(R)"))),
    Decode("weight_category", ((123814, "Underweight(UW)"), (126598, "Severely Underweight(SUW)"),
                               (114413, "Overweight(OW)"), (115115, "Obese(O)"),
                               (1115, "Normal(N)"))),
    Decode("followup_type", ((132636, "Marasmus"), (116474, "Kwashiorkor"),
                             (115122, "Mulnutrition"), (5622, "Other"))),
    Copy("dna_pcr_sample_date"),
    Decode("dna_pcr_contextual_status", ((162081, "Repeat"),
                                         (162083, "Final test (end of pediatric window)"),
                                         (162082, "Confirmation"), (162080, "Initial"))),
    Decode("dna_pcr_result", ((1138, "INDETERMINATE"), *ANTIBODY_RESULTS)),
    Flag("azt_given", 86663, "Yes", "No"),
    Flag("nvp_given", 80586, "Yes", "No"),
    Flag("ctx_given", 105281, "Yes", "No"),
    Flag("multi_vitamin_given", 461, "Yes", "No"),
    Decode("first_antibody_result", ANTIBODY_RESULTS),
    Decode("final_antibody_result", ANTIBODY_RESULTS),
    Decode("tetracycline_ointment_given", YES_NO),
    Decode("pupil_examination", ((162065, "Black"), (1075, "White"))),
    Decode("sight_examination", ((1065, "Following Objects"), (1066, "Not Following Objects"))),
    Decode("squint", ((1065, "Squint"), (1066, "No Squint"))),
    Decode("deworming_drug", ((79413, "Mebendazole"), (70439, "Albendazole"))),
    *_copies("dosage", "unit"),
    Decode("vitaminA_given", YES_NO),
    Decode("disability", YES_NO),
    Decode("referred_from", REFERRED_FROM),
    Decode("referred_to", REFERRED_TO),
    Decode("counselled_on", ((1914, "HIV"), (1380, "Nutrition"))),
    Decode("MNPS_Supplementation", ((161649, "Yes"), (1107, "No")),
           source="mnps_supplementation"),
    Decode("LLIN", YES_NO),
    *_copies("comments", "next_appointment_date"),
))

# Screening for eligibility to an HIV test.
POSITIVE_NEGATIVE_UNKNOWN = ((703, "Positive"), (664, "Negative"), (1067, "Unknown"))

HTS_ELIGIBILITY_SCREENING = MartSpec("hts_eligibility_screening", "hts_eligibility_screening", (
    *_copies("patient_id", "visit_id", "encounter_id", "uuid", "location_id", "provider",
             "visit_date"),
    TextDecode("population_type", ((164928, "General Population"), (164929, "Key Population"),
                                   (138643, "Priority Population")), default=None),
    *_copies("key_population_type", "priority_population_type"),
    Decode("department", ((160542, "OPD:Out-patient department"),
                          (5485, "IPD:In-patient department"), (160473, "Emergency"),
                          (160538, "PMTCT"), (159940, "VCT")), default=None),
    Decode("patient_type", ((164163, "HP:Hospital Patient"), (164953, "NP:Non-Hospital Patient")),
           default=None),
    TextDecode("test_strategy", TEST_STRATEGIES),
    TextDecode("hts_entry_point", TEST_ENTRY_POINTS),
    *_copies("hts_risk_category", "hts_risk_score", "patient_disabled", "disability_type",
             "recommended_test"),
    Decode("is_health_worker", YES_NO, default=None),
    Copy("relationship_with_contact"),
    Decode("mother_hiv_status", POSITIVE_NEGATIVE_UNKNOWN, default=None),
    Decode("tested_hiv_before", YES_NO, default=None),
    Decode("who_performed_test", ((5619, "HTS Provider"), (164952, "Self Tested")), default=None),
    Decode("test_results", POSITIVE_NEGATIVE_UNKNOWN),
    Copy("date_tested"),
    Decode("started_on_art", YES_NO, default=None),
    Copy("upn_number"),
    Decode("child_defiled", (*YES_NO, (162570, "Declined to answer")), default=None),
    Decode("ever_had_sex", ((1, "Yes"), (0, "No")), default=None),
    *_copies("sexually_active", "new_partner", "partner_hiv_status"),
    TextDecode("couple_discordant", YES_NO, default=None),
    *_copies("multiple_partners", "number_partners"),
    TextDecode("alcohol_sex", ((1066, "Not at all"), (1385, "Sometimes"), (165027, "Always")),
               default=None),
    *_copies("money_sex", "condom_burst", "unknown_status_partner", "known_status_partner",
             "experienced_gbv", "type_of_gbv", "service_received", "currently_on_prep",
             "recently_on_pep", "recently_had_sti", "tb_screened"),
    *[Decode(c, ((code, "Yes"), (1066, "No")), default=None) for c, code in (
        ("cough", 159799), ("fever", 1494), ("weight_loss", 832), ("night_sweats", 133027),
        ("contact_with_tb_case", 124068), ("lethargy", 116334))],
    Decode("tb_status", ((1660, "No TB signs"), (142177, "Presumed TB"), (1662, "TB Confirmed")),
           default=None),
    Copy("shared_needle"),
    Decode("needle_stick_injuries", ((153574, "Yes"), (1066, "No")), default=None),
    Decode("traditional_procedures", YES_NO, default=None),
    *_copies("child_reasons_for_ineligibility", "pregnant", "breastfeeding_mother"),
    Decode("eligible_for_test", YES_NO, default=None),
    Decode("referred_for_testing", YES_NO, default=None),
    *_copies("reason_to_test", "reason_not_to_test", "reasons_for_ineligibility",
             "specific_reason_for_ineligibility", "date_created", "date_last_modified",
             "voided"),
))

# Key-population clinic visits: 140 columns, two of them decoded from text.
KP_CLINICAL_VISIT = MartSpec("kp_clinical_visit", "clinical_visit", (
    *_copies(
        "uuid", "client_id", "visit_id", "visit_date", "location_id", "encounter_id",
        "encounter_provider", "date_created", "date_last_modified", "implementing_partner",
        "type_of_visit", "visit_reason", "service_delivery_model", "sti_screened",
        "sti_results", "sti_treated", "sti_referred", "sti_referred_text", "tb_screened",
        "tb_results", "tb_treated", "tb_referred", "tb_referred_text", "hepatitisB_screened",
        "hepatitisB_results", "hepatitisB_confirmatory_results", "hepatitisB_vaccinated",
        "hepatitisB_treated", "hepatitisB_referred", "hepatitisB_text", "hepatitisC_screened",
        "hepatitisC_results", "hepatitisC_confirmatory_results", "hepatitisC_treated",
        "hepatitisC_referred", "hepatitisC_text", "overdose_screened", "overdose_results",
        "overdose_treated", "received_naloxone", "overdose_referred", "overdose_text",
        "abscess_screened", "abscess_results", "abscess_treated", "abscess_referred",
        "abscess_text", "alcohol_screened", "alcohol_results", "alcohol_treated",
        "alcohol_referred", "alcohol_text", "cerv_cancer_screened", "cerv_cancer_results",
        "cerv_cancer_treated", "cerv_cancer_referred", "cerv_cancer_text",
        "anal_cancer_screened", "anal_cancer_results", "prep_screened", "prep_results",
        "prep_treated", "prep_referred", "prep_text", "violence_screened", "violence_results",
        "violence_treated", "violence_referred", "violence_text",
        "risk_red_counselling_screened", "risk_red_counselling_eligibility",
        "risk_red_counselling_support", "risk_red_counselling_ebi_provided",
        "risk_red_counselling_text", "fp_screened", "fp_eligibility", "fp_treated",
        "fp_referred", "fp_text", "mental_health_screened", "mental_health_results",
        "mental_health_support", "mental_health_referred", "mental_health_text", "mat_screened",
        "mat_results", "mat_treated", "mat_referred", "mat_text", "hiv_self_rep_status",
        "last_hiv_test_setting", "counselled_for_hiv", "hiv_tested", "test_frequency",
        "received_results", "test_results", "linked_to_art", "facility_linked_to",
        "self_test_education", "self_test_kits_given", "self_use_kits", "distribution_kits",
        "self_tested", "hiv_test_date", "self_test_frequency", "self_test_results",
        "test_confirmatory_results", "confirmatory_facility", "offsite_confirmatory_facility",
        "self_test_linked_art", "self_test_link_facility", "hiv_care_facility",
        "other_hiv_care_facility", "initiated_art_this_month", "started_on_art",
        "date_started_art", "active_art", "primary_care_facility_name", "ccc_number",
        "eligible_vl", "vl_test_done", "vl_results", "vl_results_date", "received_vl_results",
        "condom_use_education", "post_abortal_care", "referral", "linked_to_psychosocial",
        "male_condoms_no", "female_condoms_no", "lubes_no", "syringes_needles_no",
        "pep_eligible"),
    TextDecode("pep_status", ((166665, "Initiated"), (164463, "Not Initiated"),
                              (1175, "Not applicable")), default=None),
    *_copies("exposure_type", "other_exposure_type"),
    TextDecode("initiated_pep_within_72hrs", YES_NO, default=None),
    *_copies("clinical_notes", "appointment_date", "voided"),
))

# Deliveries. Labels are kept as published (one carries a leading space).
DELIVERY_MODE_LABELS = (
    (1170, "Spontaneous vaginal delivery"), (1171, "Cesarean section"),
    (1172, "Breech delivery"), (118159, "Forceps or Vacuum Extractor Delivery"),
    (159739, "emergency caesarean section"), (159260, "vacuum extractor delivery"),
    (5622, "Other"), (1067, "Unknown"))
DELIVERY_PLACES = (
    (1536, "HOME"), (1588, "HEALTH CLINIC/POST"), (1589, "HOSPITAL"),
    (1601, "EN ROUTE TO HEALTH FACILITY"), (159670, "sub-district hospital"),
    (159671, "Provincial hospital"), (159662, "district hospital"),
    (159372, "Primary Care Clinic"), (5622, "Other"), (1067, "Unknown"))
FEEDING_DECISIONS = (
    (1173, "EXPRESSED BREASTMILK"), (1152, "WEANED"), (5254, "Infant formula"),
    (1150, "BREASTFED PREDOMINATELY"), (6046, "Mixed feeding"), (5526, "BREASTFED EXCLUSIVELY"),
    (968, "COW MILK"), (1595, "REPLACEMENT FEEDING"))
DELIVERY_CADRES = (
    (1574, "CLINICAL OFFICER/DOCTOR"), (1578, "Midwife"), (1577, "NURSE"),
    (1575, "TRADITIONAL BIRTH ATTENDANT"), (1555, " COMMUNITY HEALTH CARE WORKER"),
    (5622, "Other"))
DELIVERY_COMPLICATIONS = (
    (118744, "Eclampsia"), (113195, "Ruptured Uterus"), (115036, "Obstructed Labor"),
    (228, "APH"), (230, "PPH"), (130, "Puerperal sepsis"), (1067, "Unknown"))
BABY_CONDITIONS = (
    (135436, "Macerated Stillbirth"), (159916, "Fresh stillbirth"), (151849, "Live birth"),
    (125872, "STILLBIRTH"), (126127, "Spontaneous abortion"),
    (164815, "Live birth, died before arrival at facility"),
    (164816, "Live birth, died after arrival or delivery in facility"))
PARTNER_HIV_STATUS = ((664, "HIV Negative"), (703, "HIV Positive"), (1067, "Unknown"))

MCH_DELIVERY = MartSpec("mch_delivery", "mchs_delivery", (
    *_copies("patient_id", "uuid", "provider", "visit_id", "visit_date", "location_id",
             "encounter_id", "date_created", "admission_number", "number_of_anc_visits"),
    Decode("vaginal_examination", ((132681, "Normal"), (5577, "Episiotomy"),
                                   (159264, "Vaginal Tear"), (118935, "FGM"),
                                   (139505, "Vaginal wart"))),
    Decode("uterotonic_given", ((81369, "Oxytocin"), (104590, "Carbetocin"), (5622, "Other"),
                                (1107, "None"))),
    Decode("chlohexidine_applied_on_code_stump", YES_NO),
    Decode("vitamin_K_given", YES_NO),
    Decode("kangaroo_mother_care_given", (*YES_NO, (1175, "N/A"))),
    Decode("testing_done_in_the_maternity_hiv_status", (*POSITIVE_NEGATIVE_UNKNOWN,
                                                        (164817, "Known Positive"))),
    Decode("infant_provided_with_arv_prophylaxis", (*YES_NO, (1067, "N/A"))),
    Decode("mother_on_haart_during_anc", (*YES_NO, (1067, "N/A"))),
    Decode("mother_started_haart_at_maternity", (*YES_NO, (1175, "N/A"))),
    Decode("vdrl_rpr_results", ((703, "Positive"), (664, "Negative"), (1118, "Not Done"))),
    *_copies("date_of_last_menstrual_period", "estimated_date_of_delivery",
             "reason_for_referral", "duration_of_pregnancy"),
    Decode("mode_of_delivery", DELIVERY_MODE_LABELS),
    *_copies("date_of_delivery", "blood_loss"),
    Decode("condition_of_mother", ((160429, "Alive"), (134612, "Dead"))),
    TextDecode("delivery_outcome", ((159913, "Single"), (159914, "Twins"), (159915, "Triplets")),
               default=None),
    *_copies("apgar_score_1min", "apgar_score_5min", "apgar_score_10min"),
    Decode("resuscitation_done", (*YES_NO, (1067, "Unknown"))),
    Decode("place_of_delivery", DELIVERY_PLACES),
    Copy("delivery_assistant"),
    Decode("counseling_on_infant_feeding", ((161651, "Counseling about infant feeding practices"),)),
    Decode("counseling_on_exclusive_breastfeeding",
           ((161096, "Counseling for exclusive breastfeeding"),)),
    Decode("counseling_on_infant_feeding_for_hiv_infected",
           ((162091, "Counseling for infant feeding practices to prevent HIV"),)),
    Decode("mother_decision", FEEDING_DECISIONS),
    Decode("placenta_complete", ((703, "Yes"), (664, "No"), (1501, "Baby born before arrival"))),
    Decode("maternal_death_audited", (*YES_NO, (1067, "NA"))),
    Decode("cadre", DELIVERY_CADRES),
    Decode("delivery_complications", YES_NO),
    Decode("coded_delivery_complications", DELIVERY_COMPLICATIONS),
    *_copies("other_delivery_complications", "duration_of_labor"),
    Decode("baby_sex", ((1534, "Male Gender"), (1535, "Female gender"))),
    Decode("baby_condition", BABY_CONDITIONS),
    Decode("teo_given", ((84893, "TETRACYCLINE"), (1066, "No"), (1175, "Not applicable"))),
    Copy("birth_weight"),
    Decode("bf_within_one_hour", YES_NO),
    Decode("birth_with_deformity", ((155871, "deformity"), (1066, "No"),
                                    (1175, "Not applicable"))),
    Decode("type_of_birth_deformity", ((143672, "Congenital syphilis"), (126208, "Spina bifida"),
                                       (117470, "Hydrocephalus"), (125048, "Talipes"))),
    *_copies("final_test_result", "patient_given_result"),
    Decode("partner_hiv_tested", YES_NO),
    Decode("partner_hiv_status", PARTNER_HIV_STATUS),
    Decode("prophylaxis_given", ((105281, "SULFAMETHOXAZOLE / TRIMETHOPRIM"), (74250, "DAPSONE"),
                                 (1107, "None"))),
    Decode("baby_azt_dispensed", ((160123, "Zidovudine for PMTCT"), (1066, "No"),
                                  (1175, "Not Applicable"))),
    Decode("baby_nvp_dispensed", ((80586, "NEVIRAPINE"), (1066, "No"), (1175, "Not Applicable"))),
    Copy("clinical_notes"),
    *[Decode(c, YES_NO, default=None) for c in (
        "stimulation_done", "suction_done", "oxygen_given", "bag_mask_ventilation_provided",
        "induction_done", "artificial_rapture_done")],
))

# Postnatal visits. ``syphilis_results`` labels 1229 Positive and 1228
# Negative here, the reverse of the maternal enrolment mart's reactive and
# non-reactive; it is kept as published so that outputs agree.
GOOD_FAIR_POOR = ((1855, "Good"), (162133, "Fair"), (162132, "Poor"))
UTERINE_FUNDUS = (
    (162111, "On exam, uterine fundus 12-16 week size"),
    (162112, "On exam, uterine fundus 16-20 week size"),
    (162113, "On exam, uterine fundus 20-24 week size"),
    (162114, "On exam, uterine fundus 24-28 week size"),
    (162115, "On exam, uterine fundus 28-32 week size"),
    (162116, "On exam, uterine fundus 32-34 week size"),
    (162117, "On exam, uterine fundus 34-36 week size"),
    (162118, "On exam, uterine fundus 36-38 week size"),
    (162119, "On exam, uterine fundus 38 weeks-term size"),
    (123427, "Uterus Involuted"))
MATERNAL_CONDITIONS = (
    (130, "Puerperal sepsis"), (114244, "Perineal Laceration"), (1855, "In good health"),
    (134612, "Maternal Death"), (160429, "Alive"), (162132, "Patient condition poor"),
    (162133, "Patient condition fair/satisfactory"))
YES_NO_UNKNOWN = (*YES_NO, (1067, "Unknown"))

MCH_POSTNATAL_VISIT = MartSpec("mch_postnatal_visit", "mch_postnatal_visit", (
    *_copies("patient_id", "uuid", "visit_id", "visit_date", "location_id", "encounter_id",
             "provider", "pnc_register_no", "pnc_visit_no", "delivery_date"),
    Decode("mode_of_delivery", DELIVERY_MODES),
    Decode("place_of_delivery", ((1589, "Facility"), (1536, "Home"), (5622, "Other"))),
    Decode("visit_timing_mother", ((1721, "0-48 Hours"), (1722, "3 days - 6 weeks"),
                                   (1723, "More than 6 weeks")), default=None),
    Decode("visit_timing_baby", ((167012, "0-48 Hours"), (167013, "3 days - 6 weeks"),
                                 (167015, "More than 6 weeks")), default=None),
    Decode("delivery_outcome", ((159913, "Single"), (159914, "Twins"), (159915, "Triplets")),
           default=None),
    *_copies("temperature", "pulse_rate", "systolic_bp", "diastolic_bp", "respiratory_rate",
             "oxygen_saturation", "weight", "height", "muac", "hemoglobin"),
    Decode("arv_status", ((1148, "ARV Prophylaxis"), (1149, "HAART"), (1175, "NA"))),
    Decode("general_condition", GOOD_FAIR_POOR),
    Decode("breast", GOOD_FAIR_POOR),
    Decode("cs_scar", ((156794, "infection of obstetric surgical wound"),
                       (145776, "Caesarean Wound Disruption"),
                       (162129, "Wound intact and healing"), (162130, "Surgical wound healed"))),
    Decode("gravid_uterus", UTERINE_FUNDUS),
    Decode("episiotomy", ((159842, "repaired, episiotomy wound"),
                          (159843, "healed, episiotomy wound"), (159841, "gap, episiotomy wound"),
                          (113919, "Postoperative Wound Infection"))),
    Decode("lochia", ((159845, "lochia excessive"), (159846, "lochia foul smelling"),
                      (159721, "Lochia type"))),
    Decode("counselled_on_infant_feeding", YES_NO, default=None),
    Decode("pallor", (*YES_NO, (1175, "Not applicable"))),
    Decode("pallor_severity", ((1498, "Mild"), (1499, "Moderate"), (1500, "Severe"))),
    Decode("pph", ((1065, "Present"), (1066, "Absent"))),
    Decode("mother_hiv_status", ((1067, "Unknown"), (664, "NEGATIVE"), (703, "POSITIVE"))),
    Decode("condition_of_baby", ((1855, "In good health"), (162132, "Patient condition poor"),
                                 (1067, "Unknown"),
                                 (162133, "Patient condition fair/satisfactory"))),
    Decode("baby_feeding_method", ((5526, "BREASTFED EXCLUSIVELY"), (1595, "REPLACEMENT FEEDING"),
                                   (6046, "Mixed feeding"), (159418, "Not at all sure"))),
    Decode("umblical_cord", ((162122, "Neonatal umbilical stump clean"),
                             (162123, "Neonatal umbilical stump not clean"),
                             (162124, "Neonatal umbilical stump moist"),
                             (159418, "Not at all sure"))),
    Decode("baby_immunization_started", YES_NO_UNKNOWN),
    Decode("family_planning_counseling", YES_NO_UNKNOWN),
    Copy("other_maternal_complications"),
    Decode("uterus_examination", ((163750, "Contracted"), (148220, "Not contracted"),
                                  (5622, "Other"))),
    *_copies("uterus_cervix_examination", "vaginal_examination", "parametrial_examination",
             "external_genitalia_examination", "ovarian_examination", "pelvic_lymph_node_exam",
             "final_test_result"),
    Decode("syphilis_results", ((1229, "Positive"), (1228, "Negative")), default=None),
    Copy("patient_given_result"),
    Decode("couple_counselled", YES_NO),
    Decode("partner_hiv_tested", YES_NO),
    Decode("partner_hiv_status", PARTNER_HIV_STATUS),
    Decode("pnc_hiv_test_timing_mother", ((162080, "Less than 6 weeks"),
                                          (162081, "Greater 6 weeks"), (1118, "Not Done")),
           default=None),
    Decode("mother_haart_given", (*YES_NO, (1175, "N/A"), (164142, "Revisit"))),
    Decode("prophylaxis_given", ((105281, "Cotrimoxazole"), (74250, "Dapsone"), (1107, "None"))),
    Decode("infant_prophylaxis_timing", ((1065, "Less than 6 weeks"), (1066, "Greater 6 weeks")),
           default=None),
    Decode("baby_azt_dispensed", ((160123, "Yes"), (1066, "No"), (1175, "N/A"))),
    Decode("baby_nvp_dispensed", ((80586, "Yes"), (1066, "No"), (1175, "N/A"))),
    Decode("pnc_exercises", YES_NO_UNKNOWN),
    Decode("maternal_condition", MATERNAL_CONDITIONS),
    Decode("iron_supplementation", YES_NO),
    Decode("fistula_screening", ((1107, "None"), (49, "Vesicovaginal Fistula"),
                                 (127847, "Rectovaginal fistula"), (1118, "Not done"))),
    Decode("cacx_screening", ((703, "POSITIVE"), (664, "NEGATIVE"), (159393, "Presumed"),
                              (1118, "Not Done"), (1175, "N/A"))),
    Decode("cacx_screening_method", ((885, "PAP Smear"), (162816, "VIA"), (164977, "VILI"),
                                     (159859, "HPV"), (5622, "Other"))),
    Decode("family_planning_status", ((965, "On Family Planning"),
                                      (160652, "Not using Family Planning"))),
    Copy("family_planning_method"),
    Decode("referred_from", REFERRED_FROM),
    Decode("referred_to", REFERRED_TO),
    *_copies("referral_reason", "clinical_notes", "appointment_date"),
))

# Antenatal visits.
FETAL_PRESENTATIONS = (
    (139814, "Frank Breech Presentation"), (160091, "vertex presentation"),
    (144433, "Compound Presentation"), (115808, "Mentum Presentation of Fetus"),
    (118388, "Face or Brow Presentation of Foetus"), (129192, "Presentation of Cord"),
    (112259, "Transverse or Oblique Fetal Presentation"), (164148, "Occiput Anterior Position"),
    (164149, "Brow Presentation"), (164150, "Face Presentation"),
    (156352, "footling breech presentation"))
PRESUMPTIVE_TREATMENT_DOSES = (
    (1, "First Dose"), (2, "Second Dose"), (3, "Third Dose"), (4, "Fourth Dose"),
    (5, "Fifth Dose"), (6, "Sith Dose"), (7, "Seventh Dose"), (0, "No"))
ANC_TB_SCREENING = (
    (1660, "No TB signs"), (164128, "No signs and started on INH"), (142177, "Presumed TB"),
    (1662, "TB Confirmed"), (160737, "Not done"), (1111, "On TB Treatment"))
# Counselling topics recorded as the topic's own code.
ANC_COUNSELLING = (
    ("counselled_on_birth_plans", 159758), ("counselled_on_danger_signs", 159857),
    ("counselled_on_family_planning", 156277), ("counselled_on_hiv", 1914),
    ("counselled_on_supplimental_feeding", 159854), ("counselled_on_breast_care", 159856),
    ("counselled_on_infant_feeding", 161651), ("counselled_on_treated_nets", 1381),
    ("risk_reduction", 165275), ("partner_testing", 161557), ("sti_screening", 165190),
    ("condom_provision", 159777), ("prep_adherence", 165203), ("anc_visits_emphasis", 165475),
    ("pnc_fp_counseling", 1382), ("referral_vmmc", 162223), ("referral_dreams", 165368))

MCH_ANTENATAL_VISIT = MartSpec("mch_antenatal_visit", "mch_antenatal_visit", (
    *_copies("patient_id", "uuid", "visit_id", "visit_date", "location_id", "encounter_id",
             "provider", "anc_visit_number", "temperature", "pulse_rate", "systolic_bp",
             "diastolic_bp", "respiratory_rate", "oxygen_saturation", "weight", "height", "muac",
             "hemoglobin"),
    Decode("breast_exam_done", (*YES_NO, (1115, "Normal"), (1116, "Abnormal"))),
    Decode("pallor", YES_NO),
    *_copies("maturity", "fundal_height"),
    Decode("fetal_presentation", FETAL_PRESENTATIONS),
    Decode("lie", ((132623, "Oblique lie"), (162088, "Longitudinal lie"),
                   (124261, "Transverse lie"))),
    Copy("fetal_heart_rate"),
    Decode("fetal_movement", ((162090, "Increased fetal movements"),
                              (113377, "Decreased fetal movements"), (1452, "No fetal movements"),
                              (162108, "Fetal movements present"))),
    Decode("who_stage", ((1204, "WHO Stage1"), (1205, "WHO Stage2"), (1206, "WHO Stage3"),
                         (1207, "WHO Stage4"))),
    Copy("cd4"),
    Decode("vl_sample_taken", ((856, "Yes"), (1066, "No")), default=None),
    Copy("viral_load"),
    Decode("ldl", ((1302, "LDL"),)),
    Decode("arv_status", ((1148, "ARV Prophylaxis"), (1149, "HAART"), (1175, "NA"))),
    *_copies("final_test_result", "patient_given_result"),
    Decode("partner_hiv_tested", YES_NO),
    Decode("partner_hiv_status", PARTNER_HIV_STATUS),
    Decode("prophylaxis_given", ((105281, "Cotrimoxazole"), (74250, "Dapsone"), (1107, "None"))),
    Decode("haart_given", ((1, "Yes"), (2, "No"))),
    Copy("date_given_haart"),
    Decode("baby_azt_dispensed", ((160123, "Yes"), (1066, "No"), (1175, "N/A"))),
    Decode("baby_nvp_dispensed", ((80586, "Yes"), (1066, "No"), (1175, "N/A"))),
    *_copies("deworming_done_anc", "IPT_dose_given_anc", "TTT", "IPT_malaria", "iron_supplement",
             "deworming", "bed_nets", "urine_microscopy"),
    *_urinalysis(),
    *_copies("urine_ph", "urine_gravity"),
    *_urine_tests(),
    Decode("syphilis_test_status", ((1229, "Non Reactive"), (1228, "Reactive"),
                                    (1402, "Not Screened"), (1304, "Poor Sample quality"))),
    Decode("syphilis_treated_status", YES_NO),
    Decode("bs_mps", ((664, "Negative"), (703, "Positive"), (1138, "Indeterminate"))),
    Decode("diabetes_test", ((664, "No Diabetes"), (703, "Has Diabetes"), (160737, "Not Done"))),
    Decode("intermittent_presumptive_treatment_given", (*YES_NO, (1175, "Not Applicable")),
           default=None),
    Decode("intermittent_presumptive_treatment_dose", PRESUMPTIVE_TREATMENT_DOSES, default=None),
    Decode("minimum_care_package", YES_NO, default=None),
    Copy("minimum_package_of_care_services"),
    Decode("fgm_done", YES_NO),
    Copy("fgm_complications"),
    Decode("fp_method_postpartum", ((5275, "IUD"), (159589, "Implants"), (1472, "BTL"))),
    Decode("anc_exercises", YES_NO_UNKNOWN),
    Decode("tb_screening", ANC_TB_SCREENING),
    Decode("cacx_screening", ((703, "POSITIVE"), (664, "NEGATIVE"), (159393, "Presumed"),
                              (1118, "Not Done"), (1175, "N/A"))),
    Decode("cacx_screening_method", ((885, "PAP Smear"), (162816, "VIA"), (5622, "Other"))),
    Decode("hepatitis_b_screening", ((703, "Positive"), (664, "Negative"), (160737, "Not Done"))),
    Decode("hepatitis_b_treatment", YES_NO),
    Decode("has_other_illnes", YES_NO),
    Decode("counselled", YES_NO),
    *[Decode(c, ((code, "Yes"),), default=None) for c, code in ANC_COUNSELLING],
    Decode("referred_from", REFERRED_FROM),
    Decode("referred_to", REFERRED_TO),
    *_copies("next_appointment_date", "clinical_notes"),
))

# ---------------------------------------------------------------- full staging layouts
# The HIV follow-up, triage and adverse-event marts above are built over the
# columns this package's sources carry. Over complete staging tables the
# published marts have more columns; these specs give them, and
# ``STAGING_MARTS`` uses them in place of the narrower ones.

DIFFERENTIATED_CARE_MODELS = (
    (164942, "Standard Care"), (164943, "Fast Track"),
    (166443, "Health care worker Led facility ART group(HFAG)"),
    (166444, "Peer Led Facility ART Group(PFAG)"),
    (1555, "Health care worker Led Community ART group(HCAG)"),
    (164945, "Peer Led Community ART Group(PCAG)"), (1000478, "Community Pharmacy(CP)"),
    (164944, "Community ART Distribution Points(CAPD)"),
    (166583, "Individual patient ART Community Distribution(IACD)"))
AT_RISK_POPULATIONS = ((105, "People who inject drugs"), (160578, "Men who have sex with men"),
                       (160579, "Female sex Worker"))
ADHERENCE = ((159405, "Good"), (163794, "Inadequate"), (159407, "Poor"))
DISPENSED = (*YES_NO, (1175, "Not applicable"))
YES_NO_UNKNOWN_NA = (*YES_NO, (1067, "Unknown"), (1175, "N/A"))
SCREEN_RESULT = ((703, "POSITIVE"), (664, "NEGATIVE"), (1118, "Not Done"), (1175, "N/A"))
Z_SCORES = ((1115, "Normal (Median)"), (123814, "Mild (-1 SD)"), (123815, "Moderate (-2 SD)"),
            (164131, "Severe (-3 SD and -4 SD)"))
PREGNANCY_OUTCOMES = (
    (126127, "Spontaneous abortion"), (125872, "STILLBIRTH"), (1395, "Term birth of newborn"),
    (129218, "Preterm Delivery (Maternal Condition)"),
    (159896, "Therapeutic abortion procedure"),
    (151849, "Liveborn, Unspecified Whether Single, Twin, or Multiple"), (1067, "Unknown"))
FAMILY_PLANNING_METHODS = (
    (160570, "Emergency contraceptive pills"), (780, "Oral Contraceptives Pills"),
    (5279, "Injectible"), (1359, "Implant"), (5275, "Intrauterine Device"),
    (136163, "Lactational Amenorhea Method"), (5278, "Diaphram/Cervical Cap"),
    (5277, "Fertility Awareness"), (1472, "Tubal Ligation"), (190, "Condoms"),
    (1489, "Vasectomy"), (162332, "Undecided"))
SKIN_FINDINGS = ((150555, "Abscess"), (125201, "Swelling/Growth"), (135591, "Hair Loss"),
                 (136455, "Itching"), (507, "Kaposi Sarcoma"), (1249, "Skin eruptions/Rashes"),
                 (5244, "Oral sores"))
EYE_FINDINGS = ((123074, "Visual Disturbance"), (140940, "Excessive tearing"),
                (131040, "Eye pain"), (127777, "Eye redness"), (140827, "Light sensitive"),
                (139100, "Itchy eyes"))
ENT_FINDINGS = (
    (148517, "Apnea"), (139075, "Hearing disorder"), (119558, "Dental caries"),
    (118536, "Erythema"), (106, "Frequent colds"), (147230, "Gingival bleeding"),
    (135841, "Hairy cell leukoplakia"), (117698, "Hearing loss"), (138554, "Hoarseness"),
    (507, "Kaposi Sarcoma"), (152228, "Masses"), (128055, "Nasal discharge"),
    (133499, "Nosebleed"), (160285, "Pain"), (110099, "Post nasal discharge"),
    (126423, "Sinus problems"), (126318, "Snoring"), (158843, "Sore throat"),
    (5244, "Oral sores"), (5334, "Thrush"), (123588, "Tinnitus"), (124601, "Toothache"),
    (123919, "Ulcers"), (111525, "Vertigo"))
CHEST_FINDINGS = ((146893, "Bronchial breathing"), (127640, "Crackles"), (145712, "Dullness"),
                  (164440, "Reduced breathing"), (127639, "Respiratory distress"),
                  (5209, "Wheezing"))
CVS_FINDINGS = ((140147, "Elevated blood pressure"), (136522, "Irregular heartbeat"),
                (562, "Cardiac murmur"), (130560, "Cardiac rub"))
ABDOMEN_FINDINGS = ((150915, "Abdominal distension"), (5008, "Hepatomegaly"),
                    (5103, "Abdominal mass"), (5009, "Splenomegaly"),
                    (5105, "Abdominal tenderness"))
CNS_FINDINGS = ((118872, "Altered sensations"), (1836, "Bulging fontenelle"),
                (150817, "Abnormal reflexes"), (120345, "Confusion"), (157498, "Limb weakness"),
                (112721, "Stiff neck"), (136282, "Kernicterus"))
GENITOURINARY_FINDINGS = ((147241, "Bleeding"), (154311, "Rectal discharge"),
                          (123529, "Urethral discharge"), (123396, "Vaginal discharge"),
                          (124087, "Ulceration"))
POOR_ADHERENCE_REASONS = (
    (102, "Toxicity, drug"), (121725, "Alcohol abuse"), (119537, "Depression"), (5622, "Other"),
    (1754, "Medications unavailable"),
    (1778, "TREATMENT OR PROCEDURE NOT CARRIED OUT DUE TO FEAR OF SIDE EFFECTS"),
    (819, "Cannot afford treatment"), (160583, "Shares medications with others"),
    (160584, "Lost or ran out of medication"), (160585, "Felt too ill to take medication"),
    (160586, "Felt better and stopped taking medication"), (160587, "Forgot to take medication"),
    (160588, "Pill burden"), (160589, "Concerned about privacy/stigma"),
    (820, "TRANSPORT PROBLEMS"))

HIV_FOLLOWUP_FULL = MartSpec("hiv_followup", "patient_hiv_followup", (
    *_copies("uuid", "patient_id", "visit_id", "visit_date", "location_id", "encounter_id",
             "encounter_provider", "date_created"),
    Decode("visit_scheduled", ((1, "scheduled"), (2, "unscheduled"))),
    Decode("person_present", ((978, "Self (SF)"), (161642, "Treatment supporter (TS)"),
                              (5622, "Other"))),
    *_copies("weight", "systolic_pressure", "diastolic_pressure", "height", "temperature",
             "pulse_rate", "respiratory_rate", "oxygen_saturation", "muac", "z_score_absolute"),
    Decode("z_score", Z_SCORES),
    Decode("nutritional_status", FOLLOWUP_NUTRITION),
    Decode("population_type", ((164928, "General Population"), (164929, "Key Population"))),
    Decode("key_population_type", (*AT_RISK_POPULATIONS,
                                   (162277, "People in prison and other closed settings"))),
    Groups("who_stage", WHO_STAGES),
    Copy("who_stage_associated_oi"),
    Decode("presenting_complaints", ((1, "Yes"), (0, "No"))),
    Copy("clinical_notes"),
    Decode("on_anti_tb_drugs", YES_NO),
    Decode("on_ipt", YES_NO),
    Decode("ever_on_ipt", YES_NO),
    *[Decode(c, ((code, "Yes"),)) for c, code in (
        ("cough", 159799), ("fever", 1494), ("weight_loss_poor_gain", 832),
        ("night_sweats", 133027), ("tb_case_contact", 124068), ("lethargy", 116334))],
    Copy("screened_for_tb"),
    Decode("spatum_smear_ordered", ((307, "Yes"), (1066, "No"))),
    Decode("chest_xray_ordered", ((12, "Yes"), (1066, "No"))),
    Decode("genexpert_ordered", ((162202, "Yes"), (1066, "No"))),
    Decode("spatum_smear_result", POSITIVE_NEGATIVE),
    Decode("chest_xray_result", ((1115, "NORMAL"), (152526, "ABNORMAL"))),
    Decode("genexpert_result", (
        (664, "NEGATIVE"),
        (162203, "Mycobacterium tuberculosis detected with rifampin resistance"),
        (162204, "Mycobacterium tuberculosis detected without rifampin resistance"),
        (164104, "Mycobacterium TB with indeterminate rifampin resistance"),
        (163611, "Invalid"), (1138, "INDETERMINATE"))),
    Decode("referral", YES_NO),
    Decode("clinical_tb_diagnosis", POSITIVE_NEGATIVE),
    Decode("contact_invitation", YES_NO),
    Decode("evaluated_for_ipt", YES_NO),
    Decode("has_known_allergies", ((1, "Yes"), (0, "No"))),
    Decode("has_chronic_illnesses_cormobidities", YES_NO),
    Decode("has_adverse_drug_reaction", ((1, "Yes"), (0, "No"))),
    Decode("pregnancy_status", YES_NO),
    Decode("breastfeeding", YES_NO),
    Decode("wants_pregnancy", YES_NO),
    Decode("pregnancy_outcome", PREGNANCY_OUTCOMES),
    *_copies("anc_number", "expected_delivery_date"),
    Decode("ever_had_menses", (*YES_NO, (1175, "N/A")), default=None),
    Copy("last_menstrual_period"),
    Decode("menopausal", ((113928, "Yes"),), default=None),
    *_copies("gravida", "parity", "full_term_pregnancies", "abortion_miscarriages"),
    Decode("family_planning_status", ((965, "On Family Planning"),
                                      (160652, "Not using Family Planning"),
                                      (1360, "Wants Family Planning"))),
    Decode("family_planning_method", FAMILY_PLANNING_METHODS),
    Decode("reason_not_using_family_planning", ((160572, "Thinks can't get pregnant"),
                                                (160573, "Not sexually active now"),
                                                (5622, "Other"))),
    Decode("tb_status", ((1660, "No TB Signs"), (142177, "Presumed TB"), (1662, "TB Confirmed"),
                         (160737, "TB Screening Not Done"))),
    *_copies("tb_treatment_no", "general_examination"),
    Decode("system_examination", NORMAL_ABNORMAL, default=None),
    Decode("skin_findings", SKIN_FINDINGS, default=None),
    Decode("eyes_findings", EYE_FINDINGS, default=None),
    Decode("ent_findings", ENT_FINDINGS, default=None),
    Decode("chest_findings", CHEST_FINDINGS, default=None),
    Decode("cvs_findings", CVS_FINDINGS, default=None),
    Decode("abdomen_findings", ABDOMEN_FINDINGS, default=None),
    Decode("cns_findings", CNS_FINDINGS, default=None),
    Decode("genitourinary_findings", GENITOURINARY_FINDINGS, default=None),
    TextDecode("prophylaxis_given", ((105281, "Cotrimoxazole"), (74250, "Dapsone"),
                                     (1107, "None")), default=None),
    Decode("ctx_adherence", ADHERENCE),
    Decode("ctx_dispensed", DISPENSED),
    Decode("dapsone_adherence", ADHERENCE),
    Decode("dapsone_dispensed", DISPENSED),
    Decode("inh_dispensed", DISPENSED),
    Decode("arv_adherence", ADHERENCE),
    Decode("poor_arv_adherence_reason", POOR_ADHERENCE_REASONS),
    Copy("poor_arv_adherence_reason_other"),
    Decode("pwp_disclosure", YES_NO_UNKNOWN_NA),
    Decode("pwp_pead_disclosure", ((1066, "No disclosure"), (162979, "Partial disclosure"),
                                   (166982, "Full disclosure"))),
    Decode("pwp_partner_tested", YES_NO_UNKNOWN_NA),
    Decode("condom_provided", YES_NO_UNKNOWN_NA),
    Decode("substance_abuse_screening", YES_NO_UNKNOWN),
    Decode("screened_for_sti", SCREEN_RESULT),
    Decode("cacx_screening", SCREEN_RESULT),
    Decode("sti_partner_notification", YES_NO),
    Decode("experienced_gbv", YES_NO, default=None),
    Decode("depression_screening", YES_NO, default=None),
    Decode("established_differentiated_care", DIFFERENTIATED_CARE_MODELS, default=None),
    Decode("at_risk_population", AT_RISK_POPULATIONS),
    Decode("system_review_finding", ((1115, "NORMAL"), (1116, "ABNORMAL"))),
    *_copies("next_appointment_date", "refill_date"),
    Decode("appointment_consent", YES_NO),
    Decode("next_appointment_reason", ((160523, "Follow up"), (1283, "Lab tests"),
                                       (159382, "Counseling"), (160521, "Pharmacy Refill"),
                                       (5622, "Other"))),
    Decode("stability", ((1, "Yes"), (2, "No"), (0, "No"), (1175, "Not applicable"))),
    Decode("differentiated_care_group", ((1537, "Facility ART distribution group"),
                                         (163488, "Community ART distribution group")),
           default=None),
    Decode("differentiated_care", DIFFERENTIATED_CARE_MODELS, default=None),
    Decode("insurance_type", ((1917, "NHIF"), (1107, "None"), (5622, "Other"))),
    Copy("other_insurance_specify"),
    Decode("insurance_status", ((161636, "Active"), (1118, "Inactive"))),
))

TRIAGE_FULL = MartSpec("triage", "patient_triage", (
    *_copies("uuid", "patient_id", "visit_id", "visit_date", "location_id", "encounter_id",
             "encounter_provider", "date_created", "visit_reason", "weight", "height",
             "systolic_pressure", "diastolic_pressure", "temperature"),
    Decode("temperature_collection_mode", ((5112, "Axiliary"), (166242, "Forehead thermometer gun"),
                                           (160240, "Oral")), default=None),
    *_copies("pulse_rate", "respiratory_rate", "oxygen_saturation"),
    Decode("oxygen_saturation_collection_mode", ((162735, "Room air"),
                                                 (162738, "On supplemental oxygen")),
           default=None),
    *_copies("muac", "z_score_absolute"),
    Decode("z_score", Z_SCORES),
    Decode("nutritional_status", TRIAGE_NUTRITION, default=None),
    Decode("nutritional_intervention", (
        (1380, "Nutritional counselling for a Normal Case"),
        (159854, "MAM(Supplementary Feeding Program)"),
        (161650, "SAM without complications(Outpatient Therapeutic Program)"),
        (163302, "Inpatient Management for clients with SAM Complications"),
        (983, "Weight Management follow up for clients with Overweight/Obesity")), default=None),
    Copy("last_menstrual_period"),
    Decode("hpv_vaccinated", YES_NO),
    Copy("voided"),
))

ADVERSE_EVENTS_FULL = MartSpec("adverse_events", "adverse_events", (
    *_copies("uuid", "provider", "patient_id", "visit_id", "visit_date", "location_id",
             "encounter_id", "obs_id"),
    Decode("cause", ADVERSE_EVENT_CAUSES, default=None),
    Decode("adverse_event", ADVERSE_EVENTS, default=None),
    Decode("severity", ADVERSE_EVENT_SEVERITY, default=None),
    Copy("start_date"),
    Decode("action_taken", ADVERSE_EVENT_ACTIONS, default=None),
    *_copies("date_created", "date_last_modified", "voided"),
))

PATIENT_DEMOGRAPHICS_FULL = MartSpec("patient_demographics", "patient_demographics", (
    *_copies("patient_id", "uuid", "given_name", "middle_name", "family_name", "Gender", "DOB", "national_id_no",
             "huduma_no", "passport_no", "birth_certificate_no", "unique_patient_no", "alien_no",
             "driving_license_no", "national_unique_patient_identifier", "hts_recency_id", "nhif_number",
             "patient_clinic_number", "Tb_no", "CPIMS_unique_identifier", "openmrs_id", "district_reg_no",
             "hei_no", "cwc_number", "phone_number", "birth_place", "citizenship", "email_address", "occupation",
             "next_of_kin", "next_of_kin_relationship", "marital_status", "education_level"),
    Flag("dead", 1, "Yes", "NO"),
    *_copies("death_date", "voided"),
))

LABORATORY_EXTRACT_FULL = MartSpec("laboratory_extract", "laboratory_extract", _copies(
    "uuid", "encounter_id", "patient_id", "location_id", "visit_date", "visit_id", "order_id", "lab_test",
    "urgency", "order_reason", "order_test_name", "obs_id", "result_test_name", "result_name",
    "set_member_conceptId", "test_result", "date_test_requested", "date_test_result_received",
    "test_requested_by", "date_created", "date_last_modified", "created_by"))

DRUG_EVENT_FULL = MartSpec("drug_event", "drug_event", (
    *_copies("uuid", "patient_id", "date_started", "visit_date", "provider", "encounter_id", "program",
             "regimen", "regimen_name", "regimen_line", "discontinued"),
    Decode("regimen_stopped", ((1260, "Yes"),), default="No"),
    *_copies("regimen_discontinued", "date_discontinued"),
    Decode("reason_discontinued", DISCONTINUATION_REASONS),
    Copy("reason_discontinued_other"),
))

# Marts that copy every staging column; the testing ones keep live patients only.
HTS_REFERRAL_AND_LINKAGE = MartSpec("hts_referral_and_linkage", "hts_referral_and_linkage", (),
                                    live_patients_only=True, copy_all=True)
HTS_REFERRAL = MartSpec("hts_referral", "hts_referral", (), live_patients_only=True,
                        copy_all=True)
CURRENT_IN_CARE = MartSpec("current_in_care", "current_in_care", (), copy_all=True)
IPT_FOLLOWUP = MartSpec("ipt_followup", "ipt_follow_up", (), copy_all=True)
DEFAULT_FACILITY_INFO = MartSpec("default_facility_info", "default_facility_info", (),
                                 copy_all=True)
PERSON_ADDRESS = MartSpec("person_address", "person_address", (), copy_all=True)
DRUG_ORDER = MartSpec("drug_order", "drug_order", (), copy_all=True)

# Marts whose staging tables this package builds from the source tables, in rebuild order.
MARTS: tuple[MartSpec, ...] = (PATIENT_DEMOGRAPHICS, HIV_FOLLOWUP, LABORATORY_EXTRACT,
                               IMMUNIZATION_MART, DRUG_EVENT, TRIAGE, ADVERSE_EVENTS_MART)

# Every declared mart in rebuild order, built whenever its staging table is at hand.
ALL_MARTS: tuple[MartSpec, ...] = (
    PATIENT_DEMOGRAPHICS, HIV_ENROLLMENT, HIV_FOLLOWUP, LABORATORY_EXTRACT, PHARMACY_EXTRACT,
    PATIENT_PROGRAM_DISCONTINUATION, MCH_ENROLLMENT, MCH_ANTENATAL_VISIT, MCH_DELIVERY,
    MCH_DISCHARGE, MCH_POSTNATAL_VISIT, HEI_ENROLLMENT, HEI_FOLLOW_UP_VISIT, IMMUNIZATION_MART,
    TB_ENROLLMENT, TB_FOLLOW_UP_VISIT, TB_SCREENING, DRUG_EVENT, ART_PREPARATION,
    ENHANCED_ADHERENCE, TRIAGE, GENERALIZED_ANXIETY_DISORDER, PATIENT_CONTACT, CLIENT_TRACE,
    HTS_TEST, HTS_REFERRAL_AND_LINKAGE, HTS_REFERRAL, CURRENT_IN_CARE, IPT_FOLLOWUP,
    DEFAULT_FACILITY_INFO, PERSON_ADDRESS, ALCOHOL_DRUG_ABUSE_SCREENING, GBV_SCREENING,
    GBV_SCREENING_ACTION, VIOLENCE_REPORTING, LINK_FACILITY_TRACKING, DEPRESSION_SCREENING,
    ADVERSE_EVENTS_MART, ALLERGY_CHRONIC_ILLNESS, IPT_SCREENING, PRE_HIV_ENROLLMENT_ART,
    COVID_19_ASSESSMENT, PREP_ENROLMENT, PREP_MONTHLY_REFILL, CERVICAL_CANCER_SCREENING,
    KP_CONTACT, KP_CLIENT_ENROLLMENT, KP_CLINICAL_VISIT, KP_PEER_CALENDAR, KP_STI_TREATMENT,
    KP_PEER_TRACKING, KP_TREATMENT_VERIFICATION, VMMC_ENROLMENT, VMMC_CIRCUMCISION_PROCEDURE,
    VMMC_CLIENT_FOLLOWUP, VMMC_MEDICAL_HISTORY, VMMC_POST_OPERATION_ASSESSMENT,
    HTS_ELIGIBILITY_SCREENING, DRUG_ORDER, PREVENTIVE_SERVICES, OVERDOSE_REPORTING,
    CCC_DEFAULTER_TRACING, ART_FAST_TRACK, CLINICAL_ENCOUNTER, KVP_CLINICAL_ENROLLMENT,
    HIGH_IIT_INTERVENTION, HOME_VISIT_CHECKLIST, NCD_ENROLLMENT, NCD_FOLLOWUP)

# Every mart over complete staging tables, in rebuild order.
STAGING_MARTS: tuple[MartSpec, ...] = tuple(
    {m.name: m for m in (PATIENT_DEMOGRAPHICS_FULL, HIV_FOLLOWUP_FULL, LABORATORY_EXTRACT_FULL, DRUG_EVENT_FULL,
                         TRIAGE_FULL, ADVERSE_EVENTS_FULL)}.get(m.name, m) for m in ALL_MARTS)

# Opt-in corrections of labels that the published marts have wrong: by mart and column.
CORRECTED_LABELS: dict[str, dict[str, tuple[tuple[int, str], ...]]] = {
    "allergy_chronic_illness": {"allergy_reaction": CORRECTED_ALLERGY_REACTIONS},
    "generalized_anxiety_disorder": dict.fromkeys(ANXIETY_QUESTIONS, CORRECTED_ANXIETY_FREQUENCY),
    "mch_postnatal_visit": {"syphilis_results": ((1228, "Positive"), (1229, "Negative"))},
}
