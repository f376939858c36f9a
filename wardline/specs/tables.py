"""Declared layouts of staging and export tables.

A layout lists columns in table order with their Spark type, default value,
text length limit and whether the column is required. ``conform_schema``
shapes rows to a layout; ``column_violations`` reports rows that break it.
Only the tables the jobs here read or write are declared.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    type: str
    default: object = None
    max_length: int | None = None
    required: bool = False


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[ColumnSpec, ...]
    key: tuple[str, ...] = field(default_factory=tuple)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


def _c(name: str, type_: str, default: object = None, max_length: int | None = None,
       required: bool = False) -> ColumnSpec:
    return ColumnSpec(name, type_, default, max_length, required)


# HIV follow-up staging table, the columns kept from a follow-up visit.
FOLLOWUP_STAGING = TableSpec("patient_hiv_followup", (
    _c("uuid", "string", max_length=38),
    _c("encounter_id", "bigint", required=True),
    _c("patient_id", "bigint", required=True),
    _c("location_id", "bigint"),
    _c("visit_date", "date"),
    _c("visit_id", "bigint"),
    _c("date_created", "timestamp_ntz", required=True),
    _c("date_last_modified", "timestamp_ntz"),
    _c("visit_scheduled", "int"),
    _c("person_present", "int"),
    _c("weight", "double"),
    _c("height", "double"),
    _c("nutritional_status", "int"),
    _c("who_stage", "int"),
    _c("on_ipt", "int"),
    _c("cough", "int", default=-1),
    _c("fever", "int", default=-1),
    _c("weight_loss_poor_gain", "int", default=-1),
    _c("night_sweats", "int", default=-1),
    _c("pregnancy_status", "int"),
    _c("tb_status", "int"),
    _c("prophylaxis_given", "string", max_length=50),
    _c("arv_adherence", "int"),
    _c("next_appointment_date", "date"),
    _c("refill_date", "date"),
    _c("next_appointment_reason", "int"),
    _c("stability", "int"),
    _c("differentiated_care", "int"),
    _c("clinical_notes", "string", max_length=600),
    _c("voided", "int"),
), key=("encounter_id",))

# Follow-up rows as the host's change feed delivers them.
FOLLOWUP_FEED = TableSpec("followup_visit", (
    _c("encounter_id", "bigint", required=True),
    _c("uuid", "string", max_length=38),
    _c("patient_id", "bigint", required=True),
    _c("location_id", "bigint"),
    _c("visit_date", "date"),
    _c("visit_id", "bigint"),
    _c("date_created", "timestamp_ntz", required=True),
    _c("date_last_modified", "timestamp_ntz"),
    _c("visit_scheduled", "int"),
    _c("weight", "double"),
    _c("height", "double"),
    _c("who_stage", "int"),
    _c("nutritional_status", "int"),
    _c("arv_adherence", "int"),
    _c("on_ipt", "int"),
    _c("cough", "int"),
    _c("prophylaxis_given", "string", max_length=50),
    _c("pregnancy_status", "int"),
    _c("clinical_notes", "string", max_length=600),
    _c("next_appointment_date", "date"),
    _c("next_appointment_reason", "int"),
    _c("differentiated_care", "int"),
    _c("voided", "int"),
), key=("encounter_id",))

# Laboratory staging table.
LAB_STAGING = TableSpec("laboratory_extract", (
    _c("uuid", "string", max_length=38, required=True),
    _c("encounter_id", "bigint"),
    _c("patient_id", "bigint", required=True),
    _c("location_id", "bigint"),
    _c("visit_date", "date"),
    _c("order_id", "string", max_length=200),
    _c("lab_test", "int"),
    _c("order_reason", "int"),
    _c("test_result", "string", max_length=180),
    _c("date_test_requested", "date"),
    _c("date_test_result_received", "date"),
    _c("date_created", "timestamp_ntz", required=True),
    _c("date_last_modified", "timestamp_ntz"),
    _c("voided", "int"),
), key=("uuid",))

# Laboratory rows in the warehouse export: staging columns plus voided, so deletions travel.
LAB_EXPORT = TableSpec("laboratory_extract", LAB_STAGING.columns, key=("uuid",))

# Patient master as staged.
PATIENT_STAGING = TableSpec("patient_demographics", (
    _c("patient_id", "bigint", required=True),
    _c("uuid", "string"),
    _c("given_name", "string", max_length=255),
    _c("middle_name", "string", max_length=255),
    _c("family_name", "string", max_length=255),
    _c("gender", "string", max_length=10),
    _c("dob", "date"),
    _c("national_id_no", "string", max_length=50),
    _c("phone_number", "string", max_length=50),
    _c("marital_status", "string"),
    _c("occupation", "string"),
    _c("location_id", "bigint"),
    _c("dead", "int"),
    _c("death_date", "date"),
    _c("voided", "int"),
    _c("date_created", "timestamp_ntz", required=True),
    _c("date_last_modified", "timestamp_ntz"),
), key=("patient_id",))

# Regimen starts and stops.
DRUG_EVENT_STAGING = TableSpec("drug_event", (
    _c("uuid", "string", max_length=38, required=True),
    _c("patient_id", "bigint", required=True),
    _c("date_started", "date"),
    _c("visit_date", "date"),
    _c("encounter_id", "bigint", required=True),
    _c("program", "string", max_length=50),
    _c("regimen", "string", max_length=255),
    _c("regimen_name", "string", max_length=255),
    _c("regimen_line", "string", max_length=50),
    _c("discontinued", "int"),
    _c("date_discontinued", "date"),
    _c("reason_discontinued", "int"),
    _c("reason_discontinued_other", "string", max_length=100),
    _c("date_created", "timestamp_ntz", required=True),
    _c("date_last_modified", "timestamp_ntz"),
    _c("voided", "int"),
), key=("uuid",))

# Programme enrolments.
PATIENT_PROGRAM_STAGING = TableSpec("patient_program", (
    _c("uuid", "string", max_length=38, required=True),
    _c("patient_id", "bigint", required=True),
    _c("location_id", "bigint"),
    _c("program", "string", max_length=100),
    _c("date_enrolled", "date"),
    _c("date_completed", "date"),
    _c("outcome", "int"),
    _c("date_created", "timestamp_ntz", required=True),
    _c("date_last_modified", "timestamp_ntz"),
    _c("voided", "int"),
), key=("uuid",))

# Immunizations: one row per immunization encounter, each vaccine column holding
# the day that vaccine and dose was given in the encounter.
IMMUNIZATION_STAGING = TableSpec("immunization", (
    _c("encounter_id", "bigint", required=True),
    _c("patient_id", "bigint", required=True),
    _c("visit_date", "date"),
    _c("date_created", "timestamp_ntz", required=True),
    _c("date_last_modified", "timestamp_ntz"),
    _c("created_by", "bigint"),
    *[_c(name, "date") for name in (
        "BCG", "OPV_birth", "OPV_1", "OPV_2", "OPV_3", "IPV", "DPT_Hep_B_Hib_1",
        "DPT_Hep_B_Hib_2", "DPT_Hep_B_Hib_3", "PCV_10_1", "PCV_10_2", "PCV_10_3", "ROTA_1",
        "ROTA_2", "ROTA_3", "Measles_rubella_1", "Measles_rubella_2", "Yellow_fever",
        "Measles_6_months", "VitaminA_6_months", "VitaminA_1_yr", "VitaminA_1_and_half_yr",
        "VitaminA_2_yr", "VitaminA_2_to_5_yr", "HPV_1", "HPV_2", "HPV_3", "influenza")],
    _c("sequence", "string", max_length=50),
    _c("fully_immunized", "int"),
), key=("encounter_id",))

# Identifier types of the patient master: output column and the type name
# the host records, matched ignoring case and surrounding spaces.
IDENTIFIER_TYPES: tuple[tuple[str, str], ...] = (
    ("national_id", "National ID"),
    ("unique_patient_number", "Unique Patient Number"),
    ("medical_record_number", "Medical Record Number"),
    ("nhif_number", "NHIF Number"),
    ("birth_certificate", "Birth Certificate"),
    ("clinic_number", "Patient Clinic Number"),
    ("tb_number", "TB Treatment Number"),
    ("passport_number", "Passport Number"),
    ("hei_number", "HEI ID Number"),
)

# Patient columns carried into the patient master.
PATIENT_MASTER_COLUMNS = ("patient_id", "given_name", "family_name", "gender", "voided")
