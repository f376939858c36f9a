"""Which observation answers fill which staging column, per clinical form.

Each answer names the output column, the question (concept id), the value
field of the observation that holds the answer and how it is converted.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Answer:
    column: str
    concept: int
    field: str        # value_coded, value_numeric, value_text or value_datetime
    convert: str = ""  # "" keeps the value, "date" cuts a datetime, "int" truncates a number


@dataclass(frozen=True)
class FormSpec:
    form: str
    answers: tuple[Answer, ...]
    grouped: bool = False           # one row per observation group instead of per encounter
    header: tuple[str, ...] = ("patient_id", "location_id", "visit_date")


def staged(spec: FormSpec) -> FormSpec:
    """The form as its staging table holds it: with the visit, the entry time and the live flag."""
    return replace(spec, header=(*spec.header, "visit_id", "date_created", "voided"))


TRIAGE = FormSpec("triage", (
    Answer("weight", 5089, "value_numeric"),
    Answer("height", 5090, "value_numeric"),
    Answer("systolic_pressure", 5085, "value_numeric"),
    Answer("diastolic_pressure", 5086, "value_numeric"),
    Answer("temperature", 5088, "value_numeric"),
    Answer("pulse_rate", 5087, "value_numeric"),
    Answer("respiratory_rate", 5242, "value_numeric"),
    Answer("oxygen_saturation", 5092, "value_numeric"),
    Answer("muac", 1343, "value_numeric"),
    Answer("nutritional_status", 160908, "value_coded"),
))

HIV_FOLLOWUP = FormSpec("hiv_followup", (
    Answer("who_stage", 5356, "value_coded"),
    Answer("arv_adherence", 1658, "value_coded"),
    Answer("prophylaxis_given", 1109, "value_coded"),
    Answer("next_appointment_date", 5096, "value_datetime", "date"),
    Answer("clinical_notes", 160632, "value_text"),
))

ADVERSE_EVENTS = FormSpec("adverse_events", (
    Answer("adverse_event", 159935, "value_coded"),
    Answer("cause", 1193, "value_coded"),
    Answer("severity", 162760, "value_coded"),
    Answer("start_date", 160753, "value_datetime", "date"),
    Answer("action_taken", 1255, "value_coded"),
), grouped=True, header=("patient_id", "visit_date"))

IMMUNIZATION = FormSpec("immunization", (
    Answer("vaccine", 984, "value_coded"),
    Answer("dose_number", 1418, "value_numeric", "int"),
    Answer("date_given", 1410, "value_datetime", "date"),
), grouped=True, header=("patient_id",))

# Immunization card slots: output column, vaccine concept, dose number (None for any dose).
VACCINE_SLOTS: tuple[tuple[str, int, int | None], ...] = (
    ("bcg", 886, None),
    ("opv_0", 783, 0), ("opv_1", 783, 1), ("opv_2", 783, 2), ("opv_3", 783, 3),
    ("penta_1", 1685, 1), ("penta_2", 1685, 2), ("penta_3", 1685, 3),
    ("pcv_1", 162342, 1), ("pcv_2", 162342, 2), ("pcv_3", 162342, 3),
    ("measles_1", 36, 1), ("measles_2", 36, 2),
)

# The immunization groups with the encounter's day and entry time, for the
# per-encounter immunization staging table.
IMMUNIZATION_VISITS = FormSpec(IMMUNIZATION.form, IMMUNIZATION.answers, grouped=True,
                               header=("patient_id", "visit_date", "date_created"))

# Published column of the immunization staging table that each card slot fills.
# The staging table's other vaccine columns (IPV, rotavirus, yellow fever,
# vitamin A, HPV, influenza) have no slot and stay NULL.
SLOT_COLUMNS: dict[str, str] = {
    "bcg": "BCG",
    "opv_0": "OPV_birth", "opv_1": "OPV_1", "opv_2": "OPV_2", "opv_3": "OPV_3",
    "penta_1": "DPT_Hep_B_Hib_1", "penta_2": "DPT_Hep_B_Hib_2", "penta_3": "DPT_Hep_B_Hib_3",
    "pcv_1": "PCV_10_1", "pcv_2": "PCV_10_2", "pcv_3": "PCV_10_3",
    "measles_1": "Measles_rubella_1", "measles_2": "Measles_rubella_2",
}

# The card slots under their published staging column names.
STAGING_VACCINE_SLOTS: tuple[tuple[str, int, int | None], ...] = tuple(
    (SLOT_COLUMNS[name], vaccine, dose) for name, vaccine, dose in VACCINE_SLOTS)

# Columns kept when observations are de-duplicated for downstream use.
OBS_COLUMNS = ("obs_id", "encounter_id", "patient_id", "form", "concept_id", "value_coded",
               "value_numeric", "value_text", "value_datetime", "obs_group_id", "obs_datetime",
               "date_created")
