"""Configuration of the daily revenue summary."""

from __future__ import annotations

# Department buckets of billable sales: output column and the service types
# (department concept codes) whose line prices it sums.
DEPARTMENTS: dict[str, tuple[int, ...]] = {
    "ipd_cash": (167050,),
    "maternity": (1000032,),
    "xray": (160463,),
    "lab": (900007,),
    "theatre": (164834,),
    "mortuary": (1000472,),
    "op_treatment": (160542, 167410),
    "pharmacy": (900008,),
    "medical_exam": (432,),
    "dental": (161252,),
    "physio_therapy": (168812,),
    "occupational_therapy": (1000209,),
    "medical_records_cards_and_files": (1000234,),
    "ambulance": (1377,),
    "ent_and_other_clinics": (160455,),
}

# Payment modes with their own receipt column; every other known mode is "other debtors".
CASH_MODE = 1
NHIF_MODE = 2
WAIVER_MODE = 3

# Line statuses that count as sales, and the one that leaves a bill open.
BILLABLE_STATUSES = ("PAID", "PENDING")
PENDING_STATUS = "PENDING"

# Stored summary: measure columns in table order, the source measure that
# fills each, or None for columns the summary never fills.
STORED_MEASURES: list[tuple[str, str | None]] = [
    ("total_sales", "total_sales"),
    ("ipd_cash", "ipd_cash"),
    ("maternity", "maternity"),
    ("xray", "xray"),
    ("lab", "lab"),
    ("theatre", "theatre"),
    ("mortuary", "mortuary"),
    ("op_treatment", "op_treatment"),
    ("pharmacy", "pharmacy"),
    ("medical_exam", "medical_exam"),
    ("medical_reports_including_p3", None),
    ("dental", "dental"),
    ("physio_therapy", "physio_therapy"),
    ("occupational_therapy", "occupational_therapy"),
    ("medical_records_cards_and_files", "medical_records_cards_and_files"),
    ("booking_fees", None),
    ("rental_services", None),
    ("ambulance", "ambulance"),
    ("public_health_services", None),
    ("ent_and_other_clinics", "ent_and_other_clinics"),
    ("other", "other"),
    ("cash_receipts_cash_from_daily_services", "cash_receipts_cash_from_daily_services"),
    ("cash_receipt_nhif_receipt", "cash_receipt_nhif_receipt"),
    ("cash_receipt_other_debtors_receipt", "cash_receipt_other_debtors_receipt"),
    ("revenue_not_collected_patient_not_yet_paid_nhif_patients", None),
    ("revenue_not_collected_patient_not_yet_paid_other_debtors",
     "revenue_not_collected_patient_not_yet_paid_other_debtors"),
    ("revenue_not_collected_patient_not_yet_paid_waivers",
     "revenue_not_collected_patient_not_yet_paid_waivers"),
    ("revenue_not_collected_write_offs_exemptions", None),
    ("revenue_not_collected_write_offs_absconders", None),
]
