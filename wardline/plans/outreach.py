"""Lists for outreach workers: whom to trace after a missed visit, and which contacts still need a test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.plans.clinical import APPOINTMENT_DAY, MISSED_APPOINTMENTS_SQL, missed_appointments
from wardline.sources.tables import scan_table


def missed_visit_tracing_list(spark: SparkSession, root: str, as_of: dt.date = APPOINTMENT_DAY) -> DataFrame:
    """Living patients who missed an appointment, with their phone number and whom else to ask.

    The treatment supporter is that of the patient's latest live enrolment,
    whatever that row leaves out. Patients and enrolments shrink to one row per
    patient before they are joined.
    """
    patients = scan_table(spark, root, "patient_demographics", ["patient_id", "phone_number", "dead", "voided"])
    known = patients.groupBy("patient_id").agg(
        F.max("phone_number").alias("phone_number"), F.bool_or(F.expr("dead = 1 or voided = 1")).alias("gone"))
    supporter = F.struct("visit_date", "uuid", F.col("name_of_treatment_supporter").alias("name"),
                         F.col("treatment_supporter_telephone").alias("phone"),
                         F.col("treatment_supporter_address").alias("address"))
    supporters = (scan_table(spark, root, "hiv_enrollment").where("voided = 0")
                  .groupBy("patient_id").agg(F.max(supporter).alias("supporter")))
    return (missed_appointments(spark, root, as_of).join(known, "patient_id", "left")
            .where("gone is null or not gone").join(supporters, "patient_id", "left")
            .select("patient_id", "last_visit_date", F.col("last_tca_date").alias("missed_date"), "phone_number",
                    *[F.col(f"supporter.{c}").alias(f"supporter_{c}") for c in ("name", "phone", "address")]))


MISSED_VISIT_TRACING_LIST_SQL = f"""
SELECT m.patient_id, last_visit_date, last_tca_date, phone_number, name_of_treatment_supporter,
  treatment_supporter_telephone, treatment_supporter_address
FROM ({MISSED_APPOINTMENTS_SQL}) m
LEFT JOIN (SELECT DISTINCT patient_id, phone_number FROM patient_demographics) p USING (patient_id)
LEFT JOIN (SELECT * FROM hiv_enrollment WHERE voided = 0 QUALIFY row_number() OVER (
             PARTITION BY patient_id ORDER BY visit_date DESC NULLS LAST, uuid DESC) = 1) e USING (patient_id)
WHERE m.patient_id NOT IN (SELECT patient_id FROM patient_demographics WHERE dead = 1 OR voided = 1)
"""


def untested_contact_worklist(spark: SparkSession, root: str) -> DataFrame:
    """Named contacts with neither a test nor an enrolment: who named them, and their latest appointment."""
    def live(table: str, *columns: str) -> DataFrame:
        return (scan_table(spark, root, table, ["patient_id", "voided", *columns])
                .where("voided = 0 and patient_id is not null").drop("voided"))

    contacts = live("patient_contact", "patient_related_to", "appointment_date").groupBy("patient_id").agg(
        F.count_distinct("patient_related_to").alias("index_patients"),
        F.max("appointment_date").alias("last_appointment"))
    reached = live("hts_test").union(live("hiv_enrollment")).distinct()
    return contacts.join(reached, "patient_id", "left_anti").withColumnRenamed("patient_id", "contact_id")


UNTESTED_CONTACT_WORKLIST_SQL = """
SELECT patient_id, count(DISTINCT patient_related_to), max(appointment_date) FROM patient_contact
WHERE voided = 0 AND patient_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM hts_test t WHERE t.voided = 0 AND t.patient_id = patient_contact.patient_id)
  AND NOT EXISTS (SELECT 1 FROM hiv_enrollment e WHERE e.voided = 0 AND e.patient_id = patient_contact.patient_id)
GROUP BY 1
"""
