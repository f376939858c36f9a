"""From a test, a named contact or a cough into care, and on to a suppressed virus: how far people get."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.text import viral_copies
from wardline.operators.visits import current_visits
from wardline.plans.clinical import CURRENT_VISITS_SQL, VISIT_COLUMNS
from wardline.sources.tables import scan_table

# Answers to the question about a cough.
COUGH, NO_COUGH = 159799, 1066

# Year that suppression is reported for, the quantitative test and the copies below which a patient is suppressed.
SUPPRESSION_PERIOD = (dt.date(2024, 1, 1), dt.date(2024, 12, 31))
VIRAL_LOAD = 856
SUPPRESSED_BELOW = 1000


def _is(column: str, value: str) -> Column:
    """Whether a text column holds ``value``, whatever its case and surrounding spaces."""
    return F.lower(F.trim(column)) == value


def index_contact_cascade(spark: SparkSession, root: str) -> DataFrame:
    """Per index patient: named contacts, and how many were tested, positive and enrolled.

    Tests and enrolments shrink to one row per person before they are joined,
    so neither repeated rows nor people with many tests weigh on the join.
    """
    def live(table: str, *columns: str) -> DataFrame:
        return scan_table(spark, root, table, ["patient_id", "voided", *columns]).where("voided = 0")

    pairs = (live("patient_contact", "patient_related_to")
             .where("patient_id is not null and patient_related_to is not null")
             .select(F.col("patient_related_to").alias("index_patient_id"), "patient_id").distinct())
    tests = live("hts_test", "final_test_result").groupBy("patient_id").agg(
        F.coalesce(F.bool_or(_is("final_test_result", "positive")), F.lit(False)).alias("positive"))
    enrolled = live("hiv_enrollment").select("patient_id").distinct().withColumn("enrolled", F.lit(True))
    return (pairs.join(tests, "patient_id", "left").join(enrolled, "patient_id", "left")
            .groupBy("index_patient_id").agg(
                F.count(F.lit(1)).alias("contacts"), F.count("positive").alias("tested"),
                F.count_if("positive").alias("positive"), F.count("enrolled").alias("enrolled")))


INDEX_CONTACT_CASCADE_SQL = """
WITH pairs AS (SELECT DISTINCT patient_related_to AS index_patient_id, patient_id FROM patient_contact
               WHERE voided = 0 AND patient_id IS NOT NULL AND patient_related_to IS NOT NULL)
SELECT index_patient_id, count(*) AS contacts,
  count(*) FILTER (patient_id IN (SELECT patient_id FROM hts_test WHERE voided = 0 AND patient_id IS NOT NULL)),
  count(*) FILTER (patient_id IN (SELECT patient_id FROM hts_test WHERE voided = 0 AND patient_id IS NOT NULL
                                  AND lower(trim(final_test_result)) = 'positive')),
  count(*) FILTER (patient_id IN (SELECT patient_id FROM hiv_enrollment
                                  WHERE voided = 0 AND patient_id IS NOT NULL))
FROM pairs GROUP BY 1
"""


def test_to_treatment(spark: SparkSession, root: str) -> DataFrame:
    """Every patient with a positive test: first positive day, enrolment, treatment, and days to each."""
    def first(table: str, day: str, name: str, where: Column | None = None,
              columns: tuple[str, ...] = ()) -> DataFrame:
        rows = scan_table(spark, root, table, ["patient_id", day, "voided", *columns]).where("voided = 0")
        rows = rows if where is None else rows.where(where)
        return rows.groupBy("patient_id").agg(F.min(day).alias(name))

    positive = first("hts_test", "visit_date", "first_positive_date", _is("final_test_result", "positive"),
                     ("final_test_result",)).where("first_positive_date is not null and patient_id is not null")
    enrolled = first("hiv_enrollment", "visit_date", "enrolled_date")
    treated = first("drug_event", "date_started", "treatment_date", _is("program", "hiv"), ("program",))
    return (positive.join(enrolled, "patient_id", "left").join(treated, "patient_id", "left")
            .select("patient_id", "first_positive_date", "enrolled_date",
                    F.datediff("enrolled_date", "first_positive_date").alias("days_to_enrolment"),
                    "treatment_date",
                    F.datediff("treatment_date", "first_positive_date").alias("days_to_treatment")))


TEST_TO_TREATMENT_SQL = """
SELECT p.*, e.d, (e.d - p.first_positive_date)::int, t.d, (t.d - p.first_positive_date)::int
FROM (SELECT patient_id, min(visit_date) AS first_positive_date FROM hts_test
      WHERE voided = 0 AND patient_id IS NOT NULL AND visit_date IS NOT NULL
        AND lower(trim(final_test_result)) = 'positive' GROUP BY 1) p
LEFT JOIN (SELECT patient_id, min(visit_date) AS d FROM hiv_enrollment WHERE voided = 0 GROUP BY 1) e
  USING (patient_id)
LEFT JOIN (SELECT patient_id, min(date_started) AS d FROM drug_event
           WHERE voided = 0 AND lower(trim(program)) = 'hiv' GROUP BY 1) t USING (patient_id)
"""


def tb_case_finding(spark: SparkSession, root: str) -> DataFrame:
    """Per facility and year: patients asked about a cough, those who had one, and those who then entered TB care.

    A patient's visits of a facility and year become one row before they meet
    the enrolments, of which only the latest day matters: some enrolment came
    after the first cough exactly if the latest did.
    """
    visits = current_visits(scan_table(spark, root, "followup_visit", [*VISIT_COLUMNS, "cough"]))
    coughed = F.col("cough") == COUGH
    people = (visits.where("visit_date is not null")
              .groupBy("location_id", F.year("visit_date").alias("year"), "patient_id")
              .agg(F.bool_or(F.col("cough").isin(COUGH, NO_COUGH)).alias("asked"),
                   F.min(F.when(coughed, F.col("visit_date"))).alias("first_cough")))
    enrolled = (scan_table(spark, root, "patient_program", ["patient_id", "program", "date_enrolled", "voided"])
                .where((F.col("voided") == 0) & _is("program", "tb"))
                .groupBy("patient_id").agg(F.max("date_enrolled").alias("last_enrolled")))
    return (people.join(enrolled, "patient_id", "left").groupBy("location_id", "year")
            .agg(F.count_if("asked").alias("screened"), F.count("first_cough").alias("suspected"),
                 F.count_if(F.col("last_enrolled") >= F.col("first_cough")).alias("enrolled")))


TB_CASE_FINDING_SQL = f"""
WITH v AS (SELECT location_id, CAST(year(visit_date) AS INTEGER) AS year, patient_id, visit_date, cough
           FROM ({CURRENT_VISITS_SQL}) WHERE visit_date IS NOT NULL),
s AS (SELECT location_id, year, patient_id, min(visit_date) AS since FROM v WHERE cough = {COUGH} GROUP BY ALL)
SELECT location_id, year,
  count(DISTINCT patient_id) FILTER (cough IN ({COUGH}, {NO_COUGH})),
  count(DISTINCT patient_id) FILTER (cough = {COUGH}),
  (SELECT count(*) FROM s WHERE s.location_id IS NOT DISTINCT FROM v.location_id AND s.year = v.year
     AND EXISTS (SELECT 1 FROM patient_program p WHERE p.patient_id = s.patient_id AND p.voided = 0
                 AND lower(trim(program)) = 'tb' AND date_enrolled >= since))
FROM v GROUP BY location_id, year
"""


def viral_suppression(spark: SparkSession, root: str, first_day: dt.date = SUPPRESSION_PERIOD[0],
                      last_day: dt.date = SUPPRESSION_PERIOD[1], limit: int = SUPPRESSED_BELOW) -> DataFrame:
    """Per facility, patients with a readable viral load in a period and those whose latest one is below ``limit``."""
    results = scan_table(spark, root, "lab_result", ["uuid", "patient_id", "location_id", "visit_date", "lab_test",
                                                     "test_result", "voided"])
    readable = (results.where((F.col("voided") == 0) & (F.col("lab_test") == VIRAL_LOAD)
                              & F.col("visit_date").between(first_day, last_day))
                .withColumn("copies", viral_copies("test_result")).where("copies is not null"))
    latest = readable.groupBy("patient_id").agg(
        F.max(F.struct("visit_date", "uuid", "location_id", "copies")).alias("r"))
    return latest.groupBy(F.col("r.location_id").alias("location_id")).agg(
        F.count(F.lit(1)).alias("tested"), F.count_if(F.col("r.copies") < limit).alias("suppressed"))


VIRAL_SUPPRESSION_SQL = f"""
WITH r AS (SELECT *, regexp_replace(upper(test_result), '[\\s,]', '', 'g') AS t FROM lab_result
           WHERE voided = 0 AND lab_test = {VIRAL_LOAD}
             AND visit_date BETWEEN DATE '{SUPPRESSION_PERIOD[0]}' AND DATE '{SUPPRESSION_PERIOD[1]}'),
c AS (SELECT *, CASE WHEN contains(t, 'LDL') OR t = 'LOWDETECTABLELEVEL' THEN 0
                     WHEN regexp_full_match(t, '<?[0-9]+([.][0-9]+)?') THEN CAST(ltrim(t, '<') AS DOUBLE) END AS copies
      FROM r)
SELECT location_id, count(*), count(*) FILTER (copies < {SUPPRESSED_BELOW})
FROM (SELECT * FROM c WHERE copies IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY visit_date DESC, uuid DESC) = 1) GROUP BY 1
"""
