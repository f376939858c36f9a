"""Key, reference and column checks over the clinical and cashier tables."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.text import loose_in, trimmed_key
from wardline.operators import quality as Q
from wardline.functions.money import SUM_TYPE, exact_sum
from wardline.sources.tables import scan_table
from wardline.specs.billing import BILLABLE_STATUSES
from wardline.specs.tables import FOLLOWUP_FEED, LAB_STAGING, PATIENT_STAGING

# Dates a person's birth or death can take; earlier values are placeholders.
EARLIEST_PLAUSIBLE_DATE = dt.date(1900, 1, 2)
LATEST_PLAUSIBLE_DATE = dt.date(2024, 12, 31)


def duplicate_obs_ids(spark: SparkSession, root: str) -> DataFrame:
    """Observation ids held by two or more rows, and how many distinct versions they have."""
    return Q.duplicate_keys(scan_table(spark, root, "encounter_obs"), ["obs_id"])


def duplicate_followup_encounters(spark: SparkSession, root: str) -> DataFrame:
    """Encounters repeated in the follow-up feed, with versions and tombstones."""
    visits = scan_table(spark, root, "followup_visit")
    return Q.duplicate_keys(visits, ["encounter_id"], {"tombstones": F.col("voided") == 1})


def shared_identifier_values(spark: SparkSession, root: str) -> DataFrame:
    """Live identifier values of one type held by more than one patient."""
    ids = scan_table(spark, root, "patient_identifier",
                     ["patient_id", "identifier_type", "identifier", "voided"])
    keyed = (ids.filter((F.col("voided") == 0) & F.col("identifier").isNotNull())
             .select(trimmed_key("identifier_type").alias("identifier_type"),
                     F.trim("identifier").alias("identifier"), "patient_id"))
    holders = keyed.distinct()
    return (holders.groupBy("identifier_type", "identifier")
            .agg(F.count("patient_id").alias("patients"))
            .filter(F.col("patients") > 1))


def _patients(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "patient_demographics", ["patient_id"])


def orphan_obs_patients(spark: SparkSession, root: str) -> DataFrame:
    """Patients referenced by observations but absent from the patient table, with row counts.

    Observations are counted per patient before the anti-join, so the join
    sees one row per patient however skewed the observations are.
    """
    per_patient = (scan_table(spark, root, "encounter_obs", ["patient_id"])
                   .groupBy("patient_id").agg(F.count(F.lit(1)).alias("rows")))
    return Q.orphan_rows(per_patient, _patients(spark, root), "patient_id")


def orphan_program_patients(spark: SparkSession, root: str) -> DataFrame:
    """Programme enrolments whose patient is absent from the patient table."""
    programs = scan_table(spark, root, "patient_program",
                          ["uuid", "patient_id", "program", "date_enrolled"])
    return Q.orphan_rows(programs, _patients(spark, root), "patient_id")


def orphan_followup_patients(spark: SparkSession, root: str) -> DataFrame:
    """Follow-up encounters with rows whose patient is absent from the patient table."""
    visits = scan_table(spark, root, "followup_visit", ["encounter_id", "patient_id"])
    orphans = Q.orphan_rows(visits, _patients(spark, root), "patient_id")
    return orphans.groupBy("encounter_id").agg(F.min("patient_id").alias("patient_id"),
                                               F.count(F.lit(1)).alias("rows"))


def orphan_payment_bills(spark: SparkSession, root: str) -> DataFrame:
    """Payments against bills that have no bill line, voided ones included."""
    payments = scan_table(spark, root, "bill_payment",
                          ["bill_payment_id", "bill_id", "amount_tendered", "voided"])
    return Q.orphan_rows(payments, scan_table(spark, root, "bill_line_item", ["bill_id"]),
                         "bill_id")


def orphan_line_services(spark: SparkSession, root: str) -> DataFrame:
    """Services used by bill lines but missing from the catalogue, with their line counts.

    Lines are aggregated per service first; only one row per service meets
    the catalogue in the anti-join.
    """
    lines = scan_table(spark, root, "bill_line_item", ["service_id", "price", "payment_status"])
    billable = loose_in("payment_status", BILLABLE_STATUSES)
    per_service = (lines.filter(F.col("service_id").isNotNull()).groupBy("service_id")
                   .agg(F.count(F.lit(1)).alias("lines"),
                        F.coalesce(exact_sum(F.when(billable, F.col("price"))),
                                   F.lit(0).cast(SUM_TYPE)).alias("billable_amount")))
    return Q.orphan_rows(per_service, scan_table(spark, root, "billable_service", ["service_id"]),
                         "service_id")


def unknown_payment_modes(spark: SparkSession, root: str) -> DataFrame:
    """Payments whose mode is NULL or not in the mode table."""
    payments = scan_table(spark, root, "bill_payment",
                          ["bill_payment_id", "bill_id", "payment_mode_id", "amount_tendered",
                           "voided"])
    modes = scan_table(spark, root, "payment_mode", ["payment_mode_id"])
    return payments.join(modes, "payment_mode_id", "left_anti").select(
        "bill_payment_id", "bill_id", "payment_mode_id", "amount_tendered", "voided")


def followup_column_violations(spark: SparkSession, root: str) -> DataFrame:
    """Per follow-up column: NULLs in required columns, over-long text, ids beyond 32 bits."""
    visits = scan_table(spark, root, "followup_visit")
    rules = Q.spec_rules(visits, FOLLOWUP_FEED, int_range=True)
    return Q.column_violations(visits, rules, ["nulls_in_required", "too_long", "out_of_range"])


def lab_column_violations(spark: SparkSession, root: str) -> DataFrame:
    """Per laboratory column: NULLs in required columns, over-long text, results before requests."""
    labs = scan_table(spark, root, "lab_result")
    rules = Q.spec_rules(labs, LAB_STAGING)
    rules["date_test_result_received"]["bad_order"] = (
        F.col("date_test_result_received") < F.col("date_test_requested"))
    return Q.column_violations(labs, rules, ["nulls_in_required", "too_long", "bad_order"])


def patient_column_violations(spark: SparkSession, root: str) -> DataFrame:
    """Per patient column: NULLs in required columns, over-long text, impossible dates."""
    patients = scan_table(spark, root, "patient_demographics")
    rules = Q.spec_rules(patients, PATIENT_STAGING)
    lo, hi = F.lit(EARLIEST_PLAUSIBLE_DATE), F.lit(LATEST_PLAUSIBLE_DATE)
    dob, death = F.col("dob"), F.col("death_date")
    rules["dob"]["bad_dates"] = (dob < lo) | (dob > hi)
    rules["death_date"]["bad_dates"] = F.coalesce((death < lo) | (death > hi), F.lit(False)) | \
        F.coalesce(death < dob, F.lit(False))
    return Q.column_violations(patients, rules, ["nulls_in_required", "too_long", "bad_dates"])


# ---------------------------------------------------------------- the same jobs in SQL

DUPLICATE_OBS_IDS_SQL = """
WITH r AS (SELECT obs_id, count(*) AS n FROM encounter_obs WHERE obs_id IS NOT NULL
           GROUP BY obs_id HAVING count(*) > 1),
v AS (SELECT obs_id, count(*) AS d FROM (SELECT DISTINCT * FROM encounter_obs
      WHERE obs_id IN (SELECT obs_id FROM r)) x GROUP BY obs_id)
SELECT r.obs_id, r.n AS rows, v.d AS distinct_versions FROM r JOIN v USING (obs_id)
"""

DUPLICATE_FOLLOWUP_ENCOUNTERS_SQL = """
WITH r AS (SELECT encounter_id, count(*) AS n, count(*) FILTER (WHERE voided = 1) AS t
           FROM followup_visit WHERE encounter_id IS NOT NULL
           GROUP BY encounter_id HAVING count(*) > 1),
v AS (SELECT encounter_id, count(*) AS d FROM (SELECT DISTINCT * FROM followup_visit
      WHERE encounter_id IN (SELECT encounter_id FROM r)) x GROUP BY encounter_id)
SELECT r.encounter_id, r.n AS rows, v.d AS distinct_versions, r.t AS tombstones
FROM r JOIN v USING (encounter_id)
"""

SHARED_IDENTIFIER_VALUES_SQL = """
SELECT lower(trim(identifier_type)) AS identifier_type, trim(identifier) AS identifier,
       count(DISTINCT patient_id) AS patients
FROM patient_identifier WHERE voided = 0 AND identifier IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT patient_id) > 1
"""

ORPHAN_OBS_PATIENTS_SQL = """
SELECT patient_id, count(*) AS rows FROM encounter_obs
WHERE patient_id IS NOT NULL AND patient_id NOT IN
      (SELECT patient_id FROM patient_demographics WHERE patient_id IS NOT NULL)
GROUP BY patient_id
"""

ORPHAN_PROGRAM_PATIENTS_SQL = """
SELECT uuid, patient_id, program, date_enrolled FROM patient_program
WHERE patient_id IS NOT NULL AND patient_id NOT IN
      (SELECT patient_id FROM patient_demographics WHERE patient_id IS NOT NULL)
"""

ORPHAN_FOLLOWUP_PATIENTS_SQL = """
SELECT encounter_id, min(patient_id) AS patient_id, count(*) AS rows FROM followup_visit
WHERE patient_id IS NOT NULL AND patient_id NOT IN
      (SELECT patient_id FROM patient_demographics WHERE patient_id IS NOT NULL)
GROUP BY encounter_id
"""

ORPHAN_PAYMENT_BILLS_SQL = """
SELECT bill_payment_id, bill_id, amount_tendered, voided FROM bill_payment p
WHERE bill_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bill_line_item l WHERE l.bill_id = p.bill_id)
"""

ORPHAN_LINE_SERVICES_SQL = """
SELECT service_id, count(*) AS lines,
  CAST(coalesce(sum(CASE WHEN upper(rtrim(payment_status)) IN ('PAID', 'PENDING') THEN price END), 0)
       AS DECIMAL(38,2)) AS billable_amount
FROM bill_line_item l
WHERE service_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM billable_service s WHERE s.service_id = l.service_id)
GROUP BY service_id
"""

UNKNOWN_PAYMENT_MODES_SQL = """
SELECT bill_payment_id, bill_id, payment_mode_id, amount_tendered, voided FROM bill_payment p
WHERE NOT EXISTS (SELECT 1 FROM payment_mode m WHERE m.payment_mode_id = p.payment_mode_id)
"""


def _violations_sql(table: str, columns: list[tuple[str, str, str, str]], measures: list[str]) -> str:
    parts = []
    for name, a, b, c in columns:
        a, b, c = [x if x != "0" else "count(*) FILTER (WHERE false)" for x in (a, b, c)]
        parts.append(f"SELECT '{name}' AS column_name, CAST({a} AS BIGINT) AS {measures[0]}, "
                     f"CAST({b} AS BIGINT) AS {measures[1]}, CAST({c} AS BIGINT) AS {measures[2]} "
                     f"FROM {table}")
    return "\nUNION ALL\n".join(parts)


def _followup_sql() -> str:
    cols = []
    for c in FOLLOWUP_FEED.columns:
        req = f"count(*) FILTER (WHERE {c.name} IS NULL)" if c.required else "0"
        long_ = (f"count(*) FILTER (WHERE length({c.name}) > {c.max_length})"
                 if c.max_length else "0")
        rng = (f"count(*) FILTER (WHERE {c.name} < -2147483648 OR {c.name} > 2147483647)"
               if c.type == "bigint" else "0")
        cols.append((c.name, req, long_, rng))
    return _violations_sql("followup_visit", cols, ["nulls_in_required", "too_long", "out_of_range"])


def _lab_sql() -> str:
    cols = []
    for c in LAB_STAGING.columns:
        req = f"count(*) FILTER (WHERE {c.name} IS NULL)" if c.required else "0"
        long_ = (f"count(*) FILTER (WHERE length({c.name}) > {c.max_length})"
                 if c.max_length else "0")
        order = ("count(*) FILTER (WHERE date_test_result_received < date_test_requested)"
                 if c.name == "date_test_result_received" else "0")
        cols.append((c.name, req, long_, order))
    return _violations_sql("lab_result", cols, ["nulls_in_required", "too_long", "bad_order"])


def _patient_sql() -> str:
    cols = []
    for c in PATIENT_STAGING.columns:
        req = f"count(*) FILTER (WHERE {c.name} IS NULL)" if c.required else "0"
        long_ = (f"count(*) FILTER (WHERE length({c.name}) > {c.max_length})"
                 if c.max_length else "0")
        if c.name == "dob":
            bad = "count(*) FILTER (WHERE dob < DATE '1900-01-02' OR dob > DATE '2024-12-31')"
        elif c.name == "death_date":
            bad = ("count(*) FILTER (WHERE death_date < DATE '1900-01-02' OR "
                   "death_date > DATE '2024-12-31' OR death_date < dob)")
        else:
            bad = "0"
        cols.append((c.name, req, long_, bad))
    return _violations_sql("patient_demographics", cols, ["nulls_in_required", "too_long", "bad_dates"])


FOLLOWUP_COLUMN_VIOLATIONS_SQL = _followup_sql()
LAB_COLUMN_VIOLATIONS_SQL = _lab_sql()
PATIENT_COLUMN_VIOLATIONS_SQL = _patient_sql()


# Primary keys of the staging tables that are stored as files, which enforce none.
STAGING_TABLE_KEYS = {
    "patient_demographics": "patient_id", "followup_visit": "encounter_id", "hiv_enrollment": "encounter_id",
    "hts_test": "encounter_id", "allergy_chronic_illness": "obs_id", "patient_program": "uuid",
    "drug_event": "uuid", "lab_result": "uuid", "patient_contact": "uuid"}


def repeated_staging_keys(spark: SparkSession, root: str) -> DataFrame:
    """Key values held by two or more rows of a staging table, and how many different rows those are."""
    found = [Q.duplicate_keys(scan_table(spark, root, table), [key]).select(
        F.lit(table).alias("table_name"), F.lit(key).alias("key_column"),
        F.col(key).cast("string").alias("key_value"), "rows", F.col("distinct_versions").alias("distinct_rows"))
        for table, key in STAGING_TABLE_KEYS.items()]
    return reduce(DataFrame.unionByName, found)


REPEATED_STAGING_KEYS_SQL = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, '{key}' AS key_column, {key}::varchar AS key_value, sum(n)::bigint AS "rows",
  count(*) AS distinct_rows
FROM (SELECT {key}, count(*) AS n FROM {table} t WHERE {key} IS NOT NULL GROUP BY {key}, t::varchar)
GROUP BY 3 HAVING sum(n) > 1""" for table, key in STAGING_TABLE_KEYS.items())
