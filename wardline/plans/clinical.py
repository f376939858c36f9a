"""Appointment, regimen, laboratory, cross-tab and run-history jobs over a folder of tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators import crosstab as X
from wardline.operators import episodes as E
from wardline.operators import visits as V
from wardline.operators.runs import recent_runs
from wardline.sources.tables import scan_table
from wardline.specs.tables import FOLLOWUP_FEED

# Day the appointment lists are drawn up for.
APPOINTMENT_DAY = dt.date(2024, 6, 3)

# Period that the appointment calendar covers.
CALENDAR = (dt.date(2024, 1, 1), dt.date(2024, 12, 31))

# Laboratory tests that are viral loads: quantitative and qualitative.
VIRAL_LOAD_TESTS = (856, 1305)

# Gender values given their own cross-tab column, and the visit years counted.
GENDER_COLUMNS = (("F", "f"), ("M", "m"), ("U", "u"))
VISIT_YEARS = tuple(range(2019, 2025))


# What appointment views need of a visit: its version order first, then what they report.
VISIT_COLUMNS = ("encounter_id", "date_created", "date_last_modified", "voided",
                 "next_appointment_date", "patient_id", "location_id", "visit_date")


def _current_visits(spark: SparkSession, root: str) -> DataFrame:
    return V.current_visits(scan_table(spark, root, "followup_visit", VISIT_COLUMNS))


def booked_on(spark: SparkSession, root: str, as_of: dt.date = APPOINTMENT_DAY) -> DataFrame:
    """Patients expected on ``as_of``: their latest visit before it booked them for that day."""
    return V.booked_on(_current_visits(spark, root), as_of).select("patient_id", "last_visit_date")


def missed_appointments(spark: SparkSession, root: str,
                        as_of: dt.date = APPOINTMENT_DAY) -> DataFrame:
    """Patients whose latest visit booked a day before ``as_of``, with days since that visit."""
    return V.missed_appointments(_current_visits(spark, root), as_of).select(
        "patient_id", "last_visit_date", "last_tca_date", "days_since_last_visit")


def facility_appointment_summary(spark: SparkSession, root: str,
                                 as_of: dt.date = APPOINTMENT_DAY) -> DataFrame:
    """Per facility, patients booked on ``as_of`` and patients who have missed a booking by then."""
    return V.appointment_summary_on(_current_visits(spark, root), as_of)


def appointment_calendar(spark: SparkSession, root: str, first_day: dt.date = CALENDAR[0],
                         last_day: dt.date = CALENDAR[1]) -> DataFrame:
    """The appointment summary of every facility for each day of a period."""
    return V.appointment_calendar(_current_visits(spark, root), first_day, last_day)


def crosstab_distinct_patients(spark: SparkSession, root: str) -> DataFrame:
    """Patients seen per facility and year, counted once in every cell and total."""
    seen = (scan_table(spark, root, "encounter_obs", ["patient_id", "location_id", "obs_datetime", "voided"])
            .where("voided = 0").select("patient_id", "location_id", F.year("obs_datetime").alias("year")))
    return X.distinct_totals(seen, "patient_id", "location_id", "year", "patients")


def crosstab_visit_years(spark: SparkSession, root: str) -> DataFrame:
    """Current live follow-up visits per facility by calendar year of visit."""
    current = _current_visits(spark, root)
    years = [(y, f"y{y}") for y in VISIT_YEARS]
    return X.crosstab(current, ["location_id"], F.year("visit_date"), years)


def regimen_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Regimen episodes per patient and programme."""
    return E.regimen_episodes(scan_table(spark, root, "drug_event"))


def current_regimen(spark: SparkSession, root: str) -> DataFrame:
    """Each patient's ongoing regimen per programme."""
    return E.current_regimen(E.regimen_episodes(scan_table(spark, root, "drug_event")))


def viral_load_pairs(labs: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Each live viral load among ``labs`` beside the one before it, with months since first HIV enrolment."""
    results = labs.filter((F.col("voided") == 0) & F.col("lab_test").isin(*VIRAL_LOAD_TESTS)
                          & F.col("test_result").isNotNull() & F.col("visit_date").isNotNull())
    return E.previous_and_current_result(
        results, enrolments.select("patient_id", "program", "date_enrolled", "voided"))


def previous_and_current_viral_load(spark: SparkSession, root: str) -> DataFrame:
    """Each viral load beside the one before it, with months since first HIV enrolment."""
    return viral_load_pairs(scan_table(spark, root, "lab_result"), scan_table(spark, root, "patient_program"))


def _live_patients(spark: SparkSession, root: str) -> DataFrame:
    patients = scan_table(spark, root, "patient_demographics",
                          ["patient_id", "location_id", "gender", "marital_status", "voided"])
    return patients.filter(F.col("voided") == 0)


def crosstab_patient_counts(spark: SparkSession, root: str) -> DataFrame:
    """Live patients per facility by recorded gender."""
    return X.crosstab(_live_patients(spark, root), ["location_id"], "gender", GENDER_COLUMNS)


def crosstab_totals(spark: SparkSession, root: str) -> DataFrame:
    """Live patients by gender and marital status, with row, column and grand totals."""
    return X.crosstab_totals(_live_patients(spark, root), "gender", "marital_status")


def rank_crosstab_axes(spark: SparkSession, root: str) -> DataFrame:
    """Gender and marital-status values ordered by their totals, largest first."""
    return X.rank_crosstab_axes(_live_patients(spark, root), "gender", "marital_status")


def etl_run_history(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten latest runs from the run log with their times and a status."""
    return recent_runs(scan_table(spark, root, "script_status"), k)


# ---------------------------------------------------------------- the same jobs in SQL

_TIE_COLUMNS = [c for c in FOLLOWUP_FEED.names if c != "encounter_id"]

CURRENT_VISITS_SQL = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY encounter_id ORDER BY
    coalesce(date_last_modified, date_created) DESC NULLS LAST, voided DESC NULLS LAST,
    next_appointment_date DESC NULLS LAST,
    {', '.join(f'{c} DESC NULLS LAST' for c in _TIE_COLUMNS)}) AS rn
  FROM followup_visit) x
WHERE rn = 1 AND voided = 0
"""


def _latest_sql(cond: str) -> str:
    return f"""
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY patient_id
                ORDER BY visit_date DESC, encounter_id DESC) AS pr
               FROM ({CURRENT_VISITS_SQL}) c WHERE {cond}) y WHERE pr = 1
"""


_DAY = f"DATE '{APPOINTMENT_DAY.isoformat()}'"

BOOKED_ON_SQL = f"""
SELECT patient_id, visit_date AS last_visit_date FROM ({_latest_sql(f'visit_date < {_DAY}')}) b
WHERE next_appointment_date = {_DAY}
"""

MISSED_APPOINTMENTS_SQL = f"""
SELECT patient_id, visit_date AS last_visit_date, next_appointment_date AS last_tca_date,
       CAST(datediff('day', visit_date, {_DAY}) AS INTEGER) AS days_since_last_visit
FROM ({_latest_sql(f'visit_date <= {_DAY}')}) m
WHERE next_appointment_date IS NOT NULL AND next_appointment_date < {_DAY}
"""

FACILITY_APPOINTMENT_SUMMARY_SQL = f"""
WITH b AS (SELECT location_id FROM ({_latest_sql(f'visit_date < {_DAY}')}) x
           WHERE next_appointment_date = {_DAY}),
m AS (SELECT location_id FROM ({_latest_sql(f'visit_date <= {_DAY}')}) y
      WHERE next_appointment_date IS NOT NULL AND next_appointment_date < {_DAY})
SELECT location_id, CAST(sum(b) AS BIGINT) AS booked, CAST(sum(m) AS BIGINT) AS missed FROM (
  SELECT location_id, 1 AS b, 0 AS m FROM b UNION ALL SELECT location_id, 0, 1 FROM m) u
GROUP BY location_id
"""

APPOINTMENT_CALENDAR_SQL = f"""
WITH c AS ({CURRENT_VISITS_SQL}),
d AS (SELECT CAST(unnest(generate_series(DATE '{CALENDAR[0]}', DATE '{CALENDAR[1]}', INTERVAL 1 DAY)) AS DATE) AS day),
b AS (SELECT day, patient_id, max_by({{'l': location_id, 'n': next_appointment_date}}, (visit_date, encounter_id)) AS v
      FROM d JOIN c ON visit_date < day GROUP BY ALL),
m AS (SELECT day, patient_id, max_by({{'l': location_id, 'n': next_appointment_date}}, (visit_date, encounter_id)) AS v
      FROM d JOIN c ON visit_date <= day GROUP BY ALL)
SELECT day, location_id, CAST(sum(b) AS BIGINT) AS booked, CAST(sum(m) AS BIGINT) AS missed FROM (
  SELECT day, v.l AS location_id, 1 AS b, 0 AS m FROM b WHERE v.n = day
  UNION ALL SELECT day, v.l, 0, 1 FROM m WHERE v.n < day) u
GROUP BY day, location_id
"""

# The day that missed appointments are reported up to.
ALERT_DAY = dt.date(2025, 1, 1)

MISSED_APPOINTMENT_ALERTS_SQL = f"""
SELECT encounter_id, patient_id, next_appointment_date AS missed_date, back AS returned_date,
       CAST(back - next_appointment_date AS INTEGER) AS days_away
FROM (SELECT *, lead(visit_date) OVER (PARTITION BY patient_id ORDER BY visit_date, encounter_id) AS back
      FROM ({CURRENT_VISITS_SQL}) c WHERE visit_date IS NOT NULL)
WHERE next_appointment_date < DATE '{ALERT_DAY}' AND (back IS NULL OR back > next_appointment_date)
"""

CROSSTAB_DISTINCT_PATIENTS_SQL = """
WITH s AS (SELECT patient_id, location_id, CAST(year(obs_datetime) AS INTEGER) AS year
           FROM encounter_obs WHERE voided = 0)
SELECT 'cell' AS level, location_id, year, count(DISTINCT patient_id) AS patients FROM s GROUP BY location_id, year
UNION ALL SELECT 'row_total', location_id, NULL, count(DISTINCT patient_id) FROM s GROUP BY location_id
UNION ALL SELECT 'col_total', NULL, year, count(DISTINCT patient_id) FROM s GROUP BY year
UNION ALL SELECT 'grand_total', NULL, NULL, count(DISTINCT patient_id) FROM s
"""

CROSSTAB_VISIT_YEARS_SQL = f"""
SELECT location_id, {', '.join(f'count(*) FILTER (WHERE year(visit_date) = {y}) AS y{y}' for y in VISIT_YEARS)},
       count(*) AS total
FROM ({CURRENT_VISITS_SQL}) c GROUP BY location_id
"""

REGIMEN_EPISODES_SQL = """
WITH s AS (SELECT uuid, patient_id, upper(trim(program)) AS program, regimen,
                  date_started AS start_date,
                  CASE WHEN discontinued = 1 THEN date_discontinued END AS stop_date
           FROM drug_event WHERE voided = 0 AND date_started IS NOT NULL),
n AS (SELECT *, lead(start_date) OVER w AS next_start_date, lead(regimen) OVER w AS next_regimen
      FROM s WINDOW w AS (PARTITION BY patient_id, program ORDER BY start_date, uuid)),
e AS (SELECT *, CASE WHEN stop_date IS NULL THEN next_start_date
                     WHEN next_start_date IS NULL THEN stop_date
                     ELSE least(stop_date, next_start_date) END AS end_date FROM n)
SELECT uuid, patient_id, program, regimen, start_date, stop_date, next_start_date, next_regimen,
       end_date, CAST(datediff('day', start_date, end_date) AS INTEGER) AS days FROM e
"""

CURRENT_REGIMEN_SQL = f"""
SELECT patient_id, program, uuid, regimen, start_date FROM ({REGIMEN_EPISODES_SQL}) r
WHERE next_start_date IS NULL AND stop_date IS NULL
"""

PREVIOUS_AND_CURRENT_VIRAL_LOAD_SQL = """
WITH r AS (SELECT DISTINCT * FROM lab_result WHERE voided = 0 AND lab_test IN (856, 1305)
           AND test_result IS NOT NULL AND visit_date IS NOT NULL),
e AS (SELECT patient_id, min(date_enrolled) AS enrolled FROM patient_program
      WHERE voided = 0 AND upper(trim(program)) = 'HIV' GROUP BY patient_id),
p AS (SELECT r.*, lag(test_result) OVER w AS previous_result, lag(visit_date) OVER w AS previous_date,
             lag(order_reason) OVER w AS previous_reason
      FROM r WINDOW w AS (PARTITION BY patient_id ORDER BY visit_date, uuid)),
j AS (SELECT p.*, e.enrolled,
             (year(visit_date) - year(enrolled)) * 12 + month(visit_date) - month(enrolled) AS n0
      FROM p LEFT JOIN e ON p.patient_id = e.patient_id)
SELECT uuid, patient_id, visit_date, test_result AS current_result, order_reason, previous_result,
       previous_date, previous_reason,
       CAST(CASE WHEN enrolled IS NULL THEN NULL
                 WHEN CAST(enrolled + to_months(CAST(n0 AS INTEGER)) AS DATE) > visit_date THEN n0 - 1
                 ELSE n0 END AS INTEGER) AS months_since_hiv_enrollment,
       CAST(NULL AS VARCHAR) AS eligibility
FROM j
"""

CROSSTAB_PATIENT_COUNTS_SQL = """
SELECT location_id, count(*) FILTER (WHERE gender = 'F') AS f, count(*) FILTER (WHERE gender = 'M') AS m,
       count(*) FILTER (WHERE gender = 'U') AS u, count(*) AS total
FROM patient_demographics WHERE voided = 0 GROUP BY location_id
"""

CROSSTAB_TOTALS_SQL = """
SELECT CASE grouping(gender, marital_status) WHEN 0 THEN 'cell' WHEN 1 THEN 'row_total'
            WHEN 2 THEN 'col_total' ELSE 'grand_total' END AS level,
       gender, marital_status, count(*) AS patients
FROM patient_demographics WHERE voided = 0
GROUP BY GROUPING SETS ((gender, marital_status), (gender), (marital_status), ())
"""

RANK_CROSSTAB_AXES_SQL = """
WITH t AS (
  SELECT 'row' AS axis, gender AS value, count(*) AS total FROM patient_demographics
  WHERE voided = 0 GROUP BY gender
  UNION ALL
  SELECT 'col', marital_status, count(*) FROM patient_demographics WHERE voided = 0
  GROUP BY marital_status)
SELECT axis, value, total, CAST(row_number() OVER (PARTITION BY axis ORDER BY total DESC,
       CAST(value AS BLOB) ASC NULLS LAST) AS INTEGER) AS position FROM t
"""

ETL_RUN_HISTORY_SQL = """
SELECT id, script_name, coalesce(strftime(start_time, '%Y-%m-%d %H:%M:%S'), '') AS start_time,
       coalesce(strftime(stop_time, '%Y-%m-%d %H:%M:%S'), '') AS stop_time,
       CASE WHEN error IS NOT NULL THEN 'Pending' ELSE 'Success' END AS status
FROM script_status ORDER BY script_status.start_time DESC NULLS LAST, id DESC LIMIT 10
"""
