"""Compare a Spark result with the same query stated in SQL and run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["patient_demographics", "patient_identifier", "patient_program", "encounter_obs",
          "followup_visit", "lab_result", "drug_event", "bill_line_item", "bill_payment",
          "billable_service", "payment_mode", "script_status", "hts_test", "hiv_enrollment",
          "patient_contact", "allergy_chronic_illness"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral_value() else v.quantize(decimal.Decimal("0.000001"))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def diff(spark_rows: list[tuple], sql_rows: list[tuple], limit: int = 5) -> str:
    a, b = Counter(spark_rows), Counter(sql_rows)
    only_a = sorted((a - b).elements(), key=_key)[:limit]
    only_b = sorted((b - a).elements(), key=_key)[:limit]
    if not only_a and not only_b:
        return ""
    return (f"spark {len(spark_rows)} rows, sql {len(sql_rows)} rows\n"
            f"only in spark: {only_a}\nonly in sql: {only_b}")
