"""Revenue jobs over a folder of cashier tables.

Each job takes the session and the folder holding ``bill_line_item``,
``billable_service``, ``bill_payment`` and ``payment_mode`` and returns a
DataFrame. The ``*_SQL`` constants state the same results in plain SQL over
tables of those names; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators import billing as B
from wardline.operators import restatements as R
from wardline.plans.refresh import REFRESH_SINCE, before, cut_off
from wardline.session import cut_lineage, warehouse_dir
from wardline.sources.runlog import logged_run
from wardline.sources.store import rebuild_table
from wardline.sources.tables import scan_table
from wardline.specs.billing import DEPARTMENTS, STORED_MEASURES

LINE_COLUMNS = ["bill_line_item_id", "bill_id", "service_id", "location_id", "price",
                "payment_status", "date_created"]
PAYMENT_COLUMNS = ["bill_payment_id", "bill_id", "payment_mode_id", "amount_tendered",
                   "voided", "date_created"]


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "bill_line_item", LINE_COLUMNS)


def _payments(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "bill_payment", PAYMENT_COLUMNS)


def _services(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "billable_service", ["service_id", "service_type"])


def _modes(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "payment_mode", ["payment_mode_id"])


def billable_lines(spark: SparkSession, root: str) -> DataFrame:
    """Bill lines that count as sales (PAID or PENDING), cut to their day."""
    return B.billable_lines(_lines(spark, root))


def attach_service_type(spark: SparkSession, root: str) -> DataFrame:
    """Billable lines with their service type; lines of unknown services dropped."""
    out = B.attach_service_type(B.billable_lines(_lines(spark, root)), _services(spark, root))
    return out.select("bill_line_item_id", "bill_id", "service_id", "price", "line_date",
                      "service_type")


def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Total billable sales per day, whatever the service."""
    return B.daily_sales(B.billable_lines(_lines(spark, root)))


def daily_sales_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Each day's billable sales split into department sums and an other bucket."""
    attached = B.attach_service_type(B.billable_lines(_lines(spark, root)), _services(spark, root))
    return B.daily_sales_by_department(attached)


def exclude_voided_payments(spark: SparkSession, root: str) -> DataFrame:
    """Live payments only (``voided = 0``)."""
    return B.exclude_voided(_payments(spark, root))


def daily_receipts_by_mode(spark: SparkSession, root: str) -> DataFrame:
    """Cash, NHIF, other-debtor and waiver receipts per day."""
    return B.daily_receipts_by_mode(_payments(spark, root), _modes(spark, root))


def bill_totals(spark: SparkSession, root: str) -> DataFrame:
    """Amount and first day of every bill."""
    return B.bill_totals(_lines(spark, root))


def payments_per_bill(spark: SparkSession, root: str) -> DataFrame:
    """Total tendered per bill over live payments."""
    return B.payments_per_bill(_payments(spark, root))


def pending_bills(spark: SparkSession, root: str) -> DataFrame:
    """Bills with at least one PENDING line."""
    return B.pending_bills(_lines(spark, root))


def bill_balances(spark: SparkSession, root: str) -> DataFrame:
    """Balance of each pending bill, booked on its first day."""
    return B.bill_balances(_lines(spark, root), _payments(spark, root))


def daily_outstanding(spark: SparkSession, root: str) -> DataFrame:
    """Revenue not yet collected per bill day."""
    return B.daily_outstanding(B.bill_balances(_lines(spark, root), _payments(spark, root)))


def align_payment_days(spark: SparkSession, root: str) -> DataFrame:
    """Daily sales, receipts and outstanding on the spine of payment days, unrounded."""
    lines, payments = _lines(spark, root), _payments(spark, root)
    spine = B.payment_days_with_receipts(payments, _modes(spark, root))
    sales = B.daily_sales(B.billable_lines(lines))
    outstanding = B.daily_outstanding(B.bill_balances(lines, payments))
    out = B.align_on_days(spine, [(sales, "line_date"), (outstanding, "bill_date")])
    return out.select("transaction_date", "total_sales", *B.RECEIPT_COLUMNS, "outstanding")


def daily_revenue_summary(spark: SparkSession, root: str) -> DataFrame:
    """For each payment day: sales by department, receipts by mode and revenue owed, whole."""
    return B.daily_revenue_summary(_lines(spark, root), _services(spark, root),
                                   _payments(spark, root), _modes(spark, root))


def facility_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The daily revenue summary per facility; a bill's facility is its smallest line location."""
    lines, payments = B.assign_bill_facility(_lines(spark, root), _payments(spark, root))
    return B.daily_revenue_summary(lines, _services(spark, root), payments, _modes(spark, root),
                                   scope=("location_id",))


def sales_days_without_payment(spark: SparkSession, root: str) -> DataFrame:
    """Days with billable sales but no payment of any kind, which the summary leaves out."""
    sales = B.daily_sales(B.billable_lines(_lines(spark, root)))
    days = B.payment_days(_payments(spark, root)).withColumnRenamed("transaction_date", "line_date")
    return sales.join(days, "line_date", "left_anti")


def stored_summary(summary: DataFrame) -> DataFrame:
    """Stored layout: day number, date, and every measure column, unfilled ones NULL."""
    numbered = B.number_days(summary)
    cols = [F.col(src).alias(name) if src else F.lit(None).cast("bigint").alias(name)
            for name, src in STORED_MEASURES]
    return numbered.select("daily_summary_id", "transaction_date", *cols)


def facility_revenue_rebuild(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Replace the stored daily revenue table as a whole and log the run.

    The table is written as a new version; the returned DataFrame reads the
    stored rows back, so a rerun gives the same table and never appends.
    """
    warehouse = warehouse or warehouse_dir(spark, root)
    with logged_run(spark, warehouse, "facility_revenue_rebuild"):
        summary = stored_summary(daily_revenue_summary(spark, root))
        stored = rebuild_table(summary, f"{warehouse}/facility_wide_daily_summary")
    return stored


def revenue_restatements(spark: SparkSession, root: str, since: dt.datetime = REFRESH_SINCE,
                         warehouse: str | None = None) -> DataFrame:
    """Bring the published daily revenue up to date and report every figure that this changes.

    The published table is the summary of rows entered before ``since``. Bills
    with a later line or payment have their old share taken out of it and their
    new one put in; other bills are not read again. Both tables are stored as
    versions of one, and the run is logged.
    """
    warehouse = warehouse or warehouse_dir(spark, root)
    lines, payments = _lines(spark, root), _payments(spark, root)
    services, modes = _services(spark, root), _modes(spark, root)
    cut, entered = cut_off(since), F.col("date_created")
    with logged_run(spark, warehouse, "revenue_restatements"):
        old_lines, old_payments = lines.where(before(entered, cut)), payments.where(before(entered, cut))
        shares = rebuild_table(R.revenue_shares(old_lines, services, old_payments, modes),
                               f"{warehouse}/daily_revenue_shares")
        published = rebuild_table(R.summary_of(shares), f"{warehouse}/daily_revenue")

        touched = cut_lineage(lines.where(entered >= cut).select("bill_id")
                              .union(payments.where(entered >= cut).select("bill_id")).distinct())

        def share(lines: DataFrame, payments: DataFrame) -> DataFrame:
            return R.revenue_shares(lines.join(touched, "bill_id", "left_semi"), services,
                                    payments.join(touched, "bill_id", "left_semi"), modes)

        shares = rebuild_table(R.signed_sum([(shares, 1), (share(old_lines, old_payments), -1),
                                             (share(lines, payments), 1)]), f"{warehouse}/daily_revenue_shares")
        current = rebuild_table(R.summary_of(shares), f"{warehouse}/daily_revenue")
    return R.restated(published, current)


# ---------------------------------------------------------------- the same jobs in SQL

_BILLABLE = ("upper(rtrim(payment_status)) IN ('PAID', 'PENDING')")
_PENDING = ("upper(rtrim(payment_status)) = 'PENDING'")

BILLABLE_LINES_SQL = f"""
SELECT bill_line_item_id, bill_id, service_id, price,
       upper(rtrim(payment_status)) AS payment_status, CAST(date_created AS DATE) AS line_date
FROM bill_line_item WHERE {_BILLABLE}
"""

ATTACH_SERVICE_TYPE_SQL = f"""
SELECT l.bill_line_item_id, l.bill_id, l.service_id, l.price,
       CAST(l.date_created AS DATE) AS line_date, s.service_type
FROM bill_line_item l JOIN billable_service s ON l.service_id = s.service_id
WHERE {_BILLABLE.replace('payment_status', 'l.payment_status')}
"""

DAILY_SALES_SQL = f"""
SELECT CAST(date_created AS DATE) AS line_date, CAST(sum(price) AS DECIMAL(38,2)) AS total_sales
FROM bill_line_item WHERE {_BILLABLE} GROUP BY 1
"""


def _dept_sql() -> str:
    listed = ", ".join(str(c) for codes in DEPARTMENTS.values() for c in codes)
    parts = [f"CAST(coalesce(sum(CASE WHEN s.service_type IN ({', '.join(map(str, codes))}) "
             f"THEN l.price END), 0) AS DECIMAL(38,2)) AS {name}"
             for name, codes in DEPARTMENTS.items()]
    parts.append(f"CAST(coalesce(sum(CASE WHEN s.service_type IS NOT NULL AND s.service_type "
                 f"NOT IN ({listed}) THEN l.price END), 0) AS DECIMAL(38,2)) AS other")
    return ",\n       ".join(parts)


DAILY_SALES_BY_DEPARTMENT_SQL = f"""
SELECT CAST(l.date_created AS DATE) AS line_date,
       {_dept_sql()}
FROM bill_line_item l JOIN billable_service s ON l.service_id = s.service_id
WHERE {_BILLABLE.replace('payment_status', 'l.payment_status')}
GROUP BY 1
"""

EXCLUDE_VOIDED_PAYMENTS_SQL = """
SELECT bill_payment_id, bill_id, payment_mode_id, amount_tendered, voided, date_created
FROM bill_payment WHERE voided = 0
"""

DAILY_RECEIPTS_BY_MODE_SQL = """
SELECT CAST(p.date_created AS DATE) AS payment_date,
  CAST(coalesce(sum(CASE WHEN p.payment_mode_id = 1 THEN p.amount_tendered END), 0) AS DECIMAL(38,2)) AS cash,
  CAST(coalesce(sum(CASE WHEN p.payment_mode_id = 2 THEN p.amount_tendered END), 0) AS DECIMAL(38,2)) AS nhif,
  CAST(coalesce(sum(CASE WHEN p.payment_mode_id NOT IN (1, 2, 3) THEN p.amount_tendered END), 0) AS DECIMAL(38,2)) AS other_debtors,
  CAST(coalesce(sum(CASE WHEN p.payment_mode_id = 3 THEN p.amount_tendered END), 0) AS DECIMAL(38,2)) AS waivers
FROM bill_payment p
WHERE p.voided = 0 AND p.payment_mode_id IN (SELECT payment_mode_id FROM payment_mode)
GROUP BY 1
"""

BILL_TOTALS_SQL = """
SELECT bill_id, CAST(sum(price) AS DECIMAL(38,2)) AS bill_amount,
       min(CAST(date_created AS DATE)) AS bill_date
FROM bill_line_item GROUP BY bill_id
"""

PAYMENTS_PER_BILL_SQL = """
SELECT bill_id, CAST(sum(amount_tendered) AS DECIMAL(38,2)) AS paid
FROM bill_payment WHERE voided = 0 GROUP BY bill_id
"""

PENDING_BILLS_SQL = f"SELECT DISTINCT bill_id FROM bill_line_item WHERE {_PENDING}"

BILL_BALANCES_SQL = f"""
WITH t AS ({BILL_TOTALS_SQL}), p AS ({PAYMENTS_PER_BILL_SQL}), o AS ({PENDING_BILLS_SQL})
SELECT t.bill_id, t.bill_date, t.bill_amount,
       CAST(coalesce(p.paid, 0) AS DECIMAL(38,2)) AS paid,
       CAST(t.bill_amount - coalesce(p.paid, 0) AS DECIMAL(38,2)) AS balance
FROM t JOIN o ON t.bill_id = o.bill_id LEFT JOIN p ON t.bill_id = p.bill_id
"""

DAILY_OUTSTANDING_SQL = f"""
SELECT bill_date, CAST(sum(balance) AS DECIMAL(38,2)) AS outstanding
FROM ({BILL_BALANCES_SQL}) b GROUP BY bill_date
"""

ALIGN_PAYMENT_DAYS_SQL = f"""
WITH spine AS (SELECT DISTINCT CAST(date_created AS DATE) AS d FROM bill_payment),
s AS ({DAILY_SALES_SQL}), r AS ({DAILY_RECEIPTS_BY_MODE_SQL}), o AS ({DAILY_OUTSTANDING_SQL})
SELECT spine.d AS transaction_date, s.total_sales, r.cash, r.nhif, r.other_debtors, r.waivers,
       o.outstanding
FROM spine LEFT JOIN s ON s.line_date = spine.d LEFT JOIN r ON r.payment_date = spine.d
LEFT JOIN o ON o.bill_date = spine.d
"""


def _summary_sql() -> str:
    dept = ", ".join(f"CAST(round(d.{n}) AS BIGINT) AS {n}" for n in [*DEPARTMENTS, "other"])
    return f"""
WITH spine AS (SELECT DISTINCT CAST(date_created AS DATE) AS d FROM bill_payment),
s AS ({DAILY_SALES_SQL}), d AS ({DAILY_SALES_BY_DEPARTMENT_SQL}),
r AS ({DAILY_RECEIPTS_BY_MODE_SQL}), o AS ({DAILY_OUTSTANDING_SQL})
SELECT spine.d AS transaction_date, CAST(round(s.total_sales) AS BIGINT) AS total_sales, {dept},
  CAST(round(r.cash) AS BIGINT) AS cash_receipts_cash_from_daily_services,
  CAST(round(r.nhif) AS BIGINT) AS cash_receipt_nhif_receipt,
  CAST(round(r.other_debtors) AS BIGINT) AS cash_receipt_other_debtors_receipt,
  CAST(round(o.outstanding) AS BIGINT) AS revenue_not_collected_patient_not_yet_paid_other_debtors,
  CAST(round(r.waivers) AS BIGINT) AS revenue_not_collected_patient_not_yet_paid_waivers
FROM spine LEFT JOIN s ON s.line_date = spine.d LEFT JOIN d ON d.line_date = spine.d
LEFT JOIN r ON r.payment_date = spine.d LEFT JOIN o ON o.bill_date = spine.d
"""


DAILY_REVENUE_SUMMARY_SQL = _summary_sql()


def _stored_sql() -> str:
    cols = ", ".join(f"{src} AS {name}" if src else f"CAST(NULL AS BIGINT) AS {name}"
                     for name, src in STORED_MEASURES)
    return f"""
SELECT CAST(row_number() OVER (ORDER BY transaction_date) AS BIGINT) AS daily_summary_id,
       transaction_date, {cols}
FROM ({DAILY_REVENUE_SUMMARY_SQL}) x
"""


FACILITY_REVENUE_REBUILD_SQL = _stored_sql()

SALES_DAYS_WITHOUT_PAYMENT_SQL = f"""
SELECT s.line_date, s.total_sales FROM ({DAILY_SALES_SQL}) s
WHERE s.line_date NOT IN (SELECT DISTINCT CAST(date_created AS DATE) FROM bill_payment
                          WHERE date_created IS NOT NULL)
"""


def _facility_sql() -> str:
    billable_l = _BILLABLE.replace("payment_status", "l.payment_status")
    listed = ", ".join(str(c) for codes in DEPARTMENTS.values() for c in codes)
    dept = ",\n  ".join(
        f"CASE WHEN count(s.service_id) > 0 THEN CAST(round(coalesce(sum(CASE WHEN s.service_type "
        f"IN ({', '.join(map(str, codes))}) THEN l.price END), 0)) AS BIGINT) END AS {name}"
        for name, codes in DEPARTMENTS.items())
    return f"""
WITH bf AS (SELECT bill_id, min(location_id) AS loc FROM bill_line_item GROUP BY bill_id),
lines AS (SELECT l.*, bf.loc FROM bill_line_item l JOIN bf ON l.bill_id = bf.bill_id),
pays AS (SELECT p.*, bf.loc FROM bill_payment p LEFT JOIN bf ON p.bill_id = bf.bill_id),
spine AS (SELECT DISTINCT loc, CAST(date_created AS DATE) AS d FROM pays),
sales AS (
  SELECT l.loc, CAST(l.date_created AS DATE) AS d,
  CAST(round(sum(l.price)) AS BIGINT) AS total_sales,
  {dept},
  CASE WHEN count(s.service_id) > 0 THEN CAST(round(coalesce(sum(CASE WHEN s.service_type IS NOT NULL
       AND s.service_type NOT IN ({listed}) THEN l.price END), 0)) AS BIGINT) END AS other
  FROM lines l LEFT JOIN billable_service s ON l.service_id = s.service_id
  WHERE {billable_l} GROUP BY 1, 2),
r AS (
  SELECT loc, CAST(date_created AS DATE) AS d,
  CAST(round(coalesce(sum(CASE WHEN payment_mode_id = 1 THEN amount_tendered END), 0)) AS BIGINT) AS cash,
  CAST(round(coalesce(sum(CASE WHEN payment_mode_id = 2 THEN amount_tendered END), 0)) AS BIGINT) AS nhif,
  CAST(round(coalesce(sum(CASE WHEN payment_mode_id NOT IN (1,2,3) THEN amount_tendered END), 0)) AS BIGINT) AS other_debtors,
  CAST(round(coalesce(sum(CASE WHEN payment_mode_id = 3 THEN amount_tendered END), 0)) AS BIGINT) AS waivers
  FROM pays WHERE voided = 0 AND payment_mode_id IN (SELECT payment_mode_id FROM payment_mode)
  GROUP BY 1, 2),
bal AS (
  SELECT t.loc, t.bill_date, t.amount - coalesce(p.paid, 0) AS balance
  FROM (SELECT bill_id, min(loc) AS loc, sum(price) AS amount, min(CAST(date_created AS DATE)) AS bill_date,
               bool_or({_PENDING}) AS pending
        FROM lines GROUP BY bill_id) t
  LEFT JOIN (SELECT bill_id, sum(amount_tendered) AS paid FROM bill_payment WHERE voided = 0
             GROUP BY bill_id) p ON t.bill_id = p.bill_id
  WHERE t.pending),
o AS (SELECT loc, bill_date AS d, CAST(round(sum(balance)) AS BIGINT) AS outstanding FROM bal GROUP BY 1, 2)
SELECT spine.loc AS location_id, spine.d AS transaction_date, sales.total_sales,
  {', '.join(f'sales.{n}' for n in [*DEPARTMENTS, 'other'])},
  r.cash AS cash_receipts_cash_from_daily_services, r.nhif AS cash_receipt_nhif_receipt,
  r.other_debtors AS cash_receipt_other_debtors_receipt,
  o.outstanding AS revenue_not_collected_patient_not_yet_paid_other_debtors,
  r.waivers AS revenue_not_collected_patient_not_yet_paid_waivers
FROM spine
LEFT JOIN sales ON sales.loc IS NOT DISTINCT FROM spine.loc AND sales.d = spine.d
LEFT JOIN r ON r.loc IS NOT DISTINCT FROM spine.loc AND r.d = spine.d
LEFT JOIN o ON o.loc IS NOT DISTINCT FROM spine.loc AND o.d = spine.d
"""


FACILITY_DAILY_REVENUE_SQL = _facility_sql()


def _restatements_sql() -> str:
    cut = f"TIMESTAMP '{REFRESH_SINCE.isoformat(sep=' ')}'"
    early = ", ".join(f"{table} AS (SELECT * FROM main.{table} WHERE date_created < {cut})"
                      for table in ("bill_line_item", "bill_payment"))
    names = [name for name, _ in B.SUMMARY_MEASURES]
    long = " UNION ALL ".join(f"SELECT transaction_date, '{n}' AS measure, {n} AS value FROM {{0}}" for n in names)
    return f"""
WITH old AS (WITH {early} SELECT * FROM ({DAILY_REVENUE_SUMMARY_SQL})), new AS ({DAILY_REVENUE_SUMMARY_SQL}),
p AS ({long.format('old')}), c AS ({long.format('new')})
SELECT coalesce(p.transaction_date, c.transaction_date) AS transaction_date,
       coalesce(p.measure, c.measure) AS measure, p.value AS published, c.value AS current
FROM p FULL JOIN c ON p.transaction_date = c.transaction_date AND p.measure = c.measure
WHERE p.value IS DISTINCT FROM c.value
"""


REVENUE_RESTATEMENTS_SQL = _restatements_sql()
