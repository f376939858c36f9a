"""Daily revenue and receivables from cashier bill lines and payments.

Rules kept from the cashier's daily summary:

* sales are the sum of line ``price`` over lines PAID or PENDING (no quantity,
  no voided test); ``total_sales`` does not look at the service, so it can
  exceed the department sums, and a line whose service is unknown, or whose
  service has no type, lands in no department;
* receipts count live payments (``voided = 0``) of a known mode; mode 1 is
  cash, 2 NHIF, 3 waiver and any other known mode "other debtors";
* a bill's amount and first day use all its lines, whatever their status; a
  pending bill's balance uses live payments of any mode and date, is booked
  on the bill's first day and can go negative;
* output days are the days with any payment, voided ones included, and a
  measure with no source row for the day is NULL, not 0.

Every operator takes optional ``scope`` columns (a facility, say) that join
its grouping keys, so pooled data from many sites is summarised per site in
the same pass. Sums are exact decimals; :func:`whole_summary` rounds once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.money import SUM_TYPE, exact_sum, whole
from wardline.functions.text import loose_in, loose_text
from wardline.session import shuffled_anew
from wardline.specs.billing import (BILLABLE_STATUSES, CASH_MODE, DEPARTMENTS, NHIF_MODE,
                                    PENDING_STATUS, WAIVER_MODE)

Scope = Sequence[str]

RECEIPT_COLUMNS = ("cash", "nhif", "other_debtors", "waivers")

SUMMARY_MEASURES: list[tuple[str, str]] = [
    ("total_sales", "total_sales"),
    *[(name, name) for name in DEPARTMENTS],
    ("other", "other"),
    ("cash_receipts_cash_from_daily_services", "cash"),
    ("cash_receipt_nhif_receipt", "nhif"),
    ("cash_receipt_other_debtors_receipt", "other_debtors"),
    ("revenue_not_collected_patient_not_yet_paid_other_debtors", "outstanding"),
    ("revenue_not_collected_patient_not_yet_paid_waivers", "waivers"),
]


def _zero_sum(value: Column) -> Column:
    return F.coalesce(exact_sum(value), F.lit(0).cast(SUM_TYPE))


# ---------------------------------------------------------------- lines


def billable_lines(lines: DataFrame, statuses: Sequence[str] = BILLABLE_STATUSES,
                   scope: Scope = ()) -> DataFrame:
    """Lines that count as sales, with the status normalised and the day cut out.

    Status is compared ignoring case and trailing spaces; leading spaces count.
    """
    return (lines.filter(loose_in("payment_status", statuses))
            .select(*scope, "bill_line_item_id", "bill_id", "service_id", "price",
                    loose_text("payment_status").alias("payment_status"),
                    F.to_date("date_created").alias("line_date")))


def attach_dimension(fact: DataFrame, dim: DataFrame, key: str | Sequence[str],
                     columns: Sequence[str] = ()) -> DataFrame:
    """Add ``columns`` of a catalogue to each fact row; facts with no catalogue row are dropped.

    Only the key and the wanted columns of the catalogue are read. No hint
    is given: the planner broadcasts the catalogue side when its measured
    size is under ``spark.sql.autoBroadcastJoinThreshold`` and shuffles
    both sides otherwise, so a catalogue that grows stays safe.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return fact.join(dim.select(*keys, *columns), keys, "inner")


def attach_service_type(billable: DataFrame, services: DataFrame) -> DataFrame:
    """Add the service type of each line; lines with an unknown service are dropped."""
    return attach_dimension(billable, services, "service_id", ["service_type"])


def daily_sales(billable: DataFrame, scope: Scope = ()) -> DataFrame:
    """Exact sum of price per line day, whatever the service."""
    return billable.groupBy(*scope, "line_date").agg(exact_sum("price").alias("total_sales"))


def department_sums(service_type: Column, price: Column,
                     departments: Mapping[str, Sequence[int]]) -> list[Column]:
    listed = [code for codes in departments.values() for code in codes]
    sums = [_zero_sum(F.when(service_type.isin(list(codes)), price)).alias(name)
            for name, codes in departments.items()]
    other = _zero_sum(F.when(service_type.isNotNull() & ~service_type.isin(listed), price))
    return [*sums, other.alias("other")]


def daily_sales_by_department(attached: DataFrame,
                              departments: Mapping[str, Sequence[int]] = DEPARTMENTS,
                              scope: Scope = ()) -> DataFrame:
    """Department sums per day in one aggregate; a NULL type lands in no column."""
    return attached.groupBy(*scope, "line_date").agg(
        *department_sums(F.col("service_type"), F.col("price"), departments))


def daily_sales_and_departments(billable: DataFrame, services: DataFrame,
                                departments: Mapping[str, Sequence[int]] = DEPARTMENTS,
                                scope: Scope = ()) -> DataFrame:
    """Total and department sales per day from one pass over the lines.

    A left join keeps lines of unknown services for ``total_sales``; department
    columns are NULL on days where no line has a known service, as they would
    be if computed from the inner join on their own.
    """
    dim = services.select("service_id", "service_type", F.lit(True).alias("_known"))
    joined = billable.join(dim, "service_id", "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    dept = department_sums(F.when(known, F.col("service_type")), F.col("price"), departments)
    agg = joined.groupBy(*scope, "line_date").agg(
        exact_sum("price").alias("total_sales"),
        F.count_if(known).alias("_known_lines"),
        *dept)
    names = [*departments, "other"]
    return agg.select(*scope, "line_date", "total_sales",
                      *[F.when(F.col("_known_lines") > 0, F.col(n)).alias(n) for n in names])


# ---------------------------------------------------------------- payments


def exclude_voided(df: DataFrame) -> DataFrame:
    """Rows explicitly not voided (``voided = 0``); NULL counts as not live."""
    return df.filter(F.col("voided") == 0)


def receipt_sums(mode: Column, amount: Column, counted: Column) -> list[Column]:
    return [
        _zero_sum(F.when(counted & (mode == CASH_MODE), amount)).alias("cash"),
        _zero_sum(F.when(counted & (mode == NHIF_MODE), amount)).alias("nhif"),
        _zero_sum(F.when(counted & ~mode.isin(CASH_MODE, NHIF_MODE, WAIVER_MODE), amount))
        .alias("other_debtors"),
        _zero_sum(F.when(counted & (mode == WAIVER_MODE), amount)).alias("waivers"),
    ]


def daily_receipts_by_mode(payments: DataFrame, modes: DataFrame, scope: Scope = ()) -> DataFrame:
    """Cash, NHIF, other-debtor and waiver receipts per day over live payments of a known mode."""
    known = exclude_voided(payments).join(modes.select("payment_mode_id"), "payment_mode_id",
                                          "left_semi")
    return known.groupBy(*scope, F.to_date("date_created").alias("payment_date")).agg(
        *receipt_sums(F.col("payment_mode_id"), F.col("amount_tendered"), F.lit(True)))


def payment_days_with_receipts(payments: DataFrame, modes: DataFrame,
                               scope: Scope = ()) -> DataFrame:
    """The spine of payment days (voided and unknown modes included) with that day's receipts.

    One pass over the payments: receipts are NULL on days without a counted payment.
    """
    dim = modes.select("payment_mode_id", F.lit(True).alias("_known_mode")).distinct()
    flagged = payments.join(dim, "payment_mode_id", "left")
    counted = (F.col("voided") == 0) & F.coalesce(F.col("_known_mode"), F.lit(False))
    counted = F.coalesce(counted, F.lit(False))
    agg = flagged.groupBy(*scope, F.to_date("date_created").alias("transaction_date")).agg(
        F.count_if(counted).alias("_counted"),
        *receipt_sums(F.col("payment_mode_id"), F.col("amount_tendered"), counted))
    return agg.select(*scope, "transaction_date",
                      *[F.when(F.col("_counted") > 0, F.col(c)).alias(c) for c in RECEIPT_COLUMNS])


def payment_days(payments: DataFrame, scope: Scope = ()) -> DataFrame:
    """Distinct calendar days of any payment, voided ones included."""
    return payments.select(*scope, F.to_date("date_created").alias("transaction_date")).distinct()


# ---------------------------------------------------------------- bills


def bill_totals(lines: DataFrame) -> DataFrame:
    """Amount and first day of every bill over all its lines, any status."""
    return lines.groupBy("bill_id").agg(exact_sum("price").alias("bill_amount"),
                                        F.min(F.to_date("date_created")).alias("bill_date"))


def payments_per_bill(payments: DataFrame) -> DataFrame:
    """Exact sum tendered per bill over live payments of any mode and date."""
    return exclude_voided(payments).groupBy("bill_id").agg(
        exact_sum("amount_tendered").alias("paid"))


def pending_bills(lines: DataFrame) -> DataFrame:
    """Distinct bills with at least one PENDING line."""
    return (lines.filter(loose_text("payment_status") == PENDING_STATUS)
            .select("bill_id").distinct())


def bill_balances(lines: DataFrame, payments: DataFrame, scope: Scope = ()) -> DataFrame:
    """Balance of each pending bill: its full amount less live payments, unclamped.

    Amount, first day and the pending test come from one aggregate over the
    lines; both sides of the join are keyed by ``bill_id`` after aggregation,
    so the join adds no further shuffle. A bill belongs to one scope value;
    if its lines disagree the smallest is taken.
    """
    pending = loose_text("payment_status") == PENDING_STATUS
    bills = lines.groupBy("bill_id").agg(
        *[F.min(s).alias(s) for s in scope],
        exact_sum("price").alias("bill_amount"),
        F.min(F.to_date("date_created")).alias("bill_date"),
        F.bool_or(pending).alias("_pending"))
    open_bills = bills.filter(F.col("_pending"))
    paid = payments_per_bill(payments)
    joined = open_bills.join(paid, "bill_id", "left")
    paid_col = F.coalesce(F.col("paid"), F.lit(0).cast(SUM_TYPE)).cast(SUM_TYPE)
    return joined.select(*scope, "bill_id", "bill_date", "bill_amount", paid_col.alias("paid"),
                         (F.col("bill_amount") - paid_col).cast(SUM_TYPE).alias("balance"))


def daily_outstanding(balances: DataFrame, scope: Scope = ()) -> DataFrame:
    """Pending balances summed by each bill's first day."""
    return balances.groupBy(*scope, "bill_date").agg(exact_sum("balance").alias("outstanding"))


# ---------------------------------------------------------------- days


def _null_safe_left_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b,
                  [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys])
    return left.join(renamed, cond, "left").drop(*[f"_r_{k}" for k in keys])


def align_on_days(spine: DataFrame, daily: Sequence[tuple[DataFrame, str]],
                  scope: Scope = ()) -> DataFrame:
    """Put daily aggregates side by side on the spine of days.

    ``spine`` has the scope columns and ``transaction_date``, one row per day;
    each entry of ``daily`` is a per-day DataFrame and the name of its day
    column. Days missing from a source get NULLs; days not on the spine are
    dropped. The daily sides hold one row per day and site, so the planner
    broadcasts them when they are small and shuffles them otherwise.
    """
    out = spine
    keys = [*scope, "transaction_date"]
    for df, day in daily:
        out = _null_safe_left_join(out, df.withColumnRenamed(day, "transaction_date"), keys)
    return out


def daily_revenue_unrounded(lines: DataFrame, services: DataFrame, payments: DataFrame,
                            modes: DataFrame, scope: Scope = (),
                            departments: Mapping[str, Sequence[int]] = DEPARTMENTS) -> DataFrame:
    """All summary measures per payment day as exact decimals, under their stored column names."""
    sales = daily_sales_and_departments(billable_lines(lines, scope=scope), services,
                                        departments, scope)
    spine = payment_days_with_receipts(payments, modes, scope)
    outstanding = daily_outstanding(bill_balances(lines, payments, scope), scope)
    aligned = align_on_days(spine, [(sales, "line_date"), (outstanding, "bill_date")], scope)
    return aligned.select(*scope, "transaction_date",
                          *[F.col(src).alias(name) for name, src in _measures(departments)])


def _measures(departments: Mapping[str, Sequence[int]]) -> list[tuple[str, str]]:
    if list(departments) == list(DEPARTMENTS):
        return SUMMARY_MEASURES
    return [("total_sales", "total_sales"), *[(n, n) for n in departments], ("other", "other"),
            *SUMMARY_MEASURES[-5:]]


def whole_summary(unrounded: DataFrame, scope: Scope = ()) -> DataFrame:
    """Round every measure once, half away from zero, to a whole number."""
    measures = [c for c in unrounded.columns if c not in (*scope, "transaction_date")]
    return unrounded.select(*scope, "transaction_date", *[whole(c).alias(c) for c in measures])


def daily_revenue_summary(lines: DataFrame, services: DataFrame, payments: DataFrame,
                          modes: DataFrame, scope: Scope = (),
                          departments: Mapping[str, Sequence[int]] = DEPARTMENTS) -> DataFrame:
    """For each payment day: sales by department, receipts by mode and revenue still owed."""
    return whole_summary(daily_revenue_unrounded(lines, services, payments, modes, scope,
                                                 departments), scope)


def number_days(summary: DataFrame, id_column: str = "daily_summary_id") -> DataFrame:
    """Number the summary days from 1 in date order.

    The global ordering runs in one task; it is safe because a summary holds
    one row per day. Scoped summaries should be numbered per scope instead.
    """
    w = Window.orderBy("transaction_date")
    return summary.select(F.row_number().over(w).cast("bigint").alias(id_column), "*")


# ---------------------------------------------------------------- facilities


def bill_facility(lines: DataFrame, column: str = "location_id") -> DataFrame:
    """A bill's facility: the smallest ``column`` among its lines."""
    return lines.groupBy("bill_id").agg(F.min(column).alias(column))


def assign_bill_facility(lines: DataFrame, payments: DataFrame,
                         column: str = "location_id") -> tuple[DataFrame, DataFrame]:
    """Give every line and payment the facility of its bill.

    Payments for a bill with no line get a NULL facility. The per-bill table
    holds one row per bill; a bill holding a third of all lines only makes one
    large partition on the line side, which adaptive skew handling splits.
    """
    facility = shuffled_anew(bill_facility(lines, column), "bill_id")
    scoped_lines = lines.drop(column).join(facility, "bill_id", "inner")
    scoped_payments = payments.drop(column).join(facility, "bill_id", "left") \
        if column in payments.columns else payments.join(facility, "bill_id", "left")
    return scoped_lines, scoped_payments
