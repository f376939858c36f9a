"""Hand-worked revenue cases and laws of the daily summary."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from wardline.operators import billing as B
from wardline.specs.billing import DEPARTMENTS

LINE_SCHEMA = ("bill_line_item_id bigint, bill_id bigint, service_id bigint, location_id bigint, "
               "price decimal(18,2), payment_status string, date_created timestamp_ntz")
PAYMENT_SCHEMA = ("bill_payment_id bigint, bill_id bigint, payment_mode_id int, "
                  "amount_tendered decimal(18,2), voided int, date_created timestamp_ntz")


def day(n: int, hour: int = 9) -> dt.datetime:
    return dt.datetime(2024, 1, n, hour, 30)


def golden_tables(spark):
    # made-up cashier rows for the test, worked out by hand
    services = spark.createDataFrame(
        [(1, 900007), (2, 900008), (3, 555), (4, None)], "service_id bigint, service_type int")
    modes = spark.createDataFrame([(m,) for m in (1, 2, 3, 4)], "payment_mode_id int")
    lines = spark.createDataFrame([
        (1, 1, 1, 10, Decimal("100.00"), "PAID", day(1)),
        (2, 1, 2, 10, Decimal("50.50"), "PENDING", day(2)),
        (3, 1, 1, 10, Decimal("30.00"), "CANCELLED", day(2)),
        (4, 2, 3, 20, Decimal("20.00"), "paid ", day(1)),
        (5, 2, 4, 20, Decimal("5.00"), "PAID", day(1)),
        (6, 2, 9, 20, Decimal("7.00"), "PAID", day(1)),
        (7, 3, 1, 10, Decimal("10.00"), "Pending", day(2)),
        (8, 4, 1, 20, Decimal("60.00"), "PENDING", day(3)),
        (9, 4, 1, 20, Decimal("999.00"), " PAID", day(3)),   # leading space: not billable
        (10, 4, 1, 20, Decimal("5.00"), None, day(3)),
    ], LINE_SCHEMA)
    payments = spark.createDataFrame([
        (1, 1, 1, Decimal("100.00"), 0, day(1)),
        (2, 2, 4, Decimal("32.00"), 0, day(1)),
        (3, 1, 3, Decimal("20.00"), 0, day(2)),
        (4, 3, 2, Decimal("25.00"), 0, day(2)),
        (5, 4, 1, Decimal("60.00"), 1, day(4)),
        (6, 4, 7, Decimal("80.00"), 0, day(4, 11)),   # unknown mode: no receipt, still pays
        (7, 3, None, Decimal("1.00"), None, day(4)),  # NULL voided is not live
    ], PAYMENT_SCHEMA)
    return lines, services, payments, modes


def by_day(df):
    return {r["transaction_date"].day: r.asDict() for r in df.collect()}


def test_golden_daily_revenue(spark):
    lines, services, payments, modes = golden_tables(spark)
    rows = by_day(B.daily_revenue_summary(lines, services, payments, modes))
    assert sorted(rows) == [1, 2, 4]          # day 3 has sales but no payment
    d1, d2, d4 = rows[1], rows[2], rows[4]
    assert d1["total_sales"] == 132 and d1["lab"] == 100 and d1["pharmacy"] == 0
    assert d1["other"] == 20                  # type 555; NULL type and unknown service excluded
    assert d1["cash_receipts_cash_from_daily_services"] == 100
    assert d1["cash_receipt_other_debtors_receipt"] == 32
    assert d1["revenue_not_collected_patient_not_yet_paid_other_debtors"] == 61  # 180.50 - 120
    assert d2["total_sales"] == 61 and d2["pharmacy"] == 51     # 50.50 rounds up
    assert d2["cash_receipt_nhif_receipt"] == 25
    assert d2["revenue_not_collected_patient_not_yet_paid_waivers"] == 20
    assert d2["revenue_not_collected_patient_not_yet_paid_other_debtors"] == -15
    # Day 4 exists through a voided payment and one of an unknown mode: no sales, no receipts.
    assert d4["total_sales"] is None and d4["lab"] is None
    assert d4["cash_receipts_cash_from_daily_services"] is None
    for name in DEPARTMENTS:
        assert d1[name] is not None


def test_balance_uses_payments_of_any_mode(spark):
    lines, _, payments, _ = golden_tables(spark)
    balances = {r["bill_id"]: r for r in B.bill_balances(lines, payments).collect()}
    # Bill 4: 60 + 999 + 5 over all lines, less 80 paid in an unknown mode.
    assert balances[4]["bill_amount"] == Decimal("1064.00")
    assert balances[4]["balance"] == Decimal("984.00")
    assert set(balances) == {1, 3, 4}


def test_rounding_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("50.50"),), (Decimal("-2.50"),), (Decimal("2.49"),)],
                               "x decimal(38,2)")
    assert [r[0] for r in df.select(F.round("x", 0).cast("bigint")).collect()] == [51, -3, 2]


def test_facility_receipts_add_up_to_the_whole(spark, root):
    """Receipts come only from payments, whose days are on every facility's spine, so
    summing a receipt measure over facilities gives the pooled value. Sales and
    outstanding of a facility fall outside its spine on days it took no payment."""
    from wardline.plans.billing import _lines, _modes, _payments, _services
    lines, payments = _lines(spark, root), _payments(spark, root)
    services, modes = _services(spark, root), _modes(spark, root)
    whole = B.daily_revenue_unrounded(lines, services, payments, modes)
    scoped_lines, scoped_payments = B.assign_bill_facility(lines, payments)
    per_site = B.daily_revenue_unrounded(scoped_lines, services, scoped_payments, modes,
                                         scope=("location_id",))
    measures = ["cash_receipts_cash_from_daily_services", "cash_receipt_nhif_receipt",
                "cash_receipt_other_debtors_receipt",
                "revenue_not_collected_patient_not_yet_paid_waivers"]
    summed = per_site.groupBy("transaction_date").agg(*[F.sum(c).alias(c) for c in measures])
    joined = whole.alias("w").join(summed.alias("s"), "transaction_date", "full")
    assert joined.count() == whole.count()
    for c in measures:
        bad = joined.filter(~F.col(f"w.{c}").eqNullSafe(F.col(f"s.{c}"))).count()
        assert bad == 0, c


def test_departments_sum_to_total_when_services_are_known(spark):
    lines, services, _, _ = golden_tables(spark)
    known = lines.filter(F.col("service_id").isin(1, 2))
    billable = B.billable_lines(known)
    sales = B.daily_sales(billable).collect()
    dept = B.daily_sales_by_department(B.attach_service_type(billable, services)).collect()
    for s, d in zip(sorted(sales), sorted(dept)):
        assert s["total_sales"] == sum(d[n] for n in [*DEPARTMENTS, "other"])
