"""Signed changes to the stored revenue sums give what a full run over all rows gives."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from wardline.operators import billing as B
from wardline.operators import restatements as R

LINES = ("bill_line_item_id long, bill_id long, service_id long, price decimal(18,2), payment_status string, "
         "date_created timestamp_ntz")
PAYMENTS = "bill_id long, payment_mode_id int, amount_tendered decimal(18,2), voided int, date_created timestamp_ntz"


def day(n: int) -> dt.datetime:
    return dt.datetime(2024, 3, n, 9)


def lines(spark, *rows):
    return spark.createDataFrame([(i, bill, service, Decimal(price), status, day(n))
                                  for i, (bill, service, price, status, n) in enumerate(rows)], LINES)


def payments(spark, *rows):
    return spark.createDataFrame([(bill, mode, Decimal(amount), voided, day(n))
                                  for bill, mode, amount, voided, n in rows], PAYMENTS)


# Made-up bills: bill 1 gets an earlier line, so its first day moves; bill 2's payment is voided;
# bill 3 is new; bill 4 stays as it is.
OLD_LINES = [(1, 1, "100.25", "PENDING", 5), (2, 1, "50", "PENDING", 5), (4, 9, "7.50", "PAID", 6)]
NEW_LINES = [(1, 2, "30", "PENDING", 3), (3, 2, "20", "PAID", 6)]
OLD_PAYMENTS = [(1, 1, "10", 0, 5), (2, 2, "50", 0, 5), (4, 1, "7.50", 0, 6)]
NEW_PAYMENTS = [(1, 1, "10", 0, 5), (2, 2, "50", 1, 5), (4, 1, "7.50", 0, 6), (3, 8, "20", 0, 3)]


@pytest.mark.parametrize("touched", [(1, 2, 3), (1, 2, 3, 4)])
def test_edited_bills_end_as_in_a_full_run(spark, touched):
    services = spark.createDataFrame([(1, 900007), (2, None)], "service_id long, service_type int")
    modes = spark.createDataFrame([(1,), (2,), (3,)], "payment_mode_id int")

    def share(line_rows, payment_rows, bills=None):
        keep = [r for r in line_rows if bills is None or r[0] in bills]
        paid = [r for r in payment_rows if bills is None or r[0] in bills]
        return R.revenue_shares(lines(spark, *keep), services, payments(spark, *paid), modes)

    every_line = OLD_LINES + NEW_LINES
    updated = R.signed_sum([(share(OLD_LINES, OLD_PAYMENTS), 1), (share(OLD_LINES, OLD_PAYMENTS, touched), -1),
                            (share(every_line, NEW_PAYMENTS, touched), 1)])
    full = B.daily_revenue_summary(lines(spark, *every_line), services, payments(spark, *NEW_PAYMENTS), modes)
    got, want = R.summary_of(updated), full
    assert got.columns == want.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    changed = R.restated(R.summary_of(share(OLD_LINES, OLD_PAYMENTS)), got).collect()
    owed = {r.transaction_date.day: (r.published, r.current) for r in changed if r.measure.endswith("other_debtors")
            and r.measure.startswith("revenue")}
    # Bill 1 leaves the 5th for the 3rd with 120.25 owed; bill 2 owes its 50 again.
    assert owed == {5: (90, 50), 3: (None, 120)}
