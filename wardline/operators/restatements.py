"""Keeping the daily revenue summary current by signed changes.

Every measure of the summary is a sum over bills: what a bill adds to its days
depends on its own lines and payments alone. So a change to some bills is made by
taking their old share out of the stored sums and putting their new share in. A
late line may move a bill's first day, and a voided payment may raise what is
owed; either way only the touched bills are read and added up again.

Counts are kept beside the sums, because a measure without any entry on a day is
NULL in the summary, not 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.money import SUM_TYPE, exact_sum, whole
from wardline.operators import billing as B
from wardline.specs.billing import DEPARTMENTS

DAY = "transaction_date"

# Which count tells whether a measure has any entry on a day.
_COUNTED_BY = {"total_sales": "lines", "outstanding": "open_bills",
               **{name: "known_lines" for name in (*DEPARTMENTS, "other")},
               **{name: "receipts" for name in ("cash", "nhif", "other_debtors", "waivers")}}


def revenue_shares(lines: DataFrame, services: DataFrame, payments: DataFrame, modes: DataFrame) -> DataFrame:
    """What the given bills add to each day: one row per day with exact sums and counts.

    ``lines`` and ``payments`` are all those of the bills concerned.
    """
    known_service = services.select("service_id", "service_type", F.lit(True).alias("_known"))
    known = F.col("_known").isNotNull()
    sales = (B.billable_lines(lines).join(known_service, "service_id", "left")
             .groupBy(F.col("line_date").alias(DAY))
             .agg(exact_sum("price").alias("total_sales"), F.count("price").alias("lines"),
                  F.count_if(known).alias("known_lines"),
                  *B.department_sums(F.col("service_type"), F.col("price"), DEPARTMENTS)))
    known_mode = modes.select("payment_mode_id", F.lit(True).alias("_known")).distinct()
    counted = F.coalesce((F.col("voided") == 0) & known, F.lit(False))
    receipts = (payments.join(known_mode, "payment_mode_id", "left")
                .groupBy(F.to_date("date_created").alias(DAY))
                .agg(F.count(F.lit(1)).alias("payments"), F.count_if(counted).alias("receipts"),
                     *B.receipt_sums(F.col("payment_mode_id"), F.col("amount_tendered"), counted)))
    owed = (B.bill_balances(lines, payments).groupBy(F.col("bill_date").alias(DAY))
            .agg(exact_sum("balance").alias("outstanding"), F.count("balance").alias("open_bills")))
    return signed_sum([(sales, 1), (receipts, 1), (owed, 1)])


def signed_sum(shares: Sequence[tuple[DataFrame, int]]) -> DataFrame:
    """Add up shares by day, those with sign -1 taken away; columns that a share lacks count as 0."""
    counts = ("lines", "known_lines", "payments", "receipts", "open_bills")
    columns = {**{name: SUM_TYPE for name in _COUNTED_BY}, **{name: "bigint" for name in counts}}

    def signed(df: DataFrame, sign: int) -> DataFrame:
        values = {c: F.coalesce(F.col(c), F.lit(0)).cast(kind) if c in df.columns else F.lit(0).cast(kind)
                  for c, kind in columns.items()}
        return df.select(DAY, *[(v if sign > 0 else -v).alias(c) for c, v in values.items()])

    parts = [signed(df, sign) for df, sign in shares]
    total = parts[0]
    for part in parts[1:]:
        total = total.unionByName(part)
    return total.groupBy(DAY).agg(*[F.sum(c).cast(kind).alias(c) for c, kind in columns.items()])


def summary_of(shares: DataFrame) -> DataFrame:
    """The daily revenue summary that the shares of all bills add up to: whole numbers on days with a payment."""
    return shares.where("payments > 0").select(DAY, *[
        whole(F.when(F.col(_COUNTED_BY[source]) > 0, F.col(source))).alias(name)
        for name, source in B.SUMMARY_MEASURES])


def restated(published: DataFrame, current: DataFrame) -> DataFrame:
    """One row per day and measure that differ: ``measure``, ``published`` and ``current``; NULL equals NULL."""
    measures = [c for c in current.columns if c != DAY]

    def long(df: DataFrame, value: str) -> DataFrame:
        return df.unpivot(DAY, measures, "measure", value)

    return (long(published, "published").join(long(current, "current"), [DAY, "measure"], "full_outer")
            .where(~F.col("published").eqNullSafe(F.col("current"))))
