"""Appointment views over HIV follow-up visits.

Follow-up rows arrive as versions: each edit of a visit is a new row. The
current version of a visit is its greatest row by change stamp
(``date_last_modified``, else ``date_created``), then ``voided``, then the
booked date, NULLs least; a visit counts when that version is live.

All "latest per key" steps are aggregates of ``max(struct(order, row))``:
they merge partially on every task before the shuffle, so a patient or
facility holding a large share of the rows never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.operators.sequence import with_neighbours


def change_stamp() -> Column:
    """When a row version was written: last modification, else creation."""
    return F.coalesce(F.col("date_last_modified"), F.col("date_created"))


def version_order() -> Column:
    """What decides between versions of a visit: the greatest stamp, then ``voided``, then the booked date."""
    return F.struct(change_stamp().alias("stamp"), "voided", "next_appointment_date")


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """The greatest row per key by ``order`` (NULLs least), remaining columns breaking ties.

    Written as one ``max`` over a struct of the ordering and the row, so ties
    are broken by the row's own values and the result is deterministic.
    """
    key = list(key)
    columns = [c for c in (columns or df.columns) if c not in key]
    ordered = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                       F.struct(*columns).alias("_row"))
    best = df.groupBy(*key).agg(F.max(ordered).alias("_best"))
    return best.select(*key, *[F.col(f"_best._row.{c}").alias(c) for c in columns])


def current_visits(visits: DataFrame, key: str = "encounter_id") -> DataFrame:
    """Current live version of each visit."""
    return latest_per_key(visits, [key], [version_order()]).filter(F.col("voided") == 0)


def _latest_visit(current: DataFrame, before: Column) -> DataFrame:
    chosen = current.filter(before).select(
        "patient_id", F.struct("visit_date", "encounter_id", "next_appointment_date",
                               "location_id").alias("v"))
    return chosen.groupBy("patient_id").agg(F.max("v").alias("v"))


def booked_on(current: DataFrame, as_of: dt.date) -> DataFrame:
    """Patients whose latest visit before ``as_of`` booked them for ``as_of``.

    Returns ``patient_id``, ``last_visit_date`` and the visit's ``location_id``.
    """
    day = F.lit(as_of)
    latest = _latest_visit(current, F.col("visit_date") < day)
    return latest.filter(F.col("v.next_appointment_date") == day).select(
        "patient_id", F.col("v.visit_date").alias("last_visit_date"),
        F.col("v.location_id").alias("location_id"))


def missed_appointments(current: DataFrame, as_of: dt.date) -> DataFrame:
    """Patients whose latest visit up to ``as_of`` booked an earlier day.

    A booked day before the visit itself still counts as missed.
    """
    day = F.lit(as_of)
    latest = _latest_visit(current, F.col("visit_date") <= day)
    booked = F.col("v.next_appointment_date")
    return latest.filter(booked.isNotNull() & (booked < day)).select(
        "patient_id",
        F.col("v.visit_date").alias("last_visit_date"),
        booked.alias("last_tca_date"),
        F.datediff(day, F.col("v.visit_date")).alias("days_since_last_visit"),
        F.col("v.location_id").alias("location_id"))


def latest_visits_around(current: DataFrame, as_of: dt.date) -> DataFrame:
    """Per patient, the latest visit before ``as_of`` (``before``) and up to it (``upto``).

    Both come from one aggregate, so the visits are shuffled once for the two.
    ``before`` is NULL for a patient whose only visits fall on ``as_of``.
    """
    day = F.lit(as_of)
    v = F.struct("visit_date", "encounter_id", "next_appointment_date", "location_id")
    return (current.filter(F.col("visit_date") <= day)
            .groupBy("patient_id")
            .agg(F.max(F.when(F.col("visit_date") < day, v)).alias("before"),
                 F.max(v).alias("upto")))


def appointment_summary_on(current: DataFrame, as_of: dt.date) -> DataFrame:
    """Per facility, patients booked for ``as_of`` and patients who missed a booking by then.

    The same counts as :func:`appointment_summary` over :func:`booked_on` and
    :func:`missed_appointments`, from one latest-visit aggregate: a patient
    counts as booked at the facility of their latest visit before the day,
    and as missed at that of their latest visit up to it.
    """
    day = F.lit(as_of)
    latest = latest_visits_around(current, as_of)
    booked = F.coalesce(F.col("before.next_appointment_date") == day, F.lit(False))
    upto = F.col("upto.next_appointment_date")
    missed = F.coalesce(upto.isNotNull() & (upto < day), F.lit(False))
    marks = F.array(
        F.struct(F.col("before.location_id").alias("location_id"),
                 booked.cast("int").alias("b"), F.lit(0).alias("m")),
        F.struct(F.col("upto.location_id").alias("location_id"),
                 F.lit(0).alias("b"), missed.cast("int").alias("m")))
    rows = (latest.select(F.explode(marks).alias("x")).select("x.*")
            .filter((F.col("b") + F.col("m")) > 0))
    return rows.groupBy("location_id").agg(F.sum("b").cast("bigint").alias("booked"),
                                           F.sum("m").cast("bigint").alias("missed"))


def appointment_summary(booked: DataFrame, missed: DataFrame) -> DataFrame:
    """Per facility, patients booked for the day and patients who missed their booking."""
    both = (booked.select("location_id", F.lit(1).alias("b"), F.lit(0).alias("m"))
            .unionByName(missed.select("location_id", F.lit(0).alias("b"), F.lit(1).alias("m"))))
    return both.groupBy("location_id").agg(F.sum("b").cast("bigint").alias("booked"),
                                           F.sum("m").cast("bigint").alias("missed"))


def appointment_calendar(current: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """:func:`appointment_summary_on` for every day of a period, in one pass over the visits.

    A visit is its patient's latest from its day until that of the next one. In
    that span its booking counts once, on the booked day, and as missed from
    the day after until the patient's next visit. So each visit opens and
    closes at most one span of missed days, and a running sum over the days of
    a facility gives the patients who are missing on each.

    Visits of one patient on one day become one first, so a patient's window
    holds a row a day at most, however many visits there are.
    """
    daily = (current.where("visit_date is not null").groupBy("patient_id", "visit_date")
             .agg(F.max(F.struct("encounter_id", "next_appointment_date", "location_id")).alias("v")))
    following = F.lead("visit_date").over(Window.partitionBy("patient_id").orderBy("visit_date"))
    spans = daily.select("visit_date", F.col("v.location_id").alias("location_id"),
                         F.col("v.next_appointment_date").alias("booked"),
                         F.coalesce(following, F.date_add(F.lit(last_day), 1)).alias("next")).where("booked is not null")
    first, end = F.lit(first_day), F.date_add(F.lit(last_day), 1)
    opened = F.greatest("visit_date", F.date_add("booked", 1), first)
    closed = F.least("next", end)
    kept = (F.col("booked") > F.col("visit_date")) & (F.col("booked") <= F.col("next"))

    def mark(day: Column, booked: int, missed: int, when: Column) -> Column:
        return F.when(when, F.struct(day.alias("day"), F.lit(booked).alias("booked"), F.lit(missed).alias("missed")))

    marks = F.array_compact(F.array(
        mark(F.col("booked"), 1, 0, kept & F.col("booked").between(first, F.lit(last_day))),
        mark(opened, 0, 1, opened < closed), mark(closed, 0, -1, opened < closed)))
    changes = (spans.select("location_id", F.explode(marks).alias("m")).select("location_id", "m.*")
               .groupBy("location_id", "day").agg(F.sum("booked").alias("booked"), F.sum("missed").alias("missed")))
    upcoming = F.lead("day").over(Window.partitionBy("location_id").orderBy("day"))
    so_far = F.sum("missed").over(Window.partitionBy("location_id").orderBy("day"))
    # Between two changes the number of missing patients stays, so a change is repeated until the next.
    steps = changes.select("location_id", "day", "booked", so_far.alias("missed"),
                           F.date_sub(F.coalesce(upcoming, end), 1).alias("until")).where(F.col("day") < end)
    days = steps.select("location_id", F.col("day").alias("_start"), "booked", "missed",
                        F.explode(F.sequence("day", "until")).alias("day"))
    booked = F.when(F.col("day") == F.col("_start"), F.col("booked")).otherwise(0)
    return days.select("day", "location_id", booked.alias("booked"), "missed").where("booked > 0 or missed > 0")


def missed_alerts(current: DataFrame, as_of: dt.date) -> DataFrame:
    """Every booking before ``as_of`` that no visit kept, with the patient's return if there was one.

    A booking is kept by the patient's next visit if that comes on the booked
    day or before.
    """
    visits = with_neighbours(
        current.where("visit_date is not null").select("encounter_id", "patient_id", "visit_date",
                                                       F.col("next_appointment_date").alias("missed_date")),
        ["patient_id"], ["visit_date", "encounter_id"], following={"visit_date": "returned_date"})
    missed = ((F.col("missed_date") < F.lit(as_of))
              & (F.col("returned_date").isNull() | (F.col("returned_date") > F.col("missed_date"))))
    return visits.where(missed).select("encounter_id", "patient_id", "missed_date", "returned_date",
                                       F.datediff("returned_date", "missed_date").alias("days_away"))
