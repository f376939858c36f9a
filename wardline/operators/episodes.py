"""Sequences per patient: regimen episodes and consecutive laboratory results.

These need the row before or after in a patient's own order. They use
:func:`wardline.operators.sequence.with_neighbours`, which splits each
patient's history by day, so a patient holding a large share of the rows is
spread over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.operators.sequence import with_neighbours
from wardline.session import shuffled_anew


def regimen_episodes(events: DataFrame) -> DataFrame:
    """One row per live regimen start, running to its own stop or the next start.

    ``program`` is compared and returned upper-cased and trimmed. The stop is
    ``date_discontinued`` when ``discontinued = 1``; ``end_date`` is the earlier
    of stop and next start, NULL while the episode is ongoing.
    """
    starts = (events.filter((F.col("voided") == 0) & F.col("date_started").isNotNull())
              .select("uuid", "patient_id", F.upper(F.trim("program")).alias("program"),
                      "regimen", F.col("date_started").alias("start_date"),
                      F.when((F.col("discontinued") == 1), F.col("date_discontinued"))
                      .alias("stop_date")))
    nxt = with_neighbours(starts, ["patient_id", "program"], ["start_date", "uuid"],
                          following={"start_date": "next_start_date", "regimen": "next_regimen"})
    end = F.least(F.col("stop_date"), F.col("next_start_date"))
    return nxt.select("uuid", "patient_id", "program", "regimen", "start_date", "stop_date",
                      "next_start_date", "next_regimen", end.alias("end_date"),
                      F.datediff(end, F.col("start_date")).alias("days"))


def current_regimen(episodes: DataFrame) -> DataFrame:
    """Each patient's ongoing regimen per programme: the last start, when it has not stopped."""
    last_open = episodes.filter(F.col("next_start_date").isNull() & F.col("stop_date").isNull())
    return last_open.select("patient_id", "program", "uuid", "regimen", "start_date")


def whole_months_between(start: Column, end: Column) -> Column:
    """Largest whole n with ``start`` plus n calendar months on or before ``end``.

    Month ends are clamped (31 January plus one month is the end of
    February); negative when ``end`` comes first; NULL when either is NULL.
    """
    n = (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
    return F.when(F.add_months(start, n) > end, n - 1).otherwise(n).cast("int")


def previous_and_current_result(results: DataFrame, enrolments: DataFrame,
                                program: str = "HIV") -> DataFrame:
    """Each result beside the patient's result before it, with months since first enrolment.

    ``results`` are the live, non-NULL results of the tests of interest;
    exact repeated rows count once. Enrolment is the earliest live
    enrolment in ``program``, compared ignoring case and surrounding spaces.
    """
    distinct_results = results.select("uuid", "patient_id", "visit_date", "test_result",
                                      "order_reason").distinct()
    paired = with_neighbours(distinct_results, ["patient_id"], ["visit_date", "uuid"],
                             previous={"test_result": "previous_result",
                                       "visit_date": "previous_date",
                                       "order_reason": "previous_reason"})
    first_enrolled = (enrolments.filter((F.col("voided") == 0) &
                                        (F.upper(F.trim("program")) == program.upper()))
                      .groupBy("patient_id").agg(F.min("date_enrolled").alias("enrolled")))
    joined = paired.join(shuffled_anew(first_enrolled, "patient_id"), "patient_id", "left")
    return joined.select(
        "uuid", "patient_id", "visit_date", F.col("test_result").alias("current_result"),
        "order_reason", "previous_result", "previous_date", "previous_reason",
        whole_months_between(F.col("enrolled"), F.col("visit_date"))
        .alias("months_since_hiv_enrollment"),
        F.lit(None).cast("string").alias("eligibility"))
