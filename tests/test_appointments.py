"""Appointment views: the per-facility summary against the booked and missed lists it counts."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from wardline.operators import visits as V
from wardline.sources.tables import scan_table

DAY = dt.date(2024, 6, 30)


def _rows(df):
    return sorted((r["location_id"] is None, r["location_id"], r["booked"], r["missed"])
                  for r in df.collect())


def _both_ways(current, as_of):
    one_pass = V.appointment_summary_on(current, as_of)
    composed = V.appointment_summary(V.booked_on(current, as_of),
                                     V.missed_appointments(current, as_of))
    return _rows(one_pass), _rows(composed)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("as_of", [DAY, dt.date(2022, 1, 15)])
def test_one_pass_summary_counts_the_booked_and_missed_lists(spark, data_dir, folder, as_of):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables under the test data folder")
    current = V.current_visits(scan_table(spark, root, "followup_visit"))
    got, want = _both_ways(current, as_of)
    assert got == want


def test_one_pass_summary_on_edge_visits(spark):
    # made-up current visits: a patient seen only on the day, one booked for the day
    # at one facility and seen on it at another, a missed booking, a booking before
    # the visit itself, no booking, and visits with no facility
    d = dt.date
    current = spark.createDataFrame([
        (1, 10, d(2024, 6, 30), d(2024, 7, 30), 100),
        (2, 20, d(2024, 6, 1), d(2024, 6, 30), 100),
        (2, 21, d(2024, 6, 30), d(2024, 7, 30), 200),
        (3, 30, d(2024, 5, 1), d(2024, 6, 1), 200),
        (4, 40, d(2024, 6, 10), d(2024, 6, 5), None),
        (5, 50, d(2024, 6, 10), None, 100),
        (6, 60, d(2024, 6, 1), d(2024, 6, 30), None),
        (7, 70, d(2024, 7, 1), d(2024, 6, 1), 100),
    ], "patient_id bigint, encounter_id bigint, visit_date date, next_appointment_date date, "
       "location_id bigint")
    got, want = _both_ways(current, DAY)
    assert got == want
    assert got == [(False, 100, 1, 0), (False, 200, 0, 1), (True, None, 1, 1)]
