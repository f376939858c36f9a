"""Match probabilities of candidate pairs: the estimate, its inputs and what it ranks first."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
import pytest

from wardline.operators import matching as M

SCHEMA = ("patient_id long, dob date, gender string, national_id_no string, phone_number string, voided int")


def people(count: int, twins: int) -> list[tuple]:
    """Patients made up for the test; the last ``twins`` repeat the first ones with an attribute or two lost or changed."""
    draw = random.Random(5)

    def one(i):
        return [i, dt.date(draw.randint(1950, 2000), draw.randint(1, 12), draw.randint(1, 28)), draw.choice("FM"),
                str(draw.randint(10**7, 10**8 - 1)), f"07{draw.randint(10**7, 10**8 - 1)}", 0]

    rows = [one(i) for i in range(count)]
    for i in range(twins):
        twin = [count + i, *rows[i][1:]]
        if i % 3 == 0:
            twin[1] = dt.date(1900, 1, 1)
        if i % 4 == 0:
            twin[3] = " 00000000 "
        if i % 5 == 0:
            twin[4] = "+254 " + twin[4][1:4] + "-" + twin[4][4:]
        if i % 7 == 0:
            twin[2] = {"F": "female", "M": "u"}[twin[2]]
        rows.append(twin)
    return [tuple(r) for r in rows] + [(10**6, rows[0][1], "F", rows[0][3], None, 1), (10**6 + 1, None, None, None, None, 0)]


def plain(row) -> list:
    """What is compared of a patient, worked out by hand."""
    _, dob, gender, national, phone, _ = row
    digits = "".join(c for c in phone or "" if c.isdigit())
    first = (gender or "").strip().upper()[:1]
    return [dob if dob != dt.date(1900, 1, 1) else None, first if first in ("F", "M") else None,
            national.strip() if national and national.strip() not in ("", "00000000") else None,
            digits[-9:] if len(digits) >= 9 else None]


def compare(a, b) -> list:
    return [None if x is None or y is None else x == y for x, y in zip(plain(a), plain(b))]


@pytest.fixture(scope="module")
def ranked(spark):
    rows = people(120, 30)
    twins = [(i, 120 + i) for i in range(30)]
    chance = [(i, i + 1) for i in range(0, 118)] + [(5, 10**6 + 1)]
    pairs = spark.createDataFrame(twins + chance, "patient_id_a long, patient_id_b long")
    found = M.rank_candidates(pairs, spark.createDataFrame(rows, SCHEMA)).collect()
    return {r[0]: r for r in rows}, twins, chance, {(r[0], r[1]): r for r in found}


def test_probabilities_equal_a_plain_estimate_over_all_pairs(ranked):
    rows, twins, chance, found = ranked
    compared = [compare(rows[a], rows[b]) for a, b in twins + chance]
    live = [r for r in rows.values() if r[-1] == 0]
    every = [compare(a, b) for a, b in itertools.combinations(live, 2)]
    other = [np.mean([c[k] for c in every if c[k] is not None]) for k in range(4)]
    share, rates = 0.5, [0.9] * 4
    for turn in range(101):
        weights = []
        for c in compared:
            match, rest = share, 1 - share
            for k, x in enumerate(c):
                if x is not None:
                    match *= rates[k] if x else 1 - rates[k]
                    rest *= other[k] if x else 1 - other[k]
            weights.append(match / (match + rest))
        if turn < 100:
            share = np.mean(weights)
            rates = [sum(w * c[k] for w, c in zip(weights, compared) if c[k] is not None)
                     / sum(w for w, c in zip(weights, compared) if c[k] is not None) for k in range(4)]
    for pair, c, weight in zip(twins + chance, compared, weights):
        assert list(found[pair])[2:6] == c
        assert found[pair].match_probability == pytest.approx(weight, abs=2e-6)


def test_planted_duplicates_rank_above_chance_pairs(ranked):
    _, twins, chance, found = ranked
    assert min(found[p].match_probability for p in twins) > max(found[p].match_probability for p in chance)


def test_a_rate_without_pairs_stays_and_no_pairs_give_no_rows(spark):
    patterns = np.array([[1, np.nan], [0, np.nan]])
    assert ((0 <= M.fit_matches(patterns, np.array([3.0, 5.0]), np.array([0.1, 0.0]))) <= 1).all()
    none = M.rank_candidates(spark.createDataFrame([], "patient_id_a long, patient_id_b long"),
                             spark.createDataFrame(people(3, 0), SCHEMA))
    assert none.columns[-1] == "match_probability" and none.isEmpty()
