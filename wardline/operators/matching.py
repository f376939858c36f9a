"""Ranking candidate pairs of patient records by how likely they are one person.

A pair is compared on several attributes, each of which agrees, disagrees or is
missing on a side. How often each agrees among pairs of different people is
counted over all patients, without forming their pairs. How often it agrees among
true matches, and how many candidates are matches at all, is estimated from the
candidates by expectation-maximisation.

Only the counts of distinct patterns of agreement reach the driver (three to the
power of the number of attributes at most), so the rounds cost nothing however
many pairs there are.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.session import cut_lineage

ROUNDS = 100
#: Where the estimate starts: the share of matches among candidates, and how often they agree.
FIRST_SHARE = 0.5
FIRST_AGREEMENT = 0.9

NO_BIRTH_DATE = "1900-01-01"
NO_NATIONAL_ID = ("", "00000000")
PHONE_DIGITS = 9


def identity_columns() -> dict[str, Column]:
    """What is compared of a patient, NULL where it is missing or a placeholder."""
    def text(name: str) -> Column:
        return F.upper(F.trim(name))

    letter, national_id = F.substring(text("gender"), 1, 1), text("national_id_no")
    digits = F.regexp_replace("phone_number", "[^0-9]", "")
    return {
        "same_dob": F.when(F.col("dob") != F.lit(NO_BIRTH_DATE).cast("date"), F.col("dob")),
        "same_gender": F.when(letter.isin("F", "M"), letter),
        "same_national_id": F.when(~national_id.isin(*NO_NATIONAL_ID), national_id),
        "same_phone": F.when(F.length(digits) >= PHONE_DIGITS, F.right(digits, F.lit(PHONE_DIGITS))),
    }


def chance_agreement(people: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """How often two different rows agree in each column, of all pairs that have it on both sides."""
    def pairs(n: Column) -> Column:
        n = n.cast("double")
        return n * (n - 1) / 2

    rates = {}
    for name in columns:
        counts = people.where(F.col(name).isNotNull()).groupBy(name).agg(F.count(F.lit(1)).alias("n"))
        equal, every = counts.agg(F.sum(pairs(F.col("n"))), pairs(F.sum("n"))).first()
        rates[name] = equal / every if every else 0.0
    return rates


def fit_matches(patterns: np.ndarray, counts: np.ndarray, chance: np.ndarray,
                rounds: int = ROUNDS) -> np.ndarray:
    """Probability of a match for each pattern of agreement (1 agrees, 0 does not, NaN missing).

    ``counts`` says how many pairs show each pattern. A rate that no pair
    informs stays as it is.
    """
    known = ~np.isnan(patterns)
    agrees = np.where(known, patterns, 0)

    def likelihood(rates: np.ndarray) -> np.ndarray:
        return np.where(known, np.where(agrees == 1, rates, 1 - rates), 1).prod(axis=1)

    def matched() -> np.ndarray:
        match, other = share * likelihood(rates), (1 - share) * likelihood(chance)
        return np.divide(match, match + other, out=np.zeros_like(match), where=match + other > 0)

    share, rates = FIRST_SHARE, np.full(len(chance), FIRST_AGREEMENT)
    for _ in range(rounds):
        weight = matched() * counts
        share = weight.sum() / counts.sum()
        informed = weight @ known
        rates = np.where(informed > 0, weight @ agrees / np.where(informed > 0, informed, 1), rates)
    return matched()


def rank_candidates(pairs: DataFrame, patients: DataFrame,
                    compared: Mapping[str, Column] | None = None) -> DataFrame:
    """Add to each pair (``patient_id_a``, ``patient_id_b``) how it compares and its ``match_probability``.

    ``patients`` has one row per patient; those that are not live do not count
    towards chance agreement. Nothing is merged.
    """
    compared = dict(compared or identity_columns())
    names = list(compared)
    people = cut_lineage(patients.where("voided = 0")
                         .select("patient_id", *[c.alias(n) for n, c in compared.items()]))
    sides = [people.select(F.col("patient_id").alias(f"patient_id_{side}"), F.struct(*names).alias(side))
             for side in ("a", "b")]
    both = pairs.select("patient_id_a", "patient_id_b").join(sides[0], "patient_id_a").join(sides[1], "patient_id_b")
    both = cut_lineage(both.select("patient_id_a", "patient_id_b",
                                   *[(F.col(f"a.{n}") == F.col(f"b.{n}")).alias(n) for n in names]))
    seen = both.groupBy(*names).agg(F.count(F.lit(1)).alias("n")).collect()
    if not seen:
        return both.withColumn("match_probability", F.lit(None).cast("double"))
    chance = chance_agreement(people, names)
    patterns = np.array([[np.nan if r[n] is None else float(r[n]) for n in names] for r in seen])
    found = fit_matches(patterns, np.array([r["n"] for r in seen], dtype=float), np.array([chance[n] for n in names]))
    facts = pairs.sparkSession.createDataFrame(
        [(*[r[n] for n in names], round(float(p), 6)) for r, p in zip(seen, found)],
        ", ".join(f"_{n} boolean" for n in names) + ", match_probability double")
    same = reduce(lambda x, y: x & y, [F.col(n).eqNullSafe(F.col(f"_{n}")) for n in names])
    return (both.join(F.broadcast(facts), same)
            .select("patient_id_a", "patient_id_b", *names, "match_probability"))
