"""Labels that the published marts have wrong, put right for those who ask.

Published marts keep their labels, so that reports stay comparable. These
helpers build a mart with the right labels instead, or show both side by side.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.operators.marts import mart_column
from wardline.specs import marts as MS


def with_right_labels(spec: MS.MartSpec) -> MS.MartSpec:
    """The same mart with every known wrong label corrected."""
    right = MS.CORRECTED_LABELS.get(spec.name, {})
    return replace(spec, columns=tuple(
        replace(c, pairs=right[c.name]) if c.name in right else c for c in spec.columns))


def both_labels(spec: MS.MartSpec, column: str) -> tuple[Column, Column]:
    """``corrected_label`` and ``published_label`` of a coded staging column."""
    corrected, published = (next(c for c in s.columns if c.name == column)
                            for s in (with_right_labels(spec), spec))
    return mart_column(corrected).alias("corrected_label"), mart_column(published).alias("published_label")


def corrected_syphilis_results(visits: DataFrame) -> DataFrame:
    """Each postnatal visit's syphilis result under both labels; the published ones are swapped.

    One row per row of ``visits``. NULL and codes that are no result have no label.
    """
    return visits.select("encounter_id", "patient_id", "visit_date", "syphilis_results",
                         *both_labels(MS.MCH_POSTNATAL_VISIT, "syphilis_results"))


def corrected_anxiety_screens(screens: DataFrame) -> DataFrame:
    """Every answered question of the anxiety questionnaires under both labels.

    ``screens`` holds one row per questionnaire with a coded column for each
    question. Unanswered questions give no row. Codes outside the questionnaire
    have the label that the mart gives them, an empty text.
    """
    # All questions share one scale, so the answers are decoded as those of the first.
    scale = MS.ANXIETY_QUESTIONS[0]
    answers = screens.unpivot(["encounter_id", "patient_id", "visit_date"], list(MS.ANXIETY_QUESTIONS),
                              "question", scale)
    return answers.where(F.col(scale).isNotNull()).select(
        "encounter_id", "patient_id", "visit_date", "question", F.col(scale).alias("answer"),
        *both_labels(MS.GENERALIZED_ANXIETY_DISORDER, scale))
