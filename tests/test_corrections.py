"""Labels put right beside the published ones, and viral load results read as copies."""

from __future__ import annotations

from pyspark.sql import functions as F

from wardline.functions.text import viral_copies
from wardline.operators.corrections import (corrected_anxiety_screens, corrected_syphilis_results,
                                            with_right_labels)
from wardline.operators.marts import build_mart
from wardline.specs import marts as MS

VISIT = "encounter_id long, patient_id long, visit_date date"


def test_syphilis_results_are_swapped_back(spark):
    visits = spark.createDataFrame([(n, 7, None, code) for n, code in enumerate((1228, 1229, 1229, 5, None))],
                                   f"{VISIT}, syphilis_results int")
    found = corrected_syphilis_results(visits).select("syphilis_results", "corrected_label", "published_label")
    assert sorted(found.collect(), key=str) == sorted([
        (1228, "Positive", "Negative"), (1229, "Negative", "Positive"), (1229, "Negative", "Positive"),
        (5, None, None), (None, None, None)], key=str)


def test_each_answered_anxiety_question_has_both_labels(spark):
    answers = (160215, 167000, 167001, 167002, 99, None, None)
    screens = spark.createDataFrame([(1, 7, None, *answers)],
                                    ", ".join([VISIT, *[f"{q} int" for q in MS.ANXIETY_QUESTIONS]]))
    found = corrected_anxiety_screens(screens)
    assert {(r.question, r.answer, r.corrected_label, r.published_label) for r in found.collect()} == {
        ("feeling_nervous_anxious", 160215, "Not at all", "Not at all"),
        ("control_worrying", 167000, "More than half the days", "More than half the days"),
        ("worrying_much", 167001, "Several days", "Moderate acute malnutrition"),
        ("trouble_relaxing", 167002, "Nearly every day", "Nearly every day"),
        ("being_restless", 99, "", "")}


def test_a_mart_is_corrected_only_on_request(spark):
    assert set(MS.CORRECTED_LABELS) <= {m.name for m in MS.STAGING_MARTS}
    for name, columns in MS.CORRECTED_LABELS.items():
        spec = next(m for m in MS.STAGING_MARTS if m.name == name)
        assert set(columns) <= {c.name for c in spec.columns}
        staging = spark.range(1).select(*[
            F.lit(columns[c.name][0][0] if c.name in columns else None).cast("int").alias(getattr(c, "column", c.name))
            for c in spec.columns])
        right = build_mart(staging, with_right_labels(spec)).first()
        assert [right[c] for c in columns] == [pairs[0][1] for pairs in columns.values()]
    assert with_right_labels(MS.TRIAGE_FULL) == MS.TRIAGE_FULL


def test_viral_load_results_read_as_copies(spark):
    expected = {"1,200": 1200, " 40 ": 40, "12.5": 12.5, "<50": 50, "< 1,000": 1000, "ldl": 0, "LDL (<20)": 0,
                "low detectable  level": 0, "Invalid": None, "": None, ">500": None, "-5": None, "5 copies": None,
                None: None}
    rows = spark.createDataFrame([(t,) for t in expected], "t string").select("t", viral_copies("t").alias("n"))
    assert {r.t: r.n for r in rows.collect()} == expected
