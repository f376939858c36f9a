"""The patient master and patient exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.text import trimmed_key


def latest_identifiers(identifiers: DataFrame, types: Sequence[tuple[str, str]],
                       patients: DataFrame) -> DataFrame:
    """One row per patient with one column per identifier type: the latest live value.

    ``types`` pairs each output column with its type name, matched ignoring
    case and surrounding spaces. Latest is by ``date_created``, ties to the
    larger ``patient_identifier_id``. All types come from one aggregate whose
    state per patient is one value per type; identifiers of absent patients
    are dropped by a semi-join on the patient key.
    """
    kind = trimmed_key("identifier_type")
    live = identifiers.filter((F.col("voided") == 0) & F.col("identifier").isNotNull())
    live = live.join(patients.select("patient_id"), "patient_id", "left_semi")
    order = F.struct("date_created", "patient_identifier_id")
    aggs = [F.max_by(F.col("identifier"), F.when(kind == name.strip().lower(), order)).alias(col)
            for col, name in types]
    return live.groupBy("patient_id").agg(*aggs)


def build_patient_master(patients: DataFrame, identifiers: DataFrame,
                         types: Sequence[tuple[str, str]],
                         columns: Sequence[str]) -> DataFrame:
    """Patients (voided ones included) with their latest identifier of each type."""
    ids = latest_identifiers(identifiers, types, patients)
    return patients.select(*columns).join(ids, "patient_id", "left").select(
        *columns, *[c for c, _ in types])


def patients_as_json(patients: DataFrame, key: str = "patient_id") -> DataFrame:
    """Each patient row as one JSON object named by the table's columns.

    Dates are written yyyy-MM-dd; NULL fields are left out of the object.
    """
    return patients.select(key, F.to_json(F.struct(*patients.columns)).alias("json"))
