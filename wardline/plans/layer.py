"""The staging layer: what each stored staging table is made from, and how it is loaded and kept current.

Tables made from the same sources form a unit. A refresh takes digests of a unit's
source rows by ranges of their key and compares them with those of the refresh
before. Only rows of ranges that differ are read again in full, and what is made of
them replaces those ranges in the stored tables. No change stamp and no clock
decides what is new, so a row that arrives late, or is edited without a new stamp,
is not missed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators import observations as O
from wardline.operators.digests import RANGE, differing_ranges, range_digests, rows_in
from wardline.operators.patients import build_patient_master
from wardline.plans.clinical import viral_load_pairs
from wardline.session import cut_lineage
from wardline.sources import divided, store
from wardline.sources.schema import as_published, conform_schema
from wardline.sources.tables import scan_table
from wardline.specs import forms
from wardline.specs.tables import IDENTIFIER_TYPES, IMMUNIZATION_STAGING, PATIENT_STAGING

# Forms flattened together in one pass over the observations.
LAYER_FORMS = (forms.TRIAGE, forms.HIV_FOLLOWUP, forms.ADVERSE_EVENTS, forms.IMMUNIZATION)


def immunization_staging(flat: DataFrame, specs: Sequence[forms.FormSpec]) -> DataFrame:
    """The immunization staging table from flattened forms: one row per known immunization encounter.

    ``flat`` is :func:`~wardline.operators.observations.flatten_forms` over
    ``specs``, which include the immunization form.
    """
    groups = O.split_form(flat, specs, forms.IMMUNIZATION_VISITS, ungrouped=True)
    groups = groups.where("encounter_id is not null")
    return conform_schema(O.dose_dates_per_encounter(groups, forms.STAGING_VACCINE_SLOTS),
                          IMMUNIZATION_STAGING)


@dataclass(frozen=True)
class Unit:
    """Staging ``tables`` made from the same ``sources``, separately for each value of the column ``by``."""

    by: str
    sources: tuple[str, ...]
    tables: tuple[str, ...]
    derive: Callable[[Mapping[str, DataFrame]], dict[str, DataFrame]]


def _copied(source: str, name: str) -> Unit:
    return Unit("uuid", (source,), (name,), lambda rows: {name: rows[source]})


def _from_observations(rows: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    flat = cut_lineage(O.flatten_forms(rows["encounter_obs"], LAYER_FORMS))
    return {
        "patient_triage": O.split_form(flat, LAYER_FORMS, forms.staged(forms.TRIAGE)),
        "patient_hiv_followup": O.split_form(flat, LAYER_FORMS, forms.staged(forms.HIV_FOLLOWUP)),
        "adverse_events": O.split_form(flat, LAYER_FORMS, forms.staged(forms.ADVERSE_EVENTS)),
        "immunization": immunization_staging(flat, LAYER_FORMS),
    }


def _patients(rows: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    master = build_patient_master(rows["patient_demographics"], rows["patient_identifier"], IDENTIFIER_TYPES,
                                  PATIENT_STAGING.names)
    # The number on the patient's record stands in where no live identifier of that type is known.
    return {"patient_demographics": master.withColumn("national_id_no", F.coalesce("national_id", "national_id_no"))}


UNITS: tuple[Unit, ...] = (
    Unit("encounter_id", ("encounter_obs",),
         ("patient_triage", "patient_hiv_followup", "adverse_events", "immunization"), _from_observations),
    Unit("patient_id", ("patient_demographics", "patient_identifier"), ("patient_demographics",), _patients),
    Unit("patient_id", ("lab_result", "patient_program"), ("viral_load",),
         lambda rows: {"viral_load": viral_load_pairs(rows["lab_result"], rows["patient_program"])}),
    _copied("lab_result", "laboratory_extract"),
    _copied("drug_event", "drug_event"),
    _copied("patient_program", "patient_program"),
)

# Tables of the layer that have a source; the other staging tables are empty.
FED_TABLES: tuple[str, ...] = tuple(name for unit in UNITS for name in unit.tables)


def refresh_unit(spark: SparkSession, root: str, unit: Unit, folder: str, anew: bool = False) -> None:
    """Load or refresh the tables of one unit below ``folder``.

    The digests are stored last, so what a failed run left undone is found again by the next.
    """
    record = f"{folder}/_sources/{unit.tables[0]}"
    sources = {source: scan_table(spark, root, source) for source in unit.sources}
    rows = sum(df.count() for df in sources.values())
    division = divided.division_of(spark, f"{folder}/{unit.tables[0]}")
    anew = (anew or division is None or not store.has_table(spark, record)
            or rows > divided.OUTGROWN * divided.PART_ROWS * division["parts"])
    parts = divided.parts_for(rows) if anew else division["parts"]
    ranges = parts * divided.PART_RANGES
    digests = cut_lineage(
        reduce(DataFrame.unionByName, [range_digests(df, [unit.by], ranges) for df in sources.values()])
        .groupBy(RANGE).agg(*[F.sum(c).alias(c) for c in ("rows", "low", "high")]))
    if anew:
        for table, made in unit.derive(sources).items():
            divided.divide(as_published(made, table), f"{folder}/{table}", [unit.by], parts)
    else:
        changed = cut_lineage(differing_ranges(digests, store.read_current(spark, record)))
        if changed.isEmpty():
            return
        again = {source: rows_in(df, [unit.by], ranges, changed) for source, df in sources.items()}
        for table, made in unit.derive(again).items():
            divided.swap_ranges(spark, f"{folder}/{table}", as_published(made, table), changed)
    store.write_version(digests.coalesce(1), record)


def refresh_layer(spark: SparkSession, root: str, folder: str, anew: bool = False) -> dict[str, DataFrame]:
    """Bring every fed staging table below ``folder`` up to date and return them by name.

    A table that isn't stored yet is loaded; ``anew`` loads them all again. The
    units have no table in common, so their jobs run side by side.
    """
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(lambda unit: refresh_unit(spark, root, unit, folder, anew), UNITS))
    return {name: store.read_current(spark, f"{folder}/{name}") for name in FED_TABLES}
