"""The scheduled cycle over one stored staging layer: load, refresh, marts and export.

Every staging table has one name and one place. Rows stamped before the cut-off
are its first load; the others are merged into the same table. Marts and exports
are built from what was stored, again only for keys that changed since they were
last written, so all three layers agree after every run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators import marts as M
from wardline.operators import observations as O
from wardline.operators.exports import export_extract
from wardline.operators.visits import change_stamp
from wardline.plans.refresh import REFRESH_SINCE, entered_keys, refresh_rows, refresh_versions
from wardline.plans.layer import immunization_staging
from wardline.session import warehouse_dir
from wardline.sources import divided, store
from wardline.sources.runlog import logged_run
from wardline.sources.tables import scan_table
from wardline.specs import forms
from wardline.specs import marts as MS
from wardline.specs import staging_tables as ST

# Staging tables that keep the newest version of each source row: source and key.
VERSIONED = {
    "patient_demographics": ("patient_demographics", "patient_id"),
    "patient_program": ("patient_program", "uuid"),
    "drug_event": ("drug_event", "uuid"),
    "laboratory_extract": ("lab_result", "uuid"),
    "patient_hiv_followup": ("followup_visit", "encounter_id"),
}


def _immunizations(obs: DataFrame) -> DataFrame:
    return immunization_staging(O.flatten_forms(obs, [forms.IMMUNIZATION]), [forms.IMMUNIZATION])


# Staging tables derived from observations: form, key and how rows are made from its observations.
DERIVED: dict[str, tuple[str, list[str], Callable[[DataFrame], DataFrame]]] = {
    "patient_triage": ("triage", ["encounter_id"],
                       lambda obs: O.flatten_form(obs, forms.staged(forms.TRIAGE))),
    "adverse_events": ("adverse_events", ["encounter_id", "obs_group_id"],
                       lambda obs: O.flatten_form(obs, forms.staged(forms.ADVERSE_EVENTS))),
    "immunization": ("immunization", ["encounter_id"], _immunizations),
}


def _observations(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Observations that a derived table is made of: those of its form with a whole key."""
    form, key, _ = DERIVED[table]
    known = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
    return scan_table(spark, root, "encounter_obs").where((F.col("form") == form) & known)


def refresh_layer(spark: SparkSession, root: str, folder: str,
                  since: dt.datetime) -> dict[str, tuple[DataFrame, DataFrame | None]]:
    """Load or refresh every staging table below ``folder``.

    Returns each stored table by name and, if it is made of observations, the
    keys that :func:`~wardline.plans.refresh.entered_keys` found for it. Rows
    without a key are left out: nothing could ever replace them.
    """
    def refresh(name: str) -> tuple[str, tuple[DataFrame, DataFrame | None]]:
        table = f"{folder}/{name}"
        if name in VERSIONED:
            source, key = VERSIONED[name]
            rows = scan_table(spark, root, source).where(F.col(key).isNotNull())
            return name, (refresh_versions(spark, rows, table, [key], since), None)
        _, key, derive = DERIVED[name]
        rows = _observations(spark, root, name)
        keys = entered_keys(spark, rows, table, key, since)
        return name, (refresh_rows(spark, rows, table, key, derive, since, keys), keys)

    with ThreadPoolExecutor(max_workers=4) as pool:
        return dict(pool.map(refresh, [*VERSIONED, *DERIVED]))


def staging_to_marts_cycle(spark: SparkSession, root: str, since: dt.datetime = REFRESH_SINCE,
                           warehouse: str | None = None) -> DataFrame:
    """Run the whole cycle and report, per staging table, the rows of each layer.

    ``newest_change`` is the latest stamp among the source rows behind a table.
    Programme enrolments have no mart. Voided rows are in every layer. The run
    is logged, and a rerun gives the same tables.
    """
    warehouse = warehouse or warehouse_dir(spark, root)
    folder = f"{warehouse}/cycle"
    with logged_run(spark, warehouse, "staging_to_marts_cycle"):
        staging = refresh_layer(spark, root, f"{folder}/staging", since)
        builds = [("marts", m.source, lambda rows, m=m: M.build_mart(rows, m))
                  for m in MS.ALL_MARTS if m.source in staging]
        builds += [("export", name, lambda rows, name=name: export_extract(rows, ST.EXPORT_CHANGES.get(name)))
                   for name in staging]

        def pass_on(layer: str, name: str, build: Callable[[DataFrame], DataFrame]) -> None:
            divided.pass_on(spark, f"{folder}/staging/{name}", f"{folder}/{layer}/{name}", build)

        with ThreadPoolExecutor(max_workers=4) as pool:
            list(pool.map(lambda item: pass_on(*item), builds))
        built = {(layer, name) for layer, name, _ in builds}

    def counted(name: str) -> DataFrame:
        stored, keys = staging[name]
        rows = F.count(F.lit(1)).alias("staging_rows")
        if keys is None:
            layers = [stored.agg(rows, F.max(change_stamp()).alias("newest_change"))]
        else:  # entries since the cut-off are the newest there are; without any, all are looked through
            newest = (_observations(spark, root, name).agg(F.max("date_created")) if keys.isEmpty()
                      else keys.agg(F.max("newest")))
            layers = [stored.agg(rows), newest.toDF("newest_change")]
        layers += [store.read_current(spark, f"{folder}/{layer}/{name}").agg(F.count(F.lit(1)).alias(column))
                   for layer, column in (("marts", "mart_rows"), ("export", "export_rows")) if (layer, name) in built]
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), layers).select(
            F.lit(name).alias("table_name"), "*")

    counts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), map(counted, staging))
    return counts.groupBy("table_name").agg(
        *[F.max(c).alias(c) for c in ("staging_rows", "mart_rows", "export_rows", "newest_change")])


STAGING_TO_MARTS_CYCLE_SQL = " UNION ALL ".join(
    [f"""SELECT '{name}' AS table_name, count(DISTINCT {key}) AS staging_rows,
       {'CAST(NULL AS BIGINT)' if name == 'patient_program' else f'count(DISTINCT {key})'} AS mart_rows,
       count(DISTINCT {key}) AS export_rows,
       max(coalesce(date_last_modified, date_created)) AS newest_change
FROM {source} WHERE {key} IS NOT NULL""" for name, (source, key) in VERSIONED.items()]
    + [f"""SELECT '{name}', count(DISTINCT ({', '.join(key)})), count(DISTINCT ({', '.join(key)})),
       count(DISTINCT ({', '.join(key)})), max(date_created)
FROM encounter_obs WHERE form = '{form}' AND {' AND '.join(f'{k} IS NOT NULL' for k in key)}"""
       for name, (form, key, _) in DERIVED.items()])
