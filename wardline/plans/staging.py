"""Staging, mart and export jobs over a folder of clinical tables.

Staging tables are flattened from raw observations or shaped from the
host's tables; marts decode them into readable labels; exports conform
them to the warehouse layout and keep voided rows so that deletions
travel. Jobs that store a table write it as a new version below the
session's warehouse folder and return the stored rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.decode import decode_codes
from wardline.operators import marts as M
from wardline.operators import exports as X
from wardline.operators import observations as O
from wardline.operators import quality as Q
from wardline.operators.corrections import with_right_labels
from wardline.operators.patients import build_patient_master, patients_as_json
from wardline.plans.layer import immunization_staging, refresh_layer
from wardline.session import warehouse_dir
from wardline.sources.runlog import logged_run
from wardline.sources.schema import as_published, conform_schema
from wardline.sources.store import (count_each, has_table, path_exists, read_current, rebuild_table,
                                   row_counts, store_tables, version_path, write_version)
from wardline.sources.tables import scan_table, table_path
from wardline.specs import forms
from wardline.specs import marts as MS
from wardline.specs.layouts import empty_layout
from wardline.specs import staging_tables as ST
from wardline.specs.tables import (FOLLOWUP_STAGING, IDENTIFIER_TYPES, LAB_EXPORT,
                                   PATIENT_MASTER_COLUMNS, TableSpec)


def _obs(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "encounter_obs")


# ---------------------------------------------------------------- flattening


def flatten_triage_obs(spark: SparkSession, root: str) -> DataFrame:
    """Triage observations as one wide row of vital signs per encounter."""
    return O.flatten_form(_obs(spark, root), forms.TRIAGE)


def flatten_followup_obs(spark: SparkSession, root: str) -> DataFrame:
    """HIV follow-up observations as one wide row per encounter."""
    return O.flatten_form(_obs(spark, root), forms.HIV_FOLLOWUP)


def flatten_adverse_event_groups(spark: SparkSession, root: str) -> DataFrame:
    """One row per recorded adverse event (observation group)."""
    return O.flatten_form(_obs(spark, root), forms.ADVERSE_EVENTS)


def flatten_immunization_groups(spark: SparkSession, root: str) -> DataFrame:
    """One row per recorded vaccine dose (observation group)."""
    return O.flatten_form(_obs(spark, root), forms.IMMUNIZATION)


def pivot_vaccine_doses(spark: SparkSession, root: str) -> DataFrame:
    """Immunization card: earliest date of each vaccine and dose per patient."""
    groups = O.flatten_form(_obs(spark, root), forms.IMMUNIZATION)
    return O.pivot_doses(groups, forms.VACCINE_SLOTS)


def live_distinct_obs(spark: SparkSession, root: str) -> DataFrame:
    """Live observations with exact copies kept once."""
    return O.live_distinct(_obs(spark, root), forms.OBS_COLUMNS)


# ---------------------------------------------------------------- marts


def mart_patient_demographics(spark: SparkSession, root: str) -> DataFrame:
    """Readable patient mart: columns copied, the death flag as a label."""
    return M.build_mart(scan_table(spark, root, "patient_demographics"), MS.PATIENT_DEMOGRAPHICS)


def hiv_followup_mart(spark: SparkSession, root: str) -> DataFrame:
    """Readable HIV follow-up mart over the follow-up rows, not yet stored."""
    return M.build_mart(scan_table(spark, root, "followup_visit"), MS.HIV_FOLLOWUP)


def mart_hiv_followup(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Store the readable HIV follow-up mart, replacing the previous one."""
    warehouse = warehouse or warehouse_dir(spark, root)
    return rebuild_table(hiv_followup_mart(spark, root), f"{warehouse}/marts/hiv_followup")


def mart_laboratory_extract(spark: SparkSession, root: str) -> DataFrame:
    """Laboratory mart: a plain projection of the laboratory rows."""
    return M.build_mart(scan_table(spark, root, "lab_result"), MS.LABORATORY_EXTRACT)


def mart_drug_event(spark: SparkSession, root: str) -> DataFrame:
    """Readable regimen-event mart with the stop reason labelled."""
    return M.build_mart(scan_table(spark, root, "drug_event"), MS.DRUG_EVENT)


def triage_mart(spark: SparkSession, root: str) -> DataFrame:
    """Readable triage mart over the flattened triage rows, not yet stored."""
    return M.build_mart(flatten_triage_obs(spark, root), MS.TRIAGE)


def mart_triage(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Store the readable triage mart, replacing the previous one."""
    warehouse = warehouse or warehouse_dir(spark, root)
    return rebuild_table(triage_mart(spark, root), f"{warehouse}/marts/triage")


def mart_hts_test(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Store the readable HIV testing mart over active patients, replacing the previous one."""
    mart = M.build_mart(scan_table(spark, root, "hts_test"), MS.HTS_TEST,
                        scan_table(spark, root, "patient_demographics", ["patient_id", "voided"]))
    return rebuild_table(mart, f"{warehouse or warehouse_dir(spark, root)}/marts/hts_test")


def mart_hiv_enrollment(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Store the readable HIV enrolment mart, replacing the previous one."""
    mart = M.build_mart(scan_table(spark, root, "hiv_enrollment"), MS.HIV_ENROLLMENT)
    return rebuild_table(mart, f"{warehouse or warehouse_dir(spark, root)}/marts/hiv_enrollment")


def corrected_allergy_reactions(spark: SparkSession, root: str) -> DataFrame:
    """Allergy reactions under their right label beside the published one, which is shifted by a place."""
    rows = scan_table(spark, root, "allergy_chronic_illness",
                      ["obs_id", "patient_id", "visit_date", "allergy_reaction", "voided"])
    return rows.where("allergy_reaction is not null").select(
        "obs_id", "patient_id", "visit_date", "allergy_reaction",
        decode_codes("allergy_reaction", MS.CORRECTED_ALLERGY_REACTIONS, None).alias("corrected_label"),
        decode_codes("allergy_reaction", MS.ALLERGY_REACTIONS, None).alias("published_label"), "voided")


def mart_adverse_events(spark: SparkSession, root: str) -> DataFrame:
    """Readable adverse-event mart: cause, event, severity and action as labels."""
    return M.build_mart(flatten_adverse_event_groups(spark, root), MS.ADVERSE_EVENTS_MART)


def keep_active_patient_rows(spark: SparkSession, root: str) -> DataFrame:
    """Laboratory rows whose patient exists and is live."""
    return M.build_mart(scan_table(spark, root, "lab_result"), MS.ACTIVE_PATIENT_LABS,
                        patients=scan_table(spark, root, "patient_demographics",
                                            ["patient_id", "voided"]))


# Staging tables that the sources hold ready made.
GIVEN_STAGING = ("hiv_enrollment", "hts_test", "patient_contact", "allergy_chronic_illness")

# Forms the marts read, flattened together in one pass over the observations.
MART_FORMS = (forms.TRIAGE, forms.ADVERSE_EVENTS, forms.IMMUNIZATION)


def _mart_inputs(spark: SparkSession, root: str, flat: DataFrame) -> dict[str, DataFrame]:
    rows = {
        "patient_demographics": scan_table(spark, root, "patient_demographics"),
        "patient_hiv_followup": scan_table(spark, root, "followup_visit"),
        "laboratory_extract": scan_table(spark, root, "lab_result"),
        "drug_event": scan_table(spark, root, "drug_event"),
        "patient_triage": O.split_form(flat, MART_FORMS, forms.staged(forms.TRIAGE)),
        "adverse_events": O.split_form(flat, MART_FORMS, forms.staged(forms.ADVERSE_EVENTS)),
        "immunization": immunization_staging(flat, MART_FORMS),
        **{name: scan_table(spark, root, name) for name in GIVEN_STAGING},
    }
    return {name: as_published(df, name) for name, df in rows.items()}


def _empty(spark: SparkSession, table: str) -> DataFrame:
    """The staging table without rows, which the planner knows to be empty."""
    columns = [f"cast(null as {kind}) as `{name}`" for name, kind in empty_layout(table).items()]
    return spark.range(1).selectExpr(*columns).where("false")


def _fed(stored: dict[str, str], tables: Iterable[str]) -> dict[str, str]:
    """The stored folders of the given tables, those created empty for want of a source left out."""
    return {name: stored[name] for name in tables}


def _store_marts(spark: SparkSession, marts: dict[str, DataFrame], warehouse: str) -> DataFrame:
    return row_counts(spark, store_tables(marts, f"{warehouse}/marts"), "mart")


def reporting_mart_rebuild(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild every reporting mart and log the run.

    The staging tables are built from the source folder, the observation
    forms in one stored pass; each mart is written as a new version of its
    table, an empty one where nothing feeds its staging table. The result
    lists the fed marts with the row counts of the stored versions.
    """
    warehouse = warehouse or warehouse_dir(spark, root)
    with logged_run(spark, warehouse, "reporting_mart_rebuild"):
        flat_table = f"{warehouse}/staging/_mart_forms"
        flat_version = write_version(O.flatten_forms(_obs(spark, root), MART_FORMS), flat_table)
        flat = spark.read.parquet(version_path(flat_table, flat_version))
        inputs = _mart_inputs(spark, root, flat)
        unfed = {m.source: _empty(spark, m.source) for m in MS.STAGING_MARTS if m.source not in inputs}
        stored = store_tables(M.build_marts(inputs | unfed, MS.STAGING_MARTS), f"{warehouse}/marts")
    return row_counts(spark, _fed(stored, [m.name for m in MS.STAGING_MARTS if m.source in inputs]),
                      "mart")


def marts_from_staging(spark: SparkSession, staging_root: str, warehouse: str,
                       right_labels: bool = False) -> DataFrame:
    """Rebuild every declared mart from a folder of staging tables and log the run.

    ``staging_root`` holds one Parquet dataset per staging table, named by
    the table (``hiv_enrollment.parquet``, ...); marts of absent tables are
    skipped, and published columns that a table lacks are NULL in its mart.
    ``right_labels`` corrects the labels that are published wrong. Returns the
    marts built with their stored row counts.
    """
    specs = [with_right_labels(m) for m in MS.STAGING_MARTS] if right_labels else MS.STAGING_MARTS
    staging = {spec.source: as_published(scan_table(spark, staging_root, spec.source), spec.source)
               for spec in MS.STAGING_MARTS
               if path_exists(spark, table_path(staging_root, spec.source))}
    with logged_run(spark, warehouse, "marts_from_staging"):
        out = _store_marts(spark, M.build_marts(staging, specs), warehouse)
    return out


# ---------------------------------------------------------------- staging and exports


def conform_followup_schema(spark: SparkSession, root: str) -> DataFrame:
    """Follow-up rows in the declared staging layout: order, types and defaults."""
    return conform_schema(scan_table(spark, root, "followup_visit"), FOLLOWUP_STAGING)


def patient_master(spark: SparkSession, root: str,
                   columns: Sequence[str] = PATIENT_MASTER_COLUMNS) -> DataFrame:
    """Patients with one column per identifier type, not yet stored."""
    return build_patient_master(scan_table(spark, root, "patient_demographics"),
                                scan_table(spark, root, "patient_identifier"),
                                IDENTIFIER_TYPES, columns)


def patient_master_rebuild(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Store the patient master, replacing the previous one."""
    warehouse = warehouse or warehouse_dir(spark, root)
    return rebuild_table(patient_master(spark, root), f"{warehouse}/staging/patient_master")


def lab_export_extract(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Store the laboratory rows in the export layout, voided rows kept, replacing the old extract."""
    warehouse = warehouse or warehouse_dir(spark, root)
    extract = conform_schema(scan_table(spark, root, "lab_result"), LAB_EXPORT)
    return rebuild_table(extract, f"{warehouse}/export/laboratory_extract")


def patients_json_export(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Write every patient as one JSON object per line and read the folder back.

    Each task writes its own part file, so no patient list is gathered in one
    place. The result pairs each stored object with its patient id.
    """
    warehouse = warehouse or warehouse_dir(spark, root)
    table = f"{warehouse}/export/patients_json"
    objects = patients_as_json(scan_table(spark, root, "patient_demographics"))
    version = write_version(objects.select(F.col("json").alias("value")), table, fmt="text")
    lines = spark.read.text(version_path(table, version))
    return lines.select(F.get_json_object("value", "$.patient_id").cast("bigint").alias("patient_id"),
                        F.col("value").alias("json"))


def staging_first_load(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """First full load of the typed staging tables from observations, persons and programmes.

    Writes every table anew, empty where nothing feeds it, and logs the run;
    returns the fed tables with the rows stored in each.
    """
    warehouse = warehouse or warehouse_dir(spark, root)
    with logged_run(spark, warehouse, "staging_first_load"):
        loaded = refresh_layer(spark, root, f"{warehouse}/staging", anew=True)
        store_tables({name: _empty(spark, name) for name in ST.STAGING_KEYS if name not in loaded},
                     f"{warehouse}/staging")
    return count_each(loaded, "staging_table")


# Staging tables that the sources hold under another name.
STAGED_AS = {"followup_visit": "patient_hiv_followup", "lab_result": "laboratory_extract"}

# Sources of the warehouse export.
EXPORT_SOURCES = ("patient_demographics", "patient_program", "drug_event", *STAGED_AS, *GIVEN_STAGING)


def export_given_tables(spark: SparkSession, root: str, warehouse: str) -> dict[str, str]:
    """Write the export of every staging table under ``root``; return each one's stored folder."""
    def export(name: str, rows: DataFrame) -> DataFrame:
        return X.export_extract(as_published(rows, name), ST.EXPORT_CHANGES.get(name))

    return store_tables({name: export(name, scan_table(spark, root, source)) for source, name in
                         ((s, STAGED_AS.get(s, s)) for s in EXPORT_SOURCES)}, f"{warehouse}/export")


def warehouse_export_rebuild(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild all warehouse export tables from staging, voided rows kept, and log the run.

    Tables whose staging table nothing feeds are written empty. Returns the
    fed tables with their rows and how many of them are voided.
    """
    warehouse = warehouse or warehouse_dir(spark, root)
    with logged_run(spark, warehouse, "warehouse_export_rebuild"):
        stored = export_given_tables(spark, root, warehouse)
        store_tables({ST.export_name(name): X.export_extract(_empty(spark, name),
                                                             ST.EXPORT_CHANGES.get(name))
                      for name in ST.exported_tables() if name not in stored}, f"{warehouse}/export")
    return reduce(DataFrame.unionByName, [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"),
                                     F.count_if(F.col("voided") == 1).alias("voided_rows"))
        .select(F.lit(name).alias("export_table"), "rows", "voided_rows")
        for name, path in stored.items()])


def exported_rows(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Export the staging tables under ``root`` and list every exported row by table and key.

    ``row_key`` is the row's key as text, to compare what the warehouse
    received with what the facility holds; repeated and voided rows are all there.
    """
    warehouse = warehouse or warehouse_dir(spark, root)
    with logged_run(spark, warehouse, "exported_rows"):
        stored = export_given_tables(spark, root, warehouse)
    return reduce(DataFrame.unionByName, [
        spark.read.parquet(path).select(
            F.lit(name).alias("export_table"),
            F.col((*ST.STAGING_KEYS[name], "uuid")[0]).cast("string").alias("row_key"),
            "patient_id", "voided")
        for name, path in stored.items()])


def _staging_folder(spark: SparkSession, staging_root: str) -> dict[str, DataFrame]:
    """The staging tables present under ``staging_root``, by name."""
    return {name: scan_table(spark, staging_root, name) for name in ST.STAGING_KEYS
            if path_exists(spark, table_path(staging_root, name))}


def export_from_staging(spark: SparkSession, staging_root: str, warehouse: str) -> DataFrame:
    """Rebuild the warehouse export of every staging table under ``staging_root``.

    Each export keeps every staging row, voided ones included, with the
    table's listed export differences applied; tables with no export are
    skipped. Logs the run and returns the export tables with their stored
    row counts.
    """
    with logged_run(spark, warehouse, "export_from_staging"):
        exports = {ST.export_name(name): X.export_extract(df, ST.EXPORT_CHANGES.get(name))
                   for name, df in _staging_folder(spark, staging_root).items()
                   if name not in ST.NOT_EXPORTED}
        stored = store_tables(exports, f"{warehouse}/export")
    return row_counts(spark, stored, "table")


def export_retype_losses(spark: SparkSession, staging_root: str) -> DataFrame:
    """Values each export would lose where its column type narrows, per table and column."""
    parts = []
    for name, df in _staging_folder(spark, staging_root).items():
        change = ST.EXPORT_CHANGES.get(name)
        losses = X.retype_losses(df, change) if change else None
        if losses is not None:
            parts.append(losses.select(F.lit(name).alias("table"), "column_name", "values_lost"))
    if not parts:
        return spark.createDataFrame([], "table string, column_name string, values_lost bigint")
    return reduce(DataFrame.unionByName, parts)


def staging_key_checks(spark: SparkSession, staging_root: str) -> DataFrame:
    """Repeated primary keys in every keyed staging table under ``staging_root``.

    One row per table and repeated key: the table, the key as JSON, the rows
    holding it and how many distinct row versions they are.
    """
    return key_checks(spark, _staging_folder(spark, staging_root))


def key_checks(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated primary keys of the given staging tables, by their declared keys."""
    parts = []
    for name, df in tables.items():
        key = list(ST.STAGING_KEYS.get(name, ()))
        if not key or not all(k in df.columns for k in key):
            continue
        dup = Q.duplicate_keys(df, key)
        parts.append(dup.select(F.lit(name).alias("table"),
                                F.to_json(F.struct(*key)).alias("key"),
                                "rows", "distinct_versions"))
    if not parts:
        return spark.createDataFrame([], "table string, key string, rows bigint, "
                                         "distinct_versions bigint")
    return reduce(DataFrame.unionByName, parts)


def staging_orphan_checks(spark: SparkSession, staging_root: str) -> DataFrame:
    """Rows of every staging table whose patient reference has no patient, counted per table.

    The reference column is ``patient_id``, else ``client_id``; the contact
    table is also checked through ``patient_related_to``. NULL references
    are not orphans. Tables without orphans are left out.
    """
    return orphan_checks(spark, _staging_folder(spark, staging_root))


def orphan_checks(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Orphan patient references of the given staging tables, counted per table and column."""
    patients = tables.get("patient_demographics")
    if patients is None:
        raise ValueError("the staging tables hold no patient_demographics table")
    parent = patients.select("patient_id")
    parts = []
    for name, df in tables.items():
        if name == "patient_demographics":
            continue
        refs = [c for c in ST.PATIENT_REFERENCES if c in df.columns][:1]
        refs += [c for c in ST.EXTRA_PATIENT_REFERENCES.get(name, ()) if c in df.columns]
        for ref in refs:
            orphans = Q.orphan_rows(df.select(ref), parent, ref, "patient_id")
            parts.append(orphans.agg(F.count(F.lit(1)).alias("rows"))
                         .select(F.lit(name).alias("table"), F.lit(ref).alias("reference"),
                                 "rows"))
    if not parts:
        return spark.createDataFrame([], "table string, reference string, rows bigint")
    return reduce(DataFrame.unionByName, parts).filter(F.col("rows") > 0)


def stored_staging(spark: SparkSession, warehouse: str) -> dict[str, DataFrame]:
    """The current version of every staging table stored below ``warehouse``, by name."""
    return {name: read_current(spark, f"{warehouse}/staging/{name}") for name in ST.STAGING_KEYS
            if has_table(spark, f"{warehouse}/staging/{name}")}


# Loaded tables whose keys and patients are checked after the load.
CHECKED = ("patient_demographics", "patient_triage", "patient_hiv_followup", "adverse_events",
           "immunization", "laboratory_extract", "drug_event", "patient_program")


def staging_integrity_report(spark: SparkSession, root: str,
                             warehouse: str | None = None) -> DataFrame:
    """Load the staging tables from the sources, then report their key and reference breaks.

    Staging tables in a database reject repeated keys and dangling patient
    references on insert; stored as Parquet they do not, so after the load
    each table gets one row: its stored rows, how many key values repeat and
    how many rows hold them, and how many rows point at no patient.
    """
    warehouse = warehouse or warehouse_dir(spark, root)
    staging_first_load(spark, root, warehouse)
    tables = {name: df for name, df in stored_staging(spark, warehouse).items() if name in CHECKED}
    sizes = reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
        for name, df in tables.items()])
    keys = key_checks(spark, tables).groupBy("table").agg(
        F.count(F.lit(1)).alias("repeated_keys"), F.sum("rows").alias("rows_on_repeated_keys"))
    orphans = orphan_checks(spark, tables).groupBy("table").agg(
        F.sum("rows").alias("orphan_rows"))
    report = sizes.join(keys, "table", "left").join(orphans, "table", "left")
    zero = F.lit(0).cast("bigint")
    return report.select("table", "rows",
                         F.coalesce("repeated_keys", zero).alias("repeated_keys"),
                         F.coalesce("rows_on_repeated_keys", zero).alias("rows_on_repeated_keys"),
                         F.coalesce("orphan_rows", zero).alias("orphan_rows"))


# ---------------------------------------------------------------- the same jobs in SQL


def _flatten_sql(spec: forms.FormSpec) -> str:
    keys = ["encounter_id", "obs_group_id"] if spec.grouped else ["encounter_id"]
    k = ", ".join(keys)
    grouped = " AND obs_group_id IS NOT NULL" if spec.grouped else ""
    concepts = ", ".join(str(a.concept) for a in spec.answers)
    header = {"patient_id": "h.patient_id", "location_id": "h.location_id",
              "visit_date": "CAST(h.encounter_datetime AS DATE) AS visit_date"}

    def value(a: forms.Answer) -> str:
        if a.convert == "date":
            return f"CAST({a.field} AS DATE)"
        if a.convert == "int":
            return f"TRY_CAST(trunc({a.field}) AS INTEGER)"
        return a.field

    pivot = ", ".join(f"max(CASE WHEN concept_id = {a.concept} THEN {value(a)} END) AS {a.column}"
                      for a in spec.answers)
    join = " AND ".join(f"p.{x} IS NOT DISTINCT FROM h.{x}" for x in keys)
    return f"""
WITH f AS (SELECT * FROM encounter_obs WHERE form = '{spec.form}'{grouped}),
h AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {k} ORDER BY obs_id DESC) AS rn
                     FROM f) x WHERE rn = 1),
a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {k}, concept_id
                     ORDER BY obs_datetime DESC, date_created DESC, obs_id DESC) AS rn
                     FROM f WHERE voided = 0 AND concept_id IN ({concepts})) y WHERE rn = 1),
p AS (SELECT {k}, {pivot} FROM a GROUP BY {k})
SELECT {', '.join('h.' + x for x in keys)}, {', '.join(header[x] for x in spec.header)},
       {', '.join('p.' + a.column for a in spec.answers)}
FROM h LEFT JOIN p ON {join}
"""


FLATTEN_TRIAGE_OBS_SQL = _flatten_sql(forms.TRIAGE)
FLATTEN_FOLLOWUP_OBS_SQL = _flatten_sql(forms.HIV_FOLLOWUP)
FLATTEN_ADVERSE_EVENT_GROUPS_SQL = _flatten_sql(forms.ADVERSE_EVENTS)
FLATTEN_IMMUNIZATION_GROUPS_SQL = _flatten_sql(forms.IMMUNIZATION)


def _pivot_sql() -> str:
    def slot(v: int, d: int | None) -> str:
        return f"vaccine = {v}" + ("" if d is None else f" AND dose_number = {d}")
    any_slot = " OR ".join(f"({slot(v, d)})" for _, v, d in forms.VACCINE_SLOTS)
    cols = ", ".join(f"min(CASE WHEN {slot(v, d)} THEN date_given END) AS {n}"
                     for n, v, d in forms.VACCINE_SLOTS)
    return f"""
SELECT patient_id, {cols} FROM ({FLATTEN_IMMUNIZATION_GROUPS_SQL}) g
WHERE vaccine IS NOT NULL AND dose_number IS NOT NULL AND date_given IS NOT NULL AND ({any_slot})
GROUP BY patient_id
"""


PIVOT_VACCINE_DOSES_SQL = _pivot_sql()

LIVE_DISTINCT_OBS_SQL = (f"SELECT DISTINCT {', '.join(forms.OBS_COLUMNS)} FROM encounter_obs "
                         "WHERE voided = 0")

_LEADING_NUMBER = r"^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)"


def _sql_literal(v: object) -> str:
    if v is None:
        return "CAST(NULL AS VARCHAR)"
    return "'" + str(v).replace("'", "''") + "'"


def _mart_column_sql(c: MS.MartColumn) -> str:
    if isinstance(c, MS.Copy):
        return c.name
    if isinstance(c, MS.Flag):
        return f"CASE WHEN {c.name} = {c.value} THEN {_sql_literal(c.yes)} ELSE {_sql_literal(c.no)} END AS {c.name}"
    if isinstance(c, MS.Groups):
        whens = " ".join(f"WHEN {c.name} IN ({', '.join(map(str, codes))}) THEN {_sql_literal(label)}"
                         for codes, label in c.groups)
        return f"CASE {whens} ELSE {_sql_literal(c.default)} END AS {c.name}"
    if isinstance(c, MS.TextDecode):
        number = (f"coalesce(TRY_CAST(nullif(regexp_extract({c.column}, '{_LEADING_NUMBER}', 1), '') "
                  f"AS DOUBLE), 0)")
        whens = " ".join(f"WHEN {number} = {code} THEN {_sql_literal(label)}"
                         for code, label in c.pairs)
        return f"CASE {whens} ELSE {_sql_literal(c.default)} END AS {c.name}"
    whens = " ".join(f"WHEN {c.column} = {code} THEN {_sql_literal(label)}" for code, label in c.pairs)
    return f"CASE {whens} ELSE {_sql_literal(c.default)} END AS {c.name}"


def mart_sql(spec: MS.MartSpec, source_sql: str) -> str:
    """The mart's ``select`` over ``source_sql`` in plain SQL."""
    where = ""
    if spec.copy_all:
        return f"SELECT * FROM ({source_sql}) s" + (
            " WHERE patient_id IN (SELECT patient_id FROM patient_demographics WHERE voided = 0)"
            if spec.live_patients_only else "")
    if spec.live_patients_only:
        where = (" WHERE patient_id IN (SELECT patient_id FROM patient_demographics "
                 "WHERE voided = 0)")
    cols = ",\n  ".join(_mart_column_sql(c) for c in spec.columns)
    return f"SELECT\n  {cols}\nFROM ({source_sql}) s{where}"


MART_PATIENT_DEMOGRAPHICS_SQL = mart_sql(MS.PATIENT_DEMOGRAPHICS, "SELECT * FROM patient_demographics")
MART_HIV_FOLLOWUP_SQL = mart_sql(MS.HIV_FOLLOWUP, "SELECT * FROM followup_visit")
MART_LABORATORY_EXTRACT_SQL = mart_sql(MS.LABORATORY_EXTRACT, "SELECT * FROM lab_result")
MART_DRUG_EVENT_SQL = mart_sql(MS.DRUG_EVENT, "SELECT * FROM drug_event")
MART_HTS_TEST_SQL = mart_sql(MS.HTS_TEST, "SELECT * FROM hts_test")
MART_HIV_ENROLLMENT_SQL = mart_sql(MS.HIV_ENROLLMENT, "SELECT * FROM hiv_enrollment")
MART_TRIAGE_SQL = mart_sql(MS.TRIAGE, FLATTEN_TRIAGE_OBS_SQL)
MART_ADVERSE_EVENTS_SQL = mart_sql(MS.ADVERSE_EVENTS_MART, FLATTEN_ADVERSE_EVENT_GROUPS_SQL)
KEEP_ACTIVE_PATIENT_ROWS_SQL = mart_sql(MS.ACTIVE_PATIENT_LABS, "SELECT * FROM lab_result")

_DUCK_TYPES = {"string": "VARCHAR", "bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE",
               "date": "DATE", "timestamp_ntz": "TIMESTAMP"}


def conform_sql(spec: TableSpec, table: str, present: set[str]) -> str:
    """The layout's ``select`` over ``table`` in plain SQL, given the columns it has."""
    cols = []
    for c in spec.columns:
        t = _DUCK_TYPES[c.type]
        if c.name in present:
            cols.append(f"TRY_CAST({c.name} AS {t}) AS {c.name}")
        else:
            default = "NULL" if c.default is None else repr(c.default)
            cols.append(f"CAST({default} AS {t}) AS {c.name}")
    return f"SELECT {', '.join(cols)} FROM {table}"


_FOLLOWUP_FEED_COLUMNS = {"encounter_id", "uuid", "patient_id", "location_id", "visit_date",
                          "visit_id", "date_created", "date_last_modified", "visit_scheduled",
                          "weight", "height", "who_stage", "nutritional_status", "arv_adherence",
                          "on_ipt", "cough", "prophylaxis_given", "pregnancy_status",
                          "clinical_notes", "next_appointment_date", "next_appointment_reason",
                          "differentiated_care", "voided"}

CONFORM_FOLLOWUP_SCHEMA_SQL = conform_sql(FOLLOWUP_STAGING, "followup_visit", _FOLLOWUP_FEED_COLUMNS)
LAB_EXPORT_EXTRACT_SQL = conform_sql(LAB_EXPORT, "lab_result", set(LAB_EXPORT.names))


def _master_sql() -> str:
    pivots = ", ".join(
        f"max(CASE WHEN t = '{name.strip().lower()}' THEN identifier END) AS {col}"
        for col, name in IDENTIFIER_TYPES)
    cols = ", ".join(f"p.{c}" for c in PATIENT_MASTER_COLUMNS)
    return f"""
WITH i AS (SELECT patient_id, lower(trim(identifier_type)) AS t, identifier,
                  row_number() OVER (PARTITION BY patient_id, lower(trim(identifier_type))
                                     ORDER BY date_created DESC, patient_identifier_id DESC) AS rn
           FROM patient_identifier WHERE voided = 0 AND identifier IS NOT NULL),
w AS (SELECT patient_id, {pivots} FROM i WHERE rn = 1 GROUP BY patient_id)
SELECT {cols}, {', '.join('w.' + c for c, _ in IDENTIFIER_TYPES)}
FROM patient_demographics p LEFT JOIN w ON p.patient_id = w.patient_id
"""


PATIENT_MASTER_REBUILD_SQL = _master_sql()
