"""Repair of stored staging tables that no longer agree with their source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators import marts as M
from wardline.operators.digests import RANGE, differing_ranges, range_digests, row_differences, rows_in
from wardline.operators.exports import export_extract
from wardline.session import cut_lineage
from wardline.sources import divided
from wardline.sources.runlog import logged_run
from wardline.sources.schema import as_published
from wardline.specs import marts as MS
from wardline.specs.staging_tables import EXPORT_CHANGES


def repair_drift(spark: SparkSession, source: DataFrame, table: str) -> DataFrame:
    """Make a stored table equal to ``source`` and return the rows that differed.

    Both hold one row per key, the column that the table is divided by. Digests
    by range of the key show where they differ, whatever their change stamps say.
    Only rows of those ranges are read and compared, and only parts that hold a
    differing row are written. Returns the key, ``difference`` (``missing`` from the
    stored table, ``extra`` there, or ``changed``) and the ``row``, as the source
    has it unless it is extra.
    """
    division = divided.division_of(spark, table)
    (key,), ranges = division["by"], division["parts"] * divided.PART_RANGES
    changed = cut_lineage(differing_ranges(range_digests(source, [key], ranges),
                                           divided.stored_digests(spark, table)))
    parts = changed.select(F.pmod(F.col(RANGE), F.lit(division["parts"]))).distinct().collect()
    stored = divided.read_parts(spark, table, [r[0] for r in parts])
    found = cut_lineage(row_differences(rows_in(source, [key], ranges, changed),
                                        rows_in(stored, [key], ranges, changed), key))
    fresh = found.where("difference <> 'extra'").select(key, "row.*")
    divided.swap_keys(spark, table, fresh, found.select(key), [key])
    return found


def repair_laboratory(spark: SparkSession, results: DataFrame, warehouse: str) -> DataFrame:
    """Repair the stored laboratory table and bring its mart and export in line, for the repaired keys only.

    ``results`` are the laboratory rows that the host holds now. Logs the run and
    returns ``uuid``, ``difference`` and ``patient_id`` of every repaired row.
    """
    table = f"{warehouse}/staging/laboratory_extract"
    with logged_run(spark, warehouse, "staging_drift_repair"):
        found = repair_drift(spark, as_published(results, "laboratory_extract"), table)
        pass_on_laboratory(spark, warehouse)
    return found.select("uuid", "difference", F.col("row.patient_id").alias("patient_id"))


def pass_on_laboratory(spark: SparkSession, warehouse: str) -> None:
    """Bring the laboratory mart and export up to date with the stored table."""
    table = f"{warehouse}/staging/laboratory_extract"
    divided.pass_on(spark, table, f"{warehouse}/marts/laboratory_extract",
                    lambda rows: M.build_mart(rows, MS.LABORATORY_EXTRACT_FULL))
    divided.pass_on(spark, table, f"{warehouse}/export/laboratory_extract",
                    lambda rows: export_extract(rows, EXPORT_CHANGES.get("laboratory_extract")))
