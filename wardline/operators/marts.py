"""Building a reporting mart from its layout.

A mart is a single ``select`` of copies and decodes over one staging table:
a narrow transformation with no shuffle, kept in one generated-code stage.
Marts that keep only rows of live patients add one semi-join on the
patient key; the patient side holds one row per patient.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.decode import decode_codes, decode_text_codes, group_codes, label_flag
from wardline.specs.marts import Copy, Decode, Flag, Groups, MartColumn, MartSpec, TextDecode


def mart_column(spec: MartColumn) -> Column:
    if isinstance(spec, Copy):
        return F.col(spec.name)
    if isinstance(spec, Decode):
        return decode_codes(spec.column, spec.pairs, spec.default).alias(spec.name)
    if isinstance(spec, TextDecode):
        return decode_text_codes(spec.column, spec.pairs, spec.default).alias(spec.name)
    if isinstance(spec, Groups):
        return group_codes(spec.name, spec.groups, spec.default).alias(spec.name)
    if isinstance(spec, Flag):
        return label_flag(spec.name, spec.value, spec.yes, spec.no).alias(spec.name)
    raise TypeError(f"unknown mart column {spec!r}")


def project_columns(df: DataFrame,
                    columns: Sequence[str | tuple[str, str]] | None = None) -> DataFrame:
    """Keep, order and rename columns in one ``select``; ``None`` copies them all.

    Each entry is a column name, or a (source, output) pair that renames.
    """
    if columns is None:
        return df.select("*")
    return df.select(*[F.col(c) if isinstance(c, str) else F.col(c[0]).alias(c[1])
                       for c in columns])


def keep_active_patients(df: DataFrame, patients: DataFrame, key: str = "patient_id") -> DataFrame:
    """Rows whose patient exists and is live (``voided = 0``); the row's own voided is not tested."""
    live = patients.filter(F.col("voided") == 0).select(key)
    return df.join(live, key, "left_semi").select(*df.columns)


def build_mart(staging: DataFrame, spec: MartSpec, patients: DataFrame | None = None) -> DataFrame:
    """One ``select`` of the mart's columns over its staging rows."""
    rows = staging
    if spec.live_patients_only:
        if patients is None:
            raise ValueError(f"mart {spec.name} needs the patient table")
        rows = keep_active_patients(rows, patients)
    if spec.copy_all:
        return rows.select("*")
    return rows.select(*[mart_column(c) for c in spec.columns])


def build_marts(staging: Mapping[str, DataFrame], specs: Sequence[MartSpec],
                patients: DataFrame | None = None) -> dict[str, DataFrame]:
    """Every mart of ``specs`` whose staging table is in ``staging``, by mart name.

    ``staging`` maps staging table names (without a prefix) to DataFrames;
    marts of absent tables are left out. ``patients`` defaults to the
    ``patient_demographics`` staging table.
    """
    if patients is None:
        patients = staging.get("patient_demographics")
    return {spec.name: build_mart(staging[spec.source], spec, patients)
            for spec in specs if spec.source in staging}
