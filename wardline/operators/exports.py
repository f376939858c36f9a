"""Warehouse exports of staging tables, by rule.

An export table carries its staging table's columns, with the few listed
differences: columns added (NULL unless the rows already carry them),
columns dropped and columns retyped. Voided rows are kept, so deletions
reach the warehouse as tombstones. Each export is one ``select``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string

from wardline.specs.staging_tables import ExportChange


def export_extract(staging: DataFrame, change: ExportChange | None = None) -> DataFrame:
    """Staging rows in their export layout, every row kept."""
    change = change or ExportChange()
    present = {c.lower(): c for c in staging.columns}
    dropped = {c.lower() for c in change.dropped}
    retyped = {c.lower(): t for c, t in change.retyped}
    cols = []
    for name in staging.columns:
        key = name.lower()
        if key in dropped:
            continue
        if key in retyped:
            cols.append(F.col(name).try_cast(_parse_datatype_string(retyped[key])).alias(name))
        else:
            cols.append(F.col(name))
    for name, type_ in change.added:
        if name.lower() not in present:
            cols.append(F.lit(None).cast(_parse_datatype_string(type_)).alias(name))
    return staging.select(*cols)


def retype_losses(staging: DataFrame, change: ExportChange) -> DataFrame | None:
    """Per retyped column, the non-NULL staging values its export type cannot hold.

    One aggregate over the staging rows; ``None`` when nothing is retyped.
    Run it before an export whose types narrow, so that no value is lost
    unnoticed.
    """
    present = {c.lower(): c for c in staging.columns}
    checks = [(present[c.lower()], t) for c, t in change.retyped if c.lower() in present]
    if not checks:
        return None
    counts = [F.count_if(F.col(c).isNotNull() &
                         F.col(c).try_cast(_parse_datatype_string(t)).isNull()).alias(c)
              for c, t in checks]
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                           F.col(c).alias("values_lost")) for c, _ in checks]))
    return staging.agg(*counts).select(stacked.alias("s")).select("s.*")
