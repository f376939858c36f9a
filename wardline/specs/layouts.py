"""Layouts of staging tables that no source feeds yet, so that they can be created empty.

A table has its key, the patient and every column its reporting mart reads.
"""

from __future__ import annotations

from wardline.specs.marts import STAGING_MARTS, Copy, TextDecode
from wardline.specs.staging_tables import STAGING_KEYS

STAMPS = ("date_created", "date_last_modified")


def _copied_type(name: str) -> str:
    if name in STAMPS:
        return "timestamp_ntz"
    if name.endswith("_id"):
        return "bigint"
    if name == "voided":
        return "int"
    return "date" if name.startswith("date_") or name.endswith("_date") else "string"


def empty_layout(table: str) -> dict[str, str]:
    """Column names of a staging table with their types."""
    columns = {name: _copied_type(name) for name in (*STAGING_KEYS.get(table, ()), "patient_id")}
    for mart in STAGING_MARTS:
        if mart.source == table:
            for c in mart.columns:
                if isinstance(c, Copy):
                    columns.setdefault(c.name, _copied_type(c.name))
                else:
                    columns.setdefault(getattr(c, "column", c.name),
                                       "string" if isinstance(c, TextDecode) else "int")
    for name in (*STAMPS, "voided"):
        columns.setdefault(name, _copied_type(name))
    return columns
