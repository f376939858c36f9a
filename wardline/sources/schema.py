"""Shaping rows to a declared table layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string

from wardline.specs.published import PUBLISHED, PUBLISHED_NAMES
from wardline.specs.tables import TableSpec


def conform_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Give rows the layout's column order and types, in one ``select``.

    Present columns keep their values; a value that does not fit the declared
    type becomes NULL instead of failing the job. Columns the input lacks get
    their declared default, or NULL. Extra input columns are dropped. Text is
    kept whole: length limits are reported by ``column_violations``.
    """
    present = {f.name.lower(): f for f in df.schema.fields}
    cols = []
    for spec_col in spec.columns:
        target = _parse_datatype_string(spec_col.type)
        field = present.get(spec_col.name.lower())
        if field is None:
            cols.append(F.lit(spec_col.default).cast(target).alias(spec_col.name))
        elif field.dataType == target:
            cols.append(F.col(field.name).alias(spec_col.name))
        else:
            cols.append(F.col(field.name).try_cast(target).alias(spec_col.name))
    return df.select(*cols)


def as_published(df: DataFrame, table: str) -> DataFrame:
    """Rows of a staging table with its published columns, in their order; tables without a layout stay as they are."""
    if table not in PUBLISHED:
        return df
    return conform_schema(df.withColumnsRenamed(PUBLISHED_NAMES.get(table, {})), PUBLISHED[table])
