"""A stored index of name parts by sound, divided by key, so that a search reads only what it may match.

The index is made from a stored table of name parts and remembers the version it
was made from. A refresh looks up the patients whose names changed since, and
writes only the parts of the index that hold one of their old or new keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.names import key_rows, searched_keys
from wardline.session import cut_lineage
from wardline.sources import divided, store


def index_rows(names: DataFrame) -> DataFrame:
    """Every name part once for each of its sound keys: ``key``, ``patient_id``, ``name_part``, ``name``."""
    return names.join(key_rows(names), "name").select("key", "patient_id", "name_part", "name")


def refresh_index(spark: SparkSession, names: str, index: str) -> None:
    """Bring the ``index`` table up to date with the stored table ``names``, divided by patient."""
    now = store.current_version(spark, names)
    last = divided.division_of(spark, index)
    if last is not None and last["made_from"] == now:
        return
    outgrown = last is not None and (store.read_current(spark, index).count()
                                     > divided.OUTGROWN * divided.PART_ROWS * last["parts"])
    if last is None or outgrown:
        divided.divide(cut_lineage(index_rows(store.read_version(spark, names, now))), index, ["key"], made_from=now)
        return
    changed = cut_lineage(divided.changed_keys(spark, names, last["made_from"]))

    def rows_at(version: int) -> DataFrame:
        parts = divided.parts_of(changed, store.read_division(spark, names, version))
        return cut_lineage(index_rows(store.read_version(spark, names, version, parts)
                                      .join(changed, "patient_id", "left_semi")))

    stale, fresh = rows_at(last["made_from"]), rows_at(now)
    touched = divided.parts_of(stale.select("key").union(fresh.select("key")), last)
    divided.rewrite(spark, index, touched,
                    lambda rows: rows.join(changed, "patient_id", "left_anti").select(*fresh.columns).union(fresh),
                    made_from=now)


def search_index(spark: SparkSession, index: str, names: Sequence[str]) -> DataFrame:
    """What :func:`~wardline.operators.names.search_names` returns, read from the parts of the searched keys alone."""
    wanted = cut_lineage(searched_keys(spark, names))
    found = divided.read_parts(spark, index, divided.parts_of(wanted, divided.division_of(spark, index)))
    return (found.join(F.broadcast(wanted), "key")
            .select("search_name", "patient_id", "name_part", "name").distinct())
