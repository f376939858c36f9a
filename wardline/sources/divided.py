"""Stored tables divided by a hash of their key, so that a change writes only the parts it touches.

A version of a divided table holds new files for the touched parts alone. A small
file beside it, written first, says which version each part was last written in, so
readers put the whole table together from several versions. The version counts
once Spark has committed its files. Until then the old one is read, and files
that a reader may be on are never written over.

:func:`~wardline.sources.store.read_current` reads divided tables like any other.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.digests import RANGE, range_digests, range_of
from wardline.operators.refresh import newest_versions, replace_keys, rows_of_keys
from wardline.session import cut_lineage
from wardline.sources import store

#: Rows that a part has at first, and how often that before the table is divided anew.
PART_ROWS = 1_000_000
OUTGROWN = 4
#: Ranges of a part whose digests are kept apart.
PART_RANGES = 64


def parts_for(rows: int) -> int:
    return rows // PART_ROWS + 1


def division_of(spark: SparkSession, table: str) -> dict | None:
    """How the current version is divided: ``by`` which columns, into how many ``parts``; None if it isn't."""
    version = store.current_version(spark, table)
    return None if version is None else store.read_division(spark, table, version)


def divide(rows: DataFrame, table: str, by: Sequence[str], parts: int | None = None,
           version: int | None = None, made_from: int | None = None) -> int:
    """Write ``rows`` as the whole of a divided table."""
    parts = parts or parts_for(rows.count())
    return _write(rows, table, version, {"by": list(by), "parts": parts, "at": [0] * parts,
                                         "made_from": made_from}, range(parts))


def _write(rows: DataFrame, table: str, version: int | None, division: dict, touched: Sequence[int]) -> int:
    """Write ``rows`` as the new content of the ``touched`` parts."""
    spark = rows.sparkSession
    if version is None:
        version = max(store.list_versions(spark, table, committed=False), default=0) + 1
    at = list(division["at"])
    for part in touched:
        at[part] = version
    store.write_division(spark, table, version, division | {
        "at": at, "schema": rows.schema.jsonValue()})
    placed = rows.withColumn(store.PART, range_of(division["by"], division["parts"]))
    # Rows of a part are brought together, but a part with a hot key is written by several tasks.
    even = spark.sql(f"SELECT /*+ REBALANCE({store.PART}) */ * FROM {{placed}}", placed=placed)
    return store.write_version(even, table, version, partition_by=[store.PART],
                               sort_within=[store.PART, *store.patient_order(rows)])


def read_parts(spark: SparkSession, table: str, parts: Sequence[int], version: int | None = None) -> DataFrame:
    return store.read_version(spark, table, version or store.current_version(spark, table), parts)


def parts_of(keys: DataFrame, division: dict) -> list[int]:
    """Numbers of the parts that ``keys`` fall in: at most as many as the table has."""
    place = range_of(division["by"], division["parts"])
    return sorted(r[0] for r in keys.select(place.alias("part")).distinct().collect())


def rewrite(spark: SparkSession, table: str, touched: Sequence[int],
            change: Callable[[DataFrame], DataFrame], version: int | None = None,
            made_from: int | None = None) -> int:
    """Write what ``change`` makes of the ``touched`` parts' rows; without any, nothing is written."""
    current = store.current_version(spark, table)
    division = store.read_division(spark, table, current)
    if made_from is not None:
        division = division | {"made_from": made_from}
    if not touched and made_from is None:
        return current
    rows = store.read_version(spark, table, current, touched)
    return _write(change(rows).select(*rows.columns), table, version, division, touched)


def swap_keys(spark: SparkSession, table: str, fresh: DataFrame, keys: DataFrame, key: Sequence[str],
              version: int | None = None, made_from: int | None = None) -> int:
    """Replace all rows of ``keys`` by ``fresh``. ``key`` includes the columns the table is divided by."""
    touched = parts_of(keys, division_of(spark, table))
    return rewrite(spark, table, touched,
                   lambda rows: replace_keys(rows, fresh, key, keys), version, made_from)


def swap_ranges(spark: SparkSession, table: str, fresh: DataFrame, ranges: DataFrame) -> int:
    """Replace all rows of the ``ranges`` (as :func:`stored_digests` counts them) by ``fresh``."""
    division = division_of(spark, table)
    by, parts = division["by"], division["parts"]
    touched = ranges.select(F.pmod(F.col(RANGE), F.lit(parts))).distinct().collect()

    def change(rows: DataFrame) -> DataFrame:
        kept = rows.withColumn(RANGE, range_of(by, parts * PART_RANGES)).join(ranges, RANGE, "left_anti")
        return kept.select(*rows.columns).unionByName(fresh.select(*rows.columns))

    return rewrite(spark, table, sorted(r[0] for r in touched), change)


def upsert_newest(spark: SparkSession, table: str, changes: DataFrame, key: Sequence[str],
                  stamp=None, version: int | None = None) -> int:
    """Merge row versions into a table of newest rows; only parts that hold a changed key are read and written."""
    changes = cut_lineage(changes)
    if not store.has_table(spark, table):
        return divide(newest_versions(changes, key, stamp), table, key, version=version)
    keys = changes.select(*key).distinct()
    columns = store.read_current(spark, table).columns

    def merge(rows: DataFrame) -> DataFrame:
        met = rows_of_keys(rows, keys, key).unionByName(changes.select(*columns))
        return replace_keys(rows, newest_versions(met, key, stamp), key, keys)

    return rewrite(spark, table, parts_of(keys, division_of(spark, table)), merge, version)


def stored_digests(spark: SparkSession, table: str) -> DataFrame:
    """Digests of the current rows by range. Parts are read only if they were written since the last call."""
    current = store.current_version(spark, table)
    division = store.read_division(spark, table, current)
    kept, folder = None, f"{table}/_digests"
    known: set[tuple[int, int]] = set()
    written = spark.createDataFrame(list(enumerate(division["at"])), "part int, written int")
    if store.has_table(spark, folder):
        kept = store.read_current(spark, folder).join(written, ["part", "written"], "left_semi")
        known = {(r.part, r.written) for r in kept.select("part", "written").distinct().collect()}
    unread = [part for part, version in enumerate(division["at"]) if (part, version) not in known]
    if unread:
        part = F.pmod(F.col(RANGE), F.lit(division["parts"])).alias("part")
        fresh = range_digests(store.read_version(spark, table, current, unread), division["by"],
                              division["parts"] * PART_RANGES).select("*", part).join(written, "part")
        store.write_version(fresh if kept is None else kept.unionByName(fresh), folder)
    return store.read_current(spark, folder).drop("part", "written")


def changed_keys(spark: SparkSession, table: str, before: int) -> DataFrame:
    """Keys (the columns the table is divided by) whose rows differ between version ``before`` and now.

    Parts that were not written in between are not read.
    """
    now = store.current_version(spark, table)
    old, new = (store.read_division(spark, table, v) for v in (before, now))
    touched = [p for p in range(new["parts"]) if old["parts"] != new["parts"] or old["at"][p] != new["at"][p]]
    # A table divided anew in between is compared as a whole.
    earlier = store.read_version(spark, table, before, touched if old["parts"] == new["parts"] else None)
    later = store.read_version(spark, table, now, touched)
    columns = later.columns
    signed = (later.withColumn("_sign", F.lit(1))
              .unionByName(earlier.withColumn("_sign", F.lit(-1)), allowMissingColumns=True))
    return (signed.groupBy(*columns).agg(F.sum("_sign").alias("_sign")).where("_sign <> 0")
            .select(*new["by"]).distinct())


def pass_on(spark: SparkSession, table: str, derived: str, build: Callable[[DataFrame], DataFrame]) -> int:
    """Bring ``derived``, which ``build`` makes of ``table`` row by row, up to date with it.

    Only the keys that changed since ``derived`` was last written are built
    again. ``build`` keeps the columns that ``table`` is divided by.
    """
    now = store.current_version(spark, table)
    division = store.read_division(spark, table, now)
    last = division_of(spark, derived)
    if last is not None and last["made_from"] == now:
        return store.current_version(spark, derived)
    if last is None or last["parts"] != division["parts"] or last["made_from"] is None:
        return divide(build(store.read_version(spark, table, now)), derived, division["by"],
                      division["parts"], made_from=now)
    keys = cut_lineage(changed_keys(spark, table, last["made_from"]))
    rows = rows_of_keys(read_parts(spark, table, parts_of(keys, division), now), keys, division["by"])
    return swap_keys(spark, derived, build(rows), keys, division["by"], made_from=now)
