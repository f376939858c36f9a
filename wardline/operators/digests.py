"""Finding rows that differ between two copies of a table without trusting their change stamps.

Rows are dealt into ranges by the hash of their key, and each range gets a digest
that does not depend on the order of its rows. Digests are sums, so they are
combined before the shuffle, and only they are compared. The rows themselves are
read again only for ranges whose digests differ.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANGE = "_range"
_SUMS = ("rows", "low", "high")


def range_of(by: Sequence[str], ranges: int) -> Column:
    """The range that a key falls in; NULL is a key like any other."""
    return F.pmod(F.xxhash64(*by), F.lit(ranges)).cast("int")


def row_hash(columns: Sequence[str], *salt: Column) -> Column:
    """A hash of the columns in which a NULL counts as a value; another ``salt`` gives another hash."""
    return F.xxhash64(*salt, *[part for c in columns for part in (F.col(c), F.col(c).isNull())])


def range_digests(rows: DataFrame, by: Sequence[str], ranges: int) -> DataFrame:
    """``_range`` with its number of rows and two sums over halves of their hashes."""
    value = F.col("_hash")
    return (rows.select(range_of(by, ranges).alias(RANGE), row_hash(rows.columns).alias("_hash"))
            .groupBy(RANGE).agg(F.count(F.lit(1)).alias("rows"),
                                F.sum(value.bitwiseAND(0xFFFFFFFF)).alias("low"),
                                F.sum(F.shiftrightunsigned(value, 32)).alias("high")))


def differing_ranges(left: DataFrame, right: DataFrame) -> DataFrame:
    """The ranges whose digests differ, or that only one side has."""
    signed = left.unionByName(right.select(RANGE, *[(-F.col(c)).alias(c) for c in _SUMS]))
    return (signed.groupBy(RANGE).agg(*[F.sum(c).alias(c) for c in _SUMS])
            .where(" or ".join(f"{c} <> 0" for c in _SUMS)).select(RANGE))


def rows_in(rows: DataFrame, by: Sequence[str], ranges: int, wanted: DataFrame) -> DataFrame:
    """The rows whose key falls in one of the ``wanted`` ranges."""
    return (rows.withColumn(RANGE, range_of(by, ranges)).join(wanted, RANGE, "left_semi")
            .select(*rows.columns))


def row_differences(source: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """``key`` and ``difference`` of every row that is ``missing`` from ``stored``, ``extra`` there, or ``changed``.

    Both sides hold one row per key. Two NULLs are equal.
    """
    columns = [c for c in source.columns if c != key]
    left = source.select(key, F.struct(*columns).alias("_source"))
    right = stored.select(key, F.struct(*columns).alias("_stored"))
    difference = (F.when(F.col("_stored").isNull(), "missing").when(F.col("_source").isNull(), "extra")
                  .when(~F.col("_source").eqNullSafe(F.col("_stored")), "changed"))
    return (left.join(right, key, "full_outer").withColumn("difference", difference)
            .where("difference is not null")
            .select(key, "difference", F.coalesce("_source", "_stored").alias("row")))
