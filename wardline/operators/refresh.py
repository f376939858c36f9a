"""Keeping stored tables current from changed rows.

Two kinds of refresh:

* **Versioned rows** (a change feed where every edit is a new row): the
  newest-stamped row per key wins. Upserting a batch of changes into a
  table is the same "newest per key" over the union of both, so applying
  changes in any split or order, or twice, gives the same table.
  Voided rows are ordinary versions and stay as tombstones.
* **Derived rows** (a staging row computed from many source rows, such as
  a flattened form): every key touched by a change is recomputed from all
  its source rows and replaces the stored row; untouched keys are kept.

Keys are matched null-safely, so a NULL key is one key like any other.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.operators.visits import change_stamp, latest_per_key


def newest_versions(rows: DataFrame, key: Sequence[str], stamp: Column | None = None) -> DataFrame:
    """The newest-stamped row per key; equal stamps are settled by the row values.

    Exact repeated rows collapse into one, so they count once.
    """
    stamp = change_stamp() if stamp is None else stamp
    out = latest_per_key(rows, key, [stamp])
    return out.select(*rows.columns)


def upsert_newest(target: DataFrame, changes: DataFrame, key: Sequence[str],
                  stamp: Column | None = None) -> DataFrame:
    """Target with changes applied: per key, the newest-stamped row of either side.

    Only the keys that occur in ``changes`` are merged; the target's other
    rows pass through untouched, so a small batch of changes costs one pass
    over the target, not a shuffle of all of it. The target holds one row
    per key, as every table this writes does.
    """
    changes = changes.select(*target.columns)
    touched = changes.select(*key).distinct()
    merged = newest_versions(rows_of_keys(target, touched, key).unionByName(changes), key, stamp)
    return replace_keys(target, merged, key, touched)


def _null_safe(left: DataFrame, right: DataFrame, key: Sequence[str], how: str) -> DataFrame:
    renamed = right.select(*[F.col(k).alias(f"_k_{k}") for k in key])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"_k_{k}"]) for k in key])
    return left.join(renamed, cond, how)


def rows_of_keys(rows: DataFrame, keys: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows whose key is among ``keys`` (NULL keys included)."""
    return _null_safe(rows, keys, key, "left_semi")


def replace_keys(target: DataFrame, fresh: DataFrame, key: Sequence[str],
                 keys: DataFrame | None = None) -> DataFrame:
    """Target rows of keys not among ``keys`` (by default those in ``fresh``), plus every row of ``fresh``."""
    kept = _null_safe(target, fresh.select(*key).distinct() if keys is None else keys, key, "left_anti")
    return kept.unionByName(fresh.select(*target.columns))


def refresh_derived(target: DataFrame, source: DataFrame, touched: DataFrame, key: Sequence[str],
                    derive: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Recompute the touched keys from all their source rows and swap them into the target."""
    fresh = derive(rows_of_keys(source, touched, key))
    return replace_keys(target, fresh, key, touched)
