"""Integrity checks that return the rows breaking a table's constraints.

Parquet enforces no key, reference or length rule, so each kind of
constraint is a job that lists its violations:

* :func:`duplicate_keys` -- repeated primary or unique keys (NULLs never collide);
* :func:`orphan_rows` -- non-NULL references with no parent row;
* :func:`column_violations` -- per column counts of broken column rules.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.operators.digests import row_hash
from wardline.session import cut_lineage
from wardline.specs.tables import TableSpec

INT32_MIN, INT32_MAX = -(2 ** 31), 2 ** 31 - 1


def _all_not_null(cols: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def duplicate_keys(df: DataFrame, key: Sequence[str],
                   counts: Mapping[str, Column] | None = None) -> DataFrame:
    """Keys held by two or more rows, with ``rows`` and ``distinct_versions``.

    ``counts`` adds, per key, the number of rows meeting each named condition.
    Versions are told apart by 128 bits of hashes, so that the rows are read once
    and only keys, hashes and counts are shuffled, never whole rows. Both
    aggregates combine before their shuffle, so a hot key lands in no single task.
    """
    key = list(key)
    counts = dict(counts or {})
    live = df.filter(_all_not_null(key))
    versions = (live.groupBy(*key, row_hash(df.columns).alias("_low"), row_hash(df.columns, F.lit(1)).alias("_high"))
                .agg(F.count(F.lit(1)).alias("rows"),
                     *[F.count_if(cond).alias(name) for name, cond in counts.items()]))
    return (versions.groupBy(*key)
            .agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("distinct_versions"),
                 *[F.sum(name).alias(name) for name in counts])
            .filter(F.col("rows") > 1))


def orphan_rows(child: DataFrame, parent: DataFrame, on: str | Sequence[str],
                parent_on: str | Sequence[str] | None = None) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent row.

    Only the parent's key columns are read, each value once, and stored before
    the join: adaptive execution splits a reference held by a third of the
    child rows only when both sides come straight from a shuffle, which an
    aggregate on the join key would prevent. Small keys are broadcast.
    """
    on = [on] if isinstance(on, str) else list(on)
    parent_on = on if parent_on is None else ([parent_on] if isinstance(parent_on, str)
                                              else list(parent_on))
    keys = parent.select(*[F.col(p).alias(c) for p, c in zip(parent_on, on)])
    keys = cut_lineage(keys.distinct())
    return child.filter(_all_not_null(on)).join(keys, on, "left_anti").select(*child.columns)


# ---------------------------------------------------------------- column rules


def missing_required(spec: TableSpec, name: str) -> Column | None:
    try:
        required = spec.column(name).required
    except KeyError:
        return None
    return F.col(name).isNull() if required else None


def over_length(spec: TableSpec, name: str) -> Column | None:
    try:
        limit = spec.column(name).max_length
    except KeyError:
        return None
    return F.char_length(F.col(name)) > limit if limit else None


def outside_int32(df: DataFrame, name: str) -> Column | None:
    if not isinstance(df.schema[name].dataType, T.LongType):
        return None
    c = F.col(name)
    return (c < INT32_MIN) | (c > INT32_MAX)


def column_violations(df: DataFrame, rules: Mapping[str, Mapping[str, Column | None]],
                      measures: Sequence[str]) -> DataFrame:
    """One row per column of ``df`` with a count per measure, from a single pass.

    ``rules[column][measure]`` is a condition true on violating rows; a
    missing or None rule counts 0. All counts come from one aggregate with no
    shuffle beyond its final merge, then become rows.
    """
    aggs, structs = [], []
    for i, name in enumerate(df.columns):
        fields = [F.lit(name).alias("column_name")]
        for j, measure in enumerate(measures):
            cond = rules.get(name, {}).get(measure)
            alias = f"_c{i}_{j}"
            aggs.append((F.count_if(cond) if cond is not None else F.lit(0)).cast("bigint")
                        .alias(alias))
            fields.append(F.col(alias).alias(measure))
        structs.append(F.struct(*fields))
    one_row = df.agg(*aggs)
    return one_row.select(F.inline(F.array(*structs)))


def spec_rules(df: DataFrame, spec: TableSpec, int_range: bool = False
               ) -> dict[str, dict[str, Column | None]]:
    """Required, length and (optionally) 32-bit range rules of a layout for ``df``'s columns."""
    rules: dict[str, dict[str, Column | None]] = {}
    for name in df.columns:
        rules[name] = {"nulls_in_required": missing_required(spec, name),
                       "too_long": over_length(spec, name)}
        if int_range:
            rules[name]["out_of_range"] = outside_int32(df, name)
    return rules
