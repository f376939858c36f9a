"""Cross-tabs of counts or sums, their margins and axis ordering.

A cross-tab is an aggregate of rows by row dimensions with one output
column per chosen value of a column dimension. It is planned as one
aggregate of conditional counts: partial on every task, then merged, so
the column values must be given up front (as with ``pivot`` given its
values) and no pass is spent discovering them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def crosstab(df: DataFrame, rows: Sequence[str], column: Column | str,
             values: Sequence[tuple[object, str]], measure: Column | None = None,
             where: Column | None = None, total: str | None = "total") -> DataFrame:
    """Counts (or sums of ``measure``) per row group, one column per chosen value.

    ``values`` pairs each column value with its output name; values are
    matched exactly. A group with no row of a value gets 0. ``total``
    covers every row of the group, whatever its column value.
    """
    col = F.col(column) if isinstance(column, str) else column
    src = df.filter(where) if where is not None else df
    weight = measure if measure is not None else F.lit(1)
    aggs = [F.coalesce(F.sum(F.when(col == v, weight)), F.lit(0)).cast("bigint").alias(name)
            for v, name in values]
    if total:
        aggs.append(F.coalesce(F.sum(weight), F.lit(0)).cast("bigint").alias(total))
    return src.groupBy(*rows).agg(*aggs)


def crosstab_totals(df: DataFrame, row: str, column: str, value_name: str = "patients",
                    measure: Column | None = None) -> DataFrame:
    """Cells with row, column and grand totals in long form, from one ``cube``.

    ``level`` tells a total from a NULL value: 'cell', 'row_total' (the
    column dimension summed out), 'col_total' and 'grand_total'.
    """
    agg = F.count(F.lit(1)) if measure is None else F.sum(measure)
    cube = df.cube(row, column).agg(agg.cast("bigint").alias(value_name),
                                    F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, "cell").when(F.col("_gid") == 1, "row_total")
             .when(F.col("_gid") == 2, "col_total").otherwise("grand_total"))
    return cube.select(level.alias("level"), row, column, value_name)


def distinct_totals(df: DataFrame, member: str, row: str, column: str, value_name: str) -> DataFrame:
    """:func:`crosstab_totals` counting each ``member`` once in every cell and once in every total.

    One aggregate gathers the cells that each member is in: a set that is
    merged on every task before the shuffle and is never larger than the
    cross-tab itself. From it the member adds one to each of its cells, rows and
    columns and to the grand total, so nothing has to be counted again.
    """
    cells = df.groupBy(member).agg(F.collect_set(F.struct(row, column)).alias("cells"))
    kinds = {f.name: f.dataType for f in df.select(row, column).schema}

    def marks(level: str, values: Column, part: str | None) -> Column:
        def mark(x: Column) -> Column:
            return F.struct(F.lit(level).alias("level"), *[
                (x[c] if part is None else x if part == c else F.lit(None).cast(kinds[c])).alias(c)
                for c in (row, column)])
        return F.transform(values, mark)

    seen = F.col("cells")
    each = F.concat(marks("cell", seen, None),
                    marks("row_total", F.array_distinct(F.transform(seen, lambda x: x[row])), row),
                    marks("col_total", F.array_distinct(F.transform(seen, lambda x: x[column])), column),
                    marks("grand_total", F.array(F.lit(0)), "grand_total"))
    return (cells.select(F.explode(each).alias("m")).select("m.*")
            .groupBy("level", row, column).agg(F.count(F.lit(1)).alias(value_name)))


def rank_crosstab_axes(df: DataFrame, row: str, column: str) -> DataFrame:
    """Order the values of each axis by their totals, largest first.

    Ties go to the smaller value in binary order, NULL last, so positions are
    unique. The window runs over the distinct values of one axis, which is
    what a reader of the cross-tab sees, after the rows are aggregated.
    """
    rows = df.groupBy(F.col(row).alias("value")).agg(F.count(F.lit(1)).alias("total")) \
        .select(F.lit("row").alias("axis"), "value", "total")
    cols = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("total")) \
        .select(F.lit("col").alias("axis"), "value", "total")
    both = rows.unionByName(cols)
    w = Window.partitionBy("axis").orderBy(F.desc("total"),
                                           F.col("value").asc_nulls_last())
    return both.select("axis", "value", "total", F.row_number().over(w).cast("int").alias("position"))
