"""The row before and the row after in a per-key order, without one task per key.

A window partitioned by patient puts each patient's whole history in one
task, so a patient holding a third of all rows makes one task a third of the
job. Here the leading order column (a day, say) cuts every history into
chunks, and the neighbours are found in four steps:

1. a window over each (key, chunk) gives the neighbour inside the chunk and
   marks the chunk's first and last rows;
2. an aggregate over the edge rows keeps each chunk's first and last rows;
   it runs on the rows as step 1 left them, already partitioned by
   (key, chunk), so it adds no shuffle and reuses step 1's exchange;
3. a window over those summaries, one row per key and chunk, gives each chunk
   the last row of the chunk before it and the first row of the chunk after it;
4. rows on a chunk's edge take their neighbour from step 3.

The result equals ``lag`` and ``lead`` over
``Window.partitionBy(*key).orderBy(chunk, *rest)`` whenever the order is
total (no two rows of a key tie), NULLs ordering first as in Spark's
ascending sort. Only a single chunk of a single key is ever held by one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_neighbours(df: DataFrame, key: Sequence[str], order: Sequence[str], *,
                    previous: Mapping[str, str] | None = None,
                    following: Mapping[str, str] | None = None) -> DataFrame:
    """Add the previous and following rows' values within each key.

    ``order`` lists the ordering columns, ascending; its first column is the
    chunk that splits a key's rows across tasks. Step 3 holds one row per
    chunk of a key in one task, so the chunk should have few values per key:
    a day (a few thousand over the data's span), not a timestamp. ``previous`` and
    ``following`` map a value column to the name of the new column holding
    that value of the row before (``lag``) or after (``lead``).
    """
    previous, following = dict(previous or {}), dict(following or {})
    key, order = list(key), list(order)
    chunk = order[0]
    part = [*key, chunk]
    values = sorted({*previous, *following})

    within = Window.partitionBy(*part).orderBy(*order)
    marker = F.lit(1)
    inner = df.select(
        "*",
        F.lag(marker).over(within).isNull().alias("_edge_first"),
        F.lead(marker).over(within).isNull().alias("_edge_last"),
        *[F.lag(v).over(within).alias(f"_in_prev_{v}") for v in previous],
        *[F.lead(v).over(within).alias(f"_in_next_{v}") for v in following])

    ordering = F.struct(*order)
    row = F.struct(*values)
    edges = inner.filter(F.col("_edge_first") | F.col("_edge_last"))
    summary = edges.groupBy(*part).agg(F.max_by(row, ordering).alias("_last_row"),
                                       F.min_by(row, ordering).alias("_first_row"))
    by_key = Window.partitionBy(*key).orderBy(chunk)
    stitched = summary.select(*[F.col(c).alias(f"_s_{c}") for c in part],
                              F.lag("_last_row").over(by_key).alias("_before"),
                              F.lead("_first_row").over(by_key).alias("_after"))

    cond = reduce(lambda a, b: a & b, [inner[c].eqNullSafe(stitched[f"_s_{c}"]) for c in part])
    joined = inner.join(stitched, cond, "left")
    added = [F.when(F.col("_edge_first"), F.col(f"_before.{v}"))
             .otherwise(F.col(f"_in_prev_{v}")).alias(name) for v, name in previous.items()]
    added += [F.when(F.col("_edge_last"), F.col(f"_after.{v}"))
              .otherwise(F.col(f"_in_next_{v}")).alias(name) for v, name in following.items()]
    return joined.select(*[F.col(c) for c in df.columns], *added)
