"""Hard negatives: for an anchor and a positive, the best-scoring rows of other labels just below it.

A score is the inner product of two vectors in whole numbers. Anchors are dealt
into blocks, and each block is joined up by a shortest spanning tree. Every task
takes one block of anchors and one part of the rows and walks down the tree: a
row's score at an anchor lies within its score at the parent anchor, give or take
the length of the tree's edge times the length of the row's vector. Only rows
whose range of possible scores reaches the wanted window are scored exactly, and
from there their range starts afresh.

The walk is made twice: for the nearest rows of an anchor's own label (its
positives), then for the rows of other labels in the windows these set.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm.vectors import LARGEST, lists, matrix, measurable, whole_numbers
from wardline.session import cut_lineage

POSITIVES = 5
NEGATIVES = 10
#: A negative's score lies between these percentages of the positive's.
WINDOW = (30, 90)
#: Anchors joined up by one tree, and rows they are compared with in one task.
ANCHORS = 1024
ROWS = 32768
#: Rows that a walk keeps score ranges of at a time, for every anchor of the tree.
_CHUNK = 2048


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order in which a shortest spanning tree reaches its points, each one's parent, and the edge lengths.

    Parents are given as places in that order; the first point is its own.
    """
    n = len(points)
    points = points.astype(np.float64)
    order, parent, length = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n)
    gap, via = np.full(n, np.inf), np.zeros(n, np.int64)
    left = np.arange(n)
    for place in range(n):
        at = int(gap[left].argmin())
        point, left = left[at], np.delete(left, at)
        order[place], parent[place], length[place] = point, via[point], gap[point] if place else 0
        distance = np.sqrt(((points[left] - points[point]) ** 2).sum(axis=1))
        closer = left[distance < gap[left]]
        gap[left] = np.minimum(gap[left], distance)
        via[closer] = place
    return order, parent, length


def walk(anchors: np.ndarray, parent: np.ndarray, length: np.ndarray, rows: np.ndarray,
         wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each anchor's place with the rows scored there and their scores.

    ``wanted`` gets the place and the least and greatest score possible for
    each row, and answers which rows to score.
    """
    sizes = np.sqrt((rows.astype(np.float64) ** 2).sum(axis=1))
    low, high = np.empty((2, len(anchors), len(rows)))
    exact = rows.shape[1] * np.abs(rows).max(initial=0) * np.abs(anchors).max(initial=0) < 2 ** 53
    numbers = rows.astype(np.float64) if exact else rows
    for place, anchor in enumerate(anchors):
        if place:
            reach = length[place] * sizes * (1 + 1e-9) + 1e-12 * np.abs(low[parent[place]]) + 1e-3
            low[place], high[place] = low[parent[place]] - reach, high[parent[place]] + reach
            scored = np.flatnonzero(wanted(place, low[place], high[place]))
        else:
            scored = np.arange(len(rows))
        scores = (numbers[scored] @ anchor.astype(numbers.dtype)).astype(np.int64)
        low[place, scored] = high[place, scored] = scores
        yield place, scored, scores


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = POSITIVES,
                        negatives: int = NEGATIVES, window: tuple[int, int] = WINDOW) -> DataFrame:
    """Hard negatives for the anchors among ``rows`` (``vec_id``, ``label``, ``embedding``).

    ``is_anchor`` picks the anchors by ``vec_id`` or ``label``. For every anchor and
    each of its ``positives`` best-scoring other rows of the same label, the
    first ``negatives`` rows of other labels are returned whose score is within
    ``window`` percent of the positive's: ``anchor_id``, ``positive_id``,
    ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``. Equal
    scores are taken by the smaller ``vec_id``.

    Rows take no part if ``vec_id``, ``label`` or the vector is null, or if a
    component is null, not finite, or ``LARGEST`` or more in size. A shorter
    vector counts as ending in zeros. Of rows with the same ``vec_id`` one
    counts, that with the smallest label and vector. An empty table, or one
    without anchors, gives an empty result.
    """
    usable = cut_lineage(
        rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
        .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & measurable("embedding", LARGEST))
        .groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
        .select("vec_id", "row.*"))
    anchors = usable.where(is_anchor)
    n_rows, n_anchors = usable.count(), anchors.count()
    parts, blocks = -(-n_rows // ROWS) or 1, -(-n_anchors // ANCHORS) or 1
    trees = cut_lineage(
        anchors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
        .groupBy("block").applyInArrow(_plant, "block int, place int, parent int, length double, "
                                               "vec_id long, label long, components array<long>"))
    dealt = usable.select(
        F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(parts)).cast("int").alias("part"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "vec_id", "label", "embedding")

    def meet(trees: DataFrame, find: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        spread = trees.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), "*")
        return (spread.groupBy("part", "block").cogroup(dealt.groupBy("part", "block"))
                .applyInArrow(find, schema))

    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    chosen = (meet(trees, _positives(positives), "anchor_id long, vec_id long, score long")
              .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives)
              .groupBy("anchor_id").agg(F.collect_list(F.struct("vec_id", "score")).alias("positives")))
    aimed = cut_lineage(trees.join(chosen, F.col("vec_id") == F.col("anchor_id"), "left").drop("anchor_id"))
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (meet(aimed, _negatives(negatives, window),
                 "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def _plant(table: pa.Table) -> pa.Table:
    table = table.sort_by("vec_id")
    points = whole_numbers(matrix(table["embedding"]))
    order, parent, length = spanning_tree(points)
    table = table.take(order)
    return pa.table({"block": table["block"], "place": np.arange(len(order), dtype=np.int32),
                     "parent": parent.astype(np.int32), "length": length, "vec_id": table["vec_id"],
                     "label": table["label"], "components": lists(points[order])})


def _first(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` greatest scores, equal ones by the smaller id."""
    able = np.arange(len(scores))
    if len(scores) > count:
        able = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
    return able[np.lexsort((ids[able], -scores[able]))[:count]]


def _met(tree: pa.Table, rows: pa.Table) -> Iterator[tuple[np.ndarray, ...]]:
    """The tree's anchors with one slice of the rows after another."""
    anchors = matrix(tree["components"]).astype(np.int64)
    for first in range(0, rows.num_rows if tree.num_rows else 0, _CHUNK):
        part = rows.slice(first, _CHUNK)
        numbers = whole_numbers(matrix(part["embedding"], anchors.shape[1]))
        anchors = np.pad(anchors, ((0, 0), (0, numbers.shape[1] - anchors.shape[1])))
        yield (anchors, tree["parent"].to_numpy(), tree["length"].to_numpy(), numbers,
               part["vec_id"].to_numpy(), part["label"].to_numpy())


def _positives(count: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def find(tree: pa.Table, rows: pa.Table) -> pa.Table:
        tree = tree.sort_by("place")
        names, own = tree["vec_id"].to_numpy(), tree["label"].to_numpy()
        found = [np.empty((3, 0), dtype=np.int64)]
        for anchors, parent, length, numbers, ids, labels in _met(tree, rows):
            def wanted(place: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                alike = (labels == own[place]) & (ids != names[place])
                if alike.sum() > count:  # the least of these scores is reached by ``count`` rows in any case
                    alike &= high >= np.partition(low[alike], -count)[-count]
                return alike

            for place, scored, scores in walk(anchors, parent, length, numbers, wanted):
                alike = (labels[scored] == own[place]) & (ids[scored] != names[place])
                scored, scores = scored[alike], scores[alike]
                best = _first(scores, ids[scored], count)
                found.append(np.stack([np.full(len(best), names[place]), ids[scored[best]], scores[best]]))
        return pa.table(dict(zip(("anchor_id", "vec_id", "score"), np.concatenate(found, axis=1))))
    return find


def _negatives(count: int, window: tuple[int, int]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    least, most = window

    def find(tree: pa.Table, rows: pa.Table) -> pa.Table:
        tree = tree.sort_by("place")
        names, own = tree["vec_id"].to_numpy(), tree["label"].to_numpy()
        aims = [[(p["vec_id"], p["score"]) for p in chosen or [] if least * p["score"] <= most * p["score"]]
                for chosen in tree["positives"].to_pylist()]
        found = [np.empty((5, 0), dtype=np.int64)]
        for anchors, parent, length, numbers, ids, labels in _met(tree, rows):
            def wanted(place: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                if not aims[place]:
                    return np.zeros(len(low), dtype=bool)
                scores = [score for _, score in aims[place]]
                return ((labels != own[place]) & (100 * high >= least * min(scores))
                        & (100 * low <= most * max(scores)))

            for place, scored, scores in walk(anchors, parent, length, numbers, wanted):
                other = labels[scored] != own[place]
                scored, scores = scored[other], scores[other]
                for positive, score in aims[place]:
                    within = np.flatnonzero((100 * scores >= least * score) & (100 * scores <= most * score))
                    best = within[_first(scores[within], ids[scored[within]], count)]
                    found.append(np.stack([
                        np.full(len(best), names[place]), np.full(len(best), positive),
                        ids[scored[best]], np.full(len(best), score), scores[best]]))
        return pa.table(dict(zip(("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"),
                                 np.concatenate(found, axis=1))))
    return find
