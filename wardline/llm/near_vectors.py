"""Groups of near-duplicate vectors, found by refining a neighbour graph.

1. Equal vectors become one class and count once from here on.
2. Every class starts with a short list of neighbours: those beside it when the
   classes are sorted by which sides of random planes they lie on.
3. Rounds of neighbour joins refine the lists. All neighbours of a class, in both
   directions, meet in one row and are compared there; each takes home the best of
   the others, and a list keeps its best ones. Neighbours of neighbours soon find
   the true ones. Rounds end when hardly any class finds its first link.
4. Links at the threshold, measured in double precision, join classes into groups.
   A list full of links is too short to hold them all. It is enlarged to the
   whole group, whose members are compared block by block and counted, not stored.
5. An audit compares a sample with all vectors. If too many of its links are
   missing, the search goes on with longer lists and new starting neighbours.

The lists are searched with vectors rounded to bytes, which are a quarter of the size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.llm.components import connected_components
from wardline.llm.vectors import matrix, measurable
from wardline.session import cut_lineage
from wardline.sources.tables import scan_table

THRESHOLD = 0.9
#: Length of the neighbour lists in each pass of the search; a later pass runs only if the audit asks for it.
LIST_LENGTHS = (8, 16, 32, 64)
#: Sorted orders that give the starting neighbours.
ORDERS = 4
#: Vectors that the audit compares with all others, and the share of their links it wants found.
AUDITED = 1024
RECALL = 0.97
#: Rounds end when the number of classes with a link grows by less than this share.
SETTLED = 0.01
#: Members of a group compared with as many others in one task.
BLOCK = 2048
#: What rounding to bytes can take from a cosine.
_ROUNDING = 0.02
_UNIT = 127
#: Others that a neighbour takes home from one meeting.
_TAKEN = 4


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; the largest component is taken out first so that squares neither vanish nor overflow."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows ** 2).sum(axis=1, keepdims=True))


def group_near_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per row of ``vectors`` (``vec_id``, ``embedding``) with its group.

    ``n_links`` counts the other vectors whose cosine with it is at least
    ``threshold``, ``component_id`` is the smallest ``vec_id`` reachable over
    such links, and ``kept`` tells whether that is its own.

    Vectors that are null, all zero, or hold a null or non-finite component link
    with nothing, nor do rows without ``vec_id``; they are kept. A shorter vector
    counts as ending in zeros. Repeated rows are vectors of their own and link
    with each other. An empty table gives an empty result.
    """
    able = (F.col("vec_id").isNotNull() & measurable("embedding")
            & F.coalesce(F.exists("embedding", lambda x: x != 0), F.lit(False)))
    rows = cut_lineage(vectors.select(F.col("vec_id").cast("long"), "embedding").select(
        "vec_id", *[F.when(able, F.xxhash64(F.lit(i), "embedding")).alias(f"hash{i}") for i in (1, 2)],
        F.when(able, F.col("embedding")).alias("embedding")))
    classes = (rows.where("embedding is not null").groupBy("hash1", "hash2")
               .agg(F.first("embedding").alias("embedding"), F.min("vec_id").alias("first_id"),
                    F.count(F.lit(1)).alias("copies")))
    classes = cut_lineage(classes.withColumn("id", F.monotonically_increasing_id()))
    groups = _search(classes, threshold)

    linked = cut_lineage(classes.join(groups, F.col("id") == F.col("node")).drop("node"))
    links = count_links(linked, threshold)
    named = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = cut_lineage(linked.select("id", "component").join(cut_lineage(named), "component").join(links, "id")
                        .select("id", "component_id", "n_links"))
    facts = cut_lineage(classes.drop("embedding").join(found, "id", "left").select(
        "hash1", "hash2", F.coalesce("component_id", "first_id").alias("component_id"),
        F.coalesce("n_links", F.col("copies") - 1).alias("n_links")))
    group = F.coalesce("component_id", "vec_id")
    return rows.drop("embedding").join(facts, ["hash1", "hash2"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), group.alias("component_id"),
        F.coalesce(F.col("vec_id") == group, F.lit(True)).alias("kept"))


def _search(classes: DataFrame, threshold: float) -> DataFrame:
    """``node`` and ``component`` of every class that has links."""
    count, width = classes.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    likely = threshold - _ROUNDING
    lists, links = None, []
    for turn, length in enumerate(LIST_LENGTHS):
        rough = cut_lineage(classes.select("id", "embedding").mapInArrow(
            _sketch(width or 1, count, seed=turn), "id long, rough binary, places array<double>"))
        near = start_lists(rough)
        linked = -1
        while True:
            lists = cut_lineage(refine(near, rough.select("id", "rough"), lists, length))
            near = lists.select("a", "b")
            links.append(lists.where(F.col("likeness") >= likely).select(
                F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))
            before, linked = linked, lists.where(F.col("likeness") >= likely).select("a").distinct().count()
            if linked <= before * (1 + SETTLED):
                break
        groups = cut_lineage(connected_components(_measured(reduce(DataFrame.unionByName, links).distinct(),
                                                            classes, threshold)))
        if audit(classes, groups, threshold) >= RECALL:
            break
    return groups


def _sketch(width: int, count: int, seed: int):
    """Each vector rounded to bytes, and its place in every sorted order.

    A place is the number of the order, then one bit for each plane that the
    vector is above, then how far it lies along one more direction.
    """
    planes = max(1, int(np.log2(max(count, 16) / 8)))
    directions = np.random.default_rng(seed).normal(size=(width, ORDERS, planes + 1))
    directions /= np.sqrt((directions ** 2).sum(axis=0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = unit(matrix(batch.column("embedding"), width))
            along = np.einsum("nw,wop->nop", rows, directions)
            sides = (along[:, :, :planes] > 0) @ (2.0 ** np.arange(planes))
            places = np.arange(ORDERS) * 2.0 ** planes + sides + (along[:, :, planes] + 1) / 2.001
            yield pa.record_batch({
                "id": batch.column("id"), "rough": _binary(np.rint(rows * _UNIT).astype(np.int8)),
                "places": pa.ListArray.from_arrays(
                    np.arange(len(rows) + 1, dtype=np.int32) * ORDERS, places.ravel())})
    return run


def _binary(rows: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(rows), [
        None, pa.py_buffer(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]),
        pa.py_buffer(np.ascontiguousarray(rows))])


def start_lists(rough: DataFrame) -> DataFrame:
    """Links (``a``, ``b``), both ways, of classes that stand side by side in one of the orders."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.empty(0, dtype=np.int64)
        for batch in batches:
            ids = np.append(last, batch.column("id").to_numpy())
            last = ids[-1:]
            yield pa.record_batch({"a": np.append(ids[:-1], ids[1:]), "b": np.append(ids[1:], ids[:-1])})

    placed = rough.select("id", F.explode("places").alias("place"))
    return (placed.repartitionByRange("place").sortWithinPartitions("place")
            .mapInArrow(run, "a long, b long").where("a <> b").distinct())


def refine(near: DataFrame, rough: DataFrame, lists: DataFrame | None, length: int) -> DataFrame:
    """One round: lists (``a``, ``b``, ``likeness``) of the best ``length`` neighbours after all ``near`` ones met.

    Besides the neighbours in its list, up to ``length`` classes that have it in
    theirs come to a class's meeting, drawn by hash, so a class that very many
    count as a neighbour gets no long row.
    """
    drawn = F.pmod(F.xxhash64("a", "b"), F.lit(length))
    back = near.groupBy(F.col("b").alias("host"), drawn.alias("seat")).agg(F.min("a").alias("id"))
    guests = (near.select(F.col("a").alias("host"), F.col("b").alias("id"))
              .unionByName(back.select("host", "id"))
              .unionByName(rough.select(F.col("id").alias("host"), "id")))
    meetings = (guests.join(rough, "id").groupBy("host")
                .agg(F.collect_list("id").alias("ids"), F.collect_list("rough").alias("roughs")))
    found = meetings.select("ids", "roughs").mapInArrow(_meet, "a long, b long, likeness float")
    if lists is not None:
        found = found.unionByName(lists)
    best = Window.partitionBy("a").orderBy(F.desc("likeness"), "b")
    return (found.withColumn("rank", F.dense_rank().over(best)).where(F.col("rank") <= length)
            .select("a", "b", "likeness").dropDuplicates(["a", "b"]))


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, 1024):
            part = batch.slice(first, 1024)
            sizes = part.column("ids").value_lengths().to_numpy()
            seats = np.arange(sizes.max()) < sizes[:, None]
            ids = np.full(seats.shape, -1)
            ids[seats] = part.column("ids").flatten().to_numpy()
            flat = part.column("roughs").flatten()
            rows = np.frombuffer(b"".join(flat.to_pylist()), dtype=np.int8).reshape(len(flat), -1)
            guests = np.zeros((*seats.shape, rows.shape[1]), dtype=np.float32)
            guests[seats] = rows
            likeness = guests @ guests.transpose(0, 2, 1) / np.float32(_UNIT ** 2)
            likeness[(ids[:, :, None] == ids[:, None, :]) | ~seats[:, :, None] | ~seats[:, None, :]] = -2
            taken = min(_TAKEN, seats.shape[1])
            best = np.argpartition(-likeness, taken - 1, axis=2)[:, :, :taken]
            value = np.take_along_axis(likeness, best, axis=2)
            other = np.take_along_axis(np.broadcast_to(ids[:, None, :], likeness.shape), best, axis=2)
            real = value > -2
            yield pa.record_batch({"a": np.broadcast_to(ids[:, :, None], best.shape)[real],
                                   "b": other[real], "likeness": value[real]})


def _measured(links: DataFrame, classes: DataFrame, threshold: float) -> DataFrame:
    """The ``links`` whose cosine in double precision reaches the threshold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                left = matrix(batch.column("left"))
                right = matrix(batch.column("right"), left.shape[1])
                left = np.pad(left, ((0, 0), (0, right.shape[1] - left.shape[1])))
                close = (unit(left) * unit(right)).sum(axis=1) >= threshold
                yield batch.select(["a", "b"]).filter(pa.array(close))

    left = classes.select(F.col("id").alias("a"), F.col("embedding").alias("left"))
    right = classes.select(F.col("id").alias("b"), F.col("embedding").alias("right"))
    return links.join(left, "a").join(right, "b").mapInArrow(run, "a long, b long")


def audit(classes: DataFrame, groups: DataFrame, threshold: float, sample: int = AUDITED) -> float:
    """Share of the links of ``sample`` vectors, averaged over those that have any, that lie within a group."""
    placed = classes.join(groups, F.col("id") == F.col("node"), "left").select(
        "id", "embedding", F.coalesce("component", "id").alias("component"))
    drawn = placed.orderBy(F.xxhash64("id"), "id").limit(sample).toArrow()
    if not drawn.num_rows:
        return 1.0
    queries = unit(matrix(drawn["embedding"]))
    names, components = drawn["id"].to_numpy(), drawn["component"].to_numpy()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        there, found = np.zeros((2, len(names)), dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                rows = unit(matrix(batch.column("embedding"), queries.shape[1]))
                close = queries @ rows[:, :queries.shape[1]].T >= threshold
                close &= names[:, None] != batch.column("id").to_numpy()
                there += close.sum(axis=1)
                found += (close & (components[:, None] == batch.column("component").to_numpy())).sum(axis=1)
        some = np.flatnonzero(there)
        yield pa.record_batch({"id": names[some], "there": there[some], "found": found[some]})

    per_query = (placed.mapInArrow(run, "id long, there long, found long")
                 .groupBy("id").agg((F.sum("found") / F.sum("there")).alias("share")))
    return per_query.agg(F.coalesce(F.avg("share"), F.lit(1.0))).first()[0]


def count_links(linked: DataFrame, threshold: float, block: int = BLOCK) -> DataFrame:
    """``id`` and ``n_links`` of the members of all groups, by comparing each group with itself.

    Small groups share tasks; a large one is dealt out as blocks of members,
    every pair of blocks to a task of its own.
    """
    sizes = cut_lineage(linked.groupBy("component").agg(F.count(F.lit(1)).alias("size")))
    tasks = linked.count() // block + 1
    blocks = F.ceil(F.col("size") / block).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    dealt = (linked.join(sizes, "component")
             .select("id", "component", "copies", "embedding", blocks.alias("blocks"), own.alias("own"),
                     F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
             .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other")))
    task = (F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(tasks)))
            .otherwise(F.xxhash64("component", "i", "j")))

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("component", "ascending"), ("i", "ascending"), ("j", "ascending"),
                               ("own", "ascending")])
        keys = np.stack([table[c].to_numpy() for c in ("component", "i", "j")])
        ends = np.append(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1, table.num_rows)
        rows, copies, own = unit(matrix(table["embedding"])), table["copies"].to_numpy(), table["own"].to_numpy()
        count = np.zeros(table.num_rows, dtype=np.int64)
        start = 0
        for end in ends.tolist():
            half = start + int(np.searchsorted(own[start:end], own[start], side="right"))
            if half == end and keys[1, start] == keys[2, start]:
                count[start:end] = (rows[start:end] @ rows[start:end].T >= threshold) @ copies[start:end]
            else:
                close = rows[start:half] @ rows[half:end].T >= threshold
                count[start:half], count[half:end] = close @ copies[half:end], copies[start:half] @ close
            start = end
        return pa.table({"id": table["id"], "links": count})

    return (dealt.withColumn("task", task).groupBy("task").applyInArrow(run, "id long, links long")
            .groupBy("id").agg((F.sum("links") - 1).alias("n_links")))


def grouped_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all vectors of ``embeddings`` under ``root``."""
    return group_near_vectors(scan_table(spark, root, "embeddings", ["vec_id", "embedding"]))
