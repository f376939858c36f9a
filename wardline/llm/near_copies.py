"""Groups of near-duplicate documents: similarity sketches, banding, exact verification.

Two documents are linked if the sets of their five-word shingles have a Jaccard
similarity of at least ``THRESHOLD``; a group is everything reachable over links.

1. Each text becomes a shingle set and a sketch of it. Texts with equal sets are
   one class from here on, so exact copies cost nothing more however many they are.
2. The sketch is cut into bands. Classes that agree in a whole band share a
   bucket; a pair at the threshold misses all bands once in 50,000 times, a more
   similar one far more rarely. Buckets with the same members are taken once.
3. The full sets of a bucket's members are compared in one task, all at once as a
   matrix product, which gives exact intersection sizes. A task returns one link
   per member that joins others, not all pairs. A bucket with many members, or
   with long ones, is dealt out as blocks of members, every pair of blocks to a
   task of its own.
4. Connected components of these links are the groups.

Rows without a ``doc_id`` are never linked. Nor are texts without words (null
ones included). Rows that share a ``doc_id`` count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.components import connected_components
from wardline.llm.shingles import shingle_sets, sketch
from wardline.llm.words import mix, slices
from wardline.session import cut_lineage
from wardline.sources.tables import scan_table

THRESHOLD = 75  # percent
BANDS = 40
BAND_ROWS = 5
#: Members of a bucket compared with as many others in one task, and the shingles that they may have together.
BLOCK = 512
BLOCK_SHINGLES = 1 << 21
#: Columns of the membership matrix multiplied at once.
_COLUMNS = 4096


def describe(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, two hashes of the whole set and one bucket for each band."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, "text"):
                sets, bounds = shingle_sets(texts)
                totals = []
                for seed in (1, 2):
                    total = np.append(np.uint64(0), np.cumsum(mix(sets + np.uint64(seed))))
                    totals.append((total[bounds[1:]] - total[bounds[:-1]]).view(np.int64))
                rows = sketch(sets, bounds, BANDS * BAND_ROWS).reshape(len(texts), BANDS, BAND_ROWS)
                buckets = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
                for i in range(BAND_ROWS):
                    buckets = mix(buckets * np.uint64(31) + rows[:, :, i])
                yield pa.record_batch({
                    "doc_id": part.column(0), "n_shingles": np.diff(bounds),
                    "set1": totals[0], "set2": totals[1],
                    "buckets": pa.ListArray.from_arrays(
                        np.arange(0, buckets.size + 1, BANDS, dtype=np.int32),
                        buckets.ravel().view(np.int64))})

    return docs.mapInArrow(run, "doc_id long, n_shingles long, set1 long, set2 long, buckets array<long>")


def shared_buckets(classes: DataFrame) -> DataFrame:
    """``doc_id`` with each ``bucket`` it shares, its ``size`` and ``shingles``, buckets of equal members once."""
    members = classes.select("doc_id", "n_shingles", F.explode("buckets").alias("bucket"))
    distinct = (members.groupBy("bucket")
                .agg(F.count(F.lit(1)).alias("size"), F.sum("n_shingles").alias("shingles"),
                     F.bit_xor(F.xxhash64("doc_id")).alias("members"))
                .where("size > 1").groupBy("members", "size", "shingles").agg(F.min("bucket").alias("bucket"))
                .select("bucket", "size", "shingles"))
    return members.drop("n_shingles").join(distinct, "bucket")


def full_sets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and its ``shingles``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, "text"):
                sets, bounds = shingle_sets(texts)
                yield pa.record_batch({"doc_id": part.column(0), "shingles": pa.ListArray.from_arrays(
                    bounds.astype(np.int32), sets.view(np.int64))})

    return docs.mapInArrow(run, "doc_id long, shingles array<long>")


def intersections(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Exact size of the intersection of every two sets."""
    n = len(bounds) - 1
    owner = np.repeat(np.arange(n), np.diff(bounds))
    _, column, count = np.unique(sets, return_inverse=True, return_counts=True)
    shared = count > 1  # a shingle in one set alone is in no intersection
    column = (np.cumsum(shared) - 1)[column], shared[column]
    column, owner = column[0][column[1]], owner[column[1]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    total = np.zeros((n, n), dtype=np.float32)  # counts below 2**24 are exact
    for first in range(0, int(shared.sum()), _COLUMNS):
        a, b = np.searchsorted(column, [first, first + _COLUMNS])
        block = np.zeros((n, _COLUMNS), dtype=np.float32)
        block[owner[a:b], column[a:b] - first] = 1
        total += block @ block.T
    return total.astype(np.int64)


def links_within(table: pa.Table, threshold: int = THRESHOLD) -> pa.Table:
    """Links that join the documents of a bucket as all links among them would."""
    lists = table.column("shingles").combine_chunks()
    sets = lists.flatten().to_numpy().view(np.uint64)
    sizes = lists.value_lengths().to_numpy().astype(np.int64)
    common = intersections(sets, np.append(0, np.cumsum(sizes)))
    linked = 100 * common >= threshold * (sizes[:, None] + sizes[None, :] - common)
    ids = table.column("doc_id").to_numpy()
    reached = np.zeros(len(ids), dtype=bool)
    a, b = [], []
    for start in np.argsort(ids, kind="stable").tolist():
        if reached[start]:
            continue
        reached[start] = True
        edge = [start]
        while edge:
            fresh = np.flatnonzero(linked[edge].any(axis=0) & ~reached)
            reached[fresh] = True
            edge = fresh.tolist()
            a += [ids[start]] * len(edge)
            b += ids[fresh].tolist()
    return pa.table({"a": pa.array(a, type=pa.int64()), "b": pa.array(b, type=pa.int64())})


def find_links(docs: DataFrame, classes: DataFrame, block: int = BLOCK) -> DataFrame:
    """Links (``a``, ``b``) that hold the groups of ``classes`` together."""
    members = cut_lineage(shared_buckets(classes))
    blocks = F.ceil(F.greatest(F.col("size") / block, F.col("shingles") / BLOCK_SHINGLES)).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    dealt = (members.select("doc_id", "bucket", own.alias("own"),
                            F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
             .select("doc_id", "bucket", F.least("own", "other").alias("i"),
                     F.greatest("own", "other").alias("j")))
    needed = members.select("doc_id").distinct()
    sets = full_sets(docs.join(needed, "doc_id", "left_semi").select("doc_id", "text"))
    return (dealt.join(sets, "doc_id").groupBy("bucket", "i", "j")
            .applyInArrow(lambda table: links_within(table), "a long, b long"))


def group_near_copies(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with its group.

    ``n_shingles`` is the size of its set, ``component_id`` the smallest
    ``doc_id`` of its group, and ``kept`` whether that is its own.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    described = cut_lineage(describe(docs))
    able = described.where("doc_id is not null and n_shingles > 0")
    classes = cut_lineage(able.groupBy("set1", "set2").agg(
        F.min(F.struct("doc_id", "n_shingles", "buckets")).alias("first")).select("set1", "set2", "first.*"))
    firsts = classes.select("set1", "set2", F.col("doc_id").alias("first_id"))
    placed = able.select("doc_id", "set1", "set2").join(firsts, ["set1", "set2"])
    repeated = (placed.groupBy("doc_id").agg(F.min("first_id").alias("low"), F.max("first_id").alias("high"))
                .where("low < high").select("doc_id"))
    same_id = placed.join(repeated, "doc_id").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    groups = connected_components(find_links(docs, classes).unionByName(same_id))
    found = cut_lineage(firsts.join(groups, F.col("first_id") == F.col("node"), "left").select(
        "set1", "set2", F.coalesce("component", "first_id").alias("component_id")))
    rows = (described.drop("buckets").withColumn("_able", F.expr("doc_id is not null and n_shingles > 0"))
            .join(found, ["set1", "set2"], "left"))
    group = F.when(F.col("_able"), F.col("component_id")).otherwise(F.col("doc_id"))
    return rows.select("doc_id", "n_shingles", group.alias("component_id"),
                       F.coalesce(F.col("doc_id") == group, F.lit(True)).alias("kept"))


def grouped_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents under ``root``."""
    return group_near_copies(scan_table(spark, root, "documents", ["doc_id", "text"]))
