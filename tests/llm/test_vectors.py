"""Vector operators against brute force, on small tables with odd rows that the tests make up."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardline.llm.centroids import Rotation, cluster_vectors, nearest
from wardline.llm.hard_negatives import mine_hard_negatives, spanning_tree
from wardline.llm.near_vectors import group_near_vectors

SCHEMA = "vec_id long, label int, embedding array<double>, component_id string, cluster string"
NAN, INF = float("nan"), float("inf")


def table(spark, rows):
    """Rows (id, label, vector) with two more columns whose names clash with results."""
    return spark.createDataFrame([(i, label, v, "own", "own") for i, label, v in rows], SCHEMA)


def random_rows(count: int, width: int = 8, seed: int = 1) -> list[tuple]:
    rng = np.random.default_rng(seed)
    return [(i, int(rng.integers(3)), rng.normal(size=width).round(3).tolist()) for i in range(count)]


ODD = [(900, 1, None), (901, None, [1.0] * 8), (902, 1, [1.0] * 7 + [None]), (903, 1, [NAN] + [1.0] * 7),
       (904, 1, [INF] * 8), (905, 1, []), (906, 1, [0.0] * 8), (None, 1, [1.0] * 8), (907, 1, [1e300] * 8)]


def test_clusters_equal_plain_integer_clustering(spark):
    rows = random_rows(300) + [(1000 + i, 0, random_rows(1)[0][2]) for i in range(50)]
    got = {r.vec_id: r for r in cluster_vectors(table(spark, rows + ODD), clusters=7, width=8).collect()}
    kept = rows + [r for r in ODD if r[0] in (901, 906, None)]
    numbers = np.floor(256 * np.array([r[2] for r in kept])).astype(int)
    order = sorted(range(len(kept)), key=lambda i: (kept[i][0] is None, hashlib.sha256(f"2:{kept[i][0]}".encode()).hexdigest()))
    centroids = numbers[order[:7]].copy()
    for turn in range(6):
        distance = ((numbers[:, None] - centroids[None]) ** 2).sum(axis=2)
        cluster = distance.argmin(axis=1)
        for c in set(cluster.tolist()) if turn < 5 else ():
            centroids[c] = numbers[cluster == c].sum(axis=0) // (cluster == c).sum()
    assert len(got) == len(kept)
    for (vec_id, _, _), c, d in zip(kept, cluster.tolist(), distance.min(axis=1).tolist()):
        row = got[vec_id]
        assert (row.cluster, row.distance) == (c, d)
        assert row.cluster_inertia == distance.min(axis=1)[cluster == c].sum()
        assert row.inertia == distance.min(axis=1).sum()
        assert row.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest()


def test_equal_distances_go_to_the_smaller_cluster():
    rows, centroids = np.array([[0, 0], [4, 0]]), np.array([[2, 0], [-2, 0], [2, 0]])
    rotation = Rotation.learn(rows.astype(float), 1)
    cluster, distance = nearest(rows, *rotation.apply(rows.astype(float)), centroids, rotation)
    assert cluster.tolist() == [0, 0] and distance.tolist() == [4, 4]


def test_fewer_vectors_than_clusters_and_none(spark):
    assert {r.distance for r in cluster_vectors(table(spark, random_rows(3)), width=8).collect()} == {0}
    assert cluster_vectors(table(spark, ODD[:1]), width=8).count() == 0


def test_spanning_tree_is_a_shortest_one():
    order, parent, length = spanning_tree(np.array([[0], [10], [1], [12], [3]]))
    assert sorted(order.tolist()) == [0, 1, 2, 3, 4]
    assert sum(length) == 12 and all(p < i for i, p in enumerate(parent.tolist()) if i)


def plain_negatives(rows, is_anchor, positives=5, negatives=10):
    kept = [(i, label, np.floor(256 * np.array(v))) for i, label, v in rows]
    out = set()
    for i, label, v in filter(lambda r: is_anchor(r[0]), kept):
        ranked = sorted((-int(v @ other), j, kind) for j, kind, other in kept if j != i)
        for score, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            able = [r for r in ranked if r[2] != label and 30 * -score <= 100 * -r[0] <= 90 * -score]
            out |= {(i, positive, n + 1, j, -score, -s) for n, (s, j, _) in enumerate(able[:negatives])}
    return out


def test_hard_negatives_equal_scoring_every_row(spark, monkeypatch):
    monkeypatch.setattr("wardline.llm.hard_negatives.ROWS", 100)
    monkeypatch.setattr("wardline.llm.hard_negatives.ANCHORS", 7)
    rows = random_rows(300)
    rows += [(i + 1000, (label + 1) % 3, v) for i, label, v in rows[:40]]  # ties across labels
    found = mine_hard_negatives(table(spark, rows + rows[:5] + [r for r in ODD if r[0] not in (905, 906)]),
                                F.col("vec_id") % 10 == 0)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == plain_negatives(rows, lambda i: i % 10 == 0)


def test_no_anchors_give_no_negatives(spark):
    for rows in (ODD[:5], random_rows(20)):
        assert mine_hard_negatives(table(spark, rows), F.col("vec_id") < 0).count() == 0


def plain_groups(ids, rows):
    rows = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    close = rows @ rows.T >= 0.9
    group = np.arange(len(ids))
    while (lower := np.where(close, group, len(ids)).min(axis=1)).tolist() != group.tolist():
        group = lower
    return {i: (int(n) - 1, ids[g]) for i, n, g in zip(ids, close.sum(axis=1), group)}


@pytest.mark.parametrize("block", [2048, 16])
def test_near_vectors_equal_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr("wardline.llm.near_vectors.count_links.__defaults__", (block,))
    rng = np.random.default_rng(3)
    middles = rng.normal(size=(60, 16))
    rows = np.concatenate([middles, middles[:20] + rng.normal(size=(20, 16)) * 0.1,   # pairs
                           middles[0] + rng.normal(size=(70, 16)) * 0.1,                # longer than any first list
                           np.repeat(middles[1:2], 30, axis=0)])                        # equal vectors
    ids = list(range(len(rows)))
    got = group_near_vectors(table(spark, [(i, 0, v.tolist()) for i, v in zip(ids, rows)] + ODD[:-2]))
    got = got.collect()
    odd = [r for r in got if r.vec_id is None or r.vec_id >= 900]
    assert {(r.vec_id, r.n_links, r.component_id, r.kept) for r in odd} >= {
        (i, 0, i, True) for i in (900, 902, 903, 904, 905, 906)}
    want = plain_groups(ids, rows)
    assert {r.vec_id: (r.n_links, r.component_id) for r in got if r not in odd} == want
    assert all(r.kept == (r.vec_id == r.component_id) for r in got if r.vec_id is not None)


def test_near_vectors_of_an_empty_table(spark):
    assert group_near_vectors(table(spark, [])).count() == 0
    assert [tuple(r) for r in group_near_vectors(table(spark, [(None, 1, None)])).collect()] == [(None, 0, None, True)]
