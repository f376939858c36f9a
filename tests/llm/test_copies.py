"""Near copies, fingerprints and shards against brute force on small made-up rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from wardline.llm import fingerprints, near_copies, shards
from wardline.llm.components import connected_components


def _edited(words, draw, edits):
    words = list(words)
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture()
def crowd():
    """Groups of edited copies made up for the test, among odd rows."""
    draw = random.Random(4)
    bases = [[f"w{draw.randrange(5000)}" for _ in range(90)] for _ in range(4)]
    texts = [_edited(b, draw, draw.randrange(9)) for b in bases for _ in range(25)]
    rows = list(enumerate([*texts, texts[0].upper(), texts[0], "two words", "Two words", None, "", " "]))
    return [*rows, (None, texts[0]), (3, "a row that shares its id"), (3, texts[3])]


def _groups(rows):
    sets = []
    for i, text in rows:
        words = (text or "").lower().split()
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = {i: i for i, _ in rows if i is not None}
    changed = True
    while changed:
        changed = False
        for (i, _), a in zip(rows, sets):
            for (j, _), b in zip(rows, sets):
                if None not in (i, j) and a and b and 100 * len(a & b) >= 75 * len(a | b) and group[j] < group[i]:
                    group[i], changed = group[j], True
    return sorted((str(i), len(s), str(group.get(i))) for (i, _), s in zip(rows, sets))


@pytest.mark.parametrize("block, shingles", [(512, 1 << 21), (4, 1 << 21), (512, 300)])
def test_groups_match_brute_force(docs, crowd, monkeypatch, block, shingles):
    monkeypatch.setattr(near_copies.find_links, "__defaults__", (block,))
    monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", shingles)
    found = near_copies.group_near_copies(docs(crowd).withColumn("size", F.lit(0))).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in found) == _groups(crowd)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_components_of_a_long_chain(docs):
    links = docs([(i + 1, i) for i in range(40)] + [(100, 99), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {99: 99, 100: 99}


def test_empty_tables(docs):
    assert near_copies.group_near_copies(docs([])).count() == 0
    assert fingerprints.compare_versions(docs([]).withColumn("other", F.col("text")), ["other"]).count() == 0


def test_versions_are_compared_by_their_blocks(spark, odd_texts):
    texts = [*odd_texts, *(" ".join(f"w{i * k % 97}" for k in range(200 + i)) for i in range(1, 20))]
    rows = [(i, t, (t or "")[:-9], texts[i - 1], "own") for i, t in enumerate(texts)]
    versions = spark.createDataFrame(rows, "doc_id long, text string, cut string, other string, kept string")
    found = {r.doc_id: r for r in fingerprints.compare_versions(versions, ["cut", "other"]).collect()}
    assert len(found) == len(rows) and all(r.kept == "own" for r in found.values())
    for i, text, cut, other, _ in rows:
        assert (found[i].near_cut == 1) == (found[i].fingerprint == found[i].cut_fingerprint)
        assert found[i].near_other == 1 or (text or "").split() != (other or "").split()
        assert found[i].fingerprint == found[(i + 1) % len(rows)].other_fingerprint
    assert all(0.5 < found[i].near_cut for i in range(len(odd_texts), len(rows)))


def test_likeness_is_exact_whatever_the_table_size():
    import pyarrow as pa
    from wardline.llm.words import texts_of
    a = ["\n".join(f"line {i}" for i in range(n)) for n in (0, 3, 50, 900)]
    b = ["\n".join(f"line {i}" for i in range(n // 2, 2 * n)) for n in (0, 3, 50, 900)]
    one, two = (fingerprints.block_digests(texts_of(pa.array(x))) for x in (a, b))
    sets = [[set(d[s:e].tolist()) for s, e in zip(o, o[1:])] for d, o in (one, two)]
    want = [len(x & y) / len(x | y) if x | y else 1.0 for x, y in zip(*sets)]
    assert fingerprints.likeness(one, two).tolist() == pytest.approx(want)


def test_one_more_shard_takes_rows_only_into_itself(spark):
    keys = spark.range(20_000)
    found = keys.select(shards.draw_shard(F.col("id"), shards.cluster(8)).alias("a"),
                        shards.draw_shard(F.col("id"), shards.cluster(9)).alias("b"))
    assert {r.b for r in found.where("a <> b").distinct().collect()} == {8}
    counts = [r["count"] for r in found.groupBy("a").count().collect()]
    assert len(counts) == 8 and max(counts) < 1.1 * 20_000 / 8


def test_weights_decide_shares_and_slots_have_no_gaps(spark):
    tree = shards.cluster(4, [1, 1, 1, 3])
    rows = spark.range(12_000).select("id", shards.draw_shard(F.col("id"), tree).alias("shard"))
    assert 5_700 < rows.where("shard = 3").count() < 6_300
    numbered = shards.number_within(rows, "shard", "slot", 5).groupBy("shard").agg(
        F.count("slot").alias("n"), F.countDistinct("slot").alias("d"), F.max("slot").alias("top")).collect()
    assert all(r.n == r.d == r.top + 1 for r in numbered)
