"""Assigning rows to shards by weighted hash draws down a tree of regions, racks and shards.

At each level every child draws a number from the hash of the key and its own
name, scaled by its weight, and the smallest draw wins. So a child's share of
the rows is its share of the weight, and no assignment is stored anywhere. When
the weight of one subtree grows, rows only ever move into that subtree: draws
of all others stay as they are. A new region takes rows into itself alone.

All of it is column arithmetic on the key; the text is only measured.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.session import cut_lineage
from wardline.sources.tables import scan_table

SHARDS = 8
SHARDS_PER_RACK = 2
RACKS_PER_REGION = 2


@dataclass(frozen=True)
class Node:
    """A region, rack or shard; only shards (no children) have a number and a weight of their own."""

    name: str
    children: Sequence[Node] = field(default_factory=tuple)
    shard: int = 0
    own_weight: float = 1.0

    @property
    def weight(self) -> float:
        return sum(c.weight for c in self.children) if self.children else self.own_weight


def cluster(shards: int = SHARDS, weights: Sequence[float] | None = None) -> Node:
    """A tree of ``shards`` shards in racks of two and regions of two racks.

    With a multiple of four shards, one more opens a region of its own and so
    takes rows only into itself.
    """
    def group(kind: str, nodes: list[Node], size: int) -> list[Node]:
        return [Node(f"{kind}{i // size}", tuple(nodes[i:i + size]))
                for i in range(0, len(nodes), size)]

    leaves = [Node(f"shard{i}", shard=i, own_weight=weights[i] if weights else 1.0)
              for i in range(shards)]
    racks = group("rack", leaves, SHARDS_PER_RACK)
    return Node("cluster", tuple(group("region", racks, RACKS_PER_REGION)))


def draw_shard(key: Column, tree: Node) -> Column:
    """The shard number that ``key`` is drawn to. Null keys all draw alike."""
    if not tree.children:
        return F.lit(tree.shard)
    if len(tree.children) == 1:
        return draw_shard(key, tree.children[0])
    draws = [_draw(key, child) for child in tree.children]
    best = F.least(*draws)
    found = draw_shard(key, tree.children[-1])
    for child, draw in list(zip(tree.children, draws))[-2::-1]:
        found = F.when(draw == best, draw_shard(key, child)).otherwise(found)
    return found


def _draw(key: Column, child: Node) -> Column:
    """An exponential variate with the child's weight as its rate, from the hash of key and name."""
    if child.weight <= 0:
        return F.lit(float("inf"))
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(child.name)), 11) + 1) / F.lit(2.0 ** 53)
    return -F.ln(uniform) / F.lit(float(child.weight))


def number_within(rows: DataFrame, group: str, name: str, parts: int) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, as column ``name``.

    A group's rows are dealt to ``parts`` parts by the hash of the whole row;
    each part is numbered on its own, from where the parts before it end. So
    no task holds a whole group.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*rows.columns), F.lit(parts)))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_rows"))
              .select(group, "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    within = Window.partitionBy(group, "_part").orderBy(*[c for c in rows.columns if c != group])
    numbered = dealt.withColumn("_row", F.row_number().over(within) - 1)
    return (numbered.join(starts, [group, "_part"])
            .select(*rows.columns, (F.col("_start") + F.col("_row")).alias(name)))


def sharded_documents(spark: SparkSession, root: str, shards: int = SHARDS) -> DataFrame:
    """Put every document under ``root`` into a shard by its ``doc_id``.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text and one more),
    ``text_crc32``, ``law`` (``key``: the id and the number of shards decide),
    ``shard``, ``slot`` (its place there) and ``grown_shard`` (the shard it
    would have with one more). Null texts have no bytes; repeated rows share a
    shard and get slots of their own.
    """
    docs = scan_table(spark, root, "documents", ["doc_id", "text"])
    text = F.coalesce(F.col("text"), F.lit(""))
    drawn = cut_lineage(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        draw_shard(F.col("doc_id"), cluster(shards)).alias("shard"),
        draw_shard(F.col("doc_id"), cluster(shards + 1)).alias("grown_shard")))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return number_within(drawn, "shard", "slot", parts).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
