"""Removing runs of lines that already stand elsewhere in the corpus.

A run of lines is deleted if it has at least ``MIN_WORDS`` words and the same lines
stand one after another in one earlier place (by ``doc_id``, then line). Lines that
are each found earlier, but not together, stay.

The corpus is read as sequences of line ids. A suffix array of them is built by
prefix doubling: in turn ``j`` every position gets a rank by the ``2**j`` lines
from it on, made of its own rank and that of the position ``2**(j - 1)`` further
on. Positions of equal rank form an interval of the array whose suffixes share
that prefix; the first of them is the original, the others are later copies. Where
an interval is left with one position, its lines occur nowhere else and it is
dropped, so a turn handles only what still repeats. A prefix of another length is
ranked alike, by two overlapping prefixes of the turn before.

Not every length has to be ranked. From each line on, only the shortest run with
``MIN_WORDS`` words counts, and up to each line likewise. Whatever long run is a
copy, those of them that lie inside it are copies too and cover all its lines.

Lines are split at line feeds and compared exactly. Null texts and texts without
long repeated runs stay as they are. Documents that were copies from the first
line to the last become empty but stay. Rows that share ``doc_id`` and text count
as one document; rows without ``doc_id`` come after all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.words import Texts, hash_spans, slices
from wardline.session import cut_lineage
from wardline.sources.tables import scan_table

MIN_WORDS = 40


def run_lengths(texts: Texts, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Per line, the shortest and longest run to look up from it on, in lines.

    These are the shortest run from the line on that has ``min_words`` words, and
    all runs with as many that would have fewer without this line. Both lengths
    are 0 where the rest of the text has too few words.
    """
    words, bounds = texts.words()[0], texts.first_lines()
    before = np.append(np.searchsorted(words, texts.lines()[0]), len(words))
    at = np.arange(bounds[-1])
    last = np.repeat(bounds[1:], np.diff(bounds))
    end = np.minimum(np.maximum(np.searchsorted(before, before[:-1] + min_words), at + 1), last + 1)
    following = np.append(end[1:], 0)
    following[bounds[1:] - 1] = bounds[1:] + 1
    found = end <= last
    return (end - at) * found, (np.maximum(end, following - 1) - at) * found


def line_positions(docs: DataFrame, min_words: int) -> DataFrame:
    """``doc_id``, ``text_hash``, ``line`` (from 0), ``line_id`` and ``run_lengths`` of every line."""
    sent = docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    names = ["doc_id", "text_hash", "line", "line_id", "shortest", "longest"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, "text"):
                bounds = texts.first_lines()
                owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
                line = np.arange(len(owner)) - bounds[owner]
                ids = hash_spans(texts.running_hash(), *texts.lines()).view(np.int64)
                counts = [pa.array(x.astype(np.int32)) for x in (line, *run_lengths(texts, min_words))]
                yield pa.record_batch([part.column(0).take(pa.array(owner)), part.column(1).take(pa.array(owner)),
                                       counts[0], pa.array(ids), *counts[1:]], names=names)

    schema = sent.drop("text").schema.add("line", "integer").add("line_id", "long")
    return sent.mapInArrow(run, schema.add("shortest", "integer").add("longest", "integer"))


def ranked(positions: DataFrame, keys: list[str]) -> DataFrame:
    """Give positions that share ``keys`` with others a ``rank`` that sorts as the keys do.

    Also ``original``: whether a position is the first of its interval. The
    distinct keys are counted before they are shuffled and then sorted over the
    whole cluster, so a line that is everywhere is one row of that sort.
    """
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash", "line")
    intervals = (positions.groupBy(*keys).agg(F.count(F.lit(1)).alias("size"), F.min(place).alias("first"))
                 .where("size > 1").orderBy(*keys)
                 .select(*keys, "first", F.monotonically_increasing_id().alias("rank")))
    stored = cut_lineage(intervals)
    return positions.join(stored, keys).select(
        "doc_id", "text_hash", "line", "lines", "shortest", "longest", "rank",
        (place == F.col("first")).alias("original"))


def repeated_runs(docs: DataFrame, min_words: int = 1) -> DataFrame:
    """Stretches of lines covered by runs of ``min_words`` words that also stand earlier in the corpus.

    Returns ``doc_id``, ``text_hash``, ``start`` (a line number) and ``lines``.
    Stretches of one document neither overlap nor touch.
    """
    key = ["doc_id", "text_hash"]
    lines = line_positions(docs, min_words).withColumn("lines", F.lit(1))
    level = cut_lineage(ranked(lines, ["line_id"]).distinct())
    length, found = 1, _copies(level)
    while (level.agg(F.max("longest")).first()[0] or 0) > length:
        between = F.sequence(F.greatest("shortest", F.lit(length + 1)), F.least("longest", F.lit(2 * length - 1)))
        wanted = F.when((F.col("longest") > length) & (F.col("shortest") < 2 * length) & F.lit(length > 1), between)
        starts = level.select(*key, "line", "shortest", "longest", F.col("rank").alias("own_rank"), F.explode(
            F.concat(F.array(F.lit(2 * length)), F.coalesce(wanted, F.array().cast("array<int>")))).alias("lines"))
        further = level.select(*[F.col(c).alias(f"_{c}") for c in key],
                               F.col("line").alias("_line"), F.col("rank").alias("next_rank"))
        pairs = starts.join(further, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (
            F.col("text_hash") == F.col("_text_hash")) & (
            F.col("line") + F.col("lines") - length == F.col("_line"))).drop("_doc_id", "_text_hash", "_line")
        spans = cut_lineage(ranked(pairs, ["lines", "own_rank", "next_rank"]))
        found = found.unionByName(_copies(spans))
        length *= 2
        level = spans.where(F.col("lines") == length)
    return (found.groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("runs"))
            .select(*key, F.explode(_stretches(F.col("runs"))).alias("run"))
            .select(*key, F.col("run.first.start").alias("start"),
                    (F.col("run.last.end") - F.col("run.first.start")).alias("lines")))


def _copies(spans: DataFrame) -> DataFrame:
    """The later copies among ranked runs that were to be looked up, by first line and line after the last."""
    return spans.where("not original and lines between shortest and longest").select(
        "doc_id", "text_hash", F.col("line").alias("start"), (F.col("line") + F.col("lines")).alias("end"))


def _stretches(runs: Column) -> Column:
    """First and last run of each stretch without gaps; in order of their starts, runs also end in order."""
    first = F.filter(runs, lambda run, i: (i == 0) | (F.get(runs, i - 1)["end"] < run["start"]))
    last = F.filter(runs, lambda run, i: (i == F.size(runs) - 1) | (F.get(runs, i + 1)["start"] > run["end"]))
    return F.arrays_zip(first.alias("first"), last.alias("last"))


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later copies of runs of at least ``min_words`` words deleted from ``text``.

    Adds ``removed``: the stretches of deleted lines, as an array of ``start`` and
    ``lines`` by number of the original line. All other columns stay (one named
    ``removed`` is replaced).
    """
    runs = (repeated_runs(docs.select("doc_id", "text"), min_words).groupBy("doc_id", "text_hash")
            .agg(F.sort_array(F.collect_list(F.struct("start", "lines"))).alias("runs")))
    kept = [c for c in docs.columns if c != "removed"]
    # The caller's columns travel as one, so that none can clash with those used here.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"))
    joined = rows.join(runs, F.col("row.doc_id").eqNullSafe(F.col("doc_id"))
                       & (F.xxhash64("row.text") == F.col("text_hash")), "left")
    empty = F.array().cast("array<struct<start:int,lines:int>>")
    left = F.array_join(F.filter(F.split("row.text", "\n"), lambda line, i: ~F.exists("removed", lambda run: (
        i >= run["start"]) & (i < run["start"] + run["lines"]))), "\n")
    text = F.when(F.size("removed") > 0, left).otherwise(F.col("row.text"))
    return joined.withColumn("removed", F.coalesce("runs", empty)).select(
        *[(text if c == "text" else F.col("row")[c]).alias(c) for c in kept], "removed")


def cleaned_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents under ``root`` without later copies of long repeated runs of lines."""
    docs = scan_table(spark, root, "documents", ["doc_id", "text"])
    return remove_repeated_lines(docs).select("doc_id", "removed", "text")
