"""Text quality by logistic regression on hashed word n-grams.

A text's features are its tokens (runs of letters and digits, or of
punctuation) and its pairs of neighbouring tokens, each hashed to a column of
a fixed-size table. A token that is the same as the one before it, or the one
before that, also counts as the n-gram "word repeated", whatever the word. A feature's value is its share of the text's features, so
long and short texts are judged alike. The model learns one text at a time by
follow-the-regularised-leader updates, which leave unhelpful weights at zero,
and scores texts as sparse dot products, millions of features per numpy call.

Learning uses a bounded sample of the labelled texts (``sample`` in
``train``), drawn by a hash of ``doc_id``; scoring covers every text. The
weights are one table of ``COLUMNS`` numbers, whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.words import Texts, hash_spans, mix, slices, window_hashes
from wardline.sources.tables import scan_table

COLUMNS = 1 << 18
#: Labelled texts that a model learns from at most.
SAMPLE = 8192
#: A text whose features were all of one kind would have this value in it.
SCALE = 16.0


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Table column of every n-gram, and the number of the text it is in."""
    starts, ends = texts.tokens()
    owner = texts.owners(starts)
    single = hash_spans(texts.running_hash(), starts, ends)
    pairs = mix(window_hashes(single, 2) + np.uint64(1))
    together = owner[1:] == owner[:-1]
    hashes, owners = [single, pairs[together]], [owner, owner[1:][together]]
    for distance in (1, 2):
        again = owner[distance:][(owner[distance:] == owner[:-distance])
                                 & (single[distance:] == single[:-distance])]
        hashes.append(np.full(len(again), distance, dtype=np.uint64))
        owners.append(again)
    return (np.concatenate(hashes) % np.uint64(COLUMNS)).astype(np.int64), np.concatenate(owners)


@dataclass
class Learner:
    """Logistic regression by follow-the-regularised-leader updates, per coordinate."""

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.5

    def __post_init__(self) -> None:
        self._z = np.zeros(COLUMNS + 1)  # the last column is the bias
        self._n = np.zeros(COLUMNS + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z = self._z[at]
        pull = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -pull / ((self.beta + np.sqrt(self._n[at])) / self.alpha + self.l2)

    def learn(self, columns: np.ndarray, values: np.ndarray, label: int) -> None:
        """Update on one text: its distinct columns, their values and its label (0 or 1)."""
        columns, values = np.append(columns, COLUMNS), np.append(values, 1.0)
        w = self.weights(columns)
        slope = (_chance(w @ values) - label) * values
        n = self._n[columns]
        self._z[columns] += slope - (np.sqrt(n + slope ** 2) - np.sqrt(n)) / self.alpha * w
        self._n[columns] = n + slope ** 2


def _chance(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def train(docs: DataFrame, labels: DataFrame, label: str, sample: int = SAMPLE,
          passes: int = 3) -> np.ndarray:
    """Weights learned from ``docs`` with a 0/1 ``label`` in ``labels``; the bias comes last.

    Documents labelled both ways, and labels that are null, are left out. Of
    the others, at most ``sample`` documents are used, the same ones on every
    run. Their features are found where the documents are read; only these
    meet in one task. Without any label all weights are zero.
    """
    known = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("_other"))
             .where(F.col("label") == F.col("_other"))
             .select("doc_id", F.col("label").cast("int"), F.xxhash64("doc_id").alias("turn"))
             .orderBy("turn", "doc_id").limit(sample))
    texts = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, own in slices(batch, "text"):
                columns, owner = features(own)
                distinct, counts = np.unique(owner * COLUMNS + columns, return_counts=True)
                bounds = np.searchsorted(distinct, np.arange(len(own) + 1) * COLUMNS)
                yield pa.record_batch({
                    "turn": part.column(0), "label": part.column(1),
                    "columns": pa.ListArray.from_arrays(bounds.astype(np.int32),
                                                        (distinct % COLUMNS).astype(np.int32)),
                    "counts": pa.ListArray.from_arrays(bounds.astype(np.int32),
                                                       counts.astype(np.int32))})

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = []
        for batch in batches:
            for at, counts, y in zip(batch.column(2), batch.column(3), batch.column(1).to_pylist()):
                counts = counts.values.to_numpy()
                values = (SCALE / max(1, counts.sum()) * counts).astype(np.float32)
                seen.append((at.values.to_numpy(), values, y))
        model = Learner()
        for _ in range(passes):
            for columns, values, y in seen:
                model.learn(columns, values, y)
        yield pa.record_batch({"weights": pa.array([model.weights().astype("<f4").tobytes()])})

    counted = texts.select("turn", "label", "text").mapInArrow(
        count, "turn long, label int, columns array<int>, counts array<int>")
    row = (counted.repartition(1).sortWithinPartitions("turn", "columns")
           .mapInArrow(learn, "weights binary").first())
    return np.frombuffer(row.weights, dtype="<f4") if row else np.zeros(COLUMNS + 1, dtype="<f4")


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``score``, the chance (0 to 1) that ``text`` has label 1, to ``docs``.

    A column of that name is replaced. A null or blank text has no feature and
    gets the score of the bias.
    """
    sent = docs.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def apply(column: pa.Array) -> pa.Array:
        w, found = sent.value, [np.empty(0)]
        for _, texts in slices(pa.record_batch({"text": column}), "text"):
            columns, owner = features(texts)
            total = np.bincount(owner, weights=w[columns], minlength=len(texts))
            share = SCALE / np.maximum(1, np.bincount(owner, minlength=len(texts)))
            found.append(_chance(total * share + float(w[-1])))
        return pa.array(np.concatenate(found))

    return docs.withColumn("score", apply("text"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning, to measure the model on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def scored_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score every document under ``root``: ``doc_id``, ``held_out``, ``score``, ``predicted``."""
    docs = scan_table(spark, root, "documents", ["doc_id", "text"])
    labels = scan_table(spark, root, "labels", ["doc_id", "quality"])
    scored = score(docs, train(docs, labels.where(~held_out(F.col("doc_id"))), "quality"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
