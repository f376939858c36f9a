"""From raw documents to packed training sequences, stage by stage.

Each stage takes what the one before kept, as stored on disk, and returns the
documents it keeps (the last one: their places in sequences). A stage that
dies can be run again from its stored input.

All columns of the documents come out of every stage but the last as they went in,
whatever their names, except for a changed ``text`` and its length ``n_chars``.
Null and blank texts fail the quality rules. Repeated rows are judged alike and stay
together until near copies are removed: rows that share a ``doc_id`` count as one
document there. Rows without ``doc_id`` are never taken for copies. An empty table
gives no sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.line_rules import judge_documents
from wardline.llm.near_copies import group_near_copies
from wardline.llm.packing import pack_documents
from wardline.llm.quality_model import score, train
from wardline.llm.repeated_lines import remove_repeated_lines
from wardline.llm.tokens import tokenizer_file
from wardline.session import warehouse_dir
from wardline.sources.tables import scan_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the model learned from the quality labels finds more likely bad."""
    weights = train(docs, scan_table(spark, root, "labels", ["doc_id", "quality"]), "quality")
    return _restored(docs, score(_carried(docs), weights).where("score >= 0.5"))


def clean_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove lines that fail the quality rules, and documents that fail or lose too much."""
    judged = judge_documents(_carried(docs), with_text=True).where("kept")
    return _restored(docs, judged, F.col("clean_text"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Delete later copies of long runs of lines; every document stays."""
    return _restored(docs, remove_repeated_lines(_carried(docs)), F.col("text"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each near-duplicate group."""
    dropped = group_near_copies(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


def _carried(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` beside all other columns in one, where none can clash with an operator's own."""
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    return docs.select("doc_id", "text", others.alias("row"))


def _restored(docs: DataFrame, changed: DataFrame, text: Column | None = None) -> DataFrame:
    """The columns of ``docs`` for the carried rows left in ``changed``, with a new text if one is given."""
    new = {"text": F.col("text") if text is None else text}
    if text is not None and "n_chars" in docs.columns:
        new["n_chars"] = F.coalesce(F.length(text).cast("long"), F.col("row")["n_chars"])
    return changed.select(*[(new[c] if c in new else F.col("row")[c]).alias(c) for c in docs.columns])


STAGES = [
    ("quality classifier", keep_good_texts),
    ("quality rules", clean_lines),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root`` and return the packed pieces."""
    folder = f"{warehouse_dir(spark, root)}/corpus-{uuid.uuid4().hex}"
    docs = scan_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
