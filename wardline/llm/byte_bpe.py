"""Byte-level BPE ids of texts of any length, long ones encoded in parallel.

A text longer than ``CHUNK`` characters is read as overlapping chunks, dealt
out over the cluster. Each chunk is split into pre-tokens from its own start,
which may lie inside one. Two neighbouring chunks are stitched at the first
pre-token boundary that both found in their overlap: the split of what follows
depends on nothing before it, so from there on both agree. The pieces between
these points are then encoded on their own, again in parallel, and their ids
joined. Where an overlap holds no common boundary (one unbroken run of letters,
say) the next cut is made in front of the first white space of a later chunk, where
any split has a boundary. The work on a text grows in proportion to its length.

Shorter texts are one piece. Null texts are empty and have no ids; repeated rows are
each returned, and an empty table gives an empty result. Decoding joins the bytes
of the ids.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.tokens import (SPLIT_PATTERN, broadcast_file, encoded, kept, rank_encoder, read_ranks,
                                 tokenizer_file)
from wardline.session import cut_lineage
from wardline.sources.tables import scan_table

CHUNK = 32_768
OVERLAP = 1_024


def boundaries(text: str, start: int, last: bool, pattern: str = SPLIT_PATTERN) -> list[int]:
    """Where pre-tokens of a chunk end, as positions in its text, ``start`` being the chunk's.

    The last pre-token of a chunk is left out unless the text ends there: more
    of the text could change it.
    """
    import regex

    ends = [start + m.end() for m in regex.finditer(pattern, text)]
    return ends if last else ends[:-2]


def first_gap(text: str, start: int, end: int) -> int | None:
    """The first place before ``end`` where ASCII white space follows another character, as a position in the text."""
    import regex

    found = regex.search(r"(?<=\S)[\x20\x09-\x0D]", text)
    return start + found.start() if found and start + found.start() <= end else None


def stitch(heads: list[list[int]], tails: list[list[int]], gaps: list[int | None]) -> list[int]:
    """Positions where a text may be cut.

    ``heads[i]`` and ``tails[i]`` are the boundaries that chunk ``i`` found in
    its overlap with the chunk before and after it, ``gaps[i]`` its first gap.
    """
    cuts, agreed = [], True
    for tail, head, gap in zip(tails, heads[1:], gaps[1:]):
        common = set(tail) & set(head) if agreed else set()
        if common:
            cuts.append(min(common))
        elif gap is not None:
            cuts.append(gap)
        agreed = bool(common) or gap is not None
    return cuts


#: Chunks or pieces sent on at a time.
_ROWS = 256


def _sent(rows: Iterator[tuple], names: list[str], kinds: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    while batch := list(islice(rows, _ROWS)):
        yield pa.record_batch([pa.array(c, type=k) for c, k in zip(zip(*batch), kinds)], names=names)


def pieces(texts: DataFrame, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Cut texts (``key``, ``text``) into pieces that can be encoded on their own.

    Returns ``key``, ``piece`` (its number) and ``text``. ``key`` tells texts apart.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((key.as_py(), first // chunk, first + chunk >= len(text), text[first:first + chunk + overlap])
                for batch in batches for key, value in zip(*batch.columns) for text in [value.as_py()]
                for first in range(0, max(1, len(text)), chunk))
        yield from _sent(rows, ["key", "number", "last", "text"], [pa.string(), pa.int32(), pa.bool_(), pa.string()])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(key: str, number: int, last: bool, text: str) -> tuple:
            first, following = number * chunk, (number + 1) * chunk
            ends = boundaries(text, first, last)
            return (key, number, [p for p in ends if p <= first + overlap], [p for p in ends if p > following],
                    first_gap(text, first, following))

        rows = (found(*row) for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        yield from _sent(rows, ["key", "number", "head", "tail", "gap"], [
            pa.string(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64()])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def spans(found: list[dict], text: str) -> Iterator[tuple[int, int]]:
            cuts = stitch(*([f[name] for f in found] for name in ("head", "tail", "gap")))
            return zip([0, *cuts], [*cuts, len(text)])

        rows = ((key.as_py(), i, text[a:b]) for batch in batches for key, value, found in zip(*batch.columns)
                for text in [value.as_py()] for i, (a, b) in enumerate(spans(found.as_py(), text)))
        yield from _sent(rows, ["key", "piece", "text"], [pa.string(), pa.int32(), pa.string()])

    ends = (texts.select("key", "text").mapInArrow(deal, "key string, number int, last boolean, text string")
            .repartition("key", "number")
            .mapInArrow(split, "key string, number int, head array<long>, tail array<long>, gap long")
            .groupBy("key").agg(F.sort_array(F.collect_list(F.struct("number", "head", "tail", "gap"))).alias("found")))
    return (texts.join(ends, "key").select("key", "text", "found")
            .mapInArrow(cut, "key string, piece int, text string").repartition("key", "piece"))


def encode_pieces(texts: DataFrame, ranks: str) -> DataFrame:
    """Replace ``text`` by ``ids``: little-endian unsigned 32-bit integers in binary form.

    ``ranks`` is the path of a file of byte-pair ranks. Other columns stay.
    """
    content = broadcast_file(texts.sparkSession, ranks)
    others = [c for c in texts.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept(rank_encoder, content.value)
        for part, ids, offsets in encoded(batches, encoder):
            raw, cuts = ids.astype("<u4").tobytes(), (4 * offsets).tolist()
            yield pa.record_batch([*part.columns[:-1], pa.array(
                [raw[a:b] for a, b in zip(cuts, cuts[1:])], type=pa.binary())], names=[*others, "ids"])

    sent = texts.select(*others, "text")
    return sent.mapInArrow(run, sent.drop("text").schema.add("ids", "binary"))


class Vocabulary:
    """The bytes and the decimal form of every id, to decode and to print whole texts at once."""

    def __init__(self, content: bytes):
        by_id = {i: token for token, i in read_ranks(content).items()}
        self._bytes = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
        self._decimal = [str(i).encode() for i in range(len(self._bytes))]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self._bytes.__getitem__, ids.tolist()))

    def decimal(self, ids: np.ndarray) -> bytes:
        return b" ".join(map(self._decimal.__getitem__, ids.tolist()))


def digest_ids(rows: DataFrame, ranks: str) -> DataFrame:
    """Replace ``ids`` by ``n_tokens`` and the digests of the ids and of the text they decode to."""
    content = broadcast_file(rows.sparkSession, ranks)
    others = [c for c in rows.columns if c != "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = kept(Vocabulary, content.value)
        for batch in batches:
            counts, printed, decoded = [], [], []
            for own in batch.column(len(others)):
                ids = np.frombuffer(own.as_buffer(), dtype="<u4")
                counts.append(len(ids))
                printed.append(hashlib.sha256(vocabulary.decimal(ids)).hexdigest())
                decoded.append(hashlib.sha256(vocabulary.decode(ids)).hexdigest())
            yield pa.record_batch([*batch.columns[:-1], pa.array(counts, type=pa.int64()),
                                   pa.array(printed, type=pa.string()), pa.array(decoded, type=pa.string())],
                                  names=[*others, "n_tokens", "ids_sha256", "decoded_sha256"])

    sent = rows.select(*others, "ids")
    schema = sent.drop("ids").schema.add("n_tokens", "long").add("ids_sha256", "string")
    return sent.mapInArrow(run, schema.add("decoded_sha256", "string"))


def encode_documents(docs: DataFrame, ranks: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``doc_id`` and ``ids`` of every document; each distinct long text is encoded once."""
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    short = encode_pieces(docs.where(F.length("text") <= chunk), ranks)
    long = cut_lineage(docs.where(F.length("text") > chunk).withColumn("key", F.sha2("text", 256)))
    found = encode_pieces(pieces(long.select("key", "text").dropDuplicates(["key"]), chunk, overlap), ranks)
    whole = found.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("piece", "ids"))).alias("parts"))
    joined = long.select("doc_id", "key").join(whole, "key").select("doc_id", F.expr(
        "unhex(array_join(transform(parts.ids, x -> hex(x)), ''))").alias("ids"))
    return short.unionByName(joined)


def encoded_documents(spark: SparkSession, root: str, ranks: str | None = None) -> DataFrame:
    """Encode and decode every document under ``root``.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined
    by spaces) and ``decoded_sha256`` (of the decoded bytes).
    """
    ranks = ranks or tokenizer_file("byte_bpe_50k.tiktoken")
    return digest_ids(encode_documents(scan_table(spark, root, "documents", ["doc_id", "text"]), ranks), ranks)
