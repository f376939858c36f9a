"""Best-fit packing of documents into training sequences, in one pass and bounded space.

Each task packs the documents it reads. It keeps a fixed number of open
sequences; a bitset tells which amounts of free space they have, so the
tightest one that takes a piece is found by bit operations. When one more
would be open than allowed, the fullest closes. Nothing is shuffled, and what a
task leaves unfilled is a few sequences however much it reads.

A document is its ids and an end id. One longer than a sequence is cut into
whole sequences; its first piece takes what is over. Null texts are empty
documents (the end id alone), repeated rows are each packed, an empty table
gives no rows, and columns besides ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from wardline.llm.tokens import broadcast_file, encoded, kept, library_encoder, tokenizer_file
from wardline.sources.tables import scan_table

SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 512
#: Sequence numbers are the task's number times this, plus a count from 0.
_PER_TASK = 1 << 33


class BestFit:
    """Places pieces one by one into sequences of ``size`` tokens, at most ``limit`` open."""

    def __init__(self, size: int, limit: int):
        self.size, self.limit = size, limit
        self._free = 0  # bit f is set while an open sequence has f tokens free
        self._open: list[list[int]] = [[] for _ in range(size + 1)]
        self._count = 0
        self._next = 0

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes a piece of ``length`` tokens, and the offset in it."""
        fits = self._free >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            sequence = self._take(room)
        else:
            if self._count == self.limit:
                self._take((self._free & -self._free).bit_length() - 1)
            room, sequence = self.size, self._next
            self._next += 1
        left = room - length
        if left:
            self._open[left].append(sequence)
            self._free |= 1 << left
            self._count += 1
        return sequence, self.size - room

    def _take(self, room: int) -> int:
        same = self._open[room]
        sequence = same.pop()
        if not same:
            self._free ^= 1 << room
        self._count -= 1
        return sequence


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS,
                   open_sequences: int = OPEN_SEQUENCES, end_id: int = 0,
                   with_ids: bool = False) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``) into sequences of at most ``size`` tokens.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the
    document before it), ``length``, ``ids_crc32`` (of the ids as unsigned
    32-bit integers), ``sequence_id`` and ``offset`` in it; with ``with_ids``
    also ``ids`` in that binary form.
    """
    content = broadcast_file(docs.sparkSession, tokenizer)
    schema = ("doc_id long, piece int, start long, length long, ids_crc32 long, "
              "sequence_id long, offset long")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept(library_encoder, content.value)
        bins = BestFit(size, open_sequences)
        first_sequence = TaskContext.get().partitionId() * _PER_TASK
        end = np.uint32(end_id).tobytes()
        for part, ids, offsets in encoded(batches, encoder):
            raw = ids.astype("<u4").tobytes()
            cuts = offsets.tolist()
            rows = []
            for doc_id, a, b in zip(part.column(0).to_pylist(), cuts, cuts[1:]):
                own = raw[4 * a:4 * b] + end
                total = b - a + 1
                start, piece = 0, 0
                while start < total:
                    stop = start + ((total - start) % size or size)
                    span = own[4 * start:4 * stop]
                    sequence, offset = bins.place(stop - start)
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(span),
                                 first_sequence + sequence, offset, span))
                    start, piece = stop, piece + 1
            columns = list(zip(*rows))[:8 if with_ids else 7]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset",
                     "ids"]
            kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 5, pa.binary()]
            yield pa.record_batch([pa.array(c, type=k) for c, k in zip(columns, kinds)],
                                  names=names[:len(columns)])

    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(
        pack, schema + (", ids binary" if with_ids else ""))


def packed_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Pack every document under ``root`` into sequences of at most 2,048 tokens."""
    return pack_documents(scan_table(spark, root, "documents", ["doc_id", "text"]),
                          tokenizer or tokenizer_file("byte_bpe_50k.json"))
