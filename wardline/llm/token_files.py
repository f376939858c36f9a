"""Token-ID files: one array of ids per file, document boundaries in Elias-Fano form.

A folder holds one file per Spark task, in ascending order of ``doc_id``::

    ids of document 0, end id | ids of document 1, end id | ... | footer | end id

Ids are little-endian unsigned 16-bit integers (32-bit for vocabularies over
65,536), so a trainer can map a file into memory and read any span of ids. The
footer holds the document boundaries and the ``doc_id`` values, both coded by
``EliasFano``: about two bytes per document where offset tables take sixteen.

Spark's text writer produces the files: a row is the ids of a document and the
line separator is the end id, whose bytes are all zero. So the files get
Spark's commit protocol (a lost executor leaves no half-written file behind)
and may go to any store that Spark writes to.

Rows with a null text count as empty documents (the end id alone). Rows without
a ``doc_id`` come first. Repeated rows are each written. An empty table gives a
folder without ids. Columns besides ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.llm.elias_fano import EliasFano
from wardline.llm.tokens import broadcast_file, encoded, kept, library_encoder, tokenizer_file
from wardline.session import cut_lineage, warehouse_dir
from wardline.sources.tables import scan_table

#: Text that goes into one file on average where there is much of it. Files are read back whole, one at a time.
FILE_TEXT_BYTES = 128 << 20

_TAIL = struct.Struct("<QQqQB7s")
_MAGIC = b"tokens1"


def write_token_files(docs: DataFrame, path: str, tokenizer: str, wide: bool = False) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) with a ``tokenizers`` file and write ids to ``path``.

    The texts are dealt out by ranges of ``doc_id`` before they are encoded, so
    one shuffle sorts the corpus and each task streams its range into one file.
    The number of ranges grows with the text, and rows that share a ``doc_id``, or
    have none, may be dealt to several. ``wide`` stores ids in 32 bits.
    """
    content = broadcast_file(docs.sparkSession, tokenizer)
    width = 4 if wide else 2

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept(library_encoder, content.value)
        lengths, doc_ids = [], []
        for part, ids, offsets in encoded(batches, encoder):
            raw = ids.astype(f"<u{width}").tobytes()
            cuts = (offsets * width).tolist()
            lengths.append(np.diff(offsets) + 1)
            doc_ids.append(part.column(0))
            yield pa.record_batch({"value": pa.array(
                [raw[a:b] for a, b in zip(cuts, cuts[1:])], type=pa.binary())})
        if lengths:
            yield pa.record_batch({"value": pa.array(
                [_footer(np.concatenate(lengths), pa.chunked_array(doc_ids), width)],
                type=pa.binary())})

    order = [F.col("doc_id"), F.xxhash64("text")]
    files = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // FILE_TEXT_BYTES
    many = files > int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_id = docs.select(F.col("doc_id").cast("long"), "text")
    by_id = by_id.repartitionByRange(files, *order) if many else by_id.repartitionByRange(*order)
    (by_id.sortWithinPartitions(*order, "text")
     .mapInArrow(write, "value binary")
     .select(F.col("value").cast("string"))
     .write.option("lineSep", "\0" * width).option("maxRecordsPerFile", 0).text(path))


def _footer(lengths: np.ndarray, doc_ids: pa.ChunkedArray, width: int) -> bytes:
    known = doc_ids.drop_null().to_numpy()
    first = int(known[0]) if len(known) else 0
    body = (EliasFano.of(np.append(0, np.cumsum(lengths))).to_bytes()
            + EliasFano.of(known - first).to_bytes())
    return body + _TAIL.pack(len(body), TaskContext.get().partitionId(), first,
                             doc_ids.null_count, width, _MAGIC)


class TokenFile:
    """The ids of one file with random access to its documents.

    ``content`` is anything that slices like bytes, a memory map included.
    """

    def __init__(self, content: bytes):
        for width in (2, 4):  # the separator after the footer is one id wide
            tail = content[len(content) - width - _TAIL.size:len(content) - width]
            length, self.shard, self._first_id, self._without_id, stored, magic = _TAIL.unpack(tail)
            if magic == _MAGIC and stored == width:
                break
        else:
            raise ValueError("not a token file")
        at = len(content) - width - _TAIL.size - length
        footer = bytes(content[at:at + length])
        self.bounds, next_at = EliasFano.from_bytes(footer)
        self._ids_of_docs, _ = EliasFano.from_bytes(footer, next_at)
        self.ids = np.frombuffer(content, dtype=f"<u{width}", count=at // width)

    def __len__(self) -> int:
        return self.bounds.n - 1

    def __getitem__(self, i: int) -> np.ndarray:
        """The ids of document ``i`` of the file, its end id included."""
        return self.ids[self.bounds.select(i):self.bounds.select(i + 1)]

    def doc_ids(self) -> list[int | None]:
        return [None] * self._without_id + (self._ids_of_docs.values() + self._first_id).tolist()


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """One row per stored document, from the files alone.

    Returns ``shard``, ``doc_id``, ``shard_start`` (ids before it in its file),
    ``n_tokens`` and ``ids_crc32`` (of the ids as unsigned 32-bit integers);
    with ``with_ids`` also ``ids``, as such 32-bit integers in binary form.
    """
    schema = "shard long, doc_id long, shard_start long, n_tokens long, ids_crc32 long"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                data = content.as_buffer()
                if not len(data):
                    continue
                file = TokenFile(memoryview(data))
                bounds = file.bounds.values()
                cuts = bounds.tolist()
                ids = [file.ids[a:b].astype("<u4").tobytes() for a, b in zip(cuts, cuts[1:])]
                columns = {"shard": np.full(len(file), file.shard, dtype=np.int64),
                           "doc_id": pa.array(file.doc_ids(), type=pa.int64()),
                           "shard_start": bounds[:-1], "n_tokens": np.diff(bounds),
                           "ids_crc32": pa.array(map(zlib.crc32, ids), type=pa.int64())}
                if with_ids:
                    columns["ids"] = pa.array(ids, type=pa.binary())
                yield pa.record_batch(columns)

    files = (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
             .select("content"))
    return files.mapInArrow(read, schema + (", ids binary" if with_ids else ""))


def token_files(spark: SparkSession, root: str, tokenizer: str | None = None,
                path: str | None = None) -> DataFrame:
    """Write the ids of every document under ``root`` and return the index read back.

    One row per document: ``doc_id``, ``start`` (ids of all documents before
    it), ``n_tokens`` with the end id, ``ids_crc32``. The files go to ``path``,
    by default a new folder of the warehouse.
    """
    path = path or f"{warehouse_dir(spark, root)}/token-files-{uuid.uuid4().hex}"
    write_token_files(scan_table(spark, root, "documents", ["doc_id", "text"]), path,
                      tokenizer or tokenizer_file("byte_bpe_50k.json"))
    index = cut_lineage(read_token_files(spark, path))
    totals = index.groupBy("shard").agg(F.sum("n_tokens").alias("tokens"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("shard", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base"))
    return index.join(starts, "shard").select(
        "doc_id", (F.col("base") + F.col("shard_start")).alias("start"), "n_tokens", "ids_crc32")
