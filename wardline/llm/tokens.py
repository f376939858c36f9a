"""Token ids of many texts, encoding each distinct chunk of text once.

Byte-level BPE splits a text into pre-tokens and merges bytes inside each of
them. A pre-token holds white space only at its start, so a text may be cut
in front of every run of white space without changing its ids. Corpora repeat
these chunks (a word and the space before it) far more often than they bring
new ones: a task looks chunks up by hash in a sorted table and hands only the
unseen ones to the tokenizer library.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from wardline.llm.words import _SPACE, SLICE_BYTES, Texts, hash_spans, slices

#: The split pattern that belongs to the 50k byte-level rank files.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

#: The last two bytes of the white-space characters outside ASCII, in UTF-8.
_WIDE_SPACES = np.zeros((256, 256), dtype=bool)
_WIDE_SPACES[0xC2, [0x85, 0xA0]] = True
_WIDE_SPACES[0x80, [*range(0x80, 0x8B), 0xA8, 0xA9, 0xAF]] = True
_WIDE_SPACES[0x81, 0x9F] = True
_WIDE_SPACES[0x9A, 0x80] = True

#: Distinct chunks remembered by one worker process (about 40 bytes each).
REMEMBERED_CHUNKS = 1_000_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class ChunkEncoder:
    """Encodes texts through ``encode_all``, which turns a list of strings into lists of ids."""

    def __init__(self, encode_all: Callable[[list[str]], Sequence[Sequence[int]]],
                 remember: int = REMEMBERED_CHUNKS):
        self._encode_all = encode_all
        self._remember = remember
        self._forget()

    def _forget(self) -> None:
        self._keys = np.empty(0, dtype=np.uint64)
        self._slot = np.empty(0, dtype=np.int32)
        self._first = np.empty(0, dtype=np.int32)
        self._length = np.empty(0, dtype=np.int32)
        self._ids = np.empty(0, dtype=np.uint32)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in order, and the offsets that cut them into texts."""
        starts = chunk_starts(texts)
        if not len(starts):
            return np.empty(0, dtype=np.uint32), np.zeros(len(texts) + 1, dtype=np.int64)
        ends = np.append(starts[1:], len(texts.data))
        hashes = hash_spans(texts.running_hash(), starts, ends)
        distinct, which = np.unique(hashes, return_inverse=True)
        slot = self._slots(distinct, which, texts.data, starts, ends)[which]
        first, length = self._first[slot], self._length[slot]
        after = np.cumsum(length, dtype=np.int64)
        ids = self._ids[np.repeat(first - (after - length), length) + np.arange(after[-1])]
        return ids, np.append(0, after)[texts.per_text(starts)]

    def _slots(self, distinct, which, data, starts, ends) -> np.ndarray:
        """Where the ids of each distinct chunk are; unseen chunks are encoded first."""
        if len(self._keys) > self._remember:
            self._forget()
        at = np.searchsorted(self._keys, distinct)
        known = np.zeros(len(distinct), dtype=bool)
        inside = at < len(self._keys)
        known[inside] = self._keys[at[inside]] == distinct[inside]
        if not known.all():
            example = np.empty(len(distinct), dtype=np.int64)
            example[which] = np.arange(len(which))
            example = example[~known]
            raw = data.tobytes()
            found = self._encode_all([raw[s:e].decode("utf-8", "replace") for s, e in
                                      zip(starts[example].tolist(), ends[example].tolist())])
            length = np.fromiter(map(len, found), dtype=np.int32, count=len(found))
            ids = np.fromiter(chain.from_iterable(found), dtype=np.uint32, count=length.sum())
            new_slot = np.arange(len(found), dtype=np.int32) + np.int32(len(self._first))
            first = len(self._ids) + np.cumsum(length) - length
            self._first = np.append(self._first, first.astype(np.int32))
            self._length = np.append(self._length, length)
            self._ids = np.append(self._ids, ids)
            self._keys = np.insert(self._keys, at[~known], distinct[~known])
            self._slot = np.insert(self._slot, at[~known], new_slot)
            at = np.searchsorted(self._keys, distinct)
        return self._slot[at]


def chunk_starts(texts: Texts) -> np.ndarray:
    """First byte of each chunk: a text's start, or white space right after something else.

    No cut follows a white-space character outside ASCII: it belongs to the
    same run, and a run is split with a view of what follows it.
    """
    data, n = texts.data, len(texts.data)
    space = _SPACE[data]
    cut = np.zeros(n + 1, dtype=bool)
    if n:
        cut[1:n] = space[1:] & ~space[:-1]
    at = np.flatnonzero(cut)
    wide = at[(data[at - 1] >= 0x80) & (at >= 2)]
    wide = wide[_WIDE_SPACES[data[wide - 2], data[wide - 1]]]
    cut[wide] = False
    cut[texts.offsets] = True
    return np.flatnonzero(cut[:n])


def library_encoder(content: bytes) -> ChunkEncoder:
    """Encoder over a byte-level BPE file of the ``tokenizers`` library.

    Chunks are split into pre-tokens here and merged by the library's BPE
    model, which costs a third of a call of the whole tokenizer per chunk.
    Special tokens written out in a text are ordinary text.
    """
    import regex
    from tokenizers import Tokenizer

    model = Tokenizer.from_buffer(content).model
    split = regex.compile(SPLIT_PATTERN).findall
    letters = byte_letters()

    def encode_all(chunks: list[str]) -> list[list[int]]:
        pieces = [split(chunk) for chunk in chunks]
        ids = {piece: [token.id for token in
                       model.tokenize(piece.encode().decode("latin-1").translate(letters))]
               for piece in sorted(set(chain.from_iterable(pieces)))}
        return [ids[own[0]] if len(own) == 1 else [i for piece in own for i in ids[piece]]
                for own in pieces]

    return ChunkEncoder(encode_all)


def byte_letters() -> dict[int, int]:
    """The printable letter that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, take the code points from 256 on.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in own]
    return {b: 256 + i for i, b in enumerate(others)}


def read_ranks(content: bytes) -> dict[bytes, int]:
    """The byte strings of a rank file with their ids."""
    return {base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in content.splitlines() if line)}


def rank_encoder(content: bytes, pattern: str = SPLIT_PATTERN) -> ChunkEncoder:
    """Encoder over a file of byte-pair ranks, without special tokens."""
    import tiktoken

    encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=read_ranks(content),
                                 special_tokens={})
    return ChunkEncoder(lambda chunks: [encoding.encode_ordinary(c) for c in chunks])


_kept: dict[tuple[str, bytes], object] = {}


def kept(make: Callable[[bytes], object], content: bytes):
    """``make(content)``, made once per worker process and shared by its later tasks."""
    key = (make.__name__, hashlib.sha256(content).digest())
    if key not in _kept:
        _kept[key] = make(content)
    return _kept[key]


def broadcast_file(spark: SparkSession, path: str):
    """Send a tokenizer file (a few megabytes, whatever the corpus) to all executors."""
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def encoded(batches: Iterator[pa.RecordBatch], encoder: ChunkEncoder,
            column: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches, each with all its ids and the offsets of its texts in them."""
    for batch in batches:
        for part, texts in slices(batch, column, 2 * SLICE_BYTES):
            yield (part, *encoder.encode(texts))
