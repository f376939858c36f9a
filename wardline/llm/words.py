"""Words, lines and 64-bit hashes of a batch of texts, found on whole byte arrays.

A column of texts in Arrow is one array of UTF-8 bytes with row offsets. The
helpers here work on those arrays, so a task handles megabytes of text per
numpy call and never loops over words. White space is ASCII white space
(space, tab to carriage return), which no multi-byte character contains.

Hashes are polynomials over the bytes modulo 2**64 with a random table of byte
values, finished with a bit mixer. Two different strings among a billion share
a hash with a chance of about one in forty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled by one round of numpy calls, which take some 100 bytes of memory for each;
#: a longer single text is one round.
SLICE_BYTES = 1_000_000

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: 0 for white space, 2 for ASCII punctuation and control characters, 1 for the rest.
_CLASS = np.ones(256, dtype=np.uint8)
_CLASS[:128] = [1 if chr(b).isalnum() else 2 for b in range(128)]
_CLASS[_SPACE] = 0

_random = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUE = _random.integers(1, 2**63, size=256, dtype=np.uint64)
_LOWER_VALUE = _BYTE_VALUE.copy()
_LOWER_VALUE[65:91] = _BYTE_VALUE[97:123]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_STEP = np.uint64(0xD6E8FEB86659FD93)

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**n`` modulo 2**64; grown by doubling and kept per process."""
    table = _powers.get(base)
    if table is None or len(table) <= n:
        size = 1 << max(16, int(n + 1).bit_length())
        table = np.empty(size, dtype=np.uint64)
        table[0] = 1
        done = 1
        while done < size:
            step = np.uint64(pow(base, done, 2**64))
            table[done:2 * done] = table[:done] * step
            done *= 2
        _powers[base] = table
    return table


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


@dataclass
class Texts:
    """Consecutive texts of a batch as one byte array.

    ``offsets`` has one entry more than there are texts; text ``i`` is
    ``data[offsets[i]:offsets[i + 1]]``. Null texts are empty.
    """

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def running_hash(self, fold_case: bool = False) -> np.ndarray:
        """Prefix sums from which ``hash_spans`` takes the hash of any byte span."""
        n = len(self.data)
        values = (_LOWER_VALUE if fold_case else _BYTE_VALUE)[self.data]
        values *= _power_table(_BASE, n)[:n]
        total = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values, out=total[1:])
        return total

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end byte of every word; a word never reaches into the next text."""
        return self.runs((~_SPACE[self.data]).view(np.uint8))

    def tokens(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end byte of every word, cut where letters and punctuation meet."""
        return self.runs(_CLASS[self.data])

    def runs(self, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end byte of every run of bytes of one kind, those of kind 0 left out."""
        n = len(self.data)
        edge = np.zeros(n + 1, dtype=bool)
        edge[self.offsets] = True
        edge[1:n] |= kinds[1:] != kinds[:-1]
        starts = np.flatnonzero(edge[:n] & (kinds != 0))
        ends = np.flatnonzero(edge[1:] & (kinds != 0)) + 1
        return starts, ends

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end byte of every line, split at each line feed as ``str.split`` does."""
        breaks = np.flatnonzero(self.data == 0x0A)
        starts = np.sort(np.concatenate([self.offsets[:-1], breaks + 1]), kind="stable")
        ends = np.sort(np.concatenate([self.offsets[1:], breaks]), kind="stable")
        return starts, ends

    def first_lines(self) -> np.ndarray:
        """Offsets that cut the lines into texts; a text has one line more than line feeds."""
        breaks = np.append(0, np.cumsum(self.data == 0x0A))
        return breaks[self.offsets] + np.arange(len(self.offsets))

    def owners(self, starts: np.ndarray) -> np.ndarray:
        """Number of the text that holds each start byte (of non-empty spans)."""
        return np.searchsorted(self.offsets, starts, side="right") - 1

    def per_text(self, starts: np.ndarray) -> np.ndarray:
        """Offsets that cut spans in order (by start byte, none empty) into texts."""
        return np.searchsorted(starts, self.offsets, side="left")


def hash_spans(running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span; equal bytes have equal hashes wherever they stand."""
    raw = running[ends] - running[starts]
    if len(starts):
        raw *= _power_table(_BASE_INVERSE, int(starts.max()))[starts]
    return mix(raw ^ ((ends - starts).astype(np.uint64) * _STEP))


def window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` words in order, one for each possible first word."""
    n = len(word_hashes) - width + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    total = word_hashes[:n].copy()
    for i in range(1, width):
        total *= _STEP
        total += word_hashes[i:i + n]
    return mix(total)


def texts_of(column: pa.Array) -> Texts:
    """View an Arrow string column as bytes and offsets, nulls as empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, ends, data = column.buffers()
    if not len(column):
        return Texts(np.empty(0, dtype=np.uint8), np.zeros(1, dtype=np.int64))
    offsets = np.frombuffer(ends, dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if data is None:
        return Texts(np.empty(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64))
    view = np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]]
    return Texts(view, offsets - offsets[0])


def slices(batch: pa.RecordBatch, column: str,
           slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut a record batch into parts of about ``slice_bytes`` of text each, whole rows only."""
    texts = texts_of(batch.column(batch.schema.get_field_index(column)))
    first = 0
    while first < len(texts):
        limit = texts.offsets[first] + slice_bytes
        last = max(first + 1, int(np.searchsorted(texts.offsets, limit, side="right")) - 1)
        start, end = texts.offsets[first], texts.offsets[last]
        yield (batch.slice(first, last - first),
               Texts(texts.data[start:end], texts.offsets[first:last + 1] - start))
        first = last
