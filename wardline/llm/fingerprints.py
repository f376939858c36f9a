"""Document fingerprints that tell how two versions differ: invertible Bloom lookup sketches.

A text is cut into short blocks at its paragraph ends and, inside a paragraph,
after words that a hash picks, so an edit changes the blocks around it and no
others. Every block digest is added to three cells of a small table. The
tables of two versions subtract cell by cell; what both share cancels out, and
peeling the cells that hold one digest recovers the digests that differ. If a
table is too small for the differences, larger ones are built until peeling
succeeds, so a likeness is always exact over the blocks.

A fingerprint is the smallest table, written in base64. Null and blank texts
have no block; two of them are alike (1.0), one and another text are not (0.0).
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardline.llm.words import Texts, hash_spans, mix, slices, texts_of

#: One word in so many ends a block.
BLOCK_WORDS = 8
#: Cells of the table that is a text's fingerprint; three parts, one cell of each per digest.
CELLS = 24
GROWTH = 4
_CHECK = np.uint64(0xA24BAED4963EE407)


def block_digests(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The distinct block digests of each text, and the offsets that cut them into texts."""
    starts, ends = texts.words()
    if not len(starts):
        return np.empty(0, dtype=np.uint64), np.zeros(len(texts) + 1, dtype=np.int64)
    running = texts.running_hash()
    last = hash_spans(running, starts, ends) % np.uint64(BLOCK_WORDS) == 0
    feeds = np.append(0, np.cumsum(texts.data == 0x0A))
    owner = texts.owners(starts)
    last[:-1] |= (feeds[starts[1:]] != feeds[ends[:-1]]) | (owner[1:] != owner[:-1])
    last[-1] = True
    first = np.append(True, last[:-1])
    digests = hash_spans(running, starts[first], ends[last])
    owner = owner[first]
    one = _first_of_each(owner, digests)
    return digests[one], np.searchsorted(owner[one], np.arange(len(texts) + 1))


class Tables:
    """One lookup table of ``cells`` cells for each of ``n`` texts, as flat arrays."""

    def __init__(self, n: int, cells: int):
        self.n, self.cells = n, cells
        self.count = np.zeros(n * cells, dtype=np.int64)
        self.keys = np.zeros(n * cells, dtype=np.uint64)
        self.checks = np.zeros(n * cells, dtype=np.uint64)

    def add(self, digests: np.ndarray, owner: np.ndarray, sign: np.ndarray | int = 1) -> None:
        """Add (or with ``sign`` -1 take away) digests in the tables of their owners."""
        third = self.cells // 3
        sign = np.broadcast_to(np.asarray(sign, dtype=np.int64), digests.shape)
        factor = sign.astype(np.uint64)
        keys, checks = digests * factor, mix(digests ^ _CHECK) * factor
        for part in range(3):
            cell = mix(digests + np.uint64(part + 1)) % np.uint64(third)
            at = owner * self.cells + part * third + cell.astype(np.int64)
            np.add.at(self.count, at, sign)
            np.add.at(self.keys, at, keys)
            np.add.at(self.checks, at, checks)

    def minus(self, other: Tables) -> Tables:
        out = Tables(self.n, self.cells)
        out.count = self.count - other.count
        out.keys = self.keys - other.keys
        out.checks = self.checks - other.checks
        return out

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Recover the digests: them, their owners, their signs, and which tables came out empty."""
        found = []
        at = np.flatnonzero(np.abs(self.count) == 1)
        while len(at):
            sign = self.count[at]
            digests = self.keys[at] * sign.astype(np.uint64)
            pure = mix(digests ^ _CHECK) == self.checks[at] * sign.astype(np.uint64)
            owner = at // self.cells
            owner, digests, sign = owner[pure], digests[pure], sign[pure]
            if not len(digests):
                break
            one = _first_of_each(owner, digests)  # a digest may be alone in several cells
            owner, digests, sign = owner[one], digests[one], sign[one]
            self.add(digests, owner, -sign)
            found.append((digests, owner, sign))
            at = np.flatnonzero(np.abs(self.count) == 1)
        empty = ~((self.count != 0) | (self.keys != 0)).reshape(self.n, self.cells).any(axis=1)
        parts = [np.concatenate(x) for x in zip(*found)] if found else [
            np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)]
        return *parts, empty

    def texts(self) -> list[str]:
        """Each table as text: counts, keys and checks of its cells."""
        rows = np.concatenate([x.astype(kind).reshape(self.n, -1).view(np.uint8) for x, kind in (
            (self.count, "<i2"), (self.keys, "<u8"), (self.checks, "<u4"))], axis=1)
        return [base64.b64encode(row).decode() for row in rows]


def _first_of_each(owner: np.ndarray, digests: np.ndarray) -> np.ndarray:
    """Positions, sorted by owner and digest, of one of each distinct pair."""
    order = np.lexsort((digests, owner))
    digests, owner = digests[order], owner[order]
    return order[np.append(True, (digests[1:] != digests[:-1]) | (owner[1:] != owner[:-1]))]


Blocks = tuple[np.ndarray, np.ndarray]


def tables_of(blocks: Blocks, cells: int = CELLS, rows: np.ndarray | None = None) -> Tables:
    """Lookup tables of all texts, or of those numbered in ``rows``."""
    digests, bounds = blocks
    sizes = np.diff(bounds)
    if rows is None:
        rows = np.arange(len(sizes))
    sizes = sizes[rows]
    owner = np.repeat(np.arange(len(rows)), sizes)
    after = np.cumsum(sizes)
    at = np.repeat(bounds[rows] - (after - sizes), sizes) + np.arange(after[-1] if len(after) else 0)
    out = Tables(len(rows), cells)
    out.add(digests[at], owner)
    return out


def likeness(a: Blocks, b: Blocks) -> np.ndarray:
    """For each pair of texts, the blocks both have as a share of the blocks either has."""
    in_a, in_b = np.diff(a[1]), np.diff(b[1])
    shared = np.zeros(len(in_a))
    rows, cells = np.arange(len(in_a)), CELLS
    while len(rows):
        _, owner, sign, empty = tables_of(a, cells, rows).minus(tables_of(b, cells, rows)).peel()
        only_a = np.bincount(owner[sign > 0], minlength=len(rows))
        done = rows[empty]
        shared[done] = in_a[done] - only_a[empty]
        rows, cells = rows[~empty], cells * GROWTH
    either = in_a + in_b - shared
    return np.where(either > 0, shared / np.maximum(either, 1), 1.0)


def compare_versions(docs: DataFrame, versions: Sequence[str]) -> DataFrame:
    """Fingerprint ``text`` and its other ``versions`` (names of text columns), and compare them.

    The texts are replaced by ``fingerprint``, and for each version ``v`` by
    ``v_fingerprint`` and ``near_v``, its likeness to ``text`` from 0 to 1.
    Other columns stay, unless they have one of these names. Repeated rows are
    each returned; an empty table gives an empty result.
    """
    added = {"fingerprint": "string"}
    for name in versions:
        added |= {f"{name}_fingerprint": "string", f"near_{name}": "double"}
    others = [c for c in docs.columns if c not in ("text", *versions, *added)]
    sent = docs.select(*others, "text", *versions)
    schema = sent.select(*others).schema
    for name, kind in added.items():
        schema = schema.add(name, kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, "text"):
                own = block_digests(texts)
                columns = [*part.columns[:len(others)], pa.array(tables_of(own).texts(), type=pa.string())]
                for at in range(len(versions)):
                    version = block_digests(texts_of(part.column(len(others) + 1 + at)))
                    columns += [pa.array(tables_of(version).texts(), type=pa.string()),
                                pa.array(likeness(own, version))]
                yield pa.record_batch(columns, names=[*others, *added])

    return sent.mapInArrow(run, schema)
