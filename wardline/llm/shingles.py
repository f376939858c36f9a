"""Word shingles of texts and similarity sketches of the sets they form."""

from __future__ import annotations

import numpy as np

from wardline.llm.words import Texts, hash_spans, mix, window_hashes

SHINGLE_WORDS = 5


def shingle_sets(texts: Texts, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted, and the offsets that cut them into texts.

    A shingle is ``width`` words in order, upper-case ASCII letters folded. A
    text with fewer words has all of them as its one shingle; a text without
    words has none.
    """
    starts, ends = texts.words()
    words = hash_spans(texts.running_hash(fold_case=True), starts, ends)
    bounds = texts.per_text(starts)
    count = np.diff(bounds)
    owner = np.repeat(np.arange(len(texts)), count)
    runs = window_hashes(words, width)
    whole = owner[width - 1:] == owner[:len(runs)]
    runs, owner = runs[whole], owner[:len(runs)][whole]
    for i in np.flatnonzero((count > 0) & (count < width)).tolist():
        own = words[bounds[i]:bounds[i + 1]]
        runs, owner = np.append(runs, window_hashes(own, len(own))), np.append(owner, i)
    order = np.lexsort((runs, owner))
    runs, owner = runs[order], owner[order]
    fresh = np.ones(len(runs), dtype=bool)
    fresh[1:] = (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])
    return runs[fresh], np.searchsorted(owner[fresh], np.arange(len(texts) + 1))


def sketch(sets: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """Fast similarity sketches: one row of ``size`` coordinates for each set.

    In each round every element of a set falls into one coordinate chosen by
    its hash, and a coordinate keeps the smallest value of the first round that
    reached it. After ``size`` such rounds, element by element, coordinate
    ``i`` is filled in round ``size + i`` by all elements, so every coordinate
    of a set with elements gets a value. Two sets agree in a coordinate with a
    chance equal to their similarity, and the share of coordinates they agree
    in is as concentrated around it as with ``size`` independent hashes, at a
    cost of about ``size * log(size)`` beyond one pass over the set.
    """
    n = len(bounds) - 1
    out = np.full(n * size, np.iinfo(np.uint64).max, dtype=np.uint64)
    owner = np.repeat(np.arange(n), np.diff(bounds))
    elements = sets
    for turn in range(2 * size):
        if not len(elements):
            break
        hashes = mix(elements + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % 2**64))
        if turn < size:
            at = (hashes % np.uint64(size)).astype(np.int64)
        else:
            at = turn - size
        values = (hashes >> np.uint64(12)) | (np.uint64(turn) << np.uint64(52))
        np.minimum.at(out, owner * size + at, values)
        short = (out.reshape(n, size) == np.iinfo(np.uint64).max).any(axis=1)[owner]
        elements, owner = elements[short], owner[short]
    return out.reshape(n, size)
