"""Quality rules that clean line by line, then reject documents that lost too much.

Each line is judged on its own: by its punctuation (too many symbols, too many
exclamation marks), as navigation (a row of short items between separators)
and as boilerplate (notices about cookies, copyright, scripts or signing in).
Failing lines are removed. A document is rejected if fewer than ``MIN_WORDS``
words or less than ``MIN_LEFT`` of its words remain, or if the text fails the
basic checks: under 20 words, or over 30 % of them in repeated runs of eight.

Words are runs without ASCII white space; lines are split at line feeds. Null
and blank texts have no words and are rejected. Nothing is cut: a text of any
length is judged whole. All counts of a batch are found on byte arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wardline.llm.words import Texts, hash_spans, slices, window_hashes
from wardline.sources.tables import scan_table

BASE_MIN_WORDS = 20
BASE_MAX_REPEATED = 30  # percent of words
REPEAT_WINDOW = 8
MIN_WORDS = 10
MIN_LEFT = 0.5

#: A line fails with more symbols than this share of its words.
MAX_SYMBOLS = 0.5
#: A line fails with more exclamation marks than this share of its words.
MAX_EXCLAMATIONS = 0.5
#: A line is navigation with more separators than this share of its words.
MAX_SEPARATORS = 0.25
#: A line with two of these words, at most ``NOTICE_WORDS`` long, is boilerplate.
NOTICES = ("accept", "browser", "click", "cookie", "cookies", "copyright", "disclaimer", "download",
           "enable", "javascript", "license", "licensed", "login", "newsletter", "password",
           "policy", "privacy", "register", "reserved", "rights", "signup", "subscribe", "terms")
NOTICE_WORDS = 40


def _marks(characters: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters.encode())] = True
    return table


_SYMBOLS = _marks("#*$%&|<>")
_BAD_SYMBOLS = _marks("#*$%&<>{}~^=\\")
_SEPARATORS = _marks("|>")
_EXCLAMATIONS = _marks("!")


def _counter(flags: np.ndarray) -> np.ndarray:
    """Running count, so that the number in any span is one subtraction."""
    return np.append(0, np.cumsum(flags))


def _notice_hashes() -> np.ndarray:
    joined = "".join(NOTICES).encode()
    ends = np.cumsum([len(w) for w in NOTICES])
    texts = Texts(np.frombuffer(joined, dtype=np.uint8), np.append(0, ends))
    return np.sort(hash_spans(texts.running_hash(True), texts.offsets[:-1], texts.offsets[1:]))


_NOTICE_HASHES = _notice_hashes()


def repeated_words(words: np.ndarray, bounds: np.ndarray, width: int = REPEAT_WINDOW) -> np.ndarray:
    """Per text, the words inside runs of ``width`` words that occur in it at least twice.

    ``words`` are word hashes and ``bounds`` cuts them into texts.
    """
    runs = window_hashes(words, width)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    whole = text[width - 1:] == text[:len(runs)]
    at = np.flatnonzero(whole)
    runs, text = runs[at], text[at]
    order = np.lexsort((runs, text))
    same = (runs[order][1:] == runs[order][:-1]) & (text[order][1:] == text[order][:-1])
    twice = np.zeros(len(order), dtype=bool)
    twice[1:] = same
    twice[:-1] |= same
    change = np.zeros(len(words) + 1, dtype=np.int64)
    first = at[order[twice]]
    np.add.at(change, first, 1)
    np.add.at(change, first + width, -1)
    return np.diff(_counter(np.cumsum(change[:-1]) > 0)[bounds])


@dataclass
class Judged:
    """Counts per text, and the lines of all texts with whether each is kept."""

    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray
    base_failed: np.ndarray
    kept: np.ndarray
    line_starts: np.ndarray
    line_ends: np.ndarray
    line_kept: np.ndarray


def judge(texts: Texts) -> Judged:
    """Apply the line rules and the document rules to a batch of texts."""
    data, n = texts.data, len(texts)
    starts, ends = texts.words()
    running = texts.running_hash()
    hashes = hash_spans(running, starts, ends)
    bounds = texts.per_text(starts)
    n_words = np.diff(bounds)
    characters = _counter((data & 0xC0) != 0x80)
    per_word = _counter(characters[ends] - characters[starts])
    n_repeat = repeated_words(hashes, bounds)

    line_starts, line_ends = texts.lines()
    first, last = np.searchsorted(starts, line_starts), np.searchsorted(starts, line_ends)
    line_words = last - first
    owner = np.repeat(np.arange(n), np.diff(texts.first_lines()))
    dup_lines = _later_copies(owner, hash_spans(running, line_starts, line_ends), line_words > 0)

    share = np.maximum(1, line_words)
    count = lambda table: np.subtract(*(_counter(table[data])[x] for x in (line_ends, line_starts)))
    folded = hash_spans(texts.running_hash(True), starts, ends)
    notice = _counter(np.isin(folded, _NOTICE_HASHES))
    line_kept = ((count(_BAD_SYMBOLS) <= MAX_SYMBOLS * share)
                 & (count(_EXCLAMATIONS) <= MAX_EXCLAMATIONS * share)
                 & (count(_SEPARATORS) <= MAX_SEPARATORS * share)
                 & ((notice[last] - notice[first] < 2) | (line_words > NOTICE_WORDS)))
    left = np.bincount(owner, weights=line_words * line_kept, minlength=n)
    base_failed = (n_words < BASE_MIN_WORDS) | (100 * n_repeat > BASE_MAX_REPEATED * n_words)
    kept = ~base_failed & (left >= MIN_WORDS) & (left >= MIN_LEFT * n_words)
    return Judged(n_words, np.diff(per_word[bounds]), np.diff(_counter(_SYMBOLS[data])[texts.offsets]),
                  np.bincount(owner[dup_lines], minlength=n), n_repeat, base_failed, kept,
                  line_starts, line_ends, line_kept)


def _later_copies(owner: np.ndarray, hashes: np.ndarray, counted: np.ndarray) -> np.ndarray:
    """Which counted lines equal an earlier one of the same text (as positions)."""
    at = np.flatnonzero(counted)
    order = at[np.lexsort((at, hashes[at], owner[at]))]
    same = ((hashes[order][1:] == hashes[order][:-1]) & (owner[order][1:] == owner[order][:-1]))
    return order[1:][same]


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judge_documents(docs: DataFrame, with_text: bool = False) -> DataFrame:
    """Replace ``text`` by its counts and verdict; other columns of these names are replaced too.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines equal to an earlier one), ``n_repeat_words``,
    ``base_failed`` and ``kept``; with ``with_text`` also ``clean_text``, the
    text without failing lines.
    """
    names = [*COUNTS, "base_failed", "kept", *["clean_text"] * with_text]
    kinds = dict.fromkeys(COUNTS, "long") | {"base_failed": "boolean", "kept": "boolean",
                                             "clean_text": "string"}
    others = [c for c in docs.columns if c not in (*names, "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, "text"):
                judged = judge(texts)
                values = [pa.array(getattr(judged, name)) for name in names[:7]]
                if with_text:
                    values.append(_without_failing_lines(part.column(len(others)), texts, judged))
                yield pa.record_batch([*part.columns[:-1], *values], names=[*others, *names])

    sent = docs.select(*others, "text")
    schema = sent.drop("text").schema
    for name in names:
        schema = schema.add(name, kinds[name])
    return sent.mapInArrow(run, schema)


def _without_failing_lines(column: pa.Array, texts: Texts, judged: Judged) -> pa.Array:
    """The texts as they were, those with failing lines cut down to the others."""
    if judged.line_kept.all():
        return column
    found = column.to_pylist()
    first_lines = texts.first_lines()
    failing = np.flatnonzero(np.diff(_counter(~judged.line_kept)[first_lines]))
    for i in failing.tolist():
        own = slice(first_lines[i], first_lines[i + 1])
        found[i] = "\n".join(line for line, kept in zip(found[i].split("\n"),
                                                        judged.line_kept[own]) if kept)
    return pa.array(found, type=pa.string())


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict for every document under ``root``."""
    return judge_documents(scan_table(spark, root, "documents", ["doc_id", "text"]))
