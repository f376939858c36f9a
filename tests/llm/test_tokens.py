"""Token ids, token files and packing against the tokenizer libraries themselves."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from wardline.llm import byte_bpe, packing, token_files
from wardline.llm.elias_fano import EliasFano
from wardline.llm.tokens import SPLIT_PATTERN, read_ranks, tokenizer_file


@pytest.fixture(scope="module")
def encode():
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def _crc(ids) -> int:
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 10**7), max_size=700))
def test_elias_fano_round_trip_and_select(values):
    values = sorted(values)
    coded, end = EliasFano.from_bytes(data := EliasFano.of(np.array(values, dtype=np.uint64)).to_bytes())
    assert end == len(data) and coded.values().tolist() == values
    assert [coded.select(i) for i in range(0, len(values), 7)] == values[::7]


@pytest.mark.parametrize("wide", [False, True])
def test_files_hold_all_ids_in_order(docs, encode, odd_texts, tmp_path, wide):
    rows = [(7 * i % 13 - 3, t) for i, t in enumerate(odd_texts)] + [(None, "no id"), (2, "again"), (2, "again")]
    path = str(tmp_path / "ids")
    token_files.write_token_files(docs(rows).withColumnRenamed("text", "text"), path,
                                  tokenizer_file("byte_bpe_50k.json"), wide)
    found = token_files.read_token_files(docs(rows).sparkSession, path, with_ids=True).collect()
    found.sort(key=lambda r: (r.shard, r.shard_start))
    got = [(r.doc_id, np.frombuffer(r.ids, dtype="<u4").tolist()) for r in found]
    key = lambda r: (r[0] is not None, r[0] or 0, r[1])
    assert sorted(got, key=key) == sorted([(i, encode(t) + [0]) for i, t in rows], key=key)
    assert [i for i, _ in got] == sorted((i for i, _ in rows), key=lambda i: (i is not None, i or 0))
    first = next(p for p in sorted((tmp_path / "ids").glob("part-*")) if p.stat().st_size)
    file = token_files.TokenFile(np.memmap(first, dtype=np.uint8, mode="r").tobytes())
    assert file[len(file) - 1][-1] == 0


def test_empty_table_gives_no_rows(docs, tmp_path):
    none, vocabulary = docs([]), tokenizer_file("byte_bpe_50k.json")
    token_files.write_token_files(none, str(tmp_path / "none"), vocabulary)
    assert token_files.read_token_files(none.sparkSession, str(tmp_path / "none")).count() == 0
    assert packing.pack_documents(none, vocabulary).count() == 0


def test_packing_places_every_id_once(docs, encode, odd_texts):
    rows = list(enumerate([*odd_texts, *["some words here"] * 50]))
    pieces = packing.pack_documents(docs(rows), tokenizer_file("byte_bpe_50k.json"), size=64, open_sequences=4,
                                    with_ids=True).collect()
    whole, filled = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.piece)):
        ids = np.frombuffer(p.ids, dtype="<u4").tolist()
        assert (p.start, p.length, p.ids_crc32) == (len(whole.setdefault(p.doc_id, [])), len(ids), _crc(ids))
        assert p.piece == 0 or p.length == 64
        whole[p.doc_id] += ids
        filled.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert whole == {i: encode(t) + [0] for i, t in rows}
    for spans in filled.values():
        ends = np.cumsum([length for _, length in sorted(spans)])
        assert [0, *ends[:-1]] == [offset for offset, _ in sorted(spans)] and ends[-1] <= 64


def test_best_fit_takes_the_tightest_and_closes_the_fullest():
    bins = packing.BestFit(10, 2)
    assert [bins.place(n) for n in (6, 7, 3, 5, 4)] == [(0, 0), (1, 0), (1, 7), (2, 0), (0, 6)]
    assert bins.place(9)[0] == 3 and bins.place(9)[0] == 4 and bins.place(5) == (2, 5)


def test_long_texts_in_chunks_have_the_ids_of_whole_texts(docs, odd_texts):
    import tiktoken
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    with open(ranks, "rb") as f:
        whole = tiktoken.Encoding("whole", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(f.read()),
                                  special_tokens={})
    rows = list(enumerate([*odd_texts, "ab  cd'll 12\n\n " * 30, "z" * 300 + " end of it " * 9]))
    coded = byte_bpe.encode_documents(docs(rows), ranks, chunk=50, overlap=12)
    got = {r.doc_id: r for r in byte_bpe.digest_ids(coded, ranks).collect()}
    for i, text in rows:
        ids = whole.encode_ordinary(text or "")
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_a_long_run_without_boundaries_does_not_keep_the_rest_whole(spark):
    words = " ".join(f"word{i}" for i in range(400))
    text = words + "x" * 900 + " " + words + "é" * 300 + "\t\n  " + words
    cut = byte_bpe.pieces(spark.createDataFrame([("a", text), ("b", "y" * 700), ("c", " " * 600 + "end")],
                                                "key string, text string"), 100, 20).collect()
    joined = {key: "".join(r.text for r in sorted(cut, key=lambda r: r.piece) if r.key == key) for key in "abc"}
    assert joined == {"a": text, "b": "y" * 700, "c": " " * 600 + "end"}
    assert max(len(r.text) for r in cut if r.key == "a") < 1200
    import regex
    ends = {m.end() for m in regex.finditer(SPLIT_PATTERN, text)}
    place = 0
    for r in sorted((r for r in cut if r.key == "a"), key=lambda r: r.piece):
        place += len(r.text)
        assert place in ends
