"""The corpus jobs and the pipeline over a small folder, each against a plain version of what it promises."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wardline.llm import (byte_bpe, line_rules, near_copies, packing, quality_model, shards, token_files,
                          url_rules)
from wardline.llm.tokens import SPLIT_PATTERN, read_ranks, tokenizer_file
from wardline.llm.words import texts_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Names that operators use for columns of their own; the documents of the test have them too.
CLASHING = ("kept", "score", "removed", "runs", "_id", "_hash", "row", "n_words", "text_hash", "clean_text", "part",
            "component_id", "label")


def prose(seed: int, words: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice("the of river stone walks under morning light and old garden wall sings"
                                " while seven birds carry grain over quiet fields".split()) + str(draw.randrange(9))
                    for _ in range(words))


@pytest.fixture(scope="module")
def documents(odd_texts):
    texts = [*odd_texts, *(prose(i) for i in range(40)), prose(3), prose(4) + " end", "junk " * 50, prose(99, 3000)]
    return [(3 * i + 2, text) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def folder(spark, documents, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in documents], "doc_id long, text string, n_chars long")
    docs.select("*", *[F.lit(f"own {c}").alias(c) for c in CLASHING]).repartition(3).write.parquet(
        str(path / "documents.parquet"))
    labels = [(i, int("junk" not in (t or "junk"))) for i, t in documents if i % 2]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(str(path / "labels.parquet"))
    pages = ["http://a.example.org/es/x", "https://WWW.b.com/de/1", "http://c.com/fr/", "http://d.net", "no scheme", None]
    spark.createDataFrame(list(enumerate(pages)), "page_id long, url string").write.parquet(str(path / "pages.parquet"))
    return str(path)


@pytest.fixture(scope="module")
def encode():
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def crc(ids) -> int:
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def test_token_files_job(spark, folder, documents, encode):
    start, want = 0, []
    for doc_id, text in sorted(documents):
        ids = encode(text)
        want.append((doc_id, start, len(ids), crc(ids)))
        start += len(ids)
    assert sorted(map(tuple, token_files.token_files(spark, folder).collect())) == want


def test_quality_job_equals_plain_updates(spark, folder, documents):
    found = {r.doc_id: r for r in quality_model.scored_quality(spark, folder).collect()}
    held = {i: zlib.crc32(str(i).encode()) % 3 == 1 for i, _ in documents}
    known = spark.read.parquet(f"{folder}/labels.parquet").select("*", F.xxhash64("doc_id").alias("turn"))
    text = dict(documents)

    def shares(doc: str) -> dict[int, float]:
        columns = Counter(quality_model.features(texts_of(pa.array([doc or ""])))[0].tolist())
        return {c: 16 * n / sum(columns.values()) for c, n in columns.items()} | {-1: 1.0}

    z, n = defaultdict(float), defaultdict(float)

    def weight(c):
        return 0 if abs(z[c]) <= 0.02 else -(z[c] - math.copysign(0.02, z[c])) / ((1 + math.sqrt(n[c])) / 0.5 + 0.5)

    def chance(values):
        return 1 / (1 + math.exp(-sum(weight(c) * x for c, x in values.items())))


    for _ in range(3):
        for r in known.orderBy("turn").collect():
            if not held[r.doc_id]:
                values = shares(text[r.doc_id])
                slope = chance(values) - r.quality
                old = {c: weight(c) for c in values}
                for c, x in values.items():
                    g = slope * x
                    z[c] += g - (math.sqrt(n[c] + g * g) - math.sqrt(n[c])) / 0.5 * old[c]
                    n[c] += g * g
    assert len(found) == len(documents)
    for doc_id, doc in documents:
        row = found[doc_id]
        assert row.held_out == held[doc_id] and row.predicted == (row.score >= 0.5)
        assert row.score == pytest.approx(chance(shares(doc)), abs=1e-3)


def test_url_job(spark, folder):
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judged_pages(spark, folder).collect()}
    assert found == {0: ("a.example.org", "/es/x", "example.org/es/", "block"),
                     1: ("www.b.com", "/de/1", "com/de/", "block"), 2: ("c.com", "/fr/", "com/fr/", "allow"),
                     3: ("d.net", "", None, "allow"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow")}


def test_line_rules_job(spark, folder, documents):
    found = {r.doc_id: r for r in line_rules.judged_documents(spark, folder).collect()}
    for doc_id, text in documents:
        words = WORD.findall(text or "")
        runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {i + k for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for k in range(8)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        row = found[doc_id]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (row.kept and row.base_failed)


def test_shards_job(spark, folder, documents):
    found = {r.doc_id: r for r in shards.sharded_documents(spark, folder).collect()}
    slots = defaultdict(list)
    for doc_id, text in documents:
        row, raw = found[doc_id], (text or "").encode()
        assert (row.size, row.text_crc32, row.law) == (len(raw) + 1, zlib.crc32(raw), "key")
        assert 0 <= row.shard < 8 and row.grown_shard in (row.shard, 8)
        slots[row.shard].append(row.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_byte_bpe_job(spark, folder, documents):
    import tiktoken
    with open(tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = read_ranks(file.read())
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = {r.doc_id: r for r in byte_bpe.encoded_documents(spark, folder).collect()}
    for doc_id, text in documents:
        ids = library.encode_ordinary(text or "")
        assert found[doc_id].n_tokens == len(ids)
        assert found[doc_id].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert found[doc_id].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_packing_job(spark, folder, documents, encode):
    pieces = packing.packed_documents(spark, folder).collect()
    for doc_id, text in documents:
        ids, own = encode(text), sorted((r for r in pieces if r.doc_id == doc_id), key=lambda r: r.piece)
        assert [r.start for r in own] == [sum(r.length for r in own[:i]) for i in range(len(own))]
        assert sum(r.length for r in own) == len(ids)
        assert all(crc(ids[r.start:r.start + r.length]) == r.ids_crc32 for r in own)
    sequences = defaultdict(list)
    for r in pieces:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in map(sorted, sequences.values()):
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 2048


def test_near_copies_job(spark, folder, documents):
    found = {r.doc_id: r.component_id for r in near_copies.grouped_documents(spark, folder).collect()}
    by_text = {text: doc_id for doc_id, text in reversed(documents)}
    assert found[[i for i, t in documents if t == prose(3)][-1]] == by_text[prose(3)]
    assert found[by_text[prose(4) + " end"]] == by_text[prose(4)]
    assert found[by_text[prose(5)]] == by_text[prose(5)]


@pytest.mark.parametrize("number", range(4))
def test_stages_keep_columns_whatever_their_names(spark, folder, documents, number):
    name, stage = corpus_pipeline.STAGES[number]
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = stage(spark, docs, folder)
    assert found.columns == docs.columns
    rows = found.collect()
    assert 0 < len(rows) <= len(documents)
    text = dict(documents)
    for r in rows:
        assert all(r[c] == f"own {c}" for c in CLASHING)
        assert r.text == text[r.doc_id] or name in ("quality rules", "line dedup")
        assert r.n_chars == len(r.text or "")
    kept, by_text = {r.doc_id for r in rows}, {t: i for i, t in reversed(documents)}
    assert by_text[prose(5)] in kept
    if name in ("quality classifier", "quality rules"):
        assert by_text["junk " * 50] not in kept
    if name == "near-duplicate removal":
        assert by_text[prose(4) + " end"] not in kept and len(kept) < len(documents)
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_the_pipeline_packs_what_its_stages_keep(spark, folder, documents):
    packed = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    by_text = {t: i for i, t in reversed(documents)}
    assert by_text[prose(5)] in packed and by_text["junk " * 50] not in packed
    assert not packed & {by_text[prose(4) + " end"], by_text[None]}
