"""Quality model, line rules, repeated lines and URL rules on small made-up rows."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from wardline.llm import line_rules, quality_model, repeated_lines, url_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _prose(seed: int, words: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abdeilnorstu", k=draw.randint(2, 8))) for _ in range(words)) + "."


def test_model_tells_held_out_junk_from_prose(docs):
    texts = [(i, _prose(i) if i % 3 else _prose(i).replace(" ", " | ")) for i in range(240)]
    labels = docs([(i, int(i % 3 > 0)) for i in range(160)], "doc_id long, quality int")
    weights = quality_model.train(docs(texts), labels, "quality")
    found = {r.doc_id: r.score for r in quality_model.score(docs([*texts, (900, None), (901, "")]), weights).collect()}
    assert all((found[i] >= 0.5) == (i % 3 > 0) for i in range(160, 240))
    assert 0 <= found[900] == found[901] <= 1


def test_model_without_labels_scores_one_half(docs):
    weights = quality_model.train(docs([(1, "a b")]), docs([], "doc_id long, quality int"), "quality")
    assert quality_model.score(docs([(1, "a b")]), weights).first().score == 0.5


def _counts(text):
    words, windows = WORD.findall(text or ""), {}
    for i in range(len(words) - 7):
        windows.setdefault(tuple(words[i:i + 8]), []).append(i)
    repeated = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(8)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def test_counts_match_brute_force(docs, odd_texts):
    draw = random.Random(5)
    texts = [*odd_texts, *("".join(draw.choices(["a ", "b ", "é#", "\n", "x y\n"], k=60)) for _ in range(80))]
    got = {r.doc_id: r for r in line_rules.judge_documents(docs(list(enumerate(texts)))).collect()}
    for i, text in enumerate(texts):
        want = _counts(text)
        assert tuple(got[i][c] for c in line_rules.COUNTS) == want
        assert got[i].base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])


def test_failing_lines_go_and_documents_that_lose_too_much(docs):
    good, menu = _prose(1), " | ".join(_prose(8, 9).split())
    notice = "We use cookies, accept the privacy policy"
    rows = [(1, f"{good}\n{menu}\n{notice}"), (2, f"{_prose(2, 15)}\n{menu}\n{menu} | x"), (3, None)]
    got = {r.doc_id: r for r in line_rules.judge_documents(docs(rows), with_text=True).collect()}
    assert got[1].kept and got[1].clean_text == good
    assert not got[2].kept and not got[3].kept


def test_failing_lines_go_from_texts_that_begin_with_a_line_feed(docs):
    good, menu = _prose(1), " | ".join(_prose(8, 9).split())
    rows = [(1, good), (2, f"\n{menu}\n{good}"), (3, f"\n\n{good}\n{menu}\n"), (4, ""), (5, f"\n{menu}")]
    got = {r.doc_id: r.clean_text for r in line_rules.judge_documents(docs(rows).coalesce(1), with_text=True).collect()}
    assert got == {1: good, 2: f"\n{good}", 3: f"\n\n{good}\n", 4: "", 5: ""}


def test_later_copies_of_long_runs_are_deleted(docs):
    run, other = "\n".join(_prose(i, 20) for i in range(3)), _prose(9)
    rows = [(1, f"start\n{run}\nend"), (2, f"{other}\n{run}"), (3, f"{_prose(7, 9)}\nend\nstart"), (4, run),
            (5, None), (None, other), (6, ""), (6, "")]
    got = sorted((str(r.doc_id), r.text or "", [tuple(x) for x in r.removed])
                 for r in repeated_lines.remove_repeated_lines(docs(rows).withColumn("removed", F.lit(1))).collect())
    assert got == sorted([("1", rows[0][1], []), ("2", other, [(1, 3)]), ("3", rows[2][1], []), ("4", "", [(0, 3)]),
                          ("5", "", []), ("None", "", [(0, 1)]), ("6", "", []), ("6", "", [])])


def test_repeated_runs_match_brute_force(docs):
    draw = random.Random(11)
    texts = ["\n".join(draw.choices("abc", k=draw.randint(1, 12))) for _ in range(12)]
    lines = [t.split("\n") for t in texts]
    covered = {(r.doc_id, i) for r in repeated_lines.repeated_runs(docs(list(enumerate(texts)))).collect()
               for i in range(r.start, r.start + r.lines)}
    longest = max((r.lines for r in repeated_lines.repeated_runs(docs(list(enumerate(texts)))).collect()))
    places = [(d, i) for d, own in enumerate(lines) for i in range(len(own))]
    first = {lines[d][i]: (d, i) for d, i in reversed(places)}
    assert covered == {(d, i) for d, i in places if first[lines[d][i]] != (d, i)}

    def common(a, b):
        n = 0
        while a[1] + n < len(lines[a[0]]) and b[1] + n < len(lines[b[0]]) and (
                lines[a[0]][a[1] + n] == lines[b[0]][b[1] + n]):
            n += 1
        return n
    assert longest >= max(common(a, b) for k, a in enumerate(places) for b in places[:k])


def test_lines_that_repeat_only_one_by_one_stay(docs):
    a, b, c = (_prose(i, 20) for i in range(3))
    rows = [(1, f"{a}\nx"), (2, f"{b}\ny"), (3, f"{c}\nz"), (4, f"{a}\n{b}\n{c}"), (5, f"{b}\n{c}\n{a}")]
    got = {r.doc_id: r.text for r in repeated_lines.remove_repeated_lines(docs(rows)).collect()}
    assert got == dict(rows) | {5: a}


@pytest.mark.parametrize("min_words", [1, 4, 7])
def test_deleted_lines_match_brute_force_over_runs(docs, min_words):
    draw = random.Random(min_words)
    texts = ["\n".join(draw.choices(["a", "b c", "", "d e f", "g g g g g"], [5, 4, 2, 1, 1], k=draw.randint(1, 30)))
             for _ in range(14)]
    texts += [texts[3], "a\n" * 40, "\n" * 20 + texts[5]]
    lines = [t.split("\n") for t in texts]
    seen, deleted = {}, set()
    for d, own in enumerate(lines):
        for i in range(len(own)):
            for end in range(i + 1, len(own) + 1):
                run = tuple(own[i:end])
                if seen.setdefault(run, (d, i)) != (d, i) and len(WORD.findall(" ".join(run))) >= min_words:
                    deleted |= {(d, k) for k in range(i, end)}
    rows = [*enumerate(texts), (13, texts[13])]
    got = repeated_lines.remove_repeated_lines(docs(rows), min_words).collect()
    assert len(got) == len(rows)
    for r in got:
        assert {i for x in r.removed for i in range(x.start, x.start + x.lines)} == {
            i for d, i in deleted if d == r.doc_id}
        assert r.text == "\n".join(x for i, x in enumerate(lines[r.doc_id]) if (r.doc_id, i) not in deleted)


@pytest.mark.parametrize("url, rule, verdict", [
    ("http://a.example.org/x", "org/", "allow"), ("http://EXAMPLE.org/es/1", "example.org/es/", "block"),
    ("http://example.org/es", "org/", "allow"), ("http://www.example.org/en/17", "example.org/en/1", "block"),
    ("http://notexample.org/es/", "org/", "allow"), ("http://org", None, "allow"), ("x.com/fr/", None, "allow"),
    ("https://b.com/de/?q=1#top", "com/de/", "block"), ("https://b.com?/de/", None, "allow"), (None, None, "allow")])
def test_longest_url_rule_decides(docs, url, rule, verdict):
    row = url_rules.judge_urls(docs([(1, url)], "page_id long, url string"), url_rules.CRAWL_RULES).first()
    assert (row.rule, row.verdict) == (rule, verdict)
