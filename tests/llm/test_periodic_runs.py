"""Periodic runs against a search over all starts and periods."""

from __future__ import annotations

import random
import re
import time

import numpy as np

from basketry.llm.periodic_runs import periodic_runs, runs_within, text_runs


def plain_runs(words, min_words=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(min_words, 2 * period):
                found.setdefault((start, end), period)
            start = max(start + 1, end - period + 1)
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def plain_collapsed(words, runs):
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up(draw):
    """Words with planted repeats, some of them nested, overlapping or cut short."""
    words = []
    for _ in range(draw.randrange(1, 7)):
        part = draw.choices("abcdefghij"[: draw.choice((1, 2, 3, 10))], k=draw.randrange(0, 40))
        words += (part * draw.choice((1, 1, 2, 3, 9)))[: draw.randrange(1, 200)]
    return [w.encode() for w in words]


def test_runs_match_search():
    draw = random.Random(3)
    texts = [made_up(draw) for _ in range(600)]
    some = 0
    for words, runs in zip(texts, text_runs(texts)):
        assert runs == plain_runs(words), words
        some += bool(runs)
    assert some > 200
    for words in texts[:200]:
        codes = np.array([w[0] for w in words], np.int64)
        assert sorted(runs_within(codes, 5), key=lambda r: (r[0], r[2])) == plain_runs(words, 5)


def test_odd_texts(spark, odd_docs, no_docs):
    got = periodic_runs(odd_docs).collect()
    assert len(got) == odd_docs.count()
    texts = {}
    for r in odd_docs.collect():
        texts.setdefault(r.doc_id, re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
    for r in got:
        words = texts[r.doc_id]
        runs = [tuple(x) for x in r.runs]
        if len(words) < 5000:
            assert runs == plain_runs(words)
        else:
            assert runs == [(0, len(words), 15)]
        assert r.collapsed == plain_collapsed(words, runs)
    assert periodic_runs(no_docs).count() == 0


def test_long_texts_take_little_time():
    draw = random.Random(1)
    n = 200_000
    same = [b"a"] * n
    few = [b"%d" % draw.randrange(30) for _ in range(n)]
    # Splits by one word at each end in every round.
    nested = [b"%d" % i for i in range(n // 2)] + [b"%d" % i for i in reversed(range(n // 2))]
    began = time.monotonic()
    assert text_runs([same]) == [[(0, n, 1)]]
    text_runs([few]), text_runs([nested])
    assert time.monotonic() - began < 60
