"""Ranked search against scores of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from basketry.llm import ranked_search
from basketry.llm.ranked_search import Shard, benchmark_documents, search, search_shard


def plain_terms(text):
    return [re.sub("[A-Z]", lambda m: m.group().lower(), t) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def plain_ranking(docs, items, top=10):
    """(item_id, rank, doc_id, score) by scoring all documents."""
    held = [(i, Counter(plain_terms(text))) for i, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    holders = Counter(t for _, c in held for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * k + 1))) for t, k in holders.items()}
    rows = []
    for item_id, text in items:
        scored = []
        for doc_id, counts in held:
            m = 25 + 75 * counts.total() * n_docs // max(n_terms, 1)
            score = sum(weight[t] * (10**9 * counts[t] // (1000 * counts[t] + 8 * m)) for t in plain_terms(text) if t in counts)
            if score > 0:
                scored.append((-score, doc_id is None, doc_id))
        rows += [(item_id, k + 1, doc_id, -score) for k, (score, _, doc_id) in enumerate(sorted(scored)[:top])]
    return sorted(rows, key=repr)


def found_rows(found):
    return sorted(((r.item_id, r["rank"], r.doc_id, r.score) for r in found.collect()), key=repr)


def test_benchmark_matches_plain_ranking(spark, sf0001):
    read = lambda name, key: [tuple(r) for r in spark.read.parquet(f"{sf0001}/{name}.parquet").select(key, "text").collect()]
    assert found_rows(benchmark_documents(spark, sf0001)) == plain_ranking(read("documents", "doc_id"), read("benchmark", "item_id"))


def test_odd_rows(spark, odd_docs, no_docs, monkeypatch):
    items = [(1, "The CAT, the cat; straße"), (2, None), (3, ""), (None, "12 \U0001f600 34"), (4, "nowhere"), (5, "dog door one"), (5, "two")]
    asked = spark.createDataFrame([(*r, "en") for r in items], "item_id long, text string, score string")
    want = plain_ranking([(r.doc_id, r.text) for r in odd_docs.collect()], items)
    assert want and found_rows(search(odd_docs, asked)) == want
    monkeypatch.setattr(ranked_search, "QUERIES_TOGETHER", 2)
    assert found_rows(search(odd_docs, asked, 10)) == want
    assert search(no_docs, asked).count() == 0 and search(odd_docs, asked.limit(0)).count() == 0


def test_blocks_are_skipped_only_when_they_cannot_count():
    """Documents on a few themes: many blocks are skipped, and the best are those of a full scan, ties included."""
    draw = np.random.default_rng(2)
    n, n_terms, per_theme = 6000, 400, 40
    held = []
    for _ in range(n):
        theme = draw.integers(10) * per_theme
        held.append(np.unique(np.concatenate([draw.integers(theme, theme + per_theme, 12), [399]])))
    sizes = np.array([len(x) for x in held])
    term = np.concatenate(held)
    value = draw.integers(1, 6, len(term)) * np.where(term == 399, 1, 10)
    shard = Shard(np.arange(n)[::-1].copy(), sizes, term, value, draw.standard_normal((n_terms, ranked_search.AXES)))
    skipped = 0
    for _ in range(60):
        theme = draw.integers(10) * per_theme
        query = {int(t): int(draw.integers(1, 3)) for t in [*draw.integers(theme, theme + per_theme, 5), 399]}
        asked = np.zeros(n_terms, np.int64)
        asked[list(query)] = list(query.values())
        scores = np.add.reduceat(asked[term] * value, np.cumsum(sizes) - sizes)
        want = sorted(zip((-scores).tolist(), shard.ids.tolist()))[:10]
        assert search_shard(shard, query, [], 10) == want
        least = -want[-1][0]
        hopeful = set(shard.hopeful(399, asked, least).tolist())
        assert {i for i in range(n) if scores[i] >= least} <= hopeful
        skipped += n - len(hopeful)
    assert skipped > 60 * n * 0.5
