"""Sequences hold every token once; sources meet their targets."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketry.llm import mixing, packing


def test_plan_places_every_piece_once():
    rng = random.Random(1)
    for capacity, lengths in ((50, [rng.randint(1, 50) for _ in range(400)]), (20, [7] * 31), (10, [1] * 95), (64, [])):
        counts = Counter(lengths)
        total = Counter()
        ranks = Counter()
        for length, first, sequence, offset, each in sorted(packing.plan(counts, capacity)):
            assert first == ranks[length]
            later = [r[1] for r in packing.plan(counts, capacity) if r[0] == length and r[1] > first]
            n = (min(later) if later else counts[length]) - first
            ranks[length] += n
            for k in range(n):
                total[sequence + k // each] += length
        assert ranks == counts and all(size <= capacity for size in total.values())
        # No two sequences would fit into one.
        assert len(total) < 2 or sum(sorted(total.values())[:2]) > capacity


def test_sequences_round_trip(odd_docs, no_docs):
    pieces = packing.pack(packing.tokenized_pieces(odd_docs, packing.tokenizer_path(), 64), 64)
    rows = pieces.collect()
    sequences, docs = {}, {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert sequences.get(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] = r.offset + r.length
        docs.setdefault(r.doc_id, []).append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
    assert max(sequences.values()) <= 64
    tokenizer = Tokenizer.from_file(packing.tokenizer_path())
    for r in odd_docs.collect():
        if r.doc_id != 8:  # two rows share this id
            want = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0]
            assert [i for _, ids in sorted(docs[r.doc_id]) for i in ids] == want
    assert packing.pack(packing.tokenized_pieces(no_docs, packing.tokenizer_path())).count() == 0


@pytest.mark.parametrize("text", ["It's I'LL don'T 's.", "ΣΑΣ <|endoftext|> x", "é é İ. ǅ, ªb ² ½ ⅷ", "a\x1cb c d\x85e", "a1b22?!... \U0001f600‍"])
def test_ids_are_those_of_the_tokenizer(text):
    with open(packing.tokenizer_path(), encoding="utf-8") as file:
        model = file.read()
    want = Tokenizer.from_str(model).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(packing.word_tokenizer(model).ids(text), "<u4").tolist() == want


def test_sources_meet_their_targets(spark, sf001):
    got = mixing.document_mix(spark, sf001)
    rows = got.collect()
    assert all(0 <= r.taken <= 3 * r.size for r in rows)
    sources = got.groupBy("source_size", "target").agg(F.sum("taken").alias("taken")).collect()
    assert sum(r.target for r in sources) == pytest.approx(sum(r.source_size for r in sources))
    assert all(abs(r.taken - r.target) <= 0.02 * r.target for r in sources)
    assert sorted(rows) == sorted(mixing.document_mix(spark, sf001).collect())


def test_small_blocks_balance_too(spark):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.array_join(F.array_repeat(F.lit("w"), (F.col("id") % 50 + 1).cast("int")), " ").alias("text")
    ).union(spark.createDataFrame([(9000, "t", "w " * 40000)], "doc_id long, source string, text string"))
    got = mixing.mix_sources(docs, block_rows=200).where("source_size = 76500").select(F.sum(F.col("size") * F.col("copies")), F.max("target")).first()
    assert abs(got[0] - got[1]) <= 2


def test_targets_stop_at_three_times_the_source(spark):
    sizes = spark.createDataFrame([("a", 1000), ("b", 10), ("c", 1000), (None, 5)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # b stops at 30; NULL comes last, with weight 1; it stops at 15; a and c share the rest as 1 to 3.
    assert got == pytest.approx({"a": 492.5, "b": 30, "c": 1477.5, None: 15})


def test_mix_of_odd_rows(odd_docs, no_docs):
    got = mixing.mix_sources(odd_docs)
    assert got.count() == odd_docs.count() and mixing.take_mix(odd_docs).columns == odd_docs.columns
    assert mixing.mix_sources(no_docs).count() == 0


def test_rows_without_ids_meet_the_targets(spark):
    rows = [(None, source, "word " * 10) for source, n in (("a", 300), ("b", 300), ("c", 60)) for _ in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    taken = {r.source: 10 * r["count"] for r in mixing.take_mix(docs).groupBy("source").count().collect()}
    sizes = docs.groupBy("source").agg((F.count("text") * 10).alias("source_size"))
    for r in mixing.source_targets(sizes).collect():
        assert abs(taken[r.source] - r.target) <= 20
