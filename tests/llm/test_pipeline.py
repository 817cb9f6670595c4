"""The whole pipeline on a small made-up table: which rows go, and what is left on disk."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline


def test_pipeline_drops_only_what_it_should(spark, tmp_path, monkeypatch):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    draw = random.Random(4)
    vocabulary = [a + b for a in "ba de fi go lu ma ne po ri su".split() for b in "ta ke li no ru".split()]
    prose = lambda: " ".join(draw.choices(vocabulary, k=120))
    texts = [prose() for _ in range(40)]
    rows = [(k if k % 5 else None, text, "en", "ab"[k % 2]) for k, text in enumerate(texts)]
    copies = [(100, texts[1], "en", "a"), (1, texts[1], "en", "a"), (None, "  " + texts[5], "en", "b"), (3, texts[2] + " ", "en", "a")]
    junk = [(101, None, "en", "a"), (102, "12 34 !!", "en", "a"), (None, "", None, None)]
    docs = spark.createDataFrame(rows + copies + junk, "doc_id long, text string, lang string, source string")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")

    kept = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, apply in corpus_pipeline.STAGES[:3]:
        apply(spark, kept, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        kept = spark.read.parquet(f"{tmp_path}/{name}")
        assert kept.columns == docs.columns
    assert sorted("".join(r.text.split()) for r in kept.collect()) == sorted("".join(t.split()) for t in texts)

    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.count() > 0
    assert not corpus_pipeline._left.get()
