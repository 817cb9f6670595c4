"""Held-out accuracy of the trained models, and quality rules against brute force."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from basketry.llm import language, quality_classifier, quality_rules


def test_languages_of_held_out_texts(spark, sf001, odd_docs, no_docs):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = language.document_languages(spark, sf001).join(docs, "doc_id").where("held_out AND lang IS NOT NULL").collect()
    assert len(rows) > 250 and sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97
    network = language.fit(odd_docs)
    got = {r.doc_id: r for r in language.identify(odd_docs, network).collect()}
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (4, 5, 6, 9))
    assert all(got[i].lang_pred in ("de", "en", "fr") and 0 < got[i].score <= 1 for i in (1, 7, 8, 10))
    assert language.fit(no_docs) is None and {r.lang_pred for r in language.identify(odd_docs, None).collect()} == {"und"}
    left = language.drop_unidentified(odd_docs, network, 0.0)
    assert left.columns == odd_docs.columns and left.where("doc_id IN (4, 5, 6, 9)").count() == 0
    nameless = odd_docs.withColumn("doc_id", F.lit(None).cast("long"))
    assert language.drop_unidentified(nameless, network).count() == left.count() == odd_docs.count() - 4


def test_quality_of_held_out_texts(spark, sf001, odd_docs, no_docs):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = quality_classifier.document_quality(spark, sf001).join(labels, "doc_id").where("held_out").collect()
    assert len(rows) > 50 and sum(r.predicted == r.quality for r in rows) / len(rows) > 0.95
    scores = quality_classifier.score(odd_docs, None).collect()
    assert len(scores) == odd_docs.count() and {r.score for r in scores} == {0.5}
    assert quality_classifier.fit(no_docs, labels) is None and quality_classifier.score(no_docs, None).count() == 0
    model = quality_classifier.fit(spark.read.parquet(f"{sf001}/documents.parquet"), labels)
    assert all(0 <= r.score <= 1 for r in quality_classifier.score(odd_docs, model).collect())


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    grams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(grams)
    repeated = {i + k for i, g in enumerate(grams) if counts[g] > 1 for k in range(3)}
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_measures_match_brute_force(spark, sf001, odd_docs, no_docs):
    for docs in (odd_docs, spark.read.parquet(f"{sf001}/documents.parquet")):
        texts = {r.doc_id: r.text for r in docs.collect()}
        for r in quality_rules.ledger(docs).collect():
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_measures(texts[r.doc_id])
    assert quality_rules.ledger(no_docs).count() == 0


def test_policies_and_ablations(spark, sf001):
    rows = quality_rules.document_rule_ledger(spark, sf001).select("doc_id", "failed", "kept").collect()
    assert all(r.kept == (r.failed == 0) for r in rows)
    ledger = spark.createDataFrame([(i, f) for i, f in enumerate([0, 1, 1, 3, 2, 4, 5])], "doc_id long, failed long")
    got = {r.rule: (r.failed, r.only_this, r.kept_without) for r in quality_rules.ablations(ledger, "base").collect()}
    # Bit 4 isn't in this policy, so 4 counts as 0 and 5 as 1.
    assert got == {"too_few_words": (4, 3, 5), "repeated_words": (2, 1, 3)}


def test_clean_labelled_documents_are_kept(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = quality_rules.document_rule_ledger(spark, sf001).join(labels, "doc_id").where("NOT base_failed").collect()
    assert all(r.kept == (r.quality == 1) for r in rows)
