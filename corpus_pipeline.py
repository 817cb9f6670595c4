"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, and its result is
written to shared storage before the next one starts, so that a lost executor or
a stopped run costs one stage at most. All stages but the last return the
columns of the documents they were given. Each stage begins by deleting the work
folders of the one before it, so disk use is that of a single stage.

1. language: documents whose language can't be told are dropped;
2. exact_copies: of equal texts one stays;
3. near_copies: of near-duplicates, by fingerprints of three-word shingles, one stays;
4. mix: documents are taken as often as the weights of their sources ask for;
5. pack: the texts are tokenised and placed in sequences of 2,048 tokens.
"""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from basketry.llm import exact_dedup, language, mixing, packing, simhash
from basketry.llm.tables import read_table, stored, work_folders
from basketry.sources.lake import remove_made

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_left: ContextVar[tuple[str, ...]] = ContextVar("left", default=())


def _tidy(spark: SparkSession) -> None:
    """Delete the work folders of the last stage, whose result has been written."""
    for path in _left.get():
        remove_made(spark, path)
    _left.set(())


def stage(function: Stage) -> Stage:
    @wraps(function)
    def tidied(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        _tidy(spark)
        with work_folders() as made:
            result = function(spark, docs, root)
        _left.set(tuple(made))
        return result

    return tidied


@stage
def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return language.drop_unidentified(docs, language.fit(docs))


@stage
def without_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return exact_dedup.drop_exact_duplicates(docs)


@stage
def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs, words=3, max_bits=2)


@stage
def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return mixing.take_mix(docs)


@stage
def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return packing.pack(packing.tokenized_pieces(docs, packing.tokenizer_path()))


STAGES = [
    ("language", known_language),
    ("exact_copies", without_exact_copies),
    ("near_copies", without_near_copies),
    ("mix", mixed),
    ("pack", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table under ``root``; returns the packed pieces with their token ids."""
    docs = read_table(spark, root, "documents")
    for name, apply in STAGES:
        docs = stored(apply(spark, docs, root), name)
    _tidy(spark)
    return docs
