"""Language identification with a small byte convolutional network.

Texts are cut into windows of a fixed number of bytes. Filters of two, three and
four bytes slide over a window, the largest response of each filter is kept, and
a softmax layer turns these into language probabilities. The log probabilities of
all windows of a text, weighted by their bytes, give its language.

The network is trained in numpy on a bounded sample of labelled texts. It is a
few thousand numbers, so it travels with the tasks that apply it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.tables import fold, read_table, spread

WINDOW = 256
FILTERS = 16
WIDTHS = (2, 3, 4)
#: Labelled texts per language, in expectation, that the network is trained on; one window of each.
SAMPLE_PER_LANGUAGE = 2_000
UNDETERMINED = "und"
#: Windows that are convolved at once; bounds the memory of one step.
CHUNK = 64

# Input classes: 1 to 26 for letters of either case, one each for bytes outside ASCII, 0 for all others.
CLASSES = 27 + 128
_CLASS = np.zeros(256, np.int32)
_CLASS[97:123] = _CLASS[65:91] = np.arange(1, 27)
_CLASS[128:] = np.arange(27, CLASSES)


@dataclass
class Network:
    """Filters per width, (width, class, filter); bias and output weights; the languages in output order."""

    languages: list[str]
    filters: list[np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Filter responses to the byte pair at a position, and to the pair two bytes on."""
        two, three, four = self.filters
        pair = lambda a, b: (a[:, None] + b[None, :]).reshape(CLASSES * CLASSES, FILTERS)
        here = np.hstack([pair(two[0], two[1]), pair(three[0], three[1]), pair(four[0], four[1])])
        return here, np.hstack([pair(three[2], np.zeros_like(three[2])), pair(four[2], four[3])])


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def _encode(text: str) -> bytes:
    return text.encode("utf-8", "surrogatepass")


def train(texts: list[str], labels: list[str], steps: int = 500, batch: int = 64, rate: float = 0.01) -> Network:
    """Fit the network to one window of each text by Adam steps on the cross-entropy."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(0)
    x = np.zeros((len(texts), WINDOW + max(WIDTHS)), np.int32)
    for row, text in zip(x, texts):
        codes = _CLASS[np.frombuffer(_encode(text)[:WINDOW], np.uint8)]
        row[: len(codes)] = codes
    y = np.array([languages.index(label) for label in labels])
    filters = [rng.normal(0, 0.3, (w, CLASSES, FILTERS)).astype(np.float32) for w in WIDTHS]
    hidden = FILTERS * len(WIDTHS)
    out = rng.normal(0, 0.1, (hidden, len(languages))).astype(np.float32)
    params = [*filters, np.zeros(hidden, np.float32), out, np.zeros(len(languages), np.float32)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    rows = np.arange(batch)[:, None]
    for step in range(1, steps + 1):
        pick = rng.integers(0, len(x), batch)
        codes = x[pick]
        responses = [sum(f[k][codes[:, k : k + WINDOW]] for k in range(w)) for w, f in zip(WIDTHS, filters)]
        at = [r.argmax(axis=1) for r in responses]
        pooled = np.hstack([np.take_along_axis(r, a[:, None], 1)[:, 0] for r, a in zip(responses, at)]) + params[3]
        active = np.maximum(pooled, 0)
        error = np.exp(_log_softmax(active @ params[4] + params[5]))
        error[np.arange(batch), y[pick]] -= 1
        error /= batch
        back = (error @ params[4].T) * (pooled > 0)
        gradients = [np.zeros_like(f) for f in filters]
        for i, (w, a) in enumerate(zip(WIDTHS, at)):
            part = back[:, i * FILTERS : (i + 1) * FILTERS]
            for k in range(w):
                np.add.at(gradients[i][k], (codes[rows, a + k], np.arange(FILTERS)[None, :]), part)
        gradients += [back.sum(axis=0), active.T @ error, error.sum(axis=0)]
        for p, g, (m, v) in zip(params, gradients, moments):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return Network(languages, filters, *params[3:])


def fit(docs: DataFrame, learn: Column | None = None, per_language: int = SAMPLE_PER_LANGUAGE) -> Network | None:
    """Train on a repeatable sample of the rows where ``learn`` holds; None if none has text and lang.

    The window of a sampled text starts anywhere in it, not only at its start.
    Rows without doc_id are drawn by their text.
    """
    known = docs.where("text IS NOT NULL AND lang IS NOT NULL")
    if learn is not None:
        known = known.where(learn)
    counts = known.groupBy("lang").agg(F.count(F.lit(1)).alias("texts"))
    own = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    start = F.floor(spread(own + 1) * F.greatest(F.char_length("text") - WINDOW, F.lit(0))).cast("int") + 1
    sample = (
        known.select("lang", spread(own).alias("draw"), F.substring("text", start, F.lit(WINDOW)).alias("piece"))
        .join(F.broadcast(counts), "lang")
        .where(F.col("draw") * F.col("texts") < per_language)
        .select("draw", "lang", "piece")
        .toPandas()
        .sort_values(["draw", "lang", "piece"])
    )
    return train(sample["piece"].tolist(), sample["lang"].tolist()) if len(sample) else None


def probabilities(network: Network, tables: tuple[np.ndarray, np.ndarray], texts: list[str]) -> np.ndarray:
    """Language probabilities of whole non-empty texts, one row each."""
    here, ahead = tables
    sizes = np.array([len(_encode(t)) for t in texts])
    windows = -(-sizes // WINDOW)
    padded = b"".join(_encode(t).ljust(n * WINDOW) for t, n in zip(texts, windows.tolist()))
    data = np.frombuffer(padded + b" " * 4, np.uint8)
    scores = np.empty((len(padded) // WINDOW, len(network.languages)), np.float32)
    for first in range(0, len(scores), CHUNK):
        n = min(CHUNK, len(scores) - first)
        codes = _CLASS[data[first * WINDOW : (first + n) * WINDOW + 4]]
        pairs = codes[:-1] * CLASSES + codes[1:]
        response = here[pairs[: n * WINDOW]]
        response[:, FILTERS:] += ahead[pairs[2 : n * WINDOW + 2]]
        pooled = response.reshape(n, WINDOW, -1).max(axis=1) + network.bias
        scores[first : first + n] = _log_softmax(np.maximum(pooled, 0) @ network.out + network.out_bias)
    starts = np.cumsum(windows) - windows
    weight = np.full(len(scores), float(WINDOW))
    weight[starts + windows - 1] = sizes - (windows - 1) * WINDOW
    total = np.add.reduceat(scores * weight[:, None], starts, axis=0)
    return np.exp(_log_softmax(total / sizes[:, None]))


def _told(texts: list[str | None], network: Network | None, tables: tuple[np.ndarray, np.ndarray] | None) -> tuple[list[str], np.ndarray]:
    """Language and score of each text."""
    told = [i for i, t in enumerate(texts) if network and t and any(map(str.isalpha, t))]
    languages, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
    if told:
        likely = probabilities(network, tables, [texts[i] for i in told])
        for i, best, row in zip(told, likely.argmax(axis=1).tolist(), likely):
            languages[i], scores[i] = network.languages[best], row[best]
    return languages, scores


def identify(docs: DataFrame, network: Network | None) -> DataFrame:
    """Language of every document: doc_id, lang_pred and score, the probability of that language.

    The whole text counts. A NULL text, or one without a letter, is ``und``
    with score 0, as is every text if there is no network. Repeated rows are
    answered alike; other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    tables = network.tables() if network else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores = _told(batch.column(1).to_pylist(), network, tables)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(languages, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"]
            )

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        run, f"doc_id {kind}, lang_pred string, score double"
    )


def drop_unidentified(docs: DataFrame, network: Network | None, min_score: float = 0.0) -> DataFrame:
    """The documents whose language can be told with at least ``min_score``, with all their columns.

    By default only undetermined texts go: a good text in two languages has a low score too.

    Each row is judged by its own text, whatever its id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores = _told(batch.column("text").to_pylist(), network, tables)
            yield batch.filter(pa.array([name != UNDETERMINED and score >= min_score for name, score in zip(languages, scores)], pa.bool_()))

    tables = network.tables() if network else None
    return docs.mapInArrow(run, docs.schema)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of all documents; one fold of three is held out of training."""
    docs = read_table(spark, root, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    found = identify(docs, fit(docs, learn=~held_out))
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")
