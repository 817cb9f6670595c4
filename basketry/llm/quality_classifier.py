"""Text quality classifier trained by positive-unlabelled learning.

Texts known to be good are trusted; all other web text is unlabelled, a mix of
good and bad. The classifier minimises the non-negative unbiased risk: the risk
on the negatives is what remains of the unlabelled risk once the share of the
positives, the class prior, is taken out, and it is never let below zero, which
would be over-fitting.

Inputs are measurements of the whole text: the share of each kind of character,
word and line lengths, and how often words, word windows and lines repeat. The
model is a small network in numpy that travels with the tasks that apply it.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.tables import fold, read_table, spread

#: Trusted and unlabelled texts, each in expectation, that the classifier is trained on.
SAMPLE = 6_000
HIDDEN = 16
THRESHOLD = 0.3

_PUNCTUATION = np.frombuffer(string.punctuation.encode(), np.uint8)
_KINDS = [slice(65, 91), slice(97, 123), slice(48, 58), slice(128, 256)]


def features(text: str | None) -> np.ndarray:
    """Measurements of one whole text; zeros if it has no word."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    n = len(words)
    if not n:
        return np.zeros(len(_PUNCTUATION) + len(_KINDS) + 8)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    length = sum(map(len, words))
    lines = [line for line in data.split(b"\n") if line.strip()]
    windows = len(set(zip(words, words[1:], words[2:]))) / max(1, n - 2)
    rest = [
        1.0, np.log1p(n), length / n, max(map(len, words)) ** 0.5, len(set(words)) / n**0.8, windows,
        len(set(lines)) / len(lines), np.log1p(n / len(lines)),
    ]
    return np.concatenate([np.sqrt(counts[_PUNCTUATION] / n), [counts[k].sum() / length for k in _KINDS], rest])


@dataclass
class Classifier:
    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of good quality for rows of features."""
        a, b, c, d = self.weights
        x = np.clip((rows - self.centre) / self.scale, -6, 6)
        return 1 / (1 + np.exp(-(np.tanh(x @ a + b) @ c + d)))


def train(trusted: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, rate: float = 0.01) -> Classifier:
    """Minimise the non-negative unbiased risk with logistic loss by Adam steps.

    Where the estimated negative risk of a batch is below zero, the step goes
    up that risk instead of down.
    """
    rng = np.random.default_rng(0)
    scale = unlabelled.std(axis=0)
    model = Classifier(unlabelled.mean(axis=0), np.where(scale > 1e-9, scale, 1.0), [])
    good, mixed = (np.clip((x - model.centre) / model.scale, -6, 6) for x in (trusted, unlabelled))
    w = [rng.normal(0, good.shape[1] ** -0.5, (good.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.1, HIDDEN), np.zeros(1)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in w]
    sigmoid = lambda z: 1 / (1 + np.exp(-z))
    for step in range(1, steps + 1):
        x = np.vstack([good[rng.integers(0, len(good), 256)], mixed[rng.integers(0, len(mixed), 512)]])
        hidden = np.tanh(x @ w[0] + w[1])
        z = hidden @ w[2] + w[3]
        as_bad = np.logaddexp(0, z)
        negative = as_bad[256:].mean() - prior * as_bad[:256].mean()
        slope = np.concatenate([-prior * sigmoid(z[:256]) / 256, sigmoid(z[256:]) / 512])
        if negative < 0:
            slope = -slope
        else:
            slope[:256] += prior * (sigmoid(z[:256]) - 1) / 256
        back = np.outer(slope, w[2]) * (1 - hidden**2)
        for p, g, (m, v) in zip(w, [x.T @ back, back.sum(axis=0), hidden.T @ slope, slope.sum(keepdims=True)], moments):
            g = g + 1e-4 * p
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= rate * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    model.weights = w
    return model


def _measured(docs: DataFrame, columns: str, finish) -> DataFrame:
    """doc_id and what ``finish`` makes of the features of each batch of texts."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = np.stack([features(text.as_py()) for text in batch.column(1)])
                yield pa.RecordBatch.from_arrays([batch.column(0), finish(rows)], names=["doc_id", columns.split()[0]])

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, f"doc_id {kind}, {columns}")


def fit(docs: DataFrame, labels: DataFrame, learn: Column | None = None, sample: int = SAMPLE) -> Classifier | None:
    """Train on trusted positives (``labels.quality`` 1) and unlabelled texts; None without either.

    ``learn`` is a condition on doc_id that both must meet. The class prior is
    the share of positives among the labels. Both samples are repeatable draws
    by doc_id.
    """
    labels = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    if learn is not None:
        labels, docs = labels.where(learn), docs.where(learn)
    known = labels.agg(F.count(F.lit(1)), F.count(F.when(F.col("quality") == 1, 1))).first()
    texts = docs.count()
    if not known[1] or not texts:
        return None
    prior = min(0.98, known[1] / known[0])
    draw = lambda rows: spread(F.col("doc_id")) * rows < sample
    trusted = labels.where((F.col("quality") == 1) & draw(known[1])).select("doc_id").distinct()
    chosen = docs.join(F.broadcast(trusted.withColumn("trusted", F.lit(True))), "doc_id", "left").where(
        F.col("trusted") | (spread(F.col("doc_id") + 1) * texts < sample)
    )
    rows = _measured(chosen, "features array<double>", lambda rows: pa.array(rows.tolist(), pa.list_(pa.float64()))).toPandas()
    ids = {row.doc_id for row in trusted.collect()}
    rows = rows.sort_values("doc_id")
    values, is_trusted = np.stack(rows["features"].to_numpy()), rows["doc_id"].isin(ids).to_numpy()
    mixed = rows["doc_id"].isin({r.doc_id for r in docs.where(spread(F.col("doc_id") + 1) * texts < sample).select("doc_id").collect()})
    if not is_trusted.any() or not mixed.any():
        return None
    return train(values[is_trusted], values[mixed.to_numpy()], prior)


def score(docs: DataFrame, model: Classifier | None) -> DataFrame:
    """Quality of every document: doc_id and score, from 0 to 1; higher is better.

    NULL texts and texts without words score like an empty text. Without a
    model every score is 0.5. Other columns are ignored.
    """
    return _measured(
        docs, "score double", lambda rows: pa.array(model.scores(rows) if model else np.full(len(rows), 0.5), pa.float64())
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all documents; one fold of five is held out of training."""
    docs = read_table(spark, root, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    scored = score(docs, fit(docs, read_table(spark, root, "labels"), learn=~held_out))
    return scored.select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
