"""Stretches of a text that repeat with a period, and the text without the repeats.

A run is a stretch of words that repeats itself at least twice in a row. Each of
its words stands again one period away, so a word that doesn't occur twice close
enough within a segment can't be part of a run there, and splits the segment. In
the smaller parts more words are too rare, so splitting goes on until nothing
changes. Ordinary prose falls apart at once; what survives is scanned for words
that are equal at some lag.

Segments of many texts are split together in numpy. The scan reads every word at
short lags and every ``lag``-th word at longer ones, since a run is at least twice
as long as its period: its work grows with n log n, also in very long texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Fewest words of a run.
MIN_WORDS = 12
#: Words that are split together; a longer text is split alone.
TOGETHER = 1 << 18
#: Rounds of splitting. Segments that still change go to the scan as they are, which is right for any segment.
ROUNDS = 64
#: Lags up to which every word is compared.
SHORT_LAGS = 16

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def segments(codes: np.ndarray, starts: np.ndarray, min_words: int) -> list[tuple[int, int]]:
    """Segments (start, end) that may hold runs, of coded texts that start at ``starts`` and follow each other."""
    n = len(codes)
    order = np.argsort(codes, kind="stable")
    again = codes[order[1:]] == codes[order[:-1]]
    before, after = np.full(n, -n), np.full(n, 2 * n)
    before[order[1:][again]] = order[:-1][again]
    after[order[:-1][again]] = order[1:][again]

    ends = np.append(starts[1:], n)
    sizes = ends - starts
    at, low, high = np.arange(n), np.repeat(starts, sizes), np.repeat(ends, sizes)
    settled = []
    for _ in range(ROUNDS):
        reach = (high - low) // 2
        joins = (before[at] >= np.maximum(low, at - reach)) | (after[at] < np.minimum(high, at + reach + 1))
        at, low, high = at[joins], low[joins], high[joins]
        if not len(at):
            break
        first = np.flatnonzero(np.append(True, (np.diff(at) > 1) | (np.diff(low) > 0)))
        sizes = np.diff(np.append(first, len(at)))
        whole = (at[first] == low[first]) & (sizes == high[first] - low[first])
        begin = at[first]
        settled += zip(begin[whole & (sizes >= min_words)].tolist(), (begin + sizes)[whole & (sizes >= min_words)].tolist())
        open_ = ~whole & (sizes >= min_words)
        at = at[np.repeat(open_, sizes)]
        low, high = np.repeat(begin[open_], sizes[open_]), np.repeat((begin + sizes)[open_], sizes[open_])
    else:
        settled += sorted(set(zip(low.tolist(), high.tolist())))
    return settled


def _equal_length(a: np.ndarray, b: np.ndarray) -> int:
    """How many items two arrays have in common from their start."""
    n, done, step = min(len(a), len(b)), 0, 16
    while done < n:
        differ = np.flatnonzero(a[done : min(n, done + step)] != b[done : min(n, done + step)])
        if len(differ):
            return done + int(differ[0])
        done, step = done + step, 2 * step
    return n


def runs_within(words: np.ndarray, min_words: int) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of one segment of coded words."""
    n, found = len(words), {}
    # Period and end of a run around each word: lags that are multiples of the period give nothing new there.
    period, until = np.full(n, n + 1), np.zeros(n, np.int64)

    def add(start: int, end: int, lag: int) -> None:
        if end - start >= max(min_words, 2 * lag) and (start, end) not in found:
            found[start, end] = lag
            period[start:end], until[start:end] = lag, end

    for lag in range(1, n // 2 + 1):
        if lag <= SHORT_LAGS:
            edges = np.flatnonzero(np.diff(np.concatenate(([False], words[:-lag] == words[lag:], [False])).astype(np.int8)))
            for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
                add(start, end + lag, lag)
            continue
        hits = np.flatnonzero(words[: n - lag : lag] == words[lag::lag]) * lag
        if len(hits):
            hits = hits[(lag % period[hits] > 0) | (hits + lag >= until[hits])]
        done = 0
        for i in hits.tolist():
            if i >= done:
                done = i + _equal_length(words[i:], words[i + lag :])
                add(i - _equal_length(words[:i][::-1], words[: i + lag][::-1]), done + lag, lag)
    return [(start, end - start, lag) for (start, end), lag in found.items()]


def text_runs(texts: list[list[bytes]], min_words: int = MIN_WORDS) -> list[list[tuple[int, int, int]]]:
    """Runs (start, length, period) of each text, given as lists of words, by start and period."""
    numbers: dict[bytes, int] = {}
    codes = np.fromiter((numbers.setdefault(w, len(numbers)) for words in texts for w in words), np.int64)
    starts = np.cumsum([0, *map(len, texts)])
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    filled = np.flatnonzero(np.diff(starts))
    for low, high in segments(codes, starts[filled], min_words) if len(codes) else []:
        text = int(np.searchsorted(starts, low, "right")) - 1
        shift = low - int(starts[text])
        found[text] += [(start + shift, length, lag) for start, length, lag in runs_within(codes[low:high], min_words)]
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in found]


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by single blanks, with only the first period of each run."""
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(keep).tolist()]
    return b" ".join(words)


def periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Runs of every text, and its words without the repeats.

    Returns one row per input row: doc_id, runs (an array of start, length and
    period in words, by start, then period) and collapsed. A run has at least
    ``min_words`` words and twice its period, which is its smallest one, and no
    word next to it continues it. NULL texts and texts without words have no runs
    and an empty collapsed text. Ids may be NULL or repeat; other columns are
    ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def groups(texts: pa.Array) -> Iterator[list[list[bytes]]]:
        group, size = [], 0
        for text in texts:
            words = (text.as_py() or b"").split()
            if group and size + len(words) > TOGETHER:
                yield group
                group, size = [], 0
            group.append(words)
            size += len(words)
        yield group

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for group in groups(batch.column(1)):
                runs = text_runs(group, min_words)
                rows = [[dict(zip(("start", "length", "period"), r)) for r in of] for of in runs]
                texts = [without_repeats(words, of) for words, of in zip(group, runs)]
                ids = batch.column(0).slice(done, len(group))
                yield pa.RecordBatch.from_arrays([ids, pa.array(rows, RUNS), pa.array(texts, pa.binary())], ["doc_id", "runs", "collapsed"])
                done += len(group)

    return (
        docs.select("doc_id", F.col("text").cast("binary").alias("text"))
        .mapInArrow(run, f"doc_id {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed binary")
        .withColumn("collapsed", F.col("collapsed").cast("string"))
    )
