"""Packing of tokenised documents into sequences of a fixed length.

Only the lengths matter for packing, and there are no more distinct lengths than
tokens in a sequence. So Spark counts the pieces of each length, the plan is made
on these counts, and every piece finds its place by its rank within its length.
The plan costs the same for a thousand documents or a trillion.

The plan starts a sequence with the longest piece left. It looks up one, two or
three lengths that add up to exactly the gap, and repeats that combination while
the counts last. Where none fits exactly, the longest piece that fits is added
(best fit), and the rest of the gap is looked up again.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.llm.tables import broadcast_below, read_table, stored

CAPACITY = 2048
TOKENIZER = "word_bpe_49k.json"
#: Words whose ids a worker remembers; beyond this it starts afresh.
REMEMBERED_WORDS = 700_000
#: Documents whose ids are handed back together.
STEP = 250
END = b"\0\0\0\0"
#: All characters that Unicode counts as blanks; libraries differ in what they take the short form for.
BLANK = r"\x09-\x0d\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


class WordTokenizer:
    """Token ids of whole texts by a byte-level tokenizer that folds case, splits by a pattern and merges within words.

    The texts are split by the tokenizer's own pattern, and the ids of each word
    are looked up once and remembered. Texts with special tokens go to the
    tokenizer as they are.
    """

    def __init__(self, model: str):
        # Spark runs a task per core, so threads of the tokenizer would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model)
        self.find = self.tokenizer.model.tokenize
        pattern = json.loads(model)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split = regex.compile(pattern.replace(r"\s", BLANK)).findall
        self.split_ascii = re.compile(pattern.replace(r"\p{L}", "a-z").replace(r"\p{N}", "0-9"), re.ASCII).findall
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        # Byte-level models spell bytes that can't be printed as characters from 256 on.
        shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
        self.spelling = {byte: 256 + k for k, byte in enumerate(sorted(set(range(256)) - shown))}
        self.known: dict[str, bytes] = {}

    def ids(self, text: str) -> bytes:
        """The ids of a text as unsigned 32-bit little-endian numbers."""
        if any(token in text for token in self.special):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if text.isascii():
            words = self.split_ascii(text.lower())
        else:  # Characters are folded one by one, so a sigma has one small form wherever it stands.
            words = self.split(unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower())
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        for word in set(words).difference(self.known):
            spelt = word if word.isascii() and word.isprintable() else word.encode().decode("latin-1").translate(self.spelling)
            self.known[word] = array("I", [token.id for token in self.find(spelt)]).tobytes()
        return b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=1)
def word_tokenizer(model: str) -> WordTokenizer:
    """One tokenizer for all tasks that a Python worker runs, with the words that it has learned."""
    return WordTokenizer(model)


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Token ids of every document, cut into pieces of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a tokenizer file of the kind that WordTokenizer takes.
    Returns doc_id, piece, start (tokens before the piece), length and ids
    (little-endian 32-bit). Id 0 ends every document, so a NULL or empty text
    is one piece of one token. Repeated rows are separate documents; other
    columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    with open(tokenizer, encoding="utf-8") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(model)
        for batch in (b.slice(at, STEP) for b in batches for at in range(0, b.num_rows, STEP)):
            rows, pieces, ids = [], [], []
            for row, text in enumerate(batch.column(1)):
                found = words.ids(text.as_py() or "") + END
                for piece, at in enumerate(range(0, len(found), 4 * capacity)):
                    rows.append(row)
                    pieces.append(piece)
                    ids.append(found[at : at + 4 * capacity])
            piece = np.array(pieces, np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows, pa.int64())),
                    pa.array(piece.astype(np.int32)),
                    pa.array(piece * capacity),
                    pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array(ids, pa.binary()),
                ],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, ids binary"
    )


class _Lengths:
    """Available lengths with an index of the sums of their pairs."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.count = np.zeros(capacity + 1, np.int64)
        for length, n in counts.items():
            self.count[length] = n
        there = self.count > 0
        self.pairs = np.convolve(there.astype(np.float64), there.astype(np.float64)).round().astype(np.int64)

    def use(self, lengths: Counter, times: int) -> None:
        for length, n in lengths.items():
            self.count[length] -= n * times
            if not self.count[length]:
                left = np.flatnonzero(self.count > 0)
                self.pairs[left + length] -= 2
                self.pairs[2 * length] -= 1

    def filling(self, gap: int, used: Counter) -> tuple[int, ...]:
        """One, two or three available lengths that add up to ``gap``, longest first; else none."""
        enough = lambda *lengths: all(self.count[k] >= used[k] + n for k, n in Counter(lengths).items())
        if enough(gap):
            return (gap,)
        there = self.count[: gap + 1] > 0
        for a in np.flatnonzero(there & there[::-1])[::-1].tolist():
            if 2 * a < gap:
                break
            if enough(a, gap - a):
                return a, gap - a
        for a in np.flatnonzero(there & (self.pairs[: gap + 1][::-1] > 0))[::-1].tolist():
            if 3 * a < gap:
                break
            rest = self.count[: gap - a + 1] > 0
            for b in np.flatnonzero(rest & rest[::-1])[::-1].tolist():
                if b <= a and 2 * b >= gap - a and enough(a, b, gap - a - b):
                    return a, b, gap - a - b
        return ()


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Places for all pieces, given how many there are of each length.

    Returns runs (length, first rank, first sequence, offset, per sequence):
    from that rank on, pieces of that length go to consecutive sequences, so
    many to each, side by side from that offset. Every combination uses up a
    length or nearly so, so the runs depend on the lengths, not on the counts.
    """
    left, ranks, runs, sequence = _Lengths(counts, capacity), Counter(), [], 0
    while (open_ := np.flatnonzero(left.count)).size:
        used, gap = Counter({int(open_[-1]): 1}), capacity - int(open_[-1])
        while gap:
            more = left.filling(gap, used)
            if not more:
                free = left.count[: gap + 1].copy()
                for length, n in used.items():
                    if length <= gap:
                        free[length] -= n
                fitting = np.flatnonzero(free > 0)
                if not fitting.size:
                    break
                more = (int(fitting[-1]),)
            used.update(more)
            gap -= sum(more)
        times, offset = min(int(left.count[k]) // n for k, n in used.items()), 0
        for length, n in sorted(used.items(), reverse=True):
            runs.append((length, ranks[length], sequence, offset, n))
            ranks[length] += n * times
            offset += n * length
        left.use(used, times)
        sequence += times
    return runs


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to a table with a ``length`` column of 1 to ``capacity``.

    All other columns are kept. Pieces fill a sequence without gaps from offset 0.
    """
    pieces = stored(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    part = F.shiftright("_row", 33)
    held = stored(pieces.groupBy(part.alias("_part"), "length").agg(F.count(F.lit(1)).alias("_held")), "piece-lengths")
    counts = {r[0]: r[1] for r in held.groupBy("length").agg(F.sum("_held")).collect()}
    runs = sorted(plan(counts, capacity))
    # The rank of a piece within its length: those in earlier parts of the table, then those before it in its own.
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = held.select("_part", "length", F.coalesce(F.sum("_held").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_part", "length").orderBy("_row")
    ranked = (
        pieces.select("_row", "length", part.alias("_part"))
        .withColumn("_rank", F.row_number().over(within) - 1)
        .join(before, ["_part", "length"])
        .select("_row", "length", (F.col("_before") + F.col("_rank")).alias("rank"))
    )
    lengths, firsts, sequences, offsets, each = (np.array(c, np.int64) for c in (zip(*runs) if runs else [()] * 5))
    starts = lengths * (1 << 48) + firsts

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (1, 2))
            run = np.searchsorted(starts, length * (1 << 48) + rank, side="right") - 1
            nth = rank - firsts[run]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sequences[run] + nth // each[run]), pa.array(offsets[run] + nth % each[run] * length)],
                ["_row", "sequence_id", "offset"],
            )

    placed = stored(ranked.mapInArrow(place, "_row long, sequence_id long, offset long"), "places")
    return pieces.join(broadcast_below(placed, 2_000_000), "_row").drop("_row")


def tokenizer_path(folder: str | None = None) -> str:
    """The default tokenizer in ``folder`` or, without one, in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def document_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Places of all documents in training sequences, with a checksum of each piece's ids."""
    pieces = tokenized_pieces(read_table(spark, root, "documents"), tokenizer_path())
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
