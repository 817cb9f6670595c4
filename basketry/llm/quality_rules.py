"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger holds the measurements
and one bit per failed rule, so a policy, which is a set of rules, is applied
by a single AND, and the effect of each rule is found by counting bit patterns
without reading the texts again.

All work is done by built-in column functions within the row of a document:
nothing is exploded or shuffled, however long or repetitive a text is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.tables import WORD, read_table, stored

BLANK = r"[\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"

#: Rules as conditions for failure. A rule's bit is its place in this table; only ever append.
RULES: dict[str, str] = {
    "too_few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
}
#: Published policies; a new one gets a new name, so that old decisions can be repeated.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("too_few_words", "repeated_words"),
    "v1": tuple(RULES),
}


def policy_bits(policy: str) -> int:
    """The bits of a policy's rules."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def measure(docs: DataFrame) -> DataFrame:
    """Measurements of every document, texts dropped; a NULL text has no words."""
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select(
        "doc_id",
        F.char_length(text).cast("long").alias("chars"),
        F.regexp_count(text, F.lit(BLANK)).cast("long").alias("blanks"),
        F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
        F.filter(F.split(text, BLANK + "+"), lambda word: word != "").alias("words"),
    )
    windows = split.select(
        "doc_id",
        "n_symbols",
        (F.col("chars") - F.col("blanks")).alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("words").cast("long").alias("n_words"),
        F.expr(
            "transform(slice(words, 1, greatest(size(words) - 2, 0)),"
            " (w, i) -> xxhash64(w, get(words, i + 1), get(words, i + 2)))"
        ).alias("hashes"),
    )
    # Most texts repeat no window; only the others are sorted.
    # Sorted by hash, equal windows are neighbours.
    by_hash = windows.withColumn(
        "grams",
        F.when(
            F.size(F.array_distinct("hashes")) < F.size("hashes"),
            F.array_sort(F.transform("hashes", lambda h, i: F.struct(h.alias("h"), i.alias("p")))),
        ),
    )
    found = by_hash.withColumn(
        "starts",
        F.expr(
            "array_sort(transform(filter(grams, (x, i) -> x.h = get(grams, i - 1).h OR x.h = get(grams, i + 1).h), x -> x.p))"
        ),
    )
    # Each start covers three words, less those that the start before it has covered.
    covered = F.expr(
        "aggregate(starts, named_struct('last', -3, 'n', 0L),"
        " (a, p) -> named_struct('last', p, 'n', a.n + least(3, p - a.last)), a -> a.n)"
    )
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines",
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def ledger(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, the measurements and ``failed``, a bit for each rule that it fails.

    The ledger is written to shared storage, so whatever is asked of it later
    reads no text. NULL and empty texts have no words and fail the length rule.
    Repeated rows are measured alike and other columns are ignored.
    """
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(0) for i, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return stored(measure(docs).withColumn("failed", failed.cast("long")), "rule-ledger")


def apply_policy(rows: DataFrame, policy: str) -> DataFrame:
    """Add ``kept``: whether a ledger row fails none of the policy's rules."""
    return rows.withColumn("kept", F.col("failed").bitwiseAND(policy_bits(policy)) == 0)


def ablations(rows: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents that fail it, that only it rejects, and that would be kept without it.

    The ledger is first counted by bit pattern, so this reads no text and shuffles a few rows.
    """
    chosen = policy_bits(policy)
    patterns = rows.groupBy(F.col("failed").bitwiseAND(chosen).alias("bits")).agg(F.count(F.lit(1)).alias("docs"))
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).alias("bit")) for r in POLICIES[policy]])
    each = patterns.select("bits", "docs", F.explode(rules).alias("r")).select("bits", "docs", "r.*")
    sum_if = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("docs"))), F.lit(0))
    return each.groupBy("rule").agg(
        sum_if(F.col("bits").bitwiseAND(F.col("bit")) != 0).alias("failed"),
        sum_if(F.col("bits") == F.col("bit")).alias("only_this"),
        sum_if(F.col("bits").bitwiseAND(F.bitwise_not("bit")) == 0).alias("kept_without"),
    )


def document_rule_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The ledger of all documents with the verdicts of the base policy and of policy v1."""
    rows = apply_policy(ledger(read_table(spark, root, "documents")), "v1")
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (F.col("failed").bitwiseAND(policy_bits("base")) != 0).alias("base_failed"),
        "kept", "failed",
    )
