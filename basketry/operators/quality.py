"""Data-quality checks as DataFrames of result rows.

Every check yields rows of ``check_name, table_name, target, status,
rows_checked, rows_failed, message, checked_at``.  Checks on one table share a
single aggregate pass where they can: the counts are computed in one ``agg``
and unpacked into result rows with ``inline``, so a suite of checks costs one
scan of the table plus one grouped pass for duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from basketry.functions.calendar import hours_between, whole_days_between

RESULT_COLUMNS = [
    "check_name", "table_name", "target", "status", "rows_checked", "rows_failed", "message", "checked_at",
]
SEVERITY = {"PASS": 0, "WARN": 1, "FAIL": 2}


def _lit_or(c) -> Column:
    return c if isinstance(c, Column) else F.lit(c)


def result_row(check: str, table: str, target, status: Column, checked: Column, failed: Column, message: Column) -> Column:
    return F.struct(
        F.lit(check).alias("check_name"),
        F.lit(table).alias("table_name"),
        _lit_or(target).cast("string").alias("target"),
        status.alias("status"),
        checked.cast("long").alias("rows_checked"),
        failed.cast("long").alias("rows_failed"),
        message.cast("string").alias("message"),
        F.current_timestamp().alias("checked_at"),
    )


def _rows(one_row: DataFrame, rows: Sequence[Column]) -> DataFrame:
    return one_row.select(F.inline(F.array(*rows)))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def fail_if_any(failed: Column) -> Column:
    return F.when(failed > 0, "FAIL").otherwise("PASS")


def tiered(failed: Column, checked: Column, warn_below: float) -> Column:
    """PASS with no failure, WARN when failures are below the share, else FAIL."""
    return (
        F.when(failed == 0, "PASS")
        .when(failed < F.lit(warn_below) * checked, "WARN")
        .otherwise("FAIL")
    )


def _msg(text: str, failed: Column, checked: Column) -> Column:
    return F.format_string(f"{text}: %d of %d rows", failed, checked)


# -- single-pass check pieces --------------------------------------------------

def row_count_parts(table: str, lo: int, hi: int):
    """(aggregates, result rows) of the row-count check."""
    n = F.col("_rows")
    bad = (n < lo) | (n > hi)
    row = result_row(
        "row_count", table, F.lit(None).cast("string"), F.when(bad, "FAIL").otherwise("PASS"), n,
        F.when(bad, 1).otherwise(0), F.format_string(f"%d rows, expected {lo} to {hi}", n),
    )
    return [F.count(F.lit(1)).alias("_rows")], [row]


def nulls_parts(df: DataFrame, table: str, columns: Sequence[str]):
    present = [c for c in columns if c in df.columns]
    missing = len(columns) - len(present)
    aggs = [F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in present]
    total = reduce(lambda a, b: a + b, [F.col(f"_null_{c}") for c in present], F.lit(0)) + F.lit(missing)
    row = result_row(
        "nulls", table, ",".join(columns), fail_if_any(total), F.col("_rows"), total,
        F.format_string(f"%d null cells or missing columns ({missing} missing)", total),
    )
    return aggs, [row]


def _as_number(df: DataFrame, column: str) -> Column:
    dtype = df.schema[column].dataType
    c = F.col(column)
    if isinstance(dtype, NumericType):
        return c.cast("double")
    if isinstance(dtype, StringType):
        return c.try_cast("double")
    return F.lit(None).cast("double")


def _bad_number(df: DataFrame, column: str, lo: float, hi: float) -> Column:
    v = _as_number(df, column)
    return v.isNull() | F.isnan(v) | (v < lo) | (v > hi)


def price_parts(df: DataFrame, table: str, column: str, lo: float = 0.01, hi: float = 500.0,
                warn_below: float = 0.01):
    failed = F.col(f"_badprice_{column}")
    aggs = [F.count_if(_bad_number(df, column, lo, hi)).alias(f"_badprice_{column}")]
    row = result_row(
        "price_sanity", table, column, tiered(failed, F.col("_rows"), warn_below), F.col("_rows"), failed,
        _msg(f"prices outside {lo} to {hi}, NULL or not numeric", failed, F.col("_rows")),
    )
    return aggs, [row]


def range_parts(df: DataFrame, table: str, column: str, lo: float, hi: float):
    if column not in df.columns:
        failed = F.col("_rows")
        return [], [result_row("value_range", table, column, F.lit("FAIL"), F.col("_rows"), failed,
                               F.lit(f"column {column} is missing"))]
    failed = F.col(f"_badrange_{column}")
    aggs = [F.count_if(_bad_number(df, column, lo, hi)).alias(f"_badrange_{column}")]
    row = result_row(
        "value_range", table, column, fail_if_any(failed), F.col("_rows"), failed,
        _msg(f"values outside {lo} to {hi}, NULL or not numeric", failed, F.col("_rows")),
    )
    return aggs, [row]


def run_parts(df: DataFrame, parts) -> DataFrame:
    """One aggregate pass over ``df`` for several checks, unpacked into result rows."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    rows: list[Column] = []
    for a, r in parts:
        aggs.extend(x for x in a if x is not None)
        rows.extend(r)
    seen = {}
    for a in aggs:
        seen[str(a)] = a
    return _rows(df.agg(*seen.values()), rows)


# -- checks with their own pass -------------------------------------------------

def row_count_check(df: DataFrame, table: str, lo: int, hi: int) -> DataFrame:
    return run_parts(df, [row_count_parts(table, lo, hi)])


def nulls_check(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    return run_parts(df, [nulls_parts(df, table, columns)])


def price_check(df: DataFrame, table: str, column: str, lo: float = 0.01, hi: float = 500.0) -> DataFrame:
    return run_parts(df, [price_parts(df, table, column, lo, hi)])


def range_check(df: DataFrame, table: str, column: str, lo: float, hi: float) -> DataFrame:
    return run_parts(df, [range_parts(df, table, column, lo, hi)])


def duplicates_check(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Rows beyond the first per key tuple (NULLs equal), from one grouped pass."""
    present = [k for k in keys if k in df.columns]
    grouped = df.groupBy(*present).agg(F.count(F.lit(1)).alias("_n"))
    totals = grouped.agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_keys"))
    rows = F.coalesce(F.col("_rows"), F.lit(0))
    failed = rows - F.col("_keys")
    row = result_row("duplicates", table, ",".join(keys), fail_if_any(failed), rows, failed,
                     _msg("rows beyond the first per key", failed, rows))
    return _rows(totals, [row])


# \z is the very end of a text; $ would also match before a last line break.
GTIN_PATTERN = r"^([0-9]{8}|[0-9]{12}|[0-9]{13})\z"


def gtin_check(df: DataFrame, table: str, column: str = "barcode", warn_below: float = 0.05) -> DataFrame:
    """Barcodes of exactly 8, 12 or 13 ASCII digits; NULL and empty are invalid."""
    valid = F.coalesce(F.col(column).rlike(GTIN_PATTERN), F.lit(False))
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), F.count_if(~valid).alias("_bad"))
    failed, n = F.col("_bad"), F.col("_rows")
    row = result_row("gtin_format", table, column, tiered(failed, n, warn_below), n, failed,
                     _msg("barcodes not of 8, 12 or 13 digits", failed, n))
    return _rows(agg, [row])


def referential_check(fact: DataFrame, fact_table: str, fact_col: str, master: DataFrame,
                      master_table: str, master_col: str) -> DataFrame:
    """Fact rows whose key is NULL or absent from the master (exact match)."""
    target = f"{fact_col}->{master_table}.{master_col}"
    if fact_col not in fact.columns or master_col not in master.columns:
        agg = fact.agg(F.count(F.lit(1)).alias("_rows"))
        return _rows(agg, [result_row("referential_integrity", fact_table, target, F.lit("FAIL"), F.col("_rows"),
                                      F.col("_rows"), F.lit("key column missing"))])
    keys = master.select(F.col(master_col).alias("_k"), F.lit(True).alias("_known")).where(F.col("_k").isNotNull()).distinct()
    # One row per key before the join: neither a hot key nor the NULLs meet in one task.
    facts = fact.groupBy(F.col(fact_col).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    both = facts.join(keys, "_k", "left").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("_rows"),
        F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("_n"))), F.lit(0)).alias("_bad"),
    )
    failed, n = F.col("_bad"), F.col("_rows")
    row = result_row("referential_integrity", fact_table, target, fail_if_any(failed), n, failed,
                     _msg("orphan or NULL keys", failed, n))
    return _rows(both, [row])


def continuity_check(df: DataFrame, table: str, column: str, max_gap_days: int = 7, also: Sequence[Column] = ()) -> DataFrame:
    """Gaps over ``max_gap_days`` whole days between consecutive distinct values.

    The table is read once; ``also`` are result rows of other checks that need
    nothing but the number of rows (``_rows``).

    A gap longer than a day can only open between calendar days, so the
    values are first reduced to each day's earliest and latest value; the
    ordering then runs over one row per calendar day.
    """
    ts = F.col(column).cast("timestamp_ntz")
    days = (
        df.groupBy(F.to_date(ts).alias("_day"))
        .agg(F.min(ts).alias("_lo"), F.max(ts).alias("_hi"), F.count(F.lit(1)).alias("_n"))
    )
    # One row per calendar day: the day-order window is bounded by the calendar.
    w = Window.orderBy("_day")
    gaps = days.withColumn("_prev_hi", F.lag("_hi").over(w)).withColumn(
        "_gap", whole_days_between(F.col("_prev_hi"), F.col("_lo"))
    )
    stats = gaps.agg(
        F.count_if(F.col("_gap") > max_gap_days).alias("_gaps"),
        F.min("_lo").alias("_first"),
        F.max("_hi").alias("_last"),
        F.coalesce(F.sum("_n"), F.lit(0)).alias("_rows"),
    )
    few = F.col("_first").isNull() | (F.col("_first") == F.col("_last"))
    failed = F.coalesce(F.col("_gaps"), F.lit(0))
    status = F.when((failed > 0) | few, "WARN").otherwise("PASS")
    row = result_row("date_continuity", table, column, status, F.col("_rows"), failed,
                     F.format_string(f"%d gaps over {max_gap_days} days", failed))
    return _rows(stats, [row, *also])


def freshness(last_updated: DataFrame, as_of: Column, max_age_hours: float = 48.0) -> DataFrame:
    """PASS within the age limit, WARN within 1.5 x, else FAIL (NULL time fails)."""
    age = hours_between(F.col("last_updated"), as_of)
    status = (
        F.when(F.col("last_updated").isNull(), "FAIL")
        .when(age <= max_age_hours, "PASS")
        .when(age <= 1.5 * max_age_hours, "WARN")
        .otherwise("FAIL")
    )
    return last_updated.select("table_name", "last_updated", age.alias("age_hours"), status.alias("status"))


def rollup(results: DataFrame) -> DataFrame:
    """Worst status, counts per status, pass rate and score per table and overall ('*')."""
    sev = F.when(F.col("status") == "FAIL", 2).when(F.col("status") == "WARN", 1).otherwise(0)
    score = F.when(F.col("status") == "PASS", 1.0).when(F.col("status") == "WARN", 0.5).otherwise(0.0)

    aggs = [
        F.count(F.lit(1)).alias("checks"),
        F.count_if(F.col("status") == "PASS").alias("passed"),
        F.count_if(F.col("status") == "WARN").alias("warned"),
        F.count_if(F.col("status") == "FAIL").alias("failed"),
        F.max(sev).alias("_worst"),
        F.avg(score).alias("score"),
    ]
    # One pass over the checks gives both levels.
    both = results.rollup("table_name").agg(F.grouping("table_name").alias("_all"), *aggs).withColumn(
        "table_name", F.when(F.col("_all") == 1, "*").otherwise(F.col("table_name"))
    )
    worst = F.when(F.col("_worst") == 2, "FAIL").when(F.col("_worst") == 1, "WARN").otherwise("PASS")
    return both.select(
        "table_name",
        worst.alias("overall_status"),
        F.col("checks").cast("long").alias("checks"),
        F.col("passed").cast("long").alias("passed"),
        F.col("warned").cast("long").alias("warned"),
        F.col("failed").cast("long").alias("failed"),
        (F.col("passed") / F.col("checks")).alias("pass_rate"),
        "score",
    )


def output_contract(df: DataFrame, name: str, required: Sequence[str], min_rows: int = 1) -> DataFrame:
    """Row count, missing and wholly-NULL required columns of a produced table."""
    present = [c for c in required if c in df.columns]
    missing = sorted(c for c in required if c not in df.columns)
    agg = df.agg(F.count(F.lit(1)).alias("row_count"), *[F.count(c).alias(f"_nn_{i}") for i, c in enumerate(present)])
    all_null = F.array_sort(
        F.filter(
            F.array(*[F.when(F.col(f"_nn_{i}") == 0, F.lit(c)) for i, c in enumerate(present)]) if present
            else F.array().cast("array<string>"),
            lambda x: x.isNotNull(),
        )
    )
    out = agg.select(
        F.lit(name).alias("output_name"),
        F.col("row_count").cast("long").alias("row_count"),
        F.lit(min_rows).cast("long").alias("min_rows"),
        F.array(*[F.lit(c) for c in missing]).cast("array<string>").alias("missing_columns"),
        all_null.cast("array<string>").alias("all_null_columns"),
    )
    return out.withColumn(
        "passed",
        (F.col("row_count") >= F.col("min_rows")) & (F.size("missing_columns") == 0) & (F.size("all_null_columns") == 0),
    )
