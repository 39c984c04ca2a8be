"""Data-quality operators.

Every check is an aggregation that returns a small DataFrame, so checks run on
the executors and only their one-row results ever reach the driver.  Checks on
the same table should be fused into one :func:`fused_counts` pass instead of
one scan per check.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnframe.operators.keys import deal_out

EM_DASH = "—"


def result_text(violations: Column, noun: str) -> Column:
    """``PASS`` at zero violations, else ``FAIL — <n> <noun>``."""
    return F.when(violations == 0, F.lit("PASS")).otherwise(
        F.concat(F.lit(f"FAIL {EM_DASH} "), violations.cast("string"), F.lit(f" {noun}"))
    )


def fused_counts(df: DataFrame, predicates: Mapping[str, Column]) -> DataFrame:
    """One pass over ``df`` counting the rows that match each predicate (one column each)."""
    return df.agg(*[F.count_if(p).alias(name) for name, p in predicates.items()])


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is NULL, as ``violations``."""
    return df.agg(F.count_if(F.col(col).isNull()).alias("violations"))


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values (NULL counting as a value) found on more than one row, as ``violations``.

    It counts keys, not surplus rows.  The per-key counts are combined
    map-side, so a hot key costs one partial row per task.
    """
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.count_if(F.col("_n") > 1).alias("violations"))
    )


def check_unique(df: DataFrame, keys: Sequence[str] | str) -> DataFrame:
    keys = [keys] if isinstance(keys, str) else list(keys)
    return duplicate_keys(df, keys)


def orphans(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Fact rows whose key matches no dimension row (an anti join)."""
    return fact.join(dim.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_anti")


def orphan_keys(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Keys of ``fact`` missing from ``dim``, with their row counts (``rows``).

    The fact side is counted per key before the anti join, so a hot key costs
    one partial row per task instead of shuffling all of its rows.
    """
    per_key = fact.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    return orphans(per_key, dim, key)


def check_references(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Fact rows with no dimension match, as ``violations`` (NULL keys never match)."""
    return orphan_keys(fact, dim, key).agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("violations")
    )


def check_range(df: DataFrame, col: str, low, high) -> DataFrame:
    """``min`` and ``max`` of the non-NULL values and whether both lie in [low, high].

    ``passed`` is NULL when there are no values.
    """
    c = F.col(col)
    stats = df.where(c.isNotNull()).agg(F.min(c).alias("min"), F.max(c).alias("max"))
    return stats.select(
        "min", "max", ((F.col("min") >= F.lit(low)) & (F.col("max") <= F.lit(high))).alias("passed")
    )


def check_rule(df: DataFrame, violation: Column) -> DataFrame:
    """Rows matching a violation predicate, as ``violations``."""
    return df.agg(F.count_if(violation).alias("violations"))


def check_accepted_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Non-NULL values outside ``values``, as ``violations``."""
    c = F.col(col)
    return df.agg(F.count_if(c.isNotNull() & ~c.isin(list(values))).alias("violations"))


def check_agreement(a: DataFrame, b: DataFrame, key: str, col: str) -> DataFrame:
    """Pairs of rows with equal ``key`` whose non-NULL ``col`` values differ, as ``violations``.

    Each side is first counted per (key, value), so repeated keys never
    multiply into their pairs.
    """
    left = a.where(F.col(key).isNotNull() & F.col(col).isNotNull()).groupBy(key, F.col(col).alias("_a")).agg(
        F.count(F.lit(1)).alias("_na")
    )
    right = b.where(F.col(key).isNotNull() & F.col(col).isNotNull()).groupBy(key, F.col(col).alias("_b")).agg(
        F.count(F.lit(1)).alias("_nb")
    )
    return (
        left.join(right, key)
        .where(F.col("_a") != F.col("_b"))
        .agg(F.coalesce(F.sum(F.col("_na") * F.col("_nb")), F.lit(0)).cast("bigint").alias("violations"))
    )


def key_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: ``null_keys`` (rows with any key NULL), ``duplicate_keys`` and ``passed``."""
    any_null = reduce(or_, [F.col(k).isNull() for k in keys])
    per_key = deal_out(df.select(*keys), *keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum(F.when(any_null, F.col("_n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count_if(F.col("_n") > 1).alias("duplicate_keys"),
    ).withColumn("passed", (F.col("null_keys") == 0) & (F.col("duplicate_keys") == 0))


def require_primary_key(df: DataFrame, keys: Sequence[str] | str) -> tuple[int, int]:
    """Raise when ``keys`` has a NULL or a repeated value; return the two counts otherwise.

    This is an action: it runs one aggregation and reads back a single row.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    row = key_report(df, keys).first()
    if not row["passed"]:
        raise ValueError(
            f"primary key {keys} violated: {row['null_keys']} null keys, {row['duplicate_keys']} repeated keys"
        )
    return row["null_keys"], row["duplicate_keys"]


def value_distribution(df: DataFrame, col: str) -> DataFrame:
    """Row count per value of ``col`` (NULL is a value), sorted by value."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("rows")).orderBy(F.col(col).asc_nulls_first())
