"""Batch-by-batch loads of the event exports.

A *batch* is the set of export rows that landed on one calendar day
(``loaded_at``).  An append-only ledger lists the load days applied so far with
the number of rows each had.  A run takes the days whose rows aren't all in the
ledger, oldest first: new days, and days of which more rows have landed since.
It applies them in groups; every group writes a fresh attempt partition and only
then enters its days in the ledger, so a run that stops goes on after the last
complete group.  Readers follow the ledger, so nothing counts twice, and nothing
is ever overwritten or deleted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnframe.plans import models
from churnframe.plans.staging import payment_columns, usage_columns
from churnframe.sources import tables as T
from churnframe.sources.raw import LOAD_TIME

LEDGER_SCHEMA = "load_date date, row_count bigint, attempt string, committed_at timestamp"
GROUP_DAYS = 500
MONTHS_SCHEMA = "usage_month date, attempt string"

PAYMENT_COLUMNS = [
    "customer_id",
    "payment_date_clean",
    "amount_clean",
    "currency_clean",
    "payment_method_clean",
    "late_payment_flag_clean",
    LOAD_TIME,
]


def _load_day() -> F.Column:
    return F.to_date(F.col(LOAD_TIME))


def _current_days(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """(load_date, attempt, row_count) of the latest committed attempt of every load day."""
    newest = F.max_by(F.struct("attempt", "row_count"), "attempt").alias("_now")
    return T.read_commits(spark, ledger_dir, LEDGER_SCHEMA).groupBy("load_date").agg(newest).select("load_date", "_now.*")


def pending_load_days(
    spark: SparkSession, raw: DataFrame, ledger_dir: str, through: dt.date | None = None, max_batches: int | None = None
) -> list[tuple[dt.date, int]]:
    """Load days with rows that the ledger lacks, oldest first, and how many rows each has now.

    Only ``loaded_at`` is read.  The list has one entry per calendar day, a size set by
    the calendar span, so it is safe to bring to the driver.
    """
    known = _current_days(spark, ledger_dir).select("load_date", F.col("row_count").alias("_known"))
    days = raw.groupBy(_load_day().alias("load_date")).agg(F.count(F.lit(1)).alias("row_count"))
    days = days.join(F.broadcast(known), "load_date", "left").where(F.col("_known").isNull() | (F.col("row_count") > F.col("_known")))
    if through is not None:
        days = days.where(F.col("load_date") <= F.lit(through))
    days = days.orderBy("load_date")
    if max_batches is not None:
        days = days.limit(max_batches)
    return [(r["load_date"], r["row_count"]) for r in days.collect()]


def _commit(spark: SparkSession, ledger_dir: str, days: list[tuple[dt.date, int]], attempt: str) -> None:
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    T.append_commit(spark, ledger_dir, [{"load_date": d, "row_count": n, "attempt": attempt, "committed_at": now} for d, n in days], LEDGER_SCHEMA)


def _batch_rows(spark: SparkSession, raw: DataFrame, days: list[tuple[dt.date, int]]) -> DataFrame:
    """The rows of the given load days; the span of days is a literal filter that reaches the Parquet scan."""
    chosen = spark.createDataFrame([(d,) for d, _ in days], "load_date date")
    first = dt.datetime.combine(days[0][0], dt.time())
    end = dt.datetime.combine(days[-1][0] + dt.timedelta(days=1), dt.time())
    landed = F.col(LOAD_TIME)
    span = raw.where((landed >= F.lit(first).cast("timestamp_ntz")) & (landed < F.lit(end).cast("timestamp_ntz")))
    return span.withColumn("load_date", _load_day()).join(F.broadcast(chosen), "load_date")


def _groups(days: list[tuple[dt.date, int]], size: int) -> list[list[tuple[dt.date, int]]]:
    return [days[k : k + size] for k in range(0, len(days), size)]


def apply_payment_batches(
    spark: SparkSession,
    raw_payments: DataFrame,
    target: str,
    through: dt.date | None = None,
    max_batches: int | None = None,
    group_days: int = GROUP_DAYS,
) -> list[dt.date]:
    """Load every pending payment batch (up to ``through``) into the staged payments table.

    A day of which more rows have landed is written again as a whole, and readers follow
    its latest attempt.  Returns the load days applied by this run (empty when everything
    was already loaded, so reapplying is a no-op).
    """
    ledger_dir = f"{target}/_ledger"
    pending = pending_load_days(spark, raw_payments, ledger_dir, through, max_batches)
    for days in _groups(pending, group_days):
        attempt = T.new_attempt_id()
        rows = _batch_rows(spark, raw_payments, days).select(
            *payment_columns(), F.col(LOAD_TIME), F.lit(attempt).alias("attempt"), F.col("load_date")
        )
        rows.write.mode("append").partitionBy("attempt").parquet(f"{target}/data")
        _commit(spark, ledger_dir, days, attempt)
    return [d for d, _ in pending]


def staged_payments_table(spark: SparkSession, target: str) -> DataFrame:
    """The incrementally loaded staged payments: rows of the latest committed attempt of every load day."""
    current = _current_days(spark, f"{target}/_ledger").select("load_date", "attempt")
    attempts = [r["attempt"] for r in current.select("attempt").distinct().collect()]
    if not attempts:
        return spark.createDataFrame([], staged_payment_schema())
    # Attempts that a later one replaced in full are never opened.
    data = spark.read.parquet(f"{target}/data").where(F.col("attempt").isin(attempts))
    return data.join(F.broadcast(current), ["attempt", "load_date"]).select(*PAYMENT_COLUMNS)


def staged_payment_schema() -> str:
    return (
        "customer_id int, payment_date_clean date, amount_clean decimal(10,2), currency_clean string, "
        "payment_method_clean string, late_payment_flag_clean string, loaded_at timestamp_ntz"
    )


DAILY_SCHEMA = (
    "customer_id int, usage_date_clean date, logins_clean bigint, minutes_used_clean bigint, "
    "core_features_used_clean bigint, is_mobile_user_clean string"
)
DAILY_COLUMNS = [
    "customer_id",
    "usage_date_clean",
    "logins_clean",
    "minutes_used_clean",
    "core_features_used_clean",
    "is_mobile_user_clean",
]


def _current_months(spark: SparkSession, target: str) -> dict[str, list[dt.date | None]]:
    """The usage months whose latest committed version lies in each attempt; as many entries as calendar months."""
    committed = T.read_commits(spark, f"{target}/_ledger", LEDGER_SCHEMA).select("attempt").distinct()
    months = T.read_commits(spark, f"{target}/_months", MONTHS_SCHEMA).join(committed, "attempt")
    held: dict[str, list[dt.date | None]] = {}
    for r in months.groupBy("usage_month").agg(F.max("attempt").alias("attempt")).collect():
        held.setdefault(r["attempt"], []).append(r["usage_month"])
    return held


def _among(column: str, months: list[dt.date | None]) -> F.Column:
    dated = F.col(column).isin([m for m in months if m is not None])
    return F.coalesce(dated, F.lit(False)) | F.col(column).isNull() if None in months else dated


def daily_usage_table(spark: SparkSession, target: str, months: list[dt.date | None] | None = None) -> DataFrame:
    """The incrementally merged daily usage table, or only the given usage months of it.

    The current version of each month is picked by partition filters, so replaced versions
    are never opened.
    """
    wanted = F.lit(False)
    for attempt, held in _current_months(spark, target).items():
        held = held if months is None else [m for m in held if m in months]
        if held:
            wanted = wanted | ((F.col("attempt") == attempt) & _among("usage_month", held))
    data = T.read_or_empty(spark, f"{target}/data", f"{DAILY_SCHEMA}, attempt string, usage_month date")
    return data.where(wanted).select(*DAILY_COLUMNS)


def _applied_before(spark: SparkSession, target: str, days: list[tuple[dt.date, int]]) -> DataFrame:
    """What earlier attempts counted for these load days, as negative sums."""
    chosen = spark.createDataFrame([(d,) for d, _ in days], "load_date date")
    old = _current_days(spark, f"{target}/_ledger").join(F.broadcast(chosen), "load_date").select("load_date", "attempt")
    stored = T.read_or_empty(spark, f"{target}/batches", f"{DAILY_SCHEMA}, load_date date, attempt string")
    counters = {c: -F.col(c) for c in DAILY_COLUMNS[2:5]}
    return stored.join(F.broadcast(old), ["load_date", "attempt"]).withColumns(counters).select(*DAILY_COLUMNS)


def apply_usage_batches(
    spark: SparkSession,
    raw_usage: DataFrame,
    target: str,
    through: dt.date | None = None,
    max_batches: int | None = None,
    group_days: int = GROUP_DAYS,
) -> list[dt.date]:
    """Merge every pending usage batch into the daily usage table by customer and day.

    The table is stored by usage month.  A group of batches is aggregated per load day,
    customer and usage day; only the current partitions of the months it touches are read,
    merged (sums add, the mobile flag keeps the greater state) and written into a fresh
    attempt.  Where more rows of an applied day have landed, its former sums are taken off
    first.  Untouched months are reused as they are.
    """
    ledger_dir = f"{target}/_ledger"
    pending = pending_load_days(spark, raw_usage, ledger_dir, through, max_batches)
    for days in _groups(pending, group_days):
        attempt = T.new_attempt_id()
        staged = _batch_rows(spark, raw_usage, days).select(*usage_columns(), "load_date")
        # The batches' daily rows are written once and read back, so the merge and
        # the list of touched months do not recompute them.
        batches = models.fact_usage_daily(staged, "load_date").withColumn("attempt", F.lit(attempt))
        batches.write.mode("append").partitionBy("attempt").parquet(f"{target}/batches")
        stored = spark.read.schema(batches.schema).parquet(f"{target}/batches").where(F.col("attempt") == attempt)
        change = stored.select(*DAILY_COLUMNS).unionByName(_applied_before(spark, target, days))
        month = F.trunc(F.col("usage_date_clean"), "month")
        months = [r["usage_month"] for r in stored.select(month.alias("usage_month")).distinct().collect()]
        merged = models.merge_daily_usage(daily_usage_table(spark, target, months), change)
        merged.select(*DAILY_COLUMNS, F.lit(attempt).alias("attempt"), month.alias("usage_month")).write.mode(
            "append"
        ).partitionBy("attempt", "usage_month").parquet(f"{target}/data")
        if months:
            T.append_commit(spark, f"{target}/_months", [{"usage_month": m, "attempt": attempt} for m in months], MONTHS_SCHEMA)
        _commit(spark, ledger_dir, days, attempt)
    return [d for d, _ in pending]
