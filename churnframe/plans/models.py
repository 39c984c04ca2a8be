"""Core models: analysis date, derived churn labels, dimension and fact tables.

Labels and the analysis date read the *staged* subscriptions, inverted end
dates included; the fact table, where those ends are cleared, feeds only the
features.  The analysis date is a one-row DataFrame cross joined as a
broadcast, so every job stays lazy and a single plan carries the whole build.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnframe.operators.keys import add_dense_key


def analysis_date(staged_subscriptions: DataFrame, override: dt.date | str | None = None) -> DataFrame:
    """One row: the override, else the greatest staged end date (NULL if none).

    Every staged row counts, including rows with no customer and rows whose end
    precedes their start.
    """
    if override is not None:
        value = override if isinstance(override, dt.date) else dt.date.fromisoformat(str(override))
        return staged_subscriptions.sparkSession.range(1).select(F.lit(value).alias("analysis_date"))
    return staged_subscriptions.agg(F.max("end_date_clean").alias("analysis_date"))


def churn_labels(staged_subscriptions: DataFrame, as_of: DataFrame, grace_days: int = 30) -> DataFrame:
    """Per customer id with a subscription: churned when the last end is older than the grace period.

    ``last_end_date`` is the greatest non-NULL end; churned is 1 when it is
    strictly before ``analysis_date - grace_days``, else 0.  An open
    subscription does not prevent churn and status plays no part.  A NULL id
    forms a row of its own.
    """
    last_end = staged_subscriptions.groupBy("customer_id").agg(F.max("end_date_clean").alias("last_end_date"))
    churned = F.when(
        F.col("last_end_date") < F.date_sub(F.col("analysis_date"), grace_days), F.lit(1)
    ).otherwise(F.lit(0))
    return last_end.crossJoin(F.broadcast(as_of)).select(
        "customer_id",
        "analysis_date",
        "last_end_date",
        churned.alias("churned"),
        F.when(churned == 1, F.col("last_end_date")).alias("churn_date"),
    )


def dim_customer(staged_customers: DataFrame, labels: DataFrame) -> DataFrame:
    """Every staged customer row with its derived label; no label gives 0 and NULL."""
    lab = labels.select("customer_id", "churned", "churn_date")
    return staged_customers.join(lab, "customer_id", "left").select(
        "customer_id",
        "signup_date_clean",
        "age_clean",
        "country_clean",
        "marketing_channel_clean",
        "plan_type_clean",
        "is_student_clean",
        F.coalesce(F.col("churned"), F.lit(0)).alias("churned"),
        F.col("churn_date"),
    )


def null_inverted_intervals(df: DataFrame, start: str, end: str) -> DataFrame:
    """Clear ``end`` where it precedes ``start``; keep the row, never swap."""
    return df.withColumn(end, F.when(F.col(end) < F.col(start), F.lit(None).cast("date")).otherwise(F.col(end)))


def fact_subscriptions(staged_subscriptions: DataFrame) -> DataFrame:
    """Staged subscriptions that have a customer, with inverted ranges cleared."""
    return null_inverted_intervals(
        staged_subscriptions.where(F.col("customer_id").isNotNull()), "start_date_clean", "end_date_clean"
    )


PAYMENT_ORDER = (
    "customer_id",
    "payment_date_clean",
    "amount_clean",
    "currency_clean",
    "payment_method_clean",
    "late_payment_flag_clean",
)


def fact_payments(staged_payments: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Staged payments with a customer, numbered 1..N by a dense ordered ``payment_id``.

    The order is every column ascending with NULLs last; rows equal in all of
    them are interchangeable, so the output rows do not depend on partitioning.
    """
    with_customer = staged_payments.where(F.col("customer_id").isNotNull()).select(*PAYMENT_ORDER)
    order = [F.col(c).asc_nulls_last() for c in PAYMENT_ORDER]
    return add_dense_key(with_customer, order, "payment_id", num_partitions)


def flag_rank(c: Column | str) -> Column:
    """Rank a three-state flag by text order so the maximum hashes as an int."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c == "UNKNOWN", 2).when(c == "TRUE", 1).when(c == "FALSE", 0)


def flag_from_rank(c: Column) -> Column:
    return F.when(c == 2, "UNKNOWN").when(c == 1, "TRUE").when(c == 0, "FALSE")


def daily_usage_partials(staged_usage: DataFrame, *more_keys: str) -> DataFrame:
    """Usage summed per customer and day (and ``more_keys``), with the mobile flag as a rank.

    The sums and the rank maximum are associative, so partial results of load
    batches merge with the same aggregation.
    """
    return (
        staged_usage.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "usage_date_clean", *more_keys)
        .agg(
            F.sum("logins_clean").alias("logins_clean"),
            F.sum("minutes_used_clean").alias("minutes_used_clean"),
            F.sum("core_features_used_clean").alias("core_features_used_clean"),
            F.max(flag_rank("is_mobile_user_clean")).alias("mobile_rank"),
        )
    )


def finish_daily_usage(partials: DataFrame, *more_keys: str) -> DataFrame:
    return partials.select(
        "customer_id",
        "usage_date_clean",
        F.col("logins_clean").cast("bigint").alias("logins_clean"),
        F.col("minutes_used_clean").cast("bigint").alias("minutes_used_clean"),
        F.col("core_features_used_clean").cast("bigint").alias("core_features_used_clean"),
        flag_from_rank(F.col("mobile_rank")).alias("is_mobile_user_clean"),
        *more_keys,
    )


def fact_usage_daily(staged_usage: DataFrame, *more_keys: str) -> DataFrame:
    """One row per customer and day: summed counters and the greatest mobile flag.

    The flag maximum is taken in text order (UNKNOWN > TRUE > FALSE) through an
    integer rank, which keeps the aggregation a hash aggregate.  A NULL day
    forms one group per customer; all-NULL sums stay NULL.  ``more_keys`` split
    the rows further, for example by load day.
    """
    return finish_daily_usage(daily_usage_partials(staged_usage, *more_keys), *more_keys)


def merge_daily_usage(a: DataFrame, b: DataFrame) -> DataFrame:
    """Combine two daily usage tables (same schema) by customer and day."""
    ranked = [
        d.select(
            "customer_id",
            "usage_date_clean",
            "logins_clean",
            "minutes_used_clean",
            "core_features_used_clean",
            flag_rank("is_mobile_user_clean").alias("mobile_rank"),
        )
        for d in (a, b)
    ]
    merged = (
        ranked[0]
        .unionByName(ranked[1])
        .groupBy("customer_id", "usage_date_clean")
        .agg(
            F.sum("logins_clean").alias("logins_clean"),
            F.sum("minutes_used_clean").alias("minutes_used_clean"),
            F.sum("core_features_used_clean").alias("core_features_used_clean"),
            F.max("mobile_rank").alias("mobile_rank"),
        )
    )
    return finish_daily_usage(merged)
