"""Per-customer features for reporting and modelling.

Each fact table is aggregated to one row per customer *before* joining, so
the joins are one-to-one on ``customer_id`` and never fan out; hot customers
are pre-combined map-side by the partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnframe.functions.numeric import exact_ratio


def subscription_features(fact_subs: DataFrame, as_of: DataFrame) -> DataFrame:
    """Subscriptions per customer, exact mean fee (12 places) and whether any is still active.

    Active means an open end (inverted ranges were cleared in the fact table)
    or an end on or after the analysis date.  The date is attached after the
    aggregation, to one row per customer.
    """
    per_customer = fact_subs.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("subscription_count"),
        F.sum("monthly_fee_clean").alias("_fee_sum"),
        F.count("monthly_fee_clean").alias("_fee_n"),
        F.count_if(F.col("end_date_clean").isNull()).alias("_open"),
        F.max("end_date_clean").alias("_last_end"),
    )
    active = (F.col("_open") > 0) | (F.col("_last_end") >= F.col("analysis_date"))
    return per_customer.crossJoin(F.broadcast(as_of)).select(
        "customer_id",
        "subscription_count",
        exact_ratio(F.col("_fee_sum"), F.col("_fee_n"), 12, "decimal(22,12)", num_scale=2).alias("avg_monthly_fee"),
        F.when(active, F.lit(1)).otherwise(F.lit(0)).alias("has_active_subscription"),
    )


def payment_features(fact_pay: DataFrame) -> DataFrame:
    """Payments per customer, total paid across currencies and the late share (4 places)."""
    return fact_pay.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.sum("amount_clean").cast("decimal(20,2)").alias("total_payments_amount"),
        exact_ratio(
            F.count_if(F.col("late_payment_flag_clean") == "TRUE"), F.count(F.lit(1)), 4, "decimal(5,4)"
        ).alias("late_payment_rate"),
    )


def usage_features(fact_usage: DataFrame) -> DataFrame:
    """Active days, minutes, minutes per active day (2 places) and mobile share (4 places)."""
    days = F.count(F.lit(1))
    minutes = F.sum("minutes_used_clean")
    return fact_usage.groupBy("customer_id").agg(
        days.alias("usage_days_count"),
        minutes.alias("total_minutes_used"),
        exact_ratio(minutes, days, 2, "decimal(20,2)").alias("avg_minutes_per_active_day"),
        exact_ratio(F.count_if(F.col("is_mobile_user_clean") == "TRUE"), days, 4, "decimal(5,4)").alias(
            "mobile_user_share"
        ),
    )


_ZERO_TYPES = {
    "has_active_subscription": "int",
    "subscription_count": "bigint",
    "avg_monthly_fee": "decimal(22,12)",
    "total_payments_amount": "decimal(20,2)",
    "payment_count": "bigint",
    "late_payment_rate": "decimal(5,4)",
    "usage_days_count": "bigint",
    "total_minutes_used": "bigint",
    "avg_minutes_per_active_day": "decimal(20,2)",
    "mobile_user_share": "decimal(5,4)",
}


def customer_features(
    dim: DataFrame,
    as_of: DataFrame,
    subs_features: DataFrame,
    pay_features: DataFrame,
    use_features: DataFrame,
) -> DataFrame:
    """One row per dimension row: label, tenure and the ten activity features.

    Tenure runs from signup to the analysis date even after churn and may be
    negative; a missing signup gives 0.  A customer without subscriptions,
    payments or usage (or with a NULL id) gets 0 for those features.
    """
    base = dim.select("customer_id", "churned", "churn_date", "signup_date_clean").crossJoin(F.broadcast(as_of))
    joined = (
        base.join(subs_features, "customer_id", "left")
        .join(pay_features, "customer_id", "left")
        .join(use_features, "customer_id", "left")
    )
    filled = [F.coalesce(F.col(c), F.lit(0).cast(t)).cast(t).alias(c) for c, t in _ZERO_TYPES.items()]
    tenure = F.coalesce(F.datediff(F.col("analysis_date"), F.col("signup_date_clean")), F.lit(0))
    return joined.select(
        "customer_id",
        "churned",
        "churn_date",
        "analysis_date",
        tenure.cast("int").alias("tenure_days"),
        *filled,
    )
