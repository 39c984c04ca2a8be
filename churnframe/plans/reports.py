"""Business questions answered from the dimension, the features and the KPI tables.

All means are exact decimals rounded once, half away from zero.  Reports that
join the dimension to the features aggregate over matched pairs through
:func:`churnframe.operators.pairs.pair_totals`, which never materialises the
pairs of a repeated customer id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnframe.functions.numeric import exact_mean, exact_pct, exact_quotient, exact_ratio
from churnframe.operators.pairs import pair_totals


def _mean_of(total: str, scale: int, out_type: str, num_scale: int = 0):
    return exact_ratio(F.col(total), F.col(f"{total}__n"), scale, out_type, num_scale)


def channel_loyalty(dim: DataFrame, features: DataFrame) -> DataFrame:
    """Per acquisition channel: matched customers, mean tenure, churn rate and mean lifetime value."""
    t = pair_totals(
        dim,
        features,
        "customer_id",
        ["marketing_channel_clean"],
        left_measures={"churned": F.col("churned")},
        right_measures={"tenure": F.col("tenure_days"), "ltv": F.col("total_payments_amount")},
    )
    return t.select(
        F.col("marketing_channel_clean").alias("channel"),
        F.col("pairs").alias("total_customers"),
        _mean_of("tenure", 0, "decimal(12,0)").alias("avg_tenure_days"),
        exact_pct(F.col("churned"), F.col("pairs"), 1, "decimal(5,1)").alias("churn_rate_pct"),
        _mean_of("ltv", 2, "decimal(20,2)", 2).alias("avg_lifetime_value"),
    ).orderBy(F.col("churn_rate_pct").asc_nulls_last(), F.col("channel"))


def _profile_aggs(with_subscriptions: bool) -> list:
    aggs = [
        F.count(F.lit(1)).alias("customers"),
        exact_mean(F.col("tenure_days"), 0, "decimal(12,0)").alias("avg_tenure_days"),
    ]
    if with_subscriptions:
        aggs.append(exact_mean(F.col("subscription_count"), 1, "decimal(12,1)").alias("avg_subscriptions"))
    aggs += [
        exact_mean(F.col("avg_monthly_fee"), 2, "decimal(20,2)", value_scale=12).alias("avg_monthly_fee"),
        exact_mean(F.col("total_payments_amount"), 2, "decimal(20,2)", value_scale=2).alias("avg_lifetime_value"),
        exact_mean(F.col("late_payment_rate"), 1, "decimal(5,1)", value_scale=4, factor=100).alias(
            "avg_late_pmt_pct"
        ),
        exact_mean(F.col("avg_minutes_per_active_day"), 1, "decimal(20,1)", value_scale=2).alias(
            "avg_daily_minutes"
        ),
        exact_mean(F.col("usage_days_count"), 0, "decimal(12,0)").alias(
            "avg_active_days" if with_subscriptions else "avg_usage_days"
        ),
        exact_mean(F.col("mobile_user_share"), 1, "decimal(5,1)", value_scale=4, factor=100).alias("mobile_pct"),
    ]
    return aggs


def churn_profile(features: DataFrame, with_subscriptions: bool = False) -> DataFrame:
    """Churned against retained customers: tenure, fee, value, late payments, usage, mobile share.

    Zero-filled features count in the means.  Retained comes first.
    """
    prof = features.groupBy("churned").agg(*_profile_aggs(with_subscriptions))
    segment = F.when(F.col("churned") == 1, F.lit("Churned")).otherwise(F.lit("Retained"))
    cols = [c for c in prof.columns if c != "churned"]
    return prof.orderBy(F.col("churned").asc_nulls_last()).select(segment.alias("segment"), *cols)


def student_churn(dim: DataFrame, features: DataFrame) -> DataFrame:
    """Per student status: matched customers, churn, mean fee and mean daily minutes."""
    t = pair_totals(
        dim,
        features,
        "customer_id",
        ["is_student_clean"],
        left_measures={"churned": F.col("churned")},
        right_measures={"fee": F.col("avg_monthly_fee"), "minutes": F.col("avg_minutes_per_active_day")},
    )
    return t.select(
        F.col("is_student_clean").alias("student_status"),
        F.col("pairs").alias("total_customers"),
        F.col("churned").cast("bigint").alias("churned_customers"),
        exact_pct(F.col("churned"), F.col("pairs"), 1, "decimal(5,1)").alias("churn_rate_pct"),
        _mean_of("fee", 2, "decimal(20,2)", 12).alias("avg_monthly_fee"),
        _mean_of("minutes", 1, "decimal(20,1)", 2).alias("avg_daily_minutes"),
    ).orderBy(F.col("churn_rate_pct").desc_nulls_last(), F.col("student_status"))


def _growth_pct(change: str, previous: str):
    base = F.greatest(F.col(previous), F.lit(1).cast("decimal(20,2)"))
    return exact_quotient(F.col(change) * F.lit(100), base, 1, "decimal(20,1)", num_scale=2, den_scale=2)


def revenue_trend(monthly: DataFrame) -> DataFrame:
    """Monthly revenue with mean payment, change and growth against the previous reported month.

    The window runs over one row per month, so its single partition is small.
    """
    prev = F.lag("revenue").over(Window.orderBy("month"))
    return (
        monthly.select("month", "revenue", "payment_count", prev.alias("_prev"))
        .select(
            "month",
            "revenue",
            "payment_count",
            exact_ratio(F.col("revenue"), F.greatest(F.col("payment_count"), F.lit(1)), 2, "decimal(20,2)", 2).alias(
                "avg_payment_amount"
            ),
            (F.col("revenue") - F.col("_prev")).cast("decimal(21,2)").alias("revenue_change"),
            "_prev",
        )
        .select(
            "month",
            "revenue",
            "payment_count",
            "avg_payment_amount",
            "revenue_change",
            _growth_pct("revenue_change", "_prev").alias("mom_growth_pct"),
        )
        .orderBy("month")
    )


def at_risk_order() -> list:
    """Risk order: least usage, most late payments, shortest tenure, then id."""
    return [
        F.col("avg_minutes_per_active_day").asc_nulls_last(),
        F.col("late_payment_rate").desc_nulls_last(),
        F.col("tenure_days").asc_nulls_last(),
        F.col("customer_id").asc_nulls_last(),
    ]


def at_risk_customers(dim: DataFrame, features: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` retained customers with an active subscription who look most likely to leave.

    Order: least minutes per active day, highest late rate, shortest tenure,
    then id.  Every join pair of a feature row ties on the order, so the first
    ``k`` pairs come from the first ``k`` matched feature rows: those are found
    with a bounded top-k, and only they (at most ``k`` rows, broadcast) are
    paired with the dimension before the final top-k.
    """
    tie_break = [F.col(c).asc_nulls_last() for c in ("usage_days_count", "total_payments_amount", "payment_count")]
    matched = features.where((F.col("churned") == 0) & (F.col("has_active_subscription") == 1)).join(
        dim.select("customer_id").where(F.col("customer_id").isNotNull()), "customer_id", "left_semi"
    )
    top = matched.orderBy(*at_risk_order(), *tie_break).limit(k)
    pairs = F.broadcast(top).join(
        dim.select(
            "customer_id", F.col("plan_type_clean").alias("plan"), F.col("country_clean").alias("country")
        ),
        "customer_id",
    )
    return pairs.orderBy(*at_risk_order(), *tie_break, F.col("plan").asc_nulls_last(), F.col("country").asc_nulls_last()).limit(k).select(
        "customer_id",
        "plan",
        "country",
        "tenure_days",
        "avg_minutes_per_active_day",
        "usage_days_count",
        F.round(F.col("late_payment_rate") * F.lit(100), 1).cast("decimal(6,1)").alias("late_pmt_pct"),
        "has_active_subscription",
        F.col("total_payments_amount").alias("lifetime_value"),
    )
