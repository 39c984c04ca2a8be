"""Datasets behind the dashboard panels.

Each function reads stored KPI or feature tables and returns a small,
presentation-ready DataFrame.  Windows here run over one row per month or
per reason, which are bounded, so an unpartitioned window is safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnframe.functions.numeric import exact_mean, exact_pct, exact_ratio
from churnframe.operators.pairs import pair_totals
from churnframe.plans.reports import _growth_pct, churn_profile


def executive_scorecard(features: DataFrame) -> DataFrame:
    """One row of headline figures; with no rows the counts are 0 and the rest NULL."""
    churned_sum = F.sum("churned")
    row = features.agg(
        F.count(F.lit(1)).alias("total_customers"),
        churned_sum.cast("bigint").alias("_churned"),
        exact_mean(F.col("tenure_days"), 0, "decimal(12,0)").alias("avg_tenure_days"),
        exact_mean(F.col("total_payments_amount"), 2, "decimal(20,2)", value_scale=2).alias("avg_lifetime_value"),
        exact_mean(F.col("avg_monthly_fee"), 2, "decimal(20,2)", value_scale=12).alias("avg_monthly_fee"),
    )
    churned = F.coalesce(F.col("_churned"), F.lit(0).cast("bigint"))
    return row.select(
        "total_customers",
        churned.alias("total_churned"),
        (F.col("total_customers") - churned).alias("total_retained"),
        exact_pct(F.col("_churned"), F.greatest(F.col("total_customers"), F.lit(1)), 1, "decimal(5,1)").alias(
            "overall_churn_rate_pct"
        ),
        "avg_tenure_days",
        "avg_lifetime_value",
        "avg_monthly_fee",
    )


def churn_panel(kpi: DataFrame, segment: str, label: str) -> DataFrame:
    """A segment churn KPI table with the stored 4-place rate shown as a 1-place percentage.

    Rounding twice is intended: 6 of 11 is stored as 0.5455 and shown as 54.6.
    """
    return kpi.orderBy(F.col("churn_rate").desc_nulls_last(), F.col(segment)).select(
        F.col(segment).alias(label),
        "customers",
        "churned_customers",
        F.round(F.col("churn_rate") * F.lit(100), 1).cast("decimal(5,1)").alias("churn_rate_pct"),
    )


def plan_churn_panel(plan_kpi: DataFrame) -> DataFrame:
    return churn_panel(plan_kpi, "plan_type_clean", "plan_type")


def country_churn_panel(country_kpi: DataFrame) -> DataFrame:
    return churn_panel(country_kpi, "country_clean", "country")


def revenue_panel(monthly: DataFrame) -> DataFrame:
    """Monthly revenue with the previous reported month's revenue and growth."""
    prev = F.lag("revenue").over(Window.orderBy("month"))
    return (
        monthly.select("month", "revenue", "payment_count", prev.cast("decimal(20,2)").alias("prev_month_revenue"))
        .withColumn("_change", F.col("revenue") - F.col("prev_month_revenue"))
        .select(
            "month",
            "revenue",
            "payment_count",
            "prev_month_revenue",
            _growth_pct("_change", "prev_month_revenue").alias("mom_growth_pct"),
        )
        .orderBy("month")
    )


def engagement_panel(usage: DataFrame) -> DataFrame:
    """Monthly active customers, minutes and minutes per active customer (1 place)."""
    return usage.orderBy("month").select(
        "month",
        "active_customers",
        "total_minutes_used",
        exact_ratio(
            F.col("total_minutes_used"), F.greatest(F.col("active_customers"), F.lit(1)), 1, "decimal(20,1)"
        ).alias("avg_minutes_per_customer"),
    )


def channel_performance(dim: DataFrame, features: DataFrame) -> DataFrame:
    """Per channel: matched customers, churned, churn rate, mean lifetime value and fee."""
    t = pair_totals(
        dim,
        features,
        "customer_id",
        ["marketing_channel_clean"],
        left_measures={"churned": F.col("churned")},
        right_measures={"ltv": F.col("total_payments_amount"), "fee": F.col("avg_monthly_fee")},
    )
    return t.select(
        F.col("marketing_channel_clean").alias("channel"),
        F.col("pairs").alias("customers_acquired"),
        F.col("churned").cast("bigint").alias("churned"),
        exact_pct(F.col("churned"), F.col("pairs"), 1, "decimal(5,1)").alias("churn_rate_pct"),
        exact_ratio(F.col("ltv"), F.col("ltv__n"), 2, "decimal(20,2)", 2).alias("avg_lifetime_value"),
        exact_ratio(F.col("fee"), F.col("fee__n"), 2, "decimal(20,2)", 12).alias("avg_monthly_fee"),
    ).orderBy(F.col("customers_acquired").desc(), F.col("channel"))


def churn_profile_panel(features: DataFrame) -> DataFrame:
    """The churn profile with mean subscriptions and the mean active days."""
    return churn_profile(features, with_subscriptions=True)


def cancellation_reasons(fact_subs: DataFrame) -> DataFrame:
    """Known reasons of cancelled or churned subscriptions, counted by subscription row."""
    counts = (
        fact_subs.where(
            F.col("status_clean").isin("cancelled", "churned") & (F.col("cancellation_reason_clean") != "unknown")
        )
        .groupBy(F.col("cancellation_reason_clean").alias("reason"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    total = F.sum("occurrences").over(Window.partitionBy())
    return counts.select(
        "reason",
        "occurrences",
        exact_pct(F.col("occurrences"), F.greatest(total, F.lit(1)), 1, "decimal(5,1)").alias("pct_of_cancellations"),
    ).orderBy(F.col("occurrences").desc(), F.col("reason"))
