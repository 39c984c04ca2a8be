"""Bounded-memory estimates of distinct counts and quantiles, and the customers with most payments.

Spark's sketch aggregates (HyperLogLog++ for distinct counts, the
Greenwald-Khanna summary behind ``percentile_approx``) keep a fixed-size state
per group, merge map-side and shuffle only the sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnframe.plans.kpis import month_of

QUANTILES = (0.5, 0.9, 0.99)


def approx_monthly_active_customers(fact_usage: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct active customers per month from a HyperLogLog++ sketch (relative error ``rsd``)."""
    return (
        fact_usage.where(F.col("usage_date_clean").isNotNull())
        .groupBy(month_of("usage_date_clean").alias("month"))
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_active_customers"))
        .orderBy("month")
    )


def approx_payment_amount_quantiles(payments: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of payment amounts per currency.

    ``accuracy`` bounds the rank error at ``1 / accuracy`` of each group's size.
    """
    return (
        payments.where(F.col("amount_clean").isNotNull())
        .groupBy("currency_clean")
        .agg(F.count(F.lit(1)).alias("payments"), F.percentile_approx("amount_clean", list(QUANTILES), accuracy).alias("_q"))
        .select(
            "currency_clean",
            "payments",
            *[F.col("_q")[i].cast("decimal(10,2)").alias(f"p{int(round(p * 100))}") for i, p in enumerate(QUANTILES)],
        )
        .orderBy("currency_clean")
    )


def approx_daily_minutes_percentiles(fact_usage: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of minutes per customer-day, by month."""
    return (
        fact_usage.where(F.col("usage_date_clean").isNotNull() & F.col("minutes_used_clean").isNotNull())
        .groupBy(month_of("usage_date_clean").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("customer_days"),
            F.percentile_approx("minutes_used_clean", list(QUANTILES), accuracy).alias("_q"),
        )
        .select(
            "month",
            "customer_days",
            *[F.col("_q")[i].cast("bigint").alias(f"p{int(round(p * 100))}") for i, p in enumerate(QUANTILES)],
        )
        .orderBy("month")
    )


def heavy_hitter_payers(payments: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Customers holding at least ``min_share`` of all payment rows.

    Rows are counted inside each task before anything is shuffled, so a reseller with a
    large share of them arrives as one number per task, and the counts are exact.
    """
    counts = payments.where("customer_id is not null").groupBy("customer_id").agg(F.count(F.lit(1)).alias("payment_rows"))
    total = counts.agg(F.sum("payment_rows").alias("_all"))
    return (
        counts.crossJoin(F.broadcast(total))
        .where(F.col("payment_rows") >= F.col("_all") * F.lit(min_share))
        .select("customer_id", "payment_rows")
        .orderBy(F.desc("payment_rows"), "customer_id")
    )
