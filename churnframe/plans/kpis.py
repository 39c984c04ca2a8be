"""KPI tables: churn by segment, monthly revenue and monthly usage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnframe.functions.numeric import exact_ratio

def churn_rate_by(dim: DataFrame, segment: str) -> DataFrame:
    """Customers (rows), churned customers and their ratio (4 places) per segment value."""
    return (
        dim.groupBy(segment)
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("churned").cast("bigint").alias("churned_customers"))
        .select(
            segment,
            "customers",
            "churned_customers",
            exact_ratio(F.col("churned_customers"), F.col("customers"), 4, "decimal(5,4)").alias("churn_rate"),
        )
    )


def month_of(c: str) -> F.Column:
    """First day of the calendar month as a date."""
    return F.trunc(F.col(c), "month")


def monthly_revenue(fact_pay: DataFrame) -> DataFrame:
    """Per month of dated payments: summed amounts across currencies and the row count.

    Undated payments are left out; NULL amounts count as payments.
    """
    return (
        fact_pay.where(F.col("payment_date_clean").isNotNull())
        .groupBy(month_of("payment_date_clean").alias("month"))
        .agg(
            F.sum("amount_clean").cast("decimal(20,2)").alias("revenue"),
            F.count(F.lit(1)).alias("payment_count"),
        )
    )


def usage_summary(fact_usage: DataFrame) -> DataFrame:
    """Per month of dated usage: summed minutes and the exact count of active customers."""
    return (
        fact_usage.where(F.col("usage_date_clean").isNotNull())
        .groupBy(month_of("usage_date_clean").alias("month"))
        .agg(
            F.sum("minutes_used_clean").cast("bigint").alias("total_minutes_used"),
            F.count_distinct("customer_id").alias("active_customers"),
        )
    )
