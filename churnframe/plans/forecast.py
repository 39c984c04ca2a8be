"""Forecast which active customers will churn soon, from what was known on the day of the forecast.

The exports tell more than was known then: subscriptions that ended later, payments that arrived
late.  Every feature is therefore computed *as of* a date, and the model learns from earlier dates whose
outcome had shown by the day of the forecast.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnframe.plans.customers import LABELS, customer_master

SCORES = "customer_id int, churn_score double"
NEVER = 10_000  # days since something that has not happened


def _as_of(events: DataFrame, dates: list[dt.date], *known_by: str) -> DataFrame:
    """Each event once for every date before which all of its ``known_by`` times lie."""
    seen = events.withColumn("as_of", F.explode(F.array(*[F.lit(d) for d in dates])))
    for time in known_by:
        seen = seen.where(F.col(time) < F.col("as_of"))
    return seen


def _days_since(date: Column) -> Column:
    return F.date_diff("as_of", date)


def subscriptions_as_of(fact_subs: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Per customer and date: its subscriptions so far.  An end on or after the date was not known and counts as open."""
    known = _as_of(fact_subs.where("customer_id is not null"), dates, "start_date_clean")
    ended = F.coalesce(F.col("end_date_clean") < F.col("as_of"), F.lit(False))
    fee = F.when(~ended, F.col("monthly_fee_clean"))
    return known.groupBy("customer_id", "as_of").agg(
        F.count_if(~ended).alias("open_subscriptions"),
        F.count_if(ended).alias("ended_subscriptions"),
        F.max(_days_since(F.col("start_date_clean"))).alias("days_since_first_start"),
        F.min(_days_since(F.col("start_date_clean"))).alias("days_since_last_start"),
        F.min(F.when(ended, _days_since(F.col("end_date_clean")))).alias("days_since_last_end"),
        F.max(fee).alias("highest_fee"),
    )


def _measured(events: DataFrame, dates: list[dt.date], date: str, measures: Callable[[Column], dict[str, Column]]) -> DataFrame:
    """Per customer and date: ``measures`` of the events dated and loaded before it, given their age (else null).

    All dates are measured in one pass, so no event is copied for each of them.
    """
    found = []
    for day in dates:
        as_of = F.lit(day)
        age = F.when((F.col(date) < as_of) & (F.col("loaded_at") < as_of), F.date_diff(as_of, F.col(date)))
        found.append(F.struct(as_of.alias("as_of"), F.min(age).alias("latest"), *[m.alias(name) for name, m in measures(age).items()]))
    per_customer = events.where("customer_id is not null").groupBy("customer_id").agg(F.array(*found).alias("found"))
    return per_customer.select("customer_id", F.inline("found")).where("latest is not null")


def payments_as_of(payments: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Per customer and date: the payments that were dated and loaded before it."""
    late = F.col("late_payment_flag_clean") == "TRUE"
    return _measured(payments, dates, "payment_date_clean", lambda age: {
        "recent_payments": F.count_if(age <= 90),
        "late_payments": F.count_if(late & age.isNotNull()),
        "recent_late_payments": F.count_if(late & (age <= 90)),
    }).withColumnRenamed("latest", "days_since_payment")


def usage_as_of(usage: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Per customer and date: use of the product lately and before, from records dated and loaded before the date."""
    def measures(age: Column) -> dict[str, Column]:
        spans = {"last_month": age <= 30, "month_before": age.between(31, 60), "earlier_months": age.between(61, 180)}
        records = {f"records_{name}": F.count_if(span) for name, span in spans.items()}
        return records | {f"minutes_{name}": F.sum(F.when(span, F.col("minutes_used_clean"))) for name, span in spans.items()}

    return _measured(usage, dates, "usage_date_clean", measures).withColumnRenamed("latest", "days_since_use")


def features_as_of(customers: DataFrame, fact_subs: DataFrame, payments: DataFrame, usage: DataFrame, dates: list[dt.date]) -> DataFrame:
    """One row per date and customer with an open subscription on it; all but the labels are doubles."""
    rows = subscriptions_as_of(fact_subs, dates).where("open_subscriptions > 0")
    for source in (payments_as_of(payments, dates), usage_as_of(usage, dates)):
        rows = rows.join(source, ["customer_id", "as_of"], "left")
    people = customer_master(customers).select("customer_id", "signup_date_clean", "age_clean", *LABELS)
    rows = rows.join(people, "customer_id", "left").withColumn("days_since_signup", _days_since(F.col("signup_date_clean")))
    numbers = [c for c in rows.columns if c not in ("customer_id", "as_of", "signup_date_clean", *LABELS)]
    return rows.select(
        "customer_id", "as_of",
        *[F.coalesce(F.col(c), F.lit(NEVER if c.startswith("days_since") else 0)).cast("double").alias(c) for c in numbers],
        *[F.coalesce(F.col(c), F.lit("none")).alias(c) for c in LABELS],
    )


def churn_forecast(
    customers: DataFrame,
    fact_subs: DataFrame,
    payments: DataFrame,
    usage: DataFrame,
    forecast_date: dt.date | None,
    horizon_days: int = 90,
    past_forecasts: int = 4,
    trees: int = 100,
    seed: int = 5,
    partitions: int = 64,
) -> DataFrame:
    """How likely each customer active on ``forecast_date`` is to churn within ``horizon_days``, from 0 to 1.

    ``payments`` and ``usage`` are staged rows with their ``loaded_at``.  A random forest learns from the
    customers of ``past_forecasts`` earlier dates, one horizon apart; of them the last known end of a subscription
    tells who churned.  Its trees add up whole numbers of rows, so the same input always gives the same scores.
    If the past shows only one outcome, everyone gets that outcome; without a date the result is empty.
    """
    spark = fact_subs.sparkSession
    if forecast_date is None:
        return spark.createDataFrame([], SCORES)
    today = F.lit(forecast_date)
    dates = [forecast_date - dt.timedelta(days=horizon_days * n) for n in range(past_forecasts + 1)]
    known_ends = fact_subs.where((F.col("start_date_clean") < today) & (F.col("end_date_clean") < today))
    last_ends = known_ends.groupBy("customer_id").agg(F.max("end_date_clean").alias("last_end"))
    churned = F.col("last_end").between(F.col("as_of"), F.date_add("as_of", horizon_days - 1))
    rows = (
        features_as_of(customers, fact_subs, payments, usage, dates).join(last_ends, "customer_id", "left")
        .withColumn("churned", F.coalesce(churned, F.lit(False)).cast("double")).drop("last_end")
        # The forest draws its rows by partition and order, so both are fixed.
        .repartition(partitions, "customer_id").sortWithinPartitions("customer_id", "as_of").checkpoint()
    )
    past, present = rows.where(F.col("as_of") < today), rows.where(F.col("as_of") == today)
    outcomes = [r["churned"] for r in past.select("churned").distinct().collect()]
    if len(outcomes) < 2:
        return present.select("customer_id", F.lit(outcomes[0] if outcomes else 0.0).alias("churn_score"))
    numbers = [c for c in rows.columns if c not in ("customer_id", "as_of", "churned", *LABELS)]
    kinds = [f"{c}_kind" for c in LABELS]
    model = Pipeline(stages=[
        StringIndexer(inputCols=list(LABELS), outputCols=kinds, stringOrderType="alphabetAsc", handleInvalid="keep"),
        VectorAssembler(inputCols=[*numbers, *kinds], outputCol="features"),
        RandomForestClassifier(labelCol="churned", featuresCol="features", numTrees=trees, maxDepth=7, minInstancesPerNode=10, seed=seed),
    ]).fit(past)
    return model.transform(present).select("customer_id", vector_to_array("probability")[1].alias("churn_score"))
