"""The churn forecast: its accuracy, and that nothing known later can change it."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnframe.plans import jobs, staging
from churnframe.plans.forecast import churn_forecast, features_as_of, payments_as_of
from churnframe.plans.modeling import roc_auc
from churnframe.plans.warehouse import Warehouse
from compare import data_dir


def sources(wh):
    payments = wh.raw["raw_payments"].select(*staging.payment_columns(), "loaded_at")
    usage = wh.raw["raw_usage"].select(*staging.usage_columns(), "loaded_at")
    return wh.customers_clean, wh.fact_subscriptions, payments, usage


def forecast_day(wh) -> dt.date:
    return wh.analysis_date.first()[0] - dt.timedelta(days=180)


def test_scores_tell_who_churns(spark):
    folder = data_dir("sf0.01")
    wh = Warehouse.from_exports(spark, folder)
    day = F.lit(forecast_day(wh))
    scores = jobs.churn_forecast(spark, folder).checkpoint()
    active = wh.fact_subscriptions.where((F.col("start_date_clean") < day) & (F.col("end_date_clean").isNull() | (F.col("end_date_clean") >= day)))
    assert sorted(r[0] for r in scores.select("customer_id").collect()) == sorted(r[0] for r in active.select("customer_id").distinct().collect())
    assert scores.where("churn_score between 0 and 1").count() == scores.count() >= 1000
    churned = F.coalesce(F.col("churn_date").between(day, F.date_add(day, 89)), F.lit(False))
    assert roc_auc(scores, wh.churn_labels.select("customer_id", churned.cast("double").alias("label"))) >= 0.7


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_later_knowledge_changes_nothing(spark, folder):
    """Open every subscription that ended later, drop later starts and all payments and usage dated or loaded later."""
    wh = Warehouse.from_exports(spark, data_dir(folder))
    people, subs, payments, usage = sources(wh)
    day = forecast_day(wh)
    then = F.lit(day)
    scores = churn_forecast(people, subs, payments, usage, day, trees=10)
    early = (
        subs.where(F.col("start_date_clean") < then)
        .withColumn("end_date_clean", F.when(F.col("end_date_clean") < then, F.col("end_date_clean")))
        .withColumn("status_clean", F.lit("active"))
    )
    known = [events.where((F.col("loaded_at") < then) & (F.col(date) < then)) for events, date in ((payments, "payment_date_clean"), (usage, "usage_date_clean"))]
    again = churn_forecast(people, early, *known, day, trees=10)
    assert scores.count() > 0 and sorted(scores.collect()) == sorted(again.collect())


def test_features_of_one_customer(spark):
    """Made-up rows: the late-loaded payment and the later end are not known on the day."""
    day = dt.date(2024, 6, 1)
    people = spark.createDataFrame(
        [(1, dt.date(2024, 1, 1), 30, "DE", "google", "pro", "student")],
        "customer_id int, signup_date_clean date, age_clean int, country_clean string, marketing_channel_clean string, plan_type_clean string, is_student_clean string",
    )
    subs = spark.createDataFrame(
        [(1, dt.date(2024, 1, 2), dt.date(2024, 6, 1), 9.0), (1, dt.date(2023, 1, 2), dt.date(2024, 5, 31), 99.0), (2, dt.date(2024, 6, 1), None, 9.0), (3, None, None, 9.0)],
        "customer_id int, start_date_clean date, end_date_clean date, monthly_fee_clean double",
    )
    paid = [(1, dt.date(2024, 5, 2), "TRUE", dt.datetime(2024, 5, 31, 23)), (1, dt.date(2024, 5, 30), "TRUE", dt.datetime(2024, 6, 1))]
    payments = spark.createDataFrame(paid, "customer_id int, payment_date_clean date, late_payment_flag_clean string, loaded_at timestamp_ntz")
    usage = spark.createDataFrame([], "customer_id int, usage_date_clean date, minutes_used_clean int, loaded_at timestamp_ntz")
    [row] = features_as_of(people, subs, payments, usage, [day]).collect()
    assert (row["customer_id"], row["open_subscriptions"], row["ended_subscriptions"], row["days_since_last_end"], row["highest_fee"]) == (1, 1, 1, 1, 9)
    assert (row["days_since_payment"], row["late_payments"], row["records_last_month"], row["days_since_signup"]) == (30, 1, 0, 152)
    # Nobody churned earlier, so nothing but that can be learned; without a date there is nothing to forecast.
    assert [tuple(r) for r in churn_forecast(people, subs.where("monthly_fee_clean < 10"), payments, usage, day).collect()] == [(1, 0.0)]
    assert churn_forecast(people, subs, payments, usage, None).collect() == []


def test_payments_are_measured_without_a_copy_for_each_date(spark):
    paid = [(1, "2024-01-05", "2024-01-06", "TRUE"), (1, "2024-02-05", "2024-03-06", "FALSE"), (2, "2024-03-01", "2024-03-02", "TRUE"), (None, "2024-01-05", "2024-01-06", "TRUE")]
    payments = spark.createDataFrame(paid, "customer_id int, day string, landed string, late_payment_flag_clean string").selectExpr(
        "customer_id", "date(day) payment_date_clean", "cast(landed as timestamp_ntz) loaded_at", "late_payment_flag_clean"
    )
    dates = [dt.date(2024, 4, 10), dt.date(2024, 3, 1)]
    measured = payments_as_of(payments, dates)
    assert sorted(tuple(r) for r in measured.collect()) == [(1, dates[1], 56, 1, 1, 1), (1, dates[0], 65, 1, 1, 0), (2, dates[0], 40, 1, 1, 1)]
    plan = measured._jdf.queryExecution().executedPlan().toString()
    assert "Generate" not in plan[plan.rindex("Aggregate"):]
