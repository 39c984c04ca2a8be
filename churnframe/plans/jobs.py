"""Runnable jobs: one function per output, each taking ``(spark, raw_dir)``.

``raw_dir`` is the folder holding the five raw exports as
``raw_customers.parquet``, ``raw_subscriptions.parquet``,
``raw_payments.parquet``, ``raw_usage.parquet`` and
``raw_churn_labels.parquet``.  Each job reads the whole exports and returns a
DataFrame.  The jobs named after the core and analytics tables write their table
below the session's checkpoint folder and return the stored rows; the others are lazy.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from churnframe.plans import analytics, approximate, build, customers, forecast, journeys, modeling, profiling, staging, validation
from churnframe.sources import tables
from churnframe.sources.raw import export_path, read_exports
from churnframe.streaming import incremental, streams, watches
from churnframe.plans.warehouse import Warehouse


def _wh(spark: SparkSession, raw_dir: str, **kwargs) -> Warehouse:
    return Warehouse.from_exports(spark, raw_dir, **kwargs)


def _published(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """Write the table with its key report and return the stored rows."""
    return build.publish_table(spark, _wh(spark, raw_dir), name, tables.store_root(spark, raw_dir))


# staging
def stage_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed customers, one row per export line."""
    return _wh(spark, raw_dir).customers_clean


def stage_subscriptions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed subscriptions, one row per export line."""
    return _wh(spark, raw_dir).subscriptions_clean


def stage_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed payments, one row per export line."""
    return _wh(spark, raw_dir).payments_clean


def stage_usage(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed usage records, one row per export line."""
    return _wh(spark, raw_dir).usage_clean


def stage_churn_labels(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed supplied churn records, one row per export line."""
    return _wh(spark, raw_dir).churn_labels_clean


# core models
def analysis_date(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The build's reference date: the latest staged subscription end."""
    return _wh(spark, raw_dir).analysis_date


def derived_churn_labels(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Churned or retained per customer with a 30-day grace period."""
    return _published(spark, raw_dir, "churn_labels")


def dim_customer(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The customer dimension with derived churn."""
    return _published(spark, raw_dir, "dim_customer")


def fact_subscriptions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Subscriptions with a customer, inverted ranges cleared."""
    return _published(spark, raw_dir, "fact_subscriptions")


def fact_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Payments with a customer and a dense ordered payment id."""
    return _published(spark, raw_dir, "fact_payments")


def fact_usage_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Usage per customer and day."""
    return _published(spark, raw_dir, "fact_usage_daily")


# features
def subscription_features(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).subscription_features


def payment_features(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).payment_features


def usage_features(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).usage_features


def customer_features(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _published(spark, raw_dir, "customer_features")


# KPI tables
def churn_rate_by_plan_type(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _published(spark, raw_dir, "churn_rate_by_plan_type")


def churn_rate_by_country(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _published(spark, raw_dir, "churn_rate_by_country")


def churn_rate_by_marketing_channel(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _published(spark, raw_dir, "churn_rate_by_marketing_channel")


def monthly_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _published(spark, raw_dir, "monthly_revenue")


def usage_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _published(spark, raw_dir, "usage_summary")


# business questions
def channel_loyalty(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).channel_loyalty()


def churn_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).churn_profile()


def student_churn(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).student_churn()


def revenue_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).revenue_trend()


def at_risk_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).at_risk_customers()


# dashboard datasets
def executive_scorecard(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).executive_scorecard()


def plan_churn_panel(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).plan_churn_panel()


def country_churn_panel(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).country_churn_panel()


def revenue_panel(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).revenue_panel()


def engagement_panel(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).engagement_panel()


def channel_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).channel_performance()


def churn_profile_panel(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).churn_profile_panel()


def cancellation_reasons(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).cancellation_reasons()


# data quality
def validation_staging_checks(spark: SparkSession, raw_dir: str) -> DataFrame:
    return validation.validation_staging_checks(_wh(spark, raw_dir))


def validation_core_checks(spark: SparkSession, raw_dir: str) -> DataFrame:
    return validation.validation_core_checks(_wh(spark, raw_dir))


def validation_analytics_checks(spark: SparkSession, raw_dir: str) -> DataFrame:
    return validation.validation_analytics_checks(_wh(spark, raw_dir))


def validation_suite(spark: SparkSession, raw_dir: str) -> DataFrame:
    return validation.validation_suite(_wh(spark, raw_dir))


def layer_row_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return validation.layer_row_counts(_wh(spark, raw_dir))


def kpi_row_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return validation.kpi_row_counts(_wh(spark, raw_dir))


def churned_distribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    return validation.churned_distribution(_wh(spark, raw_dir))


def build_checks(spark: SparkSession, raw_dir: str) -> DataFrame:
    return validation.build_checks(_wh(spark, raw_dir))


def staging_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return validation.staging_profile(_wh(spark, raw_dir))


def primary_key_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    return validation.primary_key_check(_wh(spark, raw_dir))


def churn_label_agreement(spark: SparkSession, raw_dir: str) -> DataFrame:
    return validation.churn_label_agreement(_wh(spark, raw_dir))


def orphan_fact_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    return validation.orphan_fact_rows(_wh(spark, raw_dir))


# raw profiles
def raw_duplicate_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    return profiling.raw_duplicate_rows(_wh(spark, raw_dir).raw)


def conflicting_customer_records(spark: SparkSession, raw_dir: str) -> DataFrame:
    return profiling.conflicting_customer_records(_wh(spark, raw_dir).customers_clean)


def date_format_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return profiling.date_format_profile(_wh(spark, raw_dir).raw)


def ambiguous_usage_dates(spark: SparkSession, raw_dir: str) -> DataFrame:
    return profiling.ambiguous_usage_dates(_wh(spark, raw_dir).raw["raw_usage"])


def late_arrival_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    return profiling.late_arrival_report(_wh(spark, raw_dir).raw)


# further analyses
def grace_period_sensitivity(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return analytics.grace_period_sensitivity(wh.subscriptions_clean, wh.analysis_date)


def signup_cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return analytics.signup_cohort_retention(wh.dim_customer, wh.fact_usage_daily)


def monthly_churn_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.monthly_churn_trend(_wh(spark, raw_dir).churn_labels)


def fee_band_churn(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.fee_band_churn(_wh(spark, raw_dir).customer_features)


def mrr_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return analytics.mrr_by_month(wh.fact_subscriptions, wh.analysis_date)


def subscription_flow_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.subscription_flow_by_month(_wh(spark, raw_dir).fact_subscriptions)


def revenue_by_currency_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.revenue_by_currency_month(_wh(spark, raw_dir).dated_payments)


def payment_method_mix(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.payment_method_mix(_wh(spark, raw_dir).dated_payments)


def late_payment_rate_by_plan(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return analytics.late_payment_rate_by_plan(wh.dated_payments, wh.dim_customer)


def payment_gaps(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.payment_gaps(_wh(spark, raw_dir).dated_payments)


def longest_active_streak(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.longest_active_streak(_wh(spark, raw_dir).fact_usage_daily)


def daily_active_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.daily_active_customers(_wh(spark, raw_dir).fact_usage_daily)


def rolling_30_day_active_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.rolling_30_day_active_customers(_wh(spark, raw_dir).fact_usage_daily)


def stickiness_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.stickiness_by_month(_wh(spark, raw_dir).fact_usage_daily)


def overlapping_subscriptions(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return analytics.overlapping_subscriptions(wh.fact_subscriptions, wh.analysis_date)


def reactivated_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.reactivated_customers(_wh(spark, raw_dir).fact_subscriptions)


def usage_before_churn(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return analytics.usage_before_churn(wh.churn_labels, wh.fact_usage_daily)


def tenure_histogram(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.tenure_histogram(_wh(spark, raw_dir).customer_features)


def age_band_churn(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.age_band_churn(_wh(spark, raw_dir).dim_customer)


def churn_survival_curve(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return analytics.churn_survival_curve(wh.dim_customer, wh.analysis_date)


def arpu_by_plan_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return analytics.arpu_by_plan_month(wh.dated_payments, wh.dim_customer)


def payments_outside_subscription(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return analytics.payments_outside_subscription(wh.dated_payments, wh.fact_subscriptions, wh.analysis_date)


def plan_changes_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.plan_changes_by_month(_wh(spark, raw_dir).fact_subscriptions)


def churn_reason_by_plan(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Known cancellation reasons per plan, with their share of the plan's."""
    wh = _wh(spark, raw_dir)
    return analytics.churn_reason_by_plan(wh.fact_subscriptions, wh.dim_customer)


def payment_retry_outcomes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Late payments per plan and how many are followed by another payment within 30 days."""
    wh = _wh(spark, raw_dir)
    return analytics.payment_retry_outcomes(wh.dated_payments, wh.dim_customer)


def active_customer_movement(spark: SparkSession, raw_dir: str) -> DataFrame:
    """New, retained, returning and lost customers of every month."""
    return analytics.active_customer_movement(_wh(spark, raw_dir).fact_usage_daily)


# customers over time
def customer_master(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One record per customer, resolved from repeated and conflicting export lines."""
    return customers.customer_master(_wh(spark, raw_dir).customers_clean)


def customer_month_snapshot(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Subscriptions, revenue, payments and usage of every customer in every month."""
    wh = _wh(spark, raw_dir)
    return customers.customer_month_snapshot(wh.fact_subscriptions, wh.dated_payments, wh.fact_usage_daily, wh.analysis_date)


def mrr_movement_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """What moved recurring revenue each month: new, returning, growing, shrinking and lost customers."""
    wh = _wh(spark, raw_dir)
    return customers.mrr_movement_by_month(wh.fact_subscriptions, wh.analysis_date)


def billing_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Billed customers who paid nothing, and the recurring revenue that leaves open, month by month."""
    wh = _wh(spark, raw_dir)
    return customers.billing_reconciliation(wh.fact_subscriptions, wh.dated_payments, wh.analysis_date)


def churn_independence_tests(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Whether churn differs by plan, country, channel and student status by more than chance."""
    return customers.churn_independence_tests(_wh(spark, raw_dir).dim_customer)


def churn_cube(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Churn for every combination of customer labels, with all subtotals."""
    return customers.churn_cube(_wh(spark, raw_dir).dim_customer)


def cancellation_paths(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sequences of fees and cancellation reasons that many customers go through."""
    return journeys.cancellation_paths(_wh(spark, raw_dir).fact_subscriptions)


def usage_decline_start(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The day from which each customer's use of the product dropped."""
    return journeys.usage_decline_start(_wh(spark, raw_dir).fact_usage_daily)


# estimates
def approx_monthly_active_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approximate.approx_monthly_active_customers(_wh(spark, raw_dir).fact_usage_daily)


def approx_payment_amount_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approximate.approx_payment_amount_quantiles(_wh(spark, raw_dir).dated_payments)


def approx_daily_minutes_percentiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approximate.approx_daily_minutes_percentiles(_wh(spark, raw_dir).fact_usage_daily)


def heavy_hitter_payers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approximate.heavy_hitter_payers(_wh(spark, raw_dir).dated_payments)


# build, loads and streams: these write below the session's checkpoint folder
def land_raw_exports(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Land the exports as the raw layer; row counts of the landed tables."""
    return build.land_raw(spark, raw_dir, tables.store_root(spark, raw_dir))


def full_refresh_build(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rebuild and publish every layer; row counts of the eleven written tables."""
    return build.full_refresh_build(spark, read_exports(spark, raw_dir), tables.store_root(spark, raw_dir))


def publish_named_tables(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish the eleven tables as ``core.*`` and ``analytics.*`` in the session's catalog."""
    return build.publish_named_tables(spark, _wh(spark, raw_dir), tables.store_root(spark, raw_dir))


def unparsed_values_quarantine(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Quarantine raw rows with unparsable values and summarise them per table and column."""
    target = f"{tables.store_root(spark, raw_dir, 'quarantine')}/{tables.new_attempt_id()}"
    rows = profiling.unparsed_values(read_exports(spark, raw_dir))
    tables.write_parquet(rows, target, ["table_name"])
    # With the schema at hand, a quarantine without rows, and so without files, reads as an empty table.
    return profiling.summarize_unparsed(spark.read.schema(rows.schema).parquet(target))


def incremental_payments_load(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Apply every pending payment load day and return the staged payments table."""
    target = f"{tables.store_root(spark, raw_dir, 'incremental')}/staged_payments"
    incremental.apply_payment_batches(spark, read_exports(spark, raw_dir)["raw_payments"], target)
    return incremental.staged_payments_table(spark, target)


def incremental_usage_daily_merge(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Merge every pending usage load day into the daily usage table and return it."""
    target = f"{tables.store_root(spark, raw_dir, 'incremental')}/usage_daily"
    incremental.apply_usage_batches(spark, read_exports(spark, raw_dir)["raw_usage"], target)
    return incremental.daily_usage_table(spark, target)


def streaming_monthly_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly revenue kept current from the payment export read as a stream."""
    out = f"{tables.store_root(spark, raw_dir, 'streams')}/monthly_revenue"
    return streams.streaming_monthly_revenue(spark, export_path(raw_dir, "raw_payments"), out)


def streaming_usage_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily usage facts kept current from the usage export read as a stream."""
    out = f"{tables.store_root(spark, raw_dir, 'streams')}/usage_daily"
    return streams.streaming_usage_daily(spark, export_path(raw_dir, "raw_usage"), out)


def streaming_daily_active_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily active customers from the usage stream with a seven-day lateness limit."""
    out = f"{tables.store_root(spark, raw_dir, 'streams')}/daily_active"
    return streams.streaming_daily_active_customers(spark, export_path(raw_dir, "raw_usage"), out)


def usage_sessions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sessions of product events per user, kept current from the event stream."""
    out = f"{tables.store_root(spark, raw_dir, 'streams')}/usage_sessions"
    return watches.streaming_usage_sessions(spark, export_path(raw_dir, "events"), out)


def lapsed_billing_alerts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One alert for each payment that no newer one followed within 45 days, from the payment stream."""
    out = f"{tables.store_root(spark, raw_dir, 'streams')}/lapsed_billing"
    return watches.streaming_lapsed_billing_alerts(spark, export_path(raw_dir, "raw_payments"), out)


# models
def churn_classifier(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Churn scores of held-out customers from a classifier trained on the supplied flags."""
    wh = _wh(spark, raw_dir)
    return modeling.churn_classifier(wh.customer_features, wh.churn_labels_clean)


def churn_forecast(spark: SparkSession, raw_dir: str, forecast_date: dt.date | None = None) -> DataFrame:
    """How likely each active customer is to churn within 90 days of a date, by default 180 days before the analysis date."""
    wh = _wh(spark, raw_dir)
    if forecast_date is None:
        forecast_date = wh.analysis_date.selectExpr("date_sub(analysis_date, 180)").first()[0]
    payments = wh.raw["raw_payments"].select(*staging.payment_columns(), "loaded_at")
    usage = wh.raw["raw_usage"].select(*staging.usage_columns(), "loaded_at")
    return forecast.churn_forecast(wh.customers_clean, wh.fact_subscriptions, payments, usage, forecast_date)


def churn_time_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Expected days until churn of held-out customers."""
    wh = _wh(spark, raw_dir)
    return modeling.churn_time_model(wh.dim_customer, wh.customer_features)


def customer_segments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Behavioural segments of customers from k-means on standardized features."""
    return modeling.customer_segments(_wh(spark, raw_dir).customer_features)
