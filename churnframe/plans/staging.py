"""Staging: one typed, cleaned row for every raw export line.

No job here filters, deduplicates or shuffles; each is a single projection
over its export, so staging costs one scan and runs wherever the data sits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnframe.functions import cleaning as C
from churnframe.functions import vocabulary as V


def stage_customers(raw: DataFrame, on_invalid: str = "null") -> DataFrame:
    """Typed customers: id, signup date, age and standard labels."""
    return raw.select(
        C.clean_id("customer_id", on_invalid).alias("customer_id"),
        C.clean_date("signup_date", on_invalid=on_invalid).alias("signup_date_clean"),
        C.clean_integer("age", on_invalid).alias("age_clean"),
        C.map_category("country", V.COUNTRY, V.COUNTRY_BLANK, V.COUNTRY_OTHER).alias("country_clean"),
        C.map_category(
            "marketing_channel", V.MARKETING_CHANNEL, V.MARKETING_CHANNEL_BLANK, V.MARKETING_CHANNEL_OTHER
        ).alias("marketing_channel_clean"),
        C.map_category("plan_type", V.PLAN_TYPE, V.PLAN_TYPE_BLANK, V.PLAN_TYPE_OTHER).alias("plan_type_clean"),
        C.map_category("is_student", V.IS_STUDENT, V.IS_STUDENT_BLANK, V.IS_STUDENT_OTHER).alias("is_student_clean"),
    )


def stage_subscriptions(raw: DataFrame, on_invalid: str = "null") -> DataFrame:
    """Typed subscriptions: ids, dates, status, reason, renewals and fee."""
    return raw.select(
        C.clean_id("subscription_id", on_invalid).alias("subscription_id"),
        C.clean_id("customer_id", on_invalid).alias("customer_id"),
        C.clean_date("start_date", on_invalid=on_invalid).alias("start_date_clean"),
        C.clean_date("end_date", on_invalid=on_invalid).alias("end_date_clean"),
        C.map_category("status", V.STATUS, V.STATUS_BLANK, V.STATUS_OTHER).alias("status_clean"),
        C.map_category(
            "cancellation_reason", V.CANCELLATION_REASON, V.CANCELLATION_REASON_BLANK, V.CANCELLATION_REASON_OTHER
        ).alias("cancellation_reason_clean"),
        C.clean_floored_integer("renewal_count", 0, on_invalid).alias("renewal_count_clean"),
        C.clean_money("monthly_fee", on_invalid).alias("monthly_fee_clean"),
    )


def payment_columns(on_invalid: str = "null") -> list:
    """The staged payment columns as expressions over a raw payment export."""
    return [
        C.clean_id("customer_id", on_invalid).alias("customer_id"),
        C.clean_date("payment_date", on_invalid=on_invalid).alias("payment_date_clean"),
        C.clean_amount("amount", on_invalid).alias("amount_clean"),
        C.clean_code("currency").alias("currency_clean"),
        C.map_category(
            "payment_method", V.PAYMENT_METHOD, V.PAYMENT_METHOD_BLANK, V.PAYMENT_METHOD_OTHER
        ).alias("payment_method_clean"),
        C.map_flag("late_payment_flag").alias("late_payment_flag_clean"),
    ]


def stage_payments(raw: DataFrame, on_invalid: str = "null") -> DataFrame:
    """Typed payments: amount, currency code, method and a three-state late flag."""
    return raw.select(*payment_columns(on_invalid))


def usage_columns(on_invalid: str = "null") -> list:
    """The staged usage columns as expressions over a raw usage export."""
    return [
        C.clean_id("customer_id", on_invalid).alias("customer_id"),
        C.clean_ambiguous_date("usage_date", on_invalid).alias("usage_date_clean"),
        C.clean_rounded_count("logins", on_invalid).alias("logins_clean"),
        C.clean_rounded_count("minutes_used", on_invalid).alias("minutes_used_clean"),
        C.clean_rounded_count("core_features_used", on_invalid).alias("core_features_used_clean"),
        C.map_flag("is_mobile_user").alias("is_mobile_user_clean"),
    ]


def stage_usage(raw: DataFrame, on_invalid: str = "null") -> DataFrame:
    """Typed usage records with resolved slash dates and whole-number counters."""
    return raw.select(*usage_columns(on_invalid))


def stage_churn_labels(raw: DataFrame, on_invalid: str = "null") -> DataFrame:
    """Typed supplied churn records; only dash dates are read, flags are case-sensitive."""
    return raw.select(
        C.clean_id("customer_id", on_invalid).alias("customer_id"),
        C.clean_date("churn_date", C.DASH_DATE_FORMATS, on_invalid).alias("churn_date_clean"),
        C.map_churn_flag("churn_flag").alias("churn_flag"),
    )

