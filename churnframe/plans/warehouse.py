"""The layered warehouse as one lazily composed object.

:class:`Warehouse` wires staging, models, features and KPIs together from the
five raw exports.  Every layer is a cached property holding a lazy DataFrame,
so asking for a report builds one plan that Catalyst optimises end to end,
and layers shared by several outputs are defined once.  Any layer can be
replaced by a stored table (``stored=``), which is how reports run against a
published build instead of recomputing it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from churnframe.plans import dashboard, features, kpis, models, reports, staging
from churnframe.sources.raw import read_exports

STAGING_TABLES = {
    "customers_clean": "raw_customers",
    "subscriptions_clean": "raw_subscriptions",
    "payments_clean": "raw_payments",
    "usage_clean": "raw_usage",
    "churn_labels_clean": "raw_churn_labels",
}

# Tables a full build publishes: name -> (layer, primary key or None).
PUBLISHED_TABLES = {
    "churn_labels": ("analytics", ("customer_id",)),
    "dim_customer": ("core", ("customer_id",)),
    "fact_payments": ("core", ("payment_id",)),
    "fact_subscriptions": ("core", ("subscription_id",)),
    "fact_usage_daily": ("core", ("customer_id", "usage_date_clean")),
    "customer_features": ("analytics", ("customer_id",)),
    "churn_rate_by_plan_type": ("analytics", None),
    "churn_rate_by_country": ("analytics", None),
    "churn_rate_by_marketing_channel": ("analytics", None),
    "monthly_revenue": ("analytics", None),
    "usage_summary": ("analytics", None),
}

KPI_TABLES = (
    "churn_rate_by_plan_type",
    "churn_rate_by_country",
    "churn_rate_by_marketing_channel",
    "monthly_revenue",
    "usage_summary",
)


class Warehouse:
    """Staging, core and analytics layers over the raw exports.

    ``analysis_date`` overrides the reference date (default: the latest staged
    subscription end); ``grace_days`` is the churn grace period.
    """

    def __init__(
        self,
        raw: Mapping[str, DataFrame],
        analysis_date: dt.date | str | None = None,
        grace_days: int = 30,
        stored: Mapping[str, DataFrame] | None = None,
        key_partitions: int | None = None,
    ):
        self.raw = dict(raw)
        self.analysis_date_override = analysis_date
        self.grace_days = grace_days
        self.stored = dict(stored or {})
        self.key_partitions = key_partitions

    @classmethod
    def from_exports(cls, spark: SparkSession, raw_dir: str, fmt: str = "parquet", **kwargs) -> "Warehouse":
        return cls(read_exports(spark, raw_dir, fmt), **kwargs)

    def reading(self, stored: Mapping[str, DataFrame]) -> "Warehouse":
        """The same warehouse, with these layers read from stored tables."""
        return Warehouse(self.raw, self.analysis_date_override, self.grace_days, {**self.stored, **stored}, self.key_partitions)

    @property
    def spark(self) -> SparkSession:
        return next(iter(self.raw.values())).sparkSession

    def _layer(self, name: str, build):
        """The stored table ``name`` when one was given, else the result of ``build()``."""
        stored = self.stored.get(name)
        return stored if stored is not None else build()

    def table(self, name: str) -> DataFrame:
        """Any layer by its table name."""
        return getattr(self, name)

    def register_views(self, names: list[str] | None = None) -> list[str]:
        """Expose layers as temporary views for SQL users (staging and every published table by default).

        Views are lazy: querying one runs its cleaning or model plan.
        """
        names = names or [*STAGING_TABLES, *PUBLISHED_TABLES, "analysis_date"]
        for name in names:
            self.table(name).createOrReplaceTempView(name)
        return names

    # staging
    @cached_property
    def customers_clean(self) -> DataFrame:
        return self._layer("customers_clean", lambda: staging.stage_customers(self.raw["raw_customers"]))

    @cached_property
    def subscriptions_clean(self) -> DataFrame:
        return self._layer("subscriptions_clean", lambda: staging.stage_subscriptions(self.raw["raw_subscriptions"]))

    @cached_property
    def payments_clean(self) -> DataFrame:
        return self._layer("payments_clean", lambda: staging.stage_payments(self.raw["raw_payments"]))

    @cached_property
    def usage_clean(self) -> DataFrame:
        return self._layer("usage_clean", lambda: staging.stage_usage(self.raw["raw_usage"]))

    @cached_property
    def churn_labels_clean(self) -> DataFrame:
        return self._layer("churn_labels_clean", lambda: staging.stage_churn_labels(self.raw["raw_churn_labels"]))

    # models
    @cached_property
    def analysis_date(self) -> DataFrame:
        return self._layer("analysis_date", lambda: models.analysis_date(
            self.subscriptions_clean, self.analysis_date_override
        ))

    @cached_property
    def churn_labels(self) -> DataFrame:
        return self._layer("churn_labels", lambda: models.churn_labels(
            self.subscriptions_clean, self.analysis_date, self.grace_days
        ))

    @cached_property
    def dim_customer(self) -> DataFrame:
        return self._layer("dim_customer", lambda: models.dim_customer(self.customers_clean, self.churn_labels))

    @cached_property
    def fact_subscriptions(self) -> DataFrame:
        return self._layer("fact_subscriptions", lambda: models.fact_subscriptions(self.subscriptions_clean))

    @cached_property
    def fact_payments(self) -> DataFrame:
        return self._layer("fact_payments", lambda: models.fact_payments(self.payments_clean, self.key_partitions))

    @cached_property
    def fact_usage_daily(self) -> DataFrame:
        return self._layer("fact_usage_daily", lambda: models.fact_usage_daily(self.usage_clean))

    # features
    @cached_property
    def subscription_features(self) -> DataFrame:
        return features.subscription_features(self.fact_subscriptions, self.analysis_date)

    @cached_property
    def payment_features(self) -> DataFrame:
        # Payment features never read payment_id, so they skip the numbering.
        return features.payment_features(self.dated_payments)

    @cached_property
    def usage_features(self) -> DataFrame:
        return features.usage_features(self.fact_usage_daily)

    @cached_property
    def customer_features(self) -> DataFrame:
        return self._layer("customer_features", lambda: features.customer_features(
            self.dim_customer,
            self.analysis_date,
            self.subscription_features,
            self.payment_features,
            self.usage_features,
        ))

    # KPI tables
    @cached_property
    def churn_rate_by_plan_type(self) -> DataFrame:
        return self._layer("churn_rate_by_plan_type", lambda: kpis.churn_rate_by(self.dim_customer, "plan_type_clean"))

    @cached_property
    def churn_rate_by_country(self) -> DataFrame:
        return self._layer("churn_rate_by_country", lambda: kpis.churn_rate_by(self.dim_customer, "country_clean"))

    @cached_property
    def churn_rate_by_marketing_channel(self) -> DataFrame:
        return self._layer("churn_rate_by_marketing_channel", lambda: kpis.churn_rate_by(
            self.dim_customer, "marketing_channel_clean"
        ))

    @cached_property
    def dated_payments(self) -> DataFrame:
        """Payments with a customer; reports that never read ``payment_id`` use this."""
        return self._layer("fact_payments", lambda: self.payments_clean.where("customer_id IS NOT NULL"))

    @cached_property
    def monthly_revenue(self) -> DataFrame:
        return self._layer("monthly_revenue", lambda: kpis.monthly_revenue(self.dated_payments))

    @cached_property
    def usage_summary(self) -> DataFrame:
        return self._layer("usage_summary", lambda: kpis.usage_summary(self.fact_usage_daily))

    # business questions
    def channel_loyalty(self) -> DataFrame:
        return reports.channel_loyalty(self.dim_customer, self.customer_features)

    def churn_profile(self) -> DataFrame:
        return reports.churn_profile(self.customer_features)

    def student_churn(self) -> DataFrame:
        return reports.student_churn(self.dim_customer, self.customer_features)

    def revenue_trend(self) -> DataFrame:
        return reports.revenue_trend(self.monthly_revenue)

    def at_risk_customers(self, k: int = 20) -> DataFrame:
        return reports.at_risk_customers(self.dim_customer, self.customer_features, k)

    # dashboard datasets
    def executive_scorecard(self) -> DataFrame:
        return dashboard.executive_scorecard(self.customer_features)

    def plan_churn_panel(self) -> DataFrame:
        return dashboard.plan_churn_panel(self.churn_rate_by_plan_type)

    def country_churn_panel(self) -> DataFrame:
        return dashboard.country_churn_panel(self.churn_rate_by_country)

    def revenue_panel(self) -> DataFrame:
        return dashboard.revenue_panel(self.monthly_revenue)

    def engagement_panel(self) -> DataFrame:
        return dashboard.engagement_panel(self.usage_summary)

    def channel_performance(self) -> DataFrame:
        return dashboard.channel_performance(self.dim_customer, self.customer_features)

    def churn_profile_panel(self) -> DataFrame:
        return dashboard.churn_profile_panel(self.customer_features)

    def cancellation_reasons(self) -> DataFrame:
        return dashboard.cancellation_reasons(self.fact_subscriptions)
