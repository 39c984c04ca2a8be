"""The validation suite and post-build probes over a :class:`Warehouse`.

Checks on one table are fused into a single aggregation, then unpivoted into
``(layer, table_name, check_name, result)`` rows.  A failed check stops
nothing; it is reported.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnframe.functions.numeric import exact_ratio
from churnframe.operators import quality as Q
from churnframe.plans.warehouse import KPI_TABLES, PUBLISHED_TABLES, STAGING_TABLES, Warehouse

SIGNUP_LOW = dt.date(2015, 1, 1)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _rows(agg: DataFrame, layer: str, table: str, checks: list[tuple[str, Column]]) -> DataFrame:
    """Turn one aggregated row into one result row per (check_name, result expression).

    The results are exploded from one array, so the table behind ``agg`` is read once.
    """
    results = F.array(*[F.struct(F.lit(name).alias("check_name"), expr.cast("string").alias("result")) for name, expr in checks])
    return agg.select(F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), F.inline(results))


def validation_staging_checks(wh: Warehouse, signup_low=SIGNUP_LOW, signup_high=None) -> DataFrame:
    """Missing keys, implausible signup dates, inverted subscriptions and negative amounts.

    The signup range defaults to 2015-01-01 through today; with no signup dates
    its result is NULL.
    """
    high = F.lit(signup_high) if signup_high is not None else F.current_date()
    cust = wh.customers_clean.agg(
        F.count_if(F.col("customer_id").isNull()).alias("null_id"),
        F.min("signup_date_clean").alias("lo"),
        F.max("signup_date_clean").alias("hi"),
    )
    in_range = (F.col("lo") >= F.lit(signup_low)) & (F.col("hi") <= high)
    signup = F.when(in_range, F.lit("PASS")).otherwise(
        F.concat(F.lit(f"FAIL {Q.EM_DASH} range: "), F.col("lo").cast("string"), F.lit(" to "), F.col("hi").cast("string"))
    )
    subs = wh.subscriptions_clean.agg(
        F.count_if(F.col("subscription_id").isNull()).alias("null_sub"),
        F.count_if(F.col("customer_id").isNull()).alias("null_id"),
        F.count_if(F.col("end_date_clean") < F.col("start_date_clean")).alias("inverted"),
    )
    swapped = F.concat(F.col("inverted").cast("string"), F.lit(" rows with swapped dates (nulled in core.fact_subscriptions)"))
    pay = wh.payments_clean.agg(
        F.count_if(F.col("customer_id").isNull()).alias("null_id"),
        F.count_if(F.col("amount_clean") < 0).alias("negative"),
    )
    use = wh.usage_clean.agg(F.count_if(F.col("customer_id").isNull()).alias("null_id"))
    return _union(
        [
            _rows(cust, "staging", "customers_clean", [
                ("null_customer_id", Q.result_text(F.col("null_id"), "rows")),
                ("signup_date_range", signup),
            ]),
            _rows(subs, "staging", "subscriptions_clean", [
                ("null_subscription_id", Q.result_text(F.col("null_sub"), "rows")),
                ("null_customer_id", Q.result_text(F.col("null_id"), "rows")),
                (f"end_before_start (informational {Q.EM_DASH} fixed in core)", swapped),
            ]),
            _rows(pay, "staging", "payments_clean", [
                ("null_customer_id", Q.result_text(F.col("null_id"), "rows")),
                ("negative_amounts", Q.result_text(F.col("negative"), "rows")),
            ]),
            _rows(use, "staging", "usage_clean", [("null_customer_id", Q.result_text(F.col("null_id"), "rows"))]),
        ]
    )


def _violation_row(v: DataFrame, layer: str, table: str, check: str, noun: str) -> DataFrame:
    return _rows(v, layer, table, [(check, Q.result_text(F.col("violations"), noun))])


def validation_core_checks(wh: Warehouse) -> DataFrame:
    """Duplicate and null keys, orphan facts, and inverted subscriptions surviving the fix."""
    dim, subs, pay, use = wh.dim_customer, wh.fact_subscriptions, wh.fact_payments, wh.fact_usage_daily
    inverted = Q.check_rule(subs, F.col("end_date_clean") < F.col("start_date_clean"))
    return _union(
        [
            _violation_row(inverted, "core", "fact_subscriptions", "end_before_start", "rows"),
            _violation_row(Q.check_unique(dim, "customer_id"), "core", "dim_customer", "duplicate_pk", "dupes"),
            _violation_row(Q.check_not_null(dim, "customer_id"), "core", "dim_customer", "null_pk", "rows"),
            _violation_row(Q.check_unique(pay, "payment_id"), "core", "fact_payments", "duplicate_pk", "dupes"),
            _violation_row(Q.check_unique(subs, "subscription_id"), "core", "fact_subscriptions", "duplicate_pk", "dupes"),
            _violation_row(
                Q.check_unique(use, ["customer_id", "usage_date_clean"]), "core", "fact_usage_daily", "duplicate_pk", "dupes"
            ),
            _violation_row(Q.check_references(pay, dim, "customer_id"), "core", "fact_payments", "orphan_customer_id", "orphans"),
            _violation_row(
                Q.check_references(subs, dim, "customer_id"), "core", "fact_subscriptions", "orphan_customer_id", "orphans"
            ),
            _violation_row(
                Q.check_references(use, dim, "customer_id"), "core", "fact_usage_daily", "orphan_customer_id", "orphans"
            ),
        ]
    )


def validation_analytics_checks(wh: Warehouse) -> DataFrame:
    """Label keys, flag values and date consistency; feature keys, tenure and agreement with the dimension."""
    labels, feats = wh.churn_labels, wh.customer_features
    churned, date = F.col("churned"), F.col("churn_date")
    lab = labels.agg(
        F.count_if(churned.isNotNull() & ~churned.isin(0, 1)).alias("invalid"),
        F.count_if((churned == 0) & date.isNotNull()).alias("date_not_churned"),
        F.count_if((churned == 1) & date.isNull()).alias("no_date_churned"),
    )
    return _union(
        [
            _violation_row(Q.check_unique(labels, "customer_id"), "analytics", "churn_labels", "duplicate_pk", "dupes"),
            _rows(lab, "analytics", "churn_labels", [
                ("churned_values", Q.result_text(F.col("invalid"), "invalid")),
                ("churn_date_when_not_churned", Q.result_text(F.col("date_not_churned"), "rows")),
                ("churn_date_when_churned", Q.result_text(F.col("no_date_churned"), "rows")),
            ]),
            _violation_row(Q.check_unique(feats, "customer_id"), "analytics", "customer_features", "duplicate_pk", "dupes"),
            _violation_row(
                Q.check_rule(feats, F.col("tenure_days") < 0), "analytics", "customer_features", "negative_tenure", "rows"
            ),
            _violation_row(
                Q.check_agreement(feats, wh.dim_customer, "customer_id", "churned"),
                "analytics",
                "customer_features",
                "churned_mismatch_with_dim",
                "mismatches",
            ),
        ]
    )


def validation_suite(wh: Warehouse, signup_low=SIGNUP_LOW, signup_high=None) -> DataFrame:
    """All 24 checks of the three layers."""
    return _union(
        [validation_staging_checks(wh, signup_low, signup_high), validation_core_checks(wh), validation_analytics_checks(wh)]
    )


LAYER_TABLES = (
    [("staging", t) for t in STAGING_TABLES]
    + [(layer, t) for t, (layer, _) in PUBLISHED_TABLES.items()]
)


def _count(df: DataFrame, **labels) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows")).select(*[F.lit(v).alias(k) for k, v in labels.items()], "rows")


def layer_row_counts(wh: Warehouse) -> DataFrame:
    """Row counts of the 16 staged, core and analytics relations, as text, by layer then name."""

    def relation(name: str) -> DataFrame:
        # The payment facts have a row per payment with a customer; counting them needs no numbering.
        return wh.payments_clean.where(F.col("customer_id").isNotNull()) if name == "fact_payments" and name not in wh.stored else wh.table(name)

    counts = _union([_count(relation(t), layer=layer, table_name=t) for layer, t in LAYER_TABLES])
    return counts.select("layer", "table_name", F.col("rows").cast("string").alias("row_count")).orderBy(
        "layer", "table_name"
    )


def kpi_row_counts(wh: Warehouse) -> DataFrame:
    """Row counts of the five KPI tables."""
    return _union([_count(wh.table(t), kpi=t) for t in KPI_TABLES])


CHURN_TABLES = ("dim_customer", "churn_labels", "customer_features")


def churned_distribution(wh: Warehouse) -> DataFrame:
    """Rows per churned value (NULL included) in the dimension, the labels and the features."""
    parts = [
        wh.table(t).groupBy("churned").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(t).alias("table_name"), "churned", "rows"
        )
        for t in CHURN_TABLES
    ]
    order = F.when(F.col("table_name") == "dim_customer", 0).when(F.col("table_name") == "churn_labels", 1).otherwise(2)
    return _union(parts).orderBy(order, F.col("churned").asc_nulls_first()).select("table_name", "churned", "rows")


KEYED_TABLES = {t: keys for t, (_, keys) in PUBLISHED_TABLES.items() if keys}


def primary_key_check(wh: Warehouse) -> DataFrame:
    """Null and repeated key values of the six keyed tables; a failure is reported, not raised."""
    return _union(
        [
            Q.key_report(wh.table(t), list(keys)).select(F.lit(t).alias("table_name"), "null_keys", "duplicate_keys", "passed")
            for t, keys in KEYED_TABLES.items()
        ]
    )


def build_checks(wh: Warehouse) -> DataFrame:
    """Post-build probes of the core and analytics tables as ``(table_name, check_name, value)``.

    Row counts, repeated and NULL keys, orphans, inverted dates, negative tenure
    and the churned distributions (``churned=<v>``).
    """
    dim, pay, subs, use = wh.dim_customer, wh.fact_payments, wh.fact_subscriptions, wh.fact_usage_daily
    labels, feats = wh.churn_labels, wh.customer_features

    def probe(df: DataFrame, table: str, check: str) -> DataFrame:
        return df.select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), F.col("violations").cast("bigint").alias("value"))

    def rows(df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("violations"))

    def distribution(df: DataFrame, table: str) -> DataFrame:
        return df.groupBy("churned").agg(F.count(F.lit(1)).alias("value")).select(
            F.lit(table).alias("table_name"),
            F.concat(F.lit("churned="), F.coalesce(F.col("churned").cast("string"), F.lit("null"))).alias("check_name"),
            "value",
        )

    inverted = Q.check_rule(subs, F.col("end_date_clean") < F.col("start_date_clean"))
    return _union(
        [
            probe(rows(dim), "dim_customer", "row_count"),
            probe(Q.check_unique(dim, "customer_id"), "dim_customer", "duplicate_customer_id"),
            probe(Q.check_not_null(dim, "customer_id"), "dim_customer", "null_customer_id"),
            distribution(dim, "dim_customer"),
            probe(rows(pay), "fact_payments", "row_count"),
            probe(Q.check_unique(pay, "payment_id"), "fact_payments", "duplicate_payment_id"),
            probe(Q.check_references(pay, dim, "customer_id"), "fact_payments", "orphan_customer_id"),
            probe(rows(subs), "fact_subscriptions", "row_count"),
            probe(Q.check_unique(subs, "subscription_id"), "fact_subscriptions", "duplicate_subscription_id"),
            probe(Q.check_not_null(subs, "subscription_id"), "fact_subscriptions", "null_subscription_id"),
            probe(Q.check_not_null(subs, "customer_id"), "fact_subscriptions", "null_customer_id"),
            probe(Q.check_references(subs, dim, "customer_id"), "fact_subscriptions", "orphan_customer_id"),
            probe(inverted, "fact_subscriptions", "end_before_start"),
            probe(Q.check_unique(use, ["customer_id", "usage_date_clean"]), "fact_usage_daily", "duplicate_composite_key"),
            probe(Q.check_references(use, dim, "customer_id"), "fact_usage_daily", "orphan_customer_id"),
            probe(Q.check_not_null(use, "customer_id"), "fact_usage_daily", "null_customer_id"),
            probe(rows(labels), "churn_labels", "row_count"),
            distribution(labels, "churn_labels"),
            probe(Q.check_unique(labels, "customer_id"), "churn_labels", "duplicate_customer_id"),
            probe(Q.check_not_null(labels, "customer_id"), "churn_labels", "null_customer_id"),
            probe(rows(feats), "customer_features", "row_count"),
            probe(Q.check_unique(feats, "customer_id"), "customer_features", "duplicate_customer_id"),
            probe(Q.check_not_null(feats, "customer_id"), "customer_features", "null_customer_id"),
            distribution(feats, "customer_features"),
            probe(Q.check_rule(feats, F.col("tenure_days") < 0), "customer_features", "negative_tenure"),
        ]
    )


def staging_profile(wh: Warehouse) -> DataFrame:
    """Profile of the staged tables as ``(table_name, check_name, value)`` text rows.

    Totals, NULL keys, date ranges, NULL measures and the distributions of
    flags and statuses (``<column>=<value>``), one fused pass per table.
    """

    def fused(df: DataFrame, table: str, probes: list[tuple[str, Column]]) -> DataFrame:
        agg = df.agg(*[e.cast("string").alias(f"_p{i}") for i, (_, e) in enumerate(probes)])
        values = F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(f"_p{i}").alias("value")) for i, (n, _) in enumerate(probes)])
        return agg.select(F.lit(table).alias("table_name"), F.inline(values))

    def dist(df: DataFrame, table: str, col: str, name: str) -> DataFrame:
        return df.groupBy(col).agg(F.count(F.lit(1)).cast("string").alias("value")).select(
            F.lit(table).alias("table_name"),
            F.concat(F.lit(f"{name}="), F.coalesce(F.col(col).cast("string"), F.lit("null"))).alias("check_name"),
            "value",
        )

    total = F.count(F.lit(1))

    def nulls(c: str) -> Column:
        return F.count_if(F.col(c).isNull())

    return _union(
        [
            fused(wh.customers_clean, "customers_clean", [
                ("total_rows", total), ("null_customer_id", nulls("customer_id")),
                ("min_signup", F.min("signup_date_clean")), ("max_signup", F.max("signup_date_clean")),
                ("null_age", nulls("age_clean")), ("unknown_country", F.count_if(F.col("country_clean") == "UNKNOWN")),
            ]),
            fused(wh.subscriptions_clean, "subscriptions_clean", [
                ("total_rows", total), ("null_subscription_id", nulls("subscription_id")),
                ("null_customer_id", nulls("customer_id")), ("min_start", F.min("start_date_clean")),
                ("max_end", F.max("end_date_clean")), ("null_end_date", nulls("end_date_clean")),
            ]),
            dist(wh.subscriptions_clean, "subscriptions_clean", "status_clean", "status_dist"),
            fused(wh.payments_clean, "payments_clean", [
                ("total_rows", total), ("null_customer_id", nulls("customer_id")),
                ("min_date", F.min("payment_date_clean")), ("max_date", F.max("payment_date_clean")),
                ("null_amount", nulls("amount_clean")),
            ]),
            dist(wh.payments_clean, "payments_clean", "late_payment_flag_clean", "late_flag_dist"),
            fused(wh.usage_clean, "usage_clean", [
                ("total_rows", total), ("null_customer_id", nulls("customer_id")),
                ("min_date", F.min("usage_date_clean")), ("max_date", F.max("usage_date_clean")),
                ("null_logins", nulls("logins_clean")),
            ]),
            dist(wh.usage_clean, "usage_clean", "is_mobile_user_clean", "mobile_dist"),
            fused(wh.churn_labels_clean, "churn_labels_clean", [
                ("total_rows", total), ("null_customer_id", nulls("customer_id")),
                ("min_churn_date", F.min("churn_date_clean")), ("max_churn_date", F.max("churn_date_clean")),
                ("null_flag", nulls("churn_flag")),
            ]),
            dist(wh.churn_labels_clean, "churn_labels_clean", "churn_flag", "churn_flag_dist"),
        ]
    )


def churn_label_agreement(wh: Warehouse) -> DataFrame:
    """Derived churn against the billing system's supplied flags.

    Derived labels hold one row per customer id, so the join never fans out.
    """
    supplied = wh.churn_labels_clean.select("customer_id", "churn_flag")
    derived = wh.churn_labels.where(F.col("customer_id").isNotNull()).select(
        "customer_id", F.col("churned"), F.lit(True).alias("_matched")
    )
    j = supplied.join(derived, "customer_id", "left")
    matched = F.col("_matched").isNotNull()
    flagged = matched & F.col("churn_flag").isNotNull()
    agg = j.agg(
        F.count_if(matched).alias("matched_pairs"),
        F.count_if(flagged).alias("flagged_pairs"),
        F.count_if(flagged & (F.col("churn_flag") != F.col("churned"))).alias("mismatches"),
        F.count_if(~matched).alias("unmatched_supplied"),
    )
    return agg.select(
        "matched_pairs",
        "flagged_pairs",
        "mismatches",
        exact_ratio(F.col("flagged_pairs") - F.col("mismatches"), F.col("flagged_pairs"), 4, "decimal(5,4)").alias(
            "agreement_rate"
        ),
        "unmatched_supplied",
    )


def orphan_fact_rows(wh: Warehouse) -> DataFrame:
    """Fact rows and distinct customers referencing a customer missing from the dimension."""
    facts = {
        "fact_payments": wh.dated_payments,
        "fact_subscriptions": wh.fact_subscriptions,
        "fact_usage_daily": wh.fact_usage_daily,
    }
    return _union(
        [
            Q.orphan_keys(df.select("customer_id"), wh.dim_customer, "customer_id")
            .agg(
                F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("orphan_rows"),
                F.count("customer_id").alias("orphan_customers"),
            )
            .select(F.lit(t).alias("table_name"), "orphan_rows", "orphan_customers")
            for t, df in facts.items()
        ]
    )
