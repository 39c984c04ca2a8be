"""Further churn, revenue and engagement analyses over the warehouse layers.

Each function takes warehouse tables and returns a lazy DataFrame.  Windows
that run per customer only ever see at most one row per customer and calendar
day (a bound set by the calendar span, not the data volume); windows without
a partition only see one row per month or day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnframe.functions.numeric import exact_pct, exact_ratio
from churnframe.operators.pairs import pair_totals
from churnframe.operators.sequences import date_spine, day_islands, explode_months, with_predecessor
from churnframe.plans.kpis import month_of

GRACE_PERIODS = (0, 7, 14, 30, 60, 90)


def grace_period_sensitivity(staged_subs: DataFrame, as_of: DataFrame, grace_periods=GRACE_PERIODS) -> DataFrame:
    """Churn count and rate for each grace period, from one aggregation of last end dates.

    The grace periods are a short parameter list, broadcast against the
    per-customer last end dates.
    """
    spark = staged_subs.sparkSession
    last_end = staged_subs.groupBy("customer_id").agg(F.max("end_date_clean").alias("last_end"))
    graces = spark.createDataFrame([(int(g),) for g in grace_periods], "grace_days int")
    labelled = last_end.crossJoin(F.broadcast(as_of)).crossJoin(F.broadcast(graces))
    churned = F.col("last_end") < F.expr("date_sub(analysis_date, grace_days)")
    agg = labelled.groupBy("grace_days").agg(
        F.count(F.lit(1)).alias("labelled_customers"), F.count_if(churned).alias("churned_customers")
    )
    return agg.select(
        "grace_days",
        "labelled_customers",
        "churned_customers",
        exact_ratio(F.col("churned_customers"), F.col("labelled_customers"), 4, "decimal(5,4)").alias("churn_rate"),
    ).orderBy("grace_days")


def signup_cohort_retention(dim: DataFrame, fact_usage: DataFrame) -> DataFrame:
    """Share of each monthly signup cohort active in each following month.

    A customer id with several signup dates takes the earliest; usage before
    the signup month is ignored.
    """
    cohort = (
        dim.where(F.col("customer_id").isNotNull() & F.col("signup_date_clean").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("signup_date_clean").alias("_signup"))
        .select("customer_id", F.trunc("_signup", "month").alias("cohort_month"))
    )
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active_months = (
        fact_usage.where(F.col("usage_date_clean").isNotNull())
        .select("customer_id", month_of("usage_date_clean").alias("usage_month"))
        .distinct()
    )
    since = F.months_between(F.col("usage_month"), F.col("cohort_month")).cast("int")
    active = (
        cohort.join(active_months, "customer_id")
        .select("cohort_month", since.alias("months_since"), "customer_id")
        .where(F.col("months_since") >= 0)
        .groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return active.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        exact_ratio(F.col("active_customers"), F.col("cohort_size"), 4, "decimal(5,4)").alias("retention"),
    ).orderBy("cohort_month", "months_since")


def monthly_churn_trend(labels: DataFrame) -> DataFrame:
    """Customers churning per month of churn date, with a running total."""
    per_month = (
        labels.where(F.col("churned") == 1)
        .groupBy(F.trunc("churn_date", "month").alias("churn_month"))
        .agg(F.count(F.lit(1)).alias("churned_customers"))
    )
    running = F.sum("churned_customers").over(
        Window.orderBy(F.col("churn_month").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    )
    return per_month.select("churn_month", "churned_customers", running.alias("cumulative_churned")).orderBy("churn_month")


def fee_band(c) -> F.Column:
    return (
        F.when(c < 10, "under_10")
        .when(c < 20, "10_to_20")
        .when(c < 30, "20_to_30")
        .when(c < 50, "30_to_50")
        .otherwise("50_plus")
    )


def fee_band_churn(features: DataFrame) -> DataFrame:
    """Churn and mean lifetime value per band of mean monthly fee (a missing fee is 0)."""
    agg = features.groupBy(fee_band(F.col("avg_monthly_fee")).alias("fee_band")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("churned").cast("bigint").alias("churned_customers"),
        F.sum("total_payments_amount").alias("_ltv"),
        F.count("total_payments_amount").alias("_ltv_n"),
    )
    return agg.select(
        "fee_band",
        "customers",
        "churned_customers",
        exact_pct(F.col("churned_customers"), F.col("customers"), 1, "decimal(5,1)").alias("churn_rate_pct"),
        exact_ratio(F.col("_ltv"), F.col("_ltv_n"), 2, "decimal(20,2)", 2).alias("avg_lifetime_value"),
    ).orderBy("fee_band")


def monthly_subscription_changes(fact_subs: DataFrame, *keys: str) -> DataFrame:
    """Changes of active subscriptions and their fees on first days of months, per month and ``keys``.

    Instead of testing every subscription against every month, each one adds
    itself (``count_change``, ``fee_change``) at the first month start it covers and
    removes itself at the first month start after its end.
    """
    dated = fact_subs.where(F.col("start_date_clean").isNotNull())
    joins = F.add_months(F.trunc(F.date_sub(F.col("start_date_clean"), 1), "month"), 1)
    leaves = F.add_months(F.trunc(F.col("end_date_clean"), "month"), 1)
    spans = dated.select(
        *keys,
        joins.alias("_on"),
        leaves.alias("_off"),
        F.coalesce(F.col("monthly_fee_clean"), F.lit(0).cast("decimal(10,2)")).alias("_fee"),
    ).where(F.col("_off").isNull() | (F.col("_off") > F.col("_on")))
    return (
        spans.select(*keys, F.col("_on").alias("month"), F.lit(1).alias("_n"), F.col("_fee"))
        .unionByName(
            spans.where(F.col("_off").isNotNull()).select(
                *keys, F.col("_off").alias("month"), F.lit(-1).alias("_n"), (-F.col("_fee")).alias("_fee")
            )
        )
        .groupBy(*keys, "month")
        .agg(F.sum("_n").alias("count_change"), F.sum("_fee").alias("fee_change"))
    )


def mrr_by_month(fact_subs: DataFrame, as_of: DataFrame) -> DataFrame:
    """Recurring revenue and active subscriptions on the first day of every month.

    A running sum of the monthly changes over the month spine (one row per
    month) gives the active count and fee total.
    """
    dated = fact_subs.where(F.col("start_date_clean").isNotNull())
    events = monthly_subscription_changes(fact_subs)
    bounds = dated.agg(F.trunc(F.min("start_date_clean"), "month").alias("_first")).crossJoin(
        F.broadcast(as_of.select(F.trunc("analysis_date", "month").alias("_last")))
    )
    # With an analysis date before the first start there is no month to report.
    spine = date_spine(bounds.where("_first <= _last"), "_first", "_last", "1 month", "month")
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    # Events before the first month cannot exist: every subscription joins on or after its start.
    return (
        spine.join(events, "month", "left")
        .select(
            "month",
            F.coalesce(F.sum("count_change").over(w), F.lit(0)).cast("bigint").alias("active_subscriptions"),
            F.coalesce(F.sum("fee_change").over(w), F.lit(0)).cast("decimal(20,2)").alias("mrr"),
        )
        .orderBy("month")
    )


def subscription_flow_by_month(fact_subs: DataFrame) -> DataFrame:
    """Subscriptions started and ended per month and the net change."""
    starts = fact_subs.where(F.col("start_date_clean").isNotNull()).select(
        month_of("start_date_clean").alias("month"), F.lit(1).alias("_s"), F.lit(0).alias("_e")
    )
    ends = fact_subs.where(F.col("end_date_clean").isNotNull()).select(
        month_of("end_date_clean").alias("month"), F.lit(0).alias("_s"), F.lit(1).alias("_e")
    )
    agg = starts.unionByName(ends).groupBy("month").agg(
        F.sum("_s").cast("bigint").alias("started"), F.sum("_e").cast("bigint").alias("ended")
    )
    return agg.select("month", "started", "ended", (F.col("started") - F.col("ended")).alias("net_change")).orderBy("month")


def revenue_by_currency_month(payments: DataFrame) -> DataFrame:
    """Monthly revenue per currency code; amounts are never converted."""
    return (
        payments.where(F.col("payment_date_clean").isNotNull())
        .groupBy(month_of("payment_date_clean").alias("month"), "currency_clean")
        .agg(F.sum("amount_clean").cast("decimal(20,2)").alias("revenue"), F.count(F.lit(1)).alias("payment_count"))
        .orderBy("month", "currency_clean")
    )


def payment_method_mix(payments: DataFrame) -> DataFrame:
    """Share of each payment method among the month's payments (1 place)."""
    counts = (
        payments.where(F.col("payment_date_clean").isNotNull())
        .groupBy(month_of("payment_date_clean").alias("month"), "payment_method_clean")
        .agg(F.count(F.lit(1)).alias("payments"))
    )
    month_total = F.sum("payments").over(Window.partitionBy("month"))
    return counts.select(
        "month",
        "payment_method_clean",
        "payments",
        exact_pct(F.col("payments"), month_total, 1, "decimal(5,1)").alias("share_pct"),
    ).orderBy("month", "payment_method_clean")


def late_payment_rate_by_plan(payments: DataFrame, dim: DataFrame) -> DataFrame:
    """Late payment rate per plan, counting payment-dimension pairs."""
    flag = F.col("late_payment_flag_clean")
    t = pair_totals(
        dim,
        payments,
        "customer_id",
        ["plan_type_clean"],
        right_measures={
            "late": F.when(flag == "TRUE", 1).otherwise(0),
            "unknown": F.when(flag == "UNKNOWN", 1).otherwise(0),
        },
    )
    return t.select(
        "plan_type_clean",
        F.col("pairs").cast("bigint").alias("payments"),
        F.col("late").cast("bigint").alias("late_payments"),
        F.col("unknown").cast("bigint").alias("unknown_flags"),
        exact_ratio(F.col("late"), F.col("pairs"), 4, "decimal(5,4)").alias("late_rate"),
    ).orderBy("plan_type_clean")


def payment_gaps(payments: DataFrame, min_gap_days: int = 45) -> DataFrame:
    """Gaps longer than ``min_gap_days`` between a customer's consecutive payment dates.

    Dates are made distinct per customer first, which bounds every customer's
    window by the calendar span however many payments it has.
    """
    dates = payments.where(F.col("payment_date_clean").isNotNull()).select("customer_id", "payment_date_clean").distinct()
    w = Window.partitionBy("customer_id").orderBy("payment_date_clean")
    prev = F.lag("payment_date_clean").over(w)
    gaps = dates.select(
        "customer_id",
        prev.alias("gap_start"),
        F.col("payment_date_clean").alias("gap_end"),
    ).withColumn("gap_days", F.datediff("gap_end", "gap_start"))
    return gaps.where(F.col("gap_days") > min_gap_days).orderBy("customer_id", "gap_start")


def longest_active_streak(fact_usage: DataFrame) -> DataFrame:
    """Per customer: active days, longest run of consecutive usage days and its first day."""
    days = fact_usage.where(F.col("usage_date_clean").isNotNull()).select("customer_id", "usage_date_clean")
    active = days.groupBy("customer_id").agg(F.count(F.lit(1)).alias("active_days"))
    islands = day_islands(days.distinct(), "customer_id", "usage_date_clean")
    # Longest island first, the earliest one on ties.
    longest = islands.groupBy("customer_id").agg(
        F.max("days").alias("days"),
        F.min_by("island_start", F.struct(F.negative(F.col("days")), F.col("island_start"))).alias("island_start"),
    )
    return active.join(longest, "customer_id").select(
        "customer_id",
        "active_days",
        F.col("days").cast("int").alias("longest_streak_days"),
        F.col("island_start").alias("streak_start"),
    ).orderBy("customer_id")


def daily_active_customers(fact_usage: DataFrame) -> DataFrame:
    """Distinct active customers and minutes for every day with usage."""
    return (
        fact_usage.where(F.col("usage_date_clean").isNotNull())
        .groupBy(F.col("usage_date_clean").alias("usage_date"))
        .agg(
            F.count_distinct("customer_id").alias("active_customers"),
            F.sum("minutes_used_clean").cast("bigint").alias("total_minutes_used"),
        )
        .orderBy("usage_date")
    )


def rolling_30_day_active_customers(fact_usage: DataFrame, window_days: int = 30) -> DataFrame:
    """For every day from the first to the last usage day: distinct customers active in the trailing window.

    A usage day keeps its customer counted for ``window_days`` days.  Each
    customer's days are merged into islands of overlapping coverage; an island
    adds 1 on its first covered day and removes it the day after its last, and
    a running sum over the day spine gives the distinct count without
    expanding any row into a window of days.
    """
    days = fact_usage.where(F.col("usage_date_clean").isNotNull()).select("customer_id", "usage_date_clean").distinct()
    islands = day_islands(days, "customer_id", "usage_date_clean", max_gap=window_days)
    events = (
        islands.select(F.col("island_start").alias("usage_date"), F.lit(1).alias("_d"))
        .unionByName(
            islands.select(F.date_add(F.col("island_end"), window_days).alias("usage_date"), F.lit(-1).alias("_d"))
        )
        .groupBy("usage_date")
        .agg(F.sum("_d").alias("_d"))
    )
    bounds = days.agg(F.min("usage_date_clean").alias("_first"), F.max("usage_date_clean").alias("_last"))
    spine = date_spine(bounds, "_first", "_last", "1 day", "usage_date")
    w = Window.orderBy("usage_date").rowsBetween(Window.unboundedPreceding, 0)
    return (
        spine.join(events, "usage_date", "left")
        .select("usage_date", F.coalesce(F.sum("_d").over(w), F.lit(0)).cast("bigint").alias("active_30d"))
        .orderBy("usage_date")
    )


def stickiness_by_month(fact_usage: DataFrame) -> DataFrame:
    """Average daily active customers over monthly active customers."""
    agg = (
        fact_usage.where(F.col("usage_date_clean").isNotNull())
        .groupBy(month_of("usage_date_clean").alias("month"))
        .agg(F.count(F.lit(1)).alias("customer_days"), F.count_distinct("customer_id").alias("mau"))
        .withColumn("days_in_month", F.dayofmonth(F.last_day("month")).cast("int"))
    )
    return agg.select(
        "month",
        "customer_days",
        "mau",
        "days_in_month",
        exact_ratio(F.col("customer_days"), F.col("days_in_month"), 2, "decimal(20,2)").alias("avg_dau"),
        exact_ratio(F.col("customer_days"), F.col("days_in_month") * F.col("mau"), 4, "decimal(5,4)").alias("stickiness"),
    ).orderBy("month")


def _covered(fact_subs: DataFrame, as_of: DataFrame) -> DataFrame:
    """Subscriptions with a start, covering start..end (or the analysis date when open)."""
    return (
        fact_subs.where(F.col("start_date_clean").isNotNull())
        .crossJoin(F.broadcast(as_of))
        .withColumn("_cover_end", F.coalesce(F.col("end_date_clean"), F.col("analysis_date")))
        .where(F.col("_cover_end") >= F.col("start_date_clean"))
    )


def overlapping_subscriptions(fact_subs: DataFrame, as_of: DataFrame) -> DataFrame:
    """Pairs of a customer's subscriptions whose covered periods share a day.

    An overlap begins at the later of the two starts, which lies inside the
    other interval.  So each subscription's start (one row) is joined, on
    customer and month, to the months the other subscriptions cover; only
    subscriptions active around that start are candidates, never every pair
    of the customer's subscriptions.
    """
    cov = _covered(fact_subs.where(F.col("subscription_id").isNotNull()), as_of).select(
        "customer_id", "subscription_id", F.col("start_date_clean").alias("_s"), F.col("_cover_end").alias("_e")
    )
    # No subscription starts after the last start, so months after it need no row, however far an end date lies ahead.
    last = cov.agg(F.max("_s").alias("_last"))
    covering = explode_months(cov.crossJoin(F.broadcast(last)).withColumn("_stop", F.least("_e", "_last")), "_s", "_stop", "_m").select(
        "customer_id", "_m", F.col("subscription_id").alias("_id_a"), F.col("_s").alias("_s_a"), F.col("_e").alias("_e_a")
    )
    starting = cov.select(
        "customer_id",
        F.trunc("_s", "month").alias("_m"),
        F.col("subscription_id").alias("_id_b"),
        F.col("_s").alias("_s_b"),
        F.col("_e").alias("_e_b"),
    )
    pairs = covering.join(starting, ["customer_id", "_m"]).where(
        (F.col("_id_a") != F.col("_id_b")) & (F.col("_s_a") <= F.col("_s_b")) & (F.col("_s_b") <= F.col("_e_a"))
    )
    overlap = F.datediff(F.least("_e_a", "_e_b"), F.greatest("_s_a", "_s_b")) + 1
    return (
        pairs.select(
            "customer_id",
            F.least("_id_a", "_id_b").alias("subscription_id_a"),
            F.greatest("_id_a", "_id_b").alias("subscription_id_b"),
            overlap.alias("_days"),
        )
        .groupBy("customer_id", "subscription_id_a", "subscription_id_b")
        .agg(F.max("_days").cast("int").alias("overlap_days"))
        .orderBy("customer_id", "subscription_id_a", "subscription_id_b")
    )


def reactivated_customers(fact_subs: DataFrame, min_gap_days: int = 30) -> DataFrame:
    """Subscriptions starting more than ``min_gap_days`` after all earlier ones had ended.

    Earlier means a strictly earlier start.  Subscriptions are first reduced to
    one row per (customer, start day), so the per-customer prefix window is
    bounded by the calendar span.
    """
    dated = fact_subs.where(F.col("start_date_clean").isNotNull())
    per_start = dated.groupBy("customer_id", "start_date_clean").agg(
        F.count_if(F.col("end_date_clean").isNull()).alias("_open"), F.max("end_date_clean").alias("_last_end")
    )
    before = Window.partitionBy("customer_id").orderBy("start_date_clean").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_start.select(
        "customer_id",
        "start_date_clean",
        F.sum("_open").over(before).alias("_open_before"),
        F.max("_last_end").over(before).alias("previous_end"),
    ).where(F.col("_open_before").isNotNull() & (F.col("_open_before") == 0))
    hits = prefix.where(F.datediff("start_date_clean", "previous_end") > min_gap_days)
    return (
        dated.join(hits, ["customer_id", "start_date_clean"])
        .select(
            "customer_id",
            "subscription_id",
            "previous_end",
            F.col("start_date_clean").alias("start_date"),
            F.datediff("start_date_clean", "previous_end").alias("gap_days"),
        )
        .distinct()
        .orderBy("customer_id", "start_date", "subscription_id")
    )


def usage_before_churn(labels: DataFrame, fact_usage: DataFrame, window_days: int = 30) -> DataFrame:
    """Each churned customer's minutes and active days in the 30 days before churn and the 30 before that."""
    churned = labels.where((F.col("churned") == 1) & F.col("customer_id").isNotNull()).select("customer_id", "churn_date")
    usage = fact_usage.where(F.col("usage_date_clean").isNotNull()).select("customer_id", "usage_date_clean", "minutes_used_clean")
    age = F.datediff(F.col("churn_date"), F.col("usage_date_clean"))
    last = (age >= 0) & (age < window_days)
    prior = (age >= window_days) & (age < 2 * window_days)
    windowed = (
        churned.join(usage, "customer_id")
        .where((age >= 0) & (age < 2 * window_days))
        .groupBy("customer_id")
        .agg(
            F.sum(F.when(last, F.col("minutes_used_clean"))).alias("m_last"),
            F.sum(F.when(prior, F.col("minutes_used_clean"))).alias("m_prior"),
            F.count_if(last).alias("d_last"),
            F.count_if(prior).alias("d_prior"),
        )
    )
    zero = F.lit(0).cast("bigint")
    return (
        churned.join(windowed, "customer_id", "left")
        .select(
            "customer_id",
            "churn_date",
            F.coalesce(F.col("m_last").cast("bigint"), zero).alias("minutes_last_30"),
            F.coalesce(F.col("m_prior").cast("bigint"), zero).alias("minutes_prior_30"),
            F.coalesce(F.col("d_last"), zero).alias("days_last_30"),
            F.coalesce(F.col("d_prior"), zero).alias("days_prior_30"),
        )
        .orderBy("customer_id")
    )


def tenure_histogram(features: DataFrame, width: int = 90) -> DataFrame:
    """Customers per 90-day tenure bucket and churn status; negative tenures fall in negative buckets."""
    bucket = (F.floor(F.col("tenure_days") / F.lit(width)) * F.lit(width)).cast("int")
    return (
        features.groupBy(bucket.alias("bucket_start_days"), "churned")
        .agg(F.count(F.lit(1)).alias("customers"))
        .orderBy("bucket_start_days", "churned")
    )


def age_band(c) -> F.Column:
    return (
        F.when(c.isNull() | (c > 120), "unknown")
        .when(c < 25, "under_25")
        .when(c <= 34, "25_34")
        .when(c <= 44, "35_44")
        .when(c <= 54, "45_54")
        .when(c <= 64, "55_64")
        .otherwise("65_plus")
    )


def age_band_churn(dim: DataFrame) -> DataFrame:
    """Churn rate per customer age band (ages above 120 count as unknown)."""
    agg = dim.groupBy(age_band(F.col("age_clean")).alias("age_band")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("churned").cast("bigint").alias("churned_customers")
    )
    return agg.select(
        "age_band",
        "customers",
        "churned_customers",
        exact_pct(F.col("churned_customers"), F.col("customers"), 1, "decimal(5,1)").alias("churn_rate_pct"),
    ).orderBy("age_band")


def churn_survival_curve(dim: DataFrame, as_of: DataFrame, month_days: int = 30) -> DataFrame:
    """Kaplan-Meier survival per plan by month of tenure.

    Rows are reduced to counts per (plan, month, event) before the per-plan
    windows, which then see one row per plan and month.
    """
    base = dim.where(F.col("signup_date_clean").isNotNull()).crossJoin(F.broadcast(as_of))
    event = F.col("churned") == 1
    end = F.when(event, F.col("churn_date")).otherwise(F.col("analysis_date"))
    value = F.floor(F.datediff(end, F.col("signup_date_clean")) / F.lit(month_days)).cast("int")
    obs = base.select("plan_type_clean", value.alias("_v"), event.alias("_event")).where(F.col("_v") >= 0)
    counts = obs.groupBy("plan_type_clean", "_v").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if("_event").alias("_events")
    )
    spine = counts.groupBy("plan_type_clean").agg(F.max("_v").alias("_max")).select(
        "plan_type_clean", F.explode(F.sequence(F.lit(0), F.col("_max"))).alias("tenure_month")
    )
    filled = spine.join(
        counts.withColumnRenamed("_v", "tenure_month"), ["plan_type_clean", "tenure_month"], "left"
    ).fillna(0, ["_n", "_events"])
    later = Window.partitionBy("plan_type_clean").orderBy(F.col("tenure_month").desc()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    risk = filled.select(
        "plan_type_clean", "tenure_month", F.sum("_n").over(later).alias("at_risk"), F.col("_events").alias("churned")
    )
    factor = F.when(F.col("at_risk") == 0, F.lit(1.0)).otherwise(1.0 - F.col("churned") / F.col("at_risk"))
    upto = Window.partitionBy("plan_type_clean").orderBy("tenure_month").rowsBetween(Window.unboundedPreceding, 0)
    zeros = F.sum(F.when(factor <= 0, 1).otherwise(0)).over(upto)
    logs = F.sum(F.when(factor > 0, F.log(factor)).otherwise(0.0)).over(upto)
    return risk.select(
        "plan_type_clean",
        F.col("tenure_month").cast("int").alias("tenure_month"),
        F.col("at_risk").cast("bigint").alias("at_risk"),
        F.col("churned").cast("bigint").alias("churned"),
        F.when(zeros > 0, F.lit(0.0)).otherwise(F.exp(logs)).alias("survival"),
    ).orderBy("plan_type_clean", "tenure_month")


def arpu_by_plan_month(payments: DataFrame, dim: DataFrame) -> DataFrame:
    """Revenue, paying customers and revenue per paying customer by plan and month.

    Payments are summed per (customer, month) and the dimension counted per
    (customer, plan) before the join, so repeated customers never fan out.
    """
    pay = (
        payments.where(F.col("payment_date_clean").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy("customer_id", month_of("payment_date_clean").alias("month"))
        .agg(F.sum("amount_clean").alias("_amount"))
    )
    plans = dim.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "plan_type_clean").agg(
        F.count(F.lit(1)).alias("_k")
    )
    agg = pay.join(plans, "customer_id").groupBy("month", "plan_type_clean").agg(
        F.coalesce(F.sum(F.col("_amount") * F.col("_k")), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
        F.count(F.lit(1)).alias("paying_customers"),
    )
    return agg.select(
        "month",
        "plan_type_clean",
        "revenue",
        "paying_customers",
        exact_ratio(F.col("revenue"), F.col("paying_customers"), 2, "decimal(20,2)", 2).alias("arpu"),
    ).orderBy("month", "plan_type_clean")


def payments_outside_subscription(payments: DataFrame, fact_subs: DataFrame, as_of: DataFrame) -> DataFrame:
    """Per payment month: payments, those on a day no subscription of the customer covered, and their amount.

    Subscription starts and payments are reduced to one row per customer and day and
    put on one time line.  A payment is covered if a subscription that started by then
    reaches its day, so the greatest end so far decides: payments are read once, and no
    payment is compared with every subscription.
    """
    starts = _covered(fact_subs, as_of).groupBy("customer_id", F.col("start_date_clean").alias("_day")).agg(F.max("_cover_end").alias("_until"))
    days = (
        payments.where(F.col("payment_date_clean").isNotNull())
        .groupBy("customer_id", F.col("payment_date_clean").alias("_day"))
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("amount_clean").alias("_amount"))
    )
    # The range frame takes in all rows of the same day, so a start counts for payments of its own day.
    so_far = Window.partitionBy("customer_id").orderBy("_day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    line = starts.unionByName(days, allowMissingColumns=True).withColumn("_reach", F.max("_until").over(so_far))
    uncovered = F.col("_reach").isNull() | (F.col("_reach") < F.col("_day"))
    return (
        line.where(F.col("_n").isNotNull())
        .groupBy(month_of("_day").alias("month"))
        .agg(
            F.sum("_n").cast("bigint").alias("payments"),
            F.coalesce(F.sum(F.when(uncovered, F.col("_n"))), F.lit(0)).cast("bigint").alias("uncovered"),
            F.coalesce(F.sum(F.when(uncovered, F.col("_amount"))), F.lit(0)).cast("decimal(20,2)").alias("uncovered_amount"),
        )
        .orderBy("month")
    )


def plan_changes_by_month(fact_subs: DataFrame) -> DataFrame:
    """Upgrades, downgrades and unchanged fees between a customer's consecutive subscriptions.

    Consecutive rows are found with a globally ordered dense key, so even a
    customer with a third of all subscriptions is spread across tasks.
    """
    rows = (
        fact_subs.where(F.col("start_date_clean").isNotNull() & F.col("monthly_fee_clean").isNotNull())
        .select("customer_id", "start_date_clean", "subscription_id", "monthly_fee_clean")
        .distinct()
    )
    order = [
        F.col("customer_id").asc_nulls_last(),
        F.col("start_date_clean").asc(),
        F.col("subscription_id").asc_nulls_last(),
        F.col("monthly_fee_clean").asc(),
    ]
    linked = with_predecessor(rows, "customer_id", order, columns=["monthly_fee_clean"]).where(
        F.col("prev_monthly_fee_clean").isNotNull()
    )
    fee, prev = F.col("monthly_fee_clean"), F.col("prev_monthly_fee_clean")
    return (
        linked.groupBy(month_of("start_date_clean").alias("month"))
        .agg(
            F.count_if(fee > prev).alias("upgrades"),
            F.count_if(fee < prev).alias("downgrades"),
            F.count_if(fee == prev).alias("unchanged"),
        )
        .orderBy("month")
    )


def _plans_of(dim: DataFrame) -> DataFrame:
    """The distinct plans each customer carries, so a repeated customer line counts once."""
    return dim.where(F.col("customer_id").isNotNull()).select("customer_id", "plan_type_clean").distinct()


def churn_reason_by_plan(fact_subs: DataFrame, dim: DataFrame) -> DataFrame:
    """Why subscriptions end on each plan: known cancellation reasons and their share of the plan's (1 place).

    Subscriptions are counted per customer and reason before they meet the plans.
    """
    ended = fact_subs.where(F.col("status_clean").isin("cancelled", "churned") & (F.col("cancellation_reason_clean") != "unknown"))
    counts = ended.groupBy("customer_id", F.col("cancellation_reason_clean").alias("reason")).agg(F.count(F.lit(1)).alias("_n"))
    per_plan = counts.join(_plans_of(dim), "customer_id").groupBy("plan_type_clean", "reason").agg(F.sum("_n").alias("occurrences"))
    total = F.sum("occurrences").over(Window.partitionBy("plan_type_clean"))
    return per_plan.select("plan_type_clean", "reason", "occurrences", exact_pct(F.col("occurrences"), total, 1, "decimal(5,1)").alias("pct_of_plan"))


def payment_retry_outcomes(payments: DataFrame, dim: DataFrame, within_days: int = 30) -> DataFrame:
    """Late payments per plan, and how many of them another payment of the customer follows in time.

    Payments are reduced to one row per customer and day.  The next such day, if it comes
    soon enough, answers for every late payment of the day.
    """
    days = (
        payments.where(F.col("payment_date_clean").isNotNull())
        .groupBy("customer_id", "payment_date_clean")
        .agg(F.count_if(F.col("late_payment_flag_clean") == "TRUE").alias("_late"))
    )
    following = F.lead("payment_date_clean").over(Window.partitionBy("customer_id").orderBy("payment_date_clean"))
    soon = F.coalesce(F.datediff(following, "payment_date_clean") <= within_days, F.lit(False))
    per_customer = (
        days.withColumn("_soon", soon)
        .where(F.col("_late") > 0)
        .groupBy("customer_id")
        .agg(F.sum("_late").alias("_late"), F.sum(F.when(F.col("_soon"), F.col("_late")).otherwise(0)).alias("_followed"))
    )
    per_plan = per_customer.join(_plans_of(dim), "customer_id").groupBy("plan_type_clean").agg(F.sum("_late").alias("late_payments"), F.sum("_followed").alias("followed_payments"))
    return per_plan.withColumn("followed_rate", exact_ratio(F.col("followed_payments"), F.col("late_payments"), 4, "decimal(5,4)"))


def active_customer_movement(fact_usage: DataFrame) -> DataFrame:
    """Monthly active customers, split into new, retained and returning ones, and the customers lost.

    Usage is reduced to one row per customer and month.  Each row knows the customer's
    month before and after it, which is enough to place the customer in both months.
    """
    active = fact_usage.where(F.col("usage_date_clean").isNotNull()).select("customer_id", month_of("usage_date_clean").alias("month")).distinct()
    own = Window.partitionBy("customer_id").orderBy("month")
    before, after = F.lag("month").over(own), F.lead("month").over(own)
    moves = active.select("month", before.alias("_before"), after.alias("_after"), F.add_months("month", 1).alias("_next"), F.add_months("month", -1).alias("_prior"))
    entered = moves.groupBy("month").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.count_if(F.col("_before").isNull()).alias("new_customers"),
        F.count_if(F.col("_before") == F.col("_prior")).alias("retained_customers"),
        F.count_if(F.col("_before") < F.col("_prior")).alias("returning_customers"),
    )
    gone = F.col("_after").isNull() | (F.col("_after") > F.col("_next"))
    left = moves.where(gone).groupBy(F.col("_next").alias("month")).agg(F.count(F.lit(1)).alias("lost_customers"))
    bounds = active.agg(F.min("month").alias("_first"), F.max("month").alias("_last")).where("_first is not null")
    counts = ["active_customers", "new_customers", "retained_customers", "returning_customers", "lost_customers"]
    return (
        date_spine(bounds, "_first", "_last", "1 month", "month")
        .join(entered, "month", "left")
        .join(left, "month", "left")
        .select("month", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])
        .orderBy("month")
    )
