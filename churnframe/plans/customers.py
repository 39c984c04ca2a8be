"""One record and one history per customer, and what moves recurring revenue and churn.

A reseller may hold a large share of all rows, so every source is first summed per
customer and month (or per combination of labels); windows per customer then see at most
one row for each month of the calendar.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from churnframe.functions.numeric import exact_quotient, exact_ratio
from churnframe.plans.analytics import monthly_subscription_changes, mrr_by_month
from churnframe.plans.kpis import month_of

LABELS = ("plan_type_clean", "country_clean", "marketing_channel_clean", "is_student_clean")
ATTRIBUTES = ("signup_date_clean", "age_clean", "country_clean", "marketing_channel_clean", "plan_type_clean", "is_student_clean")
MISSING_LABELS = ("unknown", "UNKNOWN")
ALL = "ALL"


def customer_master(staged_customers: DataFrame) -> DataFrame:
    """One record per customer id, each attribute resolved on its own.

    Every attribute takes its most frequent known value, and of equally frequent ones the smallest, so
    the order of the rows never matters; it is missing only where all rows lack it.
    ``conflicting_columns`` counts the attributes for which the rows name different values.
    """

    def known(name: str) -> Column:
        return F.when(~F.col(name).isin(*MISSING_LABELS), F.col(name)) if name in LABELS else F.col(name)

    resolved = [F.coalesce(F.mode(known(c), True), F.min(c)).alias(c) for c in ATTRIBUTES]
    conflicts = [F.coalesce(F.min(known(c)) != F.max(known(c)), F.lit(False)).cast("int") for c in ATTRIBUTES]
    return (
        staged_customers.where("customer_id is not null")
        .groupBy("customer_id")
        .agg(*resolved, F.count(F.lit(1)).alias("source_rows"), sum(conflicts[1:], conflicts[0]).alias("conflicting_columns"))
    )


def mrr_movement_by_month(fact_subs: DataFrame, as_of: DataFrame) -> DataFrame:
    """The change in recurring revenue of every month by new, returning, growing, shrinking and lost customers.

    Customers are followed from one change of their revenue to the next, so a quiet month costs nothing.
    """
    by_time = Window.partitionBy("customer_id").orderBy("month")
    so_far = by_time.rowsBetween(Window.unboundedPreceding, 0)
    followed = (
        monthly_subscription_changes(fact_subs, "customer_id")
        .withColumn("now", F.sum("fee_change").over(so_far))
        .withColumn("before", F.col("now") - F.col("fee_change"))
        .withColumn("paid_earlier", F.coalesce(F.max("now").over(by_time.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) > 0)
    )
    now, before = F.col("now"), F.col("before")
    moves = {
        "new_mrr": F.when((before == 0) & ~F.col("paid_earlier"), now),
        "reactivated_mrr": F.when((before == 0) & F.col("paid_earlier"), now),
        "expansion_mrr": F.when((before > 0) & (now > before), now - before),
        "contraction_mrr": F.when((now > 0) & (now < before), before - now),
        "churned_mrr": F.when(now == 0, before),
    }
    moved = followed.groupBy("month").agg(*[F.sum(amount).alias(name) for name, amount in moves.items()])
    months = mrr_by_month(fact_subs, as_of).select("month", F.col("mrr").alias("closing_mrr"))
    opening = F.coalesce(F.lag("closing_mrr").over(Window.orderBy("month")), F.lit(0)).cast("decimal(20,2)")
    return (
        months.join(moved, "month", "left")
        .select("month", opening.alias("opening_mrr"), *[F.coalesce(m, F.lit(0)).cast("decimal(20,2)").alias(m) for m in moves], "closing_mrr")
        .orderBy("month")
    )


def billing_reconciliation(fact_subs: DataFrame, payments: DataFrame, as_of: DataFrame) -> DataFrame:
    """Per month: the customers billed on its first day, those of them who paid nothing in it, and their fees.

    Billed customers are counted where their fees change, and paying ones in the months of their payments; unpaid is
    what remains.  So no row is made for a month in which a customer neither changes nor pays.
    """
    paid = payments.where("customer_id is not null and payment_date_clean is not null").select(
        "customer_id", month_of("payment_date_clean").alias("month"), F.lit(1).alias("paid")
    )
    changes = monthly_subscription_changes(fact_subs, "customer_id").drop("count_change")
    events = changes.unionByName(paid, allowMissingColumns=True).groupBy("customer_id", "month").agg(
        F.coalesce(F.sum("fee_change"), F.lit(0)).alias("fee_change"), F.max("paid").alias("paid")
    )
    so_far = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    followed = events.withColumn("fee", F.sum("fee_change").over(so_far)).withColumn("before", F.col("fee") - F.col("fee_change"))
    fee, before, nothing = F.col("fee"), F.col("before"), F.lit(0)
    pays = (F.col("paid") == 1) & (fee > 0)
    monthly = followed.groupBy("month").agg(
        F.sum((fee > 0).cast("int") - (before > 0).cast("int")).alias("more_billed"),
        F.sum(F.greatest(fee, nothing) - F.greatest(before, nothing)).alias("more_mrr"),
        F.count_if(pays).alias("paying"),
        F.sum(F.when(pays, fee)).alias("paying_mrr"),
    )
    until_now = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    billed = F.coalesce(F.sum("more_billed").over(until_now), nothing).cast("bigint")
    billed_mrr = F.coalesce(F.sum("more_mrr").over(until_now), nothing).cast("decimal(20,2)")
    totals = mrr_by_month(fact_subs, as_of).select("month").join(monthly, "month", "left").select(
        "month", billed.alias("billed_customers"), billed_mrr.alias("billed_mrr"),
        F.coalesce("paying", nothing).alias("paying"), F.coalesce("paying_mrr", nothing).alias("paying_mrr"),
    )
    unpaid_mrr = (F.col("billed_mrr") - F.col("paying_mrr")).cast("decimal(20,2)")
    return totals.select(
        "month", "billed_customers", "billed_mrr",
        (F.col("billed_customers") - F.col("paying")).cast("bigint").alias("unpaid_customers"),
        unpaid_mrr.alias("unpaid_mrr"),
        exact_quotient(unpaid_mrr, F.col("billed_mrr"), 4, "decimal(5,4)", 2, 2).alias("unpaid_share"),
    ).orderBy("month")


def customer_month_snapshot(fact_subs: DataFrame, payments: DataFrame, fact_usage: DataFrame, as_of: DataFrame) -> DataFrame:
    """One row per customer and month from the first subscription to the analysis date, without gaps.

    Subscriptions and fees are those active on the first day of the month; payments and usage are those of the
    month, and ``lifetime_paid`` is all that was paid until its end, also before the first subscription.
    """
    last = F.broadcast(as_of.select(F.trunc("analysis_date", "month").alias("last")))
    firsts = fact_subs.where("start_date_clean is not null").groupBy("customer_id").agg(F.trunc(F.min("start_date_clean"), "month").alias("first"))
    spine = firsts.crossJoin(last).where("first <= last").select(
        "customer_id", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"), F.lit(1).alias("listed")
    )
    paid = payments.where("customer_id is not null and payment_date_clean is not null").select(
        "customer_id", month_of("payment_date_clean").alias("month"), F.lit(1).alias("payment"), F.col("amount_clean").alias("amount")
    )
    used = fact_usage.where("usage_date_clean is not null").select(
        "customer_id", month_of("usage_date_clean").alias("month"), F.lit(1).alias("active_day"), F.col("minutes_used_clean").alias("minutes")
    )
    events = spine
    for source in (monthly_subscription_changes(fact_subs, "customer_id"), paid, used):
        events = events.unionByName(source, allowMissingColumns=True)
    months = events.groupBy("customer_id", "month").agg(
        *[F.sum(c).alias(c) for c in ("listed", "count_change", "fee_change", "payment", "amount", "active_day", "minutes")]
    )
    so_far = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)

    def filled(value: Column, name: str, kind: str) -> Column:
        return F.coalesce(value, F.lit(0)).cast(kind).alias(name)

    return months.select(
        "customer_id", "month", "listed",
        filled(F.sum("count_change").over(so_far), "active_subscriptions", "bigint"),
        filled(F.sum("fee_change").over(so_far), "mrr", "decimal(20,2)"),
        filled(F.col("payment"), "payment_count", "bigint"),
        filled(F.col("amount"), "paid_amount", "decimal(20,2)"),
        filled(F.sum("amount").over(so_far), "lifetime_paid", "decimal(20,2)"),
        filled(F.col("active_day"), "active_days", "bigint"),
        filled(F.col("minutes"), "minutes_used", "bigint"),
    ).where("listed = 1").drop("listed")


def chi_square_tail(value: float, degrees: int) -> float:
    """The probability that a chi-square variable with whole ``degrees`` of freedom reaches ``value``.

    The tail of the gamma distribution is a finite sum for whole and half orders.
    """
    if degrees == 0 or value <= 0:
        return 1.0
    half = value / 2
    order, total = (1.0, math.exp(-half)) if degrees % 2 == 0 else (0.5, math.erfc(math.sqrt(half)))
    while order < degrees / 2:
        total += math.exp(order * math.log(half) - half - math.lgamma(order + 1))
        order += 1
    return min(1.0, total)


def _tails(value: pd.Series, degrees: pd.Series) -> pd.Series:
    return pd.Series([chi_square_tail(x, int(k)) for x, k in zip(value, degrees)], dtype=float)


def _label_counts(dim: DataFrame) -> DataFrame:
    """Customers and churned ones for each combination of the four labels that occurs."""
    return dim.groupBy(*LABELS).agg(F.count(F.lit(1)).alias("customers"), F.sum("churned").cast("bigint").alias("churned_customers"))


def churn_independence_tests(dim: DataFrame) -> DataFrame:
    """Pearson's chi-square test of churn against each of the four customer labels.

    Works on the counts per combination of labels, a table as small as the lists of labels.
    ``cramers_v`` gives the strength of the link from 0 to 1, whatever the number of customers.
    """
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).alias("value")) for c in LABELS]))
    table = (
        _label_counts(dim).select(values.alias("v"), "customers", "churned_customers").groupBy("v.attribute", "v.value")
        .agg(F.sum("customers").alias("n"), F.sum("churned_customers").alias("gone"))
    )
    attribute = Window.partitionBy("attribute")
    share = F.sum("gone").over(attribute) / F.sum("n").over(attribute)
    expected = table.withColumn("all_gone", F.sum("gone").over(attribute)).withColumn("total", F.sum("n").over(attribute)).withColumn("e", F.col("n") * share)
    # Both cells of a row are off by the same amount: churned and retained add up to the row's total.
    off = F.pow(F.col("gone") - F.col("e"), 2)
    both = (F.col("all_gone") > 0) & (F.col("all_gone") < F.col("total"))
    tests = expected.groupBy("attribute").agg(
        F.sum("n").alias("customers"), F.count(F.lit(1)).cast("int").alias("categories"),
        F.sum(F.when(both, off / F.col("e") + off / (F.col("n") - F.col("e"))).otherwise(0.0)).alias("chi"),
        F.max(both.cast("int")).alias("outcomes"),
    )
    names = dim.sparkSession.createDataFrame([(c,) for c in LABELS], "attribute string")
    degrees = F.coalesce((F.col("categories") - 1) * F.col("outcomes"), F.lit(0))
    chi = F.when(degrees > 0, F.col("chi")).otherwise(0.0)
    tail = F.pandas_udf(_tails, DoubleType())
    return names.join(tests, "attribute", "left").select(
        "attribute",
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
        F.coalesce("categories", F.lit(0)).alias("categories"),
        chi.alias("chi_square"),
        degrees.alias("degrees_of_freedom"),
        F.round(tail(chi, degrees), 6).cast("decimal(7,6)").alias("p_value"),
        F.when(degrees > 0, F.sqrt(chi / F.col("customers"))).otherwise(0.0).alias("cramers_v"),
    )


def churn_cube(dim: DataFrame) -> DataFrame:
    """Customers and churn for every combination of the four labels, with all subtotals as ``ALL``.

    The rows are counted once per full combination; the subtotals add up those few counts.
    """
    counts = [F.sum(c).cast("bigint").alias(c) for c in ("customers", "churned_customers")]
    cube = _label_counts(dim).cube(*LABELS).agg(*counts, *[F.grouping(c).alias(f"all_{c}") for c in LABELS])
    return cube.select(
        *[F.when(F.col(f"all_{c}") == 1, F.lit(ALL)).otherwise(F.col(c)).alias(c) for c in LABELS],
        "customers", "churned_customers",
        exact_ratio(F.col("churned_customers"), F.col("customers"), 4, "decimal(5,4)").alias("churn_rate"),
    )
