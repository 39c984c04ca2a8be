"""What customers go through: the paths that lead to cancellations, and the day from which use dropped."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ENDED = ("cancelled", "churned")
ANY_LENGTH = 2**31 - 1


def cancellation_paths(fact_subs: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sequences of fees and cancellation reasons that at least ``min_share`` of the customers go through.

    A customer's path has one set of fees and reasons per start date.  Days and sets are made distinct before they are
    gathered, so a path is bounded by the calendar however many lines a reseller has.
    """
    reason = F.when(F.col("status_clean").isin(*ENDED) & (F.col("cancellation_reason_clean") != "unknown"), F.col("cancellation_reason_clean"))
    items = F.explode(F.array_compact(F.array(F.col("monthly_fee_clean").cast("string"), reason))).alias("item")
    days = (
        fact_subs.where("start_date_clean is not null").select("customer_id", "start_date_clean", items)
        .groupBy("customer_id", "start_date_clean").agg(F.collect_set("item").alias("items"))
    )
    paths = days.groupBy("customer_id").agg(F.sort_array(F.collect_list(F.struct("start_date_clean", "items"))).alias("days"))
    # The pattern search passes over the paths many times.  The share is lowered by less than one customer in a
    # trillion, so that rounding never asks for one customer too many.
    sequences = paths.select(F.col("days.items").alias("sequence")).checkpoint()
    miner = PrefixSpan(minSupport=min_share * (1 - 1e-12), maxPatternLength=ANY_LENGTH)
    found = miner.findFrequentSequentialPatterns(sequences)
    return found.select(F.transform("sequence", lambda items: F.sort_array(items)).alias("pattern"), F.col("freq").alias("customers"))


def usage_decline_start(fact_usage: DataFrame) -> DataFrame:
    """The day from which each customer's daily minutes are best described as lower than before.

    The series of a customer runs from its first day of use to the last day in the data, with 0 on days
    without use.  Of all ways to cut it in two with a lower mean afterwards, the one with the least squared
    error counts, and the earliest of equals.  Within a stretch of days without use the error is least at one
    of its ends, so only the days of use and the days after them are tried.
    """
    days = fact_usage.where("usage_date_clean is not null").select(
        "customer_id", F.col("usage_date_clean").alias("day"), F.coalesce("minutes_used_clean", F.lit(0)).cast("decimal(18,0)").alias("minutes")
    )
    end = days.agg(F.max("day").alias("end"))
    # The rows are sorted once, by customer and day.  Both windows and the choice of the best cut read them in that order.
    by_day = Window.partitionBy("customer_id").orderBy("day")
    customer = by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    series = days.crossJoin(F.broadcast(end)).select(
        "customer_id", "day", "minutes",
        F.min("day").over(customer).alias("begin"),
        (F.date_diff("end", F.min("day").over(customer)) + 1).alias("n"),
        F.sum("minutes").over(customer).cast("decimal(18,0)").alias("total"),
        F.sum(F.col("minutes") * F.col("minutes")).over(customer).cast("decimal(24,0)").alias("squares"),
        F.sum("minutes").over(by_day).cast("decimal(18,0)").alias("so_far"),
    )

    def cut(n1: Column, s1: Column) -> Column:
        """A cut after ``n1`` days with ``s1`` minutes, or null if it is no decline."""
        # Whole numbers decide: the fall times both lengths, and from it the share of the squared deviations that the cut explains.
        inside = (n1 > 0) & (n1 < F.col("n"))
        fall = (s1 * F.col("n") - F.col("total") * n1).cast("decimal(18,0)")
        gain = (fall * fall).cast("decimal(28,0)") / (n1 * (F.col("n") - n1)).cast("decimal(8,0)")
        return F.when(inside & (fall > 0), F.struct(gain.alias("gain"), (-n1).alias("earliest"), s1.alias("s1"), fall.alias("fall")))

    # The later part starts on this day or on the next.
    before = F.date_diff("day", "begin")
    cuts = cut(before, (F.col("so_far") - F.col("minutes")).cast("decimal(18,0)")), cut(before + 1, F.col("so_far"))
    best = (
        series.select("customer_id", "begin", "n", "total", "squares", F.greatest(*cuts).alias("cut"))
        .groupBy("customer_id")
        .agg(*[F.max(c).alias(c) for c in ("begin", "n", "total", "squares", "cut")])
        .where("cut is not null")
        .select("customer_id", "begin", "n", "total", "squares", (-F.col("cut.earliest")).alias("n1"), "cut.s1", "cut.fall")
    )
    within = (F.col("squares") * F.col("n") - F.col("total") * F.col("total")).cast("decimal(30,0)") * (F.col("n1") * (F.col("n") - F.col("n1"))).cast("decimal(8,0)")
    return best.select(
        "customer_id",
        F.date_add("begin", F.col("n1")).alias("decline_start"),
        (F.col("s1").cast("double") / F.col("n1")).alias("minutes_before"),
        ((F.col("total") - F.col("s1")).cast("double") / (F.col("n") - F.col("n1"))).alias("minutes_after"),
        ((F.col("fall") * F.col("fall")).cast("double") / within.cast("double")).alias("explained"),
    )
