"""Profiles of the raw exports: parse failures, repeated lines, conflicting records, date shapes and arrival delays."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnframe.functions import cleaning as C
from churnframe.operators.keys import deal_out
from churnframe.sources.raw import EVENT_EXPORTS, LOAD_TIME, RAW_COLUMNS


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _parsers() -> dict[str, dict[str, Column]]:
    """Per raw table: raw column -> its staged (typed) expression, for columns parsed into values."""
    return {
        "raw_customers": {
            "customer_id": C.clean_id("customer_id"),
            "signup_date": C.clean_date("signup_date"),
            "age": C.clean_integer("age"),
        },
        "raw_subscriptions": {
            "subscription_id": C.clean_id("subscription_id"),
            "customer_id": C.clean_id("customer_id"),
            "start_date": C.clean_date("start_date"),
            "end_date": C.clean_date("end_date"),
            "renewal_count": C.clean_floored_integer("renewal_count"),
            "monthly_fee": C.clean_money("monthly_fee"),
        },
        "raw_payments": {
            "customer_id": C.clean_id("customer_id"),
            "payment_date": C.clean_date("payment_date"),
            "amount": C.clean_amount("amount"),
        },
        "raw_usage": {
            "customer_id": C.clean_id("customer_id"),
            "usage_date": C.clean_ambiguous_date("usage_date"),
            "logins": C.clean_rounded_count("logins"),
            "minutes_used": C.clean_rounded_count("minutes_used"),
            "core_features_used": C.clean_rounded_count("core_features_used"),
        },
        "raw_churn_labels": {
            "customer_id": C.clean_id("customer_id"),
            "churn_date": C.clean_date("churn_date", C.DASH_DATE_FORMATS),
        },
    }


def unparsed_values(raw: dict[str, DataFrame]) -> DataFrame:
    """Every (raw row, column) whose value is present but did not parse.

    Columns: ``table_name, column_name, raw_value, raw_row`` (the whole raw
    line as JSON).  Each table is scanned once: its parse failures are
    gathered into an array and exploded.
    """
    frames = []
    for table, parsers in _parsers().items():
        df = raw[table]
        failures = F.array(
            *[
                F.when(~C.is_blank(col) & parser.isNull(), F.struct(F.lit(col).alias("column_name"), F.col(col).alias("raw_value")))
                for col, parser in parsers.items()
            ]
        )
        frames.append(
            df.select(F.to_json(F.struct(*df.columns)).alias("raw_row"), F.explode(F.filter(failures, lambda x: x.isNotNull())).alias("_f"))
            .select(F.lit(table).alias("table_name"), "_f.column_name", "_f.raw_value", "raw_row")
        )
    return _union(frames)


def summarize_unparsed(quarantine: DataFrame) -> DataFrame:
    """Unparsed rows and distinct raw texts per (table, column)."""
    return (
        quarantine.groupBy("table_name", "column_name")
        .agg(F.count(F.lit(1)).alias("unparsed_rows"), F.count_distinct("raw_value").alias("distinct_values"))
        .orderBy("table_name", "column_name")
    )


def raw_duplicate_rows(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows over the business columns (nulls equal, text exact) and repeats per export."""
    frames = []
    for table, cols in RAW_COLUMNS.items():
        # One short text stands for the whole line: a dash for a missing value, else its length and the value.
        values = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in cols]
        line = raw[table].select(F.concat(*values).alias("_line"))
        per_line = deal_out(line, "_line").groupBy("_line").agg(F.count(F.lit(1)).alias("_n"))
        frames.append(
            per_line.agg(F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")).select(
                F.lit(table).alias("table_name"),
                F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
                "distinct_rows",
            )
        )
    return _union(frames).withColumn("repeated_rows", F.col("row_count") - F.col("distinct_rows"))


def conflicting_customer_records(customers_clean: DataFrame) -> DataFrame:
    """Customer ids on several staged rows: their row count and number of distinct versions."""
    versions = customers_clean.where(F.col("customer_id").isNotNull()).groupBy(*customers_clean.columns).agg(
        F.count(F.lit(1)).alias("_n")
    )
    return (
        versions.groupBy("customer_id")
        .agg(F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("rows") > 1)
        .orderBy("customer_id")
    )


DATE_COLUMNS = {
    "raw_customers": ["signup_date"],
    "raw_subscriptions": ["start_date", "end_date"],
    "raw_payments": ["payment_date"],
    "raw_usage": ["usage_date"],
    "raw_churn_labels": ["churn_date"],
}


def date_format_profile(raw: dict[str, DataFrame]) -> DataFrame:
    """Counts of each textual shape in every raw date column; one scan per export."""
    frames = []
    for table, cols in DATE_COLUMNS.items():
        shapes = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), C.date_shape(c).alias("shape")) for c in cols]))
        frames.append(
            raw[table]
            .select(shapes.alias("_s"))
            .groupBy(F.lit(table).alias("table_name"), F.col("_s.column_name").alias("column_name"), F.col("_s.shape").alias("shape"))
            .agg(F.count(F.lit(1)).alias("rows"))
        )
    return _union(frames).orderBy("table_name", "column_name", "shape")


def ambiguous_usage_dates(raw_usage: DataFrame) -> DataFrame:
    """How two-digit slash usage dates were read, and how many of each reading are not real dates."""
    t = C.trimmed("usage_date")
    a, b = C.slash_fields("usage_date")
    reading = F.when(a > 12, "day_first_forced").when(b > 12, "month_first").otherwise("ambiguous_day_first")
    parsed = F.when(b > 12, F.try_to_date(t, C.MDY_SLASH)).otherwise(F.try_to_date(t, C.DMY_SLASH))
    parsed = F.when(a > 12, F.try_to_date(t, C.DMY_SLASH)).otherwise(parsed)
    return (
        raw_usage.where(t.rlike(C.TWO_DIGIT_SLASH))
        .groupBy(reading.alias("reading"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(parsed.isNull()).alias("invalid_rows"))
        .orderBy("reading")
    )


def late_arrival_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows, dated rows, late rows (loaded over a day after the event) and the largest delay per load day."""
    events = {
        "raw_payments": C.clean_date("payment_date"),
        "raw_usage": C.clean_ambiguous_date("usage_date"),
    }
    frames = []
    for table in EVENT_EXPORTS:
        load_date = F.to_date(F.col(LOAD_TIME))
        delay = F.datediff(load_date, events[table])
        frames.append(
            raw[table]
            .select(load_date.alias("load_date"), delay.alias("_delay"))
            .groupBy("load_date")
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.count("_delay").alias("dated_rows"),
                F.count_if(F.col("_delay") > 1).alias("late_rows"),
                F.max("_delay").cast("int").alias("max_delay_days"),
            )
            .select(F.lit(table).alias("table_name"), "load_date", "rows", "dated_rows", "late_rows", "max_delay_days")
        )
    return _union(frames).orderBy("table_name", "load_date")

