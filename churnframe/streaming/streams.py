"""Structured Streaming jobs over the event exports.

Each job reads an export folder as a file stream, cleans it with the staging
expressions and keeps its result current.  Progress lives in a checkpoint
folder, so a restart neither skips nor repeats input.  Every micro-batch
appends its output to an update log tagged with the batch id; a replayed
batch appends identical rows again, which readers collapse, and nothing is
ever overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnframe.plans import models
from churnframe.plans.staging import payment_columns, usage_columns
from churnframe.sources import tables as T
from churnframe.sources.raw import LOAD_TIME, raw_schema


def read_export_stream(spark: SparkSession, export: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """An export as a stream with the all-text schema.

    ``export`` is a single Parquet file or the folder in which part files land.
    """
    return read_file_stream(spark, export, raw_schema(table), max_files_per_trigger)


def read_file_stream(spark: SparkSession, export: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Any Parquet file, or folder in which part files land, as a stream."""
    export = export.rstrip("/")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # File streams take a plain path for a folder.  A pattern that matches only this path may also be a file.
    return reader.parquet(f"{export[:-1]}[{export[-1]}]")


def _log_updates(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(f"{out_dir}/updates")

    return write


def run_update_stream(agg: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Run a streaming aggregation in update mode until the available input is consumed."""
    query = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_log_updates(out_dir))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def latest_updates(spark: SparkSession, out_dir: str, keys: list[str], schema: str) -> DataFrame:
    """The current value of every key: its row from the latest batch that updated it."""
    if not T.path_exists(spark, f"{out_dir}/updates"):
        return spark.createDataFrame([], schema)
    updates = spark.read.parquet(f"{out_dir}/updates")
    values = [c.split()[0] for c in schema.split(", ") if c.split()[0] not in keys]
    # The newest row wins in every task before anything is shuffled, however often a key was updated.
    newest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), "_batch").alias("_row"))
    return newest.select(*keys, "_row.*")


# monthly revenue
MONTHLY_REVENUE_SCHEMA = "month date, revenue decimal(20,2), payment_count bigint"


def monthly_revenue_stream(raw_stream: DataFrame) -> DataFrame:
    """Streaming monthly revenue: state is one row per month, late payments update their month."""
    staged = raw_stream.select(*payment_columns()).where(F.col("customer_id").isNotNull() & F.col("payment_date_clean").isNotNull())
    return staged.groupBy(F.trunc("payment_date_clean", "month").alias("month")).agg(
        F.sum("amount_clean").cast("decimal(20,2)").alias("revenue"), F.count(F.lit(1)).alias("payment_count")
    )


def streaming_monthly_revenue(
    spark: SparkSession, export: str, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run the monthly revenue stream over the available payment files; return the current table."""
    run_update_stream(
        monthly_revenue_stream(read_export_stream(spark, export, "raw_payments", max_files_per_trigger)),
        out_dir,
        f"{out_dir}/_checkpoint",
    )
    return latest_updates(spark, out_dir, ["month"], MONTHLY_REVENUE_SCHEMA).orderBy("month")


# daily usage
DAILY_USAGE_SCHEMA = (
    "customer_id int, usage_date_clean date, logins_clean bigint, minutes_used_clean bigint, "
    "core_features_used_clean bigint, is_mobile_user_clean string"
)


def usage_daily_stream(raw_stream: DataFrame) -> DataFrame:
    """Streaming daily usage per customer and day; nothing is dropped for lateness.

    The state holds one row per customer-day; at scale run it on the RocksDB
    state store.
    """
    return models.fact_usage_daily(raw_stream.select(*usage_columns()))


def streaming_usage_daily(
    spark: SparkSession, export: str, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run the daily usage stream over the available usage files; return the current table."""
    run_update_stream(
        usage_daily_stream(read_export_stream(spark, export, "raw_usage", max_files_per_trigger)),
        out_dir,
        f"{out_dir}/_checkpoint",
    )
    return latest_updates(spark, out_dir, ["customer_id", "usage_date_clean"], DAILY_USAGE_SCHEMA)


# daily active customers with a lateness limit
LATENESS_DAYS = 7
DAILY_ACTIVE_SCHEMA = "usage_date date, active_customers bigint, late_rows bigint"


def _on_time(lateness_days: int) -> F.Column:
    # Landing before midnight starting day D + lateness + 1 means landing on or before day D + lateness.
    return F.to_date(F.col(LOAD_TIME)) <= F.date_add(F.col("usage_date_clean"), lateness_days)


def _log_active_partials(out_dir: str, lateness_days: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        staged = batch.select(*usage_columns(), F.col(LOAD_TIME)).where(
            F.col("customer_id").isNotNull() & F.col("usage_date_clean").isNotNull()
        )
        on_time = _on_time(lateness_days)
        parts = staged.groupBy("usage_date_clean", F.when(on_time, F.col("customer_id")).alias("customer_id")).agg(
            F.count_if(~on_time).alias("late_rows")
        )
        parts.withColumn("_batch", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(f"{out_dir}/partials")
        batch.agg(F.max(LOAD_TIME).alias("watermark")).withColumn("_batch", F.lit(batch_id).cast("bigint")).write.mode(
            "append"
        ).parquet(f"{out_dir}/watermarks")

    return write


def streaming_daily_active_customers(
    spark: SparkSession,
    export: str,
    out_dir: str,
    lateness_days: int = LATENESS_DAYS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Distinct on-time customers and late rows per usage day.

    A row is on time when it lands before midnight ``lateness_days + 1`` days
    after its usage day starts, which depends on the row alone.  A day is
    published once the stream's progress (the latest ``loaded_at`` seen) has
    passed that limit; later rows still add to its ``late_rows``.  Each batch
    logs on-time (day, customer) pairs and per-day late counts; replayed
    batches log identical rows, collapsed by ``distinct``.
    """
    stream = read_export_stream(spark, export, "raw_usage", max_files_per_trigger)
    query = (
        stream.writeStream.option("checkpointLocation", f"{out_dir}/_checkpoint")
        .foreachBatch(_log_active_partials(out_dir, lateness_days))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return daily_active_table(spark, out_dir, lateness_days, closed_only=False)


def daily_active_table(
    spark: SparkSession, out_dir: str, lateness_days: int = LATENESS_DAYS, closed_only: bool = True
) -> DataFrame:
    """Per usage day: on-time distinct customers and late rows.

    With ``closed_only`` only days whose lateness limit the stream has passed
    are returned (what a live dashboard shows); without it every day seen so
    far, which after the whole export has arrived is the final result.
    """
    if not T.path_exists(spark, f"{out_dir}/partials"):
        return spark.createDataFrame([], DAILY_ACTIVE_SCHEMA)
    parts = spark.read.parquet(f"{out_dir}/partials").distinct()
    watermark = spark.read.parquet(f"{out_dir}/watermarks").agg(F.max("watermark").alias("_wm"))
    per_day = parts.groupBy(F.col("usage_date_clean").alias("usage_date")).agg(
        F.count_distinct("customer_id").alias("active_customers"), F.sum("late_rows").cast("bigint").alias("late_rows")
    )
    if closed_only:
        closes = F.date_add(F.col("usage_date"), lateness_days + 1)
        per_day = per_day.crossJoin(F.broadcast(watermark)).where(closes <= F.to_date(F.col("_wm")))
    return per_day.select("usage_date", "active_customers", "late_rows").orderBy("usage_date")
