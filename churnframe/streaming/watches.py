"""Streams that watch customers: product sessions and lapsed billing.

Both keep what has arrived in an append-only log and look again only at what a new batch
can change: the users that appear in it, or the payments whose time runs out with it.  Every
entry carries its batch id, so a batch that is replayed after a stop changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnframe.plans.staging import payment_columns
from churnframe.sources import tables as T
from churnframe.sources.raw import LOAD_TIME
from churnframe.streaming.streams import read_export_stream, read_file_stream

SESSION_GAP = "30 minutes"
LAPSE_DAYS = 45
EVENTS = "event_id bigint, ts timestamp_ntz, user_id bigint"
SESSIONS = "user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, event_count bigint"
ALERTS = "customer_id int, last_payment_date date, alert_date date"


def _run(stream: DataFrame, out_dir: str, write: Callable[[DataFrame, int], None]) -> None:
    """Hand the available input to ``write`` batch by batch; progress is kept in a checkpoint below ``out_dir``."""
    query = stream.writeStream.option("checkpointLocation", f"{out_dir}/_checkpoint").foreachBatch(write).trigger(availableNow=True).start()
    query.awaitTermination()


def _append(df: DataFrame, batch_id: int, path: str) -> None:
    df.withColumn("_batch", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)


def sessionize(events: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Sessions of each user: events no further apart than ``gap``, with the number of different event ids.

    Events without a user or time are ignored, and repeated rows change nothing.
    """
    known = events.where("user_id is not null and ts is not null")
    sessions = known.groupBy("user_id", F.session_window("ts", gap)).agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.count_distinct("event_id").alias("event_count")
    )
    return sessions.drop("session_window")


def streaming_usage_sessions(spark: SparkSession, export: str, out_dir: str, gap: str = SESSION_GAP, max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume the event files that have arrived and return all sessions as they stand now.

    Each batch works out the sessions of its own users anew from all of their events, so an
    event may come at any time and still join two sessions into one.
    """
    log, current = f"{out_dir}/events", f"{out_dir}/sessions"

    def write(batch: DataFrame, batch_id: int) -> None:
        _append(batch.where("user_id is not null and ts is not null").distinct(), batch_id, log)
        arrived = spark.read.parquet(log).where(F.col("_batch") <= batch_id)
        users = arrived.where(F.col("_batch") == batch_id).select("user_id").distinct()
        _append(sessionize(arrived.join(users, "user_id", "left_semi"), gap), batch_id, current)

    _run(read_file_stream(spark, export, EVENTS, max_files_per_trigger), out_dir, write)
    sessions = T.read_or_empty(spark, current, f"{SESSIONS}, _batch bigint")
    latest = sessions.groupBy("user_id").agg(F.max("_batch").alias("_batch"))
    return sessions.join(latest, ["user_id", "_batch"]).drop("_batch").distinct()


def _lapses(loaded: DataFrame, since: str | None, until: str, days: int) -> DataFrame:
    """Payments whose time ran out after ``since`` and up to ``until`` without a newer one.

    ``loaded`` has the load times of each customer's payment dates.  A newer payment answers
    an older one only if it was loaded before the older one's limit.
    """
    limit = F.date_add("payment_date", days + 1).cast("timestamp_ntz")
    if since is not None:
        # Neither payments with an earlier limit nor anything dated before them matters any more.
        loaded = loaded.where(limit > F.lit(since).cast("timestamp_ntz"))
    dated = loaded.groupBy("customer_id", "payment_date").agg(F.min("first_loaded").alias("first_loaded"))
    newer = Window.partitionBy("customer_id").orderBy(F.desc("payment_date")).rowsBetween(Window.unboundedPreceding, -1)
    followed = dated.withColumn("newer_loaded", F.min("first_loaded").over(newer)).withColumn("limit", limit)
    lapsed = followed.where((F.col("limit") <= F.lit(until).cast("timestamp_ntz")) & (F.col("first_loaded") < F.col("limit")))
    unanswered = lapsed.where("newer_loaded is null or newer_loaded >= limit")
    return unanswered.select("customer_id", F.col("payment_date").alias("last_payment_date"), F.to_date("limit").alias("alert_date"))


def streaming_lapsed_billing_alerts(spark: SparkSession, export: str, out_dir: str, days: int = LAPSE_DAYS, max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume the payment files that have arrived, in the order of their load times, and return all alerts so far.

    An alert is raised in the batch whose load times reach midnight after ``days`` full days without a newer
    payment; nothing that is loaded later takes it back.  Payments are kept as one first load time per customer
    and day, so a reseller with very many rows counts like any other customer.
    """
    log, clock, alerts = f"{out_dir}/payments", f"{out_dir}/clock", f"{out_dir}/alerts"

    def write(batch: DataFrame, batch_id: int) -> None:
        paid = batch.select(*payment_columns(), LOAD_TIME).where("customer_id is not null and payment_date_clean is not null")
        first = paid.groupBy("customer_id", F.col("payment_date_clean").alias("payment_date")).agg(F.min(LOAD_TIME).alias("first_loaded"))
        _append(first, batch_id, log)
        _append(batch.agg(F.max(LOAD_TIME).alias("reached")), batch_id, clock)
        reached = spark.read.parquet(clock).where(F.col("_batch") <= batch_id)
        since = F.max(F.when(F.col("_batch") < batch_id, F.col("reached")))
        times = reached.agg(since.cast("string").alias("since"), F.max("reached").cast("string").alias("until")).first()
        if times["until"] is not None:
            arrived = spark.read.parquet(log).where(F.col("_batch") <= batch_id)
            _append(_lapses(arrived, times["since"], times["until"], days), batch_id, alerts)

    _run(read_export_stream(spark, export, "raw_payments", max_files_per_trigger), out_dir, write)
    return T.read_or_empty(spark, alerts, f"{ALERTS}, _batch bigint").drop("_batch").distinct()
