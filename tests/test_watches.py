"""Session and lapse streams against plain loops, in one batch and in many, with a restart in between."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from churnframe.plans import jobs
from churnframe.plans.staging import payment_columns
from churnframe.plans.warehouse import Warehouse
from churnframe.sources.raw import LOAD_TIME, read_exports
from churnframe.streaming import watches


def add_part(df, folder: str, number: int) -> None:
    """Let one more file land in ``folder``."""
    pq.write_table(df.toArrow(), os.path.join(folder, f"part-{number:03}.parquet"))


def plain_sessions(events) -> set[tuple]:
    users = defaultdict(set)
    for event_id, ts, user in events:
        if user is not None and ts is not None:
            users[user].add((ts, event_id))
    out = set()
    for user, rows in users.items():
        session: list = []
        for ts, event_id in [*sorted(rows, key=lambda r: (r[0], r[1] or 0)), (None, None)]:
            if session and (ts is None or ts - session[-1][0] > dt.timedelta(minutes=30)):
                out.add((user, session[0][0], session[-1][0], len({e for _, e in session})))
                session = []
            session.append((ts, event_id))
    return out


def test_sessions_do_not_depend_on_batches(spark, odd_dir):
    events = spark.read.parquet(os.path.join(odd_dir, "events.parquet")).select("event_id", "ts", "user_id")
    want = plain_sessions(map(tuple, events.collect()))
    assert {tuple(r) for r in jobs.usage_sessions(spark, odd_dir).collect()} == want
    # Events land without any order, some of them twice, and the stream is stopped after two files.
    landing, out = tempfile.mkdtemp(prefix="events-"), tempfile.mkdtemp(prefix="sessions-")
    for k in range(4):
        add_part(events.where(F.pmod(F.hash("ts"), F.lit(4)).isin(k, (k + 1) % 4 if k == 2 else k)), landing, k)
        if k == 1:
            watches.streaming_usage_sessions(spark, landing, out, max_files_per_trigger=1)
    add_part(events.where("ts is null"), landing, 4)
    rows = [tuple(r) for r in watches.streaming_usage_sessions(spark, landing, out, max_files_per_trigger=1).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == want


def test_sessions_at_the_exact_gap(spark):
    start = dt.datetime(2024, 1, 1)
    late = [start, start + dt.timedelta(minutes=30), start + dt.timedelta(minutes=60, microseconds=1)]
    events = spark.createDataFrame([(i, t, 1) for i, t in enumerate(late)] * 2, "event_id long, ts timestamp_ntz, user_id long")
    assert {tuple(r) for r in watches.sessionize(events).collect()} == {(1, start, late[1], 2), (1, late[2], late[2], 1)}


def plain_alerts(rows, days: int = 45) -> set[tuple]:
    """Every payment date tested against all others of the customer."""
    end = max(loaded for *_, loaded in rows)
    paid = defaultdict(list)
    for customer, day, loaded in rows:
        if customer is not None and day is not None:
            paid[customer].append((day, loaded))
    out = set()
    for customer, dates in paid.items():
        for day, loaded in dates:
            limit = dt.datetime.combine(day + dt.timedelta(days + 1), dt.time())
            if loaded < limit <= end and not any(other > day and when < limit for other, when in dates):
                out.add((customer, day, limit.date()))
    return out


@pytest.fixture(scope="module")
def payments(spark, odd_dir):
    """A slice of the payment lines, by customer."""
    raw = read_exports(spark, odd_dir)["raw_payments"]
    return raw.where(F.pmod(F.hash("customer_id"), F.lit(12)) == 3)


def test_alerts_come_once_whatever_the_batches(spark, payments):
    rows = payments.select(*payment_columns(), LOAD_TIME).select("customer_id", "payment_date_clean", LOAD_TIME).collect()
    want = plain_alerts(list(map(tuple, rows)))
    assert len(want) > 50
    whole, landing, out, other = (tempfile.mkdtemp(prefix="payments-") for _ in range(4))
    add_part(payments, whole, 0)
    assert {tuple(r) for r in watches.streaming_lapsed_billing_alerts(spark, whole, other).collect()} == want
    times = sorted(r[LOAD_TIME] for r in payments.select(LOAD_TIME).distinct().collect())
    bounds = [times[0], *(times[len(times) * k // 4] for k in (1, 2, 3)), times[-1] + dt.timedelta(1)]
    for k, (low, high) in enumerate(zip(bounds, bounds[1:])):
        add_part(payments.where((F.col(LOAD_TIME) >= F.lit(str(low)).cast("timestamp_ntz")) & (F.col(LOAD_TIME) < F.lit(str(high)).cast("timestamp_ntz"))), landing, k)
        # Every file is a run of its own: the stream restarts from its checkpoint each time.
        found = watches.streaming_lapsed_billing_alerts(spark, landing, out).collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_alerts_over_the_whole_export(spark, sample_dir):
    found = jobs.lapsed_billing_alerts(spark, sample_dir)
    assert found.columns == ["customer_id", "last_payment_date", "alert_date"]
    paid = Warehouse.from_exports(spark, sample_dir).dated_payments
    assert found.join(paid, (paid["customer_id"] == found["customer_id"]) & (paid["payment_date_clean"] == found["last_payment_date"]), "left_anti").count() == 0
