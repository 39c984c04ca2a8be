"""Landing, the full build, incremental loads and streams: restartable and equal to the batch jobs."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from churnframe.plans import build, jobs, profiling
from churnframe.plans.warehouse import PUBLISHED_TABLES, Warehouse
from churnframe.sources.raw import read_exports
from churnframe.streaming import incremental, streams
from compare import normalize


@pytest.fixture()
def work(spark):
    """A fresh folder below the session's checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or tempfile.gettempdir()
    path = tempfile.mkdtemp(prefix="test-", dir=root if os.path.isdir(root) else None)
    return path


def same_rows(a, b) -> bool:
    return normalize([tuple(r) for r in a.collect()]) == normalize([tuple(r) for r in b.collect()])


def test_land_raw_keeps_text_and_counts(spark, odd_dir, work):
    counts = {r[0]: r[1] for r in build.land_raw(spark, odd_dir, work).collect()}
    raw = read_exports(spark, odd_dir)
    assert counts == {t: df.count() for t, df in raw.items()}
    landed = build.latest_raw(spark, work)
    for t, df in raw.items():
        assert same_rows(landed[t], df)
    # A rerun leaves one visible copy with the same rows.
    build.land_raw(spark, odd_dir, work)
    assert {r[0]: r[1] for r in build.landed_counts(spark, work).collect()} == counts


def test_full_build_publishes_every_table_and_is_repeatable(spark, sample_dir, work):
    raw = read_exports(spark, sample_dir)
    counts = {r[0]: r[1] for r in build.full_refresh_build(spark, raw, work).collect()}
    assert set(counts) == set(PUBLISHED_TABLES)
    wh = Warehouse(raw)
    first = build.latest_build(spark, work)
    for name in PUBLISHED_TABLES:
        assert counts[name] == wh.table(name).count()
        assert same_rows(first[name], wh.table(name)), name
    build.full_refresh_build(spark, raw, work)
    second = build.latest_build(spark, work)
    for name in PUBLISHED_TABLES:
        assert same_rows(first[name], second[name]), name


def test_reports_over_a_published_build(spark, sample_dir, work):
    raw = read_exports(spark, sample_dir)
    build.full_refresh_build(spark, raw, work)
    stored = build.stored_warehouse(spark, raw, work)
    assert same_rows(stored.channel_loyalty(), Warehouse(raw).channel_loyalty())


def _load_days(raw):
    return sorted(r[0] for r in raw.select(F.to_date("loaded_at")).distinct().collect())


def test_incremental_payments_resume_and_reapply(spark, odd_dir, work):
    raw = read_exports(spark, odd_dir)["raw_payments"]
    days = _load_days(raw)
    middle = days[len(days) // 2]
    first = incremental.apply_payment_batches(spark, raw, work, through=middle)
    assert first and max(first) == middle
    # A stop after the data write but before the ledger entry: the batch is simply loaded again.
    rest = incremental.apply_payment_batches(spark, raw, work)
    assert min(rest) > middle
    assert incremental.apply_payment_batches(spark, raw, work) == []
    table = incremental.staged_payments_table(spark, work)
    assert table.count() == raw.count()
    staged = raw.select(*[c for c in raw.columns])
    from churnframe.plans.staging import payment_columns

    expected = staged.select(*payment_columns(), "loaded_at")
    assert same_rows(table, expected)


def test_uncommitted_payment_attempt_is_ignored(spark, odd_dir, work):
    raw = read_exports(spark, odd_dir)["raw_payments"]
    days = _load_days(raw)
    incremental.apply_payment_batches(spark, raw, work, through=days[3])
    before = incremental.staged_payments_table(spark, work).count()
    # Simulate a run that wrote data but stopped before committing it.
    from churnframe.plans.staging import payment_columns

    orphan = raw.withColumn("load_date", F.to_date("loaded_at")).where(F.col("load_date") == F.lit(days[4]))
    orphan.select(*payment_columns(), "loaded_at", F.lit("00000000T000000000000-orphan").alias("attempt"), "load_date").write.mode(
        "append"
    ).partitionBy("attempt").parquet(f"{work}/data")
    assert incremental.staged_payments_table(spark, work).count() == before
    incremental.apply_payment_batches(spark, raw, work)
    assert incremental.staged_payments_table(spark, work).count() == raw.count()


def test_a_load_day_that_lands_in_two_parts(spark, odd_dir, work):
    """The first run sees only some rows of its last day; the next one adds the others, once."""
    raw = read_exports(spark, odd_dir)
    for table, apply in (("raw_payments", incremental.apply_payment_batches), ("raw_usage", incremental.apply_usage_batches)):
        target = f"{work}/{table}"
        whole = raw[table].withColumn("_k", F.monotonically_increasing_id()).persist()
        part = whole.where("_k % 3 != 0").drop("_k")
        apply(spark, part, target, group_days=40)
        apply(spark, whole.drop("_k"), target, group_days=40)
        assert apply(spark, whole.drop("_k"), target) == []
    from churnframe.plans.staging import payment_columns

    assert same_rows(incremental.staged_payments_table(spark, f"{work}/raw_payments"), raw["raw_payments"].select(*payment_columns(), "loaded_at"))
    assert same_rows(incremental.daily_usage_table(spark, f"{work}/raw_usage"), Warehouse({"raw_usage": raw["raw_usage"]}).fact_usage_daily)


def test_a_backlog_commits_in_groups(spark, odd_dir, work):
    raw = read_exports(spark, odd_dir)["raw_payments"]
    days = incremental.apply_payment_batches(spark, raw, work, max_batches=25, group_days=10)
    assert len(days) == 25
    assert spark.read.parquet(f"{work}/_ledger").select("attempt").distinct().count() == 3


def test_loads_read_only_new_days_and_current_versions(spark, odd_dir, work):
    raw = read_exports(spark, odd_dir)["raw_usage"]
    days = [(d, 1) for d in _load_days(raw)[5:7]]
    plan = incremental._batch_rows(spark, raw, days)._jdf.queryExecution().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(loaded_at" in plan
    incremental.apply_usage_batches(spark, raw, work, max_batches=20)
    incremental.apply_usage_batches(spark, raw, work)
    table = incremental.daily_usage_table(spark, work)
    current = incremental._current_months(spark, work)
    opened = {f.split("attempt=")[1].split("/")[0] + f.split("usage_month=")[1].split("/")[0] for f in table.inputFiles()}
    held = {a + ("__HIVE_DEFAULT_PARTITION__" if m is None else str(m)) for a, months in current.items() for m in months}
    assert opened >= held  # inputFiles lists files before pruning; the plan shows what is read
    assert "PartitionFilters" in table._jdf.queryExecution().toString()


@pytest.mark.parametrize("split", [1, 3])
def test_incremental_usage_merge_equals_rebuild(spark, odd_dir, work, split):
    raw = read_exports(spark, odd_dir)["raw_usage"]
    days = _load_days(raw)
    cuts = [days[(i + 1) * len(days) // (split + 1)] for i in range(split)]
    for cut in cuts:
        incremental.apply_usage_batches(spark, raw, work, through=cut)
    incremental.apply_usage_batches(spark, raw, work)
    assert incremental.apply_usage_batches(spark, raw, work) == []
    assert same_rows(incremental.daily_usage_table(spark, work), Warehouse({"raw_usage": raw}).fact_usage_daily)


def _export_folder(src: str, table: str, parts: int) -> str:
    """Split an export into several files in loaded_at order, as batches would land."""
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    data = pq.read_table(os.path.join(src, f"{table}.parquet"))
    data = data.take(pc.sort_indices(data, sort_keys=[("loaded_at", "ascending")]))
    folder = tempfile.mkdtemp(prefix="stream-src-")
    size = math_ceil(data.num_rows, parts)
    for i in range(parts):
        pq.write_table(data.slice(i * size, size), os.path.join(folder, f"{table}-{i:03d}.parquet"))
    return folder


def math_ceil(n: int, k: int) -> int:
    return -(-n // k)


def test_stream_monthly_revenue_restarts_to_the_batch_result(spark, odd_dir, work):
    folder = _export_folder(odd_dir, "raw_payments", 6)
    try:
        streams.streaming_monthly_revenue(spark, folder, work, max_files_per_trigger=2)
        # A restart from the saved progress reprocesses nothing.
        result = streams.streaming_monthly_revenue(spark, folder, work, max_files_per_trigger=2)
        expected = Warehouse(read_exports(spark, odd_dir)).monthly_revenue
        assert same_rows(result, expected)
    finally:
        shutil.rmtree(folder)


def test_stream_usage_daily_equals_batch(spark, odd_dir, work):
    folder = _export_folder(odd_dir, "raw_usage", 5)
    try:
        result = streams.streaming_usage_daily(spark, folder, work, max_files_per_trigger=1)
        assert same_rows(result, Warehouse(read_exports(spark, odd_dir)).fact_usage_daily)
    finally:
        shutil.rmtree(folder)


def test_stream_daily_active_does_not_depend_on_batches(spark, odd_dir, work):
    folder = _export_folder(odd_dir, "raw_usage", 4)
    try:
        one = streams.streaming_daily_active_customers(spark, folder, f"{work}/one")
        many = streams.streaming_daily_active_customers(spark, folder, f"{work}/many", max_files_per_trigger=1)
        assert same_rows(one, many)
        usage = Warehouse(read_exports(spark, odd_dir)).usage_clean
        raw = read_exports(spark, odd_dir)["raw_usage"]
        from churnframe.plans.staging import usage_columns

        staged = raw.select(*usage_columns(), "loaded_at").where("customer_id IS NOT NULL AND usage_date_clean IS NOT NULL")
        on_time = F.to_date("loaded_at") <= F.date_add("usage_date_clean", 7)
        expected = staged.groupBy(F.col("usage_date_clean").alias("usage_date")).agg(
            F.count_distinct(F.when(on_time, F.col("customer_id"))).alias("active_customers"),
            F.count_if(~on_time).alias("late_rows"),
        )
        assert usage.count() == raw.count()
        assert same_rows(one, expected)
    finally:
        shutil.rmtree(folder)


def _as_folders(src: str) -> str:
    """The event exports as folders of part files below one new folder."""
    root = tempfile.mkdtemp(prefix="exports-")
    for table in ("raw_payments", "raw_usage"):
        os.rename(_export_folder(src, table, 3), os.path.join(root, f"{table}.parquet"))
    return root


def test_stream_jobs_read_a_file_or_a_folder(spark, odd_dir):
    wh = Warehouse(read_exports(spark, odd_dir))
    for folder in (odd_dir, _as_folders(odd_dir)):
        assert same_rows(jobs.streaming_monthly_revenue(spark, folder), wh.monthly_revenue)
        assert same_rows(jobs.streaming_usage_daily(spark, folder), wh.fact_usage_daily)
        assert jobs.streaming_daily_active_customers(spark, folder).count() > 0


def test_a_day_is_closed_only_after_its_limit(spark, work):
    """Usage of 1 March stays open until a row lands on 9 March or later."""
    cols = ["customer_id", "usage_date", "logins", "minutes_used", "core_features_used", "is_mobile_user"]
    schema = ", ".join(f"{c} string" for c in cols)

    def land(landed):
        row = spark.createDataFrame([("1", "2024-03-01", "1", "1", "1", "y")], schema)
        row.withColumn("loaded_at", F.lit(landed).cast("timestamp_ntz")).coalesce(1).write.mode("append").parquet(f"{work}/in")
        streams.streaming_daily_active_customers(spark, f"{work}/in", f"{work}/out")
        return [tuple(r)[1:] for r in streams.daily_active_table(spark, f"{work}/out").collect()]

    assert land("2024-03-02 01:00:00") == []
    assert land("2024-03-08 23:59:59") == []
    assert land("2024-03-09 00:00:00") == [(1, 1)]


def test_published_names_point_to_the_newest_rows(spark, sample_dir, work):
    wh = Warehouse(read_exports(spark, sample_dir))
    counts = build.publish_named_tables(spark, wh, work, ["monthly_revenue", "churn_labels"]).collect()
    assert {(r["schema_name"], r["table_name"]) for r in counts} == {("analytics", "monthly_revenue"), ("analytics", "churn_labels")}
    assert same_rows(spark.table("analytics.monthly_revenue"), wh.monthly_revenue)
    fewer = Warehouse({**wh.raw, "raw_payments": wh.raw["raw_payments"].limit(0)})
    build.publish_named_tables(spark, fewer, work, ["monthly_revenue"])
    assert spark.table("analytics.monthly_revenue").count() == 0
    assert same_rows(spark.table("analytics.churn_labels"), wh.churn_labels)


def test_published_tables_start_from_those_stored_before(spark, sample_dir, work, monkeypatch):
    written, write = {}, build.T.materialize
    monkeypatch.setattr(build.T, "materialize", lambda df, path: written.update({path: set(df.inputFiles())}) or write(df, path))
    wh = Warehouse(read_exports(spark, sample_dir))
    build.publish_named_tables(spark, wh, work, ["monthly_revenue", "fact_payments"])
    (files,) = [files for path, files in written.items() if "/monthly_revenue/" in path]
    assert files and all("/fact_payments/" in f for f in files)
    assert same_rows(spark.table("analytics.monthly_revenue"), wh.monthly_revenue)


def test_quarantine_without_bad_values_is_empty(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="exports-")
    for table, df in read_exports(spark, odd_dir).items():
        df.limit(0).write.parquet(f"{root}/{table}.parquet")
    assert jobs.unparsed_values_quarantine(spark, root).collect() == []


def test_quarantine_lists_every_unparsed_value(spark, odd_dir):
    raw = read_exports(spark, odd_dir)
    rows = profiling.unparsed_values(raw)
    ages = rows.where("table_name = 'raw_customers' AND column_name = 'age'").select("raw_value").collect()
    assert ages and all(r[0].strip(" ") != "" and not r[0].strip(" ").isdigit() for r in ages)
    summary = {(r[0], r[1]): r[2] for r in profiling.summarize_unparsed(rows).collect()}
    assert summary[("raw_customers", "age")] == len(ages)
    assert all(k[1] not in ("country", "plan_type", "status") for k in summary)

