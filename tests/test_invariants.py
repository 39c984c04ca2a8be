"""Laws every build must keep, and the shape of the physical plans."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from churnframe.operators.keys import add_dense_key
from churnframe.plans import analytics, jobs
from churnframe.plans.models import PAYMENT_ORDER
from churnframe.plans.warehouse import Warehouse
from churnframe.sources.raw import RAW_TABLES


@pytest.fixture(scope="module")
def wh(spark, odd_dir):
    return Warehouse.from_exports(spark, odd_dir)


def test_staging_keeps_every_row(wh):
    pairs = {
        "raw_customers": wh.customers_clean,
        "raw_subscriptions": wh.subscriptions_clean,
        "raw_payments": wh.payments_clean,
        "raw_usage": wh.usage_clean,
        "raw_churn_labels": wh.churn_labels_clean,
    }
    for table in RAW_TABLES:
        assert pairs[table].count() == wh.raw[table].count()


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_payment_ids_are_dense_and_independent_of_partitioning(wh, partitions):
    staged = wh.payments_clean.where("customer_id IS NOT NULL").select(*PAYMENT_ORDER)
    keyed = add_dense_key(staged.repartition(partitions), [F.col(c).asc_nulls_last() for c in PAYMENT_ORDER], "payment_id", partitions)
    reference = wh.fact_payments
    n = staged.count()
    stats = keyed.agg(F.min("payment_id"), F.max("payment_id"), F.count_distinct("payment_id")).first()
    assert tuple(stats) == (1, n, n)
    assert keyed.exceptAll(reference).count() == 0 and reference.exceptAll(keyed).count() == 0


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_dense_keys_with_a_column_outside_the_order(spark, reuse):
    """A million rows get the ids 1 to N in order, whether or not equal shuffles are merged."""
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        rows = spark.range(1_000_000).select(F.hash("id").alias("a"), (F.col("id") % 7).alias("_row_tag"), F.col("id").cast("string").alias("rest"))
        keyed = add_dense_key(rows, [F.col("a")], "key", 16)
        assert tuple(keyed.agg(F.min("key"), F.max("key"), F.count_distinct("key")).first()) == (1, 1_000_000, 1_000_000)
        ordered = keyed.select("key", F.lag("a").over(Window.partitionBy(F.expr("key div 1000")).orderBy("key")).alias("before"), "a")
        assert ordered.where("before > a").count() == 0
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_hot_customer_is_split_across_range_partitions(wh):
    """The range exchange behind payment ids spreads one customer over several partitions."""
    staged = wh.payments_clean.where("customer_id IS NOT NULL").select(*PAYMENT_ORDER)
    hot = staged.groupBy("customer_id").count().orderBy(F.desc("count")).first()["customer_id"]
    ranged = staged.repartitionByRange(8, *[F.col(c).asc_nulls_last() for c in PAYMENT_ORDER])
    parts = ranged.where(F.col("customer_id") == hot).select(F.spark_partition_id()).distinct().count()
    assert parts > 1


def test_grace_sensitivity_is_monotone_and_matches_labels(wh):
    rows = analytics.grace_period_sensitivity(wh.subscriptions_clean, wh.analysis_date).collect()
    churned = [r["churned_customers"] for r in rows]
    assert churned == sorted(churned, reverse=True)
    thirty = [r for r in rows if r["grace_days"] == 30][0]
    assert thirty["churned_customers"] == wh.churn_labels.where("churned = 1").count()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["customer_features", "fact_payments", "fact_usage_daily"])
def test_tables_are_built_in_the_jvm(wh, name):
    plan = _plan(wh.table(name))
    assert "Exchange" in plan and "EvalPython" not in plan


@pytest.mark.parametrize("name", ["channel_loyalty", "validation_core_checks", "customer_month_snapshot"])
def test_reports_stay_in_the_jvm(spark, sample_dir, name):
    plan = _plan(getattr(jobs, name)(spark, sample_dir))
    assert "Exchange" in plan and "EvalPython" not in plan


def test_payment_ids_never_move_rows_to_a_single_partition(wh):
    """Only the per-partition row counts (one row per range partition) meet in one task."""
    lines = _plan(wh.fact_payments).splitlines()
    single = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert single
    for i in single:
        assert "HashAggregate(keys=[" in lines[i + 1] and "count(1)" in lines[i + 1], lines[i + 1]


def test_filters_and_columns_reach_the_scan(spark, sample_dir):
    df = jobs.stage_payments(spark, sample_dir).select("customer_id")
    scan = [line for line in _plan(df).splitlines() if "FileScan" in line][0]
    assert "ReadSchema: struct<customer_id:string>" in scan


def test_views_expose_the_layers_to_sql(spark, wh):
    names = wh.register_views()
    assert "customers_clean" in names and "customer_features" in names
    got = spark.sql("SELECT count(*) FROM customers_clean").first()[0]
    assert got == wh.raw["raw_customers"].count()


def test_table_level_cleaners_rewrite_named_columns(spark):
    from churnframe.operators import cleaners

    df = spark.createDataFrame([(" C-7 ", "05/03/2024", "24,99 €", "t")], "a string, d string, fee string, f string")
    out = cleaners.map_flags(cleaners.clean_money(cleaners.clean_dates(cleaners.clean_ids(df, ["a"]), "d"), "fee"), "f").first()
    assert (out["a"], str(out["d"]), str(out["fee"]), out["f"]) == (7, "2024-03-05", "24.99", "TRUE")


def test_materialize_can_refuse_a_repeated_key(spark, tmp_path):
    from churnframe.sources.tables import materialize

    df = spark.createDataFrame([(1,), (1,)], "k int")
    with pytest.raises(ValueError):
        materialize(df, str(tmp_path / "t"), key=["k"], require_key=True)
    assert materialize(df, str(tmp_path / "u")).count() == 2


def test_range_and_distribution_checks(spark):
    import datetime as dt

    from churnframe.operators.quality import check_accepted_values, check_range, value_distribution

    df = spark.createDataFrame([(dt.date(2014, 12, 31), 0), (dt.date(2020, 1, 1), 1), (None, 1), (None, 2)], "d date, c int")
    row = check_range(df, "d", dt.date(2015, 1, 1), dt.date(2030, 1, 1)).first()
    assert (row["min"], row["max"], row["passed"]) == (dt.date(2014, 12, 31), dt.date(2020, 1, 1), False)
    assert [tuple(r) for r in value_distribution(df, "c").collect()] == [(0, 1), (1, 2), (2, 1)]
    assert check_accepted_values(df, "c", [0, 1]).first()["violations"] == 1
