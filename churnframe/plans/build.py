"""Landing the raw exports and the full refresh build.

The build runs the layers in dependency order and publishes the eleven core
and analytics tables into a fresh run folder.  Each table is written once and
then read back by the layers that depend on it, so a table is never
overwritten while the same run reads it, and every later step starts from
stored data instead of recomputing the lineage.  After the key checks and the
validation suite are written, a commit entry marks the run complete; readers
use the latest committed run, so a run that stopped half way is never seen and
a rerun rebuilds every table completely.
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnframe.operators.quality import key_report
from churnframe.plans import validation
from churnframe.plans.warehouse import PUBLISHED_TABLES, Warehouse
from churnframe.sources import tables as T
from churnframe.sources.raw import RAW_TABLES, read_exports

LOG = logging.getLogger(__name__)

RUNS_LOG_SCHEMA = "run_id string, finished_at timestamp, analysis_date date, grace_days int"


def land_raw(spark: SparkSession, raw_dir: str, target_root: str, fmt: str = "parquet") -> DataFrame:
    """Land the five exports unchanged as the raw layer and return their row counts.

    Every column is read as text by name.  The tables go into a fresh attempt
    folder and a commit entry points readers to it, so a rerun after a stop
    leaves exactly one complete, visible copy of each table.
    """
    exports = read_exports(spark, raw_dir, fmt)
    attempt = T.new_attempt_id()
    base = f"{target_root}/raw/{attempt}"
    for name, df in exports.items():
        T.write_parquet(df, f"{base}/{name}")
    T.append_commit(
        spark,
        f"{target_root}/raw/_commits",
        [{"attempt": attempt, "finished_at": dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)}],
        "attempt string, finished_at timestamp",
    )
    return landed_counts(spark, target_root)


def latest_raw(spark: SparkSession, target_root: str) -> dict[str, DataFrame]:
    commits = T.read_commits(spark, f"{target_root}/raw/_commits", "attempt string, finished_at timestamp")
    row = commits.agg(F.max("attempt").alias("a")).first()
    if row is None or row["a"] is None:
        raise FileNotFoundError(f"no landed raw tables under {target_root}")
    return {t: spark.read.parquet(f"{target_root}/raw/{row['a']}/{t}") for t in RAW_TABLES}


def landed_counts(spark: SparkSession, target_root: str) -> DataFrame:
    return T.count_rows(latest_raw(spark, target_root))


def _concurrently(steps: list, workers: int = 4) -> None:
    """Run independent write steps as concurrent Spark jobs and re-raise the first failure."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        for future in [pool.submit(step) for step in steps]:
            future.result()


def full_refresh_build(
    spark: SparkSession,
    raw: dict[str, DataFrame],
    target_root: str,
    analysis_date: dt.date | str | None = None,
    grace_days: int = 30,
    key_partitions: int | None = None,
) -> DataFrame:
    """Rebuild every layer and publish it; return ``(table_name, row_count)`` of the written tables.

    ``key_partitions`` is the number of range partitions in which payments are
    numbered; size it so that one of them fits a task (default: the session's
    shuffle partitions).  The staged churn records are written beside the tables.
    Also writes ``primary_key_check`` (the six keyed tables; a failure is
    reported, never hidden) and ``validation_suite`` beside the tables.
    """
    run_id = T.new_attempt_id()
    run_dir = f"{target_root}/runs/{run_id}"
    wh = Warehouse(raw, analysis_date=analysis_date, grace_days=grace_days, key_partitions=key_partitions)
    stored: dict[str, DataFrame] = {}

    def publish(name: str, df: DataFrame) -> DataFrame:
        layer = PUBLISHED_TABLES[name][0]
        stored[name] = T.materialize(df, f"{run_dir}/{layer}/{name}")
        return stored[name]

    # Labels first: the dimension reads them.  The analysis date is pinned
    # from the labels so every later table uses the same value.
    _report_keys(wh.churn_labels, "churn_labels", f"{run_dir}/checks/churn_labels")
    labels = publish("churn_labels", wh.churn_labels)
    as_of = labels.agg(F.max("analysis_date").alias("analysis_date"))
    if analysis_date is not None:
        as_of = wh.analysis_date
    stored_wh = Warehouse(raw, analysis_date=analysis_date, grace_days=grace_days, stored={"churn_labels": labels})
    # Tables of one step do not read each other, so their jobs run side by side.
    _concurrently(
        [
            lambda: publish("dim_customer", stored_wh.dim_customer),
            lambda: publish("fact_subscriptions", wh.fact_subscriptions),
            lambda: publish("fact_payments", wh.fact_payments),
            lambda: publish("fact_usage_daily", wh.fact_usage_daily),
            lambda: T.write_parquet(wh.churn_labels_clean, f"{run_dir}/staging/churn_labels_clean"),
        ]
    )
    stored_wh = Warehouse(raw, analysis_date=analysis_date, grace_days=grace_days, stored={**stored, "analysis_date": as_of})
    kpis = ("churn_rate_by_plan_type", "churn_rate_by_country", "churn_rate_by_marketing_channel", "monthly_revenue", "usage_summary")
    _concurrently(
        [lambda: publish("customer_features", stored_wh.customer_features)]
        + [lambda kpi=kpi: publish(kpi, stored_wh.table(kpi)) for kpi in kpis]
    )

    final = Warehouse(raw, analysis_date=analysis_date, grace_days=grace_days, stored={**stored, "analysis_date": as_of})
    _concurrently(
        [
            lambda: T.write_parquet(validation.primary_key_check(final), f"{run_dir}/checks/primary_key_check"),
            lambda: T.write_parquet(validation.validation_suite(final), f"{run_dir}/checks/validation_suite"),
        ]
    )
    ad = as_of.first()["analysis_date"]
    T.append_commit(
        spark,
        f"{target_root}/runs/_commits",
        [{"run_id": run_id, "finished_at": dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), "analysis_date": ad, "grace_days": grace_days}],
        RUNS_LOG_SCHEMA,
    )
    return T.count_rows({name: stored[name] for name in PUBLISHED_TABLES})


def latest_build(spark: SparkSession, target_root: str) -> dict[str, DataFrame]:
    """The tables of the latest committed build, by name."""
    commits = T.read_commits(spark, f"{target_root}/runs/_commits", RUNS_LOG_SCHEMA)
    row = commits.agg(F.max("run_id").alias("r")).first()
    if row is None or row["r"] is None:
        raise FileNotFoundError(f"no committed build under {target_root}")
    run_dir = f"{target_root}/runs/{row['r']}"
    return {name: spark.read.parquet(f"{run_dir}/{layer}/{name}") for name, (layer, _) in PUBLISHED_TABLES.items()}


def stored_warehouse(spark: SparkSession, raw: dict[str, DataFrame], target_root: str) -> Warehouse:
    """A :class:`Warehouse` whose core and analytics layers read the latest committed build."""
    built = latest_build(spark, target_root)
    as_of = built["churn_labels"].agg(F.max("analysis_date").alias("analysis_date"))
    return Warehouse(raw, stored={**built, "analysis_date": as_of})


def _report_keys(df: DataFrame, name: str, place: str) -> None:
    """Write the key report of a table beside it and log a key that is null or repeated."""
    report = T.materialize(key_report(df, list(PUBLISHED_TABLES[name][1])), f"{place}/key_check").first()
    if not report["passed"]:
        LOG.warning("%s: %d null and %d repeated keys", name, report["null_keys"], report["duplicate_keys"])


def _write_table(wh: Warehouse, name: str, target_root: str) -> tuple[DataFrame, str]:
    """Write one table with its key report; return the stored rows and their folder."""
    place = f"{target_root}/tables/{name}/{T.new_attempt_id()}"
    # The dimension and the features take their labels from this table, so its key is judged before it is written.
    first = name == "churn_labels"
    if first:
        _report_keys(wh.table(name), name, place)
    stored = T.materialize(wh.table(name), f"{place}/rows")
    if PUBLISHED_TABLES[name][1] and not first:
        _report_keys(stored, name, place)
    return stored, f"{place}/rows"


def publish_table(spark: SparkSession, wh: Warehouse, name: str, target_root: str) -> DataFrame:
    """Write one core or analytics table into a fresh folder and return the stored table.

    The key report of a keyed table is written beside it; a failure is also logged.
    """
    return _write_table(wh, name, target_root)[0]


def publish_named_tables(spark: SparkSession, wh: Warehouse, target_root: str, names: list[str] | None = None) -> DataFrame:
    """Publish tables under fixed ``schema.table`` names that BI tools query; all eleven by default.

    Every table is written into a fresh folder, and its name in the session's catalog is
    then pointed there, so readers see the old rows or the new ones and nothing is
    deleted.  Tables that aren't chosen keep their names and rows.  Returns schema_name,
    table_name and row_count, counted under the published name.
    """
    names = list(names or PUBLISHED_TABLES)
    done: dict[str, DataFrame] = {}
    # PUBLISHED_TABLES lists a table after those it reads, so each one starts from the rows stored just before.
    for name in sorted(set(names), key=list(PUBLISHED_TABLES).index):
        layer = PUBLISHED_TABLES[name][0]
        stored, place = _write_table(wh.reading(done), name, target_root)
        done[name] = stored
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {layer}")
        if spark.catalog.tableExists(f"{layer}.{name}"):
            spark.sql(f"ALTER TABLE {layer}.{name} SET LOCATION '{place}'")
            spark.catalog.refreshTable(f"{layer}.{name}")
        else:
            spark.catalog.createTable(f"{layer}.{name}", path=place, source="parquet", schema=stored.schema)
    counts = T.count_rows({f"{PUBLISHED_TABLES[n][0]}.{n}": spark.table(f"{PUBLISHED_TABLES[n][0]}.{n}") for n in names})
    part = F.split("table_name", "[.]")
    return counts.select(part[0].alias("schema_name"), part[1].alias("table_name"), "row_count")
