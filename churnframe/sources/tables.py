"""Stored tables: where builds, loads and streams write, and how readers find committed output.

Writers never delete or overwrite earlier output.  Each attempt writes into a
fresh folder and then records a small commit entry; readers only follow
commit entries.  A stopped run therefore leaves at most an orphaned folder
that nothing reads, and a rerun simply commits a new attempt.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from churnframe.session import checkpoint_root


# Layout version of stored outputs; a new layout starts new folders instead of reading old ones.
STORE_LAYOUT = "v2"


def store_root(spark: SparkSession, source: str, purpose: str = "warehouse") -> str:
    """A stable folder under the checkpoint root for outputs derived from ``source``.

    Reruns over the same source land in the same place, so their commit logs,
    ledgers and stream checkpoints are found again.
    """
    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/churnframe/{STORE_LAYOUT}/{purpose}/{digest}"


def new_attempt_id() -> str:
    """Sortable, unique id for one write attempt."""
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` into a fresh folder (the folder must not exist yet)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(df: DataFrame, path: str, key: list[str] | None = None, require_key: bool = False) -> DataFrame:
    """Write ``df`` into the fresh folder ``path`` and return the stored table.

    Later steps read the stored rows instead of recomputing the lineage.  With
    ``key`` and ``require_key``, a NULL or repeated key raises after the write;
    the folder is then left unpublished, since readers only follow commits.
    """
    write_parquet(df, path)
    stored = df.sparkSession.read.parquet(path)
    if key and require_key:
        from churnframe.operators.quality import require_primary_key

        require_primary_key(stored, key)
    return stored


def append_commit(spark: SparkSession, log_dir: str, rows: list[dict], schema: str) -> None:
    """Append commit entries to a small log table (append only)."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(log_dir)


def read_commits(spark: SparkSession, log_dir: str, schema: str) -> DataFrame:
    """The commit log, or an empty frame when nothing was committed yet."""
    return read_or_empty(spark, log_dir, schema)


def read_or_empty(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Parquet at ``path``, or an empty frame of ``schema`` when the path does not exist yet."""
    try:
        reader = spark.read.schema(schema) if schema else spark.read
        df = reader.parquet(path)
        df.schema  # resolves the path now, so a missing one is noticed here
        return df
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc).lower():
            raise
        if schema is None:
            raise
        return spark.createDataFrame([], schema)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table exists at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as exc:
        text = str(exc)
        if "PATH_NOT_FOUND" in text or "does not exist" in text.lower():
            return False
        raise


def count_rows(tables: dict[str, DataFrame], name_col: str = "table_name") -> DataFrame:
    """``(name, row_count)`` for several tables as one DataFrame (one job)."""
    from functools import reduce

    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias(name_col), "row_count") for n, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)
