"""Reading the corpus tables and cutting lineage with tables in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnframe.session import checkpoint_root

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` below ``folder``, a single file or a folder of part files."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the cluster's shared checkpoint folder and return the written table.

    The returned frame no longer depends on the tasks that made it, so a lost
    executor costs a reread and not a recomputation.  Every call writes a
    fresh folder.  Shuffle files are given up as soon as the table stands,
    since nothing reads them again.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/churnframe/corpus/{purpose}-{uuid.uuid4().hex}"
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP) if before is None else spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def bounded_sample(table: DataFrame, key: str, max_rows: int) -> DataFrame:
    """A repeatable random sample of ``max_rows`` rows at most: those whose ``key`` has the smallest hashes.

    Only the share of the hash range that holds about so many rows is looked at, so no
    task sends many more rows than are wanted.
    """
    spread = F.pmod(F.xxhash64(key), F.lit(1_000_000))
    share = 1.1 * max_rows / max(1, table.count())
    return table.where(spread < 1_000_000 * share).orderBy(spread, key).limit(max_rows)


def free_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` does not use yet, whatever the letter case."""
    taken = {c.lower() for c in df.columns}
    name = base
    while name.lower() in taken:
        name = f"_{name}"
    return name


def text_bytes(batch, name: str) -> list[bytes]:
    """The texts of an Arrow column as UTF-8 bytes; null is empty."""
    return [x or b"" for x in batch.column(name).cast("binary").to_pylist()]
