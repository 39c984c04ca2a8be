"""Reading the five raw exports.

Every business column is text exactly as exported.  Columns are bound by
name, never by position, and nothing is inferred, trimmed or re-cased on read.
The two event exports also carry ``loaded_at``, the time their batch landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Business columns of each export, in their documented order.
RAW_COLUMNS = {
    "raw_customers": [
        "customer_id", "signup_date", "age", "country", "marketing_channel", "plan_type", "is_student",
    ],
    "raw_subscriptions": [
        "subscription_id", "customer_id", "start_date", "end_date", "status",
        "cancellation_reason", "renewal_count", "monthly_fee",
    ],
    "raw_payments": [
        "customer_id", "payment_date", "amount", "currency", "payment_method", "late_payment_flag",
    ],
    "raw_usage": [
        "customer_id", "usage_date", "logins", "minutes_used", "core_features_used", "is_mobile_user",
    ],
    "raw_churn_labels": ["customer_id", "churn_date", "churn_flag"],
}

# Exports that arrive in load batches and carry their landing time.
EVENT_EXPORTS = ("raw_payments", "raw_usage")
LOAD_TIME = "loaded_at"

RAW_TABLES = tuple(RAW_COLUMNS)


def raw_schema(table: str) -> T.StructType:
    """All-text schema of an export, plus ``loaded_at`` for event exports."""
    fields = [T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS[table]]
    if table in EVENT_EXPORTS:
        fields.append(T.StructField(LOAD_TIME, T.TimestampNTZType(), True))
    return T.StructType(fields)


def bind_raw(df: DataFrame, table: str) -> DataFrame:
    """Select an export's columns by name, as text (and ``loaded_at`` as a timestamp)."""
    cols = [F.col(c).cast("string").alias(c) for c in RAW_COLUMNS[table]]
    if table in EVENT_EXPORTS:
        cols.append(F.col(LOAD_TIME).cast("timestamp_ntz").alias(LOAD_TIME))
    return df.select(*cols)


def read_raw(
    spark: SparkSession,
    path: str,
    table: str,
    fmt: str = "parquet",
    multi_line: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Read one export file or folder.

    ``fmt`` is ``parquet`` or ``csv``.  CSV is read by header with every column
    as text (no inference) and ``""`` unescaped; ``multi_line`` is opt-in
    because it stops Spark from splitting a file across tasks.  With
    ``partitions`` the rows are dealt evenly over so many tasks, which helps
    where one unsplittable file (a gzip CSV) is large.
    """
    if fmt == "parquet":
        df = spark.read.parquet(path)
    elif fmt == "csv":
        df = (
            spark.read.option("header", True)
            .option("inferSchema", False)
            .option("escape", '"')
            .option("multiLine", multi_line)
            .csv(path)
        )
    else:
        raise ValueError(f"unsupported raw format {fmt!r}")
    bound = bind_raw(df, table)
    return bound.repartition(partitions) if partitions else bound


def export_path(raw_dir: str, table: str, fmt: str = "parquet") -> str:
    return f"{raw_dir.rstrip('/')}/{table}.{fmt}"


def read_exports(spark: SparkSession, raw_dir: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """All five exports found in ``raw_dir`` as ``{table_name: DataFrame}``."""
    return {t: read_raw(spark, export_path(raw_dir, t, fmt), t, fmt) for t in RAW_TABLES}
