"""A dense, ordered surrogate key computed without a single-partition sort.

``ROW_NUMBER() OVER (ORDER BY ...)`` with no partition moves the whole table
into one task.  Instead the rows are range-partitioned on the full sort key
(so even a customer holding a third of all rows is split across many
partitions by its other sort columns), sorted inside each partition and tagged
with ``monotonically_increasing_id``, whose upper bits are the partition index
and lower 33 bits the position inside the partition.  Where the ranges begin
depends on a sample, which another run of the same plan may draw differently.  So the
tagged rows are written once, and both the row counts per partition and the positions are
read from that table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnframe.session import checkpoint_root
from churnframe.sources.tables import materialize, new_attempt_id

_POSITION_BITS = 33
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def add_dense_key(
    df: DataFrame,
    order_by: Sequence[Column],
    name: str,
    num_partitions: int | None = None,
    key_type: str = "int",
) -> DataFrame:
    """Add ``name`` numbering the rows 1..N in ``order_by`` order, without gaps.

    Rows equal in every sort column take consecutive numbers in any order.
    ``num_partitions`` defaults to ``spark.sql.shuffle.partitions``; size it so
    one range partition fits an executor.  Use ``key_type="bigint"`` beyond
    2**31 rows.  Writes the rows below the checkpoint folder when called.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tag = free_column(df, "_row_tag")
    ranged = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by).withColumn(tag, F.monotonically_increasing_id())
    tagged = materialize(ranged, f"{checkpoint_root(spark)}/churnframe/keys/{new_attempt_id()}")
    part = F.shiftright(F.col(tag), _POSITION_BITS)
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    key = (F.col("_offset") + F.col(tag).bitwiseAND(F.lit(_POSITION_MASK)) + F.lit(1)).cast(key_type)
    return tagged.join(F.broadcast(offsets), part == F.col("_part")).select(key.alias(name), *[tagged[c] for c in df.columns])


def deal_out(df: DataFrame, *keys: str) -> DataFrame:
    """Spread the rows by ``keys`` over about ``spark.sql.shuffle.partitions`` tasks before they are counted.

    Where hardly any key repeats, counting first in the tasks that read the table saves nothing and holds
    all of their keys in memory, however large the files are.
    """
    # With exactly as many tasks as other shuffles have, Spark leaves this one out for a table that is already
    # spread by the same keys, and counts in the few large parts of that table.
    return df.repartition(max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) - 1), *keys)


def free_column(df: DataFrame, base: str) -> str:
    """A column name like ``base`` that ``df`` does not use."""
    while base.lower() in {c.lower() for c in df.columns}:
        base = f"_{base}"
    return base
