"""Connected components of a link table, by alternating star contractions.

Each round points every node's larger neighbours, and then the node itself, at the
smallest node it knows.  Groups of any size and shape shrink to stars around their
smallest node after a few rounds; every step is a map-side minimum and a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnframe.llm.tables import stored


def _star(links: DataFrame, large: bool) -> DataFrame:
    """One contraction; ``links`` has (a, b) with a > b."""
    if large:
        seen = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        seen = links
    least = seen.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    near = seen.join(least, "a")
    if large:
        moved = near.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = near.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (two long columns), the smallest node naming the component.

    Links from a node to itself and links with a null end are ignored.
    """
    a, b = links.columns
    now = stored(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(F.col(a).isNotNull() & F.col(b).isNotNull() & F.expr("a > b")).distinct(), "links")

    def state(df):
        return df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    was, new = None, state(now)
    while new != was and new[0]:
        now = stored(_star(_star(now, large=True), large=False), "links")
        was, new = new, state(now)
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
