"""Aggregates over the matched pairs of an inner join, without producing the pairs.

An id on ``k`` rows of each side makes ``k * k`` join pairs; one hot id would
turn a report into a quadratic join.  Sums and counts over pairs factor per
key: with ``l`` left rows and ``r`` right rows for a key, the pair count is
``l * r``, a left measure sums to ``sum_left * r`` and a right measure to
``sum_right * l``.  So each side is pre-aggregated per key (partial
aggregation combines hot keys map-side), the two small per-key tables are
joined one-to-one, and the group totals are sums of products.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def pair_totals(
    left: DataFrame,
    right: DataFrame,
    key: str,
    group_by: Sequence[str],
    left_measures: Mapping[str, Column] | None = None,
    right_measures: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Per group (columns of ``left``): ``pairs`` and, for every measure ``m``,
    ``m`` (its sum over pairs) and ``m__n`` (its non-NULL count over pairs).

    NULL keys never match, as in an inner join.
    """
    left_measures = dict(left_measures or {})
    right_measures = dict(right_measures or {})
    l_aggs = [F.count(F.lit(1)).alias("_l_rows")]
    for name, expr in left_measures.items():
        l_aggs += [F.sum(expr).alias(f"_l_{name}"), F.count(expr).alias(f"_l_{name}__n")]
    r_aggs = [F.count(F.lit(1)).alias("_r_rows")]
    for name, expr in right_measures.items():
        r_aggs += [F.sum(expr).alias(f"_r_{name}"), F.count(expr).alias(f"_r_{name}__n")]
    l_pre = left.where(F.col(key).isNotNull()).groupBy(key, *group_by).agg(*l_aggs)
    r_pre = right.where(F.col(key).isNotNull()).groupBy(key).agg(*r_aggs)
    joined = l_pre.join(r_pre, key)

    def times(total: str, rows: str) -> Column:
        # A decimal product keeps all twelve places only if its factors are this narrow.
        if isinstance(joined.schema[total].dataType, DecimalType):
            return F.col(total).cast("decimal(25,12)") * F.col(rows).cast("decimal(12,0)")
        return F.col(total) * F.col(rows)

    outs = [F.sum(F.col("_l_rows") * F.col("_r_rows")).alias("pairs")]
    for name in left_measures:
        outs += [
            F.sum(times(f"_l_{name}", "_r_rows")).alias(name),
            F.sum(F.col(f"_l_{name}__n") * F.col("_r_rows")).alias(f"{name}__n"),
        ]
    for name in right_measures:
        outs += [
            F.sum(times(f"_r_{name}", "_l_rows")).alias(name),
            F.sum(F.col(f"_r_{name}__n") * F.col("_l_rows")).alias(f"{name}__n"),
        ]
    return joined.groupBy(*group_by).agg(*outs)
