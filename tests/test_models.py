"""The churn classifier and the customer segments."""

from __future__ import annotations

from pyspark.sql import functions as F

from churnframe.plans import modeling
from churnframe.plans.warehouse import Warehouse
from compare import data_dir


def test_classifier_scores_holdout_with_good_auc(spark):
    wh = Warehouse.from_exports(spark, data_dir("sf0.01"))
    scores = modeling.churn_classifier(wh.customer_features, wh.churn_labels_clean)
    rows = scores.collect()
    ids = [r["customer_id"] for r in rows]
    assert ids and all(i % 5 == 0 for i in ids) and len(ids) == len(set(ids))
    assert all(0.0 <= r["churn_score"] <= 1.0 for r in rows)
    expected_ids = {
        r[0] for r in wh.customer_features.where("customer_id IS NOT NULL AND customer_id % 5 = 0").select("customer_id").distinct().collect()
    }
    assert set(ids) == expected_ids
    auc = modeling.roc_auc(scores, modeling.supplied_labels(wh.churn_labels_clean))
    assert auc >= 0.75
    again = modeling.churn_classifier(wh.customer_features, wh.churn_labels_clean).collect()
    assert [tuple(r) for r in again] == [tuple(r) for r in rows]


def test_scores_do_not_depend_on_partitioning(spark):
    """More training rows than the trees use to find split points, dealt out in two ways."""
    n = 14_000
    features = spark.range(n).select(
        F.col("id").cast("int").alias("customer_id"),
        *[F.pmod(F.xxhash64("id", F.lit(c)), F.lit(97)).cast("int").alias(c) for c in modeling.MODEL_FEATURES],
    )
    labels = features.select("customer_id", (F.col(modeling.MODEL_FEATURES[0]) + F.col(modeling.MODEL_FEATURES[1]) > 96).cast("int").alias("churn_flag"))
    runs = [modeling.churn_classifier(features.repartition(k), labels, max_iter=3).collect() for k in (3, 11)]
    assert runs[0] == runs[1] and len(runs[0]) == n // 5


def test_labels_keep_only_agreeing_flags(spark):
    # Supplied flags made up for the test: customer 2 disagrees with itself, 3 has no flag.
    staged = spark.createDataFrame(
        [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (None, 1), (4, 0)], "customer_id int, churn_flag int"
    )
    got = sorted(tuple(r) for r in modeling.supplied_labels(staged).collect())
    assert got == [(1, 1.0), (4, 0.0)]


def test_segments_cover_every_customer(spark):
    wh = Warehouse.from_exports(spark, data_dir("sf0.001"))
    seg = modeling.customer_segments(wh.customer_features, k=4).collect()
    customers = wh.customer_features.where("customer_id IS NOT NULL").select("customer_id").distinct().count()
    assert sum(r["customers"] for r in seg) == customers
    assert len(seg) == 4
