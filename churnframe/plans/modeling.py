"""Models over the customer features: a churn classifier, time to churn and behavioural segments.

All use Spark ML estimators, so training and scoring run on the executors;
only model coefficients and cluster centres live on the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import AFTSurvivalRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The numeric feature columns a model may use (never churned, churn_date or analysis_date).
MODEL_FEATURES = (
    "tenure_days",
    "has_active_subscription",
    "subscription_count",
    "avg_monthly_fee",
    "total_payments_amount",
    "payment_count",
    "late_payment_rate",
    "usage_days_count",
    "total_minutes_used",
    "avg_minutes_per_active_day",
    "mobile_user_share",
)


def one_row_per_customer(features: DataFrame) -> DataFrame:
    """One deterministic feature row per non-NULL customer id (the smallest row), as doubles.

    A struct minimum is an ordinary aggregate, combined map-side, so a
    repeated id never gathers into one task.
    """
    picked = (
        features.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min(F.struct(*[F.col(c) for c in MODEL_FEATURES])).alias("_f"))
    )
    return picked.select("customer_id", *[F.col(f"_f.{c}").cast("double").alias(c) for c in MODEL_FEATURES])


def supplied_labels(churn_labels_clean: DataFrame) -> DataFrame:
    """The supplied flag of every customer id whose non-NULL flags all agree."""
    flags = churn_labels_clean.where(F.col("customer_id").isNotNull() & F.col("churn_flag").isNotNull())
    return (
        flags.groupBy("customer_id")
        .agg(F.min("churn_flag").alias("_lo"), F.max("churn_flag").alias("_hi"))
        .where(F.col("_lo") == F.col("_hi"))
        .select("customer_id", F.col("_lo").cast("double").alias("label"))
    )


def is_holdout(customer_id: F.Column, modulus: int = 5) -> F.Column:
    return (customer_id % modulus) == 0


def churn_classifier(
    features: DataFrame,
    churn_labels_clean: DataFrame,
    holdout_modulus: int = 5,
    seed: int = 7,
    max_iter: int = 20,
    max_depth: int = 4,
    partitions: int = 64,
) -> DataFrame:
    """Train gradient-boosted trees on labelled, non-holdout customers and score every holdout customer.

    Holdout customers are those whose id is divisible by ``holdout_modulus``.
    Returns ``customer_id, churn_score`` (probability of churn).  Training is
    seeded and its rows lie in a fixed order over ``partitions`` partitions, so
    the same inputs give the same scores.  The per-customer rows
    are checkpointed first: the trees make many passes, and none of them
    should replay the whole feature lineage.
    """
    rows = one_row_per_customer(features).checkpoint()
    labels = supplied_labels(churn_labels_clean)
    train = rows.where(~is_holdout(F.col("customer_id"), holdout_modulus)).join(labels, "customer_id")
    # The trees sample split points by partition and row order, so both are fixed.
    train = train.repartition(partitions, "customer_id").sortWithinPartitions("customer_id").checkpoint()
    assembler = VectorAssembler(inputCols=list(MODEL_FEATURES), outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=max_iter, maxDepth=max_depth, seed=seed)
    model = Pipeline(stages=[assembler, gbt]).fit(train)
    holdout = rows.where(is_holdout(F.col("customer_id"), holdout_modulus))
    scored = model.transform(holdout)
    return scored.select("customer_id", vector_to_array("probability")[1].alias("churn_score")).orderBy("customer_id")


def roc_auc(scores: DataFrame, labels: DataFrame) -> float:
    """Area under the ROC curve of ``churn_score`` against ``label``, from Spark's distributed evaluator."""
    joined = scores.join(labels, "customer_id")
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="churn_score", labelCol="label", metricName="areaUnderROC")
    return evaluator.evaluate(joined)


TIME_LABELS = ("country_clean", "marketing_channel_clean", "plan_type_clean", "is_student_clean")
TIME_MEASURES = ("avg_monthly_fee", "late_payment_rate", "avg_minutes_per_active_day", "mobile_user_share")


def churn_durations(dim: DataFrame, features: DataFrame) -> DataFrame:
    """Per customer: how long it has stayed, whether that ended in churn, and what may tell why.

    ``duration`` is in days, up to churn or to the analysis date; null where a date is missing.  Of a repeated
    customer the smallest row counts.
    """
    people = dim.where("customer_id is not null").groupBy("customer_id").agg(
        F.min(F.struct("signup_date_clean", "age_clean", *TIME_LABELS, "churned", "churn_date")).alias("d")
    )
    measures = features.where("customer_id is not null").groupBy("customer_id").agg(F.min(F.struct("analysis_date", *TIME_MEASURES)).alias("f"))
    until = F.when(F.col("churned") == 1, F.col("churn_date")).otherwise(F.col("analysis_date"))
    age = F.when(F.col("age_clean").between(1, 120), F.col("age_clean"))
    return people.join(measures, "customer_id").select("customer_id", "d.*", "f.*").select(
        "customer_id",
        F.date_diff(until, "signup_date_clean").cast("double").alias("duration"),
        F.col("churned").cast("double").alias("churned"),
        F.coalesce(age, F.lit(0)).cast("double").alias("age"),
        age.isNull().cast("double").alias("age_unknown"),
        *TIME_LABELS,
        # Fees and minutes span orders of magnitude.
        *[F.log1p(F.col(c).cast("double")).alias(c) for c in TIME_MEASURES],
    )


def churn_time_model(dim: DataFrame, features: DataFrame, holdout_modulus: int = 5, partitions: int = 64) -> DataFrame:
    """How many days every held-out customer is expected to stay.

    An accelerated failure time model learns from churned customers and, as lower bounds,
    from those still there.  It sees the attributes and rates of a customer but no totals, which only grow
    with time.  Predictions are rounded, so the same input gives the same ones.
    """
    rows = churn_durations(dim, features).repartition(partitions, "customer_id").sortWithinPartitions("customer_id").checkpoint()
    numbers = [f"{c}_number" for c in TIME_LABELS]
    kinds = [f"{c}_kind" for c in TIME_LABELS]
    stages = [
        StringIndexer(inputCols=list(TIME_LABELS), outputCols=numbers, stringOrderType="alphabetAsc", handleInvalid="keep"),
        OneHotEncoder(inputCols=numbers, outputCols=kinds, handleInvalid="keep"),
        VectorAssembler(inputCols=["age", "age_unknown", *TIME_MEASURES, *kinds], outputCol="features"),
        AFTSurvivalRegression(labelCol="duration", censorCol="churned", featuresCol="features", maxIter=50),
    ]
    held_out = is_holdout(F.col("customer_id"), holdout_modulus)
    model = Pipeline(stages=stages).fit(rows.where(~held_out & (F.col("duration") >= 1)))
    # The model wants a duration above 0 in every row, also where it only predicts.
    unseen = rows.where(held_out).withColumn("duration", F.lit(1.0))
    # Sums that are added in another order differ in far smaller places than a hundredth of a day.
    days = F.greatest(F.round("prediction", 2), F.lit(0.01))
    return model.transform(unseen).select("customer_id", days.alias("predicted_days"))


def customer_segments(features: DataFrame, k: int = 4, seed: int = 11, max_iter: int = 30) -> DataFrame:
    """Cluster customers with k-means on standardized features.

    Returns one row per segment: ``segment, customers`` and the mean of every
    feature in original units.  The rows are checkpointed before the
    iterations, which each pass over them.
    """
    rows = one_row_per_customer(features).checkpoint()
    assembler = VectorAssembler(inputCols=list(MODEL_FEATURES), outputCol="_raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="segment")
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(rows)
    assigned = model.transform(rows)
    return (
        assigned.groupBy("segment")
        .agg(F.count(F.lit(1)).alias("customers"), *[F.avg(c).alias(f"mean_{c}") for c in MODEL_FEATURES])
        .orderBy("segment")
    )
