"""From raw documents to a training mix, in five stages.

Each stage takes the documents that the one before kept and returns those to go on with.
``run`` writes every stage's result as a table in the shared folder and reads it back, so
a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnframe.llm import decontaminate, jobs, lines, mixing, near_duplicates, quality
from churnframe.llm.tables import free_name, read_table, stored


def reject_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    return quality.keep_quality(docs, jobs.quality_model(spark, sf_dir), jobs.MIN_QUALITY)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that recur in ten or more of them; ``n_chars`` follows the text."""
    # Columns that happen to be named like the operator's own counts step aside meanwhile.
    aside = {c: free_name(docs, f"own_{c}") for c in docs.columns if c.lower() in ("n_lines", "n_dropped")}
    kept = lines.drop_repeated_lines(docs.withColumnsRenamed(aside)).drop("n_lines", "n_dropped")
    counted = kept.withColumnsRenamed({new: old for old, new in aside.items()})
    return counted.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontaminate.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document with its ``rate`` and ``copies`` in the mix; toxic ones go, and no other is thinned out."""
    mix = mixing.fit_mix(docs, jobs.domain_model(spark, sf_dir), jobs.LANGUAGE_WEIGHTS, floor=1.0, left_out={"toxic"})
    return mixing.apply_mix(docs, mix).where("copies > 0")


STAGES = [
    ("quality classifier", reject_poor_quality),
    ("line dedup", drop_common_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing to target weights", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
