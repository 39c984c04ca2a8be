"""The corpus jobs by name: each reads its tables from a folder and returns its whole result."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnframe.llm import lines, main_text, mixing, quality, repeats, secrets, tokens, urls
from churnframe.llm.boosting import Trees
from churnframe.llm.decontaminate import find_leaks
from churnframe.llm.near_duplicates import near_duplicate_components
from churnframe.llm.neighbours import nearest_neighbours
from churnframe.llm.tables import bounded_sample, read_table
from churnframe.sources.tables import store_root

MIN_QUALITY = 0.3
# Shares of the tokens by language.  Toxic texts have no share and are left out.
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}
# Verdicts on hosts and paths; the longest fitting rule wins.
URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, how many recur in ten or more documents, and a digest of the rest."""
    out = lines.drop_repeated_lines(read_table(spark, folder, "documents"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many of its bytes recur from earlier passages of 100 bytes, and a digest of the rest."""
    out = repeats.remove_repeats(read_table(spark, folder, "documents"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the size of its shingle set and the smallest document it is linked with."""
    return near_duplicate_components(read_table(spark, folder, "documents"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its secrets by kind, with a digest of the places of the three basic kinds."""
    out = secrets.scan_secrets(read_table(spark, folder, "documents").select("doc_id", "text"), store_root(spark, folder, "secret-ledger"))
    basic = ("assign", "access", "hex")

    def places(found):
        return F.array_join(F.transform(found, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    def number(kind):
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return out.select(
        "doc_id",
        *map(number, basic),
        F.sha2(places(F.filter("findings", lambda f: f["kind"].isin(*basic))).cast("binary"), 256).alias("base_sha256"),
        places(F.col("findings")).alias("spans"),
    )


def quality_model(spark: SparkSession, folder: str, max_labels: int = 20_000) -> Trees:
    """Quality learned from a sample of four fifths of the labelled documents."""
    labels = read_table(spark, folder, "labels").where(~quality.held_out(F.col("doc_id")) & F.expr("quality in (0, 1)"))
    sample = bounded_sample(labels.select("doc_id", F.col("quality").alias("label")), "doc_id", max_labels)
    return quality.fit_quality(read_table(spark, folder, "documents").join(F.broadcast(sample), "doc_id").select("text", "label"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the probability that its text is of good quality, learned from four fifths of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = quality.score_quality(docs, quality_model(spark, folder))
    good = (F.col("score") >= MIN_QUALITY).cast("int")
    return scored.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), "score", good.alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document and benchmark item that leaked into it, with the score and place of the alignment."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_leaks(docs, read_table(spark, folder, "benchmark"))
    leak = found.select("doc_id", F.inline("leaks"))
    return leak.select("doc_id", F.col("item").alias("item_id"), "score", "first_word", "last_word")


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows for every twentieth embedding, by inner product."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: host, path, the rule that fits its address and whether to block it."""
    return urls.filter_urls(read_table(spark, folder, "pages"), URL_RULES)


def domain_model(spark: SparkSession, folder: str, max_labels: int = 8000) -> mixing.DomainModel:
    """Domains learned from a sample of the labelled documents: toxic texts, and the others by language."""
    labels = bounded_sample(read_table(spark, folder, "labels").where("toxic in (0, 1)").select("doc_id", "toxic"), "doc_id", max_labels)
    labelled = read_table(spark, folder, "documents").join(F.broadcast(labels), "doc_id")
    return mixing.fit_domains(labelled.select("text", F.when(F.col("toxic") == 1, F.lit("toxic")).otherwise(F.col("lang")).alias("domain")))


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its likeliest domain and how often to use it so that the languages meet their target weights."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    mix = mixing.fit_mix(docs, domain_model(spark, folder), LANGUAGE_WEIGHTS)
    return mixing.apply_mix(docs, mix).drop("text")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per web page: its main text, without menus, adverts, comments and the like."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    texts = main_text.extract_main_text(pages, main_text.fit_labeller(pages))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def token_ids(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Per document: how many tokens its text has, and digests of their ids and of the text decoded from them.

    ``tokenizer_file`` defaults to the lower-casing word tokenizer in the folder that TOKENIZER_DIR names.
    """
    file = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return tokens.encode_texts(docs, file, decoded_col="decoded").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
