"""The corpus pipeline over the small sample."""

from __future__ import annotations

import os

import corpus_pipeline
from churnframe.llm.near_duplicates import keep_one_of_each
from churnframe.llm.tables import read_table


def test_every_stage_takes_effect(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    start = docs = read_table(spark, folder, "documents")
    counts, chars = [docs.count()], [docs.selectExpr("sum(length(text))").first()[0]]
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "test")
        if stage is not corpus_pipeline.mix_to_weights:
            assert docs.schema == start.schema, name
        counts.append(docs.count())
        chars.append(docs.selectExpr("sum(length(text))").first()[0])
    print(counts, chars)
    assert counts[1] < counts[0] and counts[2] == counts[1] and counts[3] < counts[2] and counts[4] < counts[3] and counts[5] < counts[4]
    assert chars[2] < chars[1]
    assert docs.where("n_chars != length(text)").count() == 0
    labels = read_table(spark, folder, "labels")
    good = labels.where("quality = 1 and toxic = 0").join(start, "doc_id").count()
    kept = labels.where("quality = 1 and toxic = 0").join(docs, "doc_id").count()
    assert kept > 0.8 * good  # the others are copies or hold benchmark passages


def test_one_of_each_group(frame):
    rows = [(3, "a b", 1), (2, "a b", 2), (2, "c", 3), (None, "a b", 4), (None, "a b", 5), (7, None, 6), (2, "c", 7), (7, None, 8)]
    got = keep_one_of_each(frame(rows, "doc_id long, text string, _nth int")).collect()
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in got) == [(0, "a b"), (0, "a b"), (2, "a b"), (2, "c"), (7, "")]
    assert {2, 4, 5} <= {r["_nth"] for r in got}


def test_run_returns_the_last_stage(spark):
    out = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert {"doc_id", "text", "rate", "copies"} <= set(out.columns) and out.count() > 0


def test_common_lines_leave_other_columns_alone(spark, frame):
    docs = frame([(k, "the same line\nown line %d" % k, 0, 777, "x") for k in range(12)], "doc_id long, text string, n_chars long, n_lines int, N_Dropped string")
    kept = corpus_pipeline.drop_common_lines(spark, docs, "")
    assert kept.dtypes == docs.dtypes
    assert {tuple(r)[1:] for r in kept.collect()} == {(f"own line {k}", len(f"own line {k}"), 777, "x") for k in range(12)}


def test_stages_on_empty_tables(spark, frame, tmp_path):
    """Without labels and benchmark every document passes; without documents nothing comes out."""
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    frame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    frame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    words = "a plain text about some thing number"
    full = frame([(k, f"{words} {k} {k * 7} {k * 13} {k * 29} {k * 31} {k * 37}", "en", "s", 1) for k in range(5)], schema)
    for docs in (full, full.limit(0)):
        count = docs.count()
        folder = f"{tmp_path}/{count}"
        docs.write.parquet(f"{folder}/documents.parquet")
        for table in ("labels", "benchmark"):
            spark.read.parquet(f"{tmp_path}/{table}.parquet").write.parquet(f"{folder}/{table}.parquet")
        assert corpus_pipeline.run(spark, folder).count() == count
