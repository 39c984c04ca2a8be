"""Boosted trees and the quality scores built on them."""

from __future__ import annotations

import os

import numpy as np

from churnframe.llm import jobs, quality
from churnframe.llm.boosting import train


def test_trees_learn_an_interaction():
    rows = np.random.default_rng(1).random((4000, 4))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 2] > 0.3)).astype(float)
    scores = train(rows[:3000], labels[:3000]).score(rows[3000:])
    assert ((scores > 0.5) == labels[3000:]).mean() > 0.97


def test_flat_arrays_equal_a_plain_walk():
    rows = np.random.default_rng(2).random((500, 3))
    model = train(rows, (rows.sum(axis=1) > 1.5).astype(float), trees=5, depth=3)
    for row, score in zip(rows[:50], model.score(rows[:50])):
        total = model.start
        for f, c, leaf in zip(model.feature, model.cut, model.leaf):
            k = 0
            while k < len(f):
                k = 2 * k + (2 if row[f[k]] > c[k] else 1)
            total += leaf[k - len(f)]
        assert abs(score - 1 / (1 + np.exp(-total))) < 1e-12


def test_degenerate_labels():
    assert train(np.zeros((0, 3)), np.zeros(0)).score(np.zeros((2, 3))).tolist() == [0.5, 0.5]
    assert train(np.ones((9, 3)), np.ones(9)).score(np.ones((1, 3)))[0] > 0.9
    assert train(np.ones((9, 3)), np.ones(9)).score(np.ones((0, 3))).tolist() == []


def test_odd_texts(frame):
    docs = frame([(1, None), (None, ""), (1, " \n "), (2, "é" * 9000), (2, "é" * 9000)])
    model = quality.fit_quality(frame([], "text string, label int"))
    assert [r["score"] for r in quality.score_quality(docs, model).collect()] == [0.5] * 5
    learned = quality.fit_quality(frame([("a b", 1), (None, 0), ("c", None), ("d", 7)], "text string, label int"))
    assert quality.score_quality(docs, learned).where("score between 0 and 1").count() == 5
    assert quality.keep_quality(docs, model, 0.5).count() == 5
    assert quality.keep_quality(frame([]), model, 0.5).columns == ["doc_id", "text"]


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    got = jobs.quality_scores(spark, folder).where("held_out").join(labels, "doc_id").select("score", "quality").toPandas()
    good, bad = got[got.quality == 1].score.to_numpy(), got[got.quality == 0].score.to_numpy()
    ranked = (good[:, None] > bad).mean() + (good[:, None] == bad).mean() / 2
    print("ranking", ranked, "kept good", (good >= 0.3).mean(), "kept bad", (bad >= 0.3).mean())
    assert ranked > 0.9 and (good >= 0.3).mean() > 0.97
