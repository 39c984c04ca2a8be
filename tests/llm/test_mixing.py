"""Domain membership and rates that meet target weights."""

from __future__ import annotations

import os
import random

import numpy as np

import corpus_pipeline
from churnframe.llm import jobs, mixing


def made_up_domains(n=400):
    """Texts of three domains; those of the last insult the reader."""
    rng = random.Random(2)
    common, rows = [f"c{k}" for k in range(300)], []
    for k in range(n):
        domain = "abt"[0 if k % 10 < 7 else 1 if k % 10 < 9 else 2]
        text = [rng.choice(common) for _ in range(rng.randint(5, 80))] + [f"{domain}{rng.randint(0, 5)}" for _ in range(4)]
        rng.shuffle(text)
        rows.append((k, " ".join(text), domain))
    return rows


def test_rates_meet_the_weights(frame):
    rows = made_up_domains()
    docs = frame(rows, "doc_id long, text string, domain string")
    model = mixing.fit_domains(docs)
    out = mixing.apply_mix(docs, mixing.fit_mix(docs, model, {"a": 0.5, "b": 0.5})).toPandas()
    assert (out.sort_values("doc_id").domain.to_numpy() == np.array([r[2] for r in rows])).mean() > 0.98
    tokens = (out.rate * out.n_words).groupby(out.domain).sum()
    assert tokens["t"] == 0 and abs(tokens["a"] / tokens["b"] - 1) < 0.05
    assert (out.rate >= 0).all() and set(out.copies - np.floor(out.rate)) <= {0, 1}
    kept = mixing.apply_mix(docs, mixing.fit_mix(docs, model, {"a": 0.2, "b": 0.8}, floor=1.0)).toPandas()
    assert (kept[kept.domain != "t"].copies >= 1).all()


def test_only_toxic_documents_leave_the_pipeline(spark, frame, tmp_path):
    """Documents in a language without a target weight stay as they are."""
    rows = [(k, text, {"a": "en", "b": "it", "t": "en"}[d], int(d == "t")) for k, text, d in made_up_domains()]
    table = frame(rows, "doc_id long, text string, lang string, toxic int")
    docs = table.drop("toxic")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    table.select("doc_id", "toxic").write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.mix_to_weights(spark, docs, str(tmp_path)).toPandas()
    clean = [k for k, _, _, toxic in rows if not toxic]
    assert len(set(clean) - set(kept.doc_id)) < 0.02 * len(clean) and len(set(kept.doc_id) - set(clean)) < 5
    assert (kept[kept.domain == "it"].rate == 1).all() and (kept.domain == "it").any()


def test_odd_tables(frame):
    model = mixing.fit_domains(frame([("x y", "a"), (None, "b"), ("z", None)], "text string, domain string"))
    docs = frame([(1, None, 3), (None, "", 4), (2, "q", 5), (2, "q", 5)], "doc_id long, text string, rate int")
    out = mixing.apply_mix(docs, mixing.fit_mix(docs, model, {"a": 1, "b": 1}))
    assert out.columns == ["doc_id", "text", "domain", "n_words", "rate", "copies"] and out.count() == 4
    none = frame([])
    assert mixing.apply_mix(none, mixing.fit_mix(none, model, {"a": 1})).collect() == []
    # Without labels, or without a weight for any of them, there is no target and all documents keep rate 1.
    unlabelled = mixing.fit_domains(none.selectExpr("text", "text as domain"))
    for known in (unlabelled, model):
        rates = mixing.apply_mix(docs, mixing.fit_mix(docs, known, {"q": 1.0})).collect()
        assert len(rates) == 4 and all((r["rate"], r["copies"]) == (1, 1) for r in rates)
    assert {r["rate"] for r in mixing.apply_mix(docs, mixing.fit_mix(docs, model, {"q": 1.0}, left_out={"a", "b"})).collect()} == {0}


def test_toxic_sample_documents_are_left_out(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    out = jobs.mixing_rates(spark, folder)
    got = out.join(labels, "doc_id").toPandas()
    clean, toxic = got[(got.toxic == 0) & (got.quality == 1)], got[(got.toxic == 1) & (got.quality == 1)]
    print("toxic out", (toxic.rate == 0).mean(), "clean out", (clean.rate == 0).mean(), clean.rate.describe())
    assert (toxic.rate == 0).mean() > 0.9 and (clean.rate == 0).mean() < 0.03
    all_docs = out.toPandas()
    tokens = (all_docs.rate * all_docs.n_words).groupby(all_docs.domain).sum()
    share = (tokens / tokens.sum()).to_dict()
    print(share)
    assert all(abs(share[k] - w) < 0.03 for k, w in jobs.LANGUAGE_WEIGHTS.items())
