"""Nearest neighbours against brute force."""

from __future__ import annotations

import os

import numpy as np

from churnframe.llm.jobs import vector_neighbours
from churnframe.llm.neighbours import nearest_neighbours, walk

SCHEMA = "vec_id long, embedding array<float>"


def brute(rows, queries, k):
    ids, v = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], np.float32).astype(float)
    out = {}
    for q in queries:
        score = (v * v[ids == q][0]).sum(axis=1)
        order = [i for i in np.lexsort((ids, -score)) if ids[i] != q][:k]
        out[q] = ids[order].tolist()
    return out


def found(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r["query_id"], []).append(r["vec_id"])
    return out


def test_walk_goes_by_falling_sum():
    rng = np.random.default_rng(1)
    a, b = rng.random(6), rng.random(5)
    pairs = walk(a, b, np.ones((6, 5), int), 30)
    sums = [a[i] + b[j] for i, j in pairs]
    assert len(set(pairs)) == 30 and sums == sorted(sums, reverse=True)
    assert len(walk(a, b, np.ones((6, 5), int), 7)) == 7


def test_all_cells_give_the_exact_answer_with_ties(frame):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(150)] + [(i, [0.5] * 8) for i in range(150, 300)]
    df = frame(rows, SCHEMA)
    got = found(nearest_neighbours(df, df.where("vec_id % 20 = 0"), k=7, codes=4, visit=1.0, part_rows=40))
    assert got == brute(rows, range(0, 300, 20), 7)


def test_small_tables_are_searched_by_cells_too(frame):
    """A query that may visit next to nothing still gets its k rows, though not the best ones."""
    rows = list(enumerate(np.random.default_rng(5).normal(size=(600, 16)).tolist()))
    df = frame(rows, SCHEMA)
    got = found(nearest_neighbours(df, df.where("vec_id % 20 = 0"), k=7, visit=0.0))
    assert len(got) == 30 and all(len(ids) == 7 for ids in got.values())
    assert got != brute(rows, range(0, 600, 20), 7)


def test_odd_vectors(frame):
    rows = [(1, [1.0, 0.0]), (2, None), (3, [0.0, 0.0]), (4, [float("nan"), 1.0]), (5, [None, 1.0]), (6, [0.5, 0.5]), (7, [1.0]), (6, [0.5, 0.5]), (None, [1.0, 1.0]), (8, [float("inf"), 0.0]), (9, [])]
    df = frame(rows, SCHEMA)
    assert found(nearest_neighbours(df, df)) == {1: [6], 6: [1]}
    assert nearest_neighbours(frame([], SCHEMA), df).collect() == []


def test_copies_of_one_vector_cost_no_recall(frame):
    """A third of the rows are one vector; queries close to it reach its cell early."""
    vectors = np.random.default_rng(7).normal(size=(6000, 64)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    vectors[4000:] = vectors[0]
    queries = np.argsort(-(vectors[:4000] @ vectors[0]))[1:601:3].tolist()
    rows = list(enumerate(vectors.tolist()))
    df = frame(rows, SCHEMA)
    got, true = found(nearest_neighbours(df, df.where(df.vec_id.isin(queries)))), brute(rows, queries, 20)
    assert np.mean([len(set(got[q]) & set(true[q])) / 20 for q in queries]) >= 0.9


def test_recall_on_sample(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()]
    queries = [i for i, _ in rows if i % 20 == 0]
    got, true = found(vector_neighbours(spark, folder)), brute(rows, queries, 20)
    assert set(got) == set(true)
    assert np.mean([len(set(got[q]) & set(true[q])) / 20 for q in queries]) >= 0.9
