"""Approximate nearest neighbours by inner product, with an inverted multi-index.

Vectors are cut in two halves and each half is quantised with its own small codebook, so
every row lies in one of ``codes`` squared cells.  A query walks the pairs of centroids
by falling summed inner product, with a heap, until the visited cells hold enough
different vectors; copies of one vector don't count, or they would end the walk early.
Rows of the visited cells are then ranked by their exact inner product.

Cells are searched in groups that share the first code; a group with many rows, such as
that of a vector repeated everywhere, is dealt out in parts, and so are the queries.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnframe.llm.tables import stored


def _codebook(points: np.ndarray, codes: int, rounds: int = 12) -> np.ndarray:
    """Centroids of Lloyd's method from a fixed start; fewer points than ``codes`` are their own centroids."""
    centres = np.unique(points, axis=0)
    centres = centres[np.random.default_rng(0).permutation(len(centres))[:codes]]
    for _ in range(rounds):
        own = _nearest(points, centres)
        size = np.bincount(own, minlength=len(centres))
        total = np.zeros_like(centres)
        np.add.at(total, own, points)
        centres = np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], centres)
    return centres


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def walk(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, enough: float) -> list[tuple[int, int]]:
    """Pairs of centroids by falling sum of their products with a query, until the ``sizes`` of their cells add up to ``enough``."""
    a, b = np.argsort(-first, kind="stable"), np.argsort(-second, kind="stable")
    heap, out, held = [(-first[a[0]] - second[b[0]], 0, 0)], [], 0
    while heap and held < enough:
        _, i, j = heapq.heappop(heap)
        out.append((int(a[i]), int(b[j])))
        held += sizes[a[i], b[j]]
        if j + 1 < len(b):
            heapq.heappush(heap, (-first[a[i]] - second[b[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (-first[a[i + 1]] - second[b[0]], i + 1, 0))
    return out


def _rank(rows: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The ``k`` best rows of one part for each query that visits it."""
    out = {"query_id": [], "vec_id": [], "score": []}
    if rows.num_rows and queries.num_rows:
        ids, cell, vectors = rows["vec_id"].to_numpy(), rows["second"].to_numpy(), _matrix(rows["vector"].combine_chunks())
        asked = _matrix(queries["vector"].combine_chunks())
        for at in range(0, len(asked), 128):
            rough = asked[at : at + 128] @ vectors.T
            for q, cells, line in zip(range(at, len(asked)), queries["cells"].slice(at, 128).to_pylist(), rough):
                own = queries["query_id"][q].as_py()
                near = np.flatnonzero(np.isin(cell, cells) & (ids != own))
                if len(near) > k:
                    # Keep what rounding could lift over the k-th, then decide on sums made the same way for every row.
                    least = np.partition(line[near], len(near) - k)[len(near) - k]
                    near = near[line[near] >= least - 1e-9 * (1 + abs(least))]
                score = (vectors[near] * asked[q]).sum(axis=1)
                best = np.lexsort((ids[near], -score))[:k]
                out["query_id"].append(np.full(len(best), own))
                out["vec_id"].append(ids[near][best])
                out["score"].append(score[best])
    joined = {n: np.concatenate(v) if v else np.zeros(0) for n, v in out.items()}
    return pa.table({"query_id": joined["query_id"].astype(np.int64), "vec_id": joined["vec_id"].astype(np.int64), "score": joined["score"]})


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 20,
    codes: int = 32,
    visit: float = 0.55,
    sample_rows: int = 20_000,
    part_rows: int = 16_384,
) -> DataFrame:
    """The ``k`` rows of ``embeddings`` with the largest inner product for each query.

    Both tables have (vec_id, embedding).  Returns query_id, rank (from 1), vec_id and
    score, in double precision; ties go to the smaller vec_id, and a query never finds its
    own id.  A query visits cells until they hold the share ``visit`` of all different vectors and more
    than ``k``, whatever the size of the table: vectors without clusters need half of them for a recall over 0.9,
    clustered ones far less.

    The codebooks are fitted on at most ``sample_rows`` rows; every row is indexed.  Vectors
    that are null, zero, not of the commonest length, or hold null or non-finite numbers
    take no part.  Rows that repeat an id count once, with the smallest vector.
    """
    spark = embeddings.sparkSession

    def usable(table):
        v = F.col("vector")
        fit = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
        valid = table.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(F.col("vec_id").isNotNull() & fit)
        return valid.groupBy("vec_id").agg(F.min("vector").alias("vector"))

    everything = stored(usable(embeddings), "vectors")
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    lengths = everything.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return empty
    length, total = lengths
    everything = everything.where(F.size("vector") == length)
    share = min(1.0, 1.1 * sample_rows / total)
    picked = everything.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < 1_000_000 * share)
    sample = np.array([r[0] for r in picked.orderBy(F.xxhash64("vec_id")).select("vector").limit(sample_rows).collect()]).reshape(-1, length)
    if not len(sample):
        sample = np.array([everything.select("vector").first()[0]])
    half = length // 2
    books = _codebook(sample[:, :half], codes), _codebook(sample[:, half:], codes)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                v = _matrix(batch["vector"])
                cells = [pa.array(c.astype(np.int32)) for c in (_nearest(v[:, :half], books[0]), _nearest(v[:, half:], books[1]))]
                yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["vector"], *cells], names=["vec_id", "vector", "first", "second"])

    index = stored(everything.mapInArrow(assign, "vec_id long, vector array<double>, first int, second int"), "cells")
    rows, different = np.zeros((2, len(books[0]), len(books[1])), np.int64)
    for r in index.groupBy("first", "second").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(F.xxhash64("vector")).alias("different")).collect():
        rows[r["first"], r["second"]], different[r["first"], r["second"]] = r["rows"], r["different"]
    parts = np.maximum(1, -(-rows.sum(axis=1) // part_rows)).tolist()
    asked = usable(queries).where(F.size("vector") == length)
    blocks = max(1, -(-asked.count() // part_rows))
    enough = max(visit * different.sum(), k + 1)

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for q, v in zip(batch["vec_id"].to_pylist(), _matrix(batch["vector"]) if batch.num_rows else []):
                cells: dict[int, list[int]] = {}
                for i, j in walk(books[0] @ v[:half], books[1] @ v[half:], different, enough):
                    cells.setdefault(i, []).append(j)
                rows += [{"query_id": q, "vector": v, "first": i, "part": p, "cells": js} for i, js in cells.items() for p in range(parts[i])]
            yield pa.RecordBatch.from_pylist(rows, schema=visit_schema)

    visit_schema = pa.schema([("query_id", pa.int64()), ("vector", pa.list_(pa.float64())), ("first", pa.int32()), ("part", pa.int32()), ("cells", pa.list_(pa.int32()))])
    visiting = asked.mapInArrow(visits, "query_id long, vector array<double>, first int, part int, cells array<int>")
    visiting = visiting.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
    split = F.element_at(F.array(*map(F.lit, parts)), F.col("first") + 1)
    dealt = index.withColumn("part", F.pmod(F.xxhash64("vec_id"), split).cast("int")).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def rank(rows: pa.Table, queries: pa.Table) -> pa.Table:
        return _rank(rows, queries, k)

    key = ["first", "part", "block"]
    found = dealt.groupBy(*key).cogroup(visiting.groupBy(*key)).applyInArrow(rank, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
