"""The similarity join against a plain all-pairs version."""

from __future__ import annotations

import os
import random
import re

from churnframe.llm.components import components
from churnframe.llm.near_duplicates import near_duplicate_components
from churnframe.llm.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingle_set(text):
    w = WORD.findall((text or "").translate(FOLD))
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def brute(rows):
    sets = {i: shingle_set(t) for i, t in rows}
    parent = {i: i for i in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[:n]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return [(i, len(sets[i]), root(i)) for i in ids]


def result(df):
    return sorted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in df.collect())


def made_up_copies(families=6, copies=45):
    """Texts edited in random places, so that similarities lie on both sides of the threshold."""
    rng = random.Random(3)
    rows = []
    for _ in range(families):
        base = [f"w{rng.randint(0, 999)}" for _ in range(rng.randint(30, 160))]
        for _ in range(copies):
            text = list(base)
            for _ in range(rng.randint(0, 5)):
                text[rng.randrange(len(text))] = f"e{rng.randint(0, 99)}"
            rows.append((len(rows), " ".join(text)))
    return rows


def test_edited_copies(frame):
    rows = made_up_copies()
    expected = brute(rows)
    assert result(near_duplicate_components(frame(rows))) == expected
    assert result(near_duplicate_components(frame(rows), block_docs=10)) == expected
    assert result(near_duplicate_components(frame(rows), block_shingles=900)) == expected


def test_very_long_texts_and_other_columns(frame):
    """Two long texts that share four fifths of their shingles and more, each a block of its own."""
    words = [f"w{k}" for k in range(60_000)]
    rows = [(1, " ".join(words), "x"), (2, " ".join(words[:55_000]), "y"), (3, " ".join(words[:30_000]), "z")]
    docs = frame(rows, "doc_id long, text string, component string")
    assert result(near_duplicate_components(docs, block_shingles=50_000)) == [(1, 59_996, 1), (2, 54_996, 1), (3, 29_996, 3)]


def test_odd_rows(frame):
    rows = [(5, "a b c"), (3, "A b  c "), (9, None), (8, ""), (7, " \n"), (4, "a b"), (6, "É x"), (2, "é x")]
    assert result(near_duplicate_components(frame(rows))) == brute(rows)
    assert near_duplicate_components(frame([])).collect() == []
    got = near_duplicate_components(frame([(None, "a"), (1, "a"), (1, "b"), (2, "b")])).collect()
    assert {(r["doc_id"], r["component_id"]) for r in got} == {(None, None), (1, 1), (2, 1)}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 101), (7, 7)], "x long, y long")
    got = {r["node"]: r["component"] for r in components(links).collect()}
    assert got == {**{k: 0 for k in range(61)}, 100: 100, 101: 100}


def test_sample_documents(spark):
    docs = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "documents").select("doc_id", "text")
    assert result(near_duplicate_components(docs)) == brute([tuple(r) for r in docs.collect()])
