"""Removal of repeated passages against a plain Python version."""

from __future__ import annotations

import os
import random

from churnframe.llm.repeats import remove_repeats
from churnframe.llm.tables import read_table


def brute(rows, length):
    seen, out = set(), []
    for i, t in sorted(rows, key=lambda r: r[0]):
        data = (t or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - length + 1):
            w = data[p : p + length]
            if w in seen:
                gone[p : p + length] = b"\1" * length
            seen.add(w)
        runs = sum(1 for k, g in enumerate(gone) if g and not (k and gone[k - 1]))
        out.append((i, bytes(x for x, g in zip(data, gone) if not g), len(data), sum(gone), runs))
    return out


def result(df):
    return sorted((r["doc_id"], bytes(r["kept"]), r["n_bytes"], r["n_removed"], r["n_spans"]) for r in df.collect())


def made_up_rows():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))
    text = lambda n: " ".join(word() for _ in range(n))
    shared, rows = [text(30) for _ in range(4)], []
    for i in range(60):
        t = text(rng.randint(0, 60))
        for _ in range(rng.randint(0, 3)):
            s = rng.choice(shared)
            a = rng.randint(0, 20)
            t += s[a : a + rng.randint(60, 140)] + text(rng.randint(0, 8))
        rows.append((i, t))
    return rows + [(100, "x" * 500), (101, "xy" * 200), (102, None), (103, ""), (104, "x" * 99), (105, rows[3][1])]


def test_matches_brute_force(frame):
    rows = made_up_rows()
    expected = brute(rows, 100)
    assert result(remove_repeats(frame(rows))) == expected
    assert result(remove_repeats(frame(rows).repartition(7), batches=1, max_contexts=1)) == expected


def test_odd_tables(frame):
    assert remove_repeats(frame([])).collect() == []
    twice = [(1, "ab" * 30 + "c" * 80), (1, "ab" * 30 + "c" * 80)]
    one = brute(twice[:1], 100)
    assert result(remove_repeats(frame(twice))) == one * 2
    assert remove_repeats(frame([(None, "q" * 10)])).collect()[0]["n_removed"] == 0


def test_long_text_is_cut_in_pieces(frame):
    rng = random.Random(1)
    long = "".join(rng.choice("abcdefgh") for _ in range(2_300_000))
    got = result(remove_repeats(frame([(1, long), (2, long[1_048_000:1_049_000])]), batches=1))
    assert [r[3] for r in got] == [0, 1000]


def test_sample_documents(spark):
    docs = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "documents").select("doc_id", "text")
    assert result(remove_repeats(docs)) == brute([tuple(r) for r in docs.collect()], 100)
