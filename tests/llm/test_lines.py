"""Line deduplication against a plain Python version."""

from __future__ import annotations

import os
from collections import Counter

from churnframe.llm.lines import drop_repeated_lines
from churnframe.llm.tables import read_table

BLANK = " \t\n\x0b\f\r"
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute(rows, least):
    keys = [[line.strip(BLANK).translate(FOLD) for line in (t or "").split("\n")] for _, t in rows]
    seen = Counter(k for ks in keys for k in set(ks))
    out = []
    for (i, t), ks in zip(rows, keys):
        lines = (t or "").split("\n")
        kept = [x for x, k in zip(lines, ks) if not (k and seen[k] >= least)]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


def result(df):
    return sorted(((r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in df.collect()), key=repr)


def test_odd_rows(frame):
    rows = [(1, "Share this\nbody"), (2, " share THIS \t\nother\n"), (3, "share this"), (4, None), (5, ""), (6, "\n\n"),
            (7, "É\nx"), (8, "é\nx"), (8, "É \nx"), (None, "share this\nz\nz"), (9, " share this"), (1, "Share this\nbody")]
    assert result(drop_repeated_lines(frame(rows), min_documents=3)) == brute(rows, 3)


def test_empty_table_and_clashing_columns(frame):
    assert drop_repeated_lines(frame([])).collect() == []
    wide = frame([(1, "a\nb", "x", 5), (2, "a", "y", 6)], "doc_id long, text string, h string, n_lines int")
    got = drop_repeated_lines(wide, min_documents=2).orderBy("doc_id").collect()
    assert [(r["text"], r["h"], r["n_lines"], r["n_dropped"]) for r in got] == [("b", "x", 2, 1), ("", "y", 1, 1)]


def test_sample_documents(spark):
    docs = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "documents").select("doc_id", "text")
    assert result(drop_repeated_lines(docs)) == brute([tuple(r) for r in docs.collect()], 10)
