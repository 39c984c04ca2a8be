"""Runs of repeated words against a plain search over all periods."""

from __future__ import annotations

import random

import numpy as np
import pytest

from churnframe.llm.periods import find_runs, mark_runs, summarize_runs


def plain_runs(words: list, least: int = 12) -> list[tuple[int, int, int]]:
    """Every run as (start, length, smallest period), by trying each period at each place."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            if words[at] != words[at + period]:
                at += 1
                continue
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at + period - start >= max(least, 2 * period):
                found.setdefault((start, at + period - start), period)
    return sorted((start, length, period) for (start, length), period in found.items())


def fibonacci(size: int) -> list[str]:
    """A text with very many nested runs."""
    a, b = ["a"], ["a", "b"]
    while len(b) < size:
        a, b = b, b + a
    return b[:size]


def some_text(rng: random.Random) -> list[str]:
    size, kinds = rng.choice([0, 1, 11, 12, 13, rng.randint(0, 60), rng.randint(0, 300)]), rng.choice([1, 2, 2, 3, 6, 60])
    words = [str(rng.randrange(kinds)) for _ in range(size)]
    if size and rng.random() < 0.6:
        start = rng.randrange(size)
        period = 1 + (size - start) // rng.randint(2, 9)
        words = words[:start] + [words[start + (i - start) % period] for i in range(start, size)]
    return words


def test_runs_equal_a_plain_search(frame):
    rng = random.Random(11)
    texts = [some_text(rng) for _ in range(1500)] + [fibonacci(300), ["x"] * 2000, [str(i) for i in range(500)] * 5]
    texts += texts[:200]
    docs = frame([(i, rng.choice([" ", "\n", " \t "]).join(t)) for i, t in enumerate(texts)])
    rows = mark_runs(docs).collect()
    assert len(rows) == len(texts) and sum(len(r["runs"]) for r in rows) > 500
    for row in rows:
        words = texts[row["doc_id"]]
        want = plain_runs(words)
        assert [tuple(r) for r in row["runs"]] == sorted(want, key=lambda r: (r[0], r[2]))
        dropped = {i for start, length, period in want for i in range(start + period, start + length)}
        assert row["text"] == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_a_very_long_text_and_odd_columns(frame):
    long_text = " ".join(str(i) for i in range(50_000)) + " la" * 150_000
    docs = frame([(1, None, 5, "x"), (2, "", 5, "x"), (3, long_text, None, None)], "doc_id long, text string, runs int, period string")
    rows = {r["doc_id"]: r for r in mark_runs(docs).collect()}
    assert (rows[1]["text"], rows[1]["runs"], rows[1]["period"]) == ("", [], "x")
    assert (rows[2]["text"], rows[2]["runs"]) == ("", [])
    assert [tuple(r) for r in rows[3]["runs"]] == [(50_000, 150_000, 1)]
    assert rows[3]["text"].endswith("49999 la")


def test_summary_picks_the_longest_run(frame):
    text = " ".join(["a b"] * 8 + ["-"] + ["c d"] * 8 + ["-", "e"] * 2)
    row = summarize_runs(frame([(1, text), (2, "nothing here")])).orderBy("doc_id").collect()
    assert tuple(row[0])[:6] == (1, 2, 0, 16, 2, 8000)
    assert tuple(row[1])[:6] == (2, 0, None, None, None, None)


def test_empty_table_and_short_limit(frame):
    assert mark_runs(frame([])).collect() == []
    with pytest.raises(ValueError):
        mark_runs(frame([]), least=5)
    assert len(find_runs(*[np.zeros(0, int)] * 2)) == 0
