"""The columns of the corpus jobs, digests included, against plain Python over the same documents."""

from __future__ import annotations

import os
import re
from collections import Counter
from hashlib import sha256

import pytest

from churnframe.llm import jobs
from churnframe.llm.tables import read_table

BLANK = " \t\n\x0b\f\r"
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def documents(spark, name: str):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    rows = read_table(spark, folder, "documents").select("doc_id", "text").collect()
    return folder, [(r["doc_id"], r["text"] or "") for r in rows]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def corpus(spark, request):
    return documents(spark, request.param)


def digest(data: str | bytes) -> str:
    return sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def found(df, *columns):
    return sorted(map(tuple, df.select("doc_id", *columns).collect()), key=repr)


def test_common_lines(spark, corpus):
    folder, docs = corpus
    keys = [[line.strip(BLANK).translate(FOLD) for line in text.split("\n")] for _, text in docs]
    common = {k for k, n in Counter(k for ks in keys for k in set(ks)).items() if k and n >= 10}
    expected = []
    for (doc, text), ks in zip(docs, keys):
        kept = [line for line, k in zip(text.split("\n"), ks) if k not in common]
        expected.append((doc, len(ks), len(ks) - len(kept), digest("\n".join(kept))))
    assert found(jobs.line_dedup(spark, folder), "n_lines", "n_dropped", "kept_sha256") == sorted(expected, key=repr)


def test_repeated_passages(spark, corpus):
    folder, docs = corpus
    seen, expected = set(), []
    for doc, text in sorted(docs):
        data = text.encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 99):
            window = data[p : p + 100]
            if window in seen:
                gone[p : p + 100] = b"x" * 100
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        expected.append((doc, len(data), len(data) - len(kept), len(re.findall(b"x+", gone)), digest(kept)))
    assert found(jobs.repeated_passages(spark, folder), "n_bytes", "n_removed", "n_spans", "kept_sha256") == sorted(expected, key=repr)


def secrets_by_hand(text: str) -> list[tuple[int, int, str]]:
    """Walk along the text for each kind instead of searching with one pattern."""
    spans = []
    for rank, (letters, least, start) in enumerate([("A-Z0-9", 20, "AKIA"), ("0-9a-f", 24, "")], 1):
        for run in re.finditer(f"[{letters}]+", text):
            at = run[0].find(start)
            if at >= 0 and len(run[0]) - at >= least and (not start or len(run[0]) - at > len(start)):
                spans.append((run.start() + at, rank, run.end()))
    at, names = 0, ("password", "passwd", "secret", "token", "apikey", "api_key")
    while at < len(text):
        name = next((n for n in names if text[at : at + len(n)].translate(FOLD) == n), None)
        rest = re.match("[\"']? *[:=] *[\"']?", text[at + len(name) :]) if name else None
        value = re.match("[A-Za-z0-9+/_.=-]+", text[at + len(name) + rest.end() :]) if rest else None
        if value:
            end = at + len(name) + rest.end() + value.end()
            if value.end() >= 6:
                spans.append((at, 0, end))
            at = end
        else:
            at += 1
    return [(start, end, ("assign", "access", "hex")[rank]) for start, rank, end in sorted(spans)]


def test_secret_places(spark):
    folder, docs = documents(spark, "sf0.01")
    expected = []
    for doc, text in docs:
        spans = secrets_by_hand(text)
        count = Counter(kind for *_, kind in spans)
        listed = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        expected.append((doc, count["assign"], count["access"], count["hex"], digest(listed)))
    assert sum(r[1] + r[2] + r[3] for r in expected) > 0
    got = jobs.secret_scan(spark, folder)
    assert found(got, "n_assign", "n_access", "n_hex", "base_sha256") == sorted(expected, key=repr)
    for row in got.collect():
        basic = [s for s in row["spans"].split(",") if s.startswith(("assign:", "access:", "hex:"))]
        assert digest(",".join(basic)) == row["base_sha256"]
