"""URL rules and mined associations."""

from __future__ import annotations

import itertools
import os

from pyspark.sql import functions as F

from churnframe.llm.jobs import URL_RULES, url_verdicts
from churnframe.llm.urls import filter_urls, mine_rules


def plain(url):
    """Host, path and the deciding rule."""
    head, mark, rest = (url or "").partition("://")
    if not mark:
        return "", "", None
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, rest = rest[:cut], rest[cut:]
    path = rest[: min([rest.find(c) for c in "?#" if c in rest], default=len(rest))]
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    fits = []
    for verdict, rule in URL_RULES:
        h, _, p = rule.partition("/")
        if (host == h or host.endswith("." + h)) and path.startswith("/" + p):
            fits.append((len(rule), rule, verdict))
    return host, path, max(fits)[1:] if fits else None


def check(rows, got):
    assert len(got) == len(rows)
    for r in got:
        host, path, rule = plain(rows[r["page_id"]])
        assert (r["host"], r["path"]) == (host, path)
        assert r["rule"] == (rule and rule[0]) and r["verdict"] in ("allow", "block")
        assert not rule or r["verdict"] == rule[1]


def test_odd_addresses(frame):
    urls = ["HTTP://A.Example.ORG/es/x?y#z", "x.org/es/", None, "", "a://b://c/d", "http://org", "http://notexample.org/es/1", "http://example.org#/es/",
            "http://example.org/en/12", "https://É.com/de/", "http://x.com/fr/?a://b.org/", "://", "http://x.com\n/de/"]
    rows = dict(enumerate(urls))
    df = frame(list(rows.items()), "page_id long, url string")
    check(rows, filter_urls(df, URL_RULES).collect())
    assert filter_urls(frame([], "page_id long, url string"), URL_RULES).collect() == []


def test_mined_rules_match_counts(frame):
    """All combinations of up to three tokens, counted one by one."""
    rows = [(["a", "b", "c"], "block"), (["a", "b"], "block"), (["a", "c"], "allow"), (["b"], "allow"), (["d"], "block"), (["d", "a"], "block"), (["c"], "allow"), ([], "block")]
    got = {tuple(r["rest"]): r["confidence"] for r in mine_rules(frame(rows, "tokens array<string>, label string"), min_support=0.1).collect()}
    real = [(set(t), label) for t, label in rows if t]
    sure = {}
    for n in (1, 2, 3):
        for combo in itertools.combinations("abcd", n):
            labels = [label for t, label in real if set(combo) <= t]
            share = labels.count("block") / len(labels) if labels else 0
            if share >= 0.9 and not any(set(s) < set(combo) and sure[s] >= share for s in sure):
                sure[combo] = share
    assert got == sure


def test_labelled_addresses_block_unseen_ones(frame):
    labels = frame([(f"http://casino{k % 3}.example.net/en/", "block") for k in range(20)] + [("http://news.example.net/en/", "allow")] * 20, "url string, label string")
    pages = frame([(1, "http://casino9.example.net/x"), (2, "http://news.example.net/x")], "page_id long, url string")
    got = {r["page_id"]: r["verdict"] for r in filter_urls(pages, [], labels).collect()}
    assert got == {1: "block", 2: "allow"}


def test_sample_pages(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = {r["page_id"]: r["url"] for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    got = url_verdicts(spark, folder)
    check(rows, got.collect())
    assert got.where(F.col("rule").isNull() & (F.col("verdict") == "block")).count() > 0
