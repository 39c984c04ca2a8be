"""Secret scans and their ledger.  Every credential below is made up for the test."""

from __future__ import annotations

import uuid

from churnframe.llm.secrets import find_secrets, scan_secrets, unseen_texts
from churnframe.session import checkpoint_root

HEX = "0123456789abcdef01234567"


def ledger(spark):
    return f"{checkpoint_root(spark)}/ledger-{uuid.uuid4().hex}"


def test_rules():
    assert find_secrets('API_KEY = "abcdef1" x') == [("assign", 0, 18)]
    assert find_secrets("token=pass secret: abc") == []
    # A match that is too short still uses up its text.
    assert find_secrets("token=token:abcdefg") == []
    assert find_secrets("é AKIA" + "A" * 16 + " AKIAAA") == [("access", 2, 22)]
    assert find_secrets(f"password={HEX}") == [("assign", 0, 33), ("hex", 9, 33)]
    assert find_secrets("x" + HEX[:23]) == []
    assert [f[0] for f in find_secrets("see https://me:hunter22@example.org/")] == ["url_login"]


def test_ledger_scans_each_blob_once(spark, frame):
    place = ledger(spark)
    history = frame([("a", 1, f"x {HEX}"), ("a", 2, None), ("b", 1, f"x {HEX}"), ("b", 1, f"x {HEX}")], "path string, version int, text string")
    got = scan_secrets(history, place).collect()
    assert sorted((r["path"], r["version"], len(r["findings"])) for r in got) == [("a", 1, 1), ("a", 2, 0), ("b", 1, 1), ("b", 1, 1)]
    assert spark.read.parquet(place).count() == 2
    more = history.unionByName(frame([("c", 1, "passwd: qwertyuiop")], "path string, version int, text string"))
    assert scan_secrets(more, place).where("size(findings) > 0").count() == 4
    assert spark.read.parquet(place).count() == 3
    scan_secrets(more, place, rule_version=2)
    assert spark.read.parquet(place).groupBy("rules").count().count() == 2


def test_known_texts_are_not_moved(frame):
    texts = frame([(b"a", "x"), (b"b", "y"), (b"b", "y"), (b"c", "z")], "blob binary, text string")
    known = frame([(b"a",), (b"a",), (b"d",)], "blob binary")
    few, many = unseen_texts(texts, known), unseen_texts(texts, known, max_sent=1)
    for unseen in (few, many, unseen_texts(texts.where("text <> 'x'"), known.limit(0))):
        assert sorted(r["text"] for r in unseen.collect()) == ["y", "z"]
    # The plan is printed from the result down to the tables: the texts are sorted out below the shuffle.
    plan = few._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Exchange hashpartitioning") < plan.index("LeftSemi")
    assert unseen_texts(texts, texts.select("blob")).collect() == []


def test_empty_table(spark, frame):
    assert scan_secrets(frame([]), ledger(spark)).collect() == []
