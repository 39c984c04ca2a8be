"""Secret scans over every version of every file, with a ledger of scanned blobs.

A text is addressed by its SHA-256.  The ledger, a table in the shared folder, lists
which blobs were scanned under which version of the rules and what was found, so a run
reads only blobs that are new or whose rules changed, each once however many paths and
versions hold it.  Findings are joined back to all of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnframe.llm.tables import free_name, stored, text_bytes
from churnframe.sources.tables import read_or_empty

RULE_VERSION = 1

# Kind, pattern, group whose length counts, and its least length.
RULES = [
    ("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 0, 24),
    ("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----[^-]*(?:-----END (?:[A-Z]+ )*PRIVATE KEY-----)?", 0, 0, 1),
    ("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0, 0, 1),
    ("url_login", r"[a-z][a-z0-9+.-]{1,20}://[^\s/:@]{1,64}:[^\s/:@]{3,64}@", 0, 0, 1),
    ("host_token", r"\b(?:gh[opsur]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,})", 0, 0, 1),
]
_COMPILED = [(kind, re.compile(pattern, flags), group, least) for kind, pattern, flags, group, least in RULES]
FINDINGS = "array<struct<kind:string,start:int,end:int>>"
LEDGER = f"blob binary, rules int, findings {FINDINGS}"


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """All findings as (kind, start, end) in code points, by start and then in the order of the rules."""
    found = []
    for rank, (kind, pattern, group, least) in enumerate(_COMPILED):
        for m in pattern.finditer(text):
            if len(m[group]) >= least:
                found.append((m.start(), rank, kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        found = [[dict(zip(("kind", "start", "end"), f)) for f in find_secrets(t.decode())] for t in text_bytes(batch, "text")]
        yield pa.RecordBatch.from_arrays([batch["blob"], pa.array(found, kind)], names=["blob", "findings"])


def unseen_texts(texts: DataFrame, known: DataFrame, max_sent: int = 1_000_000) -> DataFrame:
    """Each distinct text (blob, text) once whose blob is not among the ``known`` ones.

    The ledger is asked with digests only.  Up to ``max_sent`` new digests, 32 bytes each, are sent to where
    the texts lie, so that known texts never move.
    """
    new = None
    if not known.isEmpty():
        new = stored(texts.select("blob").distinct().join(known, "blob", "left_anti"), "unseen")
        if new.count() <= max_sent:
            texts, new = texts.join(F.broadcast(new), "blob", "left_semi"), None
    # Copies fall away inside each task first, so a text that half of the paths hold isn't gathered in one.
    distinct = texts.groupBy("blob").agg(F.first("text").alias("text"))
    return distinct if new is None else distinct.join(new.hint("merge"), "blob", "left_semi")


def scan_secrets(versions: DataFrame, ledger_dir: str, rule_version: int = RULE_VERSION, text_col: str = "text") -> DataFrame:
    """Return ``versions`` with ``findings``, scanning only blobs that the ledger lacks.

    ``versions`` has one row per version of a file, with any columns; a column named
    ``findings`` is replaced.  New scans are appended to the ledger in ``ledger_dir``.
    A null text is empty and has no findings; repeated rows each get their own; an
    empty table gives an empty table.
    """
    spark = versions.sparkSession
    text, blob = F.coalesce(F.col(text_col), F.lit("")), free_name(versions, "_blob")
    address = F.unhex(F.sha2(text.cast("binary"), 256))
    ledger = read_or_empty(spark, ledger_dir, LEDGER)
    known = ledger.where(F.col("rules") == rule_version).select("blob")
    unseen = unseen_texts(versions.select(address.alias("blob"), text.alias("text")), known)
    new = stored(unseen.mapInArrow(_scan, f"blob binary, findings {FINDINGS}"), "secrets")
    new.select("blob", F.lit(rule_version).alias("rules"), "findings").write.mode("append").parquet(ledger_dir)

    # Two runs at once may both have entered a blob; either entry will do.
    entries = read_or_empty(spark, ledger_dir, LEDGER).where((F.col("rules") == rule_version) & (F.size("findings") > 0))
    entries = entries.groupBy(F.col("blob").alias(blob)).agg(F.first("findings").alias("findings"))
    addressed = versions.drop("findings").withColumn(blob, address)
    return addressed.join(entries, blob, "left").withColumn("findings", F.coalesce("findings", F.array().cast(FINDINGS))).drop(blob)
