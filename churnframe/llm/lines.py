"""Line deduplication: drop lines that recur across many documents.

Boilerplate such as licence headers, menus and share prompts repeats line by
line.  A line's key is the line without white space at its ends and with A-Z
lower-cased; only a 96-bit digest of each key is shuffled and counted, once per
document and with map-side sums, so a line found in a third of all documents
costs one row per task.  The digests over the threshold are joined back to the
documents that hold them, and each document is put together again from its
remaining lines in their old order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnframe.llm.tables import free_name, stored

BLANKS = " \t\n\x0b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other letter alone."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def line_keys(text: Column) -> Column:
    """The keys of a text's lines, in order; an empty text has one empty line."""
    return F.transform(F.split(lower_ascii(text), "\n"), lambda line: F.btrim(line, F.lit(BLANKS)))


def _digest(key: Column) -> Column:
    return F.struct(F.xxhash64(key).alias("h"), F.hash(key).alias("g"))


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_chars: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``docs`` without the lines found in at least ``min_documents`` documents.

    All columns stay; ``text_col`` holds the remaining lines joined by newlines,
    and ``n_lines`` (before dropping) and ``n_dropped`` are added, replacing
    columns of those names.  Keys shorter than ``min_chars`` code points are
    never dropped.  Every row counts as one document, also when ids repeat or
    are null; a line repeated inside one document counts once.  A null text is
    an empty text: one empty line.  An empty table gives an empty table.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    held = (
        docs.select(F.col(id_col).alias("id"), F.array_distinct(line_keys(text)).alias("keys"))
        .select("id", F.filter("keys", lambda k: F.char_length(k) >= min_chars).alias("keys"))
        .select("id", F.inline(F.transform("keys", _digest)))
    )
    frequent = held.groupBy("h", "g").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_documents).select("h", "g")
    # Written first, so that the join below reads both sides plainly and Spark can split the rows of a very common line.
    frequent = stored(frequent, "common-lines")
    ref, drop = free_name(docs, "_line_owner"), free_name(docs, "_dropped_lines")
    dropped = held.join(frequent, ["h", "g"]).groupBy(F.col("id").alias(ref)).agg(F.collect_set(F.struct("h", "g")).alias(drop))

    # Documents with repeated ids share one set; every digest in it is over the threshold for all of them.
    joined = docs.join(dropped, docs[id_col].eqNullSafe(dropped[ref]), "left").drop(ref)
    lines = F.split(text, "\n")
    keep = F.filter(
        F.arrays_zip(lines.alias("line"), line_keys(text).alias("key")),
        lambda x: (F.char_length(x["key"]) < min_chars) | ~F.array_contains(F.col(drop), _digest(x["key"])),
    )
    kept = F.when(F.col(drop).isNull(), lines).otherwise(F.transform(keep, lambda x: x["line"]))
    left = free_name(docs, "_kept_lines")
    return (
        joined.withColumn(left, kept)
        .withColumns({"n_lines": F.size(lines).cast("long"), "n_dropped": (F.size(lines) - F.size(left)).cast("long")})
        .withColumn(text_col, F.array_join(left, "\n"))
        .drop(drop, left)
    )
