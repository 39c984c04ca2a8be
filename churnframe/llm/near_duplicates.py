"""Jaccard similarity join of documents over word shingles, by signature trees.

Documents with equal shingle sets form one class and are represented once.  MinHash
bands bring similar representatives together into families: two documents that are
similar enough to link miss each other in all bands with a probability below 1e-11.
Inside a family the join is exact.  Its documents hang in signature trees whose nodes
hold slot counts, combined by maximum (the OR of counts written in unary), and the
range of set sizes.  A traversal of two trees at once drops every pair of nodes
whose largest possible overlap is too small, and every pair whose documents are linked
already, so a group of copies never yields all its pairs.  Large families are dealt out
as pairs of blocks.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnframe.llm.components import components
from churnframe.llm.fingerprints import document_words, mix, shingles
from churnframe.llm.tables import free_name, stored, text_bytes

ROWS, BANDS = 5, 64
LEAF, FANOUT, SLOTS = 16, 4, 1024
NO_ID = -(2**63)

_rng = np.random.Generator(np.random.PCG64(11))
_SCALE = _rng.integers(1, 2**31, ROWS * BANDS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFT = _rng.integers(0, 2**32, ROWS * BANDS, dtype=np.uint32)


def shingle_sets(texts: list[bytes], size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle fingerprints of each text.

    A text with fewer than ``size`` words has one shingle, all its words; a text
    without words has none.
    """
    for own in document_words(texts):
        yield np.unique(shingles(own, min(size, len(own)))) if len(own) else own


def _bands(tokens: np.ndarray) -> np.ndarray:
    low = np.full(ROWS * BANDS, 2**32 - 1, np.uint32)
    short = (tokens >> np.uint64(32)).astype(np.uint32)
    for k in range(0, len(short), 2048):
        np.minimum(low, (short[k : k + 2048, None] * _SCALE + _SHIFT).min(axis=0), out=low)
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in low.reshape(ROWS, BANDS):
        keys = mix(keys * np.uint64(0x100000001B3) + row)
    return keys


def _sketch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        count, digest, other, bands = [], [], [], []
        for tokens in shingle_sets(text_bytes(batch, "text"), size):
            count.append(len(tokens))
            digest.append(mix(tokens).sum(dtype=np.uint64))
            other.append(mix(tokens + np.uint64(7)).sum(dtype=np.uint64))
            bands.append(_bands(tokens).view(np.int64) if len(tokens) else None)
        yield pa.RecordBatch.from_arrays(
            [batch["doc"], pa.array(count, pa.int64()), pa.array(np.array(digest, np.uint64).view(np.int64)), pa.array(np.array(other, np.uint64).view(np.int64)), pa.array(bands, pa.list_(pa.int64()))],
            names=["doc", "n_shingles", "digest", "other", "bands"],
        )


class _Trees:
    """Signature trees over the documents of one family (or two blocks of it), and the links found so far."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent, self.size = percent, np.array([len(s) for s in sets])
        _, self.tokens = np.unique(np.concatenate(sets), return_inverse=True)
        self.begin = np.cumsum([0, *self.size])
        self.group = np.arange(len(sets))
        self.mark = np.zeros(self.tokens.max() + 1, bool)
        self.links: list[tuple[int, int]] = []

    def tree(self, docs: np.ndarray) -> list:
        """Levels from the leaves up: each has (slot counts, smallest set, largest set, first document, end) per node."""
        counts = np.zeros((len(docs), SLOTS), np.uint16)
        for row, d in enumerate(docs):
            np.add.at(counts[row], self.tokens[self.begin[d] : self.begin[d + 1]] % SLOTS, 1)
        low = high = self.size[docs]
        first, last, levels, width = np.arange(len(docs)), np.arange(len(docs)) + 1, [], LEAF
        while True:
            cut = np.arange(0, len(low), width)
            counts, low, high = np.maximum.reduceat(counts, cut), np.minimum.reduceat(low, cut), np.maximum.reduceat(high, cut)
            first, last = first[cut], last[np.append(cut[1:], len(last)) - 1]
            levels.append((counts, low, high, first, last))
            if len(low) == 1:
                return levels
            width = FANOUT

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        """Link similar documents across two lists, which are one list or have nothing in common; both sorted by size."""
        same = left is right
        one = self.tree(left)
        two = one if same else self.tree(right)
        todo = [(len(one) - 1, 0, len(two) - 1, 0)]
        while todo:
            i, a, j, b = todo.pop()
            (ca, la, ha, fa, ea), (cb, lb, hb, fb, eb) = (x[a] for x in one[i]), (x[b] for x in two[j])
            most = min(int(np.minimum(ca, cb).sum()), int(ha), int(hb))
            if (100 + self.percent) * most < self.percent * int(la + lb):
                continue
            x, y = left[fa:ea], right[fb:eb]
            if (self.group[x] == self.group[x[0]]).all() and (self.group[y] == self.group[x[0]]).all():
                continue
            if i == 0 and j == 0:
                self.compare(x, y)
            elif i >= j:
                todo += [(i - 1, c, j, b) for c in range(a * FANOUT, min((a + 1) * FANOUT, len(one[i - 1][1]))) if not (same and i - 1 == j and c > b)]
            else:
                todo += [(i, a, j - 1, c) for c in range(b * FANOUT, min((b + 1) * FANOUT, len(two[j - 1][1]))) if not (same and i == j - 1 and a > c)]

    def compare(self, left: np.ndarray, right: np.ndarray) -> None:
        """Exact overlaps of the documents of two leaves that aren't linked yet."""
        for x in left:
            rest = right[self.group[right] != self.group[x]]
            if not len(rest):
                continue
            own = self.tokens[self.begin[x] : self.begin[x + 1]]
            self.mark[own] = True
            both = np.array([np.count_nonzero(self.mark[self.tokens[self.begin[y] : self.begin[y + 1]]]) for y in rest])
            self.mark[own] = False
            for y in rest[100 * both >= self.percent * (self.size[x] + self.size[rest] - both)]:
                if self.group[x] != self.group[y]:
                    self.group[self.group == self.group[y]] = self.group[x]
                    self.links.append((x, y))


def _family_links(table: pa.Table, size: int, percent: int) -> pa.Table:
    doc, block = table["doc"].to_numpy(), table["block"].to_numpy()
    trees = _Trees(list(shingle_sets(text_bytes(table, "text"), size)), percent)
    order = np.argsort(trees.size, kind="stable")
    blocks = [order[block[order] == b] for b in np.unique(block)]
    # The cell of one block joins it with itself; the cell of two joins only across.
    if len(blocks) == 1:
        if table["low"][0] == table["high"][0]:
            trees.join(blocks[0], blocks[0])
    else:
        trees.join(*blocks)
    a, b = np.array(trees.links, np.int64).reshape(-1, 2).T
    return pa.table({"a": doc[a], "b": doc[b]})


def near_duplicate_components(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    block_docs: int = 1024,
    block_shingles: int = 2_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per row of ``docs``: ``id_col``, ``n_shingles`` and ``component_id``.

    Two documents link when their sets of ``shingle_words``-word shingles (A-Z
    lower-cased, split at ASCII white space) have a Jaccard similarity of at least
    ``percent`` hundredths.  ``component_id`` is the smallest id that can be reached
    by links.  A text with fewer words has one shingle, the whole sequence; an
    empty or null text has none and links with nothing.  Rows with one id are one
    node of the graph.  Rows without an id are left out of components: theirs is null.
    An empty table gives an empty table, and other columns of ``docs`` are not read.

    A family of similar documents is compared in blocks of about ``block_docs`` texts or
    ``block_shingles`` shingles, whichever comes first, so long texts meet in smaller blocks.
    """
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sketch = functools.partial(_sketch, size=shingle_words)
    sketches = stored(texts.mapInArrow(sketch, "doc long, n_shingles long, digest long, other long, bands array<long>"), "sketches")
    usable = sketches.where((F.col("n_shingles") > 0) & (F.col("doc") != NO_ID))
    classes = usable.groupBy("digest", "other").agg(F.min("doc").alias("head"), F.min_by("bands", "doc").alias("bands"))

    keys = classes.select("head", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.min("head").alias("first"), F.max("head").alias("last")).where("first < last")
    near = keys.join(shared.select("band", "first"), "band").where("head > first").select("head", "first").distinct()
    family = components(near).withColumnRenamed("node", "doc")
    needed = F.greatest(F.count(F.lit(1)) / block_docs, F.sum("n_shingles") / block_shingles)
    blocks = family.join(usable.select("doc", "n_shingles"), "doc").groupBy("component").agg(F.ceil(needed).cast("int").alias("blocks"))
    cells = (
        family.join(blocks, "component")
        .withColumn("block", F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("doc", "component", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )

    def join(family: pa.Table) -> pa.Table:
        return _family_links(family, shingle_words, percent)

    # The same plan at every size: Spark would otherwise broadcast the cells of a small corpus only.
    links = texts.join(cells.hint("merge"), "doc").groupBy("component", "low", "high").applyInArrow(join, "a long, b long")

    # A class hangs on its head; an id that occurs in several rows joins their classes.
    held = usable.join(classes.select("digest", "other", "head"), ["digest", "other"]).where("doc > head").select(F.col("doc").alias("a"), F.col("head").alias("b"))
    grouped = components(links.unionByName(held)).withColumnRenamed("node", "doc")
    own = F.when(F.col("doc") != NO_ID, F.col("doc"))
    return sketches.select("doc", "n_shingles").join(grouped, "doc", "left").select(own.alias(id_col), "n_shingles", F.coalesce("component", own).alias("component_id"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest id.

    All columns stay.  Rows that share an id are documents of their own, as merged sources may
    number theirs alike; those of them without any words count as copies.  Rows without an id
    all stay.
    """
    row = free_name(docs, "_row")
    # Written once, so that every later pass sees the same numbers.
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    known = numbered.where(F.col(id_col).isNotNull())
    groups = near_duplicate_components(known, id_col=row, text_col=text_col, **settings).withColumnRenamed(row, "row")
    placed = groups.join(known.select(F.col(row).alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest")), "row")
    group = F.when(F.col("n_shingles") > 0, F.col("component_id")), F.when(F.col("n_shingles") == 0, F.col("id"))
    first = placed.groupBy(group[0].alias("component"), group[1].alias("wordless")).agg(F.min(F.struct("id", "digest", "row")).alias("first"))
    kept = first.select(F.col("first.row").alias(row)).hint("merge")
    return known.join(kept, row, "left_semi").unionByName(numbered.where(F.col(id_col).isNull())).select(docs.columns)
