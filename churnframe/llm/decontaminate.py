"""Benchmark decontamination: n-gram seeds, then Smith-Waterman alignment.

A test item that leaked into a training document is rarely an exact copy.  Three words out
of four in a row make a seed, and the seeds of the items are looked up in every document,
however common they are.  Where a document shares enough of them with an item at about the
same offset, its words are aligned with the item's, allowing changed, added and missing
words, and a high score marks the document as contaminated.  Passages with too few of the
item's words for such a score are passed over.

The items are a fixed query set.  They are taken in blocks of bounded size that every
task receives whole, so the documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnframe.llm.fingerprints import document_words, words
from churnframe.llm.tables import free_name, stored, text_bytes

MATCH, CHANGE, GAP = 2, -1, -1
# Odd factors that tell the three words of a seed apart by their order.
FACTORS = [np.uint64(f) for f in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]
MATCHES = "array<struct<item:long,score:double,first_word:int,last_word:int>>"


@dataclass(frozen=True)
class Items:
    """One block of test items and the seeds that lead to them, sorted."""

    ids: list[int]
    words: list[np.ndarray]
    seeds: np.ndarray
    item: np.ndarray
    at: np.ndarray

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.array([len(w) for w in self.words])

    @cached_property
    def short(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Items of one word and of two, which have no seeds: their sorted fingerprints and numbers."""
        out = []
        for size in (1, 2):
            own = np.flatnonzero(self.lengths == size)
            prints = np.array([runs_of(self.words[i], size)[0] for i in own], np.uint64)
            order = np.argsort(prints, kind="stable")
            out.append((prints[order], own[order]))
        return out

    @cached_property
    def marks(self) -> np.ndarray:
        """Which leading bits the seeds have; most words of a document need no other look."""
        bits = max(16, (16 * len(self.seeds)).bit_length())
        table = np.zeros(1 << bits, bool)
        table[self.seeds >> np.uint64(64 - bits)] = True
        return table

    def hits(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each seed that a document shares with an item: the item, and where in the document it would begin."""
        seeds, place = word_seeds(hashes)
        known = np.flatnonzero(self.marks[seeds >> np.uint64(65 - len(self.marks).bit_length())])
        seeds, place = seeds[known], place[known]
        low, high = (np.searchsorted(self.seeds, seeds, side) for side in ("left", "right"))
        count = high - low
        entry = np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)
        return self.item[entry], np.repeat(place, count) - self.at[entry]


def runs_of(hashes: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints of every word, or of every two words in a row."""
    return hashes if size == 1 else hashes[:-1] * FACTORS[0] + hashes[1:] * FACTORS[1]


def word_seeds(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of words 1 2 3, 1 2 4 and 1 3 4 of every run of four, and the place of word 1.

    All three kinds share one fingerprint, so a seed still fits where one word between its
    words was changed, added or left out.
    """
    one, two, three = (hashes * f for f in FACTORS)
    count = len(hashes)
    kinds = [one[: count - b] + two[a : count - b + a] + three[b:] for a, b in ((1, 2), (1, 3), (2, 3)) if count > b]
    place = [np.arange(len(k)) for k in kinds]
    return np.concatenate([np.zeros(0, np.uint64), *kinds]), np.concatenate([np.zeros(0, np.int64), *place])


def item_block(rows: list[tuple[int, str]]) -> Items:
    """Prepare items given as (id, text)."""
    hashes, _, _, begin = words([(t or "").encode() for _, t in rows])
    own = [hashes[a:b] for a, b in zip(begin[:-1], begin[1:])]
    seeds, at = zip(*map(word_seeds, own))
    item = np.repeat(np.arange(len(rows)), [len(s) for s in seeds])
    seeds, at = np.concatenate(seeds), np.concatenate(at)
    order = np.argsort(seeds, kind="stable")
    return Items([i for i, _ in rows], own, seeds[order], item[order], at[order])


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Best local alignment: its score and the first and last word of the passage in it."""
    slope = -GAP * np.arange(1, len(passage) + 1)
    above, origin = np.zeros(len(passage) + 1, np.int64), np.arange(len(passage) + 1)
    best = (0, 0, 0)
    for word in item:
        step = above[:-1] + np.where(passage == word, MATCH, CHANGE)
        down = above[1:] + GAP
        value = np.maximum(np.maximum(step, down), 0)
        came = np.where(value == 0, np.arange(1, len(passage) + 1), np.where(step >= down, origin[:-1], origin[1:]))
        # Words added to the passage: the best cell to the left, less a gap for each step.
        lifted = value + slope
        top = np.maximum.accumulate(lifted)
        source = np.maximum.accumulate(np.where(lifted == top, np.arange(len(passage)), 0))
        above = np.append(0, top - slope)
        origin = np.append(0, came[source])
        k = int(above.argmax())
        if above[k] > best[0]:
            best = (int(above[k]), int(origin[k]), k - 1)
    return best


def _starts(hashes: np.ndarray, items: Items, least: float) -> dict[int, list[int]]:
    """Per item, where it could begin in a document, in order.

    In an alignment with m matches and e errors, at least m - 2 - e times three matches in a
    row are a seed.  With changed and missing words alone, a score of ``least`` leaves
    (4 * least - 1) / 3 of the item's length, less 2.  No more than 4 are asked for, which
    is what four unchanged words in a row have.
    """
    item, begin = items.hits(hashes)
    if not len(item):
        return {}
    length = items.lengths[item]
    # One number for item and offset, so that one search counts the seeds up to half a length further on.
    span = len(hashes) + 4 * int(length.max()) + 8
    order = np.argsort(item * span + begin, kind="stable")
    item, begin, length = item[order], begin[order], length[order]
    key = item * span + begin
    shared = np.searchsorted(key, key + length // 2 + 2, side="right") - np.arange(len(key))
    enough = shared >= np.clip(np.floor((4 * least - 1) * length / 3 - 2), 1, 4)
    out: dict[int, list[int]] = {}
    for i, at in zip(item[enough].tolist(), begin[enough].tolist()):
        out.setdefault(i, []).append(at)
    return out


def _matches(hashes: np.ndarray, items: Items, least: float) -> list[dict]:
    out = []
    for i, begins in _starts(hashes, items, least).items():
        own, best, done = items.words[i], (0.0, 0, 0), -(2**62)
        margin = len(own) // 2 + 2
        for at in begins:
            if at <= done:
                continue
            done = at + margin // 2
            low = max(0, at - margin)
            passage = hashes[low : at + len(own) + 2 * margin]
            # The score can't exceed the share of the item's words that the passage holds at all.
            if np.isin(own, passage).sum() < least * len(own):
                continue
            score, first, last = align(own, passage)
            best = max(best, (score / (MATCH * len(own)), low + first, low + last))
        if best[0] >= least:
            out.append({"item": items.ids[i], "score": best[0], "first_word": best[1], "last_word": best[2]})
    for size, (prints, own) in enumerate(items.short, 1):
        if len(prints) and len(hashes) >= size:
            runs, first = np.unique(runs_of(hashes, size), return_index=True)
            at = np.minimum(np.searchsorted(runs, prints), len(runs) - 1)
            for i, k in zip(own[runs[at] == prints], first[at[runs[at] == prints]].tolist()):
                out.append({"item": items.ids[i], "score": 1.0, "first_word": k, "last_word": k + size - 1})
    return sorted(out, key=lambda m: m["item"])


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    least: float = 0.4,
    block_items: int = 20_000,
    text_col: str = "text",
) -> DataFrame:
    """Return ``docs`` with ``leaks``: the test items each text contains, with score and place in words.

    ``benchmark`` has (item_id, text).  The score is the alignment score over that of a
    perfect copy; ``least`` of it makes a leak.  Words are split at ASCII white space and
    A-Z lower-cased.  Items of one or two words are found where they stand unchanged.  A null or
    empty text has no leaks, and null or empty items are never found.  Copies with words
    added all over, such as two after every second word, share too few seeds and are missed.
    A column named ``leaks`` is replaced.

    Items are read in blocks of ``block_items``, one pass over the documents each.  A pass is
    written before the next one starts, so what a task holds stays bounded while the benchmark grows.
    """
    docs = docs.drop("leaks")
    item_ids = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    count = item_ids.count()
    blocks = -(-count // block_items)
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, blocks)))
    out = docs.withColumn("leaks", F.array().cast(MATCHES))
    schema = out.schema
    for k in range(blocks):
        rows = [tuple(r) for r in item_ids.where(part == k).orderBy("item_id", "text").collect()]
        if not rows:
            continue
        items = item_block(rows)

        def run(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at = batch.schema.get_field_index("leaks")
                before = batch["leaks"].to_pylist()
                found = [_matches(h, items, least) for h in document_words(text_bytes(batch, text_col))]
                yield batch.set_column(at, batch.schema.field(at), pa.array([[*b, *f] for b, f in zip(before, found)], batch.schema.field(at).type))

        out = out.mapInArrow(run, schema)
        if k < blocks - 1:
            out = stored(out, "leaks")
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **settings) -> DataFrame:
    """The documents without a leak, all columns unchanged."""
    kept = free_name(docs, "leaks")
    if kept != "leaks":  # keep a column of the caller that happens to have this name
        docs = docs.withColumnRenamed("leaks", kept)
    clean = find_leaks(docs, benchmark, text_col=text_col, **settings).where(F.size("leaks") == 0).drop("leaks")
    return clean.withColumnRenamed(kept, "leaks") if kept != "leaks" else clean
