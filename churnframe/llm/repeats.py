"""Exact removal of long repeated passages with a family of sparse suffix arrays.

Every window of ``length`` bytes picks one anchor, its sub-string of ``SEED``
bytes with the smallest fingerprint.  Equal windows pick equal anchors, so it is
enough to index the suffixes at anchors, about one position in thirty.  A run of
windows with one anchor is a *span*; a suffix array holds one entry per distinct
span, sorted by the fingerprints of the seed and of the whole span.

The arrays form a logarithmic family.  A new batch of documents gets its own
array and is merge-scanned against the arrays of the earlier batches; arrays that
hold equally many batches then merge into one, so an entry is rewritten only as
often as the number of batches doubles.  The scan tells

* spans that occurred earlier: all their windows are repeats;
* spans that share only the seed with others: their bytes are fetched and compared
  window by window, so matches that end inside a span are found to the byte.

Copies are dropped inside each task before anything is shuffled, so a passage found
in a third of all documents costs one entry per task.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnframe.llm.fingerprints import Fingerprints, mix
from churnframe.llm.tables import stored, text_bytes

SEED = 36
PIECE = 1 << 18
RANGES = "doc long, version int, start int, windows int"
ENTRIES = f"seed long, span long, {RANGES}"


def _slide_min(values: np.ndarray, width: int) -> np.ndarray:
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def _spans(data: np.ndarray, edges: np.ndarray, length: int):
    """Spans of the documents that lie end to end in ``data`` between ``edges``.

    Returns seed and span fingerprints, first window and number of windows.
    """
    if len(data) < length:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    prints = Fingerprints(data)
    seeds = prints.all_of(SEED)
    low = np.uint64((1 << 24) - 1)
    at = _slide_min((seeds & ~low) | np.arange(len(seeds), dtype=np.uint64), length - SEED + 1)
    anchor = (at & low).astype(np.int64)
    bad = np.zeros(len(anchor) + 1, np.int64)  # windows that cross from one document into the next
    inner = edges[1:-1]
    np.add.at(bad, np.clip(inner - length + 1, 0, len(anchor)), 1)
    np.add.at(bad, np.clip(inner, 0, len(anchor)), -1)
    anchor[np.cumsum(bad[:-1]) > 0] = -1
    first = np.flatnonzero(np.diff(anchor, prepend=-2))
    last = np.append(first[1:], len(anchor))
    real = anchor[first] >= 0
    first, last = first[real], last[real]
    return seeds[anchor[first]], prints.between(first, last - 1 + length), first, last - first


def _pieces(texts: list[bytes], length: int):
    """Texts put end to end in pieces of bounded size; long texts are cut so that each window is in one piece."""
    held, size = [], 0
    for row, text in enumerate(texts):
        for offset in range(0, max(1, len(text) - length + 1), PIECE):
            part = text[offset : offset + PIECE + length - 1]
            if size + len(part) > 2 * PIECE and held:
                yield held
                held, size = [], 0
            if len(part) >= length:
                held.append((row, offset, part))
                size += len(part)
    if held:
        yield held


def _index_batch(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("seed", pa.int64()), ("span", pa.int64()), ("doc", pa.int64()), ("version", pa.int32()), ("start", pa.int32()), ("windows", pa.int32())])
    for batch in batches:
        batch = batch.sort_by([("doc", "ascending"), ("version", "ascending")])
        doc, version = batch["doc"].to_numpy(), batch["version"].to_numpy()
        found = []
        for piece in _pieces(text_bytes(batch, "text"), length):
            rows, offsets, parts = zip(*piece)
            edges = np.cumsum([0, *map(len, parts)])
            seed, span, first, count = _spans(np.frombuffer(b"".join(parts), np.uint8), edges, length)
            part = np.searchsorted(edges, first, side="right") - 1
            found.append((seed, span, np.array(rows)[part], first - edges[part] + np.array(offsets)[part], count))
        if not found:
            continue
        seed, span, row, start, count = map(np.concatenate, zip(*found))
        doc, version = doc[row], version[row]
        _, one, which = np.unique(mix(seed) + span, return_index=True, return_inverse=True)
        one = one[which]
        # A later copy inside this batch is a repeat for certain: it needs no entry.  A repeated row is no later copy.
        again = (doc != doc[one]) | (version != version[one]) | (start != start[one])
        seed, span = seed.view(np.int64), span.view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(seed, mask=again), pa.array(span, mask=again), pa.array(doc), pa.array(version), pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32))],
            schema=schema,
        )


def _places(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Each row's place in the order of documents; rows that share an id differ by a checksum of the text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63))).alias("doc"), F.hash(text).alias("version"), text.alias("text"))


class SuffixFamily:
    """The suffix arrays of all batches so far."""

    def __init__(self, length: int):
        self.length = length
        self.levels: list[tuple[int, DataFrame]] = []

    def add(self, places: DataFrame, last: bool = False) -> DataFrame:
        """Scan a batch of later documents against the family, then take it in (unless it is the ``last``).

        Returns ranges of windows with ``repeat`` true (they occurred earlier) or
        false (compare them byte by byte), then with ``seed`` and ``contexts``.
        """
        index = functools.partial(_index_batch, length=self.length)
        entries = places.where(F.octet_length("text") >= self.length).mapInArrow(index, ENTRIES).withColumn("fresh", F.lit(True))
        size, merged = 1, []
        while self.levels and self.levels[-1][0] == size and not last:
            size, merged = 2 * size, [*merged, self.levels.pop()[1]]
        old = [t.withColumn("stays", F.lit(False)) for _, t in self.levels] + [t.withColumn("stays", F.lit(True)) for t in merged]
        pool = functools.reduce(DataFrame.unionByName, [t.withColumn("fresh", F.lit(False)) for t in old], entries.withColumn("stays", F.lit(True)))
        same = Window.partitionBy("seed", "span").orderBy("doc", "version", "start")
        alike = Window.partitionBy("seed")
        scanned = (
            pool.where(F.col("seed").isNotNull())
            .repartition("seed")
            .withColumn("nth", F.rank().over(same))
            .withColumn("contexts", F.sum((F.col("nth") == 1).cast("int")).over(alike).cast("int"))
            .withColumn("news", F.max(F.col("fresh") & (F.col("nth") == 1)).over(alike))
        )
        repeat = F.col("nth") > 1
        unclear = ~repeat & (F.col("contexts") > 1) & F.col("news")
        keep = F.lit(False) if last else ~repeat & F.col("stays")
        cols = ["seed", "span", "doc", "version", "start", "windows", "contexts"]
        level = stored(
            scanned.select(*cols, repeat.alias("repeat"), unclear.alias("unclear"), keep.alias("keep"))
            .where("keep or unclear or repeat")
            .withColumn("span", F.when(F.col("keep"), F.col("span")))
            .unionByName(pool.where(F.col("seed").isNull()).select(*cols[:-1], F.lit(1).alias("contexts"), F.lit(True).alias("repeat"), F.lit(False).alias("unclear"), F.lit(False).alias("keep"))),
            "suffixes",
        )
        if not last:
            self.levels.append((size, level.where("keep").select(*cols[:-1])))
        return level.where("repeat or unclear").select("doc", "version", "start", "windows", "seed", "contexts", "repeat")


def _compare_windows(batches: Iterator[pa.RecordBatch], length: int, hold: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Ranges of windows that occurred earlier under the same seed; rows come sorted by seed."""

    def compare(table: pa.Table) -> pa.RecordBatch:
        parts = table["bytes"].to_pylist()
        count = np.array([len(x) - length + 1 for x in parts])
        begin = np.cumsum([0, *map(len, parts)])[:-1]
        owner = np.repeat(np.arange(len(parts)), count)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        prints = Fingerprints(np.frombuffer(b"".join(parts), np.uint8)).all_of(length)[begin[owner] + offset]
        doc, version, start = (table[c].to_numpy()[owner] for c in ("doc", "version", "start"))
        start = start + offset
        order = np.lexsort((start, version, doc, prints))
        p, d, v, s = prints[order], doc[order], version[order], start[order]
        head = np.flatnonzero(np.append(True, p[1:] != p[:-1]))
        one = np.repeat(head, np.diff(np.append(head, len(p))))
        again = np.zeros(len(p), bool)
        again[order] = (d != d[one]) | (v != v[one]) | (s != s[one])
        edge = np.append(True, (owner[1:] != owner[:-1]) | (again[1:] != again[:-1]))
        first = np.flatnonzero(edge)
        size = np.diff(np.append(first, len(again)))
        first, size = first[again[first]], size[again[first]]
        return pa.RecordBatch.from_arrays(
            [pa.array(doc[first]), pa.array(version[first]), pa.array(start[first].astype(np.int32)), pa.array(size.astype(np.int32))],
            names=["doc", "version", "start", "windows"],
        )

    held, size = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        size += batch.nbytes
        if size >= hold:
            table = pa.Table.from_batches(held)
            seeds = table["seed"].to_numpy()
            cut = int(np.searchsorted(seeds, seeds[-1]))  # the last seed may go on in the next batch
            if cut:
                yield compare(table.slice(0, cut))
            held = table.slice(cut).to_batches()
            size = sum(b.nbytes for b in held)
    if held:
        yield compare(pa.Table.from_batches(held))


def _repeats_in_spans(places: DataFrame, unclear: DataFrame, length: int, max_contexts: int) -> DataFrame:
    """Compare the windows of spans that share a seed, byte by byte."""
    asked = unclear.groupBy("doc", "version").agg(F.collect_set(F.struct("start", "windows", "seed", "contexts")).alias("asked"))
    data = F.col("text").cast("binary")
    cut = F.transform("asked", lambda s: F.struct(s["seed"].alias("seed"), s["contexts"].alias("contexts"), s["start"].alias("start"), F.substring(data, s["start"] + 1, s["windows"] + length - 1).alias("bytes")))
    spans = stored(places.join(asked, ["doc", "version"]).select("doc", "version", F.inline(cut)), "spans")
    few = (
        spans.where(F.col("contexts") <= max_contexts)
        .repartition("seed")
        .sortWithinPartitions("seed")
        .mapInArrow(functools.partial(_compare_windows, length=length), RANGES)
    )
    # A seed with very many surroundings is dealt out by whole windows instead, summed before the shuffle.
    offsets = F.sequence(F.lit(0), F.octet_length("bytes") - length)
    single = (
        spans.where(F.col("contexts") > max_contexts)
        .select("doc", "version", "start", "bytes", F.explode(offsets).alias("k"))
        .select("doc", "version", (F.col("start") + F.col("k")).alias("start"), F.md5(F.substring("bytes", F.col("k") + 1, F.lit(length))).alias("window"))
    )
    place = F.struct("doc", "version", "start")
    first = single.groupBy("window").agg(F.min(place).alias("first"))
    many = single.join(first, "window").where(place > F.col("first")).select("doc", "version", "start", F.lit(1).alias("windows"))
    return few.unionByName(many)


def _cut(batches: Iterator[pa.RecordBatch], length: int, out: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed, runs = [], [], []
        for text, ranges in zip(text_bytes(batch, out[0]), batch.column(out[1])):
            if not ranges.is_valid:
                kept.append(text), removed.append(0), runs.append(0)
                continue
            at = ranges.values.flatten()
            change = np.zeros(len(text) + 1, np.int32)
            first = at[0].to_numpy()
            np.add.at(change, first, 1)
            np.add.at(change, first + at[1].to_numpy() + length - 1, -1)
            gone = np.cumsum(change[:-1]) > 0
            kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
            removed.append(int(gone.sum()))
            runs.append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
        columns = {n: batch.column(n) for n in batch.schema.names if n not in out[:2]}
        columns |= {out[0]: pa.array(kept, pa.binary()), out[2]: pa.array(removed, pa.int64()), out[3]: pa.array(runs, pa.int64())}
        yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def remove_repeats(
    docs: DataFrame,
    length: int = 100,
    batches: int = 4,
    max_contexts: int = 10_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cut every byte that lies in a ``length``-byte string which also starts earlier.

    Earlier means in a document with a smaller id, or further left in the same
    document; matches never cross documents and are judged on the input.  Returns
    ``id_col``, ``kept`` (the remaining bytes: cuts may fall inside a character),
    ``n_bytes``, ``n_removed`` and ``n_spans`` (maximal removed runs).

    The documents enter the index in ``batches`` by rising id.  A null text is
    empty; a null id comes before all others.  Rows with one id and different
    texts are ordered by a checksum of the text; exact repeats of a row are one
    document and get the same result.  An empty table gives an empty table.
    """
    if length <= SEED:
        raise ValueError(f"length must be above {SEED}")
    places = _places(docs, id_col, text_col)
    bounds = places.agg(F.percentile_approx("doc", [k / batches for k in range(1, batches)] or [0.5], 1000)).first()[0] or []
    bounds = sorted(set(bounds[: batches - 1]))
    family, found = SuffixFamily(length), []
    for k in range(len(bounds) + 1):
        part = places
        if k:
            part = part.where(F.col("doc") > bounds[k - 1])
        if k < len(bounds):
            part = part.where(F.col("doc") <= bounds[k])
        found.append(family.add(part, last=k == len(bounds)))
    findings = functools.reduce(DataFrame.unionByName, found)
    inside = _repeats_in_spans(places, findings.where("not repeat"), length, max_contexts)
    ranges = findings.where("repeat").select("doc", "version", "start", "windows").unionByName(inside)
    per_doc = stored(ranges.groupBy("doc", "version").agg(F.collect_list(F.struct("start", "windows")).alias("ranges")), "repeats")
    joined = (
        places.withColumn("id", F.when(F.col("doc") != -(2**63), F.col("doc")))
        .join(per_doc, ["doc", "version"], "left")
        .select("id", "text", F.octet_length("text").cast("long").alias("n_bytes"), "ranges")
    )
    cut = functools.partial(_cut, length=length, out=["text", "ranges", "n_removed", "n_spans"])
    out = joined.mapInArrow(cut, "id long, n_bytes long, text binary, n_removed long, n_spans long")
    return out.select(F.col("id").alias(id_col), F.col("text").alias("kept"), "n_bytes", "n_removed", "n_spans")
