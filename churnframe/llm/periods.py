"""Repetition inside texts: every run of words that repeats with a fixed period.

A run is a stretch of words in which each word equals the one a period earlier, at least
twice as long as its smallest period, and which no neighbouring word extends.  The texts at
hand are compressed together: the pairs of neighbouring symbols that occur most often become
symbols of a grammar, round after round, until hardly any pair repeats; what is left is paired up
too, so that each text is one symbol.  Every run lies across the middle of the smallest symbol that
holds it.  So runs are searched once per symbol, around its middle, and carried over to
all places where the symbol stands.  Pieces of a run that goes on outside a symbol give way to the
whole run, which a larger symbol holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnframe.llm.fingerprints import mix
from churnframe.llm.tables import text_bytes

LEAST_WORDS = 12
# A run of 12 words or more, and of two periods or more, repeats at least so many words in a row.
SEED = 6
# Words of repetitive texts that one task compresses together, unless a single text has more.
TOGETHER = 200_000
RUNS = "array<struct<start:long,length:long,period:long>>"


def _names(*keys: np.ndarray) -> np.ndarray:
    """Number the distinct combinations of ``keys`` from 0."""
    combined = keys[0].astype(np.int64)
    for key in keys[1:]:
        combined = combined * (int(key.max(initial=0)) + 1) + key
    return np.unique(combined, return_inverse=True)[1].astype(np.int64)


class Repeats:
    """Names for all stretches of 1, 2, 4, 8... symbols: equal names, equal stretches."""

    def __init__(self, symbols: np.ndarray):
        self.levels = [symbols]
        while len(self.levels[-1]) > (width := 1 << (len(self.levels) - 1)):
            last = self.levels[-1]
            longer = _names(last[:-width], last[width:])
            if longer.max(initial=-1) + 1 == len(longer):
                break
            self.levels.append(longer.astype(np.int32))

    def forward(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols from ``a`` on equal those from ``b`` on."""
        done = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.levels))):
            names = self.levels[k]
            inside = np.maximum(a, b) + done < len(names)
            at = np.flatnonzero(inside)
            at = at[names[a[at] + done[at]] == names[b[at] + done[at]]]
            done[at] += 1 << k
        return done

    def backward(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols before ``a`` equal those before ``b``."""
        done = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.levels))):
            names, width = self.levels[k], 1 << k
            at = np.flatnonzero(np.minimum(a, b) - done >= width)
            at = at[names[a[at] - done[at] - width] == names[b[at] - done[at] - width]]
            done[at] += width
        return done


def compress(symbols: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Build the grammar: all places where a symbol made of two others stands.

    Returns the symbol, its begin, middle and end for each place.  Pairs never span two texts.
    """
    begin, end = np.arange(len(symbols)), np.arange(1, len(symbols) + 1)
    fresh, least, places = int(symbols.max(initial=-1)) + 1, 2, []
    while True:
        same = np.flatnonzero(text_of[begin[:-1]] == text_of[begin[1:]])
        pair = _names(symbols[same], symbols[same + 1])
        # Of overlapping equal pairs, as in a row of one word, every other one counts.
        first = np.ones(len(same), bool)
        first[1:] = (pair[1:] != pair[:-1]) | (same[1:] != same[:-1] + 1)
        head = np.maximum.accumulate(np.where(first, np.arange(len(same)), 0))
        usable = (np.arange(len(same)) - head) % 2 == 0
        same, pair = same[usable], pair[usable]
        often = np.bincount(pair)[pair] if len(pair) else pair
        # Ties are broken by a scattered value, new in each round, so that neighbouring pairs don't form long chains.
        scattered = mix(pair.astype(np.uint64) + np.uint64(fresh)) >> np.uint64(32)
        weight = np.zeros(len(symbols) + 2, np.int64)
        weight[same + 1] = np.where(often >= least, (often << 32) + scattered.astype(np.int64), 0)
        chosen = same[(weight[same + 1] > weight[same]) & (weight[same + 1] > weight[same + 2])]
        if least == 2 and len(chosen) * 200 < len(symbols):
            least = 1
            continue
        if not len(same):
            break
        if not len(chosen):
            fresh += 1
            continue
        made = fresh + _names(symbols[chosen], symbols[chosen + 1])
        fresh = int(made.max()) + 1
        places.append((made, begin[chosen], begin[chosen + 1], end[chosen + 1]))
        symbols[chosen], end[chosen] = made, end[chosen + 1]
        symbols, begin, end = (np.delete(x, chosen + 1) for x in (symbols, begin, end))
    if not places:
        return (np.zeros(0, np.int64),) * 4
    return tuple(map(np.concatenate, zip(*places)))


def _pairs(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All (row, value) with ``low[row] <= value < high[row]``."""
    count = np.maximum(high - low, 0)
    row = np.repeat(np.arange(len(low)), count)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + low[row]


def find_runs(symbols: np.ndarray, text_of: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """All runs of ``least`` symbols or more as rows (start, end, period), by start and then period.

    ``text_of`` numbers the text of each symbol, ascending; no run spans two texts.  ``least``
    is 12 or more.
    """
    none = np.zeros((0, 3), np.int64)
    if len(symbols) < least:
        return none
    # A symbol of its own ends each text, so nothing equal reaches across.
    ends = np.flatnonzero(np.append(text_of[1:] != text_of[:-1], True)) + 1
    symbols = np.insert(symbols, ends, int(symbols.max()) + 1 + np.arange(len(ends)))
    text_of = np.insert(text_of, ends, text_of[ends - 1])
    repeats = Repeats(symbols)
    if len(repeats.levels) < 3:
        return none
    four = repeats.levels[2]
    seeds = _names(four[:-2], four[2:])
    order = np.argsort(seeds, kind="stable")
    # Seeds by value and place as one sorted number, so all equal ones in a range of places are neighbours.
    size = len(symbols) + 1
    sorted_seeds = seeds[order] * size + order

    symbol, begin, middle, end = compress(symbols.copy(), text_of)
    once = np.unique(symbol, return_index=True)[1]
    once = once[end[once] - begin[once] >= least]
    found = []
    for part in np.array_split(once, 1 + int((end[once] - begin[once]).sum()) // (4 * TOGETHER)):
        node, place = _pairs(np.maximum(middle[part] - SEED + 1, begin[part]), np.minimum(middle[part] + 1, len(seeds)))
        low = np.searchsorted(sorted_seeds, seeds[place] * size + begin[part[node]])
        high = np.searchsorted(sorted_seeds, seeds[place] * size + end[part[node]] - SEED + 1)
        row, other = _pairs(low, high)
        period = np.abs(order[other] - place[row])
        key = np.unique(node[row[period > 0]] * size + period[period > 0])
        node, period = part[key // size], key % size
        # The run across the middle with this period, inside the symbol: once from the middle on, once from a period before.
        for shift in (0, 1):
            a = middle[node] - shift * period
            ok = (a >= begin[node]) & (a + period < end[node])
            n, p, a = node[ok], period[ok], a[ok]
            start = np.maximum(a - repeats.backward(a, a + p), begin[n])
            stop = np.minimum(a + p + repeats.forward(a, a + p), end[n])
            keep = (stop - start >= np.maximum(least, 2 * p)) & (start < middle[n]) & (stop > middle[n])
            found.append(np.stack([symbol[n], start - begin[n], stop - begin[n], p], 1)[keep])
    found = np.unique(np.concatenate(found), axis=0)
    if not len(found):
        return none
    # To every place of each symbol.
    by_symbol = np.argsort(symbol, kind="stable")
    names = symbol[by_symbol]
    row, other = _pairs(np.searchsorted(names, found[:, 0]), np.searchsorted(names, found[:, 0], "right"))
    at = begin[by_symbol[other]]
    start, stop, period = at + found[row, 1], at + found[row, 2], found[row, 3]
    # Pieces that go on outside their symbol are part of a longer run that is found as well.
    whole = ((start == 0) | (symbols[start - 1] != symbols[start - 1 + period])) & (symbols[stop] != symbols[stop - period])
    runs = np.unique(np.stack([start, stop, period], 1)[whole], axis=0)
    # The same stretch also repeats with multiples of its smallest period.
    smallest = np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(1)) if len(runs) else np.zeros(0, bool)
    runs = runs[smallest]
    runs[:, :2] -= text_of[runs[:, :1]] - text_of[0]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _repeats_a_seed(hashes: np.ndarray) -> bool:
    """Whether any stretch of ``SEED`` words occurs twice; without one there is no run."""
    if len(hashes) < 2 * SEED:
        return False
    seeds = hashes[: len(hashes) - SEED + 1].copy()
    for k in range(1, SEED):
        seeds = mix(seeds) + hashes[k : k + len(seeds)]
    seeds.sort()
    return bool((seeds[1:] == seeds[:-1]).any())


def runs_of_texts(texts: list[list[bytes]], least: int = LEAST_WORDS) -> list[np.ndarray]:
    """The runs of each text, given as its words: rows (start, length, period), by start and then period."""
    out = [np.zeros((0, 3), np.int64)] * len(texts)
    hashes = (np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64) for words in texts)
    repetitive = [i for i, h in enumerate(hashes) if _repeats_a_seed(h)]
    while repetitive:
        taken, size = [], 0
        while repetitive and (not taken or size + len(texts[repetitive[-1]]) <= TOGETHER):
            taken.append(repetitive.pop())
            size += len(texts[taken[-1]])
        number = dict(zip(set().union(*(texts[i] for i in taken)), count()))
        symbols = np.fromiter(map(number.__getitem__, chain.from_iterable(texts[i] for i in taken)), np.int64, size)
        lengths = [len(texts[i]) for i in taken]
        begin = np.cumsum([0, *lengths])
        runs = find_runs(symbols, np.repeat(np.arange(len(taken)), lengths), least)
        for i, a, b in zip(taken, begin[:-1], begin[1:]):
            own = runs[np.searchsorted(runs[:, 0], a) : np.searchsorted(runs[:, 0], b)]
            out[i] = np.stack([own[:, 0] - a, own[:, 1] - own[:, 0], own[:, 2]], 1)
    return out


def _collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words outside of runs and the first period of each run."""
    if not len(runs):
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)])


def mark_runs(docs: DataFrame, text_col: str = "text", least: int = LEAST_WORDS) -> DataFrame:
    """Add the ``runs`` of each text and replace the text by its words without the repetition.

    Words are what ASCII white space separates, numbered from 0.  ``runs`` lists every run of
    ``least`` words (12 or more) with start, length and smallest period.  The new text keeps the words that
    no run holds after its first period, joined by one space.  A null or empty text has
    no runs and becomes empty; an empty table stays empty; repeated rows are judged alike;
    other columns pass through, and one named ``runs`` is replaced.
    """
    if least < LEAST_WORDS:
        raise ValueError(f"runs of fewer than {LEAST_WORDS} words aren't searched")
    rest = [c for c in docs.columns if c not in (text_col, "runs")]
    row = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.split() for t in text_bytes(batch, text_col)]
            runs = runs_of_texts(texts, least)
            flat = np.concatenate(runs) if runs else np.zeros((0, 3), np.int64)
            ends = np.cumsum([0, *map(len, runs)], dtype=np.int32)
            listed = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([pa.array(c) for c in flat.T], fields=list(row)))
            kept = pa.array([_collapse(*pair) for pair in zip(texts, runs)], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in rest), kept, listed], names=[*rest, text_col, "runs"])

    schema = docs.select(*rest, text_col, F.lit(None).cast(RUNS).alias("runs")).schema
    return docs.select(*rest, text_col).mapInArrow(mark, schema)


def summarize_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """Per document: how many runs it has, its longest one, and digests of all runs and of the text without repetition.

    ``start`` is a word number and ``exponent_milli`` how often the period fits, in
    thousandths; all four columns of the longest run are null where there is none.  Of equally
    long runs the first counts.
    """
    text = mark_runs(docs.select("doc_id", "text"), least=least)
    ranked = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    longest = text.withColumn("longest", F.array_max(ranked))
    return longest.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.before")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.shorter")).alias("period"),
        F.expr("1000 * longest.length div -longest.shorter").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
    )
