"""Mixing documents to target weights with soft domain membership.

A classifier learned from a labelled table gives every document a probability for each
domain.  Then each document gets a nonnegative rate, how often it should appear, such
that the expected tokens of every domain meet their targets.  The rates solve a least
squares problem by projected gradients: every document moves along the same step per
domain, weighted with its own probabilities, and is pushed back to the lowest allowed
rate.  A round is one pass over a small table that returns sums per pair of domains, so
nothing that grows with the documents reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnframe.llm.fingerprints import document_words
from churnframe.llm.tables import stored, text_bytes


UNLABELLED = "unlabelled"


@dataclass(frozen=True)
class DomainModel:
    """Softmax regression on the presence of chosen words."""

    domains: list[str]
    words: np.ndarray
    weights: np.ndarray
    start: np.ndarray

    def probabilities(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Number of words and probability per domain of each text; without known words, the domains' shares."""
        count, logits = np.zeros(len(texts), np.int64), np.tile(self.start, (len(texts), 1))
        for row, hashes in enumerate(document_words(texts)):
            count[row] = len(hashes)
            if len(self.words) and len(hashes):
                own = np.unique(hashes)
                at = np.minimum(np.searchsorted(self.words, own), len(self.words) - 1)
                logits[row] += self.weights[at[self.words[at] == own]].sum(axis=0)
        return count, _softmax(logits)


def _softmax(logits: np.ndarray) -> np.ndarray:
    out = np.exp(logits - logits.max(axis=1, keepdims=True))
    return out / out.sum(axis=1, keepdims=True)


def _fit(doc: np.ndarray, word: np.ndarray, label: np.ndarray, domains: list[str], per_domain: int, rounds: int = 300) -> DomainModel:
    """``doc`` and ``word`` list which words each labelled document holds."""
    size = np.bincount(label, minlength=len(domains))
    # Most words occur in one or two documents and can't tell domains apart: they go before anything is counted per domain.
    _, at, times = np.unique(word, return_inverse=True, return_counts=True)
    common = times[at] >= 3
    doc, word = doc[common], word[common]
    known, at = np.unique(word, return_inverse=True)
    held = np.zeros((len(known), len(domains)))
    np.add.at(held, (at, label[doc]), 1)
    total = held.sum(axis=1, keepdims=True)
    share, rest = held / np.maximum(size, 1), (total - held) / np.maximum(len(label) - size, 1)
    mean = np.clip(total / max(1, len(label)), 1e-9, 1 - 1e-9)
    score = np.abs(share - rest) / np.sqrt(mean * (1 - mean) * (1 / np.maximum(size, 1) + 1 / np.maximum(len(label) - size, 1)))
    pick = np.unique(np.argsort(-score, axis=0, kind="stable")[:per_domain])
    pick = pick[score[pick].max(axis=1) > 2] if len(pick) else pick
    place = np.full(len(known), -1)
    place[pick] = np.arange(len(pick))
    x = np.zeros((len(label), len(pick)), np.float32)
    kept = place[at] >= 0
    x[doc[kept], place[at[kept]]] = 1
    y = np.eye(len(domains), dtype=np.float32)[label]
    start = np.log((size + 0.5) / (size.sum() + 0.5 * len(domains)))
    w, m, v = (np.zeros((len(pick), len(domains)), np.float32) for _ in range(3))
    for k in range(1, rounds + 1 if len(pick) else 1):
        slope = x.T @ (_softmax(x @ w + start) - y).astype(np.float32) / len(label) + 1e-4 * w
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        w -= 0.05 * (m / (1 - 0.9**k)) / (np.sqrt(v / (1 - 0.99**k)) + 1e-8)
    return DomainModel(domains, known[pick], w.astype(float), start)


def fit_domains(labelled: DataFrame, words_per_domain: int = 200, text_col: str = "text") -> DomainModel:
    """Learn domains from ``labelled`` (text, domain), a bounded table.

    The model is fitted on the driver, so pass a sample where labels are many.  Rows
    without a domain are left out.  Without any labels all documents belong to one domain, ``unlabelled``.
    """

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [np.unique(h).view(np.int64) for h in document_words(text_bytes(batch, "text"))]
            mark = pa.array([int(np.bitwise_xor.reduce(h, initial=0)) for h in held], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["domain"], mark, pa.array(held, pa.list_(pa.int64()))], names=["domain", "mark", "words"])

    rows = labelled.where("domain is not null").select(F.col(text_col).alias("text"), "domain")
    sample = rows.mapInArrow(distinct_words, "domain string, mark long, words array<long>").toArrow()
    sample = sample.sort_by([("domain", "ascending"), ("mark", "ascending")])
    domains = sorted(set(sample["domain"].to_pylist()))
    if not domains:
        return DomainModel([UNLABELLED], np.zeros(0, np.uint64), np.zeros((0, 1)), np.zeros(1))
    label = np.searchsorted(domains, sample["domain"].to_pylist())
    words = sample["words"].combine_chunks()
    doc = np.repeat(np.arange(len(label)), words.value_lengths().to_numpy())
    return _fit(doc, words.flatten().to_numpy().view(np.uint64), label, domains, words_per_domain)


@dataclass(frozen=True)
class Mix:
    """Fitted rates: a document's rate follows from its domain probabilities and the steps taken."""

    model: DomainModel
    wanted: np.ndarray
    steps: np.ndarray
    floor: float
    other: np.ndarray

    def rates(self, probability: np.ndarray) -> np.ndarray:
        """Rates by row of probabilities; ``other`` has those of documents that most likely belong to an unwanted domain."""
        own, out = self.soft(probability)
        rate = np.full(len(own), max(1.0, self.floor))
        for step in self.steps:
            rate = np.maximum(self.floor, rate + own @ step)
        return np.where(out, self.other[probability.argmax(axis=1)], rate)

    def soft(self, probability: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities over the wanted domains alone, and which rows belong to an unwanted one."""
        out = ~self.wanted[probability.argmax(axis=1)] if len(probability) else np.zeros(0, bool)
        own = probability[:, self.wanted] + 1e-12
        return own / own.sum(axis=1, keepdims=True), out


def fit_mix(docs: DataFrame, model: DomainModel, weights: dict[str, float], floor: float = 0.0, rounds: int = 25, tolerance: float = 0.002, text_col: str = "text", left_out: set[str] | None = None) -> Mix:
    """Fit document rates so that the domains' expected tokens stand to each other like ``weights``.

    Documents of domains without a weight get rate 0 or, if ``left_out`` names the domains to
    leave out, rate 1 in all others.  The total is the smallest at which
    no wanted domain has to shrink; no rate falls below ``floor``.  Domains that no document
    belongs to can't be filled and are ignored.  If no known domain has a weight there is no target
    to meet, and every document that isn't left out keeps rate 1.
    """
    wanted = np.array([weights.get(d, 0) > 0 for d in model.domains])
    other = np.array([float(left_out is not None and d not in left_out) for d in model.domains])
    if not wanted.any():
        kept = np.array([d not in (left_out or ()) for d in model.domains])
        return Mix(model, kept, np.zeros((0, int(kept.sum()))), floor, np.zeros(len(kept)))
    mix = Mix(model, wanted, np.zeros((0, int(wanted.sum()))), floor, other)

    def soften(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count, probability = model.probabilities(text_bytes(batch, "text"))
            yield pa.RecordBatch.from_arrays([pa.array(count), pa.array(list(probability), pa.list_(pa.float64()))], names=["n", "p"])

    soft = stored(docs.select(F.col(text_col).alias("text")).mapInArrow(soften, "n long, p array<double>"), "domains")
    share = np.array([weights[d] for d, w in zip(model.domains, wanted) if w], float)
    goal = None
    for _ in range(rounds):

        def sums(batches: Iterator[pa.RecordBatch], mix=mix) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(share) + 1, len(share)))
            for batch in batches:
                if batch.num_rows:
                    p = np.stack(batch["p"].to_numpy(zero_copy_only=False))
                    own, out = mix.soft(p)
                    rate, n = mix.rates(p), np.where(out, 0, batch["n"].to_numpy())
                    total[0] += (rate * n) @ own
                    # Documents on the floor don't take part in the next step.
                    moving = np.where(rate > mix.floor, n, 0) if len(mix.steps) else n
                    total[1:] += (own * moving[:, None]).T @ own
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "value"])

        cells = {r["cell"]: r["value"] for r in soft.mapInArrow(sums, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).collect()}
        total = np.array([cells.get(k, 0.0) for k in range((len(share) + 1) * len(share))]).reshape(len(share) + 1, -1)
        have, pairs = total[0], total[1:]
        filled = have > 1e-6 * max(1.0, have.sum())
        if goal is None:
            goal = np.where(filled, share * max((have / share)[filled], default=0.0), 0.0)
        gap = np.where(filled, goal - have, 0.0)
        if np.abs(gap).sum() <= tolerance * goal.sum():
            break
        step = np.linalg.lstsq(pairs + 1e-6 * np.trace(pairs) * np.eye(len(share)), gap, rcond=None)[0]
        mix = Mix(model, wanted, np.vstack([mix.steps, step]), floor, other)
    return mix


def apply_mix(docs: DataFrame, mix: Mix, text_col: str = "text") -> DataFrame:
    """Add ``domain`` (the likeliest), ``n_words``, ``rate`` and ``copies``, replacing columns of those names.

    ``copies`` is the rate rounded up or down at random, by a hash of the text, so that it
    meets the rate on average.  A null or empty text has no words and belongs to the
    domains in proportion to their labelled documents.
    """
    docs = docs.drop("domain", "n_words", "rate", "copies")
    schema = docs.withColumns({"domain": F.lit("").cast("string"), "n_words": F.lit(0).cast("long"), "rate": F.lit(0.0)}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                count, p = mix.model.probabilities(text_bytes(batch, text_col))
                best = pa.array([mix.model.domains[k] for k in p.argmax(axis=1)])
                yield batch.append_column("domain", best).append_column("n_words", pa.array(count)).append_column("rate", pa.array(mix.rates(p)))

    chance = F.pmod(F.xxhash64(F.coalesce(F.col(text_col), F.lit("")), F.lit("copies")), F.lit(1_000_000)) / 1_000_000
    return docs.mapInArrow(run, schema).withColumn("copies", F.floor(F.col("rate") + chance).cast("long"))
