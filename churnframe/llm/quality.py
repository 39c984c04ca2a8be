"""Quality scores of documents: boosted trees over statistics of the whole text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnframe.llm.boosting import Trees, train
from churnframe.llm.fingerprints import words
from churnframe.llm.tables import free_name, text_bytes

FEATURES = [
    "log_words", "word_length", "word_length_spread", "longest_word", "distinct_words", "top_word", "letters", "capitals", "digits",
    "stops", "commas", "symbols", "bars", "non_ascii", "log_lines", "words_per_line", "short_lines", "distinct_lines", "marked_words",
]
_CLASS = np.zeros((8, 256), bool)
for _row, _set in enumerate(["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".!?", ",;:", "#$%&*@^~<>{}[]=+_\\/", "|"]):
    _CLASS[_row, [ord(c) for c in _set]] = True
_CLASS[7, 128:] = True


def statistics(text: bytes) -> list[float]:
    """The features of one text, in the order of ``FEATURES``; an empty text has zeros throughout."""
    hashes, starts, ends, _ = words([text])
    if not len(hashes):
        return [0.0] * len(FEATURES)
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    low, up, digit, stop, comma, symbol, bar, high = (_CLASS @ counts).tolist()
    size, n = ends - starts, len(hashes)
    _, repeats = np.unique(hashes, return_counts=True)
    lines = text.split(b"\n")
    full = [x for x in lines if x.strip()]
    last = np.frombuffer(text + b" ", np.uint8)[ends - 1]
    return [
        np.log1p(n), size.mean(), size.std(), min(size.max(), 200), len(repeats) / n, repeats.max() / n, (low + up + high) / len(text),
        up / n, digit / n, stop / n, comma / n, symbol / n, bar / n, high / len(text), np.log1p(len(full)), min(n / len(full), 500),
        sum(len(x) < 30 for x in full) / len(full), len(set(full)) / len(full), _CLASS[5][last].mean(),
    ]


def fit_quality(labelled: DataFrame, text_col: str = "text") -> Trees:
    """Learn from ``labelled`` (text, label 0 or 1), a bounded table.

    The trees are fitted on the driver, so pass a sample where labels are many.  Rows
    with another label or none are left out.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array([statistics(t) for t in text_bytes(batch, "text")], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["label"], values], names=["label", "features"])

    rows = labelled.where("label in (0, 1)").select(F.col(text_col).alias("text"), F.col("label").cast("double").alias("label"))
    sample = rows.mapInArrow(measure, "label double, features array<double>").toPandas().sort_values("features", kind="stable")
    return train(np.array(sample["features"].tolist(), float).reshape(-1, len(FEATURES)), sample["label"].to_numpy(float))


def held_out(key: Column, folds: int = 5) -> Column:
    """Whether a key belongs to the fold that no model learns from; a null key doesn't."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == 0, F.lit(False))


def score_quality(docs: DataFrame, model: Trees, score_col: str = "score", text_col: str = "text") -> DataFrame:
    """Add ``score_col``, the probability of label 1, replacing a column of that name.

    Texts are read whole; null is empty, and an empty text has a score too.  Scores are
    computed next to the texts, without a join, so rows with null or repeated ids are
    judged one by one.
    """
    docs = docs.drop(score_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = np.array([statistics(t) for t in text_bytes(batch, text_col)])
                yield batch.append_column(score_col, pa.array(model.score(rows)))

    return docs.mapInArrow(run, docs.withColumn(score_col, F.lit(0.0)).schema)


def keep_quality(docs: DataFrame, model: Trees, least: float, text_col: str = "text") -> DataFrame:
    """The documents with a score of ``least`` or more, all columns unchanged."""
    score = free_name(docs, "_score")
    return score_quality(docs, model, score, text_col).where(F.col(score) >= least).drop(score)
