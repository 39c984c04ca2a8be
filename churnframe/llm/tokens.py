"""Byte-pair encoding of whole texts, cut where no vocabulary token can reach across.

Merging only ever builds vocabulary tokens, so two neighbouring symbols that stand side by
side in no token mark a certain cut: what lies left and right of it can be encoded apart and
concatenated.  Texts fall apart into short fragments that recur all the time, and each task
encodes a fragment once.  The ids equal those of the tokenizer itself.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from churnframe.llm.tables import text_bytes

# Recent fragments that a task remembers, besides as many older ones.
REMEMBERED = 250_000
# Rows that a task works on at a time.
ROWS = 500


class _Remembered(dict):
    """A dictionary that works out missing entries and forgets those not asked for in a long time."""

    def __init__(self, work):
        self._work, self._older = work, {}

    def __missing__(self, key):
        value = self._older.get(key)
        if value is None:
            value = self._work(key)
        if len(self) >= REMEMBERED:
            self._older = dict(self)
            self.clear()
        self[key] = value
        return value


class FragmentEncoder:
    """A byte-level BPE tokenizer, given as the text of its JSON file, that encodes by fragments."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model = parts["model"]
        suffix = model.get("end_of_word_suffix") or ""
        self.tokenizer = Tokenizer.from_str(definition)
        self._normalizer, self._splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self._last = self.tokenizer.model
        # A fragment inside a word doesn't end it, so it is merged without the suffix of word ends.
        self._inner = Tokenizer.from_str(json.dumps(parts | {"model": model | {"end_of_word_suffix": None}})).model
        tokens = [t.removesuffix(suffix) for t in model["vocab"]]
        self._joined = {pair for t in tokens for pair in zip(t, t[1:])}
        self._special = re.compile("|".join(re.escape(t["content"]) for t in parts["added_tokens"]) or "(?!)")
        self._words = _Remembered(self._encode_word)
        # Ids of whole pieces are kept as packed numbers, so a text's ids are joined piece by piece.
        self._pieces = _Remembered(lambda piece: array("i", self._encode_piece(piece)).tobytes())
        names = {i: t for t, i in self.tokenizer.get_vocab(with_added_tokens=True).items()}
        self._names = pa.array([names.get(i) for i in range(max(names) + 1)])

        letters = [c for c in map(chr, range(256)) if c.isalpha()]
        white = set(ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(" \t\n\r\v\f")[0][0])
        # Whether white space never joins a token, and letters and full stops are words of their own.
        self._plain = not white.intersection(chain(*self._joined)) and len(self._split("".join(letters) + "., a")) == 3
        self._letters = {ord(c): "".join(self._split(c)) for c in letters}

    def _split(self, text: str) -> list[str]:
        """The words of a text as the tokenizer splits it, in the symbols that stand for its bytes."""
        if self._normalizer:
            text = self._normalizer.normalize_str(text)
        return [word for word, _ in self._splitter.pre_tokenize_str(text)]

    def _encode_word(self, word: str) -> list[int]:
        """Ids of one word in byte symbols, merged between its certain cuts."""
        begin, ids = 0, []
        for cut, pair in enumerate(zip(word, word[1:]), 1):
            if pair not in self._joined:
                ids += [t.id for t in self._inner.tokenize(word[begin:cut])]
                begin = cut
        return ids + [t.id for t in self._last.tokenize(word[begin:])]

    def _encode_piece(self, piece: bytes) -> list[int]:
        """Ids of a piece of text that no token crosses on either side."""
        text = piece.decode()
        core = text.rstrip(".,")
        if self._plain and core.isalpha() and max(core) <= "\xff":
            # Most pieces: one word of Latin letters, which are normalised one by one.
            ids = self._words[core.translate(self._letters)]
            return ids if core == text else ids + self._words[text[len(core) :]]
        if self._special.search(text):
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        return [i for word in self._split(text) for i in self._words[word]]

    def encode(self, text: bytes) -> bytes:
        """The ids of a whole text in UTF-8, four bytes each."""
        # Where white space joins nothing it is itself a certain cut.
        pieces = text.split() if self._plain else [text] if text else []
        return b"".join(map(self._pieces.__getitem__, pieces))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts of several lists of ids."""
        if self.tokenizer.decoder is None:
            ends = np.cumsum([0, *pc.list_value_length(ids).fill_null(0).to_pylist()], dtype=np.int32)
            return pc.binary_join(pa.ListArray.from_arrays(ends, self._names.take(ids.flatten())), " ")
        return pa.array([self.tokenizer.decode(i or [], skip_special_tokens=False) for i in ids.to_pylist()], pa.string())


@lru_cache(maxsize=2)
def _encoder(definition: str) -> FragmentEncoder:
    """One encoder per Python worker, so fragments stay known from task to task."""
    return FragmentEncoder(definition)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, ROWS) for batch in batches for at in range(0, batch.num_rows, ROWS))


def encode_texts(docs: DataFrame, tokenizer_file: str | Path, text_col: str = "text", ids_col: str = "ids", decoded_col: str | None = None) -> DataFrame:
    """Replace the text of every row by its token ids, without special tokens around them.

    ``tokenizer_file`` is the JSON file of a byte-level BPE tokenizer; the driver reads it and
    sends it to the tasks.  Strings of special tokens inside a text become their ids, as in the
    tokenizer itself.  With ``decoded_col`` the text that the ids decode to is added, as in
    ``decode_ids``.  A null or empty text has no ids; an empty table stays empty; other
    columns pass through, and one named like an added column is replaced.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    added = [ids_col, decoded_col] if decoded_col else [ids_col]
    rest = [c for c in docs.columns if c not in (text_col, *added)]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        for batch in _slices(batches):
            ids = [encoder.encode(t) for t in text_bytes(batch, text_col)]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32) // 4
            columns = [pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), np.int32))]
            if decoded_col:
                columns.append(encoder.decode(columns[0]))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in rest), *columns], names=[*rest, *added])

    types = zip(added, ("array<int>", "string"))
    schema = docs.select(*rest, *[F.lit(None).cast(kind).alias(name) for name, kind in types]).schema
    return docs.select(*rest, text_col).mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, tokenizer_file: str | Path, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Add the text that the tokenizer decodes from the ids of every row, special tokens included.

    Null or no ids give an empty text; other columns pass through, and one named like
    ``text_col`` is replaced.
    """
    spark = encoded.sparkSession
    definition = spark.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    kept = encoded.drop(text_col)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        for batch in _slices(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, encoder.decode(batch[ids_col])], names=[*batch.schema.names, text_col])

    return kept.mapInArrow(decode, kept.withColumn(text_col, F.lit("")).schema)
