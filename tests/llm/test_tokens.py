"""Token ids by fragments equal those of the tokenizer itself, which is the brute-force version."""

from __future__ import annotations

import hashlib
import os
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from churnframe.llm import jobs
from churnframe.llm.tables import read_table
from churnframe.llm.tokens import decode_ids, encode_texts

FILES = ("word_bpe_49k.json", "byte_bpe_50k.json")
# Made-up pieces: contractions, white space of all kinds, marks that compose, special tokens, scripts without spaces.
PIECES = [*"aAbBzqxj'.,!  \t\n\x0b\x0c\x1c\x85\xa0　éÉßİΣσ́０１²Ⅷ日本語😀‍٣\x00", "'s", "'LL", "é", "ǅ", "ﬁ", "the ", "qx", "<|endoftext|>"]


def _file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", FILES)
def test_ids_and_texts_equal_the_tokenizer(frame, name):
    rng = random.Random(3)
    texts = [None, "", " ", "a" * 30_000, "the cat " * 20_000] + ["".join(rng.choices(PIECES, k=rng.randint(1, 40))) for _ in range(3000)]
    rows = [(i, t, "x", 7) for i, t in enumerate(texts)] + [(5, texts[5], "x", 7)]
    docs = frame(rows, "doc_id long, text string, lang string, ids int")
    encoded = encode_texts(docs, _file(name))
    assert encoded.columns == ["doc_id", "lang", "ids"]
    tokenizer = Tokenizer.from_file(str(_file(name)))
    found = decode_ids(encoded, _file(name)).collect()
    assert len(found) == len(rows)
    for row in found:
        want = tokenizer.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["ids"] == want and row["lang"] == "x"
        assert row["text"] == tokenizer.decode(want, skip_special_tokens=False)


def test_empty_table(frame):
    assert decode_ids(encode_texts(frame([]), _file(FILES[0])), _file(FILES[0])).collect() == []


def test_digests_of_the_sample(spark, sample_dir):
    tokenizer = Tokenizer.from_file(str(_file(FILES[0])))

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    want = set()
    for doc_id, text in read_table(spark, sample_dir, "documents").select("doc_id", "text").collect():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        want.add((doc_id, len(ids), digest(" ".join(map(str, ids))), digest(tokenizer.decode(ids, skip_special_tokens=False))))
    assert set(map(tuple, jobs.token_ids(spark, sample_dir).collect())) == want
