"""Tree-reduced BPE against encoding each text at once, and decoding as its exact reverse."""

from __future__ import annotations

import os
import random

import pytest

from quartermart.llm.bpe import Encoder, decode_tokens, encode_texts, read_vocabulary
from tests.llm.samples import SCHEMA, documents

# Fragments made up to put seams inside contractions, runs of blanks, accents and emoji.
PARTS = ["a", "b", "the ", "ing", " ", "  ", "\n", "\t", "'", "'re", "'s", "'ll", "l", "r", "é", "é", "ß", "中", "文", "1", "23", "!", "...", "\xa0", "\x1c", "😀", "'S"]


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_joined_halves_equal_encoding_at_once(vocabulary):
    encoder, r = Encoder(vocabulary), random.Random(7)
    for k in range(3000):
        few = r.sample(PARTS, r.randint(1, 6)) if k % 2 else PARTS
        text = "".join(r.choice(few) for _ in range(r.randint(0, 40)))
        assert encoder.encode(text, 1 + k % 5) == encoder.whole.encode_ordinary(text), repr(text)
    for text in ("a" * 30000, " " * 20001 + "x", "!?" * 9000, "".join(r.choice("abcdefgh") for _ in range(20000))):
        assert encoder.encode(text, 64) == encoder.whole.encode_ordinary(text)


def test_texts_round_trip_through_their_tokens(spark, vocabulary):
    encoder, rows = Encoder(vocabulary), documents()
    docs = spark.createDataFrame(rows * 2, SCHEMA)
    for segment in (1 << 16, 100):  # with few and with nearly all texts cut into segments
        encoded = encode_texts(docs, vocabulary, segment=segment)
        got = decode_tokens(encoded, vocabulary, into="lost_lines").collect()
        assert len(got) == 2 * len(rows)
        found = {r["doc_id"]: (list(r["tokens"]), bytes(r["lost_lines"]).decode()) for r in got}
        assert found == {i: (encoder.whole.encode_ordinary(t or ""), t or "") for i, t, *_ in rows}
    assert not decode_tokens(encode_texts(docs.limit(0), vocabulary), vocabulary).count()
