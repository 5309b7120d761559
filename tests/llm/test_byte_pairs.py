"""Byte-level BPE against the tokenizer library, on made-up texts."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest

from storelens.llm import byte_pairs

TEXTS = [None, "", "  ", "it's  they'll\n\n\tgo 123 été ☃☃  x\x1c\x1dy  z", "x" * 3000, "ab " * 20_000, "¼²٣ 一二", "one", "one"]


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return byte_pairs.Vocabulary.from_ranks_file(f.read())


@pytest.fixture(scope="module")
def library(vocabulary):
    import tiktoken

    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    return tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=vocabulary.ranks, special_tokens={})


def test_ids_equal_the_library(vocabulary, library, monkeypatch):
    monkeypatch.setattr(byte_pairs, "SLICE_CHARS", 50)
    encoder, draw = byte_pairs.TextEncoder(vocabulary), random.Random(3)
    drawn = ["".join(draw.choice(letters) for _ in range(draw.randrange(300))) for letters in ["ab", "aab ", "the in er ", "éß☃ \n\t'sd", "01 .,-=_"] * 80]
    for text in [t for t in TEXTS if t] + drawn:
        ids = b"".join(encoder.encode(text))
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text), text
        assert byte_pairs.decode(ids, vocabulary.text) == text.encode()


def test_appends_and_edits_equal_encoding_anew(vocabulary):
    draw, data = random.Random(4), b"the quick brown fox jumps over lazy dogs and returns home tomorrow " * 20
    half = byte_pairs.PrefixTokens(vocabulary, data[:601])
    half.append(data[601:])
    assert half.last == byte_pairs.PrefixTokens(vocabulary, data).last
    for _ in range(60):
        start = draw.randrange(len(data))
        end, new = min(len(data), start + draw.randrange(9)), bytes(draw.choice(b"etaoin hr") for _ in range(draw.randrange(6)))
        edited = byte_pairs.PrefixTokens(vocabulary, data)
        anew = edited.replace(start, end, new)
        assert anew <= len(new) + 3 * vocabulary.longest
        whole = byte_pairs.PrefixTokens(vocabulary, data[:start] + new + data[end:])
        assert (edited.data, edited.last, edited.tokens()) == (whole.data, whole.last, whole.tokens())


def test_digests_of_whole_texts(spark, library, monkeypatch):
    docs = spark.createDataFrame([(k, t, 1, b"x") for k, t in enumerate(TEXTS)] + [(None, "no id", 1, b"x")], "doc_id long, text string, place int, ids binary")
    encoded = byte_pairs.encode_texts(docs.repartition(3))
    got = sorted((tuple(r) for r in byte_pairs.token_digests(encoded).collect()), key=str)
    expected = []
    for doc_id, text in [*enumerate(TEXTS), (None, "no id")]:
        ids = library.encode_ordinary(text or "")
        digests = [hashlib.sha256(data.encode()).hexdigest() for data in (" ".join(map(str, ids)), text or "")]
        expected.append((doc_id, len(ids), *digests))
    assert got == sorted(expected, key=str)
    assert byte_pairs.token_digests(byte_pairs.encode_texts(docs.where("doc_id < 0"))).collect() == []
