"""Searchable token files: exact round trips, and searches against the unpacked tokens."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from martlet.llm import token_files
from martlet.llm.byte_bpe import ByteBpe
from martlet.llm.wavelet import WaveletMatrix

#: Made up for the tests; the characters named in hexadecimal are letters in some Unicode versions only.
TEXTS = ["Same text!", None, "", "  \n\n two  spaces", "Same text!", "<|endoftext|> as text", "՘ ࢏ x", "漢字 😀é ก็ ١٢", "a\x1cb\x00c", " " * 50_000 + "end", "word " * 3000]


@pytest.mark.parametrize("length,distinct", [(0, 1), (1, 1), (511, 3), (512, 2), (3000, 40), (70_000, 69_000)])
def test_wavelet_matrix_answers_as_the_plain_sequence(length, distinct):
    rng = np.random.default_rng(length)
    plain = rng.integers(0, distinct, length).astype(np.uint32) * 60_000
    packed = WaveletMatrix(WaveletMatrix.pack(plain))
    assert np.array_equal(packed.unpack(), plain)
    places = rng.integers(0, length, 30) if length else np.zeros(0, int)
    assert np.array_equal(packed.access(places), plain[places])
    for value in {*plain[:3].tolist(), 1}:
        assert np.array_equal(packed.find(value), np.flatnonzero(plain == value))
        assert packed.count(value, length // 3, length // 2) == (plain[length // 3 : length // 2] == value).sum()


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def expected(vocabulary):
    library = Tokenizer.from_file(vocabulary)
    return [library.encode(text or "", add_special_tokens=False).ids + [0] for text in TEXTS]


def documents(spark, texts):
    return spark.createDataFrame([(i, text, 1.5) for i, text in enumerate(texts)], "doc_id long, text string, tokens double").repartition(3)


def test_tokens_equal_the_library(vocabulary, expected):
    with open(vocabulary, encoding="utf-8") as file:
        coder = ByteBpe(file.read())
    assert [coder.encode(text or "").tolist() + [0] for text in TEXTS] == expected


@pytest.mark.parametrize("shard_tokens", [1, 20, 10**6])
def test_files_give_back_all_tokens_in_order(spark, scratch_dir, vocabulary, expected, shard_tokens):
    path = f"{scratch_dir}/tokens"
    token_files.write_token_files(documents(spark, TEXTS), vocabulary, path, shard_tokens)
    rows = token_files.read_tokens(spark, path).orderBy("doc_id").collect()
    assert [np.frombuffer(r.token_ids, "<u4").tolist() for r in rows] == expected
    assert [r.start for r in rows] == [sum(map(len, expected[:i])) for i in range(len(TEXTS))]

    whole = sum(expected, [])
    counts = {r.token_id: r.occurrences for r in token_files.count_tokens(spark, path, [0, expected[0][0], 49_999]).collect()}
    assert counts == {t: whole.count(t) for t in (0, expected[0][0], 49_999)}
    found = sorted(token_files.find_token(spark, path, expected[0][1], around=1).collect(), key=lambda r: r.place)
    assert [r.place for r in found] == [i for i, t in enumerate(whole) if t == expected[0][1]]
    assert found[0].doc_id == 0 and found[0].context == expected[0][:3]


def test_no_documents_and_documents_without_an_id(spark, scratch_dir, vocabulary):
    token_files.write_token_files(documents(spark, TEXTS).limit(0), vocabulary, f"{scratch_dir}/none")
    assert token_files.read_tokens(spark, f"{scratch_dir}/none").collect() == []
    rows = spark.createDataFrame([(5, "a"), (None, "b"), (5, "a"), (None, None)], "doc_id long, text string")
    token_files.write_token_files(rows, vocabulary, f"{scratch_dir}/odd")
    assert [r.doc_id for r in token_files.read_tokens(spark, f"{scratch_dir}/odd").orderBy("start").collect()] == [None, None, 5, 5]
