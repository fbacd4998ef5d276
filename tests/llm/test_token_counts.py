"""Token counts against the tokenizer library."""

import os
import random

import pytest
from tokenizers import Tokenizer

from activity_analytics.llm import token_counts
from tests.llm.conftest import odd_texts

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.fixture(scope="module")
def expected():
    tokenizer = Tokenizer.from_file(PATH)
    return lambda texts: [len(e.ids) for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.fixture(scope="module")
def encoder():
    return token_counts.WordEncoder(PATH)


def test_random_characters(encoder, expected):
    rng = random.Random(1)
    pieces = ["'s", "'S", "'re", "'", "''ll", "a", "aaaa", "The", "12", "½", "Ⅳ", "é", "é", "Σ", "ΑΣ", "İ", "漢字", "\U0001f600"]
    pieces += [" ", "\n", " ", "\x85", "\x1c", "_", "!?", "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "‍", "\x00"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 40))) for _ in range(3000)]
    assert encoder.count(texts).tolist() == expected(texts)


def test_long_words(encoder, expected):
    rng = random.Random(2)
    texts = ["a" * 9999, "ab" * 5000, "".join(rng.choices("abcdeéß", k=20_000)), "", " "]
    assert encoder.count(texts).tolist() == expected(texts)


def test_given_tables(spark, data_root, expected):
    folder = f"{data_root}/sf0.01"
    texts = dict(map(tuple, spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()))
    got = token_counts.document_tokens(spark, folder).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in got} == dict(zip(texts, expected(texts.values()), strict=True))
    assert all(r["n_bytes"] == len((texts[r["doc_id"]] or "").encode()) for r in got)
    assert all(r["over_limit"] == (r["n_tokens"] > 2048) for r in got)


def test_odd_rows(documents, expected):
    rows = odd_texts("it's a text")
    got = token_counts.count_tokens(documents(rows), PATH).collect()
    assert sorted(r["n_tokens"] for r in got) == sorted(expected([r[1] for r in rows]))
    assert token_counts.count_tokens(documents([]), PATH).collect() == []
