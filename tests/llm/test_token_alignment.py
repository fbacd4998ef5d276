"""Aligned tokens against whole texts encoded and linked one by one."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from activity_analytics.llm import token_alignment
from activity_analytics.sources.tables import read_table
from tests.llm.conftest import odd_texts

PATHS = tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def one_by_one(rows):
    """Expected rows from whole texts, without any table of known stretches."""
    a = Tokenizer.from_file(PATHS[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    a_tokens, b_tokens = token_alignment.byte_level_tokens(a), token_alignment.piece_tokens(b)
    found = []
    for doc_id, text in rows:
        sides, whole = [], (" " + (text or "")).encode()
        for ids, tokens in (a.encode(whole.decode(), add_special_tokens=False).ids, a_tokens), (b.encode(text or ""), b_tokens):
            end, ends = 0, {}
            for i in ids:
                end += len(tokens[i])
                ends[end] = i
            sides.append((ids, ends, b"".join(tokens[i] for i in ids) == whole))
        (a_ids, a_ends, a_fits), (b_ids, b_ends, b_fits) = sides
        if not text or not (a_fits and b_fits):
            found.append((doc_id, 0, 0, [], ""))
            continue
        links, groups, group = [], [], ([], [])
        for end in sorted(a_ends.keys() | b_ends.keys()):
            for side, ends in zip(group, (a_ends, b_ends), strict=True):
                side += [str(ends[end])] if end in ends else []
            if end in a_ends and end in b_ends:
                links.append((a_ends[end], b_ends[end]))
                groups.append("|".join(map(",".join, group)))
                group = ([], [])
        found.append((doc_id, len(a_ids), len(b_ids), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    counts = Counter(link for *_, links, _ in found for link in links)
    most = Counter()
    for (_, b_id), n in counts.items():
        most[b_id] = max(most[b_id], n)
    return sorted(
        (
            (doc_id, n_a, n_b, len(links), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), digest)
            for doc_id, n_a, n_b, links, digest in found
        ),
        key=str,
    )


def aligned(df):
    return sorted((tuple(r) for r in token_alignment.aligned_documents(df, *PATHS).collect()), key=str)


ODD = [
    (10, "It's <|endoftext|> here, isn't it? <s> </s> <unk> <0x41>"),
    (11, "  two  spaces \n\n and\ttabs   no-break thin  "),
    (12, "▁ is shown as a space"),
    (13, "naïve café — 漢字 かな 한국어 \U0001f600\U0001f600 ÿ 1234567 x=1;\r\nend"),
    (14, "tion tion tionation ing inging"),
    (15, "A ́combining é and \u0085 next line"),
]


def test_equals_whole_texts(documents, monkeypatch):
    rows = [r[:2] for r in odd_texts("The cat sat on the mat.")] + ODD
    df = documents([(*r, "a") for r in rows]).withColumn("row", F.lit(1)).withColumn("pair", F.lit(1))
    expected = one_by_one(rows)
    assert aligned(df) == expected
    # hardly any pair counts as common
    monkeypatch.setattr(token_alignment, "COMMON_PAIRS", 4)
    assert aligned(df) == expected


@pytest.mark.parametrize("portion", [50, 1 << 20])
def test_long_texts_in_portions(portion, monkeypatch):
    monkeypatch.setattr(token_alignment, "PORTION", portion)
    text = " ".join(t for _, t in ODD if "▁" not in t) * 20
    sizes, digest, links = token_alignment._align_long(token_alignment.Aligner(*PATHS), text)
    ((_, n_a, n_b, n_groups, *_, expected),) = one_by_one([(1, text)])
    assert (*sizes.tolist(), digest, len(links)) == (n_a, n_b, n_groups, expected, n_groups)


def test_documents_table(spark, sf0001):
    df = read_table(spark, sf0001, "documents")
    assert aligned(df) == one_by_one([tuple(r) for r in df.select("doc_id", "text").collect()])


def test_linked_tokens_and_empty_table(spark):
    df = spark.createDataFrame([(1, "the the cat")], "doc_id long, text string")
    links = token_alignment.linked_tokens(df, *PATHS).collect()
    assert sorted((r["n"], r["exact"]) for r in links) == [(1, True), (2, True)]
    assert aligned(df.limit(0)) == []
