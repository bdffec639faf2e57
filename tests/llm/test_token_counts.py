"""Token counts against the tokenizer itself, on made-up texts with rare characters and control tokens."""

import os
import random

import pytest
from tokenizers import Tokenizer

from touchline.llm import token_counts
from touchline.llm.packing import read_tokenizer

LETTERS = [*"abcdEF'strel   \n\n\t\r_-.,;012²½٣é漢字🙂  \x1c\x1f\x85́՘ªß\x00", "<|endoftext|>", " the", " of", "'re", "'ll"]


@pytest.fixture(scope="module")
def content():
    return read_tokenizer(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def expected(content, texts):
    tokenizer = Tokenizer.from_str(content)
    return [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]


def test_counts_equal_the_tokenizers(content, monkeypatch):
    monkeypatch.setattr(token_counts, "PART_CHARS", 40)
    monkeypatch.setattr(token_counts, "REMEMBERED", 500)
    rng = random.Random(3)
    texts = ["".join(rng.choices(LETTERS, k=rng.randint(0, 120))) for _ in range(5000)]
    counter = token_counts.TokenCounter(content, token_counts.whole_tokens(content))
    assert [counter.count(t) for t in texts] == expected(content, texts)


def test_whole_tokens_are_most_of_the_vocabulary(content):
    whole = token_counts.whole_tokens(content)
    assert len(whole) > 45_000 and expected(content, whole[::50]) == [1] * len(whole[::50])


def test_odd_rows(spark, content):
    texts = [None, "", " ", "a <|endoftext|> b", "word " * 300_000, "x" * 50_000, "same", "same"]
    rows = [(None if i == 6 else i // 2, t, "n", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, n_bytes int")
    got = token_counts.count_tokens(docs, content).collect()
    assert [r.n_tokens for r in got] == expected(content, texts)
    assert [r.n_bytes for r in got] == [len((t or "").encode()) for t in texts]
    assert [r.over_limit for r in got] == [n > 512 for n in expected(content, texts)]
    assert token_counts.count_tokens(docs.limit(0), content).count() == 0


def test_all_documents(spark, sf0001, content):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    got = {r.doc_id: r.n_tokens for r in token_counts.document_token_counts(spark, sf0001).collect()}
    assert got == dict(zip(texts, expected(content, texts.values()), strict=True))
