"""Token ids and token counts against the tokenizer's own."""

from __future__ import annotations

import os
import random
import unicodedata

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from junta.llm import joins, token_counts
from junta.llm.word_tokens import WordTokens, pieces, read_definition


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def wanted(path: str, texts: list[str | None]) -> list[list[int]]:
    return [x.ids for x in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def assert_same_ids(path: str, texts: list[str | None]) -> None:
    code = WordTokens(read_definition(path))
    ids, begin = code.encode(pa.array(texts, pa.string()))
    got = [ids[a:b].tolist() for a, b in zip(begin, begin[1:])]
    assert [t for t, x, y in zip(texts, got, wanted(path, texts)) if x != y] == []
    assert (code.counts(pa.array(texts, pa.string())) == np.diff(begin)).all()


def test_every_letter_before_and_after_marks(path):
    letters = [chr(c) for c in range(0x80, 0x30000) if unicodedata.category(chr(c))[0] in "LMN"]
    assert_same_ids(path, [f"{c}. x{c}' {c}'s a{c}B" for c in letters])


def test_random_mixed_texts(path):
    rng = random.Random(5)
    parts = [*"aAbtTsS'’.,-=<>|0123 \t\n\x0b\x1c\x85İiÉéß̸́̈中文क्षあΣσς🙂", "'re", "'LL", "<|endoftext|>", "<|EndOfText|>"]
    assert_same_ids(path, [None, "", *("".join(rng.choice(parts) for _ in range(rng.randint(0, 30))) for _ in range(20_000))])


def test_a_long_text_is_encoded_in_parts(path):
    text = " ".join(str(i) * (i % 3) + "word" for i in range(300_000))
    assert len(list(pieces(pa.array([text])))) > 1
    assert_same_ids(path, [text])


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_tokenizers_that_need_whole_texts(name, path):
    code = WordTokens(read_definition(os.path.join(os.path.dirname(path), name)))
    texts = ["two  words", None, "", " a\nb "]
    assert [len(x) for x in code.ask([t or "" for t in texts])] == code.counts(pa.array(texts)).tolist()


def test_counts_come_from_the_cache_the_second_time(spark, odd_docs, no_docs, path, scratch, monkeypatch):
    docs = odd_docs.union(odd_docs.where("doc_id > 3")).union(odd_docs.selectExpr("null", "text", "lang", "source", "n_chars", "start", "gram"))
    texts = [(r.doc_id, r.text) for r in docs.collect()]
    expected = sorted((str(i), len((t or "").encode()), len(ids)) for (i, t), ids in zip(texts, wanted(path, [t for _, t in texts])))
    found = lambda: sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, path, f"{scratch}/cache").collect())
    assert found() == expected
    monkeypatch.setattr(token_counts, "only_these", lambda *_: pytest.fail("a stored content was encoded again"))
    assert found() == expected
    assert token_counts.count_tokens(no_docs, path, f"{scratch}/cache").count() == 0


def test_only_new_contents_are_encoded(spark, path, scratch, monkeypatch):
    monkeypatch.setattr(token_counts, "BROADCAST_ROWS", 2)
    first = spark.createDataFrame([(i, f"text {i % 7}") for i in range(20)], "doc_id long, text string")
    more = spark.createDataFrame([(i, f"text  {i % 9}") for i in range(40)], "doc_id long, text string")
    token_counts.count_tokens(first, path, f"{scratch}/cache")
    assert {r.n_tokens for r in token_counts.count_tokens(more, path, f"{scratch}/cache").collect()} == {2}
    assert spark.read.parquet(f"{scratch}/cache").count() == 9


def test_look_up_joins_frequent_and_other_keys(spark):
    rows = spark.range(1000).selectExpr("id", "if(id % 2 = 0, 0, id) as key")
    found = rows.groupBy("key").count().where("key <> 5")
    got = joins.look_up(rows, found, ["key"], found["count"] >= 100)
    assert got.count() == 999 and got.where("(count = 500) = (key = 0)").count() == 999
