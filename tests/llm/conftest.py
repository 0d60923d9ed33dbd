"""Small documents for the corpus operators, with the odd rows that each of them must take."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, start string, gram int"


def made_up_words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 8))) for _ in range(n)]


@pytest.fixture()
def odd_docs(spark):
    """Null, empty, blank, letterless, very long and repeated texts, and columns whose names operators use themselves."""
    texts = [None, "", " \n\t ", "12 -- 7", "x", " ".join(made_up_words(1, 30_000)), "same text here", "same text here", "a\x1cb É ß <|endoftext|>"]
    return spark.createDataFrame([(i, t, None, None if i % 2 else "s", None, "?", 1) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture()
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
