"""Brute-force round trips: random fields, encoded by hand, must split back exactly.

Fields are drawn with a fixed seed from an alphabet full of separators, quotes,
line breaks, spaces and Latin-1 letters; each list of fields is written both
with every field quoted and with minimal quoting, then split by the record
parser. The sink's own line builder must write the same minimal-quoting text.
"""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from junta.functions import columns as fx
from junta.sinks import files

ALPHABET = ['a', 'Z', '0', '9', ' ', ';', '"', '\n', '\r', 'ç', 'Ã', 'ß', '\t', ',', '.']


def random_fields(rng: random.Random) -> list[str]:
    return ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 6))) for _ in range(rng.randint(1, 9))]


def quote_all(fields: list[str]) -> str:
    return ";".join('"' + f.replace('"', '""') + '"' for f in fields)


def quote_minimal(fields: list[str]) -> str:
    out = []
    for f in fields:
        needs = f == "" or any(ch in f for ch in ';"\r\n')
        out.append('"' + f.replace('"', '""') + '"' if needs else f)
    return ";".join(out)


def test_parser_splits_back_what_was_written(spark):
    rng = random.Random(20240601)
    cases = [random_fields(rng) for _ in range(400)]
    rows = [(i, quote_all(f), quote_minimal(f)) for i, f in enumerate(cases)]
    df = spark.createDataFrame(rows, "i int, full string, minimal string")
    got = df.select("i", fx.split_fields("full").alias("a"), fx.split_fields("minimal").alias("b")).collect()
    for r in got:
        assert r["a"] == cases[r["i"]], (r["i"], cases[r["i"]], r["a"])
        assert r["b"] == cases[r["i"]], (r["i"], cases[r["i"]], r["b"])


def test_sink_writes_minimal_quoting(spark):
    rng = random.Random(7)
    cases = [(random_fields(rng) + ["x", "y", "z"])[:3] for _ in range(200)]
    df = spark.createDataFrame([tuple(c) for c in cases], "f0 string, f1 string, f2 string")
    lines = [r["value"] for r in files.to_delimited_lines(df).collect()]
    assert sorted(lines) == sorted(quote_minimal(c) for c in cases)


def test_capital_parse_matches_python(spark):
    import re

    rng = random.Random(99)
    alphabet = list("0123456789") * 3 + [".", ",", "-", " ", "a", "e", "+"]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 9))) for _ in range(600)]

    def expected(t: str) -> float:
        s = t.replace(".", "").replace(",", ".")
        return float(s) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", s) else 0.0

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["v"] for r in df.select("i", fx.locale_number_parse("t").alias("v")).collect()}
    assert all(got[i] == expected(t) for i, t in enumerate(texts))


def test_name_normalize_matches_python_over_latin1(spark):
    rng = random.Random(17)
    ws = "\t\n\u000b\u000c\r \u0085 "
    alphabet = [chr(c) for c in range(0x20, 0x100) if c not in (0x7F,)] + list(ws) * 4
    names = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(600)]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "i int, n string")
    got = {r["i"]: r["v"] for r in df.select("i", fx.name_normalize("n").alias("v")).collect()}
    assert all(got[i] == n.strip(ws).upper() for i, n in enumerate(names))


def test_digit_suffix_matches_python(spark):
    import re

    rng = random.Random(23)
    alphabet = list("0123456789") * 6 + ["A", " ", "\n", "١", "-"]
    names = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 16))) for _ in range(800)]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "i int, n string")
    got = {r["i"]: r["v"] for r in df.select("i", fx.digit_suffix_flag("n").alias("v")).collect()}
    assert all(got[i] == bool(re.search(r"[0-9]{11}\Z", n)) for i, n in enumerate(names))
