"""Records cut out of delimited bytes, wherever the bytes are divided."""

from __future__ import annotations

import os
import random

import pytest
from hypothesis import strategies as st

from junta.sources import delimited

dialect_bytes = st.lists(st.sampled_from([b"a", b";", b'"', b"\n", b'""', b'";"', b'"\n"']), max_size=40).map(b"".join)


def plain_scan(data: bytes, state: int) -> tuple[list[int], int]:
    """Byte by byte: the states' definition."""
    ends = []
    for i, byte in enumerate(data):
        char = chr(byte)
        if state == 3:
            state = 4 if char == '"' else 3
        elif char == '"' and state in (0, 1, 4):
            state = 3
        elif char == "\n":
            ends.append(i)
            state = 0
        else:
            state = 1 if char == ";" else 2
    return ends, state


@pytest.mark.parametrize("size", [1, 5, 64, 1000, 10**9])
def test_files_read_in_ranges_give_the_same_records(spark, scratch, size):
    rng = random.Random(size)
    field = lambda: rng.choice(['"a;b\n""c"', '"x\n\ny"', "plain", 'st"ray', "", '""', "é"])
    files = {f"{k}.csv": "\n".join(";".join(field() for _ in range(rng.randint(1, 8))) for _ in range(n)) + end for k, n, end in ((1, 12, "\n"), (2, 9, ""), (3, 1, ""))}
    files["4.csv"] = ""
    for name, text in files.items():
        with open(os.path.join(scratch, name), "wb") as out:
            out.write(text.encode("latin-1"))
    expected = set()
    for name, text in files.items():
        data = text.encode("latin-1")
        begins = [0, *(e + 1 for e in plain_scan(data, 0)[0])]
        expected |= {(name, i, data[a:b].removesuffix(b"\n")) for i, (a, b) in enumerate(zip(begins, [*begins[1:], len(data)])) if data[a:b].strip(b"\n")}
    got = delimited.read_plain_records(spark, scratch, range_bytes=size).collect()
    assert len(got) == len(expected) and {(r.archive, r.record_no, bytes(r.raw)) for r in got} == expected


def test_a_large_file_is_read_by_several_tasks(spark, scratch):
    with open(os.path.join(scratch, "one.csv"), "w") as out:
        out.writelines(f'"{i}";"line\nbreak";"2062";"49";"1,00";"01";""\r\n' for i in range(20_000))
    found = delimited.scan_delimited(spark, os.path.join(scratch, "one.csv"), range_bytes=100_000)
    assert found.where("not short and c1 = 'line\nbreak' and c6 is null").selectExpr("count(distinct c0)").first()[0] == 20_000
    assert found.selectExpr("spark_partition_id() as p").distinct().count() > 4
