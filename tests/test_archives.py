"""The zip source: every member, any extension, exact record numbers, quotes and line breaks kept."""

from __future__ import annotations

import os
import zipfile

import pytest
from junta.sources import delimited


def test_plain_files_are_numbered_like_members(spark, scratch):
    folder = os.path.join(scratch, "plain")
    os.makedirs(folder)
    with open(os.path.join(folder, "b.csv"), "wb") as fh:
        fh.write(b'"1";"x\ny"\n\n"2";"z"')
    with open(os.path.join(folder, "a.txt"), "wb") as fh:
        fh.write(b"ignored\n")
    got = [tuple(r) for r in delimited.read_plain_records(spark, folder).orderBy("record_no").collect()]
    assert got == [("b.csv", "b.csv", 0, 0, bytearray(b'"1";"x\ny"')), ("b.csv", "b.csv", 0, 2, bytearray(b'"2";"z"'))]


def test_spark_csv_scan_of_the_registry_dialect(spark, scratch):
    from junta.sources.delimited import scan_delimited

    path = os.path.join(scratch, "f.csv")
    # Made-up records: a quoted ';', a short record, a long record, a quoted line break with a Latin-1 byte.
    with open(path, "wb") as fh:
        fh.write(b'"1";"A; B";"2062";"49";"1,00";"01";""\n"2";"short"\n'
                 b'"3";"long";"2062";"49";"1,00";"01";"";"extra"\n"4";"multi\nline \xe7";"2062";"49";"1,00";"";""\n')
    rows = {r["c0"]: r for r in scan_delimited(spark, path).collect()}
    assert rows["1"]["c1"] == "A; B" and not rows["1"]["short"]
    assert rows["2"]["short"] and rows["2"]["c2"] is None
    assert not rows["3"]["short"] and rows["3"]["c5"] == "01"
    assert rows["4"]["c1"] == "multi\nline ç"
