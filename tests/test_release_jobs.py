"""Release checks, lead lists, masked publishing and tables stored by key, on small made-up tables and a small extract."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from junta.plans import intake, masking
from junta.plans import records as record_jobs
from junta.plans.load import LoadPaths
from junta.sources import tables

LINES = "archive string, member_index int, member string, record_no long, raw binary"


def lines(spark, archives: dict[str, list[str]]):
    rows = [(name, 0, "m", i, text.encode()) for name, texts in archives.items() for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, LINES)


def test_archives_are_compared_by_what_they_hold(spark):
    old = lines(spark, {"a": ["x", "x", "y"], "b": ["x", ""], "c": ["p"], "gone": ["q"], "blank": [""]})
    new = lines(spark, {"a": ["y", "x", "", "x"], "b": ["x", "x", "z"], "c": ["y", "x", "x"], "fresh": ["p"], "blank": ["", ""]})
    got = {r.archive: tuple(r)[1:] for r in intake.compare_archives(old, new).collect()}
    assert got == {
        "a": ("unchanged", 3, 3, 3, ["c"]), "b": ("changed", 1, 3, 1, []), "c": ("changed", 1, 3, 0, ["a"]),
        "gone": ("missing", 1, 0, 0, []), "fresh": ("new", 0, 1, 0, []), "blank": ("unchanged", 0, 0, 0, []),
    }
    assert {r.status for r in intake.compare_archives(new, new).collect()} == {"unchanged"}


def test_an_incomplete_release_changes_nothing(spark, scratch):
    record = '"1";"made up";"2062";"49";"1,00";"01";""'
    old, paths = lines(spark, {"a": [record], "b": [record, record]}), LoadPaths.under(scratch)
    assert intake.checked_load(old, old, paths).curated.count() == 1
    for wrong, told in (({"a": [record]}, "b is missing"), ({"a": [record], "b": [record]}, "a is the same as b")):
        with pytest.raises(intake.IncompleteReleaseError, match=told):
            intake.checked_load(old, lines(spark, wrong), paths)
    assert spark.read.parquet(paths.target).count() == 1


def test_masked_names_hold_no_tax_number(spark, small_dir):
    names = ["ANA 12345678901", "BIA 0012345678901", "12345678901 LTDA", "X 1234567890", None, "", "ANA 12345678902 ", "A 12345678901 B 12345678901"]
    made_up = spark.createDataFrame([(n,) for n in names], "razao_social string")
    got = masking.mask_owners(made_up, "made-up secret").collect()
    assert [r.razao_social for r in got] == ["ANA ***", "BIA ***", "*** LTDA", "X 1234567890", None, "", "ANA *** ", "A *** B ***"]
    assert [r.owner is not None for r in got] == [True, True, False, False, False, False, False, True]
    assert len({r.owner for r in got if r.owner}) == 1
    assert masking.mask_owners(made_up, "another").first().owner != got[0].owner
    plan = masking.mask_owners(made_up, "made-up secret")._jdf.queryExecution().toString()
    assert "made-up secret" not in plan
    published = masking.masked_company_publish(spark, small_dir)
    stored = tables.loaded_companies(spark, small_dir)
    assert published.columns == [*stored.columns, "owner"] and published.count() == stored.count()
    assert published.filter(F.col("razao_social").rlike("[0-9]{11}")).isEmpty()


def test_misread_capital_is_ten_or_a_hundred_times_too_high(spark, small_dir):
    first = defaultdict(lambda: None)
    parsed = record_jobs.parsed_lines(spark, small_dir).filter("reject_reason is null")
    for r in parsed.orderBy("archive", "member_index", "record_no").select("c0", "c4").collect():
        first[r.c0.zfill(8)] = first[r.c0.zfill(8)] or (r.c4,)
    expected = {(k, c4) for k, (c4,) in first.items() if re.fullmatch(r"-?[0-9]+\.[0-9]{1,2}", c4 or "")}
    got = record_jobs.misread_capital_report(spark, small_dir).collect()
    assert {(r.cnpj_basico, r.raw_capital) for r in got} == expected and len(got) == len(expected) > 0
    assert all(r.written_capital == float(r.raw_capital) for r in got)
    assert all(abs(r.loaded_capital - r.written_capital * 10 ** len(r.raw_capital.split(".")[1])) < 1e-6 * abs(r.loaded_capital) + 1e-9 for r in got)
