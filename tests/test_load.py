"""Laws of the end-to-end load: first record wins, counts reconcile, reruns and restarts change nothing."""

from __future__ import annotations

import os

import pytest
from compare import rows_of_spark
from extracts import lines_frame
from pyspark.sql import functions as F

from junta.operators import quality, records
from junta.plans.load import LoadPaths, run_load
from junta.sinks.files import EmptyLoadError

AT = "2024-05-06 07:08:09"


def tagged(spark, parts=None):
    df = lines_frame(spark)
    if parts:
        df = df.repartition(parts)
    return records.parse_records(df)


def table(df):
    return sorted(rows_of_spark(df)[1])


def test_first_record_wins_across_archives(spark, scratch):
    out = run_load(tagged(spark), LoadPaths.under(scratch), AT)
    by_key = {r["cnpj_basico"]: r for r in out.curated.collect()}
    assert by_key["00000001"]["razao_social"] == "FIRST IN 10"
    assert by_key["00000005"]["razao_social"] == "FIVE"
    assert by_key["00000008"]["razao_social"] == "LINE\nBREAK"
    assert by_key["00000007"]["razao_social"] == "QUOTED; SEMI AND Ç"
    assert "00000003" not in by_key
    assert len(by_key) == 5


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_result_does_not_depend_on_partitioning(spark, scratch, parts):
    base = run_load(tagged(spark), LoadPaths.under(os.path.join(scratch, "a")), AT).curated
    other = run_load(tagged(spark, parts), LoadPaths.under(os.path.join(scratch, "b")), AT).curated
    assert table(base) == table(other)


def test_rerun_replaces_the_target(spark, scratch):
    paths = LoadPaths.under(scratch)
    first = table(run_load(tagged(spark), paths, AT).curated)
    second = table(run_load(tagged(spark), paths, AT).curated)
    assert first == second and len(second) == 5


def test_contract_violation_fails_before_the_target_changes(spark, scratch):
    paths = LoadPaths.under(scratch)
    run_load(tagged(spark), paths, AT)
    before = table(spark.read.parquet(paths.target))
    # A made-up record whose role code is wider than the contract allows.
    bad = spark.createDataFrame([("z.zip", "m", 0, 0, b'"42";"x";"2062";"999";"1,00";"01";""')],
                                "archive string, member string, member_index int, record_no long, raw binary")
    with pytest.raises(quality.ContractViolation):
        run_load(records.parse_records(bad), paths, AT)
    assert table(spark.read.parquet(paths.target)) == before


def test_empty_load_is_refused_unless_allowed(spark, scratch):
    paths = LoadPaths.under(scratch)
    run_load(tagged(spark), paths, AT)
    empty = tagged(spark).filter(F.lit(False))
    with pytest.raises(EmptyLoadError):
        run_load(empty, paths, AT)
    assert spark.read.parquet(paths.target).count() == 5
    assert run_load(empty, paths, AT, allow_empty=True).curated.count() == 0


def test_strict_capital_ends_the_load_before_the_target_changes(spark, scratch):
    paths = LoadPaths.under(scratch)
    run_load(tagged(spark), paths, AT, on_error="fail")
    before = table(spark.read.parquet(paths.target))
    # A made-up record whose share capital is no number.
    bad = spark.createDataFrame([("z.zip", "m", 0, 0, b'"42";"x";"2062";"49";"ten";"01";""')],
                                "archive string, member string, member_index int, record_no long, raw binary")
    with pytest.raises(Exception, match="no number: ten"):
        run_load(records.parse_records(bad), paths, AT, on_error="fail")
    assert table(spark.read.parquet(paths.target)) == before
