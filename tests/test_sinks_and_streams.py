"""Sinks round-trip exactly; streams reach the batch result and survive a restart."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from compare import plan_text, rows_of_spark
from pyspark.sql import functions as F

from junta import contract as C
from junta.operators import dedup, quality, records, runs
from junta.sinks import files
from junta.streaming import common, quality_stream, registry_stream, runs_stream

AT = "2024-05-06 07:08:09"


def company(key, name, body=None, nature="2062", role="49", capital=10.0, size="01", label="MICRO EMPRESA",
            band="1K A 10K", mei=False, group="ENTIDADES EMPRESARIAIS", present=False, at=dt.datetime(2024, 1, 1)):
    return (key, name, nature, role, capital, size, label, body, band, mei, group, present, at)


def companies(spark, rows):
    return spark.createDataFrame(rows, C.COMPANY_SCHEMA)


def test_delimited_round_trip_keeps_null_empty_quotes_and_spaces(spark, scratch):
    # Made-up rows with separators, quotes, line breaks, outer spaces, '' and NULL.
    rows = [
        company("00000001", 'A;B "Q" C', body=""),
        company("00000002", "  spaced  ", body=None, capital=10000000.0),
        company("00000003", "line\r\nbreak", body=" ", capital=-0.5, mei=True, present=True),
        company("00000003", "line\r\nbreak", body=" ", capital=-0.5, mei=True, present=True),
        company("00000004", "", body="SÃO PAULO", capital=1e-7, at=None),
    ]
    df = companies(spark, rows)
    back = files.delimited_target(os.path.join(scratch, "out"))(df)
    assert sorted(rows_of_spark(back)[1], key=str) == sorted(rows_of_spark(df)[1], key=str)


def test_a_failed_text_write_leaves_the_old_files_readable(spark, scratch):
    target = os.path.join(scratch, "out")
    write = files.delimited_target(target)
    write(companies(spark, [company("00000001", "OLD")]))
    failing = companies(spark, [company("00000002", "NEW")]).withColumn("razao_social", F.raise_error(F.col("razao_social")).cast("string"))
    with pytest.raises(Exception, match="NEW"):
        write(failing)
    assert [r.razao_social for r in files.read_delimited(spark, target).collect()] == ["OLD"]
    assert [r.razao_social for r in write(companies(spark, [company("00000003", "NEXT")])).collect()] == ["NEXT"]


def test_full_refresh_replaces_whole_and_is_idempotent(spark, scratch):
    target = os.path.join(scratch, "t")
    files.full_refresh(companies(spark, [company("00000009", "OLD")]), target)
    new = companies(spark, [company("00000001", "A"), company("00000001", "A")])
    once = sorted(rows_of_spark(files.full_refresh(new, target))[1])
    twice = sorted(rows_of_spark(files.full_refresh(new, target))[1])
    assert once == twice and len(once) == 2 and all(r[0] == "00000001" for r in once)
    with pytest.raises(files.EmptyLoadError):
        files.full_refresh(new.limit(0), target)
    assert spark.read.parquet(target).count() == 2


def land(spark, df, folder, parts=4):
    df.repartition(parts).write.parquet(folder)
    return folder


def test_stream_gate_counts_equal_the_batch_suite(spark, scratch, odd_dir):
    table = spark.read.parquet(os.path.join(odd_dir, "loaded_companies.parquet"))
    landing = land(spark, table, os.path.join(scratch, "landing"), 5)
    progress = os.path.join(scratch, "progress")
    want = sorted(rows_of_spark(quality.dq_suite(table))[1])
    assert sorted(rows_of_spark(quality_stream.stream_gate_counts(spark, landing, progress))[1]) == want
    assert sorted(rows_of_spark(quality_stream.stream_gate_counts(spark, landing, progress))[1]) == want


def test_stream_leaderboard_counts_repeats_once(spark, scratch, odd_dir):
    attempts = spark.read.parquet(os.path.join(odd_dir, "eval_runs.parquet"))
    landing = land(spark, attempts.unionByName(attempts), os.path.join(scratch, "landing"), 6)
    got = runs_stream.stream_leaderboard(spark, landing, os.path.join(scratch, "progress"))
    want = runs.leaderboard(runs.scored(attempts))
    assert sorted(rows_of_spark(got)[1]) == sorted(rows_of_spark(want)[1])


def test_first_records_are_shuffled_without_their_labels(spark):
    # Made-up records: two share key and place, so their columns decide; one has empty fields.
    raws = [b'"1";"b";"2062";"49";"5,00";"01";""', b'"1";"a";"9999";"49";"-0,00";"";"SP"', b'"2";"";"";"";"";"";" "']
    rows = [(i, "1.zip", "a.csv", 0, i // 2, raw) for i, raw in enumerate(raws)]
    tagged = records.parse_records(spark.createDataFrame(rows, "line_id long, archive string, member string, member_index int, record_no long, raw binary"))
    derived = registry_stream.first_rows(registry_stream.output_columns(tagged), AT)
    folded = registry_stream.fold_firsts(derived)
    shuffled = [line for line in plan_text(folded).splitlines() if "SortAggregate" in line]
    assert shuffled and not any("porte_descricao" in line or "is_mei" in line for line in shuffled)
    whole = dedup.keep_first(derived, columns=registry_stream.FIRST_COLUMNS)
    assert sorted(rows_of_spark(folded)[1]) == sorted(rows_of_spark(whole)[1], key=lambda r: r[0])


def test_stream_counts_null_keys_as_one_shared_key(spark, scratch):
    # Made-up company rows: two NULL keys and a key repeated across files.
    rows = [(k, f"N{i}") for i, k in enumerate([None, None, "00000001", "00000001", "00000001", "00000002"])]
    table = spark.createDataFrame(rows, "cnpj_basico string, razao_social string")
    full = spark.createDataFrame([r + (None,) * 11 for r in rows], C.COMPANY_SCHEMA)
    landing = land(spark, full, os.path.join(scratch, "landing"), 3)
    got = {r["gate"]: r["violations"] for r in quality_stream.stream_gate_counts(spark, landing, os.path.join(scratch, "p")).collect()}
    assert got["dq09_key_unique"] == 3 == quality.key_unique_count(table).first()["violations"]


def test_stream_of_nothing_gives_thirteen_zeros(spark, scratch):
    landing = os.path.join(scratch, "landing")
    spark.createDataFrame([], C.COMPANY_SCHEMA).write.parquet(landing)
    got = quality_stream.stream_gate_counts(spark, landing, os.path.join(scratch, "p")).collect()
    assert len(got) == 13 and all(r["violations"] == 0 and r["passed"] for r in got)


def test_a_batch_replayed_after_its_snapshot_changes_nothing(spark, scratch):
    path, schema = os.path.join(scratch, "log"), quality_stream.KEY_COUNT_SCHEMA
    write = common.log_writer(path, quality_stream.summed_counts, schema, 2)
    batches = [spark.createDataFrame(rows, schema) for rows in ([("a", 1)], [("a", 2), ("b", 1)], [("b", 5)], [("a", 4)])]
    for number in (0, 1, 1, 2, 3, 3):
        write(batches[number], number)
    got = quality_stream.summed_counts(common.read_log(spark, path, schema))
    assert sorted(tuple(r) for r in got.collect()) == [("a", 7), ("b", 6)]


def test_a_failed_refresh_leaves_the_old_target(spark, scratch):
    target = os.path.join(scratch, "t")
    files.full_refresh(companies(spark, [company("00000009", "OLD")]), target)
    broken = companies(spark, [company("00000001", "A")]).withColumn("razao_social", F.raise_error(F.lit("stop")).cast("string"))
    with pytest.raises(Exception, match="stop"):
        files.full_refresh(broken, target, allow_empty=True)
    assert [r["razao_social"] for r in spark.read.parquet(target).collect()] == ["OLD"]
