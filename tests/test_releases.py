"""Histories, exchanged archives, record diffs and gated publishing, against plain Python and full loads."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from extracts import LINE_SCHEMA
from junta import contract as C
from junta.operators import quality, records
from junta.plans import quality as quality_jobs
from junta.plans import records as record_jobs
from junta.plans.load import LoadPaths, run_load
from junta.sources import tables

OLD, NEW = "2026-02-02 03:00:00", "2026-03-02 03:00:00"


def rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def loaded(spark, lines, at):
    return run_load(records.parse_records(lines), LoadPaths.fresh(spark, "test"), at)


def test_record_diff_counts_texts_per_key(spark, small_dir):
    def counted(lines):
        accepted = records.parse_records(lines).filter("reject_reason is null")
        return Counter((r["c0"].zfill(8), r["record"]) for r in accepted.select("c0", "record").collect())

    old, new = counted(tables.registry_lines(spark, small_dir)), counted(tables.next_registry_lines(spark, small_dir))
    old_keys, new_keys = {k for k, _ in old}, {k for k, _ in new}
    want = {
        (k, text, old[k, text], new[k, text], "added" if k not in old_keys else "gone" if k not in new_keys else "changed")
        for k, text in old.keys() | new.keys() if old[k, text] != new[k, text]
    }
    assert rows(record_jobs.extract_record_diff(spark, small_dir)) == Counter(want)


@pytest.mark.parametrize("text, unreadable", [
    ("abc", True), ("NaN", True), ("1,2,3", True), ("--", True), (".", True), (" ", True),
    ("", False), ("0,00", False), ("-1,5", False), ("1.234,56", False), ("9" * 400, False),
])
def test_strict_load_fails_on_the_listed_capital(spark, scratch, text, unreadable):
    raw = f'"1";"made up";"2062";"49";"{text}";"01";""'.encode("latin-1")
    line = spark.createDataFrame([(7, "a.zip", "m", 0, 0, raw)], LINE_SCHEMA).coalesce(1)
    line.write.parquet(f"{scratch}/registry_lines.parquet")
    listed = record_jobs.strict_capital_check(spark, scratch).collect()
    assert [tuple(r) for r in listed] == ([(7, "a.zip", "m", 0, "00000001", text)] if unreadable else [])
    strict = records.derive_companies(records.parse_records(line), OLD, on_error="fail")
    if unreadable:
        with pytest.raises(Exception, match="share capital is no number"):
            strict.collect()
    else:
        assert rows(strict) == rows(records.derive_companies(records.parse_records(line), OLD))


def test_published_companies_pass_every_rule(spark, small_dir, scratch):
    companies = tables.loaded_companies(spark, small_dir)
    published, quarantine = quality_jobs.publish_clean(companies, f"{scratch}/first")
    assert all(r["passed"] for r in quality.dq_suite(published).collect())
    assert all(r["violations"] == 0 for r in quality.schema_enforce(published).collect())
    aside = quarantine.select(*C.COMPANY_COLUMN_NAMES)
    assert rows(published) + rows(aside) == rows(companies.distinct())
    assert quarantine.filter(F.size("broken_rules") == 0).isEmpty()
    again, nothing = quality_jobs.publish_clean(published, f"{scratch}/second")
    assert rows(again) == rows(published) and nothing.isEmpty()


def test_clean_versions_of_one_key_are_all_set_aside(spark, small_dir, scratch):
    published, _ = quality_jobs.publish_clean(tables.loaded_companies(spark, small_dir), f"{scratch}/all")
    one = published.limit(1).cache()
    other = one.withColumn("qualificacao_responsavel", F.lit("77"))
    out, aside = quality_jobs.publish_clean(one.unionByName(other).unionByName(one), f"{scratch}/two")
    assert out.isEmpty()
    assert [r["broken_rules"] for r in aside.collect()] == [["dq09_key_unique"]] * 2
