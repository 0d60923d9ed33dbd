"""Plan checks: the transform stays in the JVM, keep-first shuffles once, scans read only what they need."""

from __future__ import annotations

import datetime as dt
import re

from junta import contract as C
from junta.operators import duplicates
from junta.plans import quality as Q
from junta.plans import registry as G
from junta.plans.load import keep_first_companies

AT = "2024-01-01 00:00:00"


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_derivation_has_no_python_evaluation(spark, small_dir):
    from junta.operators import records

    plan = plan_text(records.derive_companies(G.tagged_records(spark, small_dir), AT))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_keep_first_reduces_per_task_then_shuffles_once_on_the_key(spark, small_dir):
    plan = plan_text(keep_first_companies(G.tagged_records(spark, small_dir), AT))
    record_side = plan.split("BroadcastExchange")[0]
    exchanges = re.findall(r"Exchange hashpartitioning\(([^,]+),", record_side)
    assert len(exchanges) == 1 and exchanges[0].startswith("cnpj_basico")
    assert "partial_min(struct(archive" in plan


def test_single_gate_reads_one_column(spark, small_dir):
    plan = plan_text(Q.dq01_key_format(spark, small_dir))
    assert "ReadSchema: struct<cnpj_basico:string>" in plan or "struct<cnpj_basico:string>" in plan


def test_suite_scans_the_table_twice_at_most(spark, small_dir):
    plan = plan_text(Q.dq_suite(spark, small_dir))
    assert plan.count("FileScan parquet") <= 2


def test_conflicts_shuffle_no_version_column(spark, small_dir):
    exchanges = [line for line in plan_text(G.duplicate_key_conflicts(spark, small_dir, AT)).splitlines() if "Exchange" in line]
    assert exchanges and not any("capital_social" in line or "razao_social" in line for line in exchanges)


def test_conflicts_tell_null_from_empty_and_zeros_alike(spark):
    def company(key, line, name="A", role="49", capital=0.0, body=None):
        values = (key, name, "2062", role, capital, "01", "MICRO EMPRESA", body, "SEM CAPITAL", False, "ENTIDADES EMPRESARIAIS", False)
        return (*values, dt.datetime(2024, 1, line), "1.zip", 0, 10 - line, line)

    rows = [  # made-up records, two or three a key
        company("1", 1), company("1", 2, capital=-0.0),
        company("2", 1), company("2", 2, body=""), company("2", 3),
        company("3", 1, name="B", role=None), company("3", 2, name=None, role="B"),
        company("4", 1, name='A","x":"'), company("4", 2, name='A","x":"'),
        company(None, 1), company(None, 2, name="C"),
    ]
    columns = ", ".join(f"{c.name} {c.dtype.simpleString()}" for c in C.COMPANY_COLUMNS)
    table = spark.createDataFrame(rows, f"{columns}, archive string, member_index int, record_no long, line_id long")
    got = {tuple(r) for r in duplicates.conflicts(table).collect()}
    assert got == {("2", 3, 2, 3), ("3", 2, 2, 2), (None, 2, 2, 2)}
