"""Gates fire on damaged rows and stay quiet on clean ones; run scores and checks follow their rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from junta import contract as C
from junta.operators import consistency, quality, runs

# Made-up company rows for the tests; the damaged variants below break one rule each on purpose.
CLEAN = ("00000001", "ACME LTDA", "2062", "49", 5000.0, "01", "MICRO EMPRESA", None, "1K A 10K", False,
         "ENTIDADES EMPRESARIAIS", False, dt.datetime(2024, 1, 1))


def with_change(**kw):
    row = dict(zip(C.COMPANY_COLUMN_NAMES, CLEAN))
    row.update(kw)
    return tuple(row[c] for c in C.COMPANY_COLUMN_NAMES)


def suite(spark, rows, profile="contract"):
    df = spark.createDataFrame(rows, C.COMPANY_SCHEMA)
    return {r["gate"]: r["violations"] for r in quality.dq_suite(df, profile).collect()}


def test_clean_rows_pass_every_gate(spark):
    got = suite(spark, [CLEAN, with_change(cnpj_basico="00000002")])
    assert set(got) == set(C.GATE_NAMES) and all(v == 0 for v in got.values())


def test_empty_table_gives_thirteen_zeros(spark):
    got = suite(spark, [])
    assert len(got) == 13 and all(v == 0 for v in got.values())


def test_each_damage_fires_its_gate(spark):
    damaged = {
        "dq01_key_format": with_change(cnpj_basico="0000001"),
        "dq02_name_canonical": with_change(razao_social="acme"),
        "dq03_nature_format": with_change(natureza_juridica="206"),
        "dq04_role_present": with_change(qualificacao_responsavel=""),
        "dq05_band_consistent": with_change(capital_social_faixa="ATÉ 1K"),
        "dq06_size_domain": with_change(porte_codigo="02", porte_descricao="NÃO INFORMADO"),
        "dq07_size_label_consistent": with_change(porte_descricao="DEMAIS"),
        "dq08_mei_consistent": with_change(is_mei=True),
        "dq10_name_encoding": with_change(razao_social="AC�ME"),
        "dq11_group_consistent": with_change(natureza_juridica_grupo="OUTROS"),
        "dq12_presence_consistent": with_change(ente_federativo_presente=True),
        "dq13_timestamp_present": with_change(data_processamento=None),
    }
    for gate, row in damaged.items():
        got = suite(spark, [row])
        assert got[gate] == 1, gate
    dup = suite(spark, [CLEAN, CLEAN, CLEAN, with_change(cnpj_basico=None), with_change(cnpj_basico=None)])
    assert dup["dq09_key_unique"] == 3


def test_name_profiles(spark):
    rows = [with_change(razao_social=""), with_change(razao_social="SÃO JOÃO")]
    assert suite(spark, rows, "contract")["dq10_name_encoding"] == 0
    assert suite(spark, rows, "strict")["dq10_name_encoding"] == 1
    assert suite(spark, rows, "ascii")["dq10_name_encoding"] == 1


def test_composite_score_examples(spark):
    df = spark.createDataFrame([(1500.0, 900.0, 3000.0), (1800.0, 400.0, 2000.0)], "s double, r double, m double")
    got = [r[0] for r in df.select(runs.composite_score(F.col("s"), F.col("r"), F.col("m"))).collect()]
    assert got == [579.589844, 470.898438]


def test_consistency_checks(spark):
    size = "array<struct<code:string,n:bigint>>"
    band = "array<struct<band:string,n:bigint>>"
    gate = "array<struct<gate:string,n:bigint>>"
    schema = f"test_run_id long, scenario string, repeat_no int, seconds double, rows_loaded long, size_counts {size}, band_counts {band}, gate_counts {gate}"
    rows = [
        (1, "A", 1, 10.0, 5, [("01", 5)], [("SEM CAPITAL", 5)], []),
        (2, "A", 2, 10.5, 5, [("01", 5)], [("SEM CAPITAL", 5)], []),
        (3, "B", 1, 10.0, 5, [("01", 5)], [("SEM CAPITAL", 5)], []),
        (4, "B", 2, 20.0, 6, [("01", 5), ("03", 1)], [("SEM CAPITAL", 6)], [("dq01_key_format", 2)]),
        (5, "C", 1, 1.0, 1, [], [], [("dq01_key_format", 9)]),
    ]
    df = spark.createDataFrame(rows, schema)
    checks = {(r["scenario"], r["check"]) for r in consistency.run_consistency(df).collect()}
    assert checks == {("B", "rows"), ("B", "size:03"), ("B", "band:SEM CAPITAL"), ("B", "gate:dq01_key_format")}
    verdicts = {r["scenario"]: r["passed"] for r in consistency.consistency_verdicts(df).collect()}
    assert verdicts == {"A": True, "B": False}


def test_suffix_anchor_is_the_true_end(spark):
    # Java's '$' would also match before a final line feed; the flag must not.
    df = spark.createDataFrame([("X 01234567890\n",), ("X 01234567890",)], "n string")
    from junta.functions import columns as fx

    assert [r[0] for r in df.select(fx.digit_suffix_flag("n")).collect()] == [False, True]


def test_null_rate_of_an_empty_table_is_zero(spark):
    from junta.operators import profile

    df = spark.createDataFrame([], C.COMPANY_SCHEMA)
    rates = profile.null_rate(df).collect()
    assert len(rates) == 13 and all(r["null_pct"] == 0.0 for r in rates)


def test_volume_bounds_are_inclusive(spark):
    df = spark.range(5).select(F.col("id").cast("string").alias("cnpj_basico"))
    status = lambda lo, hi: quality.volume_sanity(df, lo, hi).first()["status"]
    assert status(5, 5) == "APROVADO"
    assert status(6, 9) == "ERRO_POUCOS_REGISTROS"
    assert status(1, 4) == "ERRO_REGISTROS_DEMAIS"
    assert quality.volume_sanity(df.limit(0), 1, 9).first()["status"] == "ERRO_TABELA_VAZIA"


def test_run_status_takes_the_first_failed_check(spark):
    schema = ("run_id long, exit_code int, timed_out boolean, table_exists boolean, total_rows long, "
              "seconds double, dq_report string")
    ok_rows, ok_report = 68_600_000, '{"dq01": 0, "dq02": 0}'
    rows = [
        (1, 137, True, False, None, None, None),
        (2, 1, False, True, ok_rows, 10.0, ok_report),
        (3, None, True, True, ok_rows, 4000.0, ok_report),
        (4, 0, False, False, None, 10.0, None),
        (5, 0, False, True, 0, 10.0, ok_report),
        (6, 0, False, True, 10, 10.0, ok_report),
        (7, 0, False, True, 99_000_000, 10.0, ok_report),
        (8, 0, False, True, ok_rows, 10.0, '{"dq01": 0, "dq02": 3}'),
        (9, 0, False, True, ok_rows, 10.0, '{"dq01": 0'),
        (10, 0, False, True, ok_rows, 10.0, ok_report),
    ]
    df = spark.createDataFrame(rows, schema)
    got = {r["run_id"]: r["s"] for r in df.select("run_id", runs.run_status().alias("s")).collect()}
    assert got == {
        1: "ERRO_OOM", 2: "ERRO_EXECUCAO", 3: "ERRO_TIMEOUT", 4: "ERRO_TABELA_AUSENTE", 5: "ERRO_TABELA_VAZIA",
        6: "ERRO_POUCOS_REGISTROS", 7: "ERRO_REGISTROS_DEMAIS", 8: "ERRO_DATA_QUALITY", 9: "ERRO_DATA_QUALITY",
        10: "CLASSIFICADO",
    }


@pytest.mark.parametrize("report, valid", [
    ('{"dq01": 0, "dq02": 0}', True), (' {"dq01": 0}\n', True), ("{}", True), ('{"a\\"]": 0}', True),
    ("{'dq01': 0}", False), ('{"dq01": \'0\'}', False), ('{"dq01": 0}]', False), ('{"dq01": 0}] more', False), ('{"dq01": 0} more', False),
    ('{"dq01": 0},{"dq02": 0}', False), ('{"dq01": 0', False), ('{"dq01": NaN}', False), ('{dq01: 0}', False), ('[{"dq01": 0}]', False),
    ('{"dq01": 0},', False), ("null", False), ("0", False), ("", False), (None, False),
])
def test_only_whole_json_objects_are_reports(spark, report, valid):
    found = spark.createDataFrame([(report,)], "report string").select(runs.report_map(F.col("report")).isNotNull().alias("valid")).first()
    assert found.valid == valid
