"""The database sink's DDL and row filter (the insert itself needs a live database)."""

from __future__ import annotations

import datetime as dt

from junta import contract as C
from junta.sinks import jdbc


def test_create_table_declares_contract_types():
    ddl = jdbc.create_table_ddl("empresas-2024")
    assert ddl.startswith('CREATE TABLE "empresas-2024" (')
    assert '"cnpj_basico" VARCHAR(8) NOT NULL' in ddl
    assert '"razao_social" VARCHAR(200) NOT NULL' in ddl
    assert '"capital_social" DOUBLE PRECISION NOT NULL' in ddl
    assert '"ente_federativo" VARCHAR(100),' in ddl
    assert '"is_mei" BOOLEAN NOT NULL' in ddl
    assert '"data_processamento" TIMESTAMP NOT NULL)' in ddl
    assert jdbc.drop_table_ddl('a"b') == 'DROP TABLE IF EXISTS "a""b"'


def test_contract_rows_leave_out_breaking_rows(spark):
    # Made-up rows: one valid, one with a key too wide, one without a role code.
    good = ("00000001", "ACME", "2062", "49", 1.0, "01", "MICRO EMPRESA", None, "ATÉ 1K", False,
            "ENTIDADES EMPRESARIAIS", False, dt.datetime(2024, 1, 1))
    too_wide = ("000000012",) + good[1:]
    null_role = good[:3] + (None,) + good[4:]
    df = spark.createDataFrame([good, too_wide, null_role, good], C.COMPANY_SCHEMA)
    kept = jdbc.contract_rows(df).collect()
    assert len(kept) == 2 and all(r["cnpj_basico"] == "00000001" for r in kept)
