"""Golden cases for the column functions of the record transform, odd input included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from junta.functions import columns as fx
from junta.operators import records


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_split_fields_quotes_and_separators(spark):
    recs = [
        '"1";"A; B";"x""y";"";plain; sp ',
        'a;;"";b',
        '"multi\nline";z',
        '"unclosed;rest',
        "",
    ]
    got = one_col(spark, recs, fx.split_fields)
    assert got[0] == ["1", "A; B", 'x"y', "", "plain", " sp "]
    assert got[1] == ["a", "", "", "b"]
    assert got[2] == ["multi\nline", "z"]
    assert got[3] == ["unclosed;rest"]
    assert got[4] == [""]


def test_key_rules(spark):
    keys = ["123", "0", "99999999", "", None, "12A", "+1", "123456789", " 1234567", "1234-5678", "412875"]
    valid = one_col(spark, keys, fx.is_valid_key)
    assert valid == [True, True, True, False, False, False, False, False, False, False, True]
    assert one_col(spark, ["123", "0", "99999999"], fx.key_zero_pad) == ["00000123", "00000000", "99999999"]


def test_name_normalize(spark):
    # Made-up names with outer tabs, U+00A0, sharp s, a control character and U+FFFD.
    names = ["  são joão ", None, "\t acme \t", "straße", "a\u0001b", "x�", "\u0085 mid  dle \u0085"]
    got = one_col(spark, names, fx.name_normalize)
    assert got == ["SÃO JOÃO", "", "ACME", "STRASSE", "A\u0001B", "X�", "MID  DLE"]
    again = one_col(spark, got, fx.name_normalize)
    assert again == got


def test_locale_number_parse(spark):
    texts = ["1.234,56", "5000.00", "-1,5", "1,2,3", "", None, "abc", "NaN", "inf", " 12", "1.000.000,00", "0,00", "1d"]
    got = one_col(spark, texts, fx.locale_number_parse)
    assert got == [1234.56, 500000.0, -1.5, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 1000000.0, 0.0, 0.0]


def test_size_code_and_label(spark):
    codes = ["", None, "01", "02", "1", " ", "05", "03"]
    filled = one_col(spark, codes, fx.code_default_fill)
    assert filled == ["00", "00", "01", "02", "1", " ", "05", "03"]
    labels = one_col(spark, filled, fx.code_label_lookup)
    assert labels == ["NÃO INFORMADO", "NÃO INFORMADO", "MICRO EMPRESA", "NÃO INFORMADO", "NÃO INFORMADO",
                      "NÃO INFORMADO", "DEMAIS", "EMPRESA DE PEQUENO PORTE"]


def test_band_edges(spark):
    values = [0.0, -5.0, 0.01, 1000.0, 1000.005, 10000.0, 10000.01, 100000.0, 1000000.0, 1000000.01, None]
    got = one_col(spark, values, fx.numeric_banding, "double")
    assert got == ["SEM CAPITAL", "ATÉ 1K", "ATÉ 1K", "ATÉ 1K", "1K A 10K", "1K A 10K", "10K A 100K",
                   "10K A 100K", "100K A 1M", "ACIMA DE 1M", None]


def test_digit_suffix(spark):
    names = ["MEI 01234567890", "X 123456789012", "X 0123456789", "X 01234567890 A", "01234567890", "", "X ١٢٣٤٥٦٧٨٩٠١"]
    assert one_col(spark, names, fx.digit_suffix_flag) == [True, True, False, False, True, False, False]


def test_group_and_presence(spark):
    assert one_col(spark, ["2062", "1", "999", None, "6000", "5x"], fx.prefix_group_lookup) == [
        "ENTIDADES EMPRESARIAIS", "ADMINISTRAÇÃO PÚBLICA", "OUTROS", "OUTROS", "OUTROS", "ORGANIZAÇÕES INTERNACIONAIS"]
    assert one_col(spark, ["", None, " ", "SP"], fx.presence_flag) == [False, False, True, True]
    assert one_col(spark, ["", None, " ", "SP"], fx.blank_to_null) == [None, None, " ", "SP"]


def test_load_time_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        v = spark.range(1).select(fx.load_timestamp("2024-01-02 03:04:05")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert str(v) == "2024-01-02 03:04:05"


def test_parse_and_derive_one_record(spark):
    raw = '"123";"  loja  ß 01234567890 ";"2062";"";"1.234,56";"";" "'.encode("latin-1")
    lines = spark.createDataFrame([(1, "a.zip", "m", 0, 0, raw)], "line_id long, archive string, member string, member_index int, record_no long, raw binary")
    row = records.derive_companies(records.parse_records(lines), "2024-01-01 00:00:00", keep=("line_id",)).first()
    assert row["cnpj_basico"] == "00000123"
    assert row["razao_social"] == "LOJA  SS 01234567890"
    assert row["qualificacao_responsavel"] is None
    assert row["capital_social"] == 1234.56 and row["capital_social_faixa"] == "1K A 10K"
    assert row["porte_codigo"] == "00" and row["porte_descricao"] == "NÃO INFORMADO"
    assert row["ente_federativo"] == " " and row["ente_federativo_presente"] is True
    assert row["is_mei"] is True and row["natureza_juridica_grupo"] == "ENTIDADES EMPRESARIAIS"


@pytest.mark.parametrize("fields,reason", [(3, "malformed"), (6, "malformed"), (7, None), (8, None)])
def test_field_counts(spark, fields, reason):
    raw = ";".join(["1"] * fields).encode()
    lines = spark.createDataFrame([(raw,)], "raw binary")
    assert records.parse_records(lines).first()["reject_reason"] == reason


def test_input_is_dealt_out_only_when_asked(spark):
    one = spark.range(100).coalesce(1)
    assert records.spread(one) is one
    assert records.spread(one, 5).rdd.getNumPartitions() == 5


def test_clock_reading_is_zone_less_text():
    import re

    assert re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", records.now_text())
