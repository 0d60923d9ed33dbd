"""The three load scenarios (clean, edge cases, volume), generated by rule, against their worked-out counts.

Rows are generated from spark.range by the scenario rules ("every n" means
i > 0 and i % n = 0; the first rule listed wins), written as fully quoted
ISO-8859-1 records with capital as '1.234.000,00', then loaded.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from junta.operators import dedup, profile, quality, records

AT = "2024-01-01 00:00:00"


def every(n: int):
    i = F.col("id")
    return (i > 0) & (i % n == 0)


def capital_text(v):
    grouped = F.translate(F.format_number(v, 0), ",", ".")
    return F.concat(grouped, F.lit(",00"))


def scenario(spark, name: str):
    i = F.col("id")
    plain = F.concat(F.lit("EMPRESA "), i.cast("string"), F.lit(" LTDA"))
    semi = F.concat(F.lit("EMPRESA; TESTE "), i.cast("string"), F.lit(" LTDA"))
    cycle4 = F.element_at(F.array(*[F.lit(c) for c in ("00", "01", "03", "05")]), (i % 4 + 1).cast("int"))
    base_capital = (i % 5000) * 1000
    if name == "A":
        n, key0 = 10_000, 10_000_000
        c1 = plain
        c3 = (10 + i % 89).cast("string")
        c4 = base_capital
        c5 = F.element_at(F.array(*[F.lit(c) for c in ("01", "03", "05")]), (i % 3 + 1).cast("int"))
        c6 = F.lit("")
    elif name == "B":
        n, key0 = 10_000, 20_000_000
        c1 = F.when(every(50), semi).otherwise(plain)
        c3 = F.when(every(100), F.lit("5")).otherwise((10 + i % 89).cast("string"))
        c4 = F.when(every(80), F.lit(1_234_567)).when(every(70), F.lit(0)).otherwise(base_capital)
        c5 = F.when(every(40), F.lit("")).otherwise(cycle4)
        c6 = F.when(every(200), F.lit("SAO PAULO")).otherwise(F.lit(""))
    else:
        n, key0 = 100_000, 30_000_000
        c1 = (
            F.when(every(200), F.concat(F.lit("MEI "), i.cast("string"), F.lit(" 01234567890")))
            .when(every(100), semi)
            .otherwise(plain)
        )
        c3 = (10 + i % 89).cast("string")
        c4 = F.when(every(60), F.lit(9_876_543)).when(every(50), F.lit(0)).otherwise(base_capital)
        c5 = F.when(every(50), F.lit("")).otherwise(cycle4)
        c6 = F.when(every(200), F.lit("SAO PAULO")).otherwise(F.lit(""))
    fields = [(key0 + i).cast("string"), c1, (1000 + i % 9000).cast("string"), c3, capital_text(c4), c5, c6]
    text = F.concat_ws(";", *[F.concat(F.lit('"'), f, F.lit('"')) for f in fields])
    return spark.range(n).select(
        F.lit("s.zip").alias("archive"), F.lit("s.csv").alias("member"), F.lit(0).alias("member_index"),
        F.col("id").alias("record_no"), F.encode(text, "ISO-8859-1").alias("raw"),
    )


EXPECTED = {
    "A": {"sizes": {"01": 3334, "03": 3333, "05": 3333},
          "bands": {"SEM CAPITAL": 2, "ATÉ 1K": 2, "1K A 10K": 18, "10K A 100K": 180, "100K A 1M": 1800, "ACIMA DE 1M": 7998},
          "mei": 0, "present": 0, "body_null_pct": 100.00},
    "B": {"sizes": {"00": 2500, "01": 2500, "03": 2500, "05": 2500},
          "bands": {"SEM CAPITAL": 127, "ATÉ 1K": 2, "1K A 10K": 18, "10K A 100K": 177, "100K A 1M": 1753, "ACIMA DE 1M": 7923},
          "mei": 0, "present": 49, "body_null_pct": 99.51},
    "C": {"sizes": {"00": 26000, "01": 25000, "03": 24000, "05": 25000},
          "bands": {"SEM CAPITAL": 1667, "ATÉ 1K": 20, "1K A 10K": 180, "10K A 100K": 1734, "100K A 1M": 17400, "ACIMA DE 1M": 78999},
          "mei": 499, "present": 499, "body_null_pct": 99.50},
}


@pytest.mark.parametrize("name", ["A", "B", "C"])
def test_scenario_counts(spark, name):
    rows = records.derive_companies(records.parse_records(scenario(spark, name)), AT, keep=dedup.EXTRACT_ORDER)
    table = dedup.keep_first(rows).drop(*dedup.EXTRACT_ORDER).cache()
    want = EXPECTED[name]
    assert {r["value"]: r["n"] for r in profile.value_counts(table, "porte_codigo").collect()} == want["sizes"]
    assert {r["value"]: r["n"] for r in profile.value_counts(table, "capital_social_faixa").collect()} == want["bands"]
    flags = {r["column"]: r["n_true"] for r in profile.flag_counts(table).collect()}
    assert flags == {"is_mei": want["mei"], "ente_federativo_presente": want["present"]}
    nulls = {r["column"]: r["null_pct"] for r in profile.null_rate(table).collect()}
    assert nulls["ente_federativo"] == want["body_null_pct"]
    assert all(r["violations"] == 0 for r in quality.dq_suite(table).collect())
    table.unpersist()
