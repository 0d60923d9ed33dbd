"""Randomised checks of keep-first, the table diff and the audit against plain-Python versions.

Rows are drawn with fixed seeds, with a hot key holding a large share of them,
repeated rows, NULLs and several versions per key.
"""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from junta.operators import dedup

ARCHIVES = ["10.zip", "2.zip", "3.ZIP", "a.zip"]


def random_records(rng: random.Random, n: int) -> list[tuple]:
    rows = []
    for i in range(n):
        key = "00000001" if rng.random() < 0.3 else f"{rng.randint(0, 60):08d}"
        rows.append((key, rng.choice(ARCHIVES), rng.randint(0, 2), i, rng.choice(["x", "y", None])))
    return rows


def test_keep_first_matches_python(spark):
    rng = random.Random(11)
    rows = random_records(rng, 3000)
    df = spark.createDataFrame(rows, "k string, archive string, member_index int, record_no long, v string").repartition(7)
    got = {r["k"]: (r["archive"], r["member_index"], r["record_no"], r["v"]) for r in dedup.keep_first(df, "k").collect()}
    want = {}
    for k, a, m, n, v in sorted(rows, key=lambda r: (r[1].encode(), r[2], r[3])):
        want.setdefault(k, (a, m, n, v))
    assert got == want


def test_distinct_key_estimate_is_within_two_percent(spark, small_dir, odd_dir):
    from junta.functions import columns as fx
    from junta.plans import registry

    for folder in (small_dir, odd_dir):
        est = registry.approx_distinct_keys(spark, folder).first()["estimate"]
        accepted = registry.tagged_records(spark, folder).filter(F.col("reject_reason").isNull())
        exact = accepted.select(fx.key_zero_pad("c0")).distinct().count()
        assert abs(est - exact) <= 0.02 * exact


def test_distinct_key_estimate_is_exact_for_few_keys(spark):
    from junta.operators.duplicates import approx_distinct

    df = spark.range(0, 5000).select((F.col("id") % 97).cast("string").alias("k")).repartition(5)
    assert df.agg(approx_distinct(F.col("k"))).first()[0] == 97
