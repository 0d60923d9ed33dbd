"""Global positions over many rows, and record splitting with quotes in unusual places."""

from __future__ import annotations

import random
import zipfile

import pytest
from pyspark.sql import functions as F

from junta.operators import runs
from junta.plans import quality, registry


def plain_split(data: bytes) -> list[bytes]:
    """Records by reading one character at a time."""
    out, start, quoted, fresh, i = [], 0, False, True, 0
    while i < len(data):
        c = data[i : i + 1]
        if quoted:
            if c == b'"':
                if data[i + 1 : i + 2] == b'"':
                    i += 1
                else:
                    quoted = False
        elif c == b'"' and fresh:
            quoted = True
        elif c == b"\n":
            out.append(data[start:i])
            start = i + 1
        fresh = not quoted and c in (b";", b"\n")
        i += 1
    return out + ([data[start:]] if start < len(data) else [])


@pytest.mark.parametrize(
    "report,expected",
    [
        ('{"a":0,"b":2}', {"a": "0", "b": "2"}), ('{"a":null}', {"a": None}), ('{"a":1.5}', {"a": "1.5"}), ("{}", {}),
        ('{"a":0} junk', None), ('{"a":0},{"b":0}', None), ('[{"a":0}]', None), ('{"a":', None), ("", None), (None, None),
    ],
)
def test_gate_reports_must_be_one_whole_object(spark, report, expected):
    row = spark.createDataFrame([(report,)], "r string").select(runs.report_map(F.col("r")).alias("m")).first()
    assert row["m"] == expected


def test_member_skew_and_segment_cube_add_up(spark, small_dir):
    skew = registry.member_skew(spark, small_dir).toPandas()
    assert skew.bytes_ratio.max() == 1 and skew.records_ratio.between(0, 1).all()
    cube = quality.company_segment_cube(spark, small_dir).groupBy("grouped_by").agg(F.sum("companies").alias("n")).toPandas()
    assert len(cube) == 16 and cube.n.nunique() == 1


def test_reject_trend_counts_every_reject_of_a_known_load(spark, small_dir):
    trend = registry.reject_trend(spark, small_dir)
    rejects = spark.read.parquet(f"{small_dir}/load_rejects.parquet").join(spark.read.parquet(f"{small_dir}/load_runs.parquet"), "load_id", "left_semi")
    assert trend.agg(F.sum("rejects")).first()[0] == rejects.count()
    assert trend.where("new_reason and (previous is null or previous > 0)").count() == 0
