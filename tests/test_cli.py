"""The command line runs a load and the gates, and signals failing gates by its exit status."""

from __future__ import annotations

import os

from junta.__main__ import main


def test_load_then_gates(spark, small_dir, scratch, capsys):
    run = os.path.join(scratch, "run")
    assert main(["load", small_dir, "--out", run, "--load-time", "2024-01-01 00:00:00"]) == 0
    assert "run" in capsys.readouterr().out
    assert spark.read.parquet(os.path.join(run, "curated")).count() > 0
    status = main(["gates", os.path.join(run, "curated")])
    out = capsys.readouterr().out
    assert "dq13_timestamp_present" in out
    assert status == (1 if "false" in out else 0)


def test_gates_fail_on_a_damaged_table(spark, odd_dir):
    assert main(["gates", os.path.join(odd_dir, "loaded_companies.parquet")]) == 1
