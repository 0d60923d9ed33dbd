"""Agreement checks between repeated runs of a load-test scenario.

A test-run table has one row per repeat of a scenario, with the rows loaded,
the run time and three small histograms (rows per size code, per capital band,
and gates with violations). Repeats of a scenario must agree on rows and
histograms, report no failing gate and stay within a tolerance of the
scenario's mean time.

Histograms are exploded to one row per (scenario, bucket, repeat) and compared
with grouped aggregates, so no scenario is ever collected into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TIME_TOLERANCE = 0.30


def scenario_stats(runs: DataFrame) -> DataFrame:
    """Per scenario: repeats, distinct row counts, and mean, min and max seconds."""
    return runs.groupBy("scenario").agg(
        F.count(F.lit(1)).alias("repeats"),
        F.count_distinct("rows_loaded").alias("row_values"),
        F.min("rows_loaded").alias("min_rows"),
        F.max("rows_loaded").alias("max_rows"),
        F.avg("seconds").alias("mean_seconds"),
    )


def runtime_outliers(runs: DataFrame, tol: float = TIME_TOLERANCE) -> DataFrame:
    """Runs whose seconds lie more than tol * mean from their scenario's mean (mean > 0)."""
    means = runs.groupBy("scenario").agg(F.avg("seconds").alias("mean_seconds"))
    j = runs.select("test_run_id", "scenario", "seconds").join(means, "scenario")
    dev = F.col("seconds") - F.col("mean_seconds")
    out = j.filter((F.col("mean_seconds") > 0) & (F.abs(dev) > F.lit(tol) * F.col("mean_seconds")))
    return out.select("test_run_id", "scenario", "seconds", "mean_seconds", (dev / F.col("mean_seconds")).alias("deviation"))


def _bucket_rows(runs: DataFrame, column: str, label: str, kind: str) -> DataFrame:
    """One row per (scenario, kind, bucket, test_run_id, n) from a histogram column."""
    e = runs.select("scenario", "test_run_id", F.explode(column).alias("b"))
    return e.select("scenario", F.lit(kind).alias("kind"), F.col(f"b.{label}").alias("bucket"), "test_run_id", F.col("b.n").alias("n"))


def histogram_mismatches(runs: DataFrame, repeats: DataFrame) -> DataFrame:
    """(scenario, kind, bucket, listed, values) for buckets not listed by every repeat with one n."""
    buckets = _bucket_rows(runs, "size_counts", "code", "size").unionByName(
        _bucket_rows(runs, "band_counts", "band", "band")
    )
    per = buckets.groupBy("scenario", "kind", "bucket").agg(
        F.count_distinct("test_run_id").alias("listed"),
        F.count_distinct("n").alias("n_values"),
        F.min("n").alias("min_n"),
        F.max("n").alias("max_n"),
    )
    j = per.join(repeats, "scenario")
    return j.filter((F.col("listed") < F.col("repeats")) | (F.col("n_values") > 1))


def failing_gates(runs: DataFrame) -> DataFrame:
    """(scenario, gate, failing_repeats, max_n) for gates some repeat lists with n > 0."""
    g = runs.select("scenario", "test_run_id", F.explode("gate_counts").alias("g"))
    g = g.filter(F.col("g.n") > 0)
    return g.groupBy("scenario", F.col("g.gate").alias("gate")).agg(
        F.count_distinct("test_run_id").alias("failing_repeats"), F.max("g.n").alias("max_n")
    )


def repeated(runs: DataFrame) -> DataFrame:
    return scenario_stats(runs).filter(F.col("repeats") >= 2)


def run_consistency(runs: DataFrame) -> DataFrame:
    """One row per (scenario, failed check) over scenarios with at least two repeats."""
    stats = repeated(runs)
    rows = stats.filter(F.col("row_values") > 1).select(
        "scenario",
        F.lit("rows").alias("check"),
        F.format_string("rows_loaded differs: %d distinct values from %d to %d", "row_values", "min_rows", "max_rows").alias("detail"),
    )
    hist = histogram_mismatches(runs, stats.select("scenario", "repeats")).select(
        "scenario",
        F.concat(F.col("kind"), F.lit(":"), F.col("bucket")).alias("check"),
        F.format_string(
            "listed by %d of %d repeats; n from %d to %d", "listed", "repeats", "min_n", "max_n"
        ).alias("detail"),
    )
    gates = failing_gates(runs).join(stats.select("scenario"), "scenario").select(
        "scenario",
        F.concat(F.lit("gate:"), F.col("gate")).alias("check"),
        F.format_string("%d repeats report violations, at most %d", "failing_repeats", "max_n").alias("detail"),
    )
    return rows.unionByName(hist).unionByName(gates)


def consistency_verdicts(runs: DataFrame, tol: float = TIME_TOLERANCE) -> DataFrame:
    """One verdict row per scenario with at least two repeats."""
    stats = repeated(runs)
    hist = histogram_mismatches(runs, stats.select("scenario", "repeats")).groupBy("scenario").agg(
        F.count_if(F.col("kind") == "size").alias("size_bad"), F.count_if(F.col("kind") == "band").alias("band_bad")
    )
    gates = failing_gates(runs).groupBy("scenario").agg(F.count(F.lit(1)).alias("gates_bad"))
    timing = runs.join(stats.select("scenario", "mean_seconds"), "scenario").groupBy("scenario").agg(
        F.bool_and(F.abs(F.col("seconds") - F.col("mean_seconds")) <= F.lit(tol) * F.col("mean_seconds")).alias("timing_ok")
    )
    j = stats.join(hist, "scenario", "left").join(gates, "scenario", "left").join(timing, "scenario", "left")
    out = j.select(
        "scenario",
        F.col("repeats").cast("bigint").alias("repeats"),
        (F.col("row_values") <= 1).alias("rows_match"),
        (F.coalesce("size_bad", F.lit(0)) == 0).alias("sizes_match"),
        (F.coalesce("band_bad", F.lit(0)) == 0).alias("bands_match"),
        (F.coalesce("gates_bad", F.lit(0)) == 0).alias("gates_clean"),
        F.coalesce("timing_ok", F.lit(False)).alias("timing_ok"),
    )
    passed = F.col("rows_match") & F.col("sizes_match") & F.col("bands_match") & F.col("gates_clean") & F.col("timing_ok")
    return out.withColumn("passed", passed)
