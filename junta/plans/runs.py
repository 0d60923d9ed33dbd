"""Run-history and load-test jobs over a data folder.

Attempts come from `eval_runs` (an attempt recorded twice is an exact copy and
counts once), participants from `participants`, load-test repeats from
`test_runs`. Each function takes (spark, data_dir) and returns its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from junta import contract as C
from junta.operators import consistency, runs
from junta.sources import tables

LEADERBOARD_COLUMNS = ("position", "owner", "run_id", "score", "seconds", "storage_total_mb", "peak_ram_mb", "created_at")


def scored_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.scored(tables.eval_runs(spark, data_dir))


def run_composite_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each attempt's total storage and composite score (lower is better)."""
    return scored_attempts(spark, data_dir).select("run_id", "storage_total_mb", "score")


def run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each attempt's first failed check, or CLASSIFICADO."""
    s = scored_attempts(spark, data_dir)
    return s.select("run_id", "status", (F.col("status") == C.STATUS_OK).alias("classified"))


def best_run_per_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each participant's best classified attempt (score, then time, storage, memory, creation, id)."""
    best = runs.best_per_owner(scored_attempts(spark, data_dir))
    return best.select("owner", "run_id", "score", "seconds", "storage_total_mb", "peak_ram_mb", "created_at")


def run_leaderboard(spark: SparkSession, data_dir: str, k: int | None = None) -> DataFrame:
    """Owners ranked by their best classified attempt; only positions 1..k when k is given."""
    return runs.leaderboard(scored_attempts(spark, data_dir), k).select(*LEADERBOARD_COLUMNS).orderBy("position")


def latest_run_per_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each participant's most recent attempt with its status and score."""
    return runs.latest_per_owner(scored_attempts(spark, data_dir))


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every attempt with storage, score, status, and its owner's position on its best attempt."""
    s = scored_attempts(spark, data_dir)
    board = runs.leaderboard(s).select("run_id", "position")
    h = s.join(board, "run_id", "left")
    return h.select("run_id", "owner", "created_at", "status", "score", "storage_total_mb", "position")


def dq_report_gate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each attempt's quality-gate report unfolded into one row per gate."""
    return runs.gate_rows(tables.eval_runs(spark, data_dir))


def gate_failure_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gate: attempts reporting it, attempts failing it, and its total violations."""
    return runs.gate_failure_frequency(runs.gate_rows(tables.eval_runs(spark, data_dir))).orderBy("gate")


def owner_attempt_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registered participant: attempts, classified, best classified score, last attempt time."""
    s = scored_attempts(spark, data_dir)
    ok = F.col("status") == C.STATUS_OK
    per = s.groupBy("owner").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(ok).alias("classified"),
        F.min(F.when(ok, F.col("score"))).alias("best_score"),
        F.max("created_at").alias("last_attempt_at"),
    )
    p = tables.participants(spark, data_dir).select("owner")
    j = p.join(per, "owner", "left")
    return j.select(
        "owner",
        F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
        F.coalesce("classified", F.lit(0)).cast("bigint").alias("classified"),
        "best_score",
        "last_attempt_at",
    )


def daily_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts per UTC calendar day of created_at and status."""
    s = scored_attempts(spark, data_dir)
    return s.groupBy(runs.utc_day(F.col("created_at")).alias("day"), "status").agg(
        F.count(F.lit(1)).cast("bigint").alias("n")
    ).orderBy("day", "status")


def ranking_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """The public leaderboard: best classified attempt per owner, ranked, with the owner's repository."""
    s = scored_attempts(spark, data_dir)
    board = runs.leaderboard(s, extra=("total_rows",))
    repos = tables.participants(spark, data_dir).select(
        "owner", F.regexp_replace("repository", r"/\z", "").alias("repository")
    )
    j = board.join(repos, "owner", "left")
    return j.select(
        "position", "owner", "repository", "run_id", "score", "seconds", "peak_ram_mb", "storage_total_mb",
        "total_rows", "created_at",
    ).orderBy("position")


def run_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """The disagreements between repeats of each load-test scenario, one row per failed check."""
    return consistency.run_consistency(tables.test_runs(spark, data_dir))


def runtime_outliers(spark: SparkSession, data_dir: str, tol: float = consistency.TIME_TOLERANCE) -> DataFrame:
    """Test runs more than the tolerance (30%) away from their scenario's mean time."""
    return consistency.runtime_outliers(tables.test_runs(spark, data_dir), tol)


def consistency_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repeated scenario: whether rows, histograms, gates and timing agree, and the verdict."""
    return consistency.consistency_verdicts(tables.test_runs(spark, data_dir))
