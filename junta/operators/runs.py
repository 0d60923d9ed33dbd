"""Run-history analytics over evaluated load attempts.

An attempt table has one row per evaluated run (a run recorded twice is an
exact copy). These operators score runs, classify their outcome, pick each
participant's best and latest run, and rank participants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from junta import contract as C
from junta.operators import ranking


def attempts(runs: DataFrame) -> DataFrame:
    """One row per attempt. Rows with equal run_id are exact copies, so run_id decides."""
    return runs.dropDuplicates(["run_id"])


def storage_total() -> Column:
    """Database storage (NULL counts as 0) plus object-store storage."""
    return F.coalesce(F.col("storage_db_mb"), F.lit(0.0)) + F.col("storage_object_mb")


def composite_score(seconds: Column, ram_mb: Column, storage_mb: Column) -> Column:
    """1000 * (0.60 * s/3600 + 0.25 * ram/1024 + 0.15 * storage/4096), rounded to 6 places."""
    (wt, wr, ws), (rt, rr, rs) = C.SCORE_WEIGHTS, C.SCORE_REFS
    raw = F.lit(1000.0) * (wt * seconds / rt + wr * ram_mb / rr + ws * storage_mb / rs)
    return F.round(raw, 6)


# A report is read as the first element of a list that this object ends. Whatever follows the report's own object, be it a
# bracket that closes the list early, then leaves another number of elements or breaks the list.
LAST_ELEMENT = '{"end of report": ""}'
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def report_map(report: Column) -> Column:
    """The gate report as map<string,string>; NULL when missing or not one whole, valid JSON object."""
    listed = F.concat(F.lit("["), report, F.lit(f",{LAST_ELEMENT}]"))
    objects = F.from_json(listed, "array<map<string,string>>", STRICT_JSON)
    return F.when(F.size(objects) == 2, F.get(objects, F.lit(0)))


def run_status(lo: int = C.VOLUME_LO, hi: int = C.VOLUME_HI) -> Column:
    """The first failed check of an attempt, in check order, or CLASSIFICADO."""
    exit_code, rows = F.col("exit_code"), F.col("total_rows")
    report = report_map(F.col("dq_report"))
    dirty = report.isNull() | F.exists(F.map_values(report), lambda v: F.coalesce(v.try_cast("double") > 0, F.lit(False)))
    return (
        F.when(exit_code == 137, F.lit(C.STATUS_OOM))
        .when(exit_code.isNotNull() & (exit_code != 0), F.lit(C.STATUS_EXEC))
        .when(F.col("timed_out") | (F.col("seconds") > C.TIME_LIMIT_SECONDS), F.lit(C.STATUS_TIMEOUT))
        .when(~F.col("table_exists"), F.lit(C.STATUS_MISSING_TABLE))
        .when(rows.isNull() | (rows == 0), F.lit(C.STATUS_EMPTY))
        .when(rows < lo, F.lit(C.STATUS_TOO_FEW))
        .when(rows > hi, F.lit(C.STATUS_TOO_MANY))
        .when(dirty, F.lit(C.STATUS_DATA_QUALITY))
        .otherwise(F.lit(C.STATUS_OK))
    )


def scored(runs: DataFrame, lo: int = C.VOLUME_LO, hi: int = C.VOLUME_HI) -> DataFrame:
    """Attempts with storage_total_mb, score and status added."""
    a = attempts(runs).withColumn("storage_total_mb", storage_total())
    a = a.withColumn("score", composite_score(F.col("seconds"), F.col("peak_ram_mb"), F.col("storage_total_mb")))
    return a.withColumn("status", run_status(lo, hi))


BEST_ORDER = ("score", "seconds", "storage_total_mb", "peak_ram_mb", "created_at", "run_id")
BEST_COLUMNS = ("owner", "run_id", "score", "seconds", "storage_total_mb", "peak_ram_mb", "created_at")


def best_per_owner(scored_runs: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Each owner's best classified attempt, first in BEST_ORDER (NULLs last).

    A map-side min of a struct led by the order columns: an owner with many
    attempts is reduced per task before the shuffle. Each order column is
    preceded by its NULL flag so that a missing value never wins.
    """
    ok = scored_runs.filter(F.col("status") == C.STATUS_OK)
    payload = [c for c in BEST_COLUMNS + extra if c not in BEST_ORDER and c != "owner"]
    lead = []
    for c in BEST_ORDER:
        lead += [F.col(c).isNull().alias(f"_null_{c}"), F.col(c)]
    first = F.min(F.struct(*lead, *[F.col(c) for c in payload])).alias("_b")
    best = ok.groupBy("owner").agg(first)
    return best.select("owner", *[F.col(f"_b.{c}").alias(c) for c in BEST_ORDER + tuple(payload)])


def leaderboard_order() -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in BEST_ORDER]


def leaderboard(scored_runs: DataFrame, k: int | None = None, extra: tuple[str, ...] = ()) -> DataFrame:
    """Best attempts ranked: position 1.. with no gaps or shared places; first k when given."""
    best = best_per_owner(scored_runs, extra)
    if k is not None:
        return ranking.top_k_positions(best, leaderboard_order(), k)
    return ranking.positions(best, leaderboard_order())


def latest_per_owner(scored_runs: DataFrame) -> DataFrame:
    """Each owner's most recent attempt (latest created_at, then highest run_id)."""
    last = F.max(F.struct("created_at", "run_id", "status", "score")).alias("_l")
    return scored_runs.groupBy("owner").agg(last).select(
        "owner", "_l.run_id", "_l.created_at", "_l.status", "_l.score"
    )


def gate_rows(runs: DataFrame) -> DataFrame:
    """One row per (attempt, gate) of every attempt whose report is a valid JSON object."""
    rep = attempts(runs).select("run_id", report_map(F.col("dq_report")).alias("m"))
    return rep.filter(F.col("m").isNotNull()).select("run_id", F.explode("m").alias("gate", "violations")).withColumn("violations", F.col("violations").try_cast("decimal(38,6)").try_cast("bigint"))


def gate_failure_frequency(rows: DataFrame) -> DataFrame:
    return rows.groupBy("gate").agg(
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
        F.count_if(F.col("violations") > 0).cast("bigint").alias("failures"),
        F.coalesce(F.sum(F.when(F.col("violations") > 0, F.col("violations"))), F.lit(0)).cast("bigint").alias("total_violations"),
    )


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
