"""The registry load: tagged raw records in, curated company table, rejects and audit out.

Stages, each a DataFrame step that Spark plans and distributes:

1. Tag: every non-blank record carries its fields and its reject reason
   (malformed, invalid key or none). Kept rows and rejects each parse the records
   anew, which costs less than a second copy of the extract on executor disks.
2. Keep first: accepted records become the thirteen company columns and the
   first record of each padded key, in extract order, wins. This is one map-side
   partial minimum and one shuffle on the key; the kept rows (with lineage) are
   written once as a Parquet table in the run's shared folder, so later steps
   never recompute the shuffle, even if executors are lost, and each reads only
   the columns it needs.
3. Contract: the kept rows are checked against the column contract while they
   are written (observed metrics of the same job, no extra pass); a violation
   raises before the rejects, the audit or the target are touched.
4. Write: the reject table, the per-member audit and the target, each replaced
   whole. An empty load refuses to replace the target unless allowed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from junta import contract as C
from junta.operators import audit, dedup, quality, records
from junta.session import work_dir
from junta.sinks import files

LINEAGE = C.LINEAGE_COLUMNS
REJECT_COLUMNS = ("archive", "member", "member_index", "record_no", "raw_record", "raw_key", "reject_reason")


@dataclass(frozen=True)
class LoadPaths:
    """Where one load writes: the target table and, beside it, rejects, audit and the kept rows with lineage."""

    target: str
    rejects: str
    audit: str
    kept: str

    @staticmethod
    def under(base: str) -> LoadPaths:
        return LoadPaths(f"{base}/curated", f"{base}/rejects", f"{base}/audit", f"{base}/kept")

    @staticmethod
    def fresh(spark: SparkSession, job: str) -> LoadPaths:
        return LoadPaths.under(work_dir(spark, job))


@dataclass(frozen=True)
class LoadOutputs:
    curated: DataFrame
    rejects: DataFrame
    audit: DataFrame
    tagged: DataFrame
    kept: DataFrame
    paths: LoadPaths


def extract_members(members: DataFrame) -> DataFrame:
    """The (archive, member_index) pairs a load reads: non-directory members of '.zip' files, any case."""
    is_zip = F.lower(F.col("archive")).endswith(".zip")
    readable = members.filter(is_zip & F.col("member_index").isNotNull() & ~F.coalesce(F.col("is_directory"), F.lit(False)))
    return readable.select("archive", "member_index").distinct()


def extract_lines(lines: DataFrame, members: DataFrame) -> DataFrame:
    """Raw records of the members a load reads (a semi join on the small folder listing)."""
    return lines.join(extract_members(members), ["archive", "member_index"], "left_semi")


def keep_first_companies(
    tagged: DataFrame, load_time: str, keep: tuple[str, ...] = LINEAGE, on_error: str = "zero"
) -> DataFrame:
    """One row per padded key: the first accepted record in extract order, with its lineage."""
    rows = records.derive_companies(tagged, load_time, keep, on_error)
    payload = tuple(c for c in keep if c not in dedup.EXTRACT_ORDER) + C.COMPANY_COLUMN_NAMES[1:]
    return dedup.keep_first(rows, columns=dedup.EXTRACT_ORDER + payload)


def reject_rows(tagged: DataFrame) -> DataFrame:
    """Rejected records with their source position, text, raw key and reason."""
    rej = tagged.filter(F.col("reject_reason").isNotNull())
    raw_key = F.when(F.col("reject_reason") == C.REJECT_INVALID_KEY, F.col("c0"))
    out = rej.withColumn("raw_record", F.col("record")).withColumn("raw_key", raw_key)
    return out.select(*REJECT_COLUMNS)


def parquet_target(path: str, allow_empty: bool = False) -> Callable[[DataFrame], DataFrame]:
    """A target that replaces a Parquet folder whole and returns it read back."""
    return lambda df: files.full_refresh(df, path, allow_empty)


def run_load(
    tagged: DataFrame,
    paths: LoadPaths,
    load_time: str | None = None,
    allow_empty: bool = False,
    target: Callable[[DataFrame], DataFrame] | None = None,
    on_error: str = "zero",
) -> LoadOutputs:
    """Run the load over tagged records (see records.parse_text) and write all its outputs.

    `target` writes the curated table and returns it read back; by default the
    Parquet folder `paths.target` is replaced whole. With `on_error="fail"`, share
    capital that is no number ends the load before any output changes.
    """
    at = load_time or records.now_text()
    observed = Observation("contract")
    first = keep_first_companies(tagged, at, on_error=on_error).observe(observed, *quality.contract_metrics())
    kept = files.write_parquet(first, paths.kept)
    metrics = observed.get
    quality.raise_on_violations(metrics)
    curated = kept.select(*C.COMPANY_COLUMN_NAMES)
    rejects = files.write_parquet(reject_rows(tagged), paths.rejects)
    members = audit.member_counters(tagged, rejects, kept)
    audit_table = files.write_parquet(audit.audit_rollup(members), paths.audit)
    if metrics["rows"] == 0 and not allow_empty:
        raise files.EmptyLoadError("refusing to replace the target with an empty load")
    write = target or parquet_target(paths.target, allow_empty=True)
    return LoadOutputs(write(curated), rejects, audit_table, tagged, kept, paths)
