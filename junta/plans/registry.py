"""End-to-end registry jobs over the extract tables of a data folder.

The extract folder is described by `registry_members` (one row per archive
member, or per file when it holds none) and its records by `registry_lines`
(raw bytes with lineage). Each function takes (spark, data_dir) and returns
its result as a DataFrame; jobs that load write their tables under a fresh run
folder inside the shared work folder and return them read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from junta.functions import columns as fx
from junta.operators import  duplicates, profile, quality, records
from junta.plans.load import LoadOutputs, LoadPaths, extract_lines, run_load
from junta.session import work_dir
from junta.sinks import files
from junta.sources import tables


def extract_records(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """Raw records of every non-directory member of every zip archive in the folder.

    With `partitions`, the table is dealt into so many first (see records.spread).
    """
    lines = records.spread(tables.registry_lines(spark, data_dir), partitions)
    return extract_lines(lines, tables.registry_members(spark, data_dir))


def tagged_records(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """Non-blank extract records parsed into fields, each with its reject reason."""
    return records.parse_records(extract_records(spark, data_dir, partitions))


def full_load(
    spark: SparkSession,
    data_dir: str,
    load_time: str | None = None,
    paths: LoadPaths | None = None,
    allow_empty: bool = False,
    on_error: str = "zero",
) -> LoadOutputs:
    """Run the whole load of the folder's extract and return all its outputs."""
    paths = paths or LoadPaths.fresh(spark, "registry_full_load")
    return run_load(tagged_records(spark, data_dir), paths, load_time, allow_empty, on_error=on_error)


def registry_full_load(spark: SparkSession, data_dir: str, load_time: str | None = None) -> DataFrame:
    """The curated company table of a whole extract set, read back from the refreshed target."""
    return full_load(spark, data_dir, load_time).curated


def load_audit_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded, removed and rejected records per member, per archive and for the run."""
    return full_load(spark, data_dir).audit


def registry_load_gate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thirteen quality gates run on the table a fresh load just wrote."""
    return quality.dq_suite(full_load(spark, data_dir).curated, "contract")


def registry_delimited_export_load(spark: SparkSession, data_dir: str, load_time: str | None = None) -> DataFrame:
    """The whole load delivered as ';'-delimited text files, read back with the same dialect."""
    paths = LoadPaths.fresh(spark, "registry_delimited_export_load")
    out = run_load(tagged_records(spark, data_dir), paths, load_time, target=files.delimited_target(paths.target))
    return out.curated


def table_full_refresh(spark: SparkSession, data_dir: str, allow_empty: bool = False) -> DataFrame:
    """The company table written over a target folder (replaced whole) and read back."""
    base = LoadPaths.fresh(spark, "table_full_refresh").target
    return files.full_refresh(tables.loaded_companies(spark, data_dir), base, allow_empty)


def delimited_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The company table written as minimal-quoting ';' text and read back with the same dialect."""
    path = LoadPaths.fresh(spark, "delimited_export").target
    return files.delimited_target(path)(tables.loaded_companies(spark, data_dir))


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the record quirks per archive of the extract."""
    parsed = records.parse_records(tables.registry_lines(spark, data_dir), keep_fields=True)
    return profile.source_profile(parsed)


def _accepted_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    acc = records.parse_records(tables.registry_lines(spark, data_dir)).filter(F.col("reject_reason").isNull())
    return acc.withColumn("cnpj_basico", fx.key_zero_pad("c0"))


def duplicate_key_top(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k padded keys with most accepted records, with their archives and versions."""
    return duplicates.top_keys(_accepted_keyed(spark, data_dir), k)


def duplicate_key_conflicts(spark: SparkSession, data_dir: str, load_time: str | None = None) -> DataFrame:
    """Keys whose derived records disagree, with the line_id keep-first keeps."""
    parsed = records.parse_records(tables.registry_lines(spark, data_dir))
    rows = records.derive_companies(parsed, load_time, keep=("line_id", "archive", "member_index", "record_no"))
    return duplicates.conflicts(rows)


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated count of distinct padded keys among accepted records, from one sketch pass."""
    acc = _accepted_keyed(spark, data_dir)
    return acc.agg(duplicates.approx_distinct(F.col("cnpj_basico")).cast("bigint").alias("estimate"))


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected records per archive, member and reason: where the quarantine comes from."""
    rej = tagged_records(spark, data_dir).filter(F.col("reject_reason").isNotNull())
    return rej.groupBy("archive", "member", "reject_reason").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def reject_rate_by_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archive: records, rejects, and the share rejected as malformed and as invalid-key."""
    return profile.reject_rates(tagged_records(spark, data_dir))


def member_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and unpacked bytes of each archive member, and their ratio to the largest member's, to plan task sizes."""
    per = tables.registry_lines(spark, data_dir).groupBy("archive", "member_index", "member").agg(
        F.count_if(F.length("raw") > 0).alias("records"), F.sum(F.length("raw") + 1).cast("bigint").alias("bytes")
    )
    most = per.agg(F.max("records").alias("_records"), F.max("bytes").alias("_bytes"))  # one row
    ratio = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)
    joined = per.join(F.broadcast(most), F.lit(True))
    return joined.select(*per.columns, ratio("records", "_records").alias("records_ratio"), ratio("bytes", "_bytes").alias("bytes_ratio"))


def reject_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejects per reason across each source's successive loads, marking a reason that a source sends for the first time."""
    loads, rejects = tables.read_table(spark, data_dir, "load_runs"), tables.read_table(spark, data_dir, "load_rejects")
    counts = rejects.groupBy("load_id", "reject_reason").agg(F.count(F.lit(1)).alias("rejects"))
    reasons = counts.join(loads.select("load_id", "source"), "load_id").select("source", "reject_reason").distinct()
    grid = loads.join(reasons, "source").join(counts, ["load_id", "reject_reason"], "left").fillna(0, ["rejects"])
    order = Window.partitionBy("source", "reject_reason").orderBy("load_time", "load_id")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    total = F.col("loaded") + F.col("removed") + F.col("rejected")
    return grid.select(
        "source", "load_id", "load_time", "reject_reason", "rejects", F.lag("rejects").over(order).alias("previous"),
        F.when(total > 0, F.col("rejects") / total).otherwise(0.0).alias("share"),
        ((F.col("rejects") > 0) & F.coalesce(F.sum("rejects").over(earlier) == 0, F.lit(False))).alias("new_reason"),
    )
