"""Checking the archives of a new release against the previous one before they are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from junta.operators import records
from junta.plans.load import LoadOutputs, LoadPaths, run_load
from junta.sources import tables

MISSING, NEW, UNCHANGED, CHANGED = "missing", "new", "unchanged", "changed"


def compare_archives(previous: DataFrame, release: DataFrame) -> DataFrame:
    """One row per archive name of two extracts of raw records, comparing what the archives hold.

    An archive's content is its non-empty records and how often each occurs; members and order don't matter. DF[archive,
    status, previous_records, records, carried, same_as]: `carried` counts the records that both contents share, `same_as`
    lists the release's other archives with equal content. Equal records are counted per task before they are shuffled,
    and contents are compared by a 128-bit digest of these counts.
    """
    filled = F.length("raw") > 0
    side = lambda lines, new: lines.select("archive", "raw", F.lit(new).alias("new"))
    both = side(previous, False).unionByName(side(release, True))
    texts = both.groupBy("archive", "raw").agg(
        F.count_if(~F.col("new") & filled).alias("m"), F.count_if(F.col("new") & filled).alias("n"),
        F.bool_or(~F.col("new")).alias("before"), F.bool_or("new").alias("now"),
    )
    held = F.col("n") > 0
    archives = texts.groupBy("archive").agg(
        F.sum("m").alias("previous_records"), F.sum("n").alias("records"), F.sum(F.least("m", "n")).alias("carried"),
        F.bool_or("before").alias("before"), F.bool_or("now").alias("now"),
        F.bit_xor(F.when(held, F.xxhash64("raw", "n"))).alias("x"), F.bit_xor(F.when(held, F.xxhash64("n", "raw"))).alias("y"),
    )
    same = F.collect_list(F.when(F.col("records") > 0, F.col("archive"))).over(Window.partitionBy("x", "y", "records"))
    equal = (F.col("carried") == F.col("records")) & (F.col("carried") == F.col("previous_records"))
    status = F.when(~F.col("now"), MISSING).when(~F.col("before"), NEW).when(equal, UNCHANGED).otherwise(CHANGED)
    others = F.when(F.col("records") > 0, F.array_sort(F.array_remove(same, F.col("archive")))).otherwise(F.array().cast("array<string>"))
    return archives.select("archive", status.alias("status"), "previous_records", "records", "carried", others.alias("same_as"))


class IncompleteReleaseError(RuntimeError):
    """Raised when a release lacks an archive, or holds one twice under different names."""


def checked_load(previous: DataFrame, release: DataFrame, paths: LoadPaths, load_time: str | None = None) -> LoadOutputs:
    """Load the raw records of `release`, unless an archive of `previous` is missing or two archives are the same.

    The check comes first, so a refused release changes neither the target nor any other output.
    """
    wrong = compare_archives(previous, release).filter((F.col("status") == MISSING) | (F.size("same_as") > 0)).orderBy("archive")
    found = wrong.limit(20).collect()
    if found:
        told = ", ".join(f"{r['archive']} is " + (MISSING if r["status"] == MISSING else f"the same as {' and '.join(r['same_as'][:3])}") for r in found)
        raise IncompleteReleaseError(f"the release is not loaded: {told}")
    return run_load(records.parse_records(release), paths, load_time)


def release_intake_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which archives of the next release are missing, new, sent unchanged, or the same as another one."""
    return compare_archives(tables.registry_lines(spark, data_dir), tables.next_registry_lines(spark, data_dir))
