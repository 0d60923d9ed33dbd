"""The registry load and its per-member counters kept current over a stream of raw records.

Records may arrive in any order, a later copy of a key before the earlier one.
One streaming query parses the records as they land and, for every
micro-batch, writes three things under that batch's id (a replayed batch
replaces its own output, so nothing is lost or doubled on restart):

* the batch's rejected records (the quarantine);
* the batch's first record per padded key, whole, with its lineage: a map-side
  partial minimum of a struct led by the extract order, so a hot key leaves
  each task as one row;
* the batch's accepted and rejected counts per member.

The curated table is the per-key minimum over all batch outputs: a key whose
earlier record arrives late simply gets a smaller minimum, which replaces its
row. First records and member counts are folded into snapshots every fifty
batches, so reading them stays bounded. Loaded per member is counted from the current first
records and removed = accepted - loaded.

Progress (source offsets, outputs and the run's load time) lives in one folder;
running again with it resumes the load and reuses its load time.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from junta import contract as C
from junta.operators import dedup, records
from junta.plans.load import LINEAGE, reject_rows
from junta.session import path_exists
from junta.streaming import common

FIRST_COLUMNS = LINEAGE + C.COMPANY_COLUMN_NAMES[1:]


def _paths(progress: str) -> dict[str, str]:
    return {
        "rejects": os.path.join(progress, "rejects"),
        "firsts": os.path.join(progress, "firsts"),
        "members": os.path.join(progress, "member_counts"),
        "load_time": os.path.join(progress, "load_time"),
        "checkpoints": os.path.join(progress, "checkpoints"),
    }


def run_load_time(spark: SparkSession, progress: str, load_time: str | None) -> str:
    """The load time of this run: the one recorded in `progress`, else `load_time` or the clock, recorded."""
    path = _paths(progress)["load_time"]
    if path_exists(spark, path):
        return spark.read.text(path).first()["value"]
    at = load_time or records.now_text()
    spark.createDataFrame([(at,)], "value string").coalesce(1).write.mode("overwrite").text(path)
    return at


FIRST_SCHEMA = T.StructType(
    [T.StructField("cnpj_basico", T.StringType())]
    + [
        T.StructField("archive", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("member_index", T.IntegerType()),
        T.StructField("record_no", T.LongType()),
    ]
    + list(C.COMPANY_SCHEMA.fields[1:])
)
MEMBER_COUNT_SCHEMA = "archive string, member string, accepted bigint, rejected bigint"


def first_rows(tagged: DataFrame, load_time: str) -> DataFrame:
    """Accepted records as company rows with lineage: the input of the per-key minimum."""
    rows = records.derive_companies(tagged, load_time, keep=LINEAGE)
    return rows.select("cnpj_basico", *FIRST_COLUMNS)


def output_columns(tagged: DataFrame) -> DataFrame:
    """Parsed records with only what a batch's outputs read: accepted ones need their fields alone, not their text too."""
    text = F.when(F.col("reject_reason").isNotNull(), F.col("record")).alias("record")
    return tagged.select(*LINEAGE, text, *C.RAW_FIELDS, "reject_reason")


def fold_member_counts(logged: DataFrame) -> DataFrame:
    """Per member, the accepted and rejected records logged over all batches."""
    return logged.groupBy("archive", "member").agg(
        F.sum("accepted").cast("bigint").alias("accepted"), F.sum("rejected").cast("bigint").alias("rejected")
    )


def fold_firsts(logged: DataFrame) -> DataFrame:
    """Per key, the first of the given first records.

    Labels and flags follow from other columns, so they are added to the kept rows instead of being sorted and shuffled.
    """
    carried = tuple(c for c in FIRST_COLUMNS if c not in records.FOLLOWING)
    kept = dedup.keep_first(logged.select("cnpj_basico", *carried), columns=carried)
    return records.with_following(kept).select("cnpj_basico", *FIRST_COLUMNS)


def fold_logged_firsts(logged: DataFrame, at_most: int | None = None) -> DataFrame:
    """Per key, the first of the logged first records (the log's compaction and its read)."""
    return fold_firsts(common.dealt_by_key(logged, "cnpj_basico", at_most))


def accepted_so_far(counts: DataFrame) -> int | None:
    """The accepted records in a log of member counts, at least as many as the first records logged; None if it is empty."""
    return counts.agg(F.sum("accepted")).first()[0]


def current_firsts(spark: SparkSession, progress: str) -> DataFrame:
    """Per key, the first record over every batch output so far (with lineage)."""
    at_most = accepted_so_far(common.read_log(spark, _paths(progress)["members"], MEMBER_COUNT_SCHEMA))
    return fold_logged_firsts(common.read_log(spark, _paths(progress)["firsts"], FIRST_SCHEMA), at_most)


def current_companies(spark: SparkSession, progress: str) -> DataFrame:
    """The curated table as it stands after every batch processed so far."""
    return current_firsts(spark, progress).select(*C.COMPANY_COLUMN_NAMES)


def current_member_audit(spark: SparkSession, progress: str) -> DataFrame:
    """DF[archive, member, loaded, removed, rejected] over everything that has arrived."""
    counts = fold_member_counts(common.read_log(spark, _paths(progress)["members"], MEMBER_COUNT_SCHEMA))
    at_most = accepted_so_far(counts)
    # Only where the first records stand is counted, so their other columns are neither read nor shuffled.
    logged = common.read_log(spark, _paths(progress)["firsts"], FIRST_SCHEMA).select("cnpj_basico", *LINEAGE)
    loaded = dedup.keep_first(common.dealt_by_key(logged, "cnpj_basico", at_most), columns=tuple(LINEAGE)).groupBy("archive", "member").agg(
        F.count(F.lit(1)).cast("bigint").alias("loaded")
    )
    j = counts.join(loaded, ["archive", "member"], "left")
    n = F.coalesce(F.col("loaded"), F.lit(0).cast("bigint"))
    return j.select("archive", "member", n.alias("loaded"), (F.col("accepted") - n).alias("removed"), "rejected")


def rejected_so_far(spark: SparkSession, progress: str) -> DataFrame:
    """The quarantined records written so far."""
    path = _paths(progress)["rejects"]
    return common.read_batches(spark, path, "archive string").drop(common.BATCH_DIR)
