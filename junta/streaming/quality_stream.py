"""The thirteen quality-gate counts kept current over a stream of company rows.

One streaming query writes, for every micro-batch and under its batch id (a
replayed batch replaces its own output):

* the batch's twelve row-gate counts, one row: these add up across batches;
* the batch's row count per key (NULL keys form one group), reduced per task
  before its shuffle so a hot key's copies never meet in one task.

The suite is read as the sum of the batch counts, and the key-uniqueness gate
as the sum over keys of (total rows - 1), which counts a repeated key even when
its copies arrive in different batches. Both logs are folded into snapshots
every fifty batches. No operator state is kept: the per-key totals
are as large as the table, and the logs already hold them.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from junta import contract as C
from junta.functions import columns as fx
from junta.operators import quality
from junta.streaming import common

KEY = "cnpj_basico"


def row_totals(batch: DataFrame, profile: str = "contract") -> DataFrame:
    """The twelve row-gate counts of one batch, as one row."""
    rules = quality.row_rules(profile)
    return batch.agg(*[F.count_if(p).cast("bigint").alias(g) for g, p in rules.items()])


def totals_schema(profile: str) -> str:
    return ", ".join(f"{g} bigint" for g in quality.row_rules(profile))


def summed_totals(logged: DataFrame) -> DataFrame:
    """The row-gate counts summed over all logged batches, as one row."""
    return logged.agg(*[F.coalesce(F.sum(g), F.lit(0)).cast("bigint").alias(g) for g in logged.columns])


def key_counts(batch: DataFrame) -> DataFrame:
    """Rows per key in one batch (NULL keys together)."""
    return batch.groupBy(KEY).agg(F.count(F.lit(1)).cast("bigint").alias("n"))


KEY_COUNT_SCHEMA = f"{KEY} string, n bigint"


def summed_counts(logged: DataFrame) -> DataFrame:
    """Per key, the rows logged over all batches (the log's compaction and its read)."""
    return common.dealt_by_key(logged, KEY).groupBy(KEY).agg(F.sum("n").cast("bigint").alias("n"))


def key_surplus(spark: SparkSession, out: str) -> DataFrame:
    """One row: surplus rows over repeated keys, from every key's total so far."""
    totals = summed_counts(common.read_log(spark, os.path.join(out, "key_counts"), KEY_COUNT_SCHEMA))
    return totals.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("dq09_key_unique"))


def current_suite(spark: SparkSession, out: str, profile: str = "contract") -> DataFrame:
    """DF[gate, violations, passed] over every batch processed so far."""
    totals = summed_totals(common.read_log(spark, os.path.join(out, "row_totals"), totals_schema(profile)))
    wide = fx.side_by_side(totals, key_surplus(spark, out))
    rows = wide.unpivot([], list(C.GATE_NAMES), "gate", "violations")
    return rows.select("gate", "violations", (F.col("violations") == 0).alias("passed"))


def stream_gate_counts(
    spark: SparkSession,
    landing: str,
    progress: str | None = None,
    files_per_batch: int | None = 1,
    profile: str = "contract",
    compact_every: int = common.COMPACT_EVERY,
) -> DataFrame:
    """Process every company row that has landed in `landing` and return the current suite.

    `progress` holds offsets and results; pass the same folder again to resume.
    """
    progress = progress or common.progress_dir(spark, "streaming_gate_counts")
    out = os.path.join(progress, "results")
    schema = spark.read.parquet(landing).schema
    write_totals = common.log_writer(os.path.join(out, "row_totals"), summed_totals, totals_schema(profile), compact_every)
    write_keys = common.log_writer(os.path.join(out, "key_counts"), summed_counts, KEY_COUNT_SCHEMA, compact_every)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_totals(row_totals(batch, profile), batch_id)
            write_keys(key_counts(batch), batch_id)
        finally:
            batch.unpersist()

    query = (
        common.read_landing(spark, landing, schema, files_per_batch)
        .writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", os.path.join(progress, "checkpoints", "rows"))
        .trigger(availableNow=True)
        .start()
    )
    common.run_until_caught_up(query)
    return current_suite(spark, out, profile)
