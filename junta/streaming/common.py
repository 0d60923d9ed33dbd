"""Shared pieces of the streaming jobs: sources, progress folders, batch sinks.

Every streaming job reads a folder of Parquet files as they land
(`readStream.parquet`), keeps its progress (source offsets and operator state)
in a checkpoint folder under the cluster's shared checkpoint location, and
writes results only through sinks that are safe to replay:

* file sinks (`writeStream.format("parquet")`) record committed files in their
  own log, so a replayed micro-batch never adds rows twice;
* `foreachBatch` writers put each micro-batch under a folder named by its batch
  id and overwrite it, so a replay of the same batch replaces itself.

Running a job again with the same progress folder resumes where it stopped.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from junta.session import checkpoint_dir, list_names, path_exists

BATCH_DIR = "batch_id"

STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
IN_MEMORY_STATE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose another provider.

    Operator state grows with the keys it tracks; the built-in provider keeps
    all of it in executor memory, RocksDB keeps it on local disk with
    checkpoints in the progress folder.
    """
    current = spark.conf.get(STATE_PROVIDER_CONF, IN_MEMORY_STATE)
    if current == IN_MEMORY_STATE:
        spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_STATE)
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def progress_dir(spark: SparkSession, job: str) -> str:
    """A new progress folder for one streaming job under the shared checkpoint location."""
    return os.path.join(checkpoint_dir(spark), "junta-streams", f"{job}-{uuid.uuid4().hex[:12]}")


def read_landing(spark: SparkSession, folder: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """The Parquet files of `folder` as a stream, optionally a bounded number of files per micro-batch."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything that had landed; raise its error if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function writing each micro-batch to `path`/batch_id=<id>, replacing any earlier try."""

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(os.path.join(path, f"{BATCH_DIR}={batch_id}"))

    return write


# A change log is compacted into a snapshot after this many micro-batches.
COMPACT_EVERY = 50
SNAPSHOTS = "_snapshots"


def log_writer(
    path: str,
    fold: Callable[[DataFrame], DataFrame],
    schema,
    every: int = COMPACT_EVERY,
) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function for a change log that is folded into a snapshot every `every` batches.

    Each micro-batch goes to `path`/batch_id=<id> (a replay replaces itself).
    After batches every-1, 2*every-1, ... the log read so far is folded with
    `fold` (an associative reduction such as a per-key minimum) and written to
    `path`/_snapshots/upto=<id>; reads then take that snapshot and only the
    batches after it. A replayed batch folds again from the snapshot before, never
    from the one that it replaces. Nothing is deleted.
    """
    batches = batch_writer(path)

    def write(df: DataFrame, batch_id: int) -> None:
        batches(df, batch_id)
        if every and (batch_id + 1) % every == 0:
            spark = df.sparkSession
            folded = fold(read_log(spark, path, schema, through=batch_id))
            folded.write.mode("overwrite").parquet(os.path.join(path, SNAPSHOTS, f"upto={batch_id}"))

    return write


def ids_under(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """The numbers of the folders `<prefix>=<number>` directly under `path`."""
    return sorted(int(n.split("=", 1)[1]) for n in list_names(spark, path) if n.startswith(f"{prefix}="))


def latest_snapshot(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """The batch id covered by the newest complete snapshot of a change log, if any, made before batch `before`."""
    folder = os.path.join(path, SNAPSHOTS)
    ids = [i for i in ids_under(spark, folder, "upto") if before is None or i < before]
    return next((i for i in reversed(ids) if path_exists(spark, os.path.join(folder, f"upto={i}", "_SUCCESS"))), None)


def read_log(spark: SparkSession, path: str, schema, through: int | None = None) -> DataFrame:
    """A change log as one table: its newest complete snapshot plus the batches written after it.

    With `through`, the log as of that batch, from an earlier snapshot. Only the folders needed are listed.
    """
    upto = latest_snapshot(spark, path, through)
    after = [i for i in ids_under(spark, path, BATCH_DIR) if (upto is None or i > upto) and (through is None or i <= through)]
    folders = [os.path.join(path, f"{BATCH_DIR}={i}") for i in after]
    if upto is not None:
        folders.append(os.path.join(path, SNAPSHOTS, f"upto={upto}"))
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


# Rows of a log that one task folds at most, about.
ROWS_PER_TASK = 500_000


def dealt_by_key(logged: DataFrame, key: str, at_most: int | None = None) -> DataFrame:
    """A log that is about to be folded per `key`, over more tasks where the session's usual number would each get too many rows.

    The rows are counted only if `at_most`, an upper bound on them, is unknown or too many for the usual tasks.
    Each micro-batch has logged a key once, so no key is large.
    """
    usual = int(logged.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if at_most is not None and at_most <= usual * ROWS_PER_TASK:
        return logged
    tasks = -(-logged.count() // ROWS_PER_TASK)
    return logged.repartition(tasks, key) if tasks > usual else logged


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """All micro-batch folders written by batch_writer, as one table (empty before the first batch)."""
    if not any(n.startswith(f"{BATCH_DIR}=") for n in list_names(spark, path)):
        empty = spark.createDataFrame([], schema)
        return empty.withColumn(BATCH_DIR, F.lit(None).cast("long"))
    return spark.read.option("basePath", path).parquet(os.path.join(path, f"{BATCH_DIR}=*"))
