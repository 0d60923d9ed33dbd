"""The run leaderboard kept current over a stream of evaluated attempts.

Attempts may arrive late (days after they were evaluated) and more than once.
A streaming `dropDuplicates` on run_id keeps the ids seen in the state store
with no watermark, so no late attempt is ever dropped and each is kept once;
the distinct attempts go to a Parquet file sink, which is exactly-once across
restarts. The board is ranked over that table on request.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from junta.operators import runs
from junta.streaming import common


def attempts_path(progress: str) -> str:
    return os.path.join(progress, "attempts")


def current_leaderboard(spark: SparkSession, progress: str, k: int | None = None) -> DataFrame:
    """The leaderboard over every distinct attempt that has arrived so far."""
    attempts = spark.read.parquet(attempts_path(progress))
    return runs.leaderboard(runs.scored(attempts), k)


def stream_leaderboard(
    spark: SparkSession,
    landing: str,
    progress: str | None = None,
    files_per_batch: int | None = 1,
    k: int | None = None,
) -> DataFrame:
    """Take in every attempt that has landed in `landing`, once each, and return the current board."""
    progress = progress or common.progress_dir(spark, "streaming_run_leaderboard")
    common.use_disk_backed_state(spark)
    schema = spark.read.parquet(landing).schema
    stream = common.read_landing(spark, landing, schema, files_per_batch)
    query = (
        stream.dropDuplicates(["run_id"])
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", attempts_path(progress))
        .option("checkpointLocation", os.path.join(progress, "checkpoints", "attempts"))
        .trigger(availableNow=True)
        .start()
    )
    common.run_until_caught_up(query)
    return current_leaderboard(spark, progress, k)
