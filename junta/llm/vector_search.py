"""Exact search for the vectors with the highest inner products with given queries."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from junta.session import checkpoint_dir

# Queries that are broadcast at a time, vectors that the rotation is fitted on, and vectors compared at a time.
QUERY_BLOCK, ROTATION_SAMPLE, SLICE = 4096, 4096, 1024
FOUND = "query_id long, vec_id long, score long"


def whole_numbers(vector: Column | str, scale: int = 256) -> Column:
    """A vector's components times ``scale``, rounded down; null if the vector or a component is null or not finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of doubles, filled up with zeros to ``width``."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.asarray(column.value_lengths())
    out = np.zeros((len(column), width))
    out[np.arange(width)[None, :] < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def best(query: np.ndarray, vec_id: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's k highest scores, ties to the smaller vector id."""
    order = np.lexsort((vec_id, -score, query))
    ordered = query[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < k]


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For each query the ``k`` vectors other than itself with the highest inner products, all if there are fewer.

    Both hold ``vec_id`` and ``vector``, whole numbers as from ``whole_numbers``; null vectors and rows without an id
    take no part. Shorter vectors count as filled up with zeros. Scores are exact while squared lengths stay below 2**53.

    The vectors are dealt out and sorted by descending length. Rotated by the singular vectors of a bounded sample,
    their first coordinates carry most of a product, and the lengths of the rest bound what is missing
    (Cauchy-Schwarz). A pair whose bound is below the query's k-th best score so far is not computed in full, and a
    query whose bound by lengths alone is below it is done with all later vectors of the task. Queries go in blocks of
    bounded size, each against all vectors, with a first k-th best score from the longest vectors.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    sized = vectors.where("vector is not null and vec_id is not null").select("vec_id", "vector", length.alias("length"))
    order = [F.desc("length"), F.xxhash64("vec_id")]  # the hash parts vectors of one length
    ranked = sized.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint()
    asked = queries.where("vector is not null and vec_id is not null").select("vec_id", "vector")
    width, blocks = ranked.agg(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0], -(-asked.count() // QUERY_BLOCK)
    sample = matrix(ranked.orderBy(F.xxhash64("vec_id")).limit(ROTATION_SAMPLE).select("vector").toArrow()["vector"], width)
    rotation = np.linalg.eigh(sample.T @ sample)[1][:, ::-1] if width else np.zeros((0, 0))
    longest = ranked.orderBy(*order).limit(SLICE).toArrow()
    head = max(1, width // 3)

    def search(block: DataFrame) -> DataFrame:
        rows = block.toArrow()
        ids, asks = rows["vec_id"].to_numpy(), matrix(rows["vector"], width)
        scores = asks @ matrix(longest["vector"], width).T
        scores[ids[:, None] == longest["vec_id"].to_numpy()[None, :]] = -np.inf
        least = np.sort(scores, axis=1)[:, -k] if scores.shape[1] >= k else np.full(len(ids), -np.inf)
        shared = spark.sparkContext.broadcast((ids, asks, least))

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, asks, least = shared.value
            least = least.copy()
            turned = asks @ rotation
            front, tail, size = turned[:, :head], np.linalg.norm(turned[:, head:], axis=1), np.linalg.norm(asks, axis=1)
            query, vec, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
            for part in (b.slice(at, SLICE) for b in batches for at in range(0, b.num_rows, SLICE)):
                vec_id, rows = part.column("vec_id").to_numpy(), matrix(part.column("vector"), width)
                lengths = np.linalg.norm(rows, axis=1)
                slack = 1e-6 * (1 + size * lengths.max())  # rounding of the bounds
                live = np.flatnonzero(size * lengths.max() + slack >= least)
                if not len(live):
                    break
                spun = rows @ rotation
                bound = front[live] @ spun[:, :head].T + tail[live][:, None] * np.linalg.norm(spun[:, head:], axis=1)[None, :]
                hopeful = bound + slack[live][:, None] >= least[live][:, None]
                some, those = np.flatnonzero(hopeful.any(axis=1)), np.flatnonzero(hopeful.any(axis=0))
                exact = asks[live[some]] @ rows[those].T
                a, b = np.nonzero((exact >= least[live[some]][:, None]) & (ids[live[some]][:, None] != vec_id[those][None, :]))
                query, vec = np.append(query, live[some[a]]), np.append(vec, vec_id[those[b]])
                score = np.append(score, exact[a, b])
                kept = best(query, vec, score, k)
                query, vec, score = query[kept], vec[kept], score[kept]
                full = np.flatnonzero(np.bincount(query, minlength=len(ids)) == k)
                last = np.searchsorted(query, full, side="right") - 1
                least[full] = np.maximum(least[full], score[last])
            yield pa.RecordBatch.from_pydict({"query_id": ids[query], "vec_id": vec, "score": score.astype(np.int64)})

        return ranked.select("vec_id", "vector").mapInArrow(scan, FOUND)

    found = spark.createDataFrame([], FOUND)
    for number in range(blocks):
        part = search(asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number))
        found = part if blocks == 1 else found.union(part.checkpoint())
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(embeddings: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """The ``k`` highest products of each embedding whose ``vec_id`` is divisible by ``every`` with all others."""
    vectors = embeddings.select("vec_id", whole_numbers("embedding").alias("vector"))
    return top_products(vectors, vectors.where(F.col("vec_id") % every == 0), k)
