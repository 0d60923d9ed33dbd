"""Repeated company keys in a raw extract: how many records, versions and conflicts.

All counts are grouped aggregates on the padded key. Distinct counts are
planned by Spark as a two-level aggregate (key and value first, then key), so
a key holding a large share of all records is spread over many tasks by its
values instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from junta import contract as C
from junta.operators.dedup import EXTRACT_ORDER

# The derived columns that tell two versions of a company apart; its labels and flags follow from these.
VERSION_COLUMNS = ("razao_social", "natureza_juridica", "qualificacao_responsavel", "capital_social", "porte_codigo", "ente_federativo")

# HyperLogLog precision (log2 of the register count) of approx_distinct_keys:
# 2^16 registers give a standard error near 0.4%, so 2% is about five standard
# errors; the sketch stays a few tens of kilobytes per task.
SKETCH_LG_K = 16


def top_keys(accepted: DataFrame, k: int = 10, key: str = "cnpj_basico") -> DataFrame:
    """The k keys with most records, ties by key, with rank 1..k and their numbers of archives and versions.

    `accepted` holds records with c1..c6 and archive. All of them are only counted per key; archives and versions
    are counted over the distinct records of the k keys alone.
    """
    order = [F.col("records").desc(), F.col(key).asc()]
    top = accepted.groupBy(key).agg(F.count(F.lit(1)).cast("bigint").alias("records")).orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    version = F.struct(*[F.col(c) for c in C.RAW_FIELDS[1:]])
    theirs = accepted.join(F.broadcast(ranked), key).select("rank", key, "records", "archive", version.alias("version"))
    counted = theirs.distinct().groupBy("rank", key, "records").agg(
        F.count_distinct("archive").cast("bigint").alias("archives"),
        F.count_distinct("version").cast("bigint").alias("versions"),
    )
    return counted.orderBy("rank")


def version_digest() -> Column:
    """16 bytes that tell the version columns' values apart, NULL from '' included; -0.0 counts as 0.0, as in grouping."""
    capital = F.when(F.col("capital_social") == 0, F.lit(0.0)).otherwise(F.col("capital_social"))
    values = [capital.alias(c) if c == "capital_social" else F.col(c) for c in VERSION_COLUMNS]
    return F.unhex(F.md5(F.to_json(F.struct(*values))))


def conflicts(rows: DataFrame, key: str = "cnpj_basico") -> DataFrame:
    """Keys whose rows differ in a version column (NULL equal to NULL), with the kept line_id.

    `rows` holds the derived company columns, line_id and the extract-order columns. Versions are counted by their
    digests, so the columns themselves are neither sorted nor shuffled.
    """
    # A column of its own, as a sort would work out an expression anew for each comparison.
    digested = rows.select(key, *EXTRACT_ORDER, "line_id", version_digest().alias("_version"))
    first = F.min(F.struct(*[F.col(c) for c in EXTRACT_ORDER], F.col("line_id")))
    per_key = digested.groupBy(key).agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.count_distinct("_version").cast("bigint").alias("versions"),
        first.alias("_first"),
    )
    return per_key.filter(F.col("versions") > 1).select(
        key, "records", "versions", F.col("_first.line_id").alias("kept_line_id")
    )


def approx_distinct(c: Column, lg_k: int = SKETCH_LG_K) -> Column:
    """Estimated distinct count of non-NULL values from a mergeable HyperLogLog sketch.

    The sketch is built per task and merged, so its size is fixed whatever the
    data size; small cardinalities are counted exactly by the sketch's list mode.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))
