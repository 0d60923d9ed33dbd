"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FOLDS = 5
# Parts in which a label's rows are ranked before its best ones meet in one task.
PARTS = 256


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """Whether a document is in the fold that no model learns from: crc32 of its id as text, modulo 5, is 0."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % FOLDS == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int, max_chars: int) -> pa.Table:
    """Up to ``per_label`` texts for each label, on the driver, as a table of ``text`` and ``label``.

    ``labels`` holds ``doc_id`` and ``label``. Texts of at most ``max_chars`` characters come first; if a label has too
    few of them, excerpts of that length, from anywhere in its longer texts, make up the number. The smallest hashes of
    the ids choose the rows and the excerpts' places, so a rerun takes the same ones.
    """
    size, spare = F.length("text"), F.length("text") - max_chars
    sizes = docs.where(size > 0).groupBy("doc_id").agg(F.max(size).alias("size"))
    known = labels.select("doc_id", "label").where("label is not null").distinct().join(sizes, "doc_id")
    chosen = known.withColumn("_part", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)))
    for group in (["label", "_part"], ["label"]):
        first = Window.partitionBy(*group).orderBy(F.col("size") > max_chars, F.xxhash64("doc_id"), "doc_id")
        chosen = chosen.withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= per_label)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "label")), "doc_id").where(size > 0)
    begin = F.when(spare > 0, F.pmod(F.xxhash64(F.lit("excerpt"), "doc_id"), spare + 1)).otherwise(0).cast("int") + 1
    texts = texts.withColumn("text", F.substring("text", begin, F.lit(max_chars)))
    return texts.toArrow().sort_by([("label", "ascending"), ("doc_id", "ascending")])
