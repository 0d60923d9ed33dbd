"""Tell the rows of a table of documents apart, whatever ids and columns it has."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from junta.session import checkpoint_dir


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``docs`` has that name."""
    taken = {column.lower() for column in docs.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def with_row_ids(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a column ``name`` that is different in every row and ascends with ``doc_id``, null last.

    It is ``doc_id`` itself where ids are filled and unique. Else the rows are sorted, those of one id by a hash of
    their texts, numbered and written once.
    """
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return docs.withColumn(name, F.col("doc_id"))
    checkpoint_dir(docs.sparkSession)
    # The first numbers only part equal rows, so that no task must sort all copies of a row.
    order = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text"), F.col(name)]
    ordered = docs.withColumn(name, F.monotonically_increasing_id()).orderBy(*order)
    return ordered.withColumn(name, F.monotonically_increasing_id()).checkpoint()
