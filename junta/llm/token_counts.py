"""Count the tokens of documents, encoding only contents that were never counted before.

Counts are kept in a Parquet table by the digests of the content and of the tokenizer. Later runs, other corpora and
copies within one corpus read them from there; another tokenizer, or another version of it, has counts of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from junta.llm.joins import FREQUENT, look_up
from junta.llm.word_tokens import cuts_at_space, encoder, read_definition
from junta.llm.words import chunks
from junta.session import checkpoint_dir, path_exists

SPACES = r"[\x20\x09-\x0D]+"
COUNTS = "content binary, n_tokens long"
# Rows of a document's id and digest (about 100 bytes in memory) up to which they are sent to every task.
BROADCAST_ROWS = 500_000


def content_digest(text: Column | str, one_space: bool) -> Column:
    """SHA-256 of a text; a null text is empty. ``one_space`` treats all runs of ASCII white space as one space."""
    text = F.coalesce(text, F.lit(""))
    return F.unhex(F.sha2(F.regexp_replace(text, SPACES, " ") if one_space else text, 256))


def stored_counts(docs: DataFrame, folder: str) -> DataFrame:
    """One row per content counted in ``folder``, the cache's part for one tokenizer; none if there is no such part."""
    spark = docs.sparkSession
    if not path_exists(spark, folder):
        return spark.createDataFrame([], COUNTS)
    return spark.read.schema(COUNTS).parquet(folder).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def only_these(docs: DataFrame, digested: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``content`` and ``doc_id`` are in ``chosen``, or that aren't among the other rows.

    Whichever list is shorter is joined, and sent to every task if it is short, so that texts needn't move.
    """
    pair = lambda rows: rows.select(F.col("content").alias("_content"), F.col("doc_id").alias("_id"))
    equal = (F.col("content") == F.col("_content")) & F.col("doc_id").eqNullSafe(F.col("_id"))
    n = chosen.count()
    rest = digested.count() - n
    if n <= rest:
        listed, how = pair(chosen), "left_semi"
    else:
        listed, how = pair(digested.join(pair(chosen), equal, "left_anti")), "left_anti"
    return docs.join(F.broadcast(listed) if min(n, rest) <= BROADCAST_ROWS else listed, equal, how)


def count_tokens(docs: DataFrame, tokenizer: str, cache: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (of the text in UTF-8) and ``n_tokens`` for every row of ``docs``.

    ``tokenizer``: path of a definition for the tokenizers library (.json) or of a sentencepiece model. Nothing is added
    or cut off; the strings of special tokens count as the library treats them by default. ``cache``: a folder that all
    executors reach; it may be new, and several runs may add to it at once.

    Null texts are empty. Rows may repeat, also their ids, and ids may be null: each is counted by its own text.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    definition = read_definition(tokenizer)
    version, one_space = hashlib.sha256(definition).hexdigest(), cuts_at_space(definition)
    shared = spark.sparkContext.broadcast(definition)
    folder = f"{cache}/tokenizer={version}"

    texts = docs.select("doc_id", "text", content_digest("text", one_space).alias("content"))
    digested = texts.select("doc_id", "content", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")).checkpoint()
    contents = digested.groupBy("content").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies")).checkpoint()
    missing = contents.join(stored_counts(docs, folder), "content", "left_anti")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = encoder(shared.value)
        for batch in chunks(batches):
            yield pa.RecordBatch.from_pydict({"content": batch.column("content"), "n_tokens": code.counts(batch.column("text"))})

    if not missing.isEmpty():
        only_these(texts, digested, missing).select("content", "text").mapInArrow(count, COUNTS).write.mode("append").parquet(folder)
    counts = contents.select("content", "copies").join(stored_counts(docs, folder), "content")
    frequent = F.col("copies") >= FREQUENT * digested.count()
    return look_up(digested, counts, ["content"], frequent).select("doc_id", "n_bytes", "n_tokens")
