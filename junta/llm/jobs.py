"""Corpus jobs over a data folder: each reads its tables whole and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from junta.llm import decontamination, language, line_dedup, mixing, ngram_join, passages, token_counts, token_files, toxicity, url_filter, vector_search
from junta.session import work_dir
from junta.sources.tables import read_table

URL_RULES = ("allow com/", "block example.com/en/", "allow www.example.com/en/", "block net/es/", "block net/fr/")
TOKENIZER = "word_bpe_49k.json"
END_OF_TEXT = 1
# Tokens that a document of usual length has at most.
TOKEN_LIMIT = 2048


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from those not held out."""
    return language.document_languages(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix by source weights takes of every document."""
    return mixing.plan_mix(read_table(spark, data_dir, "documents")).drop("parts")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in training documents."""
    return decontamination.find_benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding with all others."""
    found = vector_search.nearest_embeddings(read_table(spark, data_dir, "embeddings"))
    return found.select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of fifty words and more that a document shares with an earlier one."""
    return passages.shared_passages(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document with its toxic spans, learned from the labels of those not held out."""
    return toxicity.document_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def line_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the blocks of lines that an earlier one has."""
    return line_dedup.line_dedup_summary(read_table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word n-grams are to 85 % equal."""
    return ngram_join.similar_groups(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    judged = url_filter.filter_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document stands in the corpus's token files, with a checksum of its ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return token_files.encode_documents(spark, read_table(spark, data_dir, "documents"), path, END_OF_TEXT)


def count_document_tokens(spark: SparkSession, data_dir: str, cache: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the limit. ``cache``: see ``count_tokens``; new if not given."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    counted = token_counts.count_tokens(read_table(spark, data_dir, "documents"), path, cache or work_dir(spark, "token-counts"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
