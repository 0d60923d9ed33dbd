"""Readers for the tables a registry job works on.

A data folder holds one Parquet table per name (`<folder>/<name>.parquet`).
Schemas are read from the files; nothing is inferred from text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def registry_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records with lineage: line_id, archive, member, member_index, record_no, raw."""
    return read_table(spark, data_dir, "registry_lines")


def next_registry_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records of the following release, with the columns of registry_lines."""
    return read_table(spark, data_dir, "next_registry_lines")


def registry_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extract folder listing: one row per (archive, member_index)."""
    return read_table(spark, data_dir, "registry_members")


def loaded_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loaded_companies")


def eval_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "eval_runs")


def test_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "test_runs")


def participants(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "participants")
