"""Companies under different keys that belong together, because they carry or carried the same legal name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from junta.functions import columns as fx
from junta.operators import records
from junta.operators.components import components
from junta.session import work_dir
from junta.sinks.files import write_parquet
from junta.sources import tables


def company_names(parsed: DataFrame) -> DataFrame:
    """DF[cnpj_basico, razao_social]: every name that an accepted record gives a company, each once; no empty names."""
    named = parsed.filter(F.col("reject_reason").isNull()).select(
        fx.key_zero_pad("c0").alias("cnpj_basico"), fx.name_normalize("c1").alias("razao_social")
    )
    return named.filter(F.col("razao_social") != "").distinct()


def group_by_name(names: DataFrame) -> DataFrame:
    """Groups of at least two companies that shared names connect, directly or through other companies.

    `names` holds each (cnpj_basico, razao_social) once and is read twice, so it should be a stored table. DF[cnpj_basico,
    group_key, companies, names]: one row per company, with its group's smallest key, companies and distinct names.
    A name links its companies to the smallest of them, not to each other, so a common name gives one link a company.
    """
    first = names.groupBy("razao_social").agg(F.min("cnpj_basico").alias("b"), F.count(F.lit(1)).alias("companies"))
    shared = first.filter("companies > 1").select("razao_social", "b")
    links = names.join(shared, "razao_social").select(F.col("cnpj_basico").alias("a"), "b")
    members = components(links).select(F.col("node").alias("cnpj_basico"), F.col("component").alias("group_key"))
    sizes = members.groupBy("group_key").agg(F.count(F.lit(1)).alias("companies"))
    # All companies of a name are in one group, so each name counts where its smallest company is.
    named = first.select(F.col("b").alias("cnpj_basico")).join(members, "cnpj_basico").groupBy("group_key").agg(F.count(F.lit(1)).alias("names"))
    return members.join(sizes.join(named, "group_key"), "group_key").select("cnpj_basico", "group_key", "companies", "names")


def released_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The names that the extract or its next release gives each company, told apart in one grouping of both."""
    releases = tables.registry_lines(spark, data_dir), tables.next_registry_lines(spark, data_dir)
    old, new = (lines.select("raw") for lines in releases)
    return company_names(records.parse_records(old.union(new)))


def related_company_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies that share legal names in the extract or its next release, to follow a business that registered again."""
    path = f"{work_dir(spark, 'related_company_groups')}/names"
    return group_by_name(write_parquet(released_names(spark, data_dir), path))
