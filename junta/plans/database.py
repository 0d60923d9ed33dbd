"""Database deliveries of the registry load: a company table or a whole load bulk-inserted over JDBC.

Both take a JDBC connection URL, a table name and connection properties (user,
password, driver). The database must be reachable from the driver (for the DDL)
and from every executor (for the inserts).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from junta import contract as C
from junta.plans.load import LoadPaths, run_load
from junta.plans.registry import tagged_records
from junta.sinks import jdbc
from junta.sources import tables


def database_bulk_load(
    spark: SparkSession, data_dir: str, url: str, table: str, properties: Mapping[str, str] | None = None
) -> DataFrame:
    """The rows of the company table that meet the column contract, bulk-loaded; DF[loaded_rows]."""
    rows = jdbc.contract_rows(tables.loaded_companies(spark, data_dir))
    return jdbc.bulk_load(rows, url, table, properties)


def registry_database_load(
    spark: SparkSession,
    data_dir: str,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    load_time: str | None = None,
) -> DataFrame:
    """The whole registry load delivered into a database table; returns the table read back."""
    paths = LoadPaths.fresh(spark, "registry_database_load")

    def target(curated: DataFrame) -> DataFrame:
        jdbc.bulk_load(curated, url, table, properties)
        return jdbc.read_table(spark, url, table, properties)

    out = run_load(tagged_records(spark, data_dir), paths, load_time, target=target)
    return out.curated.select(*C.COMPANY_COLUMN_NAMES)
