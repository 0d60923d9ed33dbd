"""Bulk load of a company table into a relational database over JDBC.

The target table is dropped and recreated by one DDL statement sent from the
driver (declared text widths, NOT NULL where the contract says so, a double,
two booleans and a zone-less timestamp), then filled by Spark's JDBC writer:
each task inserts its partition in batches over its own connection, and the
number of tasks (and so of connections) is capped. The row count is read back
from the database.

The column contract is checked before the DDL runs, so a bad load never
touches the target.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from junta import contract as C
from junta.operators import quality

DEFAULT_BATCH_SIZE = 10_000
DEFAULT_CONNECTIONS = 8


def quote_identifier(name: str) -> str:
    """A table or column name quoted for SQL, so names with '-' or mixed case survive."""
    return '"' + name.replace('"', '""') + '"'


def sql_type(spec: C.ColumnSpec) -> str:
    if isinstance(spec.dtype, T.StringType):
        return f"VARCHAR({spec.max_length})" if spec.max_length else "TEXT"
    if isinstance(spec.dtype, T.DoubleType):
        return "DOUBLE PRECISION"
    if isinstance(spec.dtype, T.BooleanType):
        return "BOOLEAN"
    if isinstance(spec.dtype, T.TimestampNTZType):
        return "TIMESTAMP"
    raise ValueError(f"no SQL type for {spec.dtype}")


def create_table_ddl(table: str, columns=C.COMPANY_COLUMNS) -> str:
    """CREATE TABLE text with the contract's types, widths and NOT NULL constraints."""
    cols = ", ".join(
        f"{quote_identifier(c.name)} {sql_type(c)}{'' if c.nullable else ' NOT NULL'}" for c in columns
    )
    return f"CREATE TABLE {quote_identifier(table)} ({cols})"


def drop_table_ddl(table: str) -> str:
    return f"DROP TABLE IF EXISTS {quote_identifier(table)}"


def contract_rows(df: DataFrame, columns=C.COMPANY_COLUMNS) -> DataFrame:
    """The rows that break no column-contract rule (no NULL where required, no text too wide)."""
    broken = [p for _, _, _, p in quality.schema_rules(columns)]
    ok = ~F.coalesce(F.greatest(*[F.coalesce(p, F.lit(False)) for p in broken]), F.lit(False))
    return df.filter(ok)


def _execute(spark, url: str, props: Mapping[str, str], statements: list[str]) -> None:
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        stmt = conn.createStatement()
        for s in statements:
            stmt.execute(s)
        stmt.close()
    finally:
        conn.close()


def bulk_load(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    columns=C.COMPANY_COLUMNS,
    batch_size: int = DEFAULT_BATCH_SIZE,
    connections: int = DEFAULT_CONNECTIONS,
) -> DataFrame:
    """Drop, recreate and fill `table`; returns DF[loaded_rows] counted in the database."""
    spark = df.sparkSession
    props = dict(properties or {})
    quality.require_contract(df, columns)
    _execute(spark, url, props, [drop_table_ddl(table), create_table_ddl(table, columns)])
    names = [c.name for c in columns]
    writer = (
        df.select(*names)
        .coalesce(connections)
        .write.mode("append")
        .option("batchsize", batch_size)
        .option("isolationLevel", "READ_COMMITTED")
    )
    writer.jdbc(url, quote_identifier(table), properties=props)
    count_sql = f"(SELECT count(*) AS loaded_rows FROM {quote_identifier(table)}) AS loaded"
    counted = spark.read.jdbc(url, count_sql, properties=props)
    return counted.select(F.col("loaded_rows").cast("bigint").alias("loaded_rows"))


def read_table(spark, url: str, table: str, properties: Mapping[str, str] | None = None, columns=C.COMPANY_COLUMNS):
    """The loaded table read back with the contract's Spark types."""
    df = spark.read.jdbc(url, quote_identifier(table), properties=dict(properties or {}))
    return df.select(*[F.col(c.name).cast(c.dtype).alias(c.name) for c in columns])
