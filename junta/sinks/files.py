"""File sinks: Parquet tables, whole-folder refresh and minimal-quoting delimited text."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from junta import contract as C


def write_parquet(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write `df` as Parquet, replacing the folder whole, and return it read back."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


class EmptyLoadError(RuntimeError):
    """Raised when a load would replace a target with no rows and that was not allowed."""


def full_refresh(df: DataFrame, path: str, allow_empty: bool = False) -> DataFrame:
    """Replace the target folder whole with exactly the rows of `df`.

    An empty input leaves the target untouched and fails unless allowed, so a
    broken upstream step cannot wipe a good table. The rows are written beside
    the target and take its place only when complete, so a failed write leaves
    it readable. The replaced version stays beside it as `<path>.before-<id>`
    for whoever owns the folder to remove.
    """
    if not allow_empty and df.isEmpty():
        raise EmptyLoadError(f"refusing to replace {path} with an empty load")
    replace_folder(df.sparkSession, path, df.write.parquet)
    return df.sparkSession.read.parquet(path)


def replace_folder(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Let `write` fill a new folder beside `path`, and put it in its place once it is complete."""
    path, run = path.rstrip("/"), uuid.uuid4().hex[:12]
    write(f"{path}.new-{run}")
    swap_in(spark, f"{path}.new-{run}", path, f"{path}.before-{run}")


def swap_in(spark: SparkSession, new: str, path: str, before: str) -> None:
    """Rename `path`, if there is one, to `before`, and `new` to `path`."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    store = place(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    replaces = store.exists(place(path))
    if replaces and not store.rename(place(path), place(before)):
        raise OSError(f"cannot move {path} aside; the new table is at {new}")
    if not store.rename(place(new), place(path)):
        if replaces:
            store.rename(place(before), place(path))
        raise OSError(f"cannot move {new} to {path}")


# Delimited text for an external bulk copy: ';' separator, '"' quotes, no header.
DELIMITED_SEPARATOR = ";"
DELIMITED_QUOTE = '"'
DELIMITED_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _quote_text(c: F.Column) -> F.Column:
    """Minimal quoting: quote only text holding ';', '"', CR or LF, doubling inner quotes.

    NULL stays an empty unquoted field and '' becomes an empty quoted field, so the
    two read back apart.
    """
    needs = c.rlike('[;"\r\n]') | (c == F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(c.isNull(), F.lit("")).when(needs, quoted).otherwise(c)


def _field_text(field: T.StructField) -> F.Column:
    c = F.col(field.name)
    if isinstance(field.dataType, T.StringType):
        return _quote_text(c)
    if isinstance(field.dataType, T.BooleanType):
        return F.when(c.isNull(), F.lit("")).when(c, F.lit("true")).otherwise(F.lit("false"))
    if isinstance(field.dataType, (T.TimestampNTZType, T.TimestampType)):
        return F.coalesce(F.date_format(c, DELIMITED_TIMESTAMP_FORMAT), F.lit(""))
    if isinstance(field.dataType, T.DoubleType):
        # Java's shortest repr of a double reads back to the same double.
        return F.coalesce(c.cast("string"), F.lit(""))
    return F.coalesce(c.cast("string"), F.lit(""))


def to_delimited_lines(df: DataFrame) -> DataFrame:
    """One text column `value` per row, fields joined by ';' with minimal quoting."""
    parts = [_field_text(f) for f in df.schema.fields]
    return df.select(F.concat_ws(DELIMITED_SEPARATOR, *parts).alias("value"))


def write_delimited(df: DataFrame, path: str) -> None:
    """Write UTF-8 ';'-delimited text files, replacing the folder whole.

    The lines are built with column expressions and written with the text
    writer; a quoted field may hold line breaks, which the reader accepts. As in
    full_refresh, a failed write leaves the old files readable, and the replaced
    ones stay beside the folder as `<path>.before-<id>`.
    """
    replace_folder(df.sparkSession, path, to_delimited_lines(df).write.option("lineSep", "\n").text)


def read_delimited(spark, path: str, schema: T.StructType = C.COMPANY_SCHEMA) -> DataFrame:
    """Read files written by write_delimited back with the same dialect and `schema`.

    An empty unquoted field reads as NULL and an empty quoted field as '': the
    reader's null marker is set to text that never occurs, so only the parser's
    own null (an unquoted empty field) becomes NULL. The line separator is fixed
    to LF, so a CR LF inside a quoted field is never taken for a record end.
    """
    as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = (
        spark.read.schema(as_text)
        .option("sep", DELIMITED_SEPARATOR)
        .option("quote", DELIMITED_QUOTE)
        .option("escape", DELIMITED_QUOTE)
        .option("multiLine", "true")
        .option("lineSep", "\n")
        .option("nullValue", None)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "FAILFAST")
        .option("encoding", "UTF-8")
        .csv(path)
    )
    cols = [
        F.col(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ]
    return raw.select(*cols)


def delimited_target(path: str, schema: T.StructType = C.COMPANY_SCHEMA) -> Callable[[DataFrame], DataFrame]:
    """A target that replaces a folder of delimited text files and returns them read back."""

    def write(df: DataFrame) -> DataFrame:
        write_delimited(df, path)
        return read_delimited(df.sparkSession, path, schema)

    return write
