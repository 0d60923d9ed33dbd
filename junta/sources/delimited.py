"""Plain (unzipped) delimited registry files, each read by many tasks.

The registry dialect: no header, ';' separator, '"' quotes with '""' for a quote
inside, quoted fields that may hold ';' and line breaks, seven positional text
fields, and an encoding in which ASCII characters are single bytes.

A line break in the middle of a file may lie inside a quoted field, which only
the bytes before it tell. So large files are read twice: first each range of a
file tells, for every state it might begin in, the state it ends in and the
records it ends; following these from range to range gives each one's true
beginning. Then each range yields the records that begin in it, reading on
beyond its end for the last one, so records come whole and with their numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from junta import contract as C
from junta.functions import columns as fx
from junta.operators.records import parse_text
from junta.session import local_path
from junta.sources.archives import CHUNK_BYTES, SCHEMA, record_batches
from junta.sources.record_split import LONGEST_RECORD, RECORD, RecordTooLong, outcomes, scan, split_records

RANGE_BYTES = 128 << 20
# Tasks for all ranges at most; beyond it a task reads several, one after another.
MOST_TASKS = 20_000
RANGE = ["path", "begin"]


def read_range(path: str, begin: int, end: int) -> Iterator[bytes]:
    """The bytes of a file from `begin` to before `end`, in chunks."""
    with open(path, "rb") as source:
        source.seek(begin)
        while begin < end and (data := source.read(min(CHUNK_BYTES, end - begin))):
            yield data
            begin += len(data)


def next_record(path: str, at: int, state: int, size: int) -> int:
    """Where the first record at or after `at` begins; `state` is the one before `at`. The file's size if there is none."""
    begin = at
    while state != RECORD and at < size:
        data = b"".join(read_range(path, at, min(size, at + (1 << 20))))
        ends, state = scan(data, state)
        if len(ends):
            return at + int(ends[0]) + 1
        at += len(data)
        if at - begin > LONGEST_RECORD:
            raise RecordTooLong(f"the record around byte {begin} of {path} has more than {LONGEST_RECORD} bytes: is a quote never closed?")
    return at


def file_ranges(spark: SparkSession, path: str, pattern: str, range_bytes: int) -> DataFrame:
    """DF[file, path, begin, end, size]: the ranges of the non-empty files at `path`. Only the listing is read."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", "false").load(path)
    files = files.where("length > 0").select(F.element_at(F.split("path", "/"), -1).alias("file"), "path", F.col("length").alias("size"))
    begins = files.withColumn("begin", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(range_bytes).cast("long"))))
    return begins.withColumn("end", F.least(F.col("begin") + range_bytes, "size"))


def range_states(ranges: DataFrame) -> DataFrame:
    """DF[path, begin, state, number, after]: the states before and after each range, and the records that end before it."""
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            found = outcomes(read_range(local_path(row["path"]), row["begin"], row["end"]))
            yield pa.RecordBatch.from_pydict({"path": [row["path"]], "begin": [row["begin"]], "states": [[s for s, _ in found]], "ended": [[n for _, n in found]]})

    def follow(summaries: pa.Table) -> pa.Table:
        state, number, rows = RECORD, 0, []
        for row in summaries.sort_by("begin").to_pylist():
            after = row["states"][state]
            rows.append({"path": row["path"], "begin": row["begin"], "state": state, "number": number, "after": after})
            state, number = after, number + row["ended"][state]
        return pa.Table.from_pylist(rows)

    told = ranges.mapInArrow(summarise, "path string, begin long, states array<long>, ended array<long>")
    return told.groupBy("path").applyInArrow(follow, "path string, begin long, state long, number long, after long")


def read_plain_records(spark: SparkSession, path: str, pattern: str = "*.csv", range_bytes: int = RANGE_BYTES) -> DataFrame:
    """DF[archive, member, member_index, record_no, raw]: the non-blank records of the plain files at `path`.

    `path` is a file or a folder on a mount that every executor can open. Each file
    is its own archive and single member. Files up to `range_bytes` are read once,
    by one task each; larger ones in ranges of that size.
    """
    ranges = file_ranges(spark, path, pattern, range_bytes)
    tasks = max(1, min(MOST_TASKS, ranges.count()))
    large = ranges.where(F.col("size") > range_bytes).repartition(tasks)
    placed = ranges.join(range_states(large), RANGE, "left").fillna({"state": RECORD, "number": 0, "after": RECORD})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            place = local_path(row["path"])
            begin = next_record(place, row["begin"], row["state"], row["size"])
            if begin < row["end"]:
                end = next_record(place, row["end"], row["after"], row["size"])
                first = row["number"] + int(row["state"] != RECORD)
                yield from record_batches(split_records(read_range(place, begin, end), place, first), row["file"], row["file"], 0)

    return placed.repartition(tasks).mapInArrow(read, SCHEMA)


def scan_delimited(spark: SparkSession, path: str, encoding: str = "ISO-8859-1", pattern: str = "*", range_bytes: int = RANGE_BYTES) -> DataFrame:
    """DF[file, c0..c6, short]: the records of the delimited files at `path`.

    `short` is true for a record with fewer than seven fields (the others are
    then NULL); such records are the malformed ones. Fields after the seventh are
    ignored, empty fields are NULL, and a line may end with CR LF.
    """
    raw = read_plain_records(spark, path, pattern, range_bytes)
    lines = raw.select(F.col("archive").alias("file"), F.regexp_replace(F.decode("raw", encoding), r"\r\z", "").alias("record"))
    fields = [fx.nz(c).alias(c) for c in C.RAW_FIELDS]
    return parse_text(lines).select("file", *fields, (F.col("n_fields") < C.N_FIELDS).alias("short"))
