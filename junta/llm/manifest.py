"""Merkle trees over the rows of a dataset: one root digest vouches for all rows, and a short proof for each one.

The rows of each group (say, a language) are the leaves of a tree in which eight nodes in a row have one parent, and the
groups' roots are the leaves of a last tree. Only every third level is stored. To extract proofs, the levels between are
made again, one subtree of up to 512 stored nodes at a time, and dropped with it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from junta.llm.joins import small_side
from junta.session import path_exists

# Children of a node, and levels from one stored level to the next.
FAN, STEP = 8, 3
BLOCK = FAN**STEP
PATH = "array<struct<before:string,after:string>>"
# monotonically_increasing_id() is the partition's number above these bits and the row's place in it below.
ROW_BITS = 33


def row_digest(columns: Sequence[Column | str]) -> Column:
    """SHA-256 in hex of a row's values, each as its length in bytes, ``:`` and its text; a null is ``-``."""
    def part(column: Column | str) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)), 256)


def fold(leaf: Column | str, path: Column | str) -> Column:
    """The root that follows from a leaf's digest and the siblings on its path."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, start, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def parents(digests: list[str]) -> list[str]:
    return [hashlib.sha256("".join(digests[i : i + FAN]).encode()).hexdigest() for i in range(0, len(digests), FAN)]


def subtree(digests: list[str], total: int) -> list[list[str]]:
    """The levels over a block of stored nodes, up to the next stored one or the root. ``total``: nodes of the whole level."""
    levels = [digests]
    while total > 1 and len(levels) <= STEP:
        levels.append(parents(levels[-1]))
        total = -(-total // FAN)
    return levels


def siblings(levels: list[list[str]], leaf: int) -> list[dict[str, str]]:
    path = []
    for level in levels[:-1]:
        run = leaf // FAN * FAN
        path.append({"before": "".join(level[run:leaf]), "after": "".join(level[leaf + 1 : run + FAN])})
        leaf //= FAN
    return path


def write_leaves(leaves: DataFrame, order: Sequence[Column], folder: str) -> None:
    """Store leaves (``tree``, ``digest``, ``row``) sorted by tree and order, with what gives each its place in its tree.

    Rows are numbered as they lie in their partition. A small table holds, for each partition and tree, the leaves that
    the tree has in the partitions before.
    """
    parts = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = leaves.repartitionByRange(parts, "tree", *order, "digest").sortWithinPartitions("tree", *order, "digest")
    ranged.withColumn("id", F.monotonically_increasing_id()).write.parquet(f"{folder}/0")
    stored = leaves.sparkSession.read.parquet(f"{folder}/0")
    part = F.shiftright("id", ROW_BITS).alias("part")
    counts = stored.groupBy("tree", part).agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("leaves"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("leaves").over(tree.orderBy("part")) - F.col("leaves")
    counts.select("tree", "part", (F.col("first") - earlier).alias("start"), F.sum("leaves").over(tree).alias("total")).write.parquet(f"{folder}/places")


def read_leaves(spark: SparkSession, folder: str) -> DataFrame:
    """The stored leaves: ``tree``, ``place`` (from 0), ``total`` (the tree's leaves), ``digest`` and ``row``."""
    stored = spark.read.parquet(f"{folder}/0").withColumn("part", F.shiftright("id", ROW_BITS))
    placed = stored.join(small_side(spark.read.parquet(f"{folder}/places")), ["tree", "part"])
    return placed.select("tree", (F.col("id") - F.col("start")).alias("place"), "total", "digest", "row")


def level(spark: SparkSession, folder: str, number: int) -> DataFrame:
    """A stored level with its ``block``, the place of each node's ancestor on the next one."""
    nodes = read_leaves(spark, folder) if number == 0 else spark.read.parquet(f"{folder}/{number}")
    return nodes.withColumn("block", F.floor(F.col("place") / BLOCK))


def grow(spark: SparkSession, folder: str) -> DataFrame:
    """Store every third level above the leaves until each tree has one node; returns these roots."""
    def root(key: tuple, block: pa.Table) -> pa.Table:
        block, total = block.sort_by("place"), block["total"][0].as_py()
        top = subtree(block["digest"].to_pylist(), total)[-1]
        return pa.table({"tree": [key[0].as_py()], "place": [key[1].as_py()], "total": [-(-total // BLOCK)], "digest": top})

    number = 0
    while True:
        nodes = level(spark, folder, number).select("tree", "block", "place", "total", "digest")
        number += 1
        nodes.groupBy("tree", "block").applyInArrow(root, "tree string, place long, total long, digest string").write.parquet(f"{folder}/{number}")
        stored = spark.read.parquet(f"{folder}/{number}")
        if stored.where("total > 1").isEmpty():
            return stored


def write_manifest(rows: DataFrame, folder: str, group: str, order: str, leaf: str = "leaf") -> None:
    """Store the trees of ``rows`` in a new ``folder`` that all executors reach.

    ``group``: the column (text) whose values each have a tree of their own; ``order``: the one that orders leaves in it;
    ``leaf``: the one with a row's digest, see ``row_digest``. All columns are stored and come back with the proofs, so
    any names will do. Nulls are a group of their own and come first in either order. Rows that share a place are ordered
    by their digests; equal rows are a leaf each. Without rows there is no root.
    """
    spark = rows.sparkSession
    tree = F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit(""))  # sorts like the group, null first
    leaves = rows.select(tree.alias("tree"), F.col(leaf).alias("digest"), F.struct("*").alias("row"))
    write_leaves(leaves, [F.col("row")[order]], f"{folder}/rows")
    roots = grow(spark, f"{folder}/rows")
    write_leaves(roots.select(F.lit("").alias("tree"), "digest", F.struct("tree").alias("row")), [F.col("row.tree")], f"{folder}/groups")
    grow(spark, f"{folder}/groups")


def with_paths(spark: SparkSession, folder: str, above: DataFrame) -> DataFrame:
    """The leaves of a forest (``tree``, ``digest``, ``row``) with ``path`` to the root, ``subroot`` and ``root``.

    ``above`` holds the same for the trees' roots. Goes down one stored level at a time: each block of nodes meets its
    ancestor's row, and the levels between live only while the block's siblings are read from them.
    """
    number = 1
    while path_exists(spark, f"{folder}/{number}"):
        number += 1
    for number in reversed(range(number - 1)):
        nodes = level(spark, folder, number)

        def extend(block: pa.Table, ancestor: pa.Table) -> pa.Table:
            block, up = block.sort_by("place"), ancestor.to_pylist()[0]
            levels = subtree(block["digest"].to_pylist(), block["total"][0].as_py())
            n = block.num_rows
            kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
            paths = pa.array([siblings(levels, i) + up["path"] for i in range(n)], kind)
            out = block.drop_columns(["block", "total"]).append_column("path", paths)
            return out.append_column("subroot", pa.array([up["subroot"]] * n)).append_column("root", pa.array([up["root"]] * n))

        found = {"path": F.array().cast(PATH), "subroot": F.lit(""), "root": F.lit("")}
        schema = nodes.drop("block", "total").withColumns(found).schema
        ancestors = above.select("tree", F.col("place").alias("block"), "path", "subroot", "root")
        above = nodes.groupBy("tree", "block").cogroup(ancestors.groupBy("tree", "block")).applyInArrow(extend, schema)
    return above


def read_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of a manifest with their own columns in ``row``, and what proves each of them.

    ``path``: from the leaf up to the root, the digests of the siblings before and after the node, each joined;
    ``subroot``: the root of the row's group; ``root``: that of all rows.
    """
    top = level(spark, f"{folder}/groups", 1).select("tree", "place", F.array().cast(PATH).alias("path"), F.col("digest").alias("subroot"), F.col("digest").alias("root"))
    groups = with_paths(spark, f"{folder}/groups", top)
    above = groups.select(F.col("row.tree").alias("tree"), F.lit(0).cast("long").alias("place"), "path", F.col("digest").alias("subroot"), "root")
    return with_paths(spark, f"{folder}/rows", above).select("row", "path", "subroot", "root")
