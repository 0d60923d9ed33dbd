"""Merge conversations into a tree of shared beginnings, to see how many tokens a model can reuse between them.

A node is a distinct sequence of first turns. Most such sequences belong to one conversation only. A count-min sketch of
their digests never counts too few, so a sequence that it has counted once is surely alone: its node is complete without
any other row. Only sequences that may be shared are grouped, by their digests.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from junta.llm.joins import FREQUENT, look_up
from junta.session import checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
# Rows of the sketch, and most cells in one of them. A task gets one bit a cell, so at most 2**26 bits or 8 MB.
SKETCH_ROWS, MOST_CELLS = 2, 1 << 25
# Digests counted in one group.
GROUP_DIGESTS = 1 << 21
KEY = ["depth", "a", "b"]


def prefixes(turns: DataFrame) -> DataFrame:
    """Each conversation's sequences of first turns, one row per turn, without the texts.

    ``a`` and ``b`` are a 128-bit digest of the sequence: the exclusive or of the hashes of its turns with their places.
    ``up_a`` and ``up_b`` are its parent's, ``words`` the last turn's, ``rest`` the words from there to the end, and
    ``length`` the conversation's turns. A conversation is put in order in one task, which spills if it is long.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    hashed = turns.select("conv_id", "turn", F.xxhash64(role, text).alias("x"), F.xxhash64(text, F.lit(1), role).alias("y"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    whole = Window.partitionBy("conv_id")
    order = whole.orderBy(F.col("turn").asc_nulls_first(), "x", "y")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    placed = hashed.withColumn("depth", F.row_number().over(order).cast("long"))
    own = placed.withColumns({"own_a": F.xxhash64("depth", "x", "y"), "own_b": F.xxhash64("y", "x", "depth")})
    summed = own.withColumns({
        "a": F.bit_xor("own_a").over(so_far), "b": F.bit_xor("own_b").over(so_far), "length": F.count(F.lit(1)).over(whole),
        "rest": F.sum("words").over(whole) - F.sum("words").over(so_far) + F.col("words"),
    })
    up = {"up_a": F.col("a").bitwiseXOR(F.col("own_a")), "up_b": F.col("b").bitwiseXOR(F.col("own_b"))}
    return summed.withColumns(up).select("conv_id", *KEY, "up_a", "up_b", "words", "rest", "length")


def cells(digest: np.ndarray, row: int, size: int) -> np.ndarray:
    """The cell of each digest in a row of the sketch; ``size`` is a power of two."""
    factor = np.uint64((0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)[row])
    return ((digest.view(np.uint64) * factor) >> np.uint64(64 - (size.bit_length() - 1))).astype(np.int64)


def counted_often(rows: DataFrame, total: int, most_cells: int) -> tuple[np.ndarray, int]:
    """The sketch of column ``a``: for each row and cell a bit that says whether it was counted more than once.

    Digests travel as cell numbers, ranges of cells are counted apart, and a batch sends a cell twice at most.
    """
    size = 1 << min(most_cells, max(8 * total, 1 << 13)).bit_length() - 1
    groups = 1 << max(0, min(size >> 13, -(-total // GROUP_DIGESTS)).bit_length())
    width = size // groups

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(SKETCH_ROWS):
                found, n = np.unique(cells(batch.column("a").to_numpy(), row, size), return_counts=True)
                found = np.repeat(found, np.minimum(n, 2))
                cuts = np.searchsorted(found, np.arange(groups + 1) * width)
                parts = [(row * groups + k, found[low:high].astype("<u4").tobytes()) for k, (low, high) in enumerate(zip(cuts, cuts[1:])) if high > low]
                yield pa.RecordBatch.from_pydict({"part": pa.array([k for k, _ in parts], pa.int64()), "cells": pa.array([c for _, c in parts], pa.binary())})

    def count(key: tuple, group: pa.Table) -> pa.Table:
        seen = np.zeros(width, np.uint8)
        for some in group["cells"]:
            at, n = np.unique(np.frombuffer(some.as_buffer(), "<u4") % width, return_counts=True)
            seen[at] = np.minimum(seen[at] + n, 2)
        return pa.table({"part": [key[0].as_py()], "often": [np.packbits(seen > 1).tobytes()]})

    bits = np.zeros(SKETCH_ROWS * size // 8, np.uint8)
    for part in rows.select("a").mapInArrow(spread, "part long, cells binary").groupBy("part").applyInArrow(count, "part long, often binary").toLocalIterator():
        bits[part.part * width // 8 : (part.part + 1) * width // 8] = np.frombuffer(part.often, np.uint8)
    return bits, size


def joined_digests(ends: DataFrame) -> DataFrame:
    """For each KEY the SHA-256 of its ``conv_id`` values, ascending and joined by commas, as ``ends_sha256``.

    The digest needs them in order, so one task reads all of a key, but as a sorted stream of which it holds one batch.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state, keys, found = None, None, [], []
        for batch in batches:
            columns = [batch.column(c).to_numpy() for c in KEY]
            new = np.zeros(batch.num_rows, bool)
            for column in columns:
                new[1:] |= column[1:] != column[:-1]
            cuts = [0, *np.flatnonzero(new).tolist(), batch.num_rows]
            ids = batch.column("conv_id").to_pylist()
            for low, high in zip(cuts, cuts[1:]):
                if low == high:
                    continue
                key, some = tuple(int(column[low]) for column in columns), ",".join(map(str, ids[low:high])).encode()
                if key == last:
                    state.update(b"," + some)
                    continue
                if last is not None:
                    keys.append(last)
                    found.append(state.hexdigest())
                last, state = key, hashlib.sha256(some)
            yield pa.RecordBatch.from_pydict({**{c: pa.array([k[i] for k in keys], pa.int64()) for i, c in enumerate(KEY)}, "ends_sha256": pa.array(found, pa.string())})
            keys, found = [], []
        if last is not None:
            yield pa.RecordBatch.from_pydict({**{c: pa.array([last[i]], pa.int64()) for i, c in enumerate(KEY)}, "ends_sha256": [state.hexdigest()]})

    parts = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ends.select(*KEY, "conv_id").repartition(parts, *KEY).sortWithinPartitions(*KEY, "conv_id").mapInArrow(digest, "depth long, a long, b long, ends_sha256 string")


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None, most_cells: int = MOST_CELLS) -> DataFrame:
    """One row per node of the tree; the root is the empty sequence, to which all conversations belong.

    ``turns``: ``conv_id``, ``turn``, ``role`` and ``text``; a null role or text is empty. Turns are ordered by ``turn``,
    null first, and equal ones by a hash of role and text. ``conversations``: the ``conv_id`` of all conversations, if
    some have no turns. Rows without a ``conv_id`` take no part, and without conversations there is no root.
    ``most_cells``: the sketch's size, eight or more; if it is small for the number of turns, more of them are grouped.

    Returns ``conv_id`` (the smallest that begins with the node's turns), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` (nodes without children at or below this one), ``saved_tokens`` (words at or below it that
    are in several conversations, each counted once less than it occurs) and ``ends_sha256`` (digest of the ids, joined by
    commas, of the conversations that end here).
    """
    checkpoint_dir(turns.sparkSession)
    rows = prefixes(turns.where("conv_id is not null")).checkpoint()
    total = rows.count()
    bits, size = counted_often(rows, total, most_cells)
    shared = turns.sparkSession.sparkContext.broadcast(bits)

    @F.pandas_udf("boolean")
    def maybe_shared(digest: pd.Series) -> pd.Series:
        found = np.ones(len(digest), bool)
        for row in range(SKETCH_ROWS):
            at = cells(digest.to_numpy(), row, size) + row * size
            found &= (shared.value[at >> 3] >> (7 - (at & 7)) & 1).astype(bool)
        return pd.Series(found)

    screened = rows.withColumn("shared", maybe_shared("a")).withColumn("up_shared", (F.col("depth") == 1) | maybe_shared("up_a")).checkpoint()
    # The root's rows: one per conversation, with no turn of its own.
    zero = F.lit(0).cast("long")
    first = screened.where("depth = 1").select("conv_id", "rest", "length")
    if conversations is not None:
        ids = conversations.select("conv_id").where("conv_id is not null").distinct()
        first = first.unionByName(ids.join(first, "conv_id", "left_anti").select("conv_id", zero.alias("rest"), zero.alias("length")))
    roots = first.select("conv_id", *(zero.alias(c) for c in (*KEY, "up_a", "up_b", "words")), "rest", "length", F.lit(False).alias("up_shared"))
    open_rows = screened.where("shared").drop("shared").unionByName(roots)

    one = F.lit(1).cast("long")
    grouped = open_rows.groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count(one).alias("n_convs"), F.max("length").alias("longest"), F.sum("rest").alias("rest"),
        *(F.min(c).alias(c) for c in ("up_a", "up_b", "words")), F.bool_and("up_shared").alias("up_shared"),
    ).checkpoint()
    alone = screened.where("not shared")

    # Every node is told by its smallest conversation. What that one tells of the tree is added up along its own turns.
    told = grouped.select("conv_id", "words", (F.col("longest") == F.col("depth")).alias("leaf")).unionByName(alone.select("conv_id", "words", (F.col("length") == F.col("depth")).alias("leaf")))
    told = told.groupBy("conv_id").agg(F.sum("words").alias("told_words"), F.max(F.col("leaf").cast("long")).alias("leaves"))
    below = open_rows.select("conv_id", *KEY, "rest").join(told, "conv_id")
    below = below.select(*KEY, F.least("rest", "told_words").alias("distinct_words"), "leaves", zero.alias("children"))
    parent = lambda nodes: nodes.where("up_shared").select((F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b"), zero.alias("distinct_words"), zero.alias("leaves"), one.alias("children"))
    sums = below.unionByName(parent(grouped)).unionByName(parent(alone)).groupBy(*KEY).agg(*(F.sum(c).alias(c) for c in ("distinct_words", "leaves", "children")))

    ends = joined_digests(open_rows.where("length = depth"))
    digest_of = lambda text: F.sha2(text, 256)
    nodes = grouped.join(sums, KEY).join(ends, KEY, "left").select(
        "conv_id", *KEY, "up_a", "up_b", "up_shared", "n_convs", F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"),
        (F.col("rest") - F.col("distinct_words")).alias("saved_tokens"), F.coalesce("ends_sha256", digest_of(F.lit(""))).alias("ends_sha256"),
    ).checkpoint()
    at_end = F.col("length") == F.col("depth")
    tails = alone.select(
        "conv_id", *KEY, "up_a", "up_b", "up_shared", one.alias("n_convs"), F.when(at_end, zero).otherwise(one).alias("n_children"), one.alias("n_leaves"),
        zero.alias("saved_tokens"), digest_of(F.when(at_end, F.col("conv_id").cast("string")).otherwise("")).alias("ends_sha256"),
    )

    every = nodes.unionByName(tails)
    parents = nodes.where("n_children > 0").select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("_n"))
    below_shared = look_up(every.where("up_shared"), parents, ["depth", "up_a", "up_b"], F.col("_n") >= FREQUENT * total)
    # A node whose parent is surely alone has that parent's only conversation.
    others = every.where("not up_shared").withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.col("conv_id")))
    out = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return below_shared.select(*out).unionByName(others.select(*out))
