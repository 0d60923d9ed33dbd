"""Delete blocks of lines that a document shares with an earlier one, found by aligning the two documents."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from junta.llm.row_ids import unused_name, with_row_ids
from junta.session import checkpoint_dir


def longest_rise(places: Sequence[int]) -> list[int]:
    """Indexes of a longest strictly rising run of values, in order."""
    tails, ends, before = [], [], []
    for i, place in enumerate(places):
        k = bisect_left(tails, place)
        before.append(ends[k - 1] if k else -1)
        tails[k : k + 1], ends[k : k + 1] = [place], [i]
    out, i = [], ends[-1] if ends else -1
    while i >= 0:
        out.append(i)
        i = before[i]
    return out[::-1]


def growth(old: Sequence[int], new: Sequence[int]) -> Iterator[int]:
    """For each beginning of ``new``, the places in ``old`` (bits) where its longest common subsequence doesn't grow."""
    places: dict[int, int] = {}
    for i, line in enumerate(old):
        places[line] = places.get(line, 0) | 1 << i
    every = (1 << len(old)) - 1
    now = every
    for line in new:
        hit = now & places.get(line, 0)
        now = (now + hit | now - hit) & every
        yield now


def common_lengths(old: Sequence[int], new: Sequence[int]) -> np.ndarray:
    """Length of the longest common subsequence of ``new`` and each beginning of ``old``."""
    for now in growth(old, new):
        pass
    bits = np.unpackbits(np.frombuffer(now.to_bytes(len(old) // 8 + 1, "little"), np.uint8), bitorder="little")[: len(old)]
    return np.concatenate(([0], np.cumsum(1 - bits.astype(np.int64))))


def longest_common(old: Sequence[int], new: Sequence[int], bits: int = 1 << 28) -> list[tuple[int, int]]:
    """Pairs of places of a longest common subsequence. Long inputs are halved until their table fits in ``bits``."""
    found, parts = [], [(0, len(old), 0, len(new))]
    while parts:
        a, b, c, d = parts.pop()
        if a == b or c == d:
            continue
        if (b - a) * (d - c) > bits and d - c > 1:
            half = (c + d) // 2
            cut = a + int((common_lengths(old[a:b], new[c:half]) + common_lengths(old[a:b][::-1], new[half:d][::-1])[::-1]).argmax())
            parts += [(a, cut, c, half), (cut, b, half, d)]
            continue
        table = list(growth(old[a:b], new[c:d]))
        i, j = b - a, d - c
        while i and j:
            if table[j - 1] >> (i - 1) & 1:
                i -= 1
            elif j > 1 and not table[j - 2] >> (i - 1) & 1:
                j -= 1
            else:
                i, j = i - 1, j - 1
                found.append((a + i, c + j))
    return sorted(found)


def patience(old: Sequence[int], new: Sequence[int]) -> list[tuple[int, int]]:
    """Pairs of aligned equal lines, ascending, by patience diff.

    Equal lines at both ends are aligned first. Lines that occur once on either side, in the longest common order,
    then cut the rest into stretches that are aligned in the same way. A stretch without such lines is aligned by a
    longest common subsequence of its lines that aren't blank (None).
    """
    found, open_parts = [], [(0, len(old), 0, len(new))]
    while open_parts:
        a, b, c, d = open_parts.pop()
        while a < b and c < d and old[a] == new[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and old[b - 1] == new[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        if a == b or c == d:
            continue
        once = {line for line, n in Counter(old[a:b]).items() if n == 1} & {line for line, n in Counter(new[c:d]).items() if n == 1}
        at = {line: i for i, line in enumerate(old[a:b], a) if line in once}
        shared = [(at[line], j) for j, line in enumerate(new[c:d], c) if line in once]
        anchors = [shared[k] for k in longest_rise([i for i, _ in shared])]
        if not anchors:
            both = set(old[a:b]) & set(new[c:d]) - {None}
            left, right = [i for i in range(a, b) if old[i] in both], [j for j in range(c, d) if new[j] in both]
            found.extend((left[i], right[j]) for i, j in longest_common([old[i] for i in left], [new[j] for j in right]))
            continue
        for (i, j), (k, m) in zip([(a - 1, c - 1), *anchors], [*anchors, (b, d)]):
            open_parts.append((i + 1, k, j + 1, m))
        found.extend(anchors)
    return sorted(found)


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``repeated``, the numbers (from 0) of its lines that are aligned with an earlier document's.

    ``doc_id`` must be filled and unique. Documents meet through lines, and through two lines in a row, which are
    rarer: these find a document that has a block in the same order, also where an earlier one has its lines in
    another. Each later document is aligned with the first holder of a line or of two in a row, the one with the
    smallest id, once for all that they share. So a line costs at most three comparisons for each document that has
    it, however many those are. Lines compare without white space at their ends; blank ones don't count.
    """
    checkpoint_dir(docs.sparkSession)
    stripped = F.transform(F.split("text", "\n"), lambda line: F.trim(F.regexp_replace(line, "\r|\t", " ")))
    lines = docs.select("doc_id", F.transform(stripped, lambda line: F.when(line != "", F.xxhash64(line))).alias("lines")).where("lines is not null").checkpoint()
    filled = lines.select("doc_id", F.filter("lines", lambda line: line.isNotNull()).alias("lines")).where(F.size("lines") > 0)
    in_a_row = F.zip_with("lines", F.slice("lines", F.lit(2), F.size("lines")), lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b)))
    each = filled.select("doc_id", F.explode(F.array_distinct(F.concat("lines", in_a_row))).alias("line")).where("line is not null")
    holders = each.groupBy("line").agg(F.min("doc_id").alias("holder"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    pairs = each.join(holders, "line").where("doc_id > holder").select("doc_id", "holder").distinct()
    sides = pairs.join(lines.withColumnRenamed("lines", "new"), "doc_id").join(lines.select(F.col("doc_id").alias("holder"), F.col("lines").alias("old")), "holder")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = []
            for old, new in zip(batch.column("old"), batch.column("new")):
                new = new.as_py()
                hits.append([j for _, j in patience(old.as_py(), new) if new[j] is not None])
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "repeated": pa.array(hits, pa.list_(pa.int32()))})

    aligned = sides.select("doc_id", "old", "new").mapInArrow(align, "doc_id long, repeated array<int>")
    return aligned.select("doc_id", F.explode("repeated").alias("line")).groupBy("doc_id").agg(F.sort_array(F.collect_set("line")).alias("repeated"))


def without_repeated_lines(docs: DataFrame, least_chars: int = 30) -> DataFrame:
    """``docs`` with their repeated blocks deleted from ``text``, and with ``lines`` and ``deleted``, counts of lines.

    A block is a stretch of repeated lines, blank ones between them included, of at least ``least_chars`` characters;
    shorter ones stay, as they repeat by chance. The first document with a line keeps it. Null texts stay null with
    no lines, and a document whose every line goes has an empty text. Each row is a document of its own, also where
    ids repeat; rows without an id come last. Columns ``lines`` and ``deleted`` of ``docs`` are replaced.
    """
    names = [c for c in docs.columns if c.lower() not in ("lines", "deleted")]
    row, other, hits_of = (unused_name(docs, name) for name in ("row", "other_row", "repeated"))
    rows = with_row_ids(docs.select(*names), row)
    repeated = repeated_lines(rows.select(F.col(row).alias("doc_id"), "text")).toDF(other, hits_of)
    joined = rows.join(repeated, F.col(row) == F.col(other), "left").drop(row, other)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, total, gone = batch.column("text").to_pylist(), [], []
            for i, (text, hits) in enumerate(zip(texts, batch.column(hits_of).to_pylist())):
                parts = text.split("\n") if text is not None else []
                total.append(len(parts))
                gone.append(0)
                if hits:
                    marked = np.zeros(len(parts) + 1, bool)
                    marked[hits] = True
                    for low, high in zip(hits, hits[1:]):
                        if high - low > 1 and not any(map(str.strip, parts[low + 1 : high])):
                            marked[low:high] = True
                    edges = np.flatnonzero(np.diff(marked, prepend=False))
                    for low, high in zip(edges[::2], edges[1::2]):
                        if sum(map(len, parts[low:high])) < least_chars:
                            marked[low:high] = False
                    texts[i] = "\n".join(line for line, out in zip(parts, marked) if not out)
                    gone[-1] = int(marked.sum())
            columns = [pa.array(texts, pa.string()) if name == "text" else batch.column(name) for name in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(total, pa.int32()), pa.array(gone, pa.int32())], names=[*names, "lines", "deleted"])

    schema = docs.select(*names).withColumns({"lines": F.lit(None).cast("int"), "deleted": F.lit(None).cast("int")}).schema
    return joined.mapInArrow(cut, schema)


def line_dedup_summary(docs: DataFrame) -> DataFrame:
    """Per document: its lines, how many were deleted, and the length and hash of the text that is left."""
    done = without_repeated_lines(docs.select("doc_id", "text"))
    return done.select("doc_id", "lines", "deleted", F.length("text").alias("chars_left"), F.xxhash64("text").alias("text_hash"))
