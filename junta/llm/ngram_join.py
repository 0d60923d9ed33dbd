"""Join documents whose sets of word n-grams are similar, and group them by these links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from junta.llm.joins import small_side
from junta.llm.words import chunks, mix, shingles, split_words
from junta.operators.components import components
from junta.session import checkpoint_dir

# Hashes counted in one group, and 64-bit words of a set's short parity sketch and, at least, of its long one.
GROUP_HASHES, SKETCH, LONG_SKETCH = 2_000_000, 4, 16
# An n-gram is common if a chunk of texts has it in this share of its texts, in a tenth of all chunks. There are at
# most as many as ten times the n-grams of fifty texts, however many texts there are.
COMMON_SHARE, COMMON_CHUNKS = 0.02, 0.1


def gram_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-gram hashes of each text, ascending, in a row, and where each text's begin."""
    grams, text = shingles(split_words(texts), width)
    order = np.lexsort((grams, text))
    grams, text = grams[order], text[order]
    fresh = np.ones(len(grams), bool)
    fresh[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
    return grams[fresh], np.searchsorted(text[fresh], np.arange(len(texts) + 1))


def parities(grams: np.ndarray, n: np.ndarray, size: np.ndarray) -> pa.Array:
    """A sketch of each set: ``size`` 64-bit words whose bits are the parities of the n-grams that fall to them.

    Two sketches of one size differ in no more bits than the sets have different n-grams.
    """
    ends = np.cumsum(size)
    spot = np.repeat(64 * (ends - size), n) + (mix(grams + np.uint64(1)) % np.repeat(64 * size, n).astype(np.uint64)).astype(np.int64)
    odd = np.bincount(spot, minlength=64 * int(size.sum())) % 2
    return pa.ListArray.from_arrays(np.concatenate(([0], ends)).astype(np.int32), np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64))


def different_bits(x: Column, y: Column) -> Column:
    """In how many bits two long sketches differ, 0 where one is over twice as long. The longer one's halves are laid on each other."""
    size = F.least(F.size(x), F.size(y))
    folded = lambda s: F.when(F.size(s) > size, F.zip_with(F.slice(s, F.lit(1), size), F.slice(s, size + 1, size), lambda a, b: a.bitwiseXOR(b))).otherwise(s)
    bits = F.aggregate(F.zip_with(folded(x), folded(y), lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda total, n: total + n)
    return F.when(F.greatest(F.size(x), F.size(y)) <= 2 * size, bits).otherwise(0)


def set_keys(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``n`` (distinct n-grams), ``key`` (equal for equal sets), ``sketch`` and ``long_sketch`` of each text.

    The long sketch has more bits than the set has n-grams, so that most of the differences show in it. ``often`` holds,
    once for a chunk of texts, the n-grams that many of them have.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            grams, first = gram_sets(batch.column("text"), width)
            n = np.diff(first)
            total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(grams))))
            long = np.maximum(LONG_SKETCH, 1 << np.ceil(np.log2(np.maximum(n, 1) / 32)).astype(np.int64).clip(0))
            found, seen = np.unique(grams, return_counts=True)
            often = found[seen >= max(8, COMMON_SHARE * len(n))].view(np.int64)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n": n, "key": (total[first[1:]] - total[first[:-1]]).view(np.int64),
                "sketch": parities(grams, n, np.full(len(n), SKETCH)), "long_sketch": parities(grams, n, long),
                "often": pa.array([often.tolist()] + [None] * (len(n) - 1), pa.list_(pa.int64())),
            })

    return docs.select("doc_id", "text").mapInArrow(work, "doc_id long, n long, key long, sketch array<long>, long_sketch array<long>, often array<long>")


def planes(numbers: np.ndarray) -> bytes:
    """64-bit numbers with their bytes of equal weight together; those that hardly change compress away."""
    return numbers.view(np.uint8).reshape(-1, 8).T.tobytes()


def from_planes(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel()


def repeated_grams(docs: DataFrame, width: int, total: int, common: np.ndarray) -> DataFrame:
    """``doc``, ``gram`` and ``seen``, the number of texts with the n-gram, for all n-grams that several texts have.

    N-grams travel packed, by ranges of their hashes, and a range is counted in one task. The ``common`` ones (sorted),
    of which one range could have any number, aren't counted but spread over all tasks; they rank behind all others.
    48 bits of a hash tell n-grams apart here; the few that fall together cost a comparison and change no result.
    """
    groups = max(8, -(-total // GROUP_HASHES))
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, turn = [], 0, 0

        def packed() -> Iterator[pa.RecordBatch]:
            grams, ids = (np.concatenate(x) for x in zip(*held))
            usual = np.isin(grams, shared.value)
            part = ((grams >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int64)
            part[usual] = -1 - (ids[usual] + turn) % groups
            order = np.lexsort((grams, part))
            part, grams, ids = part[order], (grams[order] >> np.uint64(16)).view(np.int64), ids[order]
            cuts = np.flatnonzero(np.diff(part, prepend=np.iinfo(np.int64).min, append=np.iinfo(np.int64).max))
            yield pa.RecordBatch.from_pydict({
                "part": part[cuts[:-1]], "grams": pa.array([planes(grams[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary()),
                "docs": pa.array([planes(ids[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary()),
            })

        for batch in chunks(batches):
            grams, first = gram_sets(batch.column("text"), width)
            held.append((grams, np.repeat(batch.column("doc_id").to_numpy(), np.diff(first))))
            size += len(grams)
            if size >= GROUP_HASHES:
                yield from packed()
                held, size, turn = [], 0, turn + 1
        if size:
            yield from packed()

    def count(part: tuple, group: pa.Table) -> pa.Table:
        grams, ids = (np.concatenate([from_planes(x) for x in group[c].to_pylist()]) for c in ("grams", "docs"))
        if part[0].as_py() < 0:
            return pa.table({"doc": ids, "gram": grams, "seen": pa.array(np.full(len(ids), np.iinfo(np.int32).max, np.int32))})
        order = np.argsort(grams, kind="stable")
        grams, ids = grams[order], ids[order]
        begin = np.flatnonzero(np.diff(grams, prepend=-1))
        seen = np.repeat(np.diff(np.append(begin, len(grams))), np.diff(np.append(begin, len(grams))))
        return pa.table({"doc": ids[seen > 1], "gram": grams[seen > 1], "seen": seen[seen > 1].astype(np.int32)})

    return docs.select("doc_id", "text").mapInArrow(pack, "part long, grams binary, docs binary").groupBy("part").applyInArrow(count, "doc long, gram long, seen int")


def prefixes(repeated: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """The n-grams by which a document can meet similar ones: ``gram``, ``doc``, ``n``, ``sketch``, and its place, ``at``.

    With n-grams in one order for all, rarest first, two sets of the wanted similarity share one of their first
    n - ceil(percent * n / 100) + 1. Those in no other text come first and meet nobody; only the others are given.
    """
    shares = repeated.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("seen", "gram"))).alias("grams"))
    sized = shares.join(sizes.select(F.col("doc_id").alias("doc"), "n", "sketch"), "doc")
    alone = F.col("n") - F.size("grams")
    first = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    meeting = sized.withColumn("alone", alone).where(first > F.col("alone"))
    placed = meeting.select("doc", "n", "sketch", "alone", F.posexplode(F.slice("grams", F.lit(1), (first - F.col("alone")).cast("int"))).alias("at", "g"))
    return placed.select("g.gram", "doc", "n", "sketch", (F.col("at") + F.col("alone")).alias("at"))


def verified(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the distinct pairs ``a``, ``b`` of documents whose n-gram sets are similar enough."""
    ids = pairs.select(F.col("a").alias("_id")).union(pairs.select("b")).distinct()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            grams, first = gram_sets(batch.column("text"), width)
            yield pa.RecordBatch.from_pydict({"doc": batch.column("doc_id"), "grams": pa.array([grams[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary())})

    sets = docs.select("doc_id", "text").join(small_side(ids), F.col("doc_id") == F.col("_id"), "left_semi").mapInArrow(pack, "doc long, grams binary").checkpoint()

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("x"), batch.column("y")):
                x, y = np.frombuffer(left.as_buffer(), np.uint64), np.frombuffer(right.as_buffer(), np.uint64)
                need = -(-percent * (len(x) + len(y)) // (100 + percent))
                keep.append(len(np.intersect1d(x, y, assume_unique=True)) >= need)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    with_sets = pairs.join(sets.select(F.col("doc").alias("a"), F.col("grams").alias("x")), "a").join(sets.select(F.col("doc").alias("b"), F.col("grams").alias("y")), "b")
    return with_sets.select("a", "b", "x", "y").mapInArrow(check, "a long, b long").checkpoint()


def numbered(docs: DataFrame) -> DataFrame | None:
    """If ids repeat or are null: each different ``doc_id`` and ``text`` with a number of its own, ``node``, and ``rows``."""
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return None
    checkpoint_dir(docs.sparkSession)
    return docs.groupBy("doc_id", "text").agg(F.count(F.lit(1)).alias("rows")).withColumn("node", F.monotonically_increasing_id()).checkpoint()


def node_groups(nodes: DataFrame, width: int, percent: int) -> DataFrame:
    """``nodes`` without their texts, with ``n_shingles``, ``group`` and the group's ``first`` node: smallest id, null last."""
    found = groups_of_unique(nodes.select(F.col("node").alias("doc_id"), "text"), width, percent)
    found = found.select(F.col("doc_id").alias("node"), "n_shingles", F.col("component_id").alias("group"))
    placed = nodes.select("node", "doc_id", "rows", F.xxhash64("text").alias("text_hash")).join(found, "node")
    first = placed.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "node")).alias("first"))
    return placed.join(first, "group")


def similar_groups(docs: DataFrame, width: int = 4, percent: int = 85) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    Rows that share an id are compared each by its own text. A row without an id is compared too; ``component_id`` is
    null only where no row of the group has an id.
    """
    nodes = numbered(docs)
    if nodes is None:
        return groups_of_unique(docs, width, percent)
    each = node_groups(nodes, width, percent).withColumn("_row", F.explode(F.sequence(F.lit(1), F.col("rows"))))
    return each.select("doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"))


def groups_of_unique(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``similar_groups`` of documents that each have an id of their own.

    Two documents link if the distinct word n-grams they share are at least ``percent`` per cent of all that either
    has. Words are cut at white space and compare without regard to the case of A-Z. A text with fewer than ``width``
    words is one n-gram; null and blank texts have none and link with nothing.

    Equal sets are one document from the start. Of the rest, those sharing a prefix n-gram are compared in two steps,
    so that a large group of near copies doesn't give all its pairs: first each with the n-gram's most typical document,
    then, where the found groups still leave several in one n-gram, all pairs across groups. Pairs must pass filters by
    length, by the n-gram's places and by the whole sets' sketches before they are verified, once.
    """
    checkpoint_dir(docs.sparkSession)
    keys = set_keys(docs, width).checkpoint()
    classes = keys.where("n > 0").groupBy("n", "key").agg(F.min("doc_id").alias("class"), F.count(F.lit(1)).alias("copies"))
    member = keys.join(classes.where("copies > 1").drop("copies"), ["n", "key"], "left").select("doc_id", "n", F.coalesce("class", "doc_id").alias("class"), "sketch", "long_sketch").checkpoint()
    copies = member.where("doc_id <> class").select(F.col("doc_id").alias("_copy"))
    texts = docs.select("doc_id", "text").join(small_side(copies), F.col("doc_id") == F.col("_copy"), "left_anti")
    total, parts = member.agg(F.sum("n")).first()[0] or 0, keys.where("often is not null").count()
    common = keys.select(F.explode("often").alias("gram")).groupBy("gram").count().where(F.col("count") >= COMMON_CHUNKS * parts)
    common = np.sort(common.select("gram").toArrow()["gram"].to_numpy().view(np.uint64))
    grams = prefixes(repeated_grams(texts, width, total, common), member, percent).checkpoint()

    def near(x: str, y: str):
        """Whether two documents that share an n-gram can be similar, by their sizes and its places."""
        n, m, i, j = F.col(f"{x}.n"), F.col(f"{y}.n"), F.col(f"{x}.at"), F.col(f"{y}.at")
        common = F.least(i, j) + 1 + F.least(n - i - 1, m - j - 1)
        apart = sum(F.bit_count(F.get(f"{x}.sketch", F.lit(k)).bitwiseXOR(F.get(f"{y}.sketch", F.lit(k)))) for k in range(SKETCH))
        return (
            (100 * F.least(n, m) >= percent * F.greatest(n, m))
            & ((100 + percent) * common >= percent * (n + m))
            & ((100 + percent) * apart <= (100 - percent) * (n + m))
        )

    def distinct_pairs(joined: DataFrame) -> DataFrame:
        x, y = F.col("x.doc"), F.col("y.doc")
        return joined.select(F.least(x, y).alias("a"), F.greatest(x, y).alias("b")).distinct().checkpoint()

    typical = grams.groupBy("gram").agg(F.min(F.struct("at", "doc", "n", "sketch")).alias("t"), F.count(F.lit(1)).alias("docs")).where("docs > 1").select("gram", "t.*")
    first = distinct_pairs(grams.alias("x").join(typical.alias("y"), "gram").where((F.col("x.doc") != F.col("y.doc")) & near("x", "y")))
    links = verified(first, texts, width, percent)

    found = components(links).select(F.col("node").alias("doc"), "component")
    grouped = grams.join(small_side(found), "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    sizes = grouped.groupBy("gram", "component").agg(F.count(F.lit(1)).alias("docs"))
    mixed = sizes.groupBy("gram").agg(F.max(F.struct("docs", "component"))["component"].alias("largest"), F.count(F.lit(1)).alias("groups")).where("groups > 1").drop("groups")
    long_sketches = member.select(F.col("doc_id").alias("doc"), "long_sketch")
    open_grams = grouped.join(mixed, "gram").join(long_sketches, "doc").checkpoint()
    across = open_grams.where("component <> largest").alias("x").join(open_grams.alias("y"), "gram")
    few_differ = (100 + percent) * different_bits(F.col("x.long_sketch"), F.col("y.long_sketch")) <= (100 - percent) * (F.col("x.n") + F.col("y.n"))
    across = across.where((F.col("x.component") != F.col("y.component")) & near("x", "y") & few_differ)
    rest = distinct_pairs(across).join(first, ["a", "b"], "left_anti")
    final = components(links.union(verified(rest, texts, width, percent)))

    named = member.join(final, F.col("class") == F.col("node"), "left")
    return named.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "class").alias("component_id"))


def one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents without those that are similar to one with a smaller id, directly or through others.

    Of rows with the same id and text one stays, and of similar rows that share an id too.
    """
    nodes = numbered(docs)
    if nodes is None:
        extra = groups_of_unique(docs, width, percent).where("doc_id <> component_id").select(F.col("doc_id").alias("_extra"))
        return docs.join(small_side(extra), F.col("doc_id") == F.col("_extra"), "left_anti")
    kept = node_groups(nodes, width, percent).where("node = first.node").select(F.col("doc_id").alias("_kept"), F.col("text_hash").alias("_hash"))
    return docs.dropDuplicates(["doc_id", "text"]).join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")) & (F.xxhash64("text") == F.col("_hash")), "left_semi")
