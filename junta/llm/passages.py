"""Find passages that documents share, wherever they stand in them and also where they differ a little.

Give the word n-grams of a text random numbers. All stretches of the text with the same smallest number form a compact
window: an n-gram, and how far a stretch around it can reach before a smaller number comes. The windows that can hold a
passage of the wanted length are few, and two similar passages most likely have the same smallest number. So documents
that meet in the windows of several such numberings are candidates, and the n-grams themselves decide. What they leave
open is looked up once more, by the windows of several numberings that hold the same passage.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from junta.llm.joins import small_side
from junta.llm.words import STEP, chunks, mix, shingles, split_words
from junta.session import checkpoint_dir

GRAM = 5
FOUND = "doc_id long, start_word int, end_word int, earlier_id long, earlier_start int, similarity double"


def compact_windows(values: np.ndarray, text: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The compact windows of at least ``least`` values: place of the smallest value, first and last place.

    ``text`` numbers the texts that the values belong to; a window stays within one. A value has such a window just if
    it is the smallest of some ``least`` in a row, and the next smaller values on either side then have one too, so the
    Cartesian tree is built over these values only.
    """
    if len(values) < least:
        return (np.zeros(0, np.int64),) * 3
    low, width = values, 1
    while width < least:
        step = min(width, least - width)
        low = np.minimum(low[: len(low) - step], low[step:])
        width += step
    inside = text[: len(low)] == text[least - 1 :]
    # Where each run of equal minima begins; the value itself lies in that window.
    begins = np.flatnonzero(inside & np.concatenate(([True], (low[1:] != low[:-1]) | ~inside[:-1])))
    spot = begins[:, None] + np.arange(least)[None, :]
    place = np.unique(begins + (values[spot] == low[begins][:, None]).argmax(axis=1))
    edge = np.searchsorted(text, np.arange(text[-1] + 2)).tolist()
    first, last = [0] * len(place), [0] * len(place)
    stack: list[int] = []
    height, where, owner = values[place].tolist(), place.tolist(), text[place].tolist()
    for i, value in enumerate(height):
        while stack and (owner[stack[-1]] != owner[i] or height[stack[-1]] > value):
            done = stack.pop()
            last[done] = where[i] - 1 if owner[done] == owner[i] else edge[owner[done] + 1] - 1
        first[i] = where[stack[-1]] + 1 if stack else edge[owner[i]]
        stack.append(i)
    for done in stack:
        last[done] = edge[owner[done] + 1] - 1
    return place, np.array(first, np.int64), np.array(last, np.int64)


def window_rows(docs: DataFrame, least: int, numberings: int) -> DataFrame:
    """All compact windows: ``key`` (numbering and n-gram), ``doc``, and ``place``, which ``unpacked`` reads.

    ``place`` holds the n-gram's place, where the first and the last stretch of ``least`` n-grams in the window begin,
    and the numbering, in one number to keep the rows small.
    """
    seeds = mix(np.arange(1, numberings + 1, dtype=np.uint64))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            ids = batch.column("doc_id").to_numpy()
            grams, text = shingles(split_words(batch.column("text")), GRAM)
            begin = np.searchsorted(text, np.arange(len(ids)))
            for number in range(numberings):
                values = mix(grams + seeds[number])
                at, first, last = compact_windows(values, text, least)
                owner = text[at]
                low, high = np.maximum(first, at - least + 1), np.minimum(at, last - least + 1)
                place = (((at - begin[owner]) * least + at - low) * least + high - low) * numberings + number
                yield pa.RecordBatch.from_pydict({"key": values[at].view(np.int64), "doc": ids[owner], "place": place})

    return docs.select("doc_id", "text").mapInArrow(work, "key long, doc long, place long")


def unpacked(place: np.ndarray, least: int, numberings: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The n-gram's place, the beginnings of the first and last stretch around it, and the numbering."""
    rest, number = np.divmod(place, numberings)
    rest, width = np.divmod(rest, least)
    at, back = np.divmod(rest, least)
    return at, at - back, at - back + width, number


def joint_stretches(
    key: np.ndarray, low: np.ndarray, high: np.ndarray, number: np.ndarray, groups: list[tuple[int, ...]]
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The stretches of one text that windows of all numberings of one of ``groups`` hold: key, first and last beginning.

    Groups of one size, which follow each other, are handled together. The intervals from ``low`` to ``high``, where such
    stretches begin, don't overlap within a numbering. Intervals of several numberings that have a place in common have
    the last of their beginnings in common.
    """
    begins = np.unique(low)
    shape = max(map(max, groups)) + 1, len(begins)
    held, keys, ends = np.zeros(shape, bool), np.zeros(shape, np.uint64), np.zeros(shape, np.int64)
    for n in np.unique(number).tolist():
        mine = np.flatnonzero(number == n)
        mine = mine[np.argsort(low[mine])]
        spot = mine[np.maximum(np.searchsorted(low[mine], begins, side="right") - 1, 0)]
        held[n], keys[n], ends[n] = (low[spot] <= begins) & (begins <= high[spot]), key[spot].view(np.uint64), high[spot]
    for size, some in itertools.groupby(groups, len):
        chosen = np.array(list(some))
        group, at = np.nonzero(held[chosen].all(axis=1))
        joint = np.full(len(at), size, np.uint64)
        for n in chosen[group].T:
            joint = mix(joint * STEP + keys[n, at])
        yield joint.view(np.int64), begins[at], ends[chosen[group].T, at].min(axis=0)


def joint_keys(key: np.ndarray, low: np.ndarray, high: np.ndarray, number: np.ndarray, groups: list[tuple[int, ...]]) -> np.ndarray:
    """The different keys of ``joint_stretches``."""
    return np.unique(np.concatenate([np.zeros(0, np.int64), *(k for k, _, _ in joint_stretches(key, low, high, number, groups))]))


def open_windows(windows: DataFrame, found: DataFrame, least: int, numberings: int) -> DataFrame:
    """The windows whose n-grams are in no found passage of their document and still in several documents."""
    spans = found.groupBy(F.col("doc_id").alias("doc")).agg(F.collect_list("start_word").alias("starts"), F.collect_list("end_word").alias("ends"))
    touched = small_side(spans.select("doc"))
    each = windows.join(touched, "doc", "left_semi").groupBy("doc").agg(F.collect_list("key").alias("keys"), F.collect_list("place").alias("places"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, keys, places, starts, ends in zip(*(batch.column(c) for c in ("doc", "keys", "places", "starts", "ends"))):
                at = unpacked(places.values.to_numpy(), least, numberings)[0]
                # An n-gram is in no passage if as many have ended before it as have begun.
                begun = np.searchsorted(np.sort(starts.values.to_numpy()), at, side="right")
                ended = np.searchsorted(np.sort(ends.values.to_numpy()) - GRAM, at, side="left")
                left = pa.array(begun == ended)
                yield pa.RecordBatch.from_pydict({"key": keys.values.filter(left), "doc": pa.array(np.full(left.true_count, doc.as_py())), "place": places.values.filter(left)})

    untouched = windows.join(touched, "doc", "left_anti").select("key", "doc", "place")
    left = untouched.union(each.join(spans, "doc").mapInArrow(work, "key long, doc long, place long"))
    several = left.groupBy("key").agg(F.min("doc").alias("a"), F.max("doc").alias("b")).where("a < b").select("key")
    return left.join(several, "key")


def stretches(windows: DataFrame, least: int, numberings: int, agreeing: int) -> DataFrame:
    """``key`` and ``doc`` for the stretches that windows of several numberings hold.

    There is a key for each choice of ``agreeing`` numberings and one for all of them. Rows of the latter tell where
    such stretches begin, from ``low`` to ``high``; the others have -1 there.
    """
    every = tuple(range(numberings))
    groups = [g for g in itertools.combinations(every, agreeing) if g != every]
    each = windows.groupBy("doc").agg(F.collect_list("key").alias("keys"), F.collect_list("place").alias("places"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, out = batch.column("doc").to_numpy(), []
            for doc, keys, places in zip(docs, batch.column("keys"), batch.column("places")):
                _, low, high, number = unpacked(places.values.to_numpy(), least, numberings)
                rows = keys.values.to_numpy(), low, high, number
                some = joint_keys(*rows, groups) if groups else np.zeros(0, np.int64)
                out.append((some, np.full(len(some), doc), np.full(len(some), -1), np.full(len(some), -1)))
                out += [(key, np.full(len(key), doc), first, last) for key, first, last in joint_stretches(*rows, [every])]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], names=["key", "doc", "low", "high"])

    return each.where(F.size("keys") >= agreeing).mapInArrow(work, "key long, doc long, low long, high long")


def whole_stretches(joint: DataFrame, docs: DataFrame, least: int) -> DataFrame:
    """``key`` and ``doc`` for each stretch of ``least`` n-grams in the given rows of ``stretches``; the key stands for all of them."""
    spans = joint.groupBy("doc").agg(F.collect_list("low").alias("lows"), F.collect_list("high").alias("highs"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            grams, text = shingles(split_words(batch.column("text")), GRAM)
            cuts = np.searchsorted(text, np.arange(batch.num_rows + 1))
            total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(grams), dtype=np.uint64)))
            out = []
            for a, b, lows, highs in zip(cuts, cuts[1:], batch.column("lows"), batch.column("highs")):
                begin = [np.arange(x, y + 1) for x, y in zip(lows.values.to_numpy(), highs.values.to_numpy())]
                at = a + np.unique(np.concatenate(begin))
                at = at[at + least <= b]
                out.append(np.unique(total[at + least] - total[at]).view(np.int64))
            if out:
                yield pa.RecordBatch.from_pydict({"key": np.concatenate(out), "doc": np.repeat(batch.column("doc").to_numpy(), list(map(len, out)))})

    texts = docs.select(F.col("doc_id").alias("doc"), "text").join(small_side(spans), "doc")
    return texts.mapInArrow(work, "key long, doc long")


def first_holders(rows: DataFrame) -> DataFrame:
    """``key`` and ``holder``, the smallest document, of the keys that several rows have."""
    return rows.groupBy("key").agg(F.min("doc").alias("holder"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")


def common_passages(new: np.ndarray, old: np.ndarray, least: int, similarity: float) -> Iterator[tuple[int, int, int, float]]:
    """Stretches of ``new`` n-grams that ``old`` has too: first, last, first in ``old``, and similarity as sets.

    An n-gram that ``old`` has counts for a stretch and another against it, so that the best
    stretch ends where the share of common ones falls too low; then the parts beside it are searched. A stretch that
    is too different as a whole is searched again with others counting more, down to stretches without any.
    """
    order = np.argsort(old, kind="stable")
    ranked = old[order]
    spot = np.minimum(np.searchsorted(ranked, new), len(old) - 1)
    hit = ranked[spot] == new
    shift = order[spot] - np.arange(len(new))
    # Of two sets of equal size and similarity s, 2s / (1 + s) of each is common.
    todo = [(0, len(new), 2 * similarity / (1 - similarity))]
    while todo:
        a, b, against = todo.pop()
        if b - a < least:
            continue
        total = np.concatenate(([0.0], np.cumsum(np.where(hit[a:b], 1.0, -against))))
        rise = total - np.minimum.accumulate(total)
        end = int(rise.argmax())
        start = int(total[: end + 1].argmin())
        if rise[end] < least / 10:
            continue
        s, e = a + start, a + end
        todo += [(a, s, against), (e, b, against)]
        if e - s < least:
            continue
        shifts, count = np.unique(shift[s:e][hit[s:e]], return_counts=True)
        moved = int(shifts[count.argmax()])
        low, high = max(0, s + moved), min(len(old), e + moved)
        x, y = np.unique(new[s:e]), np.unique(old[low:high])
        both = len(np.intersect1d(x, y, assume_unique=True))
        share = both / (len(x) + len(y) - both)
        if share >= similarity:
            yield s, e - 1, low, share
        elif against < least:
            todo.append((s, e, against * 4))


def compared(pairs: DataFrame, docs: DataFrame, least: int, similarity: float) -> DataFrame:
    """The similar passages of the given pairs of documents, ``doc`` and ``holder``."""
    ids = pairs.select(F.col("doc").alias("_id")).union(pairs.select("holder")).distinct()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            grams, text = shingles(split_words(batch.column("text")), GRAM)
            cuts = np.searchsorted(text, np.arange(batch.num_rows + 1))
            short = (grams >> np.uint64(32)).astype(np.uint32)  # enough to compare two texts
            yield pa.RecordBatch.from_pydict({"id": batch.column("doc_id"), "grams": pa.array([short[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())})

    texts = docs.select("doc_id", "text").join(small_side(ids), F.col("doc_id") == F.col("_id"), "left_semi").mapInArrow(pack, "id long, grams binary").checkpoint()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, holder, x, y in zip(*(batch.column(c) for c in ("doc", "holder", "x", "y"))):
                new, old = np.frombuffer(x.as_buffer(), np.uint32), np.frombuffer(y.as_buffer(), np.uint32)
                for s, e, at, share in common_passages(new, old, least, similarity):
                    out.append((doc.as_py(), s, e + GRAM, holder.as_py(), at, share))
            columns = zip(*out) if out else [[]] * 6
            kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc_id", "start_word", "end_word", "earlier_id", "earlier_start", "similarity"])

    new = texts.select(F.col("id").alias("doc"), F.col("grams").alias("x"))
    old = texts.select(F.col("id").alias("holder"), F.col("grams").alias("y"))
    return pairs.join(new, "doc").join(old, "holder").select("doc", "holder", "x", "y").mapInArrow(compare, FOUND)


def shared_passages(docs: DataFrame, words: int = 50, similarity: float = 0.8, numberings: int = 6, agreeing: int = 3) -> DataFrame:
    """Passages of at least ``words`` words that a document shares with an earlier one, a row for each.

    ``start_word`` and ``end_word`` (exclusive) tell where it stands in the document, ``earlier_start`` where in
    ``earlier_id``; ``similarity`` is that of the two passages' sets of five-word n-grams, at least the one asked for.
    Words are cut at white space and compare without regard to the case of A-Z. Null, empty and shorter texts share
    nothing, nor do rows without an id, which the result couldn't name.

    Documents meet through ``numberings`` random numberings of the n-grams. Each window of a document is compared with
    the smallest document id that has a window with the same smallest n-gram, not with all, so a passage in many
    documents costs one comparison for each. Where at least ``agreeing`` windows meet, by n-grams that aren't
    all from one short phrase, the texts are compared. The first holder may be an earlier, too different variant.
    So stretches in which nothing was found are looked up again by the windows of more numberings together, which
    a variant seldom shares all, and compared with the first holder of these. Where windows of all numberings still meet,
    the first holder of each stretch of the least length, word for word, is compared too, so that a copy is found behind any
    number of variants. By chance, about one in fifty passages of the least length and similarity is missed, more of them behind
    several variants.
    """
    checkpoint_dir(docs.sparkSession)
    least = max(1, words - GRAM + 1)
    docs = docs.where("doc_id is not null")
    rows = window_rows(docs, least, numberings)
    repeated = rows.join(first_holders(rows), "key").checkpoint()
    at = F.floor(F.col("place") / (least * least * numberings))
    shared = repeated.where("doc > holder").groupBy("doc", "holder").agg(F.count(F.lit(1)).alias("n"), (F.max(at) - F.min(at)).alias("spread"))
    pairs = shared.where((F.col("n") >= agreeing) & (F.col("spread") >= least // 4)).select("doc", "holder").checkpoint()
    found = compared(pairs, docs, least, similarity).checkpoint()

    joint = stretches(open_windows(repeated, found, least, numberings), least, numberings, min(agreeing + 1, numberings)).checkpoint()
    held = joint.join(first_holders(joint), "key")
    others = held.where("doc > holder").select("doc", "holder").distinct().join(pairs, ["doc", "holder"], "left_anti").checkpoint()

    whole = whole_stretches(held.where("low >= 0"), docs, least).checkpoint()
    copies = whole.join(first_holders(whole), "key").where("doc > holder").select("doc", "holder").distinct()
    copies = copies.join(pairs.union(others), ["doc", "holder"], "left_anti")
    return found.union(compared(others.union(copies).checkpoint(), docs, least, similarity))
