"""Find passages of benchmark items in training documents, also where some words were exchanged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from junta.llm.joins import small_side
from junta.llm.row_ids import unused_name, with_row_ids
from junta.session import checkpoint_dir

# Word positions that count (1) and that are ignored (0). Whichever three of sixteen words in a row are exchanged, one
# of these masks still fits somewhere.
MASKS = ("1101101", "1010111")
# Hashes of the benchmark's seeds, or of its words, that are sent to every task (about 100 MB); more are joined by a shuffle.
BROADCAST_HASHES = 2_000_000
# Items with fewer words stand in too many texts by chance: they count only where they are the whole text.
LEAST_RUN = 5


def word_hashes(text: Column | str) -> Column:
    """Hashes of a text's words: runs of letters and digits, in lower case."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.coalesce(F.transform(words, lambda w: F.xxhash64(w)), F.array().cast("array<bigint>"))


def seeds(words: Column, masks: Sequence[str]) -> Column:
    """For each word position and each mask that fits from there, the hash of the words that count (``seed``, ``at``)."""
    def of(number: int, mask: str) -> Column:
        last = F.size(words) - len(mask)
        hashed = lambda at: F.struct(F.xxhash64(F.lit(number), *[F.get(words, at + i) for i, bit in enumerate(mask) if bit == "1"]).alias("seed"), at.alias("at"))
        return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), hashed))

    return F.flatten(F.array_compact(F.array(*[of(i, m) for i, m in enumerate(masks)])))


def whole(words: Column, size: int) -> Column:
    """Like ``seeds``, the hashes of all runs of ``size`` words, or of the text alone if that is too few for a run."""
    hashed = lambda at: F.struct(F.xxhash64(F.slice(words, at + 1, size)).alias("seed"), at.alias("at"))
    fits = F.size(words) >= size if size >= LEAST_RUN else F.size(words) == size
    return F.when(fits, F.transform(F.sequence(F.lit(0), F.size(words) - size), hashed)).otherwise(F.array().cast("array<struct<seed:bigint,at:int>>"))


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = 16, similarity: float = 0.8, masks: Sequence[str] = MASKS
) -> DataFrame:
    """Passages that documents share with benchmark items, one row per document, item and alignment.

    ``doc_id``, ``item_id``, ``doc_word`` (the document's word that stands at the item's first word; negative if the
    document begins within the item) and ``similarity``: the best share of equal words in any window of ``window``
    words of the item from its first hit to its last, or in the whole item if it is shorter, at least ``similarity``.

    Items with fewer words than the shortest mask are found where all their words stand in a row, and those with fewer
    than LEAST_RUN where they are a document's only words. Null and empty texts share nothing. ``docs`` needs ``doc_id``
    and ``text``, ``benchmark`` needs ``item_id`` and ``text``; repeated rows of either give the result once.
    """
    checkpoint_dir(docs.sparkSession)
    words = F.col("words")
    items = benchmark.select("item_id", word_hashes("text").alias("words")).distinct().checkpoint()
    short = F.size(words) < min(map(len, masks))
    all_words = F.when(F.size(words) > 0, F.array(F.struct(F.xxhash64(words).alias("seed"), F.lit(0).alias("at"))))
    item_seeds = items.select("item_id", F.explode(F.when(short, all_words).otherwise(seeds(words, masks))).alias("s"))
    known = item_seeds.select("s.seed", "item_id", F.col("s.at").alias("item_at")).checkpoint()
    sizes = sorted(r.n for r in items.where(short).select(F.size(words).alias("n")).distinct().collect() if r.n)
    # As the one element of a list, the words are made once for a text, not again for each use of them.
    texts = docs.select("doc_id", F.explode(F.array(word_hashes("text"))).alias("words"))
    found_by = F.concat(seeds(words, masks), *[whole(words, n) for n in sizes]) if sizes else seeds(words, masks)
    placed = texts.select("doc_id", F.explode(found_by).alias("s")).select("doc_id", "s.*")
    hits = placed.join(small_side(known, BROADCAST_HASHES), "seed").groupBy("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("doc_word"))
    hits = hits.agg(F.min("item_at").alias("first"), F.max("item_at").alias("last")).checkpoint()

    item, shift, width = F.col("item_words"), F.col("doc_word"), min(map(len, masks))
    span = F.least(F.lit(window), F.size(item))
    # All windows that contain a hit lie between these words.
    begin = F.least("first", F.greatest(F.lit(0), F.col("first") + width - span))
    end = F.least(F.size(item), F.col("last") + span)
    equal = lambda at: F.when(F.get(item, at) == F.get(words, at + shift), 1).otherwise(0)

    def slide(state: Column, at: Column) -> Column:
        now = state["now"] + equal(at) - F.when(at - span >= begin, equal(at - span)).otherwise(0)
        return F.struct(now.alias("now"), F.greatest(state["best"], now).alias("best"))

    best = F.aggregate(F.sequence(begin, end - 1), F.struct(F.lit(0).alias("now"), F.lit(0).alias("best")), slide, lambda state: state["best"])
    item_words = items.select("item_id", words.alias("item_words"))
    few = (items.agg(F.sum(F.size(words))).first()[0] or 0) <= BROADCAST_HASHES
    compared = texts.join(small_side(hits), "doc_id").join(F.broadcast(item_words) if few else item_words, "item_id")
    found = compared.select("doc_id", "item_id", "doc_word", (best / span).alias("similarity")).where(F.col("similarity") >= similarity)
    return found.groupBy("doc_id", "item_id", "doc_word").agg(F.max("similarity").alias("similarity"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that share no passage with the benchmark, with their own columns. Each row is judged on its own."""
    row = unused_name(docs, "_row")
    rows = with_row_ids(docs, row)
    found = find_benchmark_passages(rows.select(F.col(row).alias("doc_id"), "text"), benchmark, **options)
    return rows.join(found.select(F.col("doc_id").alias(row)).distinct(), row, "left_anti").select(*docs.columns)
