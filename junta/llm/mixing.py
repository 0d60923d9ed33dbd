"""Mix the documents of several sources so that each source supplies a chosen share of the words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from junta.llm.row_ids import unused_name, with_row_ids
from junta.session import checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
# Words in a block, the unit that sources are given. Blocks are only counted, never stored, and a shard's blocks
# follow each other, so a small block costs nothing and keeps rounding small.
BLOCK_WORDS = 16


def word_count(text: Column | str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def apportion(parties: DataFrame, weight: str, seats: str, house: Sequence[str], order: Sequence[str], out: str) -> DataFrame:
    """Give each party whole seats by the Sainte-Laguë method: the seats go to the highest quotients weight / (2k - 1).

    Parties with equal ``house`` columns share the number of seats in ``seats``; equal quotients go by ``order``.
    A party's seats are its weight over a divisor, rounded; two divisors that surely give too few and too many seats
    leave about two quotients a party to rank, whatever the number of seats.
    """
    whole = Window.partitionBy(*house)
    total, n = F.sum(weight).over(whole), F.count(F.lit(1)).over(whole)
    sized = parties.withColumn("_total", total.cast("double")).withColumn("_n", n / 2)
    rounded = lambda places: F.when(F.col("_total") > 0, F.floor(F.col(weight) * F.greatest(places, F.lit(0)) / F.col("_total") + 0.5)).otherwise(0)
    low = F.greatest(rounded(F.col(seats) - F.col("_n")) - 1, F.lit(0)).cast("long")
    high = (rounded(F.col(seats) + F.col("_n")) + 1).cast("long")
    open_seats = sized.withColumn("_low", low).withColumn("_left", F.col(seats) - F.sum("_low").over(whole))
    seat = open_seats.withColumn("_seat", F.explode(F.sequence(F.col("_low") + 1, F.greatest(high, F.col("_low") + 1))))
    ranked = seat.withColumn("_rank", F.row_number().over(whole.orderBy((F.col(weight) / (2 * F.col("_seat") - 1)).desc(), *order, "_seat")))
    won = F.col("_low") + F.count_if((F.col("_rank") <= F.col("_left")) & (F.col(weight) > 0))
    keys = parties.columns
    return ranked.groupBy(*keys, "_low").agg(won.alias(out)).drop("_low")


def source_targets(totals: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Each source's target words. ``totals`` holds one row per ``source`` with its ``source_size``.

    Sources in code-point order, null last, take the weights in turn, repeating. Together they get ``share`` times all
    words. A target stops at ``most`` times its source's size, and what is over goes to the others by weight.
    """
    one = Window.partitionBy(F.lit(0))  # one row a source
    table = F.array(*[F.lit(float(w)) for w in weights])
    weighed = totals.withColumn("_weight", F.element_at(table, (F.row_number().over(one.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights) + 1))
    filled = weighed.withColumn("_cap", F.col("source_size") * float(most)).withColumn("_level", F.col("_cap") / F.col("_weight"))
    up = one.orderBy("_level", F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("_cap").over(up.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("_weight").over(up.rowsBetween(0, Window.unboundedFollowing))
    wanted = F.sum("source_size").over(one) * float(share)
    levelled = filled.withColumn("_offer", (wanted - before) / rest)
    free = F.when(F.col("_offer") < F.col("_level"), F.struct("_level", "_offer"))
    target = F.least(F.col("_cap"), F.coalesce(F.min(free).over(one)["_offer"] * F.col("_weight"), F.col("_cap")))
    return levelled.withColumn("target", target).select("source", "source_size", "target")


def plan_mix(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, block: int = BLOCK_WORDS, seed: int = 7
) -> DataFrame:
    """One row per document with its ``size`` in words, ``source_size``, ``target`` and ``taken``, the words to take.

    Each source gets whole blocks of ``block`` words by Sainte-Laguë from the targets. It is dealt into shards by a hash
    of the document id, as many as the root of its documents, so that no task holds a whole source; its blocks go to
    the shards by the same method. A shard's documents lie in a seeded order on a circle of words. It gives the blocks
    that follow from a seeded start, going round again where it owes more words than it has. ``from_word`` and
    ``to_word`` hold the part that each round takes (as arrays). Equal inputs give equal mixes.

    Null and blank texts have size 0 and give nothing. A null source counts as a source. ``most`` is a whole number.
    """
    checkpoint_dir(docs.sparkSession)
    source = F.col("source")
    sizes = docs.select("doc_id", "source", word_count("text").alias("size")).checkpoint()
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.ceil(F.sqrt(F.count(F.lit(1)))).alias("_shards"))
    targets = source_targets(totals, weights, share, most).withColumn("_house", F.lit(0))
    blocks = targets.withColumn("_seats", F.round(F.sum("target").over(Window.partitionBy("_house")) / block).cast("long"))
    given = apportion(blocks, "target", "_seats", ["_house"], ["source"], "_blocks").select(
        source.alias("_source"), "source_size", "target", "_blocks"
    )
    plan = given.join(totals.select(source.alias("_s"), "_shards"), F.col("_source").eqNullSafe(F.col("_s"))).drop("_s")
    dealt = sizes.join(plan, source.eqNullSafe(F.col("_source"))).drop("_source")
    dealt = dealt.withColumn("_draw", F.xxhash64(F.lit(seed), "doc_id")).withColumn("_shard", F.pmod(F.xxhash64("_draw"), F.col("_shards")))
    shards = dealt.groupBy("source", "_shard").agg(F.sum("size").alias("_length"), F.first("_blocks").alias("_blocks"))
    quotas = apportion(shards, "_length", "_blocks", ["source"], ["_shard"], "_quota").select(
        source.alias("_source"), F.col("_shard").alias("_s"), F.col("_length"), F.least(F.col("_quota") * block, F.col("_length") * int(most)).alias("_owed")
    )
    placed = dealt.join(quotas, source.eqNullSafe(F.col("_source")) & (F.col("_shard") == F.col("_s")))
    along = Window.partitionBy("source", "_shard").orderBy("_draw", "doc_id", "size")
    end = F.sum("size").over(along.rowsBetween(Window.unboundedPreceding, 0))
    placed = placed.withColumn("_at", end - F.col("size")).withColumn(
        "_start", F.when(F.col("_length") > 0, F.pmod(F.xxhash64(F.lit(seed), "source", "_shard"), F.col("_length"))).otherwise(0)
    )
    limit = lambda x: F.greatest(F.lit(0), F.least(F.col("size"), x)).cast("long")
    rounds = F.array(*[
        F.struct(
            limit(F.col("_start") - F.col("_length") * k - F.col("_at")).alias("from_word"),
            limit(F.col("_start") + F.col("_owed") - F.col("_length") * k - F.col("_at")).alias("to_word"),
        )
        for k in range(int(most) + 1)
    ])
    parts = placed.withColumn("parts", F.filter(rounds, lambda r: r["to_word"] > r["from_word"]))
    taken = F.aggregate("parts", F.lit(0).cast("long"), lambda n, r: n + r["to_word"] - r["from_word"])
    return parts.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "parts")


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: a row, with all columns of ``docs``, for each time that a document is taken.

    A document taken whole keeps its text as it is; one taken in part keeps those words, joined by single spaces.
    Each row is a document of its own, also where ids repeat or are missing; such tables are numbered first.
    """
    row, take = unused_name(docs, "_row"), unused_name(docs, "_take")
    rows = with_row_ids(docs, row)
    plan = plan_mix(rows.select(F.col(row).alias("doc_id"), "source", "text"), **options).where("taken > 0")
    takes = plan.select(F.col("doc_id").alias(row), F.col("size"), F.explode("parts").alias("part")).select(row, F.struct("size", "part.*").alias(take))
    begin, end = F.col(f"{take}.from_word"), F.col(f"{take}.to_word")
    words = F.slice(F.regexp_extract_all("text", F.lit(WORD), 0), (begin + 1).cast("int"), (end - begin).cast("int"))
    text = F.when(end - begin == F.col(f"{take}.size"), F.col("text")).otherwise(F.array_join(words, " "))
    return rows.join(takes, row).select(*[text.alias(c) if c == "text" else F.col(c) for c in docs.columns])
