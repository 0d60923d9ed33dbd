"""Allow and block lists for URLs, held in Bloom filter cascades that answer exactly for a known corpus.

A Bloom filter of the listed keys also says yes to a few others. A second filter holds those of them that the corpus
really has, a third the listed keys that the second wrongly holds, and so on until none is wrong. The number of the
first filter that says no then tells whether a key of the corpus is listed, with no join and no list at hand.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from junta.llm.words import mix

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Bloom:
    """A Bloom filter of 64-bit keys with a false-positive rate of about ``rate``. ``seed`` picks its hash functions."""

    def __init__(self, keys: np.ndarray, rate: float, seed: int = 0):
        self.seed = mix(np.array([seed + 1], np.uint64))
        self.hashes = max(1, round(-math.log2(rate)))
        self.size = np.uint64(max(64, math.ceil(1.4427 * len(keys) * -math.log2(rate))))
        bits = np.zeros(int(self.size), bool)
        for spot in self.spots(keys):
            bits[spot] = True
        self.bits = np.packbits(bits)

    def spots(self, keys: np.ndarray) -> Iterator[np.ndarray]:
        keys = mix(keys ^ self.seed)
        step = mix(keys) | np.uint64(1)
        for k in range(self.hashes):
            yield mix(keys + np.uint64(k) * step) % self.size

    def holds(self, keys: np.ndarray) -> np.ndarray:
        found = np.ones(len(keys), bool)
        for spot in self.spots(keys):
            found &= (self.bits[spot >> np.uint64(3)] >> (7 - (spot & np.uint64(7))).astype(np.uint8)) & 1 == 1
        return found


class Cascade:
    """Exact membership in ``listed`` for all keys of a universe: those in ``listed`` and those the first filter rejects
    or ``others`` holds. ``others`` are the universe's unlisted keys that ``first``, a filter of ``listed``, accepts."""

    def __init__(self, first: Bloom, listed: np.ndarray, others: np.ndarray):
        self.levels, inside, outside = [first], others, listed
        while len(inside):
            level = Bloom(inside, 0.5, len(self.levels))  # other hashes than before, or two keys might never part
            self.levels.append(level)
            inside, outside = outside[level.holds(outside)], inside

    def holds(self, keys: np.ndarray) -> np.ndarray:
        found, left = np.zeros(len(keys), bool), np.arange(len(keys))
        for number, level in enumerate(self.levels):
            passed = level.holds(keys[left])
            found[left[~passed]] = number % 2 == 1
            left = left[passed]
        found[left] = len(self.levels) % 2 == 1
        return found


def url_parts(url: Column | str) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of a URL; both empty if it is null or has no ``://``."""
    url = F.col(url) if isinstance(url, str) else url
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"^[^?#]*", 0)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit("")), F.coalesce(path, F.lit(""))


def fitting_rules(host: Column, path: Column, path_lengths: Sequence[int], most_labels: int) -> Column:
    """Every rule text that would fit a URL, longest first: a domain it is in, and a beginning of its path.

    No rule's host has more than ``most_labels`` labels, so longer domains are left out.
    """
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.greatest(F.size(labels) - most_labels + 1, F.lit(1)), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in path_lengths])
    pairs = F.flatten(F.transform(domains, lambda d: F.transform(F.filter(starts, lambda s: s.isNotNull()), lambda s: F.struct(
        (-F.length(d) - F.length(s)).alias("order"), (-F.length(d)).alias("host_order"), F.concat(d, s).alias("rule")))))
    return F.array_sort(pairs)["rule"]


def read_rules(lines: Sequence[str]) -> dict[str, bool]:
    """Rules such as ``block example.com/en/`` as rule text and whether it blocks. A later line for a text wins."""
    rules = {}
    for line in lines:
        verdict, rule = line.split(None, 1)
        if verdict not in ("allow", "block") or "/" not in rule:
            raise ValueError(f"not a rule: {line!r}")
        host, slash, path = rule.strip().partition("/")
        rules[host.translate(str.maketrans(UPPER, LOWER)) + slash + path] = verdict == "block"
    return rules


def filter_urls(pages: DataFrame, lines: Sequence[str], url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of each URL; columns of these names are replaced.

    A rule fits its host and all subdomains if the URL's path starts with the rule's. The longest that fits decides, of
    equally long ones that with the longer host. Where none fits, ``rule`` is null and ``verdict`` is ``default``.

    Two passes over the URLs: the first finds the corpus's keys that the first filter of each list wrongly accepts,
    about as many as the list has rules; the second looks up. What is broadcast grows with the lists, and with the
    corpus only as the logarithm of its size. Keys are compared by 64-bit hashes.
    """
    spark, rules = pages.sparkSession, read_rules(lines)
    host, path = url_parts(url)
    lengths = sorted({len(rule) - rule.index("/") for rule in rules})
    most_labels = max((rule.partition("/")[0].count(".") + 1 for rule in rules), default=1)
    parted = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})
    fitting = fitting_rules(F.col("host"), F.col("path"), lengths, most_labels) if rules else F.array().cast("array<string>")
    keys = F.transform(fitting, lambda rule: F.xxhash64(rule))
    hashed = {rule: h for rule, h in spark.createDataFrame([(r,) for r in rules], "rule string").select("rule", F.xxhash64("rule")).collect()}
    lists = [np.array([hashed[r] for r, blocks in rules.items() if blocks == kind], np.int64).view(np.uint64) for kind in (False, True)]
    universe = max(1, pages.count()) * 4 * max(1, len(lengths))
    first = [Bloom(keys_, min(0.5, max(len(keys_), 1) / universe)) for keys_ in lists]

    def wrong(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.unique(batch.column(0).flatten().to_numpy(zero_copy_only=False).view(np.uint64))
            for kind in (0, 1):
                extra = np.setdiff1d(found[first[kind].holds(found)], lists[kind])
                yield pa.RecordBatch.from_pydict({"kind": pa.array([kind] * len(extra), pa.int32()), "key": extra.view(np.int64)})

    extras = parted.select(keys.alias("keys")).mapInArrow(wrong, "kind int, key long").distinct().toArrow()
    kinds, found = extras["kind"].to_numpy(), extras["key"].to_numpy().view(np.uint64)
    shared = spark.sparkContext.broadcast([Cascade(first[k], lists[k], found[kinds == k]) for k in (0, 1)])

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add the place of the first listed key, from 1, negative if it is blocked; 0 if there is none."""
        for batch in batches:
            keys = batch.column("_keys")
            flat = keys.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            allowed, blocked = (cascade.holds(flat) for cascade in shared.value)
            ends = np.concatenate(([0], np.cumsum(np.asarray(keys.value_lengths()))))
            hits = np.append(np.flatnonzero(allowed | blocked), len(flat))
            hit = hits[np.searchsorted(hits, ends[:-1])]
            place = np.where(hit < ends[1:], hit - ends[:-1] + 1, 0)
            place = pa.array(np.where(np.append(blocked, False)[hit], -place, place).astype(np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], place], names=[*batch.schema.names[:-1], "_place"])

    judged = parted.withColumn("_keys", keys).mapInArrow(decide, T.StructType([*parted.schema.fields, T.StructField("_place", T.IntegerType())]))
    verdict = F.when(F.col("_place") == 0, default).when(F.col("_place") < 0, "block").otherwise("allow")
    rule = F.when(F.col("_place") != 0, F.get(fitting, F.abs("_place") - 1))
    return judged.withColumns({"rule": rule, "verdict": verdict}).drop("_place")
