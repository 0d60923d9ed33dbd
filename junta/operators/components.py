"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from junta.session import checkpoint_dir


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable from it, for all nodes of ``edges`` (``a``, ``b``).

    Alternates two steps that hang a node's neighbours under its smallest one, the larger neighbours and then the
    smaller (large-star and small-star), until all nodes hang directly under their component's smallest. Each step is
    one grouping and one join by node; the work on a node with many neighbours is split as a skewed join.
    """
    checkpoint_dir(edges.sparkSession)
    pairs = lambda a, b: F.struct(a.alias("a"), b.alias("b"))
    a, b, low = F.col("a"), F.col("b"), F.col("low")

    def hung(links: DataFrame) -> DataFrame:
        """Each (a, b) with ``low``, the smallest of a and its neighbours."""
        lowest = links.groupBy(a.alias("_a")).agg(F.min("b").alias("low"))
        return links.join(lowest, a == F.col("_a")).select("a", "b", F.least(a, low).alias("low"))

    now = edges.where("a <> b").select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct().checkpoint()
    state = None
    while True:
        mark = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == state:
            return now.select(a.alias("node"), b.alias("component")).union(now.select(b, b)).distinct()
        state = mark
        both = now.union(now.select(b, a))
        large = hung(both).where(b > a).select(b.alias("a"), low.alias("b")).where("a <> b").distinct()
        small = hung(large).select(F.explode(F.array(pairs(a, low), pairs(b, low))).alias("e")).select("e.*")
        now = small.where("a <> b").distinct().checkpoint()
