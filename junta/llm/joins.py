"""Joins by the size of a side, and for keys of which a few may hold a large share of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key is frequent from this share of all rows on, so there are at most as many frequent keys as its inverse.
FREQUENT = 0.001


def small_side(df: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``rows`` rows (of a few numbers each), else as it is."""
    return F.broadcast(df) if df.count() <= rows else df


def look_up(rows: DataFrame, found: DataFrame, keys: Sequence[str], frequent: Column) -> DataFrame:
    """Inner join of ``rows`` with the one row that ``found`` has for their key.

    ``frequent`` marks the rows of ``found`` whose keys have a share of at least FREQUENT of ``rows``. Being few, they
    are sent to every task, so no task gets all rows of such a key; the other keys are joined by a shuffle.
    """
    few = F.broadcast(found.where(frequent))
    others = rows.join(few.select(*keys), list(keys), "left_anti").join(found.where(~frequent), list(keys))
    return rows.join(few, list(keys)).unionByName(others)
