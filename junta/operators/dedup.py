"""Keep-first deduplication and the counts of what it removed.

Keep-first is an aggregation, not a window: for each key the minimum of a
struct led by the order columns is the first record, whole. The minimum is
computed partially on the map side, so a key that holds a third of all records
is reduced to one row per task before the shuffle instead of landing whole in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXTRACT_ORDER = ("archive", "member_index", "record_no")


def keep_first(
    df: DataFrame,
    key: str = "cnpj_basico",
    order: Sequence[str] = EXTRACT_ORDER,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the row first in `order`, with `columns` (default: all but key).

    The order columns must identify a row uniquely for the result to be
    deterministic; ties would be broken by the remaining columns.
    """
    payload = [c for c in (columns if columns is not None else df.columns) if c != key]
    lead = list(order) + [c for c in payload if c not in order]
    first = F.min(F.struct(*[F.col(c) for c in lead])).alias("_first")
    return df.groupBy(key).agg(first).select(key, *[F.col(f"_first.{c}").alias(c) for c in payload])


def removed_per_member(
    accepted: DataFrame,
    kept: DataFrame,
    by: Sequence[str] = ("archive", "member"),
) -> DataFrame:
    """Per (archive, member): accepted records, records kept, and removed = accepted - kept.

    Both sides are pre-aggregated to one row per member before they meet, so the
    join is between two small tables.
    """
    by = list(by)
    accepted_n = accepted.groupBy(*by).agg(F.count(F.lit(1)).alias("accepted"))
    kept_n = kept.groupBy(*by).agg(F.count(F.lit(1)).alias("loaded"))
    j = accepted_n.join(kept_n, by, "left")
    return j.select(
        *by,
        "accepted",
        F.coalesce("loaded", F.lit(0)).alias("loaded"),
        (F.col("accepted") - F.coalesce("loaded", F.lit(0))).alias("removed"),
    )
