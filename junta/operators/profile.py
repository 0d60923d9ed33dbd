"""Profiles of company tables and raw extracts: histograms, rates, samples, segments.

Every profile is one aggregate over a single scan (partial aggregation on the
map side), reshaped to long form afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from junta import contract as C
from junta.functions import columns as fx


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """DF[value, n]: rows per distinct value as stored, NULL its own group."""
    return df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def pct(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded half up to 2 decimals; 0 when whole is 0.

    Computed in decimal so that ties round up exactly, then returned as double.
    """
    ratio = F.try_divide(part.cast("decimal(20,0)") * F.lit(100), whole.cast("decimal(20,0)"))
    return F.coalesce(F.round(ratio, 2).cast("double"), F.lit(0.0))


def null_rate(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """DF[column, null_pct] for each column; '' is not NULL."""
    cols = list(columns or df.columns)
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    entries = F.array(*[F.struct(F.lit(c).alias("column"), pct(F.col(f"n{i}"), F.col("_rows")).alias("null_pct")) for i, c in enumerate(cols)])
    return wide.select(F.inline(entries))


def flag_counts(df: DataFrame, flags: Sequence[str] = ("is_mei", "ente_federativo_presente")) -> DataFrame:
    """DF[column, n_true]: rows where each boolean flag is true."""
    wide = df.agg(*[F.count_if(F.col(c)).cast("bigint").alias(c) for c in flags])
    return wide.unpivot([], list(flags), "column", "n_true")


def row_sample(df: DataFrame, n: int = 5, seed: int = 0, key: str = "cnpj_basico") -> DataFrame:
    """A repeatable top-n by md5(seed text + key), then key; NULL keys hash as ''.

    A top-n keeps n rows per task before one small merge, so it scales with the table.
    """
    h = F.md5(F.concat(F.lit(str(seed)), F.coalesce(F.col(key), F.lit(""))))
    return df.orderBy(h, F.col(key)).limit(n)


def default_segments() -> dict[str, Column]:
    """Small capital, sole traders, and business-to-business prospects."""
    return {
        "capital_ate_1k": F.col("capital_social") <= 1000,
        "mei": F.col("is_mei"),
        "b2b": (F.col("capital_social") > 1000) & ~F.col("is_mei"),
    }


def segment_shares(df: DataFrame, segments: dict[str, Column] | None = None) -> DataFrame:
    """DF[segment, n, pct] for overlapping segments; a NULL predicate falls in none."""
    segs = segments or default_segments()
    names = list(segs)
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(segs[s]).cast("bigint").alias(f"s{i}") for i, s in enumerate(names)])
    entries = F.array(*[
        F.struct(F.lit(s).alias("segment"), F.col(f"s{i}").alias("n"), pct(F.col(f"s{i}"), F.col("_rows")).alias("pct"))
        for i, s in enumerate(names)
    ])
    return wide.select(F.inline(entries))


def source_signals() -> dict[str, Column]:
    """Signal name -> per-record indicator over parsed records (see parse_records)."""
    seven = F.col("n_fields") >= C.N_FIELDS
    c1 = F.col("c1")
    any_semicolon = F.exists(F.slice(F.col("_fields"), 1, C.N_FIELDS), lambda f: F.contains(f, F.lit(";")))
    return {
        "rows": F.lit(True),
        "malformed": ~seven,
        "embedded_semicolon": seven & any_semicolon,
        "non_ascii": seven & F.col("record").rlike(r"[^\x{0000}-\x{007F}]"),
        "blank_size_code": seven & (F.col("c5") == ""),
        "comma_decimal": seven & F.contains(F.col("c4"), F.lit(",")),
        "zero_capital": seven & (fx.locale_number_parse("c4") == 0),
        "untrimmed_name": seven & (c1 != F.btrim(c1, F.lit(C.WS))),
        "lower_case_name": seven & (c1 != F.upper(c1)),
        "empty_name": seven & (c1 == ""),
    }


def source_profile(parsed_with_fields: DataFrame) -> DataFrame:
    """DF[archive, signal, n] per archive, n possibly 0, from one grouped aggregate."""
    sig = source_signals()
    names = list(sig)
    wide = parsed_with_fields.groupBy("archive").agg(*[F.count_if(sig[s]).cast("bigint").alias(s) for s in names])
    return wide.unpivot(["archive"], names, "signal", "n")


def capital_by_size(df: DataFrame) -> DataFrame:
    """DF[porte_codigo, companies, capital_total, capital_avg]: share capital per size code (NULL its own group)."""
    return df.groupBy("porte_codigo").agg(
        F.count(F.lit(1)).cast("bigint").alias("companies"),
        F.sum("capital_social").alias("capital_total"),
        F.avg("capital_social").alias("capital_avg"),
    )


def reject_rates(tagged: DataFrame) -> DataFrame:
    """DF[archive, records, rejected, malformed_pct, invalid_key_pct] over tagged records, per archive."""
    per = tagged.groupBy("archive").agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.count_if(F.col("reject_reason").isNotNull()).cast("bigint").alias("rejected"),
        F.count_if(F.col("reject_reason") == C.REJECT_MALFORMED).alias("_malformed"),
        F.count_if(F.col("reject_reason") == C.REJECT_INVALID_KEY).alias("_invalid"),
    )
    return per.select(
        "archive", "records", "rejected",
        pct(F.col("_malformed"), F.col("records")).alias("malformed_pct"),
        pct(F.col("_invalid"), F.col("records")).alias("invalid_key_pct"),
    )
