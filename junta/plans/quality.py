"""Quality and profiling jobs over a curated company table in a data folder.

Each function takes (spark, data_dir), reads `loaded_companies` and returns a
small result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from junta import contract as C
from junta.functions import columns as fx
from junta.operators import profile, quality
from junta.session import work_dir
from junta.sinks import files
from junta.sources import tables


def _companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.loaded_companies(spark, data_dir)


def _gate(name: str):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return quality.gate(_companies(spark, data_dir), name)

    run.__name__ = name
    run.__doc__ = f"The {name} gate over loaded_companies: DF[gate, violations]."
    return run


dq01_key_format = _gate("dq01_key_format")
dq02_name_canonical = _gate("dq02_name_canonical")
dq03_nature_format = _gate("dq03_nature_format")
dq04_role_present = _gate("dq04_role_present")
dq05_band_consistent = _gate("dq05_band_consistent")
dq06_size_domain = _gate("dq06_size_domain")
dq07_size_label_consistent = _gate("dq07_size_label_consistent")
dq08_mei_consistent = _gate("dq08_mei_consistent")
dq09_key_unique = _gate("dq09_key_unique")
dq10_name_encoding = _gate("dq10_name_encoding")
dq11_group_consistent = _gate("dq11_group_consistent")
dq12_presence_consistent = _gate("dq12_presence_consistent")
dq13_timestamp_present = _gate("dq13_timestamp_present")


def dq_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """All thirteen gates with the contract name rules."""
    return quality.dq_suite(_companies(spark, data_dir), "contract").orderBy("gate")


def dq_suite_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """All thirteen gates with the strict name rules (empty names flagged)."""
    return quality.dq_suite(_companies(spark, data_dir), "strict").orderBy("gate")


def dq_suite_ascii(spark: SparkSession, data_dir: str) -> DataFrame:
    """All thirteen gates with the ASCII name rules (any Latin-1 letter above ASCII flagged)."""
    return quality.dq_suite(_companies(spark, data_dir), "ascii").orderBy("gate")


def dq_verdict_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """One quality score (the sum of violations) and a pass or fail verdict for the company table."""
    return quality.verdict(dq_suite(spark, data_dir))


def dq_failure_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """The failed gates of the company table as compact JSON {gate: violations}, sorted by gate."""
    return quality.failure_details(dq_suite(spark, data_dir))


def volume_sanity(spark: SparkSession, data_dir: str, lo: int = C.VOLUME_LO, hi: int = C.VOLUME_HI) -> DataFrame:
    """The company table's row count and whether it lies within the configured bounds."""
    return quality.volume_sanity(_companies(spark, data_dir), lo, hi)


def distinct_key_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct non-NULL keys and NULL-key rows of the company table."""
    return quality.distinct_key_count(_companies(spark, data_dir))


def schema_enforce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column-contract report of loaded_companies: one row per rule."""
    return quality.schema_enforce(_companies(spark, data_dir))


def publish_clean(companies: DataFrame, base: str) -> tuple[DataFrame, DataFrame]:
    """Write the rows that pass every rule to `base`/published and all others, with the rules they break, to
    `base`/quarantine; returns both read back. Each distinct row ends in exactly one of them."""
    judged = files.write_parquet(quality.judge_rows(companies), f"{base}/judged")
    fit = F.size("broken_rules") == 0
    quarantine = files.write_parquet(judged.filter(~fit), f"{base}/quarantine")
    published = files.full_refresh(judged.filter(fit).drop("broken_rules"), f"{base}/published", allow_empty=True)
    return published, quarantine


def gated_company_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """The companies that pass every quality rule, published while the others are set aside."""
    return publish_clean(_companies(spark, data_dir), work_dir(spark, "gated_company_publish"))[0]


def load_evaluation(spark: SparkSession, data_dir: str, lo: int = C.VOLUME_LO, hi: int = C.VOLUME_HI) -> DataFrame:
    """One verdict for a finished load: volume, gate score, failed-gate details, status."""
    df = _companies(spark, data_dir)
    suite = quality.dq_suite(df, "contract")
    score = quality.verdict(suite).select(F.col("score").alias("dq_score"))
    details = quality.failure_details(suite).select(F.col("details").alias("dq_details"))
    vol = quality.volume_sanity(df, lo, hi).select(F.col("total").alias("total_rows"), F.col("status").alias("volume_status"))
    one = fx.side_by_side(vol, score, details)
    status = (
        F.when(F.col("volume_status") != C.VOLUME_OK, F.col("volume_status"))
        .when(F.col("dq_score") > 0, F.lit(C.STATUS_DATA_QUALITY))
        .otherwise(F.lit(C.STATUS_OK))
    )
    return one.select(
        "total_rows", "volume_status", "dq_score", (F.col("dq_score") == 0).alias("dq_passed"), "dq_details",
        status.alias("status"),
    )


def size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per size code as stored, NULL its own group."""
    return profile.value_counts(_companies(spark, data_dir), "porte_codigo").orderBy("value")


def band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per capital band label as stored, NULL and wrong labels their own groups."""
    return profile.value_counts(_companies(spark, data_dir), "capital_social_faixa").orderBy("value")


def null_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The percentage of NULL values in each of the thirteen columns."""
    return profile.null_rate(_companies(spark, data_dir), C.COMPANY_COLUMN_NAMES)


def flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """True counts of the sole-trader and government-body flags."""
    return profile.flag_counts(_companies(spark, data_dir))


def row_sample(spark: SparkSession, data_dir: str, n: int = 5, seed: int = 0) -> DataFrame:
    """A repeatable sample of n rows ordered by an MD5 of the seed and key."""
    s = profile.row_sample(_companies(spark, data_dir), n, seed)
    return s.select("cnpj_basico", "razao_social", "capital_social", "porte_codigo", "capital_social_faixa", "is_mei")


def segment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes of the overlapping segments: small capital, sole traders, business-to-business prospects."""
    return profile.segment_shares(_companies(spark, data_dir))


def capital_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies, total and average share capital per size code of the company table."""
    return profile.capital_by_size(_companies(spark, data_dir))


SEGMENTS = ("capital_social_faixa", "natureza_juridica_grupo", "is_mei", "ente_federativo_presente")


def company_segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies and capital for every combination of the segment columns, with all subtotals and the grand total."""
    companies = tables.loaded_companies(spark, data_dir)
    names = F.array_compact(F.array(*[F.when(F.grouping(c) == 0, c) for c in SEGMENTS]))
    cube = companies.cube(*SEGMENTS).agg(
        F.array_join(names, ",").alias("grouped_by"), F.count(F.lit(1)).alias("companies"),
        F.coalesce(F.sum("capital_social"), F.lit(0.0)).alias("capital_total"),
        F.count_if((F.col("capital_social") > 1000) & ~F.col("is_mei")).alias("b2b"),
    )
    return cube.select("grouped_by", *SEGMENTS, "companies", "capital_total", "b2b")
