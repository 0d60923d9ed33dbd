"""Record-level jobs over the raw registry records of a data folder.

Each function takes (spark, data_dir) and returns the job's result as a
DataFrame. Jobs that must leave a table behind (the reject tables) write it
under a fresh run folder in the shared work folder and return it read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from junta import contract as C
from junta.functions import columns as fx
from junta.operators import dedup, diff, records
from junta.session import work_dir
from junta.sinks.files import write_parquet
from junta.sources import tables


def parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank raw records split into fields, with lineage and reject reason."""
    return records.parse_records(records.spread(tables.registry_lines(spark, data_dir)))


def _with_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with at least seven fields (invalid keys included)."""
    return parsed_lines(spark, data_dir).filter(F.col("n_fields") >= C.N_FIELDS)


def _accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that pass both rejects."""
    return parsed_lines(spark, data_dir).filter(F.col("reject_reason").isNull())


def latin1_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw record decoded from ISO-8859-1, blank ones included."""
    lines = tables.registry_lines(spark, data_dir)
    return lines.select("line_id", fx.latin1_decode("raw").alias("text"))


def delimited_record_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each non-blank record's field count, first seven fields and malformed mark."""
    p = parsed_lines(spark, data_dir)
    reason = F.when(F.col("n_fields") < C.N_FIELDS, F.lit(C.REJECT_MALFORMED))
    return p.select("line_id", "n_fields", *C.RAW_FIELDS, reason.alias("reject_reason"))


def malformed_records(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reject_reason") == C.REJECT_MALFORMED).select(
        "line_id", "archive", "member", "record_no",
        F.col("record").alias("raw_record"), "reject_reason",
    )


def invalid_key_records(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reject_reason") == C.REJECT_INVALID_KEY).select(
        "line_id", "archive", "member", "record_no",
        F.col("c0").alias("raw_key"), "reject_reason",
    )


def malformed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with fewer than seven fields, written to a reject table and read back."""
    out = work_dir(spark, "malformed_quarantine")
    return write_parquet(malformed_records(parsed_lines(spark, data_dir)), f"{out}/rejects")


def invalid_key_reject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-field records whose key is not 1 to 8 digits, written to a reject table and read back."""
    out = work_dir(spark, "invalid_key_reject")
    return write_parquet(invalid_key_records(parsed_lines(spark, data_dir)), f"{out}/rejects")


def key_zero_pad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted record's key left-padded with zeros to eight digits."""
    return _accepted(spark, data_dir).select("line_id", fx.key_zero_pad("c0").alias("cnpj_basico"))


def name_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each seven-field record's legal name: missing becomes '', outer white space goes, upper case, accents kept."""
    return _with_fields(spark, data_dir).select("line_id", fx.name_normalize("c1").alias("razao_social"))


def locale_number_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each seven-field record's share capital parsed from comma-decimal text; blank or unreadable gives 0."""
    return _with_fields(spark, data_dir).select("line_id", fx.locale_number_parse("c4").alias("capital_social"))


def strict_capital_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted records whose share capital can't be read: a strict load fails on them, the default one loads 0."""
    unreadable = _accepted(spark, data_dir).filter(fx.is_unreadable_number("c4"))
    key = fx.key_zero_pad("c0").alias("cnpj_basico")
    return unreadable.select("line_id", "archive", "member", "record_no", key, F.col("c4").alias("raw_capital"))


# Share capital with a decimal point, which the load takes for a thousands separator.
POINT_DECIMAL = r"\A-?[0-9]+\.[0-9]{1,2}\z"


def misread_capital_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies whose share capital was written with a decimal point: the value and band loaded, and those meant."""
    accepted = _accepted(spark, data_dir).select(*dedup.EXTRACT_ORDER, fx.key_zero_pad("c0").alias("cnpj_basico"), F.col("c4").alias("raw_capital"))
    misread = dedup.keep_first(accepted, columns=dedup.EXTRACT_ORDER + ("raw_capital",)).filter(F.col("raw_capital").rlike(POINT_DECIMAL))
    loaded, written = fx.locale_number_parse("raw_capital"), F.col("raw_capital").cast("double")
    return misread.select(
        "cnpj_basico", "raw_capital", loaded.alias("loaded_capital"), written.alias("written_capital"),
        fx.numeric_banding(loaded).alias("loaded_band"), fx.numeric_banding(written).alias("written_band"),
    )


def extract_record_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the next release changed, record by record: texts that one key has a different number of times in it."""
    old, new = tables.registry_lines(spark, data_dir), tables.next_registry_lines(spark, data_dir)
    return diff.record_diff(records.parse_records(old), records.parse_records(new))


def code_default_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each seven-field record's size code, '00' when blank, any other code as written."""
    return _with_fields(spark, data_dir).select("line_id", fx.code_default_fill("c5").alias("porte_codigo"))


def code_label_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each seven-field record's size code with its size label (unknown codes get the not-informed label)."""
    code = fx.code_default_fill("c5")
    return _with_fields(spark, data_dir).select(
        "line_id", code.alias("porte_codigo"), fx.code_label_lookup(code).alias("porte_descricao")
    )


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each seven-field record's government body, NULL when blank, otherwise untouched."""
    return _with_fields(spark, data_dir).select("line_id", fx.blank_to_null("c6").alias("ente_federativo"))


def numeric_banding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each seven-field record's share capital with its band: a zero band, then inclusive upper edges."""
    capital = fx.locale_number_parse("c4")
    return _with_fields(spark, data_dir).select(
        "line_id", capital.alias("capital_social"), fx.numeric_banding(capital).alias("capital_social_faixa")
    )


def digit_suffix_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each seven-field record's sole-trader flag: the normalised name ends in at least eleven digits."""
    flag = fx.digit_suffix_flag(fx.name_normalize("c1"))
    return _with_fields(spark, data_dir).select("line_id", flag.alias("is_mei"))


def prefix_group_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each seven-field record's nature code with its group label from the first character."""
    code = fx.nz("c2")
    return _with_fields(spark, data_dir).select(
        "line_id", code.alias("natureza_juridica"), fx.prefix_group_lookup(code).alias("natureza_juridica_grupo")
    )


def presence_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each seven-field record's flag for a filled-in government body (a single space counts)."""
    return _with_fields(spark, data_dir).select("line_id", fx.presence_flag("c6").alias("ente_federativo_presente"))


def load_timestamp(spark: SparkSession, data_dir: str, at: str | None = None) -> DataFrame:
    """Every accepted record stamped with one load time; the clock is read once when `at` is None."""
    stamp = fx.load_timestamp(at or records.now_text())
    return _accepted(spark, data_dir).select("line_id", stamp.alias("data_processamento"))


def derive_companies(spark: SparkSession, data_dir: str, load_time: str | None = None) -> DataFrame:
    """Accepted records as the thirteen company columns, duplicates kept, with line_id."""
    return records.derive_companies(parsed_lines(spark, data_dir), load_time, keep=("line_id",))


def dedup_keep_first(spark: SparkSession, data_dir: str, load_time: str | None = None) -> DataFrame:
    """For each padded key, the first derived record in extract order, with its line_id."""
    derived = records.derive_companies(
        parsed_lines(spark, data_dir), load_time, keep=("line_id",) + dedup.EXTRACT_ORDER
    )
    kept = dedup.keep_first(
        derived, columns=dedup.EXTRACT_ORDER + ("line_id", "razao_social", "capital_social", "porte_codigo", "is_mei")
    )
    return kept.select("cnpj_basico", "line_id", "razao_social", "capital_social", "porte_codigo", "is_mei")


def dedup_removed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicates dropped by keep-first, charged to the member holding each later copy."""
    accepted = _accepted(spark, data_dir).select(
        *dedup.EXTRACT_ORDER, "member", fx.key_zero_pad("c0").alias("cnpj_basico")
    )
    kept = dedup.keep_first(accepted, columns=dedup.EXTRACT_ORDER + ("member",))
    counts = dedup.removed_per_member(accepted, kept)
    return counts.filter(F.col("removed") > 0).select("archive", "member", "removed")
