"""Raw record handling: decode, split into fields, classify, derive the company columns.

All of it is one narrow projection over the raw records: no shuffle, no Python.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from junta import contract as C
from junta.functions import columns as fx


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Deal an input into so many partitions before it is parsed; by default it stays as the scan splits it.

    Worth its shuffle for an extract that arrives in a few large files that can't be split.
    """
    return df.repartition(partitions) if partitions else df


def now_text() -> str:
    """The clock read once, in UTC, as zone-less 'YYYY-MM-DD HH:MM:SS' text for load_timestamp.

    UTC keeps the load time the same whatever the machine's or the session's zone.
    """
    return datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")


def parse_records(lines: DataFrame, raw: str = "raw", keep_fields: bool = False) -> DataFrame:
    """Split each non-blank raw record (ISO-8859-1 bytes) into its seven positional fields.

    Keeps every input column except `raw`; see parse_text for the columns added.
    """
    others = [c for c in lines.columns if c != raw]
    decoded = lines.filter(F.length(raw) > 0).select(*others, fx.latin1_decode(raw).alias("record"))
    return parse_text(decoded, "record", keep_fields)


def parse_text(records: DataFrame, text: str = "record", keep_fields: bool = False) -> DataFrame:
    """Split each non-blank decoded record into its seven positional fields.

    Keeps every input column and adds `n_fields`, `c0`..`c6` (NULL beyond
    n_fields; fields after the seventh are ignored) and `reject_reason`:
    'malformed' below seven fields, 'invalid_key' when the key is not 1 to 8
    ASCII digits, else NULL. Blank records ('') give no row. With
    `keep_fields`, the array of all fields stays as `_fields`.
    """
    cols = records.columns
    nonblank = records.filter(F.length(text) > 0)
    split = nonblank.select(*cols, fx.split_fields(text).alias("_fields"))
    fields = [F.get(F.col("_fields"), i).alias(name) for i, name in enumerate(C.RAW_FIELDS)]
    extra = ["_fields"] if keep_fields else []
    parsed = split.select(*cols, F.size("_fields").alias("n_fields"), *fields, *extra)
    return parsed.withColumn("reject_reason", reject_reason(F.col("n_fields"), F.col("c0")))


def reject_reason(n_fields: Column, c0: Column) -> Column:
    return (
        F.when(n_fields < C.N_FIELDS, F.lit(C.REJECT_MALFORMED))
        .when(~fx.is_valid_key(c0), F.lit(C.REJECT_INVALID_KEY))
    )


# Intermediate values used by more than one company column, computed once.
_NAME, _CAPITAL, _SIZE, _NATURE = "_name", "_capital", "_size", "_nature"


def shared_values(on_error: str = "zero") -> list[Column]:
    """The normalised name, parsed capital, filled size code and nature code, from c1, c4, c5 and c2."""
    return [
        fx.name_normalize("c1").alias(_NAME),
        fx.locale_number_parse("c4", on_error).alias(_CAPITAL),
        fx.code_default_fill("c5").alias(_SIZE),
        fx.nz("c2").alias(_NATURE),
    ]


def company_columns(load_time: str) -> list[Column]:
    """The thirteen company columns, in contract order, from c0, c3, c6 and the shared values."""
    name, capital, size, nature = F.col(_NAME), F.col(_CAPITAL), F.col(_SIZE), F.col(_NATURE)
    return [
        fx.key_zero_pad("c0").alias("cnpj_basico"),
        name.alias("razao_social"),
        nature.alias("natureza_juridica"),
        fx.nz("c3").alias("qualificacao_responsavel"),
        capital.alias("capital_social"),
        size.alias("porte_codigo"),
        fx.code_label_lookup(size).alias("porte_descricao"),
        fx.blank_to_null("c6").alias("ente_federativo"),
        fx.numeric_banding(capital).alias("capital_social_faixa"),
        fx.digit_suffix_flag(name).alias("is_mei"),
        fx.prefix_group_lookup(nature).alias("natureza_juridica_grupo"),
        fx.presence_flag("c6").alias("ente_federativo_presente"),
        fx.load_timestamp(load_time).alias("data_processamento"),
    ]


# Company columns that follow from another company column.
FOLLOWING = {
    "porte_descricao": (fx.code_label_lookup, "porte_codigo"),
    "capital_social_faixa": (fx.numeric_banding, "capital_social"),
    "is_mei": (fx.digit_suffix_flag, "razao_social"),
    "natureza_juridica_grupo": (fx.prefix_group_lookup, "natureza_juridica"),
    "ente_federativo_presente": (fx.presence_flag, "ente_federativo"),
}


def with_following(rows: DataFrame) -> DataFrame:
    """Company rows with the FOLLOWING columns added."""
    return rows.withColumns({name: derive(source) for name, (derive, source) in FOLLOWING.items()})


def derive_companies(
    parsed: DataFrame, load_time: str | None = None, keep: tuple[str, ...] = (), on_error: str = "zero"
) -> DataFrame:
    """Accepted records (reject_reason NULL) to the thirteen company columns; duplicates kept.

    `keep` names input columns (lineage, line_id) carried in front of the company columns;
    `on_error` tells what share capital that is no number does (see locale_number_parse).
    """
    at = load_time or now_text()
    accepted = parsed.filter(F.col("reject_reason").isNull())
    shared = accepted.select(*keep, "c0", "c3", "c6", *shared_values(on_error))
    return shared.select(*keep, *company_columns(at))
