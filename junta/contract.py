"""The company-registry data contract: columns, widths, label domains and dialect.

Everything a job needs to know about the shape of the registry lives here, so the
transforms, gates and sinks all read one definition.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Raw record: seven positional text fields, in file order.
RAW_FIELDS = ("c0", "c1", "c2", "c3", "c4", "c5", "c6")
N_FIELDS = len(RAW_FIELDS)

# White space stripped from both ends of a legal name: U+0009 to U+000D, U+0020,
# U+0085 and U+00A0 (the Latin-1 white-space set).
WS = "\t\n\u000b\u000c\r \u0085 "

# Size code -> size label; any other code gets the not-informed label.
SIZE_LABELS = {
    "00": "NÃO INFORMADO",
    "01": "MICRO EMPRESA",
    "03": "EMPRESA DE PEQUENO PORTE",
    "05": "DEMAIS",
}
SIZE_DEFAULT_CODE = "00"
SIZE_UNKNOWN_LABEL = "NÃO INFORMADO"
SIZE_CODES = tuple(SIZE_LABELS)

# Capital bands, first match wins: the zero band, then inclusive upper edges.
CAPITAL_ZERO_BAND = "SEM CAPITAL"
CAPITAL_BANDS = (
    (1000.0, "ATÉ 1K"),
    (10000.0, "1K A 10K"),
    (100000.0, "10K A 100K"),
    (1000000.0, "100K A 1M"),
)
CAPITAL_TOP_BAND = "ACIMA DE 1M"

# First character of the legal-nature code -> group label; anything else is OUTROS.
NATURE_GROUPS = {
    "1": "ADMINISTRAÇÃO PÚBLICA",
    "2": "ENTIDADES EMPRESARIAIS",
    "3": "ENTIDADES SEM FINS LUCRATIVOS",
    "4": "PESSOAS FÍSICAS",
    "5": "ORGANIZAÇÕES INTERNACIONAIS",
}
NATURE_OTHER_GROUP = "OUTROS"

KEY_WIDTH = 8
MEI_SUFFIX_DIGITS = 11

REJECT_MALFORMED = "malformed"
REJECT_INVALID_KEY = "invalid_key"


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    dtype: T.DataType
    nullable: bool
    max_length: int | None = None


COMPANY_COLUMNS: tuple[ColumnSpec, ...] = (
    ColumnSpec("cnpj_basico", T.StringType(), False, 8),
    ColumnSpec("razao_social", T.StringType(), False, 200),
    ColumnSpec("natureza_juridica", T.StringType(), False, 4),
    ColumnSpec("qualificacao_responsavel", T.StringType(), False, 2),
    ColumnSpec("capital_social", T.DoubleType(), False),
    ColumnSpec("porte_codigo", T.StringType(), False, 2),
    ColumnSpec("porte_descricao", T.StringType(), False, 30),
    ColumnSpec("ente_federativo", T.StringType(), True, 100),
    ColumnSpec("capital_social_faixa", T.StringType(), False, 20),
    ColumnSpec("is_mei", T.BooleanType(), False),
    ColumnSpec("natureza_juridica_grupo", T.StringType(), False, 30),
    ColumnSpec("ente_federativo_presente", T.BooleanType(), False),
    ColumnSpec("data_processamento", T.TimestampNTZType(), False),
)

COMPANY_COLUMN_NAMES = tuple(c.name for c in COMPANY_COLUMNS)

# Parquet and DataFrames do not enforce NOT NULL, so every column is declared
# nullable here and the contract is checked explicitly by schema_enforce.
COMPANY_SCHEMA = T.StructType([T.StructField(c.name, c.dtype, True) for c in COMPANY_COLUMNS])

# Lineage carried beside every raw record.
LINEAGE_COLUMNS = ("archive", "member", "member_index", "record_no")

# Quality-gate names in report order.
GATE_NAMES = (
    "dq01_key_format",
    "dq02_name_canonical",
    "dq03_nature_format",
    "dq04_role_present",
    "dq05_band_consistent",
    "dq06_size_domain",
    "dq07_size_label_consistent",
    "dq08_mei_consistent",
    "dq09_key_unique",
    "dq10_name_encoding",
    "dq11_group_consistent",
    "dq12_presence_consistent",
    "dq13_timestamp_present",
)

# Row-count bounds of a full national extract, both inclusive.
VOLUME_LO = 68_560_000
VOLUME_HI = 68_700_000

# Run-outcome labels, in the order the checks are applied.
STATUS_OOM = "ERRO_OOM"
STATUS_EXEC = "ERRO_EXECUCAO"
STATUS_TIMEOUT = "ERRO_TIMEOUT"
STATUS_MISSING_TABLE = "ERRO_TABELA_AUSENTE"
STATUS_EMPTY = "ERRO_TABELA_VAZIA"
STATUS_TOO_FEW = "ERRO_POUCOS_REGISTROS"
STATUS_TOO_MANY = "ERRO_REGISTROS_DEMAIS"
STATUS_DATA_QUALITY = "ERRO_DATA_QUALITY"
STATUS_OK = "CLASSIFICADO"
VOLUME_OK = "APROVADO"

TIME_LIMIT_SECONDS = 3600.0

# Composite score: weights and reference scales for time, memory and storage.
SCORE_WEIGHTS = (0.60, 0.25, 0.15)
SCORE_REFS = (3600.0, 1024.0, 4096.0)
