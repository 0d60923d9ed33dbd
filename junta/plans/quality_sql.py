"""Reference SQL (DuckDB dialect) for the quality and profiling jobs, used to test them.

Each constant is one self-contained statement over the table `loaded_companies`
and states what the job of the same purpose returns.
"""

from junta.plans.records_sql import WS_CHARS_SQL, band_sql, group_sql, size_label_sql

# Normalized form of a stored name; DuckDB upper-cases 'ß' to 'ẞ', the loader's rule gives 'SS'.
_NORMAL_NAME = f"upper(replace(trim(razao_social, {WS_CHARS_SQL}), 'ß', 'SS'))"
_CONTROL_OR_FFFD = r"'[\x{0}-\x{1F}\x{7F}-\x{9F}\x{FFFD}]'"
_LATIN1_HIGH = r"'[\x{80}-\x{FF}]'"
_KNOWN_SIZES = "('00', '01', '03', '05')"


def _row_predicates(dq02: str, dq10: str) -> list[tuple[str, str]]:
    return [
        ("dq01_key_format", "NOT regexp_full_match(cnpj_basico, '[0-9]{8}')"),
        ("dq02_name_canonical", dq02),
        ("dq03_nature_format", "NOT regexp_full_match(natureza_juridica, '[0-9]{4}')"),
        ("dq04_role_present", "coalesce(qualificacao_responsavel, '') = ''"),
        ("dq05_band_consistent",
         f"capital_social_faixa IS NULL OR (capital_social >= 0 AND capital_social_faixa <> {band_sql('capital_social')})"),
        ("dq06_size_domain", f"porte_codigo NOT IN {_KNOWN_SIZES}"),
        ("dq07_size_label_consistent",
         f"porte_codigo IN {_KNOWN_SIZES} AND porte_descricao <> {size_label_sql('porte_codigo')}"),
        ("dq08_mei_consistent", "is_mei <> regexp_matches(razao_social, '[0-9]{11}$')"),
        ("dq10_name_encoding", dq10),
        ("dq11_group_consistent",
         f"natureza_juridica IS NOT NULL AND natureza_juridica_grupo <> {group_sql('natureza_juridica')}"),
        ("dq12_presence_consistent", "ente_federativo_presente <> (coalesce(ente_federativo, '') <> '')"),
        ("dq13_timestamp_present", "data_processamento IS NULL"),
    ]


_NAME_RULES = {
    "contract": (
        f"razao_social IS NULL OR razao_social <> {_NORMAL_NAME}",
        f"razao_social IS NULL OR regexp_matches(razao_social, {_CONTROL_OR_FFFD})",
    ),
    "strict": (
        f"razao_social IS NULL OR razao_social = '' OR razao_social <> {_NORMAL_NAME}",
        "razao_social IS NULL OR razao_social = ''",
    ),
    "ascii": (
        f"razao_social <> {_NORMAL_NAME}",
        f"razao_social IS NULL OR regexp_matches(razao_social, {_LATIN1_HIGH})",
    ),
}

_KEY_UNIQUE = """
SELECT 'dq09_key_unique' AS gate, coalesce(sum(n - 1), 0)::BIGINT AS violations
FROM (SELECT cnpj_basico, count(*) AS n FROM loaded_companies GROUP BY cnpj_basico) WHERE n > 1
"""


def gate_sql(gate: str, profile: str = "contract") -> str:
    """One gate over loaded_companies: (gate, violations)."""
    if gate == "dq09_key_unique":
        return _KEY_UNIQUE
    predicates = dict(_row_predicates(*_NAME_RULES[profile]))
    return (
        f"SELECT '{gate}' AS gate, (count(*) FILTER (WHERE {predicates[gate]}))::BIGINT AS violations "
        "FROM loaded_companies"
    )


def suite_sql(profile: str = "contract") -> str:
    """All thirteen gates with passed, as one statement."""
    names = [g for g, _ in _row_predicates(*_NAME_RULES[profile])] + ["dq09_key_unique"]
    parts = " UNION ALL ".join(f"({gate_sql(g, profile)})" for g in sorted(names))
    return f"SELECT gate, violations, violations = 0 AS passed FROM ({parts})"


GATE_COUNTS_SQL = {g: gate_sql(g) for g in [g for g, _ in _row_predicates("", "")] + ["dq09_key_unique"]}

CONTRACT_SUITE_SQL = suite_sql("contract")
STRICT_SUITE_SQL = suite_sql("strict")
ASCII_SUITE_SQL = suite_sql("ascii")

VERDICT_SQL = f"""
SELECT count(*)::BIGINT AS gates, (count(*) FILTER (WHERE violations > 0))::BIGINT AS failed_gates,
       sum(violations)::BIGINT AS score, bool_and(violations = 0) AS passed
FROM ({CONTRACT_SUITE_SQL})
"""

FAILURE_DETAILS_SQL = f"""
SELECT '{{' || coalesce(string_agg('"' || gate || '":' || violations::VARCHAR, ',' ORDER BY gate), '') || '}}' AS details
FROM ({CONTRACT_SUITE_SQL}) WHERE violations > 0
"""


def volume_status_sql(total: str, lo: int, hi: int) -> str:
    return (
        f"CASE WHEN {total} = 0 THEN 'ERRO_TABELA_VAZIA' WHEN {total} < {lo} THEN 'ERRO_POUCOS_REGISTROS' "
        f"WHEN {total} > {hi} THEN 'ERRO_REGISTROS_DEMAIS' ELSE 'APROVADO' END"
    )


def volume_sql(lo: int = 68_560_000, hi: int = 68_700_000) -> str:
    return f"SELECT total, {volume_status_sql('total', lo, hi)} AS status FROM (SELECT count(*)::BIGINT AS total FROM loaded_companies)"


VOLUME_SQL = volume_sql()

DISTINCT_KEYS_SQL = """
SELECT count(*)::BIGINT AS "rows", count(DISTINCT cnpj_basico)::BIGINT AS distinct_keys,
       (count(*) FILTER (WHERE cnpj_basico IS NULL))::BIGINT AS null_keys
FROM loaded_companies
"""

_WIDTHS = [
    ("cnpj_basico", 8), ("razao_social", 200), ("natureza_juridica", 4), ("qualificacao_responsavel", 2),
    ("porte_codigo", 2), ("porte_descricao", 30), ("ente_federativo", 100), ("capital_social_faixa", 20),
    ("natureza_juridica_grupo", 30),
]
_REQUIRED = [
    "cnpj_basico", "razao_social", "natureza_juridica", "qualificacao_responsavel", "capital_social",
    "porte_codigo", "porte_descricao", "capital_social_faixa", "is_mei", "natureza_juridica_grupo",
    "ente_federativo_presente", "data_processamento",
]

SCHEMA_REPORT_SQL = " UNION ALL ".join(
    [f"SELECT '{c}' AS \"column\", 'not_null' AS rule, NULL::INTEGER AS max_length, "
     f"(count(*) FILTER (WHERE {c} IS NULL))::BIGINT AS violations FROM loaded_companies" for c in _REQUIRED]
    + [f"SELECT '{c}', 'max_length', {n}, (count(*) FILTER (WHERE length({c}) > {n}))::BIGINT FROM loaded_companies"
       for c, n in _WIDTHS]
)

LOAD_EVALUATION_SQL = f"""
WITH v AS (SELECT count(*)::BIGINT AS total_rows FROM loaded_companies),
     s AS (SELECT sum(violations)::BIGINT AS dq_score FROM ({CONTRACT_SUITE_SQL})),
     d AS ({FAILURE_DETAILS_SQL})
SELECT total_rows, {volume_status_sql('total_rows', 68_560_000, 68_700_000)} AS volume_status,
       dq_score, dq_score = 0 AS dq_passed, details AS dq_details,
       CASE WHEN {volume_status_sql('total_rows', 68_560_000, 68_700_000)} <> 'APROVADO'
            THEN {volume_status_sql('total_rows', 68_560_000, 68_700_000)}
            WHEN dq_score > 0 THEN 'ERRO_DATA_QUALITY' ELSE 'CLASSIFICADO' END AS status
FROM v, s, d
"""

SIZE_COUNTS_SQL = 'SELECT porte_codigo AS value, count(*)::BIGINT AS n FROM loaded_companies GROUP BY 1'
BAND_COUNTS_SQL = 'SELECT capital_social_faixa AS value, count(*)::BIGINT AS n FROM loaded_companies GROUP BY 1'

_ALL_COLUMNS = [
    "cnpj_basico", "razao_social", "natureza_juridica", "qualificacao_responsavel", "capital_social",
    "porte_codigo", "porte_descricao", "ente_federativo", "capital_social_faixa", "is_mei",
    "natureza_juridica_grupo", "ente_federativo_presente", "data_processamento",
]

NULL_RATE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", coalesce(round(100.0 * count(*) FILTER (WHERE {c} IS NULL) / nullif(count(*), 0), 2), 0.0)::DOUBLE AS null_pct FROM loaded_companies"
    for c in _ALL_COLUMNS
)

FLAG_COUNTS_SQL = """
SELECT 'is_mei' AS "column", (count(*) FILTER (WHERE is_mei))::BIGINT AS n_true FROM loaded_companies
UNION ALL
SELECT 'ente_federativo_presente', (count(*) FILTER (WHERE ente_federativo_presente))::BIGINT FROM loaded_companies
"""

ROW_SAMPLE_SQL = """
SELECT cnpj_basico, razao_social, capital_social, porte_codigo, capital_social_faixa, is_mei
FROM loaded_companies
ORDER BY md5('0' || coalesce(cnpj_basico, '')), cnpj_basico
LIMIT 5
"""

SEGMENT_SHARES_SQL = """
WITH t AS (SELECT count(*) AS total,
                  count(*) FILTER (WHERE capital_social <= 1000) AS small,
                  count(*) FILTER (WHERE is_mei) AS mei,
                  count(*) FILTER (WHERE capital_social > 1000 AND NOT is_mei) AS b2b
           FROM loaded_companies)
SELECT 'capital_ate_1k' AS segment, small::BIGINT AS n, coalesce(round(100.0 * small / nullif(total, 0), 2), 0.0)::DOUBLE AS pct FROM t
UNION ALL SELECT 'mei', mei::BIGINT, coalesce(round(100.0 * mei / nullif(total, 0), 2), 0.0)::DOUBLE FROM t
UNION ALL SELECT 'b2b', b2b::BIGINT, coalesce(round(100.0 * b2b / nullif(total, 0), 2), 0.0)::DOUBLE FROM t
"""

CAPITAL_BY_SIZE_SQL = """
SELECT porte_codigo, count(*)::BIGINT AS companies, sum(capital_social) AS capital_total,
       avg(capital_social) AS capital_avg
FROM loaded_companies GROUP BY porte_codigo
"""
