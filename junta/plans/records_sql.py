"""Reference SQL (DuckDB dialect) for the record-level jobs, used to test them.

Each constant is one self-contained statement over the table `registry_lines`
and states what the job of the same purpose returns. They share one parsing
step, written here once as a CTE.
"""

# Decode ISO-8859-1 byte by byte, split fields with a leading ';' per field,
# unescape doubled quotes, classify rejects.
PARSED_RECORDS_CTE = r"""
src AS (
  SELECT line_id, archive, member, member_index, record_no,
         array_to_string(list_transform(range(octet_length(raw)),
           lambda i: chr(('0x' || substr(hex(raw), 2 * i + 1, 2))::INTEGER)), '') AS record
  FROM registry_lines
  WHERE octet_length(raw) > 0
),
split AS (
  SELECT *,
         regexp_extract_all(';' || record, ';(?:"((?:[^"]|"")*)(?:"[^;]*|$)|([^;]*))', 1) AS g1,
         regexp_extract_all(';' || record, ';(?:"((?:[^"]|"")*)(?:"[^;]*|$)|([^;]*))', 2) AS g2
  FROM src
),
fields AS (
  SELECT * EXCLUDE (g1, g2),
         list_transform(range(len(g1)),
           lambda i: coalesce(replace(g1[i + 1], '""', '"'), '') || coalesce(g2[i + 1], '')) AS f
  FROM split
),
parsed AS (
  SELECT line_id, archive, member, member_index, record_no, record, f,
         len(f)::INTEGER AS n_fields,
         f[1] AS c0, f[2] AS c1, f[3] AS c2, f[4] AS c3, f[5] AS c4, f[6] AS c5, f[7] AS c6,
         CASE WHEN len(f) < 7 THEN 'malformed'
              WHEN NOT coalesce(regexp_full_match(f[1], '[0-9]{1,8}'), false) THEN 'invalid_key'
         END AS reject_reason
  FROM fields
),
seven AS (SELECT * FROM parsed WHERE n_fields >= 7),
accepted AS (SELECT * FROM parsed WHERE reject_reason IS NULL)
"""

WS_CHARS_SQL = "(chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ' || chr(133) || chr(160))"
# DuckDB upper-cases 'ß' to 'ẞ'; the loader's rule (full case mapping) gives 'SS'.
NAME_SQL = f"upper(replace(trim(coalesce(c1, ''), {WS_CHARS_SQL}), 'ß', 'SS'))"
CAPITAL_TEXT_SQL = "replace(replace(c4, '.', ''), ',', '.')"
CAPITAL_SQL = (
    f"CASE WHEN regexp_full_match({CAPITAL_TEXT_SQL}, '-?[0-9]+(\\.[0-9]+)?') "
    f"THEN {CAPITAL_TEXT_SQL}::DOUBLE ELSE 0.0 END"
)
SIZE_SQL = "coalesce(nullif(c5, ''), '00')"
NULLED_NATURE_SQL = "nullif(c2, '')"


def size_label_sql(code: str) -> str:
    return (
        f"CASE {code} WHEN '00' THEN 'NÃO INFORMADO' WHEN '01' THEN 'MICRO EMPRESA' "
        f"WHEN '03' THEN 'EMPRESA DE PEQUENO PORTE' WHEN '05' THEN 'DEMAIS' ELSE 'NÃO INFORMADO' END"
    )


def band_sql(v: str) -> str:
    return (
        f"CASE WHEN {v} IS NULL THEN NULL WHEN {v} = 0 THEN 'SEM CAPITAL' WHEN {v} <= 1000 THEN 'ATÉ 1K' "
        f"WHEN {v} <= 10000 THEN '1K A 10K' WHEN {v} <= 100000 THEN '10K A 100K' "
        f"WHEN {v} <= 1000000 THEN '100K A 1M' ELSE 'ACIMA DE 1M' END"
    )


def group_sql(code: str) -> str:
    return (
        f"CASE substr({code}, 1, 1) WHEN '1' THEN 'ADMINISTRAÇÃO PÚBLICA' WHEN '2' THEN 'ENTIDADES EMPRESARIAIS' "
        f"WHEN '3' THEN 'ENTIDADES SEM FINS LUCRATIVOS' WHEN '4' THEN 'PESSOAS FÍSICAS' "
        f"WHEN '5' THEN 'ORGANIZAÇÕES INTERNACIONAIS' ELSE 'OUTROS' END"
    )


def mei_sql(name: str) -> str:
    return f"regexp_matches({name}, '[0-9]{{11}}$')"


def _with(body: str) -> str:
    return f"WITH {PARSED_RECORDS_CTE}\n{body}"


LATIN1_TEXT_SQL = r"""
SELECT line_id,
       array_to_string(list_transform(range(octet_length(raw)),
         lambda i: chr(('0x' || substr(hex(raw), 2 * i + 1, 2))::INTEGER)), '') AS text
FROM registry_lines
"""

RECORD_FIELDS_SQL = _with("""
SELECT line_id, n_fields, c0, c1, c2, c3, c4, c5, c6,
       CASE WHEN n_fields < 7 THEN 'malformed' END AS reject_reason
FROM parsed
""")

MALFORMED_RECORDS_SQL = _with("""
SELECT line_id, archive, member, record_no, record AS raw_record, reject_reason
FROM parsed WHERE reject_reason = 'malformed'
""")

INVALID_KEY_RECORDS_SQL = _with("""
SELECT line_id, archive, member, record_no, c0 AS raw_key, reject_reason
FROM parsed WHERE reject_reason = 'invalid_key'
""")

PADDED_KEYS_SQL = _with("SELECT line_id, lpad(c0, 8, '0') AS cnpj_basico FROM accepted")

NORMALIZED_NAMES_SQL = _with(f"SELECT line_id, {NAME_SQL} AS razao_social FROM seven")

PARSED_CAPITAL_SQL = _with(f"SELECT line_id, {CAPITAL_SQL} AS capital_social FROM seven")

FILLED_SIZE_CODES_SQL = _with(f"SELECT line_id, {SIZE_SQL} AS porte_codigo FROM seven")

SIZE_LABELS_SQL = _with(
    f"SELECT line_id, {SIZE_SQL} AS porte_codigo, {size_label_sql(SIZE_SQL)} AS porte_descricao FROM seven"
)

NULLED_BODIES_SQL = _with("SELECT line_id, nullif(c6, '') AS ente_federativo FROM seven")

CAPITAL_BANDS_SQL = _with(
    f"SELECT line_id, {CAPITAL_SQL} AS capital_social, {band_sql(CAPITAL_SQL)} AS capital_social_faixa FROM seven"
)

SOLE_TRADER_FLAGS_SQL = _with(f"SELECT line_id, {mei_sql(NAME_SQL)} AS is_mei FROM seven")

NATURE_GROUPS_SQL = _with(
    f"SELECT line_id, nullif(c2, '') AS natureza_juridica, {group_sql(NULLED_NATURE_SQL)} AS natureza_juridica_grupo "
    "FROM seven"
)

PRESENCE_FLAGS_SQL = _with("SELECT line_id, coalesce(c6, '') <> '' AS ente_federativo_presente FROM seven")


def derived_companies_sql(load_time: str) -> str:
    """The thirteen company columns of every accepted record, with lineage and line_id."""
    return f"""
derived AS (
  SELECT line_id, archive, member, member_index, record_no,
         lpad(c0, 8, '0') AS cnpj_basico,
         {NAME_SQL} AS razao_social,
         nullif(c2, '') AS natureza_juridica,
         nullif(c3, '') AS qualificacao_responsavel,
         {CAPITAL_SQL} AS capital_social,
         {SIZE_SQL} AS porte_codigo,
         {size_label_sql(SIZE_SQL)} AS porte_descricao,
         nullif(c6, '') AS ente_federativo,
         {band_sql(CAPITAL_SQL)} AS capital_social_faixa,
         {mei_sql(NAME_SQL)} AS is_mei,
         {group_sql("nullif(c2, '')")} AS natureza_juridica_grupo,
         coalesce(c6, '') <> '' AS ente_federativo_presente,
         TIMESTAMP '{load_time}' AS data_processamento
  FROM accepted
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cnpj_basico ORDER BY archive, member_index, record_no) AS rn
  FROM derived
)
"""


def _with_derived(body: str, load_time: str = "2024-01-01 00:00:00") -> str:
    return f"WITH {PARSED_RECORDS_CTE}, {derived_companies_sql(load_time)}\n{body}"


COMPANY_COLUMNS_SQL = (
    "cnpj_basico, razao_social, natureza_juridica, qualificacao_responsavel, capital_social, porte_codigo, "
    "porte_descricao, ente_federativo, capital_social_faixa, is_mei, natureza_juridica_grupo, "
    "ente_federativo_presente, data_processamento"
)


def derived_rows_sql(load_time: str) -> str:
    return _with_derived(f"SELECT line_id, {COMPANY_COLUMNS_SQL} FROM derived", load_time)


def curated_table_sql(load_time: str) -> str:
    return _with_derived(f"SELECT {COMPANY_COLUMNS_SQL} FROM ranked WHERE rn = 1", load_time)


def stamped_rows_sql(load_time: str) -> str:
    return _with(f"SELECT line_id, TIMESTAMP '{load_time}' AS data_processamento FROM accepted")


FIRST_RECORD_PER_KEY_SQL = _with_derived("""
SELECT cnpj_basico, line_id, razao_social, capital_social, porte_codigo, is_mei FROM ranked WHERE rn = 1
""")

REMOVED_PER_MEMBER_SQL = _with_derived("""
SELECT archive, member, count(*)::BIGINT AS removed FROM ranked WHERE rn > 1 GROUP BY archive, member
""")

RECONCILIATION_SQL = _with_derived("""
SELECT rows_in, loaded, removed, rejected, rows_in - loaded - removed - rejected AS lost
FROM (
  SELECT (SELECT count(*) FROM parsed)::BIGINT AS rows_in,
         (SELECT count(*) FROM ranked WHERE rn = 1)::BIGINT AS loaded,
         (SELECT count(*) FROM ranked WHERE rn > 1)::BIGINT AS removed,
         (SELECT count(*) FROM parsed WHERE reject_reason IS NOT NULL)::BIGINT AS rejected
)
""")

LOAD_AUDIT_SQL = _with_derived("""
, outcome AS (
  SELECT p.archive, p.member,
         CASE WHEN p.reject_reason IS NOT NULL THEN 'rejected' WHEN r.rn = 1 THEN 'loaded' ELSE 'removed' END AS o
  FROM parsed p LEFT JOIN ranked r ON p.line_id = r.line_id
), member_rows AS (
  SELECT archive, member,
         count(*) FILTER (WHERE o = 'loaded')::BIGINT AS loaded,
         count(*) FILTER (WHERE o = 'removed')::BIGINT AS removed,
         count(*) FILTER (WHERE o = 'rejected')::BIGINT AS rejected
  FROM outcome GROUP BY archive, member
)
SELECT 'member' AS level, archive, member, loaded, removed, rejected FROM member_rows
UNION ALL
SELECT 'archive', archive, NULL, sum(loaded)::BIGINT, sum(removed)::BIGINT, sum(rejected)::BIGINT FROM member_rows GROUP BY archive
UNION ALL
SELECT 'run', NULL, NULL, sum(loaded)::BIGINT, sum(removed)::BIGINT, sum(rejected)::BIGINT FROM member_rows
""")

TOP_DUPLICATE_KEYS_SQL = _with("""
, per_key AS (
  SELECT lpad(c0, 8, '0') AS cnpj_basico, count(*)::BIGINT AS records,
         count(DISTINCT archive)::BIGINT AS archives,
         count(DISTINCT [c1, c2, c3, c4, c5, c6])::BIGINT AS versions
  FROM accepted GROUP BY 1
)
SELECT (row_number() OVER (ORDER BY records DESC, cnpj_basico))::INTEGER AS rank, cnpj_basico, records, archives, versions
FROM per_key ORDER BY records DESC, cnpj_basico LIMIT 10
""")

CONFLICTING_KEYS_SQL = _with_derived("""
, versions AS (
  SELECT cnpj_basico, count(*)::BIGINT AS records,
         count(DISTINCT {razao_social: razao_social, natureza_juridica: natureza_juridica,
                         qualificacao_responsavel: qualificacao_responsavel, capital_social: capital_social,
                         porte_codigo: porte_codigo, porte_descricao: porte_descricao,
                         ente_federativo: ente_federativo, capital_social_faixa: capital_social_faixa,
                         is_mei: is_mei, natureza_juridica_grupo: natureza_juridica_grupo,
                         ente_federativo_presente: ente_federativo_presente})::BIGINT AS versions
  FROM derived GROUP BY cnpj_basico
)
SELECT v.cnpj_basico, v.records, v.versions, r.line_id AS kept_line_id
FROM versions v JOIN ranked r ON r.cnpj_basico = v.cnpj_basico AND r.rn = 1
WHERE v.versions > 1
""")

SOURCE_PROFILE_SQL = _with(f"""
, sig AS (
  SELECT archive,
         count(*)::BIGINT AS "rows",
         count(*) FILTER (WHERE n_fields < 7)::BIGINT AS malformed,
         count(*) FILTER (WHERE n_fields >= 7 AND list_bool_or(list_transform(f[1:7], lambda x: contains(x, ';'))))::BIGINT AS embedded_semicolon,
         count(*) FILTER (WHERE n_fields >= 7 AND regexp_matches(record, '[^\\x00-\\x7F]'))::BIGINT AS non_ascii,
         count(*) FILTER (WHERE n_fields >= 7 AND c5 = '')::BIGINT AS blank_size_code,
         count(*) FILTER (WHERE n_fields >= 7 AND contains(c4, ','))::BIGINT AS comma_decimal,
         count(*) FILTER (WHERE n_fields >= 7 AND ({CAPITAL_SQL}) = 0)::BIGINT AS zero_capital,
         count(*) FILTER (WHERE n_fields >= 7 AND c1 <> trim(c1, {WS_CHARS_SQL}))::BIGINT AS untrimmed_name,
         count(*) FILTER (WHERE n_fields >= 7 AND c1 <> upper(replace(c1, 'ß', 'SS')))::BIGINT AS lower_case_name,
         count(*) FILTER (WHERE n_fields >= 7 AND c1 = '')::BIGINT AS empty_name
  FROM parsed GROUP BY archive
)
UNPIVOT sig ON "rows", malformed, embedded_semicolon, non_ascii, blank_size_code, comma_decimal, zero_capital,
              untrimmed_name, lower_case_name, empty_name
INTO NAME signal VALUE n
""")
