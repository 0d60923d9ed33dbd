"""Reference SQL (DuckDB dialect) for the end-to-end registry jobs, used to test them.

Each constant states, over the tables `registry_lines`, `registry_members` and
`loaded_companies`, what the job of the same purpose returns. The load itself
is the keep-first selection of records_sql (`ranked`, rn = 1).
"""

from junta.plans.quality_sql import suite_sql
from junta.plans.records_sql import COMPANY_COLUMNS_SQL, LOAD_AUDIT_SQL, PARSED_RECORDS_CTE, derived_companies_sql

ARCHIVE_LISTING_SQL = """
SELECT archive, archive_bytes, (row_number() OVER (ORDER BY archive))::INTEGER AS ordinal
FROM (SELECT DISTINCT archive, archive_bytes FROM registry_members WHERE lower(archive) LIKE '%.zip')
"""

# Records of non-directory members of '.zip' files, decoded byte by byte from ISO-8859-1.
ZIP_RECORDS_SQL = r"""
SELECT l.archive, l.member, l.member_index, l.record_no,
       array_to_string(list_transform(range(octet_length(l.raw)),
         lambda i: chr(('0x' || substr(hex(l.raw), 2 * i + 1, 2))::INTEGER)), '') AS record
FROM registry_lines l
JOIN registry_members m ON m.archive = l.archive AND m.member_index = l.member_index
WHERE octet_length(l.raw) > 0 AND lower(l.archive) LIKE '%.zip' AND NOT coalesce(m.is_directory, false)
"""

STAGED_RECORDS_SQL = f"""
WITH {PARSED_RECORDS_CTE}
SELECT archive, member, member_index, record_no, record, reject_reason FROM parsed
"""

COMPANY_TABLE_COPY_SQL = "SELECT * FROM loaded_companies"

_LOAD_TIME = "2024-01-01 00:00:00"

# The gate suite over the table a load writes: a CTE of that name stands in for the stored table.
LOAD_GATE_CHECK_SQL = f"""
WITH {PARSED_RECORDS_CTE}, {derived_companies_sql(_LOAD_TIME)},
loaded_companies AS (SELECT {COMPANY_COLUMNS_SQL} FROM ranked WHERE rn = 1)
{suite_sql("contract")}
"""

_COMPARED = [
    "capital_social", "capital_social_faixa", "ente_federativo", "ente_federativo_presente", "is_mei",
    "natureza_juridica", "natureza_juridica_grupo", "porte_codigo", "porte_descricao",
    "qualificacao_responsavel", "razao_social",
]

_DIFFERS = ",\n".join(
    f"bool_or(n.cnpj_basico IS NOT NULL AND o.cnpj_basico IS NOT NULL AND n.{c} IS DISTINCT FROM o.{c}) AS d_{c}"
    for c in _COMPARED
)
_CHANGED_LIST = "list_filter([" + ", ".join(f"CASE WHEN d_{c} THEN '{c}' END" for c in _COMPARED) + "], lambda x: x IS NOT NULL)"

LOAD_DIFF_SQL = f"""
WITH {PARSED_RECORDS_CTE}, {derived_companies_sql(_LOAD_TIME)},
new AS (SELECT {COMPANY_COLUMNS_SQL} FROM ranked WHERE rn = 1),
old AS (SELECT DISTINCT * EXCLUDE (data_processamento) FROM loaded_companies),
j AS (
  SELECT coalesce(n.cnpj_basico, o.cnpj_basico) AS cnpj_basico,
         bool_or(n.cnpj_basico IS NOT NULL) AS in_new, bool_or(o.cnpj_basico IS NOT NULL) AS in_old,
         {_DIFFERS}
  FROM new n FULL OUTER JOIN old o ON n.cnpj_basico = o.cnpj_basico
  GROUP BY 1
),
c AS (
  SELECT cnpj_basico,
         CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'dropped'
              WHEN len({_CHANGED_LIST}) > 0 THEN 'changed' END AS change,
         {_CHANGED_LIST} AS cols
  FROM j
)
SELECT cnpj_basico, change, CASE WHEN change = 'changed' THEN cols ELSE []::VARCHAR[] END AS changed_columns
FROM c WHERE change IS NOT NULL
"""

# The member rows of the load audit.
MEMBER_AUDIT_SQL = f"""
SELECT archive, member, loaded, removed, rejected FROM ({LOAD_AUDIT_SQL}) WHERE level = 'member'
"""

REJECT_SUMMARY_SQL = f"""
WITH {PARSED_RECORDS_CTE}
SELECT archive, member, reject_reason, count(*)::BIGINT AS n
FROM parsed WHERE reject_reason IS NOT NULL GROUP BY ALL
"""

REJECT_RATES_SQL = f"""
WITH {PARSED_RECORDS_CTE}
SELECT archive, count(*)::BIGINT AS records,
       count(*) FILTER (WHERE reject_reason IS NOT NULL)::BIGINT AS rejected,
       round(100.0 * count(*) FILTER (WHERE reject_reason = 'malformed') / count(*), 2)::DOUBLE AS malformed_pct,
       round(100.0 * count(*) FILTER (WHERE reject_reason = 'invalid_key') / count(*), 2)::DOUBLE AS invalid_key_pct
FROM parsed GROUP BY archive
"""
