"""Reference SQL (DuckDB dialect) for the run-history and load-test jobs, used to test them."""

# Attempts with total storage, score and status; exact repeated rows count once.
SCORED_ATTEMPTS_CTE = """
attempts AS (SELECT DISTINCT * FROM eval_runs),
rep AS (
  SELECT *, CASE WHEN json_valid(dq_report) AND json_type(dq_report) = 'OBJECT'
                 THEN json_transform(dq_report, '"MAP(VARCHAR, BIGINT)"') END AS report
  FROM attempts
),
scored AS (
  SELECT *, coalesce(storage_db_mb, 0) + storage_object_mb AS storage_total_mb,
         round(1000 * (0.60 * seconds / 3600 + 0.25 * peak_ram_mb / 1024
               + 0.15 * (coalesce(storage_db_mb, 0) + storage_object_mb) / 4096), 6) AS score,
         CASE WHEN exit_code = 137 THEN 'ERRO_OOM'
              WHEN exit_code IS NOT NULL AND exit_code <> 0 THEN 'ERRO_EXECUCAO'
              WHEN timed_out OR seconds > 3600 THEN 'ERRO_TIMEOUT'
              WHEN NOT table_exists THEN 'ERRO_TABELA_AUSENTE'
              WHEN total_rows IS NULL OR total_rows = 0 THEN 'ERRO_TABELA_VAZIA'
              WHEN total_rows < 68560000 THEN 'ERRO_POUCOS_REGISTROS'
              WHEN total_rows > 68700000 THEN 'ERRO_REGISTROS_DEMAIS'
              WHEN report IS NULL OR list_bool_or(list_transform(map_values(report), lambda v: v IS NULL OR v > 0))
                THEN 'ERRO_DATA_QUALITY'
              ELSE 'CLASSIFICADO' END AS status
  FROM rep
),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY owner ORDER BY score, seconds, storage_total_mb, peak_ram_mb,
                                 created_at, run_id) AS rn
    FROM scored WHERE status = 'CLASSIFICADO')
  WHERE rn = 1
),
board AS (
  SELECT (row_number() OVER (ORDER BY score, seconds, storage_total_mb, peak_ram_mb, created_at, run_id))::INTEGER
           AS position, *
  FROM best
)
"""


def _with(body: str) -> str:
    return f"WITH {SCORED_ATTEMPTS_CTE}\n{body}"


COMPOSITE_SCORE_SQL = _with("SELECT run_id, storage_total_mb, score FROM scored")
STATUS_SQL = _with("SELECT run_id, status, status = 'CLASSIFICADO' AS classified FROM scored")
BEST_RUN_SQL = _with("SELECT owner, run_id, score, seconds, storage_total_mb, peak_ram_mb, created_at FROM best")
LEADERBOARD_SQL = _with(
    "SELECT position, owner, run_id, score, seconds, storage_total_mb, peak_ram_mb, created_at FROM board"
)
LATEST_RUN_SQL = _with("""
SELECT owner, run_id, created_at, status, score FROM (
  SELECT *, row_number() OVER (PARTITION BY owner ORDER BY created_at DESC, run_id DESC) AS rn FROM scored)
WHERE rn = 1
""")
RUN_HISTORY_SQL = _with("""
SELECT s.run_id, s.owner, s.created_at, s.status, s.score, s.storage_total_mb, b.position
FROM scored s LEFT JOIN board b ON s.run_id = b.run_id
""")
GATE_ROWS_SQL = _with("""
SELECT run_id, unnest(map_keys(report)) AS gate, unnest(map_values(report))::BIGINT AS violations
FROM rep WHERE report IS NOT NULL
""")
GATE_FAILURE_FREQUENCY_SQL = _with("""
, g AS (SELECT run_id, unnest(map_keys(report)) AS gate, unnest(map_values(report)) AS v FROM rep WHERE report IS NOT NULL)
SELECT gate, count(*)::BIGINT AS attempts, (count(*) FILTER (WHERE v > 0))::BIGINT AS failures,
       coalesce(sum(v) FILTER (WHERE v > 0), 0)::BIGINT AS total_violations
FROM g GROUP BY gate
""")
OWNER_SUMMARY_SQL = _with("""
SELECT p.owner, count(s.run_id)::BIGINT AS attempts,
       (count(s.run_id) FILTER (WHERE s.status = 'CLASSIFICADO'))::BIGINT AS classified,
       min(s.score) FILTER (WHERE s.status = 'CLASSIFICADO') AS best_score,
       max(s.created_at) AS last_attempt_at
FROM participants p LEFT JOIN scored s ON s.owner = p.owner
GROUP BY p.owner
""")
DAILY_STATUS_SQL = _with("""
SELECT (created_at AT TIME ZONE 'UTC')::DATE AS day, status, count(*)::BIGINT AS n FROM scored GROUP BY 1, 2
""")
RANKING_BOARD_SQL = _with("""
SELECT b.position, b.owner, regexp_replace(p.repository, '/$', '') AS repository, b.run_id, b.score, b.seconds,
       b.peak_ram_mb, b.storage_total_mb, b.total_rows, b.created_at
FROM board b LEFT JOIN participants p ON p.owner = b.owner
""")

RUNTIME_OUTLIERS_SQL = """
WITH m AS (SELECT scenario, avg(seconds) AS mean_seconds FROM test_runs GROUP BY scenario)
SELECT t.test_run_id, t.scenario, t.seconds, m.mean_seconds, (t.seconds - m.mean_seconds) / m.mean_seconds AS deviation
FROM test_runs t JOIN m USING (scenario)
WHERE m.mean_seconds > 0 AND abs(t.seconds - m.mean_seconds) > 0.30 * m.mean_seconds
"""

CONSISTENCY_VERDICTS_SQL = """
WITH s AS (
  SELECT scenario, count(*) AS repeats, count(DISTINCT rows_loaded) AS row_values, avg(seconds) AS mean_seconds
  FROM test_runs GROUP BY scenario HAVING count(*) >= 2
),
b AS (
  SELECT scenario, 'size' AS kind, x.code AS bucket, test_run_id, x.n AS n
  FROM (SELECT scenario, test_run_id, unnest(size_counts) AS x FROM test_runs)
  UNION ALL
  SELECT scenario, 'band', x.band, test_run_id, x.n
  FROM (SELECT scenario, test_run_id, unnest(band_counts) AS x FROM test_runs)
),
bad AS (
  SELECT b.scenario, b.kind, b.bucket FROM b JOIN s USING (scenario)
  GROUP BY b.scenario, b.kind, b.bucket, s.repeats
  HAVING count(DISTINCT b.test_run_id) < s.repeats OR count(DISTINCT b.n) > 1
),
g AS (
  SELECT DISTINCT scenario FROM (SELECT scenario, unnest(gate_counts) AS x FROM test_runs) WHERE x.n > 0
),
t AS (
  SELECT r.scenario, bool_and(abs(r.seconds - s.mean_seconds) <= 0.30 * s.mean_seconds) AS timing_ok
  FROM test_runs r JOIN s USING (scenario) GROUP BY r.scenario
)
SELECT s.scenario, s.repeats::BIGINT AS repeats, s.row_values <= 1 AS rows_match,
       NOT EXISTS (SELECT 1 FROM bad WHERE bad.scenario = s.scenario AND kind = 'size') AS sizes_match,
       NOT EXISTS (SELECT 1 FROM bad WHERE bad.scenario = s.scenario AND kind = 'band') AS bands_match,
       s.scenario NOT IN (SELECT scenario FROM g) AS gates_clean,
       t.timing_ok,
       s.row_values <= 1
         AND NOT EXISTS (SELECT 1 FROM bad WHERE bad.scenario = s.scenario)
         AND s.scenario NOT IN (SELECT scenario FROM g) AND t.timing_ok AS passed
FROM s JOIN t USING (scenario)
"""
