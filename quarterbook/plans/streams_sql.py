"""DuckDB SQL reference queries for the final output of the table-sourced streams, after all rows are processed."""

from quarterbook.plans.common_sql import CONSOLIDATED_CTE, LINES_CTE, MASTER_CTE, money

STREAM_CONSOLIDATION = f"""WITH {CONSOLIDATED_CTE}
SELECT registro_ans, ano, trimestre, cnpj, razao_social, uf, n_lines, valor_despesas, registro_conforme
FROM consolidated"""

STREAM_FILING_TRACKER = f"""WITH {LINES_CTE}
SELECT registro_ans, ano, trimestre, min(landed_at) AS first_landed, max(landed_at) AS last_landed, count(*) AS n_lines,
       count(DISTINCT archive_name) AS n_archives,
       (first_landed::DATE - last_day(make_date(ano, 3 * trimestre, 1)))::INT AS delay_days
FROM lines WHERE has_period AND registro_ans IS NOT NULL GROUP BY 1, 2, 3"""

STREAM_LINE_DEDUP = f"""WITH {LINES_CTE}
SELECT archive_name, member_name, count(*) AS n_lines, {money("sum(closing)")} AS amount
FROM (SELECT DISTINCT * EXCLUDE (landed_at) FROM lines) GROUP BY ALL"""

STREAM_QUALITY_WINDOWS = f"""WITH {LINES_CTE}, {MASTER_CTE},
windows AS (SELECT *, landed_at::DATE - unnest(range(7))::INT AS window_start FROM lines)
SELECT window_start, count(*) AS n_lines, count(*) FILTER (NOT has_period) AS n_undated,
       count(*) - count(closing) AS n_no_amount, count(*) FILTER (closing < 0) AS n_negative,
       count(*) - count(row_id) AS n_unregistered
FROM windows LEFT JOIN master USING (registro_ans) GROUP BY 1"""

STREAM_STATE_LEADERBOARD = f"""WITH {CONSOLIDATED_CTE}
SELECT ano, trimestre,
       row_number() OVER (PARTITION BY ano, trimestre ORDER BY sum(valor_despesas) DESC, uf)::INT AS pos,
       uf, {money("sum(valor_despesas)")} AS total
FROM consolidated GROUP BY ano, trimestre, uf QUALIFY pos <= 5"""

STREAM_REGISTRY_MASTER = f"""WITH {MASTER_CTE}
SELECT registro_ans, row_id, file_rank, cnpj, razao_social, modalidade, uf FROM master"""
