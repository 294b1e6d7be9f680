"""DuckDB reference queries for the registry jobs."""

from quarterbook.plans.common_sql import (
    MASTER_CTE,
    tax_id_status,
    trim_whitespace,
    normalize_text,
)

REGISTRY_DEDUP = f"""WITH {MASTER_CTE}
SELECT registro_ans, row_id, file_rank, cnpj, razao_social, modalidade, uf,
       (SELECT count(*) FROM keyed WHERE keyed.registro_ans = master.registro_ans) AS n_rows
FROM master"""

REGISTRY_NEWEST_MASTER = f"""WITH {MASTER_CTE}
SELECT registro_ans, row_id, cnpj, razao_social, modalidade, uf, registered_on, cancelled_on,
       row_id NOT IN (SELECT row_id FROM master) AS differs
FROM keyed
QUALIFY row_number() OVER (PARTITION BY registro_ans ORDER BY registered_on DESC NULLS LAST, file_rank, row_id) = 1"""

TAX_ID_AUDIT = f"""WITH judged AS (
    SELECT *, regexp_replace(cnpj, '[^0-9]', '', 'g') AS digits, {tax_id_status("cnpj")} AS verdict FROM registry_rows)
SELECT row_id, digits, verdict,
       CASE WHEN verdict = 'valid'
            THEN count(DISTINCT {trim_whitespace("registro_operadora")}) OVER (PARTITION BY digits) END AS n_entities
FROM judged"""

REGISTRY_CHURN = f"""WITH {MASTER_CTE},
lives AS (
    SELECT coalesce(modalidade, 'DESCONHECIDA') AS modalidade,
           year(registered_on) AS entered, year(cancelled_on) AS exited
    FROM master WHERE registered_on IS NOT NULL AND (cancelled_on < registered_on) IS NOT TRUE),
years AS (
    SELECT *, unnest((SELECT range(min(entered), max(greatest(entered, exited)) + 1) FROM lives)) AS ano FROM lives)
SELECT modalidade, ano::INT AS ano, count(*) FILTER (entered = ano) AS n_entered,
       count(*) FILTER (exited = ano) AS n_exited,
       count(*) FILTER (entered <= ano AND (exited <= ano) IS NOT TRUE) AS n_active
FROM years GROUP BY 1, 2"""

ENTITY_GROUPS = f"""WITH RECURSIVE {MASTER_CTE},
entities AS (
    SELECT registro_ans, nullif({normalize_text("razao_social")}, '') AS name,
           CASE WHEN {tax_id_status("cnpj")} = 'valid' THEN regexp_replace(cnpj, '[^0-9]', '', 'g')[:8] END AS root
    FROM master),
links AS (
    SELECT a.registro_ans AS a, b.registro_ans AS b
    FROM entities a JOIN entities b ON a.name = b.name OR a.root = b.root),
reached(registro_ans, other) AS (
    SELECT registro_ans, registro_ans FROM entities
    UNION SELECT registro_ans, b FROM reached JOIN links ON a = other)
SELECT registro_ans, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY 1"""

SIMILAR_ENTITY_NAMES = f"""WITH {MASTER_CTE},
names AS (SELECT registro_ans, {normalize_text("razao_social")} AS name FROM master),
grams AS (
    SELECT DISTINCT registro_ans, unnest([substr(name, i, 3) FOR i IN range(1, length(name) - 1)]) AS gram FROM names),
sized AS (SELECT *, count(*) OVER (PARTITION BY registro_ans) AS size FROM grams)
SELECT a.registro_ans AS key_a, b.registro_ans AS key_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a JOIN sized b ON a.gram = b.gram AND a.registro_ans < b.registro_ans
GROUP BY 1, 2, a.size, b.size HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))"""
