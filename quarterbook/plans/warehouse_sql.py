"""DuckDB SQL reference queries for the warehouse jobs."""

from quarterbook.plans.analyses_sql import (
    ABOVE_MEAN_QUARTERS,
    STATE_DISTRIBUTION,
    TOP_GROWTH,
)
from quarterbook.plans.common_sql import (
    CLAIMS_CTE,
    CONSOLIDATED_CTE,
    EXPENSES_CTE,
    is_number,
    money,
    number,
    whole,
)

_DIMENSION_CTE = f"""numbered AS (SELECT *, {whole("registro_operadora")} AS entity FROM registry_rows),
dimension AS (
    SELECT entity, cnpj, razao_social, modalidade, uf FROM numbered WHERE entity IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY entity ORDER BY file_rank, row_id) = 1)"""

STAGED_CTE = f"""{_DIMENSION_CTE},
staged AS (
    SELECT row_id, registro_ans, {whole("registro_ans")} AS entity, {whole("ano")} AS y, {whole("trimestre")} AS q,
           replace(valor_despesas, ',', '.') AS dotted, {number("dotted", 15)} AS amount
    FROM report_rows),
judged AS (
    SELECT *, CASE WHEN entity IS NULL THEN 'bad_key' WHEN y IS NULL OR y > 32767 THEN 'bad_year'
                   WHEN q IS NULL OR q NOT IN (1, 2, 3, 4) THEN 'bad_quarter' WHEN amount IS NULL THEN 'bad_amount'
                   WHEN entity NOT IN (SELECT entity FROM dimension) THEN 'orphan' END AS reason
    FROM staged)"""

STAR_SCHEMA_LOAD = f"""WITH {STAGED_CTE}
SELECT row_id, entity AS registro_ans, y::SMALLINT AS ano, q::SMALLINT AS trimestre, amount AS valor_despesas,
       cnpj, razao_social, modalidade, uf
FROM judged JOIN dimension USING (entity) WHERE reason IS NULL"""

FACT_LOAD_REJECTS = f"WITH {STAGED_CTE} SELECT row_id, registro_ans, reason, amount FROM judged WHERE reason IS NOT NULL"

FK_ORPHANS = f"""WITH {STAGED_CTE}
SELECT entity AS registro_ans, count(*) AS n_rows, {money("sum(amount)")} AS amount
FROM judged WHERE reason = 'orphan' GROUP BY entity"""

CONSTRAINT_AUDIT = f"""WITH {STAGED_CTE},
dim AS (
    SELECT count(*) - count(entity) AS key_missing, count(entity) - count(DISTINCT entity) AS key_repeated,
           count(*) FILTER (length(cnpj) > 14) AS cnpj_width,
           count(*) FILTER (length(razao_social) > 255) AS razao_social_width,
           count(*) FILTER (length(modalidade) > 100) AS modalidade_width, count(*) FILTER (length(uf) > 2) AS uf_width
    FROM numbered),
fact AS (
    SELECT count(*) - count(entity) AS key_missing, count(*) - count(y) AS ano_missing,
           count(*) - count(q) AS trimestre_missing, count(*) FILTER (y > 32767) AS ano_range,
           count(*) FILTER (q NOT IN (1, 2, 3, 4)) AS trimestre_range,
           count(*) FILTER ({is_number("dotted")} IS NOT TRUE) AS amount_missing,
           count(*) FILTER ({is_number("dotted")} AND amount IS NULL) AS amount_range,
           count(entity) FILTER (entity NOT IN (SELECT entity FROM dimension)) AS foreign_key
    FROM staged)
SELECT 'dim' AS table_name, * FROM (UNPIVOT dim ON * INTO NAME rule VALUE n_violations)
UNION ALL SELECT 'fact', * FROM (UNPIVOT fact ON * INTO NAME rule VALUE n_violations)"""

LEDGER_TO_WAREHOUSE_ANALYSES = f"""WITH {CONSOLIDATED_CTE}, {_DIMENSION_CTE},
entity_dim AS (SELECT * RENAME (entity AS registro_ans) FROM dimension),
expense_facts AS (
    SELECT entity AS registro_ans, ano, trimestre, valor_despesas
    FROM published JOIN dimension ON entity = {whole("registro_ans")} WHERE abs(valor_despesas) < 10000000000000)
SELECT 'top_growth' AS analysis, pos::BIGINT AS pos, razao_social AS label, crescimento_pct AS measure,
       valor_final AS detail FROM ({TOP_GROWTH})
UNION ALL SELECT 'state_distribution', * FROM ({STATE_DISTRIBUTION})
UNION ALL SELECT 'above_mean_quarters', *, NULL FROM ({ABOVE_MEAN_QUARTERS})"""

DIMENSION_UPSERT = f"""WITH {_DIMENSION_CTE},
compared AS (
    SELECT s.*, d.registro_ans IS NULL AS is_new,
           list_where(['cnpj', 'razao_social', 'modalidade', 'uf'],
                      [s.cnpj IS DISTINCT FROM d.cnpj, s.razao_social IS DISTINCT FROM d.razao_social,
                       s.modalidade IS DISTINCT FROM d.modalidade, s.uf IS DISTINCT FROM d.uf]) AS changed
    FROM dimension s LEFT JOIN entity_dim d ON d.registro_ans = s.entity)
SELECT entity AS registro_ans, cnpj, razao_social, modalidade, uf,
       CASE WHEN is_new THEN 'inserted' WHEN changed = [] THEN 'unchanged' ELSE 'updated' END AS action,
       CASE WHEN is_new THEN [] ELSE changed END AS changed_columns
FROM compared
UNION ALL SELECT *, 'kept', [] FROM entity_dim WHERE registro_ans NOT IN (SELECT entity FROM dimension)"""

FACT_QUARTER_MERGE = f"""WITH {CLAIMS_CTE},
sums AS (
    SELECT {whole("reg_ans")} AS registro_ans, ano, trimestre, sum(closing) AS amount FROM claims GROUP BY 1, 2, 3),
accepted AS (SELECT * FROM sums SEMI JOIN entity_dim USING (registro_ans) WHERE abs(amount) < 10000000000000)
SELECT registro_ans, ano, trimestre, NULL::BIGINT AS old_fact_id, amount::DECIMAL(15,2) AS valor_despesas,
       CASE WHEN count(fact_id) > 0 THEN 'replaced' ELSE 'inserted' END AS action
FROM accepted LEFT JOIN expense_facts USING (registro_ans, ano, trimestre) GROUP BY 1, 2, 3, amount
UNION ALL SELECT registro_ans, ano, trimestre, fact_id, valor_despesas, 'kept'
FROM expense_facts ANTI JOIN accepted USING (registro_ans, ano, trimestre)"""

MART_INCREMENTAL_REFRESH = f"""WITH facts AS (
    SELECT *, rank() OVER (ORDER BY ano DESC, trimestre DESC) = 1 AS is_new FROM expense_facts)
SELECT razao_social, uf, count(*) AS n_facts, {money("sum(valor_despesas)")} AS valor_total,
       avg(valor_despesas)::DOUBLE AS media_trimestral, coalesce(stddev_samp(valor_despesas), 0) AS desvio_padrao,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END AS action
FROM facts JOIN entity_dim USING (registro_ans) WHERE razao_social IS NOT NULL AND uf IS NOT NULL GROUP BY ALL"""

REPORT_WAREHOUSE_RECONCILIATION = f"""WITH {EXPENSES_CTE},
typed AS (
    SELECT {whole("registro_ans")} AS registro_ans, {whole("ano")} AS ano, {whole("trimestre")} AS trimestre,
           valor_despesas
    FROM expenses),
reported AS (
    SELECT registro_ans, ano, trimestre, {money("sum(valor_despesas)")} AS report_amount FROM typed
    WHERE registro_ans IS NOT NULL AND ano <= 32767 AND trimestre IN (1, 2, 3, 4) GROUP BY ALL),
stored AS (
    SELECT registro_ans, ano, trimestre, {money("sum(valor_despesas)")} AS warehouse_amount
    FROM expense_facts SEMI JOIN reported USING (ano, trimestre) GROUP BY ALL)
SELECT registro_ans, ano::INT AS ano, trimestre::INT AS trimestre, report_amount, warehouse_amount,
       {money("coalesce(warehouse_amount, 0) - coalesce(report_amount, 0)")} AS difference,
       CASE WHEN report_amount = warehouse_amount THEN 'equal' WHEN report_amount <> warehouse_amount THEN 'different'
            WHEN report_amount IS NULL THEN 'warehouse_only' ELSE 'report_only' END AS status
FROM reported FULL JOIN stored USING (registro_ans, ano, trimestre)"""

_PLACEHOLDERS = {
    "cnpj": "NAO_ENCONTRADO",
    "razao_social": "OPERADORA_NAO_IDENTIFICADA",
    "modalidade": "DESCONHECIDA",
    "uf": "XX",
}
_LAST_KNOWN_ATTRIBUTES = ", ".join(
    f"'{column}': last_value(nullif({column}, '{placeholder}') IGNORE NULLS) OVER so_far"
    for column, placeholder in _PLACEHOLDERS.items()
)

ENTITY_ATTRIBUTE_HISTORY = f"""WITH numbered AS (
    SELECT *, {whole("registro_ans")} AS entity, {whole("ano")} AS y, {whole("trimestre")} AS q FROM report_rows),
states AS (
    SELECT entity, (y * 10 + q)::INT AS period, {{{_LAST_KNOWN_ATTRIBUTES}}} AS state
    FROM numbered WHERE entity IS NOT NULL AND y <= 32767 AND q BETWEEN 1 AND 4
    WINDOW so_far AS (PARTITION BY entity ORDER BY y, q, row_id)
    QUALIFY row_id = max(row_id) OVER (PARTITION BY entity, y, q)),
changes AS (FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY entity ORDER BY period))
SELECT entity AS registro_ans, (row_number() OVER in_time)::INT AS version, period AS valid_from,
       lead(period) OVER in_time AS valid_to, state.*
FROM changes WINDOW in_time AS (PARTITION BY entity ORDER BY period)"""
