"""DuckDB reference queries for the ledger jobs."""

from quarterbook.plans.common_sql import (
    CLAIMS_CTE,
    FILLED_ATTRIBUTES,
    LINES_CTE,
    MASTER_CTE,
    parse_date,
    money,
)

PERIOD_TAGGING = f"""WITH {LINES_CTE}
SELECT archive_name, ano, trimestre, has_period, count(*) AS n_lines FROM lines GROUP BY ALL"""

AMOUNT_NORMALISE = f"""WITH {LINES_CTE}
SELECT archive_name, member_name, row_pos, opening, closing,
       (vl_saldo_inicial IS NULL) <> (opening IS NULL) OR (vl_saldo_final IS NULL) <> (closing IS NULL) AS unreadable
FROM lines"""

ENRICHED_CLAIMS_LINES = f"""WITH {CLAIMS_CTE}, {MASTER_CTE}
SELECT archive_name, member_name, row_pos, registro_ans, ano, trimestre, closing AS amount,
       row_id IS NOT NULL AS matched, {FILLED_ATTRIBUTES}
FROM claims LEFT JOIN master USING (registro_ans)"""

MONEY_RECONCILIATION = f"""WITH {LINES_CTE}, {MASTER_CTE}
SELECT archive_name,
       CASE WHEN NOT has_period THEN 'undated' WHEN NOT is_claims THEN 'not_claims'
            WHEN closing IS NULL THEN 'no_amount' WHEN closing = 0 THEN 'zero'
            WHEN row_id IS NULL THEN 'orphan' ELSE 'matched' END AS outcome,
       count(*) AS n_lines, {money("sum(closing)")} AS amount
FROM lines LEFT JOIN master USING (registro_ans) GROUP BY ALL"""

DUPLICATE_LINES_AUDIT = f"""WITH {LINES_CTE},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY archive_name, registro_ans, account
                                 ORDER BY landed_at, member_name, row_pos) AS nth
    FROM lines WHERE registro_ans IS NOT NULL AND account IS NOT NULL)
SELECT archive_name, registro_ans, account, count(*) AS n_lines,
       count(DISTINCT (member_name, row_pos)) AS n_positions, count(DISTINCT closing) AS n_amounts,
       CASE WHEN n_amounts > 1 THEN 'conflicting' WHEN n_positions = 1 THEN 'redelivered' ELSE 'retyped' END AS kind,
       {money("sum(closing) FILTER (nth > 1)")} AS excess
FROM numbered GROUP BY 1, 2, 3 HAVING n_lines > 1"""

RESTATEMENT_DIFF = f"""WITH {CLAIMS_CTE},
editions AS (
    SELECT registro_ans, ano, trimestre, archive_name, max(landed_at) AS landed, {money("sum(closing)")} AS amount
    FROM claims WHERE registro_ans IS NOT NULL GROUP BY ALL)
SELECT registro_ans, ano, trimestre, count(*) AS n_editions,
       first(archive_name ORDER BY landed, archive_name) AS first_archive,
       first(amount ORDER BY landed, archive_name) AS first_amount,
       last(archive_name ORDER BY landed, archive_name) AS last_archive,
       last(amount ORDER BY landed, archive_name) AS last_amount,
       {money("last_amount - first_amount")} AS difference, {money("sum(amount) - last_amount")} AS superseded_amount
FROM editions GROUP BY 1, 2, 3 HAVING n_editions > 1"""

REFERENCE_DATE_AUDIT = f"""WITH {LINES_CTE},
days AS (SELECT archive_name, ano, trimestre, {parse_date("data_ref")} AS dated FROM lines),
likely AS (
    SELECT archive_name, year(dated)::INT AS likely_ano, quarter(dated)::INT AS likely_trimestre
    FROM days WHERE dated IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY archive_name
                               ORDER BY count(*) DESC, likely_ano DESC, likely_trimestre DESC) = 1)
SELECT archive_name, count(*) AS n_lines, count(*) - count(dated) AS n_no_date,
       count(*) FILTER (year(dated) = ano AND quarter(dated) = trimestre) AS n_agree, likely_ano, likely_trimestre,
       likely_ano IS NOT NULL AND (likely_ano = ano AND likely_trimestre = trimestre) IS NOT TRUE AS suspect
FROM days LEFT JOIN likely USING (archive_name) GROUP BY ALL"""

ORPHAN_KEY_MATCHES = f"""WITH {CLAIMS_CTE}, {MASTER_CTE},
orphans AS (
    SELECT registro_ans, count(*) AS n_lines, count(DISTINCT (ano, trimestre)) AS n_quarters,
           {money("sum(closing)")} AS amount
    FROM claims ANTI JOIN master USING (registro_ans) GROUP BY 1)
SELECT o.*, count(m.row_id) AS n_candidates, first(m.registro_ans ORDER BY file_rank, row_id) AS suggested_key,
       first(m.razao_social ORDER BY file_rank, row_id) AS suggested_name
FROM orphans o LEFT JOIN master m ON ltrim(o.registro_ans, '0') = ltrim(m.registro_ans, '0') GROUP BY ALL"""

FILINGS_OUTSIDE_REGISTRATION = f"""WITH {CLAIMS_CTE}, {MASTER_CTE},
judged AS (
    SELECT *, make_date(ano, trimestre * 3 - 2, 1) AS first_day,
           CASE WHEN first_day + INTERVAL 3 MONTH <= registered_on THEN 'before_registration'
                WHEN first_day > cancelled_on THEN 'after_cancellation' END AS finding
    FROM claims JOIN master USING (registro_ans))
SELECT registro_ans, ano, trimestre, finding,
       CASE finding WHEN 'before_registration' THEN registered_on ELSE cancelled_on END AS boundary,
       {money("sum(closing)")} AS amount
FROM judged WHERE finding IS NOT NULL GROUP BY ALL"""

SALES_REGION_EXPENSES = f"""WITH {CLAIMS_CTE}, {MASTER_CTE}
SELECT ano, trimestre,
       CASE regiao_de_comercializacao WHEN '1' THEN 'national' WHEN '2' THEN 'state_group' WHEN '3' THEN 'single_state'
            WHEN '4' THEN 'capital' WHEN '5' THEN 'town_group' WHEN '6' THEN 'other_town' ELSE 'unknown' END AS reach,
       count(DISTINCT registro_ans) AS n_entities, {money("sum(closing)")} AS total,
       {money("sum(closing) FILTER (file_rank = 1)")} AS cancelled_total
FROM claims LEFT JOIN master USING (registro_ans) GROUP BY ALL"""

KEY_NORMALISE = f"WITH {LINES_CTE} SELECT reg_ans, registro_ans, count(*) AS n_lines FROM lines GROUP BY ALL"

CLAIMS_FILTER = f"""WITH {LINES_CTE}
SELECT archive_name, member_name, row_pos, registro_ans, ano, trimestre, closing AS amount
FROM lines WHERE has_period AND is_claims"""

CLAIMS_DEVELOPMENT = f"""WITH {CLAIMS_CTE},
filed AS (FROM claims WHERE registro_ans IS NOT NULL),
months AS (
    SELECT ano, trimestre, last_day(unnest(generate_series(
        date_trunc('month', min(landed_at)), (SELECT max(landed_at) FROM filed), INTERVAL 1 MONTH))) AS as_of
    FROM filed GROUP BY ano, trimestre),
editions AS (
    SELECT ano, trimestre, as_of, registro_ans, archive_name, sum(closing) AS amount, max(landed_at) AS last_landed
    FROM months JOIN filed USING (ano, trimestre) WHERE landed_at::DATE <= as_of GROUP BY ALL),
filings AS (
    SELECT ano, trimestre, as_of, registro_ans, count(*) AS n_archives,
           last(amount ORDER BY last_landed, archive_name) AS amount
    FROM editions GROUP BY ALL),
known AS (
    SELECT ano, trimestre, as_of, count(*) AS n_entities, count(*) FILTER (n_archives > 1) AS n_restated,
           {money("sum(amount)")} AS total
    FROM filings GROUP BY ALL)
SELECT *, total::DOUBLE / nullif(arg_max(total, as_of) OVER (PARTITION BY ano, trimestre), 0) AS final_share
FROM known"""
