"""DuckDB reference queries for the account jobs."""

from quarterbook.plans.common_sql import (
    LINES_CTE,
    MASTER_CTE,
    money,
    trim_whitespace,
    normalize_text,
)

BALANCES_CTE = f"""{LINES_CTE},
latest AS (
    SELECT * FROM lines WHERE has_period AND registro_ans IS NOT NULL AND account IS NOT NULL
    QUALIFY archive_name = first(archive_name) OVER (PARTITION BY registro_ans, ano, trimestre
                                                     ORDER BY landed_at DESC, archive_name DESC)),
balances AS (
    SELECT registro_ans, ano, trimestre, account, archive_name, descricao, opening, closing, is_claims FROM latest
    QUALIFY row_number() OVER (PARTITION BY registro_ans, ano, trimestre, account
                               ORDER BY landed_at DESC, member_name DESC, row_pos DESC) = 1)"""

ACCOUNT_TREE_CTE = f"""{BALANCES_CTE},
descent AS (
    SELECT registro_ans, ano, trimestre, low.account, low.closing, high.account AS ancestor
    FROM balances low JOIN balances high USING (registro_ans, ano, trimestre)
    WHERE starts_with(low.account, high.account) AND low.account <> high.account),
tree AS (
    SELECT *, (registro_ans, ano, trimestre, account)
              NOT IN (SELECT (registro_ans, ano, trimestre, ancestor) FROM descent) AS is_leaf
    FROM balances)"""

CURRENT_BALANCES = f"WITH {BALANCES_CTE} SELECT * EXCLUDE (is_claims) FROM balances"

LEAF_ACCOUNT_EXPENSES = f"""WITH {ACCOUNT_TREE_CTE}
SELECT registro_ans, ano, trimestre, count(*) FILTER (is_leaf) AS n_leaves,
       {money("sum(closing) FILTER (is_leaf)")} AS leaf_total, {money("sum(closing)")} AS all_levels_total,
       {money("sum(closing) FILTER (NOT is_leaf)")} AS overstated
FROM tree WHERE is_claims AND closing <> 0 GROUP BY ALL"""

SECTOR_TRIAL_BALANCE = f"""WITH {ACCOUNT_TREE_CTE},
levels AS (SELECT *, unnest([1, 2, 3, 4]) AS depth FROM tree WHERE is_leaf AND closing IS NOT NULL)
SELECT ano, trimestre, left(account, depth) AS account, depth, {money("sum(closing)")} AS total,
       count(*) AS n_leaves, count(DISTINCT registro_ans) AS n_entities
FROM levels WHERE depth <= length(account) GROUP BY 1, 2, 3, 4"""

ACCOUNT_HIERARCHY_CHECK = f"""WITH {ACCOUNT_TREE_CTE},
children AS (
    SELECT registro_ans, ano, trimestre, account AS child, closing, max(ancestor) AS parent FROM descent GROUP BY ALL),
parents AS (
    SELECT registro_ans, ano, trimestre, parent AS account, count(*) AS n_children,
           {money("sum(closing)")} AS children_total
    FROM children GROUP BY ALL HAVING count(closing) = count(*))
SELECT registro_ans, ano, trimestre, account, closing, n_children, children_total,
       {money("closing - children_total")} AS difference
FROM parents JOIN balances USING (registro_ans, ano, trimestre, account) WHERE closing <> children_total"""

BALANCE_CONTINUITY = f"""WITH {BALANCES_CTE}
SELECT registro_ans, ano, later.trimestre, account, later.opening, earlier.closing AS previous_closing,
       {money("later.opening::DECIMAL(28,2) - earlier.closing")} AS difference
FROM balances later JOIN balances earlier USING (registro_ans, ano, account)
WHERE later.trimestre = earlier.trimestre + 1 AND later.opening <> earlier.closing"""

LOSS_RATIO = f"""WITH {BALANCES_CTE}, {MASTER_CTE},
filings AS (
    SELECT registro_ans, ano, trimestre, coalesce(modalidade, 'DESCONHECIDA') AS modalidade,
           c.closing AS claims, p.closing AS premiums
    FROM balances c JOIN balances p USING (registro_ans, ano, trimestre) LEFT JOIN master USING (registro_ans)
    WHERE c.account = '41' AND p.account = '31' AND c.closing IS NOT NULL AND p.closing > 0)
SELECT *, claims::DOUBLE / premiums AS ratio, (sum(claims) OVER peers)::DOUBLE / sum(premiums) OVER peers AS peer_ratio
FROM filings WINDOW peers AS (PARTITION BY modalidade, ano, trimestre)"""

ACCOUNT_CATALOG = rf"""WITH repaired AS (
    SELECT {trim_whitespace("cd_conta_contabil")} AS account, descricao,
           array_to_string([printf('%02x', unicode(c)) FOR c IN regexp_extract_all(descricao, '(?s).')], '') AS latin,
           coalesce(CASE WHEN regexp_full_match(descricao, '[\x00-\xff]+') THEN try(decode(unhex(latin))) END,
                    descricao) AS text
    FROM ledger_lines WHERE cd_conta_contabil IS NOT NULL AND descricao IS NOT NULL),
wordings AS (
    SELECT account, {normalize_text("text")} AS wording, count(*) AS n, count(*) FILTER (text <> descricao) AS garbled
    FROM repaired GROUP BY ALL)
SELECT account, first(wording ORDER BY n DESC, wording) AS description, sum(n)::BIGINT AS n_lines,
       count(*) AS n_wordings, sum(garbled)::BIGINT AS n_garbled,
       regexp_matches(description, 'EVENTO|SINISTRO') AS is_claims
FROM wordings GROUP BY account"""
