"""DuckDB SQL reference queries for the serving layer."""

from quarterbook.plans.common_sql import EXPENSES_CTE, money

ENTITIES_CTE = f"""{EXPENSES_CTE},
firsts AS (
    SELECT cnpj, registro_ans, razao_social, uf, modalidade, count(*) OVER tax_id AS n_rows,
           {money("sum(valor_despesas) OVER tax_id")} AS total
    FROM expenses WINDOW tax_id AS (PARTITION BY cnpj) QUALIFY row_id = min(row_id) OVER tax_id),
entities AS (SELECT row_number() OVER (ORDER BY razao_social NULLS LAST, cnpj NULLS LAST) AS pos, * FROM firsts)"""

_HISTORIES_CTE = f"""{EXPENSES_CTE},
histories AS (
    SELECT cnpj, list(struct_pack(ano, trimestre, valor_despesas) ORDER BY row_id) AS items
    FROM expenses WHERE cnpj IS NOT NULL GROUP BY cnpj)"""


def _build_pagination_query(items_alias: str) -> str:
    return f"""
SELECT request_id, status, len(items) AS total_items, ceil(len(items) / size)::BIGINT AS total_pages,
       items[(page - 1) * size + 1 : page * size] AS {items_alias}
FROM (SELECT * REPLACE (CASE WHEN status = 'ok' THEN coalesce(items, []) END AS items) FROM answered)"""


SERVING_TABLES_LOAD = f"WITH {ENTITIES_CTE} SELECT * FROM entities"

ENTITY_LOOKUP = f"""WITH {ENTITIES_CTE}
SELECT request_id, pos IS NOT NULL AS found, registro_ans, razao_social, uf, modalidade
FROM read_requests LEFT JOIN entities USING (cnpj) WHERE endpoint = 'detail'"""

ENTITY_HISTORY = f"""WITH {_HISTORIES_CTE},
answered AS (
    SELECT request_id, items, coalesce(page_no, 1)::BIGINT AS page, coalesce(page_size, 100) AS size,
           CASE WHEN least(page, size) < 1 THEN 'invalid' ELSE 'ok' END AS status
    FROM read_requests LEFT JOIN histories USING (cnpj) WHERE endpoint = 'history')
{_build_pagination_query("entries")}"""

# DuckDB's regex engine matches Java's on typical search terms, but lacks lookaround and accepts a stray brace.
_HAS_INVALID_BRACE = (
    r"regexp_matches(regexp_replace(term, '\\[px]\{|\\.', '', 'g'), '\{([^0-9]|$)')"
)
_MATCHES_CTE = f"""{ENTITIES_CTE},
asked AS (
    SELECT request_id, lower(coalesce(search_term, '')) AS term, coalesce(page_no, 1)::BIGINT AS page,
           coalesce(page_size, 10) AS size
    FROM read_requests WHERE endpoint = 'list'),
terms AS MATERIALIZED (
    SELECT DISTINCT term FROM asked WHERE try(regexp_matches('', term)) IS NOT NULL AND NOT {_HAS_INVALID_BRACE}),
matches AS (
    FROM terms JOIN entities ON term = '' OR regexp_matches(lower(razao_social), term) OR regexp_matches(cnpj, term))"""

ENTITY_SEARCH = f"WITH {_MATCHES_CTE} SELECT term AS pattern, razao_social, cnpj, true AS is_decided FROM matches"

ENTITY_SEARCH_PAGES = f"""WITH {_MATCHES_CTE},
lists AS (SELECT term, list(cnpj ORDER BY pos) AS items FROM matches GROUP BY term),
answered AS (
    SELECT *, CASE WHEN page < 1 OR size < 1 OR size > 100 THEN 'invalid'
                   WHEN term IN (FROM terms) THEN 'ok' ELSE 'error' END AS status
    FROM asked LEFT JOIN lists USING (term))
{_build_pagination_query("cnpjs")}"""

ENTITY_PAGE = f"""WITH {ENTITIES_CTE},
paged AS (SELECT *, ceil(pos / 10)::INT AS page, count(*) OVER () AS n FROM entities)
SELECT page, list(struct_pack(cnpj, registro_ans, razao_social, uf, modalidade) ORDER BY pos) AS data,
       {{'total_items': n, 'page': page, 'limit': 10, 'total_pages': ceil(n / 10)::BIGINT}} AS meta
FROM paged GROUP BY page, n"""

MARKET_STATISTICS = f"""WITH {EXPENSES_CTE},
states AS (SELECT uf, {money("sum(valor_despesas)")} AS total FROM expenses WHERE uf IS NOT NULL GROUP BY uf)
SELECT {money("sum(valor_despesas)")} AS total_despesas, coalesce(avg(valor_despesas), 0)::DOUBLE AS media_trimestral,
       count(DISTINCT [cnpj]) AS total_operadoras,
       (SELECT coalesce(list(states ORDER BY total DESC, uf)[:5], []) FROM states) AS top_5_uf
FROM expenses"""

NESTED_JSON_EXPORT = f"""WITH {_HISTORIES_CTE},
counted AS (SELECT *, ceil(len(items) / 100)::BIGINT AS n_pages FROM histories),
paged AS (SELECT *, unnest(range(1, n_pages + 1))::INT AS page FROM counted)
SELECT cnpj, page, items[page * 100 - 99 : page * 100] AS data,
       {{'total_items': len(items), 'page': page, 'limit': 100, 'total_pages': n_pages}} AS meta
FROM paged"""

CURRENCY_REPORT = f"""WITH {EXPENSES_CTE}
SELECT row_id, valor_despesas AS amount,
       concat(CASE WHEN amount < 0 THEN '-' END, 'R$', chr(160),
              replace(format('{{:,}}', trunc(abs(amount))::BIGINT), ',', '.'),
              ',', right(amount::TEXT, 2)) AS amount_text
FROM expenses"""
