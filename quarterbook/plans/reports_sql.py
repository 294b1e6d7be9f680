"""DuckDB reference queries for the report jobs that read extracted tables."""

from quarterbook.plans.common_sql import (
    CONSOLIDATED_CTE,
    money,
    number,
    tax_id_status,
    trim_whitespace,
)

CONSOLIDATE_QUARTERLY = f"""WITH {CONSOLIDATED_CTE}
SELECT cnpj, razao_social, registro_ans, modalidade, uf, trimestre, ano, valor_despesas,
       cnpj_valido, razao_social_valida, valor_valido, registro_conforme
FROM published"""

ENTITY_STATE_STATS = f"""
SELECT razao_social, uf, {money("sum(valor_despesas)")} AS valor_total, avg(valor_despesas)::DOUBLE AS media_trimestral,
       coalesce(stddev_samp(valor_despesas), 0) AS desvio_padrao
FROM ({CONSOLIDATE_QUARTERLY}) GROUP BY razao_social, uf"""

CONSOLIDATED_REPORT_EXPORT = f"""
SELECT row_number() OVER (ORDER BY ano, trimestre, razao_social, cnpj, registro_ans NULLS LAST) AS pos, *
FROM ({CONSOLIDATE_QUARTERLY})"""

SUMMARY_REPORT_EXPORT = f"""
SELECT row_number() OVER (ORDER BY valor_total DESC, razao_social, uf) AS pos, * FROM ({ENTITY_STATE_STATS})"""

NONCONFORMING_COUNT = f"""WITH {CONSOLIDATED_CTE}
SELECT ano, trimestre, count(*) AS n_rows, count(*) FILTER (NOT cnpj_valido) AS n_bad_cnpj,
       count(*) FILTER (NOT razao_social_valida) AS n_bad_name, count(*) FILTER (NOT valor_valido) AS n_bad_amount,
       count(*) FILTER (NOT registro_conforme) AS n_invalid,
       {money("sum(valor_despesas) FILTER (NOT registro_conforme)")} AS invalid_amount
FROM published GROUP BY ALL"""

CONFORMITY_FLAGS = f"""
SELECT row_id, {tax_id_status("cnpj")} = 'valid' AS cnpj_valido,
       ({trim_whitespace("razao_social")} <> '') IS TRUE AS razao_social_valida,
       ({number("valor_despesas")} > 0) IS TRUE AS valor_valido,
       cnpj_valido AND razao_social_valida AND valor_valido AS registro_conforme
FROM report_rows"""
