"""DuckDB reference queries for the dashboard metrics."""

from quarterbook.plans.common_sql import money
from quarterbook.plans.reports_sql import (
    CONSOLIDATED_REPORT_EXPORT,
    SUMMARY_REPORT_EXPORT,
)

GLOBAL_KPIS = f"""
SELECT {money("sum(valor_despesas)")} AS total_despesas, coalesce(avg(valor_despesas), 0)::DOUBLE AS media_trimestral,
       count(DISTINCT cnpj) AS total_operadoras
FROM ({CONSOLIDATED_REPORT_EXPORT})"""

TOP_STATES = f"""
SELECT row_number() OVER (ORDER BY sum(valor_despesas) DESC, uf)::INT AS pos, uf,
       {money("sum(valor_despesas)")} AS total
FROM ({CONSOLIDATED_REPORT_EXPORT}) GROUP BY uf ORDER BY 1 LIMIT 5"""

ENTITY_DIMENSION = f"""
SELECT DISTINCT ON (cnpj) cnpj, registro_ans, razao_social, uf, modalidade
FROM ({CONSOLIDATED_REPORT_EXPORT}) ORDER BY pos"""

SUMMARY_TOTALS = f"SELECT {money('sum(valor_total)')} AS amount, count(*) AS n_rows FROM ({SUMMARY_REPORT_EXPORT})"

STATE_TOTALS = f"""
SELECT uf, {money("sum(valor_total)")} AS amount, count(*) AS n_rows FROM ({SUMMARY_REPORT_EXPORT}) GROUP BY uf"""

TOP_ENTITIES = f"SELECT pos::INT AS pos, razao_social, uf, valor_total FROM ({SUMMARY_REPORT_EXPORT}) WHERE pos <= 10"
