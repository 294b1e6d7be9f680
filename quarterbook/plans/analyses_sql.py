"""DuckDB reference queries for the warehouse analytics jobs."""

from quarterbook.plans.common_sql import money, divide_rounded

_AMOUNTS_CTE = f"""amounts AS (
    SELECT registro_ans, ano::INT AS ano, trimestre::INT AS trimestre, ano::INT * 4 + trimestre AS step,
           coalesce(uf, 'XX') AS uf, coalesce(modalidade, 'DESCONHECIDA') AS modalidade, razao_social,
           {money("sum(valor_despesas)")} AS amount
    FROM expense_facts LEFT JOIN entity_dim USING (registro_ans) GROUP BY 1, 2, 3, 4, 5, 6, 7)"""

MEAN_COMPARISON_CTE = """compared AS (
    SELECT *, valor_despesas::DECIMAL(19,2) * count(*) OVER quarter > sum(valor_despesas) OVER quarter AS is_above
    FROM expense_facts WINDOW quarter AS (PARTITION BY ano, trimestre))"""

TOP_GROWTH = f"""WITH facts AS (SELECT *, ano::INT * 10 + trimestre AS period FROM expense_facts),
pairs AS (
    SELECT registro_ans, razao_social, a.valor_despesas AS valor_inicial, z.valor_despesas AS valor_final,
           {divide_rounded("(valor_final::DECIMAL(20,2) - valor_inicial) * 100", "valor_inicial")} AS crescimento_pct
    FROM facts a JOIN facts z USING (registro_ans) JOIN entity_dim USING (registro_ans)
    WHERE a.period = (SELECT min(period) FROM facts) AND z.period = (SELECT max(period) FROM facts)
      AND a.valor_despesas > 0)
SELECT row_number() OVER (ORDER BY crescimento_pct DESC, registro_ans, valor_inicial, valor_final)::INT AS pos, *
FROM pairs QUALIFY pos <= 5"""

STATE_DISTRIBUTION = f"""
SELECT row_number() OVER (ORDER BY sum(valor_despesas) DESC, uf NULLS LAST)::INT AS pos, uf,
       {money("sum(valor_despesas)")} AS despesa_total_estado,
       {divide_rounded("sum(valor_despesas)", "count(DISTINCT registro_ans)")} AS media_por_operadora
FROM expense_facts JOIN entity_dim USING (registro_ans) GROUP BY uf QUALIFY pos <= 5"""

ABOVE_MEAN_QUARTERS = f"""WITH {MEAN_COMPARISON_CTE}
SELECT row_number() OVER (ORDER BY count(*) DESC, razao_social NULLS LAST) AS pos, razao_social,
       count(*) AS trimestres_acima_media
FROM compared JOIN entity_dim USING (registro_ans) WHERE is_above GROUP BY razao_social HAVING count(*) >= 2"""

PERIOD_MEAN = f"""WITH {MEAN_COMPARISON_CTE}
SELECT ano::INT AS ano, trimestre::INT AS trimestre, count(*) AS n_facts, count(DISTINCT registro_ans) AS n_entities,
       {money("sum(valor_despesas)")} AS total, {divide_rounded("total", "n_facts")}::DECIMAL(15,2) AS media_geral_trimestre,
       count(*) FILTER (is_above) AS n_above, row_number() OVER (ORDER BY ano, trimestre) = 1 AS is_first,
       row_number() OVER (ORDER BY ano DESC, trimestre DESC) = 1 AS is_last
FROM compared GROUP BY compared.ano, compared.trimestre"""

ABC_CURVE = f"""WITH totals AS (
    SELECT registro_ans, {money("sum(valor_despesas)")} AS total FROM expense_facts GROUP BY 1 HAVING total > 0)
SELECT registro_ans, row_number() OVER largest AS pos, razao_social, total,
       {money("sum(total) OVER largest")} AS running_total,
       running_total::DOUBLE / sum(total) OVER () AS cumulative_share,
       CASE WHEN running_total - total < 0.80 * sum(total) OVER () THEN 'A'
            WHEN running_total - total < 0.95 * sum(total) OVER () THEN 'B' ELSE 'C' END AS abc_class
FROM totals LEFT JOIN entity_dim USING (registro_ans) WINDOW largest AS (ORDER BY total DESC, registro_ans)"""

EXPENSE_CUBE = f"""WITH facts AS (
    SELECT ano::INT * 10 + trimestre AS period, coalesce(uf, 'XX') AS uf,
           coalesce(modalidade, 'DESCONHECIDA') AS modalidade, registro_ans, valor_despesas
    FROM expense_facts LEFT JOIN entity_dim USING (registro_ans))
SELECT period, uf, modalidade, {money("sum(valor_despesas)")} AS total, count(*) AS n_facts,
       count(DISTINCT registro_ans) AS n_entities, {divide_rounded("total", "n_entities")} AS per_entity
FROM facts GROUP BY CUBE (period, uf, modalidade) HAVING n_facts > 0"""

MARKET_CONCENTRATION = f"""WITH {_AMOUNTS_CTE},
shares AS (SELECT *, amount::DOUBLE / sum(amount) OVER (PARTITION BY uf, step) AS share FROM amounts WHERE amount > 0)
SELECT uf, ano, trimestre, count(*) AS n_entities, {money("sum(amount)")} AS total, 10000 * sum(share * share) AS hhi,
       list_sum(max(share, 4)) AS top4_share
FROM shares GROUP BY ALL"""

TOP_ENTITIES_PER_STATE = f"""WITH {_AMOUNTS_CTE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY uf, step ORDER BY amount DESC, registro_ans) AS pos FROM amounts)
SELECT a.uf, a.ano, a.trimestre, a.pos::INT AS pos, a.registro_ans, a.razao_social, a.amount, b.pos AS previous_pos
FROM ranked a LEFT JOIN ranked b ON a.registro_ans = b.registro_ans AND a.step = b.step + 1 WHERE a.pos <= 10"""

AUDIT_SAMPLE = """WITH stretches AS (
    SELECT *, sum(abs(valor_despesas)) OVER (PARTITION BY ano, trimestre ORDER BY fact_id) AS stop,
           sum(abs(valor_despesas)) OVER (PARTITION BY ano, trimestre) AS whole
    FROM expense_facts),
points AS (SELECT *, unnest(range(1, 200, 2))::INT AS odd FROM stretches)
SELECT fact_id, registro_ans, ano::INT AS ano, trimestre::INT AS trimestre, valor_despesas, count(*)::INT AS hits
FROM points WHERE odd * whole > 200 * (stop - abs(valor_despesas)) AND odd * whole <= 200 * stop GROUP BY ALL"""

QUARTER_OWN_EXPENSES = f"""WITH {_AMOUNTS_CTE},
own AS (
    SELECT a.*, (CASE WHEN a.trimestre = 1 THEN a.amount ELSE a.amount - b.amount END)::DECIMAL(28,2) AS own_amount
    FROM amounts a LEFT JOIN amounts b ON a.registro_ans = b.registro_ans AND a.step = b.step + 1)
SELECT a.registro_ans, a.ano, a.trimestre, a.amount AS year_to_date, a.own_amount,
       (SELECT sum(y.own_amount)::DECIMAL(28,2) FROM own y
        WHERE y.registro_ans = a.registro_ans AND y.step BETWEEN a.step - 3 AND a.step
        HAVING count(y.own_amount) = 4) AS trailing_year,
       CASE WHEN b.own_amount > 0
            THEN {divide_rounded("(a.own_amount - b.own_amount) * 100", "b.own_amount")} END AS growth_pct
FROM own a LEFT JOIN own b ON a.registro_ans = b.registro_ans AND a.step = b.step + 4"""

FILING_GAPS = """WITH filed AS (SELECT DISTINCT registro_ans, ano::INT * 4 + trimestre - 1 AS step FROM expense_facts),
due AS (SELECT registro_ans, unnest(range(min(step), (SELECT max(step) + 1 FROM filed))) AS step FROM filed GROUP BY 1),
missed AS (
    SELECT *, (step // 4 * 10 + step % 4 + 1)::INT AS period,
           step - row_number() OVER (PARTITION BY registro_ans ORDER BY step) AS gap
    FROM due ANTI JOIN filed USING (registro_ans, step))
SELECT registro_ans, min(period) AS from_period, max(period) AS to_period, count(*)::INT AS n_quarters,
       max(step) < (SELECT max(step) FROM filed) AS resumed
FROM missed GROUP BY registro_ans, gap"""

PEER_OUTLIERS = f"""WITH {_AMOUNTS_CTE},
cases AS (
    SELECT a.*, (a.amount * 100)::DOUBLE / (b.amount * 100)::DOUBLE AS ratio
    FROM amounts a JOIN amounts b ON a.registro_ans = b.registro_ans AND a.step = b.step + 4
    WHERE a.amount > 0 AND b.amount > 0),
centred AS (SELECT *, ln(ratio) - median(ln(ratio)) OVER (PARTITION BY step, modalidade) AS distance FROM cases)
SELECT registro_ans, ano, trimestre, modalidade, ratio,
       0.6745 * distance / nullif(median(abs(distance)) OVER peers, 0) AS score
FROM centred WINDOW peers AS (PARTITION BY step, modalidade) QUALIFY count(*) OVER peers >= 5 AND abs(score) > 3.5"""

TRIMMED_PERIOD_MEAN = """WITH RECURSIVE kept(pass, ano, trimestre, cents) AS (
    SELECT 0, ano::INT, trimestre::INT, (valor_despesas * 100)::HUGEINT FROM expense_facts
    UNION ALL
    SELECT pass + 1, ano, trimestre, cents FROM (
        SELECT *, count(*) OVER quarter AS n, sum(cents) OVER quarter AS total,
               sum(cents * cents) OVER quarter AS squares
        FROM kept WHERE pass < 10 WINDOW quarter AS (PARTITION BY ano, trimestre))
    WHERE (n * cents - total) * (n * cents - total) <= 9 * (n * squares - total * total)),
passes AS (
    SELECT pass, ano, trimestre, count(*) AS n, avg(cents) / 100 AS mean, stddev_pop(cents) / 100 AS deviation
    FROM kept GROUP BY ALL)
SELECT ano, trimestre, max(n) AS n_facts, min(n) AS n_kept, count(DISTINCT n)::INT - 1 AS rounds,
       arg_max(mean, pass) AS trimmed_mean, arg_max(deviation, pass) AS trimmed_deviation
FROM passes GROUP BY ALL"""

FACT_DIM_JOIN = "SELECT * FROM expense_facts JOIN entity_dim USING (registro_ans)"

PERIOD_BOUNDS = """
SELECT min(ano::INT * 10 + trimestre) AS first_period, max(ano::INT * 10 + trimestre) AS last_period
FROM expense_facts"""

BOUNDARY_PERIOD_ROWS = """
SELECT *, 'first' AS boundary FROM expense_facts QUALIFY rank() OVER (ORDER BY ano, trimestre) = 1
UNION ALL SELECT *, 'last' FROM expense_facts QUALIFY rank() OVER (ORDER BY ano DESC, trimestre DESC) = 1"""

ENDPOINT_PAIRS = f"""WITH ends AS (
    SELECT registro_ans, boundary, {money("sum(valor_despesas)")} AS amount FROM ({BOUNDARY_PERIOD_ROWS}) GROUP BY ALL)
SELECT registro_ans, a.amount AS valor_inicial, z.amount AS valor_final,
       CASE WHEN a.amount > 0 THEN {divide_rounded("(z.amount - a.amount) * 100", "a.amount")} END AS crescimento_pct
FROM ends a JOIN ends z USING (registro_ans) WHERE a.boundary = 'first' AND z.boundary = 'last'
"""

ABOVE_PERIOD_MEAN = f"WITH {MEAN_COMPARISON_CTE} SELECT * EXCLUDE (is_above) FROM compared WHERE is_above"
