"""Shared DuckDB expressions and CTEs for the ``*_sql`` modules.

Those modules define each job's expected result as a reference query. The queries favour simplicity over
scalability and share no code with the jobs, so the tests can use them as an independent check.
"""


def trim_whitespace(text: str) -> str:
    whitespace_pattern = r"[\t-\r\x{85}\p{Z}]+"
    return f"regexp_replace({text}, '^{whitespace_pattern}|{whitespace_pattern}$', '', 'g')"


def normalize_text(text: str) -> str:
    return rf"upper(regexp_replace({trim_whitespace(text)}, '[\t-\r\x{{85}}\p{{Z}}]+', ' ', 'g'))"


def whole(text: str) -> str:
    return f"CASE WHEN regexp_full_match({trim_whitespace(text)}, '[0-9]{{1,18}}') THEN {trim_whitespace(text)}::BIGINT END"


def is_number(text: str) -> str:
    return rf"regexp_full_match({text}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"


def number(text: str, precision: int = 18) -> str:
    rounded = f"round(try_cast({text} AS DECIMAL(38,18)), 2)"
    return f"CASE WHEN {is_number(text)} THEN try_cast({rounded} AS DECIMAL({precision},2)) END"


def parse_local_number(text: str) -> str:
    return number(f"replace(replace({text}, '.', ''), ',', '.')")


def parse_date(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d|\d\d/\d\d/\d{{4}}') AND {text} NOT LIKE '%0000%'
                     THEN try_strptime({text}, ['%Y-%m-%d', '%d/%m/%Y'])::DATE END"""


def extract_period(name: str) -> str:
    return f"""try_cast(regexp_extract({name}, '20[0-9][0-9]') AS INT) AS ano,
               try_cast(regexp_extract({name}, '([1-4])[tT]', 1) AS INT) AS trimestre"""


def money(amount: str) -> str:
    return f"coalesce({amount}, 0)::DECIMAL(28,2)"


def divide_rounded(dividend: str, divisor: str) -> str:
    """Divide and round half away from zero to two decimal places.

    Uses integer arithmetic because DuckDB divides decimals as doubles.
    """
    numerator = f"(({dividend})::DECIMAL(32,2) * 10000)::HUGEINT"
    denominator = f"(({divisor})::DECIMAL(32,2) * 100)::HUGEINT"
    return f"((sign({numerator}) * ((2 * abs({numerator}) + {denominator}) // (2 * {denominator})))::DECIMAL(30,0) * 0.01)::DECIMAL(28,2)"


def tax_id_status(tax_id: str) -> str:
    digits = f"regexp_replace({tax_id}, '[^0-9]', '', 'g')"

    def is_valid_check_digit(position: int) -> str:
        remainder = f"list_sum([(ascii({digits}[i]) - 48) * (({position} - 1 - i) % 8 + 2) FOR i IN range(1, {position})]) % 11"
        return f"ascii({digits}[{position}]) - 48 = CASE WHEN {remainder} < 2 THEN 0 ELSE 11 - {remainder} END"

    return f"""CASE WHEN {tax_id} IS NULL THEN 'missing' WHEN length({digits}) <> 14 THEN 'length'
                    WHEN replace({digits}, {digits}[1], '') = '' THEN 'repeated'
                    WHEN {is_valid_check_digit(13)} AND {is_valid_check_digit(14)} THEN 'valid' ELSE 'check_digit' END"""


LINES_CTE = f"""lines AS (
    SELECT *, {trim_whitespace("reg_ans")} AS registro_ans, {trim_whitespace("cd_conta_contabil")} AS account,
           {extract_period("archive_name")}, ano IS NOT NULL AND trimestre IS NOT NULL AS has_period,
           {parse_local_number("vl_saldo_inicial")} AS opening, {parse_local_number("vl_saldo_final")} AS closing,
           coalesce(descricao ILIKE '%evento%' OR descricao ILIKE '%sinistro%', false) AS is_claims
    FROM ledger_lines)"""

CLAIMS_CTE = f"{LINES_CTE}, claims AS (SELECT * FROM lines WHERE has_period AND is_claims AND closing <> 0)"

MASTER_CTE = f"""keyed AS (
    SELECT *, {trim_whitespace("registro_operadora")} AS registro_ans,
           {parse_date("data_registro_ans")} AS registered_on, {parse_date("data_descredenciamento")} AS cancelled_on
    FROM registry_rows WHERE registro_operadora IS NOT NULL),
master AS (SELECT * FROM keyed QUALIFY row_number() OVER (PARTITION BY registro_ans ORDER BY file_rank, row_id) = 1)"""

FILLED_ATTRIBUTES = """coalesce(cnpj, 'NAO_ENCONTRADO') AS cnpj,
    coalesce(razao_social, 'OPERADORA_NAO_IDENTIFICADA') AS razao_social,
    coalesce(modalidade, 'DESCONHECIDA') AS modalidade, coalesce(uf, 'XX') AS uf"""

CONSOLIDATED_CTE = f"""{CLAIMS_CTE}, {MASTER_CTE},
sums AS (
    SELECT registro_ans, ano, trimestre, {FILLED_ATTRIBUTES}, count(*) AS n_lines,
           {money("sum(closing)")} AS valor_despesas
    FROM claims LEFT JOIN master USING (registro_ans) GROUP BY ALL),
consolidated AS (
    SELECT *, {tax_id_status("cnpj")} = 'valid' AS cnpj_valido, {trim_whitespace("razao_social")} <> '' AS razao_social_valida,
           valor_despesas > 0 AS valor_valido, cnpj_valido AND razao_social_valida AND valor_valido AS registro_conforme
    FROM sums),
published AS (SELECT * FROM consolidated WHERE EXISTS (FROM master))"""

EXPENSES_CTE = f"""expenses AS (
    SELECT * REPLACE (coalesce({number("valor_despesas")}, 0)::DECIMAL(18,2) AS valor_despesas) FROM report_rows)"""
