"""Job tests on small synthetic inputs with hand-computed expected results."""

import json
import math
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from quarterbook.jobs import JOBS
from tests.builders import records, write_tables
from tests.compare import assert_rows_equal, collect_rows


def make_facts(*rows: tuple) -> list[dict]:
    return records(
        "registro_ans ano trimestre valor_despesas",
        *((*row[:3], Decimal(row[3])) for row in rows),
    )


def assert_rows_with_float_amounts(actual, expected: list[tuple]) -> None:
    """Assert that rows match after converting the actual Decimal values to floats."""
    assert_rows_equal(
        [
            tuple(float(v) if isinstance(v, Decimal) else v for v in row)
            for row in collect_rows(actual)
        ],
        expected,
    )


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, *job_args, **tables: JOBS[job_name](
        spark, write_tables(tmp_path, **tables), *job_args
    )


def test_abc_curve_class_boundaries(run):
    rows = make_facts(
        (1, 2024, 1, 90),
        (1, 2024, 2, -10),
        (2, 2024, 1, 15),
        (3, 2024, 1, 5),
        (4, 2024, 1, 0),
    )
    curve_df = run(
        "abc_curve",
        expense_facts=rows,
        entity_dim=records("registro_ans razao_social", (1, "ALFA")),
    )
    expected = [
        (1, 1, "ALFA", 80.0, 80.0, 0.8, "A"),
        (2, 2, None, 15.0, 95.0, 0.95, "B"),
    ]
    assert_rows_with_float_amounts(
        curve_df, [*expected, (3, 3, None, 5.0, 100.0, 1.0, "C")]
    )


def test_cube_counts_distinct_entities_across_periods(run):
    rows = make_facts((1, 2024, 1, 1), (1, 2024, 2, 1), (2, 2024, 1, "0.01"))
    cube_df = run(
        "expense_cube",
        expense_facts=rows,
        entity_dim=records("registro_ans uf", (1, "SP")),
    )
    assert cube_df.count() == 2 * (3 + 2 + 2 + 1)
    all_periods_df = cube_df.filter("period IS NULL AND modalidade IS NULL").drop(
        "period", "modalidade"
    )
    assert_rows_with_float_amounts(
        all_periods_df,
        [("SP", 2.0, 2, 1, 2.0), ("XX", 0.01, 1, 1, 0.01), (None, 2.01, 3, 2, 1.01)],
    )


def test_concentration_ignores_non_positive_amounts(run):
    rows = make_facts(
        *(
            (key, 2024, 1, amount)
            for key, amount in enumerate([50, 20, 10, 10, 10, -5])
        ),
        (0, 2024, 2, 7),
    )
    result_df = run("market_concentration", expense_facts=rows, entity_dim=[])
    assert_rows_with_float_amounts(
        result_df,
        [
            ("XX", 2024, 1, 5, 100.0, 3200.0, 0.9),
            ("XX", 2024, 2, 1, 7.0, 10_000.0, 1.0),
        ],
    )


def test_outlier_score_uses_median_absolute_deviation(run):
    # The log2 changes are 0, 1, 2, 3 and 10, so the median is 2 and the median absolute deviation is 1.
    current_amounts = enumerate([1, 2, 4, 8, 1024])
    rows = make_facts(
        *(
            row
            for key, amount in current_amounts
            for row in [(key, 2023, 1, 1), (key, 2024, 1, amount)]
        )
    )
    result_df = run("peer_outliers", expense_facts=rows, entity_dim=[])
    assert_rows_equal(result_df, [(4, 2024, 1, "DESCONHECIDA", 1024.0, 0.6745 * 8)])


def test_filing_gaps_span_year_boundary_and_extend_to_latest_quarter(run):
    rows = make_facts(
        (1, 2023, 3, 0), (1, 2024, 2, 5), (1, 2024, 2, 5), (2, 2024, 3, 1)
    )
    assert_rows_equal(
        run("filing_gaps", expense_facts=rows),
        [(1, 20234, 20241, 2, True), (1, 20243, 20243, 1, False)],
    )


def test_standalone_quarter_amount_requires_previous_quarter(run):
    rows = make_facts(
        *((1, 2023, q, 10 * q * q) for q in (1, 2, 3, 4)),
        (1, 2024, 1, 15),
        (1, 2024, 3, 99),
    )
    result_df = (
        run("quarter_own_expenses", expense_facts=rows)
        .filter("ano * 10 + trimestre > 20232")
        .drop("registro_ans")
    )
    expected = [(2023, 3, 90.0, 50.0, None, None), (2023, 4, 160.0, 70.0, 160.0, None)]
    assert_rows_with_float_amounts(
        result_df,
        [
            *expected,
            (2024, 1, 15.0, 15.0, 165.0, 50.0),
            (2024, 3, 99.0, None, None, None),
        ],
    )


def test_audit_counts_violations_per_constraint(run):
    entities = records(
        "registro_operadora uf", ("1", "SP"), ("001", "SP "), ("x", None)
    )
    rows = [
        ("1", "2024", "5", "1,5"),
        ("2", "40000", None, "9999999999999.995"),
        (None, "2024", "1", "1.234,5"),
    ]
    report = records("registro_ans ano trimestre valor_despesas", *rows)
    audit_df = run("constraint_audit", registry_rows=entities, report_rows=report)
    violations = {
        "dim": "key_missing key_repeated uf_width",
        "fact": "key_missing trimestre_missing ano_range trimestre_range amount_missing amount_range foreign_key",
    }
    assert audit_df.count() == 14
    assert_rows_equal(
        audit_df.filter("n_violations > 0"),
        [
            (table, rule, 1)
            for table in violations
            for rule in violations[table].split()
        ],
    )


def test_account_hierarchy_rolls_up_to_nearest_existing_ancestor(run):
    balances = [
        ("4", "10"),
        ("411", "3"),
        ("42", "5"),
        ("421", "5"),
        ("3", "9"),
        ("31", "junk"),
    ]
    lines = records(
        "reg_ans cd_conta_contabil vl_saldo_final",
        *(("1", *balance) for balance in balances),
    )
    assert_rows_with_float_amounts(
        run("account_hierarchy_check", ledger_lines=lines),
        [("1", 2025, 1, "4", 10.0, 2, 8.0, 2.0)],
    )


def test_history_paginates_in_row_id_order(run):
    report = records(
        "row_id cnpj ano valor_despesas",
        (9, "1", "c", "1,5"),
        (2, "1", "a", "1"),
        (5, "1", "b", "2"),
    )
    request_params = [("1", 2, 2), ("1", 3, 2), ("2", None, None), ("1", 0, 2)]
    requests = records(
        "endpoint cnpj page_no page_size",
        *(("history", *params) for params in request_params),
    )
    last_page = [{"ano": "c", "trimestre": None, "valor_despesas": Decimal("0.00")}]
    expected = [
        (1, "ok", 3, 2, last_page),
        (2, "ok", 3, 2, []),
        (3, "ok", 0, 0, []),
        (4, "invalid", None, None, None),
    ]
    assert_rows_equal(
        run("entity_history", report_rows=report, read_requests=requests), expected
    )


def test_search_uses_only_first_name_per_tax_id(run):
    report = records(
        "cnpj razao_social",
        ("3", "BETA"),
        ("1", "ALFA"),
        ("1", "ZETA"),
        ("2", None),
        (None, "ETA"),
    )
    request_params = [
        ("ETA", None, None),
        (None, 2, 3),
        ("^2", 1, 1),
        ("(", 1, 1),
        ("(", 1, 101),
    ]
    requests = records(
        "endpoint search_term page_no page_size",
        *(("list", *params) for params in request_params),
    )
    expected = [
        (1, "ok", 2, 1, ["3", None]),
        (2, "ok", 4, 2, ["2"]),
        (3, "ok", 1, 1, ["2"]),
    ]
    expected += [(4, "error", None, None, None), (5, "invalid", None, None, None)]
    assert_rows_equal(
        run("entity_search_pages", report_rows=report, read_requests=requests), expected
    )


REPORT_ROWS = records(
    "registro_ans ano trimestre cnpj razao_social uf valor_despesas",
    ("1", "2024", "1", "1", "ALFA", "SP", "10"),
    ("1", "2024", "2", "1", "ALFA", "SP", "30"),
    ("9", "2024", "1", "2", "BETA", "RJ", "50"),
    ("9", "2024", "2", "2", "BETA", "RJ", "junk"),
)


def test_star_schema_load_includes_unregistered_entities_and_reports_oversized_values(
    run, store
):
    entities = records("registro_operadora uf", ("1", "SPX"))
    run("star_schema_load", store.path, report_rows=REPORT_ROWS, registry_rows=entities)
    expected = [
        ("ALFA", "SP", 40.0, 20.0, math.sqrt(200)),
        ("BETA", "RJ", 50.0, 50.0, 0.0),
    ]
    assert_rows_with_float_amounts(store.table("summary_mart").read(), expected)
    assert_rows_equal(store.table("over_wide_values").read(), [(1, "uf", 2, "SPX")])


def test_json_export_writes_statistics_document(run, store):
    run("nested_json_export", store.path, report_rows=REPORT_ROWS)
    [json_path] = Path(store.path, "statistics_document").glob("*/part-*.json")
    assert json.loads(json_path.read_text()) == {
        "total_despesas": 90,
        "media_trimestral": 22.5,
        "total_operadoras": 2,
        "top_5_uf": [{"uf": "RJ", "total": 50}, {"uf": "SP", "total": 40}],
    }


def test_attribute_history_ignores_placeholders_and_versions_reverted_values(
    run, store
):
    rows = [
        ("1", "ALFA"),
        ("2", "OPERADORA_NAO_IDENTIFICADA"),
        ("3", "ALFA"),
        ("3", "BETA"),
        ("4", "ALFA"),
        ("5", "X"),
    ]
    report = records(
        "registro_ans ano trimestre razao_social",
        *((" 01", "2024", *row) for row in rows),
    )
    versions_df = run("entity_attribute_history", store.path, report_rows=report).drop(
        "cnpj", "modalidade", "uf"
    )
    assert_rows_equal(
        versions_df,
        [
            (1, 1, 20241, 20243, "ALFA"),
            (1, 2, 20243, 20244, "BETA"),
            (1, 3, 20244, None, "ALFA"),
        ],
    )
    assert_rows_equal(
        store.table("unplaced_report_rows").read().select("row_id"), [(6,)]
    )


def test_republished_filing_supersedes_original_from_landing_month(run):
    rows = [
        ("1", "1T2025.zip", 4, "100"),
        ("1", "1T2025_v2.zip", 6, "30"),
        ("2", "1T2025.zip", 6, "20"),
    ]
    lines = [
        (key, name, datetime(2025, month, 30, 23), amount, "EVENTO")
        for key, name, month, amount in rows
    ]
    columns = "reg_ans archive_name landed_at vl_saldo_final descricao"
    development_df = run(
        "claims_development", ledger_lines=records(columns, *lines)
    ).drop("ano", "trimestre")
    before_republish = [
        (month_end, 1, 0, 100.0, 2.0)
        for month_end in (date(2025, 4, 30), date(2025, 5, 31))
    ]
    assert_rows_with_float_amounts(
        development_df, [*before_republish, (date(2025, 6, 30), 2, 1, 50.0, 1.0)]
    )
