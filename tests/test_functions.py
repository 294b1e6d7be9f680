from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quarterbook.core.frames import create_local_df
from quarterbook.functions import money, periods, tax_ids, text
from tests import brute_force

few_examples = settings(max_examples=5, deadline=None, database=None)


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(spark, configure, request):
    """Return a helper asserting that a SQL expression on string column ``x`` maps each key of ``cases`` to its value."""
    configure({"spark.sql.ansi.enabled": request.param})

    def assert_expr_results(sql: str, cases: dict) -> None:
        df = create_local_df(
            spark, [(case,) for case in cases], "x string"
        ).repartition(1)
        assert dict(df.selectExpr("x", sql).collect()) == cases

    return assert_expr_results


def test_parse_ledger_amount_handles_brazilian_number_format(check):
    valid_cases = {
        "1.234.567,89": "1234567.89",
        "-0,50": "-0.50",
        "1234.56": "123456.00",
        "1,7E5": "170000.00",
        "-2,345": "-2.35",
        "0,004": "0.00",
        " +250,5 ": "250.50",
        "5e-3": "0.01",
    }
    invalid_inputs = [
        "1,2,3",
        "R$ 10,00",
        "(5,00)",
        "inf",
        "NaN",
        "-",
        "",
        "e",
        "1e5d",
        "1" + "0" * 16,
        None,
    ]
    invalid_inputs += ["\x011,00", "1,00\x00", "١٢٣", "1 000", "1-"]
    check(
        money.parse_ledger_amount("x"),
        {case: Decimal(value) for case, value in valid_cases.items()}
        | dict.fromkeys(invalid_inputs),
    )


def test_extreme_exponents_do_not_fail_or_hang(check):
    check(
        money.parse_ledger_amount("x"),
        {"1e-999999999": 0, "1e-9999999": 0, "0e50": 0, "1e2147483647": None},
    )


def test_report_and_warehouse_parsers_handle_decimal_comma_differently(check):
    check(money.report_amount("x"), {"12.5": Decimal("12.50"), "12,5": None})
    check(money.parse_serving_amount("x"), {"12,5": 0, None: 0})
    check(
        money.parse_staging_amount("x"),
        {"12,5": Decimal("12.50"), "1.234,5": None, "9999999999999.995": None},
    )


def test_format_currency(check):
    cases = {"1234.5": "R$_1.234,50", "-0.5": "-R$_0,50", "-0.001": "R$_0,00"}
    cases["9999999999999999.99"] = "R$_9.999.999.999.999.999,99"
    expected = {
        amount: formatted.replace("_", "\xa0") for amount, formatted in cases.items()
    }
    check(money.format_currency(money.parse_serving_amount("x")), expected)


def test_format_comma_decimal_avoids_scientific_notation(check):
    check(
        money.format_comma_decimal("double(x)"),
        {"1.2e15": "1200000000000000,00", "0": "0,00", "-1.5e-5": "-0,000015"},
    )


@few_examples
@given(
    st.lists(
        st.tuples(st.integers(-(10**25), 10**25), st.integers(100, 10**25)),
        min_size=1,
        max_size=50,
    )
)
def test_divide_and_round_is_exact(spark, cent_pairs):
    pairs = [*cent_pairs, (201, 200), (-201, 200), (10**22 + 5 * 10**19 - 1, 10**22)]
    amounts = [(Decimal(a) / 100, Decimal(b) / 100) for a, b in pairs]
    df = create_local_df(spark, amounts, "a decimal(28,2), b decimal(28,2)")
    expected = [
        Decimal(int(abs(Fraction(100 * a, b)) + Fraction(1, 2))).copy_sign(a) / 100
        for a, b in pairs
    ]
    assert [
        row[0] for row in df.selectExpr(money.divide_and_round("a", "b")).collect()
    ] == expected


def test_extracts_year_and_quarter_from_archive_name(check):
    cases = {
        "1T2025.zip": [2025, 1],
        "2013-1t.zip": [2013, 1],
        "2024_3trim.zip": [2024, 3],
        "20250117_3T2024.zip": [2025, 3],
        "2024_1_trim.zip": [2024, None],
        "1T1999.zip": [None, 1],
        "5T2025.zip": [2025, None],
    }
    check(f"array({periods.extract_year('x')}, {periods.extract_quarter('x')})", cases)


def test_parse_date_requires_valid_date_in_strict_format(check):
    invalid_inputs = [
        "2023-02-29",
        "31/04/2024",
        "2024-2-29",
        "2024-02-29 ",
        "2024-02-29\n",
        "2024-02-29T00",
        "0000-01-01",
    ]
    valid_cases = dict.fromkeys(["2024-02-29", "29/02/2024"], date(2024, 2, 29))
    check(periods.parse_date("x"), valid_cases | dict.fromkeys([*invalid_inputs, None]))


def test_tax_id_validation_status(check):
    cases = {
        "11222333000181": "valid",
        " 11.222.333/0001-81": "valid",
        "00000000000604": "valid",
        "11222333000180": "check_digit",
        "11222333000171": "check_digit",
        "00000000000000": "repeated",
        "1000136": "length",
        "NAO_ENCONTRADO": "length",
        None: "missing",
    }
    check(tax_ids.verdict(tax_ids.normalize_tax_id("x")), cases)


@few_examples
@given(st.lists(st.integers(1, 10**12 - 1), min_size=1, max_size=10))
def test_check_digits_match_reference_implementation(spark, prefixes):
    ids = [
        f"{prefix:012d}{check_digits:02d}"
        for prefix in prefixes
        for check_digits in range(100)
    ]
    result_df = create_local_df(
        spark, [(tax_id,) for tax_id in ids], "x string"
    ).selectExpr(tax_ids.is_valid("x"))
    assert [row[0] for row in result_df.collect()] == [
        brute_force.is_valid_tax_id(tax_id) for tax_id in ids
    ]


def test_strip_whitespace_trims_all_unicode_whitespace(check):
    spaces = [
        chr(code)
        for code in range(0x3001)
        if chr(code).isspace() and not 0x1C <= code <= 0x1F
    ]
    unchanged = ["\x1f1", "\N{ZERO WIDTH SPACE}1"]
    check(
        text.strip_whitespace("x"),
        {f"{space}0 1{space}": "0 1" for space in spaces}
        | {case: case for case in unchanged},
    )


def test_parse_whole_number(check):
    valid_cases = {"\t007\xa0": 7, "9" * 18: 10**18 - 1}
    check(
        text.parse_whole_number("x"),
        valid_cases | dict.fromkeys(["0" * 19, "+7", "7.0", "1 2", "", "٧", None]),
    )


def test_fix_mojibake_reverses_one_encoding_layer(check):
    # Create mojibake deliberately by decoding UTF-8 bytes as Latin-1.
    garbled_once = "ação".encode().decode("latin-1")
    garbled_twice = garbled_once.encode().decode("latin-1")
    check(
        text.fix_mojibake("x"),
        {
            garbled_once: "ação",
            garbled_twice: garbled_once,
            "ação": "ação",
            garbled_once + "☂": garbled_once + "☂",
        },
    )
