"""Parsing, exact decimal arithmetic and formatting for monetary amounts."""

AMOUNT_TYPE = "decimal(18,2)"
FACT_AMOUNT_TYPE = "decimal(15,2)"
TOTAL_TYPE = "decimal(28,2)"


def _parse_decimal(raw: str, normalized: str, decimal_type: str) -> str:
    """Parse ``normalized``, which is ``raw`` with a dot as decimal separator, rounding half away from zero to cents.

    The cast would also accept control characters and non-ASCII digits, so those are rejected first. A huge exponent
    makes even ``try_cast`` hang or fail, so the magnitude of scientific notation is checked as a double.
    """
    decimal_value = f"try_cast({normalized} AS {decimal_type})"
    magnitude = f"abs(try_cast({normalized} AS double))"
    return rf"""CASE WHEN {raw} RLIKE '[^0-9 .,eE+-]' THEN NULL
                     WHEN NOT (contains({raw}, 'e') OR contains({raw}, 'E')) THEN {decimal_value}
                     WHEN {magnitude} < 1e-3 AND {raw} RLIKE r'[eE][+-]?[0-9]+ *\z' THEN cast(0 AS {decimal_type})
                     WHEN {magnitude} < 1e17 THEN {decimal_value} END"""


def parse_ledger_amount(text: str, decimal_type: str = AMOUNT_TYPE) -> str:
    """Parse an amount like ``1.234,56``: all dots are removed and the comma is the decimal separator."""
    return _parse_decimal(
        text, f"replace(replace({text}, '.', ''), ',', '.')", decimal_type
    )


def report_amount(text: str) -> str:
    """Parse an amount in the consolidated report's format, ``1234.56``; a decimal comma yields null."""
    return _parse_decimal(text, text, AMOUNT_TYPE)


def parse_serving_amount(text: str) -> str:
    """Parse a report amount for the serving layer, defaulting to zero if it is null or invalid."""
    return f"coalesce({report_amount(text)}, 0)"


def parse_staging_amount(text: str, decimal_type: str = FACT_AMOUNT_TYPE) -> str:
    """Parse a warehouse staging amount, accepting a comma or a dot as the decimal separator."""
    return _parse_decimal(text, f"replace({text}, ',', '.')", decimal_type)


def is_staging_number(text: str) -> str:
    """Check whether the text is a number in ``parse_staging_amount`` format, of any magnitude; false for null."""
    pattern = r"^ *[+-]?([0-9]++[.,]?[0-9]*|[.,][0-9]+)([eE][+-]?[0-9]+)? *\z"
    return f"coalesce({text} RLIKE r'{pattern}', false)"


def total(amount: str, where: str | None = None) -> str:
    """Build an aggregate expression for the exact sum, defaulting to zero if there are no values."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return f"cast(coalesce(sum({amount}){filter_clause}, 0) AS {TOTAL_TYPE})"


def divide_and_round(dividend: str, divisor: str) -> str:
    """Divide by a positive number and round half away from zero to two decimal places.

    Decimal division rounds its own result, so the remainder is subtracted first to avoid double rounding.
    """
    numerator = f"(abs({dividend}) * 200 + {divisor})"
    denominator = f"(2 * {divisor})"
    hundredths = f"cast(({numerator} - {numerator} % {denominator}) / {denominator} AS decimal(32,0))"
    return f"cast(CASE WHEN {divisor} > 0 THEN {hundredths} * IF({dividend} < 0, -0.01, 0.01) END AS {TOTAL_TYPE})"


def percent_change(before: str, after: str) -> str:
    """Compute the percentage change, rounded to two decimal places; null unless ``before`` is positive."""
    return divide_and_round(f"({after} - {before}) * 100", before)


def ratio(dividend: str, divisor: str) -> str:
    """Compute the ratio of two amounts as a double, dividing whole cents so that equal ratios compare equal."""
    return f"try_divide(double({dividend} * 100), double({divisor} * 100))"


def format_comma_decimal(number: str) -> str:
    """Format a number as ``1234,50``: two to six decimal places, no thousands separator and no exponent."""
    fixed_point = f"string(cast({number} AS decimal(38,6)))"
    return rf"regexp_replace({fixed_point}, r'\.([0-9]{{2,}}?)0*\z', ',$1')"


def format_currency(amount: str) -> str:
    """Format an amount as ``-R$ 1.234,50``, with a non-breaking space."""
    return f"concat(IF({amount} < 0, '-', ''), 'R$\xa0', translate(format_number(abs({amount}), 2), ',.', '.,'))"
