"""Year, quarter and date expressions. A period is always the column pair ``ano`` (year) and ``trimestre`` (quarter)."""

PERIOD_COLUMNS = ("ano", "trimestre")

HAS_PERIOD = "(ano IS NOT NULL AND trimestre IS NOT NULL)"
# For example, 20243 for Q3 2024.
PERIOD_KEY = "(int(ano) * 10 + trimestre)"
# Sequential quarter index with no gaps across year boundaries.
QUARTER_NUMBER = "(int(ano) * 4 + trimestre - 1)"
QUARTER_START = "make_date(ano, trimestre * 3 - 2, 1)"
QUARTER_END = "last_day(make_date(ano, trimestre * 3, 1))"


def extract_year(file_name: str) -> str:
    """Extract the first year from 2000 to 2099 in a file name, even if it is part of a longer number."""
    return f"try_cast(regexp_extract({file_name}, '20[0-9]{{2}}', 0) AS int)"


def extract_quarter(file_name: str) -> str:
    """Extract the first digit from 1 to 4 that is immediately followed by ``t`` or ``T``."""
    return f"try_cast(regexp_extract({file_name}, '([1-4])[tT]', 1) AS int)"


def quarter_number_to_period_key(quarter_number: str) -> str:
    """Convert a ``QUARTER_NUMBER`` to a ``PERIOD_KEY``."""
    return f"int(floor(({quarter_number}) / 4) * 10 + pmod({quarter_number}, 4) + 1)"


def parse_date(text: str) -> str:
    """Parse a date strictly as ``yyyy-MM-dd`` or ``dd/MM/yyyy``; null for other formats and invalid dates."""
    iso_date = rf"regexp_replace({text}, r'^(\d\d)/(\d\d)/(\d{{4}})\z', '$3-$2-$1')"
    return rf"try_cast(regexp_extract({iso_date}, r'^(?!0000)\d{{4}}-\d\d-\d\d\z', 0) AS date)"
