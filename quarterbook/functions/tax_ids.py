"""Normalization and validation of company tax ids (CNPJ): eight company digits, four branch digits, two check digits."""

# Weights applied to the preceding digits to compute the check digits at positions 13 and 14.
CHECK_DIGIT_WEIGHTS = (
    (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2),
    (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2),
)


def normalize_tax_id(tax_id: str) -> str:
    """Remove all non-digit characters, such as punctuation and whitespace, from a tax id."""
    return f"regexp_replace({tax_id}, '[^0-9]+', '')"


def _is_check_digit_valid(digits: str, weights: tuple[int, ...]) -> str:
    def digit_at(position: int) -> str:
        return f"(ascii(substr({digits}, {position}, 1)) - 48)"

    weighted_sum = " + ".join(
        f"{digit_at(position)} * {weight}" for position, weight in enumerate(weights, 1)
    )
    # Mod-11 checksum: adding the check digit makes the weighted sum a multiple of 11, with 10 mapped to 0.
    return f"pmod(-({weighted_sum}), 11) % 10 = {digit_at(len(weights) + 1)}"


def verdict(digits: str) -> str:
    """Return ``valid`` or the first failed check: ``missing``, ``length``, ``repeated`` or ``check_digit``."""
    check_digits_valid = " AND ".join(
        _is_check_digit_valid(digits, weights) for weights in CHECK_DIGIT_WEIGHTS
    )
    return f"""CASE WHEN {digits} IS NULL THEN 'missing'
                    WHEN length({digits}) != 14 THEN 'length'
                    WHEN {digits} = repeat(left({digits}, 1), 14) THEN 'repeated'
                    WHEN {check_digits_valid} THEN 'valid'
                    ELSE 'check_digit' END"""


def is_valid(digits: str) -> str:
    """Check whether the digits form a valid tax id; false for null."""
    return f"({verdict(digits)} = 'valid')"


def extract_company_root(digits: str) -> str:
    """Extract the eight-digit root shared by all branches of a company; null if the tax id is invalid."""
    return f"CASE WHEN {is_valid(digits)} THEN left({digits}, 8) END"
