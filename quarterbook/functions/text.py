"""String cleaning and matching for ids, names and descriptions."""

# The code points with Unicode's White_Space property.
WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)

# Keywords that identify an account description as a claims expense.
CLAIMS_KEYWORDS = ("EVENTO", "SINISTRO")

# Java's regex engine may recurse for each text character and pattern element; this depth won't overflow the stack.
_SAFE_MATCH_DEPTH = 4000


def strip_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace; ``trim`` would leave tabs and non-breaking spaces."""
    whitespace_chars = "".join(
        f"\\u{code_point:04x}" for code_point in WHITESPACE_CODE_POINTS
    )
    return f"btrim({text}, '{whitespace_chars}')"


def is_not_blank(text: str) -> str:
    """Check whether the text contains a non-whitespace character; false for null."""
    return f"coalesce({strip_whitespace(text)} != '', false)"


def normalize_text(text: str) -> str:
    """Trim and uppercase the text, collapsing consecutive whitespace into a single space."""
    return rf"upper(regexp_replace({strip_whitespace(text)}, r'\p{{IsWhite_Space}}+', ' '))"


def parse_whole_number(text: str) -> str:
    """Parse the trimmed text as a bigint; null unless it consists of 1 to 18 digits."""
    return rf"try_cast(regexp_extract({strip_whitespace(text)}, r'^[0-9]{{1,18}}\z', 0) AS bigint)"


def base_name(path: str) -> str:
    """Return the part of the path after the last slash."""
    return f"substring_index({path}, '/', -1)"


def contains_claims_keyword(description: str) -> str:
    """Check whether the description contains a claims keyword, ignoring case; false for null."""
    return f"coalesce({description} RLIKE '(?i){'|'.join(CLAIMS_KEYWORDS)}', false)"


def safe_regex_search(text: str, pattern: str) -> str:
    """Check whether a valid regex matches anywhere in the text; false for null text, and null on stack overflow.

    A stack overflow in Spark's built-in regex functions kills the executor, whereas ``try_reflect`` catches it.
    The reflective call requires a full match and recompiles the pattern each time, so it is only used for long texts.
    """
    # The newline terminates any trailing comment in the pattern and is itself ignored under (?x).
    full_match_pattern = rf"concat('(?s:.*?)(?:', {pattern}, '(?x)\n)(?s:.*)')"
    return f"""CASE WHEN {text} IS NULL THEN false
                    WHEN (octet_length({text}) + 1L) * octet_length({pattern}) <= {_SAFE_MATCH_DEPTH}
                        THEN regexp_instr({text}, {pattern}) > 0
                    ELSE boolean(try_reflect('java.util.regex.Pattern', 'matches', {full_match_pattern}, {text})) END"""


def fix_mojibake(text: str) -> str:
    """Repair UTF-8 text misdecoded once as Latin-1, so ``Ã§`` becomes ``ç``; other text is unchanged."""
    repaired = f"try_validate_utf8(cast(encode({text}, 'ISO-8859-1') AS string))"
    return rf"IF({text} RLIKE r'[^\x00-\xff]', {text}, coalesce({repaired}, {text}))"
