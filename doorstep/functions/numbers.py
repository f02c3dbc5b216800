"""Parse seller-entered numbers (`650 000`, `65.000`, `1.234,56`) and convert numbers for storage."""

from doorstep.functions.sql import quote
from doorstep.functions.text import SPACE, WHITE_SPACE, first_match, matches

# A number token is a sequence of digit groups separated by single spaces, dots or commas. Possessive
# quantifiers prevent stack overflows in Java's regex engine, so tokens can be any length.
_SEPARATOR = f"[{SPACE}.,]"
_TRAILING_DIGIT_GROUPS = f"(?:{_SEPARATOR}[0-9]++)*+"
NUMBER_TOKEN_PATTERN = f"[0-9]++{_TRAILING_DIGIT_GROUPS}"

# Matches only from a token's first digit, so searching for a token followed by a unit takes linear time.
WHOLE_NUMBER_TOKEN_PATTERN = (
    f"[0-9](?<![0-9]{_SEPARATOR}?[0-9])[0-9]*+{_TRAILING_DIGIT_GROUPS}"
)

_SINGLE_THOUSANDS_SEPARATOR_PATTERN = rf"^[^.,]*+[.,](?:{SPACE}?[0-9]){{3}}\z"
_LAST_SEPARATOR_IS_DOT_PATTERN = r"\.[^.,]*+\z"
_DECIMAL_PATTERN = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# Enough optional decimal places to represent the smallest double.
_PLAIN_FORMAT = "0." + "#" * 340


def extract_number_tokens(text: str) -> str:
    return f"regexp_extract_all({text}, {quote(NUMBER_TOKEN_PATTERN)}, 0)"


def extract_first_number_token(text: str) -> str:
    return first_match(text, NUMBER_TOKEN_PATTERN, 0)


def parse_number_token(token: str) -> str:
    """Parse a number token as a double, or return null if its separators are ambiguous (`1.234.567`).

    A single dot or comma followed by exactly three digits is a thousands separator. Otherwise whichever
    of the two appears last is the decimal separator, and the other is removed.
    """
    return f"""try_cast(CASE
        WHEN {matches(token, _SINGLE_THOUSANDS_SEPARATOR_PATTERN)} THEN translate({token}, {quote(".," + WHITE_SPACE)}, '')
        WHEN {matches(token, _LAST_SEPARATOR_IS_DOT_PATTERN)} THEN translate({token}, {quote("," + WHITE_SPACE)}, '')
        ELSE translate({token}, {quote(",." + WHITE_SPACE)}, '.')
    END AS double)"""


def parse_decimal(text: str) -> str:
    """Parse a machine-formatted decimal number. Stricter than a cast, which accepts `5d` and `NaN`."""
    return f"cast({first_match(text, _DECIMAL_PATTERN, 0)} AS double)"


def format_plain_decimal(number: str) -> str:
    """Format a double in its shortest form without scientific notation, where a cast would give `1.25E7`."""
    return f"format_number({number}, '{_PLAIN_FORMAT}')"


def multiply_integer_string(digits: str, factor: str) -> str:
    """Multiply an integer string of any length by a non-negative int, using long multiplication on decimal overflow."""
    reversed_digits = f"reverse(regexp_extract_all({digits}, '[0-9]', 0))"
    digit_product = f"(cast(digit AS bigint) * {factor} + so_far.carry)"
    product = f"""aggregate({reversed_digits}, struct(0L AS carry, '' AS text),
        (so_far, digit) -> struct({digit_product} DIV 10 AS carry, concat({digit_product} % 10, so_far.text) AS text),
        so_far -> trim(LEADING '0' FROM concat(so_far.carry, so_far.text)))"""
    signed_product = f"if(startswith({digits}, '-'), '-', '') || nullif({product}, '')"
    return f"coalesce(cast(try_cast({digits} AS decimal(27, 0)) * {factor} AS string), {signed_product}, '0')"


def is_finite(number: str) -> str:
    """Check that a number is neither infinite nor NaN. Spark orders NaN above infinity, so one comparison suffices."""
    return f"(abs({number}) < double('inf'))"


def finite_or_null(number: str) -> str:
    return f"if({is_finite(number)}, {number}, NULL)"


def is_positive(number: str) -> str:
    return f"({number} > 0 AND {number} < double('inf'))"


def try_cast_decimal(number: str, decimal_type: str) -> str:
    """Cast a double to a decimal, rounding its shortest representation half away from zero; null on overflow."""
    return f"try_cast({finite_or_null(number)} AS {decimal_type})"


def overflows_decimal(number: str, decimal_type: str) -> str:
    """Check whether a number overflows `decimal_type`. NaN is treated as missing, not as an overflow."""
    return f"({number} IS NOT NULL AND NOT isnan({number}) AND {try_cast_decimal(number, decimal_type)} IS NULL)"
