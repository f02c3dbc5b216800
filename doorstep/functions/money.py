"""Parse amounts and currencies from Uzbek and Russian price labels."""

from doorstep.functions.numbers import format_plain_decimal
from doorstep.functions.sql import quote
from doorstep.functions.text import matches, trim_whitespace, whole_word

# Name of the attribute in which the site duplicates an offer's price.
PRICE_ATTRIBUTE = "Цена"

# Patterns for US dollars, Uzbek sums and "thousand" in lowercase labels.
USD_PATTERN = r"у\.?е|\$|" + whole_word("ye|usd")
UZS_PATTERN = r"sum|so['’`]?m|сум|" + whole_word("uzs")
THOUSAND_PATTERN = whole_word("ming|тыс")


def extract_price_label(params: str) -> str:
    """Return the value of the first price attribute in an array of (name, value) structs."""
    return f"get(filter({params}, param -> param.name = {quote(PRICE_ATTRIBUTE)}), 0).value"


def format_price_label(value: str) -> str:
    """Format a numeric price as a label, or return an empty string if it would need scientific notation."""
    return f"if({value} = 0 OR (abs({value}) >= 1e-4 AND abs({value}) < 1e16), {format_plain_decimal(value)}, '')"


def detect_currency(lowercase_label: str) -> str:
    return f"""CASE
        WHEN {matches(lowercase_label, USD_PATTERN)} THEN 'USD'
        WHEN {matches(lowercase_label, UZS_PATTERN)} THEN 'UZS'
    END"""


def detect_multiplier(lowercase_label: str) -> str:
    return f"if({matches(lowercase_label, THOUSAND_PATTERN)}, 1000, 1)"


def convert_to_uzs(amount: str, currency: str, usd_rate: str) -> str:
    """Convert a UZS or USD amount to UZS. Return null for other currencies, or for USD with no exchange rate."""
    return f"CASE {currency} WHEN 'UZS' THEN {amount} WHEN 'USD' THEN {amount} * {usd_rate} END"


def currency_code(raw_currency: str) -> str:
    """Normalize a stored currency to its code. `Y.E.` ("conventional units") is the local term for USD."""
    code = f"upper({trim_whitespace(raw_currency)})"
    return f"if({code} = 'Y.E.', 'USD', {code})"
