"""City detection, address extraction and tokenization for Latin and Cyrillic text."""

from collections.abc import Mapping, Sequence

from doorstep.functions.sql import case_when, quote, quote_all
from doorstep.functions.text import trim_whitespace

# Canonical city names and their aliases. If a text matches several cities, the first listed takes precedence.
CITY_ALIASES = {
    "Tashkent": ("tashkent", "toshkent", "ташкент"),
    "Samarkand": ("samarkand", "samarqand", "самарканд"),
    "Bukhara": ("bukhara", "buxoro", "бухара"),
    "Andijan": ("andijan", "andijon", "андижан"),
    "Namangan": ("namangan",),
    "Fergana": ("fergana", "fargona", "farg'ona", "фаргана"),
    "Qarshi": ("qarshi", "karshi", "қарши"),
    "Jizzakh": ("jizzakh", "jizzax"),
    "Gulistan": ("gulistan", "guliston"),
    "Termez": ("термез", "termez"),
    "Nukus": ("nukus",),
    "Urgench": ("ургенч", "urgench", "urganch"),
    "Navoi": ("navoi", "navoiy"),
    "Khiva": ("xiva", "khiva"),
}
DEFAULT_CITY = "Tashkent"

COUNTRY = "Uzbekistan"
COUNTRY_ALIASES = ("uzbekistan", "o'zbekiston")

# An attribute is treated as an address if its name contains one of these keywords.
ADDRESS_KEYWORDS = ("располож", "местополож", "адрес", "manzil", "address", "location")

# Words too common in addresses and titles to be useful for location matching.
STOP_WORDS = (
    "uzbekistan ozbekiston tashkent toshkent samarkand samarqand bukhara buxoro "
    "apartment kvartira квартира дом house sale rent xonali комнат комната room"
).split()

# A token is a run of at least three digits or Latin, Russian or Uzbek Cyrillic letters.
_TOKEN_PATTERN = "[0-9a-zа-яёўқғҳ]{3,}+"


def contains_any(text: str, substrings: Sequence[str]) -> str:
    return (
        "("
        + " OR ".join(
            f"contains({text}, {quote(substring)})" for substring in substrings
        )
        + ")"
    )


def detect_city(
    lowercase_text: str, cities: Mapping[str, Sequence[str]] = CITY_ALIASES
) -> str:
    """Return the first city in `cities` with an alias that occurs in the text, or null."""
    return case_when(
        {
            contains_any(lowercase_text, aliases): quote(city)
            for city, aliases in cities.items()
        }
    )


def extract_address_attribute(params: str) -> str:
    """Return the first non-empty address in an array of (name, value) structs, with whitespace trimmed."""
    is_address = f"param.value != '' AND lower(param.name) RLIKE {quote('|'.join(ADDRESS_KEYWORDS))}"
    return trim_whitespace(f"get(filter({params}, param -> {is_address}), 0).value")


def tokenize_address(text: str, stop_words: Sequence[str] = STOP_WORDS) -> str:
    """Return the distinct lowercase tokens in `text`, excluding stop words."""
    return f"array_except(regexp_extract_all(lower({text}), '{_TOKEN_PATTERN}', 0), array({quote_all(stop_words)}))"
