"""Parse and normalize free-text addresses and district names."""

from itertools import chain

from pyspark.sql import DataFrame

from doorstep.functions.places import CITY_ALIASES
from doorstep.functions.scripts import (
    CYRILLIC_TO_LATIN,
    transliterate_to_latin,
    phonetic_key,
)
from doorstep.functions.sql import assign, pushdown_barrier, exprs, quote, quote_all
from doorstep.functions.text import first_match, matches, null_if_empty, trim_whitespace
from doorstep.scaling.joins import lookup
from doorstep.scaling.staging import Sized

# Transliterated city spellings in addition to those used to build geocoder queries.
EXTRA_CITY_SPELLINGS = {"djizak": "Jizzakh", "termiz": "Termez"}

# Transliterated keywords that identify address components in Uzbek, Russian and English.
COUNTRY_WORDS = r"uzbekistan|o'?zbekiston"
REGION_SUFFIXES = r"viloyati?|oblast'?|obl\.?|region"
CITY_PREFIXES = r"g\. ?|g |gorod "
CITY_SUFFIXES = r"shahri|shahar|sh\.|city"
DISTRICT_PREFIXES = r"rayon |r-n\.? ?"
DISTRICT_SUFFIXES = r"tumani|tuman|rayoni|rayon|r-n|district"
STREET_PREFIXES = r"ul\. ?|ul |ulitsa |pr\. ?|pr-t |prospekt |per\. ?|massiv "
STREET_SUFFIXES = r"ko'?chasi|shoh ko'?chasi|massivi|mavzesi|ulitsa|street|avenue"
QUARTER_WORDS = r"mavze(?:si)?|daha(?:si)?|kvartali?|mikrorayon|mkr"
HOUSE_PREFIXES = r"dom |d\. ?|uy "
APARTMENT_PREFIXES = r"kv\. ?|kv |kvartira |xonadon "

# Words that make the preceding number part of a street name: months, and "years" as in "50 years of".
MONTHS = (
    r"yanvar|fevral|mart|aprel|may|iyun|iyul|avgust|senty?abr|okty?abr|noyabr|dekabr"
)
COMMEMORATIVE_WORDS = rf"(?:{MONTHS})y?a?|let|yillik"

_NUMBER = r"[0-9]++(?:[a-z]\b)?(?:/[0-9]++)?"
_PART_START = r"(?:^|,) ?"
_PART_END = r"(?= ?(?:,|$))"
_NAME = r"[a-z][^,0-9]*?"
_ORDINAL = r"[0-9]{1,3}(?:-?(?:go|ya|y|chi|[a-z]))?[ -]"
_POSTCODE = r"\b(?:indeks:? ?)?[0-9]{6}\b"

_CITY_BY_SPELLING = {
    spelling.translate(str.maketrans(CYRILLIC_TO_LATIN)): city
    for city, spellings in CITY_ALIASES.items()
    for spelling in spellings
} | EXTRA_CITY_SPELLINGS
_ANY_CITY = "|".join(_CITY_BY_SPELLING)
_CITY = rf"(?:{CITY_PREFIXES})?({_ANY_CITY})(?: (?:{CITY_SUFFIXES}))?"

# Extraction patterns for each field, ordered from most to least reliable.
_IGNORED_PATTERNS = (
    rf"{_PART_START}(?:{COUNTRY_WORDS}){_PART_END}",
    rf"{_PART_START}[a-z']++ (?:{REGION_SUFFIXES})(?![a-z])",
    rf"\b(?:{APARTMENT_PREFIXES}){_NUMBER}|\b{_NUMBER}-xonadon\b",
    rf",? ?{_POSTCODE}",
)
_CITY_PATTERNS = (
    rf"{_PART_START}{_CITY}{_PART_END}",
    rf"^{_CITY} (?![0-9]|(?:{STREET_SUFFIXES}|{DISTRICT_SUFFIXES})\b)(?!.*, ?(?:{_ANY_CITY}){_PART_END})",
)
# Towns missing from the known cities are identified by a city prefix or suffix.
_TOWN_PATTERNS = (
    rf"{_PART_START}([a-z']++) (?:shahri|sh\.){_PART_END}",
    rf"{_PART_START}(?:{CITY_PREFIXES})([a-z']++){_PART_END}",
)
_DISTRICT_PATTERNS = (
    rf"{_PART_START}({_NAME}) (?:{DISTRICT_SUFFIXES})\b",
    rf"{_PART_START}(?:{DISTRICT_PREFIXES})({_NAME})(?:{_PART_END}|(?= (?:{STREET_PREFIXES}|[0-9])))",
    rf"(?<=[0-9 -]uy), ?({_NAME})$",
)
_STREET_PATTERNS = (
    rf"\b(?:{STREET_PREFIXES})((?:{_ORDINAL}(?!uy\b))?{_NAME})(?: (?:{HOUSE_PREFIXES})?[0-9]|{_PART_END})",
    rf"{_PART_START}((?:{_NAME}[ -])?{_ORDINAL}(?:{QUARTER_WORDS}))\b",
    rf"{_PART_START}((?:{_NAME} )?(?:kvartal|mikrorayon) [0-9]++)(?=[^0-9]++[0-9])",
    rf"{_PART_START}({_ORDINAL}(?=(?:{COMMEMORATIVE_WORDS})\b|.*[0-9]){_NAME}) (?:{STREET_SUFFIXES})\b",
    rf"{_PART_START}({_ORDINAL}(?=(?:{COMMEMORATIVE_WORDS})\b){_NAME})[ ,]++(?:{HOUSE_PREFIXES})?[0-9]",
    rf"{_PART_START}(?:{_NUMBER} )?({_NAME}) (?:{STREET_SUFFIXES})\b",
    rf"{_PART_START}(?!{HOUSE_PREFIXES})({_NAME})[ ,-]++(?:{HOUSE_PREFIXES})?[0-9]",
    rf"{_PART_START}{_NUMBER} ({_NAME}){_PART_END}",
)
_HOUSE_PATTERNS = (
    rf"\b(?:{HOUSE_PREFIXES})({_NUMBER})",
    rf"(?<![0-9])({_NUMBER})-? ?uy\b",
    f"({_NUMBER})",
)


def parse_address_fields(listings: DataFrame) -> DataFrame:
    """Parse addresses into (id, address_raw, city, district, street, house_number). Missing components are null.

    Names are transliterated to Latin, so `ул. Бобур, 5` and `Bobur ko'chasi 5` match. Components are
    identified by keyword and stripped in order: country, region, apartment and postcode, city, district,
    street, and finally house number. This keeps a number in a street or quarter name from being parsed as
    the house number. A city must be a separate component or start the address, so a street named after a
    city is still parsed as a street.
    """

    def extract_first(patterns: tuple[str, ...]) -> str:
        return f"coalesce({', '.join(first_match('rest', pattern) for pattern in patterns)})"

    def strip_matches(*patterns: str) -> str:
        return f"btrim(regexp_replace(rest, {quote('|'.join(patterns))}, ''), ', ')"

    city_map = f"map({quote_all(chain.from_iterable(_CITY_BY_SPELLING.items()))})"
    parsed = assign(listings, rest=transliterate_to_latin("address_raw"))
    parsed = assign(parsed, rest=strip_matches(*_IGNORED_PATTERNS))
    parsed = assign(
        parsed,
        city=f"{city_map}[{extract_first(_CITY_PATTERNS)}]",
        rest=strip_matches(*_CITY_PATTERNS),
    )
    town = f"initcap({extract_first(_TOWN_PATTERNS)})"
    parsed = assign(
        parsed,
        city=f"coalesce(city, {town})",
        rest=f"if(city IS NULL, {strip_matches(*_TOWN_PATTERNS)}, rest)",
    )
    parsed = assign(
        parsed,
        district=f"initcap({extract_first(_DISTRICT_PATTERNS)})",
        rest=strip_matches(*_DISTRICT_PATTERNS),
    )
    parsed = assign(parsed, street=extract_first(_STREET_PATTERNS))
    parsed = assign(
        parsed,
        rest="coalesce(overlay(rest, ',', instr(rest, street), length(street)), rest)",
    )
    parsed = assign(
        parsed, street="initcap(street)", house_number=extract_first(_HOUSE_PATTERNS)
    )
    return parsed.selectExpr(
        "id", "address_raw", "city", "district", "street", "house_number"
    )


def build_district_mapping(listings: DataFrame, geocoded: DataFrame) -> DataFrame:
    """Map each distinct district `spelling` in either DataFrame to its canonical `district` name.

    Spellings are grouped if they match after transliterating to Latin and removing the word for "district".
    A Russian or English form with no such Uzbek match is mapped to the Uzbek name with the same phonetic
    key, provided there is only one. The canonical name is the most frequent Uzbek Latin spelling, if any.
    """
    mentions = listings.selectExpr("district", "true AS stored").unionByName(
        geocoded.selectExpr("district", "false AS stored")
    )
    affix_pattern = rf"^(?:rayon|r-n) | (?:{DISTRICT_SUFFIXES})$"
    spellings = (
        mentions.groupBy(*exprs("district AS spelling"))
        .agg(
            *exprs(
                "count_if(stored) AS listings", "count_if(NOT stored) AS geocoder_hits"
            )
        )
        .selectExpr(
            "*",
            pushdown_barrier(
                f"{transliterate_to_latin('spelling')} AS latin",
                f"{null_if_empty(trim_whitespace('spelling'))} AS tidy",
            ),
        )
        .filter("tidy IS NOT NULL")
        .selectExpr(
            "*",
            f"translate(regexp_replace(latin, {quote(affix_pattern)}, ''), {quote("-'")}, ' ') AS name",
            f"{matches('latin', ' tumani?$')} AS uzbek",
        )
    )
    # Partitions of both windows stay small: each holds the distinct spellings of one name, not its listings.
    phonetic_window = f"OVER (PARTITION BY {phonetic_key('name')})"
    min_name, max_name = (
        f"{agg}(if(uzbek, name, NULL)) {phonetic_window}" for agg in ("min", "max")
    )
    resolved = spellings.selectExpr(
        "*", f"if({min_name} = {max_name}, {min_name}, name) AS unified"
    )
    sort_key = f"struct({matches('spelling', r'\p{IsCyrillic}')}, NOT uzbek, -(listings + geocoder_hits), spelling)"
    return resolved.selectExpr(
        "spelling",
        f"min_by(tidy, {sort_key}) OVER (PARTITION BY unified) AS district",
        "if(name = unified, 'letters', 'sound') AS matched_by",
        "listings",
        "geocoder_hits",
    )


def rename_districts(listings: DataFrame, mapping: Sized) -> DataFrame:
    """Replace each district spelling with its canonical name from `build_district_mapping`."""
    canonical_names = mapping.narrowed(
        mapping.frame.selectExpr("spelling AS district", "district AS _unified")
    )
    renamed = assign(
        lookup(listings, canonical_names, ["district"], ["id"]),
        district="coalesce(_unified, district)",
    )
    return renamed.selectExpr(*listings.columns)
