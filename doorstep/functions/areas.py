"""Extract land area, floor area and room counts from ad text."""

from doorstep.functions.numbers import (
    WHOLE_NUMBER_TOKEN_PATTERN,
    extract_number_tokens,
    parse_number_token,
)
from doorstep.functions.text import SPACE, WORD_END, first_match

# Unit spellings for the sotix (100 m² of land) and the square metre.
LAND_UNITS = "sotix|sotka|sot|сотка|соток|сотки"
FLOOR_UNITS = rf"kv\.?{SPACE}*+m|кв\.?{SPACE}*+м|m2|м2"

# Property types that include land, and the plausible floor area range for an apartment.
TYPES_WITH_LAND = ("house", "land")
APARTMENT_AREA_RANGE_M2 = (10, 500)

# Match a room count before the word for "room" (`3 xonali`, `2-х комн`) or in rooms/floor/floors notation.
_ROOMS_KEYWORD_PATTERN = rf"(?<![0-9])([1-9])[-{SPACE}х]*(?:xona|хона|комн)"
_ROOMS_SLASH_PATTERN = r"(?<![0-9])([1-9])/[0-9]++/[0-9]"


def extract_number_before_unit(text: str, units_pattern: str) -> str:
    """Return the first number token followed by a unit matching `units_pattern`, or null."""
    return first_match(
        text,
        f"{WHOLE_NUMBER_TOKEN_PATTERN}(?={SPACE}*+(?iu:{units_pattern}){WORD_END})",
        0,
    )


def infer_apartment_area(text: str) -> str:
    """Return the largest number in the plausible area range; room and floor numbers are smaller, prices larger."""
    min_area, max_area = APARTMENT_AREA_RANGE_M2
    values = f"transform({extract_number_tokens(text)}, token -> {parse_number_token('token')})"
    return f"array_max(filter({values}, m2 -> m2 >= {min_area} AND m2 <= {max_area}))"


def extract_rooms_from_keyword(lowercase_text: str) -> str:
    return f"cast({first_match(lowercase_text, _ROOMS_KEYWORD_PATTERN)} AS smallint)"


def extract_rooms_from_slash_notation(lowercase_text: str) -> str:
    return f"cast({first_match(lowercase_text, _ROOMS_SLASH_PATTERN)} AS smallint)"
