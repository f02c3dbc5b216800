"""Transliteration and phonetic normalization for names written in Cyrillic or Latin script."""

from doorstep.functions.sql import quote
from doorstep.functions.text import normalize_text

# The official Uzbek Cyrillic-to-Latin transliteration table, extended with Russian-only letters.
CYRILLIC_TO_LATIN = {
    "а": "a",
    "б": "b",
    "в": "v",
    "г": "g",
    "д": "d",
    "е": "e",
    "ё": "yo",
    "ж": "j",
    "з": "z",
    "и": "i",
    "й": "y",
    "к": "k",
    "л": "l",
    "м": "m",
    "н": "n",
    "о": "o",
    "п": "p",
    "р": "r",
    "с": "s",
    "т": "t",
    "у": "u",
    "ф": "f",
    "х": "x",
    "ц": "ts",
    "ч": "ch",
    "ш": "sh",
    "щ": "sh",
    "ъ": "'",
    "ы": "i",
    "ь": "",
    "э": "e",
    "ю": "yu",
    "я": "ya",
    "ў": "o'",
    "қ": "q",
    "ғ": "g'",
    "ҳ": "h",
}

# Characters commonly typed for the apostrophe in o' and g'.
APOSTROPHES = "‘’ʻʼ`´"


def transliterate_to_latin(text: str) -> str:
    """Transliterate text to lowercase Latin script, collapsing whitespace and normalizing apostrophes."""
    result = f"regexp_replace({normalize_text(text)}, {quote(r'(?<!\p{L})е')}, 'ye')"
    char_map = CYRILLIC_TO_LATIN | dict.fromkeys(APOSTROPHES, "'")
    single_char_map = {
        char: latin for char, latin in char_map.items() if len(latin) == 1
    }
    for char, latin in char_map.items():
        if char not in single_char_map:
            result = f"replace({result}, {quote(char)}, {quote(latin)})"
    return f"translate({result}, {quote(''.join(single_char_map))}, {quote(''.join(single_char_map.values()))})"


def phonetic_key(latin_name: str) -> str:
    """Build a key that matches the Uzbek, Russian and English spellings of a transliterated name.

    `chilonzor`, `chilanzarskiy` and `chilanzar` all map to the same key, but distinct names can also collide.
    """
    stem = f"regexp_replace({latin_name}, '(?:in)?sk(?:iy|y|ii)$', '')"
    normalized_stem = f"regexp_replace(replace({stem}, 'kh', 'h'), 'd?zh|dj', 'j')"
    return f"translate({normalized_stem}, {quote("oqx' -")}, 'akh')"
