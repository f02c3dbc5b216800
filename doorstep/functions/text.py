"""Unicode-aware string helpers. Spark's built-in `trim`, `\\s` and `\\b` only handle ASCII."""

from doorstep.functions.sql import quote

# All characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Reusable regex fragments.
SPACE = r"\p{IsWhite_Space}"
WORD_START = r"(?<![\p{L}\p{N}_])"
WORD_END = r"(?![\p{L}\p{N}_])"


def whole_word(pattern: str) -> str:
    """Wrap `pattern` in word boundaries so that it only matches when not adjacent to a letter, number or `_`."""
    return f"{WORD_START}(?:{pattern}){WORD_END}"


def matches(text: str, pattern: str) -> str:
    return f"({text} RLIKE {quote(pattern)})"


def first_match(text: str, pattern: str, group: int = 1) -> str:
    """Extract a capture group from the first match, or return null if there is no match or the group is empty."""
    return null_if_empty(f"regexp_extract({text}, {quote(pattern)}, {group})")


def null_if_empty(text: str) -> str:
    return f"nullif({text}, '')"


def trim_whitespace(text: str) -> str:
    return f"btrim({text}, {quote(WHITE_SPACE)})"


def collapse_whitespace(text: str) -> str:
    """Trim the text and collapse each run of whitespace to a single space."""
    return f"trim(regexp_replace({text}, {quote(SPACE + '++')}, ' '))"


def normalize_text(text: str) -> str:
    """Lowercase the text and collapse whitespace, for comparisons that ignore case and spacing."""
    return collapse_whitespace(f"lower({text})")
