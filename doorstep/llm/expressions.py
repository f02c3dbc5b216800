"""SQL expressions shared by several corpus operators."""

from string import ascii_lowercase, ascii_uppercase


def ascii_lower(text: str) -> str:
    """Lowercase A-Z only. Unlike `lower`, this is independent of the Unicode version and preserves string length."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def in_fold(fold: int, num_folds: int) -> str:
    """Return a predicate for membership in `fold`, one of `num_folds` stable, even hash splits. False for a null id."""
    return f"(crc32(cast(doc_id AS string)) % {num_folds} <=> {fold})"
