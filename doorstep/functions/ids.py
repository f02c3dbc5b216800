"""Deterministic row ids and id ranges for partitioning."""

from collections.abc import Sequence

_UUID_PARTS = "^(.{8})(.{4})(.{3})(.{3})(.{12}).*?([89ab]).*"


def digest(values: Sequence[str]) -> str:
    """Return the hex SHA-256 of several strings, JSON-encoded so that ('ab', 'c') and ('a', 'bc') do not collide."""
    return f"sha2(to_json(array({', '.join(values)})), 256)"


def uuid7(created_at: str, natural_key: Sequence[str]) -> str:
    """Generate a deterministic UUIDv7 (RFC 9562) that embeds `created_at`, so ids sort by creation time.

    The 74 normally random bits come from a hash of the row's natural key, so ids are stable across
    task retries and reruns. The variant digit is the next 8, 9, a or b in the hash.
    """
    hex_digits = f"concat(lower(lpad(hex(unix_millis({created_at})), 12, '0')), {digest(natural_key)}, '8')"
    return f"regexp_replace({hex_digits}, '{_UUID_PARTS}', '$1-$2-7$3-$6$4-$5')"


def id_range_start(id_expr: str, leading_bits: int = 13, least_bits: int = 8) -> str:
    """Return the lower bound of the range containing an integer id, for partitioning by ids that increase over time.

    Ids in a range share their first `leading_bits` bits, and each range spans at least `least_bits` low-order bits.
    The defaults suit both sequential ids and timestamp-based ids, whose ranges cover a few days. Bit 62 is a flag
    and is ignored.
    """
    masked_id = f"({id_expr} & {(1 << 62) - 1}L)"
    shift_bits = f"greatest(length(bin({masked_id})) - {leading_bits}, {least_bits})"
    return f"shiftleft(shiftright({masked_id}, {shift_bits}), {shift_bits})"


def ad_id_range_start(ad_id: str) -> str:
    """Return `id_range_start` for an ad id. Sites assign ids sequentially, so ads of similar age span few ranges."""
    return id_range_start(ad_id, leading_bits=11, least_bits=16)
