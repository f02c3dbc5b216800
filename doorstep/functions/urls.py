"""URL parsing helpers. Spark's `parse_url` rejects malformed URLs and returns the first value of a duplicate key."""

from doorstep.functions.text import first_match

# The generic URL syntax from RFC 3986, appendix B, with the username and password excluded from the host.
_URL_PATTERN = r"^(?:([A-Za-z][A-Za-z0-9+.-]*+):)?(?://(?:[^/?#@]*+@)*+([^/?#]*+))?([^?#]*+)(?:\?([^#]*+))?"
_URL_PARTS = ("scheme", "host", "path", "query")


def extract_url_part(url: str, part: str) -> str:
    """Extract the `scheme`, `host` (including port), `path` or `query`, or return null if it is missing or empty."""
    return first_match(url, _URL_PATTERN, _URL_PARTS.index(part) + 1)


def decode_url_component(text: str) -> str:
    """Decode percent escapes and plus signs. A `%` that does not start a valid escape is preserved."""
    return f"url_decode(regexp_replace({text}, '%(?![0-9A-Fa-f]{{2}})', '%25'))"


def parse_query_string(query: str) -> str:
    """Parse a query string into a map. Keys with no value map to ''; duplicate keys keep their last value."""
    key = decode_url_component("substring_index(pair, '=', 1)")
    value = decode_url_component("coalesce(get(split(pair, '=', 2), 1), '')")
    return f"""aggregate(
        transform(array_remove(split(coalesce({query}, ''), '&'), ''), pair -> map({key}, {value})),
        cast(map() AS map<string, string>),
        (earlier, later) -> {merge_maps("earlier", "later")})"""


def merge_maps(base: str, overrides: str) -> str:
    """Merge two maps, giving precedence to non-null values in `overrides`."""
    return f"map_zip_with({base}, {overrides}, (name, weak, strong) -> coalesce(strong, weak))"


def build_query_string(params: str, predicate: str = "true") -> str:
    """Build a sorted, unencoded query string from the entries whose `name` satisfies `predicate`; null if none do."""
    entries = (
        f"sort_array(map_entries(map_filter({params}, (name, value) -> {predicate})))"
    )
    return f"nullif(array_join(transform({entries}, entry -> concat(entry.key, '=', entry.value)), '&'), '')"
