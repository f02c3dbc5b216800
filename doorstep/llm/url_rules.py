"""URL allowlists and blocklists, matched by hash prefix.

Each URL is expanded into the expressions that a rule could match: a suffix of its host followed by a
prefix of its path. This turns matching into an equi-join on the first four bytes of each expression's
SHA-256. The full digest then confirms each match, and rule precedence selects among the matches.
"""

from pyspark.sql import DataFrame

from doorstep.functions.sql import exprs, quote
from doorstep.llm.expressions import ascii_lower
from doorstep.scaling.joins import lookup
from doorstep.scaling.staging import stage

RULE_SCHEMA = "verdict string, host string, path string"

_HOST_AND_PATH_PATTERN = quote(r"://([^/?#]*)([^?#]*)")


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Return (`page_id`, `url`, `host`, `path`, `rule`, `verdict`) for each distinct (`page_id`, `url`).

    `rules` has (`verdict`, `host`, `path`) and may be of any size. A rule matches its host and all its
    subdomains if the URL's path starts with the rule's path. The longest rule wins; ties go to `block`,
    then to the longer host. If no rule matches, `rule` is null and the verdict is `default`.

    The host is everything between the first `://` and the next `/`, `?` or `#`, with A-Z lowercased. A null
    URL, or one without `://`, has an empty host and path, and a page without a host is blocked. The number
    of expressions per URL is bounded by the rules' distinct host label counts and path lengths, however long
    the URL is. Rules without a host, or with a verdict other than `allow` or `block`, are ignored, and a null
    rule path matches every path. A null page id is reported like any other. Duplicate pages produce one row,
    and an empty `pages` table produces none.
    """
    staged_rules = stage(
        rules.filter("host != '' AND verdict IN ('allow', 'block')")
        .selectExpr(
            "verdict", f"{ascii_lower('host')} AS host", "coalesce(path, '') AS path"
        )
        .distinct()
        .selectExpr("*", f"{_hash_host_path('host', 'path')} AS rule_digest"),
        labels="collect_set(size(split(host, '[.]')))",
        folders="collect_set(if(endswith(path, '/'), length(path), NULL))",
        stems="collect_set(if(endswith(path, '/'), NULL, length(path)))",
    )
    precedence = "length(host || path), verdict = 'block', length(host)"
    rule_lookup = staged_rules.frame.selectExpr(
        f"substr(rule_digest, 1, {prefix_bytes}) AS prefix",
        "rule_digest",
        f"struct({precedence}, host || path AS rule, verdict) AS ranked",
    )
    url_digests = (
        pages.selectExpr(
            "page_id",
            "url",
            f"coalesce({ascii_lower(f'regexp_extract(url, {_HOST_AND_PATH_PATTERN}, 1)')}, '') AS host",
            f"coalesce(regexp_extract(url, {_HOST_AND_PATH_PATTERN}, 2), '') AS path",
        )
        .selectExpr(
            "*",
            f"explode_outer({_hash_url_expressions(staged_rules.totals)}) AS digest",
        )
        .selectExpr("*", f"substr(digest, 1, {prefix_bytes}) AS prefix")
    )
    return (
        lookup(
            url_digests,
            staged_rules.narrowed(rule_lookup),
            ["prefix"],
            ["page_id", "url"],
        )
        .groupBy("page_id", "url", "host", "path")
        .agg(*exprs("max(ranked) FILTER (WHERE digest = rule_digest) AS best"))
        .selectExpr(
            "*",
            "best.rule",
            f"coalesce(best.verdict, if(host = '', 'block', {quote(default)})) AS verdict",
        )
        .drop("best")
    )


def _hash_host_path(host: str, path: str) -> str:
    return f"unhex(sha2(concat({host}, '#', {path}), 256))"


def _hash_url_expressions(rule_stats: dict) -> str:
    """Build SQL that hashes a URL's host suffixes and path prefixes, for the label counts and lengths rules use."""
    label_counts, dir_lengths, stem_lengths = (
        f"cast(array({', '.join(map(str, sorted(rule_stats[stat])))}) AS array<int>)"
        for stat in ("labels", "folders", "stems")
    )
    suffixes = f"array_distinct(transform({label_counts}, n -> substring_index(host, '.', -n)))"
    prefix_lengths = f"concat(filter({dir_lengths}, n -> substr(path, n, 1) = '/'), filter({stem_lengths}, n -> n <= length(path)))"
    return f"flatten(transform({suffixes}, suffix -> transform({prefix_lengths}, n -> {_hash_host_path('suffix', 'left(path, n)')})))"
