"""Tests for URL rule verdicts against hand-written cases and a reference SQL query."""

from doorstep.llm import jobs, statements
from doorstep.llm.url_rules import RULE_SCHEMA, apply_url_rules
from tests.llm.support import assert_matches_duckdb, table
from tests.support.compare import collect_by_key, collect_tuples
from tests.support.rows import frame

PAGES_SCHEMA = "page_id long, url string"


def test_sample_verdicts_match_reference_sql(spark, data_dir):
    assert_matches_duckdb(
        jobs.url_verdicts(spark, data_dir), statements.URL_VERDICTS_SQL, data_dir
    )


def test_rule_precedence_and_edge_cases(spark, either_size):
    cases = {
        "HTTP://A.Example.COM/en/x?y#z": ("example.com/en/", "block"),
        "https://m.www.example.com/en/": ("www.example.com/en/", "allow"),
        "https://notexample.com/en/": ("com/", "allow"),
        "https://example.com/EN/": ("com/", "allow"),
        "https://example.com/en": ("com/", "allow"),
        "https://example.com?/en/": (None, "allow"),
        "https://example.com:80/en/": (None, "allow"),
        "x://net/es/http://example.com/": ("net/es/", "block"),
        "https://a.test/advert": ("a.test/ad", "block"),
        "https://a.test/b/c": ("test/b/", "block"),
        f"https://{'a.' * 50_000}net/fr/{'b/' * 50_000}": ("net/fr/", "block"),
        "example.com/en/": (None, "block"),
        "": (None, "block"),
        None: (None, "block"),
    }
    extra_rules = [
        ("block", "A.test", "/ad"),
        ("allow", "a.test", "/"),
        ("block", "test", "/b/"),
    ]
    rules_df = frame(
        spark,
        RULE_SCHEMA,
        [
            *jobs.URL_RULES,
            *extra_rules,
            *extra_rules,
            (None, "com", ""),
            ("allow", None, None),
        ],
    )
    pages_df = table(
        spark, PAGES_SCHEMA, [(i or None, url) for i, url in enumerate(cases)] * 2
    )
    assert (
        collect_by_key(apply_url_rules(pages_df, rules_df), "url", "rule", "verdict")
        == cases
    )


def test_full_digest_check_rejects_hash_prefix_collisions(spark):
    rules_df = frame(
        spark,
        RULE_SCHEMA,
        [("block", f"site{n}.test", None) for n in range(0, 1000, 2)],
    )
    pages_df = table(
        spark, PAGES_SCHEMA, [(n, f"http://site{n}.test") for n in range(1000)]
    )
    verdicts = collect_by_key(
        apply_url_rules(pages_df, rules_df, prefix_bytes=1), "page_id", "verdict"
    )
    assert list(verdicts.values()) == ["block", "allow"] * 500


def test_empty_tables(spark):
    assert (
        collect_tuples(
            apply_url_rules(
                table(spark, PAGES_SCHEMA, []),
                frame(spark, RULE_SCHEMA, jobs.URL_RULES),
            )
        )
        == []
    )
    unmatched_df = apply_url_rules(
        table(spark, PAGES_SCHEMA, [(1, "a://b/c")]),
        frame(spark, RULE_SCHEMA, []),
        default="block",
    )
    assert collect_tuples(unmatched_df) == [(1, "a://b/c", "b", "/c", None, "block")]
