"""Generate paginated requests for crawls."""

from pyspark.sql import DataFrame

from doorstep.functions.numbers import multiply_integer_string
from doorstep.functions.sql import quote
from doorstep.functions.text import first_match, trim_whitespace
from doorstep.functions.urls import (
    merge_maps,
    parse_query_string,
    build_query_string,
    extract_url_part,
)
from doorstep.settings import BOARD, Site

# Explode pages in chunks of this size so that a very long crawl is distributed across tasks.
PAGES_PER_CHUNK = 1000

_INTEGER = r"^[+-]?[0-9]++\z"


def expand_crawl_seeds(crawls: DataFrame, site: Site = BOARD) -> DataFrame:
    """Return one row per page to fetch: (crawl_id, page, endpoint, params, error).

    Each request inherits the category URL's query parameters, sets `page` and the crawl's category, and
    adds `limit` and `offset` unless the URL has them. A crawl with no category and a non-API URL
    produces a single row with the error `category_required`.
    """
    chunks = _build_request_templates(crawls.filter("max_pages >= 1"), site).selectExpr(
        "*", f"explode(sequence(1, last_page, {PAGES_PER_CHUNK})) AS first_page"
    )
    # Chunks are small but explode up to 1000x, so their partitions must not be coalesced by size.
    repartitioned = chunks.repartition(
        crawls.sparkSession.sparkContext.defaultParallelism, "crawl_id", "first_page"
    )
    page_range = f"sequence(first_page, first_page + least({PAGES_PER_CHUNK - 1}, last_page - first_page))"
    offset_param = f"'offset=' || coalesce(given_offset, {multiply_integer_string('page_size', '(page - 1)')})"
    query_string = f"concat_ws('&', before_offset, {offset_param}, before_page, 'page=' || page, after_page)"
    return repartitioned.selectExpr("*", f"explode({page_range}) AS page").selectExpr(
        "crawl_id",
        "page",
        "if(usable, endpoint, NULL) AS endpoint",
        f"if(usable, {query_string}, NULL) AS params",
        "if(usable, NULL, 'category_required') AS error",
    )


def _build_request_templates(crawls: DataFrame, site: Site) -> DataFrame:
    """Build one request template per crawl, with the sorted query parameters split around `offset` and `page`."""
    scheme = f"coalesce(lower({extract_url_part('category_url', 'scheme')}), {quote(site.scheme)})"
    host = f"coalesce({extract_url_part('category_url', 'host')}, {quote(site.host)})"
    is_api_url = (
        f"startswith({extract_url_part('category_url', 'path')}, '/api/') IS TRUE"
    )
    base_params = merge_maps(
        f"map('limit', '{site.page_size}')",
        parse_query_string(extract_url_part("category_url", "query")),
    )
    query_params = merge_maps(
        base_params, "map('category_id', cast(category_id AS string))"
    )
    limit = first_match(trim_whitespace("parameters['limit']"), _INTEGER, 0)
    segment_filters = {
        "before_offset": "name < 'offset'",
        "before_page": "name > 'offset' AND name < 'page'",
        "after_page": "name > 'page'",
    }
    parsed = crawls.selectExpr(
        "*",
        f"{query_params} AS parameters",
        f"category_id IS NOT NULL OR {is_api_url} AS usable",
    )
    return parsed.selectExpr(
        "crawl_id",
        "usable",
        "if(usable, max_pages, 1) AS last_page",
        f"concat({scheme}, '://', {host}, {quote(site.offers_path)}) AS endpoint",
        f"coalesce({limit}, '{site.page_size}') AS page_size",
        "parameters['offset'] AS given_offset",
        *(
            f"{build_query_string('parameters', condition)} AS {name}"
            for name, condition in segment_filters.items()
        ),
    )
