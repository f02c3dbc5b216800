"""Jobs that turn crawl settings and landed pages into validated offers."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.operators import crawls, offers, pages, requests
from doorstep.operators.offers import POSITION_COLUMNS
from doorstep.plans.steps import extract_crawled_offers, quarantine_invalid_offers
from doorstep.run import Run, log_counters
from doorstep.scaling.series import SkewAwareWindow, sum_before
from doorstep.scaling.staging import stage
from doorstep.settings import Site
from doorstep.sources import landing
from doorstep.sources.tables import read_landed_tables, read_table

_FLAT_OFFER_COLUMNS = [
    "crawl_id",
    "offer_id",
    "page",
    "pos",
    "url",
    "title",
    "price.value AS price_value",
    "price.currency AS price_currency",
    "array_join(transform(params, param -> concat_ws('=', param.name, param.value)), '; ') AS params",
]


def expand_crawl_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Expand each crawl's category URL into page requests for the fetchers to process."""
    return requests.expand_crawl_seeds(
        read_table(spark, input_dir, "crawls"), Site.of(spark)
    )


def import_landing_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest JSON Lines request logs from a landing directory into `page_attempts` and return daily line counts.

    Corrupt lines are quarantined in `corrupt_lines` with their raw text. The import is idempotent:
    requests and corrupt lines that are already stored are skipped.
    """
    run = Run(spark, input_dir, output_dir)
    lines = landing.parse_landed_lines(landing.read_landed_lines(spark, input_dir))
    landed_attempts = read_landed_tables(spark, "page_attempts", run.output_dir)
    return landing.import_lines(
        lines, run.table("page_attempts"), run.table("corrupt_lines"), landed_attempts
    )


def resolve_page_attempts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reduce the request log to one outcome per page, classifying it as successful, failed, malformed or empty."""
    resolved = pages.resolve_page_attempts(
        read_table(spark, input_dir, "page_attempts")
    )
    return resolved.selectExpr(
        "crawl_id",
        "page",
        "outcome",
        "attempt",
        "http_status",
        "if(outcome = 'ok', size(data), 0) AS offers",
    )


def scan_offer_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the raw JSON of every offer on the successful pages, for inspecting the site's responses."""
    return _read_raw_offers(spark, input_dir).selectExpr(
        *POSITION_COLUMNS, "to_json(offer) AS offer"
    )


def validate_offers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve each raw offer's id, URL and title or its reject reason, quarantining invalid offers in `rejected_offers`."""
    validated = _read_validated_offers(spark, input_dir).drop("price", "params")
    staged = quarantine_invalid_offers(Run(spark, input_dir, output_dir), validated)
    return staged.selectExpr(
        *POSITION_COLUMNS, "offer_id", "url", "title", "reject_reason"
    )


def normalize_offer_prices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Normalize each valid offer's price to a value and a currency, regardless of its source format."""
    normalized = offers.normalize_offer_prices(_read_valid_offers(spark, input_dir))
    return normalized.selectExpr(
        *POSITION_COLUMNS,
        "price.value AS price_value",
        "price.currency AS price_currency",
        "price_origin AS origin"
    )


def flatten_offer_params(spark: SparkSession, input_dir: str) -> DataFrame:
    """Explode each valid offer's attributes into rows of position, name and string value."""
    flattened = offers.flatten_offer_params(_read_valid_offers(spark, input_dir))
    exploded = flattened.selectExpr(
        *POSITION_COLUMNS, "posexplode_outer(params) AS (param_pos, param)"
    ).filter("param_pos IS NOT NULL")
    return exploded.selectExpr(*POSITION_COLUMNS, "param_pos", "param.*")


def offer_schema_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile offer fields and JSON types over time to detect schema drift before it breaks crawls."""
    return pages.offer_schema_drift(_read_raw_offers(spark, input_dir))


def fetch_offers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract valid, deduplicated offers from each crawl's request log, up to the crawl's stop page.

    Writes them to `raw_offers` for the cleaning job, preserving other crawls, and invalid offers to `rejected_offers`.
    Crawls whose offers have already landed in `raw_offers` by another ingestion path are not written again.
    """
    run = Run(spark, input_dir, output_dir)
    page_attempts = run.read("page_attempts")
    truncated = crawls.truncate_crawls(extract_crawled_offers(run, page_attempts))
    deduped = stage(
        crawls.dedupe_offers(
            truncated.selectExpr(
                *POSITION_COLUMNS, "offer_id", "url", "title", "price", "params"
            )
        )
    )
    numbered = SkewAwareWindow(
        deduped.frame, ["crawl_id"], ["page", "pos"], deduped.rows
    ).scan(deduped.frame, earlier=sum_before("1"))
    offers_to_write = numbered.drop("pos").selectExpr(
        "*", "cast(earlier AS int) AS pos"
    )
    for landed_offers in read_landed_tables(
        spark, "raw_offers", run.input_dir, run.output_dir
    ):
        offers_to_write = offers_to_write.join(
            landed_offers.select("crawl_id").distinct(), "crawl_id", "left_anti"
        )
    run.add_to_feed(
        "raw_offers", offers_to_write, page_attempts.select("crawl_id").distinct()
    )
    log_counters("fetch", {"offers_fetched": deduped.rows})
    return deduped.frame.selectExpr(*_FLAT_OFFER_COLUMNS)


def salvage_offers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process crawls in lenient mode, dropping only invalid offers, and flag recovered offers as `salvaged`."""
    run = Run(spark, input_dir, output_dir)
    truncated = crawls.truncate_crawls(
        extract_crawled_offers(run, run.read("page_attempts")), lenient=True
    )
    return crawls.dedupe_offers(
        truncated.selectExpr(*_FLAT_OFFER_COLUMNS, "page >= stop_page AS salvaged")
    )


def crawl_stop_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each crawl's stop page, stop reason, offer count and number of fetched but unused pages."""
    validated = _read_validated_offers(spark, input_dir, keep_bad_pages=True)
    return crawls.crawl_stop_report(validated, read_table(spark, input_dir, "crawls"))


def _read_raw_offers(
    spark: SparkSession, input_dir: str, keep_bad_pages: bool = False
) -> DataFrame:
    return pages.scan_offer_pages(
        pages.resolve_page_attempts(read_table(spark, input_dir, "page_attempts")),
        keep_bad_pages,
    )


def _read_validated_offers(
    spark: SparkSession, input_dir: str, keep_bad_pages: bool = False
) -> DataFrame:
    return offers.validate_offers(
        _read_raw_offers(spark, input_dir, keep_bad_pages), Site.of(spark)
    )


def _read_valid_offers(spark: SparkSession, input_dir: str) -> DataFrame:
    return _read_validated_offers(spark, input_dir).filter("reject_reason IS NULL")
