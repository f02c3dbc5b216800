"""Jobs that build daily exchange rates and convert prices to UZS and USD."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.functions.sql import assign
from doorstep.operators import rates
from doorstep.run import Run
from doorstep.sources.counters import Counters
from doorstep.sources.tables import read_table

_PRICES_STRUCT = "struct(price_uzs_normalized, price_usd_normalized)"


def daily_exchange_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a gap-free daily rate series per currency, forward-filling over weekends and outages."""
    return rates.daily_exchange_rates(read_table(spark, input_dir, "exchange_rates"))


def convert_prices_by_date(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert all listing prices to UZS and USD at the rate as of `updated_at`, and write both to the listings.

    `updated_at` determines the rate, so it is left unchanged to keep the job idempotent.
    """
    run = Run(spark, input_dir, output_dir)

    def reprice(listings: DataFrame) -> DataFrame:
        return rates.convert_prices_by_date(
            assign(listings, stored_prices=_PRICES_STRUCT), run.read("exchange_rates")
        )

    counters = Counters(rows_priced="count(price_uzs_normalized)")
    get_repriced = run.update_listings(
        "reprice", reprice, counters, changed=f"{_PRICES_STRUCT} != stored_prices"
    )
    return get_repriced().selectExpr(
        "id",
        "currency",
        "rate_date",
        "price_uzs_normalized AS price_uzs",
        "price_usd_normalized AS price_usd",
    )
