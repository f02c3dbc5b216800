"""Daily exchange rates and point-in-time price conversion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.functions.dates import utc_day
from doorstep.functions.money import currency_code
from doorstep.functions.sql import assign, struct_of
from doorstep.scaling.joins import lookup
from doorstep.scaling.staging import stage
from doorstep.schemas import PRICE


def daily_exchange_rates(rates: DataFrame) -> DataFrame:
    """Forward-fill rates to one row per currency and day, from its first quote to the table's latest date.

    A currency has at most one quote per day, so the number of days bounds the size of its window partition.
    """
    currency_window = "OVER (PARTITION BY currency_code ORDER BY rate_date)"
    validity_ranges = rates.withColumn(
        "last_day", rates.agg(F.max("rate_date")).scalar()
    ).selectExpr(
        "*",
        f"coalesce(date_sub(lead(rate_date) {currency_window}, 1), last_day) AS valid_to",
        f"lag(rate_to_uzs) {currency_window} AS previous_quote",
    )
    previous_day_rate = "if(day = rate_date, previous_quote, rate_to_uzs)"
    return (
        validity_ranges.filter("valid_to >= rate_date")
        .selectExpr("*", "explode(sequence(rate_date, valid_to)) AS day")
        .selectExpr(
            "currency_code",
            "day",
            "rate_to_uzs",
            "datediff(day, rate_date) AS age_days",
            f"try_divide(cast(rate_to_uzs AS double), cast({previous_day_rate} AS double)) AS day_ratio",
        )
    )


def convert_prices_by_date(listings: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute the normalized UZS and USD prices using the rates as of each listing's last update.

    Adds the `currency` code and the `rate_date` used. Expanding the rates to one row per day turns the
    as-of join into an equi-join. All arithmetic is exact, and each price is rounded once.
    """
    daily_rates = stage(
        daily_exchange_rates(
            rates.filter("rate_to_uzs > 0 AND currency_code != 'UZS'")
        ).selectExpr(
            "currency_code AS currency",
            "day",
            "rate_to_uzs AS rate",
            "date_sub(day, age_days) AS rate_date",
        ),
        last_day="coalesce(max(unix_date(day)), 0)",
    )
    usd_rates = daily_rates.narrowed(
        daily_rates.frame.filter("currency = 'USD'").selectExpr(
            "day", "rate AS usd_rate"
        )
    )
    as_of_date = f"least({utc_day('updated_at')}, date_from_unix_date({daily_rates.totals['last_day']}))"
    with_join_keys = assign(
        listings, currency=currency_code("currency_original"), day=as_of_date
    )
    with_rates = lookup(
        lookup(with_join_keys, daily_rates, ["currency", "day"], ["id"]),
        usd_rates,
        ["day"],
        ["id"],
    )
    return assign(
        assign(
            with_rates,
            exact_uzs="cast(price_original * if(currency = 'UZS', 1, rate) AS decimal(37, 9))",
        ),
        price_uzs_normalized=f"try_cast(exact_uzs AS {PRICE})",
        price_usd_normalized=f"if(currency = 'USD', price_original, {_divide_to_cents('exact_uzs', 'usd_rate')})",
    ).selectExpr(*listings.columns, "currency", "rate_date")


def fill_prices_by_date(listings: DataFrame, rates: DataFrame) -> DataFrame:
    """Backfill null normalized prices using `convert_prices_by_date`, preserving existing values."""
    price_columns = ["price_uzs_normalized", "price_usd_normalized"]
    converted = convert_prices_by_date(
        assign(listings, _stored=struct_of(price_columns)), rates
    )
    filled = assign(
        converted,
        **{name: f"coalesce(_stored.{name}, {name})" for name in price_columns},
    )
    return filled.selectExpr(*listings.columns)


def _divide_to_cents(amount: str, rate: str) -> str:
    """Build an expression for `amount / rate` that avoids double rounding.

    Spark rounds a wide decimal quotient to six places, which could change the final cent. Truncating the
    quotient to three places is exact, and rounds to the same cents as the true value.
    """
    return f"try_cast(try_divide({amount} - {amount} % ({rate} * 0.001), {rate}) AS {PRICE})"
