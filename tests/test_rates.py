"""Tests for daily exchange rates and currency conversion."""

from datetime import UTC, date, datetime
from decimal import Decimal

from doorstep.operators import rates
from tests.support.compare import collect_by_key, collect_tuples
from tests.support.rows import JANUARY, frame, listing


def make_exchange_rates(spark, *rows: tuple):
    return frame(
        spark,
        "exchange_rates",
        [
            (f"{code}{day}", code, rate, date(2023, 5, day), JANUARY)
            for code, day, rate in rows
        ],
    )


def test_daily_rates_are_forward_filled_but_not_backfilled(spark):
    daily_rates_df = rates.daily_exchange_rates(
        make_exchange_rates(spark, ("USD", 1, 10), ("USD", 4, 15), ("KZT", 3, 0))
    )
    assert collect_tuples(
        daily_rates_df,
        "currency_code",
        "day(day)",
        "rate_to_uzs",
        "age_days",
        "day_ratio",
    ) == [
        ("KZT", 3, 0, 0, None),
        ("KZT", 4, 0, 1, None),
        ("USD", 1, 10, 0, None),
        ("USD", 2, 10, 1, 1),
        ("USD", 3, 10, 2, 1),
        ("USD", 4, 15, 0, 1.5),
    ]


def test_conversion_uses_latest_positive_rate_and_rounds_once(spark, either_size):
    rates_df = make_exchange_rates(
        spark,
        ("USD", 2, "200.000001"),
        ("USD", 3, 0),
        ("EUR", 2, "0.5"),
        ("UZS", 2, 7),
        ("usd", 4, 1),
    )
    cases = {
        "before any rate": (("USD", 3, 1), (None, None, "3")),
        "long after": ((" y.e.", 3, 30), (2, "600", "3")),
        "just under half a cent": (("UZS", 1, 3), (None, "1", "0")),
        "half a tiyin": (("eur", "-0.01", 3), (2, "-0.01", "0")),
        "overflowing": (("USD", "9999999999999999", 3), (2, None, "9999999999999999")),
        "unknown": (("GBP", 1, 3), (None, None, None)),
    }
    listings = [
        listing(
            name,
            currency_original=code,
            price_original=price,
            updated_at=datetime(2023, 5, day, 23, tzinfo=UTC),
        )
        for name, ((code, price, day), _) in cases.items()
    ]
    converted_df = rates.convert_prices_by_date(
        frame(spark, "listings", listings), rates_df
    )
    assert collect_by_key(
        converted_df,
        "id",
        "day(rate_date)",
        "price_uzs_normalized",
        "price_usd_normalized",
    ) == {
        name: (day, uzs and Decimal(uzs), usd and Decimal(usd))
        for name, (_, (day, uzs, usd)) in cases.items()
    }
