"""Tests for repairing missing or incorrectly entered prices."""

import math

from doorstep.functions.sql import assign
from doorstep.operators.price_repair import repair_prices
from doorstep.schemas import ddl
from doorstep.sources.tables import read_tables
from tests.support.compare import collect_by_key, records
from tests.support.rows import frame, listing, read_rows


def test_applies_each_repair_rule(spark):
    cases = [
        ((50_000, "USD", "50 000 USD"), (50_000, "USD", "", True)),
        ((50_000, "y.e.", None), (50_000, "USD", "currency_spelling", True)),
        (
            (600e6, "сўм", "так, требуется задаток"),
            (600e6, "UZS", "currency_spelling", True),
        ),
        ((52.125, "ming $", None), (52_125, "USD", "number_as_given", True)),
        (
            (None, None, "450,5 mln so‘m"),
            (450.5e6, "UZS", "from_label,scale_word,currency_spelling", True),
        ),
        ((450, "UZS", "450млн"), (450e6, "UZS", "from_label,scale_word", True)),
        (
            (math.nan, "UZS", "1.300.000.000"),
            (1.3e9, "UZS", "from_label,separators", True),
        ),
        ((950, "USD", "950 $ / m²"), (57_000, "USD", "from_label,per_m2", True)),
        (
            (None, None, "50 000 $ (625 mln so'm)"),
            (50_000, "USD", "from_label,currency_spelling", True),
        ),
        (
            (None, "UZS", "1 mlrd 200 mln so'm"),
            (1.2e9, "UZS", "from_label,scale_word", True),
        ),
        (
            (None, "UZS", "1 млн 200 тыс сум"),
            (1.2e6, "UZS", "from_label,scale_word", False),
        ),
        (
            (None, "UZS", "450 mln 500 mln"),
            (450e6, "UZS", "from_label,scale_word", True),
        ),
        ((None, "USD", "800 $ 1 m2 uchun"), (48_000, "USD", "from_label,per_m2", True)),
        ((None, "USD", "1 m² - 900 $"), (54_000, "USD", "from_label,per_m2", True)),
        ((None, "USD", "61 m2 uchun $48 000"), (48_000, "USD", "from_label", True)),
        ((None, "USD", "3 xonali, 50 000 $"), (50_000, "USD", "from_label", True)),
        (
            (None, "USD", "50 ming 3 xonali"),
            (50_000, "USD", "from_label,scale_word", True),
        ),
        ((None, "USD", "45k $"), (45_000, "USD", "from_label,scale_word", True)),
        (
            (None, "USD", "3к квартира 52,5к"),
            (52_500, "USD", "from_label,scale_word", True),
        ),
        ((1e17, "UZS", None), (1e17, "UZS", "number_as_given", False)),
        ((1, "USD", "48 000"), (48_000, "USD", "from_label", True)),
        ((45_000, None, None), (45_000, "USD", "currency_from_market", True)),
        ((700e6, None, None), (700e6, "UZS", "currency_from_market", True)),
        ((1, "USD", None), (1, "USD", "", False)),
        ((3, None, None), (3, None, "", False)),
        ((None, None, "Договорная"), (None, None, "", False)),
    ]
    offers = [
        (
            1,
            pos,
            pos,
            "u",
            "Xonadon 60 m²",
            (value and float(value), currency),
            [("Xonalar", "3"), ("Цена", label)],
            " Apartment ",
            12_000.0,
        )
        for pos, ((value, currency, label), _) in enumerate(cases)
    ]
    listings_df = frame(
        spark,
        "listings",
        [
            listing(n, property_type="apartment", price_uzs_normalized=6e8)
            for n in range(5)
        ],
    )
    repaired_df = repair_prices(
        frame(
            spark,
            f"{ddl('raw_offers')}, property_type string, usd_to_uzs_rate double",
            offers,
        ),
        listings_df,
    )
    assert list(
        collect_by_key(
            repaired_df, "pos", "price", "currency", "repairs", "plausible"
        ).values()
    ) == [expected for _, expected in cases]


def test_recovers_masked_prices_from_labels(spark, data_dir):
    expected_prices = {
        (offer["crawl_id"], offer["pos"]): offer["price"]["value"]
        for offer in read_rows(data_dir, "raw_offers")
        if offer["price"]
        and offer["price"]["currency"] in ("USD", "UZS")
        and 20 < (offer["price"]["value"] or 0) < 1e12
    }
    offers_df, crawls_df, listings_df = read_tables(
        spark, data_dir, "raw_offers", "crawls", "listings"
    )
    masked_df = assign(
        offers_df.join(crawls_df, "crawl_id"),
        price="struct(cast(NULL AS double) AS value, price.currency)",
    )
    is_correct = [
        math.isclose(
            row["price"], expected_prices[row["crawl_id"], row["pos"]], rel_tol=0.01
        )
        for row in records(repair_prices(masked_df, listings_df))
        if row["price"] and (row["crawl_id"], row["pos"]) in expected_prices
    ]
    assert len(is_correct) > 400 and sum(is_correct) / len(is_correct) > 0.95
