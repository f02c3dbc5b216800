"""Single-pass aggregations over the sightings feed, the largest table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from doorstep.functions.dates import utc_day, utc_week
from doorstep.functions.numbers import is_positive
from doorstep.functions.sql import double, exprs
from doorstep.functions.text import normalize_text, trim_whitespace

# 2^14 HyperLogLog registers: a standard error of 0.8% in at most 16 KB per sketch.
SKETCH_BITS = 14

# The relative rank error of the quantile sketch is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def approx_distinct_listings(sightings: DataFrame) -> DataFrame:
    """Estimate the distinct ad count per source and day, and over the trailing seven days.

    The weekly count merges the daily sketches, so the sightings are scanned only once.
    """
    daily_sketches = (
        sightings.filter("source_id IS NOT NULL")
        .groupBy("source", *exprs(f"{utc_day('seen_at')} AS day"))
        .agg(*exprs(f"hll_sketch_agg(xxhash64(source_id), {SKETCH_BITS}) AS ads"))
    )
    week_window = "PARTITION BY source ORDER BY unix_date(day) RANGE BETWEEN 6 PRECEDING AND CURRENT ROW"
    return daily_sketches.selectExpr(
        "source",
        "day",
        "hll_sketch_estimate(ads) AS ads_day",
        f"hll_sketch_estimate(hll_union_agg(ads) OVER ({week_window})) AS ads_week",
    )


def approx_price_quantiles(
    sightings: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate percentiles of the asking price in UZS per source and week."""
    quantiles = ", ".join(double(percentile / 100) for percentile in percentiles)
    return (
        sightings.filter(is_positive("price_uzs_normalized"))
        .groupBy("source", *exprs(f"{utc_week('seen_at')} AS week"))
        .agg(
            *exprs(
                "count(*) AS sightings",
                f"percentile_approx(price_uzs_normalized, array({quantiles}), {QUANTILE_ACCURACY}) AS prices",
            )
        )
        .selectExpr(
            "*",
            f"inline(arrays_zip(array({', '.join(map(str, percentiles))}), prices)) AS (percentile, price)",
        )
        .selectExpr("source", "week", "percentile", "sightings", "price")
    )


def frequent_addresses(sightings: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return exact counts for addresses that make up at least `min_share` of the sightings with an address.

    Raw addresses are pre-aggregated, so normalization runs once per distinct spelling.
    """
    with_address = sightings.filter(f"{trim_whitespace('address_raw')} != ''")
    return (
        with_address.groupBy("address_raw")
        .count()
        .groupBy(*exprs(f"{normalize_text('address_raw')} AS address"))
        .agg(*exprs("sum(count) AS sightings"))
        .withColumn("total", with_address.selectExpr("count(*)").scalar())
        .filter(f"sightings / total >= {double(min_share)}")
    )
