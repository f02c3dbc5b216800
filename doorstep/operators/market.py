"""Market statistics over the listings. All medians and quartiles are exact."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, product

from doorstep.functions.dates import DAY_MICROS, micros_between, utc_day
from doorstep.functions.sql import all_not_null, case_when, double, exprs
from doorstep.operators.segments import (
    APARTMENT,
    IS_APARTMENT_FOR_SALE,
    CREATED_MONTH,
    HAS_PRICE_AND_AREA,
    UNIT_PRICE,
)
from doorstep.scaling.joins import lookup
from doorstep.scaling.quantiles import medians, quantiles
from doorstep.scaling.ranking import top_n_per_group
from doorstep.scaling.staging import stage

PEER_GROUP_KEYS = ["district", "property_type", "deal_type"]

# Scales the median absolute deviation (MAD) to estimate the standard deviation of normally distributed data.
MAD_TO_SIGMA = 1.4826


def district_price_stats(listings: DataFrame) -> DataFrame:
    """Compute median price and price-per-m² quartiles of active listings by district, property type and deal type."""
    measures = f"stack(2, false, cast(price_uzs_normalized AS double), true, {UNIT_PRICE}) AS (per_m2, value)"
    unpivoted = listings.filter(
        f"status = 'active' AND {HAS_PRICE_AND_AREA}"
    ).selectExpr(*PEER_GROUP_KEYS, measures)
    probabilities = {"p25": 0.25, "median": 0.5, "p75": 0.75}
    unit_price_aggs = (
        f"{_value_where('per_m2', name)} AS {name}_unit_price" for name in probabilities
    )
    return (
        quantiles(unpivoted, [*PEER_GROUP_KEYS, "per_m2"], "value", probabilities)
        .groupBy(*PEER_GROUP_KEYS)
        .agg(
            *exprs(
                "max(size) AS listings",
                f"{_value_where('NOT per_m2', 'median')} AS median_price",
                *unit_price_aggs,
            )
        )
    )


def price_grid(listings: DataFrame, zooms: Sequence[int] = (10, 100, 500)) -> DataFrame:
    """Compute the active listing count and median apartment sale price per m² by map tile and zoom level."""
    tiles = (
        listings.filter("status = 'active' AND location IS NOT NULL")
        .selectExpr(
            "*", f"explode(array({', '.join(map(str, zooms))})) AS cells_per_degree"
        )
        .selectExpr(
            "*",
            "floor(location.lon * cells_per_degree) AS cell_x",
            "floor(location.lat * cells_per_degree) AS cell_y",
        )
    )
    tile_keys = ["cells_per_degree", "cell_x", "cell_y"]
    tile_medians = medians(
        tiles,
        tile_keys,
        f"if({IS_APARTMENT_FOR_SALE} AND {HAS_PRICE_AND_AREA}, {UNIT_PRICE}, NULL)",
    )
    return tile_medians.selectExpr(
        *tile_keys,
        "size AS listings",
        "valued AS priced",
        "median AS median_unit_price",
    )


def monthly_price_trend(listings: DataFrame) -> DataFrame:
    """Compute each district's monthly and rolling three-month median apartment sale price per m², and its monthly change."""
    # Each listing contributes to its own month's median, and to the rolling medians of that month and the next two.
    expanded = (
        listings.filter(
            f"{IS_APARTMENT_FOR_SALE} AND {HAS_PRICE_AND_AREA} AND district IS NOT NULL"
        )
        .selectExpr(
            "*", "stack(4, true, 0, false, 0, false, 1, false, 2) AS (own, later)"
        )
        .selectExpr("*", f"add_months({CREATED_MONTH}, later) AS month")
    )
    monthly = (
        medians(expanded, ["district", "month", "own"], UNIT_PRICE)
        .groupBy("district", "month")
        .agg(
            *exprs(
                f"{_value_where('own', 'size')} AS listings",
                f"{_value_where('own', 'median')} AS median",
                f"{_value_where('NOT own', 'median')} AS median_3m",
            )
        )
        .filter("listings > 0")
    )
    previous = "lag(struct(month, median)) OVER (PARTITION BY district ORDER BY month) AS previous"
    return monthly.selectExpr("*", previous).selectExpr(
        "district",
        "month",
        "listings",
        "median AS median_unit_price",
        "if(previous.month = add_months(month, -1), median / previous.median, NULL) AS month_ratio",
        "median_3m",
    )


def rental_yields(listings: DataFrame) -> DataFrame:
    """Compute gross yield by district and room count: annualized median rent over median sale price, both per m²."""
    group_keys = ["district", "room_count"]
    is_sale = "deal_type = 'sale'"
    is_rent = "deal_type = 'rent'"
    apartments = listings.filter(
        f"{APARTMENT} AND ({is_sale} OR {is_rent}) AND {HAS_PRICE_AND_AREA} AND {all_not_null(group_keys)}"
    )
    aggregations = exprs(
        f"{_value_where(is_sale, 'size')} AS sale_listings",
        f"{_value_where(is_rent, 'size')} AS rent_listings",
        f"{_value_where(is_sale, 'median')} AS sale_unit_price",
        f"{_value_where(is_rent, 'median')} AS rent_unit_price",
    )
    return (
        medians(apartments, [*group_keys, "deal_type"], UNIT_PRICE)
        .groupBy(*group_keys)
        .agg(*aggregations)
        .filter("sale_listings > 0 AND rent_listings > 0")
        .selectExpr("*", "12 * rent_unit_price / sale_unit_price AS gross_yield")
    )


def metro_distance_premium(
    listings: DataFrame, bands: Sequence[int] = (0, 500, 1000, 2000, 5000)
) -> DataFrame:
    """Compute absolute and district-relative median apartment prices per m² by deal type and metro distance band."""
    band = case_when(
        {
            f"nearest_metro_meters >= {start}": str(start)
            for start in sorted(bands, reverse=True)
        }
    )
    apartments = listings.filter(
        f"{APARTMENT} AND {HAS_PRICE_AND_AREA} AND {all_not_null(['district', 'deal_type'])} AND nearest_metro_meters >= 0"
    ).selectExpr(
        "id",
        "district",
        "deal_type",
        f"{UNIT_PRICE} AS unit_price",
        f"{band} AS band_from",
    )
    district_medians = stage(
        medians(apartments, ["district", "deal_type"], "unit_price"),
        flats="coalesce(sum(size), 0)",
    )
    unpivoted = lookup(
        apartments, district_medians, ["district", "deal_type"], ["id"], "inner"
    ).selectExpr(
        "deal_type",
        "band_from",
        "stack(2, false, unit_price, true, unit_price / median) AS (relative, value)",
    )
    return (
        medians(
            unpivoted,
            ["deal_type", "band_from", "relative"],
            "value",
            rows=2 * district_medians.totals["flats"],
        )
        .groupBy("deal_type", "band_from")
        .agg(
            *exprs(
                "max(size) AS listings",
                f"{_value_where('NOT relative', 'median')} AS median_unit_price",
                f"{_value_where('relative', 'median')} AS median_relative_price",
            )
        )
    )


def price_outliers(
    listings: DataFrame, max_score: float = 3.5, min_peers: int = 10
) -> DataFrame:
    """Find listings whose log price per m² is an outlier in their peer group, using a robust (MAD-based) z-score."""
    eligible = listings.filter(
        f"{HAS_PRICE_AND_AREA} AND {all_not_null(PEER_GROUP_KEYS)}"
    )
    staged = stage(
        eligible.selectExpr("id", *PEER_GROUP_KEYS, f"{UNIT_PRICE} AS unit_price")
    )
    unit_prices, row_count = staged.frame, staged.rows
    peer_medians = stage(
        medians(unit_prices, PEER_GROUP_KEYS, "ln(unit_price)", row_count)
        .filter(f"size >= {min_peers}")
        .selectExpr(*PEER_GROUP_KEYS, "size", "median AS centre"),
        listings="coalesce(sum(size), 0)",
    )
    with_median = lookup(
        unit_prices, peer_medians, PEER_GROUP_KEYS, ["id"], "inner", row_count
    )
    peer_mads = medians(
        with_median,
        [*PEER_GROUP_KEYS, "centre"],
        "abs(ln(unit_price) - centre)",
        peer_medians.totals["listings"],
    )
    z_score = f"(ln(unit_price) - centre) / ({double(MAD_TO_SIGMA)} * median)"
    return (
        lookup(
            unit_prices,
            stage(peer_mads.filter("median > 1e-6")),
            PEER_GROUP_KEYS,
            ["id"],
            "inner",
            row_count,
        )
        .selectExpr("id", "unit_price", "size AS peers", f"{z_score} AS score")
        .filter(f"abs(score) > {double(max_score)}")
        .selectExpr("*", "if(score < 0, 'low', 'high') AS side")
    )


def inventory_cube(listings: DataFrame) -> DataFrame:
    """Aggregate listing counts and total asking price by source, status, property type and month, with all subtotals.

    The cube expands each input row into 16, so the listings are pre-aggregated first.
    """
    dimensions = ["source", "status", "property_type", "month"]
    pre_aggregated = (
        listings.selectExpr("*", f"{CREATED_MONTH} AS month")
        .groupBy(*dimensions, "district")
        .agg(
            *exprs(
                "count(*) AS listings",
                "count(price_uzs_normalized) AS priced",
                "sum(price_uzs_normalized) AS price_sum",
            )
        )
    )
    aggregations = exprs(
        "cast(grouping_id() AS int) AS rolled_up",
        "sum(listings) AS listings",
        "sum(priced) AS priced",
        "cast(sum(price_sum) AS decimal(28,2)) AS price_sum",
        "count(DISTINCT district) AS districts",
    )
    return (
        pre_aggregated.cube(*dimensions)
        .agg(*aggregations)
        .selectExpr(
            "rolled_up", *dimensions, "listings", "priced", "price_sum", "districts"
        )
    )


def newest_listings(listings: DataFrame, count: int = 20) -> DataFrame:
    """Return the `count` most recently created active listings for each district and property type."""
    newest = top_n_per_group(
        listings.filter("status = 'active'"),
        ["district", "property_type"],
        "created_at DESC, id DESC",
        count,
    )
    return newest.selectExpr(
        "id",
        "district",
        "property_type",
        "rank",
        "title",
        "price_uzs_normalized",
        "created_at",
    )


def daily_inventory(listings: DataFrame) -> DataFrame:
    """Count listings added, removed and on the market by district and day. Ended listings count as removed at their last update."""
    added_day = utc_day("created_at")
    removed_day = (
        f"if(status = 'active', NULL, {utc_day('greatest(created_at, updated_at)')})"
    )
    daily_changes = stage(
        listings.selectExpr(
            "district",
            f"stack(2, {added_day}, true, {removed_day}, false) AS (since, arrival)",
        )
        .filter("since IS NOT NULL")
        .groupBy("district", "since")
        .agg(*exprs("count_if(arrival) AS added", "count_if(NOT arrival) AS removed")),
        first="coalesce(min(unix_date(since)), 0)",
        last="coalesce(max(unix_date(since)), 0)",
    )
    # Fill date gaps: each row expands up to the next change, and a district's first row also covers the earlier days.
    window = "OVER (PARTITION BY district ORDER BY since)"
    start = f"if(lag(since) {window} IS NULL, date_from_unix_date({daily_changes.totals['first']}), since)"
    end = f"coalesce(date_sub(lead(since) {window}, 1), date_from_unix_date({daily_changes.totals['last']}))"
    return (
        daily_changes.frame.selectExpr(
            "*",
            f"sum(added - removed) {window} AS stock",
            f"sequence({start}, {end}) AS span",
        )
        .selectExpr("*", "explode(span) AS day")
        .selectExpr(
            "district",
            "day",
            "if(day = since, added, 0) AS added",
            "if(day = since, removed, 0) AS removed",
            "if(day < since, 0, stock) AS on_market",
        )
    )


def time_on_market(listings: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier curves of days on market. Active listings are censored at the table's last update."""
    group_keys = ["property_type", "deal_type"]
    duration_micros = micros_between(
        "created_at", "if(status = 'active', now, updated_at)"
    )
    window = Window.partitionBy(*group_keys)
    return (
        listings.withColumn("now", listings.agg(F.max("updated_at")).scalar())
        .groupBy(
            *group_keys,
            *exprs(
                f"cast(greatest({duration_micros} DIV {DAY_MICROS}L, 0) AS int) AS days"
            ),
        )
        .agg(
            *exprs(
                "count_if(status != 'active') AS ended",
                "count_if(status = 'active') AS censored",
            )
        )
        .withColumn(
            "at_risk",
            F.sum(expr("ended + censored")).over(window.orderBy(desc("days"))),
        )
        .withColumn(
            "survival",
            product(expr("1 - ended / at_risk")).over(window.orderBy("days")),
        )
        .selectExpr(*group_keys, "days", "at_risk", "ended", "censored", "survival")
    )


def _value_where(condition: str, value: str) -> str:
    """Build an aggregate expression that selects `value` from the single row in the group matching `condition`."""
    return f"max({value}) FILTER (WHERE {condition})"
