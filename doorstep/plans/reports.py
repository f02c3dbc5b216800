"""Market reports on prices, supply, neighbourhoods and duplicate ads."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.operators import duplicates, history, market, neighbourhoods
from doorstep.sources.tables import read_table


def district_price_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate asking prices and prices per square meter by district, property type and deal type."""
    return market.district_price_stats(read_table(spark, input_dir, "listings"))


def inventory_cube(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate listing count and asking value by source, status, property type and month, with all subtotals."""
    return market.inventory_cube(read_table(spark, input_dir, "listings"))


def newest_listings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the twenty newest active listings per district and property type, for browse pages."""
    return market.newest_listings(read_table(spark, input_dir, "listings"))


def monthly_price_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the monthly trend in apartment price per square meter for each district."""
    return market.monthly_price_trend(read_table(spark, input_dir, "listings"))


def daily_inventory(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconstruct the daily count of listings on the market in each district."""
    return market.daily_inventory(read_table(spark, input_dir, "listings"))


def time_on_market(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute survival curves for time on market, treating active ads as right-censored."""
    return market.time_on_market(read_table(spark, input_dir, "listings"))


def price_outliers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag price outliers within each peer group, such as fake prices, parsing errors and rents posted as sales."""
    return market.price_outliers(read_table(spark, input_dir, "listings"))


def price_drops(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find active ads whose asking price has fallen at least 10% from its peak."""
    return history.price_drops(read_table(spark, input_dir, "load_batches"))


def rental_yields(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the gross rental yield of apartments by district and room count."""
    return market.rental_yields(read_table(spark, input_dir, "listings"))


def metro_distance_premium(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the price premium of apartments near the metro relative to their district baseline."""
    return market.metro_distance_premium(read_table(spark, input_dir, "listings"))


def price_grid(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build map tiles of supply and apartment prices at three zoom levels."""
    return market.price_grid(read_table(spark, input_dir, "listings"))


def comparable_listings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find each active listing's five nearest comparables within 2 km."""
    return neighbourhoods.comparable_listings(read_table(spark, input_dir, "listings"))


def nearby_price_level(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each apartment's price per square meter with all others within 500 m."""
    return neighbourhoods.nearby_price_level(read_table(spark, input_dir, "listings"))


def listing_hotspots(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find dense clusters of listings of arbitrary shape, regardless of district boundaries."""
    return neighbourhoods.listing_hotspots(read_table(spark, input_dir, "listings"))


def relisted_ads(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find ads reposted under a new id, with their original listing date and the price change since then."""
    return duplicates.relisted_ads(read_table(spark, input_dir, "listings"))


def cross_source_matches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Match listings from other sources to the crawled site's listing of the same property."""
    return duplicates.cross_source_matches(read_table(spark, input_dir, "listings"))


def property_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster reposts and cross-posts by physical property to avoid double-counting supply."""
    return duplicates.property_clusters(read_table(spark, input_dir, "listings"))
