"""Data quality monitoring jobs for the stored tables and incoming feeds."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from doorstep.operators import feeds, quality
from doorstep.sources.tables import read_table


def audit_constraints(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count key, not-null, length and numeric range constraint violations in the stored tables and batches."""
    audits = (
        quality.audit_constraints(
            read_table(spark, input_dir, name), constraints
        ).selectExpr(f"'{name}' AS table_name", "*")
        for name, constraints in quality.CONSTRAINTS.items()
    )
    return reduce(DataFrame.unionByName, audits)


def field_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the monthly completeness of optional fields per source, to detect failing parsers."""
    return quality.field_coverage(read_table(spark, input_dir, "listings"))


def approx_distinct_listings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the distinct ad count per source for each day and over the trailing week."""
    return feeds.approx_distinct_listings(read_table(spark, input_dir, "load_batches"))


def approx_price_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate weekly price quantiles per source, to detect market shifts or a broken price parser."""
    return feeds.approx_price_quantiles(read_table(spark, input_dir, "load_batches"))


def frequent_addresses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the most frequent addresses in the feeds, as candidates for manual review and geocoding."""
    return feeds.frequent_addresses(read_table(spark, input_dir, "load_batches"))
