"""Data quality checks on the stored tables and feeds, to detect loader and parser failures early."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from doorstep.functions.sql import pushdown_barrier, exprs
from doorstep.functions.text import null_if_empty, normalize_text, trim_whitespace
from doorstep.operators.loading import ARRIVAL_ORDER, HAS_OVERFLOW, exceeds_max_length
from doorstep.operators.segments import CREATED_MONTH
from doorstep.schemas import AD_KEY, TABLE_SCHEMAS, MAX_TEXT_LENGTHS

OPTIONAL_FIELDS = (
    "property_type",
    "deal_type",
    "title",
    "price_original",
    "price_uzs_normalized",
    "land_area_sotix",
    "living_area_m2",
    "room_count",
    "address_raw",
    "district",
    "location",
    "nearest_metro_meters",
)


@dataclass(frozen=True)
class Constraints:
    """Table constraints that a database would enforce but Parquet does not.

    `checks` maps additional rule names to their violation conditions. Rows with the same values in the
    `copies_by` columns are duplicate deliveries and are counted once.
    """

    unique: Sequence[Sequence[str]]
    required: Sequence[str]
    checks: Mapping[str, str] = field(default_factory=dict)
    copies_by: Sequence[str] = ()


CONSTRAINTS = {
    "listings": Constraints(
        [["id"], AD_KEY], ["id", *AD_KEY, "status", "created_at", "updated_at"]
    ),
    "exchange_rates": Constraints(
        [["id"], ["currency_code", "rate_date"]], list(TABLE_SCHEMAS["exchange_rates"])
    ),
    "metro_stations": Constraints([["id"]], list(TABLE_SCHEMAS["metro_stations"])),
    "load_batches": Constraints(
        [["batch_id", *AD_KEY]],
        [*AD_KEY, "status"],
        {"overflow": HAS_OVERFLOW},
        ARRIVAL_ORDER,
    ),
}


def audit_constraints(table: DataFrame, constraints: Constraints) -> DataFrame:
    """Return (rule, violations) for a table, including zero counts. Only keys and flags are shuffled."""
    checks = {
        "null_required": " OR ".join(
            f"{column} IS NULL" for column in constraints.required
        )
    }
    if MAX_TEXT_LENGTHS.keys() & table.columns:
        checks["too_long"] = exceeds_max_length(table.columns)
    checks |= constraints.checks

    key_columns = dict.fromkeys(
        column for key in (*constraints.unique, constraints.copies_by) for column in key
    )
    flagged = table.selectExpr(
        *key_columns, *(f"{condition} AS {rule}" for rule, condition in checks.items())
    )
    if constraints.copies_by:
        flagged = flagged.distinct()

    # Each row is exploded once per unique key, so count row-level violations under the first key only.
    key_arrays = ", ".join(_as_string_array(key) for key in constraints.unique)
    count_exprs = {
        "duplicate_key": "if(exists(key, part -> part IS NULL), 0, count(*) - 1)"
    }
    count_exprs |= {rule: f"count_if(key_number = 0 AND {rule})" for rule in checks}
    totals = (
        flagged.selectExpr(
            *checks, f"posexplode(array({key_arrays})) AS (key_number, key)"
        )
        .groupBy("key_number", "key")
        .agg(
            *exprs(
                *(f"{count_expr} AS {rule}" for rule, count_expr in count_exprs.items())
            )
        )
        .selectExpr(*(f"coalesce(sum({rule}), 0) AS {rule}" for rule in count_exprs))
    )
    return totals.unpivot([], list(count_exprs), "rule", "violations")


def _as_string_array(columns: Sequence[str]) -> str:
    casts = ", ".join(f"cast({column} AS string)" for column in columns)
    return f"array({casts})"


def field_coverage(listings: DataFrame) -> DataFrame:
    """Compute each optional field's fill rate by source and creation month. Blank strings count as missing."""
    column_types = TABLE_SCHEMAS["listings"]
    is_filled = {
        name: (
            f"{trim_whitespace(name)} != ''"
            if column_types[name] == "string"
            else f"{name} IS NOT NULL"
        )
        for name in OPTIONAL_FIELDS
    }
    count_structs = ", ".join(
        f"struct('{name}' AS field, count_if({condition}) AS filled)"
        for name, condition in is_filled.items()
    )
    return (
        listings.groupBy("source", *exprs(f"{CREATED_MONTH} AS month"))
        .agg(*exprs("count(*) AS listings", f"array({count_structs}) AS fields"))
        .selectExpr("*", "inline(fields)")
        .selectExpr(
            "source",
            "month",
            "field",
            "listings",
            "filled",
            "filled / listings AS share",
        )
    )


def attribute_catalog(raw_offers: DataFrame) -> DataFrame:
    """Profile each attribute's frequency, cardinality and most frequent value. Names are trimmed and lowercased."""
    attributes = (
        raw_offers.selectExpr("crawl_id", "pos", "offer_id", "params")
        .distinct()
        .selectExpr("offer_id", "inline(params)")
        .selectExpr(
            "offer_id",
            f"lower({trim_whitespace('name')}) AS name",
            f"{null_if_empty(trim_whitespace('value'))} AS value",
        )
    )
    usage_counts = attributes.groupBy("name").agg(
        *exprs("count(*) AS occurrences", "count(DISTINCT offer_id) AS offers")
    )
    value_stats = (
        attributes.groupBy("name", "value")
        .agg(*exprs("count(*) AS uses"))
        .groupBy("name")
        .agg(
            *exprs(
                "sum(if(value IS NULL, uses, 0)) AS blank_values",
                "count(value) AS distinct_values",
                f"{_most_frequent('value', 'uses')} AS top_value",
                "max(if(value IS NULL, 0, uses)) AS top_count",
            )
        )
    )
    return usage_counts.join(value_stats, "name")


def geocode_pileups(listings: DataFrame, min_listings: int = 5) -> DataFrame:
    """Find coordinates shared by many listings, a sign of vague addresses geocoded to a district centroid."""
    geocoded = listings.filter("location IS NOT NULL")
    point_stats = (
        geocoded.selectExpr(
            "location.lon",
            "location.lat",
            pushdown_barrier(f"{normalize_text('address_raw')} AS address"),
        )
        .groupBy("lon", "lat", *exprs(f"{null_if_empty('address')} AS address"))
        .agg(*exprs("count(*) AS uses"))
        .groupBy("lon", "lat")
        .agg(
            *exprs(
                "sum(uses) AS listings",
                "count(address) AS addresses",
                f"{_most_frequent('address', 'uses')} AS top_address",
            )
        )
    )
    hotspots = point_stats.filter(f"listings >= {min_listings}").withColumn(
        "located", geocoded.selectExpr("count(*)").scalar()
    )
    return hotspots.selectExpr(
        "lon",
        "lat",
        "listings",
        "listings / located AS share",
        "addresses",
        "top_address",
    )


def _most_frequent(value_column: str, count_column: str) -> str:
    """Build an aggregate for the non-null value with the highest count, breaking ties by smallest value."""
    return f"min_by({value_column}, struct(-{count_column}, {value_column})) FILTER (WHERE {value_column} IS NOT NULL)"
