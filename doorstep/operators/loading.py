"""Upsert ad sightings into the listings table.

Sightings apply in order: the first inserts a new ad, and each later one overwrites its prices, its
status and, if not null, its address. That sequence reduces to one aggregate per ad, so the upsert
is a pre-aggregation followed by a join on unique keys, regardless of how often an ad is seen.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from doorstep.functions.ids import uuid7
from doorstep.functions.numbers import overflows_decimal, try_cast_decimal
from doorstep.functions.sql import assign, exprs, timestamp_literal, struct_of
from doorstep.scaling.joins import outer_join
from doorstep.scaling.staging import Sized
from doorstep.schemas import AD_KEY, AREA, AD_SORT_KEY, PRICE, MAX_TEXT_LENGTHS

# The order in which rows from the load batches are applied.
ARRIVAL_ORDER = ["batch_id", "pos"]

NUMERIC_COLUMN_TYPES = {
    "price_original": PRICE,
    "price_uzs_normalized": PRICE,
    "land_area_sotix": AREA,
    "living_area_m2": AREA,
}

INSERT_ONLY_COLUMNS = [
    "property_type",
    "title",
    "currency_original",
    "land_area_sotix",
    "living_area_m2",
]
OVERWRITE_COLUMNS = ["price_original", "price_uzs_normalized", "status"]

HAS_OVERFLOW = " OR ".join(
    overflows_decimal(column, dtype) for column, dtype in NUMERIC_COLUMN_TYPES.items()
)


def exceeds_max_length(columns: Sequence[str]) -> str:
    """Build a SQL predicate that is true if any of `columns` exceeds its maximum length in the target schema."""
    conditions = (
        f"length({name}) > {MAX_TEXT_LENGTHS[name]}"
        for name in columns
        if name in MAX_TEXT_LENGTHS
    )
    return f"({' OR '.join(conditions)}) IS TRUE"


def conform_sightings(sightings: DataFrame) -> DataFrame:
    """Cast numeric columns to their target types and add the `overflow`, `too_long` and `missing_key` flags."""
    return assign(
        sightings,
        **{
            column: try_cast_decimal(column, dtype)
            for column, dtype in NUMERIC_COLUMN_TYPES.items()
        },
        overflow=HAS_OVERFLOW,
        too_long=exceeds_max_length(sightings.columns),
        missing_key="source_id IS NULL",
    )


def aggregate_sightings(
    sightings: DataFrame, order_by: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Aggregate sightings into one row per ad, with the values to upsert in the `seen` struct and a count."""
    sort_key = struct_of(order_by)
    aggregated = (
        sightings.filter("source_id IS NOT NULL")
        .groupBy(*AD_SORT_KEY)
        .agg(
            *exprs(
                f"min_by({struct_of(INSERT_ONLY_COLUMNS)}, {sort_key}) AS earliest",
                f"max_by({struct_of(OVERWRITE_COLUMNS)}, {sort_key}) AS latest",
                f"max_by(address_raw, {sort_key}) FILTER (WHERE address_raw IS NOT NULL) AS address_raw",
                "count(*) AS sightings",
            )
        )
    )
    values = {name: f"earliest.{name}" for name in INSERT_ONLY_COLUMNS} | {
        name: f"latest.{name}" for name in OVERWRITE_COLUMNS
    }
    values |= {
        name: try_cast_decimal(values[name], dtype)
        for name, dtype in NUMERIC_COLUMN_TYPES.items()
    }
    seen_struct = struct_of(
        [*(f"{value} AS {name}" for name, value in values.items()), "address_raw"]
    )
    return aggregated.selectExpr(*AD_KEY, f"{seen_struct} AS seen", "sightings")


def upsert_listings(
    listings: DataFrame, folded: Sized, run_time: datetime
) -> DataFrame:
    """Upsert aggregated sightings into listings, setting `updated_at` to `run_time` on inserted and matched rows."""
    return upsert_and_flag(listings, folded, run_time).drop("sighted")


def upsert_and_flag(
    listings: DataFrame, folded: Sized, run_time: datetime
) -> DataFrame:
    """Upsert like `upsert_listings`, adding a `sighted` flag that is true for inserted and matched rows."""
    joined = outer_join(
        listings, folded.narrowed(folded.frame.selectExpr(*AD_KEY, "seen")), AD_SORT_KEY
    )
    return apply_sightings(joined, run_time).selectExpr(
        *listings.columns, "seen IS NOT NULL AS sighted"
    )


def count_sightings(sightings: DataFrame) -> tuple[int, int]:
    """Return the number of distinct rows with and without a `source_id`.

    Positions are packed into bitmaps, which allows partial aggregation before the shuffle.
    """
    bit_mask = "shiftleft(1L, pos & 63)"
    bitmaps = sightings.groupBy("batch_id", *exprs("shiftright(pos, 6)")).agg(
        *exprs(
            f"bit_or({bit_mask}) AS present",
            f"bit_or(if(source_id IS NULL, {bit_mask}, 0)) AS keyless",
        )
    )
    totals = (
        f"coalesce(sum(bit_count({bitmap})), 0)"
        for bitmap in ("present ^ keyless", "keyless")
    )
    return tuple(bitmaps.selectExpr(*totals).first())


def apply_sightings(joined: DataFrame, run_time: datetime) -> DataFrame:
    """Apply the `seen` struct to each row's listing columns, which are all null for a new ad."""
    with_inserts = assign(
        joined,
        **{
            name: f"if(id IS NULL, seen.{name}, {name})" for name in INSERT_ONLY_COLUMNS
        },
    )
    updates = {name: f"seen.{name}" for name in OVERWRITE_COLUMNS}
    updates["address_raw"] = "coalesce(seen.address_raw, address_raw)"
    return update_listings(
        assign_row_ids(with_inserts, run_time), "seen IS NOT NULL", run_time, **updates
    )


def assign_row_ids(listings: DataFrame, run_time: datetime) -> DataFrame:
    """Assign new rows a `created_at` and a UUIDv7 `id` that encodes it."""
    created_at = f"coalesce(created_at, {timestamp_literal(run_time)})"
    return assign(
        listings, id=f"coalesce(id, {uuid7(created_at, AD_KEY)})", created_at=created_at
    )


def update_listings(
    listings: DataFrame, where: str, run_time: datetime, /, **columns: str
) -> DataFrame:
    """Update `columns` in the rows matching `where`, setting `updated_at` even if no value changes."""
    columns["updated_at"] = timestamp_literal(run_time)
    return assign(
        listings,
        **{name: f"if({where}, {value}, {name})" for name, value in columns.items()},
    )
