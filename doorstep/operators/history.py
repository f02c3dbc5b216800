"""Derive each ad's history from the sightings, since the listings table holds only current state."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import window

from doorstep.functions.dates import HOUR_MICROS, micros_between
from doorstep.functions.numbers import finite_or_null, is_positive
from doorstep.functions.sql import exprs, struct_of
from doorstep.operators.loading import ARRIVAL_ORDER
from doorstep.scaling.series import (
    SkewAwareWindow,
    first_after,
    last_before,
    max_before,
    sum_before,
    sum_overall,
)
from doorstep.schemas import AD_KEY, AD_SORT_KEY

# Event-time order, with arrival order as the tiebreaker.
EVENT_ORDER = ["seen_at", *ARRIVAL_ORDER]

HAS_ASKING_PRICE = f"source_id IS NOT NULL AND currency_original IS NOT NULL AND {is_positive('price_original')}"

# A longer gap between an ad's sightings starts a new session.
SESSION_GAP_HOURS = 72

_PRICE_POINT = struct_of([*EVENT_ORDER, "currency", "price"])


def listing_history(sightings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one `version` per run of an ad's sightings with equal price, currency and status."""
    state = f"struct({finite_or_null('price_original')} AS price_original, currency_original, status) AS state"
    states = sightings.filter("source_id IS NOT NULL").selectExpr(
        *AD_KEY, *EVENT_ORDER, state
    )
    ad_window = SkewAwareWindow(
        states, AD_SORT_KEY, EVENT_ORDER, rows=sightings.count()
    )
    # Duplicates are adjacent within a slice, so deduplication reuses the shuffle that the windows need.
    sliced, slice_window = ad_window.sliced(states)
    arrival_key = struct_of(ARRIVAL_ORDER)
    deduped = sliced.selectExpr(
        "*", f"lag({arrival_key}) OVER ({slice_window}) <=> {arrival_key} AS copy"
    ).filter("NOT copy")
    with_counts = ad_window.scan(
        deduped,
        previous=last_before("state"),
        earlier=sum_before("1"),
        total=sum_overall("1"),
    )
    version_starts = with_counts.filter("NOT (previous <=> state)")
    return ad_window.scan(
        version_starts,
        versions=sum_before("1"),
        next=first_after("struct(seen_at, earlier)"),
    ).selectExpr(
        *AD_KEY,
        "cast(versions + 1 AS int) AS version",
        "state.*",
        "seen_at AS valid_from",
        "next.seen_at AS valid_to",
        "coalesce(next.earlier, total) - earlier AS sightings",
    )


def price_drops(sightings: DataFrame) -> DataFrame:
    """Return active ads whose latest price is at least 10% below their peak in the same currency."""
    by_currency = (
        sightings.filter(HAS_ASKING_PRICE)
        .selectExpr(
            *AD_KEY,
            *EVENT_ORDER,
            "currency_original AS currency",
            "price_original AS price",
            "status",
        )
        .groupBy(*AD_SORT_KEY, "currency")
        .agg(
            *exprs(
                f"max({struct_of([*EVENT_ORDER, 'price', 'status'])}) AS latest",
                "max(struct(price, seen_at)) AS peak",
            )
        )
    )
    return (
        by_currency.groupBy(*AD_SORT_KEY)
        .agg(*exprs("max(struct(latest, peak, currency)) AS current"))
        .selectExpr(*AD_KEY, "current.*")
        .filter("latest.status = 'active' AND 10 * latest.price <= 9 * peak.price")
        .selectExpr(
            *AD_KEY,
            "currency",
            "latest.price",
            "peak.price AS peak_price",
            "1 - latest.price / peak.price AS drop_share",
            "peak.seen_at AS peak_seen_at",
            "latest.seen_at AS last_seen_at",
        )
    )


def latest_sightings(sightings: DataFrame) -> DataFrame:
    """Return each ad's latest price, status and non-null address by event time. Supports streaming input."""
    state = struct_of(
        [
            f"{finite_or_null('price_original')} AS price_original",
            "currency_original",
            "status",
        ]
    )
    return (
        sightings.filter("source_id IS NOT NULL")
        .groupBy(*AD_SORT_KEY)
        .agg(
            *exprs(
                f"max_by({state}, {struct_of(EVENT_ORDER)}) AS state",
                f"max_by(address_raw, if(address_raw IS NULL, NULL, {struct_of(EVENT_ORDER)})) AS address_raw",
                "min(seen_at) AS first_seen_at",
                "max(seen_at) AS last_seen_at",
            )
        )
        .selectExpr(*AD_KEY, "state.*", "address_raw", "first_seen_at", "last_seen_at")
    )


def get_first_sightings(sightings: DataFrame, having: str = "true") -> DataFrame:
    """Return the first sighting by arrival order for each ad that satisfies the aggregate condition `having`."""
    sighting_struct = struct_of(
        [
            *ARRIVAL_ORDER,
            "seen_at",
            "title",
            f"{finite_or_null('price_uzs_normalized')} AS price_uzs_normalized",
        ]
    )
    return (
        sightings.filter("source_id IS NOT NULL")
        .groupBy(*AD_SORT_KEY)
        .agg(*exprs(f"min({sighting_struct}) AS first", f"{having} AS wanted"))
        .filter("wanted")
        .selectExpr(*AD_KEY, "first.*")
    )


def select_asking_prices(sightings: DataFrame) -> DataFrame:
    """Select the sightings with a valid `price` and `currency`, flagged as `arriving`."""
    with_price = sightings.filter(HAS_ASKING_PRICE)
    return with_price.selectExpr(
        *AD_KEY,
        *EVENT_ORDER,
        "currency_original AS currency",
        "price_original AS price",
        "true AS arriving",
    )


def standing_prices(prices: DataFrame) -> DataFrame:
    """Return each ad's latest `select_asking_prices` row, the only prior state that `price_changes` needs."""
    latest_prices = prices.groupBy(*AD_SORT_KEY).agg(
        *exprs(f"max({_PRICE_POINT}) AS newest")
    )
    return latest_prices.selectExpr(*AD_KEY, "newest.*", "false AS arriving")


def price_changes(prices: DataFrame, rows: int | None = None) -> DataFrame:
    """Return the `select_asking_prices` rows that changed their ad's current price within the same currency.

    The current price is the latest by event time among earlier arrivals; any `standing_prices` rows in
    the input are treated as arriving first. Out-of-order and duplicate sightings produce no alert.
    """
    with_current_price = SkewAwareWindow(
        prices, AD_SORT_KEY, ["arriving", *ARRIVAL_ORDER], rows
    ).scan(prices.distinct(), standing=max_before(_PRICE_POINT))
    changes = with_current_price.filter(
        f"{_PRICE_POINT} > standing AND currency = standing.currency AND price != standing.price"
    )
    return changes.selectExpr(
        *ARRIVAL_ORDER,
        *AD_KEY,
        "seen_at",
        "currency",
        "standing.price AS old_price",
        "price AS new_price",
    )


def aggregate_presence_periods(
    sightings: DataFrame, gap_hours: int = SESSION_GAP_HOURS
) -> DataFrame:
    """Aggregate already deduplicated sightings per ad and tumbling window. Supports streaming input.

    The window length equals the session gap, so a window never spans two sessions. Each ad has at most
    one row per window, regardless of how often it is seen.
    """
    periods = sightings.groupBy(
        *AD_SORT_KEY, window("seen_at", f"{gap_hours} hours")
    ).agg(
        *exprs(
            "min(seen_at) AS first_seen_at",
            "max(seen_at) AS last_seen_at",
            "count(*) AS sightings",
        )
    )
    return periods.selectExpr(
        *AD_KEY, "window.start AS period", "first_seen_at", "last_seen_at", "sightings"
    )


def listing_spells(periods: DataFrame, gap_hours: int = SESSION_GAP_HOURS) -> DataFrame:
    """Merge the output of `aggregate_presence_periods` into sessions of continuous presence."""
    ad_window = f"OVER (PARTITION BY {', '.join(AD_SORT_KEY)} ORDER BY period)"
    is_new_session = f"{micros_between(f'lag(last_seen_at) {ad_window}', 'first_seen_at')} > {gap_hours * HOUR_MICROS}L"
    return (
        periods.selectExpr("*", f"{is_new_session} AS returned")
        .selectExpr("*", f"count_if(returned) {ad_window} AS spell")
        .groupBy(*AD_SORT_KEY, "spell")
        .agg(
            *exprs(
                "min(first_seen_at) AS first_seen_at",
                "max(last_seen_at) AS last_seen_at",
                "sum(sightings) AS sightings",
            )
        )
        .drop("spell")
    )


def false_retirements(
    events: DataFrame, within_hours: int = SESSION_GAP_HOURS
) -> DataFrame:
    """Return the 404 responses after which the ad was seen again within `within_hours`.

    `events` has (source_id, at, `probe`) for each 404, and a null `probe` for each distinct sighting.
    To avoid a range join, each probe is exploded into markers at the start and end of its interval. The
    difference in the running sighting count between the two is the number of sightings in the interval.
    """
    # `mark`: 0 = sighting, 1 = start, 2 = end. This sort order makes the start exclusive and the end inclusive.
    marker_micros = f"unix_micros(at) + if(mark = 2, {within_hours * HOUR_MICROS}L, 0)"
    markers = events.selectExpr(
        "source_id",
        "probe",
        "at",
        "explode(if(probe IS NULL, array(0), array(1, 2))) AS mark",
    )
    markers = markers.selectExpr("*", f"{marker_micros} AS micros")
    running_counts = SkewAwareWindow(markers, ["source_id"], ["micros", "mark"]).scan(
        markers.groupBy(*markers.columns).agg(*exprs("count_if(mark = 0) AS seen")),
        seen_before=sum_before("seen"),
        next_seen_at=first_after("if(mark = 0, at, NULL)"),
    )
    return (
        running_counts.filter("mark > 0")
        .groupBy("source_id", "probe", "at")
        .agg(
            *exprs(
                "min(next_seen_at) AS seen_again_at",
                "max(seen_before) - min(seen_before) AS sightings",
            )
        )
        .filter("sightings > 0")
        .selectExpr(
            "probe.sweep_id",
            "source_id",
            "probe.attempt",
            "at AS probed_at",
            "seen_again_at",
            "sightings",
        )
    )
