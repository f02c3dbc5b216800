"""Streaming jobs over ad sightings."""

from pyspark.sql import DataFrame

from doorstep.functions.sql import assign, exprs
from doorstep.operators import history
from doorstep.operators.loading import ARRIVAL_ORDER
from doorstep.scaling.joins import (
    min_max_aggregates,
    prefilter_by_keys,
    min_max_predicate,
)
from doorstep.scaling.staging import stage
from doorstep.schemas import AD_KEY, AD_SORT_KEY
from doorstep.sources.layouts import ADS
from doorstep.streaming.job import BATCH_TIME_MILLIS, StreamJob


class LatestSightings(StreamJob):
    """Tracks each ad's latest known price and status by event time, so late data cannot overwrite newer values."""

    name = "latest_sightings_stream"
    feeds = ("load_batches",)
    output = "latest_sightings"

    def prepare(self, sightings: DataFrame) -> DataFrame:
        return history.latest_sightings(sightings)

    def process(self, batch: DataFrame, label: str) -> None:
        ADS.upsert(self.table, batch, label)


class NewListings(StreamJob):
    """Emits the first sighting of each ad that is not in the listings table, once per ad.

    Streaming deduplication would keep an arbitrary row of a batch, so the first is found by aggregation.
    An ad is new as long as all its sightings come from one micro-batch.
    """

    name = "new_listings_stream"
    feeds = ("load_batches",)
    output = "new_listings"

    def prepare(self, sightings: DataFrame) -> DataFrame:
        timestamped_df = assign(sightings, batch_time=BATCH_TIME_MILLIS)
        return history.get_first_sightings(
            timestamped_df, having="min(batch_time) = max(batch_time)"
        )

    def process(self, batch: DataFrame, label: str) -> None:
        staged = stage(batch, **min_max_aggregates("source_id"))
        listings_in_range = self.run.read("listings").filter(
            min_max_predicate("source_id", staged)
        )
        existing_keys = prefilter_by_keys(
            listings_in_range.select(AD_KEY), staged, AD_SORT_KEY
        )
        self.table.append(
            staged.frame.join(existing_keys, AD_SORT_KEY, "left_anti").select(
                batch.columns
            ),
            label,
        )


class PriceChanges(StreamJob):
    """Emits an alert whenever an incoming sighting changes an ad's asking price.

    A per-key state function would send all sightings of a promoted ad (a hot key) through one task. Instead,
    each ad's current price is stored in a table and unioned with the batch as that ad's earliest row.
    """

    name = "price_changes_stream"
    feeds = ("load_batches",)
    output = "price_changes"

    def prepare(self, sightings: DataFrame) -> DataFrame:
        return history.select_asking_prices(sightings)

    def is_done(self, label: str) -> bool:
        return self.own_table("standing_prices").has(label)

    def process(self, batch: DataFrame, label: str) -> None:
        price_table = self.own_table("standing_prices")
        staged = ADS.stage(batch)
        prices = staged.frame
        if price_table.version:
            ad_keys = staged.narrowed(prices.select(AD_KEY).distinct())
            previous_prices = price_table.read(parts=set(staged.totals["parts"])).join(
                ad_keys.hinted, AD_SORT_KEY, "left_semi"
            )
            prices = prices.unionByName(stage(previous_prices).frame)
        # Write the alerts first: recomputing them after a restart requires the prices from before this batch.
        self.table.append(history.price_changes(prices, 2 * staged.rows), label)
        ADS.upsert(price_table, history.standing_prices(prices), label)


class ListingSpells(StreamJob):
    """Sessionizes each ad's sightings into spells of continuous presence. A late sighting can merge two spells.

    The state holds each sighting's arrival key, for deduplication, and an aggregate per ad and period. Session
    windows would need a watermark and would send all rows of a promoted ad to one task; merging periods avoids
    both. The output stores each ad's periods alongside its spells.
    """

    name = "listing_spells_stream"
    feeds = ("load_batches",)
    output = "listing_spells"

    def prepare(self, sightings: DataFrame) -> DataFrame:
        keyed_df = sightings.filter("source_id IS NOT NULL").selectExpr(
            *AD_KEY, *ARRIVAL_ORDER, "seen_at"
        )
        return history.aggregate_presence_periods(
            keyed_df.dropDuplicates(ARRIVAL_ORDER)
        )

    def process(self, batch: DataFrame, label: str) -> None:
        updates = ADS.stage(batch)
        summary_columns = "first_seen_at, last_seen_at, sightings"
        periods = updates.frame
        if self.table.version:
            existing_df = self.table.read(parts=set(updates.totals["parts"])).join(
                updates.hinted, AD_SORT_KEY, "left_semi"
            )
            existing_periods = existing_df.selectExpr(*AD_KEY, "inline(periods)")
            periods = stage(
                periods.unionByName(
                    existing_periods.join(
                        updates.hinted, [*AD_SORT_KEY, "period"], "left_anti"
                    )
                )
            ).frame
        periods_by_ad = periods.groupBy(*AD_SORT_KEY).agg(
            *exprs(f"collect_list(struct(period, {summary_columns})) AS periods")
        )
        spells = history.listing_spells(periods).groupBy(*AD_SORT_KEY)
        spells_by_ad = spells.agg(
            *exprs(f"collect_list(struct({summary_columns})) AS spells")
        ).join(periods_by_ad, AD_SORT_KEY)
        ADS.replace(self.table, updates, spells_by_ad, label)

    def result(self) -> DataFrame:
        """Return one row per spell."""
        return super().result().selectExpr(*AD_KEY, "inline(spells)")
