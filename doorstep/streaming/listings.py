"""Streaming jobs that update the listings table, concurrently with each other and between batch jobs.

Each job keeps one fixed-size row per ad, probe or query in Spark's state store, and updates only its own
columns in the current table version. It applies only changes: a row with no new information does not
overwrite other jobs' updates. A late row can invalidate an earlier one, such as a first attempt that
arrives after the second. The listing's previous values are then read from the table version of that time.
"""

from abc import abstractmethod
from contextlib import suppress
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from doorstep.functions.ids import ad_id_range_start
from doorstep.functions.numbers import try_cast_decimal
from doorstep.functions.sql import (
    assign,
    case_when,
    create_empty_df,
    exprs,
    timestamp_literal,
    quote,
    struct_of,
)
from doorstep.incremental.crawls import CrawlStateStore
from doorstep.incremental.intake import IngestBatchTracker
from doorstep.operators import geocoding, loading, probes, stations
from doorstep.operators.attempts import IS_TERMINAL_PROBE_ATTEMPT, MAX_ATTEMPTS
from doorstep.operators.cleaning import CLEAN_COLUMNS
from doorstep.scaling.joins import (
    min_max_aggregates,
    lookup,
    prefilter_by_keys,
    min_max_predicate,
)
from doorstep.scaling.staging import Sized, stage
from doorstep.schemas import (
    AD_KEY,
    AD_SORT_KEY,
    LISTING_COLUMNS,
    TABLE_SCHEMAS,
    MAINTENANCE_COLUMNS,
)
from doorstep.sources.files import HadoopFileSystem
from doorstep.sources.layouts import LISTINGS
from doorstep.sources.versioned import PARTITION_COLUMN
from doorstep.streaming.job import BATCH_TIME_MILLIS, TwoStageStreamJob, StreamJob

_VALUE_COLUMNS = [
    name for name in MAINTENANCE_COLUMNS if name not in (*AD_KEY, "updated_at")
]
_OFFER_COLUMNS = CLEAN_COLUMNS[2:]
_WITHDRAWAL_SCHEMA = "offer_id bigint, generation bigint"


class ListingStream(StreamJob):
    """Base class for jobs that update some columns, plus `updated_at`, of the listings in the output directory."""

    output = "listings"

    def set_up(self) -> None:
        """Copy the listings from the input directory, unless the output directory already has them."""
        self.run.adopt_listings()
        self.notes.once("first_version", lambda: self.table.number)

    @cached_property
    def first_version(self) -> int:
        """The table version when this job was first started."""
        return self.notes.read("first_version")

    def stage_batch(self, batch: DataFrame) -> Sized:
        return _stage_ads(batch)

    @abstractmethod
    def changes(self, batch: Sized) -> DataFrame:
        """Return the listings changed by a batch of state rows, with their `part`. A null `id` marks a delete."""

    def is_done(self, label: str) -> bool:
        return self.run.has_written(self.output, label, self.notes)

    def process(self, batch: DataFrame, label: str) -> None:
        """Merge a batch into the current table version. On a commit conflict, retry against the new version."""
        staged = self.stage_batch(batch)
        while (changes := LISTINGS.stage(self.changes(staged))).rows:
            with suppress(FileExistsError):
                LISTINGS.patch(self.table, changes, label, keep="id IS NOT NULL")
                return
            self.table.catch_up()

    def with_listings(self, ads: Sized) -> DataFrame:
        """Left-join the crawled site's staged ads to their listings' current columns and `part`.

        The `before` struct holds the columns as of each ad's `version`, if that is not null. Both are null when
        the ad has no listing. Files for other sources or other ID ranges are skipped.
        """
        pruning_predicate = f"source = {quote(self.run.site.source)} AND {min_max_predicate('source_id', ads)}"

        def read_listings(version: int | None) -> DataFrame:
            version_ads = (
                ads
                if version is None
                else ads.narrowed(ads.frame.filter(f"version = {version}"))
            )
            return prefilter_by_keys(
                self.table.read(version).filter(pruning_predicate),
                version_ads,
                AD_SORT_KEY,
            ).selectExpr(*MAINTENANCE_COLUMNS)

        before_struct = struct_of([*_VALUE_COLUMNS, "updated_at"])
        versions = ads.totals["versions"]
        joined_df = ads.frame.join(
            LISTINGS.with_part(read_listings(None)), AD_SORT_KEY, "left"
        )
        snapshots = [
            read_listings(version).selectExpr(
                *AD_KEY, f"{version} AS version", f"{before_struct} AS before"
            )
            for version in versions
        ]
        if not snapshots:
            return assign(joined_df, before=f"if(false, {before_struct}, NULL)")
        # Match versions first, so that both left joins share a join key and the batch is not shuffled twice.
        before_df = reduce(DataFrame.union, snapshots).join(
            ads.frame, [*AD_SORT_KEY, "version"], "left_semi"
        )
        return joined_df.join(before_df.drop("version"), AD_SORT_KEY, "left")

    def stamped(self, listings: DataFrame, undone: str) -> DataFrame:
        """Set `updated_at` to the current time, or restore it for `undone` rows whose values all match `before`."""
        is_fully_reverted = " AND ".join(
            [undone, *(f"{name} <=> before.{name}" for name in _VALUE_COLUMNS)]
        )
        return assign(
            listings,
            updated_at=f"if({is_fully_reverted}, before.updated_at, {timestamp_literal(self.clock())})",
        )


class IngestListings(TwoStageStreamJob, ListingStream):
    """Merges crawls into the listings as their pages arrive, in any order.

    The first query resumes the crawls affected by a batch and emits a change event per added or retracted offer.
    The second keeps, per ad, the offers from its earliest and latest crawl and its latest address. Min and max
    aggregates do not support retraction, so an ad that loses an offer starts a new `generation`. It takes
    precedence over the old one, and the ad's remaining offers are re-emitted in it.

    Pages of an unknown crawl are deferred until the first start or micro-batch after its settings arrive.
    """

    name = "ingest_stream"
    feeds = ("page_attempts",)
    news_schema = (
        "crawl_id bigint, generation bigint, change string, arrived_at timestamp, "
        + ", ".join(
            f"{name} {TABLE_SCHEMAS['listings'][name]}" for name in CLEAN_COLUMNS
        )
    )

    def set_up(self) -> None:
        super().set_up()
        self._wake_crawls()

    def settle(self, page_attempts: DataFrame) -> DataFrame:
        """Return the page attempts, plus a placeholder row with no page for each requeued crawl."""
        return page_attempts.unionByName(
            self.follow("woken", "crawl_id bigint"), allowMissingColumns=True
        )

    def news(self, batch: DataFrame, batch_id: int) -> DataFrame:
        self._wake_crawls()
        crawl_store = CrawlStateStore(self.run, self.name)
        settings = self.run.read("crawls")
        progress = crawl_store.advance(batch_id, batch, settings, touched=batch)
        unpivot_expr = "inline(array(struct('gained' AS change, place), struct('lost' AS change, was AS place)))"
        changes_df = progress.offers.frame.selectExpr(
            "crawl_id", "offer_id", unpivot_expr
        ).filter("place IS NOT NULL")
        offers = crawl_store.cleaned(progress.narrowed(changes_df))

        withdrawals = self.archive("withdrawals", ad_id_range_start("offer_id"))
        if progress.offers.totals["withdrawn"]:
            withdrawn_ids = withdrawals.stage(
                changes_df.filter("change = 'lost'").select("offer_id").distinct()
            )
            withdrawals.append(
                withdrawn_ids.frame.selectExpr("offer_id", f"{batch_id}L AS generation")
            )
            offers = offers.unionByName(
                crawl_store.cleaned(crawl_store.standing(withdrawn_ids, settings)),
                allowMissingColumns=True,
            )
        withdrawals_in_range = withdrawals.read(
            StructType.fromDDL(_WITHDRAWAL_SCHEMA), progress.offers.totals["ad_ranges"]
        )
        batch_withdrawals = prefilter_by_keys(
            withdrawals_in_range, progress.offers, ["offer_id"]
        )
        generations = batch_withdrawals.groupBy("offer_id").agg(
            *exprs("max(generation) AS generation")
        )
        numeric_casts = {
            name: try_cast_decimal(name, data_type)
            for name, data_type in loading.NUMERIC_COLUMN_TYPES.items()
        }
        events_df = assign(
            offers.join(generations, "offer_id", "left"),
            arrived_at=timestamp_literal(self.clock()),
            **numeric_casts,
        )
        return events_df.selectExpr(*StructType.fromDDL(self.news_schema).names)

    def prepare(self, change_events: DataFrame) -> DataFrame:
        """Aggregate change events into per-ad state, with flags for the fields that this batch changed."""

        def top_offer_expr(columns: list[str], rank: str, where: str = "true") -> str:
            """Build an aggregate that selects `columns` from the top-ranked offer in the ad's latest generation."""
            is_eligible = f"NOT change <=> 'lost' AND {where}"
            offer = f"if({is_eligible}, {struct_of(['crawl_id', *columns])}, NULL)"
            return f"max_by({offer}, struct(generation, if({is_eligible}, {rank}, NULL) AS rank))"

        def latest_change_expr(change: str, *columns: str, where: str = "true") -> str:
            """Build an aggregate for the maximum of `columns` in the latest batch with this type of change."""
            return f"max(if(change = '{change}' AND {where}, {struct_of(['batch_time', *columns])}, NULL))"

        aggregates = {
            "earliest": top_offer_expr(loading.INSERT_ONLY_COLUMNS, "~crawl_id"),
            "latest": top_offer_expr(loading.OVERWRITE_COLUMNS, "crawl_id"),
            "addressed": top_offer_expr(
                ["address_raw"], "crawl_id", where="address_raw IS NOT NULL"
            ),
            "gained_early": latest_change_expr("gained", "~crawl_id AS age"),
            "gained_late": latest_change_expr("gained", "crawl_id"),
            "gained_address": latest_change_expr(
                "gained", "crawl_id", where="address_raw IS NOT NULL"
            ),
            "lost": latest_change_expr("lost", "crawl_id", "status"),
            "met": f"min(struct(batch_time, {self.table.number} AS version))",
            "arrived_at": "min(arrived_at)",
        }
        ads = assign(change_events, batch_time=BATCH_TIME_MILLIS).groupBy(*AD_SORT_KEY)
        ads = ads.agg(
            *exprs(*(f"{expr} AS {name}" for name, expr in aggregates.items()))
        )
        flagged_df = assign(
            assign(
                ads,
                now=BATCH_TIME_MILLIS,
                known=f"met.batch_time < {BATCH_TIME_MILLIS}",
            ),
            new_earliest="known AND gained_early.batch_time = now AND ~gained_early.age <= earliest.crawl_id",
            new_latest="gained_late.batch_time = now AND gained_late.crawl_id >= latest.crawl_id",
            new_address="gained_address.batch_time = now AND gained_address.crawl_id >= addressed.crawl_id",
            gained="gained_late.batch_time = now",
            lost="if(lost.batch_time = now, lost, NULL)",
        )
        # An earlier table version shows what a retracted offer overwrote, and whether this job inserted the ad.
        version = case_when(
            {"lost IS NOT NULL": "met.version", "new_earliest": str(self.first_version)}
        )
        return assign(flagged_df, version=version).drop(
            "gained_early", "gained_late", "gained_address", "met", "now"
        )

    def changes(self, batch: Sized) -> DataFrame:
        """Return the changed listings. A new ad's `created_at` is its first arrival, so a reinsert gets the same ID."""
        joined_df = assign(
            self.with_listings(batch),
            ours="id IS NULL OR (version IS NOT NULL AND before IS NULL AND created_at = arrived_at)",
            displaced="lost.crawl_id >= coalesce(latest.crawl_id, lost.crawl_id)",
        )

        def overwrite_expr(name: str, restore_when: str = "displaced") -> str:
            fallback = case_when(
                {
                    "latest IS NOT NULL": f"latest.{name}",
                    "before IS NOT NULL": f"before.{name}",
                },
                name,
            )
            return case_when(
                {"new_latest OR id IS NULL": f"latest.{name}", restore_when: fallback},
                name,
            )

        address_cases = {
            "new_address OR id IS NULL": "addressed.address_raw",
            "lost IS NOT NULL": "coalesce(addressed.address_raw, before.address_raw)",
        }
        merged_df = assign(
            joined_df,
            **{
                name: f"if(ours, earliest.{name}, {name})"
                for name in loading.INSERT_ONLY_COLUMNS
            },
            price_original=overwrite_expr("price_original"),
            price_uzs_normalized=overwrite_expr("price_uzs_normalized"),
            # Preserve a status that another job set after the retracted offer was applied.
            status=overwrite_expr(
                "status", restore_when="displaced AND (status = lost.status OR gained)"
            ),
            address_raw=case_when(address_cases, "address_raw"),
            created_at="coalesce(created_at, arrived_at)",
        )
        merged_df = self.stamped(
            loading.assign_row_ids(merged_df, self.clock()), undone="latest IS NULL"
        )
        id_expr = "if(ours AND latest IS NULL, NULL, id) AS id"
        return merged_df.selectExpr(
            *AD_KEY,
            id_expr,
            *_OFFER_COLUMNS,
            "created_at",
            "updated_at",
            PARTITION_COLUMN,
        )

    def _wake_crawls(self) -> None:
        """Requeue deferred crawls whose settings have arrived since the last check."""
        tracker = IngestBatchTracker(self.run, f"{self.name}/settings", ["crawls"])
        for ingest_batch in tracker.pending():
            # No pages are processed before the first check, so none can have been deferred yet.
            if ingest_batch.number > 1:
                deferred_crawls = CrawlStateStore(self.run, self.name).waiting(
                    ingest_batch.read_new("crawls")
                )
                if deferred_crawls.rows:
                    self.post(
                        "woken",
                        str(ingest_batch.number),
                        lambda df=deferred_crawls.frame: df,
                    )
            tracker.finish(ingest_batch)


class RetireListings(TwoStageStreamJob, ListingStream):
    """Deactivates listings as probe responses arrive, and reactivates one if an earlier attempt overrides its only 404.

    The first query tracks each probe's attempts. It emits +1 when a 404 becomes the probe's outcome and -1 when
    that outcome is retracted. The second sums these deltas per ad.
    """

    name = "retire_stream"
    feeds = ("probe_attempts",)
    news_schema = "source_id string, change int"

    def settle(self, probe_attempts: DataFrame) -> DataFrame:
        attempts = range(1, MAX_ATTEMPTS + 1)
        arrival_aggs = (
            f"min(if(attempt = {attempt}, batch_time, NULL)) AS arrived_{attempt}"
            for attempt in attempts
        )
        gone_aggs = (
            f"any(attempt = {attempt} AND {probes.IS_GONE}) AS gone_{attempt}"
            for attempt in attempts
        )
        terminal_attempts = assign(
            probe_attempts.filter(IS_TERMINAL_PROBE_ATTEMPT),
            batch_time=BATCH_TIME_MILLIS,
        )
        state = terminal_attempts.groupBy("sweep_id", "source_id").agg(
            *exprs(*arrival_aggs, *gone_aggs)
        )
        is_gone, was_gone = (
            case_when(
                {
                    f"arrived_{attempt} {condition}": f"cast(gone_{attempt} AS int)"
                    for attempt in attempts
                },
                "0",
            )
            for condition in ("IS NOT NULL", f"!= {BATCH_TIME_MILLIS}")
        )
        return state.selectExpr(
            "source_id", f"{is_gone} - {was_gone} AS change"
        ).filter("change != 0")

    def prepare(self, change_events: DataFrame) -> DataFrame:
        found_at_agg = "max(if(change > 0, batch_time, NULL)) AS found_at"
        ads = assign(change_events, batch_time=BATCH_TIME_MILLIS).groupBy("source_id")
        ads = ads.agg(
            *exprs(
                "sum(change) > 0 AS gone",
                found_at_agg,
                f"min({self.table.number}) AS met",
            )
        )
        return ads.filter(f"found_at = {BATCH_TIME_MILLIS} OR NOT gone").selectExpr(
            f"{quote(self.run.site.source)} AS source",
            "source_id",
            "gone",
            "if(gone, NULL, met) AS version",
        )

    def changes(self, batch: Sized) -> DataFrame:
        needs_update = "if(gone, status = 'active', status = 'inactive' AND coalesce(before.status, 'active') = 'active')"
        updated_df = assign(
            self.with_listings(batch).filter(needs_update),
            status="if(gone, 'inactive', 'active')",
        )
        return self.stamped(updated_df, undone="NOT gone").selectExpr(
            *AD_KEY, "status", "updated_at", PARTITION_COLUMN
        )

    def result(self) -> DataFrame:
        """Return the listings, with `retired` true for those that are gone and became inactive after the first start."""
        listings = super().result()
        spark = self.run.spark
        schema = StructType.fromDDL(self.news_schema)
        has_events = HadoopFileSystem(spark, self.folder).exists(f"{self.folder}/news")
        change_events = (
            spark.read.schema(schema).parquet(f"{self.folder}/news/*")
            if has_events
            else create_empty_df(spark, schema)
        )
        gone_flags = change_events.groupBy("source_id").agg(
            *exprs("sum(change) > 0 AS gone")
        )
        gone_df = assign(gone_flags, source=quote(self.run.site.source))
        initial_df = self.table.read(self.first_version).selectExpr(
            *AD_KEY, "status AS first_status"
        )
        retired_expr = "(gone AND status = 'inactive' AND NOT first_status <=> 'inactive') IS TRUE AS retired"
        return listings.join(
            gone_df.join(initial_df, AD_SORT_KEY, "left"), AD_SORT_KEY, "left"
        ).selectExpr(*LISTING_COLUMNS, retired_expr)


class GeocodeListings(ListingStream):
    """Geocodes pending listings and computes their metro distance as geocoder responses arrive.

    The state holds the latest response per query. A listing may arrive long after the response that geocodes it.
    So whenever another job has written to the table, the pending listings' queries are emitted as lookup requests,
    which trigger state output like any other row with that key. A listing that was unresolved when this job
    was first started keeps tracking the latest response to its query.
    """

    name = "geocode_stream"
    feeds = ("geocode_responses",)

    def set_up(self) -> None:
        super().set_up()
        self._ask()

    def prepare(self, responses: DataFrame) -> DataFrame:
        lookup_requests = self.follow("questions", "query_text string")
        parsed_df = assign(
            geocoding.parse_geocode_results(responses), batch_time=BATCH_TIME_MILLIS
        )
        latest_agg = "max_by(struct(outcome, found, batch_time), struct(lookup_id, -batch_time)) AS newest"
        by_query = parsed_df.unionByName(
            lookup_requests, allowMissingColumns=True
        ).groupBy("query_text")
        return by_query.agg(
            *exprs(latest_agg, "min(batch_time) AS first_time")
        ).selectExpr(
            "query_text",
            "coalesce(newest.outcome, 'pending') AS outcome",
            "newest.found",
            f"newest.batch_time = {BATCH_TIME_MILLIS} AND first_time < newest.batch_time AS supersedes",
        )

    def stage_batch(self, batch: DataFrame) -> Sized:
        return stage(batch, superseding="count_if(supersedes)")

    def changes(self, batch: Sized) -> DataFrame:
        self._ask()
        responses = batch
        now = self.clock()
        update_columns = geocoding.GEOCODE_UPDATE_COLUMNS
        is_pending = geocoding.needs_geocoding(self.run.site)
        candidate_filter = (
            f"source = {quote(self.run.site.source)}"
            if responses.totals["superseding"]
            else is_pending
        )
        queries_df = geocoding.build_geocode_queries(
            self.table.read().filter(candidate_filter)
        )
        # A listing with no query text will never get a response.
        outcome_expr = "if(query_text IS NULL, 'not_found', outcome) AS outcome"
        ads = (
            lookup(queries_df, responses, ["query_text"], ["id"])
            .filter(
                f"if({is_pending}, query_text IS NULL OR outcome != 'pending', supersedes AND {geocoding.IS_GEOCODE_RESOLVED})"
            )
            .selectExpr(
                *AD_KEY,
                outcome_expr,
                "found",
                f"if({is_pending}, NULL, {self.first_version}) AS version",
            )
        )
        was_unresolved = (
            "before.location IS NULL AND NOT before.geocode_status <=> 'not_found'"
        )
        joined_df = self.with_listings(_stage_ads(ads)).filter(was_unresolved)
        reset_exprs = {
            name: f"if(version IS NULL, {name}, before.{name})"
            for name in update_columns
        }
        geocoded_df = geocoding.apply_geocode_results(
            assign(joined_df, stored=struct_of(update_columns), **reset_exprs), now
        )
        with_distances_df = stations.fill_station_distances(
            geocoded_df, self._stations(), now, where="outcome = 'geocoded'"
        )
        changed_df = self.stamped(
            with_distances_df.filter(f"stored != {struct_of(update_columns)}"),
            undone="outcome = 'pending'",
        )
        return changed_df.selectExpr(
            *AD_KEY, *update_columns, "updated_at", PARTITION_COLUMN
        )

    def result(self) -> DataFrame:
        """Return the listings with their current geocoding `outcome`."""
        outcome_cases = {
            geocoding.needs_geocoding(self.run.site): "'pending'",
            f"answered_at_first OR NOT {geocoding.IS_GEOCODE_RESOLVED}": "'skipped'",
            "location IS NOT NULL": "'geocoded'",
        }
        listings = super().result()
        initial_df = self.table.read(self.first_version).selectExpr(
            *AD_KEY, f"{geocoding.IS_GEOCODE_RESOLVED} AS answered_at_first"
        )
        outcome_expr = case_when(outcome_cases, "'not_found'")
        return listings.join(initial_df, AD_SORT_KEY, "left").selectExpr(
            *LISTING_COLUMNS, f"{outcome_expr} AS outcome"
        )

    def _ask(self) -> None:
        def get_pending_queries() -> DataFrame:
            pending_df = geocoding.build_geocode_queries(
                geocoding.geocode_candidates(self.table.read(), self.run.site)
            )
            return pending_df.select("query_text").distinct()

        if not (self.table.version.label or "").startswith(f"{self.name}/"):
            self.post("questions", f"version-{self.table.number}", get_pending_queries)

    def _stations(self) -> DataFrame:
        self.run.table("metro_stations").catch_up()
        return self.run.read("metro_stations")


def _stage_ads(ads: DataFrame) -> Sized:
    """Stage (`source`, `source_id`, `version`, ...) rows with the statistics that `with_listings` needs."""
    return stage(
        ads, versions="collect_set(version)", **min_max_aggregates("source_id")
    )
