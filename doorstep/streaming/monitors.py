"""Streaming jobs that monitor external services."""

from functools import reduce

from pyspark.sql import DataFrame

from doorstep.functions.dates import (
    HOUR_MICROS,
    epoch_period_index,
    utc_month,
    utc_week,
)
from doorstep.functions.sql import exprs
from doorstep.operators import history, probes
from doorstep.operators.attempts import IS_SERVER_ERROR, IS_SUCCESS, IS_THROTTLED
from doorstep.operators.loading import ARRIVAL_ORDER
from doorstep.scaling.joins import lookup
from doorstep.scaling.staging import stage
from doorstep.sources.layouts import TableLayout
from doorstep.streaming.job import StreamJob

# Maps each request log to its (service name, request key columns, timestamp column).
REQUEST_LOGS = {
    "page_attempts": ("pages", "crawl_id, page, attempt", "fetched_at"),
    "probe_attempts": ("probes", "sweep_id, attempt, source_id", "probed_at"),
    "geocode_responses": ("geocoder", "lookup_id", "fetched_at"),
}
RESPONSE_CATEGORIES = {
    "succeeded": IS_SUCCESS,
    "throttled": IS_THROTTLED,
    "server_errors": IS_SERVER_ERROR,
    "transport_errors": "http_status IS NULL",
    "other_answers": f"NOT ({IS_SUCCESS} OR {IS_THROTTLED} OR {IS_SERVER_ERROR})",
}


class FetchHealth(StreamJob):
    """Counts requests by service, UTC hour and response category, recomputing affected hours from a daily archive."""

    name = "fetch_health_stream"
    feeds = tuple(REQUEST_LOGS)
    output = "fetch_health"
    layout = TableLayout(["service", "hour_start"], [utc_month("hour_start")])

    def prepare(self, *logs: DataFrame) -> DataFrame:
        requests = (
            log.selectExpr(
                f"'{service}' AS service",
                f"concat_ws('/', {key}) AS id",
                f"{time_column} AS at",
                "http_status",
            )
            for log, (service, key, time_column) in zip(logs, REQUEST_LOGS.values())
        )
        return reduce(DataFrame.unionByName, requests)

    def process(self, batch: DataFrame, label: str) -> None:
        archive = self.archive("requests", epoch_period_index("hour_start", 24))
        key = list(self.layout.key)
        hour_expr = f"timestamp_micros({epoch_period_index('at', 1)} * {HOUR_MICROS}L) AS hour_start"
        new_requests = archive.add(
            batch.selectExpr("service", hour_expr, "id", "http_status")
        )
        affected_hours = new_requests.narrowed(
            new_requests.frame.select(key).distinct()
        )
        requests = (
            archive.around(new_requests)
            .join(affected_hours.hinted, key, "left_semi")
            .distinct()
        )
        count_aggs = (
            f"count_if({condition}) AS {category}"
            for category, condition in RESPONSE_CATEGORIES.items()
        )
        self.layout.upsert(
            self.table,
            requests.groupBy(key).agg(*exprs("count(*) AS requests", *count_aggs)),
            label,
        )


class FalseRetirements(StreamJob):
    """Detects false 404s, where the ad is seen again within three days, regardless of which event arrives first.

    A stream-stream join would pair every probe of a promoted ad (a hot key) with each of its sightings in one
    task. Instead, both feeds are appended to one archive, and each batch recomputes the periods it affects.
    """

    name = "false_retirements_stream"
    feeds = ("probe_attempts", "load_batches")
    output = "false_retirements"
    layout = TableLayout(["sweep_id", "source_id", "attempt"], [utc_week("probed_at")])

    def prepare(self, probe_attempts: DataFrame, sightings: DataFrame) -> DataFrame:
        gone_probes = probe_attempts.filter(probes.IS_GONE).selectExpr(
            "source_id", "probed_at AS at", "struct(sweep_id, attempt) AS probe"
        )
        active_sightings = sightings.filter(
            f"{probes.is_active_on(self.run.site)} AND source_id IS NOT NULL"
        )
        return gone_probes.unionByName(
            active_sightings.selectExpr("source_id", "seen_at AS at", *ARRIVAL_ORDER),
            allowMissingColumns=True,
        )

    def process(self, batch: DataFrame, label: str) -> None:
        period = epoch_period_index("at", history.SESSION_GAP_HOURS)
        archive = self.archive("events", period)
        new_events = archive.add(batch)
        # An event affects probes in its own and the previous period. Their sightings can fall one period later.
        affected_periods = stage(
            new_events.frame.selectExpr(
                "source_id", f"{period} AS own", "explode(array(-1, 0, 1)) AS step"
            )
            .groupBy("source_id", *exprs("own + step AS period"))
            .agg(*exprs("any(step <= 0) AS recount"))
        )
        archived_events = archive.around(new_events, reach=1).selectExpr(
            "*", f"{period} AS period"
        )
        events = lookup(
            archived_events,
            affected_periods,
            ["source_id", "period"],
            ["at", *ARRIVAL_ORDER],
            "inner",
        )
        relevant_events = events.filter("probe IS NULL OR recount")
        false_retirements_df = history.false_retirements(
            relevant_events.selectExpr(
                "source_id", "at", "probe", *ARRIVAL_ORDER
            ).distinct()
        )
        self.layout.upsert(self.table, false_retirements_df, label)
