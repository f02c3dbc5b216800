"""Incremental processing of crawls whose pages arrive over many steps, in any order.

Whether an offer is kept depends on all earlier pages of its crawl, and one crawl can hold a third of all
pages, which is too much for one row of streaming state. Pages are therefore parsed once into an archive and
buffered there until the preceding pages arrive. Each step resumes a crawl at its stop page and processes it up
to the next missing page, in parallel across all tasks. A crawl is rewound only when a lower attempt arrives
for a page that was already processed.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from doorstep.functions.ids import ad_id_range_start, id_range_start
from doorstep.functions.sql import assign, exprs
from doorstep.incremental.archive import (
    PartitionedArchive,
    PartitionKey,
    SubpartitionedArchive,
)
from doorstep.operators import crawls, offers, pages
from doorstep.operators.attempts import IS_TERMINAL_PAGE_ATTEMPT
from doorstep.operators.cleaning import clean_offers
from doorstep.run import Run
from doorstep.scaling.joins import lookup, prefilter_by_keys
from doorstep.scaling.staging import Sized, run_concurrently, stage
from doorstep.schemas import TABLE_SCHEMAS
from doorstep.sources.layouts import REJECTED_OFFERS

_PAGE_KEY = ["crawl_id", "page"]
_OFFER_KEY = ["crawl_id", "offer_id"]

_PARSED_SCHEMA = (
    "step bigint, crawl_id bigint, page int, attempt int, pos int, offer_id bigint, title string,"
    f" price {TABLE_SCHEMAS['raw_offers']['price']}, params {TABLE_SCHEMAS['raw_offers']['params']},"
    " reject_reason string, offer_json string"
)
_KEPT_OFFERS_SCHEMA = "step bigint, crawl_id bigint, offer_id bigint, place struct<page: int, attempt: int, pos: int>"
_STOP_PAGES_SCHEMA = "step bigint, crawl_id bigint, stop_page bigint"

_CRAWL_RANGE_EXPR = id_range_start("crawl_id")
_CRAWL_ID_BOUNDS = {
    bound: f"coalesce({bound}(crawl_id), 0)" for bound in ("min", "max")
}


@dataclass(frozen=True)
class Places:
    """Offer positions (`crawl_id`, `offer_id`, `place`, ...) with their crawl settings and their pages' partitions."""

    offers: Sized
    crawls: Sized
    folders: set[PartitionKey]

    def narrowed(self, offers_df: DataFrame) -> "Places":
        """Return a copy with different offer rows for the same positions."""
        return Places(self.offers.narrowed(offers_df), self.crawls, self.folders)


class CrawlStateStore:
    """Stores the parsed pages, stop pages and kept offers of all crawls so far in `<output>/<name>/`.

    Pages are partitioned by crawl range and page range, and kept offer ids by ad range and crawl range. A step
    can therefore prune both the already processed pages of a long crawl and the ids in unrelated ad ranges.
    """

    def __init__(self, run: Run, name: str):
        self.run = run
        spark = run.spark
        state_dir = f"{run.output_dir}/{name}"
        self._parsed = SubpartitionedArchive(
            spark,
            f"{state_dir}/parsed_offers",
            _PARSED_SCHEMA,
            _CRAWL_RANGE_EXPR,
            id_range_start("page"),
        )
        self._kept = SubpartitionedArchive(
            spark,
            f"{state_dir}/kept_offers",
            _KEPT_OFFERS_SCHEMA,
            ad_id_range_start("offer_id"),
            _CRAWL_RANGE_EXPR,
        )
        self._stops = PartitionedArchive(
            spark, f"{state_dir}/stop_pages", _CRAWL_RANGE_EXPR
        )

    def advance(
        self,
        step: int,
        page_attempts: DataFrame,
        settings: DataFrame,
        touched: DataFrame,
    ) -> Places:
        """Ingest new page attempts and return the offers whose position in the `touched` crawls has changed.

        `place` is an offer's current position and `was` its previous one, each null if it has none; `ever` is
        true if it was kept after any earlier step. The totals are the `withdrawn` count and the `ad_ranges`.
        Invalid offers of deciding attempts are written to `rejected_offers`, and those of superseded attempts
        are removed from it. Step numbers must increase, but a step can be retried with the same rows.
        A crawl's settings must not change.
        """
        spark = self.run.spark
        new_partitions, cursors = run_concurrently(
            spark,
            lambda: self._archive(step, page_attempts),
            lambda: self._resumed(step, settings, touched),
        )
        answers = self._answers(cursors, new_partitions)
        if answers.totals["behind"]:
            cursors = _rewind_resume_pages(cursors, answers)
            answers = self._answers(cursors, new_partitions)
        changes, _ = run_concurrently(
            spark,
            lambda: self._walk(step, cursors, answers),
            lambda: self._quarantine(answers),
        )
        return changes

    def waiting(self, settings: DataFrame) -> Sized:
        """Return the given crawls (`crawl_id`) whose pages arrived before their settings and are still unprocessed."""
        crawl_ids = self._crawl_ids(settings)
        processed = (
            self._stops.read(
                StructType.fromDDL(_STOP_PAGES_SCHEMA), crawl_ids.totals["parts"]
            )
            .select("crawl_id")
            .distinct()
        )
        unprocessed = self._crawl_ids(
            crawl_ids.frame.join(processed, "crawl_id", "left_anti")
        )
        partitions = {
            partition
            for crawl_range in unprocessed.totals["parts"]
            for partition in self._parsed.folders(crawl_range)
        }
        with_pages = (
            self._parsed.read(partitions)
            .filter(_crawl_id_range_filter(unprocessed))
            .select("crawl_id")
            .distinct()
        )
        return stage(with_pages.join(unprocessed.hinted, "crawl_id", "left_semi"))

    def standing(self, ads: Sized, settings: DataFrame) -> Places:
        """Return the current positions of `ads` (`offer_id`) in all crawls. Stage `ads` with their ranges as `parts`."""
        partitions = {
            partition
            for ad_range in ads.totals["parts"]
            for partition in self._kept.folders(ad_range)
        }
        kept_offers = prefilter_by_keys(self._kept.read(partitions), ads, ["offer_id"])
        latest = (
            kept_offers.groupBy(_OFFER_KEY)
            .agg(*exprs("max_by(place, step) AS place"))
            .filter("place IS NOT NULL")
        )
        page_partitions_expr = (
            f"collect_set(array({_CRAWL_RANGE_EXPR}, {id_range_start('place.page')}))"
        )
        positions = stage(
            lookup(latest, ads, ["offer_id"], ["crawl_id"], "inner"),
            folders=page_partitions_expr,
        )
        crawl_settings = stage(
            _get_crawl_settings(self._crawl_ids(positions.frame), settings),
            **_CRAWL_ID_BOUNDS,
        )
        return Places(
            positions, crawl_settings, set(map(tuple, positions.totals["folders"]))
        )

    def cleaned(self, places: Places) -> DataFrame:
        """Join `places` to the `CLEAN_COLUMNS` of the offer at each `place`. The result may contain duplicates."""
        positions = places.offers.narrowed(
            places.offers.frame.selectExpr("*", "place.*").drop("place", "offer_id")
        )
        parsed = self._parsed.read(places.folders).filter(
            _crawl_id_range_filter(places.crawls)
        )
        matched = parsed.join(positions.hinted, [*_PAGE_KEY, "attempt", "pos"])
        settings = places.crawls.narrowed(
            places.crawls.frame.select("crawl_id", *crawls.CRAWL_SETTING_COLUMNS)
        )
        return clean_offers(
            lookup(
                matched, settings, ["crawl_id"], ["offer_id"], "inner", positions.rows
            ),
            self.run.site,
        )

    def _archive(self, step: int, page_attempts: DataFrame) -> set[PartitionKey]:
        resolved = pages.resolve_page_attempts(
            page_attempts.filter(f"{IS_TERMINAL_PAGE_ATTEMPT} AND page >= 1")
        )
        parsed = offers.normalize_offers(
            pages.scan_offer_pages(resolved, keep_bad_pages=True), self.run.site
        )
        return self._parsed.append(assign(parsed, step=f"{step}L"), *_PAGE_KEY)

    def _crawl_ids(self, rows: DataFrame) -> Sized:
        return self._stops.stage(rows.select("crawl_id").distinct(), **_CRAWL_ID_BOUNDS)

    def _resumed(self, step: int, settings: DataFrame, touched: DataFrame) -> Sized:
        """Return a cursor per touched crawl: its settings, last processed step (`last_walked`) and `resume` page."""
        crawl_ids = self._crawl_ids(touched)
        previous_stops = self._stops.read(
            StructType.fromDDL(_STOP_PAGES_SCHEMA), crawl_ids.totals["parts"]
        ).filter(f"step < {step}")
        latest_stops = previous_stops.groupBy("crawl_id").agg(
            *exprs("max(step) AS last_walked", "max_by(stop_page, step) AS resume")
        )
        cursors = _get_crawl_settings(crawl_ids, settings).join(
            latest_stops, "crawl_id", "left"
        )
        return _stage_with_partition_spans(
            assign(cursors, resume="coalesce(resume, 1)"), "max_pages"
        )

    def _ahead(self, cursors: Sized) -> set[PartitionKey]:
        """Return the partitions of the pages that the staged cursors have yet to process."""
        return {
            partition
            for span in cursors.totals["spans"]
            for partition in self._parsed.folders(*span)
        }

    def _answers(self, cursors: Sized, new_partitions: set[PartitionKey]) -> Sized:
        """Return the `deciding` (lowest) attempt of each page from `resume` onward, and of any where it `is_new`."""
        first_rows = self._parsed.read(new_partitions | self._ahead(cursors)).filter(
            f"{_crawl_id_range_filter(cursors)} AND coalesce(pos, 0) = 0"
        )
        lowest_attempts = first_rows.groupBy(_PAGE_KEY).agg(
            *exprs("min(struct(attempt, step)) AS lowest")
        )
        answers = (
            lookup(lowest_attempts, cursors, ["crawl_id"], ["page"], "inner")
            .selectExpr(
                "*",
                "lowest.attempt AS deciding",
                "coalesce(lowest.step > last_walked, true) AS is_new",
            )
            .filter("page <= max_pages AND (is_new OR page >= resume)")
            .select(*_PAGE_KEY, "deciding", "is_new", "resume")
        )
        changed_partitions_expr = (
            f"collect_set(if(is_new, {self._parsed.folder}, NULL))"
        )
        return stage(
            answers, behind="count_if(page < resume)", with_news=changed_partitions_expr
        )

    def _walk(self, step: int, cursors: Sized, answers: Sized) -> Places:
        cursors = _with_first_gap(cursors, answers)
        partitions = self._ahead(cursors)
        unseen = self._unseen(step, cursors, answers, partitions)
        # With pages renumbered from `resume` and previously seen ids removed, the remainder acts as a regular crawl.
        remaining = unseen.frame.selectExpr(
            *_OFFER_KEY, "debut.page - resume + 1 AS page", "debut.pos"
        )
        relative_stops = crawls.stop_pages(
            remaining,
            cursors.frame.selectExpr("crawl_id", "resume", "gap - resume AS max_pages"),
        )
        stops = stage(
            relative_stops.selectExpr("crawl_id", "stop_page + resume - 1 AS stop_page")
        )
        positions = lookup(
            unseen.frame, stops, ["crawl_id"], ["offer_id"], "inner", unseen.rows
        ).selectExpr(
            *_OFFER_KEY,
            "if(debut.page < stop_page AND offer_id IS NOT NULL, debut, NULL) AS place",
            "was",
            "ever",
        )

        def append_changes() -> Sized:
            ad_ranges_expr = f"collect_set({self._kept.part})"
            changes = stage(
                positions.filter("NOT place <=> was"),
                withdrawn="count(was)",
                ad_ranges=ad_ranges_expr,
            )
            self._kept.append(assign(changes.frame, step=f"{step}L"), *_OFFER_KEY)
            return changes

        changes, _ = run_concurrently(
            self.run.spark,
            append_changes,
            lambda: self._stops.append(assign(stops.frame, step=f"{step}L")),
        )
        return Places(changes, cursors, partitions)

    def _unseen(
        self, step: int, cursors: Sized, answers: Sized, partitions: set[PartitionKey]
    ) -> Sized:
        """Return the offer ids that appear on the cursors' pages but on no earlier page, with `was` and `ever`.

        `debut` is an id's first position in a deciding attempt, if any. Invalid offers share a null id.
        """
        rows = self._parsed.read(partitions).filter(
            f"{_crawl_id_range_filter(cursors)} AND pos IS NOT NULL"
        )
        first_position_expr = (
            "min(if(attempt = deciding, struct(page, attempt, pos), NULL)) AS debut"
        )
        first_positions = stage(
            crawls.join_crawls(rows, cursors)
            .filter("page >= resume AND page < gap")
            .join(answers.hinted.select(*_PAGE_KEY, "deciding"), _PAGE_KEY)
            .groupBy(*_OFFER_KEY, "resume", "last_walked")
            .agg(*exprs(first_position_expr)),
            folders=f"collect_set(if(last_walked IS NULL OR offer_id IS NULL, NULL, {self._kept.folder}))",
        )
        kept_offers = self._kept.read(first_positions.totals["folders"]).filter(
            f"{_crawl_id_range_filter(cursors)} AND step < {step}"
        )
        previous = (
            prefilter_by_keys(kept_offers, first_positions, _OFFER_KEY)
            .groupBy(_OFFER_KEY)
            .agg(*exprs("max(struct(step, place)) AS last"))
        )
        joined = first_positions.frame.join(previous, _OFFER_KEY, "left").filter(
            "coalesce(last.place.page >= resume, true)"
        )
        unseen = joined.selectExpr(
            *_OFFER_KEY,
            "resume",
            "debut",
            "last.place AS was",
            "last IS NOT NULL AS ever",
        )
        return (
            stage(unseen)
            if first_positions.totals["folders"]
            else first_positions.narrowed(unseen)
        )

    def _quarantine(self, answers: Sized) -> None:
        rejected = self._parsed.read(answers.totals["with_news"]).filter(
            "reject_reason IS NOT NULL"
        )
        lowest_attempt_expr = (
            "min(struct(attempt, reject_reason, offer_json, deciding)) AS lowest"
        )
        by_position = (
            rejected.join(answers.hinted.filter("is_new"), _PAGE_KEY)
            .groupBy(*offers.POSITION_COLUMNS)
            .agg(*exprs(lowest_attempt_expr))
        )
        if (
            positions := REJECTED_OFFERS.stage(
                by_position.selectExpr(*offers.POSITION_COLUMNS, "lowest.*")
            )
        ).rows:
            quarantine = self.run.table("rejected_offers")
            quarantine.catch_up()
            current_rejects = positions.frame.filter("attempt = deciding").select(
                offers.REJECTED_COLUMNS
            )
            REJECTED_OFFERS.replace(quarantine, positions, current_rejects)


def _rewind_resume_pages(cursors: Sized, answers: Sized) -> Sized:
    """Rewind each cursor to resume no later than its first page with a new deciding attempt."""
    first_new_pages = (
        answers.frame.filter("is_new")
        .groupBy("crawl_id")
        .agg(*exprs("min(page) AS first_new"))
    )
    rewound = assign(
        cursors.frame.join(first_new_pages, "crawl_id", "left"),
        resume="least(resume, first_new)",
    )
    return _stage_with_partition_spans(rewound.drop("first_new"), "max_pages")


def _with_first_gap(cursors: Sized, answers: Sized) -> Sized:
    """Add `gap`, the first page each cursor cannot process. An attempt that stopped a crawl before still stops it."""
    available_pages = answers.frame.filter("page > resume OR is_new")
    page_and_next_expr = "inline(array(struct(page + 0L AS page, true AS open), struct(page + 1L AS page, false AS open)))"
    candidate_pages = available_pages.selectExpr("crawl_id", page_and_next_expr).union(
        cursors.frame.selectExpr("crawl_id", "resume", "false")
    )
    unavailable_pages = (
        candidate_pages.groupBy(_PAGE_KEY)
        .agg(*exprs("any(open) AS open"))
        .filter("NOT open")
    )
    gaps = cursors.narrowed(
        unavailable_pages.groupBy("crawl_id").agg(*exprs("min(page) AS gap"))
    )
    return _stage_with_partition_spans(
        cursors.frame.join(gaps.hinted, "crawl_id"), "gap - 1"
    )


def _stage_with_partition_spans(cursors: DataFrame, last_page: str) -> Sized:
    """Stage cursors with their `spans` from `resume` to `last_page`, as (partition, first and last subpartition)."""
    span_expr = f"array({_CRAWL_RANGE_EXPR}, {id_range_start('resume')}, {id_range_start(f'({last_page})')})"
    return stage(
        cursors,
        spans=f"collect_set(if(resume <= {last_page}, {span_expr}, NULL))",
        **_CRAWL_ID_BOUNDS,
    )


def _get_crawl_settings(crawl_ids: Sized, settings: DataFrame) -> DataFrame:
    matched = settings.filter(_crawl_id_range_filter(crawl_ids)).join(
        crawl_ids.hinted, "crawl_id", "left_semi"
    )
    return matched.select("crawl_id", "max_pages", *crawls.CRAWL_SETTING_COLUMNS)


def _crawl_id_range_filter(staged_crawls: Sized) -> str:
    """Build a predicate that lets a scan skip files and row groups outside the staged crawls' id range."""
    return "crawl_id BETWEEN {min}L AND {max}L".format(**staged_crawls.totals)
