"""Tests for models and approximate aggregates, validated on holdout data or against exact results."""

import math
from collections import Counter, defaultdict
from datetime import UTC, date, datetime, timedelta
from statistics import fmean, median

import numpy as np
import pytest

from doorstep.functions.sql import assign
from doorstep.models import deal_types, regression, valuation, zones
from doorstep.models.training import load_model
from doorstep.plans import modelling, monitoring
from doorstep.sources.tables import read_table
from tests.support.compare import collect_by_key, records, run_sql, collect_tuples
from tests.support.rows import flat, frame, read_rows


def held_out(listing_id: str) -> bool:
    return listing_id[-1] in "012"


def assert_converged(fit_metrics: dict) -> None:
    assert (
        fit_metrics["steps"] > 0
        and 0 <= fit_metrics["last_gain"] < 1e-4 * fit_metrics["loss"]
    )


def read_priced_apartments(input_dir: str) -> list[dict]:
    return [
        row
        | {
            "price": float(row["price_uzs_normalized"]),
            "area": float(row["living_area_m2"]),
        }
        for row in read_rows(input_dir, "listings")
        if row["property_type"] == "apartment"
        and (row["price_uzs_normalized"] or 0) > 0
        and (row["living_area_m2"] or 0) > 0
    ]


def test_valuation_beats_median_price_per_m2_baseline(
    spark, larger_dir, tmp_path, reported
):
    estimates = collect_by_key(
        modelling.price_valuation(spark, larger_dir, str(tmp_path)), "id", "estimate"
    )
    for_sale = [
        row for row in read_priced_apartments(larger_dir) if row["deal_type"] == "sale"
    ]
    baseline = median(
        row["price"] / row["area"] for row in for_sale if not held_out(row["id"])
    )
    holdout = [row for row in for_sale if held_out(row["id"])]
    error = median(
        abs(math.log(estimates[row["id"]] / row["price"])) for row in holdout
    )
    assert error < 0.2 and error < 0.5 * median(
        abs(math.log(baseline * row["area"] / row["price"])) for row in holdout
    )
    assert_converged(reported("fit"))
    assert reported("valuation")["test_error"] == pytest.approx(error, abs=0.005)
    assert len(estimates) > len(for_sale) and all(
        0 < estimate < math.inf for estimate in estimates.values()
    )

    null_price = "cast(NULL AS decimal(18,2))"
    unpriced_df = assign(
        read_table(spark, larger_dir, "listings"),
        price_original=null_price,
        price_uzs_normalized=null_price,
    )
    assert (
        collect_by_key(
            valuation.score(
                unpriced_df, load_model(spark, f"{tmp_path}/models/valuation")
            ),
            "id",
            "estimate",
        )
        == estimates
    )


def test_deal_type_classifier_is_accurate_on_holdout(
    spark, data_dir, tmp_path, reported
):
    labels = {row["id"]: row["deal_type"] for row in read_rows(data_dir, "listings")}
    predictions = collect_by_key(
        modelling.classify_deal_types(spark, data_dir, str(tmp_path)),
        "id",
        "split",
        "predicted",
        "rent_probability",
    )
    assert {key: row[0] for key, row in predictions.items()} == {
        key: "unlabelled" if label is None else "test" if held_out(key) else "train"
        for key, label in labels.items()
    }
    for deal_type in ("sale", "rent"):
        accuracy = fmean(
            predictions[key][1] == deal_type
            for key, label in labels.items()
            if label == deal_type and held_out(key)
        )
        assert accuracy > 0.9 and reported("deal_types")[
            f"{deal_type}_accuracy"
        ] == pytest.approx(accuracy)
    assert_converged(reported("fit"))

    unlabelled_df = assign(
        read_table(spark, data_dir, "listings"), deal_type="cast(NULL AS string)"
    )
    rescored_df = deal_types.score(
        unlabelled_df, load_model(spark, f"{tmp_path}/models/deal_types")
    )
    assert collect_by_key(rescored_df, "id", "rent_probability") == {
        key: row[2] for key, row in predictions.items()
    }


@pytest.mark.parametrize("folder, floor", [("data_dir", 0.55), ("larger_dir", 0.63)])
def test_gone_risk_exceeds_minimum_auc_on_holdout(
    spark, request, reported, folder, floor
):
    folder = request.getfixturevalue(folder)
    scored_rows = records(modelling.gone_risk_scores(spark, folder))
    positive_scores, negative_scores = (
        np.array(
            [
                row["risk"]
                for row in scored_rows
                if row["split"] == "test" and row["gone"] is label
            ]
        )
        for label in (True, False)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert_converged(reported("fit"))
    assert auc > floor and reported("gone_risk")[
        "test_area_under_roc"
    ] == pytest.approx(auc, abs=0.01)
    assert all(
        0 <= row["risk"] <= 1
        and (row["gone"] is None) == (row["split"] == "unlabelled")
        for row in scored_rows
    )
    assert (
        len(scored_rows)
        == run_sql(
            "SELECT count(*) AS n FROM listings WHERE source = 'board' AND status = 'active'",
            folder,
        )[0]["n"]
    )


@pytest.mark.parametrize("folder", ["data_dir", "harsh_dir"])
def test_market_zones_converge_to_compact_clusters(spark, request, folder):
    folder = request.getfixturevalue(folder)
    zone_by_id = collect_by_key(
        modelling.market_zones(spark, folder), "id", "zone", "centre_lon", "centre_lat"
    )
    in_bounds = {
        row["id"]: (0.75 * location["lon"], location["lat"])
        for row in read_rows(folder, "listings")
        if (location := row["location"])
        and 69 <= location["lon"] <= 69.6
        and 41.1 <= location["lat"] <= 41.5
    }
    assert zone_by_id.keys() == in_bounds.keys()
    sorted_zones = sorted(set(zone_by_id.values()), key=lambda zone: zone[1:])
    assert [zone[0] for zone in sorted_zones] == list(range(12))

    points = np.array(list(in_bounds.values()))
    assignments = np.array([zone_by_id[key][0] for key in in_bounds])
    centroids = np.array([(0.75 * lon, lat) for _, lon, lat in sorted_zones])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == assignments).all()
    assert all(
        np.linalg.norm(points[assignments == zone].mean(axis=0) - centroids[zone])
        <= 0.001
        for zone in range(12)
    )
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.15 * ((points - points.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("distinct, step, expected", [(3, 0.01, 3), (13, 1e-9, 12)])
def test_no_empty_zones_with_few_or_near_identical_points(
    spark, distinct, step, expected
):
    listings = [flat(n, 69.2 + n % distinct * step, 41.3) for n in range(40)] + [
        flat("outside", 60, 41.3)
    ]
    zone_by_id = collect_by_key(
        zones.market_zones(frame(spark, "listings", listings)), "id", "zone"
    )
    assert len(zone_by_id) == 40 and set(zone_by_id.values()) == set(range(expected))


def test_price_coefficients_match_numpy_least_squares(spark, data_dir):
    actual = {
        row[:2]: row[2:]
        for row in collect_tuples(modelling.price_drivers(spark, data_dir))
    }
    complete_rows = [
        row
        for row in read_priced_apartments(data_dir)
        if None not in (row["room_count"], row["nearest_metro_meters"])
    ]
    for deal_type in ("sale", "rent"):
        listings = [row for row in complete_rows if row["deal_type"] == deal_type]
        design_matrix = [
            (
                1,
                math.log(row["area"]),
                row["room_count"],
                min(row["nearest_metro_meters"] / 1000, 5),
                row["created_at"].month - 1,
            )
            for row in listings
        ]
        coefficients = np.linalg.lstsq(
            design_matrix, [math.log(row["price"]) for row in listings]
        )[0]
        for term, coefficient in zip(
            ("intercept", *regression.PRICE_FEATURES), coefficients
        ):
            assert actual[deal_type, term] == pytest.approx(
                (coefficient, len(listings)), rel=1e-8
            )


def test_rank_deficient_regression_returns_no_rows(spark):
    def make_apartment(n: int, deal_type: str, room_count: int) -> dict:
        created_at = datetime(2023, n % 12 + 1, 9, tzinfo=UTC)
        return flat(
            n,
            0,
            0,
            100 + n,
            30 + n,
            deal_type=deal_type,
            room_count=room_count,
            nearest_metro_meters=n % 5 * 700,
            created_at=created_at,
        )

    constant_rows = [make_apartment(n, "sale", 2) for n in range(30)]
    collinear_rows = [make_apartment(n, "rent", n % 5) for n in range(30)]
    assert (
        collect_tuples(
            regression.fit_price_regression(
                frame(spark, "listings", constant_rows + collinear_rows)
            )
        )
        == []
    )


def test_price_index_matches_location_fixed_effects_regression(spark, harsh_dir):
    listings = [
        row
        for row in read_priced_apartments(harsh_dir)
        if row["deal_type"] == "sale" and row["location"]
    ]
    months = np.array([row["created_at"].month for row in listings])
    _, location_ids = np.unique(
        [list(row["location"].values()) for row in listings],
        axis=0,
        return_inverse=True,
    )
    design_matrix = np.hstack(
        [
            months[:, None] == np.arange(2, 13),
            np.eye(location_ids.max() + 1)[location_ids],
        ]
    )
    month_effects = np.linalg.lstsq(
        design_matrix, [math.log(row["price"] / row["area"]) for row in listings]
    )[0][:11]
    _, counts, price_index = zip(
        *collect_tuples(modelling.same_location_price_index(spark, harsh_dir))
    )
    assert list(counts) == np.bincount(months)[1:].tolist()
    assert list(price_index) == pytest.approx(
        [100, *(100 * np.exp(month_effects))], rel=1e-8
    )


def test_price_index_is_null_for_months_disconnected_from_base_month(spark):
    sales = [(1, 1, 100), (1, 3, 110), (2, 3, 500), (2, 2, 1000), (3, 4, 7), (3, 5, 8)]
    listings = [
        flat(n, lon, 0, price, created_at=datetime(2023, month, 1, tzinfo=UTC))
        for n, (lon, month, price) in enumerate(sales)
    ]
    price_index = collect_by_key(
        regression.same_location_price_index(frame(spark, "listings", listings)),
        "month(month)",
        "price_index",
    )
    assert price_index == pytest.approx({1: 100, 2: 220, 3: 110, 4: None, 5: None})


def test_approx_distinct_listings_are_within_tolerance(spark, larger_dir):
    daily_ids = defaultdict(set)
    for row in read_rows(larger_dir, "load_batches"):
        if row["source_id"] is not None:
            daily_ids[row["source"], row["seen_at"].date()].add(row["source_id"])
    estimates = collect_tuples(monitoring.approx_distinct_listings(spark, larger_dir))
    assert [row[:2] for row in estimates] == sorted(daily_ids)
    for source, day, daily_count, weekly_count in estimates:
        weekly_ids = set().union(
            *(
                daily_ids.get((source, day - timedelta(days_ago)), ())
                for days_ago in range(7)
            )
        )
        assert (daily_count, weekly_count) == pytest.approx(
            (len(daily_ids[source, day]), len(weekly_ids)), rel=0.03
        )


@pytest.mark.parametrize("folder", ["tiny_dir", "larger_dir"])
def test_approx_price_quantiles_have_bounded_rank_error(spark, request, folder):
    folder = request.getfixturevalue(folder)
    histograms: dict[tuple[str, date], Counter] = defaultdict(Counter)
    for row in read_rows(folder, "load_batches"):
        if 0 < (row["price_uzs_normalized"] or 0) < math.inf:
            histograms[
                row["source"],
                row["seen_at"].date() - timedelta(row["seen_at"].weekday()),
            ][row["price_uzs_normalized"]] += 1
    estimates = collect_tuples(monitoring.approx_price_quantiles(spark, folder))
    assert len(estimates) == 5 * len(histograms)
    for source, week, percentile, sightings, price in estimates:
        histogram = histograms[source, week]
        count_below = sum(
            count for other_price, count in histogram.items() if other_price < price
        )
        assert sightings == histogram.total() and price in histogram
        assert (
            100 * count_below / sightings - 0.5
            <= percentile
            <= 100 * (count_below + histogram[price]) / sightings + 0.5
        )
