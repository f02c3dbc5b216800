"""Cluster the capital's listings into compact market zones using k-means on their coordinates."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from doorstep.functions.sql import double, exprs
from doorstep.scaling.staging import stage

CAPITAL_LON_RANGE = (69.0, 69.6)
CAPITAL_LAT_RANGE = (41.1, 41.5)

# Length of a degree of longitude relative to a degree of latitude, at the capital's latitude.
LON_SCALE = 0.75

# Clustering has converged when every centroid is within this distance (about 90 m) of the mean of its listings.
TOLERANCE = 0.0008

Centroid = tuple[float, float]


def market_zones(listings: DataFrame, num_zones: int = 12, seed: int = 1) -> DataFrame:
    """Return (id, zone, centre_lon, centre_lat) per listing in the capital. Zones are numbered from west to east."""
    in_capital = " AND ".join(
        f"location.{axis} BETWEEN {double(low)} AND {double(high)}"
        for axis, (low, high) in (
            ("lon", CAPITAL_LON_RANGE),
            ("lat", CAPITAL_LAT_RANGE),
        )
    )
    locations = listings.filter(in_capital).selectExpr("id", "location.*")
    points = stage(locations.groupBy("lon", "lat").agg(*exprs("count(*) AS weight")))
    if points.rows <= num_zones:
        centroids = [(point.lon, point.lat) for point in points.frame.collect()] or [
            (CAPITAL_LON_RANGE[0], CAPITAL_LAT_RANGE[0])
        ]
    else:
        centroids = _refine_centroids(
            points.frame, _fit_k_means(points.frame, num_zones, seed)
        )
    return (
        locations.selectExpr("id", f"{_nearest_centroid(centroids)} AS nearest")
        .selectExpr("id", "nearest.*")
        .drop("distance")
    )


def _fit_k_means(points: DataFrame, num_zones: int, seed: int) -> list[Centroid]:
    """Fit k-means on distinct points weighted by listing count, so a shared location needs only one row."""
    projected = points.selectExpr(
        f"{double(LON_SCALE)} * lon AS x", "lat AS y", "weight"
    )
    vectors = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(
        projected
    )
    model = KMeans(
        k=num_zones, weightCol="weight", seed=seed, tol=TOLERANCE, maxIter=100
    ).fit(vectors)
    centroids = [(float(x) / LON_SCALE, float(y)) for x, y in model.clusterCenters()]
    return centroids + centroids[:1] * (num_zones - len(centroids))


def _refine_centroids(points: DataFrame, centroids: list[Centroid]) -> list[Centroid]:
    """Run Lloyd's algorithm until no cluster is empty and every centroid is within `TOLERANCE` of its cluster mean.

    MLlib guarantees neither, although the first iteration usually confirms both. Each further iteration
    reduces the total squared distance, so the loop terminates.
    """
    while True:
        centroids = sorted(centroids)
        mean_exprs = [
            f"sum({axis} * weight) / sum(weight) AS {axis}" for axis in ("lon", "lat")
        ]
        clusters = (
            points.selectExpr("*", f"{_nearest_centroid(centroids)} AS nearest")
            .groupBy("nearest.zone")
            .agg(
                *exprs(
                    *mean_exprs, "max(struct(nearest.distance, lon, lat)) AS farthest"
                )
            )
            .collect()
        )
        if len(clusters) < len(centroids):
            empty_zone = min(
                set(range(len(centroids))) - {cluster.zone for cluster in clusters}
            )
            centroids[empty_zone] = tuple(
                max(cluster.farthest for cluster in clusters)
            )[1:]
        elif all(
            _distance(centroids[cluster.zone], (cluster.lon, cluster.lat)) <= TOLERANCE
            for cluster in clusters
        ):
            return centroids
        else:
            centroids = [(cluster.lon, cluster.lat) for cluster in clusters]


def _nearest_centroid(centroids: list[Centroid]) -> str:
    candidates = [
        f"""struct(
            pow({double(LON_SCALE)} * (lon - {double(lon)}), 2) + pow(lat - {double(lat)}, 2) AS distance,
            {zone} AS zone, {double(lon)} AS centre_lon, {double(lat)} AS centre_lat)"""
        for zone, (lon, lat) in enumerate(sorted(centroids))
    ]
    return f"array_min(array({', '.join(candidates)}))"


def _distance(a: Centroid, b: Centroid) -> float:
    return math.hypot(LON_SCALE * (a[0] - b[0]), a[1] - b[1])
