"""Exact least-squares models of apartment prices.

Spark aggregates the listings into normal equations in one pass. The price regression has one row per
term and is solved in NumPy. The price index has one row per pair of linked months, so its equations stay
in Spark.
"""

import json
from collections.abc import Callable
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Row

from doorstep.functions.sql import exprs, create_local_df, quote
from doorstep.operators.segments import (
    IS_APARTMENT_FOR_SALE,
    CREATED_MONTH,
    HAS_PRICE_AND_AREA,
    UNIT_PRICE,
)
from doorstep.scaling.staging import stage

PRICE_FEATURES = {
    "ln_area": "ln(living_area_m2)",
    "rooms": "room_count",
    "metro_km": "least(nearest_metro_meters / 1000, 5)",
    "months": f"(year({CREATED_MONTH}) - 2023) * 12 + month({CREATED_MONTH}) - 1",
}

# Features are treated as collinear if their correlation matrix has an eigenvalue below this.
MIN_EIGENVALUE = 1e-11

# The price index solver iterates until no month's mean residual, in log price, exceeds this.
INDEX_TOLERANCE = 1e-12


def fit_price_regression(listings: DataFrame) -> DataFrame:
    """Regress log price on `PRICE_FEATURES` per deal type and return the coefficients.

    A deal type without a unique solution produces no rows.
    """
    apartments = listings.filter(
        f"property_type = 'apartment' AND deal_type IN ('sale', 'rent') AND {HAS_PRICE_AND_AREA}"
        " AND room_count IS NOT NULL AND nearest_metro_meters IS NOT NULL"
    )
    variables = {**PRICE_FEATURES, "ln_price": "ln(price_uzs_normalized)"}
    pairs = combinations_with_replacement(variables, 2)
    moments = (
        apartments.selectExpr(
            "deal_type",
            *(f"cast({sql} AS double) AS {name}" for name, sql in variables.items()),
        )
        .groupBy("deal_type")
        .agg(
            *exprs(
                "count(*) AS listings",
                f"{' AND '.join(f'min({term}) < max({term})' for term in PRICE_FEATURES)} AS all_vary",
                f"array({', '.join(f'avg({name})' for name in variables)}) AS means",
                f"array({', '.join(f'covar_pop({left}, {right})' for left, right in pairs)}) AS covariances",
            )
        )
    )
    rows = [
        (group.deal_type, term, coefficient, group.listings)
        for group in moments.filter("all_vary").collect()
        for term, coefficient in _solve_ols_from_moments(group).items()
    ]
    return create_local_df(
        listings.sparkSession,
        rows,
        "deal_type string, term string, coefficient double, listings bigint",
    )


def _solve_ols_from_moments(moments: Row) -> dict[str, float]:
    means = np.array(moments.means)
    covariance = np.zeros((len(means), len(means)))
    covariance[np.triu_indices(len(means))] = moments.covariances
    covariance += np.triu(covariance, 1).T
    stddev = np.sqrt(np.diag(covariance)[:-1])
    correlation = covariance[:-1, :-1] / np.outer(stddev, stddev)
    if np.linalg.eigvalsh(correlation)[0] < MIN_EIGENVALUE:
        return {}
    slopes = np.linalg.solve(correlation, covariance[:-1, -1] / stddev) / stddev
    return {
        "intercept": float(means[-1] - slopes @ means[:-1]),
        **dict(zip(PRICE_FEATURES, slopes.tolist())),
    }


def same_location_price_index(listings: DataFrame) -> DataFrame:
    """Compute a monthly index of apartment prices per square metre, with a fixed effect per exact location.

    The first month is the base, at 100. Location effects are eliminated by subtracting each location's
    mean (the Frisch-Waugh-Lovell theorem). The index is null for months that are not connected to the
    base month through a chain of shared locations.
    """
    apartments = listings.filter(
        f"{IS_APARTMENT_FOR_SALE} AND {HAS_PRICE_AND_AREA} AND location IS NOT NULL"
    )
    locations = (
        apartments.selectExpr(
            "location.*", f"{CREATED_MONTH} AS month", f"ln({UNIT_PRICE}) AS y"
        )
        .groupBy("lon", "lat", "month")
        .agg(*exprs("count(*) AS n", "sum(y) AS y"))
        .groupBy("lon", "lat")
        .agg(
            *exprs(
                "collect_list(struct(month, n, y)) AS cells",
                "sum(n) AS n",
                "sum(y) / sum(n) AS mean",
            )
        )
    )
    equations = stage(
        locations.selectExpr("*", "explode(cells) AS one")
        .selectExpr("*", "explode(cells) AS other")
        .groupBy(*exprs("one.month AS month", "other.month AS other_month"))
        .agg(
            *exprs(
                "sum(one.n / n * other.n) AS overlap",
                "sum(one.n) AS listings",
                "sum(one.y - one.n * mean) AS excess",
            )
        )
    ).frame
    return create_local_df(
        listings.sparkSession,
        _solve_index(equations),
        "month date, listings bigint, price_index double",
    )


def _solve_index(equations: DataFrame) -> list[tuple]:
    """Solve the index's normal equations, collecting only vectors with one value per calendar month to the driver."""
    diagonal = sorted(
        equations.filter("month = other_month")
        .select("month", "listings", "excess")
        .collect()
    )
    if not diagonal:
        return []
    base = diagonal[0].month
    offsets = [
        (row.month.year - base.year) * 12 + row.month.month - base.month
        for row in diagonal
    ]
    row_idx, col_idx = (
        f"cast(months_between({name}, DATE '{base}') AS int)"
        for name in ("month", "other_month")
    )
    counts = np.ones(offsets[-1] + 1)
    rhs = np.zeros(offsets[-1] + 1)
    counts[offsets], rhs[offsets] = [row.listings for row in diagonal], [
        row.excess for row in diagonal
    ]

    def overlap_matvec(vector: np.ndarray) -> np.ndarray:
        vector_sql = f"from_json({quote(json.dumps(vector.astype(float).tolist()))}, 'array<double>')"
        sums = (
            equations.groupBy(*exprs(row_idx))
            .agg(*exprs(f"sum(overlap * {vector_sql}[{col_idx}])"))
            .collect()
        )
        return np.bincount(*zip(*sums), minlength=len(vector))

    connected = np.arange(len(counts)) == 0
    while (
        connected.sum() < len(diagonal)
        and (reachable := overlap_matvec(connected) > 0).sum() > connected.sum()
    ):
        connected = reachable
    free_mask = connected & (np.arange(len(counts)) > 0)
    effects = _conjugate_gradient(
        lambda x: free_mask * (counts * x - overlap_matvec(x)), free_mask * rhs, counts
    )
    index = [
        float(100 * np.exp(effects[offset])) if connected[offset] else None
        for offset in offsets
    ]
    return [(row.month, row.listings, value) for row, value in zip(diagonal, index)]


def _conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    """Solve `matvec(x) = rhs` for a positive definite operator, using `scale` as a diagonal preconditioner."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs / scale
    while np.abs(residual / scale).max() > INDEX_TOLERANCE:
        product = matvec(direction)
        rho = residual @ (residual / scale)
        step = rho / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        direction = residual / scale + residual @ (residual / scale) / rho * direction
    return solution
