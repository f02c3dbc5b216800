"""Shared helpers for similarity search: recall calibration, tiling of large groups, and connected components."""

from itertools import accumulate
from math import comb

import numpy as np
from pyspark.sql import DataFrame

from doorstep.functions.sql import exprs
from doorstep.scaling.components import connected_components
from doorstep.scaling.staging import stage


def binomial_lower_bound(trials: int, probability: float, miss_rate: float) -> int:
    """Return the largest k such that P(X < k) <= `miss_rate`, where X ~ Binomial(`trials`, `probability`)."""
    pmf = (
        comb(trials, k) * probability**k * (1 - probability) ** (trials - k)
        for k in range(trials)
    )
    lower_bound = sum(cdf <= miss_rate for cdf in accumulate(pmf))
    if not lower_bound:
        raise ValueError(
            f"{trials} trials with a chance of {probability:g} cannot keep misses below {miss_rate:g}"
        )
    return lower_bound


def replicate_to_tiles(
    rows: DataFrame, block_expr: str, num_blocks: str, open_blocks: str | None = None
) -> DataFrame:
    """Replicate `rows`, adding `block` and a tile key (`low`, `high`), so each pair of blocks shares one tile.

    A task then holds only two blocks of a group, however large the group is. If `open_blocks` is given,
    blocks numbered `open_blocks` or higher are paired only with blocks below that number.
    """
    num_partners = (
        f"if(block < {open_blocks}, {num_blocks}, {open_blocks})"
        if open_blocks
        else num_blocks
    )
    return (
        rows.selectExpr("*", f"{block_expr} AS block")
        .selectExpr("*", f"explode(sequence(0, {num_partners} - 1)) AS partner")
        .selectExpr(
            "*", "least(block, partner) AS low", "greatest(block, partner) AS high"
        )
        .drop("partner")
    )


def local_connected_components(adjacency: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Label each row of a tile's symmetric adjacency matrix with the smallest id in its connected component."""
    labels = ids.copy()
    unvisited = adjacency.any(axis=1)
    for row in np.argsort(ids):
        frontier = [row] if unvisited[row] else []
        while len(frontier):
            labels[frontier], unvisited[frontier] = ids[row], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return labels


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """Return (`node`, `smallest`), mapping each node in `edges` (`a`, `b`) to the smallest node in its component."""
    labels = stage(connected_components(edges)).frame
    min_nodes = labels.groupBy("component").agg(*exprs("min(node) AS smallest"))
    # Staging both sides gives the join its own shuffle, in which Spark can split a skewed component.
    return labels.join(stage(min_nodes).hinted, "component").select("node", "smallest")
