"""Brute-force reference implementations of computations that cannot be expressed in SQL."""

from collections.abc import Hashable, Iterable

import numpy as np


def pairwise_distances_meters(locations: list[dict]) -> np.ndarray:
    lon, lat = (
        np.radians([location[axis] for location in locations])
        for axis in ("lon", "lat")
    )
    axis_haversines = [
        np.sin((angle[:, None] - angle) / 2) ** 2 for angle in (lon, lat)
    ]
    haversine = (
        axis_haversines[1] + np.outer(np.cos(lat), np.cos(lat)) * axis_haversines[0]
    )
    return 2 * 6371008.7714 * np.arcsin(np.sqrt(haversine.clip(0, 1)))


def components(nodes: Iterable[Hashable], groups: Iterable[Iterable[Hashable]]) -> dict:
    """Map each node to its connected component, treating the members of each group as connected."""
    component_by_node = {node: {node} for node in nodes}
    for group in groups:
        to_merge = sorted(
            {
                id(component_by_node[node]): component_by_node[node] for node in group
            }.values(),
            key=len,
        )
        for smaller in to_merge[:-1]:
            to_merge[-1].update(smaller)
            component_by_node.update(dict.fromkeys(smaller, to_merge[-1]))
    return component_by_node
