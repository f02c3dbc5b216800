"""Geographic distance calculations.

Spatial searches use Earth-centred Cartesian coordinates (x, y, z) in metres. Chord distance ranks
pairs in the same order as great-circle distance, requires no per-pair trigonometry, and needs
no special handling for the poles, the date line or out-of-range coordinates.
"""

import math
from collections.abc import Sequence

from doorstep.functions.sql import double

# The mean Earth radius in metres (Moritz, "Geodetic Reference System 1980").
EARTH_RADIUS = 6371008.7714

AXES = ["x", "y", "z"]


def position(point: str) -> list[str]:
    """Convert a (lon, lat) struct to Cartesian x, y and z columns."""
    lon = f"radians({point}.lon)"
    lat = f"radians({point}.lat)"
    radius = double(EARTH_RADIUS)
    return [
        f"{radius} * cos({lat}) * cos({lon}) AS x",
        f"{radius} * cos({lat}) * sin({lon}) AS y",
        f"{radius} * sin({lat}) AS z",
    ]


def squared_distance(target_coords: Sequence[str]) -> str:
    """Return the squared Euclidean distance from the row's x, y and z to `target_coords`."""
    return (
        "("
        + " + ".join(
            f"pow({axis} - {coord}, 2)" for axis, coord in zip(AXES, target_coords)
        )
        + ")"
    )


def squared_chord_distance(target: str) -> str:
    """Return the squared Euclidean distance from the row's x, y and z to those of the `target` struct."""
    return squared_distance([f"{target}.{axis}" for axis in AXES])


def chord_distance(target: str) -> str:
    return f"sqrt{squared_chord_distance(target)}"


def meters_to_chord(meters: float) -> float:
    """Convert a great-circle distance to a chord length."""
    return 2 * EARTH_RADIUS * math.sin(meters / (2 * EARTH_RADIUS))


def chord_to_meters(chord_length: str) -> str:
    """Convert a chord length to a great-circle distance in whole metres, rounding half to even."""
    diameter = double(2 * EARTH_RADIUS)
    return f"cast(rint({diameter} * asin(least(({chord_length}) / {diameter}, 1D))) AS int)"


def haversine_meters(point_a: str, point_b: str) -> str:
    """Return the haversine (great-circle) distance between two (lon, lat) structs, in whole metres."""
    lat_term = f"pow(sin(radians({point_b}.lat - {point_a}.lat) / 2), 2)"
    lon_term = f"pow(sin(radians({point_b}.lon - {point_a}.lon) / 2), 2)"
    haversine = f"{lat_term} + cos(radians({point_a}.lat)) * cos(radians({point_b}.lat)) * {lon_term}"
    meters = chord_to_meters(f"{double(2 * EARTH_RADIUS)} * sqrt(abs({haversine}))")
    return f"if({point_a} IS NULL OR {point_b} IS NULL, NULL, {meters})"
