"""Geographic points (structs of ``lat`` and ``lon`` in degrees) and distance metrics."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotledger.functions.text import DECIMAL_PATTERN

EARTH_RADIUS_KM = 6371.0


def point(lat: str = "lat", lon: str = "lon") -> Column:
    """Build a point struct from two columns. Points sort by latitude, then longitude."""
    return F.struct(F.col(lat).alias("lat"), F.col(lon).alias("lon"))


def parse_point(text: Column) -> Column:
    """Parse ``"<lat>, <lon>"``. A coordinate that is missing or not a plain decimal is null."""
    coord_pattern = rf" *({DECIMAL_PATTERN}) *(?:, |\z)"
    patterns = {"lat": rf"\A{coord_pattern}", "lon": rf"(?s)\A(?>.*?, ){coord_pattern}"}
    return F.struct(
        *(
            F.regexp_extract(text, pattern, 1).try_cast("double").alias(name)
            for name, pattern in patterns.items()
        )
    )


def is_finite(place: Column) -> Column:
    """Check that both coordinates are finite. Spark orders NaN above infinity, so NaN fails too."""
    return (F.abs(place["lat"]) < math.inf) & (F.abs(place["lon"]) < math.inf)


def is_on_globe(place: Column) -> Column:
    """Check that latitude and longitude are within their valid ranges."""
    return place["lat"].between(-90, 90) & place["lon"].between(-180, 180)


def planar_degrees(a: Column, b: Column) -> Column:
    """Compute the Euclidean distance in raw degrees, which overstates east-west distances."""
    delta_lat = a["lat"] - b["lat"]
    delta_lon = a["lon"] - b["lon"]
    return F.sqrt(delta_lat * delta_lat + delta_lon * delta_lon)


def great_circle_km(a: Column, b: Column) -> Column:
    """Compute the great-circle distance in kilometres using the haversine formula."""
    hav_lat = F.sin(F.radians(b["lat"] - a["lat"]) / 2) ** 2
    hav_lon = F.sin(F.radians(b["lon"] - a["lon"]) / 2) ** 2
    haversine = (
        hav_lat + F.cos(F.radians(a["lat"])) * F.cos(F.radians(b["lat"])) * hav_lon
    )
    central_angle = 2 * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))
    return F.when(is_finite(a) & is_finite(b), EARTH_RADIUS_KM * central_angle)


def _planar_coordinates(place: Column) -> list[Column]:
    return [place["lat"], place["lon"]]


def _cartesian_coordinates(place: Column) -> list[Column]:
    lat = F.radians(place["lat"])
    lon = F.radians(place["lon"])
    unit_vector = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    return [EARTH_RADIUS_KM * component for component in unit_vector]


@dataclass(frozen=True)
class DistanceMetric:
    """A distance metric and the coordinate system used for its spatial grid.

    Attributes:
        distance: Computes the distance between two points.
        accepts: Checks whether a point is valid for this metric.
        axes: Maps a point to Cartesian coordinates whose Euclidean distance never exceeds
            ``distance``. A grid on them needs no special case for the poles or the date line.
        n_axes: Number of Cartesian dimensions.
        per_degree: Maximum length of one degree, in the metric's unit.
    """

    distance: Callable[[Column, Column], Column]
    accepts: Callable[[Column], Column]
    axes: Callable[[Column], list[Column]]
    n_axes: int
    per_degree: float


DEGREES = DistanceMetric(
    planar_degrees, is_finite, _planar_coordinates, n_axes=2, per_degree=1.0
)
KILOMETRES = DistanceMetric(
    great_circle_km,
    is_on_globe,
    _cartesian_coordinates,
    n_axes=3,
    per_degree=math.radians(EARTH_RADIUS_KM),
)
METRICS = {"degrees": DEGREES, "km": KILOMETRES}
