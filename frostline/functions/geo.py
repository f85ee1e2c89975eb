"""Geospatial helpers for coordinates in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
COORDINATES = ("latitude", "longitude")


def has_valid_coordinates() -> Column:
    """Check that ``latitude`` and ``longitude`` are in range; loggers without a GPS fix send 999."""
    return F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)


def great_circle_km(start: Column, end: Column) -> Column:
    """Compute the haversine distance between two structs with ``latitude`` and ``longitude`` fields."""

    def haversine(field: str) -> Column:
        return F.pow(F.sin(F.radians(end[field] - start[field]) / 2), 2)

    cos_lat_product = F.cos(F.radians(start["latitude"])) * F.cos(
        F.radians(end["latitude"])
    )
    half_chord = F.sqrt(
        haversine("latitude") + cos_lat_product * haversine("longitude")
    )
    # Clamp to 1: rounding error can push the half chord between antipodal points just above it.
    return F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord)) * (
        2 * EARTH_RADIUS_KM
    )


def location_map() -> Column:
    """Build a map of the non-null ``latitude`` and ``longitude`` values; null if both are null."""
    coordinates = F.map_from_arrays(F.lit(list(COORDINATES)), F.array(*COORDINATES))
    return F.when(
        F.coalesce(*COORDINATES).isNotNull(),
        F.map_filter(coordinates, lambda _, value: value.isNotNull()),
    )


def location_columns() -> dict[str, Column]:
    """Extract ``latitude`` and ``longitude`` from the ``location`` map; missing keys yield null."""
    return {name: F.try_element_at("location", F.lit(name)) for name in COORDINATES}
