"""Geospatial column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LON, LAT = 0, 1


def bounding_box_centre(bbox: Column, axis: int) -> Column:
    """Return the centre of a GeoJSON bounding box on `axis`, using the first `coordinates` ring.

    Polygons use the mean of the ring's vertices; other geometry types use the first vertex.
    Returns null if there are no vertices.
    """
    ring = F.get(bbox["coordinates"], 0)
    total = F.aggregate(ring, F.lit(0.0), lambda acc, vertex: acc + F.get(vertex, axis))
    mean = F.try_divide(total, F.size(ring))
    return F.when(bbox["type"] == "Polygon", mean).otherwise(
        F.get(F.get(ring, 0), axis)
    )


def is_located(lon: Column, lat: Column) -> Column:
    """Check that longitude and latitude are in range. Null and NaN do not pass."""
    return lon.between(-180.0, 180.0) & lat.between(-90.0, 90.0)
