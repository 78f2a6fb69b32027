"""Geographic distance calculations."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0


def great_circle_km(origin: Column, destination: Column) -> Column:
    """Return the haversine distance between ``(lat, lng)`` structs in degrees; null if either is null."""
    sin_half_dlat = sin(radians(destination["lat"] - origin["lat"]) / 2)
    sin_half_dlng = sin(radians(destination["lng"] - origin["lng"]) / 2)
    cos_lat_product = cos(radians(origin["lat"])) * cos(radians(destination["lat"]))
    half_chord = sqrt(
        sin_half_dlat * sin_half_dlat + cos_lat_product * sin_half_dlng * sin_half_dlng
    )
    # Clamp to the domain of asin, which floating-point error can exceed for antipodal points.
    return 2 * EARTH_RADIUS_KM * asin(when(half_chord > 1, 1.0).otherwise(half_chord))
