"""Distance calculations using a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketmill.functions.numbers import clamp

KM_PER_DEGREE = 111


def distance_km(
    latitude_a: Column, longitude_a: Column, latitude_b: Column, longitude_b: Column
) -> Column:
    """Compute the great-circle distance in km using the haversine formula. Coordinates are in degrees."""

    def haversine(degrees: Column) -> Column:
        return F.sin(F.radians(degrees) / 2) ** 2

    cos_lat_product = F.cos(F.radians(latitude_a)) * F.cos(F.radians(latitude_b))
    hav_central_angle = haversine(
        latitude_b - latitude_a
    ) + cos_lat_product * haversine(longitude_b - longitude_a)
    return (
        F.degrees(2 * F.asin(F.sqrt(clamp(hav_central_angle, 0.0, 1.0))))
        * KM_PER_DEGREE
    )
