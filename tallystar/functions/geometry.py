"""Planar geometry with longitude as x and latitude as y."""

from pyspark.sql import Column
from pyspark.sql.functions import struct, try_divide, when

from tallystar.functions.names import ColumnOrName
from tallystar.functions.numbers import finite


def make_point(lon: ColumnOrName, lat: ColumnOrName) -> Column:
    """Return a ``struct<lon, lat>``, or null if either coordinate is null, NaN or infinite."""
    lon, lat = finite(lon), finite(lat)
    return when(
        lon.isNotNull() & lat.isNotNull(), struct(lon.alias("lon"), lat.alias("lat"))
    )


def ray_crosses(point: Column, start: Column, end: Column) -> Column:
    """Check whether a ray cast east from the point crosses the edge. A crossing at a shared vertex counts once."""
    spans_lat = (start["lat"] > point["lat"]) != (end["lat"] > point["lat"])
    edge_fraction = try_divide(point["lat"] - start["lat"], end["lat"] - start["lat"])
    return spans_lat & (
        point["lon"] < start["lon"] + edge_fraction * (end["lon"] - start["lon"])
    )
