"""Geospatial operators for point maps: grid cell counts and point-in-polygon tests."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    struct,
    when,
)

from tallystar.functions.geometry import make_point, ray_crosses
from tallystar.functions.names import Names, as_list, column, columns, alias_expressions
from tallystar.operators.reshape import multi_response_counts
from tallystar.operators.skew import lookup_join
from tallystar.scratch import materialize


def geo_category_grid(
    df: DataFrame,
    lon: str,
    lat: str,
    flags: Mapping[str, str],
    cell_size: float,
    category: str,
    by: Names = (),
) -> DataFrame:
    """Count set flags per square grid cell of ``cell_size`` degrees, indexed by ``cell_x`` and ``cell_y``.

    Rows with missing or out-of-range coordinates are excluded.
    """
    valid_points = df.filter(
        column(lon).between(-180, 180) & column(lat).between(-90, 90)
    )
    cell_cols = {
        "cell_x": floor(column(lon) / cell_size).cast("int"),
        "cell_y": floor(column(lat) / cell_size).cast("int"),
    }
    return multi_response_counts(
        valid_points.withColumns(cell_cols), flags, [*cell_cols, *as_list(by)], category
    )


def _band(lat: Column, height: float) -> Column:
    """Return the latitude band index, clamping the latitude to [-90, 90]."""
    return floor(least(greatest(lat, lit(-90.0)), lit(90.0)) / height)


def points_in_boundary(
    df: DataFrame, lon: str, lat: str, rings: DataFrame, band_height: float = 0.1
) -> DataFrame:
    """Add an ``inside`` flag using the even-odd rule over all ``rings``, which handles holes and islands.

    The flag is null for a missing point. Boundary edges are bucketed into latitude bands and each point is joined
    to its band, so it is tested only against the few edges its ray could cross, however detailed the boundary is.
    """
    # Pairing the last vertex with the first closes an open ring and adds only a zero-length edge to a closed one.
    next_vertices = concat(F.slice("ring", 2, size("ring")), F.slice("ring", 1, 1))
    edges = rings.select(
        inline(arrays_zip(*alias_expressions(start=col("ring"), end=next_vertices)))
    ).toDF("start", "end")
    spanned_bands = sequence(
        _band(col("start.lat"), band_height), _band(col("end.lat"), band_height)
    )
    edges_by_band = (
        edges.withColumn("_band", explode(spanned_bands))
        .groupBy("_band")
        .agg(collect_list(struct("start", "end")).alias("_edges"))
    )
    point = col("_point")
    points = df.withColumn("_point", make_point(lon, lat)).withColumn(
        "_band", _band(point["lat"], band_height)
    )
    crossings = array_size(
        F.filter("_edges", lambda edge: ray_crosses(point, edge["start"], edge["end"]))
    )
    is_inside = when(point.isNotNull(), coalesce(crossings, lit(0)) % 2 == 1)
    joined = lookup_join(points, materialize(edges_by_band), "_band", "left")
    return joined.select(*columns(df.columns), is_inside.alias("inside"))
