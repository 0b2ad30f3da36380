"""Read named boundary polygons from GeoJSON."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    flatten,
    from_json,
    inline,
    struct,
    transform,
    when,
)

# Polygon and MultiPolygon coordinates have different nesting depths, so they are first read as strings.
_FEATURE_SCHEMA = "struct<properties: map<string, string>, geometry: struct<type: string, coordinates: string>>"
_RINGS_SCHEMA = "array<array<array<double>>>"


def scan_boundaries(
    spark: SparkSession, path: str, name: str | None = None, name_property: str = "name"
) -> DataFrame:
    """Read a feature collection's Polygon and MultiPolygon features as one row per exterior or interior ring.

    Returns the feature's ``name`` and the ``ring`` as ``array<struct<lon, lat>>``, optionally filtered by name.
    """
    collection_df = spark.read.json(
        path,
        schema=f"features array<{_FEATURE_SCHEMA}>",
        multiLine=True,
        mode="FAILFAST",
    )
    features_df = collection_df.select(inline("features")).withColumn(
        "name", col("properties")[name_property]
    )
    geometry_type = col("geometry.type")
    coordinates = col("geometry.coordinates")
    rings = when(
        geometry_type == "Polygon", from_json(coordinates, _RINGS_SCHEMA)
    ).when(
        geometry_type == "MultiPolygon",
        flatten(from_json(coordinates, f"array<{_RINGS_SCHEMA}>")),
    )
    vertices = transform(
        "ring", lambda vertex: struct(vertex[0].alias("lon"), vertex[1].alias("lat"))
    )
    filtered_df = (
        features_df if name is None else features_df.filter(col("name") == name)
    )
    return filtered_df.select("name", explode(rings).alias("ring")).withColumn(
        "ring", vertices
    )
