"""Geometry text: point strings and GeoJSON rings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import is_json

_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_number(col: Column) -> Column:
    """A decimal number written in plain or exponent form; null for anything else (NaN too)."""
    return F.when(col.rlike(_NUMBER), col.try_cast("double"))


def parse_geo_point(col: Column) -> Column:
    """Split ``"lat, lon"`` text into ``struct(lon, lat)`` doubles.

    The part before the first comma is the latitude and the rest the longitude, blanks around
    either ignored. Both fields are null when the text is null, has no comma, or either part
    is not a number.
    """
    lat = parse_number(F.trim(F.regexp_extract(col, r"^([^,]*),", 1)))
    lon = parse_number(F.trim(F.regexp_extract(col, r"^[^,]*,(.*)$", 1)))
    ok = col.contains(",") & lat.isNotNull() & lon.isNotNull()
    return F.struct(F.when(ok, lon).alias("lon"), F.when(ok, lat).alias("lat"))


def outer_ring(geojson: Column) -> Column:
    """The exterior ring of a GeoJSON shape as an array of ``[lon, lat]`` vertices.

    A Polygon gives ``coordinates[0]`` (holes dropped); a MultiPolygon gives the exterior ring
    of its first polygon only. Other types, null and unparsable text give null.
    """
    shape = F.from_json(geojson, "struct<type:string, coordinates:string>")
    polygon = F.get(F.from_json(shape["coordinates"], "array<array<array<double>>>"), 0)
    multi = F.get(F.get(F.from_json(shape["coordinates"], "array<array<array<array<double>>>>"), 0), 0)
    ring = F.when(shape["type"] == "Polygon", polygon).when(shape["type"] == "MultiPolygon", multi)
    return F.when(is_json(geojson), ring)
