"""Column functions on small hand-made rows, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tessera.functions import (
    canonicalize_place,
    classify_direction,
    directional_ratio,
    extract_year,
    is_weekend,
    outer_ring,
    parse_dmy,
    parse_geo_point,
    parse_minutes,
    round_half_even,
    week_end,
)


def column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_canonicalize_place(spark):
    got = column(spark, ["New-London", "Puerto-Rico", "london", None, "London]", "  Xy-on-Sea"], canonicalize_place)
    assert got == ["London", "Puerto Rico", "london", None, "London", "  Xy on Sea"]


def test_extract_year(spark):
    got = column(spark, ["1860-63", "[1878]", "12345", None, "1879 [1878]", "c. 1870", " 1870"], extract_year)
    assert got == [1860, 0, 1234, 0, 1879, 0, 0]


def test_parse_dmy(spark):
    got = column(spark, ["1-3-2023", "31-02-2023", "01-03-2023", "29-02-2024", "1-3-12345", " 1-3-2023", "2023-03-01", None], parse_dmy)
    assert got == [dt.date(2023, 3, 1), None, dt.date(2023, 3, 1), dt.date(2024, 2, 29), None, None, None, None]


def test_parse_minutes(spark):
    got = column(spark, ["9:5", "24:00", "09:05", "23:59", "12:60", "7", " 9:05", None, "123:4"], parse_minutes)
    assert got == [545, None, 545, 1439, None, None, None, None, None]


def test_weekend_and_week_end(spark):
    days = [dt.date(2024, 12, 20), dt.date(2024, 12, 21), dt.date(2024, 12, 22), dt.date(2024, 12, 23)]
    assert column(spark, days, is_weekend, "date") == [False, True, True, False]
    assert column(spark, days, week_end, "date") == [dt.date(2024, 12, 22)] * 3 + [dt.date(2024, 12, 29)]


def test_round_half_even(spark):
    assert column(spark, [0.125, 1.015, 2.5, None], round_half_even, "double") == [0.12, 1.01, 2.5, None]


def test_classify_direction(spark):
    df = spark.createDataFrame([(1, 2), (2, 1), (1, 1), (None, 1)], "i long, o long")
    got = [r[0] for r in df.select(classify_direction(F.col("i"), F.col("o"))).collect()]
    assert got == ["OUT", "IN", "SAME", "SAME"]


def test_directional_ratio(spark):
    df = spark.createDataFrame([("O", 10, 30, 20.0), ("I", 10, 30, 20.0), (None, 10, 30, 0.0), ("O", 10, 30, None)], "f string, i long, o long, c double")
    got = [r[0] for r in df.select(directional_ratio(F.col("f"), F.col("i"), F.col("o"), F.col("c"))).collect()]
    assert got == [1.5, 0.5, None, None]


def test_parse_geo_point(spark):
    got = column(spark, ["-33.5, 151.25", "-33.5,151.25", "12", None, "a, 1", "1, 2, 3", "NaN, 1"], parse_geo_point)
    assert [(r["lon"], r["lat"]) for r in got] == [(151.25, -33.5), (151.25, -33.5)] + [(None, None)] * 5


def test_outer_ring(spark):
    shapes = [
        '{"type": "Polygon", "coordinates": [[[1, 2], [3, 4], [1, 2]], [[9, 9], [8, 8], [9, 9]]]}',
        '{"coordinates": [[[[5, 6], [7, 8], [5, 6]]], [[[0, 0], [1, 1], [0, 0]]]], "type": "MultiPolygon"}',
        '{"type": "Point", "coordinates": [1, 2]}',
        '{"type": "Polygon", "coordinates": [[[1, 2]',
        None,
    ]
    got = column(spark, shapes, outer_ring)
    assert got[0] == [[1.0, 2.0], [3.0, 4.0], [1.0, 2.0]]
    assert got[1] == [[5.0, 6.0], [7.0, 8.0], [5.0, 6.0]]
    assert got[2:] == [None, None, None]
