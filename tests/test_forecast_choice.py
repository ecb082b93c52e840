"""Which forecast, and which of its steps, an event and a town get. All rows are made up."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from conftest import data_root

from tessera.plans import weather


def _forecast(ident, place, product, init, fetched, payload):
    return {
        "payload_id": ident, "location_name": place, "product": product, "init": init,
        "fetched_at": dt.datetime(2024, 12, 20, fetched), "payload": payload,
    }


def _write(spark, root, table, rows):
    schema = spark.read.parquet(f"{data_root('sf0.001')}/{table}.parquet").schema
    full = [tuple(row.get(f.name) for f in schema.fields) for row in rows]
    spark.createDataFrame(full, schema).write.parquet(f"{root}/{table}.parquet")


def test_latest_valid_forecast_and_next_step(spark):
    root = tempfile.mkdtemp(prefix="forecasts-")
    steps = [{"timepoint": t, "weather": f"w{t}", "rh2m": f"{t}%", "temp2m": t} for t in (12, 6, 9)]
    text = json.dumps({"dataseries": steps})
    rows = [
        _forecast(1, "Here", "civil", "2024121900", 9, text),
        _forecast(2, "Here", "civil", "2024122000", 7, text),
        _forecast(3, "Here", "civil", "2024122000", 8, text),  # fetched last among the latest issue
        _forecast(4, "Here", "civil", "2024122000", 9, text + " more"),  # not JSON
        _forecast(5, "Here", "civil", "2024122100", 9, text),  # issued after the as-of day
    ]
    _write(spark, root, "forecast_payloads", rows + rows[2:3])
    place = [{"suburb": "Here"}]
    events = [(1, "20-12-2024", "6:00"), (2, "20-12-2024", "5:59"), (3, "20-12-2024", "12:00"), (4, "28-12-2024", "6:00")]
    _write(spark, root, "calendar_events", [{"event_id": i, "date": d, "from": t, "location": place} for i, d, t in events])
    got = {r.event_id: (r.payload_id, r.weather, r.humidity, r.temperature) for r in weather.event_weather(spark, root).collect()}
    # A step exactly at the event's hour is over; the last event lies beyond the week.
    assert got == {1: (3, "w9", "9%", 9), 2: (3, "w6", "6%", 6), 3: (3, None, None, None)}


def test_town_gets_the_day_counted_from_the_issue(spark):
    root = tempfile.mkdtemp(prefix="towns-")
    days = [{"date": 20241221 + i, "weather": f"d{i}", "temp2m": {"max": 20 + i, "min": 10 + i}} for i in range(2)]
    rows = [
        _forecast(1, "Big", "civillight", "2024122000", 7, json.dumps({"dataseries": days + days})),
        _forecast(2, "Small", "civillight", "2024122000", 7, json.dumps({"dataseries": days})),
    ]
    _write(spark, root, "forecast_payloads", rows)
    towns = [("Big", 9), ("Small", 5), ("Other", 7), ("Unknown", None)]
    _write(spark, root, "towns", [{"city": c, "population": p, "lat": 1.0, "lng": 2.0} for c, p in towns])
    got = {r.city: (r.weather, r.temp_max, r.temp_min, r.label) for r in weather.town_weather_table(spark, root).collect()}
    assert got == {
        "Big": ("d0", 20, 10, "Big\nd0\ntemp_max: 20\ntemp_min: 10"),
        "Small": (None, None, None, None),
        "Other": (None, None, None, None),
    }
