"""Forecast documents, suburb geometry, and weather enrichment of events and towns.

Forecast payloads are raw JSON text, parsed with ``from_json``; whether a text is valid JSON is
judged apart from its field types. A forecast for a place is chosen per location name (latest
issue on or before the as-of day, then latest fetch, then largest id); the chosen table holds one
row per place and carries its series as an array, so picking a step or a day is an array
expression on the joined row rather than another join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import format_label, is_json, outer_ring, parse_geo_point
from tessera.plans.calendar import AS_OF, calendar_context, first_suburb, neighbours, stored_events
from tessera.session import output_dir
from tessera.sources import read_committed, read_table, write_committed

STEP_TYPE = "array<struct<timepoint:int,weather:string,rh2m:string,temp2m:int>>"
DAY_TYPE = "array<struct<date:int,weather:string,temp2m:struct<max:int,min:int>>>"

FORECAST_DATE = dt.date(2024, 12, 22)


def _series(series_type: str) -> Column:
    """The ``dataseries`` array of a payload; null if the text is not JSON or has no such array."""
    return F.when(is_json(F.col("payload")), F.from_json("payload", f"struct<dataseries:{series_type}>")["dataseries"])


def _unnest(spark: SparkSession, root: str, job: str, product: str, series_type: str, out: str | None) -> DataFrame:
    """One row per element of each distinct document's series; documents without one are set aside.

    Every text is parsed once, where it is read. One pass writes both parts of the result under
    ``out``: the series of good documents as ``part=good``, the texts of others as ``part=quarantine``.
    """
    payloads = read_table(spark, root, "forecast_payloads").where(F.col("product") == product)
    parsed = payloads.select("payload_id", "location_name", "init", _series(series_type).alias("series"), "payload")
    bad = F.col("series").isNull()
    parted = parsed.select(
        *parsed.columns[:-1], F.when(bad, F.col("payload")).alias("payload"), F.when(bad, "quarantine").otherwise("good").alias("part")
    ).dropDuplicates(["payload_id"])
    out = out or output_dir(spark, job, root, tables=["forecast_payloads"])
    write_committed(parted, out, partition_by=["part"])
    docs = read_committed(spark, out, schema=parted.schema).where("part = 'good'")
    return docs.select("payload_id", "location_name", "init", F.posexplode("series").alias("position", "item"))


def forecast_steps(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One row per step of each hourly-step document; unparsable documents go to quarantine."""
    steps = _unnest(spark, root, "forecast_steps", "civil", STEP_TYPE, out)
    return steps.select(
        "payload_id",
        "location_name",
        "init",
        "position",
        F.col("item.timepoint").alias("timepoint"),
        F.col("item.weather").alias("weather"),
        F.col("item.rh2m").alias("rh2m"),
        F.col("item.temp2m").alias("temp2m"),
    )


def forecast_days(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One row per day of each daily document with its temperature range; bad documents quarantined."""
    days = _unnest(spark, root, "forecast_days", "civillight", DAY_TYPE, out)
    return days.select(
        "payload_id",
        "location_name",
        "init",
        "position",
        F.try_to_date(F.col("item.date").cast("string"), "yyyyMMdd").alias("forecast_date"),
        F.col("item.weather").alias("weather"),
        F.col("item.temp2m.max").alias("temp_max"),
        F.col("item.temp2m.min").alias("temp_min"),
    )


def forecast_reliability(spark: SparkSession, root: str) -> DataFrame:
    """How far daily forecasts are off, by days ahead, judged by the forecast issued on the day itself.

    One document counts per place and issue day: the latest issue, then the latest fetch, then the
    largest id. Of a date that a document gives twice, the first entry counts. Each forecast meets
    the one of its own day in a window over place and date, which holds one row per issue day.
    """
    issued = F.try_to_date(F.substring("init", 1, 8), "yyyyMMdd")
    payloads = read_table(spark, root, "forecast_payloads").where((F.col("product") == "civillight") & issued.isNotNull())
    parsed = payloads.withColumns({"issued": issued, "series": _series(DAY_TYPE)}).where(F.col("series").isNotNull())
    chosen = parsed.groupBy("location_name", "issued").agg(
        F.max_by("series", F.struct("init", "fetched_at", "payload_id")).alias("series")
    )
    first_of_date = F.filter("series", lambda day, i: F.array_position(F.col("series")["date"], day["date"]) == i + 1)
    days = chosen.select("location_name", "issued", F.explode(first_of_date).alias("day")).select(
        "location_name",
        "issued",
        F.try_to_date(F.col("day.date").cast("string"), "yyyyMMdd").alias("forecast_date"),
        F.struct("day.weather", "day.temp2m.max", "day.temp2m.min").alias("said"),
    )
    ahead = F.datediff("forecast_date", "issued")
    same_day = F.max(F.when(ahead == 0, F.col("said"))).over(Window.partitionBy("location_name", "forecast_date"))
    pairs = days.where(F.col("forecast_date").isNotNull()).select(ahead.alias("days_ahead"), "said", same_day.alias("came"))
    return pairs.where((F.col("days_ahead") > 0) & F.col("came").isNotNull()).groupBy("days_ahead").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(F.abs(F.col("said.max") - F.col("came.max"))).alias("temp_max_error"),
        F.avg(F.abs(F.col("said.min") - F.col("came.min"))).alias("temp_min_error"),
        F.avg(F.when(F.col("said.weather") == F.col("came.weather"), 1.0).otherwise(0.0)).alias("weather_agreement"),
    )


def latest_forecasts(payloads: DataFrame, product: str, series_type: str, as_of: dt.date) -> DataFrame:
    """Per location name, the valid document issued last on or before ``as_of``.

    Ties on the issue go to the latest fetch, then the largest payload id. Returns
    ``location_name``, ``payload_id``, ``init_date`` and ``series``. Documents are filtered in the
    scan and chosen map-side, so at most one text per place leaves a task, and only the chosen
    texts have their series parsed. Repeated deliveries do not change the choice.
    """
    init_date = F.try_to_date(F.substring("init", 1, 8), "yyyyMMdd")
    # The comparison of texts follows from that of dates; unlike it, it reaches the files.
    next_day = (as_of + dt.timedelta(days=1)).strftime("%Y%m%d")
    eligible = payloads.where(
        (F.col("product") == product) & (F.col("init") < next_day) & (init_date <= F.lit(as_of)) & is_json(F.col("payload"))
    )
    best = F.max_by(F.struct("payload_id", "init", "payload"), F.struct("init", "fetched_at", "payload_id"))
    chosen = eligible.groupBy("location_name").agg(best.alias("_best")).select("location_name", "_best.*")
    return chosen.select("location_name", "payload_id", init_date.alias("init_date"), _series(series_type).alias("series"))


def _week_events(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    events = stored_events(read_table(spark, root, "calendar_events"))
    return events.where(in_forecast_week(as_of)).select(
        "event_id", "event_date", "from_minute", first_suburb().alias("suburb")
    )


def in_forecast_week(as_of: dt.date) -> Column:
    """True for parsed events with a start time 0 to 7 days after ``as_of``."""
    ahead = F.datediff(F.col("event_date"), F.lit(as_of))
    return F.col("from_minute").isNotNull() & ahead.between(0, 7)


def attach_start_weather(spark: SparkSession, root: str, events: DataFrame, as_of: dt.date) -> DataFrame:
    """``events`` plus ``payload_id``, ``weather``, ``humidity`` and ``temperature`` at their start.

    ``events`` needs ``suburb``, ``event_date`` and ``from_minute``. Rows outside the forecast
    week of ``as_of`` get nulls. The step used is the first whose ``timepoint`` is strictly
    after the event's hour offset from the issue day's midnight; steps are compared by value,
    so series delivered out of order still give the right step. The latest forecast per place
    holds one row per place name; adaptive execution broadcasts it once its shuffled size is
    measured, so the payloads are parsed only once.
    """
    forecasts = latest_forecasts(read_table(spark, root, "forecast_payloads"), "civil", STEP_TYPE, as_of)
    joined = events.join(forecasts, events["suburb"] == forecasts["location_name"], "left")
    hour = F.datediff(F.col("event_date"), F.col("init_date")) * 24 + F.floor(F.col("from_minute") / 60)
    step = F.when(in_forecast_week(as_of), F.array_min(F.filter(F.col("series"), lambda s: s["timepoint"] > hour)))
    return joined.withColumns(
        {
            "weather": step["weather"],
            "humidity": step["rh2m"],
            "temperature": step["temp2m"],
            "payload_id": F.when(in_forecast_week(as_of), F.col("payload_id")),
        }
    ).drop("location_name", "init_date", "series")


def weather_at_start(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    """Weather, humidity and temperature at the start of each event 0 to 7 days after ``as_of``."""
    events = _week_events(spark, root, as_of)
    return attach_start_weather(spark, root, events, as_of).select(
        "event_id", "suburb", "payload_id", "weather", "humidity", "temperature"
    )


def event_weather(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Forecast weather at the start of each event in the week after ``as_of``."""
    return weather_at_start(spark, root, as_of)


def detailed_events(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    """Every stored event with its stored fields, weekend, holiday, weather and neighbours."""
    events = read_table(spark, root, "calendar_events")
    stored = ["name", "date", "from", "to", "location", "description"]
    linked = neighbours(events, carry=["calendar_id", "event_date", "from_minute", *stored])
    context = calendar_context(spark, root, linked.withColumn("suburb", first_suburb()))
    known_day = F.when(F.col("event_date").isNotNull(), F.col("weekend"))
    return attach_start_weather(spark, root, context, as_of).withColumn("weekend", known_day)


def event_details(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Every stored event with weekend, holiday, weather and neighbour links in one row."""
    return detailed_events(spark, root, as_of).select(
        "event_id",
        "calendar_id",
        "name",
        "weekend",
        "holiday",
        "weather",
        "humidity",
        "temperature",
        "previous_event_id",
        "next_event_id",
    )


def town_weather_table(
    spark: SparkSession, root: str, as_of: dt.date = AS_OF, day: dt.date = FORECAST_DATE, k: int = 10
) -> DataFrame:
    """Weather, temperature range and a map label for the ``k`` most populous towns on ``day``.

    Fails unless ``day`` is 0 to 6 days after ``as_of``.
    """
    ahead = (day - as_of).days
    if not 0 <= ahead <= 6:
        raise ValueError(f"forecast day {day} must be 0 to 6 days after {as_of}")
    towns = read_table(spark, root, "towns").where(F.col("population").isNotNull())
    top = towns.orderBy(F.col("population").desc(), F.col("city").asc(), F.col("lat").asc()).limit(k)
    # There are at most k of these names.
    names = F.broadcast(top.select(F.col("city").alias("location_name")))
    payloads = read_table(spark, root, "forecast_payloads").join(names, "location_name", "left_semi")
    forecasts = latest_forecasts(payloads, "civillight", DAY_TYPE, as_of)
    joined = top.join(forecasts, top["city"] == forecasts["location_name"], "left")
    entry = F.get(F.col("series"), F.datediff(F.lit(day), F.col("init_date")))
    label = format_label(
        F.col("city"),
        entry["weather"],
        F.concat(F.lit("temp_max: "), entry["temp2m"]["max"].cast("string")),
        F.concat(F.lit("temp_min: "), entry["temp2m"]["min"].cast("string")),
    )
    return joined.select(
        "city",
        "population",
        "lat",
        "lng",
        entry["weather"].alias("weather"),
        entry["temp2m"]["max"].alias("temp_max"),
        entry["temp2m"]["min"].alias("temp_min"),
        F.when(entry.isNotNull(), label).alias("label"),
    )


def suburb_points(spark: SparkSession, root: str) -> DataFrame:
    """Each suburb's point text as longitude and latitude numbers."""
    suburbs = read_table(spark, root, "suburbs")
    point = parse_geo_point(F.col("geo_point"))
    return suburbs.select("official_code_suburb", "official_name_suburb", point["lon"].alias("lon"), point["lat"].alias("lat"))


def suburb_outer_rings(spark: SparkSession, root: str) -> DataFrame:
    """The vertices of each suburb boundary's exterior ring, numbered from 0 in stored order."""
    suburbs = read_table(spark, root, "suburbs").select("official_code_suburb", outer_ring(F.col("geo_shape")).alias("ring"))
    vertices = suburbs.select("official_code_suburb", F.posexplode("ring").alias("vertex", "point"))
    return vertices.select(
        "official_code_suburb", "vertex", F.get("point", 0).alias("lon"), F.get("point", 1).alias("lat")
    )
