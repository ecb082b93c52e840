"""Calendar reads: request validation, conflicts, lookups, pages, statistics and enrichment.

Stored events keep their text as the legacy store wrote it; every job parses dates
(``d-m-yyyy``) and times (``h:m``) on the fly with :mod:`tessera.functions.calendar`. Clashes
are counted from running totals per minute (:func:`tessera.operators.joins.overlap_counts`); only
the list of clashing pairs joins events with events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import is_json, is_weekend, parse_dmy, parse_geo_point, parse_minutes, week_end
from tessera.operators.joins import DAY_MINUTES, first_match, overlap_counts, overlap_pairs
from tessera.operators.ordering import neighbour_links, number_rows, page, parse_sort_spec
from tessera.session import output_dir
from tessera.sources import read_committed, read_table, write_documents

AS_OF = dt.date(2024, 12, 20)

# The properties an event request may carry.
EVENT_FIELDS = ["name", "date", "from", "to", "location", "description"]

LOCATION_TYPE = "array<struct<street:string,suburb:string,post_code:string>>"

KEYS = ["calendar_id", "event_date"]
SPAN = ("from_minute", "to_minute")


def stored_events(events: DataFrame) -> DataFrame:
    """Stored events with parsed ``event_date``, ``from_minute``, ``to_minute`` and ``usable``.

    ``usable`` marks rows whose date and times parse and whose start is before the end; only
    those take part in interval tests.
    """
    parsed = events.withColumns(
        {
            "event_date": parse_dmy(F.col("date")),
            "from_minute": parse_minutes(F.col("from")),
            "to_minute": parse_minutes(F.col("to")),
        }
    )
    usable = (
        F.col("event_date").isNotNull()
        & F.col("from_minute").isNotNull()
        & F.col("to_minute").isNotNull()
        & (F.col("from_minute") < F.col("to_minute"))
    )
    return parsed.withColumn("usable", F.coalesce(usable, F.lit(False)))


def slots(events: DataFrame) -> DataFrame:
    """The usable stored intervals: ``event_id``, calendar, date and minutes."""
    return stored_events(events).where("usable").select(
        "event_id", "calendar_id", "event_date", "from_minute", "to_minute"
    )


def requests_of(requests: DataFrame, op: str) -> DataFrame:
    """Requests of one operation, one row per ``seq`` (redelivered copies collapse)."""
    return requests.where(F.col("op") == op).dropDuplicates(["seq"])


def body_field(name: str) -> Column:
    """The text of a top-level body property (JSON text for arrays and objects)."""
    return F.get_json_object(F.col("body"), f"$.{name}")


def validate_creations(posts: DataFrame) -> DataFrame:
    """Creation requests with their first failure, or ``valid``, and the parsed interval.

    Checks in order: the body is a JSON object; the date parses; both times parse; start is
    before end; no property beyond :data:`EVENT_FIELDS`. The body is parsed once into columns
    before the checks, so each JSON lookup runs once per request.
    """
    fields = posts.select(
        "seq",
        "calendar_id",
        "body",
        F.when(is_json(F.col("body")), F.json_object_keys(F.col("body"))).alias("_keys"),
        body_field("date").alias("_date"),
        body_field("from").alias("_from"),
        body_field("to").alias("_to"),
    )
    parsed = fields.select(
        "seq",
        "calendar_id",
        "body",
        "_keys",
        parse_dmy(F.col("_date")).alias("_day"),
        parse_minutes(F.col("_from")).alias("_start"),
        parse_minutes(F.col("_to")).alias("_end"),
    )
    unknown = F.size(F.array_except(F.col("_keys"), F.array(*[F.lit(k) for k in EVENT_FIELDS]))) > 0
    status = (
        F.when(F.col("_keys").isNull(), "bad_body")
        .when(F.col("_day").isNull(), "bad_date")
        .when(F.col("_start").isNull() | F.col("_end").isNull(), "bad_time")
        .when(F.col("_start") >= F.col("_end"), "bad_range")
        .when(unknown, "bad_key")
        .otherwise("valid")
    )
    checked = parsed.withColumn("status", status)
    valid = F.col("status") == "valid"
    return checked.select(
        "seq",
        "calendar_id",
        "body",
        "status",
        F.when(valid, F.col("_day")).alias("event_date"),
        F.when(valid, F.col("_start")).alias("from_minute"),
        F.when(valid, F.col("_end")).alias("to_minute"),
    )


def validated_creations(requests: DataFrame) -> DataFrame:
    """Every distinct creation request (one per ``seq``) with its status and parsed interval.

    Rows are checked before copies collapse, so later filters on the status act on the
    deduplicated columns instead of repeating the JSON parsing they were computed from.
    """
    posts = requests.where(F.col("op") == "POST")
    return validate_creations(posts).dropDuplicates(["seq"])


def calendar_request_validation(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct creation request with its first validation failure, or ``valid``."""
    return validated_creations(read_table(spark, root, "event_requests")).drop("body")


def creation_candidates(spark: SparkSession, root: str) -> DataFrame:
    """The valid creation requests: ``seq``, calendar, parsed interval and body."""
    checked = validated_creations(read_table(spark, root, "event_requests"))
    return checked.where(F.col("status") == "valid").drop("status")


def request_stored_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """For each valid creation request, the number of stored events it clashes with."""
    cands = creation_candidates(spark, root).select("seq", "calendar_id", "event_date", "from_minute", "to_minute")
    stored = slots(read_table(spark, root, "calendar_events"))
    counted = overlap_counts(cands, stored, KEYS, SPAN, SPAN, "conflicts")
    return counted.select("seq", "calendar_id", "event_date", "conflicts")


def calendar_conflict_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every unordered pair of usable stored events of one calendar and day that overlap."""
    events = slots(read_table(spark, root, "calendar_events"))
    left = events.select(
        F.col("event_id").alias("first_event_id"), *KEYS, F.col("from_minute").alias("a_from"), F.col("to_minute").alias("a_to")
    )
    right = events.select(
        F.col("event_id").alias("second_event_id"), *KEYS, F.col("from_minute").alias("b_from"), F.col("to_minute").alias("b_to")
    )
    pairs = overlap_pairs(left, right, KEYS, ("a_from", "a_to"), ("b_from", "b_to"))
    return pairs.where(F.col("first_event_id") < F.col("second_event_id")).select(
        "first_event_id", "second_event_id", "calendar_id", "event_date"
    )


def calendar_free_time(spark: SparkSession, root: str) -> DataFrame:
    """The free stretches of every calendar day that has events, in minutes of the day.

    Events that start in the same minute first collapse to the longest one, so a day has at
    most 1,440 rows, however busy it is.
    """
    taken = slots(read_table(spark, root, "calendar_events")).groupBy(*KEYS, "from_minute").agg(F.max("to_minute").alias("to_minute"))
    in_order = Window.partitionBy(*KEYS).orderBy("from_minute")
    before = F.coalesce(F.max("to_minute").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    is_last = F.lead("from_minute").over(in_order).isNull()
    gaps = taken.select(*KEYS, "from_minute", "to_minute", before.alias("_before"), is_last.alias("_last")).select(
        *KEYS,
        F.inline(
            F.array(
                F.struct(F.col("_before").alias("free_from"), F.col("from_minute").alias("free_to")),
                F.struct(
                    F.when(F.col("_last"), F.greatest("_before", "to_minute")).alias("free_from"), F.lit(DAY_MINUTES).alias("free_to")
                ),
            )
        ),
    )
    return gaps.where(F.col("free_from") < F.col("free_to"))


def calendar_event_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each event id named by an update or delete request, whether it is stored, and its fields."""
    requests = read_table(spark, root, "event_requests")
    wanted = requests.where(F.col("op").isin("PATCH", "DELETE") & F.col("event_id").isNotNull()).select("event_id").distinct()
    stored = read_table(spark, root, "calendar_events").select(
        "event_id", "calendar_id", "name", "date", "from", "to", F.lit(True).alias("found")
    )
    return wanted.join(stored, "event_id", "left").select(
        "event_id", F.coalesce("found", F.lit(False)).alias("found"), "calendar_id", "name", "date", "from", "to"
    )


def listing_order(events: DataFrame) -> list[Column]:
    """Date, then start, then id; rows whose date or start does not parse go last by id."""
    ok = F.col("event_date").isNotNull() & F.col("from_minute").isNotNull()
    return [
        (~ok).asc(),
        F.when(ok, F.col("event_date")).asc(),
        F.when(ok, F.col("from_minute")).asc(),
        F.col("event_id").asc(),
    ]


def calendar_page(
    spark: SparkSession, root: str, calendar_id: int = 1, page_no: int = 2, size: int = 5
) -> DataFrame:
    """One page of a calendar in date and start order, with ``has_next``.

    Fails on a page size below 1 or a page beyond the last one.
    """
    events = stored_events(read_table(spark, root, "calendar_events")).where(F.col("calendar_id") == calendar_id)
    narrow = events.select("event_id", "name", "event_date", "from_minute")
    rows, total = page(narrow, listing_order(narrow), page_no, size)
    return rows.select("position", "event_id", "name", F.lit(total > page_no * size).alias("has_next"))


def sort_keys(events: DataFrame) -> dict[str, Column]:
    """The typed columns a listing may sort on, by the names a sort specification uses."""
    return {
        "id": F.col("event_id"),
        "event_id": F.col("event_id"),
        "calendar_id": F.col("calendar_id"),
        "name": F.col("name"),
        "date": F.col("event_date"),
        "from": F.col("from_minute"),
        "to": F.col("to_minute"),
        "description": F.col("description"),
        "last_update": F.col("last_update"),
    }


def calendar_sorted(spark: SparkSession, root: str, spec: str = "+date,-name") -> DataFrame:
    """The place of every stored event under a sort specification, ties by event id.

    A specification item without a sign or naming an unknown column is an error.
    """
    events = stored_events(read_table(spark, root, "calendar_events"))
    order = parse_sort_spec(spec, sort_keys(events)) + [F.col("event_id").asc()]
    return number_rows(events.select("event_id", "calendar_id", "name", "event_date", "from_minute", "to_minute", "description", "last_update"), order).select(
        "event_id", "position"
    )


def daily_counts(events: DataFrame) -> DataFrame:
    """Stored events per calendar and parsed day; unparsable days form a null-day group."""
    return stored_events(events).groupBy("calendar_id", "event_date").agg(F.count(F.lit(1)).alias("events"))


def calendar_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stored events per calendar and day; rows whose date does not parse are left out."""
    return daily_counts(read_table(spark, root, "calendar_events")).where(F.col("event_date").isNotNull())


def _totals(per_day: DataFrame, as_of: dt.date, with_days: bool) -> DataFrame:
    day = F.lit(as_of)
    in_week = F.col("event_date").between(day, week_end(day))
    in_month = (F.year("event_date") == as_of.year) & (F.month("event_date") == as_of.month)
    aggs = [
        F.sum("events").alias("total"),
        F.coalesce(F.sum(F.when(in_week, F.col("events"))), F.lit(0)).alias("total_current_week"),
        F.coalesce(F.sum(F.when(in_month, F.col("events"))), F.lit(0)).alias("total_current_month"),
    ]
    if with_days:
        entry = F.struct(F.date_format("event_date", "dd-MM-yyyy"), F.col("events"))
        aggs.append(F.map_from_entries(F.collect_list(F.when(F.col("event_date").isNotNull(), entry))).alias("per_day"))
    return per_day.groupBy("calendar_id").agg(*aggs)


def calendar_statistics(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per calendar: all events, events from ``as_of`` through Sunday, events in ``as_of``'s month.

    Counted in two aggregation levels (per day, then per calendar), so a busy calendar is
    reduced to one row per day before it meets one task.
    """
    return _totals(daily_counts(read_table(spark, root, "calendar_events")), as_of, with_days=False)


def calendar_statistics_documents(
    spark: SparkSession, root: str, as_of: dt.date = AS_OF, out: str | None = None
) -> DataFrame:
    """One statistics document per calendar (totals and a day-to-count map), written as JSON."""
    docs = _totals(daily_counts(read_table(spark, root, "calendar_events")), as_of, with_days=True)
    out = out or output_dir(spark, "calendar_statistics_documents", root, str(as_of), tables=["calendar_events"])
    write_documents(docs, out)
    return read_committed(spark, out, "json", schema=docs.schema)


def holidays_by_day(spark: SparkSession, root: str) -> DataFrame:
    """One holiday name per date: the smallest local name when several share the date."""
    holidays = read_table(spark, root, "public_holidays").select(
        F.try_to_date(F.col("date"), "yyyy-MM-dd").alias("event_date"), "local_name"
    )
    named = holidays.where(F.col("event_date").isNotNull()).groupBy("event_date").agg(F.min("local_name").alias("holiday"))
    return named


def calendar_context(spark: SparkSession, root: str, events: DataFrame) -> DataFrame:
    """``events`` (with ``event_date``) plus ``weekend`` and ``holiday``; rows never multiply."""
    return events.join(holidays_by_day(spark, root), "event_date", "left").withColumn(
        "weekend", is_weekend(F.col("event_date"))
    )


def event_calendar_context(spark: SparkSession, root: str) -> DataFrame:
    """Each stored event whose date parses, with its weekend flag and public holiday."""
    events = stored_events(read_table(spark, root, "calendar_events")).where(F.col("event_date").isNotNull())
    return calendar_context(spark, root, events.select("event_id", "event_date")).select(
        "event_id", "event_date", "weekend", "holiday"
    )


def neighbours(events: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Previous and next event id per calendar in (date, start, id) order, for every event.

    Events whose date or start does not parse are not ordered; they are appended with null
    links rather than joined back, so the events are shuffled once, by calendar and day.
    ``carry`` names further columns of the parsed events to keep.
    """
    carry = list(carry or [])
    parsed = stored_events(events)
    ok = F.col("event_date").isNotNull() & F.col("from_minute").isNotNull()
    links = neighbour_links(parsed.where(ok), ["calendar_id"], "event_date", "from_minute", "event_id", carry)
    cols = ["event_id", *[c for c in carry if c != "event_id"], "previous_event_id", "next_event_id"]
    rest = parsed.where(~ok).select(
        "event_id",
        *[c for c in carry if c != "event_id"],
        F.lit(None).cast("bigint").alias("previous_event_id"),
        F.lit(None).cast("bigint").alias("next_event_id"),
    )
    return links.select(cols).unionByName(rest.select(cols))


def event_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Previous and next event of each stored event in its calendar's date and start order."""
    return neighbours(read_table(spark, root, "calendar_events")).select("event_id", "previous_event_id", "next_event_id")


def first_suburb() -> Column:
    """The suburb of the first location of an event, null without locations."""
    return F.get(F.col("location"), 0)["suburb"]


def suburb_by_name(spark: SparkSession, root: str) -> DataFrame:
    """One suburb per name (the smallest code) with its point as ``lon`` and ``lat``."""
    suburbs = read_table(spark, root, "suburbs")
    best = first_match(
        suburbs, "official_name_suburb", [F.col("official_code_suburb")], ["official_code_suburb", "geo_point"]
    )
    point = parse_geo_point(F.col("geo_point"))
    return best.select(
        F.col("official_name_suburb").alias("suburb"), "official_code_suburb", point["lat"].alias("lat"), point["lon"].alias("lon")
    )


def event_suburb_points(spark: SparkSession, root: str) -> DataFrame:
    """Each stored event's first location suburb and that suburb's coordinates."""
    events = read_table(spark, root, "calendar_events").select("event_id", first_suburb().alias("suburb"))
    return events.join(suburb_by_name(spark, root), "suburb", "left").select(
        "event_id", "suburb", "official_code_suburb", "lat", "lon"
    )
