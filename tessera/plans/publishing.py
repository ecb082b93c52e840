"""Publish the calendar as JSON documents: one per event, or one per page of a listing."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ordering import number_rows, parse_sort_spec
from tessera.plans.calendar import AS_OF, sort_keys, stored_events
from tessera.plans.weather import detailed_events
from tessera.session import output_dir
from tessera.sources import read_committed, read_table, write_documents

# Fields a listing may show, by the names its documents use, and the stored column behind each.
LISTED_FIELDS = {"id": "event_id"} | {
    c: c for c in ("calendar_id", "name", "date", "from", "to", "location", "description", "last_update")
}


def _link(href: Column) -> Column:
    return F.struct(href.alias("href"))


def _event_link(event_id: str) -> Column:
    return _link(F.concat(F.lit("/events/"), F.col(event_id).cast("string")))


def event_documents(spark: SparkSession, root: str, as_of: dt.date = AS_OF, out: str | None = None) -> DataFrame:
    """Every stored event as one JSON document: stored fields, ``_metadata`` and ``_links``.

    The metadata are the weekend flag, the public holiday and the forecast at the event's start;
    the links lead to the event itself and its neighbours in the calendar. Nulls are written out.
    """
    docs = detailed_events(spark, root, as_of).select(
        F.col("event_id").alias("id"),
        *["calendar_id", "name", "date", "from", "to", "location", "description"],
        F.struct("weather", "humidity", "temperature", "weekend", "holiday").alias("_metadata"),
        F.struct(
            _event_link("event_id").alias("self"),
            _event_link("previous_event_id").alias("previous"),
            _event_link("next_event_id").alias("next"),
        ).alias("_links"),
    )
    out = out or output_dir(spark, "event_documents", root, str(as_of), tables=["calendar_events", "public_holidays", "forecast_payloads"])
    write_documents(docs, out)
    return read_committed(spark, out, "json", schema=docs.schema)


def listing_pages(events: DataFrame, order: str, size: int, fields: str) -> DataFrame:
    """``events`` cut into linked pages of ``size``: ``page, page_size, events, _links``.

    ``order`` is a sort specification such as ``-date,+from``; dates and times sort by value,
    those that do not parse last, and ties go by event id. ``fields`` lists the fields to show.
    A size below 1, a sort key without a sign, and unknown names are errors.
    """
    if size < 1:
        raise ValueError("page size must be at least 1")
    shown = fields.split(",")
    unknown = [f for f in shown if f not in LISTED_FIELDS]
    if unknown:
        raise ValueError(f"unknown field(s): {', '.join(unknown)}")
    parsed = stored_events(events)
    item = F.struct(*[F.col(LISTED_FIELDS[f]).alias(f) for f in shown])
    # Only the fields shown and the keys of the order are sorted and written.
    keys = parse_sort_spec(order, {name: F.col(f"key_{name}") for name in sort_keys(parsed)})
    sorted_on = {f"key_{name}": key for name, key in sort_keys(parsed).items() if re.search(rf"[+-]{name}(,|$)", order)}
    placed = number_rows(parsed.select("event_id", item.alias("item"), *[key.alias(name) for name, key in sorted_on.items()]), [*keys, F.col("event_id").asc()])
    pages = (
        placed.select((F.floor((F.col("position") - 1) / size) + 1).alias("page"), F.struct("position", "item").alias("event"))
        .groupBy("page")
        .agg(F.transform(F.array_sort(F.collect_list("event")), lambda e: e["item"]).alias("events"))
    )

    def link(page: Column) -> Column:
        return _link(F.concat(F.lit(f"/events?order={order}&page="), page.cast("string"), F.lit(f"&size={size}&filter={fields}")))

    last = placed.agg(F.ceil(F.max("position") / size)).scalar()
    following = F.when(F.col("page") < last, F.col("page") + 1)
    return pages.select(
        "page", F.lit(size).alias("page_size"), "events", F.struct(link(F.col("page")).alias("self"), link(following).alias("next")).alias("_links")
    )


def calendar_listing(
    spark: SparkSession,
    root: str,
    order: str = "-date,+from",
    size: int = 10,
    fields: str = "id,name",
    page_no: int | None = None,
    out: str | None = None,
) -> DataFrame:
    """The whole event listing as linked pages, one JSON document each; or only page ``page_no``.

    A page number out of range is an error. See :func:`listing_pages` for the other parameters.
    """
    pages = listing_pages(read_table(spark, root, "calendar_events"), order, size, fields)
    out = out or output_dir(spark, "calendar_listing", root, order, size, fields, tables=["calendar_events"])
    write_documents(pages, out)
    written = read_committed(spark, out, "json", schema=pages.schema)
    if page_no is None:
        return written
    wanted = written.where(F.col("page") == page_no)
    if wanted.isEmpty():
        raise ValueError(f"page {page_no} is out of range")
    return wanted
