"""Calendar changes applied as batches: admit creations, apply patches, delete events.

Each job reads the stored calendar and the request log, decides a status per request, and
writes two committed tables under its output folder:

* ``status``   -- one row per request with its status, stamped with the batch's as-of time;
* ``snapshot`` -- the new calendar, same columns as the stored one.

The stored calendar that was read is never touched. Outputs are committed once per
(input, parameters) folder, so a rerun after a stop returns the same new snapshot. The as-of
time defaults to the latest ``received_at`` among the batch's requests, which keeps reruns
identical.

Creation requests are admitted in ``seq`` order by an ordered fold per calendar and day (see
:func:`tessera.operators.admission.admit_in_order`); ids are the smallest unused ones.
Patches take one request per event (the lowest ``seq``), test the merged row against the other
stored events, and resolve clashes among patches with the same fold.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import is_json, parse_dmy, parse_minutes
from tessera.operators.admission import admit_in_order, allocate_ids
from tessera.operators.joins import overlap_counts, overlap_pairs
from tessera.plans.calendar import (
    EVENT_FIELDS,
    KEYS,
    LOCATION_TYPE,
    SPAN,
    body_field,
    requests_of,
    slots,
    validated_creations,
)
from tessera.session import output_dir, staged
from tessera.sources import read_committed, read_table, write_committed

EVENT_COLUMNS = ["event_id", "calendar_id", "name", "date", "from", "to", "location", "description", "last_update"]

TABLES = ["calendar_events", "event_requests"]


def _as_of(batch: DataFrame, as_of: dt.datetime | None) -> Column:
    if as_of is not None:
        return F.lit(as_of).cast("timestamp_ntz")
    return batch.agg(F.max("received_at").cast("timestamp_ntz")).scalar()


def valid_creations(requests: DataFrame) -> DataFrame:
    """The valid creation requests: ``seq``, calendar, parsed interval and body."""
    return validated_creations(requests).where(F.col("status") == "valid").drop("status")


def _minutes_text(minutes: Column) -> Column:
    return F.format_string("%02d:%02d", F.floor(minutes / 60).cast("int"), (minutes % 60).cast("int"))


def _once(spark: SparkSession, path: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The table committed at ``path``; it is made only while there is none, so a finished job does no work."""
    committed = read_committed(spark, path)
    if committed is None:
        write_committed(make(), path)
        committed = read_committed(spark, path)
    return committed


def _same_days(booked: DataFrame, wanted: DataFrame) -> DataFrame:
    """The booked intervals on those days of a calendar that ``wanted`` names; no others can clash with it."""
    return booked.join(wanted.select(*KEYS), KEYS, "left_semi")


def admitted_creations(spark: SparkSession, events: DataFrame, booked: DataFrame, requests: DataFrame) -> DataFrame:
    """Valid creation requests with ``status`` (``admitted``/``overlap``) and the new ``event_id``."""
    cands = staged(valid_creations(requests), "valid-creations")
    free = overlap_counts(cands, _same_days(booked, cands), KEYS, SPAN, SPAN, "clashes").where("clashes = 0").drop("clashes")
    decided = admit_in_order(free, KEYS, "seq", ("from_minute", "to_minute"))
    ids = allocate_ids(spark, events.select("event_id"), decided.where("admitted").select("seq"), "seq", "event_id")
    return cands.join(ids, "seq", "left").withColumn(
        "status", F.when(F.col("event_id").isNotNull(), "admitted").otherwise("overlap")
    )


def calendar_admit_inserts(
    spark: SparkSession, root: str, as_of: dt.datetime | None = None, out: str | None = None
) -> DataFrame:
    """Admit valid creation requests that overlap nothing stored or admitted before them.

    Writes the request statuses and a new snapshot holding the stored rows plus the admitted
    events; returns ``seq``, ``calendar_id``, ``status`` and ``event_id``.
    """
    out = out or output_dir(spark, "calendar_admit_inserts", root, str(as_of), tables=TABLES)
    events = read_table(spark, root, "calendar_events")
    requests = read_table(spark, root, "event_requests")
    stamp = _as_of(requests_of(requests, "POST"), as_of)
    decided = _once(spark, f"{out}/status", lambda: decide_creations(spark, events, slots(events), requests, stamp))
    _once(spark, f"{out}/snapshot", lambda: with_creations(events, decided))
    return decided.select("seq", "calendar_id", "status", "event_id")


def decide_creations(spark: SparkSession, events: DataFrame, booked: DataFrame, requests: DataFrame, stamp: Column) -> DataFrame:
    """The valid creation requests with their status and, for admitted ones, the new id.

    ``booked`` holds the usable intervals of ``events``, as :func:`~tessera.plans.calendar.slots` gives them.
    """
    return admitted_creations(spark, events, booked, requests).select(
        "seq", "calendar_id", "status", "event_id", "event_date", "from_minute", "to_minute", "body", stamp.alias("as_of")
    )


def with_creations(events: DataFrame, decided: DataFrame) -> DataFrame:
    """The calendar with the events of admitted requests."""
    added = decided.where(F.col("status") == "admitted").select(
        "event_id",
        "calendar_id",
        body_field("name").alias("name"),
        F.date_format("event_date", "dd-MM-yyyy").alias("date"),
        _minutes_text(F.col("from_minute")).alias("from"),
        _minutes_text(F.col("to_minute")).alias("to"),
        F.from_json(body_field("location"), LOCATION_TYPE).alias("location"),
        body_field("description").alias("description"),
        F.col("as_of").alias("last_update"),
    )
    return events.select(EVENT_COLUMNS).unionByName(added)


def calendar_delete_events(
    spark: SparkSession, root: str, as_of: dt.datetime | None = None, out: str | None = None
) -> DataFrame:
    """Delete stored events named by delete requests; the first request per id finds it.

    Returns ``seq``, ``event_id`` and ``deleted``/``not_found``; writes the statuses and the
    snapshot without the deleted rows.
    """
    out = out or output_dir(spark, "calendar_delete_events", root, str(as_of), tables=TABLES)
    events = read_table(spark, root, "calendar_events")
    requests = read_table(spark, root, "event_requests")
    stamp = _as_of(requests_of(requests, "DELETE"), as_of)
    decided = _once(spark, f"{out}/status", lambda: decide_deletes(events, requests, stamp))
    _once(spark, f"{out}/snapshot", lambda: without_deleted(events, decided))
    return decided.select("seq", "event_id", "status")


def decide_deletes(events: DataFrame, requests: DataFrame, stamp: Column) -> DataFrame:
    """The delete requests with their status."""
    deletes = requests_of(requests, "DELETE")
    stored = events.select("event_id", F.lit(True).alias("_stored"))
    hits = first_requests(deletes).join(stored, "event_id").select("seq", "_stored")
    status = F.when(F.col("_stored"), "deleted").otherwise("not_found").alias("status")
    return deletes.join(hits, "seq", "left").select("seq", "event_id", status, stamp.alias("as_of"))


def without_deleted(events: DataFrame, decided: DataFrame) -> DataFrame:
    """The calendar without the events that were deleted."""
    gone = decided.where(F.col("status") == "deleted").select("event_id")
    return events.select(EVENT_COLUMNS).join(gone, "event_id", "left_anti")


def first_requests(requests: DataFrame) -> DataFrame:
    """``seq`` and ``event_id`` of the first request (lowest ``seq``) per event id.

    The minimum is taken map-side before the shuffle, so an event named by very many requests
    reaches one task as one partial row per input partition; joining back on the unique
    ``seq`` then keeps every join key cold.
    """
    return requests.where(F.col("event_id").isNotNull()).groupBy("event_id").agg(F.min("seq").alias("seq"))


def _merged(field: str, stored: Column) -> Column:
    new = F.col(f"_body_{field}")
    return F.when(new.isNull() | (new == "-"), stored).otherwise(new)


def decided_patches(events: DataFrame, booked: DataFrame, requests: DataFrame) -> DataFrame:
    """Patch requests with their status and, for updated ones, the merged row."""
    # Bodies are parsed before copies collapse, so that later steps use the columns and parse nothing again.
    patches = requests.where(F.col("op") == "PATCH").select(
        "seq",
        "event_id",
        F.when(is_json(F.col("body")), F.json_object_keys(F.col("body"))).alias("_keys"),
        *[body_field(c).alias(f"_body_{c}") for c in [*EVENT_FIELDS, "id"]],
    ).dropDuplicates(["seq"])
    stored = events.select(
        "event_id",
        "calendar_id",
        *[F.col(c).alias(f"_old_{c}") for c in EVENT_FIELDS],
        F.lit(True).alias("_found"),
    )
    # Only first requests meet the stored rows, one per event id; later ones are duplicates.
    # Written, so that Spark knows how few they are and need not move all stored rows to find theirs.
    firsts = staged(first_requests(patches), "first-patches")
    named = stored.join(firsts.select("event_id"), "event_id", "left_semi")
    firsts = firsts.join(named, "event_id", "left").drop("event_id")
    joined = patches.join(firsts.withColumn("_first", F.lit(True)), "seq", "left").withColumn(
        "_dup", F.col("event_id").isNotNull() & F.col("_first").isNull()
    )
    merged = {c: _merged(c, F.col(f"_old_{c}")) for c in ["name", "date", "from", "to", "description"]}
    location = F.col("_body_location")
    new_location = F.when(location.isNull() | (location == "-"), F.col("_old_location")).otherwise(
        F.from_json(location, LOCATION_TYPE)
    )
    fields = joined.select(
        "seq",
        "event_id",
        "calendar_id",
        "_dup",
        "_found",
        "_keys",
        F.col("_body_id").alias("_id"),
        *[v.alias(f"new_{c}") for c, v in merged.items()],
        new_location.alias("new_location"),
        parse_dmy(F.col("_old_date")).alias("_old_day"),
        parse_minutes(F.col("_old_from")).alias("_old_start"),
        parse_minutes(F.col("_old_to")).alias("_old_end"),
    )
    parsed = fields.withColumns(
        {
            "event_date": parse_dmy(F.col("new_date")),
            "from_minute": parse_minutes(F.col("new_from")),
            "to_minute": parse_minutes(F.col("new_to")),
        }
    )
    allowed = F.array(*[F.lit(k) for k in EVENT_FIELDS + ["id"]])
    pre = (
        F.when(F.col("_dup"), "duplicate")
        .when(F.col("_found").isNull(), "not_found")
        .when(F.col("_keys").isNull(), "bad_body")
        .when(F.array_contains("_keys", "id") & ~F.col("_id").eqNullSafe(F.col("event_id").cast("string")), "id_change")
        .when(F.col("event_date").isNull(), "bad_date")
        .when(F.col("from_minute").isNull() | F.col("to_minute").isNull(), "bad_time")
        .when(F.col("from_minute") >= F.col("to_minute"), "bad_range")
    )
    own_slot = (
        (F.col("_old_day") == F.col("event_date"))
        & (F.col("_old_start") < F.col("_old_end"))
        & (F.col("_old_start") < F.col("to_minute"))
        & (F.col("_old_end") > F.col("from_minute"))
    )
    own = F.when(own_slot, 1).otherwise(0)
    facts = {"_pre": pre, "_own": own, "_bad_key": F.size(F.array_except("_keys", allowed)) > 0}
    checked = staged(parsed.withColumns(facts), "checked-patches")
    open_ = checked.where(F.col("_pre").isNull())
    # An event may keep or move within the slot it has now.
    counted = overlap_counts(open_.select("seq", *KEYS, *SPAN, "_own", "_bad_key"), _same_days(booked, open_), KEYS, SPAN, SPAN, "clashes")
    # Written, since three parts of the decision read it.
    clear = staged(counted.where(F.col("clashes") == F.col("_own")).drop("clashes", "_own"), "clear-patches")
    folded = admit_in_order(clear.where(~F.col("_bad_key")), KEYS, "seq", ("from_minute", "to_minute"))
    updated = folded.where("admitted").select("seq", *KEYS, "from_minute", "to_minute")
    keyed = clear.where(F.col("_bad_key")).select(
        F.col("seq").alias("_seq"), *KEYS, F.col("from_minute").alias("k_from"), F.col("to_minute").alias("k_to")
    )
    blocked = overlap_pairs(
        keyed,
        updated.select(F.col("seq").alias("_useq"), *KEYS, F.col("from_minute").alias("u_from"), F.col("to_minute").alias("u_to")),
        KEYS,
        ("k_from", "k_to"),
        ("u_from", "u_to"),
    ).where(F.col("_useq") < F.col("_seq")).select(F.col("_seq").alias("seq")).distinct()
    late = (
        clear.select("seq", "_bad_key")
        .join(updated.select("seq", F.lit(True).alias("_updated")), "seq", "left")
        .join(blocked.select("seq", F.lit(True).alias("_blocked")), "seq", "left")
        .select(
            "seq",
            F.when(F.col("_updated"), "updated")
            .when(F.col("_bad_key") & F.col("_blocked").isNull(), "bad_key")
            .otherwise("overlap")
            .alias("_late"),
        )
    )
    return checked.join(late, "seq", "left").withColumn(
        "status", F.coalesce("_pre", "_late", F.lit("overlap"))
    )


def calendar_patch_events(
    spark: SparkSession, root: str, as_of: dt.datetime | None = None, out: str | None = None
) -> DataFrame:
    """Apply partial updates (``-`` or null keeps a value) with a status per request.

    Returns ``seq``, ``event_id``, ``status`` and the new date and minutes of updated rows;
    writes the statuses and the snapshot with the updated rows replaced.
    """
    out = out or output_dir(spark, "calendar_patch_events", root, str(as_of), tables=TABLES)
    events = read_table(spark, root, "calendar_events")
    requests = read_table(spark, root, "event_requests")
    stamp = _as_of(requests_of(requests, "PATCH"), as_of)
    decided = _once(spark, f"{out}/status", lambda: decide_patches(events, slots(events), requests, stamp))
    _once(spark, f"{out}/snapshot", lambda: with_patches(events, decided))
    return decided.select("seq", "event_id", "status", "new_date", "new_from_minute", "new_to_minute")


def decide_patches(events: DataFrame, booked: DataFrame, requests: DataFrame, stamp: Column) -> DataFrame:
    """The patch requests with their status and, for updated ones, the new fields.

    ``booked`` holds the usable intervals of ``events``, as :func:`~tessera.plans.calendar.slots` gives them.
    """
    ok = F.col("status") == "updated"
    return decided_patches(events, booked, requests).select(
        "seq",
        "event_id",
        "calendar_id",
        "status",
        F.when(ok, F.col("event_date")).alias("new_date"),
        F.when(ok, F.col("from_minute")).alias("new_from_minute"),
        F.when(ok, F.col("to_minute")).alias("new_to_minute"),
        *[F.when(ok, F.col(f"new_{c}")).alias(f"new_{c}") for c in ["name", "location", "description"]],
        stamp.alias("as_of"),
    )


def with_patches(events: DataFrame, decided: DataFrame) -> DataFrame:
    """The calendar with the new fields of updated events.

    Updated rows come whole from ``decided``, so of the others only the ids are compared.
    """
    updated = decided.where(F.col("status") == "updated")
    changed = updated.select(
        "event_id",
        "calendar_id",
        F.col("new_name").alias("name"),
        F.date_format("new_date", "dd-MM-yyyy").alias("date"),
        _minutes_text(F.col("new_from_minute")).alias("from"),
        _minutes_text(F.col("new_to_minute")).alias("to"),
        F.col("new_location").alias("location"),
        F.col("new_description").alias("description"),
        F.col("as_of").alias("last_update"),
    )
    return events.select(EVENT_COLUMNS).join(updated.select("event_id"), "event_id", "left_anti").unionByName(changed)


def booked_after(booked: DataFrame, deleted: DataFrame, patched: DataFrame | None = None, created: DataFrame | None = None) -> DataFrame:
    """The usable intervals of a calendar after the steps of a batch, from those before it.

    Only the changes are applied; no stored date or time is parsed again.
    """
    gone, new = deleted.where(F.col("status") == "deleted").select("event_id"), []
    if patched is not None:
        updated = patched.where(F.col("status") == "updated")
        gone = gone.unionAll(updated.select("event_id"))
        new.append(updated.select("event_id", "calendar_id", *[F.col(f"new_{c}").alias(n) for c, n in zip(["date", *SPAN], ["event_date", *SPAN])]))
    if created is not None:
        new.append(created.where(F.col("status") == "admitted").select("event_id", *KEYS, *SPAN))
    return reduce(DataFrame.unionByName, new, booked.join(gone, "event_id", "left_anti"))


def apply_batch(
    spark: SparkSession, events: DataFrame, booked: DataFrame, requests: DataFrame, stamp: Column, out: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Delete, patch and admit in turn, each on the calendar that the step before left; the statuses of each.

    Each step commits only what it decided. The calendar between the steps is the stored one with these
    few changes applied on reading; it is written once, after all three, as ``<out>/creations/snapshot``.
    ``booked`` holds the usable intervals of ``events``.
    """
    deleted = _once(spark, f"{out}/deletes/status", lambda: decide_deletes(events, requests, stamp))
    left = without_deleted(events, deleted)
    patched = _once(spark, f"{out}/patches/status", lambda: decide_patches(left, booked_after(booked, deleted), requests, stamp))
    moved = with_patches(left, patched)
    taken = booked_after(booked, deleted, patched)
    created = _once(spark, f"{out}/creations/status", lambda: decide_creations(spark, moved, taken, requests, stamp))
    _once(spark, f"{out}/creations/snapshot", lambda: with_creations(moved, created))
    return deleted, patched, created


def calendar_snapshot_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply the request log week by week and list the calendar's versions with their row counts.

    Version 0 is the stored calendar. Each week (Monday to Sunday) with requests makes one
    further version by :func:`apply_batch`, kept below ``<out>/version-<n>``. A run that was
    stopped goes on after the last step it committed, so versions never change.

    The log is first dealt to weeks (``<out>/requests``), so that a batch reads its own requests
    alone. The usable intervals of each version that a batch changes are kept as ``<out>/slots-<n>``.
    """
    out = out or output_dir(spark, "calendar_snapshot_history", root, tables=TABLES)
    log = read_table(spark, root, "event_requests").withColumn("week", F.date_trunc("week", "received_at").cast("date"))
    write_committed(log, f"{out}/requests", partition_by=["week"])
    requests = read_committed(spark, f"{out}/requests", schema=log.schema)
    weeks = [r["week"] for r in requests.select("week").distinct().orderBy("week").collect()]
    write_committed(read_table(spark, root, "calendar_events"), f"{out}/version-0")
    events = read_committed(spark, f"{out}/version-0")
    counted = ["deleted", "updated", "admitted", "stored"]
    facts = [events.select(F.lit(0).alias("version"), F.lit("stored").alias("status"))]
    booked = _once(spark, f"{out}/slots-0", lambda: slots(events))
    for version, week in enumerate(weeks, 1):
        batch = requests.where(F.col("week") == F.lit(week)).drop("week")
        steps = apply_batch(spark, events, booked, batch, _as_of(batch, None), f"{out}/version-{version}")
        events = read_committed(spark, f"{out}/version-{version}/creations/snapshot")
        facts += [done.select(F.lit(version).alias("version"), "status") for done in steps]
        facts.append(events.select(F.lit(version).alias("version"), F.lit("stored").alias("status")))
        if version < len(weeks):
            booked = _once(spark, f"{out}/slots-{version}", lambda: booked_after(booked, *steps))
    totals = reduce(DataFrame.unionAll, facts).groupBy("version").agg(*[F.count_if(F.col("status") == s).alias(s) for s in counted])
    versions = spark.createDataFrame(list(enumerate([None, *weeks])), "version int, batch_start date")
    return versions.join(totals, "version", "left").select(
        "version",
        "batch_start",
        *[F.coalesce(s, F.lit(0)).alias(name) for s, name in zip(counted, ["deleted", "updated", "inserted", "rows"])],
    )


def calendar_batch_changes(
    spark: SparkSession, root: str, as_of: dt.datetime | None = None, out: str | None = None
) -> DataFrame:
    """Apply one mixed batch of requests in turn: deletes, then patches, then creations.

    Each step reads the calendar as the step before left it, so patches see it without the deleted
    rows, and creations see it with the patches applied (freed ids are reused, moved events block
    their new slots). Every step commits its statuses under ``out`` (``deletes``, ``patches``,
    ``creations``); the new calendar is written once, after the last one. All steps are stamped with one as-of time, by default the latest ``received_at``
    of the batch. Returns ``seq``, ``op``, ``event_id`` and ``status`` for every request; a
    creation that fails validation has that failure as its status.
    """
    out = out or output_dir(spark, "calendar_batch_changes", root, str(as_of), tables=TABLES)
    requests = read_table(spark, root, "event_requests")
    batch = requests.where(F.col("op").isin("DELETE", "PATCH", "POST"))
    stamp = _as_of(batch, as_of)
    events = read_table(spark, root, "calendar_events")
    deleted, patched, created = apply_batch(spark, events, slots(events), requests, stamp, out)
    invalid = validated_creations(requests).where(F.col("status") != "valid")
    return (
        deleted.select("seq", F.lit("DELETE").alias("op"), "event_id", "status")
        .unionByName(patched.select("seq", F.lit("PATCH").alias("op"), "event_id", "status"))
        .unionByName(created.select("seq", F.lit("POST").alias("op"), "event_id", "status"))
        .unionByName(invalid.select("seq", F.lit("POST").alias("op"), F.lit(None).cast("long").alias("event_id"), "status"))
    )
