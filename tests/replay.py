"""Brute-force, one-request-at-a-time replays of calendar batches, for checking the Spark jobs."""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq

FIELDS = ["name", "date", "from", "to", "location", "description"]


def parse_date(text):
    if not isinstance(text, str) or not re.fullmatch(r"[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}", text):
        return None
    d, m, y = (int(x) for x in text.split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def parse_time(text):
    if not isinstance(text, str) or not re.fullmatch(r"[0-9]{1,2}:[0-9]{1,2}", text):
        return None
    h, m = (int(x) for x in text.split(":"))
    return h * 60 + m if 0 <= h <= 23 and 0 <= m <= 59 else None


def field_text(value):
    """The text a JSON property reads as: strings as they are, anything else as JSON."""
    if value is None:
        return None
    if isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"))


def load(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def body_object(body):
    if body is None:
        return None
    try:
        obj = json.loads(body)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def stored_slots(events):
    out = {}
    for e in events:
        d, f, t = parse_date(e["date"]), parse_time(e["from"]), parse_time(e["to"])
        if d is not None and f is not None and t is not None and f < t:
            out[e["event_id"]] = (e["calendar_id"], d, f, t)
    return out


def distinct_requests(requests, op):
    seen = {}
    for r in requests:
        if r["op"] == op and r["seq"] not in seen:
            seen[r["seq"]] = r
    return [seen[s] for s in sorted(seen)]


def replay_admits(root, events=None, requests=None):
    """{seq: (status, event_id)} for valid creation requests, replayed in seq order."""
    events = load(root, "calendar_events") if events is None else events
    requests = load(root, "event_requests") if requests is None else requests
    booked = list(stored_slots(events).values())
    used = {e["event_id"] for e in events}
    out = {}
    for r in distinct_requests(requests, "POST"):
        obj = body_object(r["body"])
        if obj is None:
            continue
        d, f, t = parse_date(field_text(obj.get("date"))), parse_time(field_text(obj.get("from"))), parse_time(field_text(obj.get("to")))
        if d is None or f is None or t is None or f >= t or set(obj) - set(FIELDS):
            continue
        if any(c == r["calendar_id"] and bd == d and bf < t and bt > f for c, bd, bf, bt in booked):
            out[r["seq"]] = ("overlap", None)
            continue
        new_id = 0
        while new_id in used:
            new_id += 1
        used.add(new_id)
        booked.append((r["calendar_id"], d, f, t))
        out[r["seq"]] = ("admitted", new_id)
    return out


def replay_patches(root, events=None, requests=None):
    """{seq: (status, new_date, new_from, new_to)} for patch requests, replayed in seq order.

    Each merged row is tested against the other stored events at their stored slots and the
    new slots of patches updated earlier in the batch.
    """
    events = {e["event_id"]: e for e in (load(root, "calendar_events") if events is None else events)}
    requests = load(root, "event_requests") if requests is None else requests
    stored = stored_slots(events.values())
    moved = []
    tried = set()
    out = {}
    for r in distinct_requests(requests, "PATCH"):
        eid = r["event_id"]
        if eid is not None and eid in tried:
            out[r["seq"]] = ("duplicate", None, None, None)
            continue
        if eid is not None:
            tried.add(eid)
        if eid not in events:
            out[r["seq"]] = ("not_found", None, None, None)
            continue
        obj = body_object(r["body"])
        if obj is None:
            out[r["seq"]] = ("bad_body", None, None, None)
            continue
        if "id" in obj and field_text(obj["id"]) != str(eid):
            out[r["seq"]] = ("id_change", None, None, None)
            continue
        old = events[eid]
        merged = {k: (old[k] if field_text(obj.get(k)) in (None, "-") else field_text(obj.get(k))) for k in ("date", "from", "to")}
        d, f, t = parse_date(merged["date"]), parse_time(merged["from"]), parse_time(merged["to"])
        if d is None:
            out[r["seq"]] = ("bad_date", None, None, None)
            continue
        if f is None or t is None:
            out[r["seq"]] = ("bad_time", None, None, None)
            continue
        if f >= t:
            out[r["seq"]] = ("bad_range", None, None, None)
            continue
        cal = old["calendar_id"]
        clash = any(o != eid and c == cal and bd == d and bf < t and bt > f for o, (c, bd, bf, bt) in stored.items())
        clash = clash or any(c == cal and bd == d and bf < t and bt > f for c, bd, bf, bt in moved)
        if clash:
            out[r["seq"]] = ("overlap", None, None, None)
            continue
        if set(obj) - set(FIELDS) - {"id"}:
            out[r["seq"]] = ("bad_key", None, None, None)
            continue
        moved.append((cal, d, f, t))
        out[r["seq"]] = ("updated", d, f, t)
    return out


def replay_deletes(root, events=None, requests=None):
    """{seq: status} for delete requests, replayed in seq order."""
    events = {e["event_id"] for e in (load(root, "calendar_events") if events is None else events)}
    requests = load(root, "event_requests") if requests is None else requests
    out = {}
    for r in distinct_requests(requests, "DELETE"):
        eid = r["event_id"]
        if eid is not None and eid in events:
            events.discard(eid)
            out[r["seq"]] = "deleted"
        else:
            out[r["seq"]] = "not_found"
    return out


def replay_batch(root):
    """{(op, seq): (status, event_id)} for a batch applied as deletes, then patches, then creations.

    Each step runs on the calendar the step before left: deleted rows are gone before the
    patches, and patched rows carry their new date and times into the creations.
    """
    events = load(root, "calendar_events")
    requests = load(root, "event_requests")
    deletes = replay_deletes(root, events, requests)
    gone = {r["event_id"] for r in distinct_requests(requests, "DELETE") if deletes[r["seq"]] == "deleted"}
    events = [e for e in events if e["event_id"] not in gone]
    patches = replay_patches(root, events, requests)
    moved = {}
    for r in distinct_requests(requests, "PATCH"):
        status, d, f, t = patches[r["seq"]]
        if status == "updated":
            moved[r["event_id"]] = (d.strftime("%d-%m-%Y"), f"{f // 60:02d}:{f % 60:02d}", f"{t // 60:02d}:{t % 60:02d}")
    events = [dict(e, date=moved[e["event_id"]][0], **{"from": moved[e["event_id"]][1], "to": moved[e["event_id"]][2]}) if e["event_id"] in moved else e for e in events]
    admits = replay_admits(root, events, requests)
    named = {(r["op"], r["seq"]): r["event_id"] for op in ("DELETE", "PATCH") for r in distinct_requests(requests, op)}
    out = {("DELETE", seq): (status, named[("DELETE", seq)]) for seq, status in deletes.items()}
    out.update({("PATCH", seq): (v[0], named[("PATCH", seq)]) for seq, v in patches.items()})
    out.update({("POST", seq): v for seq, v in admits.items()})
    return out
