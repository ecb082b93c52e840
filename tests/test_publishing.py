"""Published documents, linked pages, imported exports and the calendar's versions."""

from __future__ import annotations

import json
import tempfile
from collections import Counter

import pytest

from conftest import data_root
from replay import replay_batch
from tessera.plans import catalogue, changes, publishing, sites, weather
from tessera.sources import read_committed, read_table


def test_documents_carry_details_and_links(spark):
    root = data_root("odd")
    docs = {r.id: r for r in publishing.event_documents(spark, root, out=tempfile.mkdtemp(prefix="docs-")).collect()}
    details = weather.event_details(spark, root).collect()
    stored = {r.event_id: r for r in read_table(spark, root, "calendar_events").collect()}
    assert len(docs) == len(details) == len(stored)
    for want in details:
        got = docs[want.event_id]
        assert [got[c] for c in ("name", "date", "from", "to", "location", "description")] == [
            stored[want.event_id][c] for c in ("name", "date", "from", "to", "location", "description")
        ]
        assert got._metadata.asDict() == {c: want[c] for c in ("weather", "humidity", "temperature", "weekend", "holiday")}
        for link, other in (("previous", want.previous_event_id), ("next", want.next_event_id)):
            assert got._links[link].href == (None if other is None else f"/events/{other}")
        if want.next_event_id is not None:
            assert docs[want.next_event_id]._links.previous.href == f"/events/{want.event_id}"


def test_written_documents_keep_nulls(spark):
    out = tempfile.mkdtemp(prefix="docs-")
    publishing.event_documents(spark, data_root("sf0.001"), out=out)
    lines = [json.loads(r.value) for r in spark.read.text(f"{out}/attempt-*").collect()]
    assert all(set(d) >= {"id", "description", "_metadata", "_links"} and set(d["_links"]) == {"self", "previous", "next"} for d in lines)


def test_single_pages_and_refusals(spark):
    root = data_root("sf0.001")
    out = tempfile.mkdtemp(prefix="pages-")
    total = read_table(spark, root, "calendar_events").count()
    last = -(-total // 40)
    rows = publishing.calendar_listing(spark, root, "+name", 40, "id,location", last, out).collect()
    assert len(rows) == 1 and len(rows[0].events) == total - 40 * (last - 1) and rows[0]._links.next.href is None
    with pytest.raises(ValueError, match="out of range"):
        publishing.calendar_listing(spark, root, "+name", 40, "id,location", last + 1, out)
    for order, size, fields in (("name", 10, "id"), ("+name", 0, "id"), ("+colour", 10, "id"), ("+name", 10, "id,colour")):
        with pytest.raises(ValueError):
            publishing.calendar_listing(spark, root, order, size, fields)


def test_import_keeps_fields_and_sets_malformed_records_aside(spark, tmp_path):
    # Made-up export records: quotes, blanks, backslashes, line breaks, missing values and two bad ones.
    headings = ",".join(c.replace("_", " ").capitalize() for c in catalogue.CATALOGUE_COLUMNS)
    rest = "," * 9
    text = "\n".join(
        [
            headings,
            f'000206,," London\r\nYork ",1879,"S. ""T"" \\ Co",A, b{rest[1:]}',
            f"207,NA,na,NULL,n/a,N/A ,nan{rest[1:]}",
            f"x12,,,,,T,{rest[1:]}",
            "208,too,short",
            f",,,,,T,{rest[1:]}",
            "",
        ]
    )
    folder = tmp_path / "exports"
    folder.mkdir()
    (folder / "part.csv").write_bytes(text.encode())
    out = str(tmp_path / "table")
    rows = {r.identifier: r for r in catalogue.import_catalogue(spark, str(folder), out).collect()}
    assert set(rows) == {206, 207}
    assert rows[206][1:7] == (None, " London\r\nYork ", "1879", 'S. "T" \\ Co', "A", " b")
    assert rows[207][1:7] == (None, "na", None, None, "N/A ", None)
    aside = [r.malformed for r in read_committed(spark, out).where("part = 'quarantine'").collect()]
    assert len(aside) == 3 and any("x12" in a for a in aside) and "208,too,short" in aside


@pytest.mark.parametrize("sf", ["sf0.001"])
def test_versions_follow_the_request_log(spark, sf):
    root = data_root(sf)
    out = tempfile.mkdtemp(prefix="history-")
    rows = sorted(changes.calendar_snapshot_history(spark, root, out).collect())
    assert [r.version for r in rows] == list(range(len(rows))) and rows[0][1:5] == (None, 0, 0, 0)
    for before, after in zip(rows, rows[1:]):
        assert after["rows"] == before["rows"] - after.deleted + after.inserted
        assert before.batch_start is None or before.batch_start < after.batch_start
        assert after.batch_start.weekday() == 0
    # The last version again, from the one before it and that week's requests alone.
    last = rows[-1]
    week = tempfile.mkdtemp(prefix="week-")
    read_committed(spark, f"{out}/version-{last.version - 1}/creations/snapshot").coalesce(1).write.parquet(f"{week}/calendar_events.parquet")
    requests = read_table(spark, root, "event_requests").where(f"date_trunc('week', received_at) = '{last.batch_start}'")
    requests.coalesce(1).write.parquet(f"{week}/event_requests.parquet")
    found = Counter(status for status, _ in replay_batch(week).values())
    assert (last.deleted, last.updated, last.inserted) == tuple(found[s] for s in ("deleted", "updated", "admitted"))
    assert sorted(changes.calendar_snapshot_history(spark, root, out).collect()) == rows


def test_tuning_matches_a_plain_search(spark):
    root = data_root("sf0.001")
    got = {r.neighbours: r for r in sites.atm_rating_tuning(spark, root).collect()}
    train = read_table(spark, root, "atm_sites").where("split = 'train'").orderBy("site_id").collect()
    right = Counter()
    for fold in range(5):
        split = [("test" if n % 5 == fold else "train", r) for n, r in enumerate(train, 1)]
        codes = {}
        for name in (c for c in train[0].asDict() if c not in sites.NOT_FEATURES):
            values = [r[name] for _, r in split]
            if name in sites.TEXT_FEATURES:
                known = sorted({r[name] for s, r in split if s == "train" and r[name] is not None})
                values = [0 if v is None else known.index(v) if v in known else len(known) for v in values]
            codes[name] = values
        learnt = [i for i, (s, _) in enumerate(split) if s == "train"]
        ratings = [r.rating for _, r in split]
        scores = []
        for place, (name, values) in enumerate(codes.items()):
            if max(Counter(values[i] for i in learnt).values()) > 0.9 * len(learnt):
                continue
            total, score = sum(values[i] for i in learnt), 0.0
            for rating in {ratings[i] for i in learnt}:
                own = [i for i in learnt if ratings[i] == rating]
                expected = len(own) / len(learnt) * total
                score += (sum(values[i] for i in own) - expected) ** 2 / expected if expected else 0.0
            scores.append((score if total else -1.0, place, name))
        chosen = [name for _, _, name in sorted(scores, reverse=True)[:8]]
        for i in sorted(set(range(len(split))) - set(learnt)):
            near = sorted((sum(abs(codes[f][i] - codes[f][j]) for f in chosen), train[j].site_id, ratings[j]) for j in learnt)
            for k in (5, 10, 20, 40):
                votes = Counter(r for _, _, r in near[:k])
                right[k] += min(votes, key=lambda r: (-votes[r], r)) == ratings[i]
    assert {k: r.accuracy for k, r in got.items()} == pytest.approx({k: right[k] / len(train) for k in got})
    best = min(got, key=lambda k: (-right[k], k))
    assert [k for k, r in got.items() if r.best] == [best] and all(r.sites == len(train) for r in got.values())
