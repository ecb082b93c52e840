"""Batch calendar changes against one-request-at-a-time replays, and their snapshots."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from replay import replay_admits, replay_batch, replay_deletes, replay_patches
from tessera.plans import changes
from tessera.plans.calendar import slots
from tessera.sources import read_committed, read_table


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_admits_match_replay(spark, sf):
    root = data_root(sf)
    out = tempfile.mkdtemp(prefix="admit-")
    got = {r.seq: (r.status, r.event_id) for r in changes.calendar_admit_inserts(spark, root, out=out).collect()}
    assert got == replay_admits(root)
    snapshot = read_committed(spark, f"{out}/snapshot")
    stored = read_table(spark, root, "calendar_events")
    admitted = [v[1] for v in got.values() if v[0] == "admitted"]
    assert snapshot.count() == stored.count() + len(admitted)
    assert snapshot.select("event_id").distinct().count() == snapshot.count()
    assert read_table(spark, root, "calendar_events").count() == stored.count()


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_patches_match_replay(spark, sf):
    root = data_root(sf)
    out = tempfile.mkdtemp(prefix="patch-")
    rows = changes.calendar_patch_events(spark, root, out=out).collect()
    got = {r.seq: (r.status, r.new_date, r.new_from_minute, r.new_to_minute) for r in rows}
    assert got == replay_patches(root)
    snapshot = read_committed(spark, f"{out}/snapshot")
    assert snapshot.count() == read_table(spark, root, "calendar_events").count()
    updated = {r.event_id: r for r in rows if r.status == "updated"}
    for row in snapshot.where(F.col("event_id").isin(list(updated)[:20])).collect():
        want = updated[row.event_id]
        assert row.date == want.new_date.strftime("%d-%m-%Y")
        assert row["from"] == f"{want.new_from_minute // 60:02d}:{want.new_from_minute % 60:02d}"


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_deletes_match_replay(spark, sf):
    root = data_root(sf)
    out = tempfile.mkdtemp(prefix="delete-")
    got = {r.seq: r.status for r in changes.calendar_delete_events(spark, root, out=out).collect()}
    assert got == replay_deletes(root)
    deleted = sum(1 for s in got.values() if s == "deleted")
    snapshot = read_committed(spark, f"{out}/snapshot")
    assert snapshot.count() == read_table(spark, root, "calendar_events").count() - deleted


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_mixed_batch_matches_chained_replay(spark, sf):
    root = data_root(sf)
    out = tempfile.mkdtemp(prefix="batch-")
    rows = changes.calendar_batch_changes(spark, root, out=out).collect()
    got = {(r.op, r.seq): (r.status, r.event_id) for r in rows}
    assert len(got) == len(rows)
    invalid = {key: found for key, found in got.items() if found[0].startswith("bad_") and key[0] == "POST"}
    assert {key: found for key, found in got.items() if key not in invalid} == replay_batch(root)
    assert all(event_id is None for _, event_id in invalid.values())
    requests = read_table(spark, root, "event_requests").select("op", "seq").distinct().collect()
    assert set(got) == {(r.op, r.seq) for r in requests}
    stored = read_table(spark, root, "calendar_events").count()
    final = read_committed(spark, f"{out}/creations/snapshot")
    count = {s: sum(1 for v in got.values() if v[0] == s) for s in ("deleted", "admitted")}
    assert final.count() == stored - count["deleted"] + count["admitted"]
    assert final.select("event_id").distinct().count() == final.count()


def test_rerun_returns_the_committed_snapshot(spark):
    root = data_root("sf0.001")
    out = tempfile.mkdtemp(prefix="rerun-")
    first = sorted(changes.calendar_delete_events(spark, root, out=out).collect())
    folder = read_committed(spark, f"{out}/snapshot").inputFiles()
    second = sorted(changes.calendar_delete_events(spark, root, out=out).collect())
    assert first == second
    assert read_committed(spark, f"{out}/snapshot").inputFiles() == folder


def test_history_keeps_booked_times_in_step_with_its_versions(spark):
    out = tempfile.mkdtemp(prefix="history-")
    versions = changes.calendar_snapshot_history(spark, data_root("sf0.001"), out).count()
    assert versions > 3
    for version in (1, versions - 2):
        want = sorted(slots(read_committed(spark, f"{out}/version-{version}/creations/snapshot")).collect())
        assert sorted(read_committed(spark, f"{out}/slots-{version}").collect()) == want
