"""Texts that look right but are not, changed input tables, and rows that are sent twice."""

from __future__ import annotations

import os
import tempfile

from conftest import data_root
from pyspark.sql import functions as F

from tessera.functions import is_json, parse_dmy, parse_minutes
from tessera.plans import catalogue, changes, traffic


def test_only_whole_json_texts_are_json(spark):
    good = ['{"a": 1}', ' {"a": 12.5}\n', "[1, 2]", '"x"', "{}"]
    bad = ['{"a": 1} more', '{"a": 1}}', "{'a': 1}", '{"a": 1', "", None, "1, 2", '{"a": 1}, {"a": 2}']
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string").select(is_json(F.col("t")).alias("ok")).collect()
    assert [r["ok"] for r in rows] == [True] * len(good) + [False] * len(bad)


def test_line_breaks_are_not_trimmed_from_dates_and_times(spark):
    rows = spark.createDataFrame([("1-2-2024", "9:05"), ("1-2-2024\n", "9:05\n"), ("1-1-0000", "24:00")], "d string, t string")
    found = rows.select(parse_dmy(F.col("d")).alias("d"), parse_minutes(F.col("t")).alias("t")).collect()
    assert [(str(r["d"]), r["t"]) for r in found] == [("2024-02-01", 545), ("None", None), ("None", None)]


def test_written_tables_follow_their_input(spark):
    root = tempfile.mkdtemp(prefix="grown-")
    table = spark.read.parquet(os.path.join(data_root("sf0.001"), "catalogue.parquet"))
    table.limit(10).write.parquet(f"{root}/catalogue.parquet")
    first = catalogue.catalogue_clean(spark, root)
    again = catalogue.catalogue_clean(spark, root)
    assert first.count() == 10 and first.inputFiles() == again.inputFiles()
    table.limit(5).write.mode("append").parquet(f"{root}/catalogue.parquet")
    assert catalogue.catalogue_clean(spark, root).count() == 15


def test_finished_changes_decide_nothing_again(spark, monkeypatch):
    root = data_root("sf0.001")
    first = {tuple(r) for r in changes.calendar_admit_inserts(spark, root).collect()}
    monkeypatch.setattr(changes, "admitted_creations", None)
    assert {tuple(r) for r in changes.calendar_admit_inserts(spark, root).collect()} == first


def test_a_seat_row_sent_twice_changes_no_mean(spark):
    root, copy = data_root("sf0.001"), tempfile.mkdtemp(prefix="twice-")
    spark.read.parquet(f"{root}/city_pairs.parquet").write.parquet(f"{copy}/city_pairs.parquet")
    seats = spark.read.parquet(f"{root}/seat_rows.parquet")
    seats.unionAll(seats.where("stops = 0")).write.parquet(f"{copy}/seat_rows.parquet")
    one, two = ({tuple(r) for r in traffic.route_month_mean_seats(spark, d).collect()} for d in (root, copy))
    assert one == two and one
