"""Stream jobs give the batch answer however the input arrives and however often they restart."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from compare import duck, rows_of_duck, rows_of_spark
from conftest import data_root
from tessera.plans.sql import reference_sql
from tessera.sources import read_table
from tessera.streaming.forecast_feed import forecast_feed_latest
from tessera.streaming.request_log import request_log_stream


def split_table(spark, root, name, parts):
    """A copy of ``name`` as a folder of ``parts`` files, each a slice of the rows by a hash."""
    folder = tempfile.mkdtemp(prefix="feed-")
    table = os.path.join(folder, f"{name}.parquet")
    rows = read_table(spark, root, name)
    slices = [rows.where(F.abs(F.hash(*rows.columns)) % parts == i) for i in range(parts)]
    return folder, table, slices


def test_request_log_survives_restarts(spark):
    root = data_root("odd")
    folder, table, slices = split_table(spark, root, "event_requests", 3)
    out = tempfile.mkdtemp(prefix="log-")
    for i, part in enumerate(slices):
        part.coalesce(1).write.mode("append").parquet(table)
        result = request_log_stream(spark, folder, out=out, files_per_batch=1)
        if i == 1:
            result = request_log_stream(spark, folder, out=out, files_per_batch=1)
    want = rows_of_duck(duck(root), reference_sql("request_log_stream"))
    assert rows_of_spark(result) == want


def test_forecast_feed_survives_restarts(spark):
    root = data_root("odd")
    folder, table, slices = split_table(spark, root, "forecast_payloads", 3)
    out = tempfile.mkdtemp(prefix="feed-out-")
    for part in slices:
        part.coalesce(1).write.mode("append").parquet(table)
        result = forecast_feed_latest(spark, folder, out=out, files_per_batch=1)
    again = forecast_feed_latest(spark, folder, out=out)
    want = rows_of_duck(duck(root), reference_sql("forecast_feed_latest"))
    assert rows_of_spark(result) == want
    assert rows_of_spark(again) == want
