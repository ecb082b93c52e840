"""Ingest the calendar change-request log as a stream, keeping each request once.

The log is read with Spark's file stream source, so new files landing in the table folder are
picked up by later runs. Redelivered copies collapse on ``seq`` through streaming
deduplication; no watermark is set, because a request must be kept however late it arrives.
The deduplicated log is written by the file sink, whose commit log together with the query
checkpoint gives exactly-once output: a run stopped at any point and started again with the
same folders neither loses nor repeats a request.

Deduplication state holds one key per distinct ``seq``. For long logs configure the RocksDB
state store (``spark.sql.streaming.stateStore.providerClass``) so that state lives on the
executors' disks rather than their heaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import job_dir
from tessera.sources.tables import stream_table

COLUMNS = ["seq", "received_at", "calendar_id", "op", "event_id", "body"]


def request_log_stream(
    spark: SparkSession, root: str, out: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``event_requests`` into a deduplicated request table and return that table.

    Processes everything available, then stops; run it again to pick up files that arrived
    since. ``out`` holds the table (``table/``) and the query checkpoint (``checkpoint/``).
    """
    out = out or job_dir(spark, "request_log_stream", root)
    log = stream_table(spark, root, "event_requests", files_per_batch).select(*COLUMNS).dropDuplicates(["seq"])
    query = (
        log.writeStream.format("parquet")
        .option("path", f"{out}/table")
        .option("checkpointLocation", f"{out}/checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(log.schema).parquet(f"{out}/table")
