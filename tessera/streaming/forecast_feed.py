"""Keep the latest forecast document per place, product and issue from the feed stream.

The stream appends every delivery to a table through Spark's file sink, whose log makes each batch
count once however often a run is stopped. The latest row of each key is chosen on reading. The rule
does not depend on the order of rows, so late rows and repeated deliveries change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import job_dir
from tessera.sources.tables import stream_table

KEY = ["location_name", "product", "init"]
COLUMNS = KEY + ["payload_id", "fetched_at", "payload"]


def latest_per_key(rows: DataFrame) -> DataFrame:
    """One row per key: the latest fetch, ties by the largest payload id."""
    best = F.max_by(F.struct(*COLUMNS), F.struct("fetched_at", "payload_id"))
    return rows.groupBy(*KEY).agg(best.alias("_row")).select("_row.*")


def forecast_feed_latest(
    spark: SparkSession, root: str, out: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``forecast_payloads`` into a table of deliveries and return the latest row per key.

    Processes everything available, then stops; run it again to pick up files that arrived since.
    ``out`` holds the table (``table/``) and the query checkpoint (``checkpoint/``).
    """
    out = out or job_dir(spark, "forecast_feed_latest", root)
    feed = stream_table(spark, root, "forecast_payloads", files_per_batch).select(*COLUMNS)
    query = (
        feed.writeStream.format("parquet")
        .option("path", f"{out}/table")
        .option("checkpointLocation", f"{out}/checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return latest_per_key(spark.read.schema(feed.schema).parquet(f"{out}/table"))
