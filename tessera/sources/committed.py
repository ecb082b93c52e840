"""Committed writes: outputs that a stopped and restarted job neither loses nor doubles.

A committed dataset is a folder holding

* ``attempt-<time>-<uuid>/`` -- the data written by one run, and
* ``_commits/<attempt>/``    -- a one-row JSON marker written only after that data is complete.

Readers follow the earliest marker. A run that finds a marker returns the committed data
instead of writing again, so a rerun of a deterministic job yields the same output. Data of a
run that stopped before its marker is never read; it is left in place for the operator to
inspect, since a job only ever removes what it made itself.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


_MARKER = re.compile(r"/_commits/([^/]+)/[^/]+$")


def marker_files(spark: SparkSession, pattern: str) -> list[str]:
    """The commit-marker files matching ``pattern`` (a glob ending in ``_commits/*``).

    The files are listed on the driver through the reader's file index; no Spark job runs.
    """
    try:
        return spark.read.schema("attempt string").json(pattern).inputFiles()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return []
        raise


def _committed_attempt(spark: SparkSession, path: str) -> str | None:
    attempts = sorted({m.group(1) for f in marker_files(spark, f"{path}/_commits/*") if (m := _MARKER.search(f))})
    return attempts[0] if attempts else None


def read_committed(
    spark: SparkSession, path: str, fmt: str = "parquet", schema: StructType | None = None, **options: str
) -> DataFrame | None:
    """The committed data under ``path``, or ``None`` when nothing is committed yet."""
    attempt = _committed_attempt(spark, path)
    if attempt is None:
        return None
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(f"{path}/{attempt}")


def write_committed(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    **options: str,
) -> str:
    """Write ``df`` as the committed dataset under ``path`` and return the data folder.

    When ``path`` already holds a commit, nothing is written and the committed folder is
    returned: the job already ran to completion with the same inputs.
    """
    spark = df.sparkSession
    done = _committed_attempt(spark, path)
    if done is not None:
        return f"{path}/{done}"
    attempt = f"attempt-{time.time_ns():020d}-{uuid.uuid4().hex}"
    writer = df.write.format(fmt).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(f"{path}/{attempt}")
    spark.createDataFrame([(attempt,)], "attempt string").coalesce(1).write.json(f"{path}/_commits/{attempt}")
    return f"{path}/{_committed_attempt(spark, path)}"


def write_ordered_delimited(df: DataFrame, path: str, order: list[str], columns: list[str], sep: str = ",") -> str:
    """Write ``columns`` of ``df`` as delimited text with a header, rows in ``order``.

    Rows are range-partitioned on the order keys and sorted within each part, so the part
    files, read in name order, hold the rows in order; each part carries the header. No single
    task sees all rows.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order).select(*columns)
    return write_committed(ordered, path, fmt="csv", header="true", sep=sep)


def write_documents(df: DataFrame, path: str) -> str:
    """Write each row as one JSON document (one line per document), nulls included, under ``path``."""
    return write_committed(df, path, fmt="json", ignoreNullFields="false")
