"""Helpers shared by the corpus operators: word patterns, staged tables, bounded Arrow slices."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import shared_dir

# Words are runs of characters other than blank, tab, line breaks, vertical tab and form feed.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Python tasks work through a batch of texts in slices of about this many bytes.
SLICE_BYTES = 4_000_000


def text_or_empty(column: str = "text") -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def word_count(column: str = "text") -> Column:
    """Number of words in a text; null counts as 0."""
    return F.regexp_count(text_or_empty(column), F.lit(WORD_PATTERN)).cast("long")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into a new folder below the shared folder and read it back.

    This cuts the lineage: a lost executor costs a read of the files, not a recomputation.
    """
    path = f"{shared_dir(df.sparkSession)}/tessera/{name}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` into runs of rows whose ``column`` holds about ``most`` bytes (one row at least)."""
    if not batch.num_rows:
        return
    lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    piece = np.cumsum(lengths.astype(np.int64)) // most
    cuts = np.flatnonzero(np.diff(piece)) + 1
    for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
        yield batch.slice(start, end - start)
    # Workers go on to other tasks; what this batch took should not stay with them.
    pa.default_memory_pool().release_unused()
