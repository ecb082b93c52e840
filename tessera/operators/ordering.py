"""Sorts, global positions, pages, top-k and neighbour links."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tessera.session import staged

_MARK_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def parse_sort_spec(spec: str, keys: Mapping[str, Column]) -> list[Column]:
    """Turn ``+a,-b`` into sort columns over the typed ``keys``; nulls sort last.

    Every item needs a ``+`` (ascending) or ``-`` (descending) sign and a name from ``keys``;
    anything else is an error.
    """
    out = []
    for item in spec.split(","):
        if len(item) < 2 or item[0] not in "+-":
            raise ValueError(f"sort item {item!r} needs a leading + or -")
        name = item[1:]
        if name not in keys:
            raise ValueError(f"unknown sort column {name!r}")
        out.append(keys[name].asc_nulls_last() if item[0] == "+" else keys[name].desc_nulls_last())
    return out


def _before_range(placed: DataFrame) -> Column:
    """The number of rows in all ranges before a row's own.

    Only one number per range reaches the driver, and their running totals go back as one literal.
    """
    sizes = {r["_part"]: r["count"] for r in placed.groupBy("_part").count().collect()}
    totals = accumulate((sizes.get(part, 0) for part in range(max(sizes, default=0))), initial=0)
    return F.get(F.split(F.lit(",".join(map(str, totals))), ",").cast("array<bigint>"), F.col("_part").cast("int"))


def _ranged(df: DataFrame, order: list[Column]) -> DataFrame:
    """``df`` cut into sorted ranges of ``order``; each row has its range and its place in it."""
    mark = F.monotonically_increasing_id()
    marked = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_mark", mark)
    return marked.withColumn("_part", F.shiftright("_mark", _MARK_BITS))


def number_rows(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add the 1-based place of each row in ``order`` over the whole table.

    ``order`` must be a total order (end it with a unique key). Rows are range-partitioned
    and sorted on the keys, each row is marked with its partition and place in it, and the
    result is written so that the marks stay fixed. Per-partition row counts then give each
    partition's offset. No step moves all rows to one task.
    """
    placed = staged(_ranged(df, order), "numbered")
    local = F.col("_mark").bitwiseAND(F.lit((1 << _MARK_BITS) - 1))
    return placed.withColumn(name, _before_range(placed) + local + 1).drop("_part", "_mark")


def shuffle_rows(df: DataFrame, key: str, seed: int = 0, name: str = "shuffle_position") -> DataFrame:
    """A reproducible permutation of ``df``: rows ordered by ``md5(seed || key)``, then ``key``.

    The order depends only on the seed and each row's key, not on partitioning or arrival
    order, so a rerun (or any SQL engine with ``md5``) yields the same permutation. ``key``
    should be unique; ``name`` holds each row's 1-based place, numbered without one task.
    """
    digest = F.md5(F.concat(F.lit(str(seed)), F.col(key).cast("string")))
    return number_rows(df.withColumn("_digest", digest), [F.col("_digest").asc(), F.col(key).asc()], name).drop("_digest")


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows of ``order`` with their 1-based place.

    Spark plans the limit as a per-partition top-k merged once, so only ``k`` rows per
    partition travel.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def page(df: DataFrame, order: list[Column], page_no: int, size: int, name: str = "position") -> tuple[DataFrame, int]:
    """One 1-based page of ``df`` in ``order`` and the number of rows in ``df``.

    ``size`` must be positive and ``page_no`` between 1 and ``ceil(rows / size)``; otherwise a
    ``ValueError`` is raised. ``order`` must be a total order. Pages are cut from the positions
    of :func:`number_rows`, so a deep page costs what the first one does.
    """
    if size < 1:
        raise ValueError("page size must be at least 1")
    placed = number_rows(df, order, name)
    total = placed.count()
    last = -(-total // size)
    if page_no < 1 or page_no > last:
        raise ValueError(f"page {page_no} is out of range 1..{last}")
    return placed.where(F.col(name).between((page_no - 1) * size + 1, page_no * size)), total


def neighbour_links(
    df: DataFrame, keys: list[str], day: str, minute: str, ident: str, carry: list[str] | None = None
) -> DataFrame:
    """Previous and next ``ident`` of each row in (``day``, ``minute``, ``ident``) order per ``keys``.

    Links run across day boundaries. The table is cut into sorted ranges of the whole order, so a busy
    key or day is spread over many tasks, and rows are linked as they stream by in their range. Then
    only the first and last row of each range are handed to the ranges beside it; no other row moves
    again. ``carry`` columns ride along with each row, so callers need no join back to the input.
    """
    kept = list(dict.fromkeys([ident, *keys, day, *(carry or [])]))
    order = [F.col(c).asc() for c in [*keys, day, minute, ident]]
    before, after = f"previous_{ident}", f"next_{ident}"
    ranged = _ranged(df.select(*dict.fromkeys([*kept, minute])), order).select("_part", *kept)
    nothing = F.lit(None).cast(df.schema[ident].dataType)
    unlinked = ranged.withColumns({before: nothing, after: nothing})
    flags = {"_first": F.lit(False), "_last": F.lit(False)}
    link = partial(_link_range, keys=keys, ident=ident, before=before, after=after)
    linked = staged(unlinked.mapInArrow(link, unlinked.withColumns(flags).schema), "linked")

    # Two rows of each range reach the driver; what they lack comes back with one row for each range.
    ends = linked.where("_first or _last").select("_part", "_first", "_last", F.col(ident).alias("_id"), F.struct(F.lit(0), *keys).alias("_key")).collect()
    firsts, lasts = (sorted((r for r in ends if r[flag]), key=lambda r: r["_part"]) for flag in ("_first", "_last"))
    met = [(low, high) for low, high in zip(lasts, firsts[1:]) if low["_key"] == high["_key"]]
    schema = StructType([StructField("_part", LongType()), StructField("_met", df.schema[ident].dataType)])
    spark = df.sparkSession
    above = spark.createDataFrame([(high["_part"], low["_id"]) for low, high in met], schema).withColumnsRenamed({"_met": "_above"})
    below = spark.createDataFrame([(low["_part"], high["_id"]) for low, high in met], schema).withColumnsRenamed({"_met": "_below"})
    joined = linked.join(F.broadcast(above), "_part", "left").join(F.broadcast(below), "_part", "left")
    return joined.select(
        *kept,
        F.when(F.col("_first"), F.col("_above")).otherwise(F.col(before)).alias(before),
        F.when(F.col("_last"), F.col("_below")).otherwise(F.col(after)).alias(after),
    )


def _link_range(batches: Iterator[pa.RecordBatch], keys: list[str], ident: str, before: str, after: str) -> Iterator[pa.RecordBatch]:
    """Link the rows of one sorted range; mark its first and its last row."""

    def flagged(rows: pa.RecordBatch, first: bool, last: bool) -> pa.RecordBatch:
        places = np.arange(rows.num_rows)
        rows = rows.append_column("_first", pa.array((places == 0) & first))
        return rows.append_column("_last", pa.array((places == rows.num_rows - 1) & last))

    held, first = None, True  # the last row so far waits for the one after it
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = batch if held is None else pa.concat_batches([held, batch])
        same = pa.array(np.ones(rows.num_rows - 1, dtype=bool))
        for key in keys:
            a, b = rows.column(key)[:-1], rows.column(key)[1:]
            same = pc.and_(same, pc.if_else(pc.is_null(a), pc.is_null(b), pc.fill_null(pc.equal(a, b), False)))
        ids = rows.column(ident)
        none = pa.nulls(1, ids.type)
        previous = pa.concat_arrays([rows.column(before)[:1], pc.if_else(same, ids[:-1], none[0])])
        following = pa.concat_arrays([pc.if_else(same, ids[1:], none[0]), none])
        rows = rows.set_column(rows.schema.get_field_index(before), before, previous)
        rows = rows.set_column(rows.schema.get_field_index(after), after, following)
        if rows.num_rows > 1:
            yield flagged(rows[:-1], first, False)
            first = False
        held = rows[-1:]
    if held is not None:
        yield flagged(held, first, True)
