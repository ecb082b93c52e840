"""Joins: first-match lookups and interval-overlap joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width in minutes of the time bins that give interval joins an equality key.
OVERLAP_BIN_MINUTES = 60

DAY_MINUTES = 1440


def first_match(dim: DataFrame, on: str, order: list[Column], keep: list[str]) -> DataFrame:
    """One row per ``on`` key: the ``keep`` columns of the row that is smallest by ``order``.

    Joining to the result never multiplies rows, however often a key repeats in ``dim``.
    """
    best = F.min_by(F.struct(*[F.col(c) for c in keep]), F.struct(*order))
    return dim.where(F.col(on).isNotNull()).groupBy(on).agg(best.alias("_best")).select(on, "_best.*")


def _bins(start: Column, end: Column) -> Column:
    """The time bins a half-open minute interval ``[start, end)`` touches."""
    return F.sequence(F.floor(start / OVERLAP_BIN_MINUTES), F.floor((end - 1) / OVERLAP_BIN_MINUTES))


def overlap_pairs(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    left_span: tuple[str, str],
    right_span: tuple[str, str],
) -> DataFrame:
    """Every (left, right) pair with equal ``keys`` whose half-open intervals overlap.

    Intervals overlap when ``l.start < r.end and l.end > r.start``; touching ends do not. Both
    sides are cut into fixed time bins, so the join has an equality key finer than ``keys``
    and a busy key spreads over many tasks. A pair is kept only in the bin where its overlap
    begins, so it appears exactly once. Column names of the two sides must be disjoint apart
    from ``keys``; intervals must be non-empty.
    """
    ls, le = left_span
    rs, re_ = right_span
    lb = left.withColumn("_bin", F.explode(_bins(F.col(ls), F.col(le))))
    rb = right.withColumn("_bin", F.explode(_bins(F.col(rs), F.col(re_))))
    joined = lb.join(rb, keys + ["_bin"], "inner")
    overlap = (F.col(ls) < F.col(re_)) & (F.col(le) > F.col(rs))
    first_bin = F.floor(F.greatest(F.col(ls), F.col(rs)) / OVERLAP_BIN_MINUTES) == F.col("_bin")
    return joined.where(overlap & first_bin).drop("_bin")


def overlap_counts(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    left_span: tuple[str, str],
    right_span: tuple[str, str],
    name: str = "overlaps",
) -> DataFrame:
    """Every ``left`` row with the number of ``right`` rows of equal ``keys`` it overlaps.

    Intervals are half-open, non-empty and in minutes of a day. No pairs are formed: what
    overlaps ``[s, e)`` has started before ``e`` and not ended by ``s``, and those two numbers
    come from running totals, at most 1,440 steps per key.
    """
    ls, le = left_span
    rs, re_ = right_span
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    points = right.select(
        *keys,
        F.inline(
            F.array(
                F.struct(F.col(rs).alias("_at"), one.alias("_started"), none.alias("_ended")),
                F.struct(F.col(re_).alias("_at"), none.alias("_started"), one.alias("_ended")),
            )
        ),
    )
    minutes = points.groupBy(*keys, "_at").agg(F.sum("_started").alias("_started"), F.sum("_ended").alias("_ended"))
    so_far = Window.partitionBy(*keys).orderBy("_at")
    step = F.struct("_at", F.sum("_started").over(so_far).alias("started"), F.sum("_ended").over(so_far).alias("ended"))
    totals = minutes.select(*keys, step.alias("_step")).groupBy(*keys).agg(F.collect_list("_step").alias("_steps"))

    def total(name: str, until: Column) -> Column:
        """The running total at the last step up to ``until``, which is the largest one."""
        return F.coalesce(F.array_max(F.transform(F.filter("_steps", lambda s: s["_at"] <= until), lambda s: s[name])), none)

    overlaps = total("started", F.col(le) - 1) - total("ended", F.col(ls))
    return left.join(totals, keys, "left").select(*[F.col(c) for c in left.columns], overlaps.alias(name))
