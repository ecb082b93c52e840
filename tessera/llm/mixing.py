"""Mix sources to target weights that may change over the course of training.

The mix is a sequence of words. A schedule gives every source a weight in each of K equal steps
of that sequence. The integral of a source's share over the steps is its demand; documents are
laid end to end in a random but repeatable order until the demand is met, again from the start
where it exceeds what the source holds. The inverse of the integrated schedule turns each
document's place in its source into a position between 0 and 1 in the whole mix.

Only DataFrame expressions run here. A source may hold most rows: running totals are taken
within hash buckets of a source, and the bucket totals give each bucket its offset.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import staged, word_count
from tessera.operators.ordering import number_rows

# Buckets per source: what one task sorts is a source's rows over this number.
BUCKETS = 16_384


def repeating_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """A constant schedule: sources by code point, null last, take ``weights`` in turn."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    turn = F.array(*[F.lit(float(w)) for w in weights])
    return (
        docs.select("source")
        .distinct()
        .select("source", F.lit(0).alias("step"), F.element_at(turn, ((rank - 1) % len(weights)) + 1).alias("weight"))
    )


def source_targets(sizes: DataFrame, schedule: DataFrame, share: float, max_passes: float) -> DataFrame:
    """Words that the mix takes from each source, and how its demand builds up.

    ``sizes`` holds ``source, source_size``; ``schedule`` holds ``source, step, weight`` with
    steps numbered from 0. All sources together are asked for ``share`` times their words. No
    target exceeds ``max_passes`` times its source's size; what a capped source leaves goes to
    the others by weight, until none is above. Returns ``source, source_size, target, profile``,
    where ``profile[k]`` is the part of the source's demand that falls before step k.

    With T the total and m the caps, the common level x solves sum(min(m, x * weight)) = T. For
    sources ordered by m / weight, assuming that exactly the first j are capped never gives too
    high a level, so the highest of these levels is the solution.
    """
    steps = schedule.groupBy("source", "step").agg(F.sum("weight").alias("weight"))
    step_share = F.col("weight") / F.sum("weight").over(Window.partitionBy("step"))
    shares = steps.withColumn("part", F.when(F.col("weight") > 0, step_share).otherwise(0.0))
    profiles = shares.groupBy("source").agg(
        F.sum("part").alias("demand"),
        F.transform(F.array_sort(F.collect_list(F.struct("step", "part"))), lambda s: s["part"]).alias("parts"),
    )
    running = F.transform(
        F.sequence(F.lit(0), F.size("parts")),
        lambda k: F.aggregate(F.slice("parts", F.lit(1), k), F.lit(0.0), lambda a, b: a + b) / F.col("demand"),
    )
    # Weightless sources are not asked for anything.
    known = sizes.join(profiles, sizes["source"].eqNullSafe(profiles["source"]), "left").select(
        sizes["source"],
        "source_size",
        F.coalesce("demand", F.lit(0.0)).alias("demand"),
        F.when(F.col("demand") > 0, running).alias("profile"),
    )
    cap = F.when(F.col("demand") > 0, F.col("source_size") * F.lit(float(max_passes))).otherwise(0.0)
    order = Window.orderBy(F.when(F.col("demand") > 0, F.col("cap") / F.col("demand")), F.col("source"))
    whole = Window.partitionBy()
    before = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("demand").over(order.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(whole) * F.lit(float(share))
    level = F.when(F.col("demand") > 0, (total - before) / rest)
    return (
        known.withColumn("cap", cap)
        .withColumn("level", level)
        .withColumn("level", F.max("level").over(whole))
        .withColumn("target", F.when(F.col("demand") > 0, F.least("cap", F.col("level") * F.col("demand"))).otherwise(0.0))
        .select("source", "source_size", "target", "profile")
    )


def plan_mix(
    docs: DataFrame, schedule: DataFrame, share: float = 1.5, max_passes: float = 2.0, seed: int = 0
) -> DataFrame:
    """Add to each document what the mix takes of it and where.

    Adds ``size`` (words; null text: 0), ``source_size``, ``target`` (words asked of the source),
    ``taken`` (words the mix takes, repeats counted) and ``positions`` (one per use, between 0
    and 1). The document on which a source's demand ends counts only with the words still
    needed, so each source's taken words sum to its rounded target. Documents without words, or
    beyond the demand, take 0 and have no positions. Rows without a source form a source of
    their own. Repeated rows are separate documents. Other columns pass through, but columns
    that bear an added name are replaced. Reruns give the same plan.
    """
    inner = "_source", "_bucket"
    added = ["size", "source_size", "target", "taken", "positions"]
    kept = [c for c in docs.columns if c not in added]
    turn = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    rows = (
        docs.select(*kept, word_count().alias("size"))
        .withColumn("_source", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
        .withColumn("_turn", turn)
        .withColumn("_bucket", F.pmod("_turn", F.lit(BUCKETS)).cast("int"))
    )
    buckets = rows.groupBy(*inner).agg(F.sum("size").alias("_words"), F.first("source").alias("source"))
    earlier = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = buckets.select(*inner, F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_offset"))
    sizes = buckets.groupBy("_source").agg(F.first("source").alias("source"), F.sum("_words").alias("source_size"))
    targets = source_targets(sizes.select("source", "source_size"), schedule, share, max_passes).select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_source"), "source_size", "target", "profile"
    )
    running = Window.partitionBy(*inner).orderBy("_turn", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("_offset") + F.coalesce(F.sum("size").over(running), F.lit(0))
    uses = F.transform(
        F.sequence(F.lit(0), F.lit(math.ceil(max_passes) - 1)), lambda n: n.cast("long") * F.col("source_size") + F.col("_start")
    )
    uses = F.filter(uses, lambda at: (at < F.round("target").cast("long")) & (F.col("size") > 0))
    taken = F.aggregate(
        uses, F.lit(0).cast("long"), lambda sum_, at: sum_ + F.least(F.col("size"), F.round("target").cast("long") - at)
    )

    def position(at):
        """Invert the profile: the step in which this much demand is met, and how far into it."""
        part = at / F.col("target")
        step = F.least(F.size(F.filter("profile", lambda p: p <= part)), F.size("profile") - 1)
        low, high = F.element_at("profile", step), F.element_at("profile", step + 1)
        return (step - 1 + F.when(high > low, (part - low) / (high - low)).otherwise(0.0)) / (F.size("profile") - 1)

    return (
        rows.join(offsets, list(inner))
        .withColumn("_start", start)
        .join(targets, "_source")
        .select(*kept, "size", "source_size", "target", taken.alias("taken"), F.transform(uses, position).alias("positions"))
    )


def training_order(planned: DataFrame) -> DataFrame:
    """The mix itself: one row per use of a document, range-sorted by its training position.

    Takes the result of :func:`plan_mix`; each use keeps the whole document, also where the
    demand ends inside it. The added column ``position`` never decreases from file to file.
    """
    used = planned.withColumn("position", F.explode("positions")).drop("positions")
    return used.repartitionByRange("position", "doc_id").sortWithinPartitions("position", "doc_id")


def training_places(planned: DataFrame) -> DataFrame:
    """Range-sort the uses of all documents by training position and give each document its places.

    Takes the result of :func:`plan_mix`, best without the texts, since it is written once. Adds ``places``: the 1-based places of a document's uses in the whole mix, ascending;
    empty for documents that the mix leaves out.
    """
    rows = staged(planned.withColumn("_row", F.monotonically_increasing_id()), "planned-mix")
    used = rows.select("_row", "doc_id", F.explode("positions").alias("_position"))
    ordered = number_rows(used, [F.col(c).asc() for c in ("_position", "doc_id", "_row")], "_place")
    places = ordered.groupBy("_row").agg(F.array_sort(F.collect_list("_place")).alias("places"))
    return rows.join(places, "_row", "left").select(*planned.columns, F.coalesce("places", F.array().cast("array<bigint>")).alias("places"))
