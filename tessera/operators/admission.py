"""Ordered admission of intervals and allocation of the smallest unused ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.ordering import number_rows
from tessera.session import staged

# Ids in one of Spark's bitmaps.
ID_BLOCK = 32_768


def admit_in_order(candidates: DataFrame, keys: list[str], seq: str, span: tuple[str, str]) -> DataFrame:
    """Admit intervals in ``seq`` order unless they overlap one admitted before, per ``keys``.

    ``candidates`` holds one row per ``seq`` with non-empty half-open intervals. A rejected
    interval blocks nothing, so the outcome is a fold and not a self-join: if A overlaps B and
    B overlaps C but A and C are disjoint, A and C are admitted.

    Only the first occurrence of each interval per key can be admitted (a later copy overlaps
    the first, or whatever blocked it), so copies are removed by a partial aggregation before
    the fold; that bounds a key's fold input by the number of distinct intervals in a day.
    The admitted set of a key never holds two overlapping intervals, so it stays small.

    Returns ``candidates`` with a boolean ``admitted`` column.
    """
    start, end = span
    firsts = candidates.groupBy(*keys, start, end).agg(F.min(seq).alias(seq))
    items = F.array_sort(F.collect_list(F.struct(F.col(seq).alias("seq"), F.col(start).alias("s"), F.col(end).alias("e"))))
    per_key = firsts.groupBy(*keys).agg(items.alias("_items"))

    def step(acc, x):
        clash = F.exists(acc, lambda a: (a["s"] < x["e"]) & (a["e"] > x["s"]))
        return F.when(clash, acc).otherwise(F.concat(acc, F.array(x)))

    empty = F.filter(F.col("_items"), lambda _: F.lit(False))
    admitted = per_key.select(F.explode(F.aggregate("_items", empty, step)).alias("_a")).select(
        F.col("_a.seq").alias(seq), F.lit(True).alias("admitted")
    )
    return candidates.join(admitted, seq, "left").withColumn("admitted", F.coalesce("admitted", F.lit(False)))


def allocate_ids(spark: SparkSession, used: DataFrame, new: DataFrame, order: str, name: str = "new_id") -> DataFrame:
    """Give each row of ``new``, in ``order``, the smallest non-negative integer not in ``used``.

    ``used`` has one id column; ``new`` has a unique ``order`` column. The i-th new row takes the i-th
    free id, so gaps left by deletes are filled first. Used ids are counted by block, as bits of a map
    that is built map-side. Running totals over the blocks (one row for :data:`ID_BLOCK` ids) tell
    which of them hold wanted ids; only the ids of those are listed.
    """
    ranked = number_rows(new, [F.col(order).asc()], "_rank")
    wanted = ranked.count()
    if wanted == 0:
        return ranked.drop("_rank").withColumn(name, F.lit(None).cast("bigint"))
    taken = used.select(F.col(used.columns[0]).cast("bigint").alias("id")).where("id >= 0")
    place = F.col("id") + 1  # Spark's bitmaps begin at 1
    bits = F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(place)))
    counted = staged(taken.groupBy((F.bitmap_bucket_number(place) - 1).alias("block")).agg(bits.alias("taken")), "used-ids")
    # As many blocks as hold used ids, and enough empty ones, have room for all.
    blocks = spark.range(counted.count() + wanted // ID_BLOCK + 1).withColumnRenamed("id", "block").join(counted, "block", "left")
    free = F.lit(ID_BLOCK) - F.coalesce("taken", F.lit(0))
    before = F.coalesce(F.sum(free).over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    needed = blocks.select("block", before.alias("_before")).where(F.col("_before") < wanted)
    first = F.col("block") * ID_BLOCK
    listed = needed.select("block", "_before", F.explode(F.sequence(first, first + ID_BLOCK - 1)).alias("id"))
    near = taken.where(F.col("id") < (needed.agg(F.max("block")).scalar() + 1) * ID_BLOCK)
    in_block = F.row_number().over(Window.partitionBy("block").orderBy("id"))
    free_ids = listed.join(near, "id", "left_anti").select(F.col("id").alias(name), (F.col("_before") + in_block).alias("_rank"))
    return ranked.join(free_ids, "_rank").drop("_rank")
