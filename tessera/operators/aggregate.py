"""Aggregates written as single passes with map-side partial aggregation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.columns import quoted


def null_profile(df: DataFrame) -> DataFrame:
    """Percentage of null values in each column: one row per column, in table order.

    All columns are counted in a single aggregation; the one-row result is then unpivoted.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(quoted(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)
    ]
    wide = df.agg(*aggs)
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls")) for i, c in enumerate(df.columns)]
    return wide.select(F.col("_rows"), F.inline(F.array(*pairs))).select(
        "column_name", (F.lit(100.0) * F.col("nulls") / F.col("_rows")).alias("null_percent")
    )


def group_count(df: DataFrame, by: list[str], value: str | None = None, name: str = "count") -> DataFrame:
    """Rows (or non-null ``value`` cells) per group; groups with a null key are dropped."""
    keyed = df.where(_all_set(by))
    counted = F.count(F.lit(1)) if value is None else F.count(quoted(value))
    return keyed.groupBy([quoted(c) for c in by]).agg(counted.alias(name))


def _all_set(cols: Iterable[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & quoted(c).isNotNull()
    return cond


def conditional_counts(df: DataFrame, by: list[str], counts: Mapping[str, Column]) -> DataFrame:
    """One aggregation of several ``count_if`` columns per group."""
    return df.groupBy([quoted(c) for c in by]).agg(*[F.count_if(cond).alias(name) for name, cond in counts.items()])


def pivot_counts(df: DataFrame, by: list[str], column: str, values: list[object], value: str) -> DataFrame:
    """Non-null ``value`` cells per group, one column per listed value of ``column``.

    Written as conditional counts in one aggregation, so absent cells are 0 and the schema
    does not depend on the data.
    """
    aggs = [F.count(F.when(quoted(column) == F.lit(v), quoted(value))).alias(str(v)) for v in values]
    return df.groupBy([quoted(c) for c in by]).agg(*aggs)


def staged_mean(df: DataFrame, levels: list[list[str]], value: str, name: str) -> DataFrame:
    """Mean of means: average ``value`` by the first key list, then each coarser one in turn."""
    out = df
    for keys in levels:
        out = out.groupBy([quoted(c) for c in keys]).agg(F.avg(quoted(value)).alias(value))
    return out.withColumnRenamed(value, name)


def dominant_share(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per column, the rows holding its most frequent value over all rows.

    Values are compared as text and null counts as a value. The columns are stacked into
    (column, value) pairs and counted in one aggregation; the share's denominator is the sum
    of the column's value counts, so no second pass over the table is needed.
    """
    stacked = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), quoted(c).cast("string").alias("value")) for c in cols]))
    )
    counts = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("column_name").agg((F.max("n") / F.sum("n")).alias("dominant_share"))
