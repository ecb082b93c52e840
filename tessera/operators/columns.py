"""Projections, renames, filters, null handling and casts."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> Column:
    """A column by exact name, safe for dots, blanks and keywords in the name."""
    return F.col("`" + name.replace("`", "``") + "`")


def _check_known(df: DataFrame, cols: Iterable[str]) -> list[str]:
    cols = list(cols)
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"unknown column(s): {', '.join(missing)}")
    return cols


def select_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Keep the named columns in the given order; an unknown name is an error."""
    return df.select([quoted(c) for c in _check_known(df, cols)])


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Remove the named columns; an unknown name is an error (Spark alone would ignore it)."""
    cols = _check_known(df, cols)
    return df.select([quoted(c) for c in df.columns if c not in set(cols)])


def rename_columns(df: DataFrame, mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Apply ``mapping`` to column names, or replace blanks in every name by underscores."""
    if mapping is None:
        mapping = {c: c.replace(" ", "_") for c in df.columns}
    _check_known(df, mapping)
    return df.withColumnsRenamed(dict(mapping))


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Keep rows matching a Column predicate or a Spark SQL predicate text."""
    return df.where(predicate if isinstance(predicate, Column) else F.expr(predicate))


def fill_nulls(df: DataFrame, value: object, cols: Iterable[str]) -> DataFrame:
    """Replace nulls in ``cols`` with the constant ``value``."""
    cols = set(_check_known(df, cols))
    return df.select([F.coalesce(quoted(c), F.lit(value)).alias(c) if c in cols else quoted(c) for c in df.columns])


def drop_incomplete(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Drop rows holding a null in any of ``cols`` (all columns by default)."""
    cols = df.columns if cols is None else _check_known(df, cols)
    cond = F.lit(True)
    for c in cols:
        cond = cond & quoted(c).isNotNull()
    return df.where(cond)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Convert columns to the given Spark types; values that do not convert become null."""
    _check_known(df, types)
    return df.select([quoted(c).try_cast(types[c]).alias(c) if c in types else quoted(c) for c in df.columns])


def row_digest(df: DataFrame) -> list[Column]:
    """Two 64-bit hashes that stand for a whole row of ``df``, nulls and their places included."""
    nulls = F.concat(*[F.when(quoted(c).isNull(), "0").otherwise("1") for c in df.columns])
    return [F.xxhash64(F.lit(seed), nulls, *[quoted(c) for c in df.columns]).alias(f"_digest{seed}") for seed in (1, 2)]
