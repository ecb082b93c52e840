"""Exact nearest neighbours by Manhattan distance, found in cells of a k-d tree."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.columns import quoted
from tessera.session import staged

# Training rows on which the tree is fitted, and the least number of them in a cell. Together they bound
# the tree, of which every task holds a copy.
SAMPLE_ROWS = 200_000
SAMPLE_PER_CELL = 8

# Pairs of a test row and a part of the tree that a task looks at together.
PAIRS_AT_ONCE = 100_000


class Cells(NamedTuple):
    """A k-d tree for each group. Node ``n`` sends values up to ``cut[n]`` in ``feature[n]`` to ``low[n]``,
    others to ``high[n]``; a negative node ``-1 - c`` is the cell ``c``."""

    roots: dict[int, int]
    feature: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def find(self, group: np.ndarray, points: np.ndarray) -> np.ndarray:
        """The cell of every point; -1 in a group without training rows."""
        node = np.array([self.roots.get(g, 0) for g in group.tolist()], dtype=np.int64)
        inner = np.flatnonzero(node >= 0)
        missing = ~np.isin(group, list(self.roots))
        inner = inner[~missing[inner]]
        while len(inner):
            at = node[inner]
            node[inner] = np.where(points[inner, self.feature[at]] <= self.cut[at], self.low[at], self.high[at])
            inner = inner[node[inner] >= 0]
        return np.where(missing, -1, -1 - node)

    def reached(
        self, group: np.ndarray, points: np.ndarray, reach: np.ndarray, boxes: tuple[np.ndarray, np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Every point with every cell of its group at most ``reach`` away, as places and cells, part by part.

        ``boxes`` comes from :meth:`bound`. Branches that are too far away are left at once, and few pairs
        are held at a time, however many cells a point reaches.
        """
        inner, (low, high) = len(self.feature), boxes
        below = np.column_stack([self.low, self.high])
        known = np.flatnonzero(np.isin(group, list(self.roots)))
        waiting = [(known, np.array([self.roots[g] for g in group[known].tolist()], dtype=np.int64))]
        while waiting:
            row, node = waiting.pop()
            if len(row) > PAIRS_AT_ONCE:
                half = len(row) // 2
                waiting += [(row[:half], node[:half]), (row[half:], node[half:])]
                continue
            box, at = np.where(node < 0, inner - 1 - node, node), points[row]
            near = (np.maximum(low[box] - at, 0) + np.maximum(at - high[box], 0)).sum(axis=1) <= reach[row]
            cell, branch = near & (node < 0), near & (node >= 0)
            if cell.any():
                yield row[cell], -1 - node[cell]
            if branch.any():
                waiting.append((np.repeat(row[branch], 2), below[node[branch]].ravel()))

    def bound(self, cell: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest values below every node, then in every cell, from those of the cells."""
        inner = len(self.feature)
        lows, highs = np.full((2 * inner + len(self.roots), low.shape[1]), np.inf), np.full((2 * inner + len(self.roots), low.shape[1]), -np.inf)
        lows[inner + cell], highs[inner + cell] = low, high
        for node in range(inner - 1, -1, -1):  # nodes come before those below them
            below = [n if n >= 0 else inner - 1 - n for n in (self.low[node], self.high[node])]
            lows[node], highs[node] = lows[below].min(axis=0), highs[below].max(axis=0)
        return lows, highs


def fit_cells(group: np.ndarray, points: np.ndarray, least: int) -> Cells:
    """Halve the points of every group at the median of their widest feature, down to ``least`` per cell."""
    nodes: list[list] = []
    cells = 0

    def split(rows: np.ndarray) -> int:
        nonlocal cells
        inside = points[rows]
        if len(rows) >= 2 * least:
            spread = np.quantile(inside, 0.9, axis=0) - np.quantile(inside, 0.1, axis=0)
            for feature in np.lexsort((-np.ptp(inside, axis=0), -spread)).tolist():
                values = inside[:, feature]
                cut = np.partition(values, (len(rows) - 1) // 2)[(len(rows) - 1) // 2]
                if cut == values.max():
                    cut = values[values < cut].max(initial=-np.inf)
                below = values <= cut
                if least <= below.sum() <= len(rows) - least:
                    nodes.append([feature, cut, 0, 0])
                    number = len(nodes) - 1
                    nodes[number][2:] = split(rows[below]), split(rows[~below])
                    return number
        cells += 1
        return -cells

    roots = {int(g): split(np.flatnonzero(group == g)) for g in np.unique(group)}
    columns = list(zip(*nodes)) or [[], [], [], []]
    return Cells(roots, np.array(columns[0], dtype=np.int64), np.array(columns[1], dtype=float), *(np.array(c, dtype=np.int64) for c in columns[2:]))


def nearest_neighbours(
    train: DataFrame, test: DataFrame, features: list[str], key: str, label: str, k: int = 20, group: str | None = None
) -> DataFrame:
    """The ``k`` training rows nearest to each test row by Manhattan distance, exactly.

    Ties go to the smaller training key; with fewer than ``k`` training rows all are kept. Rows with a
    null feature take no part. With ``group`` (a whole-number column), only rows of one group are
    neighbours, so that several models are searched at once. Returns ``test_key``, ``neighbour_rank``,
    ``train_key``, ``distance`` and ``train_label``.

    A k-d tree, fitted on a sample, deals all training rows to cells of about ``2 * k`` rows. The k-th
    distance within a test row's own cell bounds the true one from above; only the cells that this
    distance reaches are then searched, so the rows compared for a test row hardly grow with the table.
    Training rows with identical features are first cut to the ``k`` smallest keys, since no other copy
    can win a tie against them; that bounds a cell that cannot be split.
    """
    values = [f"_v{i}" for i in range(len(features))]
    groups = (quoted(group) if group else F.lit(0)).cast("long").alias("_group")

    def side(df: DataFrame, *more) -> DataFrame:
        rows = df.select(groups, quoted(key).alias("_key"), *more, *[quoted(f).cast("double").alias(v) for f, v in zip(features, values)])
        return rows.dropna(subset=["_group", *values])

    copies = Window.partitionBy("_group", *values).orderBy("_key")
    kept = side(train, quoted(label).alias("_label")).withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") <= k)
    kept = staged(kept.drop("_copy"), "training-points")
    rows = kept.count()
    if not rows:
        return _ranked(side(test).join(kept.select("_label", F.col("_key").alias("train_key")), F.lit(False)).withColumn("distance", F.lit(0.0)), k)
    drawn = F.pmod(F.xxhash64("_group", "_key", *values), F.lit(rows)) < SAMPLE_ROWS  # all rows of a smaller table
    sample = _matrix(kept.where(drawn).select("_group", *values))
    least = max(SAMPLE_PER_CELL, round(2 * k * len(sample) / rows))
    cells = fit_cells(sample[:, 0].astype(np.int64), sample[:, 1:], least)

    def points(batch: pa.RecordBatch) -> np.ndarray:
        return np.column_stack([batch.column(v).to_numpy(zero_copy_only=False) for v in values])

    def to_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = cells.find(batch.column("_group").to_numpy(zero_copy_only=False), points(batch))
            yield batch.append_column("_cell", pa.array(cell, pa.int64()))

    def placed(rows: DataFrame) -> DataFrame:
        return rows.mapInArrow(to_cells, rows.withColumn("_cell", F.lit(0).cast("long")).schema)

    trained = staged(placed(kept), "training-cells")
    tested = staged(placed(side(test)), "test-cells")
    # Points take far less room in files than in memory, so the joins are kept from broadcasting them.
    near = trained.select("_cell", F.array(*values).alias("_t"), F.col("_key").alias("train_key"), "_label").hint("merge")
    distance = reduce(lambda a, b: a + b, [F.abs(F.col(v) - F.col("_t")[i]) for i, v in enumerate(values)])

    # Equal distances may differ in their last digits, so the bound reaches a little farther.
    own = tested.join(near, "_cell").select("_group", "_key", distance.alias("distance"))
    nth = Window.partitionBy("_group", "_key").orderBy("distance")
    bound = own.withColumn("_n", F.row_number().over(nth)).where(F.col("_n") == k).select("_group", "_key", (F.col("distance") * (1 + 1e-9)).alias("_reach"))
    reaching = tested.drop("_cell").join(bound.hint("merge"), ["_group", "_key"], "left").fillna(float("inf"), ["_reach"])

    sides = [f(v).alias(f"{v}_{name}") for v in values for name, f in (("low", F.min), ("high", F.max))]
    ends = _matrix(trained.groupBy("_cell").agg(*sides))  # at most SAMPLE_ROWS / SAMPLE_PER_CELL rows
    boxes = cells.bound(ends[:, 0].astype(np.int64), ends[:, 1::2], ends[:, 2::2])

    def to_reached(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group, reach = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("_group", "_reach"))
            for row, cell in cells.reached(group, points(batch), reach, boxes):
                yield batch.take(pa.array(row)).append_column("_cell", pa.array(cell, pa.int64()))

    visits = reaching.mapInArrow(to_reached, reaching.withColumn("_cell", F.lit(0).cast("long")).schema)
    found = visits.join(near, "_cell").withColumn("distance", distance).where(F.col("distance") <= F.col("_reach"))
    return _ranked(found, k)


def _matrix(df: DataFrame) -> np.ndarray:
    """The rows of a small table as floating-point numbers."""
    return np.column_stack([column.to_numpy().astype(float) for column in df.toArrow().columns])


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("_group", "_key").orderBy("distance", "train_key")
    best = found.withColumn("neighbour_rank", F.row_number().over(order)).where(F.col("neighbour_rank") <= k)
    return best.select(F.col("_key").alias("test_key"), "neighbour_rank", "train_key", "distance", F.col("_label").alias("train_label"))
