"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import staged


def _to_least(edges: DataFrame, both_ways: DataFrame) -> DataFrame:
    """Link every end ``v`` of ``both_ways`` (``u, v``) to the least node around ``u``."""
    least = both_ways.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
    return edges.join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v")).where("u != v").distinct()


def connected_components(edges: DataFrame, name: str = "components") -> DataFrame:
    """The component of every node in ``edges`` (``u, v``, longs): ``node, component``.

    A component is named by its smallest node. Two steps alternate until nothing changes: link
    all larger neighbours of a node to the least node around it, then all smaller ones and the
    node itself. Every step keeps the components, and they end as stars around their least
    nodes after a number of rounds that grows with the logarithm of the longest path. Minima are
    taken map-side, so a node with most of the edges does not fill one task. Each round is
    written to the shared folder.
    """
    current = staged(edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), name)
    state = None
    while True:
        facts = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if tuple(facts) == state or not facts[0]:
            break
        state = tuple(facts)
        turned = current.select(F.col("v").alias("u"), F.col("u").alias("v"))
        around = current.unionAll(turned)
        larger = _to_least(turned, around)
        # The node itself counts among its smaller neighbours.
        itself = larger.select("u", F.col("u").alias("v")).distinct()
        smaller = _to_least(larger.unionAll(itself), larger)
        current = staged(smaller, name)
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(roots)
