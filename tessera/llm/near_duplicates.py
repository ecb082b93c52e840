"""Group texts whose sets of word shingles overlap by a given share.

1. Every text gets SetSketch registers. Texts with equal sets become one from here on.
2. Bands of registers bring texts together that may be similar. A bucket links its members to its
   smallest one, so it costs one link per member, however many it has.
3. A link that is the only one in its bucket is dropped if the joint likelihood of all registers
   speaks clearly against the wanted similarity.
4. What hangs together by links forms a class; all similar pairs are inside classes. There the
   full sets are compared, exactly, and true links make the groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import staged, text_slices
from tessera.llm.components import connected_components
from tessera.llm.sketches import registers, set_digest, shingle_sets, support

# Two texts of similarity 0.8 share a band of 5 registers with probability 0.33, and no band at
# all of 40 with probability 1e-7.
BANDS, ROWS = 40, 5
# Log-likelihood against the wanted similarity at which a pair is dropped (once in 10^8 wrongly).
AGAINST = 16.0
# Shingles of a class that one task compares with each other. Larger classes are cut into blocks,
# and every pair of blocks is compared.
BLOCK_SHINGLES = 2_000_000
# Bits of the filter that spares most texts outside classes a second look. Its size is fixed: it
# lets more of them through where classes hold many millions of texts, which costs time only.
FILTER_BITS = 1 << 24


def _sketch(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text_slices(batch, "text", 1_000_000):
            sets = shingle_sets(rows.column("text"), words)
            bits = registers(sets, BANDS * ROWS)
            columns = [
                rows.column("doc_id"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([set_digest(s) if len(s) else None for s in sets], pa.binary()),
                pa.array([r.tobytes() for r in bits], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "digest", "registers"])


def _unlikely(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose registers allow a similarity of ``least``."""
    for batch in batches:
        if not batch.num_rows:
            continue
        a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype=np.uint16).reshape(-1, BANDS * ROWS) for c in ("ra", "rb"))
        sizes = [batch.column(c).to_numpy().astype(np.float64) for c in ("na", "nb")]
        keep = pa.array(support(a, b, *sizes, least) < AGAINST)
        yield batch.select(["u", "v"]).filter(keep)


def candidate_links(sketches: DataFrame, least: float) -> DataFrame:
    """Links ``u, v`` such that every pair of similar sets is joined by a path of links."""
    band = F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda i: F.xxhash64(i, F.substring("registers", i * (2 * ROWS) + 1, F.lit(2 * ROWS))),
    )
    members = sketches.select("doc_id", F.explode(band).alias("bucket"))
    buckets = members.groupBy("bucket").agg(F.min("doc_id").alias("hub"), F.count(F.lit(1)).alias("members")).where("members > 1")
    links = (
        members.join(buckets, "bucket")
        .where("doc_id != hub")
        .groupBy(F.col("hub").alias("u"), F.col("doc_id").alias("v"))
        .agg(F.max("members").alias("members"))
    )
    links = staged(links, "near-links")
    side = [sketches.select(F.col("doc_id").alias(i), F.col("n_shingles").alias(n), F.col("registers").alias(r)) for i, n, r in (("u", "na", "ra"), ("v", "nb", "rb"))]
    alone = links.where("members = 2").select("u", "v").join(side[0], "u").join(side[1], "v").select("u", "v", "na", "nb", "ra", "rb")

    def unlikely(batches):
        return _unlikely(batches, least)

    return links.where("members > 2").select("u", "v").unionAll(alone.mapInArrow(unlikely, "u long, v long"))


def _slot() -> Column:
    return F.xxhash64("doc_id").bitwiseAND(F.lit(FILTER_BITS - 1))


def _member_filter(members: DataFrame) -> np.ndarray:
    """A bit for every slot that holds a member's ``doc_id``."""
    bit = F.expr("shiftleft(1L, cast(slot & 63 as int))")
    words = members.select(_slot().alias("slot")).groupBy(F.shiftright("slot", 6).alias("word")).agg(F.bit_or(bit).alias("bits"))
    found = words.toPandas()
    out = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    out[found["word"].to_numpy(dtype=np.int64)] = found["bits"].to_numpy(dtype=np.int64)
    return out


def _member_sets(batches: Iterator[pa.RecordBatch], words: int, bits: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Shingle sets of the texts that pass the filter."""
    for batch in batches:
        slot = batch.column("slot").to_numpy()
        passed = batch.filter(pa.array((bits[slot >> 6] >> (slot & 63)) & 1 == 1))
        for rows in text_slices(passed, "text", 1_000_000):
            sets = pa.array([s.tobytes() for s in shingle_sets(rows.column("text"), words)], pa.binary())
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), sets], names=["doc_id", "shingles"])


def similar_in_block(ids: list[int], sets: list[np.ndarray], percent: int, halves: list[int] | None = None) -> list[tuple[int, int]]:
    """Links between texts whose sets overlap by at least ``percent``, one for each text that has
    any: enough to connect all that are similar. ``halves`` limits pairs to those across two blocks.
    """
    order = sorted(range(len(ids)), key=lambda i: ids[i])
    sizes = np.asarray([len(sets[i]) for i in order], dtype=np.int64)
    _, tokens = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    owner = np.repeat(np.arange(len(order)), sizes)
    by_token = np.argsort(tokens, kind="stable")
    begins = np.concatenate([[0], np.cumsum(np.bincount(tokens))])
    holders = owner[by_token]
    ends = np.cumsum(sizes)
    side = np.asarray([halves[i] for i in order]) if halves else None
    parent = list(range(len(order)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i in range(len(order)):
        own = tokens[ends[i] - sizes[i] : ends[i]]
        shared = own[begins[own + 1] - begins[own] > 1]
        # A text that shares too few shingles with all others together has no similar one.
        if 100 * len(shared) < percent * sizes[i]:
            continue
        lengths = begins[shared + 1] - begins[shared]
        places = np.repeat(begins[shared] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        common = np.bincount(holders[places], minlength=len(order))
        alike = 100 * common >= percent * (sizes + sizes[i] - common)
        alike[: i + 1] = False
        if side is not None:
            alike &= side != side[i]
        for j in np.flatnonzero(alike).tolist():
            a, b = root(i), root(j)
            parent[max(a, b)] = min(a, b)
    return [(ids[order[i]], ids[order[root(i)]]) for i in range(len(order)) if root(i) != i]


def _verify(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Compare the texts of each class part; the rows of a part come one after another."""
    rows = (row for batch in batches for row in zip(*[batch.column(i).to_pylist() for i in range(5)]))
    found: list[tuple[int, int]] = []
    for (_, first, second), group in groupby(rows, key=lambda r: (r[0], r[1] // 100_000, r[1] % 100_000)):
        members = list(group)
        sets = [np.frombuffer(r[4], dtype=np.uint64) for r in members]
        halves = [r[3] for r in members] if first != second else None
        found += similar_in_block([r[2] for r in members], sets, percent, halves)
    yield pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in (zip(*found) if found else ([], []))], names=["u", "v"])


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_shingles, component_id, kept``.

    Two texts are linked if their sets of distinct ``words``-word shingles have an intersection of
    at least ``percent`` hundredths of their union; a shorter text counts as one shingle. Texts
    without words, and null, are linked with nothing. ``component_id`` is the smallest ``doc_id``
    that can be reached over links, and ``kept`` marks the rows that bear it. Rows that share a
    ``doc_id`` should be told apart first: they count as one document with several texts. Rows
    without one are linked with nothing and kept. Other columns are ignored.
    """
    spark = docs.sparkSession

    def sketch(batches):
        return _sketch(batches, words)

    own = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = staged(own.mapInArrow(sketch, "doc_id long, n_shingles long, digest binary, registers binary"), "near-sketches")
    named = sketches.where("digest is not null and doc_id is not null")
    equal = named.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    distinct = named.join(equal.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    classes = connected_components(candidate_links(distinct, percent / 100), "near-classes")
    sizes = distinct.select("doc_id", "n_shingles").join(classes.withColumnRenamed("node", "doc_id"), "doc_id")
    sizes = staged(sizes, "near-members")
    blocks = sizes.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    member = sizes.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))

    bits = _member_filter(member)

    def member_sets(batches):
        return _member_sets(batches, words, bits)

    sets = (
        own.where("doc_id is not null")
        .select("doc_id", _slot().alias("slot"), "text")
        .mapInArrow(member_sets, "doc_id long, shingles binary")
        .join(member.select("doc_id", "component", "block", "blocks"), "doc_id")
    )
    # A block meets itself and every other block of its class once.
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    parts = sets.withColumn("other", other).select(
        "component",
        (F.least("block", "other").cast("long") * 100_000 + F.greatest("block", "other")).alias("part"),
        "doc_id",
        "block",
        "shingles",
    )

    def verify(batches):
        return _verify(batches, percent)

    links = parts.repartition("component", "part").sortWithinPartitions("component", "part").mapInArrow(verify, "u long, v long")
    groups = connected_components(links, "near-groups").select(F.col("node").alias("first_id"), "component")
    found = sketches.join(equal, "digest", "left").join(groups, "first_id", "left")
    component = F.coalesce("component", "first_id", "doc_id")
    return found.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents of which no similar one has a smaller ``doc_id``."""
    dropped = near_duplicates(docs, words, percent).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti")
