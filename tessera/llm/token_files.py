"""Token ids of whole corpora in Parquet, laid out for selective reads.

One row per document: ``row`` (its place in the corpus), ``doc_id``, ``n_tokens`` and ``tokens``
(a list column). Rows stand in the order asked for from file to file: by ``doc_id``, or as a model
is to see them in training. Small row groups and pages with indexes let a reader fetch the tokens of
a few documents, and the metadata columns are read without touching tokens. Token ids are
dictionary-encoded, ``row`` and ``doc_id`` delta-encoded.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import text_slices
from tessera.llm.pieces import cut_texts, cuts_hold, encode_ids, has_special, load_tokenizer, per_distinct
from tessera.session import shared_dir

_IDS: dict[str, dict[str, bytes]] = {}

FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.block.size": str(32 << 20),
    "parquet.page.row.count.limit": "1000",
    "parquet.enable.dictionary#row": "false",
    "parquet.enable.dictionary#doc_id": "false",
}

_PART_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def _encode_parts(tokenizer, parts: list[str]) -> list[bytes]:
    """Token ids of each part as 32-bit numbers.

    Tokenizers that drop white space take many parts in one call: each token's offset tells the
    part it came from.
    """
    if encode_ids(tokenizer, " a\n b ") != encode_ids(tokenizer, "a") + encode_ids(tokenizer, "b"):
        encoded = tokenizer.encode_batch_fast(parts, add_special_tokens=False)
        return [np.asarray(e.ids, dtype=np.uint32).tobytes() for e in encoded]
    out: list[bytes] = []
    for first in range(0, len(parts), 500):
        group = parts[first : first + 500]
        starts = np.cumsum([0, *[len(p) + 1 for p in group]])
        joined = tokenizer.encode(" ".join(group), add_special_tokens=False)
        ids = np.asarray(joined.ids, dtype=np.uint32)
        cuts = np.searchsorted(np.asarray([begin for begin, _ in joined.offsets], dtype=np.int64), starts)
        out += [ids[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
    return out


def encode_texts(texts: pa.Array, tokenizer_path: str, end_id: int | None) -> pa.Array:
    """Token ids of each text as a list array, each list closed with ``end_id`` if it is given."""
    tokenizer = load_tokenizer(tokenizer_path)
    texts = texts.fill_null("")
    whole = has_special(tokenizer, texts) if cuts_hold(tokenizer_path) else np.ones(len(texts), dtype=bool)
    parts, per_text = cut_texts(texts.filter(pa.array(~whole)))
    indices, found = per_distinct(parts, _IDS.setdefault(tokenizer_path, {}), lambda new: _encode_parts(tokenizer, new))
    # Texts encoded whole and the end mark join the distinct parts, each used once per text.
    found += [np.asarray(encode_ids(tokenizer, t), dtype=np.uint32).tobytes() for t in texts.filter(pa.array(whole)).to_pylist()]
    found.append(b"" if end_id is None else np.uint32(end_id).tobytes())
    counts = np.ones(len(texts), dtype=np.int64)
    counts[~whole] = per_text
    ends = np.cumsum(counts + 1)
    used = np.empty(int(ends[-1]) if len(ends) else 0, dtype=np.int64)
    is_end = np.zeros(len(used), dtype=bool)
    is_end[ends - 1] = True
    used[is_end] = len(found) - 1
    from_whole = np.zeros(len(used), dtype=bool)
    from_whole[(ends - 2)[whole]] = True
    used[from_whole] = len(found) - 1 - whole.sum() + np.arange(whole.sum())
    used[~is_end & ~from_whole] = indices
    flat = np.frombuffer(b"".join(found), dtype=np.int32)
    lengths = np.asarray([len(f) // 4 for f in found], dtype=np.int64)
    begins = np.cumsum(lengths) - lengths
    sizes = lengths[used]
    running = np.cumsum(sizes)
    places = np.repeat(begins[used] - (running - sizes), sizes) + np.arange(int(running[-1]) if len(running) else 0)
    offsets = np.concatenate([[0], running[ends - 1]]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat[places], pa.int32()))


def written_order() -> list[Column]:
    """The order in which Spark wrote the Parquet files that a DataFrame reads: by task, file and row."""
    name = F.col("_metadata.file_name")
    numbers = [F.regexp_extract(name, pattern, 1).try_cast("long") for pattern in (r"^part-(\d+)", r"-c(\d+)\.")]
    return [*numbers, name, F.col("_metadata.row_index")]


def write_tokens(
    docs: DataFrame, tokenizer_path: str, end_id: int | None = 2, path: str | None = None, order: Sequence[Column] | None = None
) -> str:
    """Encode every whole text of ``docs`` (``doc_id, text``) and write the token files.

    Returns their folder, by default a new one below the shared folder. Null texts are empty:
    they hold only the end mark. Documents are written by ascending ``order``, columns over
    ``docs``; by default that is ``doc_id``, where rows without one come first and rows that share
    one stand together. Each row is a document of its own. Other columns are not written. Special
    tokens are not added, apart from ``end_id`` after each document. No step gathers more than one
    range of the order in a task.
    """
    path = path or f"{shared_dir(docs.sparkSession)}/tessera/tokens/{uuid.uuid4().hex}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "text", 1_000_000):
                tokens = encode_texts(rows.column("text"), tokenizer_path, end_id)
                sizes = pc.list_value_length(tokens).cast(pa.int64())
                columns = [rows.column("row"), rows.column("doc_id"), sizes, tokens]
                yield pa.RecordBatch.from_arrays(columns, names=["row", "doc_id", "n_tokens", "tokens"])

    keys = {f"_order{i}": key for i, key in enumerate(order or [F.col("doc_id")])}
    ordered = docs.select("doc_id", "text", *[key.alias(name) for name, key in keys.items()])
    ordered = ordered.repartitionByRange(*keys).sortWithinPartitions(*keys)
    numbered = ordered.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    encoded = numbered.mapInArrow(run, "row long, doc_id long, n_tokens long, tokens array<int>")
    encoded.write.options(**FILE_OPTIONS).parquet(path)
    return path


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The token files: ``row, doc_id, n_tokens, tokens``; only the columns asked for are read."""
    return spark.read.parquet(path)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document starts in the corpus as one row of ids, and a checksum of its ids.

    Returns ``row, doc_id, start, n_tokens, ids_crc32``. ``start`` counts the ids of all documents
    before it; ``ids_crc32`` is taken over the ids as little-endian unsigned 32-bit numbers.
    """

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column("tokens")
            ids = tokens.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
            ends = tokens.offsets.to_numpy()
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            columns = [batch.column("row"), batch.column("doc_id"), batch.column("n_tokens"), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "doc_id", "n_tokens", "ids_crc32"])

    part = F.shiftright("row", _PART_BITS)
    files = read_tokens(spark, path).groupBy(part.alias("part")).agg(F.sum("n_tokens").alias("part_tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("part", F.coalesce(F.sum("part_tokens").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("part").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    return (
        read_tokens(spark, path)
        .mapInArrow(checksums, "row long, doc_id long, n_tokens long, ids_crc32 long")
        .withColumn("part", part)
        .withColumn("start", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
        .join(offsets, "part")
        .select("row", "doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")
    )
