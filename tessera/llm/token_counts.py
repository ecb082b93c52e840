"""Count the tokens of texts without building their token ids.

Every text is cut into pre-tokens. A task counts the pieces of each distinct pre-token once,
looks the counts up by pre-token and sums them per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tessera.llm.common import text_slices
from tessera.llm.pieces import cut_texts, cuts_hold, has_special, load_tokenizer, per_distinct

_COUNTS: dict[str, dict[str, int]] = {}


def _count(tokenizer, texts: list[str]) -> list[int]:
    return [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def count_texts(texts: pa.Array, tokenizer_path: str) -> np.ndarray:
    """Token count of each text; null counts as 0."""
    tokenizer = load_tokenizer(tokenizer_path)
    texts = texts.fill_null("")
    whole = has_special(tokenizer, texts) if cuts_hold(tokenizer_path) else np.ones(len(texts), dtype=bool)
    out = np.zeros(len(texts), dtype=np.int64)
    if whole.any():
        out[whole] = _count(tokenizer, texts.filter(pa.array(whole)).to_pylist())
    parts, per_text = cut_texts(texts.filter(pa.array(~whole)))
    known = _COUNTS.setdefault(tokenizer_path, {})
    indices, counts = per_distinct(parts, known, lambda new: _count(tokenizer, new))
    running = np.concatenate([[0], np.cumsum(np.asarray(counts, dtype=np.int64)[indices])]) if len(parts) else np.zeros(1)
    ends = np.cumsum(per_text)
    out[~whole] = running[ends] - running[ends - per_text]
    return out


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 512, text: str = "text") -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more tokens than ``limit``).

    Counts are those of the ``tokenizers`` file at ``tokenizer_path`` without begin, end or other
    added special tokens; the strings of special tokens inside a text count as the library takes
    them. Null and empty texts have 0 tokens. Texts are never cut short. Repeated rows stay.
    ``text`` itself is dropped; existing columns that bear an added name are replaced. The path
    must be readable on every executor.
    """
    added = StructType([StructField("n_bytes", LongType()), StructField("n_tokens", LongType())])
    kept = [f for f in docs.schema.fields if f.name not in ("n_bytes", "n_tokens", "over_limit", text)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "_text"):
                texts = rows.column("_text")
                n_bytes = pc.binary_length(texts).fill_null(0).cast(pa.int64())
                columns = [rows.column(i) for i in range(rows.num_columns - 1)]
                counts = pa.array(count_texts(texts, tokenizer_path), pa.int64())
                yield pa.RecordBatch.from_arrays([*columns, n_bytes, counts], names=[*rows.schema.names[:-1], "n_bytes", "n_tokens"])

    rows = docs.select(*[F.col(f"`{f.name}`") for f in kept], F.col(text).alias("_text"))
    return rows.mapInArrow(run, StructType([*kept, *added.fields])).withColumn("over_limit", F.col("n_tokens") > limit)
