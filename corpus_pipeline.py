"""From raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``: the documents that the stage before it kept, and the
folder with the tables beside them (``labels``, ``benchmark``). Its result is written as Parquet
and read again as the next stage's documents, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import staged
from tessera.llm.leaks import drop_leaks
from tessera.llm.mixing import plan_mix, repeating_weights, training_order
from tessera.llm.near_duplicates import drop_near_duplicates
from tessera.llm.queries import TOXIC_FROM, tokenizer_file
from tessera.llm.token_files import token_index, write_tokens, written_order
from tessera.llm.toxicity import score_toxicity, train_toxicity
from tessera.sources.tables import read_table


USED = ["doc_id", "text", "source"]


def _packed(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns that no stage uses in one, so that no computed column takes their place."""
    return docs.select(*USED, F.struct(F.lit(None), *[F.col(f"`{c}`") for c in docs.columns if c not in USED]).alias("kept"))


def _unpacked(packed: DataFrame, columns: list[str]) -> DataFrame:
    return packed.select(*[F.col(c) if c in USED else F.col(f"kept.`{c}`") for c in columns])


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a classifier trained on the labelled ones takes for toxic."""
    model = train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return _unpacked(score_toxicity(_packed(docs), model).where(f"score < {TOXIC_FROM}"), docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that share at least 80 percent of their five-word shingles, keep the first."""
    return drop_near_duplicates(docs).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents up to their source's share of the mix, in training order; some come twice."""
    planned = plan_mix(_packed(docs), repeating_weights(docs, (5, 2, 1)), share=1.5, max_passes=2.0)
    return _unpacked(training_order(planned), docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files in training order, as the mix was written, and list where each document starts."""
    return token_index(spark, write_tokens(docs, tokenizer_file("word_bpe_49k.json"), order=written_order())).drop("row")


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_files", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` below ``sf_dir``; returns the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
