"""Corpus jobs over the tables below a folder, with the parameters used in production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.archive import read_archive, write_archive
from tessera.llm.language_model import score_texts
from tessera.llm.leaks import find_leaks
from tessera.llm.mixing import plan_mix, repeating_weights, training_places
from tessera.llm.near_duplicates import near_duplicates
from tessera.llm.private_data import KINDS, find_private_data, span_text
from tessera.llm.token_counts import count_tokens
from tessera.llm.token_files import token_index, write_tokens
from tessera.llm.toxicity import score_toxicity, train_toxicity
from tessera.sources.tables import read_table

# Documents that score this much are taken for toxic.
TOXIC_FROM = 0.3


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page as a web record and list the records as read back from the archive."""
    records = read_archive(spark, write_archive(read_table(spark, root, "pages")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents to source weights 5, 2, 1 in turn, 1.5 times the corpus in all, in training order."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    planned = plan_mix(docs, repeating_weights(docs, (5, 2, 1)), share=1.5, max_passes=2.0)
    return training_places(planned.select("doc_id", "source", "size", "source_size", "target", "taken", "positions"))


def write_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files; list where each begins and a checksum of its ids."""
    path = write_tokens(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))
    return token_index(spark, path).select("doc_id", "start", "n_tokens", "ids_crc32")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 512."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return count_tokens(docs, tokenizer_file("byte_bpe_50k.json"), limit=512)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document, up to 8 edits per 100 characters."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group documents whose sets of four-word shingles overlap by at least 80 percent."""
    return near_duplicates(read_table(spark, root, "documents"), words=4, percent=80)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for toxicity; a quarter of the labels is held out from training."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    model = train_toxicity(docs, read_table(spark, root, "labels").where(~held_out))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts by kind, and where it stands."""
    found = find_private_data(read_table(spark, root, "documents"))

    def count(kind: int) -> Column:
        return F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long")

    counts = [count(kind).alias(f"n_{name}") for kind, name in enumerate(KINDS)]
    return found.select(
        "doc_id", *counts, F.sha2(span_text(F.col("base")), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans")
    )


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with a word-pair model; a fifth of the documents is held out from training."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 1
    return score_texts(docs, ~held_out, order=2).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
