"""Corpus jobs over a folder of tables, each reduced to digests that are easy to compare."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortml.llm.bpe import decode, encode, read_ranks
from cohortml.llm.common_lines import drop_common_lines
from cohortml.llm.lexical_search import search_documents
from cohortml.llm.licences import find_licences
from cohortml.llm.near_copies import near_copies
from cohortml.llm.packing import pack
from cohortml.llm.privacy import find_personal_data, span_list
from cohortml.llm.quality import judge_quality
from cohortml.llm.repeats import remove_repeats
from cohortml.llm.vector_search import scaled_vectors, top_products
from cohortml.sources.tables import read_table


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats an earlier one, and a digest of what is left."""
    return remove_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"]).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def tokenized_documents(spark: SparkSession, tables_dir: str, ranks: str | None = None) -> DataFrame:
    """Tokens of every document and the text they decode to, as digests."""
    tokens = read_ranks(ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = encode(read_table(spark, tables_dir, "documents"), tokens)
    return decode(encoded, tokens).select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest inner products for every fiftieth embedding."""
    vectors = scaled_vectors(read_table(spark, tables_dir, "embeddings"))
    return top_products(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_copies(read_table(spark, tables_dir, "documents"), shingle_words=3, percent=85)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return judge_quality(read_table(spark, tables_dir, "documents"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts, the spans, and a digest of those found by form."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    by_form = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select(
        "doc_id",
        *map(count, ("email", "ip", "card", "phone")),
        F.sha2(span_list(by_form), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"),
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training batch of every document."""
    return pack(read_table(spark, tables_dir, "documents"))


def declared_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document declares."""
    return find_licences(read_table(spark, tables_dir, "documents"))


def unshared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines of each document go because many documents share them, and a digest of the rest."""
    return drop_common_lines(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256")
    )


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match the words of every benchmark item best."""
    return search_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
