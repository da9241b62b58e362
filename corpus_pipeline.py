"""From raw documents to training batches, in five stages.

Texts that fail the quality rules go, one document of each group of near-copies
stays, strings that an earlier document holds are cut out, personal data is
replaced, and what remains is packed into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortml.llm.near_copies import near_copies
from cohortml.llm.packing import pack
from cohortml.llm.privacy import remove_personal_data
from cohortml.llm.quality import judge_quality
from cohortml.llm.repeats import remove_repeats
from cohortml.session import scratch_path
from cohortml.sources.tables import read_table


def _with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The columns of a documents table, its character counts renewed."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.char_length("text").cast("long"))
    return docs.select(columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return docs.join(judge_quality(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group with 80 % of five-word shingles in common."""
    return docs.join(near_copies(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out strings of 50 bytes or more that an earlier document holds."""
    kept = remove_repeats(docs, whole_characters=True).select("doc_id", F.col("kept").cast("string").alias("text"))
    return _with_text(docs.drop("text").join(kept, "doc_id"), docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data, and words that reveal it, by placeholders."""
    return _with_text(remove_personal_data(docs), docs.columns)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign all texts to batches of similar lengths."""
    return pack(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near copies", keep_one_of_near_copies),
    ("repeated strings", cut_repeated_strings),
    ("personal data", replace_personal_data),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents in ``sf_dir``; each reads what the last one wrote."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
