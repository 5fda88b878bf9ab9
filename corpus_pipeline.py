"""From raw documents to packed training sequences, in five stages.

Low-quality documents go, one document of each group of near duplicates stays,
documents that hold benchmark passages go, secrets are blanked out, and what
is left is packed. Each stage reads what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivewatch.llm import contamination, packing, quality, secrets, simhash
from drivewatch.llm.columns import unused_name
from drivewatch.session import run_folder
from drivewatch.sources.files import read_table

LEAST_QUALITY = 0.5
SHINGLE_WORDS = 3
MAX_DIFFERING_BITS = 2


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the quality classifier accepts; it learns from the tables' labels."""
    score = unused_name(docs, "quality_score")
    scored = quality.score_quality(docs, quality.trained_on_documents(spark, tables_dir), output_column=score)
    return scored.where(F.col(score) >= LEAST_QUALITY).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=SHINGLE_WORDS, max_distance=MAX_DIFFERING_BITS)


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that share no window of words with a benchmark item."""
    passages = unused_name(docs, "passages")
    found = contamination.find_benchmark_passages(docs, read_table(spark, tables_dir, "benchmark"), output_column=passages)
    return found.where(F.size(F.col(passages)["spans"]) == 0).select(*docs.columns)


def blank_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret, and their new lengths."""
    name = unused_name(docs, "secrets")
    clean = secrets.find_secrets(docs, output_column=name).withColumn("text", secrets.redact(F.col("text"), F.col(name)))
    changed = F.when(F.size(name) > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    return clean.withColumn("n_chars", changed).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens, in pieces with their places in training sequences."""
    return packing.pack_documents(docs).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("contamination", drop_contaminated_documents),
    ("secrets", blank_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written to the shared work folder and read again."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
