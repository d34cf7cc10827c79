"""Corpus preprocessing pipeline: quality filtering, exact and near deduplication, decontamination and tokenization.

Each stage takes the Spark session, the previous stage's output, and the data directory containing the `labels` and
`benchmark` tables. Every stage except the last preserves its input columns, regardless of their names.

Null text is treated as an empty string. Null ids are allowed and rank last when choosing which duplicate to keep. The
deduplication stages keep one row from each set of identical rows. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farehouse.llm.decontamination import drop_contaminated
from farehouse.llm.exact_dedup import drop_exact_duplicates
from farehouse.llm.quality import (
    document_statistics,
    drop_low_quality,
    fit_quality_model,
)
from farehouse.llm.queries import read_table, read_training_labels
from farehouse.llm.simhash import drop_near_duplicates
from farehouse.llm.tokenizing import encode_texts
from farehouse.sources.scratch import scratch_folder, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier and drop the documents it rejects. Keep all documents if there are no labels."""
    labels = read_training_labels(spark, sf_dir)
    return drop_low_quality(
        docs, fit_quality_model(document_statistics(docs, labels), labels)
    )


def deduplicate_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id."""
    return drop_exact_duplicates(docs)


def deduplicate_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each connected component of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document to SentencePiece ids, and decode them again to check the round trip."""
    return encode_texts(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", deduplicate_exact),
    ("simhash_near_dedup", deduplicate_near),
    ("benchmark_decontamination", decontaminate),
    ("sentencepiece_encoding", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, writing each output to Parquet and reading it back for the next stage.

    A stage's intermediate data, such as its index, is deleted as soon as its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = f"{scratch_folder(spark)}/{name}"
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs
