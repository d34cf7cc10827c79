"""Queries that apply each operator to a full table in a data directory, using production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.llm.batches import limit_arrow_batches
from farehouse.llm.chats import format_chats
from farehouse.llm.decontamination import contamination_report
from farehouse.llm.documents import text_or_empty
from farehouse.llm.exact_dedup import find_exact_duplicates
from farehouse.llm.html_text import extract_main_text
from farehouse.llm.language import fit_language_model, identify_languages
from farehouse.llm.pii import BASE_KINDS, detect_pii
from farehouse.llm.pii_examples import generate_synthetic_examples
from farehouse.llm.quality import document_statistics, fit_quality_model, score_quality
from farehouse.llm.sharding import assign_shards, shard_for_key
from farehouse.llm.simhash import find_near_duplicates
from farehouse.llm.span_tagger import fit_span_tagger
from farehouse.llm.tokenizing import encode_texts

NUM_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table. Every job calls this first, so it also limits the Arrow batch size to handle long texts."""
    limit_arrow_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality labels, excluding the 20% held out for evaluating the classifier."""
    return read_table(spark, data_dir, "labels").filter(~_in_fold(0, of=5))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace differences."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words are covered by benchmark 10-grams, and which benchmark items match."""
    report = contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def piece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to the original text."""
    return encode_texts(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 25% marked `held_out` are excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, of=4)
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with training spans, dropping any that are a prefix of another."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and near-duplicate group (linked at Hamming distance <= 3)."""
    groups_df = find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle=3, max_distance=3
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's base PII spans, plus all its spans as `kind:start:end`."""
    pii_df = detect_pii(
        read_table(spark, data_dir, "documents"),
        fit_span_tagger(generate_synthetic_examples(spark)),
    )
    base_spans = F.filter("spans", lambda span: span["is_base"])

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return pii_df.select(
        "doc_id",
        *map(count_base_spans, BASE_KINDS),
        F.sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each web page's main text and its character count."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality. Training excludes the 20% marked `held_out`."""
    statistics = document_statistics(read_table(spark, data_dir, "documents"))
    scores = score_quality(
        statistics, fit_quality_model(statistics, read_training_labels(spark, data_dir))
    )
    return scores.select(
        "doc_id", _in_fold(0, of=5).alias("held_out"), "score", "predicted"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot for 40 equally weighted shards, and its shard for 41."""
    docs = read_table(spark, data_dir, "documents")
    text_bytes = text_or_empty(docs, "text").cast("binary")
    records = docs.select(
        "doc_id",
        (F.length(text_bytes).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(records, [1] * NUM_SHARDS).withColumn(
        "grown_shard", shard_for_key(F.col("doc_id"), [1] * (NUM_SHARDS + 1))
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether `doc_id` hashes to `fold`. Rows with a null id belong to no fold, so they are never held out."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
