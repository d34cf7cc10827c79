"""Skew-aware exact deduplication that keeps the most duplicated texts out of the shuffle.

A Misra-Gries sketch finds candidate hot keys among the text digests. The candidates are counted exactly, and the
canonical record of each confirmed hot key is broadcast, so its duplicates are resolved map-side. Every other digest
accounts for only a small fraction of the rows and is shuffled normally.

Texts are duplicates if they are identical after removing ASCII whitespace; null is treated as empty. The text with the
most code points is kept, with ties broken by the smallest id (nulls last).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.llm.documents import text_or_empty
from farehouse.sources.scratch import materialize, materialize_and_measure

WHITE_SPACE = " \t\n\x0b\x0c\r"
DEFAULT_COUNTERS = 10_000
_MERGE_TASKS = 64


def find_exact_duplicates(
    docs: DataFrame,
    *,
    counters: int = DEFAULT_COUNTERS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each row, without shuffling any text.

    Exactly one row per group is `kept`, even among identical rows. Other columns are ignored, and empty input returns
    no rows. `counters` limits the size of the sketch and the broadcast; it does not affect the result.
    """
    ranked_rows, hot_keys = _rank_rows_and_resolve_hot_keys(
        docs, counters, id_col, text_col
    )
    digest_window = Window.partitionBy("text_sha256")
    hot_rows = ranked_rows.join(hot_keys, "text_sha256")
    remaining_rows = ranked_rows.join(hot_keys, "text_sha256", "left_anti").withColumns(
        {
            "group_size": F.count("*").over(digest_window),
            "winner": F.min("entry").over(digest_window),
        }
    )
    return hot_rows.unionByName(remaining_rows).select(
        F.col("entry.rank.doc_id").alias("doc_id"),
        F.col("winner.rank.doc_id").alias("keep_id"),
        "group_size",
        (F.col("entry.serial") == F.col("winner.serial")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    counters: int = DEFAULT_COUNTERS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as kept, preserving all columns.

    For hot keys, duplicates that sort after the canonical record are dropped before the shuffle.
    """
    _, hot_keys = _rank_rows_and_resolve_hot_keys(docs, counters, id_col, text_col)
    return (
        docs.select(
            F.struct("*").alias("row"),
            _text_digest(docs, text_col),
            _dedup_sort_key(docs, id_col, text_col),
        )
        .join(hot_keys, "text_sha256", "left")
        .filter("winner IS NULL OR winner.rank = rank")
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("text_sha256").orderBy("rank")),
        )
        .filter("place = 1")
        .select("row.*")
    )


def find_heavy_hitter_candidates(
    df: DataFrame, column: str, counters: int
) -> DataFrame:
    """Return at most `counters` values of `column`, including all that occur in more than `7 / counters` of the rows.

    Spark's `approx_top_k` state is a mergeable Misra-Gries sketch: a fixed number of counters, all decremented when
    none is free for a new value. Each task builds one sketch, and the sketches are merged in two levels.
    """
    return (
        df.groupBy((F.spark_partition_id() % _MERGE_TASKS).alias("merge_task"))
        .agg(F.expr(f"approx_top_k_accumulate({column}, {counters}) AS summary"))
        # Without a grouping key, an empty partition would emit an empty sketch, which Spark fails to serialize.
        .groupBy(F.lit(True))
        .agg(F.expr(f"approx_top_k_combine(summary, {counters}) AS summary"))
        .select(
            F.explode(F.expr(f"approx_top_k_estimate(summary, {counters}).item")).alias(
                column
            )
        )
    )


def _rank_rows_and_resolve_hot_keys(
    docs: DataFrame, counters: int, id_col: str, text_col: str
) -> tuple[DataFrame, DataFrame]:
    """Materialize each row's digest and sort key, and up to `counters` confirmed hot keys with their canonical records."""
    entry = F.struct(
        _dedup_sort_key(docs, id_col, text_col),
        F.monotonically_increasing_id().alias("serial"),
    )
    ranked_rows, metrics = materialize_and_measure(
        docs.select(_text_digest(docs, text_col), entry.alias("entry")),
        rows=F.count("*"),
    )
    candidates = find_heavy_hitter_candidates(ranked_rows, "text_sha256", counters)
    hot_keys = (
        ranked_rows.join(F.broadcast(candidates), "text_sha256", "left_semi")
        .groupBy("text_sha256")
        .agg(F.count("*").alias("group_size"), F.min("entry").alias("winner"))
        .filter(F.col("group_size") > max(1, metrics["rows"] // counters))
    )
    # The sketch depends on merge order, so materialize the result to give every consumer the same hot keys.
    return ranked_rows, F.broadcast(materialize(hot_keys))


def _text_digest(docs: DataFrame, text_col: str) -> Column:
    normalized = reduce(
        lambda text, char: F.replace(text, F.lit(char)),
        WHITE_SPACE,
        text_or_empty(docs, text_col),
    )
    return F.sha2(normalized, 256).alias("text_sha256")


def _dedup_sort_key(docs: DataFrame, id_col: str, text_col: str) -> Column:
    """Build a struct sort key that orders the canonical row first."""
    text = text_or_empty(docs, text_col)
    return F.struct(
        (-F.length(text)).alias("shortness"),
        docs[id_col].isNull().alias("lacks_id"),
        docs[id_col].alias("doc_id"),
        F.xxhash64(text).alias("text_hash"),
    ).alias("rank")
