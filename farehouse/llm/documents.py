"""Shared helpers for selecting document columns and joining operator results back to the source rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.llm.spreading import broadcast_if_small


def text_or_empty(docs: DataFrame, text_col: str) -> Column:
    """Return the text column cast to string, with nulls replaced by the empty string."""
    return F.coalesce(docs[text_col].cast("string"), F.lit(""))


def row_key(docs: DataFrame, id_col: str, text_col: str) -> Column:
    """Build a null-safe join key: a struct of `doc_id` and a text hash that distinguishes rows sharing an id."""
    return F.struct(
        docs[id_col].alias("doc_id"),
        F.xxhash64(text_or_empty(docs, text_col)).alias("text_hash"),
    )


def select_keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only `doc` (the `row_key`) and `text`, to avoid name collisions with an operator's own columns."""
    return docs.select(
        row_key(docs, id_col, text_col).alias("doc"),
        text_or_empty(docs, text_col).alias("text"),
    )


def select_utf8_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only `doc_id` and `text`, replacing invalid UTF-8 with U+FFFD so that Python can decode the text."""
    return docs.select(
        docs[id_col].alias("doc_id"),
        F.make_valid_utf8(text_or_empty(docs, text_col)).alias("text"),
    )


def exclude_by_row_key(
    docs: DataFrame, exclusions: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Anti-join `docs` by `row_key` against the `doc` column of `exclusions`, preserving all columns."""
    keys = broadcast_if_small(exclusions.select("doc").distinct())
    return docs.join(keys, row_key(docs, id_col, text_col) == keys["doc"], "left_anti")
