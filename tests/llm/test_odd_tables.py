"""Test every query on empty tables and on tables with edge-case rows and extra columns whose names collide."""

from __future__ import annotations

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.llm import queries
from farehouse.llm.html_text import extract_main_text
from farehouse.llm.sharding import assign_shards
from tests.comparing import rows
from tests.llm.corpora import (
    COLLIDING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    make_documents_df,
    write_corpus,
)

NATIVE_QUERIES = [
    queries.exact_copies,
    queries.benchmark_contamination,
    queries.formatted_chats,
    queries.document_shards,
]
NON_NATIVE_QUERIES = [
    queries.piece_tokens,
    queries.document_languages,
    queries.near_copies,
    queries.personal_data,
    queries.page_texts,
    queries.quality_scores,
]


@pytest.fixture(scope="module")
def folders(tmp_path_factory) -> dict[str, Path]:
    tables = {
        "documents": [
            (*row, lang) for row, lang in zip(EDGE_CASE_ROWS, ["en", None, "de"] * 4)
        ],
        "benchmark": EDGE_CASE_ROWS[:4] + EDGE_CASE_ROWS[-3:],
        "labels": [(1, 0), (5, 1), (6, 1), (6, None), (None, 0)],
        "pages": [(page_id, None, text) for page_id, text in EDGE_CASE_ROWS],
        "conversations": [
            (conv_id, None, None, text) for conv_id, text in EDGE_CASE_ROWS
        ],
    }
    return {
        "empty": write_corpus(tmp_path_factory.mktemp("empty"), {}),
        "plain": write_corpus(tmp_path_factory.mktemp("plain"), tables),
        "clashing": write_corpus(
            tmp_path_factory.mktemp("clashing"), tables, COLLIDING_COLUMN_NAMES
        ),
    }


@pytest.mark.parametrize("query", NATIVE_QUERIES + NON_NATIVE_QUERIES)
def test_query_handles_empty_tables_and_ignores_extra_columns(
    spark, folders, monkeypatch, query
):
    if query in NATIVE_QUERIES:
        original_write = type(spark.range(0)).write

        def write_with_native_plan_check(df: DataFrame):
            assert not re.search(
                "Python|Arrow|Pandas|ExistingRDD",
                df._jdf.queryExecution().sparkPlan().toString(),
            )
            return original_write.fget(df)

        monkeypatch.setattr(
            type(spark.range(0)), "write", property(write_with_native_plan_check)
        )

    empty_df, baseline_df, colliding_df = (
        query(spark, str(corpus_dir)) for corpus_dir in folders.values()
    )
    baseline_df.write.format("noop").mode("append").save()
    assert rows(empty_df) == [] and empty_df.dtypes == baseline_df.dtypes
    assert rows(colliding_df) == rows(baseline_df) != []
    assert "held_out" not in baseline_df.columns or (None,) not in rows(
        baseline_df, "held_out"
    )
    assert query is queries.formatted_chats or baseline_df.count() == len(
        EDGE_CASE_ROWS
    )


def test_passthrough_operators_overwrite_only_their_output_columns(spark):
    input_df = make_documents_df(spark, [(1, "<p>Hello")]).select(
        "*", *(F.lit(name).alias(name) for name in COLLIDING_COLUMN_NAMES)
    )
    input_row = input_df.first().asDict()
    assert assign_shards(input_df, [1]).first().asDict() == {
        **input_row,
        "shard": 0,
        "slot": 0,
    }
    assert extract_main_text(input_df, html_col="text").first().asDict() == {
        **input_row,
        "text": "Hello",
    }
