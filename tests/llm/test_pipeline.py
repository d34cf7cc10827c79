from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from farehouse.llm.queries import read_table
from farehouse.llm.tokenizing import decode_tokens
from farehouse.sources.scratch import materialize
from tests.comparing import rows
from tests.llm.corpora import (
    COLLIDING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    generate_prose,
    write_corpus,
)

FILTER_STAGES = corpus_pipeline.STAGES[:-1]


def test_each_stage_drops_only_its_target_documents(spark, tmp_path):
    clean_texts = {i: generate_prose(i, 1500) for i in range(60)}
    benchmark_text = generate_prose(1000, 12)
    expected_drops_by_stage = {
        "quality_classifier": {
            100 + i: "BUY NOW!!! $$$ " * (50 + i) for i in range(40)
        },
        "exact_dedup": {200: clean_texts[0], 201: clean_texts[1].replace(" ", "\t", 3)},
        "simhash_near_dedup": {
            300: clean_texts[2] + " more",
            301: "Read " + clean_texts[3],
        },
        "benchmark_decontamination": {
            400: f"{generate_prose(400, 700)} {benchmark_text} {generate_prose(401, 800)}"
        },
    }
    texts_by_id = clean_texts | {
        doc_id: text
        for stage_texts in expected_drops_by_stage.values()
        for doc_id, text in stage_texts.items()
    }
    tables = {
        "documents": [(*row, "en") for row in texts_by_id.items()],
        "labels": [
            (doc_id, int(doc_id < 100))
            for doc_id in (*range(10, 60), *range(100, 140, 2))
        ],
        "benchmark": [(1, benchmark_text)],
    }
    corpus_dir = str(write_corpus(tmp_path, tables))

    docs_df = read_table(spark, corpus_dir, "documents")
    for name, stage in FILTER_STAGES:
        input_rows, docs_df = rows(docs_df), materialize(
            stage(spark, docs_df, corpus_dir)
        )
        assert rows(docs_df) == [
            row for row in input_rows if row[0] not in expected_drops_by_stage[name]
        ]
    assert (
        dict(rows(decode_tokens(corpus_pipeline.run_pipeline(spark, corpus_dir))))
        == clean_texts
    )


@pytest.mark.parametrize(
    ("name", "surviving_ids"),
    [
        ("quality_classifier", [None, None, 1, 2, 3, 4, 5, 6, 6, 7, 7]),
        ("exact_dedup", [None, 3, 4, 5, 6, 7, 7]),
        ("simhash_near_dedup", [None, 1, 4, 5, 6, 7, 7]),
        ("benchmark_decontamination", [None, None, 1, 2, 3, 4, 5, 6, 6, 7]),
        ("sentencepiece_encoding", [None, None, 1, 2, 3, 4, 5, 6, 6, 7, 7]),
    ],
)
def test_stage_handles_edge_case_rows_with_colliding_columns(
    spark, tmp_path, name, surviving_ids
):
    tables = {
        "documents": [(*row, None) for row in EDGE_CASE_ROWS],
        "benchmark": [(1, generate_prose(8)), (None, None)],
    }
    docs_df = read_table(
        spark, str(write_corpus(tmp_path, tables, COLLIDING_COLUMN_NAMES)), "documents"
    )
    result_df = materialize(
        dict(corpus_pipeline.STAGES)[name](spark, docs_df, str(tmp_path))
    )
    assert [doc_id for (doc_id,) in rows(result_df, "doc_id")] == surviving_ids
    if name in dict(FILTER_STAGES):
        assert result_df.dtypes == docs_df.dtypes and Counter(
            rows(result_df)
        ) <= Counter(rows(docs_df))


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run_pipeline(spark, str(write_corpus(tmp_path, {}))).count()
        == 0
    )
