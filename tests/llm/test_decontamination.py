from __future__ import annotations

import re
from random import Random

import pytest

from farehouse.llm.decontamination import (
    build_index,
    contamination_report,
    drop_contaminated,
    find_matches,
)
from farehouse.llm.expected_sql import BENCHMARK_CONTAMINATION
from farehouse.llm.queries import benchmark_contamination
from farehouse.sources.scratch import materialize
from tests.comparing import assert_matches_sql, rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_benchmark_df,
    broadcasts,
    make_documents_df,
    sort_rows,
    generate_prose,
)


def _words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def _brute_force(
    records: list[tuple], benchmark_items: list[tuple], window: int, slop: int
) -> list[tuple]:
    phrases = {
        (item_id, tuple(words[i : i + window]))
        for item_id, text in benchmark_items
        if (words := _words(text))
        for i in range(max(len(words) - window + 1, 1))
    }
    matches = []
    for doc_id, text in set(records):
        words = _words(text)
        for item_id, phrase in phrases:
            for start in (i for i, word in enumerate(words) if word == phrase[0]):
                remaining_words = iter(
                    enumerate(words[start : start + len(phrase) + slop], start + 1)
                )
                end_offsets = [
                    next((end for end, word in remaining_words if word == term), None)
                    for term in phrase
                ]
                if end_offsets[-1]:
                    matches.append(
                        (
                            doc_id,
                            item_id,
                            " ".join(phrase),
                            start,
                            end_offsets[-1],
                            end_offsets[-1] - start - len(phrase),
                        )
                    )
    return sort_rows(matches)


def test_query_matches_reference_sql(spark, data_root):
    report_df = benchmark_contamination(spark, str(data_root / "sf0.01"))
    assert_matches_sql(report_df, data_root / "sf0.01", BENCHMARK_CONTAMINATION)
    assert 0 < report_df.filter("contaminated").count() < report_df.count() / 10


@pytest.mark.parametrize(
    ("window", "slop", "broadcast"), [(4, 0, True), (4, 2, False), (1, 0, True)]
)
def test_find_matches_agrees_with_brute_force(spark, window, slop, broadcast):
    rng = Random(window + slop)

    def generate_text(max_words: int) -> str:
        return " ".join(
            rng.choices(
                ["a", "A,", "a", "b", "b", "c", "é", "É"], k=rng.randint(0, max_words)
            )
        )

    records = [(doc_id, generate_text(40)) for doc_id in range(40)] + [
        (None, generate_text(40)),
        (0, generate_text(40)),
    ]
    benchmark_items = [(item_id, generate_text(7)) for item_id in range(12)] + [
        (12, None),
        (13, "a never b"),
        (None, "c c"),
    ]
    with broadcasts(spark, broadcast):
        matches_df = find_matches(
            make_documents_df(spark, records * 2),
            make_benchmark_df(spark, benchmark_items * 2),
            window=window,
            slop=slop,
        )
        assert (
            rows(matches_df)
            == _brute_force(records, benchmark_items, window, slop)
            != []
        )


def test_overlapping_windows_count_each_word_once_and_partial_windows_do_not_match(
    spark,
):
    item_text = "one two three four five six seven eight nine ten eleven twelve"
    records = [
        (1, f"Well: {item_text.upper()}! Short-item"),
        (2, item_text.replace("three", "3")),
        (3, "short. item " * 3),
    ]
    benchmark_df = make_benchmark_df(
        spark, [(10, item_text), (9, "short item"), (8, "?")]
    )
    report_df = contamination_report(make_documents_df(spark, records), benchmark_df)
    assert rows(report_df) == [
        (1, 15, 14, [9, 10], True),
        (2, 12, 0, [], False),
        (3, 6, 6, [9], True),
    ]


def test_edge_case_rows_are_checked_independently_on_full_text(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    benchmark_df = make_benchmark_df(
        spark, [(1, " ".join(_words(LONG_TEXT)[-10:])), (None, generate_prose(8))]
    )
    hits_by_text = {LONG_TEXT: (10, [1], True), generate_prose(8): (60, [], True)}
    expected = [
        (doc_id, len(_words(text)), *hits_by_text.get(text, (0, [], False)))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert rows(contamination_report(docs_df, benchmark_df)) == sort_rows(expected)
    assert rows(drop_contaminated(docs_df, benchmark_df)) == sort_rows(
        row for row in EDGE_CASE_ROWS if row[1] not in hits_by_text
    )
    assert rows(drop_contaminated(docs_df, benchmark_df.limit(0))) == sort_rows(
        EDGE_CASE_ROWS
    )


def test_tokenizer_splits_on_and_lowercases_only_ascii(spark):
    text = "x".join(
        map(chr, [*range(0x250), 0x212A, 0x2028, 0xFFFF, 0x1F695, 0x10FFFF])
    )
    assert rows(
        build_index(make_documents_df(spark, [(1, text)])), "position", "term"
    ) == list(enumerate([*_words(text), ""]))


def test_materialized_index_is_reusable_across_benchmarks(spark):
    docs_df = make_documents_df(
        spark, [(doc_id, generate_prose(doc_id)) for doc_id in range(5)]
    )
    index_df = materialize(build_index(docs_df))
    for doc_id in (1, 3):
        report_df = contamination_report(
            docs_df,
            make_benchmark_df(spark, [(0, generate_prose(doc_id))]),
            index=index_df,
        )
        assert rows(report_df.filter("contaminated"), "doc_id", "n_hit") == [
            (doc_id, 60)
        ]
