from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from farehouse.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_heavy_hitter_candidates,
)
from farehouse.llm.expected_sql import EXACT_DUPLICATES
from farehouse.llm.queries import exact_copies
from tests.comparing import assert_matches_sql, rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    disable_partition_coalescing,
)


def _brute_force(records: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    """Compute the expected duplicate report and deduplicated rows in plain Python."""
    groups = defaultdict(list)
    for doc_id, text in records:
        groups[re.sub(r"[ \t-\r]", "", text or "")].append((doc_id, text))
    report, deduplicated_rows = [], []
    for normalized_text, members in groups.items():
        members.sort(key=lambda row: (-len(row[1] or ""), row[0] is None, row[0]))
        digest = hashlib.sha256(normalized_text.encode()).hexdigest()
        report += [
            (row[0], members[0][0], len(members), rank == 0, digest)
            for rank, row in enumerate(members)
        ]
        deduplicated_rows.append(members[0])
    return sort_rows(report), sort_rows(deduplicated_rows)


def test_query_matches_reference_sql(spark, data_root):
    assert_matches_sql(
        exact_copies(spark, str(data_root / "sf0.01")),
        data_root / "sf0.01",
        EXACT_DUPLICATES,
    )


@pytest.mark.parametrize("counters", [8, 10_000])
def test_deduplicates_frequent_and_rare_texts_consistently(spark, counters):
    rng = Random(1)
    texts = (
        ["hot text"] * 400
        + ["warm"] * 150
        + [f"rare {rng.randrange(300)}" for _ in range(600)]
    )
    records = [
        (100 + i, text.replace(" ", rng.choice(["", " ", "\r\n", "\x0b"])))
        for i, text in enumerate(texts)
    ]
    records += [
        *EDGE_CASE_ROWS,
        (8, LONG_TEXT + "!"),
        (9, "hot text"),
        *[(10, " hot   text ")] * 3,
        (None, "hot     text"),
    ]

    expected_report, expected_rows = _brute_force(records)
    assert (
        rows(
            find_exact_duplicates(make_documents_df(spark, records), counters=counters)
        )
        == expected_report
    )
    assert (
        rows(
            drop_exact_duplicates(make_documents_df(spark, records), counters=counters)
        )
        == expected_rows
    )


def test_keeps_longest_text_by_code_points_and_breaks_ties_by_smallest_id(spark):
    docs_df = make_documents_df(spark, [(3, "🚕 a"), (2, "🚕a\n"), (1, "🚕a")])
    assert rows(find_exact_duplicates(docs_df), "doc_id", "keep_id", "kept") == [
        (1, 2, False),
        (2, 2, True),
        (3, 2, False),
    ]


def test_heavy_hitter_candidates_are_bounded_and_include_all_frequent_values(spark):
    value_col = F.expr(
        "string(CASE WHEN id % 3 = 0 THEN -1 WHEN id > 50000 THEN -2 ELSE id END) AS value"
    )
    values_df = spark.range(60_000, numPartitions=70).select(value_col)
    candidates = rows(find_heavy_hitter_candidates(values_df, "value", counters=100))
    heavy_hitters = {
        row for row, count in Counter(rows(values_df)).items() if count > 0.07 * 60_000
    }
    assert (
        len(candidates) <= 100
        and len(heavy_hitters) == 2
        and heavy_hitters <= set(candidates)
    )


def test_heavy_hitter_detection_handles_empty_partitions(spark):
    with disable_partition_coalescing(spark):
        assert rows(
            find_heavy_hitter_candidates(
                spark.range(1).selectExpr("string(id) AS value"), "value", 100
            )
        ) == [("0",)]
