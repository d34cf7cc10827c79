"""All names, addresses, numbers and credentials in these tests are synthetic."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from farehouse.llm.pii import find_base_spans, detect_pii, mask_pii
from farehouse.llm.pii_examples import generate_synthetic_examples
from farehouse.llm.queries import personal_data, read_table
from farehouse.llm.span_tagger import viterbi_decode, fit_span_tagger, compute_marginals
from tests.comparing import rows
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, make_documents_df, sort_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# A phone number directly followed by another number fails base validation and is left to the tagger.
INJECTED_PII_PATTERN = r'(?i)(?P<secret>(?<=token = ")[0-9a-f]{40}|AKIA[0-9A-Z]{16})|(?P<telephone>\(\d{3}\) \d{3}-\d{4})'


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_span_tagger(generate_synthetic_examples(spark))


def _reference_base_spans(text: str) -> Iterator[tuple[int, int, str]]:
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(char) for char in reversed(match[0]) if char.isdigit()]
            luhn_sum = sum(digits[::2]) + sum(
                2 * digit - 9 * (digit > 4) for digit in digits[1::2]
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 14 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 10 <= len(digits) <= 15)
            ):
                yield *match.span(), kind


def _segmentations(
    num_tokens: int, max_span_length: int, num_kinds: int, start: int = 0
) -> Iterator[list[tuple[int, int, int]]]:
    if start == num_tokens:
        yield []
        return
    yield from _segmentations(num_tokens, max_span_length, num_kinds, start + 1)
    for end in range(start + 1, min(start + max_span_length, num_tokens) + 1):
        for remaining_spans in _segmentations(
            num_tokens, max_span_length, num_kinds, end
        ):
            yield from (
                [(start, end, kind), *remaining_spans] for kind in range(num_kinds)
            )


def test_base_spans_match_reference_patterns():
    rng, seen_kinds = Random(0), set()
    fragments = [
        *"0129..- +@a(é",
        "255",
        "256",
        "0001",
        "1.2.3",
        "4111 1111 1111 1111",
        "+1 555 010 0199",
        "x@y.z",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(12)))
        assert list(find_base_spans(text)) == list(_reference_base_spans(text))
        seen_kinds |= {kind for _, _, kind in find_base_spans(text)}
    assert seen_kinds == set(REFERENCE_PATTERNS)


def test_query_keeps_base_spans_and_adds_only_secrets_and_missed_phones(
    spark, data_root
):
    corpus_dir = str(data_root / "sf0.1")
    texts_by_id = dict(
        rows(read_table(spark, corpus_dir, "documents"), "doc_id", "coalesce(text, '')")
    )
    result_rows = personal_data(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in result_rows) == list(texts_by_id)
    for row in result_rows:
        base_spans = sorted(
            _reference_base_spans(texts_by_id[row.doc_id]), key=lambda span: span[0]
        )
        serialized_base_spans = [
            f"{kind}:{start}:{end}" for start, end, kind in base_spans
        ]
        serialized_tagger_spans = [
            f"{match.lastgroup}:{match.start()}:{match.end()}"
            for match in re.finditer(INJECTED_PII_PATTERN, texts_by_id[row.doc_id])
            if not any(
                start < match.end() and match.start() < end
                for start, end, _ in base_spans
            )
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_base_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span[2] == kind for span in base_spans)
            for kind in REFERENCE_PATTERNS
        )
        assert set(filter(None, row.spans.split(","))) == {
            *serialized_base_spans,
            *serialized_tagger_spans,
        }


@pytest.mark.parametrize("seed", range(5))
def test_marginals_and_viterbi_match_brute_force(seed):
    num_tokens, max_span_length, num_kinds = 6, 3, 2
    rng = np.random.default_rng(seed)
    scores = rng.normal(-0.5, 1, (num_tokens, max_span_length, 1, num_kinds))
    transitions = rng.normal(0, 1, (num_kinds, num_kinds))
    scores[np.add.outer(range(num_tokens), range(max_span_length)) >= num_tokens] = (
        -np.inf
    )

    def count_features(path: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
        segment_mask = np.zeros(scores.shape, bool)
        transition_counts = np.zeros_like(transitions)
        for start, end, kind in path:
            segment_mask[start, end - start - 1, 0, kind] = True
        for left, right in pairwise(path):
            transition_counts[left[2], right[2]] += left[1] == right[0]
        return segment_mask, transition_counts

    paths = list(_segmentations(num_tokens, max_span_length, num_kinds))
    path_features = list(map(count_features, paths))
    weights = np.exp(
        [
            scores[segment_mask].sum() + (transition_counts * transitions).sum()
            for segment_mask, transition_counts in path_features
        ]
    )
    for marginals, counts in zip(
        compute_marginals(scores, transitions), zip(*path_features)
    ):
        assert marginals == pytest.approx(np.average(counts, axis=0, weights=weights))

    finite_indices = zip(*np.nonzero(np.isfinite(scores)))
    scored_spans = [
        (start + length_idx + 1, start, kind, scores[start, length_idx, 0, kind])
        for start, length_idx, _, kind in finite_indices
    ]
    assert viterbi_decode(scored_spans, transitions) == paths[weights.argmax()]


def test_tags_unseen_examples_with_exact_boundaries_and_kinds(spark, tagger):
    examples = generate_synthetic_examples(spark, 1500, first_seed=10**6).collect()
    detected_df = detect_pii(
        make_documents_df(spark, enumerate(row.text for row in examples)), tagger
    )
    predicted_spans = {
        (doc_id, *span[:3])
        for doc_id, spans in detected_df.collect()
        for span in spans
        if not span.is_base
    }
    expected_spans = {
        (doc_id, *span) for doc_id, row in enumerate(examples) for span in row.spans
    }
    assert len(predicted_spans & expected_spans) >= 0.9 * max(
        len(predicted_spans), len(expected_spans)
    )


def test_masks_pii_and_preserves_other_text(spark, tagger):
    expected_by_input = {
        "🚕 Ask Dr. Mira Holt,\nor mira@example.org.": "🚕 Ask Dr. <PERSON>,\nor <EMAIL>.",
        "Send it to 12 Birch Hill Road, call (555) 010-0199": "Send it to <ADDRESS>, call <TELEPHONE>",
        "mira [at] example [dot] org from 192.0.2.1": "<MAILBOX> from <IP>",
        "Mrs. O'Hara was born on May 3, 1961.": "Mrs. <PERSON> was born on <BIRTHDATE>.",
        "host 2001:db8:85a3:0:0:8a2e:370:7334 with password: meadow7": "host <IPV6> with password: <SECRET>",
        "4111111111111111@example.org": "<EMAIL>",
        'if x == y: s[i] = f1(0x20, "utf8")': None,
        "Version 2.10 of the Grand Atlas costs $15.99 since 2020-03-04.": None,
    }
    actual = rows(
        mask_pii(make_documents_df(spark, enumerate(expected_by_input)), tagger),
        "doc_id",
        "text",
    )
    assert [text for _, text in actual] == [
        masked or original for original, masked in expected_by_input.items()
    ]


def test_handles_edge_case_rows_and_detects_pii_at_end_of_long_text(spark, tagger):
    long_texts = [LONG_TEXT, "a" * 300_000, "7" * 300_000, "1, " * 30_000]
    records = [*EDGE_CASE_ROWS, *((10, f"{text} x@example.org") for text in long_texts)]
    expected = [(doc_id, []) for doc_id, _ in EDGE_CASE_ROWS]
    expected += [
        (10, [(len(text) + 1, len(text) + 14, "email", True)]) for text in long_texts
    ]
    assert rows(detect_pii(make_documents_df(spark, records), tagger)) == sort_rows(
        expected
    )


def test_untrained_tagger_yields_only_base_spans(spark):
    unlabelled_df = spark.createDataFrame(
        [(None, None), ("text 1", None)], generate_synthetic_examples(spark).schema
    )
    detected_df = detect_pii(
        make_documents_df(spark, [(1, "Dr. Mira Holt 192.0.2.1")]),
        fit_span_tagger(unlabelled_df),
    )
    assert rows(detected_df) == [(1, [(14, 23, "ip", True)])]
