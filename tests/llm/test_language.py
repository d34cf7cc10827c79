from __future__ import annotations

import math
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from farehouse.llm.language import START_OF_TEXT, fit_language_model, identify_languages
from farehouse.llm.queries import document_languages, read_table
from tests.builders import make_df
from tests.comparing import rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    generate_prose,
)

LABELLED_SCHEMA = {"doc_id": "bigint", "text": "string", "lang": "string"}


def _code_length(training_texts: list[str], text: str, order: int) -> float:
    """Compute the reference code length in bits, byte by byte, using PPM method C with exclusion."""

    def get_context_pairs(text: str) -> list[tuple[bytes, int]]:
        padded = bytes([START_OF_TEXT] * order) + text.encode()
        return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]

    counts = defaultdict(Counter)
    for context, byte in (
        pair
        for training_text in training_texts
        for pair in get_context_pairs(training_text)
    ):
        for offset in range(order + 1):
            counts[context[offset:]][byte] += 1

    bits = 0.0
    for context, byte in get_context_pairs(text):
        excluded: set[int] = set()
        for symbol_counts in filter(
            None, (counts[context[offset:]] for offset in range(order + 1))
        ):
            total = sum(
                count
                for symbol, count in symbol_counts.items()
                if symbol not in excluded
            ) + len(symbol_counts)
            bits -= math.log2(symbol_counts.get(byte, len(symbol_counts)) / total)
            if byte in symbol_counts:
                break
            excluded |= set(symbol_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference_implementation(spark, monkeypatch, order):
    monkeypatch.setattr("farehouse.llm.language._BYTES_AT_ONCE", 13)
    training_texts = ["abracadabra", "čadra 🚕 abba", generate_prose(1)]
    texts = [*training_texts, "", "a", "abracadabrx zzz ü", generate_prose(2)]
    model = fit_language_model(
        make_df(spark, [(0, text, "xx") for text in training_texts], LABELLED_SCHEMA),
        order=order,
    )
    expected = [_code_length(training_texts, text, order) for text in texts]
    assert model.code_lengths(pa.array(texts))[:, 0] == pytest.approx(expected)

    code_lengths = model.code_lengths(
        pa.array([b"abra", *(b"abra" + bytes([byte]) for byte in range(256))])
    )[:, 0]
    assert sum(2 ** (code_lengths[0] - code_lengths[1:])) == pytest.approx(1)


def test_identifies_held_out_languages_without_label_leakage(
    spark, data_root, tmp_path
):
    docs_df = read_table(spark, str(data_root / "sf0.01"), "documents")
    predictions_df = document_languages(spark, str(data_root / "sf0.01"))
    evaluation_df = predictions_df.join(docs_df, "doc_id")
    assert (
        rows(evaluation_df.filter("held_out"), "avg(int(lang_pred = lang))")[0][0]
        >= 0.95
    )

    mislabelled_df = evaluation_df.selectExpr(
        "doc_id", "text", "if(held_out, 'xx', lang) AS lang"
    )
    mislabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert rows(document_languages(spark, str(tmp_path))) == rows(predictions_df)


def test_handles_edge_case_rows_and_ties(spark):
    training_rows = [
        (1, generate_prose(1), "b"),
        (2, generate_prose(1), "a"),
        (2, generate_prose(1), "a"),
        (3, None, "c"),
        (None, "zzz", None),
    ]
    model = fit_language_model(make_df(spark, training_rows, LABELLED_SCHEMA))
    records = [*EDGE_CASE_ROWS, (8, "12 + 34 🚕")]
    expected = [
        (doc_id, *(("a", 0.5) if any(map(str.isalpha, text or "")) else ("und", 0)))
        for doc_id, text in records
    ]
    assert list(model.trees) == ["a", "b"]
    predictions_df = identify_languages(make_documents_df(spark, records), model)
    assert rows(predictions_df, "doc_id", "lang_pred", "score") == sort_rows(expected)

    untrained_model = fit_language_model(
        make_df(spark, training_rows[3:], LABELLED_SCHEMA)
    )
    assert rows(
        identify_languages(make_documents_df(spark, [(1, "text")]), untrained_model)
    ) == [(1, "und", 0, None)]


def test_prediction_uses_full_text(spark):
    model = fit_language_model(
        make_df(
            spark,
            [(1, generate_prose(1), "a"), (2, "xyzzy qux " * 50, "b")],
            LABELLED_SCHEMA,
        )
    )
    mixed_language_df = make_documents_df(
        spark, [(1, generate_prose(2, 2000) + " xyzzy qux" * 20_000)]
    )
    assert rows(identify_languages(mixed_language_df, model), "lang_pred") == [("b",)]


def test_downsamples_training_data_when_model_exceeds_max_nodes(spark):
    docs_df = make_df(
        spark, [(i, letter, "a") for i, letter in enumerate("abcd")], LABELLED_SCHEMA
    )
    texts = pa.array([*"abcd"])
    capped_model = fit_language_model(
        docs_df, order=0, docs_per_language=4, max_nodes=3
    )
    half_sample_model = fit_language_model(docs_df, order=0, docs_per_language=2)
    assert capped_model.code_lengths(texts) == pytest.approx(
        half_sample_model.code_lengths(texts)
    )
    with pytest.raises(ValueError, match="lower the order"):
        fit_language_model(docs_df, docs_per_language=1, max_nodes=3)
