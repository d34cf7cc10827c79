"""Test the transducer against SentencePiece, which computes the same token IDs using BPE merges or a unigram lattice."""

from __future__ import annotations

import os
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from farehouse.llm.queries import piece_tokens, read_table
from farehouse.llm.tokenizing import DEFAULT_MODEL_NAME, decode_tokens, encode_texts
from tests.comparing import rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    generate_prose,
)


@pytest.fixture(scope="module")
def model_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_NAME)


def _reference_token_ids(model_file: Path, records: list[tuple]) -> list[tuple]:
    processor = SentencePieceProcessor(model_file=str(model_file))
    return sort_rows((doc_id, processor.encode(text or "")) for doc_id, text in records)


def _random_documents() -> list[tuple]:
    rng = Random(0)
    fragments = [
        *"aaeinrst  \n\t.=-1é中🚕́",
        "the",
        "ing",
        "    ",
        "<s>",
        "<0x41>",
        "▁",
    ]
    return [
        (100 + i, "".join(rng.choices(fragments, k=rng.randrange(40))))
        for i in range(3000)
    ]


def test_sample_documents_match_sentencepiece_ids_and_round_trip(
    spark, data_root, model_file
):
    corpus_dir = str(data_root / "sf0.01")
    encoded_df = piece_tokens(spark, corpus_dir)
    records = rows(read_table(spark, corpus_dir, "documents"), "doc_id", "text")
    assert rows(encoded_df) == [
        (doc_id, token_ids, len(token_ids), True)
        for doc_id, token_ids in _reference_token_ids(model_file, records)
    ]
    assert rows(decode_tokens(encoded_df)) == [
        (doc_id, text or "") for doc_id, text in records
    ]


def test_edge_case_texts_match_sentencepiece_ids(spark, model_file):
    records = [
        *EDGE_CASE_ROWS,
        *_random_documents(),
        (10, "a" * 5001),
        (11, " " * 1000),
        (12, "thein" * 2000),
    ]
    records += [(13, "été中🚕привет" * 30_000)]
    encoded_df = encode_texts(make_documents_df(spark, records))
    assert rows(encoded_df, "doc_id", "token_ids") == _reference_token_ids(
        model_file, records
    )
    assert rows(encoded_df.filter("NOT round_trip"), "doc_id") == [
        (doc_id,) for doc_id, text in records if "▁" in (text or "")
    ]


def test_unigram_model_returns_most_likely_segmentation(spark, model_file, tmp_path):
    model = ModelProto.FromString(model_file.read_bytes())
    rng = Random(0)
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    model.normalizer_spec.remove_extra_whitespaces = True
    for piece in model.pieces:
        piece.score = -rng.uniform(2, 12)
    (path := tmp_path / "unigram.model").write_bytes(model.SerializeToString())

    records = [(i, f"  {generate_prose(i)}  🚕 é ") for i in range(200)]
    encoded_df = encode_texts(make_documents_df(spark, records), str(path))
    assert rows(encoded_df, "doc_id", "token_ids") == _reference_token_ids(
        path, records
    )


def test_rejects_model_without_byte_fallback(spark, model_file, tmp_path):
    model = ModelProto.FromString(model_file.read_bytes())
    model.trainer_spec.byte_fallback = False
    (path := tmp_path / "lossy.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="byte fallback"):
        encode_texts(make_documents_df(spark, []), str(path))


def test_decoding_handles_malformed_input(spark, model_file):
    # The token IDs and UTF-8 bytes are deliberately invalid.
    word_id, lead_byte_id = map(
        SentencePieceProcessor(model_file=str(model_file)).piece_to_id,
        ("▁the", "<0xC3>"),
    )
    token_sequences = [
        None,
        [],
        [1, word_id, 2],
        [word_id, None, -1, 10**6],
        [word_id, lead_byte_id],
    ]
    decoded_df = decode_tokens(
        spark.createDataFrame(
            list(enumerate(token_sequences)), "doc_id long, token_ids array<int>"
        )
    )
    assert [text for _, text in rows(decoded_df)] == [
        "",
        "",
        "the",
        "the ⁇  ⁇  ⁇ ",
        "the�",
    ]

    invalid_utf8_df = spark.range(1).select(
        F.col("id").alias("doc_id"), F.expr("string(X'61FF62') AS text")
    )
    assert rows(decode_tokens(encode_texts(invalid_utf8_df))) == [(0, "a�b")]
