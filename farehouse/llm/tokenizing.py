"""Encode text to SentencePiece token ids and decode it back. Neither operation requires a shuffle."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.llm.batches import flatten_text_bytes, map_last_column
from farehouse.llm.documents import select_utf8_texts
from farehouse.llm.transducer import PieceTransducer, compile_model

DEFAULT_MODEL_NAME = "piece_bpe_32k.model"
_SEGMENT_CACHE_BYTES = 4 << 20


def encode_texts(
    docs_df: DataFrame,
    model_path: str | None = None,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document in full, returning `doc_id`, `token_ids`, `n_tokens` and `round_trip`.

    `model_path` is a file on the submitting machine and defaults to `piece_bpe_32k.model` in `$TOKENIZER_DIR`.

    `round_trip` indicates whether the ids decode back to the text. It is false only where the model's normaliser is
    lossy, for example when it treats a literal U+2581 as a space.

    Null text is treated as empty and has no tokens. Control pieces such as `<s>` are encoded as plain text, and invalid
    UTF-8 is replaced with U+FFFD. Null and duplicate document ids pass through, other columns are ignored, and empty
    input returns no rows.
    """
    transducer, piece_bytes = _load_model(model_path)
    encoder = _CachingEncoder(transducer)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = encoder(texts)
        decoded = pa.array(
            _decode(ids, piece_bytes, transducer.normalise.prefix), texts.type
        )
        return [ids, pc.list_value_length(ids), pc.equal(decoded, texts)]

    output_schema = "token_ids array<int>, n_tokens int, round_trip boolean"
    return map_last_column(
        select_utf8_texts(docs_df, id_col, text_col), encode_batch, output_schema
    )


def decode_tokens(
    df: DataFrame,
    model_path: str | None = None,
    *,
    id_col: str = "doc_id",
    ids_col: str = "token_ids",
) -> DataFrame:
    """Decode each row's token ids, returning `doc_id` and `text`.

    A null list is treated as empty. Control ids are dropped, null and out-of-range ids decode to the unknown piece's
    placeholder, and byte pieces that form invalid UTF-8 decode to U+FFFD. Rows are otherwise handled as in
    `encode_texts`.
    """
    transducer, piece_bytes = _load_model(model_path)
    prefix = transducer.normalise.prefix
    ids_df = df.select(
        df[id_col].alias("doc_id"),
        F.coalesce(df[ids_col], F.array()).cast("array<long>"),
    )
    return map_last_column(
        ids_df, lambda ids: [_decode(ids, piece_bytes, prefix)], "text string"
    )


class _CachingEncoder:
    """Encodes each distinct segment once and caches the first few megabytes of segments for the rest of the task."""

    def __init__(self, transducer: PieceTransducer):
        self._transducer = transducer
        self._segments = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        segments, text_offsets = self._transducer.split(
            self._transducer.normalise(texts)
        )
        n_cached = len(self._segments)
        dict_array = pa.concat_arrays([self._segments, segments]).dictionary_encode()
        ids = pa.concat_arrays(
            [self._ids, self._transducer.encode(dict_array.dictionary[n_cached:])]
        )
        if dict_array.dictionary.nbytes <= _SEGMENT_CACHE_BYTES:
            self._segments, self._ids = dict_array.dictionary, ids
        ordered_ids = ids.take(dict_array.indices[n_cached:])
        return pa.ListArray.from_arrays(
            ordered_ids.offsets.take(text_offsets), ordered_ids.values
        )


def _decode(ids: pa.ListArray, piece_bytes: pa.Array, prefix: str) -> list[str]:
    flat = ids.flatten().fill_null(-1).to_numpy()
    unk_idx = len(piece_bytes) - 1
    data, token_offsets = flatten_text_bytes(
        piece_bytes.take(np.where((flat >= 0) & (flat < unk_idx), flat, unk_idx))
    )
    offsets = ids.offsets.to_numpy()
    return [
        data[start:end].tobytes().decode(errors="replace").removeprefix(prefix)
        for start, end in pairwise(token_offsets[offsets - offsets[0]])
    ]


def _load_model(model_path: str | None) -> tuple[PieceTransducer, pa.Array]:
    return _compile_cached(
        Path(
            model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_NAME)
        ).read_bytes()
    )


_compile_cached = lru_cache(maxsize=2)(compile_model)
