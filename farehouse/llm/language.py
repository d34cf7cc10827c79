"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts up to `order` bytes long. A byte is encoded in the longest context in which it
was observed, plus an escape cost for every longer context (method C, with exclusion). Counts are not updated during
scoring. The predicted language is the one that encodes the text in the fewest bits.

A byte n-gram is packed into one integer: a leading 1 bit, then the bytes, oldest first. Its context is `ngram >> 8`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.llm.batches import flatten_text_bytes, map_last_column, split_batch
from farehouse.llm.documents import text_or_empty, select_utf8_texts
from farehouse.llm.spreading import sample_per_group
from farehouse.sources.scratch import materialize_and_measure

UNDETERMINED = "und"
# This byte never occurs in UTF-8, so it can pad the context before the start of a text.
START_OF_TEXT = 0xFF
_BYTES_AT_ONCE = 1 << 20


class ContextTree:
    """Symbol and escape costs in bits, precomputed from one language's n-gram counts."""

    def __init__(self, ngrams: np.ndarray, lengths: np.ndarray, counts: np.ndarray):
        self._grams = pd.Index(ngrams)
        context_ids, contexts = pd.factorize(ngrams >> 8)
        self._contexts = pd.Index(contexts)
        escape_counts = np.bincount(context_ids)
        totals = np.bincount(context_ids, counts) + escape_counts
        symbol_probs = counts / totals[context_ids]
        self._symbol_bits = -np.log2(symbol_probs)

        # An escape excludes the context's own symbols, so the next shorter context is renormalized over the rest.
        backoff_probs = np.where(
            lengths > 1,
            symbol_probs[self._grams.get_indexer(_ngram_suffix(ngrams, lengths - 1))],
            1 / 256,
        )
        remaining_mass = 1 - np.bincount(context_ids, backoff_probs)
        # The last entry is for unseen contexts (index -1), which have zero escape cost.
        self._escape_bits = np.append(
            -np.log2(escape_counts / totals / remaining_mass), 0.0
        )

    def code_lengths(self, ngrams: np.ndarray, order: int) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding `order` bytes."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for length in range(order + 1, 0, -1):
            keys = _ngram_suffix(ngrams[pending], length)
            indices = self._grams.get_indexer(keys)
            seen = indices >= 0
            bits[pending[seen]] += self._symbol_bits[indices[seen]]
            pending = pending[~seen]
            bits[pending] += self._escape_bits[
                self._contexts.get_indexer(keys[~seen] >> 8)
            ]
        bits[pending] += 8
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """A PPM model with one context tree per language, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the total code length in bits of each text (rows) in each language (columns)."""
        bits = np.zeros((len(texts), len(self.trees)))
        for ngrams, offsets in _grams(texts, self.order):
            ngram_ids, unique_ngrams = pd.factorize(ngrams)
            nonempty_rows = np.flatnonzero(np.diff(offsets))
            for column, tree in enumerate(self.trees.values()):
                bits_per_byte = tree.code_lengths(unique_ngrams, self.order)[ngram_ids]
                bits[nonempty_rows, column] += np.add.reduceat(
                    bits_per_byte, offsets[nonempty_rows]
                )
        return bits


def fit_language_model(
    docs: DataFrame,
    *,
    order: int = 3,
    docs_per_language: int = 2000,
    max_nodes: int = 4_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit a PPM model on the full texts of at most `docs_per_language` rows per language.

    The trees are sent to every task, so their nodes are counted before being collected to the driver. The hash-based
    sample is halved until there are at most `max_nodes`. Duplicate rows count once, rows with a null language are
    skipped, and languages with only null or empty texts are omitted.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must be from 0 to 6")
    labelled_docs = docs.where(docs[lang_col].isNotNull()).select(
        docs[id_col].alias("doc_id"),
        docs[lang_col].cast("string").alias("lang"),
        text_or_empty(docs, text_col).alias("text"),
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (chunk for batch in batches for chunk in split_batch(batch)):
            for lang in chunk["lang"].unique():
                for ngrams, _ in _grams(
                    chunk["text"].filter(pc.equal(chunk["lang"], lang)), order
                ):
                    ngrams, counts = np.unique(ngrams, return_counts=True)
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(ngrams)),
                            "gram": ngrams,
                            "n": counts,
                        }
                    )

    def build_node_counts(sample_size: int) -> DataFrame:
        if sample_size < 1:
            raise ValueError(
                f"Not even one text of each language fits into {max_nodes} nodes; lower the order"
            )
        nodes, metrics = materialize_and_measure(
            sample_per_group(labelled_docs.where("text != ''"), "lang", sample_size)
            .select("lang", F.col("text").cast("binary"))
            .mapInArrow(count_ngrams, "lang string, gram long, n long")
            .withColumn("length", F.explode(F.sequence(F.lit(1), F.lit(order + 1))))
            .withColumn(
                "gram",
                F.expr("gram % shiftleft(1L, 8 * length) + shiftleft(1L, 8 * length)"),
            )
            .groupBy("lang", "gram", "length")
            .agg(F.sum("n").alias("n")),
            nodes=F.count("*"),
        )
        return (
            nodes
            if metrics["nodes"] <= max_nodes
            else build_node_counts(sample_size // 2)
        )

    counts = build_node_counts(docs_per_language).toArrow().sort_by("gram")
    trees = {}
    for lang in sorted(counts["lang"].unique().to_pylist()):
        lang_counts = counts.filter(pc.equal(counts["lang"], lang))
        trees[lang] = ContextTree(
            *(
                lang_counts[name].to_numpy().astype(np.int64)
                for name in ("gram", "length", "n")
            )
        )
    return LanguageModel(order, trees)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Predict each row's language, returning `doc_id`, `lang_pred`, its `score` and the full text's `bits_per_byte`.

    The score is the posterior probability under a uniform prior. Ties are broken by language name. Text that is null
    or has no letters is labelled `und` with score 0, as is all text if the model has no languages. Null and duplicate
    ids pass through, other columns are ignored, and empty input returns no rows.
    """
    languages = np.array(list(model.trees), object)

    def predict_batch(texts: pa.Array) -> list:
        if not model.trees:
            return [
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                [None] * len(texts),
            ]
        bits = model.code_lengths(texts)
        min_bits = bits.min(axis=1)
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        return [
            np.where(has_letter, languages[bits.argmin(axis=1)], UNDETERMINED),
            has_letter / np.exp2(min_bits[:, None] - bits).sum(axis=1),
            pa.array(
                min_bits / pc.binary_length(texts).to_numpy().clip(1), mask=~has_letter
            ),
        ]

    output_schema = "lang_pred string, score double, bits_per_byte double"
    return map_last_column(
        select_utf8_texts(docs, id_col, text_col), predict_batch, output_schema
    )


def _grams(texts: pa.Array, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield packed n-grams and text boundary offsets in chunks of bounded size.

    Each n-gram is a byte and the preceding `order` bytes, without the leading 1 bit. Texts outside a chunk have an
    empty offset range in that chunk.
    """
    data, offsets = flatten_text_bytes(texts)
    for chunk_start in range(0, len(data), _BYTES_AT_ONCE):
        overlap = min(chunk_start, order)
        shifted_bytes = data[chunk_start - overlap : chunk_start + _BYTES_AT_ONCE]
        text_starts = offsets - chunk_start + overlap
        ngrams = shifted_bytes.astype(np.int64)
        for lag in range(1, order + 1):
            shifted_bytes = np.roll(shifted_bytes, 1)
            shifted_bytes[
                text_starts[(text_starts >= 0) & (text_starts < len(shifted_bytes))]
            ] = START_OF_TEXT
            ngrams |= np.left_shift(shifted_bytes, 8 * lag, dtype=np.int64)
        yield ngrams[overlap:], (offsets - chunk_start).clip(0, len(ngrams) - overlap)


def _ngram_suffix(ngrams: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    leading_bit = 1 << (8 * length)
    return ngrams & (leading_bit - 1) | leading_bit
