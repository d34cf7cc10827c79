"""Semi-Markov conditional random field (CRF) that labels whole spans of a line instead of individual tokens.

A line is segmented into entities of at most `MAX_TOKENS` tokens and single non-entity tokens, which score zero. An
entity's score is the sum of its span-level feature weights for its label, plus a transition weight if it immediately
follows another entity. Dynamic programming over span end positions selects all boundaries and labels jointly.

A span is a candidate if it contains an anchor (see `ANCHOR_PATTERN`): a digit, an address marker, a value after a
field name, or a capitalised word mid-sentence or after a title. Lines with no anchor have no entities and can be
skipped.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.llm.spreading import sample_per_group
from farehouse.sources.scratch import materialize

MAX_TOKENS = 15
# The last character of a match is the anchor. The pattern behaves the same in the Python and Arrow regex engines.
ANCHOR_PATTERN = (
    r"""[0-9]+|@| dot |[\[(](?:at|dot)|[:=] ?["']?\w"""
    r"|(?:[a-zß-ÿ,]|\b(?:Mr|Mrs|Ms|Dr|Prof|Sr|Sra)\.) [A-ZÀ-Þ][a-zß-ÿ']"
)

Span = tuple[int, int, str]

_TOKEN = re.compile(r"\w+|\n|[^\w\s]")
_SPAN_START_BATCH_SIZE = 8192
_HASH_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)
_BATCH_LINES, _LEARNING_RATE = 32, 0.3


class TokenizedLines:
    """Concatenated tokens of a batch of lines. Newlines are also tokens and pad each line with neutral context."""

    def __init__(
        self, lines: Sequence[str], taken: Iterable[tuple[int, int, int]] = ()
    ):
        """Tokenize `lines`. `taken` lists the (line, start, end) character ranges that entities must not overlap."""
        text = "\n\n".join(["", *(line.replace("\n", " ") for line in lines), ""])
        self.line_starts = np.cumsum([2, *(len(line) + 2 for line in lines)])
        vocabulary: dict[str, int] = {}
        tokens = (
            (match.start(), vocabulary.setdefault(match[0], len(vocabulary)))
            for match in _TOKEN.finditer(text)
        )
        self.start, token_ids = np.fromiter(tokens, (np.int64, 2)).T.copy()
        features = np.array(list(map(_token_features, vocabulary))).T
        length, self.word, self.shape, digits, is_word, can_start, is_break = (
            column[token_ids] for column in features
        )
        self.end = self.start + length
        self.first_tokens = np.searchsorted(self.start, self.line_starts)

        blocked = is_break.astype(bool)
        for line, start, end in taken:
            blocked[slice(*self.tokens_of(line, start, end))] = True
        is_anchor = np.zeros(len(token_ids), bool)
        anchors = np.fromiter(
            (match.end() - 1 for match in re.finditer(ANCHOR_PATTERN, text, re.ASCII)),
            np.int64,
        )
        is_anchor[np.searchsorted(self.start, anchors, "right") - 1] = True

        self._opens = can_start.astype(bool)
        self._closes = is_word.astype(bool)
        self._blocked, self._anchors, self._digits = (
            np.append(0, x.cumsum()) for x in (blocked, is_anchor, digits)
        )
        self._touches = np.append(False, self.start[1:] == self.end[:-1])
        self._touching = np.append(0, self._touches.cumsum())
        self._plain_words = np.append(
            0, (self.shape == _token_features("word")[2]).cumsum()
        )
        self._last_word = np.maximum.accumulate(
            np.where(is_word | is_break, np.arange(len(token_ids)), 0)
        )

    def tokens_of(self, line: int, start: int, end: int) -> tuple[int, int]:
        """Return the token range that overlaps the given character range of a line."""
        offset = self.line_starts[line]
        return np.searchsorted(self.end, offset + start, "right"), np.searchsorted(
            self.start, offset + end
        )

    def candidates(
        self, low: int, high: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start token, length and feature hashes of each candidate span starting in tokens [low, high)."""
        start = low + np.flatnonzero(self._opens[low:high])
        shape_hash = self.shape[start]
        spans = []
        for size in range(1, MAX_TOKENS + 1):
            unblocked = self._blocked[start + size] == self._blocked[start]
            start = start[unblocked]
            shape_hash = shape_hash[unblocked]
            is_candidate = (
                self._anchors[start + size] > self._anchors[start]
            ) & self._closes[start + size - 1]
            spans.append(
                (
                    start[is_candidate],
                    np.full(is_candidate.sum(), size),
                    shape_hash[is_candidate],
                )
            )
            shape_hash = (
                shape_hash * _HASH_MULTIPLIER
                + 2 * self.shape[start + size]
                + self._touches[start + size]
            )
        start, size, shape_hash = map(np.concatenate, zip(*spans))
        return start, size, self._features(start, start + size, shape_hash)

    def _features(
        self, start: np.ndarray, end: np.ndarray, shape_hash: np.ndarray
    ) -> np.ndarray:
        """Return a row of feature hashes per span. `shape_hash` covers its token shapes and the spaces between them."""
        word, shape, last = self.word, self.shape, end - 1
        prev_word_idx = self._last_word[start - 1]
        columns = (
            np.zeros_like(start),
            end - start,
            (end - start) * _HASH_MULTIPLIER
            + self._touching[end]
            - self._touching[start + 1],
            shape_hash,
            self._digits[end] - self._digits[start],
            np.minimum(self._plain_words[end] - self._plain_words[start], 5),
            shape[start] * _HASH_MULTIPLIER + shape[last],
            word[start],
            word[last],
            word[np.minimum(start + 1, last)],
            word[self._last_word[np.maximum(last - 1, start)]],
            word[prev_word_idx],
            word[prev_word_idx] * _HASH_MULTIPLIER
            + word[self._last_word[prev_word_idx - 1]],
            word[prev_word_idx] * _HASH_MULTIPLIER + shape[start],
            word[prev_word_idx] * _HASH_MULTIPLIER + shape[start - 1],
            word[prev_word_idx] * _HASH_MULTIPLIER
            + 2 * (end - start)
            + (self._digits[end] > self._digits[start]),
            2 * shape[start - 1] + self._touches[start],
            2 * shape[end] + self._touches[end],
            (2 * shape[end] + self._touches[end + 1]) * _HASH_MULTIPLIER
            + shape[end + 1],
        )
        return np.column_stack(columns) * _HASH_MULTIPLIER + np.arange(len(columns))


@dataclass(frozen=True)
class SpanTagger:
    """Trained tagger. `weights` is a `features` x `kinds` matrix with a final row of zeros for unseen features."""

    kinds: Sequence[str]
    features: pd.Index
    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        return sum(
            self.weights[self.features.get_indexer(column)] for column in features.T
        )

    def tag(self, lines: TokenizedLines) -> list[tuple[int, Span]]:
        """Return (line index, span) for each entity in the highest-scoring segmentation.

        Spans that cannot score above zero even with the best transitions on both sides would lose to non-entity
        tokens, so pruning them does not affect the result.
        """
        min_score = -2 * self.transitions.max(initial=0)
        spans = []
        for batch_start in range(0, len(lines.start), _SPAN_START_BATCH_SIZE):
            first, size, features = lines.candidates(
                batch_start, batch_start + _SPAN_START_BATCH_SIZE
            )
            scores = self.scores(features)
            row, label = np.nonzero(scores > min_score)
            spans += zip(
                *(
                    x.tolist()
                    for x in (
                        first[row] + size[row],
                        first[row],
                        label,
                        scores[row, label],
                    )
                )
            )
        entities = []
        for first, stop, label in viterbi_decode(spans, self.transitions.tolist()):
            line = np.searchsorted(lines.first_tokens, first, "right") - 1
            start, end = (
                int(pos - lines.line_starts[line])
                for pos in (lines.start[first], lines.end[stop - 1])
            )
            entities.append((line, (start, end, self.kinds[label])))
        return entities


def viterbi_decode(
    spans: list[tuple[int, int, int, float]], transitions: Sequence[Sequence[float]]
) -> list[tuple[int, int, int]]:
    """Run Viterbi over (end, start, label, score) spans and return the best path as (start, end, label) tuples."""
    spans = sorted(spans)
    totals, backpointers = [], []
    spans_by_end: dict[int, range] = {}
    best_prefixes = [(-1, 0.0, -1)]
    for end, group in groupby(spans, key=lambda span: span[0]):
        group_start = len(totals)
        for _, start, label, score in group:
            total, prev = next(
                (total, index)
                for prev_end, total, index in reversed(best_prefixes)
                if prev_end < start
            )
            for index in spans_by_end.get(start, ()):
                total, prev = max(
                    (total, prev),
                    (totals[index] + transitions[spans[index][2]][label], index),
                )
            totals.append(total + score)
            backpointers.append(prev)
        spans_by_end[end] = range(group_start, len(totals))
        best = max(spans_by_end[end], key=totals.__getitem__)
        if totals[best] > best_prefixes[-1][1]:
            best_prefixes.append((end, totals[best], best))

    path, index = [], best_prefixes[-1][2]
    while index >= 0:
        end, start, label, _ = spans[index]
        path.append((start, end, label))
        index = backpointers[index]
    return path[::-1]


def fit_span_tagger(
    examples: DataFrame, *, shards: int = 4, max_examples: int = 40_000, epochs: int = 4
) -> SpanTagger:
    """Train a tagger on lines (`text`) and their `spans`: structs of `start`, `end` (code points, exclusive), `kind`.

    At most `max_examples` distinct lines are sampled by hash. Each of the `shards` tasks maximizes the conditional
    likelihood of its shard, and Spark averages the resulting weights. Null texts are skipped, null span lists are
    treated as empty, and spans that are not candidates count as non-entity text. A tagger trained on no examples
    returns no entities.
    """
    lines_df = examples.where(F.col("text").isNotNull()).select(
        F.pmod(F.xxhash64("text"), F.lit(shards)).alias("shard"),
        F.make_valid_utf8("text").alias("text"),
        F.expr(
            "filter(coalesce(spans, array()), s -> s.start < s.end AND s.kind IS NOT NULL) AS spans"
        ),
    )
    lines_df = materialize(lines_df)
    labels = sorted(
        row[0] for row in lines_df.select(F.explode("spans.kind")).distinct().collect()
    )
    if not labels:
        return SpanTagger(
            labels, pd.Index([], np.int64), np.zeros((1, 0)), np.zeros((0, 0))
        )

    def fit_shard(shard: pa.Table) -> pa.Table:
        rows = sorted(shard.to_pylist(), key=lambda row: zlib.crc32(repr(row).encode()))
        features, weights, transitions = _maximize_likelihood(rows, labels, epochs)
        # Emit each label's outgoing transition weights as an extra feature row, flagged with `is_transition`.
        return pa.table(
            {
                "is_transition": np.arange(len(features) + len(labels))
                >= len(features),
                "feature": np.append(features, np.arange(len(labels))),
                "weights": np.vstack([weights, transitions]).tolist(),
            }
        )

    averaged = (
        sample_per_group(lines_df, "shard", max(1, max_examples // shards))
        .repartition(shards * 4, "shard")
        .groupBy("shard")
        .applyInArrow(
            fit_shard, "is_transition boolean, feature long, weights array<double>"
        )
        .groupBy("is_transition", "feature")
        .agg(
            *(
                (F.sum(F.col("weights")[i]) / shards).alias(f"kind{i}")
                for i in range(len(labels))
            )
        )
        .toArrow()
        .sort_by([("is_transition", "ascending"), ("feature", "ascending")])
    )
    weights, transitions = np.split(
        np.column_stack(averaged.columns[2:]), [-len(labels)]
    )
    features = pd.Index(averaged["feature"].to_numpy()[: len(weights)])
    return SpanTagger(
        labels,
        features,
        np.vstack([weights, np.zeros(len(labels))], dtype=np.float32),
        transitions,
    )


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute span probabilities and expected transition counts with the forward-backward algorithm.
    `scores` is indexed by [start token, size - 1, line, label] and is -inf where there is no candidate.
    """
    n_tokens, max_size, n_lines, n_labels = scores.shape
    logsumexp = np.logaddexp.reduce
    alpha = np.full((n_tokens + max_size + 1, n_lines, n_labels), -np.inf)
    alpha_start = np.empty((n_tokens, n_lines, n_labels))
    alpha_outside = np.zeros(n_lines)
    for t in range(n_tokens):
        alpha_start[t] = np.logaddexp(
            alpha_outside[:, None],
            logsumexp(alpha[t][:, :, None] + transitions, axis=1),
        )
        span_ends = slice(t + 1, t + 1 + max_size)
        alpha[span_ends] = np.logaddexp(alpha[span_ends], alpha_start[t] + scores[t])
        alpha_outside = np.logaddexp(alpha_outside, logsumexp(alpha[t], axis=1))

    beta = np.zeros_like(alpha)
    beta_outside = np.zeros(n_lines)
    beta_span = np.empty_like(scores)
    beta_start = np.empty_like(alpha_start)
    for t in reversed(range(n_tokens)):
        beta_span[t] = scores[t] + beta[t + 1 : t + 1 + max_size]
        beta_start[t] = logsumexp(beta_span[t], axis=0)
        beta[t] = np.logaddexp(
            beta_outside[:, None],
            logsumexp(transitions + beta_start[t][:, None, :], axis=2),
        )
        beta_outside = np.logaddexp(beta_outside, logsumexp(beta_start[t], axis=1))

    log_z = beta_outside[:, None]
    transition_log_probs = (
        (alpha[:n_tokens] - log_z)[..., None] + transitions + beta_start[..., None, :]
    )
    return np.exp(alpha_start[:, None] + beta_span - log_z), np.exp(
        transition_log_probs
    ).sum(axis=(0, 1))


def _maximize_likelihood(
    rows: list[dict], labels: list[str], epochs: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Train with mini-batch AdaGrad and return the observed features, their weights and the transition weights."""
    lines = TokenizedLines([row["text"] for row in rows])
    start, size, hashes = lines.candidates(0, len(lines.start))
    feature_ids, features = pd.factorize(hashes.ravel())
    feature_ids = feature_ids.reshape(hashes.shape)
    line = np.searchsorted(lines.first_tokens, start, "right") - 1
    position = start - lines.first_tokens[line]

    candidate_index = {
        span: index
        for index, span in enumerate(zip(start.tolist(), (start + size).tolist()))
    }
    observed = np.zeros((len(start), len(labels)))
    observed_pairs = np.zeros((len(rows), len(labels), len(labels)))
    for i, row in enumerate(rows):
        gold = {
            lines.tokens_of(i, span["start"], span["end"]): labels.index(span["kind"])
            for span in row["spans"]
        }
        gold = {
            token_range: label
            for token_range, label in gold.items()
            if token_range in candidate_index
        }
        label_by_end = {end: label for (_, end), label in gold.items()}
        for token_range, label in gold.items():
            observed[candidate_index[token_range], label] = 1
            if token_range[0] in label_by_end:
                observed_pairs[i, label_by_end[token_range[0]], label] += 1

    parameters = np.zeros((len(features) + len(labels), len(labels)))
    weights = parameters[: len(features)]
    transitions = parameters[len(features) :]
    squared_grad_sum = np.ones_like(parameters)
    batches = pd.Series(line).groupby(line // _BATCH_LINES).indices
    for batch, span_ids in list(batches.items()) * epochs:
        score_idx = (
            position[span_ids],
            size[span_ids] - 1,
            line[span_ids] % _BATCH_LINES,
        )
        scores = np.full(
            (score_idx[0].max() + MAX_TOKENS, MAX_TOKENS, _BATCH_LINES, len(labels)),
            -np.inf,
        )
        scores[score_idx] = weights[feature_ids[span_ids]].sum(axis=1)
        expected, expected_pairs = compute_marginals(scores, transitions)

        codes, active_ids = pd.factorize(feature_ids[span_ids].ravel())
        errors = np.repeat(
            observed[span_ids] - expected[score_idx], feature_ids.shape[1], axis=0
        )
        pair_errors = (
            observed_pairs[batch * _BATCH_LINES :][:_BATCH_LINES].sum(axis=0)
            - expected_pairs
        )
        gradient = np.vstack(
            [
                np.column_stack([np.bincount(codes, column) for column in errors.T]),
                pair_errors,
            ]
        )
        active_ids = np.append(active_ids, len(features) + np.arange(len(labels)))
        squared_grad_sum[active_ids] += gradient**2
        parameters[active_ids] += (
            _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum[active_ids])
        )
    return features, weights, transitions


def _token_features(token: str) -> tuple[int, ...]:
    """Return (length, word hash, shape hash, digit count, is a word, can start an entity, is a line break)."""
    digits = sum(map(str.isdigit, token))
    is_word = token[0].isalnum() or token[0] == "_"
    case = "A" if token.isupper() else "Aa" if token[0].isupper() else "a"
    if digits == len(token):
        shape = f"9x{min(digits, 13)}"
    elif digits:
        shape = f"{case}9x{min(len(token), 16).bit_length()}"
    else:
        shape = case + "." * (len(token) == 1) if is_word else token
    # Represent long API keys by their issuer prefix, snake_case names by their last part, and compounds by suffix.
    word = (
        (token[:4] if len(token) >= 20 else shape)
        if digits
        else token.lower().rpartition("_")[2][-6:]
    )
    hashes = (zlib.crc32(feature.encode()) for feature in (word, shape))
    return len(token), *hashes, digits, is_word, is_word or token == "(", token == "\n"
