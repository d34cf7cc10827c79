"""Compile a SentencePiece model into a weighted finite-state transducer from characters to piece ids.

The transducer has three components: the normaliser, a trie of pieces that returns to its root after each match, and
byte-fallback arcs for characters that have no piece. Composing them with a text produces a lattice with nodes at the
character boundaries. The encoding is the lattice's shortest path in the tropical (min-plus) semiring.

In a unigram model, a piece's weight is its negated score. A BPE model has no such weights, but a sequence of pieces is
the BPE encoding if and only if every adjacent pair, encoded in isolation, yields the same two pieces. A BPE arc
therefore has weight one after a compatible piece and infinity otherwise, so only one finite path reaches each node.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceNormalizer
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from farehouse.llm.batches import flatten_text_bytes

WORD_BOUNDARY_MARKER = "▁"
# Defined by SentencePiece: the unknown piece's decoded text, and its penalty relative to the lowest-scoring piece.
_UNKNOWN_SURFACE = " ⁇ "
_UNKNOWN_PENALTY = 10.0
_NODE_BATCH_SIZE = 25_000
_PAIR_CACHE_SLOTS = 2_097_143
_BYTES_AT_ONCE = 1 << 16


class Normaliser:
    """Applies the model's character map, then its whitespace rules. The word boundary marker is treated as a space."""

    def __init__(
        self, charsmap_proto: bytes | None, collapse_spaces: bool, add_prefix: bool
    ):
        self._rewrites = charsmap_proto
        self._squeezes_spaces = collapse_spaces
        self.prefix = " " * add_prefix

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self._rewrites:
            texts = pa.array(
                SentencePieceNormalizer(model_proto=self._rewrites).normalize(
                    texts.to_pylist()
                )
            )
        texts = texts.cast(pa.string())
        if self._squeezes_spaces:
            texts = pc.utf8_rtrim(
                pc.utf8_ltrim(pc.replace_substring_regex(texts, "  +", " "), " "),
                " " + WORD_BOUNDARY_MARKER,
            )
        prefixes = pc.if_else(pc.equal(texts, ""), "", self.prefix)
        return pc.binary_join_element_wise(
            prefixes, pc.replace_substring(texts, WORD_BOUNDARY_MARKER, " "), ""
        )


class MergeFilter:
    """Checks whether two pieces can be adjacent in a BPE encoding by replaying both of their merge sequences."""

    def __init__(self, units: list[str], scores: dict[str, float]):
        unit_index = {unit: index for index, unit in enumerate(units)}
        steps, first_steps, fully_merged = [], [], []
        for unit in units:
            first_steps.append(len(steps))
            symbols = list(unit) or [unit]
            while True:
                pair_scores = [
                    scores.get(left + right, -np.inf)
                    for left, right in pairwise(symbols)
                ]
                best_score = max(pair_scores, default=-np.inf)
                steps.append(
                    (best_score, unit_index[symbols[0]], unit_index[symbols[-1]])
                )
                if best_score == -np.inf:
                    break
                pos = pair_scores.index(best_score)
                symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
            fully_merged.append(len(symbols) == 1)
        merges = {
            unit_index[piece[:split_pos]] * len(units)
            + unit_index[piece[split_pos:]]: score
            for piece, score in scores.items()
            for split_pos in range(1, len(piece))
            if piece[:split_pos] in unit_index and piece[split_pos:] in unit_index
        }
        self.reachable = np.array(fully_merged)
        self._first_step = np.array(first_steps, np.int32)
        self._steps = np.array(
            steps, [("next_score", "f4"), ("head", "i4"), ("tail", "i4")]
        )
        self._merges = pd.Index(list(merges), np.int64)
        self._merge_score = np.float32([*merges.values(), -np.inf])
        self._verdicts: np.ndarray | None = None

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the allowed pairs. Results are cached in a fixed-size table as `2 * pair_id + allowed`."""
        if self._verdicts is None:
            self._verdicts = np.full(_PAIR_CACHE_SLOTS, -1)
        pair_ids = left * np.int64(len(self.reachable)) + right
        entries = self._verdicts[pair_ids % _PAIR_CACHE_SLOTS]
        cache_misses = np.flatnonzero(entries >> 1 != pair_ids)
        if len(cache_misses):
            codes, new_ids = pd.factorize(pair_ids[cache_misses])
            self._verdicts[new_ids % _PAIR_CACHE_SLOTS] = computed = (
                2 * new_ids + self._replay(*np.divmod(new_ids, len(self.reachable)))
            )
            entries[cache_misses] = computed[codes]
        return entries & 1 == 1

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return False where a merge across the piece boundary ever scores highest. Ties go to the leftmost merge."""
        allowed = np.ones(len(left), bool)
        rows = np.arange(len(left))
        left = self._first_step[left]
        right = self._first_step[right]
        while len(rows):
            left_step = self._steps[left]
            right_step = self._steps[right]
            left_score = left_step["next_score"]
            right_score = right_step["next_score"]
            boundary_pair = (
                left_step["tail"] * np.int64(len(self.reachable)) + right_step["head"]
            )
            boundary_score = self._merge_score[self._merges.get_indexer(boundary_pair)]
            crosses_boundary = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            allowed[rows[crosses_boundary]] = False
            active = ~crosses_boundary & (np.maximum(left_score, right_score) > -np.inf)
            left_first = left_score >= right_score
            rows = rows[active]
            left = (left + left_first)[active]
            right = (right + ~left_first)[active]
        return allowed


class PieceTransducer:
    """Compiled SentencePiece model. Each arc is labelled with a unit: a piece or a byte-fallback character.

    Unit 0 represents any character outside the vocabulary's alphabet, and also marks the start of a path.
    """

    def __init__(
        self,
        normaliser: Normaliser,
        pieces: dict[str, tuple[int, float]],
        byte_ids: list[int],
        is_bpe: bool,
    ):
        self.normalise = normaliser
        scores = {piece: score for piece, (_, score) in pieces.items()}
        alphabet = sorted({char for piece in pieces for char in piece})
        units = ["", *pieces, *(char for char in alphabet if char not in pieces)]
        self._byte_ids = np.array(byte_ids, np.int32)
        self._ids = np.array(
            [pieces[unit][0] if unit in pieces else -1 for unit in units], np.int32
        )
        self._lengths = np.array([len(unit) or 1 for unit in units], np.int32)
        self._filter = MergeFilter(units, scores) if is_bpe else None
        if self._filter:
            self._weights = np.where(self._filter.reachable, 1.0, np.inf)
        else:
            self._weights = -np.array([scores.get(unit, np.nan) for unit in units])
            self._weights[self._ids < 0] = _UNKNOWN_PENALTY - min(scores.values())

        # Each trie state is a unit prefix. `_arcs[n - 1]` packs the source state and character of the arc into state n.
        state_ids = {"": 0}
        for unit in units:
            for end in range(1, len(unit) + 1):
                state_ids.setdefault(unit[:end], len(state_ids))
        self._arcs = pd.Index(
            [
                state_ids[prefix[:-1]] << 21 | ord(prefix[-1])
                for prefix in state_ids
                if prefix
            ]
        )
        self._accepts = np.full(len(state_ids), -1, np.int32)
        self._accepts[[state_ids[unit] for unit in units]] = range(len(units))

        bigrams = {pair for piece in pieces for pair in pairwise(map(ord, piece))}
        bigram_chars = sorted({code for pair in bigrams for code in pair})
        self._label = np.zeros(max(bigram_chars, default=0) + 2, np.int32)
        self._label[bigram_chars] = range(1, len(bigram_chars) + 1)
        self._joins = np.zeros((len(bigram_chars) + 1,) * 2, bool)
        self._joins[
            tuple(self._label[np.array(list(bigrams), int).reshape(-1, 2)].T)
        ] = True

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split normalised texts between characters that are never adjacent in a piece. Every path has a node there.

        Returns the segments, which can be encoded independently, and each text's offsets into the segment array.
        """
        data, offsets = flatten_text_bytes(texts)
        is_split = np.zeros(len(data) + 1, bool)
        is_split[offsets] = True
        for chunk_start in range(0, len(data), _BYTES_AT_ONCE):
            # Four extra bytes overlap the chunks by a character, so every adjacent pair falls within some chunk.
            start, end = (
                _character_start(data, pos)
                for pos in (chunk_start, chunk_start + _BYTES_AT_ONCE + 4)
            )
            code_points, char_offsets = _decode_code_points(data[start:end])
            labels = self._label.take(code_points, mode="clip")
            is_split[
                start
                + char_offsets[1:-1][
                    ~self._joins.take(labels[:-1] * len(self._joins) + labels[1:])
                ]
            ] = True
        splits = np.flatnonzero(is_split)
        buffers = [None, pa.py_buffer(splits), pa.py_buffer(data)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(splits) - 1, buffers
        ), np.searchsorted(splits, offsets)

    def encode(self, segments: pa.Array) -> pa.ListArray:
        """Return the piece ids on the shortest path of each non-empty segment."""
        data, offsets = flatten_text_bytes(segments)
        code_points, char_offsets = _decode_code_points(data)
        units = self._shortest_paths(
            code_points, np.searchsorted(char_offsets, offsets)
        )
        ids = np.full(len(data), -1, np.int32)
        ends = np.flatnonzero(units >= 0)
        ids[char_offsets[ends]] = self._ids[units[ends]]
        is_byte_fallback = np.repeat(
            (units >= 0) & (self._ids[units] < 0), np.diff(char_offsets)
        )
        ids[is_byte_fallback] = self._byte_ids[data[is_byte_fallback]]
        emitted = np.flatnonzero(ids >= 0)
        return pa.ListArray.from_arrays(np.searchsorted(emitted, offsets), ids[emitted])

    def _shortest_paths(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """For each character, return the unit that ends there on its segment's shortest path, or -1 if none does.

        The lattices are concatenated, each with a start node and one node after every character. Arcs are relaxed
        across all lattices at once, in order of depth.
        """
        tape = np.insert(code_points, offsets, -1)
        starts = offsets + np.arange(len(offsets))
        depth = np.arange(starts[-1]) - np.repeat(starts[:-1], np.diff(starts))
        sources = np.flatnonzero(tape[1:] >= 0)
        sources = sources[np.argsort(depth[sources], kind="stable")]
        distance = np.where(tape < 0, 0.0, np.inf)
        last_unit = np.zeros(len(tape), np.int32)

        for batch_start in range(0, len(sources), _NODE_BATCH_SIZE):
            nodes, units = self._compose(
                tape, sources[batch_start : batch_start + _NODE_BATCH_SIZE]
            )
            targets = nodes + self._lengths[units]
            weights = self._weights[units]
            for low, high in pairwise(
                [0, *np.flatnonzero(np.diff(depth[nodes])) + 1, len(nodes)]
            ):
                node = nodes[low:high]
                unit = units[low:high]
                target = targets[low:high]
                new_distance = distance[node] + weights[low:high]
                is_shorter = new_distance < distance[target]
                if self._filter:
                    is_shorter &= self._filter.allows(last_unit[node], unit)
                updated_nodes = target[is_shorter]
                distance[updated_nodes], last_unit[updated_nodes] = (
                    new_distance[is_shorter],
                    unit[is_shorter],
                )

        path_units = np.full(len(tape), -1, np.int32)
        node = starts[1:] - 1
        while len(node := node[tape[node] >= 0]):
            path_units[node] = unit = last_unit[node]
            node = node - self._lengths[unit]
        return path_units[tape >= 0]

    def _compose(
        self, tape: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the outgoing lattice arcs as (node, unit) arrays in node order, one arc per unit the trie accepts."""
        accepted = np.full((len(nodes), self._lengths.max()), -1, np.int32)
        accepted[:, 0] = 0
        rows = np.arange(len(nodes))
        states = np.zeros(len(nodes), np.int64)
        for step in range(accepted.shape[1]):
            states = (
                self._arcs.get_indexer(states << 21 | tape[nodes[rows] + step + 1]) + 1
            )
            active = np.flatnonzero(states)
            rows, states = rows[active], states[active]
            accepted[rows, step] = self._accepts[states]
        arcs = np.flatnonzero(accepted >= 0)
        return nodes[arcs // accepted.shape[1]], accepted.take(arcs)


def compile_model(serialized: bytes) -> tuple[PieceTransducer, pa.Array]:
    """Compile a serialized model into a transducer and an id-to-bytes table with the unknown piece appended last."""
    model = ModelProto.FromString(serialized)
    piece_types = ModelProto.SentencePiece
    trainer = model.trainer_spec
    spec = model.normalizer_spec
    if (
        trainer.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
        or trainer.treat_whitespace_as_suffix
        or not trainer.byte_fallback
        or any(
            entry.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for entry in model.pieces
        )
    ):
        raise ValueError(
            "Need a unigram or BPE model with byte fallback, leading word marks and only ordinary pieces"
        )

    pieces, byte_ids, piece_bytes = {}, [0] * 256, []
    for piece_id, entry in enumerate(model.pieces):
        surface = (
            b"" if entry.type == piece_types.CONTROL else _UNKNOWN_SURFACE.encode()
        )
        if entry.type == piece_types.NORMAL:
            piece = entry.piece.replace(WORD_BOUNDARY_MARKER, " ")
            pieces[piece], surface = (piece_id, entry.score), piece.encode()
        elif entry.type == piece_types.BYTE:
            surface = bytes.fromhex(entry.piece[3:5])
            byte_ids[surface[0]] = piece_id
        piece_bytes.append(surface)

    charsmap_proto = None
    if spec.precompiled_charsmap:
        charsmap_spec = dict.fromkeys(
            ("add_dummy_prefix", "remove_extra_whitespaces", "escape_whitespaces"),
            False,
        )
        charsmap_spec["precompiled_charsmap"] = spec.precompiled_charsmap
        charsmap_proto = ModelProto(normalizer_spec=charsmap_spec).SerializeToString()
    normaliser = Normaliser(
        charsmap_proto, spec.remove_extra_whitespaces, spec.add_dummy_prefix
    )
    transducer = PieceTransducer(
        normaliser, pieces, byte_ids, trainer.model_type == TrainerSpec.BPE
    )
    return transducer, pa.array(
        [*piece_bytes, _UNKNOWN_SURFACE.encode()], pa.large_binary()
    )


def _character_start(data: np.ndarray, pos: int) -> int:
    while pos < len(data) and data[pos] & 0xC0 == 0x80:
        pos -= 1
    return pos


def _decode_code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode UTF-8 bytes, returning the code points and the byte offsets of their boundaries."""
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<i4")
    return code_points, np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
