"""Detection and masking of personally identifiable information (PII).

Regular expressions find the base spans: email addresses, IPv4 addresses, card numbers and international phone numbers.
A semi-Markov tagger treats these as fixed segments and predicts additional spans around them, such as names, street
addresses and secrets. The tagger never removes or overlaps a base span.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from farehouse.llm.batches import map_last_column
from farehouse.llm.documents import select_utf8_texts
from farehouse.llm.span_tagger import ANCHOR_PATTERN, TokenizedLines, Span, SpanTagger

BASE_KINDS = ("email", "ip", "card", "phone")

# The email domain is optional here, and an IP address cannot start inside a number. This does not change the results,
# but a long run of letters or digits is scanned once instead of being retried from every character.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++)?")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SPANS_SCHEMA = (
    "spans array<struct<start: int, end: int, kind: string, is_base: boolean>>"
)


def detect_pii(
    docs: DataFrame,
    tagger: SpanTagger,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's `doc_id` and all PII `spans` (`start`, `end`, `kind`, `is_base`) in its text. Does not shuffle.

    Offsets are in code points, and `end` is exclusive. Spans are sorted by start, then in `BASE_KINDS` order; base spans
    of different kinds may overlap. Null text is treated as empty and has no spans. Null and duplicate ids pass through,
    other columns are ignored, and empty input returns no rows.
    """
    return map_last_column(
        select_utf8_texts(docs, id_col, text_col),
        lambda texts: [_find_all_spans(texts, tagger)],
        _SPANS_SCHEMA,
    )


def mask_pii(
    docs: DataFrame,
    tagger: SpanTagger,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the `detect_pii` output plus a `text` column with each span replaced by its kind, e.g. `<EMAIL>`.

    Overlapping spans are merged into one mask with the first span's kind. Offsets still refer to the original text.
    """

    def mask_batch(texts: pa.Array) -> list[list]:
        spans = _find_all_spans(texts, tagger)
        return [list(map(_mask_spans, texts.to_pylist(), spans)), spans]

    return map_last_column(
        select_utf8_texts(docs, id_col, text_col),
        mask_batch,
        f"text string, {_SPANS_SCHEMA}",
    )


def find_base_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping regex matches of each kind, skipping those that fail validation."""
    if "@" in text:
        yield from (
            (*match.span(), "email") for match in _EMAIL.finditer(text) if match[1]
        )
    for match in _IP.finditer(text):
        if all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")):
            yield *match.span(), "ip"
    for match in _CARD.finditer(text):
        if 14 <= len(digits := _digits(match[0])) <= 19 and _passes_luhn(digits):
            yield *match.span(), "card"
    for match in _PHONE.finditer(text):
        if 10 <= len(_digits(match[0])) <= 15:
            yield *match.span(), "phone"


def _find_all_spans(
    texts: pa.Array, tagger: SpanTagger
) -> list[list[tuple[int, int, str, bool]]]:
    """Return the base and predicted spans for each text.

    Only lines matching `ANCHOR_PATTERN` are scanned, since every span contains an anchor and none crosses a line break.
    """
    lines_by_text = pc.split_pattern(texts, "\n")
    all_lines = lines_by_text.flatten()
    text_indices = pc.list_parent_indices(lines_by_text).to_numpy()
    line_starts = np.append(0, np.cumsum(pc.utf8_length(all_lines).to_numpy() + 1))
    offsets_in_text = (
        line_starts[:-1] - line_starts[lines_by_text.offsets.to_numpy()[text_indices]]
    )
    candidate_indices = np.flatnonzero(
        pc.match_substring_regex(all_lines, ANCHOR_PATTERN)
    )
    candidate_lines = all_lines.take(candidate_indices).to_pylist()

    base_spans = [
        (line_index, span)
        for line_index, line in enumerate(candidate_lines)
        for span in find_base_spans(line)
    ]
    predicted_spans = tagger.tag(
        TokenizedLines(
            candidate_lines,
            taken=(
                (line_index, start, end) for line_index, (start, end, _) in base_spans
            ),
        )
    )
    spans_by_text: list[list] = [[] for _ in range(len(texts))]
    for detections in (base_spans, predicted_spans):
        for line_index, (start, end, kind) in detections:
            offset = int(offsets_in_text[candidate_indices[line_index]])
            spans_by_text[text_indices[candidate_indices[line_index]]].append(
                (offset + start, offset + end, kind, detections is base_spans)
            )
    return [
        sorted(text_spans, key=lambda span: span[0]) for text_spans in spans_by_text
    ]


def _mask_spans(text: str, spans: list[tuple[int, int, str, bool]]) -> str:
    parts, cursor = [], 0
    for start, end, kind, _ in spans:
        if start >= cursor:
            parts += text[cursor:start], f"<{kind.upper()}>"
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << (position % 2), 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )
