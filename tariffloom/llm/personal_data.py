"""Detect and redact personal data (PII).

Regular expressions find candidate spans, checksums and range checks validate them, and context
words raise or lower their scores. Each text is scanned in full by the task that reads it, with no
shuffle. Arrow prefilters each batch on the recognizers' triggers, so few texts reach Python.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import zip_longest
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tariffloom.llm.recognizers import NEGATIVE_CUES, RECOGNIZERS, Recognizer
from tariffloom.llm.shards import map_batches
from tariffloom.llm.texts import chunks, id_and_text_columns

FINDINGS_SCHEMA = """
    doc_id long,
    spans array<struct<kind: string, start: long, end: long, score: double, base: boolean>>"""
THRESHOLD = 0.5

# Score adjustment for a cue by its word distance from the span, starting with the adjacent word.
CONTEXT_WEIGHTS = (0.4, 0.38, 0.35, 0.32, 0.25)
_CONTEXT_CHARACTERS = 80
# A word directly followed by a domain, as in a neighbouring address, does not count as context.
_WORD = re.compile(r"[^\W\d_]++(?![.@][a-z])")


class Span(NamedTuple):
    """A match covering the code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int
    score: float
    base: bool


def find(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, sorted by start and then by recognizer.

    Each recognizer takes its leftmost non-overlapping matches; one that fails validation is dropped
    without retrying its substrings. Base spans are always reported, even if they overlap. Other
    spans must score at least ``threshold``, and are dropped if base or higher-scoring spans cover
    them.

    A null or empty text has no spans, and duplicate rows are each reported. Time and memory are
    linear in the length of a text.
    """

    def scan_batches(batches):
        for chunk in chunks(batches):
            yield {
                "doc_id": chunk["doc_id"],
                "spans": _scan(chunk["text"], recognizers, threshold),
            }

    return map_batches(_sanitize_utf8(docs), scan_batches, FINDINGS_SCHEMA)


def redact(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Like :func:`find`, but also return ``text`` with each span replaced by a placeholder.

    A placeholder names the span's kind, such as ``[EMAIL]``. Overlapping spans are merged and use
    the placeholder of the first. A null text becomes empty.
    """

    def redact_batches(batches):
        for chunk in chunks(batches):
            spans = _scan(chunk["text"], recognizers, threshold)
            texts = list(map(_redact_spans, chunk["text"].to_pylist(), spans))
            yield {"doc_id": chunk["doc_id"], "spans": spans, "text": texts}

    return map_batches(
        _sanitize_utf8(docs), redact_batches, f"{FINDINGS_SCHEMA}, text string"
    )


def _sanitize_utf8(docs: DataFrame) -> DataFrame:
    """Replace invalid UTF-8 bytes with the Unicode replacement character."""
    return docs.select(id_and_text_columns()).selectExpr(
        "doc_id", "make_valid_utf8(text) AS text"
    )


def _scan(
    texts: pa.Array, recognizers: Sequence[Recognizer], threshold: float
) -> list[list[Span]]:
    any_trigger = "|".join(f"(?:{recognizer.trigger})" for recognizer in recognizers)
    candidate_rows = pc.indices_nonzero(pc.match_substring_regex(texts, any_trigger))
    candidate_texts = texts.take(candidate_rows)
    text_by_row = dict(
        zip(candidate_rows.to_pylist(), candidate_texts.to_pylist(), strict=True)
    )

    spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    for recognizer in recognizers:
        for row in candidate_rows.filter(
            pc.match_substring_regex(candidate_texts, recognizer.trigger)
        ).to_pylist():
            spans = _find_validated_spans(text_by_row[row], recognizer)
            spans_by_row[row] += (
                span for span in spans if span.base or span.score >= threshold
            )
    return [spans and _drop_covered_spans(spans) for spans in spans_by_row]


def _find_validated_spans(text: str, recognizer: Recognizer) -> Iterator[Span]:
    for start, end in _find_candidate_spans(text, recognizer):
        if recognizer.confirm(text[start:end]):
            score = recognizer.score + _context_score(text, start, end, recognizer.cues)
            score = round(min(max(score, 0), 1), 2)
            yield Span(recognizer.kind, start, end, score, recognizer.base)


def _find_candidate_spans(
    text: str, recognizer: Recognizer
) -> Iterator[tuple[int, int]]:
    """Yield match offsets, extended left over the recognizer's ``lead`` characters.

    The extension stops at the previous span, or at the last match that had no such prefix.
    """
    min_start = 0
    for match in re.finditer(recognizer.pattern, text):
        start = min_start + len(text[min_start : match.start()].rstrip(recognizer.lead))
        if recognizer.lead and start == match.start():
            min_start = start
        else:
            min_start = match.end()
            yield start, match.end()


def _context_score(text: str, start: int, end: int, cues: frozenset[str]) -> float:
    """Return the nearest cue's weight minus the nearest negative cue's, searching both sides."""
    before = _WORD.findall(text[max(start - _CONTEXT_CHARACTERS, 0) : start].lower())
    after = _WORD.findall(text[end : end + _CONTEXT_CHARACTERS].lower())
    by_distance = list(zip(CONTEXT_WEIGHTS, zip_longest(reversed(before), after)))

    def nearest_cue_weight(cue_words: frozenset[str]) -> float:
        return next(
            (
                weight
                for weight, words in by_distance
                if not cue_words.isdisjoint(words)
            ),
            0,
        )

    return nearest_cue_weight(cues) - nearest_cue_weight(NEGATIVE_CUES)


def _drop_covered_spans(spans: list[Span]) -> list[Span]:
    """Drop non-base spans that are fully covered by base or higher-ranked spans."""
    covered = bytearray(max(span.end for span in spans))
    retained = []
    for span in sorted(spans, key=lambda span: 0 if span.base else 2 - span.score):
        if span.base or covered.find(0, span.start, span.end) >= 0:
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
            retained.append(span)
    input_order = {span: index for index, span in enumerate(spans)}
    return sorted(retained, key=lambda span: (span.start, input_order[span]))


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += text[cursor : span.start], f"[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
