"""Detect and redact PII in documents using the base patterns and a trained span classifier."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.columns import map_values, clean_text_column, with_struct_fields
from ledgerloom.llm.pii.classifier import SpanClassifier
from ledgerloom.llm.pii.patterns import (
    Span,
    find_base_spans,
    find_candidate_spans,
    sort_spans,
)

_SPAN_SCHEMA = "spans array<struct<kind: string, start: long, end: long>>"


def detect_pii(
    docs: DataFrame, classifier: SpanClassifier, threshold: float = 0.6
) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start`` and ``end`` of all PII in the full ``text``, in order.

    Base spans are always included, regardless of the classifier. Candidates scoring at least ``threshold`` are added
    under their own kinds; where they overlap, the most probable one is kept. Offsets are in code points.

    A null text has no spans. Rows are processed independently, and empty input produces empty output. Other columns
    pass through, except that an existing ``spans`` column is replaced.
    """
    return with_struct_fields(
        docs,
        map_values(
            lambda text: [_detect_spans(text, classifier, threshold)],
            clean_text_column(),
            _SPAN_SCHEMA,
        ),
    )


def redact_personal_data(
    docs: DataFrame, classifier: SpanClassifier, threshold: float = 0.6
) -> DataFrame:
    """Replace each span that ``detect_pii`` finds in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged under the first span's placeholder. Texts without spans, including nulls, are
    unchanged, as are all other columns and the row count.
    """

    def redact(text: str) -> list[str | None]:
        parts, position = [], 0
        for span in _detect_spans(text, classifier, threshold):
            if span.start >= position:
                parts += [text[position : span.start], f"[{span.kind.upper()}]"]
            position = max(position, span.end)
        return ["".join([*parts, text[position:]]) if parts else None]

    return docs.withColumn(
        "text",
        F.coalesce(
            map_values(redact, clean_text_column(), "text string")["text"], "text"
        ),
    )


def _detect_spans(
    text: str, classifier: SpanClassifier, threshold: float
) -> list[Span]:
    spans = find_base_spans(text)
    scored_candidates = [
        (classifier.probability(text, span), span)
        for span in find_candidate_spans(text, spans)
    ]
    coverage_mask = bytearray(len(text))
    for probability, span in sorted(scored_candidates, reverse=True):
        if probability >= threshold and coverage_mask.find(1, span.start, span.end) < 0:
            coverage_mask[span.start : span.end] = b"\1" * (span.end - span.start)
            spans.append(span)
    return sort_spans(spans)
