"""Detect and redact PII in a corpus in a single scan with no shuffle."""

from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from purser.llm.columns import text_or_empty, with_struct_fields
from purser.llm.pii.semi_crf import SemiMarkovCRF
from purser.llm.pii.spans import (
    KINDS,
    SPAN_FIELDS,
    Span,
    iter_candidate_lines,
    find_pattern_spans,
)
from purser.llm.workers import ship_library, slice_text_batches

_SPANS_TYPE = pa.list_(pa.struct(SPAN_FIELDS | {"by_pattern": pa.bool_()}))


def _predict_spans(texts: list[str], model: SemiMarkovCRF) -> list[list[Span]]:
    """Predict spans per text. Lines are decoded independently, so texts can be concatenated."""
    offsets = list(accumulate((len(text) + 1 for text in texts), initial=0))
    spans: list[list[Span]] = [[] for _ in texts]
    for kind, start, end in model.spans("\n".join(texts)):
        text_idx = bisect_right(offsets, start) - 1
        spans[text_idx].append(
            Span(kind, start - offsets[text_idx], end - offsets[text_idx])
        )
    return spans


def _find_regex_spans(text: str) -> Iterator[Span]:
    for offset, line in iter_candidate_lines(text):
        for kind, start, end in find_pattern_spans(line):
            yield Span(kind, offset + start, offset + end)


def _merge_spans(text: str, decoded: list[Span]) -> list[tuple[str, int, int, bool]]:
    regex_spans = sorted(_find_regex_spans(text), key=lambda span: span.start)
    starts = [span.start for span in regex_spans]
    max_ends = list(accumulate((span.end for span in regex_spans), max, initial=0))
    model_spans = (
        span
        for span in decoded
        if span.end > max_ends[bisect_right(starts, span.start)]
    )
    merged = [(span, True) for span in regex_spans] + [
        (span, False) for span in model_spans
    ]
    merged.sort(
        key=lambda pair: (pair[0].start, KINDS.index(pair[0].kind), pair[0].end)
    )
    return [(*span, by_pattern) for span, by_pattern in merged]


def find_personal_data(docs: DataFrame, model: SemiMarkovCRF) -> DataFrame:
    """Add ``spans``, an array of ``kind, start, end, by_pattern`` sorted by start, then kind.

    Includes all regex matches, plus any model predictions not contained in a regex match.
    Each row is processed independently and in full; null or empty text yields no spans.
    """

    def detect_spans(texts: pa.Array) -> pa.Array:
        spans = []
        for chunk in slice_text_batches(texts):
            chunk_texts = texts[chunk].to_pylist()
            spans += map(_merge_spans, chunk_texts, _predict_spans(chunk_texts, model))
        return pa.array(spans, _SPANS_TYPE)

    ship_library(docs.sparkSession)
    spans = F.arrow_udf(detect_spans, from_arrow_type(_SPANS_TYPE))(text_or_empty())
    return with_struct_fields(docs, F.struct(spans.alias("spans")))


def _redact_text(text: str | None, spans: list[dict] | None) -> str | None:
    if text is None:
        return None
    parts, cursor = [], 0
    for span in spans or ():
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:]


def redact(text: Column | str = "text", spans: Column | str = "spans") -> Column:
    """Replace each span with a tag such as ``[EMAIL]``. Overlapping spans share a single tag."""

    def replace(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact_text, texts.to_pylist(), span_lists.to_pylist()), texts.type
        )

    return F.arrow_udf(replace, "string")(text, spans)
