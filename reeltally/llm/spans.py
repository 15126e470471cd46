"""Utilities for half-open ``(start, end)`` spans within a text."""

from collections.abc import Iterable, Sequence

Span = tuple[int, int]

SPANS_TYPE = "array<struct<start: long, end: long>>"


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def fragments_outside_spans(data: bytes, spans: Sequence[Span]) -> list[bytes]:
    """Return the fragments of ``data`` before, between and after ``spans``, which must already be merged."""
    boundaries = [0, *(offset for span in spans for offset in span), len(data)]
    return [data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])]
