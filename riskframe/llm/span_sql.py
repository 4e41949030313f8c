"""SQL expression builders that find and replace spans within a row using only built-in functions.

A span is a struct with ``start`` and an exclusive ``end``, both zero-based code point offsets.
Naive expressions are quadratic in the number of spans; these stay fast on very long texts with
many spans.
"""

from __future__ import annotations

from riskframe.functions.arrays import let_binding, prefix_scan
from riskframe.functions.sql_text import text_literal


def find_match_spans(text: str, pattern: str) -> str:
    """Build SQL for the leftmost non-overlapping matches as ``(start, end, value)``.

    Matches must be non-empty. End offsets are the cumulative lengths of the matches and the gaps
    between them.
    """
    regex = text_literal(pattern)
    gaps = f"slice(split({text}, {regex}), 1, size(_found))"
    lengths = (
        f"zip_with({gaps}, _found, (_gap, _match) -> length(_gap) + length(_match))"
    )
    spans = """transform(_found, (_match, _i) -> named_struct(
        'start', _ends[_i + 1] - length(_match), 'end', _ends[_i + 1], 'value', _match))"""
    with_ends = let_binding("_ends", prefix_scan(lengths), spans)
    matches = f"regexp_extract_all({text}, {regex}, 0)"
    return let_binding("_found", matches, f"IF(size(_found) = 0, array(), {with_ends})")


def to_fixed_width(text: str) -> str:
    """Build SQL that encodes text as UTF-32, so :func:`cut` can slice it without scanning."""
    return f"encode({text}, 'UTF-32')"


def cut(utf32_text: str, start: str, end: str) -> str:
    """Build SQL that extracts the characters from ``start`` to ``end`` of UTF-32 text.

    A byte order mark (BOM) is prepended so that decoding does not strip one from the text itself.
    """
    byte_slice = (
        f"substring({utf32_text}, 4 * ({start}) + 1, 4 * (({end}) - ({start})))"
    )
    return f"decode(concat(X'0000FEFF', {byte_slice}), 'UTF-32')"


def running_max_end(spans: str) -> str:
    """Build SQL for the running maximum ``end`` of spans sorted by start.

    Entry i covers the spans before span i, and the last entry covers all spans.
    """
    return prefix_scan(f"{spans}.end", "greatest(_so_far, _next)")


def replace_spans(text: str, spans: str, replacement: str) -> str:
    """Build SQL that replaces each range of text covered by spans.

    ``replacement`` is a SQL expression that can reference ``_span``. When spans overlap, the one
    that starts first determines the replacement.
    """
    sorted_spans = f"array_sort({spans}, (_one, _other) -> _one.start - _other.start)"
    gap_and_replacement = (
        f"concat({cut('_wide', '_reach[_i]', '_span.start')}, {replacement})"
    )
    parts = f"transform(_spans, (_span, _i) -> IF(_span.start < _reach[_i], '', {gap_and_replacement}))"
    replaced = f"concat(array_join({parts}, ''), substring({text}, element_at(_reach, -1) + 1))"
    with_bindings = let_binding(
        "_reach",
        running_max_end("_spans"),
        let_binding("_wide", to_fixed_width(text), replaced),
    )
    return f"IF(size({spans}) > 0, {let_binding('_spans', sorted_spans, with_bindings)}, {text})"
