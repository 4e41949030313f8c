"""SQL expression builders for array columns. Lambda variables are prefixed with an underscore."""

from __future__ import annotations


def let_binding(name: str, value: str, body: str) -> str:
    """Return SQL for ``body`` with ``name`` bound to ``value``, which is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_scan(
    array_expr: str, combine: str = "_so_far + _next", initial: str = "0"
) -> str:
    """Return SQL for an exclusive prefix scan from ``initial``, with the final total appended.

    ``combine`` is a SQL expression over the accumulator ``_so_far`` and the element ``_next``.
    Each append copies the array, so elements are accumulated in blocks of about sqrt(n) and only
    whole blocks are appended to the result.
    """
    step_expr = let_binding("_so_far", "element_at(_block, -1)", combine)
    block_scan = f"""aggregate(slice(_numbers, _at, _width), array(element_at(_done, -1)),
        (_block, _next) -> array_append(_block, {step_expr}))"""
    full_scan = f"""aggregate(sequence(1, greatest(size(_numbers), 1), _width), array({initial}),
        (_done, _at) -> concat(_done, slice({block_scan}, 2, _width)))"""
    return let_binding(
        "_numbers",
        array_expr,
        let_binding("_width", "int(sqrt(size(_numbers))) + 1", full_scan),
    )
