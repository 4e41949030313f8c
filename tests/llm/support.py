"""Test helpers for building small corpora and computing connected components by brute force."""

from collections.abc import Iterable

from tests.support import table

DOCUMENT_SCHEMA = "doc_id bigint, text string"


def documents(spark, texts: Iterable):
    """Create a documents DataFrame from ``texts``, with IDs starting at 0."""
    return table(spark, DOCUMENT_SCHEMA, enumerate(texts))


def add_conflicting_columns(df, *names: str):
    """Add columns whose names collide with those an operator uses."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in names))


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((components[src], components[dst]))
        if low != high:
            components = {
                node: low if root == high else root for node, root in components.items()
            }
    return components
