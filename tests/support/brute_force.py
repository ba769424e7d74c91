"""Brute-force reference implementations for validating the distributed algorithms."""

from collections.abc import Hashable, Iterable


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        diagonal, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (x != y)
            )
    return row[-1]


def components(edges: Iterable[tuple]) -> dict[Hashable, frozenset]:
    """Map each node to its connected component, omitting nodes that only have self-loops."""
    component_by_node: dict[Hashable, frozenset] = {}
    for a, b in edges:
        if a != b:
            merged = frozenset({a, b}).union(
                component_by_node.get(a, ()), component_by_node.get(b, ())
            )
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node
