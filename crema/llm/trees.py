"""Fitted tree ensembles as plain values, to compile into rules or to run on executors."""

from __future__ import annotations

import re
from collections.abc import Iterator

LINE = re.compile(r"(If|Else) \(feature (\d+) (?:<=|>) (\S+)\)|Predict: (\S+)")

# A leaf's value, or (feature, threshold, tree at or below it, tree above it).
Tree = float | tuple


def read_trees(description: str) -> list[Tree]:
    """The trees in a fitted Spark ML ensemble's ``toDebugString``."""
    trees = []
    for text in re.split(r"(?m)^\s*Tree \d+ .*$", description)[1:]:
        lines = iter(LINE.findall(text))

        def node() -> Tree:
            kind, feature, threshold, value = next(lines)
            if value:
                return float(value)
            low = node()
            next(lines)
            return int(feature), float(threshold), low, node()

        trees.append(node())
    return trees


def leaf(tree: Tree, row: list[float]) -> float:
    while isinstance(tree, tuple):
        feature, threshold, low, high = tree
        tree = low if row[feature] <= threshold else high
    return tree


def paths(tree: Tree, before: tuple = ()) -> Iterator[tuple]:
    """Every path from the root to another node, as conditions (feature, threshold, is above)."""
    if isinstance(tree, tuple):
        feature, threshold, low, high = tree
        for above, child in ((False, low), (True, high)):
            path = (*before, (feature, threshold, above))
            yield path
            yield from paths(child, path)
