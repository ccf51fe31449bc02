"""Trained models as SQL text, for scoring values inside arrays without joins or UDFs."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

from pyspark.ml.classification import GBTClassificationModel


def probability_sql(model: GBTClassificationModel, features: str) -> str:
    """SQL for the model's probability of label 1, where ``features`` is SQL for an array of
    its continuous features in training order."""
    trees = []
    for tree, weight in zip(model.trees, model.treeWeights):
        lines = iter([line.strip() for line in tree.toDebugString.splitlines()[1:] if line.strip()])
        trees.append(f"{weight!r}D * {_node(next(lines), lines, features)}")
    return f"1 / (1 + exp(-2 * ({' + '.join(trees)})))"


def _node(line: str, lines: Iterator[str], features: str) -> str:
    """One node of a tree's description: a prediction, or a split with its two branches."""
    if line.startswith("Predict"):
        return f"({float(line.split(':')[1])!r}D)"
    feature, cut = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    low = _node(next(lines), lines, features)
    next(lines)  # the matching "Else" line
    return f"if({features}[{feature}] <= {float(cut)!r}D, {low}, {_node(next(lines), lines, features)})"


def steps_sql(value: str, boundaries: Sequence[float], predictions: Sequence[float]) -> str:
    """SQL for a calibration: linear between its boundaries, constant outside."""
    cases = [f"WHEN {value} <= {boundaries[0]!r}D THEN {predictions[0]!r}D"]
    for a, b, low, high in zip(boundaries, boundaries[1:], predictions, predictions[1:]):
        slope = (high - low) / (b - a) if b > a else 0.0
        cases.append(f"WHEN {value} <= {b!r}D THEN {low!r}D + ({value} - {a!r}D) * {slope!r}D")
    return f"CASE {' '.join(cases)} ELSE {predictions[-1]!r}D END"
