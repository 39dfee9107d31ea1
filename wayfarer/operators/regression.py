"""Least squares over several measures at once."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.operators.places import pearson

# Smallest eigenvalue of the correlations below which measures count as dependent.
DEPENDENT = 1e-10


def standardised_fit(rows: DataFrame, target: str, measures: Sequence[str]) -> tuple[int, list[float] | None, float | None]:
    """Fit `target` on all `measures` together, each scaled to mean 0 and deviation 1.

    Returns the number of rows, the weight of each measure and the share of the
    target's variance that they explain.  One aggregation gathers the correlations of
    all pairs of columns; they alone determine the fit, so the solver sees a matrix of
    a few numbers.  There is no fit (None) with fewer than two rows more than measures,
    for a constant column, or for linearly dependent measures.  No value may be NULL.
    """
    columns = [*measures, target]
    pairs = list(combinations(range(len(columns)), 2))
    found = rows.agg(
        F.count("*"),
        *[F.min(c) < F.max(c) for c in columns],
        *[pearson(columns[a], columns[b]) for a, b in pairs],
    ).first()
    count, vary, correlations = found[0], found[1 : len(columns) + 1], found[len(columns) + 1 :]
    if count < len(measures) + 2 or not all(vary):
        return count, None, None
    matrix = np.eye(len(columns))
    for (a, b), value in zip(pairs, correlations):
        matrix[a, b] = matrix[b, a] = value
    among, with_target = matrix[:-1, :-1], matrix[:-1, -1]
    if np.linalg.eigvalsh(among)[0] < DEPENDENT:
        return count, None, None
    weights = np.linalg.solve(among, with_target)
    return count, weights.tolist(), float(weights @ with_target)
