"""Linear dependence among predictors, from centred and scaled cross-products."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratescope.operators.ranks import present

# Share of a predictor's variance that must be its own; rounding leaves about 1e-15 of a dependent one.
LEAST_OWN_VARIANCE = 1e-10


class DependentPredictors(ValueError):
    """Predictors that are constant or a linear combination of others have no coefficients of their own."""

    def __init__(self, found: dict[str, Sequence[str]]):
        named = "; ".join(f"{name}: {', '.join(cols)}" for name, cols in found.items())
        super().__init__(f"predictors that are constant or depend on those before them ({named})")


def correlations(df: DataFrame, groups: dict[str, Sequence[str]]) -> dict[str, np.ndarray]:
    """Correlation matrix of each group of columns over the rows where all of the group are present.

    One aggregate for all groups. Sums are centred while they are formed, so large means cost no
    digits. A constant column has correlation 0 with all, itself included.
    """
    sums = []
    for g, cols in enumerate(groups.values()):
        complete = F.lit(True)
        for c in cols:
            complete = complete & present(F.col(c).cast("double"))
        of = [F.when(complete, F.col(c).cast("double")) for c in cols]
        sums += [F.covar_pop(of[i], of[j]).alias(f"{g}_{i}_{j}") for i in range(len(of)) for j in range(i + 1)]
    row = df.agg(F.count("*"), *sums).first()
    out = {}
    for g, (name, cols) in enumerate(groups.items()):
        cov = np.zeros((len(cols), len(cols)))
        for i in range(len(cols)):
            for j in range(i + 1):
                cov[i, j] = cov[j, i] = row[f"{g}_{i}_{j}"] or 0.0
        out[name] = scaled(cov)
    return out


def scaled(cov: np.ndarray) -> np.ndarray:
    """Correlations from covariances; 0 for constant columns."""
    spread = np.sqrt(np.diag(cov))
    spread = np.where(spread > 0, spread, np.inf)
    return cov / spread[:, None] / spread


def dependent_columns(matrix: np.ndarray) -> list[int]:
    """Columns of a correlation matrix without variance of their own beside those before them."""
    kept, dependent = [], []
    for j in range(len(matrix)):
        r = matrix[kept, j]
        own = matrix[j, j] - r @ np.linalg.solve(matrix[np.ix_(kept, kept)], r) if kept else matrix[j, j]
        (kept if own > LEAST_OWN_VARIANCE else dependent).append(j)
    return dependent


def dependent_predictors(df: DataFrame, groups: dict[str, Sequence[str]]) -> dict[str, list[str]]:
    """The dependent predictors of each group that has any, next to an intercept."""
    groups = {name: list(cols) for name, cols in groups.items() if cols}
    if not groups:
        return {}
    found = {name: [groups[name][j] for j in dependent_columns(m)] for name, m in correlations(df, groups).items()}
    return {name: cols for name, cols in found.items() if cols}


def centred_moments(df: DataFrame, cols: Sequence[str]) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of rows where all columns are present, with the columns' means and covariances (over n) there."""
    of = [F.col(c).cast("double") for c in cols]
    complete = df
    for c in of:
        complete = complete.where(present(c))
    row = complete.agg(F.count("*"), *map(F.avg, of), *(F.covar_pop(of[i], of[j]) for i in range(len(of)) for j in range(i + 1))).first()
    cov = np.zeros((len(of), len(of)))
    cov[np.tril_indices(len(of))] = [v or 0.0 for v in row[1 + len(of):]]
    return row[0], np.array([v or 0.0 for v in row[1:1 + len(of)]]), cov + np.tril(cov, -1).T
