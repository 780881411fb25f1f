"""Ordinary least squares with cluster-robust standard errors, which MLlib does not provide.

Spark aggregates the cross products, and NumPy solves the resulting small system on the driver.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count

from forecourt.functions.amounts import sum_or_zero

_VARIATION_TOLERANCE = 1e-9


class Slope(NamedTuple):
    estimate: float | None = None
    std_error: float | None = None


def fit_clustered_ols(
    df: DataFrame, outcome: str, regressors: Sequence[str], cluster: str
) -> dict[str, Slope]:
    """Fit OLS on centred, non-null columns, allowing for correlated errors within each cluster.

    A zero-variance regressor gets an empty ``Slope``. All slopes are empty if the remaining
    regressors are collinear or there are too few clusters to estimate standard errors.
    """
    slopes = dict.fromkeys(regressors, Slope())
    cross_products, _ = _compute_gram_matrix(df, [*regressors, outcome])
    varying = [
        i for i in range(len(regressors)) if cross_products[i, i] > _VARIATION_TOLERANCE
    ]
    gram = cross_products[np.ix_(varying, varying)]
    if not varying or np.linalg.matrix_rank(gram, _VARIATION_TOLERANCE) < len(varying):
        return slopes

    names = [regressors[i] for i in varying]
    gram_inv = np.linalg.inv(gram)
    estimates = (gram_inv @ cross_products[varying, -1]).tolist()
    residual = col(outcome) - sum(
        col(name) * slope for name, slope in zip(names, estimates)
    )
    scores = df.groupBy(cluster).agg(
        *[F.sum(col(n) * residual).alias(n) for n in names]
    )
    score_gram, num_clusters = _compute_gram_matrix(scores, names)
    dof = num_clusters - len(names) - 1
    if dof < 1:
        return slopes

    variances = (
        np.diag(gram_inv @ score_gram @ gram_inv).clip(min=0) * num_clusters / dof
    )
    return slopes | dict(zip(names, map(Slope, estimates, np.sqrt(variances).tolist())))


def _compute_gram_matrix(
    df: DataFrame, columns: Sequence[str]
) -> tuple[np.ndarray, int]:
    """Return the Gram matrix (sums of pairwise products) of ``columns`` and the row count."""
    matrix = [array(*[sum_or_zero(col(a) * col(b)) for b in columns]) for a in columns]
    cross_products, row_count = df.agg(array(*matrix), count("*")).first()
    return np.array(cross_products), row_count
