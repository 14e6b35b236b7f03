"""Linear regression using the Huber loss with a fixed threshold.

MLlib's Huber regression estimates the threshold's scale jointly with the coefficients, so it solves a different
problem. Here each iteration is a single aggregation over the data that returns a few summary statistics.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, try_divide, when

from pithead.functions.statistics import clamp, linear_score

MAX_ITERATIONS = 500
TOLERANCE = 1e-9


def fit_huber(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, threshold: float
) -> np.ndarray:
    """Return the intercept and coefficients that minimize total Huber loss. Features must be linearly independent.

    Newton's method converges in a few iterations because the loss is piecewise quadratic. If a Newton step fails
    to reduce the loss, fall back to an iteratively reweighted least squares (IRLS) step, which always reduces it.
    """
    aggregates = _loss_aggregates([lit(1.0), *map(col, feature_cols)])

    def compute_loss_stats(coefficients: np.ndarray, delta: float = threshold) -> Row:
        residual = col(label_col) - linear_score(
            array(*feature_cols), coefficients[1:], coefficients[0]
        )
        residuals = df.withColumns(
            {"residual": residual, "clipped": clamp(residual, -delta, delta)}
        )
        return residuals.agg(*aggregates).first()

    ols_stats = compute_loss_stats(np.zeros(len(feature_cols) + 1), delta=float("inf"))
    coefficients = np.linalg.solve(ols_stats.weights, ols_stats.pull)
    stats = compute_loss_stats(coefficients)
    for _ in range(MAX_ITERATIONS):
        irls_step = np.linalg.solve(stats.weights, stats.pull)
        is_hessian_invertible = np.linalg.matrix_rank(stats.curvature) == len(
            coefficients
        )
        step = (
            np.linalg.solve(stats.curvature, stats.pull)
            if is_hessian_invertible
            else irls_step
        )
        if np.dot(step, stats.pull) <= TOLERANCE**2 * (1 + stats.loss):
            return coefficients + step
        candidate_stats = compute_loss_stats(coefficients + step)
        if candidate_stats.loss > stats.loss * (1 + TOLERANCE):
            step = irls_step
            candidate_stats = compute_loss_stats(coefficients + irls_step)
        coefficients, stats = coefficients + step, candidate_stats
    raise RuntimeError(
        f"The Huber regression did not converge in {MAX_ITERATIONS} iterations"
    )


def _loss_aggregates(terms: Sequence[Column]) -> list[Column]:
    """Build aggregates for the loss, negative gradient, Hessian and IRLS normal matrix, in that order."""
    residual = col("residual")
    clipped = col("clipped")
    inlier_weight = when(residual == clipped, 1.0)

    def weighted_gram_matrix(weight: Column) -> Column:
        return array(
            *[array(*[F.sum(weight * x_i * x_j) for x_j in terms]) for x_i in terms]
        )

    return [
        F.sum(clipped * (residual - clipped / 2)).alias("loss"),
        array(*[F.sum(clipped * term) for term in terms]).alias("pull"),
        weighted_gram_matrix(inlier_weight.otherwise(0.0)).alias("curvature"),
        weighted_gram_matrix(
            inlier_weight.otherwise(try_divide(clipped, residual))
        ).alias("weights"),
    ]
