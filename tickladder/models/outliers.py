"""Multivariate outlier detection on scores from several windows, using Mahalanobis distance."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickladder.operators.scores import pivot_scores_by_label

# A correlation matrix with an eigenvalue below this is numerically singular.
_SINGULARITY_TOLERANCE = 1e-12


def score_multivariate_outliers(
    stored_scores: DataFrame,
    labels: Sequence[str] = ("30s", "1m", "5m"),
    threshold: float = 16.27,
) -> DataFrame:
    """Compute the squared Mahalanobis distance per symbol and timestamp scored for all `labels`.

    The default `threshold` is the 99.9th percentile of chi-squared with three degrees of freedom.
    Distances are null if an invertible covariance matrix can't be estimated from the scores.
    """
    score_cols = [f"score_{i}" for i in range(len(labels))]
    vectors = pivot_scores_by_label(stored_scores, labels).dropna(subset=score_cols)
    distances = vectors.select(
        "symbol", "ts", _fit_mahalanobis_distance(vectors, score_cols).alias("distance")
    )
    return distances.withColumn("outlier", F.col("distance") > threshold)


def _fit_mahalanobis_distance(vectors: DataFrame, score_cols: Sequence[str]) -> Column:
    count, means, covariance, all_cols_vary = vectors.agg(
        F.count("*"),
        F.array(*map(F.avg, score_cols)),
        F.array(
            *(F.array(*(F.covar_samp(a, b) for b in score_cols)) for a in score_cols)
        ),
        F.array_min(F.array(*(F.min(name) < F.max(name) for name in score_cols))),
    ).first()
    if (
        count <= len(score_cols)
        or not all_cols_vary
        or _is_singular(np.array(covariance))
    ):
        return F.lit(None).cast("double")
    whitening_matrix = np.linalg.inv(np.linalg.cholesky(covariance)).tolist()
    centred = [F.col(name) - mean for name, mean in zip(score_cols, means)]
    return sum(
        sum(w * x for w, x in zip(row, centred)) ** 2 for row in whitening_matrix
    )


def _is_singular(covariance: np.ndarray) -> bool:
    stddevs = np.sqrt(np.diag(covariance))
    correlation = covariance / np.outer(stddevs, stddevs)
    return (
        not np.isfinite(correlation).all()
        or np.linalg.eigvalsh(correlation)[0] < _SINGULARITY_TOLERANCE
    )
