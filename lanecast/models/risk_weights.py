"""Fit weights for the risk score terms to observed incident outcomes."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanecast.operators.risk import SCORE_TERMS

_MAX_ITERATIONS = 100
_TOLERANCE = 1e-12


def _fit_logistic_regression(
    features: np.ndarray, trials: np.ndarray, hits: np.ndarray
) -> np.ndarray:
    """Fit logistic coefficients by Newton's method, halving any step that lowers the likelihood."""

    def log_likelihood(weights: np.ndarray) -> float:
        log_odds = features @ weights
        return hits @ log_odds - trials @ np.logaddexp(0, log_odds)

    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_ITERATIONS):
        probs = np.exp(-np.logaddexp(0, -features @ weights))
        hessian = features.T * (trials * probs * (1 - probs)) @ features
        # Least squares handles a singular Hessian caused by constant or collinear terms.
        step = np.linalg.lstsq(
            hessian, features.T @ (hits - trials * probs), rcond=None
        )[0]
        while log_likelihood(weights + step) < log_likelihood(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights


def fit_risk_weights(outcomes: DataFrame) -> DataFrame:
    """Fit an unregularised logistic regression of ``hit`` on the three score terms.

    Coefficients are in log odds per point. The terms have low cardinality, with under a thousand
    combinations for the default rules. Spark counts the trials and hits per combination. These
    are sufficient statistics, so the observations are scanned once rather than once per iteration.
    """
    counts_df = outcomes.groupBy(*SCORE_TERMS).agg(F.count("*"), F.count_if("hit"))
    table = np.array(sorted(counts_df.collect()), float).reshape(
        -1, len(counts_df.columns)
    )
    terms = table[:, :-2]
    trials = table[:, -2]
    hits = table[:, -1]
    weights = _fit_logistic_regression(
        np.column_stack([np.ones(len(table)), terms]), trials, hits
    )
    rows = [
        F.struct(F.lit(term).alias("term"), F.lit(weight).alias("coefficient"))
        for term, weight in zip(
            ("intercept", *SCORE_TERMS), weights.tolist(), strict=True
        )
    ]
    observation_count = F.lit(int(trials.sum())).cast("bigint").alias("observations")
    return outcomes.sparkSession.range(1).select(
        F.inline(F.array(*rows)), observation_count
    )
