"""Logistic regression on a small table of aggregated examples."""

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    l2_reg: float,
) -> np.ndarray:
    """Fit weights with damped Newton steps.

    Row i represents `counts[i]` examples, and targets may be soft labels. An L2 penalty of strength
    `l2_reg` shrinks the weights toward `prior`, which is also the result if there are no examples.
    """

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        log_loss = counts @ (np.logaddexp(0, logits) - targets * logits)
        return log_loss + l2_reg / 2 * np.sum((weights - prior) ** 2)

    weights = prior.astype(float)
    for _ in range(100):
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - targets)) + l2_reg * (
            weights - prior
        )
        hessian = (features.T * (counts * predicted * (1 - predicted))) @ features
        step = np.linalg.solve(hessian + l2_reg * np.eye(len(prior)), gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights
