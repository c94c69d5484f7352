"""Weak supervision: a label model over noisy voters and a linear classifier on its output.

Votes are -1 (against), 0 (no opinion) or 1 (for). Both models are fitted in the driver on a
table whose size the callers bound: distinct vote patterns with their counts, or the votes of
a sample of documents.
"""

from __future__ import annotations

import numpy as np


def label_model(votes: np.ndarray, weights: np.ndarray, rounds: int = 50, prior: float = 0.1) -> np.ndarray:
    """Posterior probability of the positive class for each row of ``votes``.

    Expectation-maximisation estimates how often each voter gives each vote in either class,
    starting from the weighted majority. Voters that still agree within a class repeat each
    other; their say is divided by one plus the sum of these correlations.
    """
    choices = np.stack([votes == v for v in (-1, 0, 1)]).astype(float)  # choice, row, voter
    weights = np.asarray(weights, float)
    say = votes.sum(axis=1)
    post = np.where(say > 0, 0.9, np.where(say < 0, 0.05, prior))
    discount = np.ones(votes.shape[1])
    for step in range(rounds):
        logit = 0.0
        for cls, sign in ((post, 1), (1 - post, -1)):
            mass = weights * cls
            rates = np.einsum("r,crv->cv", mass, choices) + 0.5
            rates /= rates.sum(axis=0)
            share = (mass.sum() + 1) / (weights.sum() + 2)
            logit = logit + sign * (np.log(share) + np.einsum("crv,cv->r", choices, np.log(rates) * discount))
        post = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
        if step == rounds // 2:
            discount = 1 / (1 + _repetition(votes, weights, post))
    return post


def _repetition(votes: np.ndarray, weights: np.ndarray, post: np.ndarray) -> np.ndarray:
    """For each voter, the sum of its positive correlations with others inside the classes."""
    total = np.zeros(votes.shape[1])
    for cls in (post, 1 - post):
        mass = weights * cls
        if mass.sum() < 1:
            continue
        centred = votes - np.average(votes, axis=0, weights=mass)
        cov = (centred * mass[:, None]).T @ centred / mass.sum()
        spread = np.sqrt(np.maximum(np.diag(cov), 1e-6))
        corr = cov / np.outer(spread, spread)
        np.fill_diagonal(corr, 0)
        total += np.where(corr > 0.2, corr, 0).sum(axis=1) * mass.sum() / weights.sum()
    return total


def linear_classifier(features: np.ndarray, target: np.ndarray, weights: np.ndarray, ridge: float = 1.0, rounds: int = 25) -> np.ndarray:
    """Weights of a logistic regression on soft labels, the last one being the intercept."""
    x = np.hstack([features, np.ones((len(features), 1))]).astype(float)
    penalty = np.diag([ridge] * features.shape[1] + [1e-3])
    beta = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weights * (target - p)) - penalty @ beta
        curve = (x * (weights * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + penalty
        step = np.linalg.solve(curve, slope)
        beta += step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
    return beta
