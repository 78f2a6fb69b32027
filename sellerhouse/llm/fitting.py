"""Small models fitted to count tables that Spark has already aggregated to a bounded size."""

import numpy as np

_MAX_ITERATIONS = 200
_CONVERGENCE_TOLERANCE = 1e-9
_PRIOR_PSEUDOCOUNT = 20


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def logit(probabilities: np.ndarray | float) -> np.ndarray:
    """Convert probabilities to log-odds."""
    return np.log(probabilities) - np.log1p(-np.asarray(probabilities))


def estimate_labeler_accuracies(
    votes: np.ndarray, counts: np.ndarray, prior: float = 0.85, prior_share: float = 0.0
) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximisation.

    ``votes`` has one row per vote pattern, weighted by ``counts``, and one column per labeler:
    1 for positive, -1 for negative, 0 to abstain. The model assumes independent errors (Dawid and
    Skene, 1979) and balanced classes, so a lone vote provides no evidence about accuracy.

    Estimates are smoothed towards ``prior`` with a fixed pseudocount plus ``prior_share`` of the
    labeler's vote count, and clipped to at least 0.5 (chance level).
    """
    vote_counts = counts @ abs(votes)
    pseudocounts = _PRIOR_PSEUDOCOUNT + prior_share * vote_counts
    accuracies = np.full(votes.shape[1], prior)
    for _ in range(_MAX_ITERATIONS):
        posterior = sigmoid(votes @ logit(accuracies))[:, None]
        expected_correct = counts @ (
            posterior * (votes > 0) + (1 - posterior) * (votes < 0)
        )
        updated = np.maximum(
            (expected_correct + prior * pseudocounts) / (vote_counts + pseudocounts),
            0.5,
        )
        if abs(updated - accuracies).max() <= _CONVERGENCE_TOLERANCE:
            break
        accuracies = updated
    return accuracies


def fit_logistic_regression(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    pull: float,
) -> np.ndarray:
    """Fit a logistic regression with rows weighted by ``counts`` and targets between 0 and 1.

    An L2 penalty of strength ``pull`` shrinks the weights towards ``prior``, which is also the
    result for empty input. Uses Newton's method, halving each step while it increases the loss.
    """

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        log_loss = counts @ (np.logaddexp(0, logits) - targets * logits)
        return log_loss + pull / 2 * np.sum((weights - prior) ** 2)

    weights = prior.astype(float)
    for _ in range(_MAX_ITERATIONS):
        probabilities = sigmoid(features @ weights)
        gradient = features.T @ (counts * (probabilities - targets)) + pull * (
            weights - prior
        )
        hessian = (
            features.T * (counts * probabilities * (1 - probabilities))
        ) @ features
        step = np.linalg.solve(hessian + pull * np.eye(len(prior)), gradient)
        while abs(step).max() > _CONVERGENCE_TOLERANCE and loss(weights - step) > loss(
            weights
        ):
            step /= 2
        weights -= step
        if abs(step).max() <= _CONVERGENCE_TOLERANCE:
            break
    return weights
