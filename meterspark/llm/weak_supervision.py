"""Weak supervision: learn from the counts of labelers' vote patterns, without ground truth."""

import numpy as np

# The prior is equivalent to each labeler being correct in 16 of 20 votes.
PRIOR_RELIABILITY, PRIOR_VOTES = 0.8, 20.0
# Each labeler is assumed better than chance, which also makes the two classes identifiable.
RELIABILITY_RANGE = 0.6, 0.99
L2_PENALTY = 0.05
TOLERANCE = 1e-6


def log_odds(probability: np.ndarray) -> np.ndarray:
    """Return the log-odds, used as the weight of a vote that is correct with this probability."""
    return np.log(probability / (1 - probability))


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy when it does not abstain, by expectation-maximisation.

    ``votes`` has one row per pattern, with values 1, 0 (abstain) or -1. The model assumes
    independent labeler errors and a uniform class prior. Patterns with a single vote therefore
    carry no information about accuracy and are ignored.
    """
    counts = counts * (np.abs(votes).sum(axis=1) > 1)
    total_votes = counts @ np.abs(votes) + PRIOR_VOTES
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    max_change = 1.0
    while max_change > TOLERANCE:
        positive_prob = _sigmoid(votes @ log_odds(reliabilities))[:, None]
        correct_votes = counts @ (
            (votes > 0) * positive_prob + (votes < 0) * (1 - positive_prob)
        )
        updated = np.clip(
            (correct_votes + PRIOR_RELIABILITY * PRIOR_VOTES) / total_votes,
            *RELIABILITY_RANGE
        )
        reliabilities, max_change = updated, np.abs(updated - reliabilities).max()
    return reliabilities


def train_classifier(
    votes: np.ndarray,
    shape_features: np.ndarray,
    counts: np.ndarray,
    reliabilities: np.ndarray,
) -> np.ndarray:
    """Fit logistic regression weights for the votes, the shape features and an intercept.

    The targets are soft labels from the weighted vote. Each pattern is augmented with copies that
    mask one labeler at a time, so that the classifier learns to use the shape features instead of
    just reproducing the vote. With no training examples, it falls back to the weighted vote.
    """
    targets = _sigmoid(votes @ log_odds(reliabilities))
    design_matrix = np.column_stack([votes, shape_features, np.ones(len(votes))])
    masks = 1 - np.eye(votes.shape[1] + 1, design_matrix.shape[1], -1)
    features = (masks[:, None] * design_matrix).reshape(-1, design_matrix.shape[1])
    targets, counts = np.tile(targets, len(masks)), np.tile(
        counts / len(masks), len(masks)
    )
    prior = np.pad(log_odds(reliabilities), (0, shape_features.shape[1] + 1))

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        cross_entropy = counts @ (np.logaddexp(0, logits) - targets * logits)
        return cross_entropy + L2_PENALTY / 2 * np.square(weights - prior).sum()

    weights, step = prior, np.ones_like(prior)
    while np.abs(step).max() > TOLERANCE:
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - targets)) + L2_PENALTY * (
            weights - prior
        )
        hessian = features.T * (counts * predicted * (1 - predicted)) @ features
        step = np.linalg.solve(hessian + L2_PENALTY * np.eye(len(prior)), gradient)
        while np.abs(step).max() > TOLERANCE and compute_loss(
            weights - step
        ) >= compute_loss(weights):
            step /= 2
        weights = weights - step
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
