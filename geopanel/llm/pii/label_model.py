"""Infer soft labels from votes alone, using expectation-maximisation (Dawid and Skene 1979).

A candidate's true class (PII or not) is latent. Labelers are conditionally independent given the
class, each with its own negative, abstain and positive vote rates. A labeler that always votes
positive therefore gets no weight and does not affect the others. The likelihood depends only on
vote pattern counts, so these are the only statistics needed from the corpus.
"""

from typing import NamedTuple

import numpy as np

_VOTES = (-1, 0, 1)
# Priors for the class proportions and the three vote rates, ordered (non-PII, PII). Under these
# priors, one positive vote is inconclusive, two classify a candidate as PII, and one negative vote
# outweighs one positive vote.
_CLASS_PRIORS = np.array([0.8, 0.2])
_PRIOR_RATES = np.array([[0.20, 0.72, 0.08], [0.01, 0.59, 0.40]])
# Total pseudo-count, split across patterns, that shrinks each posterior towards its initial value.
# The initial estimate dominates where votes are sparse or poorly corroborated.
_PRIOR_WEIGHT = 100
_SMOOTHING = 0.1
_N_ITERATIONS = 300


class LabelModelResult(NamedTuple):
    """The PII probability of each vote pattern and the estimated accuracy of each labeler."""

    soft_labels: np.ndarray
    reliabilities: np.ndarray


def aggregate_votes(patterns: np.ndarray, counts: np.ndarray) -> LabelModelResult:
    """Fit the label model to vote patterns (one per row) and their counts.

    Candidates with no positive vote are fixed as non-PII to prevent label switching. A labeler
    that always abstains gets a reliability of NaN.
    """
    one_hot_votes = (patterns[:, :, None] == _VOTES).astype(float)
    class_mask = np.c_[np.ones(len(patterns)), (patterns > 0).any(axis=1)]

    def compute_posterior(class_weights: np.ndarray, rates: np.ndarray) -> np.ndarray:
        joint = (
            class_mask
            * class_weights
            * np.exp(np.einsum("plv,clv->pc", one_hot_votes, np.log(rates)))
        )
        return joint / joint.sum(axis=1, keepdims=True)

    initial_posterior = compute_posterior(_CLASS_PRIORS, _PRIOR_RATES[:, None])
    shrinkage = _PRIOR_WEIGHT / (_PRIOR_WEIGHT + len(patterns) * counts[:, None])
    expected_counts = counts[:, None] * initial_posterior
    for _ in range(_N_ITERATIONS):
        class_weights = expected_counts.sum(axis=0) + _SMOOTHING * _CLASS_PRIORS
        vote_counts = (
            np.einsum("pc,plv->clv", expected_counts, one_hot_votes)
            + _SMOOTHING * _PRIOR_RATES[:, None]
        )
        posterior = compute_posterior(class_weights, _estimate_vote_rates(vote_counts))
        expected_counts = counts[:, None] * (
            shrinkage * initial_posterior + (1 - shrinkage) * posterior
        )

    n_correct = expected_counts[:, 0] @ (patterns < 0) + expected_counts[:, 1] @ (
        patterns > 0
    )
    with np.errstate(invalid="ignore"):
        return LabelModelResult(
            expected_counts[:, 1] / counts, n_correct / (counts @ (patterns != 0))
        )


def _estimate_vote_rates(vote_counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's vote rates per class, constrained to be no worse than chance.

    Without the constraint, two labelers covering different subsets of PII would appear to
    contradict each other, and one subset would be classified as non-PII.
    """
    non_pii_rates, pii_rates = vote_counts / vote_counts.sum(axis=2, keepdims=True)
    is_worse_than_chance = (pii_rates - non_pii_rates) @ _VOTES < 0
    vote_counts = np.where(
        is_worse_than_chance[:, None], vote_counts.sum(axis=0), vote_counts
    )
    return vote_counts / vote_counts.sum(axis=2, keepdims=True)
