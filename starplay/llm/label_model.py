"""A generative label model that infers the probability of a latent label from noisy votes.

Given the label, each voter (labelling function) fires with its own probability, which may also
depend on one other voter. For each label, these dependencies form the Chow-Liu forest that best
explains the correlation between voters, so correlated voters are not double-counted. Expectation
maximisation estimates the probabilities and the forests jointly, using only the count of each vote
pattern. Ground-truth labels are optional, but anchor the estimate when available.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

UNLABELLED = -1

# Priors, each weighted as one row: the probability that a voter abstains or fires given each label,
# and the probability of each label.
_VOTE_PRIOR = np.array([[0.999, 0.001], [0.7, 0.3]])
_LABEL_PRIOR = np.array([0.9, 0.1])

_TOLERANCE = 1e-6
_MAX_ITERATIONS = 500


def _find_max_spanning_forest(gains: np.ndarray) -> np.ndarray:
    """Return parents in a maximum spanning forest of positive gains; a root is its own parent."""
    parents = np.arange(len(gains))
    best_gains = np.zeros(len(gains))
    unvisited = np.ones(len(gains), bool)
    while unvisited.any():
        voter = np.flatnonzero(unvisited)[best_gains[unvisited].argmax()]
        unvisited[voter] = False
        improved = unvisited & (gains[voter] > best_gains)
        parents[improved], best_gains[improved] = voter, gains[voter, improved]
    return parents


def _fit_class_conditionals(
    votes: np.ndarray, weights: np.ndarray, prior: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit one label's parents, conditional probabilities and fire rates to weighted votes."""
    n_voters = votes.shape[1]
    total_weight = weights.sum()
    one_hot = (
        np.stack([1 - votes, votes], axis=2)
        .reshape(len(votes), 2 * n_voters)
        .astype(float)
    )
    # Indexed by [voter, vote, other voter, other vote].
    joint_counts = ((one_hot.T * weights) @ one_hot).reshape(n_voters, 2, n_voters, 2)
    marginal_counts = (weights @ one_hot).reshape(n_voters, 2)
    marginals = (marginal_counts + prior) / (total_weight + 1)
    conditionals = (joint_counts + marginals) / (marginal_counts + 1)[..., None, None]
    mutual_info = (joint_counts * np.log(conditionals / marginals)).sum((1, 3))
    # Penalise each edge for its extra parameter and for being selected from many candidates.
    parents = _find_max_spanning_forest(
        (mutual_info + mutual_info.T) / 2 - np.log(total_weight + 2)
    )
    vote_probs = [
        marginals[[voter, voter]] if parent == voter else conditionals[parent, :, voter]
        for voter, parent in enumerate(parents)
    ]
    return parents, np.stack(vote_probs), marginals[:, 1]


@dataclass(frozen=True)
class LabelModel:
    """A fitted model: ``chances[label, voter, parent_vote, vote]``, ``parents[label, voter]``."""

    prior: np.ndarray
    parents: np.ndarray
    chances: np.ndarray
    fire_rates: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> LabelModel:
        """Fit to binary vote patterns, each with a count and either a label or ``UNLABELLED``."""
        labelled = labels != UNLABELLED
        # Downweight the unlabelled rows so that they never outweigh the labelled ones.
        scale = (
            min(1.0, counts[labelled].sum() / max(counts[~labelled].sum(), 1))
            if labelled.any()
            else 1.0
        )
        weights = np.where(labelled, counts, scale * counts)
        posteriors = np.where(labelled, labels, 1 - 0.98 * 0.5 ** votes.sum(1))
        for _ in range(_MAX_ITERATIONS):
            soft_counts = np.stack([1 - posteriors, posteriors]) * weights
            class_params = (
                _fit_class_conditionals(votes, *args)
                for args in zip(soft_counts, _VOTE_PRIOR)
            )
            prior = (soft_counts.sum(1) + _LABEL_PRIOR) / (weights.sum() + 1)
            model = cls(prior, *map(np.stack, zip(*class_params)))
            previous = posteriors
            posteriors = np.where(labelled, labels, model.posterior(votes))
            if weights @ np.abs(posteriors - previous) <= _TOLERANCE * weights.sum():
                break
        return model

    @property
    def accuracies(self) -> np.ndarray:
        """Each voter's precision: the probability that the label is 1 given that it fires."""
        joint = self.prior[:, None] * self.fire_rates
        return joint[1] / joint.sum(0)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each vote pattern."""
        voters = np.arange(votes.shape[1])
        log_joint = [
            np.log(prior) + np.log(vote_probs)[voters, votes[:, parents], votes].sum(1)
            for prior, parents, vote_probs in zip(
                self.prior, self.parents, self.chances
            )
        ]
        return np.exp(log_joint[1] - np.logaddexp(*log_joint))
