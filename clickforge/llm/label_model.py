"""A generative label model that estimates labeling function accuracy from few or no labels.

Given the latent class, each labeling function (LF) fires with a probability that may also depend on
one other LF. The dependencies form the tree that maximizes conditional mutual information (Chow and
Liu, 1968), so correlated LFs are not double-counted. Expectation-maximization fits the tree and
probabilities from counts of vote combinations, whose number does not grow with the corpus.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SMOOTHING = 0.01
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-5


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model. ``joint[i, j, y, a, b]`` is P(class = y, LF i = a, LF j = b)."""

    joint: np.ndarray
    parents: np.ndarray

    @property
    def prior(self) -> float:
        """The prior probability of class 1."""
        return float(self.joint[0, 0, 1].sum())

    @property
    def precisions(self) -> np.ndarray:
        """For each LF, the probability of class 1 given that it fires."""
        firing_probs = np.einsum("iiy->iy", self.joint[..., 1, 1])
        return firing_probs[:, 1] / firing_probs.sum(axis=1)

    @property
    def correlations(self) -> np.ndarray:
        """Pairwise LF correlations after controlling for the class."""
        firing_probs = self.joint[..., 1, :].sum(axis=-1)
        expected = (
            firing_probs * firing_probs.transpose(1, 0, 2) / self.joint.sum(axis=(3, 4))
        )
        covariance = (self.joint[..., 1, 1] - expected).sum(axis=-1)
        return covariance / np.sqrt(np.outer(np.diag(covariance), np.diag(covariance)))

    def posterior(self, votes: Column) -> Column:
        """Return the posterior probability of class 1, given ``votes`` as an integer bitmask."""
        log_odds = F.lit(self._prior_log_odds())
        for lf_index, (parent, weights) in enumerate(
            zip(self.parents.tolist(), self._weights())
        ):
            weight_index = 2 * F.getbit(votes, F.lit(parent)) + F.getbit(
                votes, F.lit(lf_index)
            )
            log_odds += F.get(F.lit(weights.ravel().tolist()), weight_index)
        return 1 / (1 + F.exp(-log_odds))

    def _posteriors(self, votes: np.ndarray) -> np.ndarray:
        weights = self._weights()[
            np.arange(len(self.parents)), votes[:, self.parents], votes
        ]
        return 0.5 + 0.5 * np.tanh((self._prior_log_odds() + weights.sum(axis=1)) / 2)

    def _prior_log_odds(self) -> float:
        return float(np.log(self.prior / (1 - self.prior)))

    def _weights(self) -> np.ndarray:
        """Return log-odds weights indexed by (LF, parent vote, vote). A root is its own parent."""
        lf_indices = np.arange(len(self.parents))
        pair_probs = self.joint[self.parents, lf_indices]
        pair_probs[self.parents == lf_indices] = pair_probs[
            self.parents == lf_indices
        ].sum(axis=2, keepdims=True)
        log_probs = np.log(pair_probs / pair_probs.sum(axis=-1, keepdims=True))
        return log_probs[:, 1] - log_probs[:, 0]


def fit_label_model(df: DataFrame, is_positive_lf: np.ndarray) -> LabelModel:
    """Fit a label model to ``df``, which has a ``votes`` bitmask and a ``label`` of 0, 1 or null.

    ``is_positive_lf`` marks the LFs that vote for class 1. It is used only to initialize EM.
    """
    counts = df.groupBy("votes", F.coalesce("label", F.lit(-1))).count()
    bitmasks, labels, weights = (
        np.array(sorted(counts.collect()), np.int64).reshape(-1, 3).T
    )
    votes = bitmasks[:, None] >> np.arange(len(is_positive_lf)) & 1
    vote_margin = votes @ np.where(is_positive_lf, 1, -1)
    posteriors = np.where(labels < 0, np.clip(vote_margin / 3, 0.01, 0.99), labels)
    for _ in range(_MAX_ITERATIONS):
        joint = _estimate_joint_distribution(
            votes, weights * (1 - posteriors), weights * posteriors
        )
        model = LabelModel(joint, _build_dependency_tree(joint, weights.sum()))
        prev_posteriors = posteriors
        posteriors = np.where(labels < 0, model._posteriors(votes), labels)
        if np.allclose(prev_posteriors, posteriors, atol=_TOLERANCE):
            break
    return model


def _estimate_joint_distribution(
    votes: np.ndarray, *class_weights: np.ndarray
) -> np.ndarray:
    one_hot = np.hstack([1 - votes, votes]).astype(float)
    counts = (
        np.array([(one_hot.T * weights) @ one_hot for weights in class_weights])
        + _SMOOTHING
    )
    joint = counts.reshape(2, 2, votes.shape[1], 2, votes.shape[1]).transpose(
        2, 4, 0, 1, 3
    )
    return joint / joint.sum(axis=(2, 3, 4), keepdims=True)


def _build_dependency_tree(joint: np.ndarray, num_rows: int) -> np.ndarray:
    """Return each LF's parent, chosen with Prim's algorithm.

    An edge is added only if its log-likelihood gain exceeds the BIC penalty for its two parameters.
    """
    independent_joint = joint.sum(axis=3, keepdims=True) * joint.sum(
        axis=4, keepdims=True
    )
    independent_joint /= joint.sum(axis=(3, 4), keepdims=True)
    gains = num_rows * (joint * np.log(joint / independent_joint)).sum(
        axis=(2, 3, 4)
    ) - np.log(num_rows + 2)
    parents = np.arange(len(joint))
    best_gains = np.zeros(len(joint))
    unvisited = np.ones(len(joint), bool)
    while unvisited.any():
        lf_index = np.where(unvisited, best_gains, -1).argmax()
        unvisited[lf_index] = False
        is_better = unvisited & (gains[lf_index] > best_gains)
        parents[is_better], best_gains[is_better] = lf_index, gains[lf_index, is_better]
    return parents
