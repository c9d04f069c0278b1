"""Generative label model that infers a latent label from the votes of labelling functions (voters).

Given the label, each voter depends on at most one other. The dependency tree maximises mutual
information (Chow and Liu, 1968), so correlated voters are not double-counted. The tree and its
rates are fitted by expectation maximisation on the counts of each vote pattern.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Prior firing rates on clean and toxic texts, and the prior's weight as a pseudo-count of texts.
_PRIOR_RATES = np.array([0.002, 0.25])
_PRIOR_TEXTS = 4.0

_MAX_STEPS = 100


@dataclass(frozen=True)
class LabelModel:
    """Fitted label model parameters. All arrays except ``parents`` are indexed by label first.

    ``shares[y]`` is the class prior, ``rates[y, j]`` is the firing rate of voter ``j``, and
    ``correlations[y, i, j]`` is the correlation between two voters. ``given_parent[y, v, j]`` is
    the firing rate given that voter ``parents[j]`` voted ``v``. The root is its own parent.
    """

    shares: np.ndarray
    rates: np.ndarray
    correlations: np.ndarray
    parents: np.ndarray
    given_parent: np.ndarray

    @property
    def accuracies(self) -> np.ndarray:
        """Precision of each voter: the probability that a text is toxic given that it fires."""
        joint = self.shares[:, None] * self.rates
        return joint[1] / joint.sum(axis=0)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each vote bitmask."""
        voter_indices = np.arange(len(self.parents))
        vote_matrix = _unpack_votes(votes, len(voter_indices))
        probs = self.given_parent[:, vote_matrix[:, self.parents], voter_indices]
        joint = self.shares[:, None] * np.where(vote_matrix, probs, 1 - probs).prod(
            axis=2
        )
        return joint[1] / joint.sum(axis=0)


def _unpack_votes(votes: np.ndarray, voters: int) -> np.ndarray:
    return (votes[:, None] >> np.arange(voters)) & 1


def _max_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree, using Prim's algorithm."""
    parents = np.zeros(len(weights), int)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents


def _estimate_model(vote_matrix: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Run the M-step, given ``counts[y, c]`` texts with label ``y`` and vote pattern ``c``."""
    totals = counts.sum(axis=1) + _PRIOR_TEXTS
    rates = (counts @ vote_matrix + _PRIOR_TEXTS * _PRIOR_RATES[:, None]) / totals[
        :, None
    ]
    one_hot = np.stack([1 - vote_matrix, vote_matrix])
    # Einsum indices: y is the label, and a and b are the votes of voters i and j.
    marginals = np.stack([1 - rates, rates], axis=1)
    independent = np.einsum("yai,ybj->yabij", marginals, marginals)
    pair_counts = np.einsum(
        "yc,aci,bcj->yabij", counts, one_hot, one_hot, optimize="greedy"
    )
    joint = (pair_counts + _PRIOR_TEXTS * independent) / totals.reshape(2, 1, 1, 1, 1)

    class_priors = totals / totals.sum()
    mutual_info = np.einsum(
        "y,yabij->ij", class_priors, joint * np.log(joint / independent)
    )
    parents = _max_spanning_tree(mutual_info)
    parent_joint = joint[..., parents, np.arange(len(parents))]
    given_parent = parent_joint[:, :, 1] / parent_joint.sum(axis=2)
    given_parent[:, :, 0] = rates[:, :1]
    std_products = np.sqrt(independent[:, 0, 0] * independent[:, 1, 1])
    correlations = (joint - independent)[:, 1, 1] / std_products
    return LabelModel(class_priors, rates, correlations, parents, given_parent)


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, voters: int
) -> LabelModel:
    """Fit the model to the ``counts`` of texts per vote bitmask and label (NaN if unlabelled).

    Labels are optional. Known labels stay fixed during fitting, which anchors the toxic class.
    """
    vote_matrix = _unpack_votes(votes, voters)
    posteriors = 1 - 0.5 ** vote_matrix.sum(axis=1)
    for _ in range(_MAX_STEPS):
        soft_labels = np.where(np.isnan(labels), posteriors, labels)
        model = _estimate_model(
            vote_matrix, counts * np.stack([1 - soft_labels, soft_labels])
        )
        prev_posteriors = posteriors
        posteriors = model.posterior(votes)
        if np.allclose(prev_posteriors, posteriors, atol=1e-6):
            break
    return model
