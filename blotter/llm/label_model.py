"""A generative label model that combines noisy voters (labeling functions) into the probability that a label is 1.

Given the latent label, the voters form a dependency tree in which each has at most one parent (Chow and Liu, 1968).
The tree follows the strongest correlations that the label does not explain, so redundant voters count roughly once.
Accuracies, tree and correlations are fitted by expectation-maximisation on the counts of distinct vote patterns.
"""

from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 200
_CONVERGENCE_TOLERANCE = 1e-5
# Strength of the prior that a voter is independent of its parent, as a pseudo-count of documents.
_INDEPENDENCE = 1.0
_SMOOTHING = 0.5
# Minimum correlation at which a voter is modelled as depending on its parent. If weaker dependencies were modelled,
# label 0 could explain two independent voters agreeing as redundancy, and two votes would count for less than one.
_REDUNDANT_VOTER_CORRELATION = 0.5


@dataclass(frozen=True)
class LabelModel:
    """A fitted model. ``fires[label, voter, vote]`` is P(voter votes 1), given the label and its parent's vote."""

    prior: float
    parents: np.ndarray
    fires: np.ndarray
    # Each voter's positive vote rate for labels 0 and 1, and the within-class correlations between voters.
    rates: np.ndarray
    correlations: np.ndarray

    @property
    def accuracies(self) -> np.ndarray:
        """Each voter's precision: the probability of label 1 given that it votes 1."""
        true_positive_prob = self.prior * self.rates[1]
        return true_positive_prob / (
            true_positive_prob + (1 - self.prior) * self.rates[0]
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of 0/1 votes."""
        vote_probs = self.fires[:, np.arange(len(self.parents)), votes[:, self.parents]]
        log_likelihood_0, log_likelihood_1 = np.log(
            np.where(votes, vote_probs, 1 - vote_probs)
        ).sum(axis=2)
        return logistic(
            log_likelihood_1 - log_likelihood_0 + np.log(self.prior / (1 - self.prior))
        )


def logistic(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities with a numerically stable sigmoid."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit the model to distinct vote patterns, their counts and their labels (NaN if unknown).

    Initialisation treats every positive vote as evidence for label 1, which breaks the symmetry between the classes.
    """
    is_labelled = ~np.isnan(labels)
    posteriors = np.where(is_labelled, labels, 1 - 0.25 ** votes.sum(axis=1))
    for _ in range(_MAX_ITERATIONS):
        model = _m_step(votes, counts * np.stack([1 - posteriors, posteriors]))
        previous = posteriors
        posteriors = np.where(is_labelled, labels, model.posterior(votes))
        if np.abs(posteriors - previous).max(initial=0) < _CONVERGENCE_TOLERANCE:
            break
    return model


def _m_step(votes: np.ndarray, weights: np.ndarray) -> LabelModel:
    class_sizes = weights.sum(axis=1)
    priors = (class_sizes + _SMOOTHING) / (class_sizes + _SMOOTHING).sum()
    # Smooth in proportion to class size, so a voter that never votes 1 is uninformative, not a minority-class signal.
    rates = (weights @ votes + _SMOOTHING * priors[:, None]) / (
        class_sizes + 2 * _SMOOTHING * priors
    )[:, None]
    marginals = np.stack([1 - rates, rates], axis=2)
    independent = np.einsum("yia,yjb->yijab", marginals, marginals)
    one_hot_votes = np.stack([1 - votes, votes], axis=2)
    pair_counts = np.einsum(
        "yn,nia,njb->yijab", weights, one_hot_votes, one_hot_votes, optimize=True
    )
    joint = (pair_counts + _INDEPENDENCE * independent) / (class_sizes + _INDEPENDENCE)[
        :, None, None, None, None
    ]

    covariances = np.einsum("y,yij->ij", priors, (joint - independent)[..., 1, 1])
    std_devs = np.sqrt(priors @ (rates * (1 - rates)))
    correlations = covariances / np.outer(std_devs, std_devs)

    voters = np.arange(votes.shape[1])
    parents = _maximum_spanning_tree(
        np.einsum("y,yijab->ij", priors, joint * np.log(joint / independent))
    )
    is_redundant = (parents != voters) & (
        correlations[voters, parents] >= _REDUNDANT_VOTER_CORRELATION
    )
    parent_joint = joint[:, voters, parents]
    vote_probs = np.where(
        is_redundant[:, None],
        parent_joint[:, :, 1] / parent_joint.sum(axis=2),
        rates[:, :, None],
    )
    return LabelModel(
        priors[1], parents, np.clip(vote_probs, 1e-12, 1 - 1e-12), rates, correlations
    )


def _maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree rooted at node 0, using Prim's algorithm."""
    parents = np.zeros(len(edge_weights), np.intp)
    in_tree = np.arange(len(edge_weights)) == 0
    while not in_tree.all():
        candidate_weights = np.where(in_tree[:, None] & ~in_tree, edge_weights, -np.inf)
        parent, node = np.unravel_index(
            candidate_weights.argmax(), candidate_weights.shape
        )
        parents[node], in_tree[node] = parent, True
    return parents
