"""A generative label model over noisy voters (labelling functions), fitted by expectation maximisation.

Conditioned on the latent label, the voters form a tree (Chow and Liu, 1968) in which each depends on
the voter it is most correlated with, so redundant voters are not double-counted. Fitting needs only
the frequency of each vote pattern, which Spark can aggregate over any corpus.
"""

from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 1_000
_CONVERGENCE_TOLERANCE = 1e-6
_SMOOTHING = 1.0


@dataclass(frozen=True)
class LabelModel:
    """The ``prior`` of label 1, each voter's parent, and the vote probabilities ``firing[label, voter, parent_vote]``.

    ``rates[label, voter]`` is a voter's positive rate under each label, and ``correlations[voter]`` is its mutual
    information with its parent given the label. Voter 0 is the root and its own parent.
    """

    prior: float
    parents: np.ndarray
    firing: np.ndarray
    rates: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of the vote matrix."""
        vote_probs = self.firing[
            :, np.arange(len(self.parents)), votes[:, self.parents].astype(int)
        ]
        log_likelihoods = np.log(np.where(votes, vote_probs, 1 - vote_probs)).sum(2)
        return sigmoid(
            np.log(self.prior / (1 - self.prior))
            + log_likelihoods[1]
            - log_likelihoods[0]
        )

    def accuracies(self) -> np.ndarray:
        """Return each voter's precision: the probability of label 1 given a positive vote."""
        return (
            self.prior
            * self.rates[1]
            / (self.prior * self.rates[1] + (1 - self.prior) * self.rates[0])
        )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, probs: np.ndarray, has_label: np.ndarray
) -> LabelModel:
    """Fit the model to ``votes`` patterns weighted by ``counts``, with ``probs`` as initial probabilities of label 1.

    Where ``has_label`` is true, ``probs`` holds known labels and stays fixed. The tree is rebuilt in every iteration.
    """
    for _ in range(_MAX_ITERATIONS):
        model = _fit_max_likelihood(
            votes, np.stack([counts * (1 - probs), counts * probs])
        )
        prev_probs = probs
        probs = np.where(has_label, probs, model.posterior(votes))
        if counts @ np.abs(probs - prev_probs) <= _CONVERGENCE_TOLERANCE * counts.sum():
            break
    return model


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _fit_max_likelihood(votes: np.ndarray, weights: np.ndarray) -> LabelModel:
    """Fit the maximum likelihood model (M-step). ``weights[label]`` is the expected document count per pattern."""
    n_voters = votes.shape[1]
    totals = weights.sum(1) + _SMOOTHING
    one_hot = (
        np.stack([~votes, votes], 2).reshape(len(votes), 2 * n_voters).astype(float)
    )
    # Smooth towards the corpus-wide rates so that a voter that never fires carries no information about the label.
    base_rates = (weights.sum(0) @ one_hot + 0.5) / (weights.sum() + 1)
    joint = np.stack(
        [(one_hot.T * w) @ one_hot for w in weights]
    ) + _SMOOTHING * np.outer(base_rates, base_rates)
    joint = (
        joint.reshape(2, n_voters, 2, n_voters, 2) / totals[:, None, None, None, None]
    )
    marginals = joint[:, :, :, 0].sum(3)
    marginal_product = marginals[:, :, :, None, None] * marginals[:, None, None]
    mutual_info = np.einsum(
        "y,yiajb->ij", totals / totals.sum(), joint * np.log(joint / marginal_product)
    )

    parents = _maximum_spanning_tree(mutual_info)
    voters = np.arange(n_voters)
    parent_joint = joint[:, voters, :, parents].transpose(1, 0, 2, 3)
    vote_probs = parent_joint[:, :, 1] / parent_joint.sum(2)
    vote_probs[:, 0] = marginals[:, 0, 1, None]
    parent_mi = mutual_info[voters, parents] * (voters > 0)
    return LabelModel(
        totals[1] / totals.sum(),
        parents,
        vote_probs.clip(1e-12, 1 - 1e-12),
        marginals[:, :, 1],
        parent_mi,
    )


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return the parent of each node in the maximum spanning tree, using Prim's algorithm from node 0."""
    parents = np.zeros(len(weights), int)
    visited = np.arange(len(weights)) == 0
    while not visited.all():
        cut_weights = np.where(visited[:, None] & ~visited, weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), weights.shape)
        parents[child], visited[child] = parent, True
    return parents
