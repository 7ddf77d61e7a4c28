"""Generative label model for weak supervision (based on Ratner et al., "Data Programming", 2016).

Each voter (labeling function) either fires or abstains, with a probability conditioned on the latent label
and on whether one other voter, its *parent*, fired. Parents form a class-conditional dependency tree (Chow
and Liu, 1968), so redundant voters are not double-counted. The model is fitted by EM on the counts of each
vote combination, which are sufficient statistics for a corpus of any size.
"""

from dataclasses import dataclass

import numpy as np

from earshot.llm.logistic import sigmoid

# EM stops when the mean absolute change in the posteriors is within the tolerance.
MAX_EM_STEPS, TOLERANCE = 500, 1e-6

# Strength of the prior on voter accuracy, as a pseudo-count of documents.
PRIOR_DOCUMENTS = 4.0
PRIOR_ACCURACY = 0.8

# Voters with less mutual information than this, in nats per document, are treated as independent.
MIN_INFORMATION = 1e-3


@dataclass(frozen=True)
class LabelModel:
    """Parameters of a fitted label model.

    ``rates[voter, label, parent fired]`` is the firing probability. ``parents`` is -1 for a voter with no
    parent. ``accuracies`` holds the probability that each voter is correct when it fires, and
    ``correlations`` holds the within-class correlations between voters.
    """

    prior: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        rates = self.rates[
            np.arange(votes.shape[1]),
            :,
            _get_parent_votes(votes, self.parents).astype(int),
        ]
        log_likelihood = np.log(np.where(votes[..., None], rates, 1 - rates)).sum(
            axis=1
        )
        return sigmoid(
            np.log(self.prior / (1 - self.prior))
            + log_likelihood[:, 1]
            - log_likelihood[:, 0]
        )


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    polarities: np.ndarray,
    gold_labels: np.ndarray,
) -> LabelModel:
    """Fit the model on boolean ``votes`` weighted by ``counts``, initializing EM with a weighted majority vote.

    ``polarities`` holds the label each voter votes for. ``gold_labels`` holds each row's true label, or NaN
    if unknown. Labeled rows anchor the model but are optional.
    """
    posterior = (
        1
        + np.sign(
            votes @ ((2 * polarities - 1) * _compute_redundancy_weights(votes, counts))
        )
    ) / 2
    for _ in range(MAX_EM_STEPS):
        labels = np.where(np.isnan(gold_labels), posterior, gold_labels)
        model = _run_m_step(votes, counts * np.stack([1 - labels, labels]), polarities)
        previous = posterior
        posterior = model.posterior(votes)
        if counts @ np.abs(posterior - previous) <= TOLERANCE * counts.sum():
            break
    return model


def _compute_redundancy_weights(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Down-weight redundant voters so that those that always fire together share one vote."""
    cooccurrence = (votes.T * counts) @ votes + np.eye(votes.shape[1])
    return 1 / np.square(
        cooccurrence**2 / np.outer(np.diag(cooccurrence), np.diag(cooccurrence))
    ).sum(axis=1)


def _run_m_step(
    votes: np.ndarray, soft_counts: np.ndarray, polarities: np.ndarray
) -> LabelModel:
    """Estimate the model parameters from the expected document counts ``soft_counts[label, row]``."""
    states = (
        np.stack([~votes, votes], axis=2)
        .reshape(len(votes), 2 * len(polarities))
        .astype(float)
    )
    # Document counts indexed by [label, voter, voter state, other voter, other voter state].
    joint_counts = np.stack(
        [(states.T * weights) @ states for weights in soft_counts]
    ).reshape(2, len(polarities), 2, len(polarities), 2)
    parents = _maximum_spanning_forest(_conditional_mutual_information(joint_counts))
    fire_counts = soft_counts @ votes
    totals = soft_counts.sum(axis=1)

    # Smooth low-support rates toward the per-label rate, and that rate toward a prior based on the voter's polarity.
    matches_polarity = np.arange(2)[:, None] == polarities
    odds = (fire_counts.sum(axis=0) + 1) / (totals.sum() - fire_counts.sum(axis=0) + 1)
    odds = odds * 2 * np.where(matches_polarity, PRIOR_ACCURACY, 1 - PRIOR_ACCURACY)
    label_rates = (fire_counts + PRIOR_DOCUMENTS * odds / (1 + odds)) / (
        totals[:, None] + PRIOR_DOCUMENTS
    )
    parent_votes = _get_parent_votes(votes, parents)
    rates = [
        (soft_counts @ (votes & mask) + PRIOR_DOCUMENTS * label_rates)
        / (soft_counts @ mask + PRIOR_DOCUMENTS)
        for mask in (~parent_votes, parent_votes)
    ]

    covariances = (
        joint_counts[:, :, 1, :, 1].sum(axis=0)
        - (fire_counts.T / np.maximum(totals, 1e-12)) @ fire_counts
    )
    std_devs = np.sqrt(np.maximum(np.diag(covariances), 1e-6))
    return LabelModel(
        prior=(totals[1] + 1) / (totals.sum() + PRIOR_DOCUMENTS),
        parents=parents,
        rates=np.transpose(rates),
        accuracies=((fire_counts * matches_polarity).sum(axis=0) + PRIOR_ACCURACY)
        / (fire_counts.sum(axis=0) + 1),
        correlations=covariances / np.outer(std_devs, std_devs),
    )


def _conditional_mutual_information(joint_counts: np.ndarray) -> np.ndarray:
    """Return the pairwise mutual information between voters, conditioned on the label."""
    joint = joint_counts + 1e-9
    marginal_x, marginal_y, totals = (
        joint.sum(axis=axes, keepdims=True) for axes in (4, 2, (2, 4))
    )
    return (joint * np.log(joint * totals / (marginal_x * marginal_y))).sum(
        axis=(0, 2, 4)
    ) / max(1.0, joint[:, 0, :, 0].sum())


def _maximum_spanning_forest(mutual_info: np.ndarray) -> np.ndarray:
    """Build a maximum spanning forest with Prim's algorithm and return each voter's parent."""
    parents = np.full(len(mutual_info), -1)
    best_weights = np.full(len(mutual_info), MIN_INFORMATION)
    unvisited = np.ones(len(mutual_info), bool)
    while unvisited.any():
        node = np.argmax(np.where(unvisited, best_weights, -1))
        unvisited[node] = False
        improved = unvisited & (mutual_info[node] > best_weights)
        parents[improved], best_weights[improved] = node, mutual_info[node, improved]
    return parents


def _get_parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return votes[:, parents] & (parents >= 0)
