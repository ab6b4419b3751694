"""A generative label model for weak supervision, fitted to the counts of each vote pattern.

The model is tree-augmented naive Bayes: given the true label, each voter (labelling function)
depends on one other voter. The dependency tree connects the voters with the highest conditional
mutual information (Friedman, Geiger and Goldszmidt, "Bayesian network classifiers", 1997), so
redundant voters are not double-counted. Expectation maximisation jointly estimates the tree, the
voters' accuracies and the missing labels.
"""

from dataclasses import dataclass

import numpy as np

from gradatlas.llm.fitting import sigmoid

_SMOOTHING = 0.25
_MAX_STEPS = 50


@dataclass(frozen=True)
class LabelModel:
    """Tree-augmented naive Bayes model over binary votes.

    ``pairs[y, i, j, a, b]`` is the joint probability P(label = y, vote i = a, vote j = b).
    A vote is 1 if the voter fires. The root of the tree is its own parent.
    """

    pairs: np.ndarray
    parents: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        initial_probs: np.ndarray,
    ) -> "LabelModel":
        """Fit to vote patterns with frequencies ``counts``. Missing ``labels`` are NaN.

        ``initial_probs`` are the starting probabilities of label 1, which break the symmetry
        between the classes. If any rows are labelled, the total weight of unlabelled rows is capped
        at that of the labelled rows. Otherwise a large corpus could bias the classes towards an
        unrelated pattern in the votes.
        """
        is_labelled = ~np.isnan(labels)
        weights = counts.astype(float)
        if is_labelled.any() and not is_labelled.all():
            weights[~is_labelled] *= min(
                1.0, weights[is_labelled].sum() / weights[~is_labelled].sum()
            )
        probs = np.where(is_labelled, labels, initial_probs)
        for _ in range(_MAX_STEPS):
            model = cls._most_likely(votes, weights * np.stack([1 - probs, probs]))
            previous_probs = probs
            probs = np.where(is_labelled, labels, model.posterior(votes))
            if weights @ np.abs(probs - previous_probs) <= 1e-5 * weights.sum():
                break
        return model

    @classmethod
    def _most_likely(
        cls, votes: np.ndarray, weight_by_label: np.ndarray
    ) -> "LabelModel":
        n_rows, n_voters = votes.shape
        one_hot = (
            np.stack([~votes, votes], axis=2)
            .reshape(n_rows, 2 * n_voters)
            .astype(float)
        )
        cooccurrences = np.stack(
            [one_hot.T @ (one_hot * weights[:, None]) for weights in weight_by_label]
        )
        joint_probs = cooccurrences.reshape(2, n_voters, 2, n_voters, 2).transpose(
            0, 1, 3, 2, 4
        )
        # Smooth in proportion to the class prior so that an unseen vote contributes no evidence.
        prior = weight_by_label.sum(axis=1) + 1
        joint_probs = joint_probs + _SMOOTHING * (prior / prior.sum()).reshape(
            2, 1, 1, 1, 1
        )
        joint_probs /= joint_probs.sum(axis=(0, 3, 4), keepdims=True)
        return cls(
            joint_probs,
            _maximum_spanning_tree(_conditional_mutual_information(joint_probs)),
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        voter_indices = np.arange(len(self.parents))
        joint_probs = self.pairs[:, voter_indices, self.parents]
        conditional_probs = joint_probs / joint_probs.sum(axis=2, keepdims=True)
        conditional_probs[:, 0] = joint_probs[:, 0].sum(axis=2, keepdims=True)
        log_ratios = np.log(conditional_probs[1] / conditional_probs[0])
        votes = votes.astype(int)
        return sigmoid(
            log_ratios[voter_indices, votes, votes[:, self.parents]].sum(axis=1)
        )

    def precisions(self) -> np.ndarray:
        """Return each voter's precision: the probability of label 1 given that it fires."""
        firing_probs = np.diagonal(self.pairs[:, :, :, 1, 1], axis1=1, axis2=2)
        return firing_probs[1] / firing_probs.sum(axis=0)

    def correlations(self) -> np.ndarray:
        """Return the mutual information of each voter pair, conditioned on the label, in nats."""
        return _conditional_mutual_information(self.pairs)


def _conditional_mutual_information(joint_probs: np.ndarray) -> np.ndarray:
    marginal_i = joint_probs.sum(axis=4, keepdims=True)
    marginal_j = joint_probs.sum(axis=3, keepdims=True)
    prior = joint_probs.sum(axis=(3, 4), keepdims=True)
    return (joint_probs * np.log(joint_probs * prior / (marginal_i * marginal_j))).sum(
        axis=(0, 3, 4)
    )


def _maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree rooted at node 0."""
    parents = np.zeros(len(edge_weights), int)
    in_tree = np.arange(len(edge_weights)) == 0
    while not in_tree.all():
        frontier_weights = np.where(in_tree[:, None] & ~in_tree, edge_weights, -np.inf)
        parent, child = np.unravel_index(
            frontier_weights.argmax(), frontier_weights.shape
        )
        parents[child], in_tree[child] = parent, True
    return parents
