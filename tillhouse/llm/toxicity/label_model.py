"""A generative model of the votes, fitted by expectation maximisation (EM).

Each vote depends on the latent label and, given that label, on at most one other voter. These
dependencies form the forest with maximum mutual information (Chow and Liu, 1968; Friedman et
al., 1997), so correlated voters are not counted as independent evidence.
"""

from dataclasses import dataclass

import numpy as np

from tillhouse.llm.toxicity.logistic import sigmoid

ITERATIONS = 100
# Prior probability that a voter fires on a clean text and on a toxic text.
_PRIOR_RATES = np.array([0.01, 0.5])


@dataclass(frozen=True)
class VoteModel:
    """The vote distribution for one class, whose weighted text count is `texts`.

    `rates` holds each voter's firing probability: its true positive rate for toxic texts, or its
    false positive rate for clean ones. `given_parent[voter, vote]` conditions that probability on
    the parent's vote; `parents` is -1 for a voter with no parent. `information` holds the pairwise
    mutual information between voters.
    """

    texts: float
    rates: np.ndarray
    parents: np.ndarray
    given_parent: np.ndarray
    information: np.ndarray

    def log_weight(self, votes: np.ndarray) -> np.ndarray:
        rates = self.given_parent[np.arange(len(self.parents)), votes[:, self.parents]]
        return np.log(self.texts) + np.log(np.where(votes, rates, 1 - rates)).sum(
            axis=1
        )


@dataclass(frozen=True)
class LabelModel:
    clean: VoteModel
    toxic: VoteModel

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of toxicity for each row of votes."""
        return sigmoid(self.toxic.log_weight(votes) - self.clean.log_weight(votes))


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit the model to rows of 0/1 votes, their text counts and their labels (NaN if unknown)."""
    # Initialise so that one vote gives even odds and each extra vote scales them by the prior ratio.
    posteriors = sigmoid(
        (votes.sum(axis=1) - 1) * np.log(_PRIOR_RATES[1] / _PRIOR_RATES[0])
    )
    for _ in range(ITERATIONS):
        toxic_counts = counts * np.where(np.isnan(labels), posteriors, labels)
        model = LabelModel(
            _fit_vote_model(votes, counts - toxic_counts, _PRIOR_RATES[0]),
            _fit_vote_model(votes, toxic_counts, _PRIOR_RATES[1]),
        )
        posteriors, previous = model.posterior(votes), posteriors
        if np.allclose(posteriors, previous, atol=1e-6):
            break
    return model


def _fit_vote_model(
    votes: np.ndarray, counts: np.ndarray, prior_rate: float
) -> VoteModel:
    one_hot = np.array([1 - votes, votes], float)
    prior = [1 - prior_rate, prior_rate]
    # joint[vote of i, vote of j, voter i, voter j], smoothed with one pseudo-observation.
    joint = np.array(
        [[(left.T * counts) @ right for right in one_hot] for left in one_hot]
    )
    n_texts = counts.sum() + 1
    joint = (joint + np.outer(prior, prior)[..., None, None]) / n_texts
    marginal_i = joint.sum(axis=1, keepdims=True)
    marginal_j = joint.sum(axis=0, keepdims=True)
    mutual_info = (joint * np.log(joint / (marginal_i * marginal_j))).sum(axis=(0, 1))

    # Prune dependencies that could arise by chance, or they would absorb the label's signal.
    parents = _build_max_spanning_forest(
        mutual_info, at_least=np.log(n_texts + 1) / n_texts
    )
    rates = marginal_i[1, 0, :, 0]
    given_parent = (joint / marginal_j)[1][:, np.arange(len(parents)), parents].T
    given_parent = np.where(parents[:, None] >= 0, given_parent, rates[:, None])
    return VoteModel(n_texts, rates, parents, given_parent, mutual_info)


def _build_max_spanning_forest(mutual_info: np.ndarray, at_least: float) -> np.ndarray:
    """Return each voter's parent in the maximum spanning tree, pruning edges below `at_least`."""
    parents = np.full(len(mutual_info), -1)
    visited = np.arange(len(mutual_info)) == 0
    while not visited.all():
        edge_weights = np.where(visited[:, None] & ~visited, mutual_info, -np.inf)
        parent, child = np.unravel_index(edge_weights.argmax(), edge_weights.shape)
        parents[child], visited[child] = (
            parent if edge_weights.max() >= at_least else -1
        ), True
    return parents
