"""Linear-chain conditional random field (CRF) that labels lines as bad (0) or good (1)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_MAX_LOG_ODDS = 30
_EPSILON = 1e-4

# Training scales down the features of neighbouring lines by this factor, so that they affect a
# line's label only when its own features are inconclusive.
_NEIGHBOUR_DISCOUNT = 5


@dataclass(frozen=True)
class Chains:
    """The concatenated lines of a batch of documents.

    For each line, `features` holds its own features and those of its two neighbours, `chain` and
    `document` hold its chain and document indices, and `share` is its fraction of the document's
    length.
    """

    features: np.ndarray
    chain: np.ndarray
    document: np.ndarray
    share: np.ndarray
    n_own_features: int

    @classmethod
    def of(cls, documents: Sequence[np.ndarray], docs_per_chain: int = 1) -> "Chains":
        """Build from one matrix per document. Each row is a line's length, then its features."""
        lines = np.concatenate(documents)
        lengths = lines[:, 0].astype(float)
        line_feats = lines[:, 1:]
        doc_idx = np.repeat(np.arange(len(documents)), [len(doc) for doc in documents])
        chain_idx = doc_idx // docs_per_chain
        has_prev = (np.diff(chain_idx, prepend=-1) == 0)[:, None]
        has_next = np.roll(has_prev, -1)
        prev_feats = np.roll(line_feats, 1, axis=0) * has_prev
        next_feats = np.roll(line_feats, -1, axis=0) * has_next
        features = np.hstack([line_feats, prev_feats, next_feats, has_prev, has_next])
        length_fraction = lengths / np.bincount(doc_idx, lengths)[doc_idx]
        return cls(features, chain_idx, doc_idx, length_fraction, line_feats.shape[1])

    def average(self, values: np.ndarray) -> np.ndarray:
        """Return the length-weighted mean of per-line values for each document."""
        return np.bincount(self.document, self.share * values)


def _prefix_products(matrices: np.ndarray, span: int) -> np.ndarray:
    """Compute normalized prefix products of 2x2 matrices with a stride-doubling scan.

    Each product covers at least `span` preceding matrices, where that many exist.
    """
    products = matrices.copy()
    for stride in (1 << power for power in range(span.bit_length())):
        combined = np.einsum(
            "ijn,jkn->ikn", products[:, :, :-stride], products[:, :, stride:]
        )
        products[:, :, stride:] = combined / combined.sum(axis=(0, 1))
    return products


def forward_backward(
    log_odds: np.ndarray, transitions: np.ndarray, chain_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's marginal probability of being good, and the expected transition counts.

    The first line of a chain is independent of the preceding label, so all chains can be processed
    as a single sequence in one vectorized pass.
    """
    has_prev = np.diff(chain_idx, prepend=-1) == 0
    odds = np.exp(np.clip(log_odds, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    potentials = np.where(has_prev, np.exp(transitions)[:, :, None], 1.0)
    potentials[:, 1] *= odds
    max_length = int(np.bincount(chain_idx).max())
    uniform = np.ones((2, 1))
    forward = _prefix_products(potentials, max_length).sum(axis=0)
    reversed_potentials = potentials.transpose(1, 0, 2)[:, :, ::-1]
    backward = _prefix_products(reversed_potentials, max_length).sum(axis=0)[:, ::-1]
    alpha = np.hstack([uniform, forward[:, :-1]])
    beta = np.hstack([backward[:, 1:], uniform])
    pair_marginals = alpha[:, None] * potentials * beta[None]
    pair_marginals /= pair_marginals.sum(axis=(0, 1))
    return pair_marginals[:, 1].sum(axis=0), (pair_marginals * has_prev).sum(axis=2)


@dataclass(frozen=True)
class ChainCrf:
    """A linear-chain CRF over line labels.

    `weights` and `bias` give each line's unary log odds, and `transitions[a, b]` is the score for
    label b following label a.
    """

    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    def marginals(self, chains: Chains) -> np.ndarray:
        """Return each line's marginal probability of being good."""
        log_odds = np.einsum("nf,f->n", chains.features, self.weights) + self.bias
        return forward_backward(log_odds, self.transitions, chains.chain)[0]

    @classmethod
    def fit(
        cls,
        chains: Chains,
        labels: np.ndarray,
        n_steps: int = 120,
        l2_penalty: float = 1e-4,
    ) -> "ChainCrf":
        """Fit the model to document-level labels by gradient ascent with Adam.

        A document's label is modelled as the label of a line sampled in proportion to its length,
        so a good document may contain bad lines and vice versa. The likelihood of a label is then a
        weighted sum of marginals. Its gradient is the finite difference in expected feature counts
        when the lines' log odds are perturbed by those weights (Domke, 2010).
        """
        mean = chains.features.mean(axis=0)
        scale = chains.features.std(axis=0) + 0.01
        scale[chains.n_own_features :] *= _NEIGHBOUR_DISCOUNT
        design_matrix = np.column_stack(
            [(chains.features - mean) / scale, np.ones(len(chains.share))]
        )

        def compute_gradient(params: np.ndarray) -> np.ndarray:
            log_odds = design_matrix @ params[4:]
            transitions = params[:4].reshape(2, 2)
            line_probs, transition_counts = forward_backward(
                log_odds, transitions, chains.chain
            )
            doc_probs = np.clip(chains.average(line_probs), 1e-3, 1 - 1e-3)
            marginal_grad = (labels / doc_probs - (1 - labels) / (1 - doc_probs))[
                chains.document
            ] * chains.share
            perturbed = forward_backward(
                log_odds + _EPSILON * marginal_grad, transitions, chains.chain
            )
            delta = np.append(
                perturbed[1] - transition_counts,
                (perturbed[0] - line_probs) @ design_matrix,
            )
            return delta / (_EPSILON * len(labels)) - l2_penalty * params

        params, moment1, moment2 = np.zeros((3, 4 + design_matrix.shape[1]))
        for step in range(n_steps):
            grad = compute_gradient(params)
            moment1 = 0.9 * moment1 + 0.1 * grad
            moment2 = 0.9 * moment2 + 0.1 * grad**2
            learning_rate = 0.1 * (1 - step / n_steps)
            params = params + learning_rate * moment1 / (np.sqrt(moment2) + 1e-8)
        weights = params[4:-1] / scale
        return cls(weights, params[-1] - mean @ weights, params[:4].reshape(2, 2))
