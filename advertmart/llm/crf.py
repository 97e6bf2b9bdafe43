"""A linear-chain conditional random field (CRF) with binary labels.

A label sequence's score is the sum of the feature weights of all items labelled 1, plus a
transition weight per adjacent pair. Transition weights depend on both labels and the link kind.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from advertmart.llm import arrays

LINK_KINDS = 2

_NUM_ITERATIONS = 100
_LEARNING_RATE = 0.5
_MOMENTUM = 0.8
_REG_PARAM = 0.5


@dataclass(frozen=True)
class ChainModel:
    """CRF parameters. ``transitions[kind][previous][label]`` scores a pair of adjacent labels."""

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    def decode(
        self, features: Sequence[Sequence[str]], links: Sequence[int]
    ) -> list[int]:
        """Viterbi-decode the best labels. ``links[i]`` is the kind of link into item ``i``."""
        best, backpointers = [0.0, 0.0], []
        for names, link in zip(features, links):
            trans = self.transitions[link] if backpointers else [[0, 0], [0, 0]]
            prev_labels = [
                int(best[1] + trans[1][y] > best[0] + trans[0][y]) for y in (0, 1)
            ]
            best = [best[prev] + trans[prev][y] for y, prev in enumerate(prev_labels)]
            best[1] += sum(self.weights.get(name, 0.0) for name in names)
            backpointers.append(prev_labels)
        labels = [int(best[1] > best[0])]
        for prev_labels in reversed(backpointers):
            labels.append(prev_labels[labels[-1]])
        return labels[-2::-1]


def fit_chain_model(
    features: pa.Array, links: pa.Array, labels: pa.Array
) -> ChainModel:
    """Fit a CRF by L2-regularized maximum likelihood. Each argument has one list per sequence."""
    offsets = arrays.lengths_to_offsets(labels.value_lengths().to_numpy())
    links, labels = links.flatten().to_numpy(), labels.flatten().to_numpy()
    items = arrays.offsets_to_row_indices(
        arrays.lengths_to_offsets(features.flatten().value_lengths().to_numpy())
    )
    encoded = features.flatten().flatten().dictionary_encode()
    feature_ids = encoded.indices.to_numpy()
    n_features = len(encoded.dictionary)

    lengths = np.diff(offsets)
    by_position = [
        offsets[:-1][lengths > n] + n for n in range(1, lengths.max(initial=0))
    ]
    linked = arrays.concat_ranges(offsets[:-1] + 1, np.maximum(lengths - 1, 0))
    observed_pairs = np.zeros((LINK_KINDS, 2, 2))
    np.add.at(observed_pairs, (links[linked], labels[linked - 1], labels[linked]), 1)

    parameters, velocity, grad_sq_sum = np.zeros((3, n_features + observed_pairs.size))
    weights = parameters[:n_features]
    transitions = parameters[n_features:].reshape(-1, 2, 2)
    for _ in range(_NUM_ITERATIONS):
        scores = np.bincount(items, weights[feature_ids], len(labels))
        unary, pairwise = _marginals(
            scores, np.exp(transitions)[links], by_position, linked
        )
        expected_pairs = [
            pairwise[links[linked] == kind].sum(axis=0) for kind in range(LINK_KINDS)
        ]
        weight_grad = np.bincount(feature_ids, (labels - unary)[items], n_features)
        gradient = (
            np.append(weight_grad, observed_pairs - expected_pairs)
            - _REG_PARAM * parameters
        )
        grad_sq_sum += gradient**2
        velocity += (1 - _MOMENTUM) * (gradient - velocity)
        parameters += _LEARNING_RATE * velocity / np.sqrt(grad_sq_sum + 1)
    names = encoded.dictionary.to_pylist()
    return ChainModel(dict(zip(names, weights.tolist())), transitions.tolist())


def _marginals(
    scores: np.ndarray,
    transitions: np.ndarray,
    by_position: list[np.ndarray],
    linked: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward on all sequences at once. Return each item's probability of label 1
    and the pairwise marginals of each ``linked`` item and its predecessor."""

    def normalize(values: np.ndarray) -> np.ndarray:
        return values / (values[:, :1] + values[:, 1:])

    emissions = normalize(np.stack([np.ones(len(scores)), np.exp(scores)], axis=1))
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    for indices in by_position:
        incoming = np.einsum("na,nab->nb", forward[indices - 1], transitions[indices])
        forward[indices] = normalize(incoming * emissions[indices])
    for indices in reversed(by_position):
        message = emissions[indices] * backward[indices]
        backward[indices - 1] = normalize(
            np.einsum("nab,nb->na", transitions[indices], message)
        )
    message = emissions[linked] * backward[linked]
    pairs = np.einsum(
        "na,nab,nb->nab", forward[linked - 1], transitions[linked], message
    )
    return (
        normalize(forward * backward)[:, 1],
        pairs / np.einsum("nab->n", pairs)[:, None, None],
    )
