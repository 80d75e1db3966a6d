"""A linear-chain conditional random field over named binary features (Lafferty, McCallum and Pereira, 2001)."""

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add
from typing import Self

import numpy as np

FeatureSequence = Sequence[tuple[str, ...]]

_TOLERANCE = 1e-4
_LBFGS_HISTORY_SIZE = 20


@dataclass(frozen=True)
class ChainCrf:
    """A linear-chain CRF with per-state weights for each feature and a transition matrix for each transition type.

    The first feature at each position selects the type of the transition into that position.
    """

    states: int
    weights: dict[str, np.ndarray]
    transitions: dict[str, np.ndarray]

    @classmethod
    def fit(
        cls,
        sequences: list[FeatureSequence],
        labels: list[list[int]],
        num_states: int,
        l2_penalty: float = 0.5,
    ) -> Self:
        """Fit the model by maximising the L2-regularised log likelihood of the labels."""
        if not any(sequences):
            return cls(num_states, {}, {})
        data = _TrainingSet(sequences, labels, num_states)

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = data.loss(params)
            return (
                loss + l2_penalty * params @ params / 2,
                gradient + l2_penalty * params,
            )

        weights, transitions = data.unpack(
            _minimise_lbfgs(objective, np.zeros(data.size))
        )
        return cls(
            num_states,
            dict(zip(data.names, weights)),
            dict(zip(data.step_names, transitions)),
        )

    def decode(
        self, sequence: FeatureSequence, score_cache: dict | None = None
    ) -> list[int]:
        """Return the most probable states using Viterbi. ``score_cache`` memoises feature set scores across calls."""
        score_cache = {} if score_cache is None else score_cache
        path_scores, backpointers = None, []
        for features in sequence:
            state_scores, transition_scores = score_cache.get(
                features
            ) or score_cache.setdefault(features, self._scores(features))
            if path_scores is not None:
                candidate_scores = [
                    list(map(add, path_scores, weights))
                    for weights in transition_scores
                ]
                max_scores = list(map(max, candidate_scores))
                backpointers.append(list(map(list.index, candidate_scores, max_scores)))
                state_scores = list(map(add, max_scores, state_scores))
            path_scores = state_scores
        path = [path_scores.index(max(path_scores))] if path_scores else []
        for backpointer in reversed(backpointers):
            path.append(backpointer[path[-1]])
        return path[::-1]

    def _scores(self, features: tuple[str, ...]) -> tuple[list, list]:
        """Return the emission score and incoming transition scores of each state at one position."""
        emissions = sum(
            (self.weights[name] for name in features if name in self.weights),
            np.zeros(self.states),
        )
        return (
            emissions.tolist(),
            self.transitions.get(
                features[0], np.zeros((self.states, self.states))
            ).T.tolist(),
        )


class _TrainingSet:
    """Sequences packed in time-major order, longest first, so each forward-backward step is vectorised across them."""

    def __init__(
        self, sequences: list[FeatureSequence], labels: list[list[int]], num_states: int
    ):
        examples = sorted(zip(sequences, labels), key=lambda example: -len(example[0]))
        steps = [
            [(x[t], y[t]) for x, y in examples if len(x) > t]
            for t in range(len(examples[0][0]))
        ]
        feature_set_ids: dict[tuple[str, ...], int] = {}
        self.kind_of = np.array(
            [
                feature_set_ids.setdefault(features, len(feature_set_ids))
                for step in steps
                for features, _ in step
            ]
        )
        self.names = sorted({name for features in feature_set_ids for name in features})
        self.design = np.array(
            [
                [name in feature_set for name in self.names]
                for feature_set in map(set, feature_set_ids)
            ],
            float,
        )
        offsets = np.cumsum([0, *map(len, steps)])
        self.moves = [
            (slice(a, a + c - b), slice(b, c))
            for a, b, c in zip(offsets, offsets[1:], offsets[2:])
        ]
        self.step_names = sorted({features[0] for features in feature_set_ids})
        self.step_of = np.array(
            [self.step_names.index(features[0]) for features in feature_set_ids]
        )[self.kind_of]
        one_hot_labels = np.eye(num_states)[
            [label for step in steps for _, label in step]
        ]
        transition_counts = np.zeros((len(one_hot_labels), num_states, num_states))
        for prev, curr in self.moves:
            transition_counts[curr] = (
                one_hot_labels[prev, :, None] * one_hot_labels[curr, None]
            )
        self.seen, self.seen_moves = (
            _sum_by_group(self.kind_of, one_hot_labels),
            _sum_by_group(self.step_of, transition_counts).ravel(),
        )
        self.states, self.size = (
            num_states,
            (len(self.names) + len(self.step_names) * num_states) * num_states,
        )

    def unpack(self, params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split a flat parameter vector into feature weights and transition weights."""
        weights, transitions = np.split(params, [len(self.names) * self.states])
        return weights.reshape(-1, self.states), transitions.reshape(
            -1, self.states, self.states
        )

    def loss(self, params: np.ndarray) -> tuple[float, np.ndarray]:
        """Compute the negative log likelihood and its gradient using the scaled forward-backward algorithm."""
        weights, transitions = self.unpack(params)
        scores = self.design @ weights
        scores = scores - scores.max(axis=1, keepdims=True)
        transitions = transitions - transitions.max()
        node_potentials = np.exp(scores).take(self.kind_of, 0)
        edge_potentials = np.exp(transitions).take(self.step_of, 0)
        scales = node_potentials.sum(axis=1, keepdims=True)
        forward = node_potentials / scales
        backward = np.ones_like(node_potentials)
        edge_marginals = np.zeros_like(edge_potentials)
        for prev, curr in self.moves:
            unscaled_forward = np.einsum(
                "ci,cij,cj->cj",
                forward[prev],
                edge_potentials[curr],
                node_potentials[curr],
            )
            scales[curr] = unscaled_forward.sum(axis=1, keepdims=True)
            forward[curr] = unscaled_forward / scales[curr]
        for prev, curr in reversed(self.moves):
            backward_terms = (
                edge_potentials[curr]
                * (node_potentials[curr] * backward[curr] / scales[curr])[:, None]
            )
            backward[prev], edge_marginals[curr] = (
                backward_terms.sum(axis=2),
                forward[prev, :, None] * backward_terms,
            )
        loss = (
            np.log(scales).sum()
            - np.sum(scores * self.seen)
            - transitions.ravel() @ self.seen_moves
        )
        weight_gradient = self.design.T @ (
            _sum_by_group(self.kind_of, forward * backward) - self.seen
        )
        return loss, np.concatenate(
            [
                weight_gradient.ravel(),
                _sum_by_group(self.step_of, edge_marginals).ravel() - self.seen_moves,
            ]
        )


def _sum_by_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum the flattened rows of ``values`` by group id."""
    return np.column_stack(
        [
            np.bincount(group_ids, column)
            for column in values.reshape(len(group_ids), -1).T
        ]
    )


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex function using L-BFGS with backtracking, until improvement is within tolerance."""
    value, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    scale = 1 / max(np.linalg.norm(gradient), 1)
    while True:
        step, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        step = step * scale
        for param_delta, grad_delta in history:
            step = step + param_delta * (
                alphas.pop() - grad_delta @ step / (param_delta @ grad_delta)
            )
        while (
            not (trial := objective(params + step))[0] <= value + 0.1 * gradient @ step
        ):
            step = step / 2
        if value - trial[0] <= _TOLERANCE * max(value, 1):
            return params + step
        history.append((step, grad_delta := trial[1] - gradient))
        params, (value, gradient), scale = (
            params + step,
            trial,
            step @ grad_delta / (grad_delta @ grad_delta),
        )
