"""A linear-chain conditional random field (CRF) that labels lines as boilerplate (0) or content (1)."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

L2_PENALTY = 1e-3
MAX_STEPS = 60

# Features are scaled by their standard deviation. This floor prevents huge weights on near-constant features.
MIN_FEATURE_SCALE = 0.3


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Run BFGS with backtracking line search on a strictly convex objective that returns (loss, gradient)."""
    identity = inv_hessian = np.eye(len(params))
    loss, gradient = objective(params)
    for _ in range(MAX_STEPS):
        if np.linalg.norm(gradient) < 1e-4:
            break
        step = -inv_hessian @ gradient
        while (trial := objective(params + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        curvature = step @ (trial[1] - gradient)
        projection = identity - np.outer(step, trial[1] - gradient) / curvature
        inv_hessian = (
            projection @ inv_hessian @ projection.T + np.outer(step, step) / curvature
        )
        params, (loss, gradient) = params + step, trial
    return params


@dataclass(frozen=True)
class LineModel:
    """A CRF that scores a labelling as `features @ weights` per content line plus `transitions[a, b]` per transition."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def neutral(cls, n_features: int) -> "LineModel":
        """Return an untrained, zero-weight model that labels every line as content."""
        return cls(np.zeros(n_features), np.zeros((2, 2)))

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> "LineModel":
        """Maximize the conditional likelihood of `labels[sequence, line]` given `features[sequence, line, :]`."""
        scale = np.maximum(features.std(axis=(0, 1)), MIN_FEATURE_SCALE)
        scaled_features = features / scale

        def unpack_params(params: np.ndarray) -> LineModel:
            # Learn only a shared self-transition weight: any other difference between transitions would act as a bias.
            return cls(params[:-1], params[-1] * np.eye(2))

        def sum_features(
            content_probs: np.ndarray, n_self_transitions: float
        ) -> np.ndarray:
            return np.append(
                np.tensordot(content_probs, scaled_features, 2), n_self_transitions
            )

        observed = sum_features(labels, np.sum(labels[:, 1:] == labels[:, :-1]))

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            log_partition, content_probs, transition_counts = unpack_params(
                params
            ).marginals(scaled_features)
            loss = (
                log_partition - observed @ params
            ) / labels.size + L2_PENALTY * params @ params / 2
            return (
                loss,
                (sum_features(content_probs, np.trace(transition_counts)) - observed)
                / labels.size
                + L2_PENALTY * params,
            )

        model = unpack_params(_minimize(objective, np.zeros(len(observed))))
        return cls(model.weights / scale, model.transitions)

    def marginals(self, features: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Run forward-backward for the total log partition, content probabilities and expected transition counts."""
        scores = (features @ self.weights)[..., None] * [0, 1]
        forward = scores.copy()
        backward = np.zeros_like(scores)
        for line in range(1, scores.shape[1]):
            forward[:, line] += np.logaddexp.reduce(
                forward[:, line - 1, :, None] + self.transitions, axis=1
            )
            next_scores = (scores[:, -line] + backward[:, -line])[:, None, :]
            backward[:, -line - 1] = np.logaddexp.reduce(
                self.transitions + next_scores, axis=2
            )
        log_partition = np.logaddexp.reduce(forward[:, -1], axis=1)
        forward -= log_partition[:, None, None]
        pair_marginals = np.exp(
            forward[:, :-1, :, None]
            + self.transitions
            + (scores + backward)[:, 1:, None, :]
        )
        return (
            log_partition.sum(),
            np.exp(forward + backward)[..., 1],
            pair_marginals.sum(axis=(0, 1)),
        )

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the Viterbi line labels for the documents delimited by `offsets`. Ties resolve to content."""
        scores = (features @ self.weights).tolist()
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        labels = [True] * len(scores)
        for start, stop in pairwise(np.unique(offsets).tolist()):
            best_0 = 0.0
            best_1 = scores[start]
            backpointers = []
            for score in scores[start + 1 : stop]:
                backpointers.append(
                    (
                        best_1 + trans_10 >= best_0 + trans_00,
                        best_1 + trans_11 >= best_0 + trans_01,
                    )
                )
                best_0, best_1 = max(best_0 + trans_00, best_1 + trans_10), max(
                    best_0 + trans_01, best_1 + trans_11
                )
                best_1 += score
            labels[stop - 1] = best_1 >= best_0
            for line in range(stop - 2, start - 1, -1):
                labels[line] = backpointers[line - start][labels[line + 1]]
        return np.array(labels, bool)
