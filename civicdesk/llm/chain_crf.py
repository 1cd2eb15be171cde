"""Linear-chain conditional random field over padded batches, in NumPy."""

from __future__ import annotations

import numpy as np


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def marginals(scores: np.ndarray, mask: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log partition ``(B,)``, label probabilities ``(B, T, K)`` and expected transitions ``(K, K)``.

    ``scores`` are ``(B, T, K)``, ``mask`` says which positions exist (a prefix
    of each row), and ``steps[i, j]`` is the score of label j after label i.
    """
    count, length, labels = scores.shape
    forward, backward = np.empty_like(scores), np.zeros_like(scores)
    forward[:, 0] = scores[:, 0]
    for t in range(1, length):
        moved = _log_sum(forward[:, t - 1, :, None] + steps, 1) + scores[:, t]
        forward[:, t] = np.where(mask[:, t, None], moved, forward[:, t - 1])
    for t in range(length - 2, -1, -1):
        moved = _log_sum(steps + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
        backward[:, t] = np.where(mask[:, t + 1, None], moved, 0)
    total = _log_sum(forward[:, -1], 1)
    single = np.exp(forward + backward - total[:, None, None]) * mask[:, :, None]
    expected = np.zeros((labels, labels), scores.dtype)
    for t in range(1, length):
        pair = forward[:, t - 1, :, None] + steps + (scores[:, t] + backward[:, t])[:, None, :] - total[:, None, None]
        expected += (np.exp(np.minimum(pair, 0)) * mask[:, t, None, None]).sum(0)
    return total, single, expected


def best_labels(scores: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Viterbi: the likeliest labels of one sequence with ``scores`` of ``(T, K)``."""
    if not len(scores):
        return np.zeros(0, np.int64)
    best, back = scores[0], np.zeros(scores.shape, np.int64)
    for t in range(1, len(scores)):
        ways = best[:, None] + steps
        back[t] = ways.argmax(0)
        best = ways.max(0) + scores[t]
    path = [int(best.argmax())]
    for t in range(len(scores) - 1, 0, -1):
        path.append(int(back[t, path[-1]]))
    return np.array(path[::-1])
