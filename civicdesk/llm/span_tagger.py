"""Character tagger: a bidirectional LSTM with a conditional random field on top, in NumPy."""

from __future__ import annotations

import numpy as np

from civicdesk.llm.chain_crf import marginals

CHARACTERS = 97


def character_numbers(text: str) -> np.ndarray:
    """Printable ASCII by code, white space as space, all other characters as one."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    return np.where((codes >= 32) & (codes < 127), codes - 32, np.where((codes >= 9) & (codes <= 13), 0, 96))


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class SpanTagger:
    """Gives a score to each label of each character in windows of equal length."""

    def __init__(self, labels: int, hidden: int = 16, seed: int = 3):
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        self.hidden = hidden
        self.weights = {
            "read": draw(2, CHARACTERS, 4 * hidden, scale=0.3), "recur": draw(2, hidden, 4 * hidden, scale=0.2),
            "out": draw(2 * hidden, labels, scale=0.2), "bias": np.zeros(labels, np.float32), "steps": np.zeros((labels, labels), np.float32),
        }

    def _run(self, windows: np.ndarray):
        """Hidden states ``(T, 2, B, H)``, the second direction in reverse, and what the gradient needs."""
        read, recur, size = self.weights["read"], self.weights["recur"], self.hidden
        both = np.stack([windows, windows[:, ::-1]])
        h = c = np.zeros((2, len(windows), size), np.float32)
        states, saved = [], []
        for t in range(windows.shape[1]):
            gates = np.stack([read[d][both[d, :, t]] for d in (0, 1)]) + h @ recur
            i, f, o = (_sigmoid(gates[..., k * size:(k + 1) * size] + (k == 1)) for k in range(3))
            g = np.tanh(gates[..., 3 * size:])
            before, c = (h, c), f * c + i * g
            squashed = np.tanh(c)
            h = o * squashed
            states.append(h)
            saved.append((i, f, o, g, squashed, *before))
        return np.array(states), saved, both

    def _features(self, states: np.ndarray) -> np.ndarray:
        return np.concatenate([states[:, 0], states[::-1, 1]], -1).transpose(1, 0, 2)

    def scores(self, windows: np.ndarray) -> np.ndarray:
        return self._features(self._run(windows)[0]) @ self.weights["out"] + self.weights["bias"]

    def _gradient(self, windows: np.ndarray, gold: np.ndarray) -> dict[str, np.ndarray]:
        states, saved, both = self._run(windows)
        features, w, size = self._features(states), self.weights, self.hidden
        labels = w["bias"].size
        _, likely, expected = marginals(features @ w["out"] + w["bias"], np.ones(gold.shape, bool), w["steps"])
        error = likely - np.eye(labels, dtype=np.float32)[gold]
        pairs = np.bincount((gold[:, :-1] * labels + gold[:, 1:]).ravel(), minlength=labels**2).reshape(labels, labels)
        back = (error @ w["out"].T).transpose(1, 0, 2)
        from_out = np.stack([back[..., :size], back[::-1, :, size:]], 1)
        grads = {"out": np.einsum("bth,btk->hk", features, error), "bias": error.sum((0, 1)), "steps": expected - pairs,
                 "read": np.zeros_like(w["read"]), "recur": np.zeros_like(w["recur"])}
        dh = dc = np.zeros((2, len(windows), size), np.float32)
        for t in range(len(saved) - 1, -1, -1):
            i, f, o, g, squashed, h, c = saved[t]
            dh = dh + from_out[t]
            dc = dc + dh * o * (1 - squashed**2)
            gates = np.concatenate([dc * g * i * (1 - i), dc * c * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)], -1)
            grads["recur"] += h.transpose(0, 2, 1) @ gates
            for d in (0, 1):
                np.add.at(grads["read"][d], both[d, :, t], gates[d])
            dh, dc = gates @ w["recur"].transpose(0, 2, 1), dc * f
        return {k: v / len(windows) for k, v in grads.items()}

    def train(self, windows: np.ndarray, gold: np.ndarray, batches: int = 250, batch: int = 48, rate: float = 0.015, seed: int = 5) -> None:
        """Adam over random batches of labelled windows."""
        rng = np.random.default_rng(seed)
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, batches + 1):
            chosen = rng.integers(0, len(windows), batch)
            for k, g in self._gradient(windows[chosen], gold[chosen]).items():
                g = np.clip(g, -1, 1)
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                now = rate * (1 - 0.8 * step / batches)
                self.weights[k] -= (now * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
