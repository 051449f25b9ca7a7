"""A bidirectional gated recurrent network with attention pooling, in NumPy.

It reads windows of a few dozen words, each word a short vector, and gives a window's log-odds.
Both directions run side by side: arrays are shaped (step, direction, window, unit).
"""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class WindowGru:
    """Weights of the network and their training."""

    def __init__(self, inputs: int, units: int = 8, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.units = units
        self.p = {
            "input": rng.normal(0, 0.5, (2, inputs, 3 * units)),
            "bias": np.zeros((2, 1, 3 * units)),
            "state": rng.normal(0, 0.3, (2, units, 3 * units)),
            "attend": rng.normal(0, 0.3, (2, units)),
            "out": rng.normal(0, 0.3, (2, units)),
            "offset": np.zeros(1),
        }
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}

    def _run(self, x: np.ndarray, real: np.ndarray, memory: list | None = None):
        """x: (step, window, input); real: (step, window), false where a window has no word."""
        p, h = self.p, self.units
        both = np.stack([x, x[::-1]], axis=1)
        gates = both @ p["input"] + p["bias"]
        state = np.zeros((2, x.shape[1], h), np.float32)
        states = np.empty((len(x), *state.shape), np.float32)
        for t, gate in enumerate(gates):
            inner = state @ p["state"]
            keep_reset = _sigmoid(gate[..., :2 * h] + inner[..., :2 * h])
            keep, reset = keep_reset[..., :h], keep_reset[..., h:]
            new = np.tanh(gate[..., 2 * h:] + reset * inner[..., 2 * h:])
            if memory is not None:
                memory.append((state, keep, reset, new, inner[..., 2 * h:]))
            state = new + keep * (state - new)
            states[t] = state
        # line both directions up with the words
        states[:, 1] = states[::-1, 1].copy()
        score = np.einsum("tdwu,du->tw", states, p["attend"])
        score = np.where(real, score, -30.0)
        weight = np.exp(score - score.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tw,tdwu->wdu", weight, states)
        return np.einsum("wdu,du->w", pooled, p["out"]) + p["offset"], states, weight, pooled

    def log_odds(self, x: np.ndarray, real: np.ndarray, windows: int = 4096) -> np.ndarray:
        """Log-odds of each window, some thousand windows at a time."""
        parts = [self._run(x[:, k:k + windows], real[:, k:k + windows])[0]
                 for k in range(0, x.shape[1], windows)]
        return np.concatenate(parts) if parts else np.zeros(0, np.float32)

    def slopes(self, x: np.ndarray, real: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean cross-entropy, by backpropagation through time."""
        p, h, memory = self.p, self.units, []
        odds, states, weight, pooled = self._run(x, real, memory)
        error = ((_sigmoid(odds) - labels) / len(labels)).astype(np.float32)
        g = {k: np.zeros_like(v) for k, v in p.items()}
        g["offset"][0] = error.sum()
        g["out"] = np.einsum("w,wdu->du", error, pooled)
        value = np.einsum("tdwu,du->tw", states, p["out"])
        to_score = error * weight * (value - (weight * value).sum(axis=0))
        g["attend"] = np.einsum("tw,tdwu->du", to_score, states)
        to_state = ((error * weight)[:, None, :, None] * p["out"][None, :, None]
                    + to_score[:, None, :, None] * p["attend"][None, :, None])
        to_state[:, 1] = to_state[::-1, 1].copy()
        both = np.stack([x, x[::-1]], axis=1)
        carry = np.zeros_like(to_state[0])
        for t in range(len(x) - 1, -1, -1):
            state, keep, reset, new, inner = memory[t]
            carry = carry + to_state[t]
            to_new = carry * (1 - keep) * (1 - new * new)
            gate = np.concatenate([carry * (state - new) * keep * (1 - keep),
                                   to_new * inner * reset * (1 - reset), to_new], axis=-1)
            recurrent = gate.copy()
            recurrent[..., 2 * h:] *= reset
            g["input"] += both[t].transpose(0, 2, 1) @ gate
            g["bias"] += gate.sum(axis=1, keepdims=True)
            g["state"] += state.transpose(0, 2, 1) @ recurrent
            carry = carry * keep + recurrent @ p["state"].transpose(0, 2, 1)
        return g

    def fit(self, x: np.ndarray, real: np.ndarray, labels: np.ndarray, steps: int = 120,
            batch: int = 384, rate: float = 0.02, seed: int = 3) -> None:
        """Gradient steps (Adam) on random batches of windows, half of each label."""
        rng = np.random.default_rng(seed)
        groups = [np.flatnonzero(labels == k) for k in (0, 1)]
        mean = {k: np.zeros_like(v) for k, v in self.p.items()}
        square = {k: np.zeros_like(v) for k, v in self.p.items()}
        for step in range(1, steps + 1):
            rows = np.concatenate([rng.choice(g, batch // 2) for g in groups])
            slopes = self.slopes(x[:, rows], real[:, rows], labels[rows])
            for k, slope in slopes.items():
                slope = slope + 1e-4 * self.p[k]
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                square[k] = 0.99 * square[k] + 0.01 * slope ** 2
                self.p[k] -= rate * (mean[k] / (1 - 0.9 ** step)) / (
                    np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)
