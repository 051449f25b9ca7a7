"""A linear-chain conditional random field with two states for the lines of documents.

With two states a message along the chain is a single number, the log-odds of state 1 against
state 0, so the recursions below run over all documents of a batch at once, one line further per step.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


def _steps(bounds: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """For k = 0, 1, ...: the first line of every chain with a line k, and k."""
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    firsts, lengths = bounds[:-1][order], lengths[order]
    for k in range(int(lengths[0]) if len(lengths) else 0):
        yield firsts[:np.searchsorted(-lengths, -k)], k


@dataclass
class LineCrf:
    """Weights of the line features for state 1, and scores of state i followed by state j."""

    weights: np.ndarray
    moves: np.ndarray

    def _messages(self, emit: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Log-odds of each line's states given the lines before it and itself."""
        (t00, t01), (t10, t11) = self.moves
        out = emit.copy()
        for firsts, k in _steps(bounds):
            if k:
                odds = out[firsts + k - 1]
                out[firsts + k] += np.logaddexp(odds + t11, t01) - np.logaddexp(odds + t10, t00)
        return out

    def _both(self, features: np.ndarray, bounds: np.ndarray):
        emit = features @ self.weights
        forward = self._messages(emit, bounds)
        # the backward pass is a forward pass over reversed chains with transposed moves
        turned = LineCrf(self.weights, self.moves.T)
        backward = turned._messages(emit[::-1], len(emit) - bounds[::-1])[::-1]
        return emit, forward, backward

    def marginals(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Probability of state 1 for each line, by the forward-backward algorithm."""
        emit, forward, backward = self._both(features, bounds)
        return _sigmoid(forward + backward - emit)

    def best_path(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The likeliest states of each chain as a whole, by the Viterbi algorithm."""
        (t00, t01), (t10, t11) = self.moves
        odds = features @ self.weights
        from_one = np.zeros((len(odds), 2), bool)
        steps = list(_steps(bounds))
        for firsts, k in steps[1:]:
            before = odds[firsts + k - 1]
            to_one, to_zero = before + t11, before + t10
            from_one[firsts + k, 1], from_one[firsts + k, 0] = to_one > t01, to_zero > t00
            odds[firsts + k] += np.maximum(to_one, t01) - np.maximum(to_zero, t00)
        states = odds > 0
        for firsts, k in steps[:0:-1]:
            states[firsts + k - 1] = from_one[firsts + k, states[firsts + k].astype(int)]
        return states

    @classmethod
    def fit(cls, features: np.ndarray, bounds: np.ndarray, states: np.ndarray,
            start: "LineCrf | None" = None, rounds: int = 80, rate: float = 0.1,
            shrink: float = 1e-3) -> "LineCrf":
        """Maximise the likelihood of the given states by gradient steps (Adam)."""
        size = features.shape[1]
        params = np.zeros(size + 4) if start is None else np.append(start.weights, start.moves)
        mean, square = np.zeros_like(params), np.zeros_like(params)
        states = states.astype(np.float64)
        inner = np.ones(len(states), bool)
        inner[bounds[:-1]] = False
        later = np.flatnonzero(inner)
        pairs = (2 * states[later - 1] + states[later]).astype(int)
        seen = np.bincount(pairs, minlength=4)
        for step in range(1, rounds + 1):
            model = cls(params[:size], params[size:].reshape(2, 2))
            emit, forward, backward = model._both(features, bounds)
            share = _sigmoid(forward + backward - emit)
            one = np.stack([np.zeros(len(later)), forward[later - 1]])[[0, 0, 1, 1]]
            two = np.stack([np.zeros(len(later)), backward[later]])[[0, 1, 0, 1]]
            edge = one + two + params[size:, None]
            edge = np.exp(edge - edge.max(axis=0))
            expected = (edge / edge.sum(axis=0)).sum(axis=1)
            slope = np.append(features.T @ (states - share), seen - expected) / len(states)
            slope -= shrink * params
            mean = 0.9 * mean + 0.1 * slope
            square = 0.99 * square + 0.01 * slope ** 2
            params = params + rate * (mean / (1 - 0.9 ** step)) / (
                np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        return cls(params[:size], params[size:].reshape(2, 2))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def fit_from_documents(features: np.ndarray, bounds: np.ndarray, good: np.ndarray,
                       passes: int = 3) -> LineCrf:
    """Learn line states when only whole documents are labelled.

    Lines start with their document's label. After each pass, lines of bad documents that the
    model finds good are taken as good, but each bad document keeps its worst line as bad.
    """
    owner = np.repeat(np.arange(len(good)), np.diff(bounds))
    states, model = good[owner].astype(bool), None
    for _ in range(passes):
        model = LineCrf.fit(features, bounds, states, model)
        share = model.marginals(features, bounds)
        worst = np.minimum.reduceat(share, bounds[:-1])
        states = good[owner].astype(bool) | ((share > 0.5) & (share > worst[owner]))
    return model
