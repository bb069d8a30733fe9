"""A character-level bidirectional LSTM with CRF transitions, in numpy.

It is trained on short labelled windows and then labels windows of the same length in large batches.
Arrays run over (position, window, value).
"""

from __future__ import annotations

import numpy as np

UNITS = 24
#: Code points below this are told apart; letters and other characters beyond it are one class each.
CODES = 128
CLASSES = CODES + 2


def classes(codes: np.ndarray) -> np.ndarray:
    """Character classes of code points: U+00C0 to U+024F are Latin letters but for two signs."""
    letters = (codes >= 0xC0) & (codes < 0x250) & (codes != 0xD7) & (codes != 0xF7)
    return np.where(codes < CODES, codes, CODES + letters).astype(np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _lstm(inputs: np.ndarray, recurrent: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
    steps, n, _ = inputs.shape
    hidden = np.zeros((steps, n, UNITS), np.float32)
    h = c = np.zeros((n, UNITS), np.float32)
    trace = []
    for t in range(steps):
        z = inputs[t] + h @ recurrent
        gates, new = _sigmoid(z[:, : 3 * UNITS]), np.tanh(z[:, 3 * UNITS :])
        before = c
        c = gates[:, UNITS : 2 * UNITS] * c + gates[:, :UNITS] * new
        squashed = np.tanh(c)
        if keep:
            trace.append((h, before, gates, new, squashed))
        h = hidden[t] = gates[:, 2 * UNITS :] * squashed
    return hidden, trace


def _lstm_gradient(wanted: np.ndarray, trace: list, recurrent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the inputs and of the recurrent weights, from that of the hidden states."""
    inputs = np.zeros((*wanted.shape[:2], 4 * UNITS), np.float32)
    weights = np.zeros_like(recurrent)
    dh = dc = np.zeros(wanted.shape[1:], np.float32)
    for t in range(len(trace) - 1, -1, -1):
        h, before, gates, new, squashed = trace[t]
        i, f, o = gates[:, :UNITS], gates[:, UNITS : 2 * UNITS], gates[:, 2 * UNITS :]
        dh = dh + wanted[t]
        dc = dc + dh * o * (1 - squashed**2)
        sides = np.concatenate([dc * new, dc * before, dh * squashed], 1) * gates * (1 - gates)
        inputs[t] = np.concatenate([sides, dc * i * (1 - new**2)], 1)
        weights += h.T @ inputs[t]
        dh, dc = inputs[t] @ recurrent.T, dc * f
    return inputs, weights


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


class Tagger:
    """Labels each character of a window with a number below ``labels``."""

    def __init__(self, labels: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        normal = lambda *shape: (rng.standard_normal(shape) * 0.2).astype(np.float32)
        self.weights = {
            "ahead": normal(CLASSES, 4 * UNITS), "ahead_recurrent": normal(UNITS, 4 * UNITS),
            "back": normal(CLASSES, 4 * UNITS), "back_recurrent": normal(UNITS, 4 * UNITS),
            "out": normal(2 * UNITS, labels), "bias": normal(labels), "moves": normal(labels, labels),
        }

    def _scores(self, chars: np.ndarray, keep: bool = False) -> tuple:
        w = self.weights
        ahead, trace_ahead = _lstm(w["ahead"][chars], w["ahead_recurrent"], keep)
        back, trace_back = _lstm(w["back"][chars[::-1]], w["back_recurrent"], keep)
        hidden = np.concatenate([ahead, back[::-1]], 2)
        return hidden @ w["out"] + w["bias"], hidden, trace_ahead, trace_back

    def gradients(self, chars: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood a window and its gradients; arrays are (position, window)."""
        w, (steps, n) = self.weights, chars.shape
        scores, hidden, trace_ahead, trace_back = self._scores(chars, keep=True)
        moves, k = w["moves"], scores.shape[2]
        alpha, beta = np.zeros_like(scores), np.zeros_like(scores)
        alpha[0] = scores[0]
        for t in range(1, steps):
            alpha[t] = scores[t] + _log_sum(alpha[t - 1][:, :, None] + moves, 1)
        for t in range(steps - 2, -1, -1):
            beta[t] = _log_sum(moves + (scores[t + 1] + beta[t + 1])[:, None, :], 2)
        total = _log_sum(alpha[-1], 1)
        truth = np.eye(k, dtype=np.float32)[labels]
        pairs = np.exp(alpha[:-1, :, :, None] + moves + (scores[1:] + beta[1:])[:, :, None, :] - total[:, None, None])
        seen = np.zeros_like(moves)
        np.add.at(seen, (labels[:-1], labels[1:]), 1)
        loss = float((total.sum() - (scores * truth).sum() - (moves * seen).sum()) / n)
        d_scores = (np.exp(alpha + beta - total[:, None]) - truth) / n
        d_hidden = d_scores @ w["out"].T
        found = {"out": np.einsum("tnh,tnk->hk", hidden, d_scores), "bias": d_scores.sum((0, 1)), "moves": (pairs.sum((0, 1)) - seen) / n}
        for name, d, trace, x in (("ahead", d_hidden[:, :, :UNITS], trace_ahead, chars), ("back", d_hidden[::-1, :, UNITS:], trace_back, chars[::-1])):
            inputs, found[f"{name}_recurrent"] = _lstm_gradient(d, trace, w[f"{name}_recurrent"])
            found[name] = np.eye(CLASSES, dtype=inputs.dtype)[x.ravel()].T @ inputs.reshape(-1, 4 * UNITS)
        return loss, found

    def train(self, chars: np.ndarray, labels: np.ndarray, steps: int = 300, batch: int = 32, rate: float = 0.01, seed: int = 0) -> None:
        """Adam over random batches; arrays are (window, position)."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            pick = rng.integers(len(chars), size=batch)
            _, found = self.gradients(chars[pick].T, labels[pick].T)
            size = np.sqrt(sum(float((g**2).sum()) for g in found.values()))
            for k, g in found.items():
                g = g * min(1, 5 / max(size, 1e-9))
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g**2
                now = rate * (1 - step / (steps + 1))
                self.weights[k] -= (now * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)

    def label(self, chars: np.ndarray) -> np.ndarray:
        """The likeliest labels of windows given as (window, position)."""
        scores, *_ = self._scores(chars.T)
        best, from_ = scores[0], np.zeros(scores.shape, np.int8)
        for t in range(1, len(scores)):
            paths = best[:, :, None] + self.weights["moves"]
            from_[t] = paths.argmax(1)
            best = scores[t] + paths.max(1)
        labels = np.zeros(scores.shape[:2], np.int8)
        labels[-1] = best.argmax(1)
        each = np.arange(scores.shape[1])
        for t in range(len(scores) - 1, 0, -1):
            labels[t - 1] = from_[t][each, labels[t]]
        return labels.T
