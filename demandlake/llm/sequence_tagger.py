"""Character tagger: bidirectional LSTM with a CRF layer, in NumPy.

Both directions run as one batched recurrence. Training minimises the CRF's
negative log-likelihood with Adam; decoding is Viterbi over fixed windows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WINDOW, HIDDEN, SYMBOLS = 96, 16, 129


def symbols(texts: list[str], length: int = WINDOW) -> np.ndarray:
    """ASCII codes of each text, 128 for all other characters, 0 beyond its end."""
    out = np.zeros((len(texts), length), dtype=np.int64)
    for row, t in zip(out, texts):
        codes = np.frombuffer(t[:length].encode("utf-32-le", "surrogatepass"), dtype="<u4")
        row[:len(codes)] = np.minimum(codes, 128)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


@dataclass
class Tagger:
    """``weights``: input table, recurrence, output, output bias and tag transitions."""

    weights: dict[str, np.ndarray]

    @classmethod
    def new(cls, tags: int, rng: np.random.Generator) -> Tagger:
        draw = lambda *shape: (rng.standard_normal(shape) * 0.2).astype(np.float32)
        return cls({"input": draw(2, SYMBOLS, 4 * HIDDEN), "recur": draw(2, HIDDEN, 4 * HIDDEN), "out": draw(2 * HIDDEN, tags),
                    "bias": np.zeros(tags, np.float32), "next": np.zeros((tags, tags), np.float32)})

    def _forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
        w, both = self.weights, np.stack([x, x[:, ::-1]])
        gates = np.stack([w["input"][d][both[d]] for d in (0, 1)]).transpose(2, 0, 1, 3)
        h = c = np.zeros((2, len(x), HIDDEN), dtype=np.float32)
        steps = []
        for g in gates:
            z = g + h @ w["recur"]
            gate, new = _sigmoid(z[..., :3 * HIDDEN]), np.tanh(z[..., 3 * HIDDEN:])
            i, f, o = np.split(gate, 3, axis=-1)
            before, c = c, f * c + i * new
            squashed, entering = np.tanh(c), h
            h = o * squashed
            steps.append((entering, before, i, f, o, new, squashed, h))
        hidden = np.stack([s[-1] for s in steps])
        features = np.concatenate([hidden[:, 0], hidden[::-1, 1]], axis=-1)
        return features @ w["out"] + w["bias"], features, steps

    def _gradients(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        w = self.weights
        scores, features, steps = self._forward(x)
        length, n, tags = scores.shape
        ahead, back = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, length):
            ahead[t] = scores[t] + _log_sum(ahead[t - 1][:, :, None] + w["next"], 1)
        for t in range(length - 2, -1, -1):
            back[t] = _log_sum(w["next"] + (scores[t + 1] + back[t + 1])[:, None, :], 2)
        total = _log_sum(ahead[-1], 1)
        d_scores = np.exp(ahead + back - total[:, None])
        pairs = np.exp(ahead[:-1, :, :, None] + w["next"] + (scores + back)[1:, :, None, :] - total[:, None, None]).sum(axis=(0, 1))
        gold, rows, at = y.T, np.arange(n), np.arange(length)[:, None]
        loss = float((total - scores[at, rows, gold].sum(axis=0) - w["next"][gold[:-1], gold[1:]].sum(axis=0)).mean())
        d_scores[at, rows, gold] -= 1
        np.subtract.at(pairs, (gold[:-1], gold[1:]), 1)
        d_features = d_scores @ w["out"].T
        d_hidden = np.stack([d_features[..., :HIDDEN], d_features[::-1, :, HIDDEN:]], axis=1)
        grads = {"out": np.einsum("tnf,tnk->fk", features, d_scores), "bias": d_scores.sum(axis=(0, 1)), "next": pairs,
                 "input": np.zeros_like(w["input"]), "recur": np.zeros_like(w["recur"])}
        d_h = d_c = np.zeros((2, n, HIDDEN), dtype=np.float32)
        d_gates = np.empty((length, 2, n, 4 * HIDDEN), dtype=np.float32)
        for t in range(length - 1, -1, -1):
            h, before, i, f, o, new, squashed, _ = steps[t]
            d_h = d_h + d_hidden[t]
            d_c = d_c + d_h * o * (1 - squashed**2)
            d_z = np.concatenate([d_c * new * i * (1 - i), d_c * before * f * (1 - f), d_h * squashed * o * (1 - o), d_c * i * (1 - new**2)], axis=-1)
            d_gates[t] = d_z
            grads["recur"] += h.transpose(0, 2, 1) @ d_z
            d_h, d_c = d_z @ w["recur"].transpose(0, 2, 1), d_c * f
        for d, order in enumerate((x, x[:, ::-1])):
            chosen = (np.arange(SYMBOLS)[:, None] == order.T.ravel()).astype(np.float32)
            grads["input"][d] = chosen @ d_gates[:, d].reshape(-1, 4 * HIDDEN)
        return loss, {k: g / n for k, g in grads.items()}

    def fit(self, x: np.ndarray, y: np.ndarray, rng: np.random.Generator, epochs: int, batch: int = 100, rate: float = 0.02) -> Tagger:
        """Train on symbol rows ``x`` and their tags ``y``."""
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square, step = {k: np.zeros_like(v) for k, v in self.weights.items()}, 0
        for epoch in range(epochs):
            order = rng.permutation(len(x))
            for at in range(0, len(x), batch):
                rows = order[at:at + batch]
                _, grads = self._gradients(x[rows], y[rows])
                step += 1
                pace = rate * (1 - 0.9 * epoch / epochs)
                for k, g in grads.items():
                    g = np.clip(g, -1, 1)
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g**2
                    self.weights[k] = (self.weights[k] - pace * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
        return self

    def decode(self, x: np.ndarray) -> np.ndarray:
        """Most likely tags of each row."""
        scores, _, _ = self._forward(x)
        best, came = scores[0], np.zeros(scores.shape, dtype=np.int64)
        for t in range(1, len(scores)):
            ways = best[:, :, None] + self.weights["next"]
            came[t] = ways.argmax(axis=1)
            best = scores[t] + ways.max(axis=1)
        tags = np.empty(x.shape, dtype=np.int64)
        tags[:, -1] = best.argmax(axis=1)
        for t in range(len(scores) - 1, 0, -1):
            tags[:, t - 1] = came[t][np.arange(len(x)), tags[:, t]]
        return tags
