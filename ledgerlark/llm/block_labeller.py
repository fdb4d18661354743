"""A bidirectional LSTM in numpy that labels every item of a sequence yes or no."""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _batch(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sequences side by side (time, sequence, feature), and where they have items."""
    steps = max(map(len, sequences))
    x = np.zeros((steps, len(sequences), sequences[0].shape[1]), np.float32)
    for i, s in enumerate(sequences):
        x[:len(s), i] = s
    return x, np.arange(steps)[:, None] < np.array([len(s) for s in sequences])


class BlockLabeller:
    def __init__(self, inputs: int, hidden: int = 24, seed: int = 7):
        self.rng, self.hidden = np.random.default_rng(seed), hidden

        def weights(*shape: int) -> np.ndarray:
            return self.rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)

        self.params = [weights(inputs, 4 * hidden), weights(hidden, 4 * hidden), np.zeros(4 * hidden, np.float32),
                       weights(inputs, 4 * hidden), weights(hidden, 4 * hidden), np.zeros(4 * hidden, np.float32),
                       weights(2 * hidden), np.zeros(1, np.float32)]

    def _read(self, x: np.ndarray, mask: np.ndarray, way: int) -> tuple[np.ndarray, list]:
        """States after each item, reading forwards (0) or backwards (1)."""
        wx, wh, b = self.params[3 * way:3 * way + 3]
        n = self.hidden
        h = c = np.zeros((x.shape[1], n), np.float32)
        states, kept = np.zeros((*x.shape[:2], n), np.float32), []
        inputs = x @ wx + b
        for t in range(len(x))[::-1 if way else 1]:
            z = inputs[t] + h @ wh
            i, f, o, g = _sigmoid(z[:, :n]), _sigmoid(z[:, n:2 * n] + 1), _sigmoid(z[:, 2 * n:3 * n]), np.tanh(z[:, 3 * n:])
            on = mask[t][:, None]
            new = f * c + i * g
            kept.append((t, h, c, i, f, o, g, np.tanh(new), on))
            h, c = np.where(on, o * np.tanh(new), h), np.where(on, new, c)
            states[t] = h
        return states, kept

    def _scores(self, x: np.ndarray, mask: np.ndarray):
        (ahead, kept0), (back, kept1) = self._read(x, mask, 0), self._read(x, mask, 1)
        both = np.concatenate([ahead, back], 2)
        return _sigmoid(both @ self.params[6] + self.params[7]), both, (kept0, kept1)

    def gradients(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        """Of the mean log loss over all items, by back-propagation through time."""
        p, both, kept = self._scores(x, mask)
        error = np.where(mask, p - y, 0) / mask.sum()
        out = [np.zeros_like(w) for w in self.params]
        out[6], out[7][0] = np.einsum("tb,tbh->h", error, both), error.sum()
        n = self.hidden
        for way in (0, 1):
            wx, wh, _ = self.params[3 * way:3 * way + 3]
            from_above = error[..., None] * self.params[6][way * n:(way + 1) * n]
            dh = dc = np.zeros((x.shape[1], n), np.float32)
            dz_all = np.zeros((*x.shape[:2], 4 * n), np.float32)
            for t, h, c, i, f, o, g, tc, on in reversed(kept[way]):
                dh = dh + from_above[t]
                dnew = np.where(on, dh * o * (1 - tc * tc) + dc, 0)
                dz = np.concatenate([dnew * g * i * (1 - i), dnew * c * f * (1 - f), np.where(on, dh * tc, 0) * o * (1 - o), dnew * i * (1 - g * g)], 1)
                dz_all[t] = dz
                out[3 * way + 1] += h.T @ dz
                dh, dc = np.where(on, dz @ wh.T, dh), np.where(on, dnew * f, dc)
            out[3 * way] = np.einsum("tbd,tbz->dz", x, dz_all, optimize=True)
            out[3 * way + 2] = dz_all.sum((0, 1))
        return out

    def fit(self, sequences: list[np.ndarray], labels: list[np.ndarray], rounds: int = 12, size: int = 32, rate: float = 0.01) -> None:
        first, second, step = [np.zeros_like(w) for w in self.params], [np.zeros_like(w) for w in self.params], 0
        for _ in range(rounds):
            order = self.rng.permutation(len(sequences))
            for k in range(0, len(order), size):
                chosen = order[k:k + size]
                x, mask = _batch([sequences[i] for i in chosen])
                y = _batch([labels[i][:, None].astype(np.float32) for i in chosen])[0][..., 0]
                step += 1
                for w, d, m, v in zip(self.params, self.gradients(x, mask, y), first, second, strict=True):
                    m += 0.1 * (d - m)
                    v += 0.001 * (d * d - v)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    def label(self, sequences: list[np.ndarray], items: int = 20_000) -> list[np.ndarray]:
        """Yes or no per item. Sequences of like length are read together."""
        out: list[np.ndarray] = [np.zeros(0, bool)] * len(sequences)
        order = [i for i in np.argsort([len(s) for s in sequences], kind="stable") if len(sequences[i])]
        while order:
            n = max(1, min(len(order), items // len(sequences[order[-1]])))
            chosen, order = order[-n:], order[:-n]
            scores = self._scores(*_batch([sequences[i] for i in chosen]))[0]
            for k, i in enumerate(chosen):
                out[i] = scores[:len(sequences[i]), k] > 0.5
        return out
