"""A linear-chain conditional random field over sets of named features, in NumPy."""

from __future__ import annotations

import numpy as np


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


class LinearChain:
    """Labels sequences; label 0 is "outside" and stands before and after every sequence."""

    def __init__(self, labels: int):
        self.labels = labels
        self.known: dict[str, int] = {}
        self.weights = np.zeros((0, labels))
        self.moves = np.zeros((labels, labels))

    def emissions(self, features: list[list[str]]) -> np.ndarray:
        """Label scores of each word from its features; unknown ones count nothing."""
        return np.array([self.weights[[self.known[f] for f in own if f in self.known]].sum(axis=0)
                         for own in features]).reshape(-1, self.labels)

    def fit(self, sequences: list[tuple[list[list[str]], list[int]]], steps: int = 300, rate: float = 0.1,
            penalty: float = 1e-3) -> None:
        """Maximise the penalised likelihood of labelled sequences with Adam steps."""
        for features, _ in sequences:
            for own in features:
                for name in own:
                    self.known.setdefault(name, len(self.known))
        self.weights = np.zeros((len(self.known), self.labels))
        places = [[np.array([self.known[f] for f in own]) for own in features] for features, _ in sequences]
        state = [np.zeros_like(self.weights), np.zeros_like(self.weights),
                 np.zeros_like(self.moves), np.zeros_like(self.moves)]
        for step in range(1, steps + 1):
            g_weights, g_moves = -penalty * self.weights, -penalty * self.moves
            for (_, truth), own in zip(sequences, places):
                chance, pairs = self._expected(np.array([self.weights[p].sum(axis=0) for p in own]))
                for t, p in enumerate(own):
                    g_weights[p] -= chance[t]
                    g_weights[p, truth[t]] += 1
                g_moves -= pairs
                np.add.at(g_moves, ([0, *truth], [*truth, 0]), 1)
            for value, g, m, v in ((self.weights, g_weights, *state[:2]), (self.moves, g_moves, *state[2:])):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                value += rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)

    def _expected(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chances of labels and expected numbers of label pairs, by forward and backward sums."""
        n = len(scores)
        ahead, behind = np.empty_like(scores), np.empty_like(scores)
        ahead[0] = self.moves[0] + scores[0]
        for t in range(1, n):
            ahead[t] = scores[t] + _logsum(ahead[t - 1][:, None] + self.moves, 0)
        behind[-1] = self.moves[:, 0]
        for t in range(n - 2, -1, -1):
            behind[t] = _logsum(self.moves + scores[t + 1] + behind[t + 1], 1)
        total = _logsum(ahead[-1] + self.moves[:, 0], 0)
        chance = np.exp(ahead + behind - total)
        pairs = np.zeros_like(self.moves)
        for t in range(1, n):
            pairs += np.exp(ahead[t - 1][:, None] + self.moves + scores[t] + behind[t] - total)
        pairs[0] += chance[0]
        pairs[:, 0] += chance[-1]
        return chance, pairs

    def decode(self, sequences: list[np.ndarray]) -> list[np.ndarray]:
        """Best labels of many sequences of emissions at once (Viterbi), grouped by length."""
        out: list = [None] * len(sequences)
        order = sorted(range(len(sequences)), key=lambda k: len(sequences[k]))
        k = 0
        while k < len(order):
            size = len(sequences[order[k]])
            own = [k for k in order[k:] if len(sequences[k]) == size]
            k += len(own)
            scores = np.stack([sequences[q] for q in own], axis=1)
            best, came = self.moves[0] + scores[0], []
            for t in range(1, size):
                paths = best[:, :, None] + self.moves
                came.append(paths.argmax(axis=1))
                best = paths.max(axis=1) + scores[t]
            label = [(best + self.moves[:, 0]).argmax(axis=1)]
            for back in reversed(came):
                label.append(back[np.arange(len(own)), label[-1]])
            for q, found in zip(own, np.stack(label[::-1], axis=1)):
                out[q] = found
        return out
