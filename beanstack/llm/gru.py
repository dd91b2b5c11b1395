"""A small bidirectional gated recurrent network with attention pooling, in NumPy."""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentiveGru:
    """Scores windows of words; a window is ``(steps, inputs)`` with a mask of real words.

    The inputs of a word are given features and a learned vector, the sum of the vectors at the
    word's ``places`` in one table (:meth:`inputs`).
    Each direction has ``hidden`` units.  Attention weighs the states of all words, and the
    weighted mean gives one logit.  A window without words gets the bias as its logit.
    """

    def __init__(self, features: int, vectors: int, width: int = 8, hidden: int = 8, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.hidden = h = hidden
        self.p = {"attend": rng.normal(0, 0.1, 2 * h), "out": rng.normal(0, 0.3, 2 * h), "bias": np.zeros(1)}
        for d in "fb":
            self.p[f"x{d}"] = rng.normal(0, 0.4, (features + width, 3 * h))
            self.p[f"h{d}"] = rng.normal(0, 0.2, (h, 3 * h))
            self.p[f"c{d}"] = np.zeros(3 * h)
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}
        self.vectors = rng.normal(0, 0.05, (vectors, width)).astype(np.float32)

    def inputs(self, features: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Given features beside the learned vector; both arrays may have any leading axes."""
        return np.concatenate([features, self.vectors[places].sum(axis=-2)], axis=-1)

    def _states(self, x: np.ndarray, mask: np.ndarray, d: str, kept: list | None) -> np.ndarray:
        h, steps = self.hidden, range(x.shape[1])
        state = np.zeros((len(x), h), np.float32)
        states = np.empty((len(x), x.shape[1], h), np.float32)
        given = x @ self.p[f"x{d}"] + self.p[f"c{d}"]
        for t in steps if d == "f" else reversed(steps):
            past = state @ self.p[f"h{d}"]
            gates = _sigmoid(given[:, t, :2 * h] + past[:, :2 * h])
            update, reset = gates[:, :h], gates[:, h:]
            new = np.tanh(given[:, t, 2 * h:] + reset * past[:, 2 * h:])
            if kept is not None:
                kept.append((t, state, past, update, reset, new))
            state = state + mask[:, t, None] * update * (new - state)
            states[:, t] = state
        return states

    def _pooled(self, states: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weight = np.exp(np.clip(states @ self.p["attend"], -30, 30)) * mask
        weight /= np.maximum(weight.sum(axis=1, keepdims=True), 1e-9)
        return weight, np.matmul(weight[:, None], states)[:, 0]

    def logits(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        states = np.concatenate([self._states(x, mask, d, None) for d in "fb"], axis=2)
        return self._pooled(states, mask)[1] @ self.p["out"] + self.p["bias"][0]

    def gradients(self, x: np.ndarray, mask: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean logistic loss, for the parameters and, as ``inputs``, for ``x``."""
        kept = {"f": [], "b": []}
        states = np.concatenate([self._states(x, mask, d, kept[d]) for d in "fb"], axis=2)
        weight, pooled = self._pooled(states, mask)
        error = (_sigmoid(pooled @ self.p["out"] + self.p["bias"][0]) - label) / len(x)
        back = error[:, None] * self.p["out"]
        along = np.einsum("bth,bh->bt", states, back)
        inner = weight * (along - (weight * along).sum(axis=1, keepdims=True))
        g = {"out": pooled.T @ error, "bias": np.array([error.sum()]), "attend": np.einsum("bt,bth->h", inner, states),
             "inputs": np.zeros_like(x)}
        above = weight[:, :, None] * back[:, None] + inner[:, :, None] * self.p["attend"]
        h = self.hidden
        for d, part in (("f", above[:, :, :h]), ("b", above[:, :, h:])):
            g |= {f"x{d}": 0, f"h{d}": 0, f"c{d}": 0}
            later = np.zeros((len(x), h), np.float32)
            for t, state, past, update, reset, new in reversed(kept[d]):
                later = later + part[:, t]
                live = mask[:, t, None] * later
                to_new = live * update * (1 - new * new)
                to_update = live * (new - state) * update * (1 - update)
                to_reset = to_new * past[:, 2 * h:] * reset * (1 - reset)
                to_past = np.concatenate([to_update, to_reset, to_new * reset], axis=1)
                to_given = np.concatenate([to_update, to_reset, to_new], axis=1)
                g[f"x{d}"] += x[:, t].T @ to_given
                g["inputs"][:, t] += to_given @ self.p[f"x{d}"].T
                g[f"h{d}"] += state.T @ to_past
                g[f"c{d}"] += to_given.sum(axis=0)
                later = later - live * update + to_past @ self.p[f"h{d}"].T
        return g

    def fit(self, features: np.ndarray, places: np.ndarray, mask: np.ndarray, label: np.ndarray, moments: dict,
            rng, rate: float = 0.01, vector_rate: float = 0.3, batch: int = 128) -> None:
        """One pass over the windows; ``moments`` carries over between passes.

        The network takes Adam steps.  Word vectors take plain ones, so that a word moves as far
        as its occurrences agree, and rare words hardly at all.
        """
        order = rng.permutation(len(features))
        for k in range(0, len(features), batch):
            own = order[k:k + batch]
            moments["step"] = moments.get("step", 0) + 1
            gradients = self.gradients(self.inputs(features[own], places[own]), mask[own], label[own])
            moved = gradients.pop("inputs")[:, :, None, features.shape[2]:]
            np.subtract.at(self.vectors, places[own], vector_rate * moved)
            for name, g in gradients.items():
                m, v = moments.get(name, (0, 0))
                m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
                moments[name] = m, v
                step = m / (1 - 0.9 ** moments["step"]) / (np.sqrt(v / (1 - 0.99 ** moments["step"])) + 1e-7)
                self.p[name] = (self.p[name] - rate * step).astype(np.float32)
