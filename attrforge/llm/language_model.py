"""A bidirectional gated recurrent network that names the language of each byte of a text.

It is trained here, in numpy, by backpropagation through time. Texts are read in stretches of
``STRETCH`` bytes, a row of a matrix each, so the network sees words in their company and needs no
spaces between them. Zeros fill up the last stretch of a text and count for nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

STRETCH = 64


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(-1, keepdims=True))
    return x / x.sum(-1, keepdims=True)


@dataclass
class LanguageModel:
    """The languages and the weights, by name; ``f`` and ``b`` are the two directions."""

    languages: list[str]
    weights: dict[str, np.ndarray]

    def _run(self, way: str, words: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States at each byte (byte, stretch, unit), reading ``words`` (stretch, byte) left to right."""
        table, recur = self.weights[f"{way}_table"], self.weights[f"{way}_recur"]
        size = recur.shape[0]
        state = np.zeros((len(words), size), np.float32)
        states = np.empty((words.shape[1], len(words), size), np.float32)
        for t in range(words.shape[1]):
            given, known = table[words[:, t]], state @ recur
            gates = _sigmoid(given[:, :2 * size] + known[:, :2 * size])
            reset, hold = gates[:, :size], gates[:, size:]
            new = np.tanh(given[:, 2 * size:] + reset * known[:, 2 * size:])
            if keep is not None:
                keep.append((state, reset, hold, new, known[:, 2 * size:]))
            states[t] = state = new + hold * (state - new)
        return states

    def probabilities(self, words: np.ndarray) -> np.ndarray:
        """Language probabilities at each byte (byte, stretch, language), none where a stretch is filled up."""
        both = np.concatenate([self._run("f", words), self._run("b", words[:, ::-1])[::-1]], axis=2)
        return _softmax(both @ self.weights["out"] + self.weights["bias"]) * (words != 0).T[:, :, None]

    def gradients(self, words: np.ndarray, language: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss over all bytes and its gradients, by backpropagation through time."""
        kept: dict[str, list] = {"f": [], "b": []}
        both = np.concatenate([self._run("f", words, kept["f"]), self._run("b", words[:, ::-1], kept["b"])[::-1]], axis=2)
        found = _softmax(both @ self.weights["out"] + self.weights["bias"])
        rows = np.arange(len(words))
        real = (words != 0).T
        loss = -np.log(found[:, rows, language] + 1e-9)[real].mean()
        error = found
        error[:, rows, language] -= 1
        error *= real[:, :, None] / np.float32(real.sum())
        size = both.shape[2] // 2
        out = {"out": np.einsum("tnh,tnl->hl", both, error), "bias": error.sum((0, 1))}
        back = error @ self.weights["out"].T
        for way, seen, given in (("f", words, back[:, :, :size]), ("b", words[:, ::-1], back[::-1, :, size:])):
            recur = self.weights[f"{way}_recur"]
            d_table, d_recur = np.zeros_like(self.weights[f"{way}_table"]), np.zeros_like(recur)
            d_state = np.zeros((len(words), size), np.float32)
            for t in reversed(range(words.shape[1])):
                state, reset, hold, new, known = kept[way][t]
                d_state = d_state + given[t]
                d_new = d_state * (1 - hold) * (1 - new * new)
                d_hold = d_state * (state - new) * hold * (1 - hold)
                d_reset = d_new * known * reset * (1 - reset)
                d_given = np.concatenate([d_reset, d_hold, d_new], axis=1)
                d_known = np.concatenate([d_reset, d_hold, d_new * reset], axis=1)
                np.add.at(d_table, seen[:, t], d_given)
                d_recur += state.T @ d_known
                d_state = d_state * hold + d_known @ recur.T
            out |= {f"{way}_table": d_table, f"{way}_recur": d_recur}
        return float(loss), out


def new_model(languages: list[str], units: int = 16, seed: int = 7) -> LanguageModel:
    draw = np.random.default_rng(seed)
    normal = lambda *shape: draw.normal(0, 1 / np.sqrt(units), shape).astype(np.float32)
    weights = {f"{way}_{name}": normal(rows, 3 * units) for way in "fb" for name, rows in (("table", 256), ("recur", units))}
    return LanguageModel(languages, weights | {"out": normal(2 * units, len(languages)),
                                               "bias": np.zeros(len(languages), np.float32)})


def train(languages: list[str], stretches: np.ndarray, language: np.ndarray, steps: int = 240, batch: int = 160,
          rate: float = 0.02, seed: int = 7) -> LanguageModel:
    """Fit a model to stretches of text (stretch, byte) and the numbers of their languages.

    They are drawn so that every language counts the same, however little text it has.
    """
    model, draw = new_model(languages, seed=seed), np.random.default_rng(seed)
    reach = np.cumsum(1 / np.bincount(language)[language])
    mean = {k: np.zeros_like(v) for k, v in model.weights.items()}
    square = {k: np.zeros_like(v) for k, v in model.weights.items()}
    for step in range(1, steps + 1):
        rows = np.minimum(np.searchsorted(reach, draw.random(batch) * reach[-1], "right"), len(stretches) - 1)
        _, gradients = model.gradients(stretches[rows], language[rows])
        now = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for k, g in gradients.items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            model.weights[k] -= now * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)
    return model
