"""A small bidirectional gated recurrent network over bytes, in numpy.

It reads words, labels each byte position with a probability per class, and is
trained by backpropagation through time.  Words in one call have equal length,
so there is no padding.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def new_weights(hidden: int, classes: int, rng: np.random.Generator) -> Weights:
    def normal(*shape: int, scale: float) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    out: Weights = {}
    for way in ("fore", "back"):
        out[f"{way}_in"] = normal(256, 3 * hidden, scale=0.3)
        out[f"{way}_state"] = normal(hidden, 3 * hidden, scale=hidden**-0.5)
        out[f"{way}_bias"] = np.zeros(hidden, np.float32)
    out["out"] = normal(2 * hidden, classes, scale=hidden**-0.5)
    out["out_bias"] = np.zeros(classes, np.float32)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _read(w: Weights, way: str, steps: np.ndarray, trace: list | None = None) -> np.ndarray:
    """States after each of ``steps`` (position, word)."""
    table, state, bias = w[f"{way}_in"], w[f"{way}_state"], w[f"{way}_bias"]
    size = len(state)
    h = np.zeros((steps.shape[1], size), np.float32)
    states = np.empty((*steps.shape, size), np.float32)
    for t, symbols in enumerate(steps):
        given, kept = table[symbols], h @ state
        gates = _sigmoid(given[:, : 2 * size] + kept[:, : 2 * size])
        update, reset = gates[:, :size], gates[:, size:]
        memory = kept[:, 2 * size :] + bias
        new = np.tanh(given[:, 2 * size :] + reset * memory)
        if trace is not None:
            trace.append((h, update, reset, memory, new))
        h = new + update * (h - new)
        states[t] = h
    return states


def _learn(w: Weights, way: str, steps: np.ndarray, trace: list, slopes: np.ndarray, out: Weights) -> None:
    """Carry the slopes of the states back through time into ``out``."""
    state = w[f"{way}_state"]
    back = np.zeros_like(slopes[0])
    given = np.empty((*steps.shape, state.shape[1]), np.float32)
    d_state, d_bias = np.zeros_like(state), np.zeros(len(state), np.float32)
    for t in range(len(steps) - 1, -1, -1):
        h, update, reset, memory, new = trace[t]
        back = back + slopes[t]
        d_new = back * (1 - update) * (1 - new * new)
        d_update = back * (h - new) * update * (1 - update)
        d_reset = d_new * memory * reset * (1 - reset)
        kept = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
        given[t] = np.concatenate([d_update, d_reset, d_new], axis=1)
        d_state += h.T @ kept
        d_bias += kept[:, 2 * len(state) :].sum(axis=0)
        back = back * update + kept @ state.T
    order = np.argsort(steps, axis=None, kind="stable")
    symbols, starts = np.unique(steps.ravel()[order], return_index=True)
    table = np.zeros_like(w[f"{way}_in"])
    table[symbols] = np.add.reduceat(given.reshape(-1, given.shape[2])[order], starts)
    out |= {f"{way}_in": table, f"{way}_state": d_state, f"{way}_bias": d_bias}


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def position_probabilities(w: Weights, words: np.ndarray) -> np.ndarray:
    """Probability of each class (last axis) at each position of ``words`` (word, byte); axes: position, word, class."""
    steps = words.T
    half = len(w["fore_state"])
    return _softmax(_read(w, "fore", steps) @ w["out"][:half] + _read(w, "back", steps[::-1])[::-1] @ w["out"][half:] + w["out_bias"])


def slopes(w: Weights, words: np.ndarray, classes: np.ndarray) -> tuple[float, Weights]:
    """Mean log loss over all positions, and its slope for each weight."""
    steps, fore, back = words.T, [], []
    states = np.concatenate([_read(w, "fore", steps, fore), _read(w, "back", steps[::-1], back)[::-1]], axis=2)
    chances = _softmax(states @ w["out"] + w["out_bias"])
    word = np.arange(len(words))
    loss = -np.log(chances[:, word, classes] + 1e-9).mean()
    chances[:, word, classes] -= 1
    chances /= steps.size
    flat = chances.reshape(-1, chances.shape[2])
    out: Weights = {"out": states.reshape(-1, states.shape[2]).T @ flat, "out_bias": flat.sum(axis=0)}
    down = chances @ w["out"].T
    half = len(w["fore_state"])
    _learn(w, "fore", steps, fore, down[:, :, :half], out)
    _learn(w, "back", steps[::-1], back, down[::-1, :, half:], out)
    return float(loss), out


def train(words: list[np.ndarray], classes: list[np.ndarray], n_classes: int, hidden: int, turns: int, batch: int, seed: int = 0) -> Weights:
    """Fit the network by Adam.  ``words`` has one array (word, byte) for each length, ``classes`` the class of each word."""
    rng = np.random.default_rng(seed)
    w = new_weights(hidden, n_classes, rng)
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    sizes = np.array([x.size for x in words], float)
    for turn in range(1, turns + 1):
        pick = rng.choice(len(words), p=sizes / sizes.sum())
        rows = rng.integers(0, len(words[pick]), min(batch, len(words[pick])))
        _, slope = slopes(w, words[pick][rows], classes[pick][rows])
        rate = 0.02 * min(1.0, 2 * (1 - turn / (turns + 1)))
        for k, g in slope.items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            w[k] -= rate * (mean[k] / (1 - 0.9**turn)) / (np.sqrt(square[k] / (1 - 0.99**turn)) + 1e-6)
    return w
