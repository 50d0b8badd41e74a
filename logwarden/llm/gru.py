"""A small bidirectional gated recurrent network over bytes, in NumPy.

Two recurrent layers read a byte string from either end; at every position the
two states together give the probability of each label.  Training follows the
gradient back through time.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def new_weights(labels: int, hidden: int, rng: np.random.Generator) -> Weights:
    normal = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    weights = {"out": normal(2 * hidden, labels), "bias": np.zeros(labels, np.float32)}
    for way in "fb":
        # Columns: update gate, reset gate, candidate.
        weights |= {f"in_{way}": normal(256, 3 * hidden) * 4, f"state_{way}": normal(hidden, 3 * hidden)}
    return weights


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def read(weights: Weights, way: str, text: np.ndarray, steps: list | None = None) -> np.ndarray:
    """States after each byte of equally long strings (one row each); ``steps`` collects what the gradient needs."""
    taken, recurrent = weights[f"in_{way}"], weights[f"state_{way}"]
    hidden = recurrent.shape[0]
    state = np.zeros((len(text), hidden), np.float32)
    states = np.empty((*text.shape, hidden), np.float32)
    places = range(text.shape[1]) if way == "f" else range(text.shape[1] - 1, -1, -1)
    for t in places:
        given, fed = taken[text[:, t]], state @ recurrent
        gates = sigmoid(given[:, : 2 * hidden] + fed[:, : 2 * hidden])
        update, reset = gates[:, :hidden], gates[:, hidden:]
        candidate = np.tanh(given[:, 2 * hidden :] + reset * fed[:, 2 * hidden :])
        if steps is not None:
            steps.append((t, state, fed[:, 2 * hidden :], update, reset, candidate))
        state = candidate + update * (state - candidate)
        states[:, t] = state
    return states


def label_positions(weights: Weights, text: np.ndarray, forward: list | None = None, backward: list | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities at every position, and the joined states."""
    states = np.concatenate([read(weights, "f", text, forward), read(weights, "b", text, backward)], axis=2)
    scores = states @ weights["out"] + weights["bias"]
    scores = np.exp(scores - scores.max(axis=2, keepdims=True))
    return scores / scores.sum(axis=2, keepdims=True), states


def gradient(weights: Weights, text: np.ndarray, label: np.ndarray) -> Weights:
    """Gradient of the mean cross-entropy over all positions, by backpropagation through time."""
    steps: dict[str, list] = {"f": [], "b": []}
    chances, states = label_positions(weights, text, steps["f"], steps["b"])
    error = chances
    error[np.arange(len(text)), :, label] -= 1
    error /= text.size
    slopes = {"out": np.einsum("bth,btl->hl", states, error), "bias": error.sum(axis=(0, 1))}
    to_states = error @ weights["out"].T
    hidden = to_states.shape[2] // 2
    for way, part in (("f", to_states[:, :, :hidden]), ("b", to_states[:, :, hidden:])):
        recurrent = weights[f"state_{way}"]
        d_in, d_state = np.zeros_like(weights[f"in_{way}"]), np.zeros_like(recurrent)
        carried = np.zeros((len(text), hidden), np.float32)
        for t, before, fed, update, reset, candidate in reversed(steps[way]):
            d = carried + part[:, t]
            d_candidate = d * (1 - update) * (1 - candidate**2)
            d_update = d * (before - candidate) * update * (1 - update)
            d_reset = d_candidate * fed * reset * (1 - reset)
            d_given = np.concatenate([d_update, d_reset, d_candidate], axis=1)
            d_fed = np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
            np.add.at(d_in, text[:, t], d_given)
            d_state += before.T @ d_fed
            carried = d * update + d_fed @ recurrent.T
        slopes |= {f"in_{way}": d_in, f"state_{way}": d_state}
    return slopes


def train(strings: list[bytes], labels: np.ndarray, classes: int, hidden: int = 12, steps: int = 1500, batch: int = 512, seed: int = 7) -> Weights:
    """Fits the network with Adam on batches of equally long strings."""
    rng = np.random.default_rng(seed)
    weights = new_weights(classes, hidden, rng)
    sizes = np.array([len(s) for s in strings])
    groups = {n: np.flatnonzero(sizes == n) for n in np.unique(sizes)}
    bytes_of = {n: np.frombuffer(b"".join(strings[i] for i in at), np.uint8).reshape(-1, n) for n, at in groups.items()}
    lengths = np.array(list(groups))
    share = np.array([n * len(groups[n]) for n in lengths], float)
    mean = {k: np.zeros_like(w) for k, w in weights.items()}
    square = {k: np.zeros_like(w) for k, w in weights.items()}
    for step in range(1, steps + 1):
        n = rng.choice(lengths, p=share / share.sum())
        rows = rng.integers(0, len(groups[n]), min(batch, 4 * len(groups[n])))
        rate = 0.01 * (1 - step / (steps + 1))
        for k, slope in gradient(weights, bytes_of[n][rows], labels[groups[n][rows]]).items():
            mean[k] = 0.9 * mean[k] + 0.1 * slope
            square[k] = 0.99 * square[k] + 0.01 * slope**2
            weights[k] -= (rate * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return weights
