"""A character-level bidirectional LSTM with CRF transitions, in numpy.

Arrays run over time first: (characters, windows, ...).
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def new_weights(symbols: int, tags: int, hidden: int = 12, seed: int = 0) -> Weights:
    """Small random weights; forget gates start open."""
    draw = np.random.default_rng(seed)
    out = {"out": draw.normal(0, 0.1, (2 * hidden, tags)), "bias": np.zeros(tags), "moves": np.zeros((tags, tags))}
    for way in ("ahead", "back"):
        out[f"in_{way}"] = draw.normal(0, 0.3, (symbols, 4 * hidden))
        out[f"in_{way}"][:, hidden:2 * hidden] += 1
        out[f"own_{way}"] = draw.normal(0, 0.2, (hidden, 4 * hidden))
    return {k: v.astype(np.float32) for k, v in out.items()}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _run(symbols: np.ndarray, enter: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, list]:
    """States after each character, and what the gradient needs."""
    size = len(own)
    h = c = np.zeros((symbols.shape[1], size), own.dtype)
    states, steps = np.empty((*symbols.shape, size), own.dtype), []
    for t, now in enumerate(symbols):
        z = enter[now] + h @ own
        gates, new = _sigmoid(z[:, :3 * size]), np.tanh(z[:, 3 * size:])
        take, keep, show = np.split(gates, 3, axis=1)
        before = h, c
        c = keep * c + take * new
        seen = np.tanh(c)
        h = states[t] = show * seen
        steps.append((*before, take, keep, show, new, seen))
    return states, steps


def _run_back(symbols: np.ndarray, own: np.ndarray, steps: list, slope: np.ndarray, n_symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of ``enter`` and ``own`` for the states' gradient ``slope``."""
    d_enter, d_own = np.zeros((n_symbols, own.shape[1]), own.dtype), np.zeros_like(own)
    dh = dc = np.zeros_like(steps[0][0])
    for t in range(len(symbols) - 1, -1, -1):
        h0, c0, take, keep, show, new, seen = steps[t]
        dh = dh + slope[t]
        dc = dc + dh * show * (1 - seen * seen)
        dz = np.concatenate([dc * new * take * (1 - take), dc * c0 * keep * (1 - keep), dh * seen * show * (1 - show),
                             dc * take * (1 - new * new)], axis=1)
        np.add.at(d_enter, symbols[t], dz)
        d_own += h0.T @ dz
        dh, dc = dz @ own.T, dc * keep
    return d_enter, d_own


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def scores(w: Weights, symbols: np.ndarray) -> np.ndarray:
    """How well each tag fits each character, before transitions."""
    ahead, back = _run(symbols, w["in_ahead"], w["own_ahead"])[0], _run(symbols[::-1], w["in_back"], w["own_back"])[0][::-1]
    return np.concatenate([ahead, back], axis=2) @ w["out"] + w["bias"]


def loss_and_gradient(w: Weights, symbols: np.ndarray, tags: np.ndarray) -> tuple[float, Weights]:
    """Mean negative log likelihood of the tags of each window, and its gradient."""
    ahead, steps_ahead = _run(symbols, w["in_ahead"], w["own_ahead"])
    back, steps_back = _run(symbols[::-1], w["in_back"], w["own_back"])
    states = np.concatenate([ahead, back[::-1]], axis=2)
    fit, moves = states @ w["out"] + w["bias"], w["moves"]
    length, n = tags.shape
    left, right = np.empty_like(fit), np.zeros_like(fit)
    left[0] = fit[0]
    for t in range(1, length):
        left[t] = _log_sum(left[t - 1][:, :, None] + moves, 1) + fit[t]
    for t in range(length - 2, -1, -1):
        right[t] = _log_sum(moves + (fit[t + 1] + right[t + 1])[:, None, :], 2)
    total = _log_sum(left[-1], 1)
    eye = np.eye(len(moves), dtype=fit.dtype)
    wanted = eye[tags]
    pairs = np.exp(left[:-1, :, :, None] + moves + (fit[1:] + right[1:])[:, :, None, :] - total[:, None, None]).sum((0, 1))
    seen = np.einsum("tbi,tbj->ij", wanted[:-1], wanted[1:])
    loss = (total.sum() - (fit * wanted).sum() - (seen * moves).sum()) / n
    d_fit = (np.exp(left + right - total[:, None]) - wanted) / n
    d_states = d_fit @ w["out"].T
    size = len(w["own_ahead"])
    grad = {"out": np.einsum("tbh,tbk->hk", states, d_fit), "bias": d_fit.sum((0, 1)), "moves": (pairs - seen) / n}
    for way, order, steps, part in (("ahead", symbols, steps_ahead, d_states[:, :, :size]),
                                    ("back", symbols[::-1], steps_back, d_states[::-1, :, size:])):
        grad[f"in_{way}"], grad[f"own_{way}"] = _run_back(order, w[f"own_{way}"], steps, part, len(w[f"in_{way}"]))
    return float(loss), grad


def train(w: Weights, symbols: np.ndarray, tags: np.ndarray, epochs: int = 8, batch: int = 64, rate: float = 0.02, seed: int = 0) -> Weights:
    """Fit the weights to tagged windows (windows, characters) with Adam."""
    draw = np.random.default_rng(seed)
    first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    w, step = dict(w), 0
    for _ in range(epochs):
        order = draw.permutation(len(symbols))
        for at in range(0, len(order), batch):
            step += 1
            some = order[at:at + batch]
            _, grad = loss_and_gradient(w, symbols[some].T, tags[some].T)
            norm = np.sqrt(sum(float((g * g).sum()) for g in grad.values()))
            for k, g in grad.items():
                g = g * min(1.0, 5.0 / max(norm, 1e-9))
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                w[k] = w[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)
    return {k: v.astype(np.float32) for k, v in w.items()}


def best_tags(w: Weights, symbols: np.ndarray) -> np.ndarray:
    """The most likely tags of each window (windows, characters), by the Viterbi algorithm."""
    fit = scores(w, symbols.T)
    came = np.zeros(fit.shape, np.int8)
    best = fit[0]
    for t in range(1, len(fit)):
        ways = best[:, :, None] + w["moves"]
        came[t] = ways.argmax(1)
        best = ways.max(1) + fit[t]
    out = np.empty(symbols.shape, np.int8)
    now = best.argmax(1)
    for t in range(len(fit) - 1, -1, -1):
        out[:, t] = now
        now = came[t][np.arange(len(now)), now]
    return out
