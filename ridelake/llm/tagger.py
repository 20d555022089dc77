"""A character tagger: a bidirectional LSTM with transition scores, in numpy.

Texts are windows of a fixed length of character numbers. The network scores every tag for
every character; transition scores tie neighbours together, and the best path is decoded.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

Weights = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis, keepdims=True))).squeeze(axis)


def _lstm(x: np.ndarray, w: Weights, side: str) -> tuple[np.ndarray, list[tuple]]:
    """Hidden states (batch, time, size), and what the way back needs."""
    size = w[f"h{side}"].shape[0]
    given = x @ w[f"x{side}"] + w[f"b{side}"]
    h = c = np.zeros((len(x), size), np.float32)
    out, steps = np.empty((*x.shape[:2], size), np.float32), []
    for t in range(x.shape[1]):
        z = given[:, t] + h @ w[f"h{side}"]
        gate, new = _sigmoid(z[:, : 3 * size]), np.tanh(z[:, 3 * size :])
        i, f, o = gate[:, :size], gate[:, size : 2 * size], gate[:, 2 * size :]
        before, c_before, c = h, c, f * c + i * new
        squashed = np.tanh(c)
        h = o * squashed
        out[:, t] = h
        steps.append((before, c_before, i, f, o, new, squashed))
    return out, steps


def _lstm_back(x: np.ndarray, w: Weights, side: str, steps: list[tuple], d_out: np.ndarray, grad: Weights) -> np.ndarray:
    """Add the gradients of one direction's weights; return that of its input."""
    size = w[f"h{side}"].shape[0]
    d_given = np.empty((*x.shape[:2], 4 * size), np.float32)
    dh = dc = np.zeros((len(x), size), np.float32)
    grad[f"h{side}"] = np.zeros_like(w[f"h{side}"])
    for t in reversed(range(x.shape[1])):
        before, c_before, i, f, o, new, squashed = steps[t]
        dh = dh + d_out[:, t]
        dc = dc + dh * o * (1 - squashed**2)
        dz = np.concatenate(
            [dc * new * i * (1 - i), dc * c_before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - new**2)], 1
        )
        d_given[:, t] = dz
        grad[f"h{side}"] += before.T @ dz
        dh, dc = dz @ w[f"h{side}"].T, dc * f
    flat = d_given.reshape(-1, 4 * size)
    grad[f"x{side}"], grad[f"b{side}"] = x.reshape(-1, x.shape[2]).T @ flat, flat.sum(0)
    return d_given @ w[f"x{side}"].T


@dataclass(frozen=True)
class Tagger:
    """Weights by name; see ``train``."""

    weights: Weights

    def scores(self, chars: np.ndarray) -> np.ndarray:
        """Score of every tag for every character."""
        w = self.weights
        x = w["letters"][chars]
        ahead, back = _lstm(x, w, "a")[0], _lstm(x[:, ::-1], w, "b")[0][:, ::-1]
        return np.concatenate([ahead, back], 2) @ w["out"] + w["tags"]

    def decode(self, chars: np.ndarray) -> np.ndarray:
        """The best sequence of tags of each window."""
        scores, move = self.scores(chars), self.weights["move"]
        best, came = scores[:, 0], []
        for t in range(1, scores.shape[1]):
            options = best[:, :, None] + move
            came.append(options.argmax(1))
            best = options.max(1) + scores[:, t]
        path = [best.argmax(1)]
        for back in reversed(came):
            path.append(back[np.arange(len(back)), path[-1]])
        return np.stack(path[::-1], 1)


def _loss_gradients(w: Weights, chars: np.ndarray, tags: np.ndarray) -> Weights:
    """Gradients of the negative log-likelihood of the true tag sequences."""
    x, grad = w["letters"][chars], {}
    ahead, steps_a = _lstm(x, w, "a")
    back, steps_b = _lstm(x[:, ::-1], w, "b")
    hidden = np.concatenate([ahead, back[:, ::-1]], 2)
    scores, move = hidden @ w["out"] + w["tags"], w["move"]
    n, length, kinds = scores.shape
    fore, rear = np.empty_like(scores), np.zeros_like(scores)
    fore[:, 0] = scores[:, 0]
    for t in range(1, length):
        fore[:, t] = _logsumexp(fore[:, t - 1][:, :, None] + move, 1) + scores[:, t]
    for t in reversed(range(length - 1)):
        rear[:, t] = _logsumexp(move + (scores[:, t + 1] + rear[:, t + 1])[:, None, :], 2)
    total = _logsumexp(fore[:, -1], 1)[:, None]
    share = np.exp(fore + rear - total[:, :, None])
    pairs = np.exp(
        fore[:, :-1, :, None] + move + (scores[:, 1:] + rear[:, 1:])[:, :, None, :] - total[:, :, None, None]
    ).sum((0, 1))
    np.subtract.at(pairs, (tags[:, :-1].ravel(), tags[:, 1:].ravel()), 1)
    share[np.arange(n)[:, None], np.arange(length), tags] -= 1
    share = (share / n).astype(np.float32)
    grad["move"] = (pairs / n).astype(np.float32)
    grad["out"], grad["tags"] = hidden.reshape(-1, hidden.shape[2]).T @ share.reshape(-1, kinds), share.sum((0, 1))
    d_hidden, size = share @ w["out"].T, ahead.shape[2]
    dx = _lstm_back(x, w, "a", steps_a, d_hidden[:, :, :size], grad)
    dx = dx + _lstm_back(x[:, ::-1], w, "b", steps_b, d_hidden[:, ::-1, size:], grad)[:, ::-1]
    grad["letters"] = np.zeros_like(w["letters"])
    np.add.at(grad["letters"], chars, dx)
    return grad


def train(chars: np.ndarray, tags: np.ndarray, alphabet: int, kinds: int, rounds: int = 6, size: int = 24, letters: int = 16, batch: int = 128, rate: float = 0.02, seed: int = 5) -> Tagger:
    """Fit by gradient steps on batches of windows (rows of character and tag numbers)."""
    r = np.random.default_rng(seed)

    def start(*shape: int) -> np.ndarray:
        return r.normal(0, shape[0] ** -0.5, shape).astype(np.float32)

    w = {"letters": start(alphabet, letters) * 2, "out": start(2 * size, kinds), "tags": np.zeros(kinds, np.float32), "move": np.zeros((kinds, kinds), np.float32)}
    for side in "ab":
        w |= {f"x{side}": start(letters, 4 * size), f"h{side}": start(size, 4 * size), f"b{side}": np.zeros(4 * size, np.float32)}
        w[f"b{side}"][size : 2 * size] = 1
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    step = 0
    for _ in range(rounds):
        for rows in np.array_split(r.permutation(len(chars)), max(1, len(chars) // batch)):
            step += 1
            for k, g in _loss_gradients(w, chars[rows], tags[rows]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                w[k] = w[k] - rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)
    return Tagger(w)
