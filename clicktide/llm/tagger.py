"""Character tagger in numpy: a bidirectional LSTM whose tags are chosen by a CRF."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

OTHER_CHARACTER = 128
HIDDEN = 20
BATCH = 32
LEARNING_RATE = 0.02


def character_codes(text: str) -> np.ndarray:
    """ASCII characters as themselves, all others as one code."""
    return np.minimum(np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32), OTHER_CHARACTER).astype(np.int64)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def lstm(codes: np.ndarray, wx: np.ndarray, wh: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states (time, batch, unit) for codes (time, batch), and what the gradient needs."""
    units = wh.shape[0]
    h, c = np.zeros((codes.shape[1], units)), np.zeros((codes.shape[1], units))
    states, kept = np.zeros((*codes.shape, units)), []
    for t, code in enumerate(codes):
        gates = wx[code] + h @ wh
        opened = sigmoid(gates[:, : 3 * units])
        fresh = np.tanh(gates[:, 3 * units :])
        keep_in, forget, out = opened[:, :units], opened[:, units : 2 * units], opened[:, 2 * units :]
        before = h, c
        c = forget * c + keep_in * fresh
        squashed = np.tanh(c)
        h = states[t] = out * squashed
        kept.append((keep_in, forget, out, fresh, squashed, *before))
    return states, kept


def lstm_gradient(codes: np.ndarray, kept: list, wx: np.ndarray, wh: np.ndarray, d_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the two weight tables from those of the hidden states."""
    d_wh, d_h, d_c = np.zeros_like(wh), 0.0, 0.0
    d_gates = np.zeros((*codes.shape, wx.shape[1]))
    for t in range(len(codes) - 1, -1, -1):
        keep_in, forget, out, fresh, squashed, h_before, c_before = kept[t]
        d_h = d_h + d_states[t]
        d_c = d_c + d_h * out * (1 - squashed**2)
        parts = (d_c * fresh * keep_in * (1 - keep_in), d_c * c_before * forget * (1 - forget), d_h * squashed * out * (1 - out), d_c * keep_in * (1 - fresh**2))
        d_gates[t] = np.concatenate(parts, axis=1)
        d_wh += h_before.T @ d_gates[t]
        d_h, d_c = d_gates[t] @ wh.T, d_c * forget
    seen = np.zeros((codes.size, len(wx)), np.float32)
    seen[np.arange(codes.size), codes.ravel()] = 1
    return seen.T @ d_gates.reshape(codes.size, -1), d_wh


@dataclass
class Tagger:
    """Weights of the tagger; ``tag`` labels equally long windows of character codes."""

    tags: int
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.weights:
            random = np.random.default_rng(5)
            for side in ("ahead", "back"):
                self.weights[f"{side}_x"] = random.normal(0, 0.3, (OTHER_CHARACTER + 1, 4 * HIDDEN))
                self.weights[f"{side}_h"] = random.normal(0, 0.2, (HIDDEN, 4 * HIDDEN))
            self.weights["out"] = random.normal(0, 0.3, (2 * HIDDEN + 1, self.tags))
            self.weights["moves"] = np.zeros((self.tags, self.tags))

    def _read(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        w = self.weights
        ahead, kept_a = lstm(codes, w["ahead_x"], w["ahead_h"])
        back, kept_b = lstm(codes[::-1], w["back_x"], w["back_h"])
        states = np.concatenate([ahead, back[::-1], np.ones((*codes.shape, 1))], axis=2)
        return states, states @ w["out"], kept_a, kept_b

    def gradients(self, codes: np.ndarray, gold: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log likelihood of the gold tags (time, batch), and its gradients."""
        w, (steps, batch) = self.weights, codes.shape
        states, scores, kept_a, kept_b = self._read(codes)
        moves = w["moves"]
        ahead, back = np.zeros_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, steps):
            ahead[t] = scores[t] + log_sum(ahead[t - 1][:, :, None] + moves, 1)
            back[-1 - t] = log_sum(moves + (scores[-t] + back[-t])[:, None, :], 2)
        total = log_sum(ahead[-1], 1)
        d_scores = np.exp(ahead + back - total[:, None])
        pairs = np.exp(ahead[:-1, :, :, None] + moves + (scores[1:] + back[1:])[:, :, None, :] - total[:, None, None])
        d_moves = pairs.sum((0, 1))
        np.add.at(d_moves, (gold[:-1].ravel(), gold[1:].ravel()), -1)
        rows, columns = np.indices(gold.shape)
        truth = scores[rows, columns, gold].sum() + moves[gold[:-1], gold[1:]].sum()
        d_scores[rows, columns, gold] -= 1
        d_states = d_scores @ w["out"].T
        ax, ah = lstm_gradient(codes, kept_a, w["ahead_x"], w["ahead_h"], d_states[:, :, :HIDDEN])
        bx, bh = lstm_gradient(codes[::-1], kept_b, w["back_x"], w["back_h"], d_states[::-1, :, HIDDEN : 2 * HIDDEN])
        out = states.reshape(-1, states.shape[2]).T @ d_scores.reshape(-1, self.tags)
        found = {"ahead_x": ax, "ahead_h": ah, "back_x": bx, "back_h": bh, "out": out, "moves": d_moves}
        return float(total.sum() - truth) / batch, {k: v / batch for k, v in found.items()}

    def learn(self, codes: np.ndarray, gold: np.ndarray, passes: int) -> float:
        """Adam steps over windows (window, time); returns the mean loss of the last pass."""
        random, loss, step = np.random.default_rng(6), 0.0, 0
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        starts = range(0, len(codes), BATCH)
        for turn in range(passes):
            order, loss = random.permutation(len(codes)), 0.0
            for start in starts:
                chosen, step = order[start : start + BATCH], step + 1
                cost, slopes = self.gradients(codes[chosen].T, gold[chosen].T)
                loss += cost / len(starts)
                rate = LEARNING_RATE * (1 - turn / passes)
                for k, slope in slopes.items():
                    slope = np.clip(slope, -5, 5)
                    first[k] += 0.1 * (slope - first[k])
                    second[k] += 0.01 * (slope**2 - second[k])
                    self.weights[k] = self.weights[k] - rate * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)
        return loss

    def tag(self, codes: np.ndarray) -> np.ndarray:
        """The most likely tag sequence of every window (window, time)."""
        scores = self._read(codes.T)[1]
        best, came = scores[0], np.zeros(scores.shape, np.int8)
        for t in range(1, len(scores)):
            options = best[:, :, None] + self.weights["moves"]
            came[t] = options.argmax(1)
            best = options.max(1) + scores[t]
        tags = np.zeros(codes.shape, np.int8)
        tags[:, -1] = best.argmax(1)
        rows = np.arange(len(codes))
        for t in range(len(scores) - 1, 0, -1):
            tags[:, t - 1] = came[t][rows, tags[:, t]]
        return tags
