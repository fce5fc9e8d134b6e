"""A character tagger: bidirectional LSTM with a linear-chain CRF on top, in numpy.

It reads windows of ``WINDOW`` characters. The LSTMs score each character for each tag, the
CRF adds scores for adjacent tags, and decoding finds the best tag sequence as a whole.
"""

from __future__ import annotations

import numpy as np

WINDOW = 64
STRIDE = 32
UNITS, INPUTS = 16, 12
#: Character numbers: ASCII as is, then letters beyond it, other characters, and padding.
LETTER, OTHER, PAD, SYMBOLS = 128, 129, 130, 131


def encode(text: str) -> np.ndarray:
    """Character numbers of a window, padded to its full width."""
    codes = [c if (c := ord(x)) < 128 else LETTER if x.isalpha() else OTHER for x in text[:WINDOW]]
    return np.array(codes + [PAD] * (WINDOW - len(codes)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return (np.log(np.exp(x - top).sum(axis, keepdims=True)) + top).squeeze(axis)


class Tagger:
    """``tags`` kinds of spans are numbered from 1; tag 0 is text outside of any."""

    def __init__(self, tags: int, seed: int = 1):
        random, k = np.random.default_rng(seed), tags + 1
        spread = lambda *shape: random.normal(0, shape[0] ** -0.5, shape)
        self.weights = {"embed": spread(SYMBOLS, INPUTS) * 3, "out": spread(2 * UNITS, k), "out_bias": np.zeros(k),
                        "follow": np.zeros((k, k))}
        for way in ("ahead", "back"):
            self.weights |= {f"{way}_in": spread(INPUTS, 4 * UNITS), f"{way}_state": spread(UNITS, 4 * UNITS),
                             f"{way}_bias": np.repeat([0.0, 1.0, 0.0, 0.0], UNITS)}

    def _lstm(self, inputs: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """Hidden states over windows (rows, time, inputs), and what the gradient needs."""
        w = self.weights
        drive = inputs @ w[f"{way}_in"] + w[f"{way}_bias"]
        state = cell = np.zeros((len(inputs), UNITS))
        states, trace = np.zeros((*inputs.shape[:2], UNITS)), []
        for t in range(WINDOW) if way == "ahead" else range(WINDOW - 1, -1, -1):
            z = drive[:, t] + state @ w[f"{way}_state"]
            gates, new = _sigmoid(z[:, :3 * UNITS]), np.tanh(z[:, 3 * UNITS:])
            take, keep, show = np.split(gates, 3, 1)
            before = (state, cell)
            cell = keep * cell + take * new
            state = show * np.tanh(cell)
            states[:, t] = state
            trace.append((t, take, keep, show, new, cell, *before))
        return states, trace

    def scores(self, codes: np.ndarray) -> tuple[np.ndarray, tuple]:
        inputs = self.weights["embed"][codes]
        ahead, back = self._lstm(inputs, "ahead"), self._lstm(inputs, "back")
        states = np.concatenate([ahead[0], back[0]], 2)
        return states @ self.weights["out"] + self.weights["out_bias"], (inputs, states, ahead[1], back[1])

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """Best tag sequence of each window."""
        scores, _ = self.scores(codes)
        best, came = scores[:, 0], []
        for t in range(1, WINDOW):
            options = best[:, :, None] + self.weights["follow"]
            came.append(options.argmax(1))
            best = options.max(1) + scores[:, t]
        tags = [best.argmax(1)]
        for choice in reversed(came):
            tags.append(choice[np.arange(len(codes)), tags[-1]])
        return np.stack(tags[::-1], 1)

    def gradients(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tag sequences, and its gradient."""
        scores, (inputs, states, *traces) = self.scores(codes)
        w, rows = self.weights, np.arange(len(codes))
        ahead, back = [scores[:, 0]], [np.zeros_like(scores[:, 0])]
        for t in range(1, WINDOW):
            ahead.append(_logsum(ahead[-1][:, :, None] + w["follow"], 1) + scores[:, t])
            back.append(_logsum(w["follow"] + (scores[:, WINDOW - t] + back[-1])[:, None, :], 2))
        back = back[::-1]
        total = _logsum(ahead[-1], 1)
        likely = np.exp(np.stack(ahead, 1) + np.stack(back, 1) - total[:, None, None])
        follow = np.zeros_like(w["follow"])
        path = scores[rows, 0, tags[:, 0]]
        for t in range(1, WINDOW):
            pair = ahead[t - 1][:, :, None] + w["follow"] + (scores[:, t] + back[t])[:, None, :] - total[:, None, None]
            follow += np.exp(pair).sum(0)
            np.add.at(follow, (tags[:, t - 1], tags[:, t]), -1)
            path = path + scores[rows, t, tags[:, t]] + w["follow"][tags[:, t - 1], tags[:, t]]
        slope = (likely - np.eye(scores.shape[2])[tags]) / len(codes)
        out = {"follow": follow / len(codes), "out": np.einsum("btu,btk->uk", states, slope), "out_bias": slope.sum((0, 1))}
        onto = slope @ w["out"].T
        embed = np.zeros_like(inputs)
        for way, trace, own in zip(("ahead", "back"), traces, (onto[:, :, :UNITS], onto[:, :, UNITS:])):
            d_state = d_cell = np.zeros((len(codes), UNITS))
            d_drive = np.zeros((*inputs.shape[:2], 4 * UNITS))
            out[f"{way}_state"] = np.zeros_like(w[f"{way}_state"])
            for t, take, keep, show, new, cell, state0, cell0 in reversed(trace):
                d_state, bent = d_state + own[:, t], np.tanh(cell)
                d_cell = d_cell + d_state * show * (1 - bent**2)
                z = np.concatenate([d_cell * new * take * (1 - take), d_cell * cell0 * keep * (1 - keep),
                                    d_state * bent * show * (1 - show), d_cell * take * (1 - new**2)], 1)
                d_drive[:, t] = z
                out[f"{way}_state"] += state0.T @ z
                d_state, d_cell = z @ w[f"{way}_state"].T, d_cell * keep
            out[f"{way}_in"] = np.einsum("bti,btz->iz", inputs, d_drive)
            out[f"{way}_bias"] = d_drive.sum((0, 1))
            embed += d_drive @ w[f"{way}_in"].T
        out["embed"] = np.zeros_like(w["embed"])
        np.add.at(out["embed"], codes, embed)
        return float((total - path).mean()), out

    def fit(self, codes: np.ndarray, tags: np.ndarray, epochs: int = 15, batch: int = 64, rate: float = 0.02, seed: int = 1) -> float:
        """Train with Adam on labelled windows; returns the last epoch's mean loss."""
        random = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step, losses = 0, [0.0]
        for epoch in range(epochs):
            order, losses = random.permutation(len(codes)), []
            for a in range(0, len(order), batch):
                loss, slopes = self.gradients(codes[order[a:a + batch]], tags[order[a:a + batch]])
                losses.append(loss)
                step += 1
                norm = max(1.0, float(np.sqrt(sum((g**2).sum() for g in slopes.values()))) / 5)
                for k, g in slopes.items():
                    mean[k] += 0.1 * (g / norm - mean[k])
                    square[k] += 0.01 * ((g / norm) ** 2 - square[k])
                    self.weights[k] -= (rate * (1 - epoch / epochs) * mean[k] / (1 - 0.9**step)
                                        / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8))
        return float(np.mean(losses))
