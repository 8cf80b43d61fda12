"""A character tagger: bidirectional LSTM with a CRF on top, trained and run in numpy."""

from __future__ import annotations

import functools

import numpy as np

CHARACTERS = 98  # printable ASCII, line break, anything else, and padding
PADDING = CHARACTERS - 1


def character_codes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
    return np.where((points >= 32) & (points < 127), points - 32, np.where(points == 10, 95, 96))


SLOPE = 0.2
# Rows of a product that is still computed by one thread.  Linear algebra libraries spread larger
# ones over threads, whose waiting costs several times the work itself at these sizes.
PRODUCT_ROWS = 256


def _gate(x: np.ndarray) -> np.ndarray:
    """A gate opens in proportion to its input, which takes a fraction of the time of a sigmoid."""
    return np.clip(SLOPE * x + 0.5, 0, 1)


def _gate_slope(gate: np.ndarray) -> np.ndarray:
    return SLOPE * ((gate > 0) & (gate < 1))


class Tagger:
    """Scores tags for windows of characters.

    A direction's input weights are a table with a row per character, as its input is one
    character at a time.
    """

    def __init__(self, tags: int, hidden: int = 16, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        self.weights = {"out": rng.normal(0, 0.2, (2 * hidden, tags)), "bias": np.zeros(tags),
                        "moves": np.zeros((tags, tags))}
        for side in "fb":
            self.weights[f"in_{side}"] = rng.normal(0, 0.3, (CHARACTERS, 4 * hidden))
            self.weights[f"in_{side}"][:, hidden:2 * hidden] += 1  # remember at first
            self.weights[f"self_{side}"] = rng.normal(0, 1 / np.sqrt(hidden), (hidden, 4 * hidden))
        self.weights = {name: value.astype(np.float32) for name, value in self.weights.items()}

    def _read(self, codes: np.ndarray, side: str) -> tuple[np.ndarray, list]:
        n, length = codes.shape
        h = c = np.zeros((n, self.hidden), np.float32)
        outputs, steps = np.zeros((length, n, self.hidden), np.float32), []
        table, own = self.weights[f"in_{side}"], self.weights[f"self_{side}"]
        for t in range(length) if side == "f" else range(length - 1, -1, -1):
            gates = table[codes[:, t]] + h @ own
            i, f, o = np.split(_gate(gates[:, :3 * self.hidden]), 3, 1)
            g = np.tanh(gates[:, 3 * self.hidden:])
            before, h_before = c, h
            c = f * c + i * g
            tanh_c = np.tanh(c)
            h = outputs[t] = o * tanh_c
            steps.append((t, i, f, o, g, before, tanh_c, h_before))
        return outputs, steps

    def emissions(self, codes: np.ndarray, lengths: np.ndarray | None = None) -> np.ndarray:
        """Scores by window, place and tag.

        ``lengths`` of the windows, in ascending order, leave out the padding behind them: at
        each place only the windows that reach it are read.
        """
        n, length = codes.shape
        starts = np.zeros(length, np.int64) if lengths is None else np.searchsorted(lengths, np.arange(length), "right")
        scores = np.tile(self.weights["bias"], (length, n, 1))
        places = np.ascontiguousarray(codes.T)
        k = self.hidden
        # The slope of the gates is part of the weights.
        turn = np.repeat(np.array([SLOPE, SLOPE, SLOPE, 1], np.float32), k)
        shift = np.repeat(np.array([0.5, 0.5, 0.5, 0], np.float32), k)
        for side, out in zip("fb", np.split(self.weights["out"], 2)):
            table, own = self.weights[f"in_{side}"] * turn + shift, self.weights[f"self_{side}"] * turn
            all_h, all_c = np.zeros((2, n, k), np.float32)
            all_gates, all_read = np.empty((2, n, 4 * k), np.float32)
            for t in range(length) if side == "f" else range(length - 1, -1, -1):
                reached = slice(int(starts[t]), n)
                h, c, gates, read = all_h[reached], all_c[reached], all_gates[reached], all_read[reached]
                for first in range(0, len(h), PRODUCT_ROWS):
                    np.matmul(h[first:first + PRODUCT_ROWS], own, out=gates[first:first + PRODUCT_ROWS])
                np.take(table, places[t, reached], 0, out=read, mode="clip")
                gates += read
                opened = np.clip(gates[:, :3 * k], 0, 1)
                c *= opened[:, k:2 * k]
                c += opened[:, :k] * np.tanh(gates[:, 3 * k:])
                np.multiply(np.tanh(c), opened[:, 2 * k:], out=h)
                scores[t, reached] += h @ out
        return scores.transpose(1, 0, 2)

    def open_places(self, scores: np.ndarray) -> np.ndarray:
        """Places of a text that may have another tag than the first; all others surely have the first.

        A run of other tags gains at most the sum of its places' leads over the first tag and
        of the best moves.  A place is open if some run through it could gain anything.
        """
        moves = self.weights["moves"] - self.weights["moves"][0, 0]
        enter, stay, leave = moves[0, 1:].max(), moves[1:, 1:].max(), moves[1:, 0].max()
        best = functools.reduce(np.maximum, scores.T[1:])  # many places, few tags
        gain = (best - scores[:, 0]).astype(np.float64) + stay
        gain[0] -= enter  # nothing is entered or left at the ends of a text
        gain[-1] -= leave
        sums = np.concatenate([[0], np.cumsum(gain)])
        most = np.maximum.accumulate(sums[:0:-1])[::-1] - np.minimum.accumulate(sums[:-1])
        return most + enter + leave - stay >= -1e-3

    def _gradients(self, codes: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean negative log-likelihood of ``tags``."""
        n, length = codes.shape
        sides = {side: self._read(codes, side) for side in "fb"}
        states = np.concatenate([sides[side][0] for side in "fb"], 2)
        scores = states @ self.weights["out"] + self.weights["bias"]
        moves = self.weights["moves"]

        def soft_sum(x: np.ndarray, axis: int) -> np.ndarray:
            top = x.max(axis, keepdims=True)
            return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)

        ahead, back = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, length):
            ahead[t] = scores[t] + soft_sum(ahead[t - 1][:, :, None] + moves, 1)
        for t in range(length - 2, -1, -1):
            back[t] = soft_sum(moves + (scores[t + 1] + back[t + 1])[:, None, :], 2)
        total = soft_sum(ahead[-1], 1)[:, None]
        d_scores = np.exp(ahead + back - total)
        pairs = np.exp(ahead[:-1][..., None] + moves + (scores[1:] + back[1:])[:, :, None, :] - total[..., None])
        d_moves = pairs.sum((0, 1))
        place = np.arange(length)[:, None], np.arange(n)[None, :], tags.T
        np.add.at(d_scores, place, -1)
        np.add.at(d_moves, (tags[:, :-1], tags[:, 1:]), -1)
        d_scores /= n
        grad = {"moves": d_moves / n, "bias": d_scores.sum((0, 1)),
                "out": np.einsum("tnh,tnk->hk", states, d_scores)}
        d_states = d_scores @ self.weights["out"].T
        by_character = np.argsort(codes.T, axis=None, kind="stable")
        characters, firsts = np.unique(codes.T.ravel()[by_character], return_index=True)
        for side, d_output in zip("fb", np.split(d_states, 2, 2)):
            own = self.weights[f"self_{side}"]
            d_inputs, d_own = np.empty((length, n, 4 * self.hidden), np.float32), np.zeros_like(own)
            d_h = d_c = np.zeros((n, self.hidden), np.float32)
            for t, i, f, o, g, before, tanh_c, h_before in reversed(sides[side][1]):
                d_h = d_h + d_output[t]
                d_c = d_c + d_h * o * (1 - tanh_c ** 2)
                d_gates = np.concatenate([d_c * g * _gate_slope(i), d_c * before * _gate_slope(f),
                                          d_h * tanh_c * _gate_slope(o), d_c * i * (1 - g ** 2)], 1)
                d_inputs[t] = d_gates
                d_own += h_before.T @ d_gates
                d_h, d_c = d_gates @ own.T, d_c * f
            d_table = np.zeros_like(self.weights[f"in_{side}"])
            d_table[characters] = np.add.reduceat(d_inputs.reshape(-1, 4 * self.hidden)[by_character], firsts)
            grad[f"in_{side}"], grad[f"self_{side}"] = d_table, d_own
        return grad

    def train(self, codes: np.ndarray, tags: np.ndarray, epochs: int = 4, batch: int = 50, rate: float = 0.02) -> None:
        """Fit to windows of character codes and their tags, with Adam."""
        rng = np.random.default_rng(5)
        mean = {name: np.zeros_like(value) for name, value in self.weights.items()}
        square = {name: np.zeros_like(value) for name, value in self.weights.items()}
        steps, total = 0, epochs * -(-len(codes) // batch)
        for _ in range(epochs):
            order = rng.permutation(len(codes))
            for first in range(0, len(codes), batch):
                chosen = order[first:first + batch]
                gradients = self._gradients(codes[chosen], tags[chosen])
                size = np.sqrt(sum(float((g ** 2).sum()) for g in gradients.values()))
                steps += 1
                pace = rate * (1 - steps / (total + 1))
                for name, g in gradients.items():
                    g = g * min(1.0, 5.0 / (size + 1e-9))
                    mean[name] = 0.9 * mean[name] + 0.1 * g
                    square[name] = 0.99 * square[name] + 0.01 * g * g
                    step = (mean[name] / (1 - 0.9 ** steps)) / (np.sqrt(square[name] / (1 - 0.99 ** steps)) + 1e-6)
                    self.weights[name] = (self.weights[name] - pace * step).astype(np.float32)

    def best_tags(self, scores: list[np.ndarray]) -> list[np.ndarray]:
        """The most likely tags of whole stretches, given the scores of their places."""
        result: list[np.ndarray] = [None] * len(scores)
        by_length = sorted(range(len(scores)), key=lambda i: len(scores[i]))
        moves = self.weights["moves"]
        for first in range(0, len(scores), 256):
            some = by_length[first:first + 256]
            lengths = np.array([len(scores[i]) for i in some])
            best = np.stack([scores[i][0] for i in some])
            pointers = []
            for t in range(1, int(lengths[-1])):
                live = np.flatnonzero(lengths > t)
                options = best[live][:, :, None] + moves
                source = np.tile(np.arange(best.shape[1]), (len(some), 1))
                source[live] = options.argmax(1)
                best[live] = options.max(1) + np.stack([scores[some[i]][t] for i in live])
                pointers.append(source)
            tag = best.argmax(1)
            path = [tag]
            for source in reversed(pointers):
                tag = source[np.arange(len(some)), tag]
                path.append(tag)
            path = np.array(path[::-1])
            for row, i in enumerate(some):
                result[i] = path[:lengths[row], row]
        return result
