"""A bidirectional LSTM over characters with a conditional random field on top, in numpy.

Batches of equally long sequences go through at once. ``codes`` are small integers per character, tags as well.
"""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


class SequenceTagger:
    def __init__(self, codes: int, tags: int, hidden: int = 16, seed: int = 5):
        random = np.random.default_rng(seed)
        self.hidden = hidden
        self.weights = {"tags": random.normal(0, 0.2, (2 * hidden, tags)), "bias": np.zeros(tags), "moves": np.zeros((tags, tags))}
        for way in ("ahead", "back"):
            self.weights[f"in_{way}"] = random.normal(0, 0.3, (codes, 4 * hidden))
            self.weights[f"in_{way}"][:, hidden : 2 * hidden] += 1  # remember by default
            self.weights[f"own_{way}"] = random.normal(0, 0.2, (hidden, 4 * hidden))

    def _run(self, codes: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """States after each character and what the way back needs."""
        given, own, h = self.weights[f"in_{way}"], self.weights[f"own_{way}"], self.hidden
        state = cell = np.zeros((len(codes), h))
        states, steps = np.empty((*codes.shape, h)), []
        for t in range(codes.shape[1]):
            z = given[codes[:, t]] + state @ own
            gates, new = _sigmoid(z[:, : 3 * h]), np.tanh(z[:, 3 * h :])
            before, cell = (state, cell), gates[:, h : 2 * h] * cell + gates[:, :h] * new
            bent = np.tanh(cell)
            state = gates[:, 2 * h :] * bent
            steps.append((*before, gates, new, bent))
            states[:, t] = state
        return states, steps

    def _slopes(self, codes: np.ndarray, way: str, steps: list, above: np.ndarray, slopes: dict) -> None:
        h, own = self.hidden, self.weights[f"own_{way}"]
        of_given, of_own = np.zeros_like(self.weights[f"in_{way}"]), np.zeros_like(own)
        of_state = of_cell = np.zeros((len(codes), h))
        for t in reversed(range(codes.shape[1])):
            state, cell, gates, new, bent = steps[t]
            enter, keep, leave = gates[:, :h], gates[:, h : 2 * h], gates[:, 2 * h :]
            of_state = of_state + above[:, t]
            of_cell = of_cell + of_state * leave * (1 - bent**2)
            z = np.hstack([of_cell * new * enter * (1 - enter), of_cell * cell * keep * (1 - keep),
                           of_state * bent * leave * (1 - leave), of_cell * enter * (1 - new**2)])
            np.add.at(of_given, codes[:, t], z)
            of_own += state.T @ z
            of_state, of_cell = z @ own.T, of_cell * keep
        slopes[f"in_{way}"], slopes[f"own_{way}"] = of_given, of_own

    def scores(self, codes: np.ndarray) -> np.ndarray:
        """A score for every tag of every character, before transitions."""
        states = np.concatenate([self._run(codes, "ahead")[0], self._run(codes[:, ::-1], "back")[0][:, ::-1]], axis=2)
        return states @ self.weights["tags"] + self.weights["bias"]

    def loss(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tags, and its slope in every weight."""
        (ahead, steps), (back, back_steps) = self._run(codes, "ahead"), self._run(codes[:, ::-1], "back")
        states = np.concatenate([ahead, back[:, ::-1]], axis=2)
        scores, moves = states @ self.weights["tags"] + self.weights["bias"], self.weights["moves"]
        n, length, kinds = scores.shape
        before, after = np.empty_like(scores), np.zeros_like(scores)
        before[:, 0] = scores[:, 0]
        for t in range(1, length):
            before[:, t] = scores[:, t] + _log_sum(before[:, t - 1, :, None] + moves, 1)
        for t in reversed(range(length - 1)):
            after[:, t] = _log_sum(moves + (scores[:, t + 1] + after[:, t + 1])[:, None], 2)
        total = _log_sum(before[:, -1], 1)
        rows = np.arange(n)[:, None]
        right = scores[rows, np.arange(length), tags].sum() + moves[tags[:, :-1], tags[:, 1:]].sum()

        of_scores = np.exp(before + after - total[:, None, None])
        of_scores[rows, np.arange(length), tags] -= 1
        pairs = np.exp(before[:, :-1, :, None] + moves + (scores[:, 1:] + after[:, 1:])[:, :, None] - total[:, None, None, None])
        of_moves = pairs.sum(axis=(0, 1))
        np.subtract.at(of_moves, (tags[:, :-1], tags[:, 1:]), 1)
        flat = of_scores.reshape(-1, kinds)
        slopes = {"tags": states.reshape(len(flat), -1).T @ flat, "bias": flat.sum(axis=0), "moves": of_moves}
        above = of_scores @ self.weights["tags"].T
        self._slopes(codes, "ahead", steps, above[:, :, : self.hidden], slopes)
        self._slopes(codes[:, ::-1], "back", back_steps, above[:, ::-1, self.hidden :], slopes)
        return (total.sum() - right) / n, {name: slope / n for name, slope in slopes.items()}

    def fit(self, codes: np.ndarray, tags: np.ndarray, steps: int = 250, batch: int = 48, rate: float = 0.02, seed: int = 6) -> None:
        random = np.random.default_rng(seed)
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            rows = random.integers(0, len(codes), batch)
            _, slopes = self.loss(codes[rows], tags[rows])
            shrink = min(1.0, 5 / (np.sqrt(sum((s**2).sum() for s in slopes.values())) + 1e-9))
            for name, slope in slopes.items():
                slope = slope * shrink
                mean[name] = 0.9 * mean[name] + 0.1 * slope
                square[name] = 0.99 * square[name] + 0.01 * slope**2
                pace = rate * (1 - step / (steps + 1))
                self.weights[name] -= pace * (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The most likely tags of every sequence."""
        return self.best_tags(self.scores(codes))

    def best_tags(self, scores: np.ndarray) -> np.ndarray:
        """The best path of tags through every sequence's scores."""
        moves = self.weights["moves"]
        best, came = scores[:, 0], []
        for t in range(1, scores.shape[1]):
            paths = best[:, :, None] + moves
            came.append(paths.argmax(axis=1).astype(np.uint8))
            best = paths.max(axis=1) + scores[:, t]
        tags = [best.argmax(axis=1)]
        for back in reversed(came):
            tags.append(back[np.arange(len(scores)), tags[-1]])
        return np.stack(tags[::-1], axis=1)
