"""A bidirectional LSTM with a conditional random field for tagging characters, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

Parameters = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _run_lstm(p: Parameters, side: str, inputs: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
    """Hidden states over time (time, batch, hidden), and what the gradient needs."""
    steps, batch, _ = inputs.shape
    size = p[f"h{side}"].shape[0]
    driven = inputs @ p[f"x{side}"] + p[f"b{side}"]
    hidden, cell = np.zeros((batch, size), inputs.dtype), np.zeros((batch, size), inputs.dtype)
    states, memory = np.empty((steps, batch, size), inputs.dtype), []
    for t in range(steps):
        gates = driven[t] + hidden @ p[f"h{side}"]
        opened = _sigmoid(gates[:, : 3 * size])
        new = np.tanh(gates[:, 3 * size:])
        before, last = cell, hidden
        cell = opened[:, size: 2 * size] * cell + opened[:, :size] * new
        shown = np.tanh(cell)
        hidden = opened[:, 2 * size:] * shown
        states[t] = hidden
        if keep:
            memory.append((opened, new, before, shown, last))
    return states, memory


def _lstm_gradient(p: Parameters, side: str, inputs: np.ndarray, memory: list, pull: np.ndarray, out: Parameters) -> np.ndarray:
    size = p[f"h{side}"].shape[0]
    gates = np.empty((*pull.shape[:2], 4 * size), pull.dtype)
    hidden_pull, cell_pull = np.zeros_like(pull[0]), np.zeros_like(pull[0])
    out[f"h{side}"] = np.zeros_like(p[f"h{side}"])
    for t in range(len(pull) - 1, -1, -1):
        opened, new, before, shown, last = memory[t]
        enter, stay, show = opened[:, :size], opened[:, size: 2 * size], opened[:, 2 * size:]
        hidden_pull = hidden_pull + pull[t]
        cell_pull = cell_pull + hidden_pull * show * (1 - shown**2)
        slope = np.concatenate([cell_pull * new, cell_pull * before, hidden_pull * shown], axis=1) * opened * (1 - opened)
        gates[t] = np.concatenate([slope, cell_pull * enter * (1 - new**2)], axis=1)
        out[f"h{side}"] += last.T @ gates[t]
        hidden_pull, cell_pull = gates[t] @ p[f"h{side}"].T, cell_pull * stay
    out[f"x{side}"] = np.einsum("tbi,tbg->ig", inputs, gates)
    out[f"b{side}"] = gates.sum(axis=(0, 1))
    return gates @ p[f"x{side}"].T


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


@dataclass
class SequenceTagger:
    """Trained parameters; tag 0 means that a character belongs to no span."""

    parameters: Parameters

    def _emissions(self, codes: np.ndarray, keep: bool = False):
        p = self.parameters
        inputs = p["embedding"][codes.T]
        forward, memory = _run_lstm(p, "f", inputs, keep)
        backward, back_memory = _run_lstm(p, "r", inputs[::-1], keep)
        hidden = np.concatenate([forward, backward[::-1]], axis=2)
        return hidden @ p["out"] + p["bias"], (inputs, hidden, memory, back_memory)

    def _marginals(self, emissions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Forward and backward log sums of the field, and the log of its total."""
        moves = self.parameters["moves"]
        ahead, behind = np.empty_like(emissions), np.zeros_like(emissions)
        ahead[0] = emissions[0]
        for t in range(1, len(emissions)):
            ahead[t] = emissions[t] + _log_sum(ahead[t - 1][:, :, None] + moves, 1)
        for t in range(len(emissions) - 2, -1, -1):
            behind[t] = _log_sum(moves + (emissions[t + 1] + behind[t + 1])[:, None, :], 2)
        return ahead, behind, _log_sum(ahead[-1], 1)

    def decode(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best tag sequence of each row, and the probability of each of its tags."""
        emissions, _ = self._emissions(codes)
        moves, best, back = self.parameters["moves"], emissions[0], []
        for step in emissions[1:]:
            scores = best[:, :, None] + moves
            back.append(scores.argmax(axis=1))
            best = scores.max(axis=1) + step
        tags = [best.argmax(axis=1)]
        for choice in back[::-1]:
            tags.append(choice[np.arange(len(codes)), tags[-1]])
        path = np.stack(tags[::-1])
        ahead, behind, total = self._marginals(emissions)
        chances = np.exp(ahead + behind - total[:, None])
        return path.T, np.take_along_axis(chances, path[:, :, None], 2)[:, :, 0].T

    def gradient(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, Parameters]:
        """Mean negative log-likelihood of the tags, and its gradient."""
        p, rows = self.parameters, len(codes)
        emissions, (inputs, hidden, memory, back_memory) = self._emissions(codes, keep=True)
        ahead, behind, total = self._marginals(emissions)
        right = np.eye(emissions.shape[2], dtype=emissions.dtype)[tags.T]
        score = (emissions * right).sum(axis=(0, 2)) + p["moves"][tags[:, :-1], tags[:, 1:]].sum(axis=1)
        pull = (np.exp(ahead + behind - total[:, None]) - right) / rows
        pairs = np.exp(ahead[:-1, :, :, None] + p["moves"] + (emissions[1:] + behind[1:])[:, :, None, :] - total[:, None, None])
        out = {"moves": (pairs.sum(axis=(0, 1)) - np.einsum("tbi,tbj->ij", right[:-1], right[1:])) / rows,
               "out": np.einsum("tbh,tbk->hk", hidden, pull), "bias": pull.sum(axis=(0, 1))}
        hidden_pull = pull @ p["out"].T
        size = hidden.shape[2] // 2
        inputs_pull = _lstm_gradient(p, "f", inputs, memory, hidden_pull[:, :, :size], out)
        inputs_pull += _lstm_gradient(p, "r", inputs[::-1], back_memory, hidden_pull[::-1, :, size:], out)[::-1]
        out["embedding"] = np.zeros_like(p["embedding"])
        np.add.at(out["embedding"], codes.T, inputs_pull)
        return float((total - score).mean()), out


def train_tagger(codes: np.ndarray, tags: np.ndarray, n_tags: int, hidden: int = 16, embedding: int = 12, steps: int = 350,
                 batch: int = 64, rate: float = 0.01, seed: int = 0) -> SequenceTagger:
    """Fit to rows of character codes (below 128) and tags by gradient descent with adaptive moments."""
    draw = np.random.default_rng(seed)
    shapes = {"embedding": (128, embedding), "out": (2 * hidden, n_tags), "bias": (n_tags,), "moves": (n_tags, n_tags)}
    for side in "fr":
        shapes |= {f"x{side}": (embedding, 4 * hidden), f"h{side}": (hidden, 4 * hidden), f"b{side}": (4 * hidden,)}
    p = {name: (draw.normal(size=shape) * (0.2 if len(shape) == 2 else 0)).astype(np.float32) for name, shape in shapes.items()}
    # Without any examples every character belongs to no span.
    p["bias"][0] = 1.0
    model = SequenceTagger(p)
    mean, square = ({name: np.zeros_like(value) for name, value in p.items()} for _ in range(2))
    for step in range(1, steps + 1 if len(codes) else 1):
        rows = draw.integers(0, len(codes), batch)
        _, gradient = model.gradient(codes[rows], tags[rows])
        norm = np.sqrt(sum(float((g**2).sum()) for g in gradient.values()))
        for name, g in gradient.items():
            g = g * min(1.0, 5.0 / (norm + 1e-9))
            mean[name] = 0.9 * mean[name] + 0.1 * g
            square[name] = 0.99 * square[name] + 0.01 * g**2
            change = mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)
            p[name] -= (rate * change).astype(np.float32)
    return model
