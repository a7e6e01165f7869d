"""Small pieces that the numpy networks share."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


class Adam:
    """Adam steps on a list of arrays, in place."""

    def __init__(self, arrays: list[np.ndarray], rate: float):
        self.arrays, self.rate, self.steps = arrays, rate, 0
        self.mean = [np.zeros_like(a) for a in arrays]
        self.square = [np.zeros_like(a) for a in arrays]

    def step(self, gradients: list[np.ndarray]) -> None:
        self.steps += 1
        for a, g, m, s in zip(self.arrays, gradients, self.mean, self.square, strict=True):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            a -= self.rate * (m / (1 - 0.9**self.steps)) / (np.sqrt(s / (1 - 0.999**self.steps)) + 1e-8)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def logit(p: float) -> float:
    return float(np.log(p / (1 - p)))


def log_loss(logits: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> float:
    return float((weights * np.logaddexp(0, np.where(labels == 1, -logits, logits))).sum() / weights.sum())


def best_cut(logits: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> float:
    """The cut with the least weighted error; in the middle of the gap where it lies."""
    order = np.argsort(logits, kind="stable")
    x, y, w = logits[order], labels[order], weights[order]
    errors = np.concatenate([[0], np.cumsum(np.where(y == 1, w, -w))])
    edges = np.concatenate([[x[0] - 1], (x[1:] + x[:-1]) / 2, [x[-1] + 1]])
    distinct = np.concatenate([[True], x[1:] > x[:-1], [True]])
    errors = np.where(distinct, errors, np.inf)
    best = np.flatnonzero(errors <= errors.min() + 1e-9)
    gaps = np.concatenate([[0], np.diff(x), [0]])[best]
    return float(edges[best[gaps.argmax()]])


@dataclass
class ConvNet:
    """A convolutional network over sequences of any length.

    A position's vector is the sum of the vectors of its ids (id 0 is always zero). Filters of several widths
    slide over the sequence, zeros follow its end, and the strongest response of each filter goes on.
    """

    vectors: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    out: np.ndarray

    @classmethod
    def fresh(cls, vectors: np.ndarray, widths: tuple[int, ...], filters: int, rng: np.random.Generator) -> ConvNet:
        shapes = [(w, vectors.shape[1], filters) for w in widths]
        hidden = filters * len(widths)
        out = rng.normal(0.05, 0.02, hidden + 1)
        out[-1] = -1
        return cls(vectors.astype(np.float32), [rng.normal(0, 0.1, s).astype(np.float32) for s in shapes], np.full(hidden, -0.1, np.float32), out.astype(np.float32))

    def arrays(self) -> list[np.ndarray]:
        return [self.vectors, *self.filters, self.bias, self.out]

    def set_arrays(self, values: np.ndarray) -> None:
        """Replace all weights by `values`, in the order of `arrays`."""
        for own, new in zip(self.arrays(), np.split(values, np.cumsum([a.size for a in self.arrays()])[:-1]), strict=True):
            own[...] = new.reshape(own.shape)

    def _responses(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray, np.ndarray]:
        """Position vectors, each filter's responses, where the sequences begin, and where each position went."""
        gap = max(len(f) for f in self.filters)
        begin = np.concatenate([[0], np.cumsum(counts + gap)])
        place = np.arange(len(ids)) + gap * np.repeat(np.arange(len(counts)), counts)
        x = np.zeros((begin[-1] + gap, self.vectors.shape[1]), np.float32)
        x[place] = self.vectors[ids].sum(1)
        return x, [sum(x[k : begin[-1] + k] @ f[k] for k in range(len(f))) for f in self.filters], begin[:-1], place

    def logits(self, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """One logit for each sequence; `ids` holds a row of ids for each position of all sequences."""
        if not len(counts):
            return np.zeros(0)
        _, responses, begin, _ = self._responses(ids, counts)
        strongest = np.concatenate([np.maximum.reduceat(r, begin) for r in responses], 1)
        return np.maximum(strongest + self.bias, 0) @ self.out[:-1] + self.out[-1]

    def train(self, sequences: list[np.ndarray], labels: np.ndarray, epochs: int, rng: np.random.Generator, batch: int = 16, word_rate: float = 0.5) -> None:
        """Lower the log loss: Adam for the filters, plain steps for the few vectors that a filter picked."""
        adam, order = Adam([*self.filters, self.bias, self.out], 0.01), np.arange(len(sequences))
        for _ in range(epochs):
            rng.shuffle(order)
            for at in range(0, len(order), batch):
                chosen = order[at : at + batch]
                ids, counts = np.concatenate([sequences[i] for i in chosen]), np.array([len(sequences[i]) for i in chosen])
                x, responses, begin, place = self._responses(ids, counts)
                ends = np.append(begin[1:], len(responses[0]))
                top = [np.array([r[a:b].argmax(0) + a for a, b in zip(begin, ends, strict=True)]) for r in responses]
                strongest = np.concatenate([np.take_along_axis(r, p, 0) for r, p in zip(responses, top, strict=True)], 1)
                hidden = np.maximum(strongest + self.bias, 0)
                error = ((sigmoid(hidden @ self.out[:-1] + self.out[-1]) - labels[chosen]) / len(chosen)).astype(np.float32)
                back = error[:, None] * self.out[:-1] * (hidden > 0)
                gradients, to_x, done = [], np.zeros_like(x), 0
                for f, p in zip(self.filters, top, strict=True):
                    part = back[:, done : done + f.shape[2]]
                    done += f.shape[2]
                    gradients.append(np.stack([np.einsum("nfd,nf->df", x[p + k], part) for k in range(len(f))]))
                    for k in range(len(f)):
                        np.add.at(to_x, p + k, part[:, :, None] * f[k].T[None])
                step = to_x[place]
                moved = np.flatnonzero(np.abs(step).sum(1))
                np.add.at(self.vectors, ids[moved], -word_rate * step[moved][:, None, :])
                self.vectors[0] = 0
                adam.step([*gradients, back.sum(0), np.append(error @ hidden, error.sum())])
