"""A small network that predicts a masked word from its neighbours on both sides, written in NumPy.

The neighbours' embeddings are concatenated and pass through one rectified layer. The output is factored
into two softmax layers of 32, a group and a cell within it, which costs a sixteenth of one over all cells.
Arrays hold one example per column.
"""

from collections.abc import Iterator

import numpy as np

from ferrywatch.llm.arrays import runs

CONTEXT_OFFSETS = (-2, -1, 1, 2)
INPUT_VOCAB_SIZE = 2**13
NUM_GROUPS = 32
NUM_OUTPUT_CLASSES = NUM_GROUPS**2

_EMBEDDING, _HIDDEN = 16, 32
# An output layer's last column is its bias, which a hidden unit that is always 1 feeds.
_PARAM_SHAPES = {
    "embeddings": (INPUT_VOCAB_SIZE, _EMBEDDING),
    "hidden": (_HIDDEN, len(CONTEXT_OFFSETS) * _EMBEDDING),
    "hidden_bias": (_HIDDEN, 1),
    "group": (NUM_GROUPS, _HIDDEN + 1),
    "cell": (NUM_GROUPS, NUM_GROUPS, _HIDDEN + 1),
}
_PARAM_OFFSETS = np.cumsum([np.prod(shape) for shape in _PARAM_SHAPES.values()])
_LEARNING_RATE, _SQUARES_DECAY = 0.01, 0.99

# Examples that pass through the layers together, few enough for their arrays to stay in the cache.
_EXAMPLES_PER_PASS = 2048
_EMBEDDING_PAIRS = np.arange(INPUT_VOCAB_SIZE * _EMBEDDING // 2).reshape(
    INPUT_VOCAB_SIZE, -1
)


def _unflatten_params(flat: np.ndarray) -> dict[str, np.ndarray]:
    return {
        name: part.reshape(shape)
        for (name, shape), part in zip(
            _PARAM_SHAPES.items(), np.split(flat, _PARAM_OFFSETS[:-1])
        )
    }


class _ForwardPass:
    """Some examples, in the order of their groups, on their way through both softmax layers at once."""

    def __init__(
        self, weights: dict[str, np.ndarray], contexts: np.ndarray, cells: np.ndarray
    ) -> None:
        count, (groups, members) = len(cells), np.divmod(
            cells.astype(np.int64), NUM_GROUPS
        )
        self._weights, self._contexts = weights, contexts
        self._inputs = weights["embeddings"].take(contexts, axis=0).reshape(count, -1)
        self._hidden = np.ones((_HIDDEN + 1, count), np.float32)
        units = np.matmul(weights["hidden"], self._inputs.T, out=self._hidden[:-1])
        units += weights["hidden_bias"]
        self._active = (units > 0).astype(np.float32)
        units *= self._active

        self._parts = [
            (groups[start], slice(start, start + size))
            for start, size in zip(*runs(groups))
        ]
        logits = np.empty((2, NUM_GROUPS, count), np.float32)
        np.matmul(weights["group"], self._hidden, out=logits[0])
        for group, part in self._parts:
            np.matmul(
                weights["cell"][group], self._hidden[:, part], out=logits[1, :, part]
            )
        logits -= logits.max(axis=1, keepdims=True)
        self._chosen = np.stack([groups, NUM_GROUPS + members]) * count + np.arange(
            count
        )
        self._picked = logits.take(self._chosen)
        self._odds = np.exp(logits, out=logits)
        self._totals = self._odds.sum(axis=1)

    def log_probabilities(self) -> np.ndarray:
        """Of each example's cell."""
        return (self._picked - np.log(self._totals)).sum(axis=0)

    def add_gradient(self, slopes: dict[str, np.ndarray]) -> None:
        """Propagate back, and add the gradient of the summed log-probabilities to ``slopes``."""
        weights, hidden = self._weights, self._hidden
        group_errors, cell_errors = both = np.multiply(
            self._odds, -1 / self._totals[:, None], out=self._odds
        )
        both.reshape(-1)[self._chosen] += 1
        slopes["group"] += group_errors @ hidden.T
        errors = np.empty_like(self._active)
        for group, part in self._parts:
            slopes["cell"][group] += cell_errors[:, part] @ hidden[:, part].T
            np.matmul(
                weights["cell"][group, :, :-1].T,
                cell_errors[:, part],
                out=errors[:, part],
            )
        errors += weights["group"][:, :-1].T @ group_errors
        errors *= self._active
        slopes["hidden"] += errors @ self._inputs
        slopes["hidden_bias"] += errors.sum(axis=1, keepdims=True)
        # Read as complex numbers, two dimensions of an embedding are added in one step.
        pairs = (errors.T @ weights["hidden"]).view(np.complex64).reshape(-1)
        places = _EMBEDDING_PAIRS.take(self._contexts, axis=0).reshape(-1)
        np.add.at(slopes["embeddings"].view(np.complex64).reshape(-1), places, pairs)


class WindowNetwork:
    """The parameters, as named views of one flat vector of about 170,000 numbers."""

    def __init__(self, flat: np.ndarray) -> None:
        self.flat = flat.astype(np.float32)
        self._weights = _unflatten_params(self.flat)
        self._mean_squares = np.zeros_like(self.flat)
        self._steps = 0

    @classmethod
    def untrained(cls, cell_counts: np.ndarray, seed: int) -> "WindowNetwork":
        """A network that starts as the unigram model of the given counts."""
        random = np.random.default_rng(seed)
        network = cls(np.zeros(_PARAM_OFFSETS[-1]))
        weights = network._weights
        counts = (cell_counts + 1e-6).reshape(NUM_GROUPS, NUM_GROUPS)
        weights["embeddings"][:] = random.normal(0, 0.1, _PARAM_SHAPES["embeddings"])
        weights["hidden"][:] = random.normal(0, 0.2, _PARAM_SHAPES["hidden"])
        weights["group"][:, -1], weights["cell"][..., -1] = np.log(
            counts.sum(axis=1)
        ), np.log(counts)
        return network

    def _passes(
        self, contexts: np.ndarray, cells: np.ndarray
    ) -> Iterator[tuple[np.ndarray, _ForwardPass]]:
        order = np.argsort(cells, kind="stable")
        for start in range(0, len(order), _EXAMPLES_PER_PASS):
            some = order[start : start + _EXAMPLES_PER_PASS]
            yield some, _ForwardPass(
                self._weights, contexts.take(some, axis=0), cells.take(some)
            )

    def log_probabilities(self, contexts: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """The log-probability of each cell, given the row of ``contexts`` with its neighbours' inputs."""
        values = np.empty(len(cells))
        for some, forward in self._passes(contexts, cells):
            values[some] = forward.log_probabilities()
        return values

    def gradient(self, contexts: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """The gradient of the summed log-probabilities, laid out like ``flat``."""
        slopes = _unflatten_params(flat := np.zeros_like(self.flat))
        for _, forward in self._passes(contexts, cells):
            forward.add_gradient(slopes)
        return flat

    def learn(self, contexts: np.ndarray, cells: np.ndarray) -> None:
        """Take one RMSProp step towards predicting these examples."""
        gradient = self.gradient(contexts, cells)
        self._steps += 1
        self._mean_squares += (gradient * gradient - self._mean_squares) * max(
            1 - _SQUARES_DECAY, 1 / self._steps
        )
        gradient /= (np.sqrt(self._mean_squares) + 0.01) * (1 / _LEARNING_RATE)
        self.flat += gradient
