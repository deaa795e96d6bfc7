"""A neural network with one hidden layer of tanh units and a two-class softmax.

Training works as in ``sgd``: each partition runs mini-batch steps, then the weight updates are averaged.
A column's update is averaged only over the partitions that contain it.
Spark ML's multilayer perceptron supports only sigmoid units and converts every row to a dense vector.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from reeltone.frames import TooLargeError
from reeltone.models.base import Model
from reeltone.models.blocks import Block, ColumnSums, sigmoid
from reeltone.models.dataset import Dataset
from reeltone.models.linear import MAX_WEIGHTS_PER_PASS, linear_scores
from reeltone.models.sgd import PARTS

_BATCH_ROWS = 16
# Each partition runs only a fraction of the steps, so apply block momentum across passes (Chen and Huo, 2016).
_MAX_MOMENTUM = 0.6


@dataclass(frozen=True)
class NetworkModel(Model):
    """A fitted network; both layers store their biases last. Only the difference between the two logits
    matters, so ``output`` holds the class 1 weights minus the class 0 weights.
    """

    hidden: np.ndarray
    output: np.ndarray

    def score(self, block: Block) -> np.ndarray:
        activations = np.tanh(linear_scores(block, self.hidden))
        return (activations * self.output[:-1]).sum(axis=1) + self.output[-1]


@dataclass(frozen=True)
class Network:
    """Minimises cross-entropy for ``n_passes`` epochs; ``rate`` is the initial per-row learning rate."""

    n_units: int = 50
    n_passes: int = 25
    rate: float = 0.04
    n_parts: int = PARTS
    seed: int = 0

    def fit(self, data: Dataset) -> NetworkModel:
        if (data.n_columns + 1) * self.n_units > MAX_WEIGHTS_PER_PASS:
            raise TooLargeError(
                f"a network takes at most {MAX_WEIGHTS_PER_PASS:,} weights; select fewer columns"
            )
        rng = np.random.default_rng(self.seed)
        hidden = rng.normal(0, 0.05, (data.n_columns + 1, self.n_units)).astype(
            np.float32
        )
        output = rng.normal(0, 1.5 / np.sqrt(self.n_units), self.n_units + 1).astype(
            np.float32
        )
        velocities, momentum = (0, 0), min(1 - 1 / self.n_parts, _MAX_MOMENTUM)
        with data.training_in(self.n_parts).passes() as passes:
            for epoch in range(self.n_passes if data.examples.n_training else 0):
                delta_sums, rows_by_column, output_sums = passes.sum_partitions(
                    self._improve, (hidden, output, epoch)
                )
                hidden_delta = (
                    np.asarray(delta_sums) / np.maximum(np.asarray(rows_by_column), 1)
                ).T.astype(np.float32)
                deltas = hidden_delta, output_sums / data.examples.n_training - output
                velocities = [
                    momentum * velocity + delta
                    for velocity, delta in zip(velocities, deltas)
                ]
                hidden, output = hidden + velocities[0], output + velocities[1]
        return NetworkModel(hidden.astype(float), output.astype(float))

    def _improve(
        self, blocks: Iterable[Block], state: tuple
    ) -> tuple[ColumnSums, ColumnSums, np.ndarray]:
        """Train on one partition for one epoch.

        Return the hidden-layer deltas and the partition's row count for each column it uses, and the output layer.
        The deltas and the output layer are weighted by the row count.
        """
        hidden = state[0].copy()
        output = state[1].copy()
        epoch = state[2]
        learning_rate = self.rate * (1 - epoch / self.n_passes)
        n_rows = 0
        is_active = np.arange(len(hidden)) == len(hidden) - 1
        for block in blocks:
            is_active[block.columns] = True
            block = block.take(
                np.random.default_rng([self.seed, epoch]).permutation(len(block))
            )
            targets = (block.signs > 0).astype(np.float32)
            for rows, columns, values in block.mini_batches(_BATCH_ROWS):
                batch_weights = hidden[columns]
                activations = np.tanh(values @ batch_weights + hidden[-1])
                errors = learning_rate * (
                    sigmoid(activations @ output[:-1] + output[-1]) - targets[rows]
                )
                hidden_errors = (
                    errors[:, None] * output[:-1] * (1 - activations * activations)
                )
                output -= np.append(errors @ activations, errors.sum())
                hidden[columns] = batch_weights - values.T @ hidden_errors
                hidden[-1] -= hidden_errors.sum(axis=0)
            n_rows += len(block)
        columns = np.flatnonzero(is_active)
        sparse_sums = (
            n_rows * (hidden[columns] - state[0][columns]).T,
            np.full(len(columns), n_rows),
        )
        return (
            *(ColumnSums.of(columns, values, len(hidden)) for values in sparse_sums),
            output * n_rows,
        )
