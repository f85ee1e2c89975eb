"""Train a small network on any number of examples, using full-batch gradients aggregated by Spark.

Each step is one Spark job, so the step count must be low. Resilient backpropagation (Igel and Hüsken, 2000)
converges in few steps: each weight has its own step size, which grows while its gradient keeps the same sign.
Only signs are used, so the order in which partitions are summed does not affect the result. Only gradients leave
the executors.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from frostline.models.weights import Tensors
from frostline.sources.storage import cached

# Takes the weights, a matrix of examples and their counts, and returns the gradient of the total loss.
Gradient = Callable[[Tensors, np.ndarray, np.ndarray], Tensors]

_GROWTH, _DECAY = 1.2, 0.5


@dataclass(frozen=True)
class TrainingSchedule:
    """The number of training steps and the initial step size."""

    steps: int
    first_step: float


def aggregate_examples(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate rows on ``columns`` into training examples, with their frequency in ``count``."""
    return df.groupBy(*columns).count()


def train(
    examples: DataFrame,
    columns: Sequence[str],
    weights: Tensors,
    gradient: Gradient,
    schedule: TrainingSchedule,
) -> Tensors:
    """Train the weights deterministically on ``aggregate_examples`` output. Empty input leaves them unchanged."""
    params = _flatten(weights, weights)
    step_sizes = np.full_like(params, schedule.first_step)
    prev_signs = np.zeros_like(params)
    with cached(
        examples.selectExpr(*(f"double(`{name}`)" for name in (*columns, "count")))
    ) as training_data:
        for _ in range(schedule.steps):
            compute_gradient = partial(
                _compute_partition_gradient, gradient, _unflatten(params, weights)
            )
            partition_grads = training_data.mapInArrow(
                compute_gradient, "cell BIGINT, slope DOUBLE"
            )
            signs = np.zeros_like(params)
            for index, grad in partition_grads.groupBy("cell").sum("slope").collect():
                signs[index] = np.sign(grad)
            sign_flipped = signs * prev_signs < 0
            step_sizes *= np.select(
                [sign_flipped, signs * prev_signs > 0], [_DECAY, _GROWTH], 1
            )
            prev_signs = np.where(sign_flipped, 0, signs)
            params = params - prev_signs * step_sizes
    return _unflatten(params, weights)


def _compute_partition_gradient(
    gradient: Gradient, weights: Tensors, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Accumulate the gradient over one partition, holding one batch in memory at a time."""
    total = np.zeros_like(_flatten(weights, weights))
    for batch in batches:
        matrix = batch.to_tensor().to_numpy()
        total += _flatten(gradient(weights, matrix[:, :-1], matrix[:, -1]), weights)
    yield pa.record_batch({"cell": np.arange(total.size), "slope": total})


def _flatten(tensors: Tensors, template: Tensors) -> np.ndarray:
    return np.concatenate([tensors[name].ravel() for name in template])


def _unflatten(vector: np.ndarray, template: Tensors) -> Tensors:
    chunks = np.split(
        vector, np.cumsum([matrix.size for matrix in template.values()])[:-1]
    )
    return {
        name: chunk.reshape(matrix.shape)
        for (name, matrix), chunk in zip(template.items(), chunks)
    }
