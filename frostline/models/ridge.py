"""Ridge regression from Gram matrices, so that any number of models can be fitted in one pass over the data."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.functions.linear import weighted_sum
from frostline.models.weights import Tensors, load_tensors

L2_PENALTY = 0.01

# A variance this small relative to the mean square is rounding error, so the input is treated as constant.
_ZERO_VARIANCE_TOLERANCE = 1e-12


def compute_gram_matrices(
    df: DataFrame, columns: Sequence[str], group: Column, n_groups: int
) -> np.ndarray:
    """Compute ``X'X`` for each ``group`` from 0 to ``n_groups - 1``, where ``X`` has a leading column of ones."""

    def compute_partition_grams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        grams = defaultdict(float)
        for batch in batches:
            matrix = batch.to_tensor().to_numpy()
            for group_id in np.unique(matrix[:, 0]):
                block = matrix[matrix[:, 0] == group_id, 1:]
                grams[int(group_id)] += block.T @ block
        for group_id, gram in grams.items():
            yield pa.record_batch(
                {
                    "cell": group_id * gram.size + np.arange(gram.size),
                    "value": gram.ravel(),
                }
            )

    tagged = df.withColumn("_part", group).where(
        F.col("_part").between(0, n_groups - 1)
    )
    values = tagged.selectExpr(
        "double(_part)", "1D AS _one", *(f"double({name})" for name in columns)
    )
    totals = (
        values.mapInArrow(compute_partition_grams, "cell BIGINT, value DOUBLE")
        .groupBy("cell")
        .sum("value")
    )
    matrices = np.zeros((n_groups, len(columns) + 1, len(columns) + 1))
    for flat_index, value in totals.collect():
        matrices.flat[flat_index] = value
    return matrices


@dataclass(frozen=True)
class Ridge:
    """A linear model on standardized inputs. Constant inputs have a standard deviation and coefficient of 0."""

    inputs: tuple[str, ...]
    mean: np.ndarray
    deviation: np.ndarray
    coefficients: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        input_cols: Sequence[str],
        target_col: str,
        penalty: float = L2_PENALTY,
    ) -> "Ridge":
        """Fit by minimizing the mean squared error with an L2 ``penalty``. A model fitted on no rows predicts 0."""
        return cls.solve(
            compute_gram_matrices(df, [*input_cols, target_col], F.lit(0), 1)[0],
            input_cols,
            penalty,
        )

    @classmethod
    def solve(
        cls, gram: np.ndarray, input_cols: Sequence[str], penalty: float = L2_PENALTY
    ) -> "Ridge":
        """Fit from a Gram matrix of the inputs followed by the target (see ``compute_gram_matrices``)."""
        moments = gram / max(gram[0, 0], 1)
        mean = moments[0, 1:]
        second_moments = moments[1:, 1:]
        covariance = second_moments - np.outer(mean, mean)
        variance = np.diag(covariance)[:-1]
        std = np.sqrt(
            np.where(
                variance > _ZERO_VARIANCE_TOLERANCE * np.diag(second_moments)[:-1],
                variance,
                0,
            )
        )
        inv_std = _safe_reciprocal(std)
        correlation = covariance[:-1, :-1] * np.outer(inv_std, inv_std)
        coefficients = np.linalg.solve(
            correlation + penalty * np.eye(len(input_cols)),
            covariance[:-1, -1] * inv_std,
        )
        return cls(tuple(input_cols), mean[:-1], std, coefficients, mean[-1])

    @classmethod
    def load(
        cls, weights: DataFrame, model_name: str, input_cols: Sequence[str]
    ) -> "Ridge":
        vector_shapes = dict.fromkeys(
            ("mean", "deviation", "coefficients"), (1, len(input_cols))
        )
        tensors = load_tensors(
            weights, model_name, {**vector_shapes, "intercept": (1, 1)}
        )
        return cls(
            tuple(input_cols),
            *(tensors[name][0] for name in vector_shapes),
            tensors["intercept"].item(),
        )

    def tensors(self) -> Tensors:
        return {
            name: np.array(getattr(self, name))
            for name in ("mean", "deviation", "coefficients", "intercept")
        }

    @property
    def slopes(self) -> dict[str, float]:
        """The coefficient of each input on its original scale."""
        return dict(
            zip(
                self.inputs,
                (self.coefficients * _safe_reciprocal(self.deviation)).tolist(),
            )
        )

    def prediction(self) -> Column:
        """Return the prediction as an expression over the input columns."""
        slopes = list(self.slopes.values())
        return weighted_sum(self.inputs, slopes, self.intercept - self.mean @ slopes)


def _safe_reciprocal(values: np.ndarray) -> np.ndarray:
    return np.divide(1, values, out=np.zeros_like(values), where=values != 0)
