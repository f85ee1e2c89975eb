"""PCA anomaly scores: the reconstruction error of a row projected onto the leading principal components."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.functions.linear import weighted_sum
from frostline.models.scaling import MinMaxScale

# Scores below this are rounding noise.
_NOISE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class PrincipalComponents:
    """The mean and leading principal components (the columns of ``directions``) of min-max scaled inputs."""

    inputs: tuple[str, ...]
    scale: MinMaxScale
    mean: np.ndarray
    directions: np.ndarray

    @classmethod
    def fit(
        cls, examples: DataFrame, input_cols: Sequence[str], n_components: int = 2
    ) -> "PrincipalComponents":
        """Fit on integer-valued examples from ``aggregate_examples``.

        A single aggregation computes the ranges and the Gram matrix. Both are exact, so the fit does not depend on
        how the rows are partitioned.
        """
        factors = ["1", *input_cols]
        agg_exprs = [
            [f"{function}({name})" for name in input_cols]
            for function in ("min", "max")
        ]
        agg_exprs += [
            [f"sum(CAST(count AS DECIMAL(18)) * {a} * {b})" for b in factors]
            for a in factors
        ]
        stats = examples.selectExpr(
            *(f"array({', '.join(exprs)})" for exprs in agg_exprs)
        ).first()
        low, high, *gram = ([int(value or 0) for value in values] for values in stats)

        gram = np.array(gram, dtype=object)
        row_count = max(gram[0, 0], 1)
        totals = gram[0, 1:]
        covariance = (
            (gram[1:, 1:] * row_count - np.outer(totals, totals)) / row_count**2
        ).astype(float)
        scale = MinMaxScale(np.array(low, dtype=float), np.array(high, dtype=float))
        scale_factors = scale.scale(scale.low + 1)
        _, eigenvectors = np.linalg.eigh(
            covariance * np.outer(scale_factors, scale_factors)
        )
        mean = scale.scale((totals / row_count).astype(float))
        return cls(
            tuple(input_cols), scale, mean, eigenvectors[:, ::-1][:, :n_components]
        )

    def score(self, df: DataFrame, score_col: str) -> DataFrame:
        """Add the mean absolute reconstruction error of the scaled inputs, or null if any input is null."""
        scaled_cols = [f"{name}_scaled" for name in self.inputs]
        residual_matrix = np.eye(len(scaled_cols)) - self.directions @ self.directions.T
        errors = [
            F.abs(weighted_sum(scaled_cols, weights, -weights @ self.mean))
            for weights in residual_matrix
        ]
        return (
            self.scale.scale_columns(df, self.inputs, "_scaled")
            .withColumn(score_col, sum(errors[1:], errors[0]) / len(errors))
            .withColumn(
                score_col,
                F.when(F.col(score_col) < _NOISE_TOLERANCE, 0.0).otherwise(
                    F.col(score_col)
                ),
            )
            .drop(*scaled_cols)
        )
