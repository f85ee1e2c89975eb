"""Min-max scaling, for columns and for arrays."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.models.weights import Shapes, Tensors


@dataclass(frozen=True)
class MinMaxScale:
    """Maps each input's ``low`` to 0 and its ``high`` to 1, without clipping; to 0 where the two are equal."""

    low: np.ndarray
    high: np.ndarray

    @classmethod
    def fit(cls, rows: DataFrame, inputs: Sequence[str]) -> "MinMaxScale":
        """Take the range of each column; without rows, every range is 0 to 0."""
        bounds = rows.agg(*map(F.min, inputs), *map(F.max, inputs)).first()
        return cls(
            *np.array([bound or 0 for bound in bounds], dtype=float).reshape(2, -1)
        )

    @staticmethod
    def shapes(inputs: int) -> Shapes:
        return {"low": (1, inputs), "high": (1, inputs)}

    @classmethod
    def from_tensors(cls, tensors: Tensors) -> "MinMaxScale":
        return cls(tensors["low"].ravel(), tensors["high"].ravel())

    def tensors(self) -> Tensors:
        return {"low": self.low, "high": self.high}

    @property
    def span(self) -> np.ndarray:
        return self.high - self.low

    def scale_column(self, index: int, value: Column) -> Column:
        """Scale the input at ``index``; null stays null."""
        if self.span[index] == 0:
            return F.when(value.isNotNull(), 0.0)
        return (value - float(self.low[index])) / float(self.span[index])

    def restore_column(self, index: int, scaled: Column) -> Column:
        """Undo ``scale_column``."""
        return scaled * float(self.span[index]) + float(self.low[index])

    def scale_columns(
        self, rows: DataFrame, inputs: Sequence[str], suffix: str = ""
    ) -> DataFrame:
        """Scale all inputs, in place or into columns with a suffix."""
        return rows.withColumns(
            {
                name + suffix: self.scale_column(i, F.col(name))
                for i, name in enumerate(inputs)
            }
        )

    def scale(self, values: np.ndarray) -> np.ndarray:
        """Scale an array whose last axis runs over the inputs."""
        return np.divide(
            values - self.low,
            self.span,
            out=np.zeros(values.shape),
            where=self.span != 0,
        )
