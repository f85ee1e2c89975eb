"""Forecast next-day demand from a week of history, using an LSTM that runs on Arrow batches in Spark tasks."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.functions.columns import ColumnOrName
from frostline.models import lstm
from frostline.models.scaling import MinMaxScale
from frostline.models.training import TrainingSchedule, aggregate_examples, train
from frostline.models.weights import Tensors, load_tensors
from frostline.operators.demand import (
    DAILY_FEATURES,
    WINDOW_FEATURES_OLDEST_FIRST,
    STOCK_PER_DELIVERY_TIME,
    WINDOW_DAYS,
)

DEMAND_MODEL = "demand"
UNITS = 8
SCHEDULE = TrainingSchedule(steps=30, first_step=0.05)

_EXAMPLE_COLUMNS = (*WINDOW_FEATURES_OLDEST_FIRST, "demand")
_WINDOW_SHAPE = (WINDOW_DAYS, len(DAILY_FEATURES))
_DEMAND, _STOCK, _DELIVERY_TIME, _ORDERS = range(len(DAILY_FEATURES))


def build_demand_examples(windows: DataFrame, *keep: str) -> DataFrame:
    """Aggregate ``build_demand_windows`` output for ``DemandForecaster.trained_on``, retaining the ``keep`` columns."""
    return aggregate_examples(windows, [*keep, *_EXAMPLE_COLUMNS])


def train_demand_model(examples: DataFrame) -> "DemandForecaster | None":
    """Train a new model on ``build_demand_examples`` output, or return ``None`` if it is empty.

    The mean of the examples becomes the model's ``recent`` window.
    """
    mean_window = examples.selectExpr(
        *(
            f"sum(double({name}) * count) / sum(count)"
            for name in WINDOW_FEATURES_OLDEST_FIRST
        )
    ).first()
    if mean_window[0] is None:
        return None
    return DemandForecaster.untrained(
        np.reshape(list(mean_window), _WINDOW_SHAPE)
    ).trained_on(examples)


@dataclass(frozen=True)
class DemandForecaster:
    """An LSTM demand model and its feature scaling.

    Attributes:
        layers: The network weights.
        scale: The scaler for the four daily features. Its demand range is also used to unscale the forecast.
        recent: A pre-scaled window stored with the model, used to forecast from a stock level alone.
        relative: Whether each window is first normalized by its own mean demand. National and regional
            vaccines differ by orders of magnitude, and this lets one network learn from both.
    """

    layers: Tensors
    scale: MinMaxScale
    recent: np.ndarray
    relative: bool = False

    @classmethod
    def load(
        cls, weights: DataFrame, model_name: str = DEMAND_MODEL
    ) -> "DemandForecaster":
        """Load a model from a ``model_weights`` table."""
        shapes = lstm.layer_shapes(len(DAILY_FEATURES), UNITS)
        extra_shapes = {
            **MinMaxScale.shapes(len(DAILY_FEATURES)),
            "recent": _WINDOW_SHAPE,
            "relative": (1, 1),
        }
        tensors = load_tensors(weights, model_name, {**shapes, **extra_shapes})
        layers = {name: tensors[name] for name in shapes}
        return cls(
            layers,
            MinMaxScale.from_tensors(tensors),
            tensors["recent"],
            bool(tensors["relative"].item()),
        )

    @classmethod
    def untrained(cls, recent: np.ndarray) -> "DemandForecaster":
        """Create a relative model whose initial forecast is close to the window's mean demand."""
        identity_scale = MinMaxScale(
            np.zeros(len(DAILY_FEATURES)), np.ones(len(DAILY_FEATURES))
        )
        return cls(
            lstm.initialize_layers(len(DAILY_FEATURES), UNITS, 1.0),
            identity_scale,
            recent,
            relative=True,
        )

    def tensors(self) -> Tensors:
        """Return the tensors to save, in the format that ``load`` expects."""
        return {
            **self.layers,
            **self.scale.tensors(),
            "recent": self.recent,
            "relative": np.array(self.relative),
        }

    def trained_on(
        self, examples: DataFrame, schedule: TrainingSchedule = SCHEDULE
    ) -> "DemandForecaster":
        """Return a copy trained on ``build_demand_examples`` output, with the scaling unchanged."""
        return replace(
            self,
            layers=train(
                examples, _EXAMPLE_COLUMNS, self.layers, self._gradient, schedule
            ),
        )

    def next_day(self) -> Column:
        """Return the next-day forecast, in original units, for rows with window features."""

        @F.arrow_udf("double")
        def forecast(packed_windows: pa.Array) -> pa.Array:
            return pa.array(self._forecast(_unpack_windows(packed_windows)))

        return forecast(_pack_window())

    def score(self, windows: DataFrame, score_col: str) -> DataFrame:
        """Add the absolute error of the forecast against the actual ``demand``."""
        return windows.withColumn(score_col, F.abs(self.next_day() - F.col("demand")))

    def next_days(self, days: int) -> Column:
        """Return an array of recursive daily forecasts, each fed back as the latest day's demand.

        Stock is held at its last known level, and orders are copied from the same weekday of the previous week.
        """

        @F.arrow_udf("array<double>")
        def forecast_recursively(packed_windows: pa.Array) -> pa.Array:
            windows = _unpack_windows(packed_windows)
            predictions = []
            for _ in range(days):
                predictions.append(self._forecast(windows))
                new_day = windows[:, -1:].copy()
                new_day[:, 0, _DEMAND], new_day[:, 0, _ORDERS] = (
                    predictions[-1],
                    windows[:, 0, _ORDERS],
                )
                windows = np.concatenate([windows[:, 1:], new_day], axis=1)
            return pa.ListArray.from_arrays(
                np.arange(len(windows) + 1) * days, np.column_stack(predictions).ravel()
            )

        return forecast_recursively(_pack_window())

    def given_stock(self, stock: ColumnOrName) -> Column:
        """Forecast from the model's ``recent`` window, using ``stock`` as the last day's closing stock."""
        # A relative model uses identity scaling, so its recent window is still in original units.
        predict = self._forecast if self.relative else self._run

        @F.arrow_udf("double")
        def forecast(stocks: pa.Array) -> pa.Array:
            levels, inverse_indices = np.unique(
                stocks.to_numpy(zero_copy_only=False), return_inverse=True
            )
            stock_features = [_STOCK, _DELIVERY_TIME]
            last_day = np.zeros((len(levels), len(DAILY_FEATURES)))
            last_day[:, stock_features] = np.column_stack(
                [levels, levels / STOCK_PER_DELIVERY_TIME]
            )
            windows = np.tile(self.recent, (len(levels), 1, 1))
            windows[:, -1, stock_features] = self.scale.scale(last_day)[
                :, stock_features
            ]
            return pa.array(predict(windows)[inverse_indices], from_pandas=True)

        return forecast(stock)

    def _prepare(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the network inputs and each window's demand normalization factor."""
        if not self.relative:
            return self.scale.scale(windows), np.ones(len(windows))
        demand, stock, delivery_time, orders = np.moveaxis(windows, -1, 0)
        factor = 1 + np.abs(demand).mean(axis=1, keepdims=True)
        normalized = [
            demand / factor,
            np.tanh(stock / factor),
            np.tanh(delivery_time / factor),
            (1 + orders) ** -0.5,
        ]
        return self.scale.scale(np.stack(normalized, axis=-1)), factor[:, 0]

    def _run(self, inputs: np.ndarray) -> np.ndarray:
        return (
            lstm.run(self.layers, inputs) * self.scale.span[_DEMAND]
            + self.scale.low[_DEMAND]
        )

    def _forecast(self, windows: np.ndarray) -> np.ndarray:
        inputs, factor = self._prepare(windows)
        return self._run(inputs) * factor

    def _gradient(
        self, layers: Tensors, values: np.ndarray, counts: np.ndarray
    ) -> Tensors:
        inputs, factor = self._prepare(values[:, :-1].reshape(-1, *_WINDOW_SHAPE))
        targets = (values[:, -1] / factor - self.scale.low[_DEMAND]) / (
            self.scale.span[_DEMAND] or 1.0
        )
        # Errors on high-volume vaccines cost more units, but linear weighting would let a few dominate the loss.
        return lstm.absolute_error_gradient(
            layers, inputs, targets, counts * np.sqrt(factor)
        )


def _pack_window() -> Column:
    return F.expr(
        f"CAST(array({', '.join(WINDOW_FEATURES_OLDEST_FIRST)}) AS ARRAY<DOUBLE>)"
    )


def _unpack_windows(packed_windows: pa.Array) -> np.ndarray:
    return packed_windows.flatten().to_numpy().reshape(-1, *_WINDOW_SHAPE)
