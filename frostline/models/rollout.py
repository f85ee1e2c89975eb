"""Scheduled model rollouts, which select a model version by message arrival time."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.functions.times import timestamp_ntz_literal
from frostline.models.autoencoder import Autoencoder
from frostline.models.delivery import DELIVERY_MODEL, load_delivery_model
from frostline.models.forecaster import DEMAND_MODEL, DemandForecaster
from frostline.models.inventory import INVENTORY_MODEL, load_inventory_model

Model = Autoencoder | DemandForecaster

# Functions that load each scoring model from a ``model_weights`` table.
LOADERS: dict[str, Callable[[DataFrame], Model]] = {
    DELIVERY_MODEL: load_delivery_model,
    INVENTORY_MODEL: load_inventory_model,
    DEMAND_MODEL: DemandForecaster.load,
}


@dataclass(frozen=True)
class Release:
    """The storage path of a model version and the arrival time from which it scores messages."""

    path: str
    version: int | None = None
    since: datetime = datetime.min


class Stage(NamedTuple):
    since: datetime
    version: int | None
    model: Model


@dataclass(frozen=True)
class Rollout:
    """A model's stages in chronological order. The first stage also applies to rows received before it starts.

    The model is selected by each row's ``received_at``, so batch sizes and restarts cannot change a score.
    """

    stages: Sequence[Stage]

    def version(self) -> Column:
        return self._pick(F.lit(stage.version).cast("int") for stage in self.stages)

    def score(self, df: DataFrame, score_col: str) -> DataFrame:
        """Add an anomaly score using the autoencoder in effect for each row."""
        stage_cols = [f"{score_col}_{index}" for index in range(len(self.stages))]
        for stage_col, stage in zip(stage_cols, self.stages):
            df = stage.model.score(df, stage_col)
        return df.withColumn(score_col, self._pick(map(F.col, stage_cols))).drop(
            *stage_cols
        )

    def given_stock(self, stock_col: str) -> Column:
        """Forecast demand using the model in effect for each row."""
        return self._pick(stage.model.given_stock(stock_col) for stage in self.stages)

    def _pick(self, stage_values: Iterable[Column]) -> Column:
        selected, *later_values = stage_values
        for stage, value in zip(self.stages[1:], later_values):
            selected = F.when(
                F.col("received_at") >= timestamp_ntz_literal(stage.since), value
            ).otherwise(selected)
        return selected
