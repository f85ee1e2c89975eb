"""Two anomaly scoring methods for the ``stock`` level after an addition."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.models.autoencoder import Autoencoder
from frostline.models.scaling import MinMaxScale
from frostline.models.training import aggregate_examples

INVENTORY_MODEL = "inventory"
HIDDEN_UNITS = 4

_INPUT_COLUMNS = ("stock",)
_LEVELS_SCHEMA = "warehouse_id BIGINT, mean_stock DOUBLE, lowest BIGINT, highest BIGINT"


def load_inventory_model(weights: DataFrame) -> Autoencoder:
    """Load the inventory model from a ``model_weights`` table."""
    return Autoencoder.load(weights, INVENTORY_MODEL, _INPUT_COLUMNS, HIDDEN_UNITS)


def build_inventory_examples(additions: DataFrame) -> DataFrame:
    """Aggregate the stock levels after additions into examples for ``Autoencoder.trained_on``."""
    return aggregate_examples(additions, _INPUT_COLUMNS)


def train_inventory_model(
    examples: DataFrame, usual_share: float = 0.99
) -> Autoencoder | None:
    """Train a new univariate autoencoder on all ``build_inventory_examples`` output, or return ``None`` if empty.

    The scaler is fitted to the central ``usual_share`` of the stock levels. Far outside that range the model
    saturates and the anomaly score increases.
    """
    tail = (1 - usual_share) / 2
    # Rounding to three significant digits lowers the cardinality, so exact percentiles need little memory.
    rounded_stock = F.format_string("%.2e", F.col("stock").cast("double")).cast(
        "double"
    )
    bounds = examples.agg(
        F.percentile(rounded_stock, [tail, 1 - tail], F.col("count"))
    ).first()[0]
    if bounds is None:
        return None
    scale = MinMaxScale(*np.array(bounds).reshape(2, 1))
    model = Autoencoder.projecting(
        _INPUT_COLUMNS,
        scale,
        np.array([0.5]),
        np.linspace(0.75, 1.5, HIDDEN_UNITS)[None],
    )
    return model.trained_on(examples)


def with_stock_error(model: Autoencoder, stock_levels: DataFrame) -> DataFrame:
    """Add ``error``: the absolute reconstruction error in units of ``stock``, regardless of the model's scaling."""
    error = F.abs(model.scale.restore_column(0, F.col("stock_out")) - F.col("stock"))
    return model.reconstruct(stock_levels).select(
        *stock_levels.columns, error.alias("error")
    )


@dataclass(frozen=True)
class UsualLevels:
    """The mean stock level per warehouse, and the range (``span``) of stock levels across all warehouses."""

    means: DataFrame
    span: int

    @classmethod
    def fit(cls, additions: DataFrame, path: str) -> "UsualLevels":
        """Fit on the stock levels after additions and write the statistics to a new table at ``path``."""
        stats = additions.groupBy(
            F.col("warehouse_id").cast("long").alias("warehouse_id")
        ).agg(
            F.avg("stock").alias("mean_stock"),
            F.min("stock").alias("lowest"),
            F.max("stock").alias("highest"),
        )
        stats.write.parquet(path)
        return cls.load(additions.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "UsualLevels":
        """Load fitted statistics. The means are not collected to the driver, since there is one per warehouse."""
        stats = spark.read.schema(_LEVELS_SCHEMA).parquet(path)
        span = stats.agg(F.max("highest") - F.min("lowest")).first()[0]
        return cls(stats.select("warehouse_id", "mean_stock"), span or 0)

    def score(self, additions: DataFrame) -> DataFrame:
        """Add ``anomaly_score``: the distance from the warehouse mean divided by ``span``; null for new warehouses."""
        distance = F.abs(F.col("stock") - F.col("mean_stock"))
        score = distance / self.span if self.span else distance * 0
        return (
            additions.join(self.means, "warehouse_id", "left")
            .withColumn("anomaly_score", score)
            .drop("mean_stock")
        )
