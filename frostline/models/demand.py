"""Demand forecasts for stock additions and upcoming days, and a backtest of the forecasting methods."""

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frostline.models.forecaster import DemandForecaster
from frostline.models.ridge import Ridge, compute_gram_matrices
from frostline.operators.demand import (
    STOCK_PER_DELIVERY_TIME,
    WINDOW_DAYS,
    WINDOW_FEATURES,
)

REGRESSION_MODEL = "demand_regression"

_FOLD_DAYS = 7


def fit_regression(windows: DataFrame) -> Ridge:
    """Fit a ridge regression of daily demand on the window features."""
    return Ridge.fit(windows, WINDOW_FEATURES, "demand")


def load_regression(weights: DataFrame) -> Ridge:
    """Load a saved model produced by ``fit_regression``."""
    return Ridge.load(weights, REGRESSION_MODEL, WINDOW_FEATURES)


def forecast_additions(
    additions: DataFrame, windows: DataFrame, join_keys: Sequence[str], model: Ridge
) -> DataFrame:
    """Add ``predicted_demand``: the forecast for the matching window, using the addition's stock as closing stock.

    The model is linear, so each window is reduced to a zero-stock prediction before the join and the stock's
    contribution is added afterwards. Additions with no matching window get null.
    """
    stock_slope = (
        model.slopes["inventory_1"]
        + model.slopes["delivery_time_1"] / STOCK_PER_DELIVERY_TIME
    )
    baseline = windows.withColumns(
        {"inventory_1": F.lit(0), "delivery_time_1": F.lit(0.0)}
    )
    return (
        additions.join(
            baseline.select(*join_keys, model.prediction().alias("without_stock")),
            list(join_keys),
            "left",
        )
        .withColumn(
            "predicted_demand", F.col("without_stock") + F.col("stock") * stock_slope
        )
        .drop("without_stock")
    )


def forecast_ahead(
    latest_windows: DataFrame, forecaster: DemandForecaster, days: int = 7
) -> DataFrame:
    """Forecast each window from ``get_latest_windows``.

    Returns one row per window and ``horizon`` from 1 to ``days``, with the last known ``stock``.
    """
    forecasts = F.posexplode(forecaster.next_days(days)).alias(
        "index", "predicted_demand"
    )
    return latest_windows.select(
        "vaccine_id", "event_date", "inventory_1", forecasts
    ).selectExpr(
        "vaccine_id",
        "inventory_1 AS stock",
        "index + 1 AS horizon",
        "date_add(event_date, index + 1) AS forecast_date",
        "predicted_demand",
    )


def compute_shortfalls(forecasts: DataFrame) -> DataFrame:
    """Compute each vaccine's stockout date and shortfall from ``forecast_ahead`` output, assuming no restock.

    Negative forecasts count as zero demand. ``runs_out_on`` is null if the stock covers the whole horizon.
    """
    cumsum = F.sum(F.greatest("predicted_demand", F.lit(0.0))).over(
        Window.partitionBy("vaccine_id").orderBy("horizon")
    )
    return (
        forecasts.withColumn("needed", cumsum)
        .groupBy("vaccine_id", "stock")
        .agg(
            F.max("needed").alias("expected_demand"),
            F.min(
                F.when(F.col("needed") > F.col("stock"), F.col("forecast_date"))
            ).alias("runs_out_on"),
        )
        .withColumn("shortfall", F.expr("greatest(expected_demand - stock, 0)"))
    )


def backtest(
    windows: DataFrame, stored_model: DemandForecaster, start_date: date, n_folds: int
) -> DataFrame:
    """Evaluate four forecasting methods on weekly folds, fitting each fold's regression on all preceding days.

    ``windows`` is scanned twice: once for the Gram matrices of all regressions, and once for all the errors.
    """
    fold = F.floor(F.datediff("event_date", F.lit(start_date)) / _FOLD_DAYS).cast("int")
    first_train_fold = F.greatest(fold + 1, F.lit(0))
    grams = np.cumsum(
        compute_gram_matrices(
            windows, [*WINDOW_FEATURES, "demand"], first_train_fold, n_folds
        ),
        axis=0,
    )
    ridge_predictions = [
        F.when(
            F.col("fold") == fold_index, Ridge.solve(gram, WINDOW_FEATURES).prediction()
        )
        for fold_index, gram in enumerate(grams)
        if gram.any()
    ]
    methods = {
        "previous_day": F.col("demand_1"),
        "week_before": F.col(f"demand_{WINDOW_DAYS}"),
        "stored": stored_model.next_day(),
        "ridge": F.coalesce(*ridge_predictions, F.lit(None).cast("double")),
    }
    metrics = (
        windows.withColumn("fold", fold)
        .where(F.col("fold").between(0, n_folds - 1))
        .select(
            "fold",
            *(
                (forecast - F.col("demand")).alias(method)
                for method, forecast in methods.items()
            ),
        )
        .unpivot("fold", list(methods), "method", "error")
        .groupBy("fold", "method")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("avg(abs(error)) AS mae"),
            F.expr("sqrt(avg(error * error)) AS rmse"),
        )
    )
    fold_method_grid = windows.sparkSession.range(n_folds, numPartitions=1).select(
        F.col("id").cast("int").alias("fold"),
        F.explode(F.lit(list(methods))).alias("method"),
    )
    return fold_method_grid.join(metrics, ["fold", "method"], "left").select(
        F.date_add(F.lit(start_date), F.col("fold") * _FOLD_DAYS).alias("fold_start"),
        "method",
        F.coalesce("n", F.lit(0)).alias("test_rows"),
        "mae",
        "rmse",
    )
