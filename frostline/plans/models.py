"""Queries that train and apply the anomaly detection and demand forecasting models on archived data.

Queries that persist a model save its weights to ``<keep_in>/model_weights``, or to a scratch directory if
``keep_in`` is not set, and reload them before inference.
"""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.functions.times import to_date, timestamp_ntz_literal
from frostline.models import demand
from frostline.models.components import PrincipalComponents
from frostline.models.delivery import (
    DELIVERY_MODEL,
    build_delivery_examples,
    load_delivery_model,
    train_delivery_model,
)
from frostline.models.forecaster import (
    DEMAND_MODEL,
    DemandForecaster,
    build_demand_examples,
    train_demand_model,
)
from frostline.models.inventory import (
    INVENTORY_MODEL,
    UsualLevels,
    build_inventory_examples,
    load_inventory_model,
    train_inventory_model,
)
from frostline.models.scaling import MinMaxScale
from frostline.models.weights import Tensors, load_tensors, save_weights
from frostline.operators import estimates, panels
from frostline.operators.demand import build_demand_windows, get_latest_windows
from frostline.operators.drift import compute_feature_drift
from frostline.operators.ledger import compute_ledger
from frostline.operators.movements import (
    read_archived_movements,
    is_addition,
    filter_by_warehouses,
    with_vaccine_id,
)
from frostline.operators.orders import (
    ORDER_FEATURES,
    complete,
    with_delivery_estimate,
    with_features,
)
from frostline.operators.stock import daily_stock
from frostline.plans.moments import ARCHIVE_END, BACKTEST_START, HOLDOUT_START
from frostline.sources.storage import materialize, create_scratch_dir
from frostline.sources.tables import Tables


def order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four delivery model features for each order."""
    return _load_orders_with_features(spark, data_dir).select(
        "message_id", *ORDER_FEATURES
    )


def order_features_scaled(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Min-max scale the features of complete orders to [0, 1], and inverse-transform quantity as a check."""
    orders = complete(order_features(spark, data_dir))
    weights = _stored(
        spark,
        keep_in,
        {"order_scaling": MinMaxScale.fit(orders, ORDER_FEATURES).tensors()},
    )
    scaler = MinMaxScale.from_tensors(
        load_tensors(weights, "order_scaling", MinMaxScale.shapes(len(ORDER_FEATURES)))
    )
    restored = scaler.restore_column(
        ORDER_FEATURES.index("quantity"), F.col("quantity")
    )
    return scaler.scale_columns(orders, ORDER_FEATURES).withColumn(
        "quantity_restored", F.rint(restored).cast("int")
    )


def delivery_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a two-component PCA on all orders and score each order by its reconstruction error."""
    orders = order_features(spark, data_dir)
    model = PrincipalComponents.fit(build_delivery_examples(orders), ORDER_FEATURES)
    return model.score(orders, "delivery_anomaly").select(
        "message_id", "delivery_anomaly"
    )


def delivery_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each order with the saved delivery model and report the top contributing feature."""
    model = load_delivery_model(Tables(spark, data_dir).model_weights())
    return model.reconstruct(order_features(spark, data_dir)).select(
        "message_id",
        model.mean_error().alias("delivery_anomaly"),
        model.worst_input().alias("main_cause"),
    )


def anomaly_cutoffs_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate upper percentiles of the saved delivery model's scores per vaccine, for choosing alert thresholds."""
    model = load_delivery_model(Tables(spark, data_dir).model_weights())
    return estimates.estimate_score_quantiles(
        model.score(
            complete(_load_orders_with_features(spark, data_dir)), "delivery_anomaly"
        )
    )


def order_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift by comparing the feature ranges and distributions of live and archived orders."""
    tables = Tables(spark, data_dir)
    live_orders = with_features(
        with_delivery_estimate(tables.decoded("order_messages"), tables.routes())
    )
    return compute_feature_drift(
        complete(_load_orders_with_features(spark, data_dir)),
        complete(live_orders),
        ORDER_FEATURES,
    )


def delivery_autoencoder_training(
    spark: SparkSession,
    data_dir: str,
    keep_in: str | None = None,
    holdout: datetime = HOLDOUT_START,
) -> DataFrame:
    """Train a delivery autoencoder on orders before ``holdout``, then reconstruct and score the holdout set."""
    orders = complete(_load_orders_with_features(spark, data_dir))
    is_train = F.col("ts") < timestamp_ntz_literal(holdout)
    trained = train_delivery_model(orders.where(is_train))
    model = load_delivery_model(
        _stored(spark, keep_in, {DELIVERY_MODEL: trained.tensors()} if trained else {})
    )
    return model.reconstruct(
        orders.where(~is_train & F.lit(trained is not None))
    ).select(
        "message_id",
        *(F.col(f"{name}_scaled").alias(name) for name in ORDER_FEATURES),
        *(f"{name}_out" for name in ORDER_FEATURES),
        model.mean_error().alias("delivery_anomaly"),
    )


def inventory_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stock level after each addition by its deviation from the warehouse's baseline."""
    additions = materialize(_load_additions(spark, data_dir).drop("ts"))
    return _fit_stock_baseline(additions).score(additions)


def inventory_anomaly_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stock levels scored as anomalies."""
    return panels.inventory_anomalies(inventory_anomaly(spark, data_dir))


def inventory_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the saved models' anomaly score and demand forecast to each archived addition, as in live scoring."""
    weights = Tables(spark, data_dir).model_weights()
    scored = load_inventory_model(weights).score(
        _load_additions(spark, data_dir), "anomaly_score"
    )
    return scored.withColumn(
        "predicted_demand", DemandForecaster.load(weights).given_stock("stock")
    )


def inventory_autoencoder_training(
    spark: SparkSession,
    data_dir: str,
    keep_in: str | None = None,
    holdout: datetime = HOLDOUT_START,
) -> DataFrame:
    """Retrain the inventory autoencoder on stock levels before ``holdout``, then score the holdout set."""
    additions = materialize(_load_additions(spark, data_dir))
    is_train = F.col("ts") < timestamp_ntz_literal(holdout)
    trained = train_inventory_model(build_inventory_examples(additions.where(is_train)))
    model = load_inventory_model(
        _stored(spark, keep_in, {INVENTORY_MODEL: trained.tensors()} if trained else {})
    )
    return model.reconstruct(
        additions.where(~is_train & F.lit(trained is not None))
    ).select(
        *additions.columns,
        model.scale.restore_column(0, F.col("stock_out")).alias("reconstructed_stock"),
        model.mean_error().alias("anomaly_score"),
    )


def demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily demand per vaccine, with four lag features for each of the previous seven days."""
    return build_demand_windows(daily_stock(_build_ledger(spark, data_dir)))


def predict_demand(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Fit a ridge regression on the daily windows and attach its forecast to every addition."""
    forecasts = _forecast_additions(_materialize_ledger(spark, data_dir), keep_in)
    return forecasts.select("warehouse_id", "seq", "ts", "stock", "predicted_demand")


def inventory_predictions(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Return each addition with its ``inventory_anomaly`` score and ``predict_demand`` forecast."""
    ledger = _materialize_ledger(spark, data_dir)
    scored = _fit_stock_baseline(ledger.where(is_addition())).score(
        _forecast_additions(ledger, keep_in)
    )
    return scored.select(
        "warehouse_id",
        "vaccine_id",
        "seq",
        "ts",
        "stock",
        "anomaly_score",
        "predicted_demand",
    )


def predicted_demand_by_vaccine(
    spark: SparkSession, data_dir: str, as_of: datetime = ARCHIVE_END
) -> DataFrame:
    """Return the saved model's maximum forecast per vaccine over the last five seconds, for the forecast panel."""
    tables = Tables(spark, data_dir)
    movements = read_archived_movements(tables)

    def filter_recent_additions(df: DataFrame) -> DataFrame:
        return panels.recent(df.where(is_addition()), as_of, panels.FORECAST_WINDOW)

    additions = filter_recent_additions(
        compute_ledger(
            filter_by_warehouses(movements, filter_recent_additions(movements))
        )
    )
    forecast = DemandForecaster.load(tables.model_weights()).given_stock("stock")
    return panels.predicted_demand(
        with_vaccine_id(additions).withColumn("predicted_demand", forecast), as_of
    )


def demand_forecast_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively forecast the next seven days of demand per vaccine with the saved model."""
    return _forecast_next_week(spark, data_dir).drop("stock")


def stockout_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each warehouse's stockout date in the next week and the shortfall that factories must cover."""
    return demand.compute_shortfalls(_forecast_next_week(spark, data_dir))


def demand_lstm_training(
    spark: SparkSession,
    data_dir: str,
    keep_in: str | None = None,
    holdout: datetime = HOLDOUT_START,
) -> DataFrame:
    """Train one LSTM for all vaccines on days before ``holdout``, and return holdout forecasts and a naive baseline."""
    windows = materialize(demand_features(spark, data_dir))
    is_train = F.col("event_date") < holdout.date()
    trained = train_demand_model(build_demand_examples(windows.where(is_train)))
    model = DemandForecaster.load(
        _stored(spark, keep_in, {DEMAND_MODEL: trained.tensors()} if trained else {})
    )
    return windows.where(~is_train & F.lit(trained is not None)).select(
        "vaccine_id",
        "event_date",
        "demand",
        F.col("demand_1").alias("baseline"),
        model.next_day().alias("predicted_demand"),
    )


def demand_backtest(
    spark: SparkSession, data_dir: str, start: date = BACKTEST_START, weeks: int = 3
) -> DataFrame:
    """Return backtest errors for a fitted regression, the saved model and two naive baselines on successive weeks."""
    saved_model = DemandForecaster.load(Tables(spark, data_dir).model_weights())
    return demand.backtest(
        materialize(demand_features(spark, data_dir)), saved_model, start, weeks
    )


def _load_orders_with_features(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return with_features(with_delivery_estimate(tables.orders(), tables.routes()))


def _build_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_ledger(read_archived_movements(Tables(spark, data_dir)))


def _load_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _build_ledger(spark, data_dir)
        .where(is_addition())
        .select("warehouse_id", "seq", "ts", "stock")
    )


def _materialize_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        _build_ledger(spark, data_dir).drop("message_id", "slot", "applied")
    )


def _forecast_next_week(spark: SparkSession, data_dir: str) -> DataFrame:
    forecaster = DemandForecaster.load(Tables(spark, data_dir).model_weights())
    return demand.forecast_ahead(
        get_latest_windows(daily_stock(_build_ledger(spark, data_dir))), forecaster
    )


def _stored(
    spark: SparkSession, keep_in: str | None, models: Mapping[str, Tensors]
) -> DataFrame:
    return save_weights(
        spark, f"{keep_in or create_scratch_dir(spark, 'model')}/model_weights", models
    )


def _fit_stock_baseline(additions: DataFrame) -> UsualLevels:
    return UsualLevels.fit(
        additions, f"{create_scratch_dir(additions.sparkSession, 'model')}/levels"
    )


def _forecast_additions(ledger: DataFrame, keep_in: str | None) -> DataFrame:
    windows = build_demand_windows(materialize(daily_stock(ledger)))
    tensors_by_model = {
        demand.REGRESSION_MODEL: demand.fit_regression(windows).tensors()
    }
    model = demand.load_regression(
        _stored(ledger.sparkSession, keep_in, tensors_by_model)
    )
    additions = with_vaccine_id(ledger.where(is_addition())).withColumn(
        "event_date", to_date("ts")
    )
    return demand.forecast_additions(
        additions, windows, ["vaccine_id", "event_date"], model
    )
